"""Jobs over raw CSV lines (``csv_lines``): the stream micro-patterns, headers,
records, event times and typed ingestion.

Messages are framed once by :func:`sensorium.sources.raw_lines.frame_messages`
(per-file numbering in blocks of line numbers); each micro-pattern is then a
single narrow projection, filter or generator over that frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.times import parse_epoch_seconds, parse_iso8601, parse_taxi_time
from sensorium.operators import messages as ops
from sensorium.session import workspace_dir
from sensorium.sinks.files import write_table
from sensorium.sources import raw_lines
from sensorium.sources.csv_ingest import ingest_lines
from sensorium.sources.tables import read_table


# DuckDB statements of the framing jobs, over the csv_lines view.
_MESSAGES_SQL = """
WITH l AS (SELECT file, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS payload
           FROM csv_lines WHERE line_no > 1)
SELECT file, line_no, row_number() OVER (PARTITION BY file ORDER BY line_no) AS msg_id, payload
FROM l WHERE payload <> ''
"""

ASSIGN_MESSAGE_IDS_SQL = f"SELECT file, line_no, msg_id FROM ({_MESSAGES_SQL})"

IDENTITY_MESSAGES_SQL = f"SELECT file, msg_id, payload || '!!!!!!' AS payload FROM ({_MESSAGES_SQL})"

BATCH_PREVIEW_SQL = f"SELECT file, msg_id, payload FROM ({_MESSAGES_SQL}) WHERE msg_id <= 10"

READ_RAW_LINES_SQL = "SELECT file, line_no, line FROM csv_lines WHERE line_no <= 5000"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed messages of every raw file."""
    return raw_lines.frame_messages(_lines(spark, tables_dir))


def identity_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with a fixed suffix, written to the job's output folder."""
    out = ops.identity(messages(spark, tables_dir))
    path = f"{workspace_dir(spark, 'identity_messages', tables_dir)}/messages"
    write_table(out, path)
    return spark.read.parquet(path)


def project_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 4 of each message: sensor temperature, plug id or trip seconds."""
    return ops.project_field(messages(spark, tables_dir))


def sequence_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reverse, convert the mirrored measure, append the byte size."""
    return ops.sequence_transform(messages(spark, tables_dir))


def quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose routing key ends in the kind's accepted character range."""
    return ops.quality_check(messages(spark, tables_dir))


def data_gen_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field of every message."""
    return ops.data_gen_fields(messages(spark, tables_dir))


def fork_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reversed, converted and sized branches of every message, merged."""
    return ops.fork_merge(messages(spark, tables_dir))


def split_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-way routing by the key's last character, one transform per route."""
    return ops.split_merge(messages(spark, tables_dir))


def read_csv_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of every raw file."""
    return raw_lines.read_csv_header(_lines(spark, tables_dir))


def read_raw_lines(spark: SparkSession, tables_dir: str, max_lines: int = 5000) -> DataFrame:
    """Raw lines of each file, header included, stopping after ``max_lines`` per file."""
    return raw_lines.read_raw_lines(_lines(spark, tables_dir), max_lines)


def assign_message_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids 1, 2, 3, ... of the messages of each file, in line order."""
    return raw_lines.assign_message_ids(_lines(spark, tables_dir))


def batch_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` messages of each file."""
    return raw_lines.batch_preview(_lines(spark, tables_dir), n)


def records(lines: DataFrame, kind: str = "sys") -> DataFrame:
    """Messages of ``kind`` files as header-name to value maps, with their event time."""
    kind_lines = lines.where(raw_lines.kind_of_file() == kind)
    msgs = raw_lines.frame_messages(kind_lines)
    names = raw_lines.read_csv_header(kind_lines).withColumnRenamed("columns", "_names")
    joined = msgs.join(names, "file", "left")
    k = F.least(F.size("_names"), F.size("fields"))
    entries = F.transform(F.sequence(F.lit(1), k), lambda i: F.struct(
        F.element_at("_names", i).alias("key"), F.element_at("fields", i).alias("value")))
    # A name repeated in a header keeps its first position instead of failing the job.
    first = F.filter(entries, lambda e, i: F.array_position("_names", e["key"]) == i + 1)
    attrs = F.map_from_entries(first)
    return joined.select("file", "msg_id", parse_iso8601(F.get(F.col("fields"), 0)).alias("ts"),
                         F.when(F.col("_names").isNotNull(), attrs).alias("attrs"))


def csv_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sensor lines as header-name to value maps with their event time."""
    return records(_lines(spark, tables_dir), "sys")


def event_time(msgs: DataFrame) -> DataFrame:
    """Each message's event time from its kind's time field and format.

    sys: field 0, ISO-8601; plug: field 1, whole epoch seconds; taxi: field 3,
    ``yyyy-MM-dd HH:mm:ss`` in UTC. Surrounding spaces are allowed; anything
    else gives NULL. Parsing happens before any lower-casing.
    """
    ts = (F.when(F.col("kind") == "sys", parse_iso8601(ops.field(0), allow_spaces=True))
          .when(F.col("kind") == "plug", parse_epoch_seconds(ops.field(1), allow_spaces=True))
          .when(F.col("kind") == "taxi", parse_taxi_time(ops.field(3), allow_spaces=True)))
    return msgs.select("file", "msg_id", ts.alias("ts"))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every raw message."""
    return event_time(messages(spark, tables_dir))


def _ingest(spark: SparkSession, tables_dir: str, kind: str, job: str) -> DataFrame:
    out = workspace_dir(spark, job, tables_dir)
    ingest_lines(_lines(spark, tables_dir), kind, f"{out}/table", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/table")


def ingest_sensor_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw city-sensor files into a typed table; bad lines to the quarantine."""
    return _ingest(spark, tables_dir, "sys", "ingest_sensor_csv")


def ingest_plug_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw smart-plug files into a typed table; bad lines to the quarantine."""
    return _ingest(spark, tables_dir, "plug", "ingest_plug_csv")


def ingest_taxi_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw taxi-trip files into a typed table; bad lines to the quarantine."""
    return _ingest(spark, tables_dir, "taxi", "ingest_taxi_csv")
