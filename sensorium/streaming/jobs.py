"""Structured Streaming versions of the jobs.

Each ``stream_*`` function starts its query over a table folder (new Parquet
files are picked up as they land), with progress and state in a checkpoint
under the job's workspace, and returns the job's result table as it stands
once everything available is consumed. With ``keep_running`` the query then goes
on until :func:`~sensorium.streaming.runner.stop` ends it; calling the job again
reads the rows that have come in meanwhile.

Stopping and restarting a query resumes from its checkpoint. Outputs written
per micro-batch go to ``batch_id=N`` folders, which a replayed batch overwrites;
results read only committed batches. Results that depend on the order of all
rows (message numbers, running totals) are drawn from the stored rows when they
are read, so rows may arrive in any order; forecasts are kept up to date in every
micro-batch (:mod:`sensorium.streaming.forecasts`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.functions.text import split_fields
from sensorium.functions.times import parse_iso8601
from sensorium.operators import messages as ops
from sensorium.operators.aggregates import tumbling_start, unpivot_measures
from sensorium.operators.ordering import block_of, sequence_number
from sensorium.operators.validation import plug_is_valid, sensor_is_valid
from sensorium.plans import airspeed, plugs, sensors, taxi
from sensorium.schemas import CSV_LINES, PLUG_READINGS, SENSOR_MEASURES, SENSOR_READINGS
from sensorium.session import workspace_dir
from sensorium.sinks.blocks import contents, read_blocks, read_merged, replace_blocks, touched_blocks
from sensorium.sinks.files import append_batch, latest_batch, read_batch, read_batches
from sensorium.sources.raw_lines import message_lines
from sensorium.sources.tables import read_table, read_table_stream
from sensorium.streaming.copies import new_messages, remember
from sensorium.streaming.forecasts import forecast_schema, update_forecasts
from sensorium.streaming.runner import each_batch, start

def latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version (largest ``batch_id``) of each key's row."""
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*others), F.col("batch_id"))
    return df.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")


# ----------------------------------------------------------------- deduplication

def stream_dedupe_deliveries(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                             max_files: int | None = None) -> DataFrame:
    """One row per distinct sensor message, however late a copy arrives."""
    ws = workspace_dir(spark, "stream_dedupe_deliveries", tables_dir)
    src = read_table_stream(spark, tables_dir, "sensor_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{ws}/table", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    return read_batches(spark, f"{ws}/table", SENSOR_READINGS).drop("batch_id")


def stream_ingest_plugs(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                        max_files: int | None = None) -> DataFrame:
    """Ingest plug readings into a table with one row per message, and log every
    received row to the source log."""
    ws = workspace_dir(spark, "stream_ingest_plugs", tables_dir)
    src = read_table_stream(spark, tables_dir, "plug_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(sensors.audit_lines(batch, "spout"), f"{ws}/source_log", batch_id)
        append_batch(new_messages(batch, f"{ws}/seen", batch_id), f"{ws}/table", batch_id)
        remember(read_batch(spark, f"{ws}/table", batch_id, PLUG_READINGS), f"{ws}/seen", batch_id)

    start(spark, each_batch(src, handle), f"{ws}/checkpoint", keep_running)
    return read_batches(spark, f"{ws}/table", PLUG_READINGS).drop("batch_id")


# ----------------------------------------------------------------- raw message streams

def stream_raw_lines(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                     max_files: int | None = None) -> DataFrame:
    """Every raw line of the incoming files, header included and nothing parsed, in a raw table.

    Each batch also logs its lines: role, file, line number and one clock reading.
    """
    ws = workspace_dir(spark, "stream_raw_lines", tables_dir)
    src = read_table_stream(spark, tables_dir, "csv_lines", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{ws}/lines", batch_id)
        append_batch(_logged(batch, "spout"), f"{ws}/source_log", batch_id)

    start(spark, each_batch(src, handle), f"{ws}/checkpoint", keep_running)
    return read_batches(spark, f"{ws}/lines", CSV_LINES).drop("batch_id")


def _logged(lines: DataFrame, role: str) -> DataFrame:
    """One log line per row, all with the same wall-clock time."""
    return lines.select(F.lit(role).alias("role"), "file", "line_no", F.lit(time.time_ns() // 1_000_000).alias("epoch_ms"))


def _numbered(spark: SparkSession, ws: str, name: str, schema: T.StructType) -> DataFrame:
    """Stored rows of raw messages, with ``msg_id`` drawn from the line numbers of all messages so far."""
    lines = read_batches(spark, f"{ws}/lines", LINE_KEY).select("file", "line_no").distinct()
    ids = sequence_number(lines, ["file"], ["line_no"], block_of("line_no"), "msg_id")
    held = T.StructType([T.StructField("line_no" if f.name == "msg_id" else f.name, f.dataType) for f in schema.fields])
    return read_batches(spark, f"{ws}/{name}", held).join(ids, ["file", "line_no"]).drop("line_no")


def _raw_stream(spark: SparkSession, tables_dir: str, job: str, transform, schema: T.StructType,
                keep_running: bool, extra=None, max_files: int | None = None) -> DataFrame:
    """Apply ``transform`` to raw messages as they arrive.

    A message's number is its rank in its file, which an earlier line that arrives
    later still changes. Rows are therefore stored under their line number.
    """
    ws = workspace_dir(spark, job, tables_dir)
    src = read_table_stream(spark, tables_dir, "csv_lines", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = message_lines(batch)
        append_batch(lines.select("file", "line_no"), f"{ws}/lines", batch_id)
        out = transform(lines.withColumn("msg_id", F.col("line_no")).withColumn("fields", split_fields("payload")))
        out = out.withColumnRenamed("msg_id", "line_no")
        append_batch(out, f"{ws}/output", batch_id)
        if extra is not None:
            extra(out, batch_id, ws)

    start(spark, each_batch(src, handle), f"{ws}/checkpoint", keep_running)
    return _numbered(spark, ws, "output", schema).select(*schema.fieldNames())


LINE_KEY = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())])
_MSG = T.StructType([T.StructField("file", T.StringType()), T.StructField("msg_id", T.LongType()),
                     T.StructField("payload", T.StringType())])


def stream_project_field(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                         max_files: int | None = None) -> DataFrame:
    """Streaming projection of one field of each raw message."""
    return _raw_stream(spark, tables_dir, "stream_project_field", ops.project_field, _MSG, keep_running,
                       max_files=max_files)


def stream_sequence_transform(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                              max_files: int | None = None) -> DataFrame:
    """Streaming chain over raw messages: reverse, convert the mirrored measure, append the byte size."""
    return _raw_stream(spark, tables_dir, "stream_sequence_transform", ops.sequence_transform, _MSG, keep_running,
                       max_files=max_files)


def stream_data_gen_fields(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                           max_files: int | None = None) -> DataFrame:
    """Streaming explosion of each raw message into one row per field."""
    schema = T.StructType(_MSG.fields[:2] + [T.StructField("pos", T.IntegerType()),
                                             T.StructField("field", T.StringType())])
    return _raw_stream(spark, tables_dir, "stream_data_gen_fields", ops.data_gen_fields, schema, keep_running,
                       max_files=max_files)


def stream_quality_check(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                         max_files: int | None = None) -> DataFrame:
    """Streaming last-character grep over raw message files."""
    return _raw_stream(spark, tables_dir, "stream_quality_check", ops.quality_check, _MSG, keep_running,
                       max_files=max_files)


def stream_split_merge(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                       max_files: int | None = None) -> DataFrame:
    """Streaming three-way routing by the key's last character."""
    schema = T.StructType(_MSG.fields + [T.StructField("route", T.IntegerType())])
    return _raw_stream(spark, tables_dir, "stream_split_merge", ops.split_merge, schema, keep_running,
                       max_files=max_files)


def stream_fork_merge(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                      max_files: int | None = None) -> DataFrame:
    """Streaming fork into reversed, converted and sized branches."""
    schema = T.StructType(_MSG.fields + [T.StructField("branch", T.StringType())])
    return _raw_stream(spark, tables_dir, "stream_fork_merge", ops.fork_merge, schema, keep_running,
                       max_files=max_files)


SINK_LOG = T.StructType([T.StructField("role", T.StringType()), T.StructField("file", T.StringType()),
                         T.StructField("msg_id", T.LongType()), T.StructField("batch_id", T.LongType()),
                         T.StructField("epoch_ms", T.LongType())])


def sink_audit(spark: SparkSession, tables_dir: str, keep_running: bool = False,
               max_files: int | None = None) -> DataFrame:
    """Run the identity micro-pattern as a stream and log each output message as it
    leaves: role, file, id, micro-batch and one wall-clock reading per batch.

    The stored log names lines by their number in the file, which never changes."""
    def log(out: DataFrame, batch_id: int, ws: str) -> None:
        append_batch(_logged(out, "sink"), f"{ws}/sink_log", batch_id)

    ws = workspace_dir(spark, "sink_audit", tables_dir)
    _raw_stream(spark, tables_dir, "sink_audit", ops.identity, _MSG, keep_running, extra=log,
                max_files=max_files)
    schema = T.StructType([f for f in SINK_LOG.fields if f.name != "batch_id"])
    return _numbered(spark, ws, "sink_log", schema).select(*SINK_LOG.fieldNames())


# ----------------------------------------------------------------- windowed aggregates

#: Every this many micro-batches a windowed stream also writes the full newest state, so
#: readers start from that snapshot instead of folding every change since the start.
SNAPSHOT_EVERY = 100


def _newest_state(spark: SparkSession, ws: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Newest row per key: the latest committed snapshot plus the changes after it."""
    snap_id = latest_batch(spark, f"{ws}/snapshots")
    changes = read_batches(spark, f"{ws}/updates", schema, after=snap_id)
    if snap_id is not None:
        base = read_batch(spark, f"{ws}/snapshots", snap_id, schema).withColumn(
            "batch_id", F.lit(snap_id).cast("bigint"))
        changes = base.unionByName(changes)
    return latest_rows(changes, keys)


def _updated_windows(spark: SparkSession, agg: DataFrame, ws: str, keys: list[str],
                     keep_running: bool, publish=None) -> DataFrame:
    """Run an update-mode aggregation; each batch's changed rows are kept, and the
    result is the newest version of every key. Every :data:`SNAPSHOT_EVERY`
    batches the newest state is written whole, once, as a snapshot."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, f"{ws}/updates", batch_id)
        if publish is not None:
            publish(batch, batch_id)
        if SNAPSHOT_EVERY and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            state = _newest_state(spark, ws, agg.schema, keys).select(*agg.columns)
            append_batch(state, f"{ws}/snapshots", batch_id)

    start(spark, each_batch(agg, handle).outputMode("update"), f"{ws}/checkpoint", keep_running)
    return _newest_state(spark, ws, agg.schema, keys)


def stream_sensor_average(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                          max_files: int | None = None) -> DataFrame:
    """Streaming per-second count, sum and mean of each sensor measure.

    No watermark: a late reading still updates its window, whatever its delay.
    """
    ws = workspace_dir(spark, "stream_sensor_average", tables_dir)
    src = read_table_stream(spark, tables_dir, "sensor_readings", max_files).dropDuplicates(["msg_id"])
    timed = (src.select("msg_id", parse_iso8601("timestamp").alias("ts"), *SENSOR_MEASURES)
             .where(F.col("ts").isNotNull()))
    long = unpivot_measures(timed, ["msg_id", "ts"], SENSOR_MEASURES)
    return _second_averages(spark, long, ws, "metric", keep_running)


def _second_averages(spark: SparkSession, values: DataFrame, ws: str, key: str, keep_running: bool) -> DataFrame:
    """Count, sum and mean of ``value`` per second of ``ts`` and ``key``; null values do not count."""
    agg = (values.where(F.col("value").isNotNull()).groupBy(tumbling_start("ts", 1).alias("window_start"), key)
           .agg(F.count("value").alias("n"), F.sum("value").alias("total"), F.max("msg_id").alias("msg_id")))
    result = _updated_windows(spark, agg, ws, ["window_start", key], keep_running)
    return result.select("window_start", key, "n", "total", (F.col("total") / F.col("n")).alias("mean"), "msg_id")


def stream_plug_average(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                        max_files: int | None = None) -> DataFrame:
    """Streaming per-second count, sum and mean of plug values per property; NaN does not count."""
    ws = workspace_dir(spark, "stream_plug_average", tables_dir)
    src = read_table_stream(spark, tables_dir, "plug_readings", max_files).dropDuplicates(["msg_id"])
    values = src.where(~F.isnan("value")).withColumn("ts", F.timestamp_seconds("epoch_s"))
    return _second_averages(spark, values, ws, "property", keep_running)


def stream_taxi_average(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                        max_files: int | None = None) -> DataFrame:
    """Streaming per-second count, sum and mean of eight trip measures by drop-off time."""
    ws = workspace_dir(spark, "stream_taxi_average", tables_dir)
    src = read_table_stream(spark, tables_dir, "taxi_trips", max_files).dropDuplicates(["msg_id"])
    return _second_averages(spark, taxi.measure_values(src), ws, "metric", keep_running)


def stream_windowed_correlation(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                                max_files: int | None = None) -> DataFrame:
    """Streaming correlation of temperature and humidity per second of event time."""
    ws = workspace_dir(spark, "stream_windowed_correlation", tables_dir)
    src = read_table_stream(spark, tables_dir, "sensor_readings", max_files).dropDuplicates(["msg_id"])
    return _updated_windows(spark, sensors.correlations(src), ws, ["window_start"], keep_running).select(
        "window_start", "n", "correlation")


def stream_taxi_grid_counts(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                            max_files: int | None = None) -> DataFrame:
    """Streaming trips per grid cell per minute of drop-off time."""
    ws = workspace_dir(spark, "stream_taxi_grid_counts", tables_dir)
    src = read_table_stream(spark, tables_dir, "taxi_trips", max_files).dropDuplicates(["msg_id"])
    agg = taxi.grid_counts(src)
    result = _updated_windows(spark, agg, ws, ["window_start", "grid_id"], keep_running)
    return result.select("window_start", "grid_id", "trips", "msg_id")


def stream_airspeed_means(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                          max_files: int | None = None) -> DataFrame:
    """Streaming mean air speed per 7-second window; each batch publishes the means
    of the windows it changed to the outbox (the newest mean per window wins)."""
    ws = workspace_dir(spark, "stream_airspeed_means", tables_dir)
    src = (read_table_stream(spark, tables_dir, "airspeed_readings", max_files).dropDuplicates(["msg_id"])
           .where(F.col("air_speed").isNotNull()))
    agg = airspeed.window_means(src).drop("mean_air_speed")

    def publish(batch: DataFrame, batch_id: int) -> None:
        append_batch(airspeed.mean_rows(batch), f"{ws}/outbox", batch_id)

    result = _updated_windows(spark, agg, ws, ["window_epoch_s"], keep_running, publish)
    return result.select(F.timestamp_seconds("window_epoch_s").alias("window_start"), "n",
                         (F.col("total") / F.col("n")).alias("mean_air_speed"), "msg_id")


WINDOWS = T.StructType([*[T.StructField(c, T.LongType()) for c in ("window_epoch_s", "n", "total", "msg_id")],
                        T.StructField("payload", T.StringType()), T.StructField("changed", T.BooleanType())])
OUTBOX = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kind", T.IntegerType()),
                       T.StructField("msg_id", T.LongType()), T.StructField("epoch_s", T.LongType()),
                       T.StructField("payload", T.StringType())])


def update_windows(readings: DataFrame, path: str, batch_id: int, block_s: int = 25_200) -> DataFrame:
    """Add a batch's readings to the stored windows; returns those whose published row changes.

    Windows lie in blocks of time, and only blocks with new readings are written again.
    """
    spark = readings.sparkSession

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("series", F.lit(0)).withColumn("block", F.expr(f"floor(window_epoch_s / {block_s})"))

    new = placed(airspeed.window_means(readings).drop("mean_air_speed"))
    held, touched = contents(spark, path, before=batch_id), touched_blocks(new)
    if not touched:
        return spark.createDataFrame([], WINDOWS)
    before = read_blocks(spark, path, WINDOWS, held, touched).drop("changed").withColumnRenamed("payload", "published")
    sums = (placed(before).unionByName(new.withColumn("published", F.lit(None).cast("string")))
            .groupBy("series", "block", "window_epoch_s")
            .agg(*[F.sum(c).alias(c) for c in ("n", "total")], F.max("published").alias("published"),
                 F.max("msg_id").alias("msg_id"),
                 F.max(F.when(F.col("published").isNotNull(), F.col("msg_id"))).alias("published_id")))
    payload = airspeed.mean_payload()
    changed = ~(payload.eqNullSafe(F.col("published")) & F.col("msg_id").eqNullSafe(F.col("published_id")))
    state = sums.withColumn("payload", payload).withColumn("changed", changed)
    held = replace_blocks(state.select(*WINDOWS.fieldNames(), "series", "block"), path, batch_id, held)
    return read_blocks(spark, path, WINDOWS, held, touched).where("changed")


def stream_airspeed_monitor(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                            max_files: int | None = None) -> DataFrame:
    """The air-speed monitor as one stream: one read feeds single readings and window means.

    Every reading goes to the outbox once; a window's row goes there when it first has one and
    again whenever a later reading changes it. The result holds each window's newest row.
    """
    ws = workspace_dir(spark, "stream_airspeed_monitor", tables_dir)
    src = read_table_stream(spark, tables_dir, "airspeed_readings", max_files).where(F.col("air_speed").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        means = airspeed.mean_rows(update_windows(batch, f"{ws}/windows", batch_id))
        append_batch(airspeed.single_rows(batch).unionByName(means), f"{ws}/outbox", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    single = read_batches(spark, f"{ws}/outbox", OUTBOX).where("kind = 1").drop("batch_id")
    return single.unionByName(airspeed.mean_rows(read_merged(spark, f"{ws}/windows", WINDOWS)))


# ----------------------------------------------------------------- taxi

TAX_INPUTS = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("taxi_id", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ["mta_tax", "tolls_amount", "total_amount"]]])


def stream_running_tax(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                       max_files: int | None = None) -> DataFrame:
    """Streaming running totals of MTA tax and tolls in id order, whatever order trips arrive in."""
    ws = workspace_dir(spark, "stream_running_tax", tables_dir)
    src = read_table_stream(spark, tables_dir, "taxi_trips", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.select(*TAX_INPUTS.fieldNames()), f"{ws}/trips", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    return taxi.running_tax_rows(read_batches(spark, f"{ws}/trips", TAX_INPUTS))


CELL_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("grid_id", T.IntegerType()),
    T.StructField("trips", T.LongType()), T.StructField("msg_id", T.LongType())])
ALERTS = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("taxi_id", T.StringType()),
                       T.StructField("tax_rate", T.DoubleType())])


def stream_taxi_tolls(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                      max_files: int | None = None) -> DataFrame:
    """The taxi application as one stream: one read feeds alerts, running tax and
    per-batch partial cell counts; the cell branch merges the partials, so a late
    trip still counts in its minute."""
    ws = workspace_dir(spark, "stream_taxi_tolls", tables_dir)
    src = read_table_stream(spark, tables_dir, "taxi_trips", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        trips = taxi.lowercase_trips(batch)
        append_batch(taxi.alerts(trips), f"{ws}/alerts", batch_id)
        append_batch(trips.select(*TAX_INPUTS.fieldNames()), f"{ws}/trips", batch_id)
        append_batch(taxi.grid_counts(trips), f"{ws}/cell_partials", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    alert = read_batches(spark, f"{ws}/alerts", ALERTS).drop("batch_id")
    tax = taxi.running_tax_rows(read_batches(spark, f"{ws}/trips", TAX_INPUTS)).drop("running_tolls")
    cells = (read_batches(spark, f"{ws}/cell_partials", CELL_PARTIALS)
             .groupBy("window_start", "grid_id")
             .agg(F.sum("trips").alias("trips"), F.max("msg_id").alias("msg_id")))
    merged = (alert.withColumn("branch", F.lit("alert"))
              .unionByName(tax.withColumn("branch", F.lit("tax")), allowMissingColumns=True)
              .unionByName(cells.withColumn("branch", F.lit("cell")), allowMissingColumns=True))
    return merged.select(*taxi.TOLLS_COLUMNS)


# ----------------------------------------------------------------- forecasting applications

ACKS = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("action", T.StringType())])


def stream_plug_forecasts(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                          max_files: int | None = None) -> DataFrame:
    """Ten-step forecasts of plug values per property over all valid readings streamed so far."""
    ws = workspace_dir(spark, "stream_plug_forecasts", tables_dir)
    src = read_table_stream(spark, tables_dir, "plug_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        update_forecasts(batch.where(plug_is_valid()), batch_id, ws, ["property"], ["value"])

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    return read_merged(spark, f"{ws}/forecasts", forecast_schema(["property"], False))


def stream_forecast_store_plugs(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                                max_files: int | None = None) -> DataFrame:
    """The plug forecast-and-store application as one stream.

    A single read feeds the forecasts, the insert table, the change log and the
    acknowledgements, all of them in every micro-batch.
    """
    ws = workspace_dir(spark, "stream_forecast_store_plugs", tables_dir)
    store = read_table(spark, tables_dir, "plug_store")
    src = read_table_stream(spark, tables_dir, "plug_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(plug_is_valid())
        update_forecasts(valid, batch_id, ws, ["property"], ["value"])
        append_batch(plugs.plug_insert_rows(valid), f"{ws}/inserts", batch_id)
        append_batch(plugs.plug_update_rows(valid, store), f"{ws}/change_log", batch_id)
        append_batch(sensors.route_acknowledgements(valid), f"{ws}/acks", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    return read_batches(spark, f"{ws}/acks", ACKS).drop("batch_id")


def stream_forecast_store_sensors(spark: SparkSession, tables_dir: str, keep_running: bool = False,
                                  max_files: int | None = None) -> DataFrame:
    """The city-sensor forecast-and-store application as one stream, like the one of plugs."""
    ws = workspace_dir(spark, "stream_forecast_store_sensors", tables_dir)
    store = read_table(spark, tables_dir, "sensor_store")
    src = read_table_stream(spark, tables_dir, "sensor_readings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = sensors.lowercase_text(sensors.with_event_time(batch)).where(sensor_is_valid())
        update_forecasts(valid, batch_id, ws, [], SENSOR_MEASURES)
        append_batch(sensors.insert_rows(valid, "event_time"), f"{ws}/inserts", batch_id)
        append_batch(sensors.update_rows(valid, store), f"{ws}/change_log", batch_id)
        append_batch(sensors.route_acknowledgements(valid), f"{ws}/acks", batch_id)

    start(spark, each_batch(src, handle, seen=f"{ws}/seen"), f"{ws}/checkpoint", keep_running)
    return read_batches(spark, f"{ws}/acks", ACKS).drop("batch_id")
