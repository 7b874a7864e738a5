"""Raw CSV lines: headers, message framing, numbering and previews.

Raw files arrive as a table of physical lines ``(file, line_no, line)``. Line 1
of each file is its header. A *message* is any later line that is not empty
once one trailing carriage return is removed; junk, comments and repeated
headers are messages like any other. A message's ``msg_id`` is its rank
1, 2, 3, ... among its file's messages by line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.text import split_fields, strip_cr
from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, sequence_number


def kind_of_file(file_col: str = "file"):
    """The kind of a raw file: the name of the folder that holds it (sys, plug, taxi)."""
    return F.regexp_extract(F.col(file_col), r"([^/]+)/[^/]*$", 1)


def message_lines(lines: DataFrame) -> DataFrame:
    """Lines that are messages, with ``kind`` and ``payload`` (no numbering yet)."""
    payload = strip_cr("line")
    return (lines.where((F.col("line_no") > 1) & (payload != ""))
            .select("file", "line_no", kind_of_file().alias("kind"), payload.alias("payload")))


def frame_messages(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Messages of every file: ``file, kind, line_no, msg_id, payload, fields``.

    Numbering is per file and dense; it is computed in blocks of line numbers,
    so a file holding most of the data is still numbered by many tasks.
    """
    msgs = message_lines(lines)
    numbered = sequence_number(msgs, ["file"], ["line_no"], block_of("line_no", block_rows), "msg_id")
    return numbered.withColumn("fields", split_fields("payload"))


def assign_message_ids(lines: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``file, line_no, msg_id`` for every message."""
    msgs = message_lines(lines).select("file", "line_no")
    return sequence_number(msgs, ["file"], ["line_no"], block_of("line_no", block_rows), "msg_id")


def read_csv_header(lines: DataFrame) -> DataFrame:
    """Column names of every file: line 1 split at commas, pieces kept as written."""
    return (lines.where(F.col("line_no") == 1)
            .select("file", split_fields(strip_cr("line")).alias("columns")))


def read_raw_lines(lines: DataFrame, max_lines: int = 5000) -> DataFrame:
    """Every physical line, header and blanks included, up to ``max_lines`` per file.

    The stop after ``max_lines`` is the line source's own limit; it is a filter
    on the line number, pushed down to the scan.
    """
    return lines.where(F.col("line_no") <= max_lines).select("file", "line_no", "line")


def batch_preview(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` messages of each file: ``file, msg_id, payload``.

    ``row_number() <= n`` lets Spark insert a per-group limit before the
    shuffle, so each task forwards at most ``n`` rows per file.
    """
    msgs = message_lines(lines)
    rank = F.row_number().over(Window.partitionBy("file").orderBy("line_no"))
    return (msgs.withColumn("msg_id", rank.cast("bigint"))
            .where(F.col("msg_id") <= n)
            .select("file", "msg_id", "payload"))
