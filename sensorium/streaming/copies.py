"""Dropping repeated deliveries from a stream, however late they come.

Message ids are a counter, so the ids that a stream has seen are kept as bitmaps: one
bit for each id, and none is ever forgotten. A micro-batch reads and rewrites only the
bitmaps around its own ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.sinks.blocks import contents, read_blocks, replace_blocks, touched_blocks

#: Bits of one bitmap, as Spark's bitmap functions make them, and bitmaps per stored block.
BITS, BITMAPS = 32_768, 64

_SEEN = T.StructType([T.StructField("bitmap", T.LongType()), T.StructField("seen", T.BinaryType())])


def _placed(rows: DataFrame) -> DataFrame:
    return rows.withColumn("series", F.lit(0)).withColumn("block", F.floor(F.col("bitmap") / BITMAPS))


def _bitmap(msg_id: str = "msg_id") -> Column:
    return F.floor(F.col(msg_id) / BITS)


def new_messages(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """One row of each message in ``batch`` that no earlier batch had; ``path`` holds the ids seen so far.

    Rows are dealt out by bitmap before copies are dropped: gathering the distinct rows of a large
    file in the task that reads it would take memory for all of them.
    """
    held = contents(batch.sparkSession, path, before=batch_id)
    around = touched_blocks(_placed(batch.select(_bitmap().alias("bitmap")))) if held else ()
    seen = read_blocks(batch.sparkSession, path, _SEEN, held, around)
    at = F.pmod("msg_id", F.lit(BITS)).cast("int")
    byte = F.conv(F.hex(F.substring("seen", F.floor(at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    bit = F.call_function("getbit", byte, F.pmod(at, F.lit(8)))
    copy = F.row_number().over(Window.partitionBy("bitmap", "msg_id").orderBy("msg_id"))
    return (batch.withColumn("bitmap", _bitmap()).repartition("bitmap").withColumn("copy", copy).where("copy = 1")
            .join(seen, "bitmap", "left").where(F.coalesce(bit, F.lit(0)) == 0).select(*batch.columns))


def remember(messages: DataFrame, path: str, batch_id: int) -> None:
    """Add the ids of a batch's new messages to those seen so far."""
    new = _placed(messages.groupBy(_bitmap().alias("bitmap"))
                  .agg(F.bitmap_construct_agg(F.pmod("msg_id", F.lit(BITS))).alias("seen")))
    touched = touched_blocks(new)
    if not touched:
        return
    held = contents(messages.sparkSession, path, before=batch_id)
    before = _placed(read_blocks(messages.sparkSession, path, _SEEN, held, touched))
    merged = before.unionByName(new).groupBy("series", "block", "bitmap").agg(F.bitmap_or_agg("seen").alias("seen"))
    replace_blocks(merged, path, batch_id, held)
