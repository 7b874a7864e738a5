"""Forecasts that follow a stream.

Valid readings are kept in blocks of message ids. A micro-batch, however late its
readings, changes the means and forecasts of the blocks that it touches, and those of
the few rows after them, whose windows reach back. Only these blocks are fitted again,
and their forecasts replace the old ones, so the table always equals what a batch job
over all readings so far would give.

A block is fitted and written by one task, from its readings and copies of the last few
before it. Only readings move between tasks, never the many forecasts made from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.operators.ordering import block_of
from sensorium.operators.series import bucket_of, bucket_series, forecasts_in_blocks
from sensorium.sinks.blocks import Key, by_block, contents, neighbours, read_blocks, replace_blocks, touched_blocks

#: Message ids per block, a multiple of the bucket size.
BLOCK_IDS = 20_000
#: Points that a forecast is fitted to.
WINDOW = 10


def forecast_schema(keys: list[str], several: bool) -> T.StructType:
    """Columns of the table ``forecasts``; ``metric`` only with several measures."""
    fields = [*[T.StructField(k, T.IntegerType()) for k in keys], T.StructField("msg_id", T.LongType()),
              T.StructField("is_interpolated", T.BooleanType()), *[T.StructField("metric", T.StringType())] * several,
              T.StructField("step", T.IntegerType()), T.StructField("forecast", T.DoubleType())]
    return T.StructType(fields)


def update_forecasts(valid: DataFrame, batch_id: int, ws: str, keys: list[str], measures: list[str],
                     block_ids: int = BLOCK_IDS) -> None:
    """Take the valid readings of a micro-batch into the tables ``readings`` and ``forecasts`` under ``ws``.

    ``keys`` is empty for one series over all readings, or names the integer column that parts them.
    """
    spark = valid.sparkSession
    series: Column = F.col(keys[0]).cast("int") if keys else F.lit(0)
    fields = [*[T.StructField(k, T.IntegerType()) for k in keys], T.StructField("msg_id", T.LongType()),
              *[T.StructField(m, T.DoubleType()) for m in measures]]
    schema = T.StructType(fields)
    stored = T.StructType([*fields, T.StructField("buckets_after", T.IntegerType())])

    def placed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("series", series).withColumn("block", block_of("msg_id", block_ids))

    new = placed(valid.select(*schema.fieldNames()))
    touched = touched_blocks(new)
    if not touched:
        return
    held = contents(spark, f"{ws}/readings", before=batch_id)
    merged = by_block(placed(read_blocks(spark, f"{ws}/readings", schema, held, touched)).unionByName(new), len(touched))
    last_first = Window.partitionBy("series", "block").orderBy(bucket_of("msg_id").desc())
    merged = merged.withColumn("buckets_after", F.dense_rank().over(last_first) - 1)
    held = replace_blocks(merged, f"{ws}/readings", batch_id, held, dealt=True)

    changed = touched.union(*neighbours(held, touched, WINDOW - 1, 1).values())
    before = neighbours(held, changed, WINDOW - 1, -1)
    points = bucket_series(by_block(
        placed(read_blocks(spark, f"{ws}/readings", schema, held, changed)).withColumn("context", F.lit(False))
        .unionByName(_tails(placed(read_blocks(spark, f"{ws}/readings", stored, held, {b for near in before.values() for b in near})),
                            before)), len(changed)).withColumn("bucket", bucket_of("msg_id")),
        ["series", "block", *keys, "context"], measures)
    fitted = forecasts_in_blocks(points, ["series", "block"], ["bucket", "is_interpolated", "msg_id"], measures,
                                 [*keys, "msg_id", "is_interpolated"], "context", window=WINDOW)
    columns = forecast_schema(keys, len(measures) > 1).fieldNames()
    replace_blocks(fitted.select(*columns, "series", "block"), f"{ws}/forecasts", batch_id,
                   contents(spark, f"{ws}/forecasts", before=batch_id), dealt=True)


def _tails(rows: DataFrame, before: dict[Key, list[Key]]) -> DataFrame:
    """Copies of the last readings of blocks for the blocks that they come ``before``.

    A bucket gives a reading or more, so as many buckets as a window reaches back are enough.
    """
    pairs = [(*source, key[1]) for key, near in before.items() for source in near]
    followers = rows.sparkSession.createDataFrame(pairs, "series int, block bigint, follower bigint")
    return (rows.where(F.coalesce("buckets_after", F.lit(0)) < WINDOW - 1).drop("buckets_after")
            .join(F.broadcast(followers), ["series", "block"]).drop("block").withColumnRenamed("follower", "block")
            .withColumn("context", F.lit(True)))
