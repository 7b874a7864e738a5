"""Device stores: the newest reading of each key, merged in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorium.session import stored
from sensorium.sinks.blocks import contents, latest_version, read_blocks, replace_blocks, touched_blocks

#: Blocks that the keys of a store are dealt out to.
STORE_BLOCKS = 16


def merge_newest(newest: DataFrame, store: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key of either side, from the newer of the two rows.

    ``newest`` has one reading per key with its time ``at``, ``msg_id`` and ``values``; ``store`` has
    ``at`` and ``source_msg_id``, the reading that wrote the row, NULL for none. A reading wins
    over a row that is not newer. ``changed`` tells whether it did and was not the one stored.
    """
    new = newest.select(*keys, F.struct("at", "msg_id", *values).alias("n"))
    old = store.select(*keys, F.struct("at", F.col("source_msg_id").alias("msg_id"), *values).alias("o"))
    first = F.coalesce(F.col("o.msg_id"), F.lit(-(1 << 63)))
    wins = F.col("n").isNotNull() & (F.col("o").isNull() | (F.col("n.at") > F.col("o.at"))
                                     | ((F.col("n.at") == F.col("o.at")) & (F.col("n.msg_id") >= first)))
    return (new.join(old, keys, "full_outer")
            .select(*keys, F.when(wins, F.col("n")).otherwise(F.col("o")).alias("r"),
                    (wins & ~F.col("n.msg_id").eqNullSafe(F.col("o.msg_id"))).alias("changed"))
            .select(*keys, "r.at", *[f"r.{v}" for v in values], F.col("r.msg_id").alias("source_msg_id"), "changed"))


def upsert_newest(newest: DataFrame, original: DataFrame, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Merge readings into the store at ``path``, which starts as a copy of ``original``; returns the store.

    Only blocks of keys with a newer reading are read and written again. Without any, no
    version is added.
    """
    spark = newest.sparkSession
    held, last = contents(spark, path), latest_version(spark, path)
    own = original.select(*keys, "at", *values, F.lit(None).cast("bigint").alias("source_msg_id"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in own.schema.fields])

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.withColumn("series", F.lit(0))
                .withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(STORE_BLOCKS)).cast("bigint")))

    if held:
        newest = stored(newest)
        own = read_blocks(spark, path, schema, held, touched_blocks(placed(newest)))
    merged = stored(placed(merge_newest(newest, own, keys, values)))
    if held:
        changed = merged.where("changed").select("series", "block").distinct()
        merged = merged.join(changed, ["series", "block"], "left_semi")
    if not held or not merged.isEmpty():
        held = replace_blocks(merged.select(*schema.fieldNames(), "series", "block"), path,
                              0 if last is None else last + 1, held)
    return read_blocks(spark, path, schema, held)
