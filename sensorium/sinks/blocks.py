"""Tables that are merged in place, one block at a time.

Each row belongs to a block, named by a small ``series`` number and a ``block`` number. A
change writes the new rows of the blocks that it touches, and then a list that says
which version of every block counts. Readers follow the last complete list, so they see
a change as a whole or not at all, and a broken-off run leaves the table as it was.
Writing the same version again replaces it.

The list has one row per block and passes through the driver. Files of earlier versions
are left for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorium.sinks.files import append_batch, latest_batch, read_batch

Key = tuple[int, int]
#: Version that holds each block, and its number of rows.
Contents = dict[Key, tuple[int, int]]

#: Blocks that one task writes, about.
TASK_BLOCKS = 4

_KEY = T.StructType([T.StructField("series", T.IntegerType()), T.StructField("block", T.LongType())])
_CONTENTS = T.StructType([*_KEY.fields, T.StructField("version", T.LongType()), T.StructField("rows", T.LongType())])


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    return latest_batch(spark, f"{path}/contents", before)


def contents(spark: SparkSession, path: str, before: int | None = None) -> Contents:
    """The blocks of the newest version of the table (below ``before`` when given)."""
    rows = read_batch(spark, f"{path}/contents", latest_version(spark, path, before), _CONTENTS)
    return {(r.series, r.block): (r.version, r.rows) for r in rows.collect()}


def read_blocks(spark: SparkSession, path: str, schema: T.StructType, held: Contents,
                keys: Iterable[Key] | None = None) -> DataFrame:
    """Rows of all blocks in ``held``, or of those among ``keys``."""
    chosen = held if keys is None else [key for key in keys if key in held]
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[
        f"{path}/rows/version={held[key][0]}/series={key[0]}/block={key[1]}" for key in chosen])


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The whole table as it stands."""
    return read_blocks(spark, path, schema, contents(spark, path))


def touched_blocks(rows: DataFrame) -> set[Key]:
    return {(r.series, r.block) for r in rows.select("series", "block").distinct().collect()}


def by_block(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal out ``rows`` of so many ``blocks``: each block in one task, and a few blocks in each."""
    return rows.repartition(max(ceil(blocks / TASK_BLOCKS), 1), "series", "block")


def replace_blocks(rows: DataFrame, path: str, version: int, held: Contents, dealt: bool = False) -> Contents:
    """Make ``rows`` (with ``series`` and ``block``) the new rows of their blocks, in one step.

    ``held`` is the table so far; its other blocks stay. Rows that are ``dealt`` out by block
    already are written where they are. Returns the new contents.
    """
    spark = rows.sparkSession
    out = f"{path}/rows/version={version}"
    (rows if dealt else rows.repartition("series", "block")).write.mode("overwrite").partitionBy("series", "block").parquet(out)
    spark.catalog.refreshByPath(out)
    written = spark.read.schema(_KEY).parquet(out).groupBy("series", "block").count().collect()
    held = held | {(r.series, r.block): (version, r["count"]) for r in written}
    listed = spark.createDataFrame([(*key, *value) for key, value in held.items()], _CONTENTS).coalesce(1)
    append_batch(listed, f"{path}/contents", version)
    return held


def neighbours(held: Contents, keys: Iterable[Key], rows: int, step: int) -> dict[Key, list[Key]]:
    """For each of ``keys`` the blocks after (``step`` 1) or before it (-1) in its series, as many as hold ``rows`` rows."""
    series: dict[int, list[int]] = {}
    for number, block in sorted(held):
        series.setdefault(number, []).append(block)
    at = {(number, block): i for number, blocks in series.items() for i, block in enumerate(blocks)}
    found: dict[Key, list[Key]] = {}
    for number, block in keys:
        near = found[number, block] = []
        i, seen = at[number, block] + step, 0
        while seen < rows and 0 <= i < len(series[number]):
            near.append((number, series[number][i]))
            seen, i = seen + held[near[-1]][1], i + step
    return found
