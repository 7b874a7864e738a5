"""Steps that several text jobs share: broadcasts of checked size, connected groups."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.session import stored
from sensorium.sources.tables import read_table

#: Rows of up to two 64-bit columns that may be sent to every executor: about 32 MB.
BROADCAST_ROWS = 2_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows; else Spark picks the join.

    For narrow stored tables that a join would otherwise shuffle whole texts for.
    """
    return F.broadcast(df) if df.count() <= rows else df


def with_least(links: DataFrame) -> DataFrame:
    """Add ``least``, the smallest ``b`` of each ``a``, to the stored table ``links``.

    Minima are taken before anything moves, and a skewed join splits the rows of a
    frequent ``a``, which a window would put into one task.
    """
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every id in ``links`` (columns ``a`` and ``b``, never null).

    Returns ``id`` and ``root``. Two steps alternate until neither changes a link: a
    link to a larger id moves to the smallest neighbour of its smaller end, then all
    smaller neighbours of an id are linked to the smallest of them. Every link
    becomes exactly one, so the table never grows, and it ends as a star around each
    group's smallest id after a few rounds (logarithmic in the longest chain).
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moved = stored(with_least(both).where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"), F.expr("least < a").alias("moved")))
        edges = stored(with_least(moved).select(
            F.expr("if(b = least, a, b)").alias("a"), F.col("least").alias("b"), F.expr("moved OR b <> least").alias("moved")))
        if edges.where("moved").isEmpty():
            break
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return stored(stars.unionByName(stars.select(F.col("root").alias("id"), "root")).distinct())


def in_order(turns: DataFrame) -> DataFrame:
    """Turns of conversations by number, role and text, nulls first, each conversation in one partition.

    Null roles and texts become empty. Sorting spills to disk, and readers take the rows as a stream.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def record_batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)
