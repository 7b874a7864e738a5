"""Order-dependent numbering and running totals that scale past one task.

A plain ``row_number()`` or running ``sum()`` over one ordered window puts a
whole series (one file, one device, or the global order) into a single task.
These operators cut the order into blocks, number or sum inside each
``(partition, block)`` window, and add the totals of all earlier blocks from a
small per-block table (one row per block, so its size is rows / block size).

The big side is shuffled once, by ``(partition, block)``, and joined back to
the per-block table on that same key, so the join reuses that partitioning
and only the small table moves again. The key is one struct: it is never null
itself, so plain equality also matches groups whose key is null. The per-block sizes or totals are a
map-side partial aggregate of the input; an expensive input should therefore
be materialized first (see :func:`sensorium.session.materialize`), since it
is read by both branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorium.session import stored

#: Rows per block. A block is sorted inside one task; this many rows sort in memory
#: or spill gracefully, and the per-block table stays tiny at any scale.
DEFAULT_BLOCK_ROWS = 100_000

#: Rows of one partition that ``monotonically_increasing_id`` can number.
_PARTITION_ROWS = 1 << 33


def block_of(order_value: Column | str, block_rows: int = DEFAULT_BLOCK_ROWS) -> Column:
    """Block number of an integral order value: ``floor(value / block_rows)``."""
    order_value = F.col(order_value) if isinstance(order_value, str) else order_value
    return F.floor(order_value / F.lit(block_rows)).cast("bigint")


def _with_key(df: DataFrame, partition_by: list[str], block: Column) -> DataFrame:
    return df.withColumn("_ord_key", F.struct(*partition_by, block.alias("_ord_blk")))


def _earlier_blocks(partition_by: list[str]) -> WindowSpec:
    key = F.col("_ord_key")
    return (Window.partitionBy(*[key.getField(k) for k in partition_by]).orderBy(key.getField("_ord_blk"))
            .rowsBetween(Window.unboundedPreceding, -1))


def sequence_number(df: DataFrame, partition_by: list[str], order_by: list[str],
                    block: Column, name: str) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... in ``order_by`` order within each ``partition_by`` group.

    ``block`` must be a non-decreasing function of the order (for example
    :func:`block_of` the leading order column); the combined order must be
    unique within a group. Numbers are dense and do not depend on partitioning.
    """
    d = _with_key(df, partition_by, block)
    ranked = d.withColumn("_ord_r", F.row_number().over(Window.partitionBy("_ord_key").orderBy(*order_by)))
    # Block sizes come from a map-side partial count, not from the ranked rows,
    # so this branch moves one small row per block and task.
    sizes = d.groupBy("_ord_key").agg(F.count(F.lit(1)).alias("_ord_n"))
    before = _earlier_blocks(partition_by)
    offsets = sizes.select("_ord_key", F.coalesce(F.sum("_ord_n").over(before), F.lit(0)).alias("_ord_off"))
    out = ranked.join(offsets, "_ord_key")
    numbered = out.withColumn(name, (F.col("_ord_r") + F.col("_ord_off")).cast("bigint"))
    return numbered.drop("_ord_key", "_ord_r", "_ord_off")


def running_sums(df: DataFrame, partition_by: list[str], order_by: list[str],
                 block: Column, sums: dict[str, Column]) -> DataFrame:
    """Add running totals ``name = sum(expr)`` over all rows up to and including this one.

    Rows are ordered by ``order_by`` (unique within a group) inside each
    ``partition_by`` group; ``block`` is as for :func:`sequence_number`. Sums of
    DECIMAL expressions are exact.
    """
    d = _with_key(df, partition_by, block)
    for name, expr in sums.items():
        d = d.withColumn(f"_ord_v_{name}", expr)
    upto = Window.partitionBy("_ord_key").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = d
    for name in sums:
        ranked = ranked.withColumn(f"_ord_in_{name}", F.coalesce(F.sum(f"_ord_v_{name}").over(upto),
                                                             F.lit(0).cast(d.schema[f"_ord_v_{name}"].dataType)))
    totals = d.groupBy("_ord_key").agg(*[F.sum(f"_ord_v_{n}").alias(f"_ord_t_{n}") for n in sums])
    before = _earlier_blocks(partition_by)
    offsets = totals.select("_ord_key", *[
        F.coalesce(F.sum(f"_ord_t_{n}").over(before),
                   F.lit(0).cast(totals.schema[f"_ord_t_{n}"].dataType)).alias(f"_ord_off_{n}")
        for n in sums])
    out = ranked.join(offsets, "_ord_key")
    for name in sums:
        out = out.withColumn(name, (F.col(f"_ord_in_{name}") + F.col(f"_ord_off_{name}"))
                             .cast(d.schema[f"_ord_v_{name}"].dataType))
    drop = ["_ord_key"] + [f"_ord_{p}_{n}" for n in sums for p in ("v", "in", "off")]
    return out.drop(*drop)


def numbered(df: DataFrame, order: list[str | Column], name: str) -> DataFrame:
    """Store ``df`` sorted by ``order`` and number its rows 0, 1, 2, ... in the column ``name``.

    Rows are dealt out by ranges of the order, so no task sees them all; the row
    counts of earlier ranges (one figure per range) shift each range's own numbers.
    """
    local = f"_{name}_at"
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn(local, F.monotonically_increasing_id()))
    part = F.expr(f"{local} div {_PARTITION_ROWS}")
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    return (rows.withColumn("_part", part).join(F.broadcast(shifts), "_part")
            .withColumn(name, F.col("_shift") + F.col(local) % _PARTITION_ROWS)
            .drop("_part", "_shift", local))
