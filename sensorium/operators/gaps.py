"""Filling gaps in irregular series from the good values around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.operators.ordering import block_of
from sensorium.session import stored

#: Length of a block of time, in the unit of the time column (microseconds: ten minutes).
BLOCK_LENGTH = 600_000_000


def _on_line(at: Column, before: Column, after: Column) -> Column:
    """Value at ``at`` on the line through two points; the point itself if both are at that time."""
    span = after["at"] - before["at"]
    share = F.try_divide((at - before["at"]).cast("double"), span.cast("double"))
    return F.when(span == 0, before["value"]).otherwise(before["value"] + (after["value"] - before["value"]) * share)


def fill_between(rows: DataFrame, keys: list[str], at: str, measures: list[str],
                 block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Replace NULL measures by linear interpolation between the nearest values of the same series.

    Each series (``keys``) is ordered by the integer time ``at``. A NULL takes the value at
    its time on the line from the nearest value at or before it to the nearest one at or
    after it, and stays NULL where either side has none. Values at equal times count as
    their mean. Other columns are kept.

    A series is cut into blocks of time. Nearest values are looked up inside a block; its
    first and last values, one row per block, carry over to blocks without any. So a
    busy series is as many tasks as it has blocks, however long its gaps are.
    """
    key = F.struct(*keys, block_of(at, block_length).alias("_block"))
    d = rows.withColumn("_key", key)
    block = Window.partitionBy("_key")
    same_time = block.orderBy(at).rangeBetween(0, 0)
    d = d.select("*", *[F.avg(m).over(same_time).alias(f"_mean_{m}") for m in measures])
    for side, order in (("before", F.col(at).asc()), ("after", F.col(at).desc())):
        upto = block.orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        d = d.select("*", *[
            F.last(F.when(F.col(f"_mean_{m}").isNotNull(), F.struct(F.col(at).alias("at"), F.col(f"_mean_{m}").alias("value"))),
                   ignorenulls=True).over(upto).alias(f"_{side}_{m}") for m in measures])
    d = stored(d.drop(*[f"_mean_{m}" for m in measures]))

    ends = d.groupBy("_key").agg(*[F.min(f"_after_{m}").alias(f"_first_{m}") for m in measures],
                                 *[F.max(f"_before_{m}").alias(f"_last_{m}") for m in measures])
    series = Window.partitionBy(*[F.col("_key").getField(k) for k in keys])
    number = F.col("_key").getField("_block")
    earlier = series.orderBy(number.asc()).rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(number.desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", *[F.last(f"_last_{m}", ignorenulls=True).over(earlier).alias(f"_past_{m}") for m in measures],
                          *[F.last(f"_first_{m}", ignorenulls=True).over(later).alias(f"_next_{m}") for m in measures])

    def filled(m: str) -> Column:
        before, after = F.coalesce(f"_before_{m}", f"_past_{m}"), F.coalesce(f"_after_{m}", f"_next_{m}")
        return F.coalesce(F.col(m), _on_line(F.col(at), before, after))

    return d.join(carried, "_key").select(*[filled(c).alias(c) if c in measures else c for c in rows.columns])
