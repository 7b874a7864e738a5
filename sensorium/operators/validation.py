"""Range validation of readings, with quarantine of the rows that fail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.schemas import PLUG_BOUNDS, SENSOR_BOUNDS_POSITIONAL


def within(column: str, lo: float, hi: float) -> Column:
    """Inclusive range test that is false, never NULL, for NULL and NaN values."""
    return F.coalesce(F.col(column).between(F.lit(lo), F.lit(hi)) & ~F.isnan(column),
                      F.lit(False))


def sensor_is_valid(bounds: dict[str, tuple[float, float]] = SENSOR_BOUNDS_POSITIONAL) -> Column:
    """True when every bounded sensor column lies in its range."""
    return reduce(lambda a, b: a & b, [within(c, lo, hi) for c, (lo, hi) in bounds.items()])


def plug_is_valid(bounds: dict[int, tuple[float, float]] = PLUG_BOUNDS) -> Column:
    """True for a known property whose value lies in that property's range."""
    tests = [(F.col("property") == p) & within("value", lo, hi) for p, (lo, hi) in bounds.items()]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def split_valid(df: DataFrame, is_valid: Column) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` rows of ``df``; every row lands in exactly one of them."""
    flagged = df.withColumn("_valid", is_valid)
    valid = flagged.where(F.col("_valid")).drop("_valid")
    invalid = flagged.where(~F.col("_valid")).drop("_valid")
    return valid, invalid
