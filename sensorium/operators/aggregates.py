"""Windowed and keyed aggregations.

All of them are ``groupBy().agg()`` with built-in aggregate functions, so Spark
aggregates partially on the map side and only per-group partial results cross
the shuffle; a hot key or window costs one partial row per task, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tumbling_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` that holds ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def unpivot_measures(df: DataFrame, ids: list[str], measures: list[str],
                     metric: str = "metric", value: str = "value") -> DataFrame:
    """One ``(metric, value)`` row per measure of each row; NULL values give no row."""
    return (df.unpivot(ids, measures, metric, value)
            .where(F.col(value).isNotNull()))


def windowed_average(df: DataFrame, ts: str, seconds: int, keys: list[str],
                     value: str = "value", id_col: str = "msg_id", skip_nan: bool = False) -> DataFrame:
    """Per tumbling window and key: ``n``, ``total``, ``mean`` and the largest id.

    Only non-NULL values count (with ``skip_nan`` also only non-NaN ones); a
    group without any gives no row.
    """
    counted = df.where(F.col(value).isNotNull())
    if skip_nan:
        counted = counted.where(~F.isnan(value))
    return (counted
            .groupBy(tumbling_start(ts, seconds).alias("window_start"), *keys)
            .agg(F.count(value).alias("n"),
                 F.sum(value).alias("total"),
                 F.max(id_col).alias(id_col))
            .select("window_start", *keys, "n", "total",
                    (F.col("total") / F.col("n")).alias("mean"), id_col))


def population_correlation(x: str, y: str) -> Column:
    """Pearson correlation as population covariance over both population deviations.

    NULL when fewer than two points or either deviation is zero; never an error.
    """
    denom = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when((F.count(F.lit(1)) >= 2) & (denom != 0), F.covar_pop(x, y) / denom)
