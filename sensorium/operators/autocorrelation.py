"""Circular autocorrelation of long series by a distributed four-step FFT.

For a series ``x[0..n-1]`` the circular autocorrelation is
``ac[j] = sum_i x[i] * x[(i - j) mod n]`` for every lag ``j``. Summing all
pairs is quadratic, so instead:

1. zero-pad the series to ``m = 2^L >= 2n - 1`` and take its DFT ``X``;
2. the DFT of the power spectrum ``|X|^2`` (real and even) divided by ``m`` is
   the linear autocorrelation ``r[j] = sum_t x[t] * x[t + j]``;
3. the circular lags fold the linear ones: ``ac[j] = r[j] + r[n - j]``.

No series is ever gathered: each DFT of length ``m = n1 * n2`` is computed in four
steps: ``n2`` DFTs of length ``n1`` (one for each ``t mod n2``), a twiddle
multiplication, then ``n1`` DFTs of length ``n2`` (one for each ``k1``). A grouped
task transforms as many of them together, as the rows of a matrix, as fit into
:data:`GROUP_POINTS` points. Results are integers; if the floating-point error
comes near one half, the job fails instead of returning a wrong one.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.operators.ordering import numbered
from sensorium.session import stored

# The grouped transforms below run in Python workers; shipping this module's
# functions by value lets workers run them without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY = "_key"

#: Points that one grouped task transforms together, unless one transform is longer.
GROUP_POINTS = 1 << 12


def _plan_sizes(lengths: DataFrame) -> DataFrame:
    """Per series: ``n``, padded length ``m = n1 * n2`` (powers of two, m >= 2n - 1)."""
    log_m = F.when(F.col("n") <= 1, F.lit(0)).otherwise(
        F.ceil(F.log2(F.col("n") * 2 - 1)).cast("int"))
    return (lengths.withColumn("_L", log_m)
            .withColumn("n1", F.pow(F.lit(2), (F.col("_L") / 2).cast("int")).cast("bigint"))
            .withColumn("n2", F.pow(F.lit(2), F.col("_L") - (F.col("_L") / 2).cast("int")).cast("bigint"))
            .withColumn("m", F.col("n1") * F.col("n2"))
            .drop("_L"))


_STEP_SCHEMA = f"{_KEY} string, a bigint, b bigint, re double, im double, n1 bigint, n2 bigint"


def _transforms(pdf: pd.DataFrame, row: str, place: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """DFTs of length ``size``, one for each value of ``row``; missing places are 0."""
    rows, at = np.unique(pdf[row].to_numpy(), return_inverse=True)
    points = np.zeros((len(rows), size), dtype=complex)
    points[at, pdf[place].to_numpy()] = pdf["re"].to_numpy() + 1j * pdf["im"].to_numpy()
    return rows[:, None], np.fft.fft(points)


def _step(pdf: pd.DataFrame, a: np.ndarray, b: np.ndarray, y: np.ndarray) -> pd.DataFrame:
    a, b = np.broadcast_arrays(a, b)
    return pd.DataFrame({_KEY: pdf[_KEY].iat[0], "a": a.ravel(), "b": b.ravel(), "re": y.real.ravel(),
                         "im": y.imag.ravel(), "n1": pdf["n1"].iat[0], "n2": pdf["n2"].iat[0]})


def _inner_dft(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each ``t2``: DFT over ``t1`` of length n1, times the twiddle ``w_m^(t2 k1)``."""
    n1, n2 = int(pdf["n1"].iat[0]), int(pdf["n2"].iat[0])
    t2, y = _transforms(pdf, "t2", "t1", n1)
    k1 = np.arange(n1)
    return _step(pdf, k1, t2, y * np.exp(-2j * np.pi * (t2 * k1 % (n1 * n2)) / (n1 * n2)))


def _outer_dft(pdf: pd.DataFrame) -> pd.DataFrame:
    """For each ``k1``: DFT over ``t2`` of length n2; output index ``k1 + n1 * k2``."""
    n1, n2 = int(pdf["n1"].iat[0]), int(pdf["n2"].iat[0])
    k1, y = _transforms(pdf, "a", "b", n2)
    return _step(pdf, k1 + n1 * np.arange(n2), np.int64(0), y)


def four_step_dft(points: DataFrame) -> DataFrame:
    """DFT of every series in ``points`` (``_key, idx, re, im, n1, n2``; missing idx are 0).

    Returns ``_key, idx, re, im, n1, n2`` for every ``idx`` in ``[0, n1 * n2)``.
    """
    together = "greatest({} div {}, 1)"
    split = points.select(_KEY, F.expr("idx div n2").alias("t1"), F.pmod("idx", "n2").alias("t2"),
                          "re", "im", "n1", "n2")
    inner = split.groupBy(_KEY, F.expr(f"t2 div {together.format(GROUP_POINTS, 'n1')}")).applyInPandas(
        lambda key, pdf: _inner_dft(pdf), _STEP_SCHEMA)
    outer = inner.groupBy(_KEY, F.expr(f"a div {together.format(GROUP_POINTS, 'n2')}")).applyInPandas(
        lambda key, pdf: _outer_dft(pdf), _STEP_SCHEMA)
    return outer.select(_KEY, F.col("a").alias("idx"), "re", "im", "n1", "n2")


def _whole(value: Column) -> Column:
    """The nearest integer; an error if the value is not close to one."""
    return F.when(F.abs(value - F.round(value)) < 0.25, F.round(value).cast("bigint")).otherwise(
        F.raise_error(F.lit("values too large for an exact autocorrelation")).cast("bigint"))


def circular_autocorrelation(series: DataFrame, key: str, order_by: list[str], value: str) -> DataFrame:
    """``key, lag, ac`` for every lag ``0 .. n-1`` of each series.

    ``series`` holds one row per point; points are ordered by ``order_by``
    within each ``key`` (ties must not occur) and ``value`` must be integral.
    """
    rows = numbered(series.select(F.col(key).cast("string").alias(_KEY), *order_by, F.col(value).cast("double")
                                  .alias("re")), [_KEY, *order_by], "_rank")
    sizes = _plan_sizes(rows.groupBy(_KEY).agg(F.count(F.lit(1)).alias("n"), F.min("_rank").alias("_first")))
    points = rows.join(sizes, _KEY).select(
        _KEY, (F.col("_rank") - F.col("_first")).alias("idx"), "re", F.lit(0.0).alias("im"), "n1", "n2")
    spectrum = four_step_dft(points)
    power = spectrum.select(_KEY, "idx", (F.col("re") * F.col("re") + F.col("im") * F.col("im")).alias("re"),
                            F.lit(0.0).alias("im"), "n1", "n2")
    linear = four_step_dft(power).join(sizes.select(_KEY, "n"), _KEY)
    # r[j] = Re(DFT(|X|^2))[j] / m, kept for j < n (r[n] = 0 by the padding).
    r = stored(linear.where(F.col("idx") < F.col("n"))
               .select(_KEY, "n", F.col("idx").alias("lag"),
                       _whole(F.col("re") / (F.col("n1") * F.col("n2"))).alias("r")))
    mirrored = r.where(F.col("lag") >= 1).select(_KEY, (F.col("n") - F.col("lag")).alias("lag"),
                                                 F.col("r").alias("r_back"))
    return r.join(mirrored, [_KEY, "lag"], "left").select(
        F.col(_KEY).alias(key), "lag", (F.col("r") + F.coalesce(F.col("r_back"), F.lit(0))).alias("ac"))
