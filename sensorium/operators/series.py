"""Series operators: id-bucket interpolation, sliding least-squares forecasts and
fixed-length run means.

Positions along a series come from :func:`sensorium.operators.ordering.sequence_number`,
so no series, however long or hot, is numbered or fitted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, sequence_number

#: Positions per forecast block. Fitting needs no per-block table, so blocks can
#: be small: each adds only ``window - 1`` copied rows and one more parallel task.
FIT_BLOCK_ROWS = 16_384


def bucket_of(msg_id: Column | str, size: int = 5) -> Column:
    """Bucket of consecutive message ids: ``msg_id div size``."""
    msg_id = F.col(msg_id) if isinstance(msg_id, str) else msg_id
    return F.floor(msg_id / F.lit(size)).cast("bigint")


def bucket_means(rows: DataFrame, keys: list[str], measures: list[str], carried: list[str],
                 bucket: str = "bucket", id_col: str = "msg_id") -> DataFrame:
    """One row per ``keys + [bucket]``: ``n``, the mean of each measure and the
    ``carried`` columns (and id) of the member with the lowest id.

    A bucket holds a handful of ids, so no group is large; the aggregate runs
    map-side first.
    """
    first = F.min_by(F.struct(*[F.col(c) for c in [id_col] + carried]), F.col(id_col))
    grouped = (rows.groupBy(*keys, bucket)
               .agg(F.count(F.lit(1)).alias("n"), first.alias("_first"),
                    *[F.avg(m).alias(m) for m in measures]))
    return grouped.select(*keys, bucket, "n",
                          *[F.col(f"_first.{c}").alias(c) for c in [id_col] + carried],
                          *measures)


def bucket_series(rows: DataFrame, keys: list[str], measures: list[str], bucket: str = "bucket",
                  id_col: str = "msg_id") -> DataFrame:
    """The forecast series of a bucketed table: each bucket's real rows, then its mean row.

    Returns ``keys, bucket, msg_id, is_interpolated, measures``; the mean row
    carries the lowest member id. One aggregation per bucket collects its (at
    most a handful of) members and one generator emits them with the mean, so
    the series costs a single pass over the rows.
    """
    members = F.collect_list(F.struct(F.col(id_col).alias("msg_id"), *[F.col(m) for m in measures]))
    grouped = rows.groupBy(*keys, bucket).agg(members.alias("_members"), F.min(id_col).alias("_first"),
                                              *[F.avg(m).alias(m) for m in measures])
    real = F.transform("_members", lambda r: F.struct(
        r["msg_id"].alias("msg_id"), F.lit(False).alias("is_interpolated"),
        *[r[m].cast("double").alias(m) for m in measures]))
    mean = F.array(F.struct(F.col("_first").alias("msg_id"), F.lit(True).alias("is_interpolated"),
                            *[F.col(m).alias(m) for m in measures]))
    return grouped.select(*keys, bucket, F.inline(F.concat(real, mean)))


def _halo_blocks(x: Column, block_rows: int, before: int, after: int = 0) -> Column:
    """Blocks that need the row at position ``x``: its own, and those next to it when the row is
    among the ``before`` rows that come before a block or the ``after`` rows that follow one."""
    own = F.floor((x - 1) / F.lit(block_rows)).cast("bigint")
    place = F.pmod(x - 1, F.lit(block_rows))
    tail = F.when(place >= F.lit(block_rows - before), own + 1)
    head = F.when((place < F.lit(after)) & (own > 0), own - 1)
    return F.array_compact(F.array(own, tail, head))


def around(rows: DataFrame, keys: list[str], x: str, value: str, reach: int, name: str,
           block_rows: int = FIT_BLOCK_ROWS) -> DataFrame:
    """Add ``name``, the values from ``reach`` positions before to ``reach`` after each row, fewer at the ends.

    ``x`` numbers each series 1, 2, 3, ...; blocks of positions keep a long series in many tasks.
    """
    own = F.floor((F.col(x) - 1) / F.lit(block_rows))
    spread = rows.withColumn("_xb", F.explode(_halo_blocks(F.col(x), block_rows, reach, reach)))
    near = Window.partitionBy(*keys, "_xb").orderBy(x).rowsBetween(-reach, reach)
    return spread.withColumn(name, F.collect_list(value).over(near)).where(F.col("_xb") == own).drop("_xb")


def median_of(values: Column) -> Column:
    """Median of an array of numbers; of an even count, the mean of the middle two."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def sliding_forecasts(series: DataFrame, series_keys: list[str], order_by: list[str],
                      order_block: Column, metrics: list[str], carried: list[str],
                      window: int = 10, horizon: int = 10,
                      block_rows: int = FIT_BLOCK_ROWS) -> DataFrame:
    """Least-squares line over the last ``window`` positions, forecast ``horizon`` steps.

    Rows of each series (``series_keys``) are numbered ``x = 1, 2, ...`` in
    ``order_by`` order (``order_block`` as for
    :func:`sensorium.operators.ordering.sequence_number`); then
    :func:`positioned_forecasts` fits and evaluates the lines.
    """
    numbered = sequence_number(series, series_keys, order_by, order_block, "_x")
    return positioned_forecasts(numbered, series_keys, metrics, carried, window=window,
                                horizon=horizon, block_rows=block_rows)


def positioned_forecasts(rows: DataFrame, series_keys: list[str], metrics: list[str],
                         carried: list[str], window: int = 10, horizon: int = 10,
                         block_rows: int = FIT_BLOCK_ROWS,
                         context: str | None = None) -> DataFrame:
    """Forecasts for rows that already carry their series position ``_x``.

    For each row and metric the line of value on position is fitted over
    positions ``x - window + 1 ... x`` (fewer at the start of a series; nothing
    below 2 points) and evaluated at ``x + 1 ... x + horizon``. Positions must
    be consecutive within a series. Rows flagged by the boolean column
    ``context`` only serve as earlier points (for example the tail of a series
    kept from an earlier micro-batch) and get no forecast of their own. Output
    columns: ``series_keys, carried, metric, step, forecast``.

    The fit runs in blocks of positions: each block also receives the last
    ``window - 1`` rows of the block before it, so every frame is complete and
    a block is one bounded task.
    """
    ctx = F.col(context) if context else F.lit(False)
    base = rows.select(*series_keys, *carried, "_x", ctx.alias("_ctx"), *metrics)
    lines = _fitted_lines(base, series_keys, metrics, window, window - 1, block_rows)
    return _each_step(lines.where(~F.col("_halo") & ~F.col("_ctx")), [*series_keys, *carried], metrics, horizon)


def forecasts_in_blocks(rows: DataFrame, block: list[str], order_by: list[str], metrics: list[str], carried: list[str],
                        context: str, window: int = 10, horizon: int = 10) -> DataFrame:
    """Forecasts like those of :func:`positioned_forecasts`, for rows that need no position.

    Each ``block`` already holds copies of the ``window - 1`` rows before it or more, flagged by the boolean column
    ``context``. Rows that lie in one task per block stay there, and so do their forecasts.
    """
    w = Window.partitionBy(*block).orderBy(*order_by)
    return _each_step(_with_lines(rows, w, metrics, window).where(~F.col(context)), [*block, *carried], metrics, horizon)


def _each_step(lines: DataFrame, columns: list[str], metrics: list[str], horizon: int) -> DataFrame:
    """Evaluate fitted lines of two points or more at the next ``horizon`` positions."""
    return (_one_per_metric(lines, columns, metrics).where(F.col("_line.n") >= 2)
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
            .select(*columns, "metric", "step", (F.col("_line.a") + F.col("_line.b") * F.col("step")).alias("forecast")))


def _fitted_lines(rows: DataFrame, series_keys: list[str], metrics: list[str], window: int, reach: int,
                  block_rows: int) -> DataFrame:
    """Add the lines of :func:`_with_lines` to rows with a position ``_x``, in blocks of positions.

    Rows marked ``_halo`` are copies that precede a block.
    """
    own_block = F.floor((F.col("_x") - 1) / F.lit(block_rows))
    spread = (rows.withColumn("_xb", F.explode(_halo_blocks(F.col("_x"), block_rows, reach)))
              .withColumn("_halo", F.col("_xb") != own_block))
    return _with_lines(spread, Window.partitionBy(*series_keys, "_xb").orderBy("_x"), metrics, window)


def _with_lines(rows: DataFrame, w: WindowSpec, metrics: list[str], window: int) -> DataFrame:
    """Add ``_line_<metric>``: the points ``n`` of each row's frame, the fitted value ``a`` at the row and the slope ``b``.

    All measures of a row stay together, so the window sorts each row once.
    """
    spread = rows.withColumn("_ys", F.struct(*metrics))
    lagged = spread.select("*", *[F.lag("_ys", k).over(w).alias(f"_lag{k}") for k in range(1, window)])
    # Frame positions relative to the current row: u = 0, -1, ..., -(window - 1).
    sums = []
    for m in metrics:
        values = [F.col(m), *[F.col(f"_lag{k}")[m] for k in range(1, window)]]
        sums.append(F.struct(
            sum(F.when(v.isNotNull(), 1).otherwise(0) for v in values).cast("double").alias("n"),
            sum(F.coalesce(v, F.lit(0.0)) for v in values).alias("y"),
            sum(F.coalesce(v, F.lit(0.0)) * F.lit(-float(k)) for k, v in enumerate(values) if k).alias("uy"))
            .alias(f"_sum_{m}"))
    summed = lagged.select(*spread.columns, *sums)

    def line(m: str) -> Column:
        n, y, uy = (F.col(f"_sum_{m}.{part}") for part in ("n", "y", "uy"))
        u, uu = -n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
        slope = F.when(n >= 2, (n * uy - u * y) / (n * uu - u * u))
        return F.struct(n.alias("n"), ((y - slope * u) / n).alias("a"), slope.alias("b")).alias(f"_line_{m}")

    return summed.select(*spread.columns, *[line(m) for m in metrics]).drop("_ys")


def _one_per_metric(lines: DataFrame, columns: list[str], metrics: list[str]) -> DataFrame:
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_line_{m}").alias("_line")) for m in metrics])
    return lines.select(*columns, F.inline(each))


def forecast_errors(rows: DataFrame, series_keys: list[str], metrics: list[str], actual: str, window: int = 10,
                    horizon: int = 10, block_rows: int = FIT_BLOCK_ROWS) -> DataFrame:
    """How far forecasts miss, per series, ``metric`` and ``step``, beside repeating the last value.

    ``rows`` carry their position ``_x``. A row is compared with the forecasts made 1 to ``horizon``
    positions before it if its boolean column ``actual`` holds. Returns ``n``, ``mae``, ``rmse`` and
    ``naive_mae``. Errors are added up where they arise; no forecast is stored or joined.
    """
    base = rows.select(*series_keys, "_x", actual, *metrics)
    lines = _fitted_lines(base, series_keys, metrics, window, window - 1 + horizon, block_rows)
    known = F.struct(*[F.struct(F.col(m).alias("y"), F.col(f"_line_{m}").alias("line")).alias(m) for m in metrics])
    w = Window.partitionBy(*series_keys, "_xb").orderBy("_x")
    lagged = (lines.withColumn("_known", known)
              .select(*series_keys, "_halo", actual, *metrics, *[F.lag("_known", h).over(w).alias(f"_ago{h}")
                                                                for h in range(1, horizon + 1)])
              .where(~F.col("_halo") & F.col(actual)))
    pairs = []
    for m in metrics:
        for h in range(1, horizon + 1):
            ago = F.col(f"_ago{h}")[m]
            pairs.append(F.struct(F.lit(m).alias("metric"), F.lit(h).alias("step"), F.col(m).alias("value"),
                                  ago["y"].alias("last"), ago["line"]["a"].alias("a"), ago["line"]["b"].alias("b")))
    each = lagged.select(*series_keys, F.inline(F.array(*pairs)))
    error = F.col("a") + F.col("b") * F.col("step") - F.col("value")
    return (each.where(F.col("b").isNotNull()).groupBy(*series_keys, "metric", "step")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(F.col("last") - F.col("value"))).alias("naive_mae")))


def run_means(rows: DataFrame, keys: list[str], order_col: str, value: str, run_length: int = 60,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean of each complete run of ``run_length`` consecutive values per key.

    Rows are numbered ``x = 1, 2, ...`` per key in ``order_col`` order; run
    ``r = (x - 1) div run_length``. A trailing partial run gives no row.
    """
    numbered = sequence_number(rows, keys, [order_col], block_of(order_col, block_rows), "_x")
    run = F.floor((F.col("_x") - 1) / F.lit(run_length)).cast("bigint")
    return (numbered.groupBy(*keys, run.alias("run"))
            .agg(F.count(value).alias("_n"), F.avg(value).alias("mean"),
                 F.max(order_col).alias("last_msg_id"))
            .where(F.col("_n") == run_length)
            .select(*keys, "run", "mean", "last_msg_id"))
