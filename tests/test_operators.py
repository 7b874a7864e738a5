"""Column helpers and order-dependent operators against brute-force answers."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from datetime import datetime
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

import rules_in_python as ref
from sensorium.functions import ( parse_iso8601, parse_taxi_time,
                                 route_coin)
from sensorium.operators import autocorrelation
from sensorium.operators.autocorrelation import circular_autocorrelation
from sensorium.operators.ordering import block_of, running_sums, sequence_number
from sensorium.operators.series import bucket_series, run_means, sliding_forecasts
from sensorium.plans.loads import load_outliers
from sensorium.plans.taxi import in_bounds


def test_event_time_formats(spark):
    rows = [("2015-01-15T00:00:01.000Z",), ("2015-01-15T08:17:07.370+08:00",), ("2015-01-15T00:00:01Z",),
            ("2015-01-15 00:00:01",), ("0000-00-00T00:00:00.000Z",), ("N/A",), ("",), (None,),
            ("2015-02-30T00:00:00Z",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_iso8601("t")).collect()]
    assert got == [datetime(2015, 1, 15, 0, 0, 1), datetime(2015, 1, 15, 0, 17, 7, 370000),
                   datetime(2015, 1, 15, 0, 0, 1), None, None, None, None, None, None]
    taxi = spark.createDataFrame([("2013-01-01 01:02:03",), ("2013-1-1 1:02:03",), ("2013-01-01T01:02:03",),
                                  ("NULL",), ("2013-02-29 00:00:00",)], "t string")
    assert [r[0] for r in taxi.select(parse_taxi_time("t")).collect()] == [
        datetime(2013, 1, 1, 1, 2, 3), None, None, None, None]


def test_route_coin_is_md5_first_digit(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "msg_id")
    got = {r.msg_id for r in df.where(route_coin("insert", "msg_id")).collect()}
    want = {i for i in range(1, 2001) if hashlib.md5(f"insert:{i}".encode()).hexdigest()[0] in "01234567"}
    assert got == want


@pytest.mark.parametrize("block", [1, 3, 50, 10_000])
def test_sequence_number_and_running_sums_do_not_depend_on_blocks(spark, block):
    rng = random.Random(block)
    # One hot key with most rows, a few small keys, gaps in the order column.
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randint(0, 4)}", i * 3 + rng.randint(0, 2),
             rng.randint(-50, 50)) for i in range(600)]
    df = spark.createDataFrame(rows, "key string, pos bigint, amount int").repartition(7)
    numbered = sequence_number(df, ["key"], ["pos"], block_of("pos", block), "n")
    sums = running_sums(df, ["key"], ["pos"], block_of("pos", block),
                        {"total": F.col("amount").cast("decimal(18,2)")})
    expected_n, expected_t = {}, {}
    for key in {r[0] for r in rows}:
        acc = 0
        for k, (_, pos, amount) in enumerate(sorted(r for r in rows if r[0] == key), start=1):
            acc += amount
            expected_n[(key, pos)] = k
            expected_t[(key, pos)] = acc
    assert {(r.key, r.pos): r.n for r in numbered.collect()} == expected_n
    assert {(r.key, r.pos): int(r.total) for r in sums.collect()} == expected_t


def _least_squares(points, horizon=10):
    xs = np.arange(len(points), dtype=float)
    slope, intercept = np.polyfit(xs, np.array(points, dtype=float), 1)
    return [intercept + slope * (len(points) - 1 + h) for h in range(1, horizon + 1)]


@pytest.mark.parametrize("block", [10, 12, 100_000])
def test_sliding_forecasts_brute_force(spark, block):
    rng = random.Random(block)
    values = [rng.uniform(-5, 5) + 0.3 * i for i in range(57)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "pos bigint, value double")
    out = sliding_forecasts(df, [], ["pos"], block_of("pos", 5), ["value"], ["pos"],
                            block_rows=block).collect()
    got = {(r.pos, r.step): r.forecast for r in out}
    for i in range(1, len(values)):
        window = values[max(0, i - 9): i + 1]
        for h, f in enumerate(_least_squares(window), start=1):
            assert got[(i, h)] == pytest.approx(f, rel=1e-9, abs=1e-9)
    assert not any(p == 0 for p, _ in got)


def test_straight_line_is_forecast_exactly(spark):
    df = spark.createDataFrame([(i, 2.0 * (i + 1) + 1.0) for i in range(30)], "pos bigint, value double")
    out = sliding_forecasts(df, [], ["pos"], block_of("pos", 7), ["value"], ["pos"], block_rows=11)
    for r in out.collect():
        assert r.forecast == pytest.approx(2.0 * (r.pos + 1 + r.step) + 1.0, abs=1e-9)


def test_bucket_series_orders_real_rows_before_mean(spark):
    rows = [(m, m // 5, float(m)) for m in [1, 2, 3, 4, 5, 7, 9, 12]]
    df = spark.createDataFrame(rows, "msg_id bigint, bucket bigint, value double")
    got = sorted((r.bucket, r.is_interpolated, r.msg_id, r.value)
                 for r in bucket_series(df, [], ["value"]).collect())
    assert (0, True, 1, 2.5) in got and (1, True, 5, 7.0) in got and (2, True, 12, 12.0) in got
    assert len(got) == len(rows) + 3


def test_run_means_full_runs_only(spark):
    rows = [("a", i, float(i)) for i in range(1, 131)] + [("b", i, 1.0) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "k string, msg_id bigint, value double")
    got = {(r.k, r.run): (r.mean, r.last_msg_id) for r in run_means(df, ["k"], "msg_id", "value", 60,
                                                                        block_rows=17).collect()}
    assert got == {("a", 0): (30.5, 60), ("a", 1): (90.5, 120)}


@pytest.mark.parametrize("series,expected", [
    ([3, -1, 2, 0, 5], [39, 10, 11, 11, 10]),
    ([7], [49]),
    ([0, 0, 0], [0, 0, 0]),
])
def test_circular_autocorrelation_examples(spark, series, expected):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(series)], "station string, t bigint, x bigint")
    got = sorted((r.lag, r.ac) for r in circular_autocorrelation(df, "station", ["t"], "x").collect())
    assert got == list(enumerate(expected))


def test_circular_autocorrelation_brute_force(spark):
    rng = random.Random(3)
    data = {f"s{k}": [rng.randint(-300, 3000) for _ in range(rng.randint(1, 90))] for k in range(6)}
    rows = [(s, i, v) for s, xs in data.items() for i, v in enumerate(xs)]
    df = spark.createDataFrame(rows, "station string, t bigint, x bigint")
    got = {(r.station, r.lag): r.ac
           for r in circular_autocorrelation(df, "station", ["t"], "x").collect()}
    for s, xs in data.items():
        n = len(xs)
        for j in range(n):
            assert got[(s, j)] == sum(xs[i] * xs[(i - j) % n] for i in range(n))


def test_circular_autocorrelation_of_a_hot_station(spark, monkeypatch):
    # One station sends 90% of a day's readings; each grouped task sees a small part of them.
    monkeypatch.setattr(autocorrelation, "GROUP_POINTS", 256)
    rng = random.Random(4)
    data = {"hot": [rng.randint(0, 900) for _ in range(1800)], "calm": [rng.randint(0, 900) for _ in range(200)]}
    df = spark.createDataFrame([(s, i, v) for s, xs in data.items() for i, v in enumerate(xs)],
                               "station string, t bigint, x bigint")
    got = {(r.station, r.lag): r.ac for r in circular_autocorrelation(df, "station", ["t"], "x").collect()}
    for s, xs in data.items():
        x = np.array(xs)
        assert [got[s, j] for j in range(len(xs))] == [int(x @ np.roll(x, j)) for j in range(len(xs))]


def test_point_without_a_coordinate_has_no_flag(spark):
    rows = [(1, None, -80.0), (2, 40.75, None), (3, 40.75, -73.95), (4, 10.0, -73.95)]
    df = spark.createDataFrame(rows, "id int, dropoff_latitude double, dropoff_longitude double")
    assert [r[0] for r in df.orderBy("id").select(in_bounds()).collect()] == [None, None, True, False]


def test_load_outliers_need_no_lists_of_values(spark):
    """Ties, even counts and middles between whole numbers; readings made up for the test."""
    pick = random.Random(5)
    rows = [(pick.randrange(3), 0, pick.randrange(4), pick.randrange(9000), pick.choice([0.0, 2.0, 2.25, 2.5, 3.0, 7.5, 900.0]))
            for _ in range(400)]
    found = load_outliers(spark.createDataFrame(rows, "house_id int, household_id int, plug_id int, epoch_s bigint, value double"))
    assert "percentile" not in found._jdf.queryExecution().optimizedPlan().toString()
    every, own = defaultdict(list), defaultdict(list)
    for house, _, plug, at, value in rows:
        for start in range(at // 900 * 900 - 2700, at + 1, 900):
            every[start].append(value)
            own[start, house, plug].append(value)
    wanted = defaultdict(lambda: [0, 0])
    for (start, house, _), values in own.items():
        wanted[start, house][0] += 1
        wanted[start, house][1] += median(values) > median(every[start])
    got = {(r.at, r.house_id): (r.overall_median, r.plugs, r.above)
           for r in found.withColumn("at", F.unix_timestamp("window_start")).collect()}
    assert got == {key: (median(every[key[0]]), *counts) for key, counts in wanted.items()}
