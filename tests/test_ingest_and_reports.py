"""Typed ingestion, audit reports, stores and exports against brute-force answers."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

import rules_in_python as ref
from sensorium.plans import audit, plugs, sensors
from sensorium.session import workspace_dir
from sensorium.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _good_sys(fs):
    if len(fs) != 9 or ref.iso_time(fs[0]) is None or fs[1].strip(" ") == "":
        return None
    nums = [ref.number(x) for x in fs[2:]]
    return None if any(v is None for v in nums) else (ref.iso_time(fs[0]), fs[1].strip(" "), *nums)


def _int(t, lo=-2 ** 63, hi=2 ** 63 - 1):
    if t is None or not ref.INTEGER.match(t):
        return None
    v = int(t.strip(" "))
    return v if lo <= v <= hi else None


def _good_plug(fs):
    if len(fs) != 7:
        return None
    ints = [_int(fs[0]), _int(fs[1])] + [_int(fs[i], -2 ** 31, 2 ** 31 - 1) for i in (3, 4, 5, 6)]
    value = ref.number(fs[2])
    if value is None or any(v is None for v in ints):
        return None
    ts = datetime.fromtimestamp(ints[1], timezone.utc).replace(tzinfo=None)
    return (ints[0], ints[1], ts, value, *ints[2:])


def _good_taxi(fs):
    if len(fs) != 17 or fs[0].strip(" ") == "" or fs[1].strip(" ") == "":
        return None
    t2, t3, secs = ref.taxi_time(fs[2]), ref.taxi_time(fs[3]), _int(fs[4], -2 ** 31, 2 ** 31 - 1)
    nums = {i: ref.number(fs[i]) for i in list(range(5, 10)) + list(range(11, 17))}
    if t2 is None or t3 is None or secs is None or any(v is None for v in nums.values()):
        return None
    return (fs[0].strip(" "), fs[1].strip(" "), t2, t3, secs, *[nums[i] for i in range(5, 10)],
            fs[10].strip(" "), *[nums[i] for i in range(11, 17)])


def test_latency_percentiles_rank_bounds(spark, tables):
    lat = audit.message_latency(spark, tables).toPandas()
    got = audit.latency_percentiles(spark, tables).toPandas().set_index("run_id")
    for run, grp in lat.groupby("run_id"):
        values = sorted(grp.latency_ms)
        n = len(values)
        row = got.loc[run]
        assert row.n == n
        assert row.p50 <= row.p95 <= row.p99
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (run, col)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_upserts_are_idempotent(spark, tables):
    key = ["house_id", "household_id", "plug_id", "property"]
    first, second = (plugs.upsert_plug_store(spark, tables).toPandas().sort_values(key).reset_index(drop=True)
                     for _ in range(2))
    pd.testing.assert_frame_equal(first, second)
    assert not first.duplicated(key).any()


def test_shards_are_balanced_and_written(spark, tables):
    dealt = sensors.shard_round_robin(spark, tables).toPandas()
    sizes = dealt.groupby("shard").size()
    assert sizes.max() - sizes.min() <= 1
    assert dealt.msg_id.is_unique


def test_encode_decode_round_trip(spark, tables):
    msgs = sensors.sensor_messages(spark, tables)
    back = sensors.decode_lines(sensors.encode_lines(msgs))
    cols = msgs.columns
    expected = msgs.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in ("timestamp", "source")
                             else F.col(c) for c in cols])
    assert back.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(back.select(*cols)).count() == 0


def test_source_audit_counts_every_delivery(spark, sf0001, tmp_path):
    readings = read_table(spark, sf0001, "sensor_readings").limit(50)
    path = f"{workspace_dir(spark, 'source_audit', str(tmp_path))}/source_log"
    for inputs in (1, 2):  # the same deliveries arrive once more in a file of their own
        readings.coalesce(1).write.mode("append").parquet(f"{tmp_path}/sensor_readings.parquet")
        for _ in range(2):  # a rerun over the same files logs nothing new
            log = sensors.source_audit(spark, str(tmp_path))
            assert log.count() == spark.read.parquet(path).count() == 50 * inputs
    assert log.where("role <> 'spout' OR epoch_ms IS NULL").count() == 0
