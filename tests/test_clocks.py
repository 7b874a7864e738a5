"""Clock offsets of hosts: planted ones are found, and real ones minimise the squares. Planted logs are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from sensorium.plans.audit import message_latency, message_log
from sensorium.plans.clocks import clock_offsets, host_clock_offsets
from sensorium.schemas import MESSAGE_LOG
from sensorium.session import workspace_dir


def test_planted_offsets(spark):
    pick = random.Random(1)
    clocks = {"b": -30, "c": 0, "a": 30, "x": 5, "y": -5, "alone": 0}
    rows = []
    for i in range(400):
        hosts = pick.choice([["a", "b"], ["b", "c"], ["b", "b", "c"], ["x", "y"], ["alone"]])
        rows += [("r", h, "t", "sink", 1_700_000_000_000 + 50 * i + clocks[h], i) for h in hosts]
    rows.append(("r", "entry", "t", "spout", 1_700_000_000_000, 0))
    found = {r.host: tuple(r)[1:] for r in clock_offsets(spark.createDataFrame(rows, MESSAGE_LOG)).collect()}
    assert found.pop("entry") == (None, 0, None)
    assert {h: f[0] for h, f in found.items()} == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "alone": "alone"}
    assert all(abs(found[h][2] - ms) < 1e-6 for h, ms in clocks.items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_least_squares(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    log = message_log(spark, tables).where("role = 'sink'").toPandas()
    found = host_clock_offsets(spark, tables).toPandas()
    offset = log.host.map(found.set_index("host").offset_ms)
    rest = log.epoch_ms - offset
    rest -= rest.groupby([log.run_id, log.msg_id]).transform("mean")
    assert np.abs(rest.groupby(log.host).sum() / log.groupby("host").size()).max() < 0.01  # no offset can do better
    assert found.groupby("clock_group").offset_ms.sum().abs().max() < 1e-6
    written = spark.read.parquet(f"{workspace_dir(spark, 'host_clock_offsets', tables)}/latencies")
    plain = message_latency(spark, tables)
    assert written.select(plain.columns).exceptAll(plain).isEmpty() and written.count() == plain.count()
    assert not written.where("corrected_ms IS NOT NULL").isEmpty()
