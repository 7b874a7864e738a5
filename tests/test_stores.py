"""Stores merged in place keep what earlier inputs wrote. All readings are made up for the tests."""

from __future__ import annotations

import pytest

from sensorium.plans import plugs, sensors
from sensorium.schemas import PLUG_READINGS, PLUG_STORE, SENSOR_READINGS, SENSOR_STORE
from sensorium.sinks.blocks import latest_version


def reading(msg_id, epoch_s, plug, value=1.0):
    return (msg_id, msg_id, epoch_s, value, 1, plug, 0, 0)


def test_second_input_builds_on_the_first(spark, tmp_path):
    path = str(tmp_path)
    store = spark.createDataFrame([(0, 0, 1, 1, 50, 0.5, None), (0, 0, 2, 1, 50, 0.5, None)], PLUG_STORE)

    def merge(*rows):
        merged = plugs.upsert_plugs(spark.createDataFrame(rows, PLUG_READINGS), store, path)
        return {r.plug_id: (r.epoch_s, r.value, r.source_msg_id) for r in merged.collect()}

    first = merge(reading(10, 60, 1), reading(11, 40, 2), reading(12, 70, 3))
    assert first == {1: (60, 1.0, 10), 2: (50, 0.5, None), 3: (70, 1.0, 12)}
    version = latest_version(spark, path)
    # The same readings again, and an older one, change nothing and write nothing.
    assert merge(reading(10, 60, 1), reading(12, 70, 3), reading(9, 60, 1)) == first
    assert latest_version(spark, path) == version
    assert merge(reading(20, 60, 1, 2.0), reading(21, 10, 4)) == first | {1: (60, 2.0, 20), 4: (10, 1.0, 21)}
    assert latest_version(spark, path) == version + 1


def test_broken_off_run_leaves_the_store(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    store = spark.createDataFrame([("a", "2020-01-01T00:00:00Z", *[1.0] * 7, None)], SENSOR_STORE)

    def merge(msg_id, hour):
        row = (msg_id, f"2020-01-01T0{hour}:00:00Z", " A", *[2.0] * 7)
        return sensors.upsert_sensors(spark.createDataFrame([row], SENSOR_READINGS), store, path).collect()

    first = merge(1, 1)
    assert [(r.source, r.source_msg_id) for r in first] == [("a", 1)]
    with monkeypatch.context() as patch:
        def lost(*_):
            raise OSError("the list of blocks was not written")
        patch.setattr("sensorium.sinks.blocks.append_batch", lost)
        with pytest.raises(OSError):
            merge(2, 2)
    assert merge(1, 1) == first
    assert [r.source_msg_id for r in merge(2, 2)] == [2]
