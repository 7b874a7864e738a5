"""Physical plans: one scan for the fan-out patterns, no Python in the hot paths,
and ordered windows partitioned by key and block rather than run globally."""

from __future__ import annotations

import os

import pytest

from sensorium.operators import messages as ops
from sensorium.plans import sensors, taxi
from sensorium.sources import raw_lines
from sensorium.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("pattern", [ops.fork_merge, ops.split_merge, ops.sequence_transform])
def test_fan_out_patterns_scan_once_without_python(spark, tables, pattern):
    plan = _plan(pattern(raw_lines.frame_messages(read_table(spark, tables, "csv_lines"))))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("FileScan parquet") == 2  # the message rows and the per-block sizes


def test_message_numbers_are_windowed_by_file_and_block(spark, tables):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(raw_lines.frame_messages(read_table(spark, tables, "csv_lines")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rows, sizes = plan.split("row_number()")[1].split("FileScan parquet")[:2]
    assert "struct(file, file" in rows and "_ord_blk" in rows
    # The lines themselves move once, by file and block; the join reuses that.
    assert rows.count("Exchange hashpartitioning(_ord_key") == rows.count("Exchange") == 1
    assert "Exchange" not in plan.split("row_number()")[0] and "partial_count" in sizes


def test_scans_are_pruned_and_filtered(spark, tables):
    plan = _plan(sensors.sensor_average_per_second(spark, tables))
    assert "ReadSchema: struct<msg_id:bigint,timestamp:string,temperature" in plan
    assert "longitude" not in plan.split("ReadSchema:")[1].split(">")[0]
    cells = _plan(taxi.taxi_grid_counts(spark, tables))
    assert "IsNotNull(dropoff_latitude)" in cells
