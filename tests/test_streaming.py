"""Streams equal their batch jobs, also when stopped and restarted midway.

Each table is copied in two parts with interleaved ids, as a table written by hash
has them; a stream consumes the first part, stops, and resumes from its checkpoint
after the second part lands. Some messages of the first part are delivered again
in the second.
"""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from sensorium.operators.series import bucket_of, bucket_series, sliding_forecasts
from sensorium.plans import airspeed, applications, plugs, raw, sensors, taxi
from sensorium.schemas import AIRSPEED_READINGS
from sensorium.session import workspace_dir
from sensorium.sinks.blocks import read_merged, replace_blocks
from sensorium.sinks.files import append_batch, append_new
from sensorium.sources.tables import read_table
from sensorium.streaming import forecasts, runner
from sensorium.streaming import jobs as streams
from sensorium.streaming.copies import new_messages, remember
from sensorium.streaming.forecasts import forecast_schema, update_forecasts

READINGS = ["sensor_readings", "plug_readings", "taxi_trips", "airspeed_readings"]


def _write(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    """A tables folder holding the first part of every table, and a function that adds the rest."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = os.path.join(root, "tables")
    later = {}
    for name in READINGS:
        df = read_table(spark, sf0001, name)
        first, rest = df.where("msg_id % 3 = 1"), df.where("msg_id % 3 <> 1")
        # A few earlier messages are delivered again with the later part.
        again = first.orderBy(F.col("msg_id").desc()).limit(5)
        _write(first, f"{tables}/{name}.parquet")
        later[name] = rest.unionByName(again)
    lines = read_table(spark, sf0001, "csv_lines")
    _write(lines.where("line_no % 3 = 1"), f"{tables}/csv_lines.parquet")
    later["csv_lines"] = lines.where("line_no % 3 <> 1")
    for name in ["plug_store", "sensor_store"]:
        _write(read_table(spark, sf0001, name), f"{tables}/{name}.parquet")

    def add_rest():
        for name, df in later.items():
            _write(df, f"{tables}/{name}.parquet")

    return tables, add_rest


@pytest.fixture(scope="module")
def stream_results(spark, staged):
    tables, add_rest = staged
    # Snapshot the windowed state after every micro-batch so readers use snapshots too.
    streams.SNAPSHOT_EVERY = 1
    jobs = [streams.stream_quality_check, streams.stream_split_merge, streams.stream_fork_merge,
            streams.sink_audit, streams.stream_sensor_average, streams.stream_taxi_grid_counts,
            streams.stream_airspeed_means, streams.stream_running_tax, streams.stream_taxi_tolls,
            streams.stream_dedupe_deliveries, streams.stream_ingest_plugs, streams.stream_plug_forecasts,
            streams.stream_forecast_store_plugs, streams.stream_forecast_store_sensors,
            streams.stream_raw_lines, streams.stream_project_field, streams.stream_sequence_transform,
            streams.stream_data_gen_fields, streams.stream_plug_average, streams.stream_taxi_average,
            streams.stream_windowed_correlation, streams.stream_airspeed_monitor]
    for job in jobs:
        job(spark, tables, max_files=1)
    add_rest()
    return {job.__name__: job(spark, tables, max_files=1).toPandas() for job in jobs}, tables


CASES = [
    ("stream_quality_check", raw.quality_check, ["file", "msg_id"]),
    ("stream_split_merge", raw.split_merge, ["file", "msg_id", "route"]),
    ("stream_fork_merge", raw.fork_merge, ["file", "msg_id", "branch"]),
    ("stream_sensor_average", sensors.sensor_average_per_second, ["window_start", "metric"]),
    ("stream_taxi_grid_counts", taxi.taxi_grid_counts, ["window_start", "grid_id"]),
    ("stream_airspeed_means", airspeed.airspeed_window_mean, ["window_start"]),
    ("stream_running_tax", taxi.running_tax, ["msg_id"]),
    ("stream_taxi_tolls", taxi.taxi_tolls, ["branch", "msg_id"]),
    ("stream_plug_forecasts", plugs.forecast_plugs, ["property", "msg_id", "is_interpolated", "step"]),
    ("stream_forecast_store_plugs", applications.forecast_store_plugs, ["msg_id", "action"]),
    ("stream_forecast_store_sensors", applications.forecast_store_sensors, ["msg_id", "action"]),
    ("stream_raw_lines", lambda spark, tables: read_table(spark, tables, "csv_lines"), ["file", "line_no"]),
    ("stream_airspeed_monitor", airspeed.airspeed_monitor, ["kind", "msg_id"]),
    ("stream_project_field", raw.project_field, ["file", "msg_id"]),
    ("stream_sequence_transform", raw.sequence_transform, ["file", "msg_id"]),
    ("stream_data_gen_fields", raw.data_gen_fields, ["file", "msg_id", "pos"]),
    ("stream_plug_average", plugs.plug_average_per_second, ["window_start", "property"]),
    ("stream_taxi_average", taxi.taxi_average_per_second, ["window_start", "metric"]),
    ("stream_windowed_correlation", sensors.windowed_correlation, ["window_start"]),
]


@pytest.mark.parametrize("name,batch_job,key", CASES, ids=[c[0] for c in CASES])
def test_stream_equals_batch_across_restart(spark, stream_results, name, batch_job, key):
    results, tables = stream_results
    expected = batch_job(spark, tables).toPandas()
    assert_same_rows(results[name], expected, key, tol=1e-7, columns=list(expected.columns))


def test_dedupe_and_ingest_keep_one_row_per_message(spark, stream_results):
    results, tables = stream_results
    for name, table in [("stream_dedupe_deliveries", "sensor_readings"),
                        ("stream_ingest_plugs", "plug_readings")]:
        expected = read_table(spark, tables, table).distinct().toPandas()
        assert_same_rows(results[name], expected, ["msg_id"], columns=list(expected.columns))


def test_sink_audit_logs_every_output_once(spark, stream_results):
    results, tables = stream_results
    log = results["sink_audit"]
    ident = raw.identity_messages(spark, tables).toPandas()
    assert len(log) == len(ident)
    assert set(zip(log.file, log.msg_id)) == set(zip(ident.file, ident.msg_id))
    assert log.groupby("batch_id").epoch_ms.nunique().max() == 1
    assert (log.role == "sink").all()


def test_logs_hold_every_line_once(spark, stream_results):
    results, tables = stream_results
    lines = read_table(spark, tables, "csv_lines").select("file", "line_no")
    for job, log in (("stream_raw_lines", "source_log"), ("sink_audit", "sink_log")):
        logged = spark.read.parquet(f"{workspace_dir(spark, job, tables)}/{log}")
        assert logged.count() == len(results[job]) == logged.select("file", "line_no").distinct().count()
        assert logged.select("file", "line_no").exceptAll(lines).isEmpty()


def test_monitor_publishes_readings_once_and_windows_when_they_change(spark, stream_results):
    results, tables = stream_results
    outbox = spark.read.parquet(f"{workspace_dir(spark, 'stream_airspeed_monitor', tables)}/outbox")
    readings, means = (outbox.where(F.col("kind") == kind).toPandas() for kind in (1, 2))
    assert readings.msg_id.is_unique and len(readings) == (results["stream_airspeed_monitor"].kind == 1).sum()
    assert not means.duplicated(["epoch_s", "msg_id", "payload"]).any()
    newest = means.sort_values("batch_id").groupby("epoch_s").payload.last()
    shown = results["stream_airspeed_monitor"].query("kind == 2").set_index("epoch_s").payload
    assert newest.sort_index().equals(shown.sort_index())


def test_window_rows_are_published_when_they_change(spark, tmp_path):
    """Readings of two windows in four batches, made up for the test."""
    batches = [[(1, "a", 10, 3), (2, "a", 20, 10)], [(3, "b", 16, 6)], [(5, "b", 13, 0)], [(4, "a", 13, 1)]]
    published = [{(r.window_epoch_s, r.msg_id, r.payload) for r in streams.update_windows(
        spark.createDataFrame(rows, AIRSPEED_READINGS), str(tmp_path), i).collect()} for i, rows in enumerate(batches)]
    assert published == [{(0, 1, "0,2,10.00"), (7, 2, "7,2,20.00")}, {(0, 3, "0,2,13.00")}, {(0, 5, "0,2,13.00")}, set()]


def test_copies_are_dropped_for_ever(spark, tmp_path):
    """Ids in random order, a third of them delivered again later; one bit remains of each."""
    pick = random.Random(2)
    ids = pick.sample(range(70_000), 3000)
    ids += pick.sample(ids, 1000)
    kept, seen = [], str(tmp_path)
    for batch_id in range(4):
        batch = spark.createDataFrame([(i,) for i in ids[batch_id * 1000:][:1000]], "msg_id bigint")
        for _ in range(1 + batch_id % 2):  # every other batch runs again after a restart
            fresh = new_messages(batch, seen, batch_id)
            rows = [r.msg_id for r in fresh.collect()]
            remember(fresh, seen, batch_id)
        kept += rows
    assert sorted(kept) == sorted(set(ids))
    assert new_messages(spark.range(70_000).toDF("msg_id"), seen, 4).count() == 70_000 - 3000


def test_copies_are_dropped_after_rows_are_dealt_out(spark, tmp_path):
    """A task that reads a large file keeps no table of its rows; rows made up for the test."""
    batch = spark.createDataFrame([(i % 50, i % 50 / 2) for i in range(120)], "msg_id bigint, value double")
    fresh = new_messages(batch, str(tmp_path), 0)
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan
    assert plan.rindex("WindowGroupLimit") < plan.index("Exchange hashpartitioning(bitmap")
    assert sorted(map(tuple, fresh.collect())) == [(i, i / 2) for i in range(50)]


def test_forecast_applications_write_stores_and_forecasts(spark, stream_results):
    _, tables = stream_results
    cases = [("stream_forecast_store_plugs", plugs.store_inserts_plugs, plugs.store_updates_plugs,
              plugs.forecast_plugs, ["property"]),
             ("stream_forecast_store_sensors", sensors.store_inserts, sensors.store_updates,
              sensors.forecast_sensors, [])]
    for job, inserts, updates, forecasts, keys in cases:
        out = workspace_dir(spark, job, tables)
        for table, expected in [("inserts", inserts), ("change_log", updates)]:
            written, wanted = spark.read.parquet(f"{out}/{table}"), expected(spark, tables)
            assert written.count() == wanted.count() > 0
            assert written.select("msg_id").exceptAll(wanted.select("msg_id")).isEmpty()
        schema = forecast_schema(keys, not keys)
        names = [f.name for f in schema.fields if f.name != "forecast"]
        assert_same_rows(read_merged(spark, f"{out}/forecasts", schema).toPandas(),
                         forecasts(spark, tables).toPandas(), names, tol=1e-7)
    stored = spark.read.parquet(f"{workspace_dir(spark, 'stream_forecast_store_sensors', tables)}/inserts")
    assert stored.where("event_time IS NOT NULL").count() > 0


def test_replayed_batch_overwrites_its_rows(spark, tmp_path):
    out = str(tmp_path / "t")
    append_batch(spark.range(5), out, 3)
    append_batch(spark.range(5), out, 3)
    assert spark.read.parquet(out).count() == 5


def test_stream_keeps_running_until_stopped(spark, sf0001, tmp_path):
    tables = str(tmp_path)
    trips = read_table(spark, sf0001, "taxi_trips").distinct()
    total = trips.count()
    _write(trips.where("msg_id % 2 = 0"), f"{tables}/taxi_trips.parquet")
    half = streams.stream_running_tax(spark, tables, keep_running=True).count()
    assert 0 < half < total
    job = workspace_dir(spark, "stream_running_tax", tables)
    assert len(runner.running(spark, job)) == 1
    _write(trips.where("msg_id % 2 = 1"), f"{tables}/taxi_trips.parquet")
    assert streams.stream_running_tax(spark, tables).count() == total
    assert len(runner.running(spark, job)) == 1
    runner.stop(spark, "stream_running_tax", tables)
    assert not runner.running(spark, job)
    assert streams.stream_running_tax(spark, tables).count() == total


def test_stores_keep_rows_of_earlier_inputs(spark, tmp_path):
    path = str(tmp_path / "log")
    for rows in (spark.range(0, 5), spark.range(0, 5), spark.range(3, 8)):
        append_new(rows.withColumnRenamed("id", "msg_id"), path, ["msg_id"])
    assert sorted(r.msg_id for r in spark.read.parquet(path).collect()) == list(range(8))


def test_forecasts_follow_late_readings(spark, tmp_path):
    """Small blocks, ids far apart and batches in random order; values made up for the test."""
    pick = random.Random(4)
    rows = [(k % 2, i, float(pick.randint(0, 50))) for k, i in enumerate(pick.sample(range(900), 150))]
    schema = "property int, msg_id bigint, value double"
    for batch_id in range(3):
        update_forecasts(spark.createDataFrame(rows[batch_id * 50:batch_id * 50 + 50], schema), batch_id, str(tmp_path),
                         ["property"], ["value"], block_ids=40)
        if batch_id == 2:  # a batch that runs again after a restart changes nothing
            update_forecasts(spark.createDataFrame(rows[batch_id * 50:batch_id * 50 + 50], schema), batch_id,
                             str(tmp_path), ["property"], ["value"], block_ids=40)
            so_far = spark.createDataFrame(rows[:batch_id * 50 + 50], schema).withColumn("bucket", bucket_of("msg_id"))
            assert_same_rows(read_merged(spark, f"{tmp_path}/forecasts", forecast_schema(["property"], False)).toPandas(),
                             plugs.plug_forecasts_from_series(plugs.plug_forecast_series(so_far)).toPandas(),
                             ["property", "msg_id", "is_interpolated", "step"], tol=1e-7)


def test_forecasts_are_written_where_they_are_made(spark, tmp_path, monkeypatch):
    """Readings move to their blocks once; the ten forecasts of each do not move again. Values made up for the test."""
    written = {}

    def replace(rows, path, *args, **options):
        before = rows._jdf.queryExecution().executedPlan().toString()
        written[path.rsplit("/", 1)[1]] = before, options
        return replace_blocks(rows, path, *args, **options)

    monkeypatch.setattr(forecasts, "replace_blocks", replace)
    rows = spark.createDataFrame([(i, float(i % 7)) for i in range(100)], "msg_id bigint, value double")
    update_forecasts(rows, 0, str(tmp_path), [], ["value"], block_ids=40)
    plan, options = written["forecasts"]
    assert options == {"dealt": True}
    assert plan.count("- Exchange ") == 1
    assert plan.index("explode(") < plan.index("- Exchange ")


def test_several_measures_follow_late_readings(spark, tmp_path):
    """One series of two measures, sparse blocks between full ones; values made up for the test."""
    ids = [*range(80), 95, 130, 170, 171, *range(200, 290)]
    rows = [(i, float(i * i % 31), float(i % 5)) for i in ids]
    schema = "msg_id bigint, dust double, light double"
    for batch_id, part in enumerate((rows[::2], rows[1::2])):
        update_forecasts(spark.createDataFrame(part, schema), batch_id, str(tmp_path), [], ["dust", "light"], block_ids=40)
    series = bucket_series(spark.createDataFrame(rows, schema).withColumn("bucket", bucket_of("msg_id")), [], ["dust", "light"])
    wanted = sliding_forecasts(series, [], ["bucket", "is_interpolated", "msg_id"], F.lit(0), ["dust", "light"],
                               ["msg_id", "is_interpolated"])
    assert_same_rows(read_merged(spark, f"{tmp_path}/forecasts", forecast_schema([], True)).toPandas(), wanted.toPandas(),
                     ["msg_id", "is_interpolated", "metric", "step"], tol=1e-7)
