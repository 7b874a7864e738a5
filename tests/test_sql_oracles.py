"""Jobs against their DuckDB statements over the same tables."""

from __future__ import annotations

import os

import pytest

from conftest import duck
from helpers import assert_same_rows
from sensorium.plans import accuracy, airspeed, applications, audit, loads, plugs, raw, sensors, taxi, taxi_drivers

CASES = {
    "sensor_average_per_second": (sensors.sensor_average_per_second, sensors.SENSOR_AVERAGE_PER_SECOND_SQL,
                                  ["window_start", "metric"]),
    "windowed_correlation": (sensors.windowed_correlation, sensors.WINDOWED_CORRELATION_SQL, ["window_start"]),
    "plug_average_per_second": (plugs.plug_average_per_second, plugs.PLUG_AVERAGE_PER_SECOND_SQL,
                                ["window_start", "property"]),
    "taxi_grid_cell": (taxi.taxi_grid_cell, taxi.TAXI_GRID_CELL_SQL, ["msg_id"]),
    "taxi_grid_counts": (taxi.taxi_grid_counts, taxi.TAXI_GRID_COUNTS_SQL, ["window_start", "grid_id"]),
    "taxi_tax_rate": (taxi.taxi_tax_rate, taxi.TAXI_TAX_RATE_SQL, ["msg_id"]),
    "running_tax": (taxi.running_tax, taxi.RUNNING_TAX_SQL, ["msg_id"]),
    "taxi_average_per_second": (taxi.taxi_average_per_second, taxi.TAXI_AVERAGE_PER_SECOND_SQL,
                                ["window_start", "metric"]),
    "airspeed_window_mean": (airspeed.airspeed_window_mean, airspeed.AIRSPEED_WINDOW_MEAN_SQL, ["window_start"]),
    "message_latency": (audit.message_latency, audit.MESSAGE_LATENCY_SQL,
                        ["run_id", "msg_id", "host", "sink_epoch_ms"]),
    "throughput_selectivity": (audit.throughput_selectivity, audit.THROUGHPUT_SELECTIVITY_SQL,
                               ["run_id", "window_start"]),
    "benchmark_run_report": (audit.benchmark_run_report, audit.BENCHMARK_RUN_REPORT_SQL, ["run_id"]),
    "validate_sensors": (sensors.validate_sensors, sensors.VALIDATE_SENSORS_SQL, ["msg_id"]),
    "validate_sensors_by_name": (sensors.validate_sensors_by_name, sensors.VALIDATE_SENSORS_BY_NAME_SQL,
                                 ["msg_id"]),
    "convert_sensor_units": (sensors.convert_sensor_units, sensors.CONVERT_SENSOR_UNITS_SQL, ["msg_id"]),
    "lowercase_fields": (sensors.lowercase_fields, sensors.LOWERCASE_FIELDS_SQL, ["msg_id"]),
    "sample_routes": (sensors.sample_routes, sensors.SAMPLE_ROUTES_SQL, ["msg_id", "route"]),
    "unpivot_measures": (sensors.unpivot_sensor_measures, sensors.UNPIVOT_MEASURES_SQL, ["msg_id", "metric"]),
    "route_by_existence_sensors": (sensors.route_by_existence_sensors, sensors.ROUTE_BY_EXISTENCE_SENSORS_SQL,
                                   ["msg_id"]),
    "store_inserts": (sensors.store_inserts, sensors.STORE_INSERTS_SQL, ["msg_id"]),
    "store_updates": (sensors.store_updates, sensors.STORE_UPDATES_SQL, ["msg_id"]),
    "interpolate_sensors": (sensors.interpolate_sensors, sensors.INTERPOLATE_SENSORS_SQL, ["bucket"]),
    "forecast_sensors": (sensors.forecast_sensors, sensors.FORECAST_SENSORS_SQL,
                         ["msg_id", "is_interpolated", "metric", "step"]),
    "upsert_sensor_store": (sensors.upsert_sensor_store, sensors.UPSERT_SENSOR_STORE_SQL, ["source"]),
    "shard_round_robin": (sensors.shard_round_robin, sensors.SHARD_ROUND_ROBIN_SQL, ["msg_id"]),
    "forecast_store_sensors": (applications.forecast_store_sensors, sensors.FORECAST_STORE_SENSORS_SQL,
                               ["msg_id", "action"]),
    "validate_plugs": (plugs.validate_plugs, plugs.VALIDATE_PLUGS_SQL, ["msg_id"]),
    "convert_plug_units": (plugs.convert_plug_units, plugs.CONVERT_PLUG_UNITS_SQL, ["msg_id"]),
    "fetch_stored_plugs": (plugs.fetch_stored_plugs, plugs.FETCH_STORED_PLUGS_SQL, ["msg_id"]),
    "route_by_existence_plugs": (plugs.route_by_existence_plugs, plugs.ROUTE_BY_EXISTENCE_PLUGS_SQL, ["msg_id"]),
    "store_inserts_plugs": (plugs.store_inserts_plugs, plugs.STORE_INSERTS_PLUGS_SQL, ["msg_id"]),
    "store_updates_plugs": (plugs.store_updates_plugs, plugs.STORE_UPDATES_PLUGS_SQL, ["msg_id"]),
    "interpolate_plugs": (plugs.interpolate_plugs, plugs.INTERPOLATE_PLUGS_SQL, ["property", "bucket"]),
    "forecast_plugs": (plugs.forecast_plugs, plugs.FORECAST_PLUGS_SQL,
                       ["property", "msg_id", "is_interpolated", "step"]),
    "count_window_average": (plugs.count_window_average, plugs.COUNT_WINDOW_AVERAGE_SQL,
                             ["house_id", "household_id", "plug_id", "property", "run"]),
    "rescale_time": (plugs.rescale_time, plugs.RESCALE_TIME_SQL, ["msg_id"]),
    "time_horizon": (plugs.time_horizon, plugs.TIME_HORIZON_SQL, ["msg_id"]),
    "upsert_plug_store": (plugs.upsert_plug_store, plugs.UPSERT_PLUG_STORE_SQL,
                          ["house_id", "household_id", "plug_id", "property"]),
    "forecast_store_plugs": (applications.forecast_store_plugs, plugs.FORECAST_STORE_PLUGS_SQL,
                             ["msg_id", "action"]),
    "underpayment_alerts": (taxi.underpayment_alerts, taxi.UNDERPAYMENT_ALERTS_SQL, ["msg_id"]),
    "split_by_parity": (taxi.split_by_parity, taxi.SPLIT_BY_PARITY_SQL, ["msg_id"]),
    "taxi_tolls": (taxi.taxi_tolls, taxi.TAXI_TOLLS_SQL, ["branch", "msg_id"]),
    "airspeed_monitor": (airspeed.airspeed_monitor, airspeed.AIRSPEED_MONITOR_SQL, ["kind", "msg_id"]),
    "circular_autocorrelation": (airspeed.circular_autocorrelation, airspeed.CIRCULAR_AUTOCORRELATION_SQL,
                                 ["station", "lag"]),
    "normalized_autocorrelation": (airspeed.normalized_autocorrelation,
                                   airspeed.NORMALIZED_AUTOCORRELATION_SQL, ["station", "lag"]),
    "assign_message_ids": (raw.assign_message_ids, raw.ASSIGN_MESSAGE_IDS_SQL, ["file", "line_no"]),
    "identity_messages": (raw.identity_messages, raw.IDENTITY_MESSAGES_SQL, ["file", "msg_id"]),
    "batch_preview": (raw.batch_preview, raw.BATCH_PREVIEW_SQL, ["file", "msg_id"]),
    "read_raw_lines": (raw.read_raw_lines, raw.READ_RAW_LINES_SQL, ["file", "line_no"]),
    "sensor_quality_report": (sensors.sensor_quality_report, sensors.SENSOR_QUALITY_REPORT_SQL,
                              ["source", "hour_start"]),
    "benchmark_peak_rate": (audit.benchmark_peak_rate, audit.BENCHMARK_PEAK_RATE_SQL, ["topology", "kind"]),
    "plug_device_gaps": (plugs.plug_device_gaps, plugs.PLUG_DEVICE_GAPS_SQL,
                         ["house_id", "household_id", "plug_id", "property", "last_epoch_s"]),
    "household_energy_use": (plugs.household_energy_use, plugs.HOUSEHOLD_ENERGY_USE_SQL,
                             ["house_id", "household_id", "day"]),
    "fill_sensor_gaps": (sensors.fill_sensor_gaps, sensors.FILL_SENSOR_GAPS_SQL, ["msg_id"]),
    "predict_fares": (taxi_drivers.predict_fares, taxi_drivers.PREDICT_FARES_SQL, ["msg_id"]),
    "taxi_driver_shifts": (taxi_drivers.taxi_driver_shifts, taxi_drivers.TAXI_DRIVER_SHIFTS_SQL, ["driver", "shift_start"]),
    "forecast_house_load": (loads.forecast_house_load, loads.FORECAST_HOUSE_LOAD_SQL, ["house_id", "slice_start"]),
    "clean_airspeed": (airspeed.clean_airspeed, airspeed.CLEAN_AIRSPEED_SQL, ["msg_id"]),
    "plug_load_outliers": (loads.plug_load_outliers, loads.PLUG_LOAD_OUTLIERS_SQL, ["window_start", "house_id"]),
    "taxi_profitable_areas": (taxi_drivers.taxi_profitable_areas, taxi_drivers.TAXI_PROFITABLE_AREAS_SQL,
                              ["slot_end", "area"]),
    "forecast_accuracy": (accuracy.forecast_accuracy, accuracy.FORECAST_ACCURACY_SQL, ["series", "step"]),
    "taxi_cell_hourly": (taxi.taxi_cell_hourly, taxi.TAXI_CELL_HOURLY_SQL, ["hour_start", "grid_id"]),
}

# Forecasts come from different but equivalent least-squares formulas.
TOLERANCE = {"forecast_accuracy": 1e-7, "forecast_sensors": 1e-7, "forecast_plugs": 1e-7, "count_window_average": 1e-12}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, scale):
    job, sql, key = CASES[name]
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = duck(tables).execute(sql).df()
    result = job(spark, tables)
    for column, kind in result.dtypes:
        if kind == "date":  # DuckDB hands dates over as timestamps
            expected[column] = expected[column].dt.date
    actual = result.toPandas()
    assert_same_rows(actual, expected, key, tol=TOLERANCE.get(name, 1e-9), columns=list(expected.columns))
