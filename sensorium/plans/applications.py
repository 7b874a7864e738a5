"""The forecast-and-store applications for city sensors and smart plugs.

Each reads its readings once, lower-cases (sensors) and validates them, and
feeds four outputs from that one validated frame: bucket means with ten-step
forecasts, an insert table, a change log of stored rows for update-routed
records, and the acknowledgements ``(msg_id, action)`` it returns. Means and
forecasts are replaced on a rerun; the stores keep their rows and take new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.plans import plugs, sensors
from sensorium.session import stored, workspace_dir
from sensorium.sinks.files import append_new, write_table
from sensorium.sources.tables import read_table


def write_sensor_forecasts(valid: DataFrame, out: str) -> None:
    """Write bucket means and forecasts of valid readings that carry their ``bucket``."""
    write_table(sensors.interpolate_sensor_buckets(valid), f"{out}/bucket_means")
    forecasts = sensors.forecast_from_series(sensors.sensor_forecast_series(valid), [])
    write_table(forecasts.select("msg_id", "is_interpolated", "metric", "step", "forecast"), f"{out}/forecasts")


def write_plug_forecasts(valid: DataFrame, out: str) -> None:
    """Plug counterpart of :func:`write_sensor_forecasts`, one series per property."""
    write_table(plugs.interpolate_plug_buckets(valid), f"{out}/bucket_means")
    write_table(plugs.plug_forecasts_from_series(plugs.plug_forecast_series(valid)), f"{out}/forecasts")


def _store(valid: DataFrame, inserts: DataFrame, updates: DataFrame, out: str) -> DataFrame:
    """Append to the insert table, the change log and the acknowledgements; returns those of this run."""
    append_new(inserts, f"{out}/inserts", ["msg_id"])
    append_new(updates, f"{out}/change_log", ["msg_id"])
    acks = sensors.route_acknowledgements(valid)
    append_new(acks, f"{out}/acks", ["msg_id", "action"])
    return acks


def forecast_store_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-sensor application; returns the acknowledgements ``(msg_id, action)``."""
    valid = stored(sensors.valid_sensor_messages(spark, tables_dir, with_bucket=True))
    out = workspace_dir(spark, "forecast_store_sensors", tables_dir)
    write_sensor_forecasts(valid, out)
    updates = sensors.update_rows(valid, read_table(spark, tables_dir, "sensor_store"))
    return _store(valid, sensors.insert_rows(valid, "event_time"), updates, out)


def forecast_store_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smart-plug application; returns the acknowledgements ``(msg_id, action)``."""
    valid = stored(plugs.valid_plug_messages(spark, tables_dir, with_bucket=True))
    out = workspace_dir(spark, "forecast_store_plugs", tables_dir)
    write_plug_forecasts(valid, out)
    updates = plugs.plug_update_rows(valid, read_table(spark, tables_dir, "plug_store"))
    return _store(valid, plugs.plug_insert_rows(valid), updates, out)
