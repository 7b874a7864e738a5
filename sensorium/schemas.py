"""Table schemas and the per-kind presets of raw messages.

Raw messages come in three kinds, named after the folder of their CSV file:
``sys`` (city sensors), ``plug`` (smart plugs) and ``taxi`` (taxi trips). The
presets gather every kind-specific constant in one place so that operators can
take plain column names and build one expression that covers all kinds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

SENSOR_MEASURES = ["temperature", "humidity", "light", "dust", "airquality_raw"]
SENSOR_COLUMNS = ["timestamp", "source", "longitude", "latitude"] + SENSOR_MEASURES

TAXI_MEASURES = ["trip_time_in_secs", "trip_distance", "fare_amount", "surcharge",
                 "mta_tax", "tip_amount", "tolls_amount", "total_amount"]

SENSOR_READINGS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["longitude", "latitude"] + SENSOR_MEASURES],
])

PLUG_READINGS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("property", T.IntegerType()),
    T.StructField("plug_id", T.IntegerType()),
    T.StructField("household_id", T.IntegerType()),
    T.StructField("house_id", T.IntegerType()),
])

TAXI_TRIPS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("taxi_id", T.StringType()),
    T.StructField("hack_license", T.StringType()),
    T.StructField("pickup_datetime", T.StringType()),
    T.StructField("dropoff_datetime", T.StringType()),
    T.StructField("trip_time_in_secs", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["trip_distance", "pickup_longitude", "pickup_latitude",
       "dropoff_longitude", "dropoff_latitude"]],
    T.StructField("payment_type", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]],
])

CSV_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MESSAGE_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("thread", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("msg_id", T.LongType()),
])

AIRSPEED_READINGS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("air_speed", T.LongType()),
    T.StructField("epoch_s", T.LongType()),
])

PLUG_STORE = T.StructType([
    T.StructField("house_id", T.IntegerType()),
    T.StructField("household_id", T.IntegerType()),
    T.StructField("plug_id", T.IntegerType()),
    T.StructField("property", T.IntegerType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

SENSOR_STORE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ["longitude", "latitude"] + SENSOR_MEASURES],
    T.StructField("updated_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "plug_readings": PLUG_READINGS,
    "taxi_trips": TAXI_TRIPS,
    "csv_lines": CSV_LINES,
    "message_log": MESSAGE_LOG,
    "airspeed_readings": AIRSPEED_READINGS,
    "plug_store": PLUG_STORE,
    "sensor_store": SENSOR_STORE,
}

# Device key of a smart plug series.
PLUG_DEVICE_KEY = ["house_id", "household_id", "plug_id", "property"]


@dataclass(frozen=True)
class KindPreset:
    """Constants of one raw-message kind. Field indexes count from 0."""

    kind: str
    width: int               # fields in a well-formed message
    key_index: int           # routing key field
    route1: tuple[str, str]  # inclusive last-character ranges of the three routes
    route2: tuple[str, str]
    route3: tuple[str, str]
    convert_index: int       # field converted by the unit-conversion step


# Routing ranges and converted fields of each kind; route 1 is also the quality-check grep.
KINDS = {
    "sys": KindPreset("sys", 9, 1, ("a", "l"), ("m", "x"), ("y", "z"), 4),
    "plug": KindPreset("plug", 7, 0, ("0", "3"), ("0", "4"), ("5", "9"), 2),
    "taxi": KindPreset("taxi", 17, 1, ("A", "F"), ("4", "6"), ("7", "9"), 4),
}

# Physical ranges of a valid city-sensor reading, inclusive. The coordinate bounds
# are positional: the column named longitude is bounded as a latitude and the one
# named latitude as a longitude, whatever order a device writes them in.
SENSOR_BOUNDS_POSITIONAL = {
    "longitude": (-90.0, 90.0),
    "latitude": (-180.0, 180.0),
    "temperature": (-40.0, 50.0),
    "humidity": (0.0, 100.0),
    "light": (0.0, 3000.0),
    "dust": (0.0, 2000.0),
    "airquality_raw": (0.0, 300.0),
}

# The same ranges with each coordinate bounded by its name.
SENSOR_BOUNDS_BY_NAME = {
    **SENSOR_BOUNDS_POSITIONAL,
    "longitude": (-180.0, 180.0),
    "latitude": (-90.0, 90.0),
}

# Valid smart-plug values per property, inclusive: 0 is cumulative work (kWh), 1 is load (W).
PLUG_BOUNDS = {0: (0.0, 10000.0), 1: (0.0, 1000.0)}
