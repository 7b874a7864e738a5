"""City-sensor jobs over ``sensor_readings`` (and ``sensor_store``).

Every job first drops repeated deliveries: rows that share a ``msg_id`` are
exact copies, so one of them stands for the message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.hashing import route_coin
from sensorium.functions.numbers import with_plain_numbers
from sensorium.functions.times import parse_iso8601
from sensorium.operators.aggregates import (population_correlation, tumbling_start,
                                            unpivot_measures, windowed_average)
from sensorium.operators.gaps import BLOCK_LENGTH, fill_between
from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, sequence_number
from sensorium.operators.series import bucket_means, bucket_of, bucket_series, sliding_forecasts
from sensorium.operators.validation import sensor_is_valid, split_valid, within
from sensorium.schemas import (SENSOR_BOUNDS_BY_NAME, SENSOR_BOUNDS_POSITIONAL, SENSOR_COLUMNS,
                               SENSOR_MEASURES)
from sensorium.session import materialize, stored, workspace_dir
from sensorium.sinks.files import append_new, write_table
from sensorium.sinks.stores import upsert_newest
from sensorium.sources.tables import distinct_messages, read_table

ROUTES = ("update", "insert")

# DuckDB statements of the jobs' results, over views named after the tables.
_VALID_SQL = ("longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180"
              " AND temperature BETWEEN -40 AND 50 AND humidity BETWEEN 0 AND 100"
              " AND light BETWEEN 0 AND 3000 AND dust BETWEEN 0 AND 2000"
              " AND airquality_raw BETWEEN 0 AND 300")

VALIDATE_SENSORS_SQL = f"SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}"

VALIDATE_SENSORS_BY_NAME_SQL = (
    "SELECT DISTINCT * FROM sensor_readings WHERE longitude BETWEEN -180 AND 180"
    " AND latitude BETWEEN -90 AND 90 AND temperature BETWEEN -40 AND 50"
    " AND humidity BETWEEN 0 AND 100 AND light BETWEEN 0 AND 3000 AND dust BETWEEN 0 AND 2000"
    " AND airquality_raw BETWEEN 0 AND 300")

CONVERT_SENSOR_UNITS_SQL = """
SELECT DISTINCT msg_id, source, (9.0 / 5.0) * temperature + 32 AS temperature_f FROM sensor_readings
"""

LOWERCASE_FIELDS_SQL = """
SELECT DISTINCT msg_id, lower(timestamp) AS timestamp, lower(source) AS source, longitude, latitude,
       temperature, humidity, light, dust, airquality_raw
FROM sensor_readings
"""

SAMPLE_ROUTES_SQL = """
WITH m AS (SELECT DISTINCT msg_id FROM sensor_readings)
SELECT msg_id, r AS route FROM m, (VALUES ('update'), ('insert')) t(r)
WHERE md5(r || ':' || CAST(msg_id AS VARCHAR)) < '8'
"""

UNPIVOT_MEASURES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, temperature, humidity, light, dust, airquality_raw FROM sensor_readings)
SELECT msg_id, metric, value
FROM (UNPIVOT m ON temperature, humidity, light, dust, airquality_raw INTO NAME metric VALUE value)
WHERE value IS NOT NULL
"""

ROUTE_BY_EXISTENCE_SENSORS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL})
SELECT msg_id, CASE WHEN lower(trim(v.source)) IN (SELECT source FROM sensor_store)
                    THEN 'update' ELSE 'insert' END AS action
FROM v
"""

STORE_INSERTS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL})
SELECT msg_id, lower(timestamp) AS timestamp, lower(source) AS source, longitude, latitude,
       temperature, humidity, light, dust, airquality_raw
FROM v WHERE md5('insert:' || CAST(msg_id AS VARCHAR)) < '8'
"""

STORE_UPDATES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}),
u AS (SELECT msg_id, lower(trim(source)) AS source_key FROM v
      WHERE md5('update:' || CAST(msg_id AS VARCHAR)) < '8')
SELECT u.msg_id, u.source_key, s.source IS NOT NULL AS found, s.timestamp AS stored_timestamp,
       s.updated_at AT TIME ZONE 'UTC' AS stored_updated_at
FROM u LEFT JOIN sensor_store s ON s.source = u.source_key
"""

INTERPOLATE_SENSORS_SQL = f"""
WITH v AS (SELECT DISTINCT msg_id, lower(timestamp) AS timestamp, lower(source) AS source, longitude,
                  latitude, temperature, humidity, light, dust, airquality_raw
           FROM sensor_readings WHERE {_VALID_SQL})
SELECT bucket, n, msg_id, f.timestamp, f.source, f.longitude, f.latitude, temperature, humidity, light,
       dust, airquality_raw
FROM (SELECT msg_id // 5 AS bucket, count(*) AS n, min(msg_id) AS msg_id,
             arg_min(struct_pack(timestamp := timestamp, source := source, longitude := longitude,
                                 latitude := latitude), msg_id) AS f,
             avg(temperature) AS temperature, avg(humidity) AS humidity, avg(light) AS light,
             avg(dust) AS dust, avg(airquality_raw) AS airquality_raw
      FROM v GROUP BY msg_id // 5)
"""

FORECAST_SENSORS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}),
b AS (SELECT msg_id // 5 AS bucket, min(msg_id) AS msg_id, avg(temperature) AS temperature,
             avg(humidity) AS humidity, avg(light) AS light, avg(dust) AS dust,
             avg(airquality_raw) AS airquality_raw FROM v GROUP BY 1),
s AS (SELECT msg_id // 5 AS bucket, msg_id, false AS is_interpolated, temperature, humidity, light,
             dust, airquality_raw FROM v
      UNION ALL SELECT bucket, msg_id, true, temperature, humidity, light, dust, airquality_raw FROM b),
x AS (SELECT *, row_number() OVER (ORDER BY bucket, is_interpolated, msg_id) AS x FROM s),
u AS (UNPIVOT x ON temperature, humidity, light, dust, airquality_raw INTO NAME metric VALUE value),
f AS (SELECT msg_id, is_interpolated, metric, x, count(*) OVER w AS n,
             regr_slope(value, x) OVER w AS b, regr_intercept(value, x) OVER w AS a
      FROM u WINDOW w AS (PARTITION BY metric ORDER BY x ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT msg_id, is_interpolated, metric, CAST(h AS INTEGER) AS step, a + b * (x + h) AS forecast
FROM f, range(1, 11) t(h) WHERE n >= 2
"""

UPSERT_SENSOR_STORE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sensor_readings WHERE {_VALID_SQL}
             AND regexp_matches(timestamp, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')
             AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL AND source IS NOT NULL),
k AS (SELECT *, lower(trim(source)) AS key, CAST(timestamp AS TIMESTAMPTZ) AS ts FROM v),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY ts DESC, msg_id DESC) AS rn
                     FROM k) WHERE rn = 1),
j AS (SELECT n.*, s.source AS s_source, s.timestamp AS s_timestamp, s.longitude AS s_longitude,
             s.latitude AS s_latitude, s.temperature AS s_temperature, s.humidity AS s_humidity,
             s.light AS s_light, s.dust AS s_dust, s.airquality_raw AS s_airquality_raw,
             CAST(s.timestamp AS TIMESTAMPTZ) AS s_ts
      FROM n FULL OUTER JOIN sensor_store s ON n.key = s.source),
t AS (SELECT *, msg_id IS NOT NULL AND (s_source IS NULL OR ts >= s_ts) AS take FROM j)
SELECT CASE WHEN take THEN timestamp ELSE s_timestamp END AS timestamp, coalesce(key, s_source) AS source,
       CASE WHEN take THEN longitude ELSE s_longitude END AS longitude,
       CASE WHEN take THEN latitude ELSE s_latitude END AS latitude,
       CASE WHEN take THEN temperature ELSE s_temperature END AS temperature,
       CASE WHEN take THEN humidity ELSE s_humidity END AS humidity,
       CASE WHEN take THEN light ELSE s_light END AS light,
       CASE WHEN take THEN dust ELSE s_dust END AS dust,
       CASE WHEN take THEN airquality_raw ELSE s_airquality_raw END AS airquality_raw,
       CASE WHEN take THEN msg_id END AS source_msg_id
FROM t
"""

SHARD_ROUND_ROBIN_SQL = """
SELECT msg_id, CAST((row_number() OVER (ORDER BY msg_id) - 1) % 4 AS INTEGER) AS shard
FROM (SELECT DISTINCT msg_id FROM sensor_readings)
"""

FORECAST_STORE_SENSORS_SQL = f"""
WITH v AS (SELECT DISTINCT msg_id FROM sensor_readings WHERE {_VALID_SQL})
SELECT msg_id, r AS action FROM v, (VALUES ('insert'), ('update')) t(r)
WHERE md5(r || ':' || CAST(msg_id AS VARCHAR)) < '8'
"""


def sensor_messages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """``sensor_readings`` with one row per message, keeping ``columns`` (all by default)."""
    return distinct_messages(read_table(spark, tables_dir, "sensor_readings"), columns)


def lowercase_text(df: DataFrame, columns: list[str] = ("timestamp", "source")) -> DataFrame:
    """The parse step: lower-case the text fields, leave numbers alone."""
    return df.select(*[F.lower(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def source_key(source: Column | str = "source") -> Column:
    """Store key of a sensor: its source id lower-cased, surrounding spaces removed."""
    source = F.col(source) if isinstance(source, str) else source
    return F.lower(F.trim(source))


def routed(df: DataFrame, route: str) -> DataFrame:
    """Messages whose repeatable coin for ``route`` came up."""
    return df.where(route_coin(route, "msg_id"))


def route_rows(df: DataFrame, routes=ROUTES, name: str = "route") -> DataFrame:
    """``(msg_id, route)`` for every route whose coin came up; 0, 1 or 2 rows per id."""
    taken = F.array_compact(F.array(*[F.when(route_coin(r, "msg_id"), F.lit(r)) for r in routes]))
    return df.select("msg_id", F.explode(taken).alias(name))


# ---------------------------------------------------------------- jobs

SENSOR_AVERAGE_PER_SECOND_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM sensor_readings),
t AS (
  SELECT msg_id, CAST(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts, temperature, humidity, light, dust, airquality_raw
  FROM m WHERE regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
    AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL),
u AS (UNPIVOT t ON temperature, humidity, light, dust, airquality_raw INTO NAME metric VALUE value)
SELECT date_trunc('second', ts) AS window_start, metric, count(value) AS n, sum(value) AS total,
       sum(value) / count(value) AS mean, max(msg_id) AS msg_id
FROM u WHERE value IS NOT NULL GROUP BY 1, 2
"""


def sensor_average_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second of event time: count, sum and mean of each sensor measure.

    Rows whose timestamp is not ISO-8601 are dropped; nothing is range-checked.
    Plan: one shuffle to drop repeated deliveries, then a map-side partial
    aggregate per (second, metric).
    """
    msgs = sensor_messages(spark, tables_dir, ["msg_id", "timestamp", *SENSOR_MEASURES])
    timed = (msgs.select("msg_id", parse_iso8601("timestamp").alias("ts"), *SENSOR_MEASURES)
             .where(F.col("ts").isNotNull()))
    long = unpivot_measures(timed, ["msg_id", "ts"], SENSOR_MEASURES)
    return windowed_average(long, "ts", 1, ["metric"])


def unpivot_sensor_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(msg_id, metric, value)`` row per non-NULL measure of every message."""
    msgs = sensor_messages(spark, tables_dir, ["msg_id", *SENSOR_MEASURES])
    return unpivot_measures(msgs, ["msg_id"], SENSOR_MEASURES)


def _validate(spark: SparkSession, tables_dir: str, bounds, job: str,
              write_quarantine: bool = True) -> DataFrame:
    msgs = sensor_messages(spark, tables_dir)
    valid, invalid = split_valid(msgs, sensor_is_valid(bounds))
    if write_quarantine:
        write_table(invalid, f"{workspace_dir(spark, job, tables_dir)}/quarantine")
    return valid


def validate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose measures lie in range (positional coordinate bounds).

    Invalid rows go to the job's quarantine table.
    """
    return _validate(spark, tables_dir, SENSOR_BOUNDS_POSITIONAL, "validate_sensors")


def validate_sensors_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose measures lie in range, each coordinate bounded by its name."""
    return _validate(spark, tables_dir, SENSOR_BOUNDS_BY_NAME, "validate_sensors_by_name")


def convert_sensor_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures in degrees Fahrenheit: ``(9/5) * celsius + 32``."""
    msgs = sensor_messages(spark, tables_dir, ["msg_id", "source", "temperature"])
    return msgs.select("msg_id", "source",
                       (F.lit(9.0 / 5.0) * F.col("temperature") + F.lit(32.0)).alias("temperature_f"))


def lowercase_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its text fields lower-cased."""
    return lowercase_text(sensor_messages(spark, tables_dir))


def sample_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two independent, repeatable 50% samples named update and insert."""
    return route_rows(sensor_messages(spark, tables_dir, ["msg_id"]))


WINDOWED_CORRELATION_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM sensor_readings),
t AS (
  SELECT date_trunc('second', CAST(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC') AS window_start, temperature AS x, humidity AS y
  FROM m WHERE regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
    AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL)
SELECT window_start, count(*) AS n,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) <> 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM t GROUP BY 1
"""


def correlations(msgs: DataFrame) -> DataFrame:
    """Rows and correlation of temperature and humidity per second of event time."""
    rows = (msgs.select(parse_iso8601("timestamp").alias("ts"), "temperature", "humidity")
            .where(F.col("ts").isNotNull() & F.col("temperature").isNotNull()
                   & F.col("humidity").isNotNull()))
    return (rows.groupBy(tumbling_start("ts", 1).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n"),
                 population_correlation("temperature", "humidity").alias("correlation")))


def windowed_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per second of event time."""
    return correlations(sensor_messages(spark, tables_dir, ["msg_id", "timestamp", "temperature", "humidity"]))


def with_event_time(msgs: DataFrame) -> DataFrame:
    """Add ``event_time``, which can no longer be parsed once the text is lower-cased."""
    return msgs.withColumn("event_time", parse_iso8601("timestamp"))


def valid_sensor_messages(spark: SparkSession, tables_dir: str, with_bucket: bool = False) -> DataFrame:
    """Deduplicated, lower-cased, valid readings with their ``event_time``.

    With ``with_bucket`` the rows also carry ``bucket = msg_id div 5`` and are
    hash-partitioned by it before deduplication, so dropping copies and the
    bucket aggregate that follows share a single shuffle.
    """
    raw = read_table(spark, tables_dir, "sensor_readings")
    if with_bucket:
        raw = raw.withColumn("bucket", bucket_of("msg_id")).repartition("bucket")
    msgs = distinct_messages(raw)
    return lowercase_text(with_event_time(msgs)).where(sensor_is_valid())


def interpolate_sensor_buckets(valid: DataFrame) -> DataFrame:
    """Bucket means of valid readings (``valid`` must carry ``bucket``)."""
    return bucket_means(valid, [], SENSOR_MEASURES,
                        ["timestamp", "source", "longitude", "latitude"])


def interpolate_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the valid readings of each bucket of five consecutive message ids.

    Identity, time, source and position come from the member with the lowest id.
    """
    return interpolate_sensor_buckets(valid_sensor_messages(spark, tables_dir, with_bucket=True))


def sensor_forecast_series(valid: DataFrame) -> DataFrame:
    """Valid rows plus one interpolated row per bucket, each with its bucket."""
    return bucket_series(valid, [], SENSOR_MEASURES)


def forecast_from_series(series: DataFrame, keys: list[str], window: int = 10, horizon: int = 10,
                         measures: list[str] = SENSOR_MEASURES,
                         block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Sliding forecasts over a bucket series: real rows of a bucket, then its mean.

    The series is materialized first: it is numbered in two branches (block
    sizes and ranks) and should be computed once.
    """
    return sliding_forecasts(
        materialize(series), keys, ["bucket", "is_interpolated", "msg_id"],
        block_of("bucket", max(block_rows // 6, 1)), measures, ["msg_id", "is_interpolated"],
        window=window, horizon=horizon)


def forecast_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-step least-squares forecasts of every sensor measure.

    One series per measure over all sources: valid rows and bucket means in
    ``(bucket, real before mean, msg_id)`` order.
    """
    series = sensor_forecast_series(valid_sensor_messages(spark, tables_dir, with_bucket=True))
    return forecast_from_series(series, []).select(
        "msg_id", "is_interpolated", "metric", "step", "forecast")


def store_existence(valid: DataFrame, store: DataFrame) -> DataFrame:
    """``(msg_id, action)``: update when the source is in the store, else insert."""
    keys = store.select(F.col("source").alias("_key"), F.lit(True).alias("_known"))
    joined = valid.withColumn("_key", source_key()).join(keys, "_key", "left")
    return joined.select("msg_id", F.when(F.col("_known"), F.lit("update"))
                         .otherwise(F.lit("insert")).alias("action"))


def route_by_existence_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings go to update when their source is stored, else to insert."""
    valid = sensor_messages(spark, tables_dir).where(sensor_is_valid())
    store = read_table(spark, tables_dir, "sensor_store")
    return store_existence(valid, store)


def insert_rows(valid_lower: DataFrame, *more: str) -> DataFrame:
    """Insert-routed valid records, all columns and those named in ``more``, text lower-cased."""
    return routed(valid_lower, "insert").select("msg_id", *SENSOR_COLUMNS, *more)


def update_rows(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Change-log rows for update-routed records: the stored row of their source."""
    known = store.select(F.col("source").alias("source_key"),
                         F.col("timestamp").alias("stored_timestamp"),
                         F.col("updated_at").alias("stored_updated_at"),
                         F.lit(True).alias("_found"))
    rows = routed(valid, "update").select("msg_id", source_key().alias("source_key"))
    joined = rows.join(known, "source_key", "left")
    return joined.select("msg_id", "source_key",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                         "stored_timestamp", "stored_updated_at")


def acknowledgements(rows: DataFrame, action: str) -> DataFrame:
    return rows.select("msg_id", F.lit(action).alias("action"))


def route_acknowledgements(valid: DataFrame) -> DataFrame:
    """One acknowledgement per valid message and route it takes; the stores are not needed for it."""
    return route_rows(valid, name="action")


def append_acknowledged(rows: DataFrame, table: str, acks: str, action: str) -> DataFrame:
    """Append ``rows`` to ``table`` and their acknowledgements to ``acks``; returns the rows of this run."""
    rows = stored(rows)
    append_new(rows, table, ["msg_id"])
    append_new(acknowledgements(rows, action), acks, ["msg_id", "action"])
    return rows


def store_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-routed valid records, appended to the insert table and acknowledged."""
    rows = insert_rows(valid_sensor_messages(spark, tables_dir))
    out = workspace_dir(spark, "store_inserts", tables_dir)
    return append_acknowledged(rows, f"{out}/inserts", f"{out}/acks", "insert")


def store_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of update-routed sources, appended to a change log and acknowledged."""
    valid = sensor_messages(spark, tables_dir).where(sensor_is_valid())
    store = read_table(spark, tables_dir, "sensor_store")
    rows = update_rows(valid, store)
    out = workspace_dir(spark, "store_updates", tables_dir)
    return append_acknowledged(rows, f"{out}/change_log", f"{out}/acks", "update")


def upsert_sensors(valid: DataFrame, store: DataFrame, path: str) -> DataFrame:
    """Merge the newest valid reading per source key into the store at ``path``, which starts as ``store``.

    A new key takes its newest reading; a stored key takes it only when the
    reading is not older than the stored row. ``source_msg_id`` names the
    reading that wrote the row, NULL for untouched rows.
    """
    values = ["timestamp", "longitude", "latitude", *SENSOR_MEASURES]
    timed = (valid.select("msg_id", parse_iso8601("timestamp").alias("at"), source_key().alias("source"), *values)
             .where(F.col("at").isNotNull() & F.col("source").isNotNull()))
    newest = (timed.groupBy("source")
              .agg(F.max_by(F.struct("at", "msg_id", *values), F.struct("at", "msg_id")).alias("r"))
              .select("source", "r.*"))
    merged = upsert_newest(newest, store.withColumn("at", parse_iso8601("timestamp")), path, ["source"], values)
    return merged.select("timestamp", "source", *values[1:], "source_msg_id")


def upsert_sensor_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest valid reading per source into the sensor store."""
    valid = sensor_messages(spark, tables_dir).where(sensor_is_valid())
    path = f"{workspace_dir(spark, 'upsert_sensor_store', tables_dir)}/sensor_store"
    return upsert_sensors(valid, read_table(spark, tables_dir, "sensor_store"), path)


def encode_lines(msgs: DataFrame) -> DataFrame:
    """``msg_id@payload`` lines: the nine columns after the id, comma-joined.

    NULL becomes an empty field; doubles print as plain shortest decimals.
    """
    numbers = [c for c in SENSOR_COLUMNS if c not in ("timestamp", "source")]
    printed = with_plain_numbers(msgs, {f"_txt_{c}": F.col(c) for c in numbers})
    parts = [F.coalesce(F.col(c) if c in ("timestamp", "source") else F.col(f"_txt_{c}"), F.lit(""))
             for c in SENSOR_COLUMNS]
    return printed.select("msg_id", F.concat(F.col("msg_id").cast("string"), F.lit("@"),
                                             F.concat_ws(",", *parts)).alias("line"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every message as an ``id@payload`` text line."""
    lines = materialize(encode_lines(sensor_messages(spark, tables_dir)))
    write_table(lines.select("line"), f"{workspace_dir(spark, 'encode_messages', tables_dir)}/lines",
                fmt="text")
    return lines


def decode_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed sensor rows from ``id@payload`` lines.

    The line splits at its first ``@`` only; the payload splits at every comma
    into the nine columns, empty fields become NULL, numbers are read as DOUBLE.
    Lines whose id is not an integer give a NULL ``msg_id``.
    """
    parts = F.split(F.col(line_col), "@", 2)
    fields = F.split(F.get(parts, 1), ",", -1)
    cells = [F.nullif(F.get(fields, i), F.lit("")) for i in range(len(SENSOR_COLUMNS))]
    typed = [cells[i].alias(c) if c in ("timestamp", "source") else cells[i].try_cast("double").alias(c)
             for i, c in enumerate(SENSOR_COLUMNS)]
    return lines.select(F.get(parts, 0).try_cast("bigint").alias("msg_id"), *typed)


def shard_messages(msgs: DataFrame, shards: int = 4, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Deal messages round-robin: the i-th message by id (from 0) goes to shard i mod n."""
    numbered = sequence_number(msgs, [], ["msg_id"], block_of("msg_id", block_rows), "_i")
    return numbered.withColumn("shard", F.pmod(F.col("_i") - 1, F.lit(shards)).cast("int")).drop("_i")


def shard_round_robin(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """Shard assignment of every message; each shard is written as CSV with a header."""
    dealt = materialize(shard_messages(materialize(sensor_messages(spark, tables_dir)), shards))
    write_table(dealt, f"{workspace_dir(spark, 'shard_round_robin', tables_dir)}/shards",
                fmt="csv", partition_by=["shard"], header=True)
    return dealt.select("msg_id", "shard")


SENSOR_QUALITY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT * FROM sensor_readings),
t AS (SELECT *, lower(trim(source)) AS key,
             CASE WHEN regexp_matches(timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$')
                  THEN TRY_CAST(timestamp AS TIMESTAMPTZ) END AS ts FROM m)
SELECT key AS source, date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, count(*) AS messages,
       count(*) FILTER (WHERE coalesce(longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180
            AND temperature BETWEEN -40 AND 50 AND humidity BETWEEN 0 AND 100 AND light BETWEEN 0 AND 3000
            AND dust BETWEEN 0 AND 2000 AND airquality_raw BETWEEN 0 AND 300, false)) AS valid,
       count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE NOT coalesce(longitude BETWEEN -90 AND 90, false)) AS failed_longitude,
       count(*) FILTER (WHERE NOT coalesce(latitude BETWEEN -180 AND 180, false)) AS failed_latitude,
       count(*) FILTER (WHERE NOT coalesce(temperature BETWEEN -40 AND 50, false)) AS failed_temperature,
       count(*) FILTER (WHERE NOT coalesce(humidity BETWEEN 0 AND 100, false)) AS failed_humidity,
       count(*) FILTER (WHERE NOT coalesce(light BETWEEN 0 AND 3000, false)) AS failed_light,
       count(*) FILTER (WHERE NOT coalesce(dust BETWEEN 0 AND 2000, false)) AS failed_dust,
       count(*) FILTER (WHERE NOT coalesce(airquality_raw BETWEEN 0 AND 300, false)) AS failed_airquality_raw
FROM t GROUP BY 1, 2
"""


def sensor_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and hour of event time: messages, valid ones, unreadable
    timestamps and failures of each range rule (positional bounds).

    The source key is lower-cased and trimmed; messages without a readable
    timestamp are counted under a NULL hour. A partial aggregate per task
    keeps a busy sensor from landing on one reducer with all its rows.
    """
    msgs = sensor_messages(spark, tables_dir)
    ts = parse_iso8601("timestamp")
    rules = [F.count_if(~within(c, lo, hi)).alias(f"failed_{c}")
             for c, (lo, hi) in SENSOR_BOUNDS_POSITIONAL.items()]
    return (msgs.groupBy(source_key().alias("source"),
                         tumbling_start(ts, 3600).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(sensor_is_valid()).alias("valid"),
                 F.count_if(ts.isNull()).alias("bad_timestamp"), *rules))


_GOOD_SQL = {"temperature": "-40 AND 50", "humidity": "0 AND 100", "light": "0 AND 3000", "dust": "0 AND 2000",
             "airquality_raw": "0 AND 300"}

FILL_SENSOR_GAPS_SQL = f"""
WITH r AS (
  SELECT DISTINCT msg_id, CAST(timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS ts, lower(trim(source, ' ')) AS source,
         {", ".join(f"CASE WHEN {m} BETWEEN {bounds} THEN {m} END AS {m}" for m, bounds in _GOOD_SQL.items())}
  FROM sensor_readings
  WHERE source IS NOT NULL AND TRY_CAST(timestamp AS TIMESTAMPTZ) IS NOT NULL AND regexp_matches(timestamp,
        '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})$')),
{", ".join(f"""{m}_points AS (SELECT source, ts, avg({m}) AS value FROM r WHERE {m} IS NOT NULL GROUP BY 1, 2),
{m}_lines AS (SELECT r.msg_id, b.value + CASE WHEN a.ts > b.ts THEN
                       (a.value - b.value) * epoch_us(r.ts - b.ts) / epoch_us(a.ts - b.ts) ELSE 0 END AS value
              FROM r ASOF JOIN {m}_points b ON r.source = b.source AND r.ts >= b.ts
                     ASOF JOIN {m}_points a ON r.source = a.source AND r.ts <= a.ts)""" for m in _GOOD_SQL)}
SELECT r.msg_id, r.ts, r.source, {", ".join(f"coalesce(r.{m}, {m}_lines.value) AS {m}" for m in _GOOD_SQL)},
       {" + ".join(f"CAST(r.{m} IS NULL AND {m}_lines.value IS NOT NULL AS INTEGER)" for m in _GOOD_SQL)} AS filled
FROM r {" ".join(f"LEFT JOIN {m}_lines ON r.msg_id = {m}_lines.msg_id" for m in _GOOD_SQL)}
"""


def filled_readings(messages: DataFrame, block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Readings whose missing and impossible measures follow the same sensor's good values over time.

    A sensor is its source, lower-cased and trimmed. Readings without a readable time or a
    source are dropped. ``filled`` counts the measures that were replaced.
    """
    timed = (messages.select("msg_id", parse_iso8601("timestamp").alias("ts"), source_key().alias("source"),
                             *[F.when(within(m, *SENSOR_BOUNDS_POSITIONAL[m]), F.col(m)).alias(m) for m in SENSOR_MEASURES])
             .where(F.col("ts").isNotNull() & F.col("source").isNotNull()))
    bad = sum(F.col(m).isNull().cast("int") for m in SENSOR_MEASURES)
    whole = fill_between(timed.withColumn("_us", F.unix_micros("ts")).withColumn("_bad", bad),
                         ["source"], "_us", SENSOR_MEASURES, block_length)
    return whole.select("msg_id", "ts", "source", *SENSOR_MEASURES, (F.col("_bad") - bad).alias("filled"))


def fill_sensor_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and impossible sensor measures, interpolated over time between the same sensor's good values."""
    return filled_readings(sensor_messages(spark, tables_dir, ["msg_id", "timestamp", "source", *SENSOR_MEASURES]))


def audit_lines(df: DataFrame, role: str, clock: Column | None = None, more: list[str] = ()) -> DataFrame:
    """One audit line per row: role, message id, wall-clock epoch millis and the columns in ``more``."""
    clock = F.current_timestamp() if clock is None else clock
    return df.select(F.lit(role).alias("role"), "msg_id", F.unix_millis(clock).alias("epoch_ms"), *more)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source log of every delivered reading, repeated deliveries included.

    The log names the file that each line came in, so a rerun adds only lines of new files.
    """
    source = F.concat_ws(" ", "_metadata.file_path", F.unix_micros("_metadata.file_modification_time"))
    readings = read_table(spark, tables_dir, "sensor_readings").select("msg_id", source.alias("source_file"))
    lines = stored(audit_lines(readings, "spout", more=["source_file"]))
    append_new(lines, f"{workspace_dir(spark, 'source_audit', tables_dir)}/source_log", ["source_file"])
    return lines.drop("source_file")
