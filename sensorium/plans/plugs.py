"""Smart-plug jobs over ``plug_readings`` (and ``plug_store``).

A plug series is a device key ``(house_id, household_id, plug_id, property)``;
one busy device may send a large share of all rows, so every per-device order
is computed in blocks (:mod:`sensorium.operators.ordering`).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators.aggregates import windowed_average
from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of
from sensorium.operators.series import (bucket_means, bucket_of, bucket_series, run_means,
                                        sliding_forecasts)
from sensorium.operators.validation import plug_is_valid, split_valid
from sensorium.plans.sensors import append_acknowledged, routed
from sensorium.schemas import PLUG_DEVICE_KEY, PLUG_READINGS
from sensorium.session import materialize, workspace_dir
from sensorium.sinks.files import write_table
from sensorium.sinks.stores import upsert_newest
from sensorium.sources.tables import distinct_messages, read_table

PLUG_COLUMNS = PLUG_READINGS.fieldNames()

# DuckDB statements of the jobs' results, over views named after the tables.
_VALID_SQL = "((property = 0 AND value BETWEEN 0 AND 10000) OR (property = 1 AND value BETWEEN 0 AND 1000))"
_KEY_SQL = "house_id, household_id, plug_id, property"

VALIDATE_PLUGS_SQL = f"SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL}"

CONVERT_PLUG_UNITS_SQL = """
SELECT DISTINCT msg_id, property, CASE WHEN property = 0 THEN value * 3600.0 ELSE value / 1000.0 END AS value
FROM plug_readings
"""

FETCH_STORED_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL})
SELECT v.msg_id, v.house_id, v.household_id, v.plug_id, v.property, s.epoch_s AS stored_epoch_s,
       s.value AS stored_value
FROM v LEFT JOIN plug_store s USING ({_KEY_SQL})
"""

ROUTE_BY_EXISTENCE_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL})
SELECT v.msg_id, CASE WHEN s.epoch_s IS NOT NULL THEN 'update' ELSE 'insert' END AS action
FROM v LEFT JOIN plug_store s USING ({_KEY_SQL})
"""

STORE_INSERTS_PLUGS_SQL = f"""
SELECT DISTINCT * FROM plug_readings
WHERE {_VALID_SQL} AND md5('insert:' || CAST(msg_id AS VARCHAR)) < '8'
"""

STORE_UPDATES_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings
           WHERE {_VALID_SQL} AND md5('update:' || CAST(msg_id AS VARCHAR)) < '8')
SELECT v.msg_id, v.house_id, v.household_id, v.plug_id, v.property, s.epoch_s IS NOT NULL AS found,
       s.epoch_s AS stored_epoch_s, s.value AS stored_value
FROM v LEFT JOIN plug_store s USING ({_KEY_SQL})
"""

INTERPOLATE_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL})
SELECT property, msg_id // 5 AS bucket, count(*) AS n, min(msg_id) AS msg_id, arg_min(id, msg_id) AS id,
       arg_min(epoch_s, msg_id) + 1 AS epoch_s, avg(value) AS value, arg_min(plug_id, msg_id) AS plug_id,
       arg_min(household_id, msg_id) AS household_id, arg_min(house_id, msg_id) AS house_id
FROM v GROUP BY property, msg_id // 5
"""

FORECAST_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL}),
b AS (SELECT property, msg_id // 5 AS bucket, min(msg_id) AS msg_id, avg(value) AS value FROM v GROUP BY 1, 2),
s AS (SELECT property, msg_id // 5 AS bucket, msg_id, false AS is_interpolated, value FROM v
      UNION ALL SELECT property, bucket, msg_id, true, value FROM b),
x AS (SELECT *, row_number() OVER (PARTITION BY property ORDER BY bucket, is_interpolated, msg_id) AS x FROM s),
f AS (SELECT property, msg_id, is_interpolated, x, count(*) OVER w AS n,
             regr_slope(value, x) OVER w AS b, regr_intercept(value, x) OVER w AS a
      FROM x WINDOW w AS (PARTITION BY property ORDER BY x ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT property, msg_id, is_interpolated, CAST(h AS INTEGER) AS step, a + b * (x + h) AS forecast
FROM f, range(1, 11) t(h) WHERE n >= 2
"""

COUNT_WINDOW_AVERAGE_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM plug_readings WHERE value IS NOT NULL AND NOT isnan(value)),
x AS (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL} ORDER BY msg_id) AS x FROM m)
SELECT house_id, household_id, plug_id, property, (x - 1) // 60 AS run, avg(value) AS mean,
       max(msg_id) AS last_msg_id
FROM x GROUP BY house_id, household_id, plug_id, property, (x - 1) // 60 HAVING count(*) = 60
"""

RESCALE_TIME_SQL = """
WITH m AS (SELECT DISTINCT msg_id, epoch_s FROM plug_readings)
SELECT msg_id, epoch_s,
       CAST(trunc((epoch_s - (SELECT min(epoch_s) FROM m)) * 0.01 * 1000) AS BIGINT) AS offset_ms
FROM m
"""

TIME_HORIZON_SQL = """
WITH m AS (SELECT DISTINCT msg_id, epoch_s FROM plug_readings)
SELECT msg_id, epoch_s FROM m WHERE epoch_s <= (SELECT min(epoch_s) FROM m) + 72000
"""

UPSERT_PLUG_STORE_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM plug_readings WHERE {_VALID_SQL}),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                                                  ORDER BY epoch_s DESC, msg_id DESC) AS rn FROM v)
      WHERE rn = 1),
j AS (SELECT {_KEY_SQL}, n.epoch_s AS r_epoch_s, n.value AS r_value, n.msg_id,
             s.epoch_s AS s_epoch_s, s.value AS s_value
      FROM n FULL OUTER JOIN plug_store s USING ({_KEY_SQL})),
t AS (SELECT *, msg_id IS NOT NULL AND (s_epoch_s IS NULL OR r_epoch_s >= s_epoch_s) AS take FROM j)
SELECT {_KEY_SQL}, CASE WHEN take THEN r_epoch_s ELSE s_epoch_s END AS epoch_s,
       CASE WHEN take THEN r_value ELSE s_value END AS value, CASE WHEN take THEN msg_id END AS source_msg_id
FROM t
"""

FORECAST_STORE_PLUGS_SQL = f"""
WITH v AS (SELECT DISTINCT msg_id FROM plug_readings WHERE {_VALID_SQL})
SELECT msg_id, r AS action FROM v, (VALUES ('insert'), ('update')) t(r)
WHERE md5(r || ':' || CAST(msg_id AS VARCHAR)) < '8'
"""


def plug_messages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """``plug_readings`` with one row per message, keeping ``columns`` (all by default)."""
    return distinct_messages(read_table(spark, tables_dir, "plug_readings"), columns)


def valid_plug_messages(spark: SparkSession, tables_dir: str, with_bucket: bool = False) -> DataFrame:
    """Deduplicated readings of known properties with in-range values.

    With ``with_bucket`` rows carry ``bucket = msg_id div 5`` and are
    partitioned by it first, so deduplication and the bucket aggregate share
    one shuffle.
    """
    raw = read_table(spark, tables_dir, "plug_readings")
    if with_bucket:
        raw = raw.withColumn("bucket", bucket_of("msg_id")).repartition("bucket")
    return distinct_messages(raw).where(plug_is_valid())


PLUG_AVERAGE_PER_SECOND_SQL = """
WITH m AS (SELECT DISTINCT * FROM plug_readings)
SELECT to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS window_start, property, count(value) AS n,
       sum(value) AS total, sum(value) / count(value) AS mean, max(msg_id) AS msg_id
FROM m WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2
"""


def plug_average_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second of event time and property: count, sum and mean of plug values."""
    msgs = plug_messages(spark, tables_dir, ["msg_id", "epoch_s", "value", "property"])
    timed = msgs.withColumn("ts", F.timestamp_seconds("epoch_s"))
    return windowed_average(timed, "ts", 1, ["property"], skip_nan=True)


def convert_plug_values(df: DataFrame) -> DataFrame:
    """kWh to kJ for property 0, W to kW for every other property."""
    return df.withColumn("value", F.when(F.col("property") == 0, F.col("value") * F.lit(3600.0))
                         .otherwise(F.col("value") / F.lit(1000.0)))


def convert_plug_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's value in kJ (work) or kW (load)."""
    msgs = plug_messages(spark, tables_dir, ["msg_id", "property", "value"])
    return convert_plug_values(msgs)


def validate_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of known properties with in-range values; the rest is quarantined."""
    valid, invalid = split_valid(plug_messages(spark, tables_dir), plug_is_valid())
    write_table(invalid, f"{workspace_dir(spark, 'validate_plugs', tables_dir)}/quarantine")
    return valid


def stored_lookup(valid: DataFrame, store: DataFrame) -> DataFrame:
    """Attach the stored row of each reading's device key (NULLs when not stored).

    The store holds one row per key, so the join cannot multiply rows. Its
    size is measured at run time: adaptive execution broadcasts it when small
    and otherwise shuffles both sides, splitting a hot device's partition.
    """
    stored = store.select(*PLUG_DEVICE_KEY, F.col("epoch_s").alias("stored_epoch_s"),
                          F.col("value").alias("stored_value"), F.lit(True).alias("found"))
    joined = valid.join(stored, PLUG_DEVICE_KEY, "left")
    return joined.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


def fetch_stored_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid reading with the stored row for its device key."""
    valid = plug_messages(spark, tables_dir).where(plug_is_valid()).select("msg_id", *PLUG_DEVICE_KEY)
    store = read_table(spark, tables_dir, "plug_store")
    return stored_lookup(valid, store).select("msg_id", *PLUG_DEVICE_KEY, "stored_epoch_s",
                                              "stored_value")


def route_by_existence_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings go to update when their device key is stored, else to insert."""
    valid = plug_messages(spark, tables_dir).where(plug_is_valid()).select("msg_id", *PLUG_DEVICE_KEY)
    store = read_table(spark, tables_dir, "plug_store")
    return stored_lookup(valid, store).select(
        "msg_id", F.when(F.col("found"), F.lit("update")).otherwise(F.lit("insert")).alias("action"))


def plug_insert_rows(valid: DataFrame) -> DataFrame:
    return routed(valid, "insert").select(*PLUG_COLUMNS)


def plug_update_rows(valid: DataFrame, store: DataFrame) -> DataFrame:
    rows = routed(valid, "update").select("msg_id", *PLUG_DEVICE_KEY)
    return stored_lookup(rows, store).select("msg_id", *PLUG_DEVICE_KEY, "found",
                                             "stored_epoch_s", "stored_value")


def store_inserts_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-routed valid records, appended to the insert table and acknowledged."""
    rows = plug_insert_rows(valid_plug_messages(spark, tables_dir))
    out = workspace_dir(spark, "store_inserts_plugs", tables_dir)
    return append_acknowledged(rows, f"{out}/inserts", f"{out}/acks", "insert")


def store_updates_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows of update-routed device keys, appended to a change log and acknowledged."""
    rows = plug_update_rows(valid_plug_messages(spark, tables_dir),
                            read_table(spark, tables_dir, "plug_store"))
    out = workspace_dir(spark, "store_updates_plugs", tables_dir)
    return append_acknowledged(rows, f"{out}/change_log", f"{out}/acks", "update")


def upsert_plugs(valid: DataFrame, store: DataFrame, path: str) -> DataFrame:
    """Merge the newest valid reading per device key into the store at ``path``, which starts as ``store``.

    The newest reading has the largest ``(epoch_s, msg_id)``. A stored key takes it only
    when its time is not older than the stored one.
    """
    newest = (valid.groupBy(*PLUG_DEVICE_KEY)
              .agg(F.max_by(F.struct("epoch_s", "value", "msg_id"), F.struct("epoch_s", "msg_id")).alias("r"))
              .select(*PLUG_DEVICE_KEY, "r.*"))
    merged = upsert_newest(newest.withColumn("at", F.col("epoch_s")), store.withColumn("at", F.col("epoch_s")), path,
                           PLUG_DEVICE_KEY, ["epoch_s", "value"])
    return merged.drop("at")


def upsert_plug_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the newest valid reading per plug and property into the plug store."""
    valid = plug_messages(spark, tables_dir).where(plug_is_valid())
    path = f"{workspace_dir(spark, 'upsert_plug_store', tables_dir)}/plug_store"
    return upsert_plugs(valid, read_table(spark, tables_dir, "plug_store"), path)


def interpolate_plug_buckets(valid: DataFrame) -> DataFrame:
    """Per ``(property, bucket)``: mean value and the lowest member's fields, one second later."""
    means = bucket_means(valid, ["property"], ["value"],
                         ["id", "epoch_s", "plug_id", "household_id", "house_id"])
    return means.withColumn("epoch_s", F.col("epoch_s") + F.lit(1))


def interpolate_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid plug value per property over buckets of five consecutive ids."""
    means = interpolate_plug_buckets(valid_plug_messages(spark, tables_dir, with_bucket=True))
    return means.select("property", "bucket", "n", "msg_id", "id", "epoch_s", "value",
                        "plug_id", "household_id", "house_id")


def plug_forecast_series(valid: DataFrame) -> DataFrame:
    """Per property: valid rows plus one interpolated row per bucket."""
    return bucket_series(valid, ["property"], ["value"])


def plug_forecasts_from_series(series: DataFrame, window: int = 10, horizon: int = 10,
                               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    out = sliding_forecasts(materialize(series), ["property"], ["bucket", "is_interpolated", "msg_id"],
                            block_of("bucket", max(block_rows // 6, 1)), ["value"],
                            ["msg_id", "is_interpolated"], window=window, horizon=horizon)
    return out.select("property", "msg_id", "is_interpolated", "step", "forecast")


def forecast_plugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-step least-squares forecasts of plug values, one series per property."""
    series = plug_forecast_series(valid_plug_messages(spark, tables_dir, with_bucket=True))
    return plug_forecasts_from_series(series)


def count_window_average(spark: SparkSession, tables_dir: str, run_length: int = 60) -> DataFrame:
    """Mean of each complete run of 60 consecutive values per plug series."""
    msgs = plug_messages(spark, tables_dir, ["msg_id", *PLUG_DEVICE_KEY, "value"])
    values = msgs.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return run_means(materialize(values), PLUG_DEVICE_KEY, "msg_id", "value", run_length)


def first_epoch(readings: DataFrame) -> Column:
    """Smallest ``epoch_s``, as a scalar subquery. Repeated deliveries don't change it."""
    return readings.select(F.min("epoch_s")).scalar()


def rescale_offsets(msgs: DataFrame, first: Column, factor: float = 0.01) -> DataFrame:
    """``offset_ms = trunc(factor * (epoch_s - first) * 1000)`` in exact decimal arithmetic."""
    f = F.lit(Decimal(str(factor)))
    delta = (F.col("epoch_s") - first).cast("decimal(20,0)")
    return msgs.select("msg_id", "epoch_s",
                       (delta * f * F.lit(Decimal(1000))).cast("bigint").alias("offset_ms"))


def rescale_time(spark: SparkSession, tables_dir: str, factor: float = 0.01) -> DataFrame:
    """Each reading's replay offset: time since the first reading, scaled by ``factor``."""
    first = first_epoch(read_table(spark, tables_dir, "plug_readings"))
    return rescale_offsets(plug_messages(spark, tables_dir, ["msg_id", "epoch_s"]), first, factor)


def within_horizon(msgs: DataFrame, first: Column, factor: float = 0.01, horizon_s: int = 720) -> DataFrame:
    """Rows within ``horizon_s`` of scaled time from the first reading (inclusive)."""
    bound = Decimal(horizon_s) / Decimal(str(factor))
    limit = first.cast("decimal(38,6)") + F.lit(bound)
    return msgs.where(F.col("epoch_s").cast("decimal(38,6)") <= limit)


def time_horizon(spark: SparkSession, tables_dir: str, factor: float = 0.01) -> DataFrame:
    """Readings within the replay horizon of 12 minutes of scaled time."""
    first = first_epoch(read_table(spark, tables_dir, "plug_readings"))
    return within_horizon(plug_messages(spark, tables_dir, ["msg_id", "epoch_s"]), first, factor)


def union_sources(replicas: list[DataFrame]) -> DataFrame:
    """Merge receivers that replay the same input into one stream, tagged ``source_id``.

    Receiver ``k`` (from 1) tags its rows ``source_id = k``; rows are kept as
    they are, duplicates across receivers included.
    """
    tagged = [df.select(F.lit(k).cast("int").alias("source_id"), *df.columns)
              for k, df in enumerate(replicas, start=1)]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


PLUG_DEVICE_GAPS_SQL = """
WITH g AS (SELECT house_id, household_id, plug_id, property, epoch_s AS next_epoch_s,
                  lag(epoch_s) OVER (PARTITION BY house_id, household_id, plug_id, property ORDER BY epoch_s) AS last_epoch_s
           FROM (SELECT DISTINCT * FROM plug_readings))
SELECT house_id, household_id, plug_id, property, last_epoch_s, next_epoch_s, next_epoch_s - last_epoch_s AS gap_s
FROM g WHERE next_epoch_s - last_epoch_s > 300
"""


def device_gaps(readings: DataFrame, threshold_s: int = 300) -> DataFrame:
    """Silences of more than ``threshold_s`` seconds between readings of a device and property.

    Readings in one slot of that length are never further apart, so only the first and
    last of each slot count. They are found before the shuffle, and a busy device
    brings no more rows to its window than a quiet one.
    """
    slots = (readings.groupBy(*PLUG_DEVICE_KEY, F.floor(F.col("epoch_s") / threshold_s).alias("slot"))
             .agg(F.min("epoch_s").alias("next_epoch_s"), F.max("epoch_s").alias("end")))
    before = F.lag("end").over(Window.partitionBy(*PLUG_DEVICE_KEY).orderBy("slot"))
    return (slots.withColumn("last_epoch_s", before)
            .withColumn("gap_s", F.col("next_epoch_s") - F.col("last_epoch_s")).where(F.col("gap_s") > threshold_s)
            .select("house_id", "household_id", "plug_id", "property", "last_epoch_s", "next_epoch_s", "gap_s"))


def plug_device_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When smart plugs fell silent for more than five minutes."""
    return device_gaps(read_table(spark, tables_dir, "plug_readings"))


HOUSEHOLD_ENERGY_USE_SQL = """
WITH r AS (SELECT DISTINCT * FROM plug_readings WHERE property = 0 AND value BETWEEN 0 AND 10000),
d AS (SELECT house_id, household_id, plug_id, CAST(to_timestamp(epoch_s) AT TIME ZONE 'UTC' AS DATE) AS day,
             first(value ORDER BY epoch_s, msg_id) AS opening, last(value ORDER BY epoch_s, msg_id) AS closing
      FROM r GROUP BY 1, 2, 3, 4),
u AS (SELECT *, closing - coalesce(lag(closing) OVER (PARTITION BY house_id, household_id, plug_id ORDER BY day),
                                   opening) AS used FROM d)
SELECT house_id, household_id, day, count(*) AS plugs, sum(greatest(used, 0)) AS kwh,
       count(*) FILTER (WHERE used < 0) AS drops
FROM u GROUP BY 1, 2, 3
"""


def energy_use(readings: DataFrame, most_kwh: float = 10_000.0) -> DataFrame:
    """Energy per household and UTC day from the work counters of its plugs.

    A plug's day is folded to its first and last counter value before the shuffle.
    A counter that went back (a fault or a reset) adds nothing and counts in ``drops``.
    """
    plug, at = ["house_id", "household_id", "plug_id"], F.struct("epoch_s", "msg_id")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("epoch_s") / 86400).cast("int"))
    days = (readings.where((F.col("property") == 0) & F.col("value").between(0, most_kwh))
            .groupBy(*plug, day.alias("day"))
            .agg(F.min_by("value", at).alias("opening"), F.max_by("value", at).alias("closing")))
    before = F.lag("closing").over(Window.partitionBy(*plug).orderBy("day"))
    used = days.withColumn("used", F.col("closing") - F.coalesce(before, "opening"))
    return (used.groupBy("house_id", "household_id", "day")
            .agg(F.count(F.lit(1)).alias("plugs"), F.sum(F.greatest("used", F.lit(0.0))).alias("kwh"),
                 F.count_if(F.col("used") < 0).alias("drops")))


def household_energy_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy use of every household in kWh."""
    return energy_use(read_table(spark, tables_dir, "plug_readings"))
