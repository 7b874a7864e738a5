"""Air-speed jobs over ``airspeed_readings``: 7-second means, the outbox monitor
and per-station circular autocorrelation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.autocorrelation import circular_autocorrelation as _autocorrelation
from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, sequence_number
from sensorium.operators.series import around, median_of
from sensorium.session import materialize, workspace_dir
from sensorium.sinks.files import write_table
from sensorium.sources.tables import distinct_messages, read_table

TOPIC = "inputstream"
WINDOW_SECONDS = 7


def airspeed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated readings with an air speed."""
    msgs = distinct_messages(read_table(spark, tables_dir, "airspeed_readings"))
    return msgs.where(F.col("air_speed").isNotNull())


def window_means(readings: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Per epoch-aligned window of ``epoch_s`` over all stations: ``n``, exact sum,
    mean and the largest id. ``window_epoch_s`` is the window start in seconds."""
    start = (F.floor(F.col("epoch_s") / F.lit(seconds)) * F.lit(seconds)).cast("bigint")
    return (readings.groupBy(start.alias("window_epoch_s"))
            .agg(F.count("air_speed").alias("n"), F.sum("air_speed").alias("total"),
                 F.max("msg_id").alias("msg_id"))
            .withColumn("mean_air_speed", F.col("total") / F.col("n")))


AIRSPEED_WINDOW_MEAN_SQL = """
WITH m AS (SELECT DISTINCT * FROM airspeed_readings WHERE air_speed IS NOT NULL)
SELECT to_timestamp(floor(epoch_s / 7) * 7) AT TIME ZONE 'UTC' AS window_start, count(*) AS n,
       sum(air_speed) / count(*) AS mean_air_speed, max(msg_id) AS msg_id
FROM m GROUP BY floor(epoch_s / 7)
"""


def airspeed_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean air speed over all stations per 7-second window of event time."""
    means = window_means(airspeed_messages(spark, tables_dir))
    return means.select(F.timestamp_seconds("window_epoch_s").alias("window_start"), "n",
                        "mean_air_speed", "msg_id")


def mean_text(total: Column, n: Column) -> Column:
    """``total / n`` rounded half away from zero to 2 decimals, printed with exactly 2.

    Integer arithmetic on cents keeps the rounding exact for any count.
    """
    scaled = F.abs(total).cast("bigint") * F.lit(200) + n.cast("bigint")
    cents = F.call_function("div", scaled, n.cast("bigint") * F.lit(2))
    sign = F.when((total < 0) & (cents > 0), F.lit("-")).otherwise(F.lit(""))
    whole = F.call_function("div", cents, F.lit(100).cast("bigint")).cast("string")
    frac = F.lpad(F.pmod(cents, F.lit(100)).cast("string"), 2, "0")
    return F.concat(sign, whole, F.lit("."), frac)


def single_rows(readings: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Outbox rows of kind 1: every reading as ``epoch_s,1,air_speed``."""
    return readings.select(F.lit(topic).alias("topic"), F.lit(1).alias("kind"), "msg_id", "epoch_s",
                           F.concat_ws(",", F.col("epoch_s").cast("string"), F.lit("1"),
                                       F.col("air_speed").cast("string")).alias("payload"))


def mean_payload() -> Column:
    """A window's outbox text ``start,2,mean``, from its start, sum and count."""
    return F.concat_ws(",", F.col("window_epoch_s").cast("string"), F.lit("2"), mean_text(F.col("total"), F.col("n")))


def mean_rows(means: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Outbox rows of kind 2: every window's mean."""
    return means.select(F.lit(topic).alias("topic"), F.lit(2).alias("kind"), "msg_id",
                        F.col("window_epoch_s").alias("epoch_s"), mean_payload().alias("payload"))


AIRSPEED_MONITOR_SQL = """
WITH m AS (SELECT DISTINCT * FROM airspeed_readings WHERE air_speed IS NOT NULL),
w AS (SELECT (epoch_s // 7) * 7 AS ws, count(*) AS n, sum(air_speed) AS total, max(msg_id) AS msg_id
      FROM m GROUP BY 1),
c AS (SELECT *, (abs(total) * 200 + n) // (2 * n) AS cents FROM w)
SELECT 'inputstream' AS topic, 1 AS kind, msg_id, epoch_s,
       CAST(epoch_s AS VARCHAR) || ',1,' || CAST(air_speed AS VARCHAR) AS payload
FROM m
UNION ALL
SELECT 'inputstream', 2, msg_id, ws,
       CAST(ws AS VARCHAR) || ',2,' || CASE WHEN total < 0 AND cents > 0 THEN '-' ELSE '' END
       || CAST(cents // 100 AS VARCHAR) || '.' || lpad(CAST(cents % 100 AS VARCHAR), 2, '0')
FROM c
"""


def airspeed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every reading and every 7-second mean to the outbox topic folder."""
    readings = airspeed_messages(spark, tables_dir)
    rows = single_rows(readings).unionByName(mean_rows(window_means(readings)))
    path = f"{workspace_dir(spark, 'airspeed_monitor', tables_dir)}/outbox"
    write_table(rows, path, partition_by=["topic"])
    return spark.read.parquet(path).select("topic", "kind", "msg_id", "epoch_s", "payload")


def station_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``station, lag, ac``: circular autocorrelation of each station's series."""
    series = airspeed_messages(spark, tables_dir).select("station", "epoch_s", "msg_id", "air_speed")
    return _autocorrelation(materialize(series), "station", ["epoch_s", "msg_id"], "air_speed")


# All-pairs statement of the circular autocorrelation (quadratic; for checking only).
CIRCULAR_AUTOCORRELATION_SQL = """
WITH m AS (SELECT DISTINCT * FROM airspeed_readings WHERE air_speed IS NOT NULL),
s AS (SELECT station, air_speed AS x, row_number() OVER (PARTITION BY station ORDER BY epoch_s, msg_id) - 1 AS i,
             count(*) OVER (PARTITION BY station) AS n FROM m)
SELECT l.station, l.i AS lag, CAST(sum(a.x * b.x) AS BIGINT) AS ac
FROM s l JOIN s a ON a.station = l.station
         JOIN s b ON b.station = l.station AND b.i = (a.i - l.i + l.n) % l.n
GROUP BY l.station, l.i
"""

NORMALIZED_AUTOCORRELATION_SQL = f"""
WITH ac AS ({CIRCULAR_AUTOCORRELATION_SQL})
SELECT a.station, a.lag, CASE WHEN z.ac <> 0 THEN CAST(a.ac AS DOUBLE) / z.ac END AS r
FROM ac a JOIN ac z ON z.station = a.station AND z.lag = 0
"""


def circular_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular autocorrelation at every lag of each station's air-speed series."""
    return station_autocorrelation(spark, tables_dir)


def normalized_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular autocorrelation divided by its lag-0 value (NULL when that is 0)."""
    ac = materialize(station_autocorrelation(spark, tables_dir))
    zero = ac.where(F.col("lag") == 0).select("station", F.col("ac").alias("ac0"))
    return ac.join(zero, "station").select(
        "station", "lag", F.try_divide(F.col("ac").cast("double"), F.col("ac0").cast("double"))
        .alias("r"))


CLEAN_AIRSPEED_SQL = """
WITH r AS (SELECT DISTINCT * FROM airspeed_readings WHERE air_speed IS NOT NULL),
l AS (SELECT *, list(air_speed) OVER (PARTITION BY station ORDER BY epoch_s, msg_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS near
      FROM r),
m AS (SELECT *, list_median(near) AS m FROM l),
d AS (SELECT *, list_median(list_transform(near, lambda v: abs(v - m))) AS d FROM m)
SELECT msg_id, station, epoch_s, air_speed, abs(air_speed - m) > 3 * 1.4826 * d AS is_spike,
       CASE WHEN abs(air_speed - m) > 3 * 1.4826 * d THEN m ELSE air_speed END AS clean_speed
FROM d
"""


def despiked(readings: DataFrame, reach: int = 5, limit: float = 3.0, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Readings with ``is_spike`` and ``clean_speed``, by each station's order of event time.

    A reading is a spike if it lies more than ``limit`` standard deviations, estimated from the
    median deviation, from the median of its neighbourhood: ``reach`` readings on either side.
    """
    numbered = sequence_number(readings, ["station"], ["epoch_s", "msg_id"], block_of("epoch_s", block_rows), "_x")
    near = around(numbered, ["station"], "_x", "air_speed", reach, "_near").withColumn("_m", median_of(F.col("_near")))
    spread = median_of(F.transform("_near", lambda v: F.abs(v - F.col("_m"))))
    spike = F.abs(F.col("air_speed") - F.col("_m")) > F.lit(limit * 1.4826) * F.col("_d")
    return near.withColumn("_d", spread).withColumn("is_spike", spike).select(
        "msg_id", "station", "epoch_s", "air_speed", "is_spike",
        F.when(F.col("is_spike"), F.col("_m")).otherwise(F.col("air_speed").cast("double")).alias("clean_speed"))


def clean_airspeed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spikes in every station's series, each with the median of the readings around it."""
    return despiked(materialize(airspeed_messages(spark, tables_dir)))
