"""Taxi-trip jobs over ``taxi_trips``: grid cells, tax rates, alerts and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.times import parse_taxi_time
from sensorium.operators.aggregates import tumbling_start, unpivot_measures, windowed_average
from sensorium.operators.ordering import DEFAULT_BLOCK_ROWS, block_of, running_sums
from sensorium.schemas import TAXI_MEASURES
from sensorium.session import materialize, workspace_dir
from sensorium.sinks.files import write_table
from sensorium.sources.tables import distinct_messages, read_table

TEXT_COLUMNS = ["taxi_id", "hack_license", "pickup_datetime", "dropoff_datetime", "payment_type"]
MONEY = "decimal(18,2)"
ALERT_THRESHOLD = 0.05

# The drop-off grid: rows of 0.05 degrees of latitude from 40.70 and columns of
# 0.05 degrees of longitude from -73.92 westwards, three columns per row.
GRID_LAT_ORIGIN, GRID_LAT_OFFSET = 40, 70
GRID_LON_ORIGIN, GRID_LON_OFFSET = 73, 92
GRID_CELL, GRID_COLUMNS = 5, 3
# The Manhattan box the grid is meant for.
BOX_LAT = (40.70, 40.85)
BOX_LON = (-74.02, -73.92)


def taxi_messages(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """``taxi_trips`` with one row per message, keeping ``columns`` (all by default)."""
    return distinct_messages(read_table(spark, tables_dir, "taxi_trips"), columns)


def grid_id(lat: Column | str = "dropoff_latitude", lon: Column | str = "dropoff_longitude") -> Column:
    """Grid cell ``3i + j`` of a point; casts and divisions truncate toward zero.

    There is no bounds check: a point far outside the box still gets a number.
    NULL when a coordinate is NULL.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    i = ((lat - F.lit(float(GRID_LAT_ORIGIN))) * F.lit(100.0)
         - F.lit(float(GRID_LAT_OFFSET))).try_cast("bigint")
    j = ((-lon - F.lit(float(GRID_LON_ORIGIN))) * F.lit(100.0)
         - F.lit(float(GRID_LON_OFFSET))).try_cast("bigint")
    cell = (F.lit(GRID_COLUMNS) * (i / F.lit(GRID_CELL)).cast("bigint")
            + (j / F.lit(GRID_CELL)).cast("bigint"))
    return cell.try_cast("int")


def in_bounds(lat: str = "dropoff_latitude", lon: str = "dropoff_longitude") -> Column:
    """True when the point lies in the box the grid is defined for; NULL when a coordinate is missing."""
    inside = ((F.col(lat) >= BOX_LAT[0]) & (F.col(lat) < BOX_LAT[1])
              & (F.col(lon) > BOX_LON[0]) & (F.col(lon) <= BOX_LON[1]))
    return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), inside)


def tax_rate() -> Column:
    """Share of the total paid as MTA tax plus tolls; NULL for a zero or missing amount."""
    return F.try_divide(F.col("mta_tax") + F.col("tolls_amount"), F.col("total_amount"))


def lowercase_trips(df: DataFrame) -> DataFrame:
    """The parse step: lower-case every text field."""
    return df.select(*[F.lower(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in df.columns])


TAXI_GRID_CELL_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips)
SELECT msg_id,
       CAST(3 * trunc(trunc((dropoff_latitude - 40) * 100 - 70) / 5)
            + trunc(trunc((-dropoff_longitude - 73) * 100 - 92) / 5) AS INTEGER) AS grid_id,
       CASE WHEN dropoff_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
            THEN dropoff_latitude >= 40.70 AND dropoff_latitude < 40.85
                 AND dropoff_longitude > -74.02 AND dropoff_longitude <= -73.92 END AS in_bounds
FROM m
"""


def taxi_grid_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off grid cell of every trip, and whether it lies in the box."""
    msgs = taxi_messages(spark, tables_dir, ["msg_id", "dropoff_latitude", "dropoff_longitude"])
    return msgs.select("msg_id", grid_id().alias("grid_id"), in_bounds().alias("in_bounds"))


def grid_counts(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Trips per drop-off cell per window: ``window_start, grid_id, trips, msg_id``."""
    cells = (trips.select("msg_id", parse_taxi_time("dropoff_datetime").alias("ts"),
                          grid_id().alias("grid_id"))
             .where(F.col("ts").isNotNull() & F.col("grid_id").isNotNull()))
    return (cells.groupBy(tumbling_start("ts", seconds).alias("window_start"), "grid_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.max("msg_id").alias("msg_id")))


TAXI_GRID_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips),
c AS (
  SELECT msg_id, strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS ts,
         CAST(3 * trunc(trunc((dropoff_latitude - 40) * 100 - 70) / 5)
              + trunc(trunc((-dropoff_longitude - 73) * 100 - 92) / 5) AS INTEGER) AS grid_id
  FROM m WHERE regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMP '1970-01-01') AS window_start, grid_id,
       count(*) AS trips, max(msg_id) AS msg_id
FROM c WHERE grid_id IS NOT NULL GROUP BY 1, 2
"""


def taxi_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per grid cell per 60-second window of drop-off time."""
    return grid_counts(taxi_messages(spark, tables_dir, [
        "msg_id", "dropoff_datetime", "dropoff_latitude", "dropoff_longitude"]))


TAXI_TAX_RATE_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips)
SELECT msg_id, taxi_id,
       CASE WHEN total_amount <> 0 THEN (mta_tax + tolls_amount) / total_amount END AS tax_rate
FROM m
"""


def taxi_tax_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each trip's total paid as MTA tax plus tolls."""
    msgs = taxi_messages(spark, tables_dir, ["msg_id", "taxi_id", "mta_tax", "tolls_amount",
                                             "total_amount"])
    return msgs.select("msg_id", "taxi_id", tax_rate().alias("tax_rate"))


def alerts(trips: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Trips whose tax-and-toll share is strictly below ``threshold``."""
    rated = trips.select("msg_id", "taxi_id", tax_rate().alias("tax_rate"))
    return rated.where(F.col("tax_rate") < F.lit(threshold))


def underpayment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for trips whose tax-and-toll share of the total is below 5%."""
    return alerts(taxi_messages(spark, tables_dir, ["msg_id", "taxi_id", "mta_tax", "tolls_amount",
                                                    "total_amount"]))


def running_tax_rows(trips: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per trip: tolls, tax rate and exact running totals of MTA tax and tolls in id order."""
    money = {
        "running_mta_tax": F.coalesce(F.col("mta_tax").cast(MONEY), F.lit(0).cast(MONEY)),
        "running_tolls": F.coalesce(F.col("tolls_amount").cast(MONEY), F.lit(0).cast(MONEY)),
    }
    totals = running_sums(trips, [], ["msg_id"], block_of("msg_id", block_rows), money)
    return totals.select("msg_id", "taxi_id", "tolls_amount", tax_rate().alias("tax_rate"),
                         "running_mta_tax", "running_tolls")


RUNNING_TAX_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips)
SELECT msg_id, taxi_id, tolls_amount,
       CASE WHEN total_amount <> 0 THEN (mta_tax + tolls_amount) / total_amount END AS tax_rate,
       CAST(sum(coalesce(CAST(mta_tax AS DECIMAL(18,2)), 0)) OVER (ORDER BY msg_id) AS DECIMAL(18,2)) AS running_mta_tax,
       CAST(sum(coalesce(CAST(tolls_amount AS DECIMAL(18,2)), 0)) OVER (ORDER BY msg_id) AS DECIMAL(18,2)) AS running_tolls
FROM m
"""


def running_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals of MTA tax and tolls over all trips in arrival (id) order."""
    trips = taxi_messages(spark, tables_dir, ["msg_id", "taxi_id", "mta_tax", "tolls_amount",
                                              "total_amount"])
    # Both ordering branches read the deduplicated trips; compute them once.
    return running_tax_rows(materialize(trips))


def split_by_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even and odd message ids, written to separate output folders."""
    ids = taxi_messages(spark, tables_dir, ["msg_id"])
    out = ids.select("msg_id", F.when(F.pmod("msg_id", F.lit(2)) == 0, F.lit("even"))
                     .otherwise(F.lit("odd")).alias("output"))
    path = f"{workspace_dir(spark, 'split_by_parity', tables_dir)}/outputs"
    write_table(out, path, partition_by=["output"])
    return spark.read.parquet(path).select("msg_id", "output")


TAXI_AVERAGE_PER_SECOND_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips),
t AS (
  SELECT msg_id, strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS ts,
         CAST(trip_time_in_secs AS DOUBLE) AS trip_time_in_secs, trip_distance, fare_amount, surcharge,
         mta_tax, tip_amount, tolls_amount, total_amount
  FROM m WHERE regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
u AS (UNPIVOT t ON trip_time_in_secs, trip_distance, fare_amount, surcharge, mta_tax, tip_amount,
      tolls_amount, total_amount INTO NAME metric VALUE value)
SELECT ts AS window_start, metric, count(value) AS n, sum(value) AS total,
       sum(value) / count(value) AS mean, max(msg_id) AS msg_id
FROM u WHERE value IS NOT NULL GROUP BY 1, 2
"""


def measure_values(trips: DataFrame) -> DataFrame:
    """One row per trip and measure: ``msg_id``, drop-off time ``ts``, ``metric``, ``value``."""
    timed = (trips.select("msg_id", parse_taxi_time("dropoff_datetime").alias("ts"),
                          *[F.col(m).cast("double").alias(m) for m in TAXI_MEASURES])
             .where(F.col("ts").isNotNull()))
    return unpivot_measures(timed, ["msg_id", "ts"], TAXI_MEASURES)


def taxi_average_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per second of drop-off time: count, sum and mean of eight trip measures."""
    msgs = taxi_messages(spark, tables_dir, ["msg_id", "dropoff_datetime", *TAXI_MEASURES])
    return windowed_average(measure_values(msgs), "ts", 1, ["metric"])


TAXI_CELL_HOURLY_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips),
c AS (SELECT msg_id, strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS ts,
             CAST(3 * trunc(trunc((dropoff_latitude - 40) * 100 - 70) / 5)
                  + trunc(trunc((-dropoff_longitude - 73) * 100 - 92) / 5) AS INTEGER) AS grid_id,
             CASE WHEN total_amount <> 0 THEN (mta_tax + tolls_amount) / total_amount END AS tax_rate,
             fare_amount
      FROM m WHERE regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT date_trunc('hour', ts) AS hour_start, grid_id, count(*) AS trips, sum(fare_amount) AS fares,
       avg(tax_rate) AS mean_tax_rate, count(*) FILTER (WHERE tax_rate < 0.05) AS alerts
FROM c WHERE grid_id IS NOT NULL GROUP BY 1, 2
"""


def taxi_cell_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop-off grid cell and hour: trips, summed fares, mean tax share and
    underpayment alerts, for spotting cells where tolls go unpaid."""
    trips = taxi_messages(spark, tables_dir, ["msg_id", "dropoff_datetime", "dropoff_latitude",
                                              "dropoff_longitude", "fare_amount", "mta_tax",
                                              "tolls_amount", "total_amount"])
    cells = (trips.select(parse_taxi_time("dropoff_datetime").alias("ts"), grid_id().alias("grid_id"),
                          tax_rate().alias("tax_rate"), "fare_amount")
             .where(F.col("ts").isNotNull() & F.col("grid_id").isNotNull()))
    return (cells.groupBy(tumbling_start("ts", 3600).alias("hour_start"), "grid_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fares"),
                 F.avg("tax_rate").alias("mean_tax_rate"),
                 F.count_if(F.col("tax_rate") < F.lit(ALERT_THRESHOLD)).alias("alerts")))


TOLLS_COLUMNS = ["branch", "msg_id", "taxi_id", "tax_rate", "tolls_amount", "running_mta_tax",
                 "window_start", "grid_id", "trips"]


def toll_branches(trips: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The taxi application's three outputs merged into one frame.

    ``alert``: trips with a tax share below 5%; ``tax``: every trip with its
    running MTA tax; ``cell``: trips per drop-off cell per minute. Columns a
    branch does not have are NULL. ``trips`` must be deduplicated and
    lower-cased; all three branches read that one frame, so the scan and the
    deduplication shuffle are shared.
    """
    alert = alerts(trips).select(F.lit("alert").alias("branch"), "msg_id", "taxi_id", "tax_rate")
    tax = running_tax_rows(trips, block_rows).select(
        F.lit("tax").alias("branch"), "msg_id", "taxi_id", "tax_rate", "tolls_amount", "running_mta_tax")
    cell = grid_counts(trips).select(F.lit("cell").alias("branch"), "msg_id", "window_start",
                                     "grid_id", "trips")
    merged = alert.unionByName(tax, allowMissingColumns=True).unionByName(cell, allowMissingColumns=True)
    return merged.select(*TOLLS_COLUMNS)


UNDERPAYMENT_ALERTS_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips),
r AS (SELECT msg_id, taxi_id, CASE WHEN total_amount <> 0 THEN (mta_tax + tolls_amount) / total_amount END AS tax_rate
      FROM m)
SELECT * FROM r WHERE tax_rate < 0.05
"""

SPLIT_BY_PARITY_SQL = """
SELECT DISTINCT msg_id, CASE WHEN msg_id % 2 = 0 THEN 'even' ELSE 'odd' END AS output FROM taxi_trips
"""

TAXI_TOLLS_SQL = """
WITH m AS (SELECT DISTINCT * FROM taxi_trips),
t AS (SELECT msg_id, lower(taxi_id) AS taxi_id, dropoff_datetime, dropoff_latitude, dropoff_longitude,
             mta_tax, tolls_amount,
             CASE WHEN total_amount <> 0 THEN (mta_tax + tolls_amount) / total_amount END AS tax_rate
      FROM m),
c AS (SELECT msg_id, strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS ts,
             CAST(3 * trunc(trunc((dropoff_latitude - 40) * 100 - 70) / 5)
                  + trunc(trunc((-dropoff_longitude - 73) * 100 - 92) / 5) AS INTEGER) AS grid_id
      FROM t WHERE regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
        AND try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT 'alert' AS branch, msg_id, taxi_id, tax_rate, CAST(NULL AS DOUBLE) AS tolls_amount,
       CAST(NULL AS DECIMAL(18,2)) AS running_mta_tax, CAST(NULL AS TIMESTAMP) AS window_start,
       CAST(NULL AS INTEGER) AS grid_id, CAST(NULL AS BIGINT) AS trips
FROM t WHERE tax_rate < 0.05
UNION ALL
SELECT 'tax', msg_id, taxi_id, tax_rate, tolls_amount,
       CAST(sum(coalesce(CAST(mta_tax AS DECIMAL(18,2)), 0)) OVER (ORDER BY msg_id) AS DECIMAL(18,2)),
       NULL, NULL, NULL
FROM t
UNION ALL
SELECT 'cell', max(msg_id), NULL, NULL, NULL, NULL,
       time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMP '1970-01-01'), grid_id, count(*)
FROM c WHERE grid_id IS NOT NULL GROUP BY time_bucket(INTERVAL 60 SECOND, ts, TIMESTAMP '1970-01-01'), grid_id
"""


def taxi_tolls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxi application: underpayment alerts, per-minute cell counts and running tax."""
    trips = lowercase_trips(taxi_messages(spark, tables_dir, [
        "msg_id", "taxi_id", "dropoff_datetime", "dropoff_latitude", "dropoff_longitude",
        "mta_tax", "tolls_amount", "total_amount"]))
    # One read and one deduplication feed all three branches.
    return toll_branches(materialize(trips))
