"""What taxi trips tell about fares, drivers' shifts and where to find passengers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.functions.times import parse_taxi_time
from sensorium.plans.taxi import BOX_LAT, BOX_LON, grid_id, taxi_messages
from sensorium.session import stored, workspace_dir
from sensorium.sinks.files import write_table

_TIME_SQL = """CASE WHEN regexp_matches({0}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                    THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"""

PREDICT_FARES_SQL = f"""
WITH t AS (SELECT msg_id, CAST({_TIME_SQL.format("dropoff_datetime")} AS DATE) AS day, fare_amount, trip_distance AS x,
                  CAST(trip_time_in_secs AS DOUBLE) AS z
           FROM (SELECT DISTINCT * FROM taxi_trips) WHERE isfinite(trip_distance) AND trip_time_in_secs IS NOT NULL),
u AS (SELECT * FROM t WHERE day IS NOT NULL),
s AS (SELECT d.day, count(*) AS n, avg(x) AS mx, avg(z) AS mz, avg(fare_amount) AS my, var_pop(x) AS xx,
             var_pop(z) AS zz, covar_pop(x, z) AS xz, covar_pop(x, fare_amount) AS xy, covar_pop(z, fare_amount) AS zy
      FROM (SELECT DISTINCT day FROM u) d JOIN u ON u.day < d.day AND isfinite(fare_amount) AND fare_amount > 0 GROUP BY 1),
m AS (SELECT *, (zz * xy - xz * zy) / (xx * zz - xz * xz) AS b, (xx * zy - xz * xy) / (xx * zz - xz * xz) AS c
      FROM s WHERE xx * zz - xz * xz > 1e-10 * xx * zz)
SELECT msg_id, day, fare_amount, my - b * mx - c * mz + b * x + c * z AS predicted_fare FROM u JOIN m USING (day)
"""


def daily_fare_models(trips: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Least-squares fit of fare on distance and time for each day, over all trips of earlier days.

    ``trips`` has ``day``, ``fare_amount``, ``trip_distance`` and ``trip_time_in_secs``. Every day
    is folded to ten sums before the shuffle, and a day's fit adds up those of the days before
    it. Days whose earlier trips leave a coefficient open (all but ``tolerance`` of the variation
    of one measure follows from the other) have no model. Returns ``day``, the coefficients
    ``a``, ``b`` and ``c``, and the number of ``trips`` learned from.
    """
    x, z, y = F.col("trip_distance"), F.col("trip_time_in_secs").cast("double"), F.col("fare_amount")
    learned = y.isNotNull() & ~F.isnan(y) & (y > 0) & (y < float("inf"))
    terms = {"n": F.lit(1.0), "x": x, "z": z, "y": y, "xx": x * x, "zz": z * z, "xz": x * z, "xy": x * y, "zy": z * y}
    days = trips.groupBy("day").agg(*[F.sum(F.when(learned, term)).alias(name) for name, term in terms.items()])
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    sums = days.select("day", *[F.sum(name).over(before).alias(name) for name in terms]).where("n > 0")

    def spread(product: str) -> Column:
        return F.col(product) - F.col(product[0]) * F.col(product[1]) / F.col("n")

    spreads = sums.select("*", *[spread(p).alias(f"s{p}") for p in ("xx", "zz", "xz", "xy", "zy")])
    determined = ((F.col("sxx") > tolerance * F.col("xx")) & (F.col("szz") > tolerance * F.col("zz"))
                  & (F.expr("sxx * szz - sxz * sxz") > tolerance * F.col("sxx") * F.col("szz")))
    slopes = (spreads.where(determined)
              .withColumn("b", F.expr("(szz * sxy - sxz * szy) / (sxx * szz - sxz * sxz)"))
              .withColumn("c", F.expr("(sxx * szy - sxz * sxy) / (sxx * szz - sxz * sxz)")))
    return slopes.select("day", F.expr("(y - b * x - c * z) / n").alias("a"), "b", "c",
                         F.col("n").cast("bigint").alias("trips"))


def predict_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's fare as predicted from all earlier days; every day's model goes to the table ``models``."""
    columns = ["msg_id", "dropoff_datetime", "fare_amount", "trip_distance", "trip_time_in_secs"]
    distance = F.col("trip_distance")
    usable = F.col("day").isNotNull() & (F.abs(distance) < float("inf")) & F.col("trip_time_in_secs").isNotNull()
    trips = stored(taxi_messages(spark, tables_dir, columns)
                   .withColumn("day", parse_taxi_time("dropoff_datetime").cast("date")).where(usable))
    path = f"{workspace_dir(spark, 'predict_fares', tables_dir)}/models"
    write_table(daily_fare_models(trips), path)
    fare = F.col("a") + F.col("b") * distance + F.col("c") * F.col("trip_time_in_secs")
    return trips.join(spark.read.parquet(path), "day").select("msg_id", "day", "fare_amount", fare.alias("predicted_fare"))


TAXI_DRIVER_SHIFTS_SQL = f"""
WITH t AS (SELECT upper(hack_license) AS driver, {_TIME_SQL.format("pickup_datetime")} AS a,
                  {_TIME_SQL.format("dropoff_datetime")} AS b,
                  {" + ".join(f"coalesce(CAST(CASE WHEN isfinite({c}) THEN {c} END AS DECIMAL(18,2)), 0)" for c in ("fare_amount", "tip_amount"))} AS takings
           FROM (SELECT DISTINCT * FROM taxi_trips)),
u AS (SELECT *, max(b) OVER (PARTITION BY driver ORDER BY epoch(a) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM t WHERE b >= a),
s AS (SELECT driver, a AS shift_start FROM u WHERE latest IS NULL OR a > latest + INTERVAL 4 HOUR GROUP BY 1, 2)
SELECT u.driver, s.shift_start, max(b) AS shift_end, count(*) AS trips, CAST(sum(epoch(b) - epoch(a)) AS BIGINT) AS occupied_s,
       CAST(sum(takings) AS DECIMAL(18,2)) AS takings
FROM u ASOF JOIN s ON u.driver = s.driver AND u.a >= s.shift_start GROUP BY 1, 2
"""


def driver_shifts(trips: DataFrame, rest_s: int = 4 * 3600) -> DataFrame:
    """Shifts of each ``driver``: stretches of trips without ``rest_s`` seconds of rest between them.

    ``trips`` has the times ``pickup`` and ``dropoff`` (not before pickup) and ``takings``. A shift
    starts with a pickup more than ``rest_s`` after all drop-offs of trips picked up earlier.
    Trips picked up within a slot of that length are never so far apart. They are added up
    first, so a driver's window has one row for each slot, however busy the driver is.
    """
    start, end = F.unix_seconds("pickup"), F.unix_seconds("dropoff")
    slots = (trips.groupBy("driver", F.floor(start / rest_s).alias("slot"))
             .agg(F.min(start).alias("start"), F.max(end).alias("end"), F.count(F.lit(1)).alias("trips"),
                  F.sum(end - start).alias("occupied_s"), F.sum("takings").alias("takings")))
    driver = Window.partitionBy("driver").orderBy("slot")
    latest = F.max("end").over(driver.rowsBetween(Window.unboundedPreceding, -1))
    rested = F.when(latest.isNull() | (F.col("start") > latest + rest_s), F.col("start"))
    shifts = slots.withColumn("rested", rested).withColumn("shift", F.max("rested").over(driver))
    return (shifts.groupBy("driver", "shift")
            .agg(F.max("end").alias("end"), *[F.sum(c).alias(c) for c in ("trips", "occupied_s", "takings")])
            .select("driver", F.timestamp_seconds("shift").alias("shift_start"), F.timestamp_seconds("end").alias("shift_end"),
                    "trips", "occupied_s", F.col("takings").cast("decimal(18,2)").alias("takings")))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips with a readable ``pickup`` and ``dropoff`` that is not earlier."""
    return (trips.withColumn("pickup", parse_taxi_time("pickup_datetime"))
            .withColumn("dropoff", parse_taxi_time("dropoff_datetime")).where("dropoff >= pickup"))


def taxi_driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's shifts: times, trips, occupied time and takings in cents."""
    trips = timed_trips(taxi_messages(spark, tables_dir, [
        "msg_id", "hack_license", "pickup_datetime", "dropoff_datetime", "fare_amount", "tip_amount"]))

    def cents(amount: str) -> Column:
        finite = F.when(F.abs(amount) < float("inf"), F.col(amount))
        return F.coalesce(finite.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    return driver_shifts(trips.select(F.upper("hack_license").alias("driver"), "pickup", "dropoff",
                                      (cents("fare_amount") + cents("tip_amount")).alias("takings")))


_AREA_SQL = """CASE WHEN {0}_latitude >= 40.70 AND {0}_latitude < 40.85 AND {0}_longitude > -74.02 AND {0}_longitude <= -73.92
                    THEN CAST(3 * trunc(trunc(({0}_latitude - 40) * 100 - 70) / 5)
                              + trunc(trunc((-{0}_longitude - 73) * 100 - 92) / 5) AS INTEGER) END"""

TAXI_PROFITABLE_AREAS_SQL = f"""
WITH t AS (SELECT msg_id, upper(taxi_id) AS taxi, epoch({_TIME_SQL.format("pickup_datetime")}) AS a,
                  epoch({_TIME_SQL.format("dropoff_datetime")}) AS b, {_AREA_SQL.format("pickup")} AS a_area,
                  {_AREA_SQL.format("dropoff")} AS b_area,
                  CASE WHEN isfinite(fare_amount) AND isfinite(tip_amount) AND fare_amount >= 0 AND tip_amount >= 0
                       THEN fare_amount + tip_amount END AS takings
           FROM (SELECT DISTINCT * FROM taxi_trips)),
u AS (SELECT * FROM t WHERE b >= a),
q AS (SELECT CAST(ceil(b / 900) * 900 AS BIGINT) AS slot, a_area AS area, count(*) AS trips, median(takings) AS median_takings
      FROM u WHERE a_area IS NOT NULL GROUP BY 1, 2),
l AS (SELECT taxi, CAST((ceil(b / 900) + k) * 900 AS BIGINT) AS slot, arg_max(coalesce(b_area, -1), (b, msg_id)) AS area FROM u, range(2) r(k) GROUP BY 1, 2),
f AS (SELECT slot, area, count(*) AS free_taxis FROM l
      WHERE area >= 0 AND NOT EXISTS (SELECT 1 FROM u WHERE u.taxi = l.taxi AND u.a <= l.slot AND l.slot < u.b) GROUP BY 1, 2)
SELECT to_timestamp(slot) AT TIME ZONE 'UTC' AS slot_end, area, coalesce(trips, 0) AS trips, median_takings,
       coalesce(free_taxis, 0) AS free_taxis, median_takings / free_taxis AS profit
FROM q FULL JOIN f USING (slot, area)
"""


def area_profits(trips: DataFrame, slot_s: int = 900) -> DataFrame:
    """What a trip from each area earns at the end of each slot, against the taxis that stand free there.

    ``trips`` has ``taxi``, ``msg_id``, the seconds ``start`` and ``end``, ``start_area``, ``end_area`` (NULL outside)
    and ``takings``. A taxi is free where it dropped someone off in the last two slots, unless one
    of its trips is under way. That shows in the latest end of all trips begun so far, kept in one
    row per taxi and slot, however many trips the taxi makes.
    """
    def slot(second: str) -> Column:
        return F.ceil(F.col(second) / slot_s)

    asked = (trips.where("start_area IS NOT NULL").groupBy(slot("end").alias("slot"), F.col("start_area").alias("area"))
             .agg(F.count(F.lit(1)).alias("trips"), F.percentile("takings", F.lit(0.5)).alias("median_takings")))
    none = F.lit(None)
    begun = trips.select("taxi", slot("start").alias("slot"), F.col("end").alias("until"),
                         none.cast("struct<end:bigint,msg_id:bigint,end_area:int>").alias("last"))
    left = trips.select("taxi", F.explode(F.array(slot("end"), slot("end") + 1)).alias("slot"),
                        none.cast("bigint").alias("until"), F.struct("end", "msg_id", "end_area").alias("last"))
    places = begun.unionByName(left).groupBy("taxi", "slot").agg(F.max("until").alias("until"), F.max("last").alias("last"))
    so_far = Window.partitionBy("taxi").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    free = (places.withColumn("until", F.max("until").over(so_far))
            .where(F.col("last.end_area").isNotNull() & (F.col("until") <= F.col("slot") * slot_s))
            .groupBy("slot", F.col("last.end_area").alias("area")).agg(F.count(F.lit(1)).alias("free_taxis")))
    return asked.join(free, ["slot", "area"], "full_outer").select(
        F.timestamp_seconds(F.col("slot") * slot_s).alias("slot_end"), "area", F.coalesce("trips", F.lit(0)).alias("trips"),
        "median_takings", F.coalesce("free_taxis", F.lit(0)).alias("free_taxis"),
        (F.col("median_takings") / F.col("free_taxis")).alias("profit"))


def taxi_profitable_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where free taxis should go: earnings of a trip per free taxi, by area and quarter hour."""
    places = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("latitude", "longitude")]
    trips = timed_trips(taxi_messages(spark, tables_dir, ["msg_id", "taxi_id", "pickup_datetime", "dropoff_datetime", *places,
                                                          "fare_amount", "tip_amount"]))

    def area(end: str) -> Column:
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        inside = (lat >= BOX_LAT[0]) & (lat < BOX_LAT[1]) & (lon > BOX_LON[0]) & (lon <= BOX_LON[1])
        return F.when(inside, grid_id(lat, lon))

    paid = [(F.col(c) >= 0) & (F.col(c) < float("inf")) for c in ("fare_amount", "tip_amount")]
    return area_profits(trips.select(
        "msg_id", F.upper("taxi_id").alias("taxi"), F.unix_seconds("pickup").alias("start"),
        F.unix_seconds("dropoff").alias("end"), area("pickup").alias("start_area"), area("dropoff").alias("end_area"),
        F.when(paid[0] & paid[1], F.col("fare_amount") + F.col("tip_amount")).alias("takings")))
