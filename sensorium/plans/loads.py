"""Electrical load of houses and households, from the load readings of their smart plugs."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators.validation import within
from sensorium.schemas import PLUG_BOUNDS
from sensorium.sources.tables import distinct_messages, read_table

#: Property of load readings, in watts.
LOAD = 1
PLUG = ["house_id", "household_id", "plug_id"]
#: Readings of a table for each task that takes loads from it, about.
TASK_READINGS = 250_000
_LOADS_SQL = "SELECT DISTINCT * FROM plug_readings WHERE property = 1 AND value BETWEEN 0 AND 1000"

FORECAST_HOUSE_LOAD_SQL = f"""
WITH p AS (SELECT house_id, household_id, plug_id, epoch_s // 900 * 900 AS slice, avg(value) AS w FROM ({_LOADS_SQL})
           GROUP BY 1, 2, 3, 4),
h AS (SELECT house_id, slice, sum(w) AS load_w FROM p GROUP BY 1, 2),
f AS (SELECT h.house_id, h.slice, any_value(h.load_w) AS load_w, count(e.slice) AS history_days, median(e.load_w) AS usual
      FROM h LEFT JOIN h e ON e.house_id = h.house_id AND e.slice <= h.slice + 1800 - 86400
                          AND (h.slice + 1800 - e.slice) % 86400 = 0 GROUP BY 1, 2)
SELECT house_id, to_timestamp(slice) AT TIME ZONE 'UTC' AS slice_start, load_w,
       to_timestamp(slice + 1800) AT TIME ZONE 'UTC' AS target_start, history_days,
       (load_w + coalesce(usual, load_w)) / 2 AS forecast_w
FROM f
"""


def load_readings(spark: SparkSession, tables_dir: str, slice_s: int = 900) -> DataFrame:
    """One row per message that gives a possible load.

    Readings of a plug in a ``slice`` of time lie in one task, so sums over plugs and
    times have few groups in each task, and a busy plug is spread over many. The number of
    tasks follows the size of the table, so none grows with it.
    """
    table = read_table(spark, tables_dir, "plug_readings")
    tasks = ceil(table.count() / TASK_READINGS) or 1
    columns = ["msg_id", "epoch_s", "value", "property", *PLUG]
    readings = table.select(*columns).where((F.col("property") == LOAD) & within("value", *PLUG_BOUNDS[LOAD]))
    sliced = readings.withColumn("slice", F.floor(F.col("epoch_s") / slice_s))
    return distinct_messages(sliced.repartition(tasks, *PLUG, "slice"))


def house_loads(readings: DataFrame, slice_s: int = 900) -> DataFrame:
    """Load of each house per slice of time: the sum of its plugs' mean readings (``house_id, slice, load_w``)."""
    slice_start = F.floor(F.col("epoch_s") / slice_s) * slice_s
    plugs = readings.groupBy(*PLUG, slice_start.alias("slice")).agg(F.avg("value").alias("mean_w"))
    return plugs.groupBy("house_id", "slice").agg(F.sum("mean_w").alias("load_w"))


def load_forecasts(loads: DataFrame, ahead_s: int = 1800, day_s: int = 86400) -> DataFrame:
    """Forecast of each house's load ``ahead_s`` after each slice: the mean of its present load and of
    the median load at that time on all earlier days.

    Loads and questions about them stand in one series per house and time of day. A question
    follows the last slice that it may look at, so one running median answers all of them.
    """
    known = loads.select("house_id", F.col("slice").alias("at"), F.lit(0).alias("asks"), "load_w",
                         F.lit(None).cast("double").alias("present_w"))
    asked = loads.select("house_id", (F.col("slice") + (ahead_s - day_s)).alias("at"), F.lit(1).alias("asks"),
                         F.lit(None).cast("double").alias("load_w"), F.col("load_w").alias("present_w"))
    history = (Window.partitionBy("house_id", F.pmod("at", F.lit(day_s))).orderBy("at", "asks")
               .rowsBetween(Window.unboundedPreceding, 0))
    answers = (known.unionByName(asked)
               .select("house_id", "at", "asks", "present_w", F.count("load_w").over(history).alias("history_days"),
                       F.percentile("load_w", F.lit(0.5)).over(history).alias("usual_w")).where("asks = 1"))
    target = F.col("at") + day_s
    return answers.select(
        "house_id", F.timestamp_seconds(target - ahead_s).alias("slice_start"), F.col("present_w").alias("load_w"),
        F.timestamp_seconds(target).alias("target_start"), "history_days",
        ((F.col("present_w") + F.coalesce("usual_w", "present_w")) / 2).alias("forecast_w"))


def forecast_house_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every house's load half an hour ahead, from its present load and earlier days at that time."""
    return load_forecasts(house_loads(load_readings(spark, tables_dir)))


PLUG_LOAD_OUTLIERS_SQL = f"""
WITH r AS (SELECT house_id, household_id, plug_id, value, (epoch_s // 900 - k) * 900 AS w FROM ({_LOADS_SQL}), range(4) t(k)),
o AS (SELECT w, median(value) AS overall_median FROM r GROUP BY 1),
p AS (SELECT w, house_id, household_id, plug_id, median(value) AS own FROM r GROUP BY 1, 2, 3, 4)
SELECT to_timestamp(w) AT TIME ZONE 'UTC' AS window_start, house_id, any_value(overall_median) AS overall_median,
       count(*) AS plugs, count(*) FILTER (WHERE own > overall_median) AS above,
       count(*) FILTER (WHERE own > overall_median) / count(*) AS share
FROM p JOIN o USING (w) GROUP BY 1, 2
"""


def _holds_middle(before: Column, upto: Column, total: Column) -> Column:
    """Whether the values numbered ``before + 1`` to ``upto`` include the middle of ``total``, or one of its two."""
    return (2 * upto >= total) & (2 * before <= total)


def window_medians(readings: DataFrame, slides: int) -> DataFrame:
    """Median ``value`` of each window of so many slides (``start``, ``overall_median``).

    Readings are counted by whole numbers first. The counts tell where the middle of a
    window lies, and only values around it are put in order.
    """
    whole = readings.withColumn("whole", F.floor("value"))
    counts = (whole.groupBy("slide", "whole").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("start", F.explode(F.sequence(F.col("slide") - (slides - 1), F.col("slide"))))
              .groupBy("start", "whole").agg(F.sum("n").alias("n")))
    window = Window.partitionBy("start")
    middle = (counts.withColumn("total", F.sum("n").over(window))
              .withColumn("before", F.sum("n").over(window.orderBy("whole")) - F.col("n"))
              .where(_holds_middle(F.col("before"), F.col("before") + F.col("n"), F.col("total"))).drop("n")
              .withColumn("slide", F.explode(F.sequence(F.col("start"), F.col("start") + (slides - 1)))))
    values = (whole.join(F.broadcast(middle), ["slide", "whole"])
              .groupBy("start", "whole", "before", "total", "value").agg(F.count(F.lit(1)).alias("n")))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("start", "whole").orderBy("value"))
    return (values.withColumn("upto", upto).where(_holds_middle(F.col("upto") - F.col("n"), F.col("upto"), F.col("total")))
            .groupBy("start").agg(((F.min("value") + F.max("value")) / 2).alias("overall_median")))


def load_outliers(readings: DataFrame, window_s: int = 3600, slide_s: int = 900) -> DataFrame:
    """Per sliding window and house: the share of its plugs whose median load exceeds that of all readings.

    No task keeps the values of a plug or window. A plug's median is higher if more than half
    of its readings are; if just half are, the mean of the two readings in the middle decides.
    """
    slides = window_s // slide_s
    rows = readings.select(*PLUG, "value", F.floor(F.col("epoch_s") / slide_s).alias("slide"))
    spread = (rows.withColumn("start", F.explode(F.sequence(F.col("slide") - (slides - 1), F.col("slide"))))
              .join(F.broadcast(window_medians(rows, slides)), "start"))
    higher = F.col("value") > F.col("overall_median")
    plugs = spread.groupBy("start", "overall_median", *PLUG).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(higher).alias("over"),
        ((F.max(F.when(~higher, F.col("value"))) + F.min(F.when(higher, F.col("value")))) / 2).alias("between"))
    balance = 2 * F.col("over") - F.col("n")
    above = F.count_if((balance > 0) | ((balance == 0) & (F.col("between") > F.col("overall_median"))))
    return (plugs.groupBy("start", "house_id", "overall_median").agg(F.count(F.lit(1)).alias("plugs"), above.alias("above"))
            .select(F.timestamp_seconds(F.col("start") * slide_s).alias("window_start"), "house_id", "overall_median",
                    "plugs", "above", (F.col("above") / F.col("plugs")).alias("share")))


def plug_load_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Houses that draw unusually much, over a sliding hour."""
    return load_outliers(load_readings(spark, tables_dir))
