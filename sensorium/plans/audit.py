"""Benchmark reports over the audit log ``message_log``.

A ``spout`` line records a message entering a run, a ``sink`` line an output
leaving it; both carry the run's message id. Latency of an output is its sink
time minus the earliest spout time of the same run and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.operators.aggregates import tumbling_start
from sensorium.sources.tables import read_table


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "message_log")


def sink_latencies(log: DataFrame) -> DataFrame:
    """Every sink line that has a spout line: ``run_id, msg_id, host, sink_epoch_ms, latency_ms``.

    The earliest spout time is a window minimum over ``(run_id, msg_id)``: one
    shuffle, and each group holds one message's few lines.
    """
    first_in = F.min(F.when(F.col("role") == "spout", F.col("epoch_ms"))).over(
        Window.partitionBy("run_id", "msg_id"))
    lines = log.select("run_id", "msg_id", "host", "role", "epoch_ms", first_in.alias("_first"))
    return (lines.where((F.col("role") == "sink") & F.col("_first").isNotNull())
            .select("run_id", "msg_id", "host", F.col("epoch_ms").alias("sink_epoch_ms"),
                    (F.col("epoch_ms") - F.col("_first")).alias("latency_ms")))


MESSAGE_LATENCY_SQL = """
WITH s AS (SELECT run_id, msg_id, min(epoch_ms) AS first_ms FROM message_log WHERE role = 'spout' GROUP BY 1, 2)
SELECT l.run_id, l.msg_id, l.host, l.epoch_ms AS sink_epoch_ms, l.epoch_ms - s.first_ms AS latency_ms
FROM message_log l JOIN s USING (run_id, msg_id) WHERE l.role = 'sink'
"""


def message_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-to-end latency of every output line that has an input line."""
    return sink_latencies(message_log(spark, tables_dir))


THROUGHPUT_SELECTIVITY_SQL = """
SELECT run_id, to_timestamp(floor(epoch_ms / 1000)) AT TIME ZONE 'UTC' AS window_start,
       count(*) FILTER (WHERE role = 'spout') AS inputs,
       count(*) FILTER (WHERE role = 'sink') AS outputs,
       CASE WHEN count(*) FILTER (WHERE role = 'spout') > 0
            THEN count(*) FILTER (WHERE role = 'sink') / count(*) FILTER (WHERE role = 'spout') END AS selectivity
FROM message_log GROUP BY 1, 2
"""


def throughput_selectivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input and output lines per run per second of wall clock, and their ratio."""
    log = message_log(spark, tables_dir)
    per_second = (log.groupBy("run_id",
                              tumbling_start(F.timestamp_millis("epoch_ms"), 1).alias("window_start"))
                  .agg(F.count_if(F.col("role") == "spout").alias("inputs"),
                       F.count_if(F.col("role") == "sink").alias("outputs")))
    return per_second.withColumn("selectivity", F.try_divide(F.col("outputs").cast("double"),
                                                             F.col("inputs").cast("double")))


def latency_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per run.

    ``percentile_approx`` merges fixed-size sketches, so a run of any size is
    summarised map-side; with ``accuracy`` 10,000 the rank error is at most
    n / 10,000, and every answer is one of the run's latencies.
    """
    lat = sink_latencies(message_log(spark, tables_dir))
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("run_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


BENCHMARK_RUN_REPORT_SQL = """
WITH s AS (SELECT run_id, msg_id, min(epoch_ms) AS first_ms FROM message_log WHERE role = 'spout' GROUP BY 1, 2),
k AS (SELECT l.run_id, l.epoch_ms - s.first_ms AS lat FROM message_log l JOIN s USING (run_id, msg_id) WHERE l.role = 'sink'),
r AS (SELECT run_id,
             count(DISTINCT msg_id) FILTER (WHERE role = 'spout') AS inputs,
             count(*) FILTER (WHERE role = 'sink') AS outputs,
             min(epoch_ms) FILTER (WHERE role = 'spout') AS first_in,
             max(epoch_ms) FILTER (WHERE role = 'sink') AS last_out
      FROM message_log GROUP BY run_id)
SELECT r.run_id, split_part(r.run_id, '-', 1) AS topology, split_part(r.run_id, '-', 2) AS kind,
       inputs, outputs, CASE WHEN inputs > 0 THEN outputs / inputs END AS selectivity,
       (last_out - first_in) / 1000.0 AS duration_s,
       CASE WHEN (last_out - first_in) > 0 THEN inputs / ((last_out - first_in) / 1000.0) END AS throughput,
       (SELECT avg(lat) FROM k WHERE k.run_id = r.run_id) AS mean_latency_ms
FROM r
"""


def run_report(log: DataFrame) -> DataFrame:
    """One row per run: inputs, outputs, selectivity, duration, throughput, mean latency.

    Lines are first folded per ``(run_id, msg_id)``, which is where the
    latencies are defined; the per-run totals are then sums of those partial
    rows, so a run of any size is aggregated map-side.
    """
    spout = F.col("role") == "spout"
    sink = F.col("role") == "sink"
    per_msg = (log.groupBy("run_id", "msg_id")
               .agg(F.count_if(spout).alias("spouts"),
                    F.min(F.when(spout, F.col("epoch_ms"))).alias("first_in"),
                    F.count_if(sink).alias("sinks"),
                    F.sum(F.when(sink, F.col("epoch_ms"))).alias("sink_ms"),
                    F.max(F.when(sink, F.col("epoch_ms"))).alias("last_out")))
    has_in = F.col("spouts") > 0
    per_run = (per_msg.groupBy("run_id")
               .agg(F.count_if(has_in).alias("inputs"),
                    F.sum("sinks").alias("outputs"),
                    F.min("first_in").alias("first_in"),
                    F.max("last_out").alias("last_out"),
                    F.sum(F.when(has_in & (F.col("sinks") > 0),
                                 F.col("sink_ms") - F.col("sinks") * F.col("first_in"))).alias("lat_sum"),
                    F.sum(F.when(has_in, F.col("sinks"))).alias("lat_n")))
    duration = (F.col("last_out") - F.col("first_in")) / F.lit(1000.0)
    parts = F.split("run_id", "-", -1)
    return per_run.select(
        "run_id", F.get(parts, 0).alias("topology"), F.get(parts, 1).alias("kind"),
        F.col("inputs").cast("bigint").alias("inputs"), F.col("outputs").cast("bigint").alias("outputs"),
        F.try_divide(F.col("outputs").cast("double"), F.col("inputs").cast("double")).alias("selectivity"),
        duration.alias("duration_s"),
        F.when(duration > 0, F.col("inputs") / duration).alias("throughput"),
        F.when(F.col("lat_n") > 0, F.col("lat_sum") / F.col("lat_n")).alias("mean_latency_ms"))


def benchmark_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark run: inputs, outputs, selectivity, throughput and mean latency."""
    return run_report(message_log(spark, tables_dir))


BENCHMARK_PEAK_RATE_SQL = """
WITH e AS (SELECT run_id, msg_id, min(epoch_ms) AS entry FROM message_log WHERE role = 'spout' GROUP BY 1, 2),
s AS (SELECT run_id, min(entry) AS a, max(entry) AS b, count(*) AS n FROM e GROUP BY 1),
l AS (SELECT run_id, avg(o.epoch_ms - entry) FILTER (WHERE entry > (a + b) / 2) AS late,
             avg(o.epoch_ms - entry) FILTER (WHERE entry <= (a + b) / 2) AS early
      FROM message_log o JOIN e USING (run_id, msg_id) JOIN s USING (run_id) WHERE role = 'sink' GROUP BY 1),
r AS (SELECT run_id, split_part(run_id, '-', 1) AS topology, split_part(run_id, '-', 2) AS kind,
             CASE WHEN b > a THEN n * 1000.0 / (b - a) END AS rate, coalesce(late <= 1.1 * early, false) AS stable
      FROM (SELECT DISTINCT run_id FROM message_log) LEFT JOIN s USING (run_id) LEFT JOIN l USING (run_id))
SELECT topology, kind, count(*) AS runs, count(*) FILTER (WHERE stable) AS stable_runs,
       max(rate) FILTER (WHERE stable) AS peak_rate,
       first(run_id ORDER BY rate DESC NULLS LAST, run_id) FILTER (WHERE stable) AS peak_run_id
FROM r GROUP BY 1, 2
"""


def peak_rates(log: DataFrame, growth: float = 1.1) -> DataFrame:
    """Highest input rate per topology and kind among its stable runs.

    A run is stable when messages of its second half take at most ``growth`` times
    as long, on average, as those of its first half.
    """
    sink = F.col("role") == "sink"
    messages = (log.groupBy("run_id", "msg_id")
                .agg(F.min(F.when(F.col("role") == "spout", F.col("epoch_ms"))).alias("entry"),
                     F.count_if(sink).alias("outputs"), F.sum(F.when(sink, F.col("epoch_ms"))).alias("out_ms")))
    spans = messages.groupBy("run_id").agg(F.min("entry").alias("first"), F.max("entry").alias("last"))
    late = 2 * F.col("entry") > F.col("first") + F.col("last")
    latency = F.col("out_ms") - F.col("outputs") * F.col("entry")

    def mean(half: Column) -> Column:
        return F.try_divide(F.sum(F.when(half, latency)), F.sum(F.when(half, F.col("outputs"))))

    seconds = (F.col("last") - F.col("first")) / 1000
    runs = (messages.join(spans, "run_id").groupBy("run_id", "first", "last")
            .agg(F.count("entry").alias("entered"), mean(late).alias("late"), mean(~late).alias("early"))
            .withColumn("rate", F.try_divide("entered", seconds))
            .withColumn("stable", F.coalesce(F.col("late") <= growth * F.col("early"), F.lit(False))))
    parts = F.split("run_id", "-", -1)
    best = F.min(F.when(F.col("stable"), F.struct((-F.col("rate")).alias("slowness"), "run_id")))
    return (runs.groupBy(F.get(parts, 0).alias("topology"), F.get(parts, 1).alias("kind"))
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if("stable").alias("stable_runs"), best.alias("best"))
            .select("topology", "kind", "runs", "stable_runs", (-F.col("best.slowness")).alias("peak_rate"),
                    F.col("best.run_id").alias("peak_run_id")))


def benchmark_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest input rate that each benchmark topology sustains without growing latency."""
    return peak_rates(message_log(spark, tables_dir))
