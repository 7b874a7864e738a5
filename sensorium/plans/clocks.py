"""How far the clocks of benchmark hosts are off, from messages that left through several hosts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.plans.audit import message_log
from sensorium.session import workspace_dir
from sensorium.sinks.files import write_table

#: Hosts whose offsets are solved for together on the driver, at most.
MOST_HOSTS = 5_000


def _groups(links: np.ndarray) -> np.ndarray:
    """Smallest reachable index of each host, from the square table of links."""
    least = np.arange(len(links))
    while True:
        near = np.minimum(least, np.where(links, least, len(links)).min(axis=1, initial=len(links)))
        if (near == least).all():
            return least
        least = near


def clock_offsets(log: DataFrame) -> DataFrame:
    """Offset of every host in ``log`` by least squares: ``host, clock_group, sink_lines, offset_ms``.

    Each sink line's time is taken as the message's own time plus the host's offset. With
    the message times solved for, what remains is one equation per host. Its terms are
    sums over messages: of how far the host's lines lie from the message's mean, and, for
    each set of hosts that messages left through, of the lines on them. So only figures
    per host and per such set reach the driver. Offsets add up to 0 in each group of
    hosts that messages link; a host without sink lines has none.
    """
    spark = log.sparkSession
    sinks = log.where("role = 'sink'")
    message = Window.partitionBy("run_id", "msg_id")
    since = (F.col("epoch_ms") - F.min("epoch_ms").over(message)).cast("double")
    lines = (sinks.select("run_id", "msg_id", "host", since.alias("since"))
             .withColumn("beside", F.col("since") - F.avg("since").over(message)))
    hosts = (log.groupBy("host").agg(F.count_if(F.col("role") == "sink").alias("sink_lines"))
             .join(lines.groupBy("host").agg(F.sum("beside").alias("beside")), "host", "left").orderBy("host").toPandas())
    if len(hosts) > MOST_HOSTS:
        raise ValueError(f"{len(hosts)} hosts; offsets are solved for at most {MOST_HOSTS}")
    own = sinks.groupBy("run_id", "msg_id", "host").agg(F.count(F.lit(1)).alias("n"))
    ways = (own.groupBy("run_id", "msg_id").agg(F.sort_array(F.collect_list(F.struct("host", "n"))).alias("way"))
            .groupBy("way").agg(F.count(F.lit(1)).alias("messages")))

    known = hosts[hosts["sink_lines"] > 0].reset_index(drop=True)
    place = {host: i for i, host in enumerate(known["host"])}
    matrix = np.diag(known["sink_lines"].to_numpy(float))
    for way, messages in ways.toLocalIterator():
        at = [place[host] for host, _ in way]
        n = np.array([n for _, n in way], float)
        matrix[np.ix_(at, at)] -= messages * np.outer(n, n) / n.sum()
    offsets = np.zeros(len(known))
    group = _groups(np.abs(matrix) > 1e-9)
    for first in np.unique(group):
        at = np.flatnonzero(group == first)
        # Without a fixed clock all offsets may shift together; the shortest solution adds up to 0.
        offsets[at] = np.linalg.lstsq(matrix[np.ix_(at, at)], known["beside"].to_numpy(float)[at], rcond=1e-10)[0]
    found = {host: (known["host"][group[i]], float(offsets[i])) for host, i in place.items()}
    return spark.createDataFrame(
        [(host, *found.get(host, (None, None)), int(n)) for host, n in zip(hosts["host"], hosts["sink_lines"])],
        "host string, clock_group string, offset_ms double, sink_lines bigint").select(
        "host", "clock_group", "sink_lines", "offset_ms")


def corrected_latencies(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Latency of every sink line as its run saw it, and with both hosts' offsets taken out.

    The first spout line of the message counts, of equal ones that of the first host. Where the two
    clocks can't be compared, ``corrected_ms`` is NULL.
    """
    entry = F.min(F.when(F.col("role") == "spout", F.struct("epoch_ms", "host"))).over(
        Window.partitionBy("run_id", "msg_id"))
    lines = log.withColumn("entry", entry).where("role = 'sink' AND entry IS NOT NULL")
    clocks = offsets.select("host", "clock_group", "offset_ms")
    out, into = clocks.toDF("host", "out_group", "out_ms"), clocks.toDF("entry_host", "in_group", "in_ms")
    latency = F.col("epoch_ms") - F.col("entry.epoch_ms")
    return (lines.withColumn("entry_host", F.col("entry.host"))
            .join(F.broadcast(out), "host", "left").join(F.broadcast(into), "entry_host", "left")
            .select("run_id", "msg_id", "host", F.col("epoch_ms").alias("sink_epoch_ms"), latency.alias("latency_ms"),
                    F.when(F.col("out_group") == F.col("in_group"), latency - F.col("out_ms") + F.col("in_ms"))
                    .alias("corrected_ms")))


def host_clock_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each benchmark host's clock is off; corrected latencies go to the table ``latencies``."""
    log = message_log(spark, tables_dir)
    offsets = clock_offsets(log)
    write_table(corrected_latencies(log, offsets), f"{workspace_dir(spark, 'host_clock_offsets', tables_dir)}/latencies")
    return offsets
