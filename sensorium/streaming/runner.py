"""Starting and stopping streaming queries.

Every query runs one micro-batch a second. Progress and state live in its
checkpoint folder, so a stopped query resumes where it left off without loss or
duplicates. A query is named after its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorium.session import workspace_dir
from sensorium.streaming.copies import new_messages, remember

INTERVAL = "1 second"


def running(spark: SparkSession, prefix: str) -> list[StreamingQuery]:
    """Active queries whose checkpoint path starts with ``prefix``."""
    return [q for q in spark.streams.active if (q.name or "").startswith(prefix)]


def start(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, keep_running: bool = False) -> StreamingQuery:
    """Start ``writer``, or find it running, and wait until it has consumed what is available.

    Unless it is to keep running or ran before, the query is stopped then.
    """
    found = next((q for q in running(spark, checkpoint) if q.name == checkpoint), None)
    query = found or (writer.option("checkpointLocation", checkpoint).trigger(processingTime=INTERVAL)
                      .queryName(checkpoint).start())
    query.processAllAvailable()
    if found is None and not keep_running:
        query.stop()
    return query


def stop(spark: SparkSession, job: str, tables_dir: str) -> None:
    """Stop the queries that the stream ``job`` keeps running over ``tables_dir``."""
    for query in running(spark, workspace_dir(spark, job, tables_dir) + "/"):
        query.processAllAvailable()
        query.stop()


def each_batch(df: DataFrame, handler, seen: str | None = None) -> DataStreamWriter:
    """A writer that hands every micro-batch and its id to ``handler``.

    With ``seen``, a folder for the ids of earlier batches, only new messages are handed
    on. They are persisted while the handler runs, so a handler that feeds several
    outputs reads the batch's input once.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = new_messages(batch, seen, batch_id) if seen else batch
        rows.persist()
        try:
            if seen:
                remember(rows, seen, batch_id)
            handler(rows, batch_id)
        finally:
            rows.unpersist()

    return df.writeStream.foreachBatch(run)
