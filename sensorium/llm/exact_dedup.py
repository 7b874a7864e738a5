"""Exact deduplication that keeps frequent texts out of the shuffle.

Texts are equal when they are identical after every run of white space became
one space. A Misra-Gries sketch (Spark's ``approx_top_k``, which bounds its
counters and never misses a value above its error) names digests that may be
frequent. An exact count confirms them; at most ``COUNTERS`` winners are sent to
all tasks, which settle their copies where they lie. All other digests have few
rows each and meet in an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.tables import documents
from sensorium.session import stored

#: Counters of the sketch. A digest with more than one in so many rows is frequent.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space replaced by one space; null counts as empty."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]|\x20[\x09-\x0D\x20]+", " ")
    return F.sha2(F.regexp_replace(spaced, " {2,}", " "), 256)


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests that more than one in ``counters`` rows have: ``digest``, ``first`` and ``copies``.

    ``rows`` has the columns ``digest`` and ``place``; ``first`` is the least place.
    """
    found = rows.agg(F.expr(f"approx_top_k(digest, {counters}, {2 * counters})").alias("top"),
                     F.count(F.lit(1)).alias("n"))
    likely = found.select(F.explode("top.item").alias("digest"), "n")
    return (rows.join(F.broadcast(likely), "digest").groupBy("digest")
            .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"))
            .where(F.col("copies") * counters > F.col("n")).drop("n"))


def _place(*more: Column) -> Column:
    """Sorts rows by doc_id, those without one last."""
    return F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("doc_id"), *more)


def copy_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The group of equal texts of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``keep_id`` (the smallest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256``, one row per input row. One row of
    each group is kept, also among rows that repeat a doc_id. A row without a
    doc_id is kept only if no equal row has one; null texts equal empty ones.
    """
    rows = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
                  .withColumn("row", F.monotonically_increasing_id()))
    rows = rows.withColumn("place", _place(F.col("row")))
    frequent = stored(frequent_digests(rows, counters))
    settled = rows.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    dealt = (rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
             .withColumns({"first": F.min("place").over(same), "copies": F.count(F.lit(1)).over(same)}))
    return settled.unionByName(dealt).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one with the smallest doc_id.

    Copies of frequent texts are dropped where they are read; the rest moves once.
    """
    columns = docs.columns
    docs = docs.select(F.struct(*columns).alias("doc"), "doc_id", text_digest(F.col("text")).alias("digest"))
    docs = docs.withColumn("place", _place())
    frequent = F.broadcast(stored(frequent_digests(docs.select("digest", "place"), counters)))
    left = docs.join(frequent, "digest", "left").where("first IS NULL OR place = first")
    turn = F.row_number().over(Window.partitionBy("digest").orderBy("place"))
    return left.withColumn("turn", turn).where("turn = 1").select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of each group stays."""
    return copy_groups(documents(spark, tables_dir))


#: The same groups by one plain window over all rows.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
           FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM d
"""
