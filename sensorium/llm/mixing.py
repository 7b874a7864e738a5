"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each document a rate: how often it
should be taken so that its source meets the target. Documents worth more have higher
rates. The whole part of a rate is certain copies; the fraction that is left is a
probability of inclusion. Documents are ranked by
the odds of a random number over the odds of their inclusion; the lowest ranks
are taken until their words fill the rest of the target. This fixes the size of
the sample in words, where independent draws would let it vary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm.tables import documents
from sensorium.session import stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No source is used more often than this.
MOST_COPIES = 3
#: How far rates differ within a source, as a share of what its rate and :data:`MOST_COPIES` allow.
TILT = 0.5
#: Words at which a document has half the worth of a very long one.
HALF_WORTH = 300
#: Rows of a source that are ranked together.
BLOCK_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def uniform(seed: int, *columns: str) -> Column:
    """A number between 0 and 1, both excluded, that depends on the columns' values only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES,
                   share: float = 1.0) -> DataFrame:
    """Target words of every source: ``key``, ``source_size``, ``docs``, ``target``.

    Sources share ``share`` times all words by weight. A target stops at ``most``
    times its source; what is over goes to the others by weight, until none is above.
    With sources sorted by how soon they fill up, the common level is found at the
    first source that stays below its bound.
    """
    totals = sizes.groupBy("key").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    turn = F.row_number().over(Window.orderBy("key")) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    totals = (totals.withColumn("weight", F.get(table, (turn % len(weights)).cast("int")))
              .withColumn("bound", F.lit(float(most)) * F.col("source_size"))
              .withColumn("full_at", F.col("bound") / F.col("weight")))
    order = Window.orderBy("full_at", "key")
    filled = F.coalesce(F.sum("bound").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - filled) / open_weight
    fits = F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "key", "level"))
    return (totals.withColumn("level", level)
            .withColumn("common", F.min(fits).over(everything)["level"])
            .withColumn("target", F.least("bound", F.coalesce(F.col("common") * F.col("weight"), F.col("bound"))))
            .select("key", "source_size", "docs", "target"))


def document_rates(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Rows of ``sizes`` with their source's target and their own ``rate`` of 0 to ``most`` copies.

    Rates differ by ``worth`` (0 to 1) and are centred, so that each source's words times
    their rates add up to its target.
    """
    means = sizes.groupBy("key").agg(F.try_divide(F.sum(F.col("size") * F.col("worth")), F.sum("size")).alias("mean_worth"))
    common = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    tilt = F.lit(TILT) * F.least("common", F.lit(float(most)) - F.col("common"))
    return (sizes.join(stored(targets.join(means, "key")), "key").withColumn("common", common)
            .withColumn("rate", F.col("common") + tilt * (F.col("worth") - F.coalesce("mean_worth", "worth"))))


def take_counts(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES,
                share: float = 1.0, seed: int = 7) -> DataFrame:
    """How often a mix takes each row of ``docs`` (columns ``doc_id``, ``source``, ``text``).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``rate``
    (copies to expect), ``copies`` and ``taken`` (words, repeats counted). Longer documents have higher rates. Rows without a source form
    one of their own, the last. Ranks depend on doc_id and ``seed`` alone, so a
    rerun takes the same rows. Where the next rank would overshoot the target, later
    ranks of the same block that still fit fill the gap, and one more if that comes closer.
    """
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    sizes = stored(docs.select("doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size"))
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("worth", F.col("size") / (F.col("size") + F.lit(HALF_WORTH))))
    targets = stored(source_targets(sizes, weights, most, share))
    rated = document_rates(sizes, targets, most).withColumn("whole", F.floor("rate"))
    certain = stored(rated.groupBy("key").agg(F.sum(F.col("whole") * F.col("size")).alias("certain")))

    def odds(chance: Column) -> Column:
        chance = F.greatest(F.least(chance, F.lit(1 - 1e-9)), F.lit(1e-9))
        return chance / (1 - chance)

    # Blocks are cut by rank. Against the odds of the whole source, ranks spread about evenly.
    expected = F.coalesce(F.try_divide("wanted", "source_size"), F.lit(0.0))
    level = F.col("odds") * odds(expected)
    rows = (rated.join(certain, "key").withColumn("wanted", F.col("target") - F.col("certain"))
            .withColumn("draw", uniform(seed, "doc_id"))
            .withColumn("odds", odds(F.col("draw")) / odds(F.col("rate") - F.col("whole")))
            .withColumn("block", F.floor(level / (1 + level) * F.ceil(F.col("docs") / BLOCK_ROWS))))
    blocks = rows.groupBy("key", "block").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("key", "block", "words", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))
    rows = rows.join(blocks, ["key", "block"]).withColumn("split", F.expr(
        "ahead < wanted AND ahead + words > wanted"))
    within = Window.partitionBy("key", "block")
    ranked = within.orderBy("odds", "doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    cut = (rows.where("split").withColumn("upto", F.col("ahead") + F.sum("size").over(ranked))
           .withColumn("inside", F.col("upto") <= F.col("wanted"))
           .withColumn("gap", F.col("wanted") - F.coalesce(
               F.max(F.when(F.col("inside"), F.col("upto"))).over(within), F.col("ahead"))))
    line = F.sort_array(F.collect_list(F.struct("odds", "row", "size")))
    gaps = (cut.where("NOT inside AND size > 0").groupBy("key", "block")
            .agg(line.alias("line"), F.first("gap").alias("gap")))
    start = F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("rows"))
    fill = F.aggregate("line", start, lambda a, x: F.when(x["size"] <= a["gap"], F.struct(
        (a["gap"] - x["size"]).alias("gap"), F.array_append(a["rows"], x["row"]).alias("rows"))).otherwise(a))
    gaps = gaps.withColumn("fill", fill).withColumn("over", F.array_min(F.transform(
        F.filter("line", lambda x: (x["size"] > F.col("fill.gap")) & ~F.array_contains("fill.rows", x["row"])),
        lambda x: F.struct(x["size"].alias("size"), x["row"].alias("row")))))
    gaps = gaps.select("key", "block", F.when(F.expr("over.size < 2 * fill.gap"), F.array_append(
        "fill.rows", F.col("over.row"))).otherwise(F.col("fill.rows")).alias("fillers"))
    cut = (cut.join(gaps, ["key", "block"], "left")
           .withColumn("picked", F.col("inside") | F.coalesce(F.array_contains("fillers", F.col("row")), F.lit(False))))
    clear = rows.where("NOT split").withColumn("picked", F.expr("wanted > 0 AND ahead + words <= wanted"))
    out = ["doc_id", "source", "size", "source_size", "target", "rate",
           (F.col("whole") + F.col("picked").cast("int")).cast("int").alias("copies")]
    return (cut.select(*out).unionByName(clear.select(*out))
            .withColumn("taken", F.col("copies") * F.col("size")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: left out, once or repeatedly.

    Rows that repeat a doc_id are taken equally often; rows without one are taken once.
    """
    copies = stored(take_counts(docs, **options).where("doc_id IS NOT NULL")
                    .groupBy("doc_id").agg(F.max("copies").alias("copies")))
    return (docs.select("doc_id", F.struct(*docs.columns).alias("doc")).join(copies, "doc_id", "left")
            .withColumn("time", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
            .select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return take_counts(documents(spark, tables_dir))
