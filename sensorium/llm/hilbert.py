"""Sharding along a Hilbert curve, so that filters on any of several columns skip shards.

Each column's values are mapped to cells that hold about equally many rows. The
cells of a row give its place on a Hilbert curve, which never jumps: rows close
on the curve are close in every column. Rows sorted by it and cut into equal runs
give shards with narrow ranges in all columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import documents
from sensorium.operators.ordering import block_of, numbered, running_sums
from sensorium.session import stored

#: Cells a column is cut into: two to this power.
CELL_BITS = 6
SHARDS = 8


def curve_index(cells: Sequence[Column], bits: int) -> Column:
    """Place on the Hilbert curve through a cube of ``2 ** bits`` cells a side.

    Follows J. Skilling, "Programming the Hilbert curve" (2004): from the highest
    bit down, each axis either flips the lower bits of the first axis or swaps
    them with it; a Gray code over the axes then gives the digits of the index.
    """
    n = len(cells)
    axes = F.array(*[c.cast("bigint") for c in cells])
    steps = F.array(*[F.struct(F.lit(1 << b).cast("bigint").alias("bit"), F.lit(i).alias("axis"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low, own, first = step["bit"] - 1, F.get(x, step["axis"]), F.get(x, F.lit(0))
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        flips = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(flips, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((i == 0) | (i == step["axis"]), F.when(step["axis"] == 0, v)
                                 .otherwise(v.bitwiseXOR(swap))).otherwise(v))

    powers = F.array(*[F.lit(1 << b).cast("bigint") for b in range(bits - 1, 0, -1)])
    digits = F.array(*[F.struct(F.lit(1 << b).cast("bigint").alias("bit"), F.lit(i).alias("axis"))
                       for b in range(bits - 1, -1, -1) for i in range(n)])

    def gray(turned: Column) -> Column:
        return F.transform(turned, lambda v, i: F.aggregate(
            F.slice(turned, 1, i + 1), F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b)))

    def flips(code: Column) -> Column:
        return F.aggregate(powers, F.lit(0).cast("bigint"), lambda a, p: F.when(
            F.get(code, F.lit(n - 1)).bitwiseAND(p) != 0, a.bitwiseXOR(p - 1)).otherwise(a))

    def index(code: Column, flip: Column) -> Column:
        return F.aggregate(digits, F.lit(0).cast("bigint"), lambda a, d: a * 2 + F.when(
            F.get(code, d["axis"]).bitwiseXOR(flip).bitwiseAND(d["bit"]) != 0, 1).otherwise(0))

    return _with(F.aggregate(steps, axes, turn), lambda turned: _with(
        gray(turned), lambda code: _with(flips(code), lambda flip: index(code, flip))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def with_cells(rows: DataFrame, columns: Sequence[str], bits: int = CELL_BITS) -> DataFrame:
    """Add ``<column>_cell``, from 0 to ``2 ** bits - 1``, for each of ``columns``.

    Cells follow the columns' order; null comes first. A number is compared with
    approximate quantiles. Any other value gets its cell from the rows that sort
    before it, counted over the distinct values.
    """
    sides = 1 << bits
    kinds, total = dict(rows.dtypes), rows.count()
    numbers = [c for c in columns if kinds[c] in ("tinyint", "smallint", "int", "bigint", "float", "double")]
    if numbers:
        shares = F.array(*[F.lit(i / sides) for i in range(1, sides)])
        cuts = rows.agg(*[F.percentile_approx(c, shares, 20 * sides).alias(f"{c}_cuts") for c in numbers])
        rows = rows.join(F.broadcast(stored(cuts)))
        for c in numbers:
            below = F.size(F.filter(F.coalesce(f"{c}_cuts", F.array().cast(f"array<{kinds[c]}>")), lambda cut: cut < F.col(c)))
            rows = rows.withColumn(f"{c}_cell", F.when(F.col(c).isNull(), 0).otherwise(below)).drop(f"{c}_cuts")
    for c in (c for c in columns if c not in numbers):
        counts = numbered(rows.groupBy(F.col(c).alias("_value")).agg(F.count(F.lit(1)).alias("_n")), ["_value"], "_at")
        upto = running_sums(counts, [], ["_at"], block_of("_at"), {"_upto": F.col("_n")})
        cells = upto.select("_value", F.floor((F.col("_upto") - F.col("_n")) * sides / max(total, 1))
                            .cast("int").alias(f"{c}_cell"))
        rows = rows.join(cells, F.col(c).eqNullSafe(F.col("_value"))).drop("_value")
    return rows


def curve_shards(rows: DataFrame, columns: Sequence[str], key: str, shards: int = SHARDS,
                 bits: int = CELL_BITS) -> DataFrame:
    """Deal ``rows`` into ``shards`` runs of the Hilbert curve through ``columns``.

    Adds ``curve``, ``shard`` and ``slot`` (place in the shard, from 0). Row counts of
    shards differ by one at most, whatever the values: rows in the same cell are
    told apart by a hash of ``key``, then ``key`` itself. With fewer rows than shards, the last
    shards are empty.
    """
    placed = with_cells(rows, columns, bits)
    placed = placed.withColumn("curve", curve_index([F.col(f"{c}_cell") for c in columns], bits))
    placed = numbered(placed.drop(*[f"{c}_cell" for c in columns]), ["curve", F.xxhash64(key), key], "rank")
    total = placed.count()
    small, larger = divmod(total, shards)
    edge = larger * (small + 1)
    shard = F.when(F.col("rank") < edge, F.expr(f"rank div {small + 1}")).otherwise(
        larger + F.expr(f"(rank - {edge}) div {max(small, 1)}")).cast("int")
    start = F.col("shard") * small + F.least("shard", F.lit(larger))
    return placed.withColumn("shard", shard).withColumn("slot", F.col("rank") - start).drop("rank")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents that filters on source, language or size can skip.

    A null text has one byte, its row's own, and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents(spark, tables_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")))
    return curve_shards(rows, ["source", "lang", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve")
