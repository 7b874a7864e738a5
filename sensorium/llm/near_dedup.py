"""Near-duplicate groups by an inverted join over the coordinates of MinHash signatures.

A document's set holds the hashes of all its runs of five words. A signature has
``COORDINATES`` minima of it; two documents agree in a coordinate with the
probability of their similarity, so similar ones agree in at least ``MATCHES``.

Documents are posted under the pairs of coordinate and value. Only the rarest
``COORDINATES - MATCHES + 1`` pairs of each are needed (the prefix): documents that
agree in ``MATCHES`` coordinates share one of them whatever the order. Frequent
pairs, which come from passages that many documents quote, are thereby skipped.
Documents that share lists form small families. Within a family, the collisions of a
document are counted by merging its posting lists; the longest ones are skipped and
only asked about documents that the others hold. Pairs above the match threshold are
compared on their full sets, unless they are connected already. No list is ever expanded
into its pairs, and equal sets are treated once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorium.llm import words
from sensorium.llm.tables import connected, documents, small, with_least
from sensorium.session import stored

#: Words of a run, and least similarity of linked documents in percent.
RUN, SIMILAR = 5, 75
#: Length of a signature, and coordinates in which linked documents agree at least. At the
#: least similarity, 48 agree on average; fewer than 32 do in about one pair of 300,000.
COORDINATES, MATCHES = 64, 32
#: Hashes of a family that are compared together.
BLOCK_HASHES = 200_000

_random = np.random.default_rng(5)
_FLIPS = _random.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, COORDINATES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of words, A-Z in lower case."""
    for _, data, offsets in words.slices(texts):
        data = words.LOWER[data]
        starts, ends, bounds = words.word_spans(data, offsets)
        runs, bounds = words.run_hashes(words.word_hashes(data, starts, ends), bounds, RUN)
        for text in range(len(offsets) - 1):
            yield np.unique(runs[bounds[text]:bounds[text + 1]])


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    short = hashes.astype(np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, ((short[at:at + 512, None] ^ _FLIPS) * _FACTORS).min(0), out=least)
    return least


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two numbers that identify the set, and the signature of every row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(np.bitwise_xor.reduce(s, initial=0)), int(words.mixed(s).sum()),
                     signature(s).tobytes()) for s in shingle_sets(batch.column(1))]
            size, low, high, signs = zip(*rows) if rows else [()] * 4
            wide = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (low, high)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), *wide,
                                              pa.array(signs, pa.binary())],
                                             ["doc_id", "n_shingles", "low", "high", "signature"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, low bigint, high bigint, signature binary")


def _coordinate_pairs(column: pa.Array) -> np.ndarray:
    """A 64-bit name for every pair of coordinate and value, one row per signature."""
    values = np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return words.mixed(values.astype(np.uint64) | np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32))


def postings(signed: DataFrame) -> DataFrame:
    """The prefix of every signature, rarest pairs first: ``pair``, ``id``; pairs that only one document has are left out.

    Such pairs are the rarest, so each of them still uses up a place of the prefix.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _coordinate_pairs(batch.column(1)).ravel().view(np.int64)
            ids = np.repeat(batch.column(0).to_numpy(), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(ids)], ["pair", "id"])

    every = signed.select("id", "signature").mapInArrow(post, "pair bigint, id bigint")
    shared = every.join(every.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "pair")
    own = Window.partitionBy("id")
    place = COORDINATES - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "pair"))
    return shared.withColumn("place", place).where(F.col("place") <= COORDINATES - MATCHES + 1).select("pair", "id")


class PostingLists:
    """The members of a block under each coordinate and value of their signatures, in order."""

    def __init__(self, signs: np.ndarray):
        self.signs, self.order = signs, np.argsort(signs, axis=0, kind="stable")
        ranked = np.take_along_axis(signs, self.order, 0)
        rows = np.arange(len(signs))[:, None]
        new = np.ones(signs.shape, bool)
        new[1:] = ranked[1:] != ranked[:-1]
        last = np.ones(signs.shape, bool)
        last[:-1] = new[1:]
        self.start, self.end = np.empty(signs.shape, np.int64), np.empty(signs.shape, np.int64)
        np.put_along_axis(self.start, self.order, np.maximum.accumulate(np.where(new, rows, 0)), 0)
        ends = np.minimum.accumulate(np.where(last, rows, len(signs))[::-1])[::-1] + 1
        np.put_along_axis(self.end, self.order, ends, 0)

    def matches(self, one: int) -> np.ndarray:
        """Members after ``one`` that collide with it in :data:`MATCHES` coordinates or more.

        Such a member is missing from at most ``COORDINATES - MATCHES`` lists, so it also stands
        in one of those left when the ``MATCHES - 1`` longest are skipped.
        """
        start, end = self.start[one], self.end[one]
        by_length = np.argsort(end - start, kind="stable")
        merged, skipped = by_length[:COORDINATES - MATCHES + 1], by_length[COORDINATES - MATCHES + 1:]
        lists = [self.order[start[c]:end[c], c] for c in merged if end[c] - start[c] > 1]
        if not lists:
            return np.zeros(0, np.int64)
        found = np.concatenate(lists)
        others, collisions = np.unique(found[found > one], return_counts=True)
        collisions = collisions + (self.signs[np.ix_(others, skipped)] == self.signs[one, skipped]).sum(1)
        return others[collisions >= MATCHES]


def block_links(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar members of one or two blocks of a family.

    With two blocks, only pairs across them are compared. A link between members
    that are connected already is left out.
    """
    lists = PostingLists(np.array([signature(s) for s in sets]))
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(ids))
    across = blocks.min() != blocks.max()
    links = []

    def compare(one: int, others: np.ndarray) -> None:
        joined = np.concatenate([sets[i] for i in others])
        at = np.minimum(np.searchsorted(sets[one], joined), sizes[one] - 1)
        shared = np.add.reduceat((sets[one][at] == joined).astype(np.int64),
                                 np.concatenate(([0], np.cumsum(sizes[others])[:-1])))
        for other in others[100 * shared >= SIMILAR * (sizes[one] + sizes[others] - shared)]:
            if group[other] != group[one]:
                links.append((int(ids[one]), int(ids[other])))
                group[group == group[other]] = group[one]

    for one in range(len(ids) - 1):
        others = lists.matches(one)
        others = others[(group[others] != group[one]) & ((blocks[others] != blocks[one]) | (not across))]
        if len(others):
            compare(one, others[np.unique(group[others], return_index=True)[1]])
            others = others[group[others] != group[one]]
        if len(others):
            compare(one, others)
    return links


def family_links(members: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` within families; ``members`` has ``root``, ``id``, ``n_shingles`` and ``text``.

    A large family is cut into blocks, and every pair of blocks is a unit of work
    of its own.
    """
    cuts = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_HASHES).cast("int").alias("blocks"))
    units = (members.join(cuts, "root").withColumn("block", F.expr("pmod(xxhash64(id), blocks)").cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("root", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "block", "id", F.col("text").cast("binary").alias("text")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, blocks, sets = None, [], [], []

        def finish() -> pa.RecordBatch:
            found = block_links(np.array(ids), np.array(blocks), sets) if len(ids) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(5)))
            for (*own, block, doc_id), hashes in zip(keys, shingle_sets(batch.column(5))):
                if own != unit:
                    yield finish()
                    unit, ids, blocks, sets = own, [], [], []
                ids.append(doc_id)
                blocks.append(block)
                sets.append(hashes)
        yield finish()

    key = ["root", "one", "two"]
    return units.repartition(*key).sortWithinPartitions(*key, "id").mapInArrow(link, "a bigint, b bigint")


def near_copies(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links reach)
    and ``kept`` (whether that is the row's own). A text without words is linked
    with nothing, and neither is a row without a doc_id, whose component is null.
    Rows that repeat a doc_id share its result.
    """
    signed = stored(signatures(docs))
    same = ["n_shingles", "low", "high"]
    classes = stored(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min_by("signature", "doc_id").alias("signature")))
    posted = with_least(stored(postings(classes).select(F.col("pair").alias("a"), F.col("id").alias("b"))))
    families = connected(posted.select(F.col("b").alias("a"), F.col("least").alias("b")))
    members = stored(families.join(classes.select("id", "n_shingles"), "id"))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(small(members), "id")
    groups = connected(family_links(stored(texts)))
    roots = (classes.select(*same, "id").join(groups, "id", "left")
             .select(*same, F.coalesce("root", "id").alias("component_id")))
    found = signed.drop("signature").join(roots, same, "left").withColumn(
        "component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id."""
    dropped = stored(near_copies(docs).where("NOT kept").select("doc_id").distinct())
    return docs.join(small(dropped), "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their runs of five words."""
    return near_copies(documents(spark, tables_dir))
