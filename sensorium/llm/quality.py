"""Quality rules: plain statistics of a text and a likelihood ratio of its n-grams.

Two multinomials over hashed runs of four bytes are counted: one over documents
that people marked as good, one over the whole corpus. A text's score is the mean
log ratio of the two over all its runs, so it does not depend on length. Ordinary
prose scores around zero in any language of the good documents; markup remains,
symbol noise and shouting are rarer among them and score far below. One fixed
threshold decides every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import words
from sensorium.llm.tables import documents
from sensorium.session import stored
from sensorium.sources.tables import read_table

#: Bytes of a run, and slots that runs are hashed to.
RUN, SLOTS = 4, 1 << 16
#: Runs that the target distribution borrows from the corpus, so that rare ones say little.
PRIOR = 1 << 16
#: Documents marked as good that the target distribution is learned from, at most.
TRUSTED_DOCUMENTS = 50_000
#: Least mean log ratio (natural logarithm, per run) of a text that is kept.
THRESHOLD = -0.25
#: A text needs so many words, and so many of 100 words outside of repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def run_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every run of bytes inside each text, and each text's bounds among them."""
    counts = np.maximum(np.diff(offsets) - RUN + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    if not bounds[-1]:
        return np.zeros(0, np.uint32), bounds
    wide = np.zeros(len(data) - RUN + 1, np.uint32)
    for i in range(RUN):
        wide = (wide << np.uint32(8)) | data[i:len(data) - RUN + 1 + i]
    slots = (wide * np.uint32(0x9E3779B1)) >> np.uint32(16)
    starts = np.repeat(offsets[:-1] - bounds[:-1], counts)
    return slots[starts + np.arange(bounds[-1])], bounds


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each slot's share among the ``trusted`` doc_ids and among all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, SLOTS), np.int64)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, offsets in words.slices(batch.column(0)):
                slots, bounds = run_slots(data, offsets)
                found[0] += np.bincount(slots, minlength=SLOTS)
                marked = np.repeat(good[first:first + len(offsets) - 1], np.diff(bounds))
                found[1] += np.bincount(slots[marked], minlength=SLOTS)
        seen = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[0][seen]), pa.array(found[1][seen])],
                                         ["slot", "every", "good"])

    marked = docs.join(F.broadcast(trusted.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left").select(
        F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.coalesce("good", F.lit(False)).alias("good"))
    rows = (marked.mapInArrow(count, "slot bigint, every bigint, good bigint")
            .groupBy("slot").agg(F.sum("every").alias("every"), F.sum("good").alias("good")).toPandas())
    every, good = np.ones(SLOTS), np.zeros(SLOTS)
    every[rows["slot"]] += rows["every"]
    good[rows["slot"]] += rows["good"]
    every /= every.sum()
    return np.log((good + PRIOR * every) / (good.sum() + PRIOR) / every).astype(np.float32)


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a window of three that occurs twice or more; ``numbers`` name the words."""
    if len(numbers) < 4:
        return 0
    _, pairs = np.unique(numbers[:-1] * len(numbers) + numbers[1:], return_inverse=True)
    _, which, counts = np.unique(pairs[:-1] * len(numbers) + numbers[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    covered = np.zeros(len(numbers), bool)
    for i in range(3):
        covered[at + i] = True
    return int(covered.sum())


def text_figures(text: bytes) -> tuple[int, int, int]:
    """Words, repeated lines and repeated words of a text."""
    own: dict[bytes, int] = {}
    found = text.split()
    numbers = np.fromiter((own.setdefault(w, len(own)) for w in found), np.int64, len(found))
    lines = [line for line in text.split(b"\n") if not line.isspace() and line]
    return len(found), len(lines) - len(set(lines)), repeated_words(numbers)


class Judge:
    """Decides on batches of texts; see :func:`judged` for the figures."""

    def __init__(self, ratios: np.ndarray, threshold: float):
        self.ratios, self.threshold = ratios, threshold

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        figures = np.array([text_figures(t.as_py()) for t in texts], np.int64).reshape(-1, 3)
        chars, symbols, score = (np.zeros(len(figures), kind) for kind in (np.int64, np.int64, np.float64))
        for first, data, offsets in words.slices(texts):
            own = slice(first, first + len(offsets) - 1)
            letters = ~words.SPACE[data] & ((data & 0xC0) != 0x80)
            slots, bounds = run_slots(data, offsets)
            for out, each, at in ((chars, letters, offsets), (symbols, _SYMBOLS[data], offsets),
                                  (score, self.ratios[slots], bounds)):
                sums = np.concatenate(([0], np.cumsum(each, dtype=out.dtype)))
                out[own] = sums[at[1:]] - sums[at[:-1]]
            score[own] /= np.maximum(np.diff(bounds), 1)
        n, lines, repeated = figures.T
        failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
        return [n, chars, symbols, lines, repeated, failed, score, ~failed & (score >= self.threshold)]


def judged(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """Statistics, score and verdict of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``score`` and ``kept``. A null text has no words and fails. A text shorter
    than one run of bytes scores 0.
    """
    schema = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
              "n_repeat_words bigint, base_failed boolean, score double, kept boolean")
    names, judge = [c.split()[0] for c in schema.split(", ")], Judge(ratios, threshold)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, judge(batch.column(1)))], names)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(decide, schema)


def trusted_documents(labels: DataFrame, most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of documents labelled as good: all, or ``most`` of them picked by a hash."""
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return stored(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))


def quality_verdicts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """:func:`judged` with ratios learned from ``docs`` and the good ones among ``labels``."""
    return judged(docs, log_ratios(docs, trusted_documents(labels)), threshold)


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns. Nothing is shuffled or joined for it."""
    judge = Judge(log_ratios(docs, trusted_documents(labels)), threshold)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).fill_null("").cast(pa.binary())
            yield batch.filter(pa.array(judge(texts)[-1]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    return quality_verdicts(documents(spark, tables_dir), read_table(spark, tables_dir, "labels"))
