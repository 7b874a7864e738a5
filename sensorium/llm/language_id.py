"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the
product of its letters' vectors, each rotated by its place, so order counts. A
text is the sum over its runs; a language is the sum over its texts. Random
vectors of this length are nearly at right angles, so the cosine of a text and a
language measures how alike their runs are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import documents

DIMENSIONS = 512
#: Letters of a run.
RUN = 3
#: Letters are told apart modulo this prime; 0 stands for the gap between words.
LETTERS = 8191
#: Labels there may be, more than there are languages; their vectors go to every executor.
MOST_LANGUAGES = 10_000


@cache
def letter_vectors() -> np.ndarray:
    """One row of +1 and -1 for each letter."""
    return np.random.default_rng(17).choice(np.array([-1, 1], np.int8), (LETTERS + 1, DIMENSIONS))


@cache
def letter_numbers() -> np.ndarray:
    """Number of every code point: 0 unless it is a letter."""
    points = np.arange(0x110000)
    letters = np.fromiter((0xD800 > p or p > 0xDFFF for p in points), bool, len(points))
    letters[letters] = [chr(p).isalpha() for p in points[letters]]
    return np.where(letters, points % LETTERS + 1, 0).astype(np.int64)


def text_runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of a text's letters in lower case, and how often each occurs.

    Anything between two letters counts as one gap; so do the ends of the text.
    """
    numbers = letter_numbers()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    numbers = numbers[(numbers > 0) | np.append(numbers[1:] > 0, True)]
    if len(numbers) < RUN:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = numbers[:-2] << 26 | numbers[1:-1] << 13 | numbers[2:]
    return np.unique(codes, return_counts=True)


@cache
def rotated(places: int) -> np.ndarray:
    """The letters' vectors, rotated by so many places."""
    return np.roll(letter_vectors(), places, axis=1)


def text_vector(text: str) -> np.ndarray:
    """The sum of the vectors of all runs of a text; zero if it has no letter."""
    codes, counts = text_runs(text)
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(codes), 4096):
        first, second, third = codes[at:at + 4096] >> 26, codes[at:at + 4096] >> 13 & 8191, codes[at:at + 4096] & 8191
        bound = rotated(2)[first] * rotated(1)[second] * letter_vectors()[third]
        total += counts[at:at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def language_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A unit vector for each language of ``labelled`` (columns ``lang``, ``text``); rows that lack either are skipped."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[lang] = sums.get(lang, 0.0) + text_vector(text.as_py()).astype(np.float64)
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS)),
                                              pa.array(total)], ["lang", "place", "value"])

    sums = (labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
            .mapInArrow(bundle, "lang string, place bigint, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    sums = sums.limit(MOST_LANGUAGES * DIMENSIONS + 1).toPandas()
    if len(sums) > MOST_LANGUAGES * DIMENSIONS:
        raise ValueError(f"more than {MOST_LANGUAGES} languages; is lang a language column?")
    table = sums.pivot(index="lang", columns="place", values="value")
    return {lang: row / norm for lang, row in zip(table.index, table.to_numpy()) if (norm := np.linalg.norm(row))}


def identified(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The closest language of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``lang_pred`` and ``score``, the cosine, at least 0. A null text, one
    without letters, and any text when nothing was learned get ``und`` and 0. Of equally close
    languages the first by name wins.
    """
    names = sorted(profiles)
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(-1, DIMENSIONS)

    def guess(text: str | None) -> tuple[str, float]:
        vector = text_vector(text or "")
        norm = float(np.linalg.norm(vector))
        if not norm or not names:
            return "und", 0.0
        cosines = matrix @ vector / norm
        best = int(np.argmax(cosines))
        return names[best], min(1.0, max(0.0, float(cosines[best])))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [guess(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column, parts: int) -> Column:
    """A fixed choice of about one in ``parts`` documents that nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = documents(spark, tables_dir)
    profiles = language_profiles(docs.where(~held_out(F.col("doc_id"), 4)))
    return identified(docs, profiles).select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score")
