"""Packing token sequences by large-item matching and best fit.

Lengths are whole numbers up to the capacity, so a plan needs only how many
pieces have each length: a table whose size depends on the capacity, not on the
corpus. Pieces above a third of the capacity come first: no more than two share
a sequence, and the longest always takes the longest partner that fits. Shorter
pieces, in falling order of length, go where the gap is tightest. The plan deals in ranges
of equal pieces and equal sequences; each piece finds its own place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import documents, record_batch
from sensorium.operators.ordering import numbered
from sensorium.session import stored
from sensorium.llm.tokenization import token_ids

CAPACITY = 2048
#: Documents whose pieces leave a worker together.
HANDED_ON = 512
#: Follows each document's tokens.
END_ID = 0


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    Each row (length, low, high, sequence, each, offset) places the pieces ranked
    from ``low`` up to ``high`` among those of ``length``, ``each`` of them to a sequence, from
    ``sequence`` on, the first at ``offset``.
    """
    left = {length: n for length, n in counts.items() if n}
    taken = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    tight: list[int] = []
    used = 0

    def place(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        plan.append((length, taken[length], taken[length] + n, sequence, each, offset))
        taken[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                insort(tight, gap)
            gaps.setdefault(gap, []).append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    for length in reversed(large):
        while left[length]:
            partner = next((x for x in reversed(large[:bisect_left(large, min(length, capacity - length) + 1)])
                            if left[x] > (x == length)), None)
            if partner is None:
                n, each, gap = left[length], 1, capacity - length
                place(length, n, used, 1, 0)
            elif partner == length:
                n, gap = left[length] // 2, capacity - 2 * length
                place(length, 2 * n, used, 2, 0)
            else:
                n, gap = min(left[length], left[partner]), capacity - length - partner
                place(length, n, used, 1, 0)
                place(partner, n, used, 1, length)
            leave(gap, used, n)
            used += n
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(tight, length)
            if at == len(tight):
                n = -(-left[length] // (capacity // length))
                leave(capacity, used, n)
                used += n
                continue
            gap = tight[at]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap]
                tight.pop(at)
            each = gap // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, sequence, each, capacity - gap)
                leave(gap - each * length, sequence, full)
            rest = left[length] if full < n else 0
            if rest:
                place(length, rest, sequence + full, rest, capacity - gap)
                leave(gap - rest * length, sequence + full, 1)
            leave(gap, sequence + full + bool(rest), n - full - bool(rest))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Every row's tokens and the end id, in pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start`` (its document's ids before it), ``length``, ``ids_crc32``
    and, if asked for, ``ids``. Only longer documents are cut; all their pieces
    but the first are full. A null or empty text has the end id alone.
    """
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())][:5 + with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, HANDED_ON) for b in batches for at in range(0, len(b), HANDED_ON)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(token_ids(tokenizer, text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = ids[start:end].view("<i4")
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(part.tobytes()), part)[:5 + with_ids])
            yield record_batch(rows, kinds, names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (columns ``doc_id``, ``piece``, ``length``).

    Pieces of equal length are interchangeable; which of them goes where follows
    their ids, also for repeated rows.
    """
    pieces = numbered(stored(pieces), ["length", F.xxhash64("doc_id", "piece"), "doc_id", "piece"], "rank")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    first, rows = {}, 0
    for length in sorted(counts):
        first[length] = rows
        rows += counts[length]
    plan = [(length, first[length] + low, first[length] + high, sequence, each, offset)
            for length, low, high, sequence, each, offset in packing_plan(counts, capacity)]
    names = "size bigint, low bigint, high bigint, sequence bigint, each bigint, at bigint"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(plan, names))
    placed = pieces.join(plan, F.expr("length = size AND rank >= low AND rank < high"))
    return (placed.withColumn("sequence_id", F.expr("sequence + (rank - low) div each"))
            .withColumn("offset", F.expr("at + (rank - low) % each * length"))
            .select(*[c for c in pieces.columns if c != "rank"], "sequence_id", "offset"))


def document_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as pieces of training sequences of at most 2,048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed(token_pieces(documents(spark, tables_dir), tokenizer))
