"""Scoring texts by context-tree weighting over bytes.

Each byte is eight binary decisions. A decision has a tree of its own over the
bytes before it: the root knows no context, each level one byte more. Every node
estimates the next bit from its counts (Krichevsky-Trofimov), and weighs "stop
here" against "look further back" by how well either explains the training texts.
A prediction mixes the estimates of all depths with those weights.

Texts are cut into batches of bounded size. Tasks count the distinct byte runs of a
batch and send them on in packed arrays, dealt out by four symbols of context, so that
no common pair of letters is one task's work. Trees are complete below that; the levels
above are weighed from their sums, whose number is bounded by the symbols there are.
The probability of each run goes back to the batches that hold it, in order and without
the run itself, which the batch knows; there texts add them up. The model has as many nodes as the corpus has contexts; no task holds all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import words
from sensorium.llm.language_id import held_out
from sensorium.llm.tables import documents
from sensorium.session import materialize, stored

#: What a context consists of, nearest first: bytes so many places back, and at 0 the last
#: byte outside ASCII, which tells languages and scripts apart.
CONTEXT = (1, 2, 0, 3, 4, 5, 6)
DEPTH = len(CONTEXT)
#: Symbols of context that runs are dealt out by, and slots for them.
DEALT, SLOTS = 4, 2048
#: Ends a text; texts begin after a row of these.
END = b"\n"
#: Bytes of text in a batch, and in a slice that is worked on together, unless one text is longer.
BATCH, SLICE = 1 << 24, 1 << 20
#: Runs whose trees are weighed together, at least.
TREE_RUNS = 1 << 17

_HALF = np.log(0.5)

Fragment = tuple[int, np.ndarray, np.ndarray]


def plain(text: bytes) -> bytes:
    """The words of a text, A-Z in lower case, with one space between them."""
    return b" ".join(text.lower().split())


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Runs of whole texts of about :data:`SLICE` bytes."""
    size, found = 0, []
    for text in texts:
        found.append(text.as_py())
        size += len(found[-1])
        if size >= SLICE:
            yield found
            size, found = 0, []
    if found:
        yield found


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends after its context, as one number, and each text's bounds.

    The nearest symbol comes first, so numbers in order have equal contexts side by side at every depth.
    """
    before = max(CONTEXT)
    data = np.frombuffer(b"".join(END * before + t + END for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(bounds[-1]) + np.repeat((np.arange(len(texts)) + 1) * before, sizes)
    marks = np.maximum.accumulate(np.where((data > 127) | (data == END[0]), np.arange(len(data)), 0))
    codes = np.zeros(len(places), np.uint64)
    for back in CONTEXT:
        codes = codes << np.uint64(8) | data[places - back if back else marks[places - 1]]
    return codes << np.uint64(8) | data[places], bounds


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, and each text's bounds among them."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, bounds = words.word_spans(data, np.cumsum([0, *map(len, texts)]))
    return words.word_hashes(data, starts, ends), bounds


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several counts in order, and their sums."""
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([p[1] for p in parts])[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def union(parts: list[np.ndarray]) -> np.ndarray:
    """Distinct keys of several ordered arrays, in order."""
    keys = np.sort(np.concatenate(parts), kind="stable")  # merges what is in order already
    return keys[np.concatenate(([True], keys[1:] != keys[:-1]))]


def slots_of(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where keys are dealt to, by their upper ``bits`` bits."""
    return (words.mixed(keys >> np.uint64(64 - bits)) % np.uint64(SLOTS)).astype(np.int16)


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; those of the same place stand together, as most of them are alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    if not size:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def fragment(batch: int, keys: np.ndarray, values: np.ndarray) -> tuple:
    """Keys in order with their values, as a row."""
    return batch, len(keys), packed(np.diff(keys, prepend=np.uint64(0))), packed(values)


def _opened(row: dict, kind: type) -> Fragment:
    size = row["size"]
    return row["batch"], np.cumsum(unpacked(row["keys"], size, np.uint64), dtype=np.uint64), unpacked(row["values"], size, kind)


FRAGMENT = "batch bigint, size int, keys binary, values binary"
_KINDS = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
_NAMES = ["batch", "size", "keys", "values"]


def batches_of(docs: DataFrame, train: Column) -> DataFrame:
    """Plain texts in batches of about :data:`BATCH` bytes: ``batch``, ``doc_id``, ``train``, ``text``."""
    rows = docs.select("doc_id", F.coalesce(train, F.lit(False)).alias("train"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            texts = [plain(text.as_py()) for text in batch.column(2)]
            ends = done + np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
            numbers = (TaskContext.get().partitionId() << 32) + ends // BATCH
            done = int(ends[-1]) if len(ends) else done
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), batch.column(0), batch.column(1),
                                              pa.array(texts, pa.binary())], ["batch", "doc_id", "train", "text"])

    return stored(rows.mapInArrow(cut, "batch bigint, doc_id bigint, train boolean, text binary"), "zstd")


def counted(batched: DataFrame, keys_of: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], slot_bits: int) -> DataFrame:
    """Distinct keys of each batch with how often training texts have them, in fragments by ``slot``.

    The slot follows from the upper ``slot_bits`` bits of a key.
    """

    def rows_of(number: int, parts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
        keys, seen = _summed(parts)
        slots = slots_of(keys, slot_bits)
        order = np.argsort(slots, kind="stable")
        edges = np.searchsorted(slots[order], np.arange(SLOTS + 1, dtype=np.int16))
        for slot in np.flatnonzero(np.diff(edges)):
            own = order[edges[slot]:edges[slot + 1]]
            yield int(slot), *fragment(number, keys[own], seen[own])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            numbers, trains = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for number in np.unique(numbers).tolist():
                for done in [n for n in found if n < number]:  # a task reads its batches in order
                    yield _rows(rows_of(done, found.pop(done)), [pa.int32(), *_KINDS], ["slot", *_NAMES])
                for learn in np.unique(trains[numbers == number]):
                    own = pa.array(np.flatnonzero((numbers == number) & (trains == learn)))
                    for part in text_slices(batch.column(2).take(own)):
                        distinct, seen = np.unique(keys_of(part)[0], return_counts=True)
                        parts = found.setdefault(number, [])
                        parts.append((distinct, seen * int(learn)))
                        if len(parts) > 8:
                            parts[:] = [_summed(parts)]
        for number, parts in found.items():
            yield _rows(rows_of(number, parts), [pa.int32(), *_KINDS], ["slot", *_NAMES])

    dealt = batched.select("batch", "train", "text").mapInArrow(count, "slot int, " + FRAGMENT).repartition("slot")
    return dealt.sortWithinPartitions("slot")


def _rows(rows: Iterator[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _gathered(batches: Iterator[pa.RecordBatch], least: int = TREE_RUNS) -> Iterator[tuple[list[Fragment], np.ndarray, np.ndarray]]:
    """Fragments of whole slots, ``least`` keys at a time or more, with their distinct keys and summed counts."""
    found: list[Fragment] = []
    size, slot = 0, None

    def joined() -> tuple[list[Fragment], np.ndarray, np.ndarray]:
        return found, *_summed([part[1:] for part in found])

    for batch in batches:
        for row in batch.to_pylist():
            if row["slot"] != slot and size >= least:
                yield joined()
                found, size = [], 0
            slot = row["slot"]
            found.append(_opened(row, np.int64))
            size += row["size"]
    if found:
        yield joined()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers (Stirling's series from x + 6 on)."""
    high = x + 6
    series = (high - 0.5) * np.log(high) - high + 0.5 * np.log(2 * np.pi) + 1 / (12 * high) - 1 / (360 * high ** 3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


#: Logarithms of the gamma function at small counts, which most nodes have, plus a half and plus one.
_GAMMAS = {plus: log_gamma(np.arange(1 << 12) + plus) for plus in (0.5, 1.0)}


def _gamma_at(counts: np.ndarray, plus: float) -> np.ndarray:
    table = _GAMMAS[plus]
    out = table[np.minimum(counts, len(table) - 1)]
    large = np.flatnonzero(counts >= len(table))
    out[large] = log_gamma(counts[large] + plus)
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of so many zeros and ones in any one order, by Krichevsky and Trofimov."""
    return _gamma_at(zeros, 0.5) + _gamma_at(ones, 0.5) - _gamma_at(zeros + ones, 1.0) - np.log(np.pi)


class Nodes:
    """Decision nodes of one depth: counts, weights, and the mixture of all depths down to here."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None):
        self.zeros, self.ones = zeros, ones
        own = estimate(zeros, ones)
        self.weighted = own if deeper is None else np.logaddexp(_HALF + own, _HALF + deeper)
        self.stop = np.ones(len(own)) if deeper is None else np.exp(_HALF + own - self.weighted)

    def mix(self, above: Nodes | None, at: np.ndarray | None) -> None:
        """Add this depth to the mixtures of the nodes ``above``, of which ``at`` are the parents.

        ``ends`` is the probability of a one if nothing is known further back, ``part`` what depths so far
        contribute otherwise, and ``rest`` the weight left for deeper ones. Nodes without training
        texts have no say.
        """
        total = self.zeros + self.ones
        one = (self.ones + 0.5) / (total + 1.0)
        part, rest = (0.0, 1.0) if above is None else (above.part[at], above.rest[at])
        self.ends, self.part, self.rest = part + rest * one, part + rest * self.stop * one, rest * (1 - self.stop)
        if above is not None:
            unseen = total == 0
            self.ends = np.where(unseen, above.ends[at], self.ends)
            self.part = np.where(unseen, self.ends, self.part)
            self.rest = np.where(unseen, 0.0, self.rest)


class Trees:
    """The decision trees of whole contexts of :data:`DEALT` symbols, from runs in order.

    Each depth has its distinct runs, cut to that much context. The nodes of a decision
    are stretches of them, as the runs are in order of context and next byte.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.depths = []
        up = None
        for depth in range(DEPTH, DEALT - 2, -1):
            if depth < DEPTH:
                short = codes >> np.uint64(16) << np.uint64(8) | codes & np.uint64(255)
                order = np.argsort(short, kind="stable")
                new = np.concatenate(([True], np.diff(short[order]) > 0))
                up = np.empty(len(codes), np.int64)
                up[order] = np.cumsum(new) - 1
                codes, counts = short[order][new], np.bincount(up, counts, new.sum()).astype(np.int64)
                self.depths[-1][1] = up
            self.depths.append([codes, None, [], []])
            for place in range(8):
                starts = np.concatenate(([True], np.diff(codes >> np.uint64(8 - place)) > 0))
                at, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
                ones = np.add.reduceat(counts * (codes >> np.uint64(7 - place) & np.uint64(1)).astype(np.int64), first)
                zeros = np.add.reduceat(counts, first) - ones
                deeper = None
                if depth < DEPTH:
                    below = self.depths[-2]
                    nodes, children = below[3][place], below[2][place]
                    parents = at[up[children[1]]]
                    deeper = np.bincount(parents, nodes.weighted, len(first))
                self.depths[-1][2].append((at, first))
                # The shallowest depth is only summed up here: other tasks hold parts of its nodes.
                self.depths[-1][3].append(Nodes(zeros, ones, deeper) if depth >= DEALT else (zeros, ones, deeper))

    def sums(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Nodes one depth above complete trees, with this part of their counts and of the weights below."""
        codes, _, places, nodes = self.depths[-1]
        for place in range(8):
            yield tree_nodes(codes[places[place][1]], place), *nodes[place]

    def scores(self, top: np.ndarray, above: Nodes) -> np.ndarray:
        """Log10 probability of each run's last byte. ``top`` names the nodes ``above``, in order."""
        total = 0.0
        for place in range(8):
            codes, _, places, _ = self.depths[-1]
            upper, at_upper = above, np.searchsorted(top, tree_nodes(codes, place))
            for _, up, own, nodes in self.depths[-2::-1]:
                at, first = own[place]
                nodes[place].mix(upper, at_upper[up[first]])
                upper, at_upper = nodes[place], at
            one = upper.ends[at_upper]
            bit = self.depths[0][0] >> np.uint64(7 - place) & np.uint64(1)
            total = total + np.log10(np.where(bit == 1, one, 1 - one))
        return total


def tree_nodes(codes: np.ndarray, place: int) -> np.ndarray:
    """The decision at one place of each run's last byte, with its context, as one number."""
    bits = codes & np.uint64(255)
    return (codes >> np.uint64(8) << np.uint64(8) | np.uint64(1 << place) | bits >> np.uint64(8 - place)).view(np.int64)


def upper_levels(fragments: DataFrame) -> tuple[np.ndarray, Nodes]:
    """The nodes above complete trees, with the mixtures of all depths down to them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, counts in _gathered(batches):
            for part in Trees(codes, counts).sums():
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in part], ["node", "zeros", "ones", "deeper"])

    rows = (fragments.mapInArrow(sums, "node bigint, zeros bigint, ones bigint, deeper double").groupBy("node")
            .agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "deeper")]).toPandas().sort_values("node"))
    names = rows["node"].to_numpy(np.int64)
    levels = [(names, None, Nodes(*(rows[c].to_numpy(kind) for c, kind in (("zeros", np.int64), ("ones", np.int64), ("deeper", np.float64)))))]
    for _ in range(DEALT - 1):
        below, _, nodes = levels[-1]
        names, up = np.unique(below >> 16 << 8 | below & 255, return_inverse=True)
        zeros, ones, deeper = (np.bincount(up, x, len(names)) for x in (nodes.zeros, nodes.ones, nodes.weighted))
        levels[-1] = below, up, nodes
        levels.append((names, None, Nodes(zeros.astype(np.int64), ones.astype(np.int64), deeper)))
    above = None
    for _, up, nodes in reversed(levels):
        nodes.mix(above, up)
        above = nodes
    return levels[0][0], levels[0][2]


def run_scores(fragments: DataFrame) -> DataFrame:
    """Log10 probability of the last byte of every run, given the others.

    ``fragments`` lie in order of their slots, each slot in one partition. Returns one row per
    ``batch`` and ``slot``, with the ``values`` of the batch's distinct runs there in order of the runs.
    """
    top, above = upper_levels(fragments)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, codes, counts in _gathered(batches):
            values = Trees(codes, counts).scores(top, above).astype(np.float32)
            found: dict[tuple[int, int], np.ndarray] = {}
            for batch, own, _ in parts:  # two tasks may have counted parts of one batch
                at = int(slots_of(own[:1], 8 * DEALT)[0]), batch
                found[at] = union([found[at], own]) if at in found else own
            yield _rows(((batch, slot, len(own), packed(values[np.searchsorted(codes, own)]))
                         for (slot, batch), own in found.items()),
                        [pa.int64(), pa.int32(), pa.int32(), pa.binary()], ["batch", "slot", "size", "values"])

    return fragments.mapInArrow(score, "batch bigint, slot int, size int, values binary")


def word_counts(fragments: DataFrame) -> DataFrame:
    """How often training texts have each word of each batch; ``known`` counts every word once that they have."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts, keys, counts in _gathered(batches):
            known = [int((counts > 0).sum()), *[0] * (len(parts) - 1)]
            yield _rows(((*fragment(batch, own, counts[np.searchsorted(keys, own)]), int(seen.sum()), new)
                         for (batch, own, seen), new in zip(parts, known)), [*_KINDS, pa.int64(), pa.int64()],
                        [*_NAMES, "seen", "known"])

    return stored(fragments.mapInArrow(total, FRAGMENT + ", seen bigint, known bigint"), "uncompressed")


Lookup = Callable[[np.ndarray], np.ndarray]


def _word_lookup(rows: list[dict]) -> Lookup:
    """The count of each word in the fragments."""
    parts = [_opened(row, np.int64)[1:] for row in rows]
    keys, counts = (np.concatenate([np.zeros(0, kind), *(p[i] for p in parts)]) for i, kind in enumerate((np.uint64, np.int64)))
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    return lambda wanted: counts[np.searchsorted(keys, wanted)]


def _run_values(rows: list[dict], runs: np.ndarray) -> np.ndarray:
    """The value of each of a batch's distinct ``runs``, which rows of :func:`run_scores` hold by slot."""
    values = np.empty(len(runs), np.float32)
    rows = sorted(rows, key=lambda row: row["slot"])
    values[np.argsort(slots_of(runs, 8 * DEALT), kind="stable")] = np.concatenate(
        [unpacked(row["values"], row["size"], np.float32) for row in rows])
    return values


def bundled(batched: DataFrame) -> DataFrame:
    """The texts of each batch, about :data:`SLICE` bytes of them compressed together in a row."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            numbers = rows.column(0).to_numpy(zero_copy_only=False)
            for number in np.unique(numbers).tolist():
                own, done = rows.take(pa.array(np.flatnonzero(numbers == number))), 0
                for part in text_slices(own.column(2)):
                    ids = own.column(1).slice(done, len(part)).to_pylist()
                    done += len(part)
                    yield _rows(iter([(number, ids, [len(t) for t in part], pa.compress(b"".join(part), "zstd", asbytes=True))]),
                                [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()],
                                ["batch", "doc_ids", "sizes", "texts"])

    return batched.select("batch", "doc_id", "text").mapInArrow(
        bundle, "batch bigint, doc_ids array<bigint>, sizes array<int>, texts binary")


def _unbundled(row: dict) -> list[bytes]:
    ends = np.cumsum(row["sizes"]).tolist()
    data = pa.decompress(row["texts"], ends[-1], "zstd", asbytes=True)
    return [data[start:end] for start, end in zip([0, *ends], ends)]


def scored(docs: DataFrame, train: Column) -> DataFrame:
    """Scores of every row of ``docs`` (columns ``doc_id``, ``text``), learned from the rows where ``train`` holds.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that training texts have),
    ``train_tokens``, ``base_score`` (log10 probability by word frequencies, one added to each),
    ``score`` (by context trees) and ``bits_per_byte``, its code length per byte of the plain text
    and its end. A null text counts as empty: it has an end only.
    """
    batched = batches_of(docs, train)
    known = word_counts(counted(batched, word_keys, 64))
    ends = batched.where("train").count()
    total, distinct = known.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    values = run_scores(materialize(counted(batched, byte_runs, 8 * DEALT)))
    found = known.select(*_NAMES).unionByName(values, allowMissingColumns=True)

    def add(texts: pa.Table, table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        word_count = _word_lookup([row for row in rows if row["slot"] is None])
        parts, ids = [], []
        for bundle in texts.to_pylist():
            part = _unbundled(bundle)
            ids += bundle["doc_ids"]
            codes, places = byte_runs(part)
            own, at = np.unique(codes, return_inverse=True)  # looking up keys in order is many times faster
            parts.append((part, places, own, at.astype(np.int32)))
        runs = union([own for _, _, own, _ in parts])
        values = _run_values([row for row in rows if row["slot"] is not None], runs)
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        for part, places, runs_here, at in parts:
            own, bounds = word_keys(part)
            seen = word_count(own)
            each = [np.diff(bounds) + 1, _sums(seen > 0, bounds) + (ends > 0),
                    _sums(np.log10(seen + 1), bounds) + np.log10(ends + 1),
                    _sums(values[np.searchsorted(runs, runs_here)][at], places), np.diff(places)]
            for column, x in zip(columns, each):
                column.append(x)
        n, hits, base, score, size = (np.concatenate(c) for c in columns)
        base = base - n * np.log10(total + distinct + 1)
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": n.astype(np.int64), "n_known": hits.astype(np.int64),
                         "train_tokens": np.full(len(n), total, np.int64), "base_score": base, "score": score,
                         "bits_per_byte": -score / np.log10(2) / size})

    return bundled(batched).groupBy("batch").cogroup(found.groupBy("batch")).applyInArrow(
        add, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
             "score double, bits_per_byte double")


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable every document is, learned from six sevenths of them."""
    docs = documents(spark, tables_dir)
    return scored(docs, ~held_out(F.col("doc_id"), 7)).withColumn("held_out", held_out(F.col("doc_id"), 7)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
