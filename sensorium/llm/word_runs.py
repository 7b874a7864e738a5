"""Periodic runs of words: the same stretch of text three or more times in a row.

A generated or badly extracted text often gets stuck and repeats a phrase or a
paragraph over and over. A suffix automaton over the words holds every repeated
stretch; its suffix links form a tree in which each word's end marks a path to the
root. The path is kept in segments of states that last occurred at the same place.
Where a new word recolours a segment, the distance to that earlier place is a
period if the segment's longest stretch covers it, which gives a square. Squares
are extended to the longest run around them.

The automaton only sees stretches of a text that can hold a run. In a run of at
least three periods, each sequence of :data:`PROBE` words after the first period
has occurred before, at most a period back. Hashes of all such sequences rule out
the other places, and never a run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.words import run_hashes, slices, word_hashes, word_spans

#: Least length of a run in words, and in periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words in the sequences that must recur throughout a run.
PROBE = 8
#: Bytes of text whose words are hashed together.
SLICE_BYTES = 1 << 19


class LastEnds:
    """Suffix-link tree of a word sequence, with the last end of each stretch on its paths.

    A path from the root that one end marked is a splay tree over its states, ordered
    by depth. ``seen`` holds the end at the root of that splay tree.
    """

    def __init__(self, words: list[int]):
        self.length, self.up, self.states = _suffix_automaton(words)
        states = len(self.length)
        self.left, self.right, self.seen = [0] * states, [0] * states, [-1] * states

    def _splay(self, x: int) -> None:
        """Bring state ``x`` to the top of its splay tree."""
        left, right, up = self.left, self.right, self.up
        p = up[x]
        if left[p] != x and right[p] != x or not p:
            return
        while p and (left[p] == x or right[p] == x):
            g = up[p]
            below = g and (left[g] == p or right[g] == p)
            if below and (left[g] == p) == (left[p] == x):
                self._rotate(p, g)
                g = up[p]
                self._rotate(x, p)
            else:
                self._rotate(x, p)
            p = up[x]

    def _rotate(self, x: int, p: int) -> None:
        left, right, up = self.left, self.right, self.up
        g = up[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            up[moved] = p
        up[p], up[x] = x, g
        if g:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x
        self.seen[x] = self.seen[p]

    def mark(self, end: int) -> list[tuple[int, int]]:
        """Recolour the path of the word at ``end``; returns the last end and longest length of each segment met."""
        met, below, state = [], 0, self.states[end]
        top = state
        while state:
            self._splay(state)
            if self.seen[state] >= 0:
                met.append((self.seen[state], self.length[state]))
            cut = self.right[state]
            if cut:
                self.seen[cut] = self.seen[state]
            self.right[state] = below
            below = state
            state = self.up[state]
        self._splay(top)
        self.seen[top] = end
        return met


def _suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of each state (0 is none, 1 the root), and each prefix's state."""
    length, link, step = [0, 0], [0, 0], [{}, {}]
    states, last = [], 1
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        step.append({})
        while last and word not in step[last]:
            step[last][word] = new
            last = link[last]
        if not last:
            link.append(1)
        else:
            old = step[last][word]
            if length[old] == length[last] + 1:
                link.append(old)
            else:
                copy = new + 1
                length.append(length[last] + 1)
                step.append(step[old].copy())
                link += [copy, link[old]]
                link[old] = copy
                while last and step[last].get(word) == old:
                    step[last][word] = copy
                    last = link[last]
        states.append(new)
        last = new
    return length, link, states


def _probable_stretches(hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of every stretch that may hold runs; a run lies in one of them as a whole."""
    probes, bounds = run_hashes(hashes, bounds, PROBE)
    order = np.argsort(probes, kind="stable")
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    again = (probes[order[1:]] == probes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    back = np.zeros(len(probes) + 1, np.int64)  # distance to the same words before; a text's first probe has none
    back[order[1:][again]] = (order[1:] - order[:-1])[again]
    least = LEAST_WORDS * (LEAST_PERIODS - 1) // LEAST_PERIODS - PROBE + 1
    while True:
        edges = np.flatnonzero(np.diff(back > 0, prepend=False))
        first, size = edges[::2], edges[1::2] - edges[::2]
        period = (size + PROBE - 1) // (LEAST_PERIODS - 1)  # of a run that recurs through the whole stretch, at most
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        wrong = at[(back[at] > np.repeat(period, size)) | np.repeat(size < least, size)]
        if not len(wrong):
            break
        back[wrong] = 0
    reach: tuple[int, int, int] | None = None
    for start, length, longest in zip(first.tolist(), size.tolist(), period.tolist()):
        own = int(text[start])
        begin = max(start - int(bounds[own]) - longest, 0)
        end = start - int(bounds[own]) + length + PROBE - 1
        if reach and reach[0] == own and begin <= reach[2]:
            reach = own, min(begin, reach[1]), end
        else:
            if reach:
                yield reach
            reach = own, begin, end
    if reach:
        yield reach


def _runs_in(words: list[int], begin: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Start, length and period of the runs that have a square between two places of a text."""
    ends = LastEnds(words[begin:end])
    done: dict[int, int] = {}
    for at in range(begin, end):
        for seen, length in ends.mark(at - begin):
            period = at - begin - seen
            if length < period or done.get(period, -1) >= at:
                continue
            first, last = at - length - period + 1, at
            while first and words[first - 1] == words[first - 1 + period]:
                first -= 1
            while last + 1 < len(words) and words[last + 1] == words[last + 1 - period]:
                last += 1
            done[period] = last
            if last - first + 1 >= max(LEAST_WORDS, LEAST_PERIODS * period):
                yield first, last - first + 1, period


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def _text_runs(column: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, by start and period."""
    places: dict[int, list[tuple[int, int]]] = {}
    for base, data, offsets in slices(column, SLICE_BYTES):
        starts, ends, bounds = word_spans(data, offsets)
        for text, begin, end in _probable_stretches(word_hashes(data, starts, ends), bounds):
            places.setdefault(base + text, []).append((begin, end))
    found = {}
    for text, spans in places.items():
        numbers: dict[bytes, int] = {}
        words = [numbers.setdefault(word, len(numbers)) for word in column[text].as_py().split()]
        found[text] = sorted({run for begin, end in spans for run in _runs_in(words, begin, end)})
    return found


def word_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every row of ``docs`` (columns ``doc_id``, ``text``), and its text without the repeats.

    A run is a longest stretch of words with smallest period q that is at least
    :data:`LEAST_PERIODS` periods and :data:`LEAST_WORDS` words long. Returns ``doc_id``,
    ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and
    ``collapsed``: the words that no run holds after its first period, joined by spaces.
    A null text counts as empty; rows with equal ids are taken one by one. A task holds
    one batch of texts, and about a kilobyte for each word of a stretch that repeats itself.
    """
    runs_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.columns
            found = _text_runs(column)
            collapsed = []
            for text, value in enumerate(column):
                words = value.as_py().split()
                collapsed.append(b" ".join(_without_repeats(words, found[text]) if text in found else words))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found.get(i, [])] for i in range(len(ids))]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(runs, runs_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .mapInArrow(find, "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                              "collapsed string"))


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the one with most periods, and digests of runs and collapsed text.

    Of runs with equally many periods the one that starts first counts, then the one with the shorter period.
    """
    most = F.reduce("runs", F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return (word_runs(docs).withColumn("most", most)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.*",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
