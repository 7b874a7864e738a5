"""Periodic runs against a search of all periods at all places. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from sensorium.llm.word_runs import run_summary, word_runs


def runs_of(words):
    """Every longest stretch with a smallest period, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted((*span, period) for span, period in found.items())


def texts():
    pick = random.Random(3)
    yield from (None, "", " \n", "word", "no " * 23, "no " * 24, "a b " * 400, "é ü\x0bß\t" * 20)
    for _ in range(150):
        parts = []
        for _ in range(pick.randint(1, 6)):
            phrase = [pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(pick.randint(1, 30))]
            stretch = phrase * pick.randint(1, 7)
            parts += stretch[pick.randint(0, 3):len(stretch) - pick.randint(0, 3)]
        yield pick.choice([" ", "\n", "  \t"]).join(parts)


def test_runs(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id bigint, text string, runs int, period int")
    assert [r[0] for r in word_runs(docs.limit(0)).collect()] == []
    found = {r.doc_id: r for r in run_summary(docs).collect()}
    repeats = 0
    for doc_id, text in rows:
        words = (text or "").split()
        runs = runs_of(words)
        repeats += len(runs) > 1
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        most = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected = (doc_id, len(runs), *(most or (None,) * 3), most and 1000 * most[1] // most[2],
                    *(hashlib.sha256(t.encode()).hexdigest() for t in (listed, kept)))
        assert tuple(found[doc_id]) == expected, text
    assert repeats > 20
