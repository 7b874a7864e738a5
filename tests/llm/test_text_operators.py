"""Text operators on small made-up rows, odd ones included, against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sensorium.llm import (context_tree, exact_dedup, hilbert, html_text, language_id, mixing, near_dedup, packing,
                           quality, token_counts)
from sensorium.llm.tables import connected

SCHEMA = "doc_id bigint, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"word{i % 37}{'abc'[i % 3]}" for i in range(120))
ROWS = [(1, PROSE, "en", "b", "x"), (2, PROSE.replace(" ", "\n  "), "en", "b", "x"), (3, PROSE + " more", None, "a", "x"),
        (4, None, "en", None, None), (5, "", "fr", "a", "x"), (5, "", "fr", "a", "x"), (None, "no id at all", "fr", "a", "x"),
        (6, "été à la forêt " * 30, "fr", "c", "x"), (7, "x" * 30_000, None, "c", "x"), (8, " \n ", "en", "a", "x"),
        (9, "Été À LA", None, None, "x"), (10, "one <|endoftext|> two", "en", "a", "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_equal_texts(docs, empty):
    rows = exact_dedup.copy_groups(docs).collect()
    assert len(rows) == len(ROWS)
    texts = {r[0]: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in ROWS}
    for r in rows:
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    kept = [r.doc_id for r in rows if r.kept]
    assert sorted(x for x in kept if x) == [1, 3, 4, 6, 7, 8, 9, 10] and len(kept) == 9
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id in (4, 5)} == {(4, 3)}
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and left.count() == 9
    assert exact_dedup.copy_groups(empty).count() == exact_dedup.drop_copies(empty).count() == 0


def test_equal_texts_match_the_plain_statement(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    expected = con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.document_copies(spark, folder).collect())) == sorted(expected)


def test_frequent_texts_give_the_same_groups(spark):
    # One text has half of all rows, so it is settled without a shuffle.
    rows = [(i, "hot" if i % 2 else f"t{i % 50}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for counters in (4, 1024):
        got = exact_dedup.copy_groups(docs, counters).collect()
        assert {(r.keep_id, r.group_size) for r in got if r.doc_id % 2} == {(1, 200)}
        assert sum(r.kept for r in got) == exact_dedup.drop_copies(docs, counters).count() == 26


def test_connected_groups(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (100, 90)]
    got = {r.id: r.root for r in connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_similar_texts(spark, docs, empty):
    got = {r.doc_id: r for r in near_dedup.near_copies(docs).collect()}
    assert got[1].component_id == got[2].component_id == got[3].component_id == 1
    assert got[5].component_id == 5 and got[5].n_shingles == 0 and got[9].n_shingles == 1
    assert got[None].component_id is None and near_dedup.near_copies(empty).count() == 0
    assert near_dedup.drop_near_copies(docs).count() == len(ROWS) - 2
    # Sets of 40 shingles that share 34 or 35: similarity just below and above three quarters.
    words = [f"w{i}" for i in range(44)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:39] + [f"a{i}" for i in range(5)])),
            (3, " ".join(words[6:] + [f"b{i}" for i in range(6)]))]
    got = {r.doc_id: r.component_id for r in near_dedup.near_copies(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_mix(spark, docs, empty):
    rows = [(i, "w " * (1 + i * 7 % 90), "abc"[i % 3] if i % 10 else None) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.take_counts(table).collect()
    assert len(got) == 600 and sum({r.source: r.target for r in got}.values()) == pytest.approx(
        sum(r.size for r in got))
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert own[0].target <= 3 * own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=45)
    assert sorted(map(str, got)) == sorted(map(str, mixing.take_counts(table).collect()))
    assert mixing.take_counts(docs).count() == len(ROWS) and mixing.take_counts(empty).count() == 0
    mixed = mixing.mixed_documents(table)
    assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in got)


def test_mix_takes_documents_by_their_rates(spark, monkeypatch):
    """Taken copies follow the rates of long and short documents, also when ranks are cut into blocks."""
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 500)
    table = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', if(id % 3 = 0, 900, 30)) AS text", "'a' AS source")
    for share in (0.4, 1.7):
        got = mixing.take_counts(table, share=share).toPandas()
        assert got.taken.sum() == pytest.approx(share * got["size"].sum(), rel=1e-3)
        assert (got.rate * got["size"]).sum() == pytest.approx(got.target[0])
        means = got.groupby("size")[["rate", "copies"]].mean()
        assert means.rate[900] > means.rate[30] + 0.1
        assert (means.copies - means.rate).abs().max() < 0.04


def test_packing(docs, empty, tokenizer):
    pieces = packing.packed(packing.token_pieces(docs, tokenizer, 64, with_ids=True), 64).collect()
    encode = Tokenizer.from_file(tokenizer).encode
    for doc_id, text, *_ in ROWS:
        own = sorted((r for r in pieces if r.doc_id == doc_id), key=lambda r: r.piece)
        if doc_id != 5:
            assert [i for r in own for i in r.ids] == encode(text or "", add_special_tokens=False).ids + [0]
            assert all(r.length == 64 for r in own[1:])
    for sequence in {r.sequence_id for r in pieces}:
        own = sorted((r.offset, r.length) for r in pieces if r.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert packing.packed(packing.token_pieces(empty, tokenizer)).count() == 0


def test_pipeline_sequences_hold_their_tokens(spark, docs, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    texts = {r[0]: r[1] or "" for r in ROWS}
    pieces = corpus_pipeline.sequences(spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == set(texts)
    for r in pieces:
        ids = encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        assert r.ids == ids[r.start:r.start + r.length] and len(r.ids) == r.length


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    counts = {int(n): int(rng.integers(1, 50)) for n in rng.integers(1, 101, 60)}
    bins: dict[int, int] = {}
    for length in counts:
        assert sorted(r for size, low, high, *_ in packing.packing_plan(counts, 100) if size == length
                      for r in range(low, high)) == list(range(counts[length]))
    for length, low, high, sequence, each, _ in packing.packing_plan(counts, 100):
        for r in range(high - low):
            bins[sequence + r // each] = bins.get(sequence + r // each, 0) + length
    assert max(bins.values()) <= 100
    assert len(bins) <= 1.03 * max(sum(k * n for k, n in counts.items()) / 100, sum(n for k, n in counts.items() if k > 50))


def test_prefix_token_counts(docs, empty, tokenizer):
    encode = Tokenizer.from_file(tokenizer).encode
    texts = ["we'll they're 'r", "a  b\n\n c\t\td   ", "ñandú 你好 🙂", "ab!<|endoftext|> c<|endoftext|>", "=" * 40 + " " * 9 + "z"]
    for text in texts:
        expected = [len(encode(text[:i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert token_counts.prefix_counts(tokenizer, text).tolist() == expected
    got = {r.doc_id: r for r in token_counts.token_counts(docs, tokenizer, (3,)).collect()}
    assert got[7].n_tokens == len(encode("x" * 30_000).ids) and got[4].n_tokens == 0 and got[4].fits == [0]
    assert token_counts.token_counts(empty, tokenizer).count() == 0


def test_quality(docs, empty):
    labels = docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id IN (1, 6)")
    got = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert got[1].kept and not got[1].base_failed and got[1].n_words == 120
    assert got[6].n_repeat_words == 120 and not got[6].kept and not got[4].kept and got[7].n_words == 1
    assert got[6].word_chars == sum(map(len, WORD.findall(ROWS[7][1])))
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in got if got[i].kept}
    assert quality.quality_verdicts(empty, labels).count() == 0


def test_languages(docs, empty):
    profiles = language_id.language_profiles(docs)
    got = {r.doc_id: r for r in language_id.identified(docs, profiles).collect()}
    assert got[9].lang_pred == "fr" and got[3].lang_pred == "en" and got[4].lang_pred == got[8].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language_id.language_profiles(empty) == {}
    assert {r.lang_pred for r in language_id.identified(docs, {}).collect()} == {"und"}


def scored_runs(spark, codes, counts):
    """Scores of byte runs by their number, from two batches that share them."""
    codes, counts = np.array(codes, np.uint64), np.array(counts, np.int64)
    slots = context_tree.slots_of(codes, 8 * context_tree.DEALT)
    rows, held = [], {}
    for slot in np.unique(slots).tolist():
        own = np.flatnonzero(slots == slot)
        own = own[np.argsort(codes[own])]
        held[slot] = codes[own].tolist()
        rows += [(slot, *context_tree.fragment(batch, codes[own], counts[own] // 2 + counts[own] % 2 * batch))
                 for batch in (0, 1)]
    fragments = spark.createDataFrame(rows, "slot int, " + context_tree.FRAGMENT).repartition("slot").sortWithinPartitions("slot")
    found = context_tree.run_scores(fragments).collect()
    assert sorted((r.slot, r.batch) for r in found) == [(slot, batch) for slot in sorted(held) for batch in (0, 1)]
    return {k: float(v) for r in found
            for k, v in zip(held[r.slot], context_tree.unpacked(r["values"], r["size"], np.float32), strict=True)}


def weighed_directly(runs, code):
    """Log10 probability of a run's last byte by the definition of context-tree weighting."""
    context, last = code.to_bytes(8, "big")[:7], code & 255
    known = [(c.to_bytes(8, "big")[:7], c & 255, n) for c, n in runs.items()]
    total = 0.0
    for place in range(8):
        own = [(c, b >> (7 - place) & 1, n) for c, b, n in known if b >> (8 - place) == last >> (8 - place)]

        def estimates(start):
            zeros, ones = (sum(n for c, bit, n in own if bit == x and c.startswith(start)) for x in (0, 1))
            kt = math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            if len(start) == 7:
                return zeros, ones, kt, kt
            deeper = sum(estimates(start + bytes([x]))[3] for x in {c[len(start)] for c, _, _ in own if c.startswith(start)})
            return zeros, ones, kt, np.logaddexp(kt, deeper) - math.log(2)

        mixed = None
        for depth in range(7, -1, -1):
            zeros, ones, kt, weighted = estimates(context[:depth])
            one = (ones + .5) / (zeros + ones + 1)
            stop = math.exp(kt - weighted) / 2
            if zeros + ones:
                mixed = one if mixed is None else stop * one + (1 - stop) * mixed
            elif not depth:
                mixed = one
        total += math.log10(mixed if last >> (7 - place) & 1 else 1 - mixed)
    return total


def test_run_scores_equal_a_direct_context_tree(spark):
    pick = random.Random(8)
    runs = {int.from_bytes(bytes(pick.choices(b"ab\xc3", k=7)) + bytes([pick.choice(b"abz")]), "big"):
            pick.choice([0, 1, 1, 2, 9, 5000]) for _ in range(120)}
    got = scored_runs(spark, list(runs), list(runs.values()))
    assert got.keys() == runs.keys()
    for code in list(runs)[:40]:
        assert got[code] == pytest.approx(weighed_directly(runs, code), rel=1e-5, abs=1e-6)


def test_scores_are_probabilities(spark, docs, empty):
    # All one-letter continuations of a context, so their probabilities must sum to one.
    codes = [int.from_bytes(b"ab\0\0\0\0\0" + bytes([b]), "big") for b in range(256)]
    got = scored_runs(spark, codes, [5 if i in (97, 98) else 0 for i in range(256)])
    assert sum(10 ** v for v in got.values()) == pytest.approx(1, rel=1e-5)
    got = {r.doc_id: r for r in context_tree.scored(docs, F.col("doc_id") != 2).collect()}
    assert got[1].score == pytest.approx(got[2].score) and got[4].n_tokens == 1 and got[7].n_tokens == 2
    assert got[2].n_known == 121 and got[1].score > -len(PROSE) * np.log10(256)
    assert context_tree.scored(empty, F.lit(True)).count() == 0


def test_scores_learn_from_six_bytes_before(spark):
    # Only the first letter, six places back, tells which letter comes last.
    rows = [(i, ("p-----a", "q-----b")[i % 2]) for i in range(40)] + [(100, "p-----a"), (101, "p-----b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in context_tree.scored(docs, F.col("doc_id") < 100).collect()}
    assert got[100] > got[101] + 0.5


def test_curve_and_shards(spark, docs, empty):
    cells = spark.range(512).select(*[F.expr(f"(id div {8 ** i}) % 8").alias(f"c{i}") for i in range(3)])
    walk = sorted(cells.select(hilbert.curve_index(list(map(F.col, cells.columns)), 3).alias("at"), "*").collect())
    assert [r[0] for r in walk] == list(range(512))
    assert all(sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(walk))
    rows = docs.select("doc_id", "source", "lang", F.length("text").alias("n"))
    got = hilbert.curve_shards(rows, ["source", "lang", "n"], "doc_id", 5).collect()
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert sorted(map(len, sizes)) == [2, 2, 2, 3, 3] and all(s == list(range(len(s))) for s in sizes)
    assert hilbert.curve_shards(empty.select("doc_id", "source"), ["source"], "doc_id").count() == 0


@pytest.mark.parametrize("html, text", [
    ("<title>t</title><p>a <b>b</b>&amp;c<p>d<br>e", "a b&c\n\nd\ne"),
    ("<ul><li>x<li>y<ol><li>z</ol></ul>after", "- x\n- y\n  1. z\n\nafter"),
    ("<table><tr><th>Name<th>N<tr><td>longer<td>1</table>", "Name    N\nlonger  1"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    (f"<table><tr><td>a<td>{'long ' * 30}<tr><td>bcd<td>e</table>", f"a\n{('long ' * 30).strip()}\nbcd  e"),
    ("<ol start=5><li>a<li value=9>b<li>c</ol>", "5. a\n9. b\n10. c"), ("Go <input type=submit value=Send> now", "Go Send now"),
    ("<div hidden>no<p>no</div>yes<script>'<p>no'</script><!-- no -->", "yes"),
    ("<html><head><title>T</title>\n<p>Hello", "Hello"), ("<head><meta charset=utf-8><style>p {}</style> Hi <b>you", "Hi you"),
    ("<head><noscript><p>no</p></noscript><template><p>no</template><link><h1>yes</h1></head>on", "yes\n\non"),
    ("<p>Size <select><option>S<option selected>M</select> cm", "Size M cm"),
    ("<select><option disabled>no<option>A</option>\n<option>B</select><p>on", "A\n\non"),
    ("<select multiple><option>A<option hidden>no<option label=C>c</select>on", "A\nC\non"),
    ("<select hidden><option>no</select><div hidden><select><option>no</select></div>yes", "yes"),
    ("<pre> a\n  b</pre>", " a\n  b"), (None, ""), ("", ""), ("</p></td><![x<!-", None), ("<div>" * 3000 + "deep", "deep")])
def test_visible_text(html, text):
    found = html_text.visible_text(html)
    assert text is None or found == text


def test_long_pages_render_in_time():
    """Many open elements, and a layout table with one wide cell; time and size stay in proportion."""
    begun = time.process_time()
    assert html_text.visible_text("<b>x" * 200_000) == "x" * 200_000
    page = f"<table><tr><td>{'wide ' * 4000}<td>b" + "<tr><td>a<td>b" * 70_000 + "</table>"
    found = html_text.visible_text(page)
    assert len(found) < len(page) and found.count("a  b") == 70_000
    assert time.process_time() - begun < 60


def test_collisions_equal_those_of_all_pairs():
    pick = np.random.default_rng(3)
    signs = pick.integers(0, 3, (60, near_dedup.COORDINATES), dtype=np.uint32)
    signs[20:40] = np.where(pick.random((20, 64)) < 0.5, signs[:20], signs[20:40])
    lists = near_dedup.PostingLists(signs)
    for one in range(60):
        expected = [i for i in range(one + 1, 60) if (signs[i] == signs[one]).sum() >= near_dedup.MATCHES]
        assert lists.matches(one).tolist() == expected
