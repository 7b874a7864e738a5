"""Exact token counts of every prefix of a text.

BPE encodes a prefix so that its last token follows validly on the encoding of
what is before that token, and only one token does. Going through a word from
left to right, the count at each place is therefore one more than at the start
of that token: a table over places, filled in one pass. Questions about budgets
and truncation are then read off, without encoding the text again for each length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm.tables import documents
from sensorium.llm.tokenization import BLANKS, SPLIT, UNITS, UnitJoiner, Vocabulary, vocabulary

#: Tokens that a document may have before it counts as over the limit.
LIMIT = 1024
#: Pairs of tokens that a worker remembers.
CACHED_PAIRS = 500_000
#: The split pattern takes these whole, but parts the first two characters of each.
CONTRACTIONS = ("'re", "'ve", "'ll")

_SPLIT = regex.compile(SPLIT)


class PrefixCounter:
    """Token counts at every character of a word, by the last token of each prefix."""

    def __init__(self, vocab: Vocabulary):
        self.ranks, self.parts = vocab.ranks, vocab.parts
        #: Finds all tokens that end at each place of a piece.
        self.endings = ahocorasick.Automaton()
        for token in vocab.ranks:
            self.endings.add_word(token.decode("latin-1"), (len(token), token))
        self.endings.make_automaton()
        self.follows: dict[tuple[bytes, bytes], bool] = {}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int, float]]] = {}

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int, float]]:
        """The parts that stand at one end of a token while it is merged (side 0 its start, 1 its end).

        Each comes with its own rank and the rank at which it becomes part of the next.
        """
        known = self.edges.get((token, side))
        if known is None:
            known, part, until = [], token, float("inf")
            while part:
                rank = self.ranks[part] if part in self.parts else -1
                known.append((part, rank, until))
                part, until = self.parts.get(part, (b"", b""))[side], rank
            self.edges[token, side] = known
        return known

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether two tokens stay apart when they are encoded together.

        They do unless parts that meet at their border form a token of lower rank than
        the merges that would take either part away. Of equal ranks the left merges first.
        """
        if len(self.follows) >= CACHED_PAIRS:
            self.follows.clear()
        apart = True
        for left, left_rank, left_until in self.edge(last, 1):
            for right, right_rank, right_until in self.edge(token, 0):
                rank = self.ranks.get(left + right)
                if rank is not None:
                    rank = max(rank, left_rank, right_rank)
                    apart = apart and not (rank < left_until and rank <= right_until)
        self.follows[last, token] = apart
        return apart

    def counts(self, piece: bytes) -> list[int]:
        """Token count of each prefix of a piece that the split pattern leaves whole."""
        follows, last, counts = self.follows, [b""], [0]
        for end, (size, token) in self.endings.iter(piece.decode("latin-1")):  # the longest token first at each end
            if end + 1 == len(last):
                start = end + 1 - size
                if start:
                    apart = follows.get((last[start], token))
                    if not (self.may_follow(last[start], token) if apart is None else apart):
                        continue
                last.append(token)
                counts.append(counts[start] + 1)
        del counts[0]
        return counts

    def letter_counts(self, piece: str) -> list[int]:
        """The same at the end of each character."""
        own = self.counts(piece.encode())
        if piece in CONTRACTIONS:
            own[1] = 2
        return own if piece.isascii() else [own[i - 1] for i in np.cumsum([len(c.encode()) for c in piece])]

    def steps(self, text: str) -> bytes:
        """How the count changes with each character of one or more units."""
        counts: list[int] = []
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):  # the usual unit: one piece of letters
            counts = self.letter_counts(text)
            return array("h", map(sub, counts, [0, *counts])).tobytes()
        for unit in UNITS.findall(text):
            before = len(counts)
            start = counts[-1] if counts else 0
            for piece in _SPLIT.findall(unit):
                done = counts[-1] if counts else 0
                counts += [done + n for n in self.letter_counts(piece)]
            blank = len(unit) - len(unit.lstrip(BLANKS))
            if blank > 1:  # a prefix that ends in white space has all of it in one piece
                counts[before:before + blank] = [start + n for n in self.letter_counts(unit[:blank])]
        return array("h", map(sub, counts, [0, *counts])).tobytes()


@cache
def _joiner(path: str) -> UnitJoiner:
    return UnitJoiner(PrefixCounter(vocabulary(path)).steps)


def last_unit(text: str) -> int:
    """Where the last unit of a text starts: its last word with the white space before it."""
    return len(text[:max(map(text.rfind, BLANKS)) + 1].rstrip(BLANKS))


def prefix_counts(path: str, text: str) -> np.ndarray:
    """Token count of ``text[:i + 1]`` for every ``i``, as encoding that prefix would give it.

    An added token that the text spells out counts as one, but only from its last character on.
    """
    join, parts = _joiner(path), vocabulary(path).stretches(text)
    done, out = 0, []
    for plain, added in zip(parts[::2], [*parts[1::2], ""]):
        counts = done + np.cumsum(np.frombuffer(join(plain), np.int16), dtype=np.int32)
        out.append(counts)
        if added:
            start = last_unit(plain)
            open_end = np.cumsum(np.frombuffer(join(plain[start:] + added[:-1]), np.int16), dtype=np.int32)
            out.append((counts[start - 1] if start else done) + open_end[len(plain) - start:])
            done = int(counts[-1] if plain else done) + 1
            out.append(np.array([done], np.int32))
    return np.concatenate(out)


def token_counts(docs: DataFrame, tokenizer: str, limits: Sequence[int] = (LIMIT,),
                 with_prefixes: bool = False) -> DataFrame:
    """Tokens of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``fits``: for each of ``limits``, the length in
    characters of the longest prefix that has no more tokens. ``with_prefixes`` adds
    ``prefix_tokens``, the count at every character. A null text counts as empty.
    """
    schema = ("doc_id bigint, n_bytes bigint, n_tokens bigint, fits array<bigint>"
              + ", prefix_tokens array<int>" * with_prefixes)
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32())][:3 + with_prefixes]
    names = ["doc_id", "n_bytes", "n_tokens", "fits", "prefix_tokens"][:4 + with_prefixes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                counts = prefix_counts(tokenizer, text)
                fits = [int(np.flatnonzero(counts <= limit)[-1]) + 1 if len(counts) and counts[0] <= limit else 0
                        for limit in limits]
                rows.append((len(text.encode()), int(counts[-1]) if len(counts) else 0, fits, counts)[:3 + with_prefixes])
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]], names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents, which of them exceed the limit, and where to cut those."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(documents(spark, tables_dir), tokenizer).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"),
        F.get("fits", F.lit(0)).alias("chars_in_limit"))
