"""Byte-level BPE over whole texts.

The split pattern of byte-level BPE never joins a character with white space
after it. A text is therefore a chain of units, each some white space and the
word after it, that are encoded independently. Most units of a corpus are
repeats, so work that is slow for each unit can be kept and joined
(:class:`UnitJoiner`). Plain encoding is fast enough to need no such memory.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken

#: The pattern by which byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of Unicode.
BLANKS = "\t\n\x0b\x0c\r \x85\xa0 " + "".join(map(chr, range(0x2000, 0x200B))) + "    　"
UNITS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")

#: Units a worker remembers for each purpose; beyond that it starts afresh.
CACHEDUNITS = 400_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if token not in self.added}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"][a + b] for a, b in pairs]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or made != sorted(made):
            raise ValueError(f"{path} is not a byte-level BPE vocabulary with ids in order of its merges")
        #: The two tokens that each merged token is made of.
        self.parts = {bytes(letters[c] for c in a + b): tuple(bytes(letters[c] for c in x) for x in (a, b))
                      for a, b in pairs}
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        self._added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")"
                                 if self.added else "(?!)()")

    def stretches(self, text: str) -> list[str]:
        """The text cut at added tokens: ordinary text and added tokens in turn."""
        return self._added.split(text) if any(a in text for a in self.added) else [text]


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class UnitCache(dict):
    """What ``work`` returns for the unit made of ``lead`` and the key; forgets all when full."""

    def __init__(self, work: Callable[[str], bytes], lead: str = ""):
        super().__init__()
        self.work, self.lead = work, lead

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHEDUNITS:
            self.clear()
        found = self[unit] = self.work(self.lead + unit)
        return found


class UnitJoiner:
    """Joins what ``work`` returns for all units of a text."""

    def __init__(self, work: Callable[[str], bytes]):
        self.plain, self.spaced = UnitCache(work), UnitCache(work, " ")

    def __call__(self, text: str) -> bytes:
        if any(blank + " " in text for blank in BLANKS):
            return b"".join(map(self.plain.__getitem__, UNITS.findall(text)))
        first, *rest = text.split(" ")
        return (self.plain[first] if first else b"") + b"".join(map(self.spaced.__getitem__, rest))


def token_ids(path: str, text: str) -> np.ndarray:
    """Token ids of a whole text. Added tokens that it spells out get their own id."""
    vocab = vocabulary(path)
    parts = [np.array([vocab.added[part]], np.uint32) if i % 2 else
             vocab.encoding.encode_to_numpy(part, disallowed_special=())
             for i, part in enumerate(vocab.stretches(text))]
    return np.concatenate(parts).astype("<u4", copy=False)
