"""Words of whole texts as numpy arrays, for operators that count or hash them.

A word is a run of bytes other than the space and the five ASCII controls from
tab to carriage return. Arrow hands a batch of texts over as one byte buffer
with offsets, so finding and hashing all its words takes a few array passes and
no loop over words. Temporary arrays cover a slice of the batch at a time, which
keeps memory flat for long texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes that part words: tab, newline, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes hashed in one pass.
WINDOW = 1 << 18
#: Bytes of text that :func:`slices` hands out together, unless one text is longer.
SLICE_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into runs of whole texts of about ``size`` bytes.

    Yields the index of the run's first text, the run's bytes and the offsets of
    its texts in them (one more than there are texts).
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and where each text's words begin among them."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them works as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, WINDOW + 1)
        for name, factor in (("_powers", _MULTIPLIER), ("_inverses", pow(_MULTIPLIER, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes; equal words have equal hashes everywhere.

    The hash is a polynomial in the word's bytes. Running sums over a stretch of
    text give it for all words of the stretch at once.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        upto = max(at + 1, int(np.searchsorted(ends, base + WINDOW, side="right")))
        stretch = data[base:ends[upto - 1]].astype(np.uint64) + np.uint64(1)
        powers, inverses = _power_tables(len(stretch) + 1)
        sums = np.zeros(len(stretch) + 1, np.uint64)
        np.cumsum(stretch * powers[:len(stretch)], out=sums[1:])
        first, last = starts[at:upto] - base, ends[at:upto] - base
        out[at:upto] = (sums[last] - sums[first]) * inverses[first]
        at = upto
    return mixed(out)


def run_hashes(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words inside each text, and each text's bounds among them.

    A text with fewer words, but at least one, has one run: all its words.
    """
    counts = np.diff(bounds)
    factors = [np.uint64(pow(0xC2B2AE3D27D4EB4F, i + 1, 1 << 64)) for i in range(size)]
    total = np.zeros(len(hashes), np.uint64)
    for i, factor in enumerate(factors):
        if len(hashes) > i:
            total[:len(hashes) - i] += hashes[i:] * factor
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(runs)))
    keep = np.repeat(bounds[:-1] - out_bounds[:-1], runs) + np.arange(out_bounds[-1])
    out = total[keep]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        own = hashes[bounds[text]:bounds[text + 1]]
        out[out_bounds[text]] = np.sum(own * np.array(factors[:len(own)], np.uint64)) + np.uint64(len(own))
    return mixed(out), out_bounds
