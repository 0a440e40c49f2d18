"""Words, word hashes and shingles of whole Arrow batches at once, for use inside tasks.

Texts are handled as UTF-8 bytes. Every separator used here is ASCII, so a byte can be
classified by a 256-entry table and non-ASCII characters stay inside their words.
Hashes are 64 bits wide and depend only on a word's bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are worked through about a megabyte at a time, to stay in the CPU cache

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Anything but the six ASCII white-space characters belongs to a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: ASCII letters and digits and all non-ASCII characters belong to a word.
ALPHANUMERIC = np.ones(256, dtype=bool)
ALPHANUMERIC[:128] = False
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the whole output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_STEP, SLICE_BYTES + 1), _powers(_STEP_INVERSE, SLICE_BYTES + 1)


@dataclass
class Words:
    """The words of consecutive texts: ``rows[i]:rows[i + 1]`` are the words of text ``i``."""

    data: np.ndarray   # the texts' bytes, joined
    texts: np.ndarray  # where each text starts in ``data``, and the end of the last
    rows: np.ndarray
    start: np.ndarray  # first byte of each word
    end: np.ndarray    # byte after each word

    def counts(self) -> np.ndarray:
        return np.diff(self.rows)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z read as a-z."""
        return span_hashes(self.data, self.start, self.end)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans ``data[start:end]``, whose starts and ends both ascend."""
    return run_hashes(data, start, end, _BYTE_VALUES)


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the runs ``values[start:end]`` of 64-bit numbers, or of ``table``'s entries for them.

    Starts and ends both ascend. The hash is a polynomial in the run's values, taken as the
    difference of two prefix sums, so the cost does not depend on the number of runs.
    """
    out = np.empty(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        first = int(start[at])
        to = max(at + 1, int(np.searchsorted(end, first + SLICE_BYTES, side="right")))
        size = int(end[to - 1]) - first
        up, down = (_UP, _DOWN) if size <= SLICE_BYTES else (_powers(_STEP, size + 1), _powers(_STEP_INVERSE, size + 1))
        part = values[first:first + size]
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((part if table is None else table[part]) * up[:size], out=sums[1:])
        s, e = start[at:to] - first, end[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return out


def _find_words(data: np.ndarray, texts: np.ndarray, table: np.ndarray) -> Words:
    inside = table[data]
    edges = np.zeros(len(data) + 1, dtype=bool)  # a word may start or end before this byte
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[texts] = True
    cuts = np.flatnonzero(edges)
    if len(cuts) < 2:
        start = end = np.zeros(0, dtype=np.int64)
    else:
        full = inside[cuts[:-1]]
        start, end = cuts[:-1][full], cuts[1:][full]
    return Words(data, texts, np.searchsorted(start, texts), start, end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a text column and each text's offset; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, table: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) of consecutive parts of a text column.

    A part holds about a megabyte of text; a longer text is a part of its own and is whole.
    """
    data, texts = text_bytes(column)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(texts, texts[at] + SLICE_BYTES, side="right")) - 1)
        to = min(to, len(column))
        yield at, to, _find_words(data[texts[at]:texts[to]], texts[at:to + 1] - texts[at], table)
        at = to


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and where each text's runs start.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    h, counts = words.hashes(), words.counts()
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    rows = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(words.rows[:-1] - rows[:-1], n) + np.arange(rows[-1])
    total = np.zeros(len(first), dtype=np.uint64)
    length = np.repeat(np.minimum(counts, size), n)
    padded = np.concatenate([h, np.zeros(size, dtype=np.uint64)])
    short = bool(len(length)) and int(length.min()) < size
    for i in range(size):
        part = padded[first + i]
        if short:
            part = np.where(i < length, part, np.uint64(0))
        total *= np.uint64(_STEP)
        total += part
    return mix(total + length.astype(np.uint64)), rows


def distinct_sets(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats, and where each text's values start."""
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    order = np.argsort(values, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    v, o = values[order], owner[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return v[new], np.concatenate([[0], np.cumsum(np.bincount(o[new], minlength=len(rows) - 1))]).astype(np.int64)


def per_text(operation: np.ufunc, values: np.ndarray, rows: np.ndarray, empty=0) -> np.ndarray:
    """``operation.reduce`` over each text's values; ``empty`` for texts without any."""
    out = np.full(len(rows) - 1, empty, dtype=values.dtype)
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        out[full] = operation.reduceat(values, rows[full])
    return out
