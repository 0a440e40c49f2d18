"""Benchmark items inside documents: containment search with MinHash over size classes.

A short test item inside a long document has a tiny Jaccard similarity to the whole, so
whole-document signatures miss it. Here items are put into size classes (up to 1, 2, 4, 8,
... shingles), and for each class the documents are read in windows twice the class's size
that overlap by half. An item lies whole inside one window, and its Jaccard similarity to
that window is at least 0.19, whatever the document's length. An item and a window that
agree in any of 64 MinHash coordinates are compared exactly: the share of the item's
distinct shingles that the document holds. An item at the limit is missed with a
probability of about one in a million. An item with fewer words than a shingle is looked up
as one exact sequence of words.

Documents are only scanned, never moved. The items go to the tasks in blocks of bounded
size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import text as T

COORDINATES = 64
BLOCK_SHINGLES = 1_000_000  # of items sent to the tasks at a time: 8 MB

_FACTORS = T.mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _look_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``values``, in the sorted ``keys``) of all equal pairs."""
    left = np.searchsorted(keys, values)
    hit = np.flatnonzero(keys[np.minimum(left, len(keys) - 1)] == values)
    n = np.searchsorted(keys, values[hit], side="right") - left[hit]
    return np.repeat(hit, n), np.arange(n.sum()) + np.repeat(left[hit] - np.cumsum(n) + n, n)


class ItemIndex:
    """The items of one block: shingle sets, and sorted MinHash values by size class.

    ``words`` holds each item's number of words, or the shingle's if the item has more.
    """

    def __init__(self, ids: list, sets: list[np.ndarray], lengths: list[int], words: list[int], shingle: int):
        self.ids, self.sets = ids, sets
        self.classes, self.short = {}, {}
        for size in sorted({w for w in words if w < shingle}):
            items = np.array([i for i, w in enumerate(words) if w == size])
            hashes = np.concatenate([sets[i] for i in items])
            order = np.argsort(hashes)
            self.short[size] = hashes[order], items[order]
        classes = [1 << (n - 1).bit_length() if w == shingle else 0 for n, w in zip(lengths, words)]
        for size in sorted(set(classes) - {0}):
            items = np.array([i for i, c in enumerate(classes) if c == size])
            lowest = np.array([[(sets[i] * f).min() for i in items] for f in _FACTORS])
            order = np.argsort(lowest, axis=1)
            self.classes[size] = (np.take_along_axis(lowest, order, axis=1), items[order])

    def candidates(self, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Distinct (text, item) pairs that agree in a coordinate, as rows of two numbers."""
        found, layouts, length = [], [], 1
        for size, (lowest, items) in self.classes.items():  # blocks of a class are runs of the smaller class's blocks
            n = -(-np.diff(rows) // (size // length))
            first = np.concatenate([[0], np.cumsum(n)])
            owner = np.repeat(np.arange(len(n)), n)
            starts = rows[owner] + (np.arange(first[-1]) - first[owner]) * (size // length)
            layouts.append((starts, owner, np.flatnonzero(owner[1:] == owner[:-1]), lowest, items))
            rows, length = first, size
        for k, factor in enumerate(_FACTORS):
            block = values * factor
            for starts, owner, inner, lowest, items in layouts:
                block = np.minimum.reduceat(block, starts)
                window = block.copy()
                window[inner] = np.minimum(block[inner], block[inner + 1])
                hit, which = _look_up(lowest[k], window)
                if len(hit):
                    found.append(np.stack([owner[hit], items[k][which]], axis=1))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)

    def short_items(self, words: T.Words) -> np.ndarray:
        """Distinct (text, item) pairs of the items with fewer words than a shingle, as rows of two numbers."""
        found = [np.zeros((0, 2), dtype=np.int64)]
        for size, (hashes, items) in self.short.items():
            values, rows = T.shingles(words, size)
            hit, which = _look_up(hashes, values)
            found.append(np.unique(np.stack([np.searchsorted(rows, hit, side="right") - 1, items[which]], axis=1), axis=0))
        return np.concatenate(found)

    def search(self, column: pa.Array, percent: int, shingle: int) -> Iterator[tuple[int, int, float]]:
        """(row, item, containment) of every item that a text of the column holds."""
        for a, _, words in T.slices(column, T.ALPHANUMERIC):
            for row, item in self.short_items(words).tolist():
                yield a + row, item, 1.0
            values, rows = T.shingles(words, shingle)
            if not len(values):
                continue
            last, present = -1, None
            for row, item in self.candidates(values, rows).tolist():
                if row != last:
                    last, present = row, np.unique(values[rows[row]:rows[row + 1]])
                own = self.sets[item]
                at = np.minimum(np.searchsorted(present, own), len(present) - 1)
                common = int((present[at] == own).sum())
                if 100 * common >= percent * len(own):
                    yield a + row, item, common / len(own)


def _item_maker(shingle: int):
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.ALPHANUMERIC):
                sizes = np.minimum(words.counts(), shingle)
                for size in np.unique(sizes[sizes > 0]).tolist():
                    values, rows = T.shingles(words, size)
                    chosen = np.flatnonzero(sizes == size)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("item_id").slice(a, b - a).take(pa.array(chosen)),
                        pa.array([values[rows[i]:rows[i + 1]].tobytes() for i in chosen], pa.binary()),
                        pa.array(np.diff(rows)[chosen], pa.int64()), pa.array([size] * len(chosen), pa.int64()),
                    ], names=["item_id", "shingles", "n", "words"])
    return items


def _item_blocks(benchmark: DataFrame, shingle: int) -> Iterator[ItemIndex]:
    items = (benchmark.select("item_id", "text").distinct()
             .mapInArrow(_item_maker(shingle), "item_id long, shingles binary, n long, words long"))
    total = items.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES)
    for block in range(blocks):
        rows = items.where(F.expr(f"pmod(xxhash64(shingles), {blocks}) = {block}")).collect()
        if rows:
            yield ItemIndex([r.item_id for r in rows],
                            [np.unique(np.frombuffer(r.shingles, dtype=np.uint64)) for r in rows],
                            [r.n for r in rows], [r.words for r in rows], shingle)


def _scans(documents: DataFrame, benchmark: DataFrame, shingle: int, scan: Callable) -> Iterator[Callable]:
    context = documents.sparkSession.sparkContext
    for index in _item_blocks(benchmark, shingle):
        shared = context.broadcast(index)
        yield lambda batches, shared=shared: scan(batches, shared.value)


def find_contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """(doc_id, item_id, containment) for every benchmark item that a document contains.

    An item is contained when at least ``percent`` percent of its distinct five-word
    shingles occur in the document. Words are runs of ASCII letters, digits and non-ASCII
    characters, A-Z read as a-z, so punctuation and line breaks do not hide an item.

    An item of fewer than five words is contained when its words occur in the document one
    after the other. Null and empty items and documents match nothing. Repeated documents are reported each; repeated items once.
    Further columns are ignored.
    """
    schema = "doc_id long, item_id long, containment double"

    def scan(batches, index):
        for batch in batches:
            found = list(index.search(batch.column("text"), percent, shingle))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())),
                pa.array([index.ids[f[1]] for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.float64())], names=["doc_id", "item_id", "containment"])

    out = documents.sparkSession.createDataFrame([], schema)
    for run in _scans(documents, benchmark, shingle, scan):
        out = out.unionByName(documents.select("doc_id", "text").mapInArrow(run, schema))
    return out


def without_contamination(documents: DataFrame, benchmark: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """``documents`` without those that contain a benchmark item, as found by :func:`find_contamination`."""
    def scan(batches, index):
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[row for row, _, _ in index.search(batch.column("text"), percent, shingle)]] = False
            yield batch.filter(pa.array(clean))

    for run in _scans(documents, benchmark, shingle, scan):
        documents = documents.mapInArrow(run, documents.schema)
    return documents
