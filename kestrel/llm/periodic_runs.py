"""Runs of periodically repeated words in documents, and the documents without the repeats.

A run is a longest stretch of words in which every word equals the one ``period`` words
before it. Each run holds a Lyndon word of its period's length (its root) that is the
longest one at its place, under some order of the words or under the reverse of it
(Bannai et al., "The runs theorem", 2017). The longest Lyndon words at all places come from
the first phase of Baier's suffix sorter ("Linear-time suffix sorting", 2016), run once for
each order. Every root that is repeated right behind itself is extended both ways by
comparing words one period apart.

Only runs that repeat at least three times and have a least length are asked for. Of such
a run every sequence of a third of that length occurs twice in the document. Stretches of
text without such repeats are therefore passed over; that changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import text as T

REPEATS = 3
MIN_WORDS = 24

_EXACT = T.mix(np.arange(1, 257, dtype=np.uint64))  # unlike T.Words.hashes, tells A from a
_BASE = 0x9E3779B97F4A7C15


def longest_lyndon_words(symbols: list[int], n_symbols: int) -> list[int]:
    """The length of the longest Lyndon word that starts at each place.

    Suffixes are kept in groups that share a first part, in ascending order. The highest
    group is final: the part of each member is its longest Lyndon word. Where a member
    follows the part of a suffix in a lower group, that suffix takes the member's part as
    well and moves up, just above the rest of its group and further if several members follow.
    """
    n = len(symbols)
    length = [0] * n
    group = [*symbols, -1]                    # the last entry also stands for the place before the first
    after = [*range(1, n + 1), n]             # the place behind the part of a suffix
    before = [*range(-1, n)]                  # the suffix whose part ends here
    members: list[list[int]] = [[] for _ in range(n_symbols)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    below, above = [*range(-1, n_symbols - 1)], [*range(1, n_symbols + 1)]
    top = n_symbols - 1
    while top >= 0:
        moved: dict[tuple[int, int], list[int]] = {}
        for place in members[top]:
            if group[place] != top or group[before[place]] == top:
                continue                      # has moved up, or is met from the first of its row
            owner, times, at = before[place], 0, place
            while group[at] == top:
                length[at] = after[at] - at
                at = after[at]
                times += 1
            after[owner], before[at] = at, owner
            if owner >= 0:
                moved.setdefault((times, group[owner]), []).append(owner)
        members[top] = []
        for times, old in sorted(moved, reverse=True):
            new, higher = len(members), above[old]
            members.append(moved[times, old])
            below.append(old)
            above.append(higher)
            above[old] = new
            if higher < len(below) - 1:
                below[higher] = new
            for place in members[new]:
                group[place] = new
        top = below[top]
    return length


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = np.flatnonzero(a[at:min(n, at + step)] != b[at:min(n, at + step)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period), sorted, of all runs of at least ``min_words`` words and three periods.

    In such a run the first root has a whole second copy behind it, which most others lack.
    """
    n = len(words)
    if n < 2:
        return []
    distinct, symbols = np.unique(words, return_inverse=True)
    power = T._powers(_BASE, n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.astype(np.uint64) * power[:n], dtype=np.uint64)])
    places = np.arange(n)
    roots = []
    for order in (symbols, len(distinct) - 1 - symbols):
        period = np.array(longest_lyndon_words(order.tolist(), len(distinct)))
        at = places[places + 2 * period <= n]
        p = period[at]
        again = (sums[at + p] - sums[at]) * power[p] == sums[at + 2 * p] - sums[at + p]
        roots.append(np.stack([p[again], at[again]], axis=1))
    found, last, end = [], 0, 0
    for period, at in np.unique(np.concatenate(roots), axis=0).tolist():
        if period == last and at + period <= end:
            continue                          # a later root of the same run
        ahead = at + period + _equal_ahead(words[at:], words[at + period:])
        start = at - _equal_ahead(words[:at][::-1], words[:at + period][::-1])
        last, end = period, ahead
        if ahead - start >= max(min_words, REPEATS * period):
            found.append((start, ahead - start, period))
    return sorted(found)


def _repeating_stretches(hashes: np.ndarray, rows: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``min_words`` words in which every sequence of a third as many occurs twice in its text."""
    size = min_words // 3
    n = len(hashes) - size + 1
    if n < 1:
        return
    owner = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
    sequence = owner[:n].copy()
    for i in range(size):
        sequence *= np.uint64(_BASE)
        sequence += hashes[i:i + n]
    order = np.argsort(sequence, kind="stable")
    same = sequence[order][1:] == sequence[order][:-1]
    twice = np.zeros(n + 2, dtype=bool)
    twice[1 + order[1:][same]] = True
    twice[1 + order[:-1][same]] = True
    twice[1:-1] &= owner[:n] == owner[size - 1:]
    edges = np.flatnonzero(twice[1:] != twice[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start + size - 1 >= min_words:
            yield start, end + size - 1


def _finder(min_words: int, name: str):
    def runs_of(words: T.Words) -> tuple[list[list[tuple[int, int, int]]], np.ndarray]:
        """Each text's runs, and which words are not repeats."""
        hashes = T.run_hashes(words.data, words.start, words.end, _EXACT)
        stays = np.ones(len(hashes), dtype=bool)
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(words.rows) - 1)]
        for start, end in _repeating_stretches(hashes, words.rows, min_words):
            text = int(np.searchsorted(words.rows, start, side="right")) - 1
            for at, length, period in find_runs(hashes[start:end], min_words):
                found[text].append((start + at - int(words.rows[text]), length, period))
                stays[start + at + period:start + at + length] = False
        return [sorted(runs) for runs in found], stays

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column(name), T.SPACED):
                found, stays = runs_of(words)
                flat = np.array([r for runs in found for r in runs], dtype=np.int64).reshape(-1, 3)
                runs = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(runs) for runs in found])]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], names=["start", "length", "period"]))
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(part.num_columns - 1)), runs, _joined(words, stays)],
                    names=[*batch.schema.names[:-1], "runs", "collapsed"])
    return run


def _joined(words: T.Words, stays: np.ndarray) -> pa.Array:
    """Each text's words that stay, with one space between them."""
    start, end = words.start[stays], words.end[stays]
    rows = np.concatenate([[0], np.cumsum(stays)])[words.rows]
    sizes = end - start + 1
    sizes[rows[1:][np.diff(rows) > 0] - 1] -= 1  # no space behind a text's last word
    ends = np.concatenate([[0], np.cumsum(sizes)])
    out = np.append(words.data, np.uint8(32))[np.repeat(start - ends[:-1], sizes) + np.arange(ends[-1])]
    spaces = ends[1:] - 1
    out[spaces[sizes > end - start]] = 32
    return pa.LargeStringArray.from_buffers(
        len(rows) - 1, pa.py_buffer(ends[rows].astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def collapse_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every document.

    ``runs`` has the start (word number from 0), length and period of every run of at least
    ``min_words`` words (three or more) and three periods, by start and period.
    ``collapsed`` is the text without the words that lie in a run behind its first period,
    with single spaces. Words are runs of anything but ASCII white space, compared exactly.

    Null, empty and blank texts have no runs and collapse to an empty text. Repeated rows
    are documents of their own. Further columns are ignored. A text is worked on whole.
    """
    if min_words < 3:
        raise ValueError("min_words must be at least 3")
    rows = documents.select("doc_id", "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_finder(min_words, "text"),
                           f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document's number of runs, its most repetitive run, and digests of runs and collapsed text.

    The most repetitive run has the greatest length for its period, then the smallest start
    and period; its columns are null without a run. ``exponent_milli`` is a thousand times
    its length over its period, rounded down.
    """
    ratio = lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"],
                                a["length"] * b["period"] > b["length"] * a["period"]).otherwise(
        F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    rows = collapse_periodic_runs(documents, min_words).withColumn(
        "best", F.aggregate("runs", none, lambda best, r: F.when(best.isNull() | ratio(r, best), r).otherwise(best)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
