"""Removal of passages that documents repeat, word by word.

A word goes when it lies in a run of ``passage_words`` words that occurred before. To find
these runs without storing every one of them, each has a fingerprint: the smallest hash of
the runs of ``run_words`` words inside it. Neighbouring runs mostly share theirs, so a text
falls into stretches of one fingerprint each, and only the stretches are stored.

A stretch that occurred before as a whole goes as a whole. Of equal stretches only the first
is looked at more closely, and only if its fingerprint also occurs in other stretches: the
hashes of its single runs are compared with theirs. A run has the same fingerprint wherever
it occurs, so nothing is missed, and no document is compared with another one, so a passage
that many documents share costs a few rows for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm import text as T
from kestrel.llm.staging import spare_names, staged

_SENTENCE_END = np.zeros(256, dtype=bool)
_SENTENCE_END[[ord(c) for c in ".!?"]] = True


def stretches(hashes: np.ndarray, rows: np.ndarray, run_words: int,
              passage_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, runs, fingerprint, hash) of the stretches of neighbouring runs with one fingerprint.

    ``start`` is the first run's first word, and ``runs`` the number of runs, each of which
    starts a word later than the one before.
    """
    if len(hashes) < passage_words:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    first = np.arange(len(hashes) - run_words + 1)
    lowest, width, span = T.run_hashes(hashes, first, first + run_words), passage_words - run_words + 1, 1
    while span < width:
        step = min(span, width - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    left = np.repeat(rows[1:], np.diff(rows))[:len(lowest)] - first[:len(lowest)]
    whole = np.concatenate([[False], left >= passage_words, [False]])
    changes = np.concatenate([[True], lowest[1:] != lowest[:-1], [True]])
    start = np.flatnonzero(whole[1:-1] & (changes[:-1] | ~whole[:-2]))
    stop = np.flatnonzero(whole[1:-1] & (changes[1:] | ~whole[2:])) + 1
    return start, stop - start, lowest[start], T.run_hashes(hashes, start, stop + passage_words - 1)


def _read(run_words: int, passage_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.SPACED):
                start, runs, prints, whole = stretches(words.hashes(), words.rows, run_words, passage_words)
                text = np.searchsorted(words.rows, start, side="right") - 1
                part, at = batch.slice(a, b - a), pa.array(text)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_key").take(at), part.column("doc_id").take(at),
                    pa.array((start - words.rows[text]).astype(np.int32)), pa.array(runs.astype(np.int32)),
                    pa.array(prints.view(np.int64)), pa.array(whole.view(np.int64)),
                ], names=["doc_key", "doc_id", "start", "runs", "print", "stretch"])
    return read


def _spans(column: pa.Array, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length) of the spans listed for each text, with starts counted over all texts."""
    text = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    start, length = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in column.flatten().flatten())
    start = start + rows[text]
    order = np.argsort(start, kind="stable")
    return text[order], start[order], length[order]


def _single_runs(passage_words: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.SPACED):
                part = batch.slice(a, b - a)
                text, start, n = _spans(part.column("spans"), words.rows)
                text = np.repeat(text, n)
                start = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
                runs, at = T.run_hashes(words.hashes(), start, start + passage_words), pa.array(text)
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_key").take(at), part.column("doc_id").take(at),
                    pa.array((start - words.rows[text]).astype(np.int32)), pa.array(runs.view(np.int64)),
                ], names=["doc_key", "doc_id", "start", "run"])
    return read


def _line_of_words(words: T.Words) -> np.ndarray:
    """The number of each word's line; a sentence end followed by a space ends a line too."""
    ends = words.data == 10
    ends[1:] |= (words.data[1:] == 32) & _SENTENCE_END[words.data[:-1]]
    cuts = np.unique(np.concatenate([words.texts[:-1], np.flatnonzero(ends) + 1]))
    return np.searchsorted(cuts, words.start, side="right")


def _without(words: T.Words, text: int, gone: np.ndarray) -> str:
    """A text without the words marked in ``gone``. Of the white space around a cut the side with a line end stays."""
    data, (begin, end) = words.data, words.texts[text:text + 2]
    first, last = words.rows[text:text + 2]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[first:last], [False]]))) + first
    kept, at = [], begin
    for u, v in edges.reshape(-1, 2):
        before = words.end[u - 1] if u > first else begin
        after = words.start[v] if v < last else end
        ends_line = v == last or (data[words.end[v - 1]:after] == 10).any()
        if u > first and ends_line and not (data[before:words.start[u]] == 10).any():
            cut, resume = before, words.end[v - 1]
        else:
            cut, resume = words.start[u] if u > first else begin, after
        kept.append(data[at:cut])
        at = resume
    return np.concatenate([*kept, data[at:end]]).tobytes().decode()


def _cutter(names: list[str], spans: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in T.slices(batch.column("text"), T.SPACED):
                part = batch.slice(a, b - a)
                removed_lines, removed_words = np.zeros((2, b - a), dtype=np.int64)
                texts = part.column("text")
                found, start, length = _spans(part.column(spans), words.rows)
                if len(found):
                    depth = np.zeros(len(words.start) + 1, dtype=np.int64)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + length, -1)
                    gone, line = np.cumsum(depth[:-1]) > 0, _line_of_words(words)
                    texts = texts.to_pylist()
                    for i in np.unique(found):
                        own = slice(words.rows[i], words.rows[i + 1])
                        texts[i] = _without(words, i, gone)
                        removed_words[i] = gone[own].sum()
                        removed_lines[i] = len(np.unique(line[own])) - len(np.unique(line[own][~gone[own]]))
                    texts = pa.array(texts, pa.string())
                columns = {n: part.column(n) for n in names} | {
                    "text": texts, "removed_lines": pa.array(removed_lines), "removed_words": pa.array(removed_words)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return cut


def remove_repeated_passages(documents: DataFrame, passage_words: int = 50, run_words: int = 25) -> DataFrame:
    """``documents`` with repeated passages deleted from ``text`` wherever they occur again.

    A word is deleted when it lies in a run of ``passage_words`` words that also starts in a
    document with a smaller ``doc_id`` or earlier in the same text, wherever lines and
    sentences begin. Words are separated by white space and compared with A-Z read as a-z.
    Shorter repeated runs and first occurrences stay; a text that repeats itself without a
    break keeps its first round. ``run_words`` changes the cost, not the result. Adds
    ``removed_words`` and ``removed_lines``, the lines and sentences of which no word is left.

    Every row is returned, also when nothing of its text is left (an empty text). Null texts
    stay null. Rows equal in ``doc_id`` and ``text`` count as one document and are cleaned
    alike; other rows that share a ``doc_id`` are documents of their own, in the order of
    a hash of their text. A null ``doc_id`` comes last. Further columns are passed through.
    """
    names = documents.columns
    key = F.xxhash64("doc_id", "text")
    keyed = documents.select(key.alias("doc_key"), "doc_id", "text")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "doc_key", "start")
    is_later = (F.col("doc_key") != F.col("first.doc_key")) | (F.col("start") != F.col("first.start"))

    found = staged(keyed.mapInArrow(
        _read(run_words, passage_words),
        "doc_key long, doc_id long, start int, runs int, print long, stretch long"), "stretches")
    shared = found.groupBy("print").agg(
        F.count("*").alias("n"), (F.min("stretch") != F.max("stretch")).alias("varies"), F.max("runs").alias("longest"))
    # A fingerprint lies in so many runs at most, unless it occurs again inside its stretch.
    again = F.col("longest") > passage_words - run_words + 1
    shared = shared.where((F.col("n") > 1) | again).select("print", (F.col("varies") | again).alias("varies"))
    found = staged(found.join(shared, "print").drop("print"), "shared_stretches")
    first = found.groupBy("stretch").agg(F.min(place).alias("first"), F.first("runs").alias("runs"),
                                         F.first("varies").alias("varies"), F.count("*").alias("n"))
    whole = (found.join(first.where("n > 1").select("stretch", "first"), "stretch").where(is_later)
             .select("doc_key", "start", (F.col("runs") + passage_words - 1).alias("length")))

    spans = (first.where("varies").groupBy(F.col("first.doc_key").alias("at_key"))
             .agg(F.collect_list(F.struct("first.start", "runs")).alias("spans")))
    runs = staged(keyed.join(spans, F.col("doc_key") == F.col("at_key")).drop("at_key").mapInArrow(
        _single_runs(passage_words), "doc_key long, doc_id long, start int, run long"), "runs")
    first_run = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    single = (runs.join(first_run, "run").where(is_later)
              .select("doc_key", "start", F.lit(passage_words).alias("length")))

    other_key, gone = spare_names(documents, "_key", "_gone")
    cuts = staged(whole.unionByName(single).groupBy(F.col("doc_key").alias(other_key))
                  .agg(F.collect_set(F.struct("start", "length")).alias(gone)), "repeated_words")
    others = [n for n in names if n not in ("removed_lines", "removed_words")]
    schema = documents.select(others).schema.add("removed_lines", "long").add("removed_words", "long")
    return (documents.select(others).join(cuts, key == F.col(other_key), "left").drop(other_key)
            .mapInArrow(_cutter(others, gone), schema))


def without_repeated_passages(documents: DataFrame, least_left_percent: int = 50, least_left_words: int = 50) -> DataFrame:
    """``documents`` without passages that occurred before, and without what is then only a remnant.

    See :func:`remove_repeated_passages`. A document that lost words stays if at least
    ``least_left_percent`` percent of its words and ``least_left_words`` words are left. So of a
    text and its edited copies the first one stays whole, and the others do not leave their
    edited sentences behind. Documents that lost nothing stay, blank and null texts included.
    ``n_chars`` is counted again where there is such a column.
    """
    left, gone = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.col("removed_words")
    enough = (left >= least_left_words) & (100 * left >= least_left_percent * (left + gone))
    cleaned = remove_repeated_passages(documents).where((gone == 0) | enough)
    if "n_chars" in documents.columns:
        n_chars = F.when(gone > 0, F.length("text")).otherwise(F.col("n_chars"))
        cleaned = cleaned.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)
