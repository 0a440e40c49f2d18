"""Scores documents with a recurrent language model that is trained on the corpus itself.

Words are counted over all training documents. The most frequent ones are units of the
recurrent network; all others share a unit with the words that end in the same byte. A word's
probability is that of its unit, given everything before it in the document, times the
word's share of the unit's counts. Part of each unit is set aside for words that
training never showed (absolute discounting), so every text has a probability.

Every partition trains a copy of the network on its documents; the copies are averaged by
the number of words they saw, and the next round goes on from there with other documents.
Only the weights, 270 kB, and a table of the ``TABLE_WORDS`` most frequent words are sent to the
tasks. The counts of rarer words are joined to the documents that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm import recurrent as R
from kestrel.llm import text as T
from kestrel.llm.staging import staged

ENDINGS = 64                      # units of rarer words, by their last byte
OWN_UNITS = R.UNITS - ENDINGS     # words with a unit of their own
TABLE_WORDS = 1 << 18             # 6 MB
ROUNDS = 2

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a document


def is_held_out() -> Column:
    """Documents that are never learned from: crc32 of the id as text leaves 2 when divided by 7."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending, rows): each text's words and a closing ``END``."""
    hashes, endings, sizes = [], [], []
    for _, _, words in T.slices(column, T.SPACED):
        ends = words.rows[1:]
        hashes.append(np.insert(words.hashes(), ends, END))
        endings.append(np.insert(words.data[words.end - 1] % ENDINGS, ends, 0))
        sizes.append(words.counts() + 1)
    rows = np.concatenate([[0], *sizes]).cumsum()
    return (np.concatenate(hashes), np.concatenate(endings).astype(np.int64), rows) if sizes else (
        np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, endings, _ = _tokens(batch.column("text"))
        words, first, n = np.unique(hashes, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings[first], pa.int64()), pa.array(n, pa.int64())],
            names=["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Counts of the corpus, and what tasks need to know of the most frequent words."""

    tokens: int
    distinct: int
    discount: float
    words: np.ndarray     # hashes of the table's words, ascending
    counts: np.ndarray
    units: np.ndarray
    inner: np.ndarray     # log10 of each word's share of its unit
    unseen: np.ndarray    # log10 of the share of unseen words, by ending
    ending_units: np.ndarray
    ending_words: np.ndarray
    unit_counts: np.ndarray
    end_unit: int

    def __post_init__(self):
        self.own = np.flatnonzero(~np.isin(self.units, self.ending_units))

    def units_of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The unit of each word, from the few words that have their own."""
        words = self.words[self.own]
        at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
        return np.where(words[at] == hashes, self.units[self.own[at]], self.ending_units[endings])

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the table, whether it is there, unit) of each word."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        there = self.words[at] == hashes
        return at, there, np.where(there, self.units[at], self.ending_units[endings])


def _vocabulary(counted: DataFrame) -> Vocabulary:
    total = counted.agg(F.sum("n"), F.count("*"), F.sum((F.col("n") == 1).cast("long")),
                        F.sum((F.col("n") == 2).cast("long"))).first()
    tokens, distinct, once, twice = (int(x or 0) for x in total)
    discount = min(0.95, max(0.1, once / (once + 2 * twice + 1)))
    end = np.int64(END.view(np.int64))
    # The counts' histogram gives the lowest count whose words fit into the table, so no task sends more than that.
    size = F.floor(16 * F.log2("n"))
    least, room = None, TABLE_WORDS - 1
    for r in counted.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        if r["count"] > room:
            break
        least, room = r["size"], room - r["count"]
    frequent = (F.col("word") == int(end)) | (size >= least if least is not None else F.lit(False))
    top = counted.where(frequent).toPandas()
    top = top.iloc[np.lexsort((top["word"], -top["n"], top["word"] != end))]
    words, ending, n = (top[c].to_numpy(dtype=np.int64) for c in ("word", "ending", "n"))
    own = min(len(words), OWN_UNITS)
    by_ending = np.zeros((ENDINGS, 2))
    for r in counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        by_ending[r.ending] = r.n, r.v
    np.subtract.at(by_ending, ending[:own], np.stack([n[:own], np.ones(own)], axis=1))
    mass = np.concatenate([n[:own], np.zeros(OWN_UNITS - own), by_ending[:, 0]])
    place = np.empty(R.UNITS, dtype=np.int64)
    place[np.argsort(-mass, kind="stable")] = np.arange(R.UNITS)  # frequent units share a class
    unit_counts = np.zeros(R.UNITS)
    unit_counts[place] = mass
    units = np.where(np.arange(len(words)) < own, place[np.minimum(np.arange(len(words)), own)], place[OWN_UNITS + ending])
    shared = np.maximum(by_ending, 1)
    inner = np.where(np.arange(len(words)) < own, 0.0, np.log10((n - discount) / shared[ending, 0]))
    unseen = np.where(by_ending[:, 0] > 0, np.log10(discount * shared[:, 1] / shared[:, 0]), 0.0)
    order = np.argsort(words.view(np.uint64))
    return Vocabulary(tokens, distinct, discount, words.view(np.uint64)[order], n[order], units[order], inner[order],
                      unseen, place[OWN_UNITS:], shared[:, 1], unit_counts, int(units[0]) if len(units) else 0)


def _weighted_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = None, 0
    for batch in batches:
        for raw, count in zip(batch.column("weights"), batch.column("n").to_pylist()):
            part = np.frombuffer(raw.as_py(), dtype=np.float64)
            total, n = part if total is None else total + part, n + count
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([n], pa.int64())],
                                         names=["weights", "n"])


def _train(documents: DataFrame, vocabulary, flat: np.ndarray, rounds: int) -> np.ndarray:
    """Rounds of training on every partition and averaging; each document belongs to one round."""
    for turn in range(rounds):
        def train(batches: Iterator[pa.RecordBatch], flat=flat) -> Iterator[pa.RecordBatch]:
            trainer, n = R.Trainer(flat), 0
            for batch in batches:
                hashes, endings, _ = _tokens(batch.column("text"))
                if len(hashes):
                    trainer.train(vocabulary.value.units_of(hashes, endings), vocabulary.value.end_unit)
                    n += len(hashes)
            if n:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(trainer.flat.astype(np.float64) * n).tobytes()], pa.binary()), pa.array([n], pa.int64())],
                    names=["weights", "n"])

        part = documents.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == turn).select("text")
        copies = staged(part.mapInArrow(train, "weights binary, n long"), "copies")
        groups = int(np.ceil(np.sqrt(copies.count() or 1)))
        summed = copies.repartition(groups).mapInArrow(_weighted_sum, copies.schema)
        row = summed.coalesce(1).mapInArrow(_weighted_sum, copies.schema).first()
        if row:
            flat = (np.frombuffer(row.weights, dtype=np.float64) / row.n).astype(np.float32)
    return flat


def score_documents(documents: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row per document with its log10 probability under the recurrent model and under word counts.

    Words are runs without ASCII white space, A-Z read as a-z; the end of a text is a word
    too. Returns ``doc_id``, ``held_out`` (not learned from), ``n_tokens``, ``n_known`` (words
    seen in training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score``. Like the base, the model gives one probability to all unseen words, but
    splits it by their last byte.

    Null and blank texts consist of their end. Repeated rows are scored each; rows are
    judged from their text alone. Words are told apart by 64-bit hashes. Further columns are ignored.
    """
    learned = documents.where(~is_held_out()).select("doc_id", "text")
    counted = staged(learned.select("text").mapInArrow(_count, "word long, ending long, n long")
                     .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "vocabulary")
    v = _vocabulary(counted)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(v)
    model = context.broadcast(_train(learned, shared, R.initial(v.unit_counts), rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        for batch in batches:
            hashes, endings, rows = _tokens(batch.column("text"))
            if len(v.words):
                at, there, units = v.look_up(hashes, endings)
                base = np.where(there, np.log10(v.counts[at] + 1), 0.0)
                inner = np.where(there, v.inner[at], v.unseen[endings])
            else:  # nothing was learned
                there, units = np.zeros(len(hashes), dtype=bool), v.ending_units[endings]
                base = inner = np.zeros(len(hashes))
            likely = R.log_likelihoods(model.value, units, rows, v.end_unit) / np.log(10)
            rest = np.flatnonzero(~there)
            yield pa.RecordBatch.from_arrays([
                batch.column("row_id"), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(rows), pa.int64()),
                pa.array(T.per_text(np.add, there.astype(np.int64), rows)), pa.array(T.per_text(np.add, base, rows)),
                pa.array(likely + T.per_text(np.add, inner, rows)),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rest, rows), pa.int32()), pa.array(hashes[rest].view(np.int64))),
            ], names=["row_id", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "rest"])

    scored = staged(
        documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", is_held_out().alias("held_out"), "text")
        .mapInArrow(score, "row_id long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, "
                           "score double, rest array<long>"), "scored")
    unseen = F.element_at(F.array(*[F.lit(float(np.log10(v.discount * n))) for n in v.ending_words]),
                          (F.col("ending") + 1).cast("int"))
    rare = counted.select("word", F.log10(F.col("n") + 1).alias("more_base"),
                          (F.log10(F.col("n") - v.discount) - unseen).alias("more_score"))
    known = (scored.select("row_id", F.explode("rest").alias("word")).join(rare, "word").groupBy("row_id")
             .agg(F.count("*").alias("more"), F.sum("more_base").alias("more_base"), F.sum("more_score").alias("more_score")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(known, "row_id", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "more").alias("n_known"), F.lit(v.tokens).cast("long").alias("train_tokens"),
        (add("base", "more_base") - F.col("n_tokens") * float(np.log10(v.tokens + v.distinct + 1))).alias("base_score"),
        add("score", "more_score").alias("score"))
