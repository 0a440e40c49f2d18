"""Toxicity by compression distance: text that a dictionary of toxic language makes shorter is toxic.

Two zstandard dictionaries are made from labelled documents: one trained on ordinary text, one of
the stretches that toxic documents use far more often than others. The second is put in
front of the first, so both compress ordinary language alike and differ only where toxic
language occurs. A text is cut into windows of a few words, every window is compressed with
both, and the numbers of windows that save one, two, three, ... bytes are compared with what
ordinary documents show. A logistic curve fitted to the labels turns these into a score.

Only the fit uses a sample: up to ``SAMPLE_DOCUMENTS`` labelled documents. Every document
is scored in whole, from its text alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_DOCUMENTS = 6_000   # labelled documents that the model is fitted on
SAMPLE_CHARACTERS = 50_000  # longer ones are not used for the fit
DICTIONARY_BYTES = 7_000   # of each dictionary at most
WINDOW_WORDS = 6
SEGMENT = 6                # bytes of the stretches that are counted
CHANCE = 1e-4              # of a stretch that only seems toxic
LEVELS = np.arange(1, 7)   # saved bytes that are told apart

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def windows(text: bytes) -> list[bytes]:
    words = text.translate(_LOWER).split()
    return [b" ".join(words[i:i + WINDOW_WORDS]) for i in range(0, len(words), WINDOW_WORDS)]


def _compressor(dictionary: bytes):
    import zstandard as zstd

    settings = zstd.ZstdCompressionParameters(
        window_log=14, hash_log=14, chain_log=14, search_log=5, min_match=4, strategy=zstd.STRATEGY_GREEDY,
        write_content_size=0, write_checksum=0, write_dict_id=0)
    data = zstd.ZstdCompressionDict(dictionary, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstd.ZstdCompressor(compression_params=settings, dict_data=data)


def _train(samples: list[bytes], size: int) -> bytes:
    """The frequent stretches of the samples; the samples themselves when they are too few to train on."""
    import zstandard as zstd

    try:
        return zstd.train_dictionary(2 * size, samples).as_bytes()[-size:]
    except zstd.ZstdError:
        return b"".join(samples)[:size]


def _segments(word: bytes) -> list[bytes]:
    return [word[i:i + SEGMENT] for i in range(len(word) - SEGMENT + 1)] or [word]


def _tail(least: int, n: int, p: float) -> float:
    """Probability of at least ``least`` successes in ``n`` trials."""
    log = lambda k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + k * np.log(p) + (n - k) * np.log1p(-p)
    return sum(np.exp(log(k)) for k in range(least, n + 1))


def toxic_stretches(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """Words and parts of words that toxic documents hold at least five times as often, the most frequent last.

    The difference must have a probability below ``CHANCE`` if the labels meant nothing. It is
    computed exactly, because rare terms have too few documents for standard errors.
    """
    vocabulary = [{b" " + w + b" " for w in set(t.translate(_LOWER).split())} for t in texts]
    seen = (Counter(), Counter())
    for words, label in zip(vocabulary, toxic):
        seen[label].update({s for w in words for s in _segments(w)})
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()]) + 1
    marked = set()
    for segment, count in seen[1].items():
        other = seen[0][segment]
        if count / n[1] >= 5 * (other + 0.5) / n[0] and _tail(count, count + other, n[1] / n.sum()) < CHANCE:
            marked.add(segment)
    found = Counter()
    for words, label in zip(vocabulary, toxic):
        if label:
            for word in words:
                at = [i for i, s in enumerate(_segments(word)) if s in marked]
                if at:
                    found[word[at[0]:at[-1] + SEGMENT]] += 1
    return sorted(found, key=lambda s: (found[s], s))


class ToxicityModel:
    """Both dictionaries, the ordinary rates of saved bytes, and the fitted curve."""

    def __init__(self, texts: list[bytes], toxic: np.ndarray):
        self.prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
        ordinary = [t for t, label in zip(texts, toxic) if not label]
        stretches = toxic_stretches(texts, toxic)
        self.weights = None
        if not stretches or not ordinary:
            return
        passages = [b" ".join(w) for t in ordinary[:1000] for ws in [windows(t)] for w in zip(*[iter(ws)] * 6)]
        self.ordinary = _train(passages, DICTIONARY_BYTES)
        self.toxic = b"".join(stretches)[-DICTIONARY_BYTES:] + self.ordinary
        self._open()
        counts = np.array([self.count(t) for t in texts])
        clean = counts[toxic == 0].sum(axis=0)
        self.rates = (clean[1:] + 0.5) / (clean[0] + 1)
        x = self.features(counts)
        self.center, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        self.weights = self._fit((x - self.center) / self.scale, toxic)

    def _open(self) -> None:
        self.with_ordinary, self.with_toxic = _compressor(self.ordinary), _compressor(self.toxic)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("with_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self.weights is not None:
            self._open()

    def count(self, text: bytes) -> np.ndarray:
        """Number of windows, and of those that save at least 1, 2, ... bytes with the toxic dictionary."""
        plain, toxic = self.with_ordinary.compress, self.with_toxic.compress
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows(text)], dtype=np.int64)
        return np.concatenate([[len(saved)], (saved[:, None] >= LEVELS).sum(axis=0)])

    def features(self, counts: np.ndarray) -> np.ndarray:
        """How far each count lies above the ordinary one, in standard errors, and as a share of the windows."""
        expected = counts[:, :1] * self.rates
        return np.concatenate([np.log1p(np.maximum(0, counts[:, 1:] - expected) / np.sqrt(expected + 0.3)),
                               counts[:, 1:] / (counts[:, :1] + 3)], axis=1)

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Logistic regression with a small ridge, by Newton steps."""
        x = np.column_stack([np.ones(len(x)), x])
        w, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [1.0] * (x.shape[1] - 1))
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
        return w

    def score(self, texts: list[bytes]) -> np.ndarray:
        if self.weights is None or not texts:
            return np.full(len(texts), self.prior)
        x = (self.features(np.array([self.count(t) for t in texts])) - self.center) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def is_held_out():
    """Documents whose labels are never learned from: crc32 of the id as text leaves 1 when divided by 3."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model learned from up to ``sample`` labelled documents that are not held out."""
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (documents.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARACTERS)
            .join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic"))
            .orderBy("doc_id").collect())
    return ToxicityModel([r.text.encode() for r in rows], np.array([r.toxic for r in rows], dtype=int))


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and blank texts have no window and get the score of a text without toxic signs.
    Without labels of both kinds every score is the share of toxic labels, or 0.5 if there
    are none. A document labelled twice is toxic if one label says so. Repeated rows are
    scored alike; further columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_toxicity(documents, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(model.value.score(texts), pa.float64())],
                names=["doc_id", "held_out", "score"])

    return (documents.select("doc_id", is_held_out().alias("held_out"), "text")
            .mapInArrow(score, "doc_id long, held_out boolean, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
