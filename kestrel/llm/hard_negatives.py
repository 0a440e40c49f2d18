"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

The search walks lists that anchors share (after Abuzaid et al., "To index or not to index:
optimizing exact maximum inner product search", ICDE 2019). Anchors are clustered by
direction. For each cluster, the vectors of a batch are sorted once by an upper bound on
their inner product with any member: the vector's length times the cosine of its angle to
the cluster's centre, less the widest angle of a member. Every member reads that list from
the top and stops at the first vector whose bound cannot change its results, so results are
exact.

The vectors stay where they are. Anchors go to all tasks in blocks of bounded size, one
pass over the vectors for each block; every task returns its best few rows for an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import staged

SCALE = 256
SAMPLE_ANCHORS = 4_096     # anchors that the clusters are fitted on
CLUSTERS = 32
BLOCK_NUMBERS = 8_000_000  # components of anchors sent to the tasks at once: 64 MB
STEP = 1_024               # vectors of a list that are read at a time, and anchors that read them together
_SLACK = 1e-6              # keeps rounding from lowering a bound below a true score


@dataclass
class Anchors:
    """A block of anchors in the order of their clusters, and where each cluster starts."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centres: np.ndarray
    starts: np.ndarray
    spread: np.ndarray  # the widest angle of a member to its centre


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def fit_centres(vectors: np.ndarray, clusters: int, rounds: int = 8) -> np.ndarray:
    """Directions that the vectors gather around, by spherical k-means from evenly picked vectors."""
    unit = _unit(vectors)
    centres = unit[np.linspace(0, len(unit) - 1, min(clusters, len(unit))).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        full = np.linalg.norm(sums, axis=1) > 0
        centres = np.where(full[:, None], _unit(sums), centres)
    return centres


def arrange(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centres: np.ndarray) -> Anchors:
    """The anchors sorted by their nearest centre."""
    cosine = _unit(vectors) @ centres.T
    nearest = np.argmax(cosine, axis=1)
    order = np.lexsort((ids, nearest))
    angle = np.arccos(np.clip(cosine[np.arange(len(ids)), nearest], -1, 1))
    spread = np.zeros(len(centres))
    np.maximum.at(spread, nearest, angle)
    starts = np.searchsorted(nearest[order], np.arange(len(centres) + 1))
    return Anchors(ids[order], labels[order], vectors[order], centres, starts, spread)


class Best:
    """The best ``n`` rows found for each query: highest score first, then smallest id."""

    def __init__(self, queries: int, n: int, least: np.ndarray | None = None):
        self.scores = np.full((queries, n), -np.inf)
        self.ids = np.zeros((queries, n), dtype=np.int64)
        self.least = np.full(queries, -np.inf) if least is None else least

    def needed(self) -> np.ndarray:
        """The lowest score that can still change each query's rows."""
        return np.maximum(self.scores[:, -1], self.least)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row for each query and a column for each id; minus infinity stands for no match."""
        some = np.flatnonzero(scores.max(axis=1, initial=-np.inf) >= np.maximum(self.needed()[queries], np.finfo(float).min))
        if not len(some):
            return
        queries, scores, n = queries[some], scores[some], self.scores.shape[1]
        # Of equal scores the smallest ids come first, as columns are taken in the order of their ids.
        by_id = np.argsort(ids, kind="stable")
        top = np.argsort(-scores[:, by_id], axis=1, kind="stable")[:, :n]
        scores = np.concatenate([self.scores[queries], np.take_along_axis(scores[:, by_id], top, 1)], axis=1)
        ids = np.concatenate([self.ids[queries], ids[by_id][top]], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :n]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


def walk(anchors: Anchors, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, needed: Callable[[slice], np.ndarray],
         offer: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]) -> int:
    """Every anchor reads its cluster's list of the given vectors until no bound reaches ``needed``.

    ``offer`` gets anchors, scores, ids and labels. Returns how many scores were computed.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(_unit(vectors) @ anchors.centres.T, -1, 1))
    computed = 0
    for c in range(len(anchors.centres)):
        if anchors.starts[c] == anchors.starts[c + 1]:
            continue
        bound = lengths * (np.cos(np.maximum(angles[:, c] - anchors.spread[c], 0)) + _SLACK)
        order = np.argsort(-bound, kind="stable")
        for first in range(anchors.starts[c], anchors.starts[c + 1], STEP):
            members = slice(first, min(first + STEP, anchors.starts[c + 1]))
            reach = np.linalg.norm(anchors.vectors[members], axis=1)
            for at in range(0, len(order), STEP):
                open_ = first + np.flatnonzero(reach * bound[order[at]] + _SLACK >= needed(members))
                if not len(open_):
                    break
                rows = order[at:at + STEP]
                offer(open_, anchors.vectors[open_] @ vectors[rows].T, ids[rows], labels[rows])
                computed += len(open_) * len(rows)
    return computed


def _batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), flat.reshape(-1, size)


def _found(owners: np.ndarray, places: np.ndarray, best: Best) -> pa.RecordBatch:
    real = np.isfinite(best.scores)
    query, _ = np.nonzero(real)
    return pa.RecordBatch.from_arrays(
        [pa.array(owners[query]), pa.array(places[query]), pa.array(best.ids[real]), pa.array(best.scores[real].astype(np.int64))],
        names=["anchor_id", "place", "id", "score"])


def _positive_finder(anchors: Anchors, n: int, size: int):
    def run(batches):
        best = Best(len(anchors.ids), n)

        def offer(rows, scores, ids, labels):
            usable = (anchors.labels[rows, None] == labels) & (anchors.ids[rows, None] != ids)
            best.offer(rows, np.where(usable, scores, -np.inf), ids)

        for ids, labels, vectors in _batches(batches, size):
            walk(anchors, ids, labels, vectors, lambda members: best.needed()[members], offer)
        yield _found(anchors.ids, np.zeros(len(anchors.ids), dtype=np.int64), best)
    return run


def _negative_finder(anchors: Anchors, positives: np.ndarray, n: int, low: int, high: int, size: int):
    """``positives``: each anchor's positive scores, a row each; not a number where it has fewer."""
    def run(batches):
        width = positives.shape[1]
        least, most = np.ceil(low * positives / 100), np.floor(high * positives / 100)
        closed = np.isnan(positives) | (least > most)
        best = Best(positives.size, n, np.where(closed, np.inf, least).reshape(-1))

        def offer(rows, scores, ids, labels):
            other = np.where(anchors.labels[rows, None] != labels, scores, -np.inf)
            for i in range(width):
                own = np.flatnonzero(~closed[rows, i])
                if len(own):
                    fits = (other[own] >= least[rows[own], i, None]) & (other[own] <= most[rows[own], i, None])
                    best.offer(rows[own] * width + i, np.where(fits, other[own], -np.inf), ids)

        for ids, labels, vectors in _batches(batches, size):
            walk(anchors, ids, labels, vectors, lambda members: best.needed().reshape(-1, width)[members].min(axis=1), offer)
        yield _found(np.repeat(anchors.ids, width), np.tile(np.arange(width), len(anchors.ids)), best)
    return run


def _first(found: DataFrame, n: int) -> DataFrame:
    """The best ``n`` of what all tasks found for each anchor and place, numbered from 1 in ``rank``."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``: whole numbers, each component times ``scale`` rounded down.

    Rows with a null id, label, vector or component, or one that is not finite, are left
    out. Rows that share an id count as one, the first by label and vector.
    """
    limit = float("inf")
    usable = F.forall("embedding", lambda x: F.coalesce((x > -limit) & (x < limit), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
    return (rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, scale: int = SCALE, clusters: int = CLUSTERS,
                        block_numbers: int = BLOCK_NUMBERS) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` that ``is_anchor`` picks.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; see :func:`usable_vectors` for
    the rows and numbers that count. A row's score is its inner product with the anchor;
    higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. For each of them the first ``negatives``
    rows of other labels are returned whose score lies between ``low`` and ``high`` percent
    of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Anchors without such rows do not appear.

    Shorter vectors are filled up with zeros. Scores are exact below 2**53. Further columns
    are ignored.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, scale)
    rows = staged(rows.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    size, n_anchors = rows.agg(F.max(F.size("vector")), F.count_if("anchor")).first()
    if not n_anchors or not size:
        return spark.createDataFrame([], schema)
    filled = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.coalesce(F.get("vector", i), F.lit(0.0)))
    lists = rows.select("vec_id", "label", filled.alias("vector"))
    chosen = rows.where("anchor").select("vec_id", "label", filled.alias("vector"))

    sample = chosen.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ANCHORS).toPandas()
    centres = fit_centres(np.stack(sample["vector"]), clusters)
    blocks = -(-n_anchors * size // block_numbers)
    of_block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks))
    kind = "anchor_id long, place long, id long, score long"
    out = []
    for block in range(blocks):
        part = chosen.where(of_block == block).toPandas()
        if part.empty:
            continue
        anchors = arrange(part["vec_id"].to_numpy(), part["label"].to_numpy(), np.stack(part["vector"]), centres)
        found = staged(_first(lists.mapInArrow(_positive_finder(anchors, positives, size), kind), positives), "positives")
        best = found.select("anchor_id", "rank", "score").toPandas()  # a few numbers for each anchor of the block
        scores = np.full((len(anchors.ids), positives), np.nan)
        order = np.argsort(anchors.ids)
        scores[order[np.searchsorted(anchors.ids[order], best["anchor_id"])], best["rank"] - 1] = best["score"]
        hard = _first(lists.mapInArrow(_negative_finder(anchors, scores, negatives, low, high, size), kind), negatives)
        matched = found.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score"))
        out.append(staged(hard.join(matched, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    result = out[0]
    for more in out[1:]:
        result = result.unionByName(more)
    return result
