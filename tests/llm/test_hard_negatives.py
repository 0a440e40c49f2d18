"""Hard negatives against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives as H
from tests.llm.samples import with_clashes

SCHEMA = "vec_id long, embedding array<float>, label int"


def vectors(n: int, size: int, seed: int) -> list[tuple]:
    """Vectors around a few directions, a third of them copies of one, with few different scores."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    own = np.round(centres[rng.integers(0, 6, n)] + 0.4 * rng.normal(size=(n, size)), 1)
    own[rng.random(n) < 0.3] = own[0]
    return [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(own, rng.integers(0, 4, n)))]


def compared(rows: list[tuple], every: int, positives: int, negatives: int, low: int, high: int) -> list[tuple]:
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], dtype=np.float32).astype(np.float64))
    out = []
    for a in np.flatnonzero(ids % every == 0):
        scores = (whole @ whole[a]).astype(int)
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:positives]:
            hard = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(hard[:negatives])]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("block_numbers", [10**6, 100])
def test_matches_a_full_comparison(spark, block_numbers):
    rows = vectors(700, 5, 1)
    frame = with_clashes(spark.createDataFrame(rows, SCHEMA).repartition(5), ["anchor", "rank", "score"])
    got = H.mine_hard_negatives(frame, F.col("vec_id") % 20 == 0, 4, 3, 50, 95, clusters=5, block_numbers=block_numbers)
    assert sorted(tuple(r) for r in got.collect()) == compared(rows, 20, 4, 3, 50, 95)


def test_unusable_and_repeated_rows(spark):
    rows = vectors(60, 3, 2)
    odd = [(100, None, 1), (110, [1.0, None, 2.0], 1), (120, [float("nan"), 1.0, 1.0], 1), (130, [float("inf"), 1.0, 1.0], 1),
           (140, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), *rows[:20]]
    short = [(200, [2.0], 1), (210, [], 2)]
    frame = spark.createDataFrame(rows + odd + short, SCHEMA)
    got = H.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    filled = [(200, [2.0, 0.0, 0.0], 1), (210, [0.0] * 3, 2)]
    assert sorted(tuple(r) for r in got.collect()) == compared(rows + filled, 10, 5, 3, 50, 95)
    assert H.mine_hard_negatives(frame, F.lit(False)).count() == 0
    assert H.mine_hard_negatives(frame.limit(0), F.lit(True)).columns == got.columns


def test_lists_end_early_and_lose_nothing():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    own = np.floor(256 * (centres[rng.integers(0, 20, 20_000)] + 0.05 * rng.normal(size=(20_000, 8))))
    ids, labels = np.arange(20_000), np.zeros(20_000, dtype=int)
    anchors = H.arrange(ids[:200], labels[:200], own[:200], H.fit_centres(own[:200], 20))
    best = H.Best(200, 5)
    computed = H.walk(anchors, ids, labels, own, lambda m: best.needed()[m], lambda rows, scores, i, _: best.offer(rows, scores, i))
    assert computed < 0.3 * 200 * 20_000
    scores = own @ anchors.vectors.T
    for a in range(200):
        assert best.ids[a].tolist() == np.lexsort((ids, -scores[:, a]))[:5].tolist()
