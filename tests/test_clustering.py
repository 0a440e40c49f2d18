"""Clustering operators on small inputs built here, against worked-out answers and the laws
that a solution must keep."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.operators import coreset as CS
from kestrel.operators import cover as CV
from kestrel.operators import geometry as G
from kestrel.operators import kcenter as KC
from kestrel.operators import kcenter_local as KL


SCHEMA = "set_name string, point_id long, coords array<double>, weight long"

# Ten stops along a street in three blocks, and a farm far from it.
STREET = [0.0, 1.0, 3.0, 20.0, 22.0, 23.0, 24.0, 51.0, 52.0, 54.0, 400.0]


def _points(spark, coords, weights=None):
    weights = weights or [1] * len(coords)
    return spark.createDataFrame([("s", i, [float(x) for x in p], w) for i, (p, w) in enumerate(zip(coords, weights))],
                                 SCHEMA)


def _gaps(coords):
    at = np.array(coords, dtype=float)
    return np.sqrt(sum((at[:, None, j] - at[None, :, j]) ** 2 for j in range(at.shape[1])))


def check_cover(coords, weights, picks, k, r, alpha):
    """Checks the picks ``[(index, weight left)]`` of one radius; returns the weight they leave."""
    gaps, open_weight = _gaps(coords), np.array(weights)
    for index, left in picks:
        assert index == np.argmax((gaps <= (1 + 2 * alpha) * r) @ open_weight)  # the earliest heaviest ball
        open_weight[gaps[index] <= (3 + 4 * alpha) * r] = 0
        assert left == open_weight.sum()
    assert len(picks) == k or open_weight.sum() == 0
    return open_weight.sum()


def check_solution(points, coords, weights, k, z, alpha, limit=KC.LOCAL_GROUP_LIMIT):
    """The last radius leaves at most ``z``; every radius tried before it left more."""
    dim = len(coords[0])
    rows = KC.solve(points, ["set_name"], k, z, alpha, dim, local_limit=limit).orderBy("rank").collect()
    picks = [(r.point_id, r.uncovered_weight) for r in rows]
    assert check_cover(coords, weights, picks, k, rows[0].final_radius, alpha) <= z
    first = _gaps(coords[:k + z + 1])
    assert rows[0].initial_radius == first[np.triu_indices(len(first), 1)].min() / 2
    r = rows[0].final_radius
    for _ in range(rows[0].n_guesses - 1 if rows[0].initial_radius > 0 else 0):
        r /= 2
        tried = KC.greedy_cover(points, ["set_name"], k, r, alpha, dim).orderBy("rank").collect()
        assert check_cover(coords, weights, [(t.point_id, t.uncovered_weight) for t in tried], k, r, alpha) > z
    assert r == rows[0].initial_radius or rows[0].initial_radius == 0
    return rows


@pytest.mark.parametrize("limit", [KC.LOCAL_GROUP_LIMIT, 0])
def test_search_finds_the_blocks_of_a_street(spark, limit):
    """First guess 0.5 (stops 0 and 1); at radius 1 the picks cover all but the farm, ties going to the first stop."""
    coords = [[x] for x in STREET]
    rows = check_solution(_points(spark, coords), coords, [1] * len(coords), 3, 1, 0.0, limit)
    assert [r.point_id for r in rows] == [5, 0, 7]
    assert (rows[0].initial_radius, rows[0].final_radius, rows[0].n_guesses) == (0.5, 1.0, 2)


def test_coreset_of_one_bucket(spark):
    """Farthest-first takes stop 0, the farm, then 54, 24 and, 4 from 20, that stop; the rest join the nearest."""
    points = _points(spark, [[x] for x in STREET])
    coreset, solution = CS.coreset_kcenter(points, ["set_name"], 3, 1, 1, 1)
    core = coreset.orderBy("rank").collect()
    assert [(r.point_id, r.weight) for r in core] == [(0, 3), (10, 1), (9, 3), (6, 3), (3, 1)]
    centers = points.join(solution.select("point_id", "rank"), "point_id")
    assert KC.objective(points, centers, ["set_name"], 1, 1).collect()[0].objective <= 54.0


def test_small_buckets_give_unit_weights(spark):
    rows = CS.weighted_coreset(_points(spark, [[x] for x in STREET]), ["set_name"], 3, 2, 20, 1).collect()
    assert len(rows) == len(STREET) and all(r.weight == 1 for r in rows)


def test_objective_tie_rule(spark):
    pts = spark.createDataFrame([("s", i, [float(x)]) for i, x in enumerate([0, 1, 5, -5])],
                                "set_name string, point_id long, coords array<double>")
    centers = spark.createDataFrame([("s", 0, 0, [0.0])], "set_name string, rank int, point_id long, coords array<double>")
    assert KC.objective(pts, centers, ["set_name"], 1, 1).collect()[0]["objective"] == 5.0
    assert KC.objective(pts, centers, ["set_name"], 1, 1, drop_ties=True).collect()[0]["objective"] == 1.0


@pytest.mark.parametrize("limit", [KC.LOCAL_GROUP_LIMIT, 0])
def test_zero_radius_rule(spark, limit):
    pts = spark.createDataFrame([("s", i, [float(x)], 1) for i, x in enumerate([0, 0, 10])],
                                "set_name string, point_id long, coords array<double>, weight long")
    s = KC.solve(pts, ["set_name"], 1, 0, 0.0, 1, local_limit=limit).collect()
    assert [r["point_id"] for r in s] == [0]
    assert s[0]["initial_radius"] == 0.0 and s[0]["final_radius"] == 5.0 and s[0]["n_guesses"] == 2


@pytest.mark.parametrize("limit", [KC.LOCAL_GROUP_LIMIT, 0])
def test_weighted_greedy_cover(spark, limit):
    pts = spark.createDataFrame([("s", i, [float(x)], w) for i, (x, w) in enumerate([(0, 1), (10, 5), (20, 1)])],
                                "set_name string, point_id long, coords array<double>, weight long")
    g = KC.greedy_cover(pts, ["set_name"], 1, 1.0, 0.0, 1, local_limit=limit).collect()
    assert [(r["point_id"], r["uncovered_weight"]) for r in g] == [(1, 2)]


def test_single_point(spark):
    pts = spark.createDataFrame([("s", 7, [1.0, 2.0], 1)], "set_name string, point_id long, coords array<double>, weight long")
    s = KC.solve(pts, ["set_name"], 3, 2, 0.0, 2).collect()
    assert [r["point_id"] for r in s] == [7] and s[0]["final_radius"] == 0.0
    centers = pts.withColumn("rank", F.lit(0))
    assert KC.objective(pts, centers, ["set_name"], 2, 2, drop_ties=True).collect()[0]["objective"] is None


def test_inclusive_ball(spark):
    pts = spark.createDataFrame([("s", 0, [0.0, 0.0], 1), ("s", 1, [3.0, 4.0], 1)],
                                "set_name string, point_id long, coords array<double>, weight long")
    got = {r["point_id"]: r["ball_weight"] for r in G.ball_weights(pts, pts, ["set_name"], 5.0, 2).collect()}
    assert got == {0: 2, 1: 2}


@pytest.mark.parametrize("limit", [KC.LOCAL_GROUP_LIMIT, 0])
@pytest.mark.parametrize("seed,alpha", [(1, 0.0), (2, 2.0)])
def test_search_on_random_points(spark, seed, alpha, limit):
    rng = np.random.default_rng(seed)
    coords = np.round(rng.normal(rng.choice([0, 3, 6], 36)[:, None], 0.3, (36, 2)), 2).tolist() + [[20.0, 20.0]]
    weights = rng.integers(0, 4, len(coords)).tolist()
    check_solution(_points(spark, coords, weights), coords, weights, 3, 2, alpha, limit)


def test_repeated_places_count_once_towards_the_limit(spark):
    """2,000 points at 5 places fit a task of 5 rows; the picks are those over all single points."""
    rng = np.random.default_rng(4)
    coords = [[float(x)] for x in rng.choice([0, 7, 9, 30, 31], 2000)]
    rows = check_solution(_points(spark, coords), coords, [1] * 2000, 2, 10, 0.0, limit=5)
    assert rows[0].initial_radius == 0.0


@pytest.mark.parametrize("z", [3, 1500])
def test_objective_ranks_across_partitions(spark, z):
    distances = np.random.default_rng(9).integers(0, 900, 4000).astype(float)
    frame = spark.createDataFrame([(float(d),) for d in distances], "distance double").repartition(7)
    ranked = np.sort(distances)[::-1]
    assert KC.objective_from_distances(frame, [], z).collect()[0].objective == ranked[z]
    assert KC.objective_from_distances(frame, [], z, drop_ties=True).collect()[0].objective == \
        ranked[ranked < ranked[z - 1]][0]


def test_farthest_first_paths_agree(spark):
    import random

    rnd = random.Random(7)
    coords = [[rnd.uniform(0, 10), rnd.uniform(0, 10), rnd.uniform(0, 1)] for _ in range(60)] + [[1.0, 1.0, 1.0]] * 3
    pts = spark.createDataFrame([("s", i, p) for i, p in enumerate(coords)],
                                "set_name string, point_id long, coords array<double>")
    cols = ["rank", "point_id", "distance", "weight"]
    local = [tuple(r[c] for c in cols) for r in CS.farthest_first(pts, ["set_name"], 8, 3).orderBy("rank").collect()]
    dist = [tuple(r[c] for c in cols) for r in
            CS.farthest_first(pts, ["set_name"], 8, 3, local_limit=0).orderBy("rank").collect()]
    assert local == dist
    assert sum(r[3] for r in local) == len(coords)
    assert all(local[i][2] >= local[i + 1][2] for i in range(1, len(local) - 1))


def test_bad_parameters_rejected():
    with pytest.raises(ValueError):
        KC.check_parameters(0, 1)
    with pytest.raises(ValueError):
        KC.check_parameters(1, -1)
    with pytest.raises(ValueError):
        KC.check_parameters(1, 1, 0.0, 0)


def test_radius_pairs_keep_points_that_rounding_moves_apart(spark):
    """0.01 and -1e-20 lie within 0.01 of each other, although they are two cells of that width apart."""
    rng = np.random.default_rng(5)
    xs = [0.01, -1e-20, *np.round(rng.uniform(-0.05, 0.05, 60), 3).tolist()]
    points = spark.createDataFrame([("s", i, [float(x), 0.0]) for i, x in enumerate(xs)],
                                   "set_name string, point_id long, coords array<double>")
    found = {(r.id_a, r.id_b) for r in G.pairs_within(points, ["set_name"], 0.01, 2).collect()}
    near = lambda a, b: np.sqrt((a - b) * (a - b)) <= 0.01
    assert found == {(i, j) for i, a in enumerate(xs) for j, b in enumerate(xs) if near(a, b)} and (0, 1) in found


@pytest.mark.parametrize("dim, radius", [(1, 2.0), (2, 0.5), (5, 1.5), (2, 0.0)])
def test_balls_over_crowded_cells(spark, dim, radius):
    """A third of the points crowd in one cell and some share a place; cells of more than 20 places are split."""
    rng = np.random.default_rng(dim)
    coords = np.concatenate([rng.normal(0, 0.3, (300, dim)), rng.uniform(-4, 4, (500, dim)), np.full((100, dim), 1.25)]).round(2)
    weights = rng.integers(0, 5, len(coords))
    points = _points(spark, coords.tolist(), weights.tolist())
    found = {r.point_id: r.ball_weight for r in G.ball_sums(points, points, ["set_name"], radius, dim, cell_places=20).collect()}
    assert found == dict(enumerate((_gaps(coords) <= radius) @ weights))


def test_nearest_of_many_centers(spark):
    """The same rows as comparing all centers, also for ties between centers at one place."""
    rng = np.random.default_rng(4)
    points = _points(spark, rng.normal(0, 3, (2000, 2)).round(1).tolist())
    places = rng.normal(0, 3, (150, 2)).round(1).tolist()
    centers = spark.createDataFrame([("s", i, 1000 + i, x) for i, x in enumerate(places + places[:20])],
                                    "set_name string, rank int, point_id long, coords array<double>")
    many = G.nearest_of_many(points, centers, ["set_name"], 2)
    assert sorted(many.collect()) == sorted(G.nearest_center(points, centers, ["set_name"], 2).collect())


def _crowds_and_strays():
    """Four crowds in five dimensions, and strays far from them and from each other."""
    draw = np.random.default_rng(5)
    crowds = draw.normal(draw.uniform(-50, 50, (4, 1, 5)), 2.0, (4, 1000, 5)).reshape(-1, 5)
    return draw.permutation(np.concatenate([crowds, draw.uniform(-900, 900, (40, 5))]))


def test_search_compares_few_points(monkeypatch):
    """Guesses too small for the strays are not searched, and strays do not make whole crowds be compared."""
    coords, compared, searched = _crowds_and_strays(), [], []
    weights = np.ones(len(coords), dtype=np.int64)
    block, cover = KL.distance_block, KL.greedy_cover
    monkeypatch.setattr(KL, "distance_block", lambda a, b: compared.append(len(a) * len(b)) or block(a, b))
    monkeypatch.setattr(KL, "greedy_cover", lambda *args: searched.append(args[3]) or cover(*args))
    picks, after, first, last, guesses = KL.kcenter_outliers(coords, weights, 5, 10, 0.0)
    assert len(searched) <= 3 < guesses and last == first * 2 ** (guesses - 1)
    assert sum(compared) < len(coords) ** 2 / 10
    assert check_cover(coords, weights, list(zip(picks, after)), 5, last, 0.0) <= 10
    smaller, left = cover(coords, weights, 5, last / 2, 0.0)
    assert check_cover(coords, weights, list(zip(smaller, left)), 5, last / 2, 0.0) > 10


def test_large_cover_opens_few_points(spark, monkeypatch):
    """The first pick looks into the crowd around the heaviest ball only; elsewhere many balls weigh about the same."""
    rng, opened = np.random.default_rng(8), []
    coords = rng.uniform(0, 20, (3000, 2)).round(2)
    coords[:600] = rng.normal(10, 0.3, (600, 2)).round(3)
    coords = np.unique(coords, axis=0)
    weights = rng.integers(0, 3, len(coords))
    monkeypatch.setattr(CV, "LEAST_TILE", 64)
    monkeypatch.setattr(CV, "PART_POINTS", 16)
    look = CV._open
    monkeypatch.setattr(CV, "_open", lambda parts, dim: opened.append(sum(len(p) for _, p in parts.values())) or look(parts, dim))
    tiles = CV.Tiles(_points(spark, coords.tolist(), weights.tolist()), ["set_name"], 2)
    [(picks, after)] = KC.cover_picks(tiles, [(("s",), 2, 1.0, 3.0)])
    gaps, left = _gaps(coords), weights.copy()
    for (index, at), rest in zip(picks, after):
        assert index == np.argmax((gaps <= 1.0) @ left) and at == coords[index].tolist()
        left[gaps[index] <= 3.0] = 0
        assert rest == left.sum()
    assert len(picks) == 2 and 0 < sum(opened[:2]) * 16 < len(coords) / 4


def test_large_group_finds_the_same_centers(spark):
    coords = _crowds_and_strays()[::8].tolist()
    points = _points(spark, coords)
    found = [KC.solve(points, ["set_name"], 3, 2, 0.0, 5, local_limit=limit).orderBy("rank").collect()
             for limit in (KC.LOCAL_GROUP_LIMIT, 0)]
    assert found[0] == found[1]


def test_all_pairs_broadcast_no_blocks(spark, capsys):
    points = _points(spark, [[x] for x in STREET])
    pairs = G.all_pairs(points, ["set_name"], 1, block_rows=3)
    pairs.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_ba" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    found = {(r.id_a, r.id_b): r.distance for r in pairs.collect()}
    assert found == {(a, b): abs(x - y) for a, x in enumerate(STREET) for b, y in enumerate(STREET)}
