"""Clustering jobs over the tables: costs computed again in NumPy, and what two jobs must agree on."""
import math

import numpy as np
import pytest

from kestrel.operators import geometry as G
from kestrel.operators import kcenter_local as KL
from kestrel.plans import pickups, vectors


def gaps(a, b):
    return np.sqrt(sum((a[:, None, j] - b[None, :, j]) ** 2 for j in range(a.shape[1])))


def cost(points, centers, z):
    """The (z + 1)-th largest distance to the nearest center."""
    nearest = np.sort(gaps(points, centers).min(axis=1))[::-1]
    return nearest[z] if len(nearest) > z else None


@pytest.fixture(scope="module")
def sets(spark, data_dir):
    """Valid vector points by set: ids in order and their coordinates."""
    rows = sorted((r.set_name, r.point_id, r.coords) for r in vectors.valid_points(spark, data_dir)[0].collect())
    names = sorted({r[0] for r in rows})
    return {s: (np.array([r[1] for r in rows if r[0] == s]), np.array([r[2] for r in rows if r[0] == s])) for s in names}


def test_all_pairs(spark):
    rng = np.random.default_rng(1)
    at = rng.normal(size=(60, 3))
    rows = [("a" if i % 3 else "b", i, p.tolist()) for i, p in enumerate(at)]
    points = spark.createDataFrame(rows, "set_name string, point_id long, coords array<double>")
    got = {(r.set_name, r.id_a, r.id_b): r.distance for r in G.all_pairs(points, ["set_name"], 3, block_rows=7).collect()}
    whole = gaps(at, at)
    assert got == {(s, i, j): whole[i, j] for s, i, _ in rows for t, j, _ in rows if s == t}
    assert G.all_pairs(points, ["set_name"], 3, block_rows=7).count() == len(got)


def test_closest_pair():
    rng = np.random.default_rng(2)
    for n in (1, 2, 5, 400):
        for points in (rng.normal(size=(n, 2)), np.round(rng.normal(size=(n, 1)), 1)):
            expected = min(gaps(points, points)[np.triu_indices(n, 1)], default=math.inf)
            assert KL.min_pair_distance(points) == expected


def test_distinct_places_are_estimated_within_a_twentieth(spark, data_dir, sets):
    rows = {r.set_name: r.n_distinct for r in vectors.approx_distinct_points(spark, data_dir).collect()}
    exact = {s: len(np.unique(points, axis=0)) for s, (_, points) in sets.items()}
    assert set(rows) == set(exact) and all(abs(rows[s] - n) <= math.ceil(n / 20) for s, n in exact.items())


def test_coreset_error(spark, data_dir, sets):
    coreset = vectors.weighted_coreset(spark, data_dir).collect()
    for row in vectors.coreset_error(spark, data_dir).collect():
        ids, points = sets[row.set_name]
        own = [r for r in coreset if r.set_name == row.set_name]
        worst = max(gaps(points[ids % 4 == b], points[np.isin(ids, [r.point_id for r in own if r.bucket == b])]).min(axis=1).max()
                    for b in {r.bucket for r in own})
        assert (row.n, row.coreset_size, row.max_distance) == (len(ids), len(own), worst)
        assert sum(r.weight for r in own) == len(ids)


def test_costs_of_solved_sets(spark, data_dir, sets):
    rows = vectors.coreset_kcenter_per_set(spark, data_dir).collect()
    assert {r.set_name for r in rows} == set(sets)
    for name, (ids, points) in sets.items():
        own = [r for r in rows if r.set_name == name]
        assert {r.objective for r in own} == {cost(points, points[np.isin(ids, [r.point_id for r in own])], 10)}


def test_radius_sweep_agrees_with_the_single_search(spark, data_dir):
    single = vectors.kcenter_outliers(spark, data_dir).collect()
    sweep = vectors.kcenter_radius_sweep(spark, data_dir).collect()
    assert sorted((r.k, r.n_centers <= r.k) for r in sweep) == sorted((k, True) for k in range(1, 9) for _ in {r.set_name for r in single})
    for r in sweep:
        if r.k == 5:
            own = [s for s in single if s.set_name == r.set_name]
            assert (r.n_centers, r.final_radius) == (len(own), own[0].final_radius)


def test_pickup_jobs_agree(spark, data_dir):
    report = pickups.coreset_kcenter_report(spark, data_dir).first()
    points = {r.point_id: (r.lat, r.lon) for r in pickups.clean_pickup_points(spark, data_dir).collect()}
    hotspots = sorted((r["rank"], r.lat, r.lon) for r in pickups.pickup_hotspots(spark, data_dir).collect())
    rows = {r.point_id: r for r in pickups.pickup_assignments(spark, data_dir).collect()}
    far = gaps(np.array([points[i] for i in rows]), np.array([h[1:] for h in hotspots]))
    assert set(rows) == set(points)
    assert [(r.center_rank, r.distance) for r in rows.values()] == list(zip(far.argmin(axis=1), far.min(axis=1)))
    ranked = sorted((-r.distance, i) for i, r in rows.items())
    outliers = pickups.pickup_outliers(spark, data_dir).orderBy("position").collect()
    assert [(-r.distance, r.point_id) for r in outliers] == ranked[:100] and -ranked[100][0] == report.objective
    found = (report.n_centers, report.final_radius, report.objective)
    for sweep, column, value in ((pickups.outlier_budget_sweep, "z", 100), (pickups.bucket_count_sweep, "l", 16)):
        assert [(r.n_centers, r.final_radius, r.objective) for r in sweep(spark, data_dir).where(f"{column} = {value}").collect()] == [found]
