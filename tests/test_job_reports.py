"""What jobs write beside their result, and laws and error bounds of jobs without one exact answer."""
import pytest
from pyspark.sql import functions as F

from kestrel.plans import customers, pickups, retail, vectors
from kestrel.sources import tables as T


def test_popularity_report_counts(spark, data_dir, tmp_path):
    retail.popularity_report(spark, data_dir, country="all", target=str(tmp_path))
    counts = spark.read.parquet(f"{tmp_path}/counts").collect()[0]
    assert counts.n_rows == T.invoice_lines(spark, data_dir).count()
    assert counts.n_pairs == retail.product_customer_pairs(spark, data_dir).count()


def test_feed_report_keeps_rejects_and_counts(spark, data_dir, tmp_path):
    retail.popularity_report_from_feed(spark, data_dir, target=str(tmp_path))
    rejects = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rejects.count() == retail.retail_feed_rejects(spark, data_dir).count() > 0
    assert spark.read.parquet(f"{tmp_path}/counts").collect()[0].n_lines > rejects.count()


def test_pairs_merge_day_by_day(spark, data_dir, tmp_path):
    """Load days merged one at a time, out of order and again give the table of one catch-up."""
    lines = T.invoice_lines(spark, data_dir)
    day = F.to_date("loaded_at")
    days = [r[0] for r in lines.select(day).distinct().orderBy(day).limit(3).collect()]
    for d in (days[1], days[0], days[2], days[0]):
        table = retail.merge_pair_days(lines.where(day == d), f"{tmp_path}/daily")
    once = retail.merge_pair_days(lines.where(day.isin(days)), f"{tmp_path}/once")
    daily, once = (sorted(map(tuple, retail.pairs_table(t).collect())) for t in (table, once))
    assert daily == once and daily


def test_hotspot_report_and_phases(spark, data_dir, tmp_path):
    row = pickups.coreset_kcenter_report(spark, data_dir, target=str(tmp_path)).collect()[0]
    assert row.n == pickups.clean_pickup_points(spark, data_dir).count()
    assert 1 <= row.n_centers <= row.k and 0 < row.objective <= 11 * row.final_radius
    phases = spark.read.parquet(f"{tmp_path}/phase_seconds").collect()[0]
    assert all(phases[c] >= 0 for c in ("load", "round1", "round2", "objective"))


def test_approximate_quantiles_are_near_in_rank(spark, data_dir):
    distances = sorted(r.distance for r in pickups.nearest_center(spark, data_dir).collect())
    for row in pickups.approx_distance_quantiles(spark, data_dir).collect():
        below = sum(d < row.distance for d in distances)
        upto = sum(d <= row.distance for d in distances)
        slack = len(distances) / 10000 + 1
        assert below - slack <= row.q * len(distances) <= upto + slack


def test_approximate_popularity_is_near(spark, data_dir):
    exact = {r.product_id: r.popularity for r in retail.product_popularity(spark, data_dir).collect()}
    rows = retail.approx_product_popularity(spark, data_dir).collect()
    assert {r[0] for r in rows} == set(exact)
    assert sum(r[1] for r in rows) == pytest.approx(sum(exact.values()), rel=0.05)


def test_customer_segments_follow_their_centers(spark, data_dir, tmp_path):
    rows = customers.customer_segments(spark, data_dir, target=str(tmp_path)).collect()
    lines = retail.filter_purchases(spark, data_dir).where("customer_id is not null")
    bought = lines.groupBy("customer_id").agg(F.countDistinct("transaction_id"), F.countDistinct("product_id"))
    assert {tuple(r)[:3] for r in rows} == {tuple(r) for r in bought.collect()} and len(rows) > 20
    centers = {r.rank: r.coords for r in spark.read.parquet(f"{tmp_path}/centers").collect()}
    assert sorted(centers) == list(range(len(centers))) and 1 <= len(centers) <= 5
    for r in rows:
        far = {rank: ((r.n_invoices - c[0]) ** 2 + (r.n_products - c[1]) ** 2) ** 0.5 for rank, c in centers.items()}
        assert r.distance == min(far.values())
        assert r.segment is None or r.segment == min(rank for rank in far if far[rank] == r.distance)
    farthest = sorted(rows, key=lambda r: (-r.distance, r.customer_id))[:20]
    assert {r.customer_id for r in rows if r.segment is None} == {r.customer_id for r in farthest}


def test_hotspot_hours_sum_to_all_pickups(spark, data_dir):
    rows = pickups.pickup_hotspots_by_hour(spark, data_dir).collect()
    sizes = {r["rank"]: r.n_points for r in pickups.pickup_cluster_sizes(spark, data_dir).collect()}
    assert {(r["rank"], r.hour) for r in rows} == {(rank, hour) for rank in sizes for hour in range(24)}
    assert sizes == {rank: sum(r.n_points for r in rows if r["rank"] == rank) for rank in sizes}


def test_carried_hotspots_cost(spark, data_dir):
    monthly = pickups.monthly_pickup_hotspots(spark, data_dir).collect()
    clean = {r.point_id: r for r in pickups.clean_pickup_points(spark, data_dir).collect()}
    rows = {r.month: r for r in pickups.hotspot_carryover(spark, data_dir).collect()}
    own = {r.month: r.objective for r in monthly}
    months = sorted(own)
    assert sorted(rows) == months[1:]
    for before, month in zip(months, months[1:]):
        centers = [clean[r.point_id] for r in monthly if r.month == before]
        costs = sorted((min(((p.lat - c.lat) ** 2 + (p.lon - c.lon) ** 2) ** 0.5 for c in centers)
                        for p in clean.values() if p.pickup_ts.strftime("%Y-%m") == month), reverse=True)
        assert (rows[month].n_points, rows[month].own_objective) == (len(costs), own[month])
        assert rows[month].carried_objective == pytest.approx(costs[100], abs=1e-12)
