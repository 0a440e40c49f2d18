"""Pickup hotspot jobs: clean the received records, cluster them with the two-round coreset
method, and assign, size and score the hotspots.

Clean pickups are treated as plane points ``[lat, lon]``; ``point_id`` orders them.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import next_month, utc_hour, utc_month
from kestrel.operators import coreset as CS
from kestrel.operators import cover as CV
from kestrel.operators import geometry as G
from kestrel.operators import kcenter as KC
from kestrel.session import scratch_table_dir
from kestrel.sources import points as P
from kestrel.sources import store
from kestrel.sources import tables as T

DIM = 2
GROUP = ["set_name"]
# A fixed set of reference centers, rank 0 to 4, as [lat, lon].
REFERENCE_CENTERS = [[47.30, 8.40], [47.36, 8.55], [47.40, 8.51], [47.45, 8.65], [47.52, 8.45]]
# Hotspot search parameters: centers, outlier budget, buckets.
HOTSPOT_K, HOTSPOT_Z, HOTSPOT_L = 10, 100, 16


def clean_pickup_points(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The clean point set, written to a table and read back."""
    path = target or scratch_table_dir(spark, "clean_pickups")
    return store.write_table(P.clean_pickups(T.pickup_points(spark, folder)), path)


def pickup_points_quality(spark: SparkSession, folder: str) -> DataFrame:
    return P.pickup_quality(T.pickup_points(spark, folder))


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return P.pickup_point_set(P.clean_pickups(T.pickup_points(spark, folder)))


def nearest_center(spark: SparkSession, folder: str) -> DataFrame:
    return G.nearest_fixed_center(_points(spark, folder), REFERENCE_CENTERS)


def uncovered_points(spark: SparkSession, folder: str, radius: float = 0.02) -> DataFrame:
    clean = P.clean_pickups(T.pickup_points(spark, folder))
    pts = P.pickup_point_set(clean)
    far = G.uncovered_by_fixed(pts, REFERENCE_CENTERS, radius)
    return far.select("point_id", F.get("coords", F.lit(0)).alias("lat"), F.get("coords", F.lit(1)).alias("lon"))


def new_station_sites(spark: SparkSession, folder: str, sites: int = 5, reach: float = 0.02,
                      target: str | None = None) -> DataFrame:
    """Up to ``sites`` pickups where a new station would serve the most pickups not served yet.

    A station serves the pickups within ``reach``; those of ``REFERENCE_CENTERS`` exist. Returns
    ``[position, point_id, lat, lon, n_gained, n_served]``. The number of pickups that the
    existing stations serve is logged and written to ``<target>/served``.
    """
    clean = clean_pickup_points(spark, folder)
    pts = P.pickup_point_set(clean)
    open_ = G.uncovered_by_fixed(pts, REFERENCE_CENTERS, reach).select("point_id", F.lit(1).cast("long").alias("weight"))
    pts = pts.join(open_, "point_id", "left").fillna({"weight": 0})
    served = pts.agg(F.count_if(F.col("weight") == 0).alias("n_served"), F.sum("weight").alias("n_open"))
    base = target or scratch_table_dir(spark, "station_sites")
    store.write_report(served, f"{base}/served")
    before = spark.read.parquet(f"{base}/served").first()
    # Pickups at one place act as the earliest one with their summed weight.
    places = store.write_table(G.collapse_duplicates(pts, GROUP).withColumnRenamed("total_weight", "weight"), f"{base}/places")
    key = ("pickups",)
    [(picks, after)] = KC.cover_picks(CV.Tiles(places, GROUP, DIM), [(key, sites, reach, reach)]) if before.n_open else [([], [])]
    total, rows, left = before.n_served + (before.n_open or 0), [], before.n_open
    for i, ((point_id, coords), rest) in enumerate(zip(picks, after)):
        rows.append((i + 1, point_id, *coords, left - rest, total - rest))
        left = rest
    return spark.createDataFrame(rows, "position int, point_id long, lat double, lon double, n_gained long, n_served long")


def kcenter_objective(spark: SparkSession, folder: str, z: int = 100) -> DataFrame:
    d = G.nearest_fixed_center(_points(spark, folder), REFERENCE_CENTERS)
    return KC.objective_from_distances(d, [], z)


def kcenter_objective_drop_ties(spark: SparkSession, folder: str, z: int = 100) -> DataFrame:
    d = G.nearest_fixed_center(_points(spark, folder), REFERENCE_CENTERS)
    return KC.objective_from_distances(d, [], z, drop_ties=True)


def approx_distance_quantiles(spark: SparkSession, folder: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                              accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile estimates of the nearest-center distance; each estimate is
    one of the distances, within ``1 / accuracy`` of ``n`` in rank."""
    d = G.nearest_fixed_center(_points(spark, folder), REFERENCE_CENTERS)
    est = d.agg(F.percentile_approx("distance", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "distance")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"), "distance"
    )


@dataclass
class HotspotRun:
    """A coreset clustering of pickups and its phase timings in seconds."""
    points: DataFrame
    coreset: DataFrame
    solution: DataFrame
    report: DataFrame
    timings: dict = field(default_factory=dict)


def hotspot_run(points: DataFrame, group: list[str], k: int, z: int, n_buckets: int,
                persist: bool = True, dim: int = DIM) -> HotspotRun:
    """Cluster each group of points by the coreset method and score it over all its points.

    The report has one row per group: ``n, k, z, n_buckets, n_centers, initial_radius,
    final_radius, n_guesses, objective``. Timings cover load, round 1, round 2 and the
    objective separately when ``persist`` materializes each phase.
    """
    KC.check_parameters(k, z, 2.0, n_buckets)
    timings = {}
    t0 = time.time()
    pts = G.with_unit_weights(points)
    if persist:
        pts = pts.persist()
        pts.count()
    timings["load"] = time.time() - t0
    t0 = time.time()
    # Written once: the solver reads the coreset several times.
    coreset = store.write_table(CS.weighted_coreset(pts, group, k, z, n_buckets, dim),
                                scratch_table_dir(points.sparkSession, "coreset"))
    timings["round1"] = time.time() - t0
    t0 = time.time()
    sol = CS.coreset_solve(coreset, group, k, z, dim)
    if persist:
        sol = sol.persist()
        sol.count()
    timings["round2"] = time.time() - t0
    t0 = time.time()
    centers = sol.where(F.col("rank").isNotNull())
    cen = centers.join(pts.select(*group, "point_id", "coords"), [*group, "point_id"]).select(
        *group, "rank", "point_id", "coords")
    obj = KC.objective(pts, cen, group, z, dim)
    buckets = G.with_buckets(pts, n_buckets).groupBy(*group).agg(
        F.countDistinct("bucket").cast("int").alias("n_buckets"))
    summary = sol.groupBy(*group).agg(
        F.count("rank").cast("int").alias("n_centers"),
        F.first("initial_radius").alias("initial_radius"),
        F.first("final_radius").alias("final_radius"),
        F.first("n_guesses").cast("int").alias("n_guesses"),
    )
    report = (
        obj.join(buckets, group).join(summary, group)
        .select(*group, "n", F.lit(int(k)).alias("k"), F.lit(int(z)).alias("z"), "n_buckets", "n_centers",
                "initial_radius", "final_radius", "n_guesses", "objective")
    )
    if persist:
        report = report.persist()
        report.count()
    timings["objective"] = time.time() - t0
    return HotspotRun(pts, coreset, sol, report, timings)


def finish(run: HotspotRun, target: str) -> DataFrame:
    """Write a run's report to ``<target>/report`` and the seconds of its phases to
    ``<target>/phase_seconds``, and release what it cached."""
    report = store.write_table(run.report, f"{target}/report")
    store.write_report(phase_seconds(run), f"{target}/phase_seconds")
    for cached in (run.report, run.solution, run.points):
        cached.unpersist()
    return report


def coreset_kcenter_report_run(spark: SparkSession, folder: str, k: int = HOTSPOT_K, z: int = HOTSPOT_Z,
                               n_buckets: int = HOTSPOT_L) -> HotspotRun:
    KC.check_parameters(k, z, 2.0, n_buckets)
    return hotspot_run(_points(spark, folder), GROUP, k, z, n_buckets)


def coreset_kcenter_report(spark: SparkSession, folder: str, k: int = HOTSPOT_K, z: int = HOTSPOT_Z,
                           n_buckets: int = HOTSPOT_L, target: str | None = None) -> DataFrame:
    """One row: the hotspot clustering of all clean pickups and its cost (see :func:`finish`)."""
    run = coreset_kcenter_report_run(spark, folder, k, z, n_buckets)
    return finish(run, target or scratch_table_dir(spark, "hotspot_report")).drop("set_name")


def _hotspots(clean: DataFrame) -> DataFrame:
    run = hotspot_run(P.pickup_point_set(clean), GROUP, HOTSPOT_K, HOTSPOT_Z, HOTSPOT_L, persist=False)
    return (
        run.solution.where(F.col("rank").isNotNull())
        .join(clean, "point_id")
        .select("rank", "point_id", "lat", "lon")
    )


def pickup_hotspots(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The hotspot centers with their coordinates, written to a table for assignment jobs."""
    path = target or scratch_table_dir(spark, "pickup_hotspots")
    return store.write_table(_hotspots(clean_pickup_points(spark, folder)), path)


def _clean_and_hotspots(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The clean pickups, cleaned once, and their hotspots."""
    clean = clean_pickup_points(spark, folder)
    return clean, store.write_table(_hotspots(clean), scratch_table_dir(spark, "pickup_hotspots"))


def _assign(points: DataFrame, hotspots: DataFrame) -> DataFrame:
    centers = hotspots.select(F.lit("pickups").alias("set_name"), "rank", "point_id",
                              F.array("lat", "lon").alias("coords"))
    return G.nearest_center(points, centers, GROUP, DIM).select("point_id", "center_rank", "distance")


def pickup_assignments(spark: SparkSession, folder: str) -> DataFrame:
    clean, hot = _clean_and_hotspots(spark, folder)
    return _assign(P.pickup_point_set(clean), hot)


def pickup_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    clean, hot = _clean_and_hotspots(spark, folder)
    assigned = _assign(P.pickup_point_set(clean), hot)
    sizes = assigned.groupBy(F.col("center_rank").alias("rank")).agg(
        F.count(F.lit(1)).alias("n_points"), F.max("distance").alias("max_distance"))
    return hot.select("rank").join(sizes, "rank", "left").select(
        "rank", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"), "max_distance")


def pickup_hotspots_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """``[rank, hour, n_points]``: pickups nearest to each hotspot per UTC hour of the day, zeros included."""
    clean, hot = _clean_and_hotspots(spark, folder)
    clean = clean.select(
        F.lit("pickups").alias("set_name"), "point_id", F.array("lat", "lon").alias("coords"),
        utc_hour(F.col("pickup_ts")).alias("hour"))
    centers = hot.select(F.lit("pickups").alias("set_name"), "rank", "point_id", F.array("lat", "lon").alias("coords"))
    counts = (G.nearest_center(clean, centers, GROUP, DIM, keep=("hour",))
              .groupBy(F.col("center_rank").alias("rank"), "hour").agg(F.count(F.lit(1)).alias("n_points")))
    hours = hot.select("rank", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.join(counts, ["rank", "hour"], "left").select(
        "rank", "hour", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))


def pickup_outliers(spark: SparkSession, folder: str, z: int = HOTSPOT_Z) -> DataFrame:
    """The ``z`` pickups farthest from every hotspot, by a bounded top-k."""
    clean, hot = _clean_and_hotspots(spark, folder)
    assigned = _assign(P.pickup_point_set(clean), hot)
    order = [F.col("distance").desc(), F.col("point_id").asc()]
    top = assigned.orderBy(*order).limit(z)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "point_id", "distance")


def _monthly_run(spark: SparkSession, folder: str) -> HotspotRun:
    clean = P.clean_pickups(T.pickup_points(spark, folder))
    pts = store.write_table(
        clean.select(utc_month(F.col("pickup_ts")).alias("month"), "point_id", F.array("lat", "lon").alias("coords")),
        scratch_table_dir(spark, "monthly_points"))
    return hotspot_run(pts, ["month"], HOTSPOT_K, HOTSPOT_Z, HOTSPOT_L, persist=False)


def _monthly_centers(run: HotspotRun) -> DataFrame:
    return (run.solution.where(F.col("rank").isNotNull()).select("month", "rank", "point_id")
            .join(run.coreset.select("month", "point_id", "coords"), ["month", "point_id"]))


def monthly_hotspot_places(spark: SparkSession, folder: str) -> DataFrame:
    """``[month, rank, point_id, coords, objective]``: where each month's hotspots lie, and what they cost."""
    run = _monthly_run(spark, folder)
    return _monthly_centers(run).join(run.report.select("month", "objective"), "month")


def hotspot_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """``[month, n_points, own_objective, carried_objective]``: the cost of each month's pickups with
    the month's own hotspots and with those of the calendar month before, where it has any."""
    run = _monthly_run(spark, folder)
    carried = _monthly_centers(run).withColumn("month", next_month(F.col("month")))
    cost = KC.objective(run.points, carried, ["month"], HOTSPOT_Z, DIM)
    return cost.join(run.report.select("month", F.col("objective").alias("own_objective")), "month").select(
        "month", F.col("n").alias("n_points"), "own_objective", F.col("objective").alias("carried_objective"))


def monthly_pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The hotspot clustering per UTC calendar month, every month solved on its own."""
    run = _monthly_run(spark, folder)
    centers = run.solution.where(F.col("rank").isNotNull())
    return centers.join(run.report.select("month", "objective"), "month", "left").select(
        "month", "rank", "point_id", "final_radius", "objective")


def outlier_budget_sweep(spark: SparkSession, folder: str, zs: tuple[int, ...] = (0, 10, 100, 1000),
                         k: int = HOTSPOT_K, n_buckets: int = HOTSPOT_L) -> DataFrame:
    """Cost of the hotspot clustering for each outlier budget, each with its own coreset."""
    pts = store.write_table(_points(spark, folder), scratch_table_dir(spark, "sweep_points"))
    out = None
    for z in zs:
        run = hotspot_run(pts, GROUP, k, z, n_buckets, persist=False)
        part = run.report.select(F.lit(int(z)).alias("z"), "n_centers", "final_radius", "objective")
        out = part if out is None else out.unionByName(part)
    return out


def bucket_count_sweep(spark: SparkSession, folder: str, ls: tuple[int, ...] = (1, 4, 16, 64),
                       k: int = HOTSPOT_K, z: int = HOTSPOT_Z) -> DataFrame:
    """Coreset size, centers, radius and cost of the hotspot clustering for each ``L``."""
    pts = store.write_table(_points(spark, folder), scratch_table_dir(spark, "sweep_points"))
    out = None
    for n_buckets in ls:
        run = hotspot_run(pts, GROUP, k, z, n_buckets, persist=False)
        size = run.coreset.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("long").alias("coreset_size"))
        part = run.report.join(size, GROUP).select(
            F.lit(int(n_buckets)).alias("l"), "coreset_size", "n_centers", "final_radius", "objective")
        out = part if out is None else out.unionByName(part)
    return out


def phase_seconds(run: HotspotRun) -> DataFrame:
    """The seconds that each phase of a run took, as one row."""
    spark = run.points.sparkSession
    t = run.timings
    return spark.createDataFrame([(t.get("load"), t.get("round1"), t.get("round2"), t.get("objective"))],
                                 "load double, round1 double, round2 double, objective double")
