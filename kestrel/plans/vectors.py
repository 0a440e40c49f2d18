"""Jobs over the typed weighted vector point sets.

Every job starts from the valid points of each set (see
:func:`kestrel.sources.points.valid_vector_points`) and keeps the sets apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.distance import max_dim, normalized_coords
from kestrel.operators import coreset as CS
from kestrel.operators import geometry as G
from kestrel.operators import kcenter as KC
from kestrel.sources import points as P
from kestrel.sources import tables as T

SET = ["set_name"]


def valid_points(spark: SparkSession, folder: str) -> tuple[DataFrame, int]:
    """The valid points and the largest dimension among them."""
    valid = P.valid_vector_points(T.vector_points(spark, folder))
    return valid, max_dim(valid)


def vector_points_quality(spark: SparkSession, folder: str) -> DataFrame:
    return P.vector_quality(T.vector_points(spark, folder))


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point's distance to its set's first point."""
    valid, dim = valid_points(spark, folder)
    return G.distance_to_anchor(valid, SET, dim)


def bucket_points(spark: SparkSession, folder: str, n_buckets: int = 8) -> DataFrame:
    valid, _ = valid_points(spark, folder)
    return G.with_buckets(valid, n_buckets).select("set_name", "point_id", "bucket")


def collapse_duplicate_points(spark: SparkSession, folder: str) -> DataFrame:
    valid, _ = valid_points(spark, folder)
    return G.collapse_duplicates(valid, SET, "weight")


def approx_distinct_points(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct locations per set, merged map-side."""
    valid, _ = valid_points(spark, folder)
    return valid.groupBy("set_name").agg(
        F.approx_count_distinct(F.xxhash64(normalized_coords(F.col("coords"))), rsd).cast("long").alias("n_distinct")
    )


def pairwise_distances_within_radius(spark: SparkSession, folder: str, radius: float = 0.01) -> DataFrame:
    valid, dim = valid_points(spark, folder)
    return G.pairs_within(valid, SET, radius, dim)


def ball_weights(spark: SparkSession, folder: str, radius: float = 0.05) -> DataFrame:
    valid, dim = valid_points(spark, folder)
    return G.ball_weights(valid, valid, SET, radius, dim)


def heaviest_ball(spark: SparkSession, folder: str, radius: float = 0.05) -> DataFrame:
    valid, dim = valid_points(spark, folder)
    return G.heaviest(G.ball_weights(valid, valid, SET, radius, dim), SET)


def initial_radius(spark: SparkSession, folder: str, k: int = 5, z: int = 10) -> DataFrame:
    valid, dim = valid_points(spark, folder)
    return KC.initial_radius(valid, SET, k, z, dim)


def farthest_first(spark: SparkSession, folder: str, m: int = 8) -> DataFrame:
    valid, dim = valid_points(spark, folder)
    return CS.farthest_first(valid, SET, m, dim).select("set_name", "rank", "point_id", "distance")


def center_weights(spark: SparkSession, folder: str, m: int = 8) -> DataFrame:
    """Farthest-first picks as centers, with the number of set points nearest to each."""
    valid, dim = valid_points(spark, folder)
    centers = CS.farthest_first(valid, SET, m, dim).select("set_name", "rank", "point_id", "coords")
    return CS.center_weights(valid, centers, SET, dim)


def weighted_coreset(spark: SparkSession, folder: str, k: int = 5, z: int = 10, n_buckets: int = 4) -> DataFrame:
    KC.check_parameters(k, z, 0.0, n_buckets)
    valid, dim = valid_points(spark, folder)
    return CS.weighted_coreset(valid, SET, k, z, n_buckets, dim).select(
        "set_name", "bucket", "rank", "point_id", "weight"
    )


def coreset_error(spark: SparkSession, folder: str, k: int = 5, z: int = 10, n_buckets: int = 4) -> DataFrame:
    KC.check_parameters(k, z, 0.0, n_buckets)
    valid, dim = valid_points(spark, folder)
    coreset = CS.weighted_coreset(valid, SET, k, z, n_buckets, dim)
    return CS.coreset_error(G.with_buckets(valid, n_buckets), coreset, SET, dim).select(
        "set_name", "n", "coreset_size", "max_distance"
    )


def greedy_cover(spark: SparkSession, folder: str, k: int = 5, r: float = 0.5, alpha: float = 0.0) -> DataFrame:
    KC.check_parameters(k, 0, alpha)
    valid, dim = valid_points(spark, folder)
    return KC.greedy_cover(valid, SET, k, r, alpha, dim)


def _centers(solution: DataFrame) -> DataFrame:
    return solution.where(F.col("rank").isNotNull())


def kcenter_outliers(spark: SparkSession, folder: str, k: int = 5, z: int = 10, alpha: float = 0.0) -> DataFrame:
    """Weighted k-center with ``z`` weight of outliers per set, delivered weights."""
    KC.check_parameters(k, z, alpha)
    valid, dim = valid_points(spark, folder)
    sol = KC.solve(valid, SET, k, z, alpha, dim)
    return _centers(sol).select("set_name", "rank", "point_id", "initial_radius", "final_radius", "n_guesses")


def kcenter_per_set(spark: SparkSession, folder: str) -> DataFrame:
    return kcenter_outliers(spark, folder)


def _unit(valid: DataFrame) -> DataFrame:
    return G.with_unit_weights(valid.drop("weight"))


def coreset_kcenter(spark: SparkSession, folder: str, k: int = 5, z: int = 10, n_buckets: int = 4) -> DataFrame:
    """Two-round k-center with outliers per set; every point counts 1."""
    KC.check_parameters(k, z, 2.0, n_buckets)
    valid, dim = valid_points(spark, folder)
    _, sol = CS.coreset_kcenter(_unit(valid), SET, k, z, n_buckets, dim)
    return _centers(sol).select("set_name", "rank", "point_id", "initial_radius", "final_radius", "n_guesses")


def _with_coords(centers: DataFrame, points: DataFrame, group: list[str]) -> DataFrame:
    return centers.join(points.select(*SET, "point_id", "coords"), [*SET, "point_id"]).select(
        *group, "rank", "point_id", "coords"
    )


def coreset_kcenter_per_set(spark: SparkSession, folder: str, k: int = 5, z: int = 10,
                            n_buckets: int = 4) -> DataFrame:
    """The coreset solution of every set, scored over all of the set's valid points."""
    KC.check_parameters(k, z, 2.0, n_buckets)
    valid, dim = valid_points(spark, folder)
    _, sol = CS.coreset_kcenter(_unit(valid), SET, k, z, n_buckets, dim)
    centers = _centers(sol)
    obj = KC.objective(valid, _with_coords(centers, valid, SET), SET, z, dim)
    return centers.join(obj, SET, "left").select(
        "set_name", "rank", "point_id", "final_radius", "n_guesses", "objective"
    )


def kcenter_radius_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = tuple(range(1, 9)),
                         z: int = 10, alpha: float = 0.0) -> DataFrame:
    """Radius and cost per set for every ``k`` in ``ks``, each solved from scratch.

    All ``(set, k)`` problems run together as groups of one solve.
    """
    for k in ks:
        KC.check_parameters(k, z, alpha)
    valid, dim = valid_points(spark, folder)
    per_k = (valid.withColumn("k", F.explode(F.array(*[F.lit(int(k)) for k in ks])))
             .withColumn("_k", F.col("k")))
    group = ["set_name", "k"]
    sol = KC.solve(per_k, group, max(ks), z, alpha, dim)
    centers = _centers(sol)
    summary = sol.groupBy(*group).agg(
        F.count("rank").cast("int").alias("n_centers"), F.first("final_radius").alias("final_radius")
    )
    pts = per_k.select(*group, "point_id", "coords")
    cen = centers.join(pts, [*group, "point_id"]).select(*group, "rank", "point_id", "coords")
    obj = KC.objective(pts, cen, group, z, dim)
    return summary.join(obj, group, "left").select("set_name", "k", "n_centers", "final_radius", "objective")
