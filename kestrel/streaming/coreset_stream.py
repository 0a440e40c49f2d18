"""A k-center-with-outliers solution over pickups arriving as a stream, by merging coresets.

Coresets compose: the union of the coresets of two parts of the input is a coreset
of the whole, and a coreset of that union (farthest-first over the weighted points,
weights summed by nearest pick) is again one. Each micro-batch summarises its new
readings per bucket, merges them with the running coreset (at most ``L * (k + z + 1)``
weighted points) and solves round 2 on the result, so clustering costs the same however
long the stream has run. Only finding re-sent readings looks at earlier batches: it reads
the ids seen so far, and writes those of the batch.

Every coreset point carries its reach, a bound on how far the readings it stands for lie
from it. Distance to a center plus reach bounds the distance of those readings, which
gives a radius that holds for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators import coreset as CS
from kestrel.operators import geometry as G
from kestrel.operators import kcenter as KC
from kestrel.streaming import state
from kestrel.streaming.jobs import _run, _stream

DIM = 2
GROUP = ["set_name"]
BUCKET = [*GROUP, "bucket"]
SOLUTION = ("rank int, point_id bigint, lat double, lon double, weight bigint, final_radius double, n_guesses int, "
            "n_points bigint, radius double")
# Raises a sum of distances by more than its rounding error, so that it stays an upper bound.
_ROUNDING = 1 + 1e-12


def _bound(distance: str) -> Column:
    total = F.col(distance) + F.col("reach")
    return F.when(F.col("reach") > 0, total * _ROUNDING).otherwise(total)


def with_reach(picks: DataFrame, members: DataFrame) -> DataFrame:
    """``picks`` with the ``reach`` that covers the ``members`` they stand for, and all those stand for."""
    near = G.nearest_center(members, picks, BUCKET, DIM, keep=("reach",))
    reach = near.groupBy(*BUCKET, F.col("center_rank").alias("rank")).agg(F.max(_bound("distance")).alias("reach"))
    return picks.join(reach, [*BUCKET, "rank"]).select(*BUCKET, "rank", "point_id", "coords", "weight", "reach")


def guaranteed_radius(coreset: DataFrame, centers: DataFrame, z: int) -> DataFrame:
    """One row ``[radius, n_points]``: at most ``z`` readings lie farther than ``radius`` from every
    center; null when there are no more than ``z``."""
    near = G.nearest_center(coreset, centers, GROUP, DIM, keep=("reach", "weight")).withColumn("_b", _bound("distance"))
    # A coreset is bounded by its parameters, so one task can sort it.
    upto = F.sum("weight").over(Window.partitionBy(*GROUP).orderBy(F.col("_b").desc()))
    return near.withColumn("_upto", upto).agg(
        F.max(F.when(F.col("_upto") > z, F.col("_b"))).alias("radius"), F.sum("weight").alias("n_points"))


def run_streaming_coreset(spark: SparkSession, source: str, schema: T.StructType, work: str,
                          k: int = 10, z: int = 100, n_buckets: int = 16,
                          files_per_batch: int = 1) -> DataFrame:
    """Process the available pickups and return the current solution.

    Readings are cleaned as in the batch jobs: the earliest-received record of each
    ``point_id``, with both coordinates, counted once over the whole stream. Returns
    ``[rank, point_id, lat, lon, weight, final_radius, n_guesses, n_points, radius]``:
    ``n_points`` readings are summarised, and at most ``z`` of them lie farther than
    ``radius`` from every center (null when there are no more than ``z``).
    """
    KC.check_parameters(k, z, 2.0, n_buckets)
    m = k + z + 1
    seen_t, core_t, sol_t = f"{work}/seen", f"{work}/coreset", f"{work}/solution"

    def handle(batch: DataFrame, epoch: int) -> None:
        first = (batch.groupBy("point_id")
                 .agg(F.min(F.struct("received_at", "lat", "lon")).alias("_r"))
                 .select("point_id", "_r.lat", "_r.lon"))
        seen = state.all_previous(spark, seen_t, epoch)
        if seen is not None:
            first = first.join(seen, "point_id", "left_anti")
        first = first.persist()
        state.write(first.select("point_id"), seen_t, epoch)
        pts = G.with_buckets(
            first.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.lit("pickups").alias("set_name"), "point_id", F.array("lat", "lon").alias("coords"),
                    F.lit(0.0).alias("reach")), n_buckets)
        summary = CS.weighted_coreset(pts, GROUP, k, z, n_buckets, DIM).persist()
        fresh = with_reach(summary, pts)
        prev = state.previous(spark, core_t, epoch)
        union = (fresh if prev is None else fresh.unionByName(prev)).drop("rank").persist()
        picks = CS.farthest_first(union, BUCKET, m, DIM, weight_col="weight").drop("distance").persist()
        state.write(with_reach(picks, union), core_t, epoch)
        merged = state.latest(spark, core_t)
        sol = (CS.coreset_solve(merged, GROUP, k, z, DIM).where(F.col("rank").isNotNull())
               .join(merged.select("point_id", "coords", "weight"), "point_id"))
        centers = sol.select(F.lit("pickups").alias("set_name"), "rank", "point_id", "coords")
        out = sol.withColumn("_one", F.lit(1)).join(
            guaranteed_radius(merged, centers, z).withColumn("_one", F.lit(1)), "_one")
        state.write(out.select("rank", "point_id", F.get("coords", 0).alias("lat"), F.get("coords", 1).alias("lon"),
                               "weight", "final_radius", "n_guesses", "n_points", "radius"), sol_t, epoch)
        for cached in (picks, union, summary, first):
            cached.unpersist()

    _run(_stream(spark, source, schema, files_per_batch), work, handle, "coreset")
    current = state.latest(spark, sol_t)
    return spark.createDataFrame([], SOLUTION) if current is None else current
