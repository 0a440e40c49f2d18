"""Farthest-first traversal, center weights and the two-round coreset clustering.

Round 1 (after Ceccarello, Pietracaprina and Pucci, PVLDB 2019) cuts each point set
into ``L`` buckets by ``point_id mod L``, picks ``m = k + z + 1`` well-spread points
per bucket by farthest-first traversal (Gonzalez, 1985) and weights each pick by the
bucket points nearest to it. Round 2 solves weighted k-center with outliers on the
union of the picks, at ``alpha = 2``, in ``(bucket, rank)`` order.

Farthest-first runs one of two exact ways per group, chosen by its size:

* up to ``FFT_LOCAL_LIMIT`` distinct places, one ``applyInPandas`` task runs it with NumPy in
  ``O(n * m)`` time and ``O(n)`` memory;
* above it, a few Spark jobs of many picks each: every point keeps its distance to the
  nearest pick so far. A job updates it and returns the farthest few thousand points, and for
  each of about a thousand cells a bound on the distances of the rest. The driver goes on
  picking while the farthest of them lies beyond all those bounds. The state is cached and
  checkpointed every few jobs, so the plan does not grow and a lost executor only
  recomputes from the last checkpoint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import literal_frame
from kestrel.functions.distance import coord
from kestrel.operators import geometry as G
from kestrel.operators import kcenter as KC
from kestrel.operators import kcenter_local as KL
from kestrel.session import checkpoint_dir, scratch_table_dir
from kestrel.sources.store import write_table

cloudpickle.register_pickle_by_value(KL)

# Largest group one task traverses in memory; larger groups run as Spark rounds.
FFT_LOCAL_LIMIT = 100_000
# Largest coreset one task solves in round 2; the coreset size is bounded by L * m.
CORESET_LOCAL_LIMIT = 20_000
# Farthest points of a group that the driver gets to choose from: so many of each of its parts.
CANDIDATE_PARTS, PART_CANDIDATES = 16, 1000
_CHECKPOINT_EVERY = 8


def _pick_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(group_fields + [
        T.StructField("rank", T.IntegerType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("coords", T.ArrayType(T.DoubleType())),
        T.StructField("distance", T.DoubleType()),
        T.StructField("weight", T.LongType()),
    ])


def _fft_local(group: list[str], m: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order", kind="stable")
        pts = np.array(pdf["coords"].tolist(), dtype=np.float64)
        picks, dists, nearest = KL.farthest_first(pts, m)
        counts = np.bincount(nearest, weights=pdf["_w"].to_numpy(dtype=np.float64), minlength=len(picks))
        ids = pdf["point_id"].to_numpy()
        keys = {g: pdf[g].iloc[0] for g in group}
        return pd.DataFrame([
            {**keys, "rank": i, "point_id": int(ids[p]), "coords": pts[p].tolist(),
             "distance": dists[i], "weight": int(round(counts[i]))}
            for i, p in enumerate(picks)
        ])
    return run


class _Traversal:
    """The traversal of one large group, as far as its summary lets the driver go on.

    A summary has the farthest points of the group, and for every cell its box and a bound on
    the distances of its other points. A new pick lowers that bound to the distance of the
    box's farthest corner.
    """

    def __init__(self, first, m: int, dim: int):
        coords = list(first["coords"])
        self.picks = [(int(first["point_id"]), coords + [0.0] * (dim - len(coords)), None)]
        self.m, self.done = m, m == 1

    def go_on(self, farthest: pd.DataFrame, cells: pd.DataFrame) -> int:
        """Adds the picks that are certain to be the farthest points; returns how many."""
        full = farthest.groupby("_part")["_md"].agg(["size", "min"])
        bound = full["min"][full["size"] == PART_CANDIDATES].max()  # of all points left out; none are, if not a number
        rest = np.minimum(cells["_md"].to_numpy(), -np.inf if np.isnan(bound) else bound)
        low, high = np.stack(cells["_low"]), np.stack(cells["_high"])
        points, distance = np.stack(farthest["coords"]), farthest["_md"].to_numpy().copy()
        order, ids = farthest["_order"].to_numpy(), farthest["point_id"].to_numpy()
        new = 0
        while len(self.picks) < self.m:
            best = np.lexsort((order, -distance))[0]
            # The first one is the farthest of all points. Later ones must lie farther than any point left out.
            if distance[best] <= (rest.max() if new else 0):
                break
            x = points[best]
            self.picks.append((int(ids[best]), x.tolist(), float(distance[best])))
            new += 1
            distance = np.minimum(distance, KL.distances_to(points, x))
            corner = np.where(np.abs(low - x) > np.abs(high - x), low, high)
            rest = np.minimum(rest, KL.distances_to(corner, x) * (1 + KL.MARGIN))
        self.done = not new or len(self.picks) == self.m
        return new


def _nearer(newest: dict[int, tuple[int, np.ndarray]], dim: int):
    """Updates each point's nearest pick with its group's newest picks, given with the rank of the first."""
    def run(batches):
        for batch in batches:
            points = batch.column("coords").flatten().to_numpy().reshape(-1, dim)
            group = batch.column("_g").to_numpy()
            distance, nearest = (batch.column(c).to_numpy().copy() for c in ("_md", "_nr"))
            for g, (rank, picks) in newest.items():
                rows = np.flatnonzero(group == g)
                for i, x in enumerate(picks if len(rows) else []):
                    d = KL.distances_to(points[rows], x)
                    closer = d < distance[rows]  # ties stay with the earliest pick
                    distance[rows[closer]] = d[closer]
                    nearest[rows[closer]] = rank + i
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(distance), pa.array(nearest)], names=batch.schema.names)
    return run


def _fft_distributed(pts: DataFrame, group: list[str], m: int, dim: int) -> DataFrame:
    spark = pts.sparkSession
    checkpoint_dir(spark)
    gs = [pts.schema[g] for g in group]
    first = pts.groupBy(*group).agg(F.min(F.struct("_order", "point_id", "coords")).alias("_f")).collect()
    runs = [_Traversal(r["_f"], m, dim) for r in first]
    numbers = literal_frame(spark, [(*(r[g] for g in group), i) for i, r in enumerate(first)],
                            T.StructType([*gs, T.StructField("_g", T.IntegerType())]))
    same_size = F.array(*[coord(F.col("coords"), i) for i in range(dim)])
    celled = G.with_cells(pts, group, dim).join(F.broadcast(numbers), group)
    state = write_table(celled.select("_g", "cell", "point_id", "_order", same_size.alias("coords"), "_w",
                                      F.lit(float("inf")).alias("_md"), F.lit(0).alias("_nr")),
                        scratch_table_dir(spark, "traversal"))
    side = lambda f: F.array(*[f(F.get("coords", i)) for i in range(dim)])
    boxes = state.groupBy("_g", "cell").agg(side(F.min).alias("_low"), side(F.max).alias("_high")).toPandas()
    part = F.pmod(F.xxhash64("_order"), F.lit(CANDIDATE_PARTS)).alias("_part")
    farthest = Window.partitionBy("_g", "_part").orderBy(F.desc("_md"), "_order")
    new, old, passes = [1] * len(runs), None, 0
    while True:
        newest = {g: (len(runs[g].picks) - n, np.array([p[1] for p in runs[g].picks[-n:]])) for g, n in enumerate(new) if n}
        state = state.mapInArrow(_nearer(newest, dim), state.schema)
        passes += 1
        state = state.checkpoint() if passes % _CHECKPOINT_EVERY == 0 else state.persist()
        if all(run.done for run in runs):
            break
        top = (state.select("_g", part, "_md", "_order", "point_id", "coords")
               .withColumn("_rn", F.row_number().over(farthest)).where(F.col("_rn") <= PART_CANDIDATES).toPandas())
        cells = state.groupBy("_g", "cell").agg(F.max("_md").alias("_md")).toPandas().merge(boxes, on=["_g", "cell"])
        if old is not None:
            old.unpersist()  # only now is the state that was made from it filled
        old = state
        new = [0 if run.done else run.go_on(top[top["_g"] == g], cells[cells["_g"] == g]) for g, run in enumerate(runs)]
    counts = {(r["_g"], r["_nr"]): int(r["n"]) for r in state.groupBy("_g", "_nr").agg(F.sum("_w").alias("n")).collect()}
    for frame in (old, state):
        if frame is not None:
            frame.unpersist()
    rows = [(*(first[g][c] for c in group), i, p[0], p[1][:size], p[2], counts.get((g, i), 0))
            for g, run in enumerate(runs) for size in [len(first[g]["_f"]["coords"])] for i, p in enumerate(run.picks)]
    return spark.createDataFrame(rows, _pick_schema(gs))


def farthest_first(points: DataFrame, group: list[str], m: int, dim: int, order: str = "point_id",
                   local_limit: int = FFT_LOCAL_LIMIT, weight_col: str | None = None) -> DataFrame:
    """Farthest-first picks of every group with their weights.

    ``points`` is ``[group..., point_id, coords]``. The first pick is the earliest point
    by ``order``; each next pick is the point farthest from its nearest earlier pick,
    the earliest on ties; it stops after ``m`` picks or when that distance is 0.
    Returns ``[group..., rank, point_id, coords, distance, weight]``: ``distance`` is the
    pick's distance when picked (null for rank 0) and ``weight`` the number of group
    points whose nearest pick it is, the earliest pick on ties (their summed
    ``weight_col`` when given, to merge weighted coresets).
    """
    if m < 1:
        raise ValueError("m must be at least 1")
    w = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    # Points at one place act as their earliest one with the summed weight, so a task gets places only.
    pts = KC.collapse_ordered(points.withColumns({"_order": F.col(order), "weight": w}), group, "_order").select(
        *group, F.col("_pid").alias("point_id"), "_order", "coords", F.col("weight").alias("_w"))
    schema = _pick_schema([points.schema[g] for g in group])
    rows = points.groupBy(*group).count()
    if rows.where(F.col("count") > local_limit).isEmpty():  # reads the group columns only
        return pts.groupBy(*group).applyInPandas(_fft_local(group, m), schema)
    pts = write_table(pts, scratch_table_dir(points.sparkSession, "places"))
    large = pts.groupBy(*group).count().where(F.col("count") > local_limit).select(*group).persist()
    small = pts.join(large, group, "left_anti").groupBy(*group).applyInPandas(_fft_local(group, m), schema)
    if large.isEmpty():
        return small
    return small.unionByName(_fft_distributed(pts.join(large, group), group, m, dim))


def center_weights(points: DataFrame, centers: DataFrame, group: list[str], dim: int) -> DataFrame:
    """Points nearest to each center, the center itself included: ``[group..., rank, point_id, n_points]``.

    Centers with no point keep a count of 0.
    """
    near = G.nearest_center(points, centers, group, dim)
    counts = near.groupBy(*group, F.col("center_rank").alias("rank")).agg(F.count(F.lit(1)).alias("n_points"))
    return (
        centers.select(*group, "rank", "point_id")
        .join(counts, [*group, "rank"], "left")
        .select(*group, "rank", "point_id", F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"))
    )


def weighted_coreset(points: DataFrame, group: list[str], k: int, z: int, n_buckets: int, dim: int) -> DataFrame:
    """Round 1: ``[group..., bucket, rank, point_id, coords, weight]``.

    Each non-empty bucket (``point_id mod L``) holds at most ``m = k + z + 1`` picks; the
    weights of a group sum to its number of points.
    """
    KC.check_parameters(k, z, 0.0, n_buckets)
    m = k + z + 1
    bucketed = G.with_buckets(points, n_buckets)
    picks = farthest_first(bucketed, [*group, "bucket"], m, dim)
    return picks.select(*group, "bucket", "rank", "point_id", "coords", "weight")


def coreset_solve(coreset: DataFrame, group: list[str], k: int, z: int, dim: int, alpha: float = 2.0) -> DataFrame:
    """Round 2: weighted k-center with outliers over each group's coreset in ``(bucket, rank)`` order.

    Columns as :func:`kestrel.operators.kcenter.solve`.
    """
    m = k + z + 1
    ordered = coreset.withColumn("_corder", F.col("bucket").cast("long") * F.lit(m) + F.col("rank"))
    return KC.solve(ordered, group, k, z, alpha, dim, order="_corder", local_limit=CORESET_LOCAL_LIMIT)


def coreset_kcenter(points: DataFrame, group: list[str], k: int, z: int, n_buckets: int, dim: int,
                    alpha: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Both rounds: returns ``(coreset, solution)``; the solution's columns are those of
    :func:`kestrel.operators.kcenter.solve`."""
    # Written once: the solver reads the coreset several times.
    coreset = write_table(weighted_coreset(points, group, k, z, n_buckets, dim),
                          scratch_table_dir(points.sparkSession, "coreset"))
    return coreset, coreset_solve(coreset, group, k, z, dim, alpha)


def coreset_error(points: DataFrame, coreset: DataFrame, group: list[str], dim: int) -> DataFrame:
    """Per group: ``n``, ``coreset_size`` and ``max_distance``, the largest distance from a
    point to the nearest coreset pick of its own bucket."""
    centers = coreset.select(*group, "bucket", "rank", "point_id", "coords")
    near = G.nearest_of_many(points, centers, [*group, "bucket"], dim)
    err = near.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("max_distance"))
    size = coreset.groupBy(*group).agg(F.count(F.lit(1)).alias("coreset_size"))
    return err.join(size, group, "left").select(
        *group, F.col("n").cast("long"), F.col("coreset_size").cast("long"), "max_distance"
    )
