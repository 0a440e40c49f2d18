"""Weighted k-center clustering with outliers, and its cost.

The search (after Charikar, Khuller, Mount and Narasimhan, SODA 2001): for a radius
guess ``r``, pick up to ``k`` centers greedily, each the point whose ball of radius
``(1 + 2 alpha) r`` holds the most uncovered weight, and cover everything within
``(3 + 4 alpha) r`` of it. If more than ``z`` weight stays uncovered, double ``r``.
The first guess is half the smallest distance among the first ``k + z + 1`` points;
a failed guess of 0 is followed by half the smallest distance among the first
``k + z + 1`` distinct points.

Order matters: ties go to the earliest point, and the first points give the first
guess. The order is an ``order`` column (the point id, or a coreset's
``(bucket, rank)``). Many groups are solved at once; each group is a separate
problem with its own ``k`` and ``z``.

Two exact ways to run a group, chosen by its number of distinct points:

* up to ``LOCAL_GROUP_LIMIT`` distinct points, one ``applyInPandas`` task solves the
  group with NumPy (this is how a coreset, whose size is bounded by its parameters,
  is solved);
* above it, the distributed solver (:mod:`kestrel.operators.cover`): the points are cut into
  tiles, and only tiles that may hold the heaviest ball are looked into.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.distance import coord, normalized_coords
from kestrel.operators import cover as CV
from kestrel.operators import geometry as G
from kestrel.operators import kcenter_local as KL
from kestrel.session import scratch_table_dir
from kestrel.sources.store import write_table

cloudpickle.register_pickle_by_value(KL)

# Largest number of distinct points one task solves in memory; larger groups go distributed.
LOCAL_GROUP_LIMIT = 100_000
# Up to this rank, the largest distances are found by ranking rows in every partition first.
RANKED_ROWS = 999
# Places of a larger group that one task looks through for points far from each other.
SPREAD_ROWS = 20_000
# Radius guesses the distributed solver tries side by side; the first that works is kept.
GUESS_BATCH = 4


def check_parameters(k: int, z: int, alpha: float = 0.0, n_buckets: int | None = None) -> None:
    """Reject parameters the search cannot run with, before any data is read."""
    if int(k) != k or k < 1:
        raise ValueError("k must be an integer >= 1")
    if z < 0:
        raise ValueError("z must be >= 0")
    if alpha < 0:
        raise ValueError("alpha must be >= 0")
    if n_buckets is not None and (int(n_buckets) != n_buckets or n_buckets < 1):
        raise ValueError("the number of buckets L must be an integer >= 1")


def _first_rows(points: DataFrame, group: list[str], order: str | Column, m: int | Column) -> DataFrame:
    """The first ``m`` rows of each group by ``order``, numbered from 1 in ``_rn``.

    Each input partition ranks its own rows first and passes on at most ``m`` of a group,
    so no task sorts a whole group, however large ``m`` is.
    """
    rows = points.withColumn("_part", F.spark_partition_id())
    for keys in ([*group, "_part"], group):
        w = Window.partitionBy(*keys).orderBy(order)
        rows = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= m)
    return rows.drop("_part")


def _ranked_distance(dists: DataFrame, group: list[str], m: int) -> DataFrame:
    """``[group..., distance]``: the ``m``-th largest distance of each group, counting repeats.

    For a small ``m`` each partition passes on its first ``m`` rows. For a large one, counts
    per bucket find the bucket that holds the answer, finer buckets refine it, and only the
    different values of the last bucket are ranked.
    """
    if m <= RANKED_ROWS:
        top = _first_rows(dists, group, F.col("distance").desc(), m).where(F.col("_rn") == m)
        return top.select(*group, "distance")
    # Read three times, so written once.
    rows = write_table(dists.select(*group, "distance"), scratch_table_dir(dists.sparkSession, "distances"))
    rows = rows.withColumn("_left", F.lit(m).cast("long"))
    size = F.coalesce(F.log2("distance"), F.lit(-2000.0))  # of 0 it is null; other distances lie above 2**-1075
    found = None
    for bucket in (F.floor(size * 2 ** 6), F.floor(size * 2 ** 20), F.col("distance")):
        counts = rows.groupBy(*group, "_left", bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*group).orderBy(F.desc("_bucket")))
        found = (counts.withColumn("_upto", upto).where((F.col("_upto") >= F.col("_left")) & (F.col("_upto") - F.col("_n") < F.col("_left")))
                 .select(*group, "_bucket", (F.col("_left") - F.col("_upto") + F.col("_n")).alias("_rest")))
        rows = (rows.withColumn("_bucket", bucket).join(found, [*group, "_bucket"])
                .select(*group, "distance", F.col("_rest").alias("_left")))
    return found.select(*group, F.col("_bucket").alias("distance"))


def _half_min_distance(head: DataFrame, group: list[str], dim: int) -> DataFrame:
    """Half the smallest distance among each group's rows; their number is a parameter, so a task can hold them."""
    coords = F.array(*[coord(F.col("coords"), i) for i in range(dim)])

    def half(pdf: pd.DataFrame) -> pd.DataFrame:
        least = KL.min_pair_distance(np.stack(pdf["coords"]))
        return pdf[group].head(1).assign(initial_radius=least / 2 if np.isfinite(least) else 0.0)

    schema = T.StructType([*_group_schema(head, group), T.StructField("initial_radius", T.DoubleType())])
    return head.select(*group, coords.alias("coords")).groupBy(*group).applyInPandas(half, schema)


def initial_radius(points: DataFrame, group: list[str], k: int, z: int, dim: int,
                   order: str = "point_id") -> DataFrame:
    """``[group..., initial_radius]``: half the smallest distance among the first
    ``min(n, k + z + 1)`` points of each group; 0 for coinciding points or a single point."""
    return _half_min_distance(_first_rows(points, group, order, k + z + 1), group, dim)


def zero_rule_radius(points: DataFrame, group: list[str], k: int, z: int, dim: int,
                     order: str = "point_id") -> DataFrame:
    """``[group..., zero_radius]``: half the smallest distance among the first ``k + z + 1``
    distinct points (first occurrence by ``order``)."""
    distinct = (
        points.withColumn("_c", normalized_coords(F.col("coords")))
        .groupBy(*group, "_c").agg(F.min(order).alias(order))
        .withColumnRenamed("_c", "coords")
    )
    out = _half_min_distance(_first_rows(distinct, group, order, k + z + 1), group, dim)
    return out.withColumnRenamed("initial_radius", "zero_radius")


def objective_from_distances(dists: DataFrame, group: list[str], z: int, drop_ties: bool = False) -> DataFrame:
    """Cost with ``z`` outliers from point-to-nearest-center distances ``[group..., distance]``.

    Returns ``[group..., n, objective]``. By default the objective is the ``(z + 1)``-th
    largest distance, counting repeats (null when ``n <= z``). With ``drop_ties`` every
    point tied with the ``z`` largest is set aside too: the largest value strictly
    below the ``z``-th largest (the maximum for ``z = 0``; null when nothing remains).
    """
    ungrouped = not group
    if ungrouped:
        # One constant group; Catalyst removes the constant from the plan's keys.
        dists, group = dists.withColumn("_g", F.lit(1)), ["_g"]
    counts = dists.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    if not drop_ties:
        obj = _ranked_distance(dists, group, z + 1).withColumnRenamed("distance", "objective")
    elif z == 0:
        obj = dists.groupBy(*group).agg(F.max("distance").alias("objective"))
    else:
        t = _ranked_distance(dists, group, z).withColumnRenamed("distance", "_t")
        obj = (dists.join(F.broadcast(t), group).where(F.col("distance") < F.col("_t"))
               .groupBy(*group).agg(F.max("distance").alias("objective")))
    out = counts.join(obj, group, "left").select(*group, F.col("n").cast("long"), "objective")
    return out.drop("_g") if ungrouped else out


def objective(points: DataFrame, centers: DataFrame, group: list[str], z: int, dim: int,
              drop_ties: bool = False) -> DataFrame:
    """Cost of each group's centers over its points: ``[group..., n, objective]``
    (see :func:`objective_from_distances`)."""
    d = G.nearest_center(points, centers, group, dim)
    return objective_from_distances(d, group, z, drop_ties)


# ----------------------------------------------------------------------------- local path

def _solve_schema(group_fields: list[T.StructField]) -> T.StructType:
    return T.StructType(group_fields + [
        T.StructField("rank", T.IntegerType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("initial_radius", T.DoubleType()),
        T.StructField("final_radius", T.DoubleType()),
        T.StructField("n_guesses", T.IntegerType()),
        T.StructField("uncovered_weight", T.LongType()),
    ])


def _arrays(pdf: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """A group's rows in order, their points and weights."""
    pdf = pdf.sort_values("_order", kind="stable")
    return pdf, np.array(pdf["coords"].tolist(), dtype=np.float64), pdf["weight"].to_numpy(dtype=np.int64)


def _local_greedy(group: list[str], alpha: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, pts, w = _arrays(pdf)
        picks, after = KL.greedy_cover(pts, w, int(pdf["_k"].iloc[0]), float(pdf["_r"].iloc[0]), alpha)
        found = pdf.iloc[picks][[*group, "point_id"]]
        return found.assign(rank=range(len(picks)), uncovered_weight=after)[[*group, "rank", "point_id", "uncovered_weight"]]
    return solve


def _local_search(group: list[str], alpha: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, pts, w = _arrays(pdf)
        picks, after, r0, r, guesses = KL.kcenter_outliers(
            pts, w, int(pdf["_k"].iloc[0]), float(pdf["_z"].iloc[0]), alpha, bool(pdf["_repeats"].iloc[0]))
        found = pdf.iloc[picks or [0]][[*group, "point_id"]].astype({"point_id": "Int64"})
        found = found.assign(rank=pd.array(range(len(found)), dtype="Int64"), initial_radius=r0, final_radius=r,
                             n_guesses=guesses, uncovered_weight=after or [0])
        if not picks:
            found[["rank", "point_id"]] = pd.NA
        return found[[*group, "rank", "point_id", "initial_radius", "final_radius", "n_guesses", "uncovered_weight"]]
    return solve


# ----------------------------------------------------------------------- distributed path

def cover_picks(tiles: CV.Tiles, tries: list[tuple[tuple, int, float, float]]) -> list[tuple[list, list]]:
    """Greedy covers of groups in tiles: for every try ``(key, k, ball, cover)`` up to ``k`` picks
    ``[(point_id, coords)]`` and the uncovered weight after each.

    A pick is the point whose ball (radius ``ball``) holds the most uncovered weight, the
    smallest ``point_id`` on ties; it covers the points within ``cover``.
    """
    covers = [CV.Cover(tiles, *t) for t in tries]
    CV.greedy_covers(tiles, covers)
    return [(c.picks, c.after) for c in covers]


def _greedy_distributed(tiles: CV.Tiles, tries: list[tuple[tuple, int, float]], alpha: float) -> list[tuple[list, list]]:
    """Greedy covers ``(key, k, r)`` of the search; see :func:`cover_picks`."""
    return cover_picks(tiles, [(key, k, (1 + 2 * alpha) * r, (3 + 4 * alpha) * r) for key, k, r in tries])


def collapse_ordered(points: DataFrame, group: list[str], order: str) -> DataFrame:
    """Distinct points with summed weights; a location stands at its earliest ``order``."""
    return (
        points.withColumn("_c", normalized_coords(F.col("coords")))
        .groupBy(*group, "_c")
        .agg(F.min(F.struct(F.col(order).alias("o"), F.col("point_id").alias("p"))).alias("_first"),
             F.sum("weight").cast("long").alias("weight"))
        .select(*group, F.col("_first.o").alias("_order"), F.col("_first.p").alias("_pid"),
                F.col("_c").alias("coords"), "weight")
    )


def _group_schema(points: DataFrame, group: list[str]) -> list[T.StructField]:
    return [points.schema[g] for g in group]


def solve(points: DataFrame, group: list[str], k: int, z: float, alpha: float, dim: int,
          order: str = "point_id", local_limit: int = LOCAL_GROUP_LIMIT) -> DataFrame:
    """Weighted k-center with ``z`` outliers for every group of ``points``.

    ``points`` is ``[group..., point_id, coords, weight, <order>]``. Returns one row per
    center ``[group..., rank, point_id, initial_radius, final_radius, n_guesses,
    uncovered_weight]``; a group whose weight is all zero gets one row with null rank.
    ``k`` and ``z`` may also be columns named ``_k`` / ``_z`` already on ``points``.
    """
    spark = points.sparkSession
    has_k, has_z = "_k" in points.columns, "_z" in points.columns
    pts = points
    if not has_k:
        pts = pts.withColumn("_k", F.lit(int(k)))
    if not has_z:
        pts = pts.withColumn("_z", F.lit(float(z)))
    pts = pts.withColumn("_order", F.col(order)).select(*group, "point_id", "coords", "weight", "_order", "_k", "_z")
    # Points at one place act as one with their summed weight, so a task gets distinct points
    # only. Just the first guess looks at single points: it is 0 if the first ones hold a repeat.
    n_first = F.col("_k") + F.col("_z").cast("long") + 1 if has_k or has_z else int(k) + int(z) + 1
    firsts = _first_rows(pts, group, "_order", n_first).groupBy(*group).agg(
        (F.count_distinct(normalized_coords(F.col("coords"))) < F.count(F.lit(1))).alias("_repeats"),
        F.first("_k").alias("_k"), F.first("_z").alias("_z"))
    places = collapse_ordered(pts, group, "_order").withColumnRenamed("_pid", "point_id").persist()
    sizes = places.groupBy(*group).agg(F.count(F.lit(1)).alias("_distinct"))
    groups = firsts.join(sizes, group).persist()
    small = places.join(groups.where(F.col("_distinct") <= local_limit).drop("_distinct"), group)
    schema = _solve_schema(_group_schema(points, group))
    # Solved once, here: a few picks for each group.
    result = spark.createDataFrame(small.groupBy(*group).applyInPandas(_local_search(group, alpha), schema).collect(), schema)
    large = groups.where(F.col("_distinct") > local_limit)
    large_keys = [tuple(r[g] for g in group) + (int(r["_k"]), float(r["_z"])) for r in large.collect()]
    if large_keys:
        found = _solve_distributed(pts.join(large.select(*group), group), group, _group_schema(points, group),
                                   large_keys, alpha, dim)
        result = result.unionByName(found)
    groups.unpersist()
    places.unpersist()
    return result


def _gaps(places: DataFrame, group: list[str], ks: dict, zs: dict) -> dict:
    """Per group the least distance between ``k + z + 1`` far places with weight, for :func:`KL.must_fail`.

    Shares of a group are searched first; what they find is few enough for one task per group.
    """
    m = {key: ks[key] + int(zs[key]) + 1 for key in ks}
    schema = _group_schema(places, group)

    def far_places(pdf: pd.DataFrame) -> pd.DataFrame:
        found, _ = KL.spread(np.stack(pdf["coords"]), m[tuple(pdf[group].iloc[0])])
        return pd.DataFrame({**{g: pdf[g].iloc[0] for g in group}, "coords": list(found)}, columns=[*group, "coords"])

    def gap(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf[group].head(1).assign(gap=KL.spread(np.stack(pdf["coords"]), m[tuple(pdf[group].iloc[0])])[1])

    held = places.where("weight > 0").select(*group, "coords", F.xxhash64("coords").alias("_share"))
    held = held.join(held.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / SPREAD_ROWS).alias("_shares")), group)
    found = (held.withColumn("_share", F.pmod("_share", "_shares")).groupBy(*group, "_share")
             .applyInPandas(far_places, T.StructType([*schema, places.schema["coords"]])))
    rows = found.groupBy(*group).applyInPandas(gap, T.StructType([*schema, T.StructField("gap", T.DoubleType())])).collect()
    return {tuple(r[g] for g in group): r["gap"] for r in rows}


def _solve_distributed(pts: DataFrame, group: list[str], group_schema: list[T.StructField],
                       keys: list[tuple], alpha: float, dim: int) -> DataFrame:
    spark = pts.sparkSession
    ng = len(group)
    ks = {key[:ng]: key[ng] for key in keys}
    zs = {key[:ng]: key[ng + 1] for key in keys}
    r0 = {}
    rz = {}
    # First guesses and zero-rule radii per group, from the first points in order.
    kz = {key: (ks[key], int(zs[key])) for key in ks}
    combos = sorted(set(kz.values()))
    for (kk, zz) in combos:
        members = [key for key in kz if kz[key] == (kk, zz)]
        sub = pts.where(F.col("_k") == kk).where(F.col("_z") == float(zz))
        for r in initial_radius(sub, group, kk, zz, dim, order="_order").collect():
            key = tuple(r[g] for g in group)
            if key in members:
                r0[key] = float(r["initial_radius"])
        zero_keys = [key for key in members if r0.get(key, 0.0) == 0.0]
        if zero_keys:
            for r in zero_rule_radius(sub, group, kk, zz, dim, order="_order").collect():
                key = tuple(r[g] for g in group)
                rz[key] = float(r["zero_radius"])
    base = collapse_ordered(pts, group, "_order").persist()
    # The order stands in for the id inside the solver; ids are mapped back at the end.
    tiles = CV.Tiles(base.select(*group, F.col("_order").alias("point_id"), "coords", "weight"), group, dim)
    batch = GUESS_BATCH
    nxt = {key: r0[key] for key in ks}
    first_guess = {key: 1 for key in ks}
    gaps = _gaps(base, group, ks, zs)
    for key in ks:
        while KL.must_fail(gaps.get(key, 0.0), nxt[key], alpha):
            nxt[key] = rz.get(key, 0.0) if nxt[key] == 0 else 2 * nxt[key]
            first_guess[key] += 1
    done = {}
    pending = set(ks)
    while pending:
        tries = []
        for key in pending:
            r = nxt[key]
            for _ in range(batch):
                tries.append((key, ks[key], r))
                r = rz.get(key, 0.0) if r == 0 else 2 * r
            nxt[key] = r
        found = _greedy_distributed(tiles, tries, alpha)
        for n, key in enumerate(list(pending)):
            for i in range(batch):
                picks, after = found[n * batch + i]
                if (after[-1] if after else 0) <= zs[key]:
                    done[key] = (picks, after, tries[n * batch + i][2], first_guess[key] + i)
                    pending.discard(key)
                    break
            first_guess[key] += batch
    order_to_id = base.select(*group, "_order", "_pid")
    rows = []
    for key, (pk, af, r, g) in done.items():
        if not pk:
            rows.append((*key, None, None, r0[key], r, g, 0))
        for i, (oid, _) in enumerate(pk):
            rows.append((*key, i, oid, r0[key], r, g, af[i]))
    schema = _solve_schema(group_schema)
    res = spark.createDataFrame(rows, schema)
    mapped = (
        res.join(order_to_id.withColumnRenamed("_order", "point_id"), [*group, "point_id"], "left")
        .withColumn("point_id", F.col("_pid")).drop("_pid")
        .select(*[f.name for f in schema.fields])
    )
    return mapped


def greedy_cover(points: DataFrame, group: list[str], k: int, r: float, alpha: float, dim: int,
                 order: str = "point_id", local_limit: int = LOCAL_GROUP_LIMIT) -> DataFrame:
    """One greedy cover at a fixed radius for every group: ``[group..., rank, point_id, uncovered_weight]``."""
    pts = (collapse_ordered(points.withColumn("_order", F.col(order)), group, "_order")
           .withColumnRenamed("_pid", "point_id")
           .withColumn("_k", F.lit(int(k))).withColumn("_r", F.lit(float(r))))
    pts = pts.join(pts.groupBy(*group).agg(F.count(F.lit(1)).alias("_distinct")), group)
    gs = _group_schema(points, group)
    schema = T.StructType(gs + [T.StructField("rank", T.IntegerType()), T.StructField("point_id", T.LongType()),
                                T.StructField("uncovered_weight", T.LongType())])
    local = (pts.where(F.col("_distinct") <= local_limit).drop("_distinct")
             .groupBy(*group).applyInPandas(_local_greedy(group, alpha), schema))
    big = pts.where(F.col("_distinct") > local_limit).drop("_distinct")
    keys = [tuple(r_[g] for g in group) for r_ in big.select(*group).distinct().collect()]
    if not keys:
        return local
    base = big.persist()
    solver_base = base.select(*group, F.col("_order").alias("point_id"), "coords", "weight")
    found = _greedy_distributed(CV.Tiles(solver_base, group, dim), [(key, int(k), float(r)) for key in keys], alpha)
    rows = [(*key, i, oid, after[i]) for key, (picks, after) in zip(keys, found) for i, (oid, _) in enumerate(picks)]
    res = points.sparkSession.createDataFrame(rows, schema)
    order_to_id = base.select(*group, F.col("_order").alias("point_id"), F.col("point_id").alias("_pid"))
    return (res.join(order_to_id, [*group, "point_id"], "left").withColumn("point_id", F.col("_pid"))
            .select(*[f.name for f in schema.fields]))
