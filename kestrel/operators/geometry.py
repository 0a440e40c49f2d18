"""Point-set operators: weights, buckets, duplicates, distance joins and nearest centers.

Points are ``[<group columns>, point_id, coords]``. Group columns (``set_name``, or a
month, or a bucket) keep sets apart: no operator ever compares points of different
groups. Distances are those of :mod:`kestrel.functions.distance`.
"""

from __future__ import annotations

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.distance import coord, euclidean, normalized_coords, squared_sum
from kestrel.session import scratch_table_dir
from kestrel.sources.store import write_table

# Rows of one grid cell that one task compares against at most; hotter cells are salted.
CELL_BLOCK_ROWS = 4096
# Leading coordinates used for the grid; the exact test always uses every coordinate.
GRID_DIMS = 2
_CELL_CLAMP = 1e12
# Cells are a little wider than the radius, so rounding never puts a pair within it two cells apart.
_CELL_WIDTH = 1.001
# Crowded cells are split this often at most; every split makes about SPLIT_CELLS of one.
MAX_SPLITS, SPLIT_CELLS = 8, 200
# Bounds from boxes are widened by this share, so rounding never turns a near point into a far one.
_BOX_MARGIN = 1e-9


def with_unit_weights(points: DataFrame) -> DataFrame:
    """Weight 1 per point, the input form of the direct solver."""
    return points.withColumn("weight", F.lit(1).cast("long"))


def with_buckets(points: DataFrame, n_buckets: int, id_col: str = "point_id") -> DataFrame:
    """``bucket = point_id mod L`` in ``0..L-1``, also for negative ids.

    The bucket comes from the id alone, never from file layout or the number of workers.
    """
    if n_buckets < 1:
        raise ValueError("the number of buckets must be at least 1")
    return points.withColumn("bucket", F.pmod(F.col(id_col), F.lit(n_buckets)).cast("int"))


def collapse_duplicates(points: DataFrame, group: list[str], weight_col: str | None = "weight") -> DataFrame:
    """One row per group and distinct coordinate vector (``0.0`` equals ``-0.0``).

    ``[group..., point_id = smallest id, coords, n_points, total_weight]``. An ordinary
    aggregate on the coordinates, so a location shared by a third of all points is
    pre-reduced in every task before the shuffle.
    """
    w = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    return (
        points.withColumn("_c", normalized_coords(F.col("coords")))
        .groupBy(*group, "_c")
        .agg(
            F.min("point_id").alias("point_id"),
            F.count(F.lit(1)).alias("n_points"),
            F.sum(w).cast("long").alias("total_weight"),
        )
        .withColumnRenamed("_c", "coords")
        .select(*group, "point_id", "coords", "n_points", "total_weight")
    )


def with_cells(points: DataFrame, group: list[str], dim: int, cells: int = 1000, first_axis: int = 0) -> DataFrame:
    """``points`` with ``cell``, one of about ``cells`` per group, each a box of neighbouring points.

    Three coordinates at most, from ``first_axis`` on, are cut where equal shares of a group's
    points lie, so crowded places have small cells and far outliers do not stretch the others.
    """
    axes = [(first_axis + i) % dim for i in range(min(dim, 3))]
    parts = max(2, int(cells ** (1 / len(axes)) + 1e-9))
    shares = [i / parts for i in range(1, parts)]
    cuts = points.groupBy(*group).agg(*[
        F.array_distinct(F.percentile_approx(coord(F.col("coords"), i), shares, 1000)).alias(f"_cuts{i}") for i in axes])
    cell = F.lit(0)
    for i in axes:
        cell = cell * parts + F.size(F.filter(f"_cuts{i}", lambda cut, i=i: cut <= coord(F.col("coords"), i)))
    return points.join(cuts, group).withColumn("cell", cell).drop(*[f"_cuts{i}" for i in axes])


def cell_boxes(celled: DataFrame, cell: list[str], dim: int, *more: Column) -> DataFrame:
    """The box of every cell's points, ``_low`` and ``_high``, and the aggregates ``more``."""
    side = lambda f: F.array(*[f(coord(F.col("coords"), i)) for i in range(dim)])
    return celled.groupBy(*cell).agg(side(F.min).alias("_low"), side(F.max).alias("_high"), *more)


def box_bounds(x: Column, dim: int) -> tuple[Column, Column]:
    """Bounds on the distances from a point to the points of the box ``_low`` to ``_high``: none is nearer or farther."""
    below = [F.get("_low", i) - coord(x, i) for i in range(dim)]
    above = [coord(x, i) - F.get("_high", i) for i in range(dim)]
    near = F.sqrt(squared_sum([F.greatest(b, a, F.lit(0.0)) for b, a in zip(below, above)]))
    far = F.sqrt(squared_sum([F.greatest(F.abs(b), F.abs(a)) for b, a in zip(below, above)]))
    return near * (1 - _BOX_MARGIN), far * (1 + _BOX_MARGIN)


def distance_to_anchor(points: DataFrame, group: list[str], dim: int) -> DataFrame:
    """Each point's distance to its group's anchor, the point with the smallest id."""
    anchor = points.groupBy(*group).agg(F.min(F.struct("point_id", "coords")).alias("_a"))
    return (
        points.join(anchor, group)
        .select(*group, "point_id", euclidean(F.col("coords"), F.col("_a.coords"), dim).alias("distance"))
    )


def _centers_array(centers: DataFrame, group: list[str]) -> DataFrame:
    return centers.groupBy(*group).agg(
        F.collect_list(F.struct(F.col("rank").alias("rank"), F.col("point_id").alias("id"),
                                F.col("coords").alias("coords"))).alias("_cs")
    )


def nearest_center(points: DataFrame, centers: DataFrame, group: list[str], dim: int,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``[group..., point_id, center_rank, center_id, distance, keep...]`` for every point.

    ``centers`` holds ``[group..., rank, point_id, coords]``, at most a few dozen rows per
    group. They are gathered into one array per group and broadcast, so the points are
    never shuffled; the nearest is the smallest ``(distance, rank)``, so the lowest
    rank wins exact ties. A point whose group has no center is left out.
    """
    return _nearest_listed(points.join(F.broadcast(_centers_array(centers, group)), group), group, dim, keep)


def _nearest_listed(points: DataFrame, group: list[str], dim: int, keep: tuple[str, ...]) -> DataFrame:
    """The nearest of the centers that each point has in ``_cs``."""
    best = F.array_min(F.transform(
        "_cs",
        lambda c: F.struct(euclidean(F.col("coords"), c["coords"], dim).alias("d"),
                           c["rank"].alias("r"), c["id"].alias("i")),
    ))
    return (
        points.withColumn("_b", best)
        .select(*group, "point_id", F.col("_b.r").cast("int").alias("center_rank"),
                F.col("_b.i").alias("center_id"), F.col("_b.d").alias("distance"), *keep)
    )


def nearest_of_many(points: DataFrame, centers: DataFrame, group: list[str], dim: int,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`nearest_center` for groups with hundreds of centers or more: the same rows, with fewer distances.

    Each group's points are cut into cells of neighbours. A center can be the nearest one
    of a cell only if it may lie nearer to the cell's box than the box's farthest corner
    does to every other center. Each point is compared with the few such centers of its cell.
    """
    celled = with_cells(points, group, dim)
    cell = [*group, "cell"]
    near, far = box_bounds(F.col("_c.coords"), dim)
    asked = (cell_boxes(celled, cell, dim)
             .join(centers.select(*group, F.struct("rank", F.col("point_id").alias("id"), "coords").alias("_c")), group)
             .select(*cell, F.struct(near.alias("near"), "_c.rank", "_c.id", "_c.coords").alias("_c"), far.alias("_far")))
    lists = asked.groupBy(*cell).agg(F.collect_list("_c").alias("_cs"), F.min("_far").alias("_far")).select(
        *cell, F.filter("_cs", lambda c: c["near"] <= F.col("_far")).alias("_cs"))
    return _nearest_listed(celled.join(lists, cell), group, dim, keep)


def nearest_fixed_center(points: DataFrame, centers: list[list[float]], dim: int | None = None) -> DataFrame:
    """Nearest of a few centers known on the driver: ``[point_id, center_rank, distance]``.

    The centers are literals in one generated expression; the lowest rank wins ties.
    """
    dim = dim or len(centers[0])
    cands = []
    for rank, c in enumerate(centers):
        padded = list(c) + [0.0] * (dim - len(c))
        d = euclidean(F.col("coords"), F.array(*[F.lit(float(v)) for v in padded]), dim)
        cands.append(F.struct(d.alias("d"), F.lit(rank).alias("r")))
    best = F.least(*cands) if len(cands) > 1 else cands[0]
    return points.withColumn("_b", best).select(
        "point_id", F.col("_b.r").cast("int").alias("center_rank"), F.col("_b.d").alias("distance")
    )


def uncovered_by_fixed(points: DataFrame, centers: list[list[float]], radius: float,
                       dim: int | None = None) -> DataFrame:
    """The points farther than ``radius`` from every center; a point at exactly ``radius`` is covered."""
    dim = dim or len(centers[0])
    far = None
    for c in centers:
        padded = list(c) + [0.0] * (dim - len(c))
        d = euclidean(F.col("coords"), F.array(*[F.lit(float(v)) for v in padded]), dim)
        term = d > F.lit(float(radius))
        far = term if far is None else far & term
    return points.where(far)


def uncovered(points: DataFrame, centers: DataFrame, group: list[str], radius: Column | float,
              dim: int) -> DataFrame:
    """Points of each group farther than ``radius`` from every center of the group."""
    arr = _centers_array(centers, group)
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    covered = F.exists("_cs", lambda c: euclidean(F.col("coords"), c["coords"], dim) <= r)
    return points.join(F.broadcast(arr), group, "left").where(
        F.col("_cs").isNull() | ~covered
    ).drop("_cs")


def _cell(x: Column, r: Column) -> Column:
    scaled = F.least(F.greatest(x / (r * _CELL_WIDTH), F.lit(-_CELL_CLAMP)), F.lit(_CELL_CLAMP))
    return F.floor(scaled)


def radius_pairs(left: DataFrame, right: DataFrame, group: list[str], radius: Column | float,
                 dim: int, grid_dims: int = GRID_DIMS, block_rows: int = CELL_BLOCK_ROWS) -> DataFrame:
    """All pairs of points of the same group within ``radius`` (inclusive), without comparing every pair.

    ``left`` is ``[group..., id_a, coords_a]``, ``right`` is ``[group..., id_b, coords_b, ...]``;
    ``radius`` is a number or a column present on both sides (one value per group).
    Both sides are laid on a grid of cells slightly wider than the radius over the leading
    coordinates; a left point meets the right points of its own and the neighbouring
    cells through an equi-join, then the exact distance decides. No pair is lost,
    since a gap in one coordinate never exceeds the distance. A cell with more than
    ``block_rows`` right points is split into salted blocks and the left rows that
    meet it are repeated per block, so a hot cell is spread over many tasks. At
    radius 0 points meet only their exact copies. Output: left and right columns
    plus ``distance``.
    """
    g = max(1, min(grid_dims, dim))
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    cells_b = [F.col(f"_cb{j}") for j in range(g)]

    lz = left.withColumn("_r", r)
    rz = right.withColumn("_rr", r)

    # Radius 0: exact copies only.
    zero_l = lz.where(F.col("_r") == 0).withColumn("_key", normalized_coords(F.col("coords_a")))
    zero_r = rz.where(F.col("_rr") == 0).withColumn("_key", normalized_coords(F.col("coords_b")))
    zl, zr = zero_l.alias("zl"), zero_r.alias("zr")
    zero = zl.join(zr, [F.col(f"zl.{k}") == F.col(f"zr.{k}") for k in [*group, "_key"]]).select(
        *[F.col(f"zl.{c}").alias(c) for c in left.columns],
        *[F.col(f"zr.{c}").alias(c) for c in right.columns if c not in group and c != "_r"],
        euclidean(F.col("zl.coords_a"), F.col("zr.coords_b"), dim).alias("distance"),
    )

    pos_r = rz.where(F.col("_rr") > 0)
    for j in range(g):
        pos_r = pos_r.withColumn(f"_cb{j}", _cell(coord(F.col("coords_b"), j), F.col("_rr")))
    hot = (
        pos_r.groupBy(*group, *cells_b).agg(F.count(F.lit(1)).alias("_cnt"))
        .where(F.col("_cnt") > block_rows)
        .select(*group, *cells_b, F.ceil(F.col("_cnt") / F.lit(block_rows)).cast("int").alias("_salts"))
    )
    pos_r = (
        pos_r.join(hot, [*group, *[f"_cb{j}" for j in range(g)]], "left")
        .withColumn("_salt", F.pmod(F.xxhash64("id_b"), F.coalesce(F.col("_salts"), F.lit(1))).cast("int"))
        .drop("_salts")
    )

    offsets = [list(o) for o in itertools.product([-1, 0, 1], repeat=g)]
    off_arr = F.array(*[F.array(*[F.lit(v) for v in o]) for o in offsets])
    pos_l = lz.where(F.col("_r") > 0).withColumn("_off", F.explode(off_arr))
    for j in range(g):
        pos_l = pos_l.withColumn(f"_cb{j}", _cell(coord(F.col("coords_a"), j), F.col("_r")) + F.get(F.col("_off"), j))
    pos_l = (
        pos_l.join(hot, [*group, *[f"_cb{j}" for j in range(g)]], "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts", "_off")
    )
    keys = [*group, *[f"_cb{j}" for j in range(g)], "_salt"]
    pl, pr = pos_l.alias("pl"), pos_r.alias("pr")
    dist = euclidean(F.col("pl.coords_a"), F.col("pr.coords_b"), dim)
    cond = [F.col(f"pl.{k}") == F.col(f"pr.{k}") for k in keys] + [dist <= F.col("pl._r")]
    joined = pl.join(pr, cond).select(
        *[F.col(f"pl.{c}").alias(c) for c in left.columns],
        *[F.col(f"pr.{c}").alias(c) for c in right.columns if c not in group and c != "_r"],
        dist.alias("distance"),
    )
    return joined.unionByName(zero)


def _radius_col(points: DataFrame) -> list[str]:
    # A per-group radius travels with the points as ``_r``.
    return ["_r"] if "_r" in points.columns else []


def as_left(points: DataFrame, group: list[str]) -> DataFrame:
    return points.select(*group, F.col("point_id").alias("id_a"), F.col("coords").alias("coords_a"),
                         *_radius_col(points))


def as_right(points: DataFrame, group: list[str], extra: list[str] = ()) -> DataFrame:
    return points.select(*group, F.col("point_id").alias("id_b"), F.col("coords").alias("coords_b"), *extra,
                         *_radius_col(points))


def pairs_within(points: DataFrame, group: list[str], radius: float, dim: int) -> DataFrame:
    """Ordered pairs of points within ``radius``, both directions and each point with itself:
    ``[group..., id_a, id_b, distance]``."""
    pairs = radius_pairs(as_left(points, group), as_right(points, group), group, radius, dim)
    return pairs.select(*group, "id_a", "id_b", "distance")


def ball_sums(candidates: DataFrame, targets: DataFrame, group: list[str], radius: Column | float, dim: int,
              cell_places: int = CELL_BLOCK_ROWS) -> DataFrame:
    """``[group..., point_id, ball_weight]``: the summed ``weight`` of the targets within ``radius``
    (inclusive) of every candidate that has any.

    ``radius`` is a number or a column present on both sides (one value per group). Targets at
    one place are merged and laid on a grid of cells slightly wider than the radius; a
    candidate meets its own and the neighbouring cells. A cell with more than
    ``cell_places`` places is split into smaller ones, again and again where places crowd.
    Of these a candidate skips those out of reach and adds those wholly inside its ball as
    one number, so it is compared with single places only along the edge of the ball.
    """
    spark, g = candidates.sparkSession, min(GRID_DIMS, dim)
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    key = [*group, "_path"]
    width = F.when(F.col("_r") > 0, F.col("_r")).otherwise(1.0)
    keep = lambda df, name: write_table(df, scratch_table_dir(spark, name))
    held = (targets.select(*group, r.alias("_r"), normalized_coords(F.col("coords")).alias("coords"), "weight")
            .groupBy(*group, "_r", "coords").agg(F.sum("weight").alias("weight"))
            .withColumn("_path", F.array(*[_cell(coord(F.col("coords"), j), width) for j in range(g)])).drop("_r"))
    held = keep(held, "ball_places")
    around = F.array(*[F.array(*[F.lit(v) for v in o]) for o in itertools.product([-1, 0, 1], repeat=g)])
    asked = (candidates.select(*group, "point_id", F.col("coords").alias("_x"), r.alias("_r"), F.explode(around).alias("_off"))
             .withColumn("_path", F.array(*[_cell(coord(F.col("_x"), j), width) + F.get("_off", j) for j in range(g)]))
             .drop("_off"))
    sums = []
    for split in range(MAX_SPLITS):
        crowded = held.groupBy(*key).count().where(F.col("count") > cell_places).select(*key).persist()
        if crowded.isEmpty():
            crowded.unpersist()
            break
        sums.append(_compared(asked, held.join(crowded, key, "left_anti"), group, dim))
        parts = keep(with_cells(held.join(crowded, key), key, dim, SPLIT_CELLS, 3 * split), "ball_cells")
        crowded.unpersist()
        near, far = box_bounds(F.col("_x"), dim)
        boxes = keep(cell_boxes(parts, [*key, "cell"], dim, F.sum("weight").alias("weight")), "ball_boxes")
        met = asked.join(boxes, key).where(near <= F.col("_r"))
        sums.append(met.where(far <= F.col("_r")).groupBy(*group, "point_id").agg(F.sum("weight").alias("_w")))
        deeper = F.concat("_path", F.array(F.col("cell").cast("long"))).alias("_path")
        asked = keep(met.where(far > F.col("_r")).select(*group, "point_id", "_x", "_r", deeper), "ball_edges")
        held = parts.select(*group, "coords", "weight", deeper)
    sums.append(_compared(asked, held, group, dim))
    return (functools.reduce(DataFrame.unionByName, sums)
            .groupBy(*group, "point_id").agg(F.sum("_w").cast("long").alias("ball_weight")))


def _compared(asked: DataFrame, held: DataFrame, group: list[str], dim: int) -> DataFrame:
    """Weights within reach, place by place; the pairs feed a partial aggregate and are never stored."""
    within = euclidean(F.col("_x"), F.col("coords"), dim) <= F.col("_r")
    return asked.join(held, [*group, "_path"]).where(within).groupBy(*group, "point_id").agg(F.sum("weight").alias("_w"))


def ball_weights(candidates: DataFrame, targets: DataFrame, group: list[str], radius: Column | float,
                 dim: int) -> DataFrame:
    """For every candidate, the summed ``weight`` of targets within ``radius``, itself included
    when it is a target: ``[group..., point_id, ball_weight]``; an empty ball gives 0."""
    sums = ball_sums(candidates, targets, group, radius, dim)
    return (
        candidates.select(*group, "point_id")
        .join(sums, [*group, "point_id"], "left")
        .select(*group, "point_id", F.coalesce("ball_weight", F.lit(0)).cast("long").alias("ball_weight"))
    )


def heaviest(balls: DataFrame, group: list[str]) -> DataFrame:
    """Per group the point with the largest ball weight, the smallest id on ties."""
    best = F.max(F.struct(F.col("ball_weight"), (-F.col("point_id")).alias("neg")))
    return balls.groupBy(*group).agg(best.alias("_b")).select(
        *group, (-F.col("_b.neg")).alias("point_id"), F.col("_b.ball_weight").alias("ball_weight")
    )


def all_pairs(points: DataFrame, group: list[str], dim: int, block_rows: int = 2048) -> DataFrame:
    """Every ordered pair of points of a group, the diagonal included: ``[group..., id_a, id_b, distance]``.

    The output has n² rows per group by definition. The group is cut into blocks of
    about ``block_rows`` points by a hash of the id, and each pair of blocks is one join
    key, so a big group spreads over many tasks. Every unordered pair is computed once, in
    the pair of blocks whose first number is the smaller, and returned in both directions.
    """
    sizes = points.groupBy(*group).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("_nb")
    )
    base = points.join(sizes, group).withColumn("_blk", F.pmod(F.xxhash64("point_id"), F.col("_nb")).cast("int"))
    left = base.select(*group, F.col("point_id").alias("id_a"), F.col("coords").alias("coords_a"),
                       F.col("_blk").alias("_ba"), F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_bb"))
    right = base.select(*group, F.col("point_id").alias("id_b"), F.col("coords").alias("coords_b"),
                        F.col("_blk").alias("_bb"), F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_ba"))
    # Sized by the points alone, a side looks small enough to broadcast; the copies for all its blocks are not.
    once = left.join(right.hint("merge"), [*group, "_ba", "_bb"]).where((F.col("_ba") < F.col("_bb")) | (F.col("id_a") <= F.col("id_b")))
    once = once.select(*group, "id_a", "id_b", euclidean(F.col("coords_a"), F.col("coords_b"), dim).alias("distance"))
    pair = lambda a, b: F.struct(F.col(a).alias("id_a"), F.col(b).alias("id_b"), F.col("distance").alias("distance"))
    both = F.when(F.col("id_a") == F.col("id_b"), F.array(pair("id_a", "id_b"))).otherwise(
        F.array(pair("id_a", "id_b"), pair("id_b", "id_a")))
    return once.select(*group, F.inline(both))
