"""Greedy covers of groups that are too large for one task.

A group is cut into tiles of neighbouring points, written once. The driver gets one row for
each tile: its box, weight and earliest point. The boxes bound how much weight the balls of a
tile's points hold. Only tiles whose bound reaches the best ball known are opened: first into
parts of some dozen points, then into points. Tasks weigh these against the tiles that the edge
of their balls may cross. Each radius tried keeps its own picks, and no copy of the points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import literal_frame
from kestrel.functions.distance import coord
from kestrel.operators import geometry as G
from kestrel.operators import kcenter_local as KL
from kestrel.session import scratch_table_dir
from kestrel.sources.store import write_table

cloudpickle.register_pickle_by_value(KL)

# Tiles of a group, unless they would hold more or fewer points than these.
TILES, LEAST_TILE, MOST_TILE = 1024, 256, 16_384
# Points of a part of a tile, and points that a task cuts into tiles together.
PART_POINTS, CUT_POINTS = 64, 65_536
# Boxes opened at first in the search for a pick; every further step opens twice as many.
OPENED = 256

_TILE = ("_g int, parts array<int>, orders array<long>, coords array<double>, weights array<double>, "
         "weight double, first long, box array<double>")


def _cut(sizes: list[int], dim: int):
    """Cuts rows that lie near each other into tiles."""
    def cut(held: list) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        group, order, weight = (rows.column(c).to_numpy() for c in ("_g", "point_id", "weight"))
        points, tiles = rows.column("coords").flatten().to_numpy().reshape(-1, dim), []
        for g in np.unique(group):
            own = np.flatnonzero(group == g)
            for tile in KL.neighbours(points[own], sizes[g]):
                parts = KL.neighbours(points[own[tile]], PART_POINTS)
                at = own[tile[np.concatenate(parts)]]
                first = at[np.argmin(order[at])]
                box = np.concatenate([points[at].min(axis=0), points[at].max(axis=0), points[first]])
                tiles.append((g, [len(p) for p in parts], order[at], points[at].ravel(), weight[at].astype(float),
                              float(weight[at].sum()), order[first], box))
        doubles = pa.list_(pa.float64())
        kinds = [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), doubles, doubles, pa.float64(), pa.int64(), doubles]
        names = ["_g", "parts", "orders", "coords", "weights", "weight", "first", "box"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*tiles), kinds)], names=names)

    def run(batches):
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                n += batch.num_rows
            if n >= CUT_POINTS:
                yield cut(held)
                held, n = [], 0
        if held:
            yield cut(held)
    return run


def _open(parts: dict, dim: int):
    """The parts of tiles as boxes, or the points of the ``parts`` given for a tile."""
    def run(batches):
        for batch in batches:
            for tile, sizes, order, points, _ in KL.tile_rows(batch, dim):
                starts = np.concatenate([[0], np.cumsum(sizes)])
                whole, asked = parts[tile]
                out = []
                if whole:
                    for i in range(len(sizes)):
                        own, ids = points[starts[i]:starts[i + 1]], order[starts[i]:starts[i + 1]]
                        out.append((i, ids.min(), np.concatenate([own.min(axis=0), own.max(axis=0), own[np.argmin(ids)]])))
                for i in asked:
                    out += [(-1 - i, order[j], np.tile(points[j], 3)) for j in range(starts[i], starts[i + 1])]
                part, first, box = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tile] * len(out), pa.int64()), pa.array(part, pa.int32()), pa.array(first, pa.int64()),
                     pa.array(box, pa.list_(pa.float64()))], names=["tile", "part", "first", "box"])
    return run


def _weigh(asked: list, dim: int):
    """Bounds on the open weight in the balls around boxes, from the tiles that those balls may cut."""
    def run(batches):
        sums = [np.zeros((2, len(a["low"]))) for a in asked]
        for batch in batches:
            for tile, sizes, _, points, weights in KL.tile_rows(batch, dim):
                for a, total in zip(asked, sums):
                    if tile in a["cut"]:
                        rows = np.flatnonzero(a["cut"][tile][a["tile"]])
                        left = KL.open_weights(points, weights, a["picks"], a["cover"])
                        for exact in (False, True):
                            own = rows[a["exact"][rows] == exact]
                            if len(own):
                                total[:, own] += KL.ball_bounds(a["low"][own], a["high"][own], points, left, sizes, a["ball"], exact)
        for i, total in enumerate(sums):
            own = np.flatnonzero(total[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), i)), pa.array(own), pa.array(total[0, own]), pa.array(total[1, own])],
                                             names=["problem", "row", "least", "most"])
    return run


def _left(asked: list, dim: int):
    """What the picks leave open of the tiles that they cover in part."""
    def run(batches):
        for batch in batches:
            for tile, _, _, points, weights in KL.tile_rows(batch, dim):
                own = [(i, tile, KL.open_weights(points, weights, picks, cover).sum())
                       for i, (tiles, picks, cover) in enumerate(asked) if tile in tiles]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*own)], names=["problem", "tile", "weight"])
    return run


class Tiles:
    """``places``, ``[group..., point_id, coords, weight]`` with distinct points, cut into tiles."""

    def __init__(self, places: DataFrame, group: list[str], dim: int):
        spark, self.dim = places.sparkSession, dim
        counts = places.groupBy(*group).count().collect()
        keys = [tuple(r[g] for g in group) for r in counts]
        sizes = [min(MOST_TILE, max(LEAST_TILE, -(-r["count"] // TILES))) for r in counts]
        numbers = literal_frame(spark, [(*key, i) for i, key in enumerate(keys)],
                                T.StructType([*(places.schema[g] for g in group), T.StructField("_g", T.IntegerType())]))
        same_size = F.array(*[coord(F.col("coords"), i) for i in range(dim)])
        # The order parts cells in which very many points crowd.
        near = (G.with_cells(places, group, dim).join(F.broadcast(numbers), group)
                .select("_g", "cell", "point_id", same_size.alias("coords"), "weight")
                .repartitionByRange(1 + sum(r["count"] for r in counts) // CUT_POINTS, "_g", "cell", "point_id")
                .sortWithinPartitions("_g", "cell"))
        self.table = write_table(near.mapInArrow(_cut(sizes, dim), _TILE).withColumn("tile", F.monotonically_increasing_id()),
                                 scratch_table_dir(spark, "tiles"))
        rows = self.table.select("_g", "tile", "weight", "first", "box").toPandas()
        self.groups = {key: _frame(rows[rows["_g"] == g], dim) for g, key in enumerate(keys)}

    def read(self, tiles: set, task, schema: str) -> DataFrame:
        """What ``task`` returns for some tiles."""
        rows = self.table.where(F.col("tile").isin([int(t) for t in tiles])).select("tile", "parts", "orders", "coords", "weights")
        return rows.mapInArrow(task, schema)


def _frame(rows: pd.DataFrame, dim: int) -> pd.DataFrame:
    """Boxes as plain columns: ``0`` to ``dim - 1`` for the low corner, then the high one and the earliest point."""
    box = pd.DataFrame(np.stack(rows["box"]) if len(rows) else np.zeros((0, 3 * dim)), index=rows.index)
    return pd.concat([rows.drop(columns="box"), box], axis=1).reset_index(drop=True)


class Cover:
    """One greedy cover: up to ``k`` picks ``[(point_id, coords)]`` of a group, and the weight left after each."""

    def __init__(self, tiles: Tiles, key: tuple, k: int, ball: float, cover: float):
        self.k, self.ball, self.cover, self.dim = k, ball, cover, tiles.dim
        self.tiles = tiles.groups[key]
        self.low, self.high = (self.tiles[range(i * self.dim, (i + 1) * self.dim)].to_numpy() for i in (0, 1))
        near, far = KL.box_distances(self.low, self.high)
        self.inside, self.cut = far <= ball, (near <= ball) & (far > ball)
        self.open = self.tiles["weight"].to_numpy().copy()
        self.heaviest = np.full(len(self.tiles), np.inf)  # bounds found when tiles were opened; they hold on, as weights only shrink
        self.picks, self.after = [], []

    @property
    def active(self) -> bool:
        return len(self.picks) < self.k and self.open.sum() > 0

    def start(self) -> None:
        """Begins the search for the next pick with the bounds of whole tiles."""
        least = self.inside @ self.open
        self.best, self.floor, self.boxes, self.step = (0.0, 0, None), 0.0, None, OPENED
        most = np.minimum(least + self.cut @ self.open, self.heaviest)
        self.add(self.tiles.assign(row=range(len(self.tiles)), part=-1, whole=True, sure=least, least=least, most=most))

    def add(self, boxes: pd.DataFrame) -> None:
        """Keeps the boxes that may hold the heaviest ball, and the best one known for certain."""
        self.floor = max(self.floor, boxes["least"].max())
        known = boxes[boxes["least"] == boxes["most"]].sort_values(["most", "first"], ascending=[False, True]).head(1)
        for row in known.itertuples(index=False, name=None):
            row = dict(zip(known.columns, row))
            self.best = max(self.best, (row["most"], -row["first"], [row[2 * self.dim + i] for i in range(self.dim)]), key=lambda b: b[:2])
        boxes = pd.concat([b for b in (self.boxes, boxes[boxes["least"] < boxes["most"]]) if b is not None])
        weight, first = self.best[0], -self.best[1]
        self.boxes = boxes[(boxes["most"] >= self.floor) & ((boxes["most"] > weight) | ((boxes["most"] == weight) & (boxes["first"] < first)))]

    def take(self) -> pd.DataFrame:
        """The boxes to open next, those with the highest bounds."""
        self.boxes = self.boxes.sort_values("most", ascending=False)
        taken, self.boxes, self.step = self.boxes[:self.step], self.boxes[self.step:], 2 * self.step
        return taken

    def pick(self) -> set:
        """Takes the best point; returns the tiles that it covers in part."""
        at = np.array([self.best[2]])
        self.picks.append((int(-self.best[1]), self.best[2]))
        near, far = (d[0] for d in KL.box_distances(at, at, self.low, self.high))
        self.open[far <= self.cover] = 0
        return set(self.tiles["tile"][(near <= self.cover) & (self.open > 0)])


def _open_boxes(tiles: Tiles, covers: list[Cover]) -> None:
    """One step of the search for the heaviest balls: opens the most promising boxes of every cover and weighs what they hold."""
    taken, parts = [c.take() for c in covers], {}
    for boxes in taken:
        for tile, part, whole in zip(boxes["tile"], boxes["part"], boxes["whole"]):
            asked = parts.setdefault(tile, [False, set()])
            if whole:
                asked[0] = True
            else:
                asked[1].add(part)
    found = _frame(tiles.read(set(parts), _open(parts, tiles.dim), "tile long, part int, first long, box array<double>").toPandas(), tiles.dim)
    asked, frames = [], []
    for c, boxes in zip(covers, taken):
        # Parts come from whole tiles, points (numbered below 0) from parts.
        boxes = boxes[["tile", "part", "whole", "row", "sure"]].assign(_from=np.where(boxes["whole"], 0, -1 - boxes["part"]))
        own = found.assign(_from=np.minimum(found["part"], 0)).merge(boxes.drop(columns=["part"]), on=["tile", "_from"]).drop(columns="_from")
        used, tile = np.unique(own["row"], return_inverse=True)
        cut = c.cut[used] & (c.open > 0)
        near = np.flatnonzero(cut.any(axis=0))
        frames.append(own)
        asked.append({"low": own[range(c.dim)].to_numpy(), "high": own[range(c.dim, 2 * c.dim)].to_numpy(), "exact": own["part"].to_numpy() < 0,
                      "tile": tile, "cut": {t: cut[:, i] for i, t in zip(near, c.tiles["tile"].to_numpy()[near])},
                      "picks": [p[1] for p in c.picks], "cover": c.cover, "ball": c.ball})
    sums = (tiles.read({t for a in asked for t in a["cut"]}, _weigh(asked, tiles.dim), "problem long, row long, least double, most double")
            .groupBy("problem", "row").agg(F.sum("least").alias("least"), F.sum("most").alias("most")).toPandas())
    for i, (c, own) in enumerate(zip(covers, frames)):
        mine = sums[sums["problem"] == i].set_index("row").reindex(range(len(own)), fill_value=0)
        own = own.assign(whole=False, least=own["sure"].to_numpy() + mine["least"].to_numpy(), most=own["sure"].to_numpy() + mine["most"].to_numpy())
        heaviest = own[own["part"] >= 0].groupby("row")["most"].max()
        c.heaviest[heaviest.index] = heaviest
        c.add(own)


def greedy_covers(tiles: Tiles, covers: list[Cover]) -> None:
    """Runs all covers side by side, a pick of each at a time.

    A pick is the point whose ball holds the most open weight, the earliest on ties.
    """
    while active := [c for c in covers if c.active]:
        for c in active:
            c.start()
        while unsure := [c for c in active if len(c.boxes)]:
            _open_boxes(tiles, unsure)
        asked = [(c.pick(), [p[1] for p in c.picks], c.cover) for c in active]
        left = tiles.read(set().union(*(a[0] for a in asked)), _left(asked, tiles.dim), "problem long, tile long, weight double").toPandas()
        for i, c in enumerate(active):
            own = left[left["problem"] == i].set_index("tile")["weight"]
            at = c.tiles["tile"].isin(own.index).to_numpy()
            c.open[at] = own.reindex(c.tiles["tile"][at]).to_numpy()
            c.after.append(int(round(c.open.sum())))
