"""NumPy kernels for point groups of bounded size: farthest-first, nearest picks and the
weighted k-center-with-outliers search.

These run inside ``applyInPandas`` tasks on groups whose size the caller has checked
(a coreset holds at most ``L * (k + z + 1)`` rows). Distances are computed as
everywhere else in the library: squares added one coordinate at a time, from the
first, and the root taken last, so ties and ``<=`` tests agree with the Spark side.

The search for the heaviest ball works on :class:`Blocks` of neighbouring points. A block
wholly inside a ball counts as one number; only points of blocks that the ball's edge may
cross are tested one by one. No full distance matrix is kept.
"""

from __future__ import annotations

import heapq

import numpy as np

# Splits that part far points from the others, most blocks of equal size, and the least points in one.
FAR_SPLITS, MAX_BLOCKS, BLOCK_POINTS = 768, 768, 32
# Up to this many points are picked to prove that small radius guesses fail.
MAX_SPREAD = 2000
# Box distances carry rounding errors far below this share; exact tests decide what lies between.
MARGIN = 1e-9


def distances_to(points: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Distances from every row of ``points`` (n x d) to one point ``x`` (d)."""
    acc = np.zeros(points.shape[0], dtype=np.float64)
    for j in range(points.shape[1]):
        diff = points[:, j] - x[j]
        acc = acc + diff * diff
    return np.sqrt(acc)


def distance_block(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between every row of ``a`` and every row of ``b`` (len(a) x len(b))."""
    acc = np.zeros((a.shape[0], b.shape[0]), dtype=np.float64)
    diff = np.empty_like(acc)
    for j in range(a.shape[1]):
        np.subtract(a[:, j][:, None], b[:, j][None, :], out=diff)
        np.multiply(diff, diff, out=diff)
        np.add(acc, diff, out=acc)
    return np.sqrt(acc, out=acc)


def first_distinct(points: np.ndarray, m: int) -> np.ndarray:
    """The first ``m`` distinct rows in order (the first occurrence of each)."""
    seen = set()
    out = []
    for i in range(points.shape[0]):
        key = tuple((points[i] + 0.0).tolist())
        if key in seen:
            continue
        seen.add(key)
        out.append(i)
        if len(out) == m:
            break
    return points[out]


def initial_radius(points: np.ndarray, k: int, z: int) -> float:
    """Half the smallest distance among the first ``min(n, k + z + 1)`` rows; 0 for one row."""
    head = points[: min(points.shape[0], int(k) + int(z) + 1)]
    d = min_pair_distance(head)
    return 0.0 if d == float("inf") else d / 2.0


def zero_rule_radius(points: np.ndarray, k: int, z: int) -> float:
    """The guess after a failed ``r = 0``: half the smallest distance among the first
    ``k + z + 1`` distinct rows."""
    head = first_distinct(points, int(k) + int(z) + 1)
    d = min_pair_distance(head)
    return 0.0 if d == float("inf") else d / 2.0


def box_distances(low: np.ndarray, high: np.ndarray, other_low: np.ndarray | None = None,
                  other_high: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on the distance between points of every two boxes, or of each box and each other one:
    never more, and never less."""
    if other_low is None:
        other_low, other_high = low, high
    near = np.zeros((len(low), len(other_low)))
    far = np.zeros_like(near)
    for j in range(low.shape[1]):
        reach = high[:, j][:, None] - other_low[:, j][None, :]
        back = other_high[:, j][None, :] - low[:, j][:, None]
        near += np.maximum(np.maximum(-reach, -back), 0) ** 2
        far += np.maximum(reach, back) ** 2
    return np.sqrt(near) * (1 - MARGIN), np.sqrt(far) * (1 + MARGIN)


def part_far_points(points: np.ndarray, splits: int) -> list[np.ndarray]:
    """Rows in parts: the part with the widest side is cut in the middle of that side, ``splits`` times.

    Far outliers soon stand alone, so they do not stretch the boxes of the crowds.
    """
    def sized(rows: np.ndarray) -> tuple:
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        side = int(np.argmax(high - low))
        return float(low[side] - high[side]), int(rows[0]), side, float(low[side] / 2 + high[side] / 2), rows

    parts = [sized(np.arange(len(points)))]
    for _ in range(splits):
        width, _, side, middle, rows = parts[0]
        above = points[rows, side] > middle
        if width == 0 or above.all() or not above.any():
            break
        heapq.heapreplace(parts, sized(rows[above]))
        heapq.heappush(parts, sized(rows[~above]))
    return [part[-1] for part in parts]


def halves(points: np.ndarray, todo: list[np.ndarray], size: int) -> list[np.ndarray]:
    """The parts ``todo``, the widest side of each halved again and again until none has more than ``size`` rows."""
    done = []
    while todo:
        rows = todo.pop()
        if len(rows) <= size:
            done.append(rows)
            continue
        own = points[rows]
        half = np.argpartition(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], len(rows) // 2)
        todo += [rows[half[:len(rows) // 2]], rows[half[len(rows) // 2:]]]
    return done


def neighbours(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows in parts of at most ``size`` neighbours, far points apart from the others."""
    return halves(points, part_far_points(points, len(points) // size), size)


class Blocks:
    """Points cut into blocks of neighbours: far points are parted from the others, then the widest
    side of a block is halved again and again."""

    def __init__(self, points: np.ndarray):
        size = max(BLOCK_POINTS, -(-len(points) // MAX_BLOCKS))
        done = halves(points, part_far_points(points, min(FAR_SPLITS, len(points) // BLOCK_POINTS)), size)
        self.rows = np.concatenate(done)
        self.sizes = np.array([len(rows) for rows in done])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.points = points[self.rows]
        first = self.starts[:-1]
        self.low, self.high = np.minimum.reduceat(self.points, first), np.maximum.reduceat(self.points, first)
        self.near, self.far = box_distances(self.low, self.high)

    def bounds(self, block: int, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds on the distances from each of ``rows`` to the points of a block."""
        near, far = np.zeros(len(rows)), np.zeros(len(rows))
        for j in range(self.points.shape[1]):
            x = self.points[rows, j]
            below, above = self.low[block, j] - x, x - self.high[block, j]
            near += np.maximum(np.maximum(below, above), 0) ** 2
            far += np.minimum(below, above) ** 2
        return np.sqrt(near) * (1 - MARGIN), np.sqrt(far) * (1 + MARGIN)


def min_pair_distance(points: np.ndarray) -> float:
    """Smallest distance between two rows at different positions; inf for fewer than two rows.

    Pairs of blocks are compared from the nearest on, until no other pair can hold a smaller one.
    """
    if len(points) < 2:
        return float("inf")
    blocks, least = Blocks(points), float("inf")
    one, other = np.triu_indices(len(blocks.sizes))
    for i in np.argsort(blocks.near[one, other], kind="stable"):
        a, b = one[i], other[i]
        if blocks.near[a, b] >= least:
            break
        gaps = distance_block(*(blocks.points[blocks.starts[x]:blocks.starts[x + 1]] for x in (a, b)))
        if a == b:
            np.fill_diagonal(gaps, np.inf)
        least = min(least, float(gaps.min()))
    return least


def greedy_cover(points: np.ndarray, weights: np.ndarray, k: int, r: float, alpha: float, blocks: Blocks | None = None):
    """Up to ``k`` picks of the heaviest uncovered ball for one radius ``r``.

    Returns ``(picks, uncovered_after)``: indexes in pick order and the uncovered
    weight right after each pick. Every row is a candidate, covered or not; only
    uncovered rows add weight. The earliest row wins ties.

    The blocks inside a ball and those that it may touch bound the ball weights of a whole
    block from above. Blocks are counted exactly from the highest bound down, until no bound
    reaches the best ball found. After a pick, only blocks near newly covered points are
    counted again, and their old best stays a bound, as weights only shrink.
    """
    blocks = blocks or Blocks(points)
    ball_r, cover_r = (1 + 2 * alpha) * r, (3 + 4 * alpha) * r
    open_weight = weights.astype(np.float64)[blocks.rows]
    inside, touched = blocks.far <= ball_r, blocks.near <= ball_r
    edge = touched & ~inside
    n = len(blocks.sizes)
    heaviest, earliest = np.full(n, np.inf), np.zeros(n, dtype=np.int64)
    counted = np.zeros(n, dtype=bool)
    sums = np.add.reduceat(open_weight, blocks.starts[:-1])
    picks, after = [], []
    while len(picks) < k and sums.sum() > 0:
        least = inside @ sums
        bound = np.where(counted, heaviest, np.minimum(heaviest, least + edge @ sums))
        best = (0.0, 0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < best[0]:
                break
            if not counted[b]:
                own = slice(blocks.starts[b], blocks.starts[b + 1])
                rows = np.flatnonzero(np.repeat(edge[b] & (sums > 0), blocks.sizes) & (open_weight > 0))
                near, far = blocks.bounds(b, rows)
                sure = least[b] + open_weight[rows[far <= ball_r]].sum()
                rows = rows[(near <= ball_r) & (far > ball_r)]
                heaviest[b] = sure + open_weight[rows].sum()
                if heaviest[b] < best[0]:
                    continue
                balls = sure + (distance_block(blocks.points[own], blocks.points[rows]) <= ball_r) @ open_weight[rows]
                heaviest[b] = balls.max()
                earliest[b] = blocks.rows[own][balls == heaviest[b]].min()
                counted[b] = True
            best = max(best, (heaviest[b], -earliest[b]))
        pick = -int(best[1])
        picks.append(pick)
        open_weight[distances_to(blocks.points, points[pick]) <= cover_r] = 0
        left = np.add.reduceat(open_weight, blocks.starts[:-1])
        counted &= ~touched[:, left != sums].any(axis=1)
        sums = left
        after.append(int(round(sums.sum())))
    return picks, after


def tile_rows(batch, dim: int):
    """The tiles of an Arrow batch: number, sizes of the parts, orders, points and weights."""
    columns = [batch.column(c) for c in ("parts", "orders", "coords", "weights")]
    for i, tile in enumerate(batch.column("tile").to_pylist()):
        sizes, orders, coords, weights = (c[i].values.to_numpy() for c in columns)
        yield tile, sizes, orders, coords.reshape(-1, dim), weights


def open_weights(points: np.ndarray, weights: np.ndarray, picks: list, cover_r: float) -> np.ndarray:
    """The weights, 0 within ``cover_r`` of a pick."""
    left = weights.copy()
    for x in picks:
        left[distances_to(points, x) <= cover_r] = 0
    return left


def ball_bounds(low: np.ndarray, high: np.ndarray, points: np.ndarray, weights: np.ndarray, sizes: np.ndarray,
                ball_r: float, exact: bool) -> np.ndarray:
    """The least and the most weight that a ball around a place in each box can hold; equal if the boxes are
    points, as ``exact`` says. ``sizes`` are those of the parts in which neighbouring points stand."""
    ends = np.cumsum(sizes)
    first = ends - sizes
    sums = np.add.reduceat(weights, first)
    near, far = box_distances(low, high, np.minimum.reduceat(points, first), np.maximum.reduceat(points, first))
    sure = far <= ball_r
    edge = (near <= ball_r) & ~sure & (sums > 0)
    total = np.tile(sure @ sums, (2, 1))
    for part in np.flatnonzero(edge.any(axis=0)):
        boxes, own = np.flatnonzero(edge[:, part]), slice(first[part], ends[part])
        if exact:
            total[:, boxes] += (distance_block(low[boxes], points[own]) <= ball_r) @ weights[own]
        else:
            near, far = box_distances(low[boxes], high[boxes], points[own], points[own])
            total[0, boxes] += (far <= ball_r) @ weights[own]
            total[1, boxes] += (near <= ball_r) @ weights[own]
    return total


def spread(points: np.ndarray, m: int) -> tuple[np.ndarray, float]:
    """Up to ``m`` places far from each other, and the least distance between two of them: 0 if there are fewer."""
    if m > MAX_SPREAD:
        return points[:0], 0.0
    picks, gaps, _ = farthest_first(points, m)
    return points[picks], (gaps[-1] if 1 < len(picks) == m else 0.0)


def must_fail(gap: float, r: float, alpha: float) -> bool:
    """Whether ``k`` picks at radius ``r`` surely leave more than ``z`` weight uncovered, for ``k + z + 1``
    places with weight that lie ``gap`` or more apart: then no pick covers two of them."""
    return gap * (1 - MARGIN) > 2 * (3 + 4 * alpha) * r


def kcenter_outliers(points: np.ndarray, weights: np.ndarray, k: int, z: float, alpha: float, repeats: bool = False):
    """Weighted k-center with outliers by doubling the radius guess.

    ``repeats`` says that points at one place were merged among the first ``k + z + 1``,
    which makes the first guess 0.

    Returns ``(picks, uncovered_after, initial_radius, final_radius, n_guesses)``. The
    first guess that leaves at most ``z`` weight uncovered is taken. A failed ``r = 0``
    is followed by the radius of :func:`zero_rule_radius`, and doubling continues. Guesses
    that must fail (see :func:`must_fail`) are counted without a search.
    """
    r = r0 = 0.0 if repeats else initial_radius(points, k, z)
    guesses = 1
    blocks = Blocks(points)
    total = int(round(float(weights.astype(np.float64).sum())))
    _, gap = spread(points[weights > 0], k + int(z) + 1)
    while True:
        if not must_fail(gap, r, alpha):
            picks, after = greedy_cover(points, weights, k, r, alpha, blocks)
            left = after[-1] if after else total
            if left <= z:
                return picks, after, r0, r, guesses
        r = zero_rule_radius(points, k, z) if r == 0 else 2 * r
        if not np.isfinite(r):
            raise ValueError("the radius guess overflowed; points must be finite")
        guesses += 1


def farthest_first(points: np.ndarray, m: int):
    """Farthest-first traversal from the first row: ``(picks, pick_distances, nearest)``.

    Stops after ``m`` picks or when the farthest remaining distance is 0. ``nearest``
    gives each row its nearest pick, the earliest pick on ties.
    """
    n = points.shape[0]
    if n == 0:
        return [], [], np.zeros(0, dtype=np.int64)
    mind = distances_to(points, points[0])
    nearest = np.zeros(n, dtype=np.int64)
    picks, dists = [0], [None]
    while len(picks) < m:
        c = int(np.argmax(mind))
        if mind[c] <= 0:
            break
        picks.append(c)
        dists.append(float(mind[c]))
        d = distances_to(points, points[c])
        closer = d < mind
        nearest[closer] = len(picks) - 1
        mind = np.where(closer, d, mind)
    return picks, dists, nearest
