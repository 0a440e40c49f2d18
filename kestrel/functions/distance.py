"""The project's one distance: Euclidean, in double precision, squares added from the first
coordinate upwards and the root taken last.

``euclidean(a, b, dim)`` unrolls the sum into plain arithmetic, which stays inside
whole-stage code generation. Points of smaller dimension are padded with zeros up to
``dim``; ``x + 0.0 * 0.0`` leaves a partial sum unchanged, so a padded distance equals
the distance over the point's own coordinates, bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coord(a: Column, i: int) -> Column:
    """Coordinate ``i`` (from 0) of an array column, 0.0 past its end."""
    return F.coalesce(F.get(a, i), F.lit(0.0))


def squared_sum(diffs: list[Column]) -> Column:
    total = diffs[0] * diffs[0]
    for d in diffs[1:]:
        total = total + d * d
    return total


def euclidean(a: Column, b: Column, dim: int) -> Column:
    """Distance between two array columns holding points of dimension at most ``dim``."""
    if dim < 1:
        raise ValueError("dim must be at least 1")
    return F.sqrt(squared_sum([coord(a, i) - coord(b, i) for i in range(dim)]))


def max_dim(df: DataFrame, col: str = "coords") -> int:
    """The largest array length in a column: one small aggregate."""
    row = df.agg(F.max(F.size(col)).alias("d")).collect()[0]
    return int(row["d"] or 1)


def normalized_coords(a: Column) -> Column:
    """Coordinates with -0.0 made 0.0, so that equal points group and join together."""
    return F.transform(a, lambda x: x + F.lit(0.0))
