"""Point sets: parsing delivered point files, validating typed vector sets, cleaning pickups.

A point is ``[set_name, point_id, coords: array<double>]``; ``point_id`` is unique within
its set and gives the set's order, which the solvers use to break ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.sources.feed import strip_cr

# Reasons a point line is rejected, in the order they are tested.
POINT_REASONS = ["blank", "not_number", "not_finite", "dimension"]
# Validity checks of typed vector points, in report order.
VECTOR_CHECKS = ["null_coords", "bad_element", "wrong_dimension", "bad_weight", "valid"]

_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _most_common(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """Per group, the value with the largest count, the smaller value on ties."""
    best = F.max(F.struct(F.col(n), (-F.col(value)).alias("neg")))
    return counts.groupBy(group).agg(best.alias("_b")).select(
        group, (-F.col("_b.neg")).cast("int").alias("dim")
    )


def _split_fields(line: Column) -> Column:
    raw = F.split(line, ",", -1)
    # Drop empty fields at the end only, then trim spaces around each field.
    kept = F.filter(raw, lambda x, i: i < F.size(raw) - _trailing_empties(raw))
    return F.transform(kept, lambda x: F.trim(x))


def _trailing_empties(raw: Column) -> Column:
    # Number of empty strings at the end of the array.
    rev = F.reverse(raw)
    first_non_empty = F.array_position(F.transform(rev, lambda x: x != ""), True)
    return F.when(first_non_empty == 0, F.size(raw)).otherwise(first_non_empty - 1)


def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Every point-file line with its fields, ``dim`` of its set and ``reason`` (null for points).

    The set's dimension is the most common field count among its all-number lines,
    the smaller count on ties: a small aggregate broadcast back to the lines.
    """
    prepared = (
        lines.select("set_name", "line_no", strip_cr(F.col("line")).alias("line"))
        .withColumn("_f", _split_fields(F.col("line")))
        .withColumn("_n", F.size("_f"))
        .withColumn("_blank", (F.col("_n") == 0) | (F.trim(F.col("line")) == ""))
        .withColumn("_num", F.forall("_f", lambda x: x.rlike(_NUMBER_RE)))
    )
    numeric = prepared.where(~F.col("_blank") & F.col("_num"))
    counts = numeric.groupBy("set_name", "_n").agg(F.count(F.lit(1)).alias("_cnt"))
    dims = _most_common(counts, "set_name", "_n", "_cnt")
    joined = prepared.join(F.broadcast(dims), "set_name", "left")
    values = F.transform("_f", lambda x: x.cast("double"))
    finite = F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(~F.col("_num"), "not_number")
        .when(~finite, "not_finite")
        .when(F.col("_n") != F.col("dim"), "dimension")
    )
    return joined.withColumn("_v", F.when(~F.col("_blank") & F.col("_num"), values)).withColumn("reason", reason)


def parsed_points(classified: DataFrame) -> DataFrame:
    """``[set_name, point_id, coords, dim]`` for the lines that are points; ``point_id = line_no``."""
    return classified.where(F.col("reason").isNull()).select(
        "set_name",
        F.col("line_no").cast("long").alias("point_id"),
        F.col("_v").alias("coords"),
        F.col("dim").cast("int").alias("dim"),
    )


def rejected_point_lines(classified: DataFrame) -> DataFrame:
    """``[set_name, line_no, line, reason]`` for the lines that are not points."""
    return classified.where(F.col("reason").isNotNull()).select("set_name", "line_no", "line", "reason")


def parse_point_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split point-file lines into (points, rejected lines); every line lands in exactly one."""
    classified = classify_point_lines(lines)
    return parsed_points(classified), rejected_point_lines(classified)


def point_set_summary(lines: DataFrame) -> DataFrame:
    """Per set: ``n_lines, n_points, n_rejected, dim, n_distinct`` before any clustering."""
    classified = classify_point_lines(lines)
    per_set = classified.groupBy("set_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_points"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.first("dim", ignorenulls=True).cast("int").alias("dim"),
    )
    distinct = (
        parsed_points(classified)
        .select("set_name", F.transform("coords", lambda x: x + F.lit(0.0)).alias("c"))
        .distinct()
        .groupBy("set_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return per_set.join(distinct, "set_name", "left").select(
        "set_name",
        F.col("n_lines").cast("long"),
        F.col("n_points").cast("long"),
        F.col("n_rejected").cast("long"),
        "dim",
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
    )


def _vector_flags(vectors: DataFrame) -> DataFrame:
    counts = (
        vectors.where(F.col("coords").isNotNull())
        .groupBy("set_name", F.size("coords").alias("_n"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    dims = _most_common(counts, "set_name", "_n", "_cnt")
    bad_element = F.exists("coords", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
    return (
        vectors.join(F.broadcast(dims), "set_name", "left")
        .withColumn("null_coords", F.col("coords").isNull())
        .withColumn("bad_element", F.coalesce(bad_element, F.lit(False)))
        .withColumn("wrong_dimension", F.col("coords").isNotNull() & (F.size("coords") != F.col("dim")))
        .withColumn("bad_weight", F.col("weight").isNull() | (F.col("weight") < 0))
        .withColumn(
            "valid",
            ~(F.col("null_coords") | F.col("bad_element") | F.col("wrong_dimension") | F.col("bad_weight")),
        )
    )


def valid_vector_points(vectors: DataFrame) -> DataFrame:
    """The valid weighted points ``[set_name, point_id, coords, weight, dim]``.

    Valid: coords present, every element a finite number, the set's dimension (the
    most common length, the shorter on ties), and a weight that is present and >= 0.
    """
    return _vector_flags(vectors).where("valid").select(
        "set_name", "point_id", "coords", "weight", F.col("dim").cast("int").alias("dim")
    )


def vector_quality(vectors: DataFrame) -> DataFrame:
    """``[set_name, check_name, n_rows, dim]``: all five checks for every set."""
    flags = _vector_flags(vectors)
    sums = flags.groupBy("set_name").agg(
        F.first("dim", ignorenulls=True).alias("dim"),
        *[F.sum(F.col(c).cast("long")).alias(c) for c in VECTOR_CHECKS],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in VECTOR_CHECKS)
    return sums.selectExpr("set_name", "dim", f"stack({len(VECTOR_CHECKS)}, {stack}) as (check_name, n_rows)").select(
        "set_name", "check_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.col("dim").cast("int").alias("dim"),
    )


def clean_pickups(pickups: DataFrame) -> DataFrame:
    """One record per reading: the earliest-received copy of each ``point_id``, kept only
    when both coordinates are present. ``[point_id, pickup_ts, lat, lon]``.

    ``min(struct(received_at, ...))`` combines map-side, so a hot id is reduced in every
    task before the shuffle.
    """
    first = F.min(F.struct("received_at", "pickup_ts", "lat", "lon")).alias("_r")
    return (
        pickups.groupBy("point_id")
        .agg(first)
        .select("point_id", "_r.pickup_ts", "_r.lat", "_r.lon")
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )


def pickup_point_set(clean: DataFrame, set_name: str = "pickups") -> DataFrame:
    """Clean pickups as a point set: ``[set_name, point_id, coords = [lat, lon]]``."""
    return clean.select(
        F.lit(set_name).alias("set_name"), "point_id", F.array("lat", "lon").alias("coords")
    )


def pickup_quality(pickups: DataFrame) -> DataFrame:
    """``[check_name, n_rows]``: re_sent, null_coordinate, zero_point and clean.

    One aggregate per ``point_id`` (combined map-side), then one global sum.
    """
    per_id = pickups.groupBy("point_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum((F.col("lat").isNull() | F.col("lon").isNull()).cast("long")).alias("nn"),
        F.sum(((F.col("lat") == 0) & (F.col("lon") == 0)).cast("long")).alias("nz"),
        F.min(F.struct("received_at", "lat", "lon")).alias("first"),
    )
    total = per_id.agg(
        (F.sum("c") - F.count(F.lit(1))).alias("re_sent"),
        F.sum("nn").alias("null_coordinate"),
        F.sum("nz").alias("zero_point"),
        F.count(F.when(F.col("first.lat").isNotNull() & F.col("first.lon").isNotNull(), 1)).alias("clean"),
    )
    return total.selectExpr(
        "stack(4, 're_sent', re_sent, 'null_coordinate', null_coordinate, "
        "'zero_point', zero_point, 'clean', clean) as (check_name, n_rows)"
    ).select("check_name", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))
