"""Column helpers shared by the operators: calendar keys in UTC and dense global positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def utc_month(ts: Column) -> Column:
    """'yyyy-MM' of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM")


def next_month(month: Column) -> Column:
    """The calendar month after a 'yyyy-MM'."""
    return F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), "yyyy-MM")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def utc_hour(ts: Column) -> Column:
    """Hour of the day, 0 to 23, of an instant in UTC, whatever the session time zone."""
    return F.hour(F.to_utc_timestamp(ts, F.current_timezone()))


def with_global_position(df: DataFrame, order: list[Column], name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without moving them into one partition.

    A range-partitioned sort spreads the rows; each row gets its index within its
    partition, and a tiny table of per-partition counts (one row per partition,
    broadcast) turns that into a global position. ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
        .withColumn("_row", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1))
        .persist()
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna({"_offset": 0})
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") + 1).cast("long"))
        .drop("_mid", "_part", "_row", "_offset")
    )


def join_one_row(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join two frames of at most one row each side by side (a constant key, no cross join)."""
    return (
        left.withColumn("_one", F.lit(1))
        .join(right.withColumn("_one", F.lit(1)), "_one", how)
        .drop("_one")
    )


def _literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.ArrayType):
        return F.array(*[_literal(v, dtype.elementType) for v in value]).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small DataFrame built from driver-side rows as JVM literals.

    Unlike ``createDataFrame`` on a Python list, the plan holds no Python data source,
    so scanning it several times in one job costs nothing. Meant for a few thousand
    rows at most: picks, radii and other per-group parameters.
    """
    if not rows:
        return spark.createDataFrame([], schema)
    structs = [
        F.struct(*[_literal(v, f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
