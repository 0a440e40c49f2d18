"""Keeping invoice lines clean and current: repeats, corrections, quality checks.

Invoice lines arrive as loads. A line is keyed by ``(transaction_id, line_no)``; a later
``loaded_at`` is a correction that replaces the earlier version. Rows equal in key and
``loaded_at`` are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INVOICE_COLUMNS = [
    "transaction_id", "line_no", "product_id", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country", "loaded_at",
]
LINE_KEY = ["transaction_id", "line_no"]

# Names of the quality checks, in report order.
QUALITY_CHECKS = ["null_customer", "non_positive_quantity", "null_country", "unknown_product", "repeated_row"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct invoice row, all ten columns compared exactly, nulls equal.

    Corrections are different rows and all stay. One shuffle on the whole row, with a
    map-side partial step that drops copies inside each task first.
    """
    return lines.select(*INVOICE_COLUMNS).distinct()


def latest_versions(lines: DataFrame, columns: list[str] = INVOICE_COLUMNS) -> DataFrame:
    """The current state: per ``(transaction_id, line_no)`` the row with the greatest ``loaded_at``.

    ``max(struct(loaded_at, ...))`` is an ordinary aggregate, so it is combined
    map-side and does not depend on the order in which loads arrive; a load with an
    older ``loaded_at`` never replaces a newer one. Only the wanted ``columns`` are shuffled.
    """
    rest = [c for c in columns if c not in LINE_KEY and c != "loaded_at"]
    return (
        lines.groupBy(*LINE_KEY)
        .agg(F.max(F.struct("loaded_at", *rest)).alias("_v"))
        .select(*LINE_KEY, *[F.col(f"_v.{c}").alias(c) for c in rest], F.col("_v.loaded_at").alias("loaded_at"))
        .select(*columns)
    )


def quality_flags(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every invoice row with the list of checks it fails, ``failed_checks: array<string>``.

    ``repeated_row`` marks each copy beyond the first of an identical row. Copies share
    their line key and ``loaded_at``, so rows are only sorted by those. The catalog join is
    left to Catalyst, which broadcasts it when its size allows.
    """
    known = catalog.select(F.col("product_id").alias("_known")).distinct()
    copy_no = F.row_number().over(Window.partitionBy(*LINE_KEY, "loaded_at").orderBy(F.lit(1)))
    flagged = (
        lines.select(*INVOICE_COLUMNS)
        .join(known, F.col("product_id") == F.col("_known"), "left")
        .withColumn("_copy", copy_no)
    )
    checks = [
        F.when(F.col("customer_id").isNull(), F.lit("null_customer")),
        F.when(F.col("quantity") <= 0, F.lit("non_positive_quantity")),
        F.when(F.col("country").isNull(), F.lit("null_country")),
        F.when(F.col("_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("_copy") > 1, F.lit("repeated_row")),
    ]
    return flagged.select(
        *INVOICE_COLUMNS,
        F.filter(F.array(*checks), lambda c: c.isNotNull()).alias("failed_checks"),
    )


def quality_counts(flags: DataFrame) -> DataFrame:
    """``[check_name, n_rows]`` for all five checks, 0 where nobody fails."""
    sums = flags.agg(*[
        F.sum(F.when(F.array_contains("failed_checks", name), 1).otherwise(0)).cast("long").alias(name)
        for name in QUALITY_CHECKS
    ])
    stack = ", ".join(f"'{n}', `{n}`" for n in QUALITY_CHECKS)
    return sums.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stack}) as (check_name, n_rows)").select(
        "check_name", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def quarantined_rows(flags: DataFrame) -> DataFrame:
    """The rows that fail at least one check, with the names of the checks."""
    return flags.where(F.size("failed_checks") > 0)
