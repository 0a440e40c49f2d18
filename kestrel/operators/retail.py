"""Distinct-buyer popularity of products, from typed invoice lines.

A product's popularity is the number of distinct customers with at least one purchase
line for it. Purchase lines have ``quantity > 0``; returns and zero lines never cancel
a purchase. Products compare exactly (case and spaces count), customers as numbers,
and countries ignoring letter case only, with nothing trimmed.

All of it is plain DataFrame work: Catalyst plans each report as a scan, a filter,
a partial and a final hash aggregate on the distinct pairs, and a bounded top-k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_month, with_global_position
from kestrel.session import scratch_table_dir
from kestrel.sources.store import write_table

ALL_COUNTRIES = "all"


def _is_all(country: str | None) -> bool:
    return country is None or country.lower() == ALL_COUNTRIES


def purchases(lines: DataFrame) -> DataFrame:
    """Keep purchase lines (``quantity > 0``), repeated rows kept, all columns unchanged."""
    return lines.where(F.col("quantity") > 0)


def in_country(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Keep the lines of one country, ignoring letter case only; ``'all'`` keeps every line.

    A null country never matches a named country. Nothing is trimmed, so ``'Italy '``
    differs from ``'italy'`` and ``'_'`` differs from a space.
    """
    if _is_all(country):
        return lines
    return lines.where(F.lower(F.col("country")) == F.lit(country.lower()))


def qualifying(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Rows that count for popularity: purchases with a known customer in the country."""
    return in_country(purchases(lines), country).where(F.col("customer_id").isNotNull())


def product_customer_pairs(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Each distinct (product_id, customer_id) purchase pair once."""
    return qualifying(lines, country).select("product_id", "customer_id").distinct()


def product_popularity(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per product: ``[product_id, popularity]``.

    The distinct pairs are found by a hash aggregate on (product, customer) with a
    map-side partial step, so a hot product is pre-reduced in every task before the
    shuffle, then counted per product in a second partial/final aggregate.
    """
    return (
        product_customer_pairs(lines, country)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def bought_together(pairs: DataFrame, h: int) -> DataFrame:
    """The ``h`` products whose buyers overlap most with each product's own.

    ``pairs`` holds distinct ``[product_id, customer_id]``. Returns ``[product_id, position,
    partner_id, n_shared, similarity]``: ``n_shared`` customers bought both, and ``similarity``
    is their share of those who bought either. Ties go to the smaller partner_id; a product
    that shares no buyer is absent.

    Two products meet once per shared customer and are counted in the task that joins them, so
    the rows shuffled grow with pairs of products. No customer has more products than the
    catalog lists, which bounds what one wholesale customer adds.
    """
    # Numbers in the order of the product ids stand in for them: they count and sort faster than strings.
    # Written once, as counting again might number them differently.
    products = write_table(
        pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy("product_id")
        .withColumn("number", F.monotonically_increasing_id()), scratch_table_dir(pairs.sparkSession, "products"))
    numbered = pairs.join(products, "product_id")
    a = numbered.select("customer_id", F.col("number").alias("a"))
    b = numbered.select("customer_id", F.col("number").alias("b"))
    shared = (a.join(b, "customer_id").where(F.col("a") < F.col("b"))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_shared")))
    scored = (
        shared.join(products.select(F.col("number").alias("a"), F.col("n").alias("n_a")), "a")
        .join(products.select(F.col("number").alias("b"), F.col("n").alias("n_b")), "b")
        .withColumn("similarity", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared")))
    )
    sides = F.array(F.struct(F.col("a").alias("number"), F.col("b").alias("partner")),
                    F.struct(F.col("b").alias("number"), F.col("a").alias("partner")))
    best = Window.partitionBy("number").orderBy(F.col("similarity").desc(), "partner")
    return (
        scored.select(F.inline(sides), "n_shared", "similarity")
        .withColumn("position", F.row_number().over(best)).where(F.col("position") <= h)
        .join(products.select("number", "product_id"), "number")
        .join(products.select(F.col("number").alias("partner"), F.col("product_id").alias("partner_id")), "partner")
        .select("product_id", "position", "partner_id", "n_shared", "similarity")
    )


def _rank_order() -> list[Column]:
    return [F.col("popularity").desc(), F.col("product_id").asc()]


def top_products(popularity: DataFrame, h: int) -> DataFrame:
    """The ``h`` most popular products, ``[position, product_id, popularity]``.

    Ties go to the smaller product_id in code-point order. ``orderBy().limit()`` is
    planned as a bounded top-k in each task, so only ``h`` rows per task move; the
    position is numbered over those ``h`` rows.
    """
    top = popularity.orderBy(*_rank_order()).limit(h)
    return top.select(
        F.row_number().over(Window.orderBy(*_rank_order())).cast("int").alias("position"),
        "product_id",
        "popularity",
    )


def products_by_id(popularity: DataFrame) -> DataFrame:
    """Every product in code-point order of product_id, ``[position, product_id, popularity]``.

    A range-partitioned sort; the position is numbered without gathering the rows.
    """
    ranked = with_global_position(popularity, [F.col("product_id").asc()])
    return ranked.select("position", "product_id", "popularity")


def popularity_report(lines: DataFrame, h: int, country: str = ALL_COUNTRIES) -> DataFrame:
    """The popularity report: the top ``h`` for ``h > 0``; every product by id for ``h = 0``;
    nothing for ``h < 0``. Columns ``[position, product_id, popularity]``.
    """
    pop = product_popularity(lines, country)
    if h > 0:
        return top_products(pop, h)
    if h == 0:
        return products_by_id(pop).withColumn("position", F.col("position").cast("int"))
    return top_products(pop, 1).limit(0)


def transaction_counts(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """The report's two counts in one pass: ``n_rows`` before any filter and ``n_pairs``,
    the distinct qualifying (product, customer) pairs."""
    keep = F.col("quantity") > 0
    keep = keep & F.col("customer_id").isNotNull()
    if not _is_all(country):
        keep = keep & (F.lower(F.col("country")) == F.lit(country.lower()))
    marked = lines.select(
        F.when(keep, F.col("product_id")).alias("p"),
        F.when(keep, F.col("customer_id")).alias("c"),
    )
    # Distinct pairs first (a shuffle on the pair), then two sums: no single-task count_distinct.
    per_pair = marked.groupBy("p", "c").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.when(F.col("p").isNotNull(), F.lit(1))).cast("long").alias("n_pairs"),
    )


def country_group(col: Column) -> Column:
    """Countries compared ignoring letter case, nothing trimmed."""
    return F.lower(col)


def popularity_by_country(lines: DataFrame) -> DataFrame:
    """Popularity of every product in every lower-cased country: ``[country, product_id, popularity]``.

    Rows with a null country are left out; a customer who bought in two countries
    counts in both.
    """
    q = purchases(lines).where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    return (
        q.select(country_group(F.col("country")).alias("country"), "product_id", "customer_id")
        .distinct()
        .groupBy("country", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_per_country(lines: DataFrame, h: int = 3) -> DataFrame:
    """The ``h`` most popular products of each country group, ``[country, position, product_id, popularity]``.

    ``row_number`` filtered by ``<= h`` is planned with a per-task group limit before the
    shuffle, so a big country never moves more than ``h`` rows per task.
    """
    pop = popularity_by_country(lines)
    w = Window.partitionBy("country").orderBy(*_rank_order())
    return (
        pop.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= h)
        .select("country", "position", "product_id", "popularity")
    )


def customer_breadth(lines: DataFrame) -> DataFrame:
    """Distinct products bought by each customer: ``[customer_id, n_products]``."""
    return (
        product_customer_pairs(lines)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_products"))
    )


def monthly_popularity(lines: DataFrame) -> DataFrame:
    """Popularity per UTC calendar month of ``invoice_ts``: ``[month, product_id, popularity]``."""
    return (
        qualifying(lines)
        .select(utc_month(F.col("invoice_ts")).alias("month"), "product_id", "customer_id")
        .distinct()
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def approx_product_popularity(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product, ``[product_id, popularity]``.

    The sketch merges map-side, so no task ever holds a product's customer set; the
    estimate does not depend on repeats or on how the input is split. With
    ``rsd = 0.01`` the error stays well inside 5 percent; the sketch counts small sets
    exactly.
    """
    return (
        qualifying(lines)
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("popularity"))
    )


def popularity_with_descriptions(lines: DataFrame, catalog: DataFrame, h: int = 10,
                                 country: str = ALL_COUNTRIES) -> DataFrame:
    """The top ``h`` labelled from the catalog: ``[position, product_id, popularity, description, list_price]``.

    The join happens after the top-k, on ``h`` rows, so the catalog's size does not matter.
    """
    top = top_products(product_popularity(lines, country), h)
    cat = catalog.select("product_id", "description", "list_price")
    return (
        top.join(cat, "product_id", "left")
        .select("position", "product_id", "popularity", "description", "list_price")
    )


def unknown_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product codes missing from the catalog, exact comparison: ``[product_id, n_rows, n_customers]``.

    The anti-join drops known codes first; the catalog is a dimension table and
    Catalyst broadcasts it when its statistics show it small, else shuffles both.
    """
    unknown = lines.join(catalog.select("product_id"), "product_id", "left_anti")
    per_pair = unknown.groupBy("product_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count("customer_id").cast("long").alias("n_customers"),
    )
