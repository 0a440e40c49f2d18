"""Retail jobs over invoice lines, the product catalog and the delivered feed files.

Each job takes a session and the folder holding the tables and returns the result as
a DataFrame; jobs that keep a table write it below the session's checkpoint folder
(``spark.checkpoint.dir``) and return it read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import join_one_row, utc_date
from kestrel.operators import invoices as I
from kestrel.operators import retail as R
from kestrel.session import scratch_table_dir
from kestrel.sources import feed as FD
from kestrel.sources import store
from kestrel.sources import tables as T
from kestrel.sources import text_files

# Default parameters of the reports.
REPORT_COUNTRY = "united_kingdom"
REPORT_TOP = 20


def popularity_report(spark: SparkSession, folder: str, country: str = REPORT_COUNTRY,
                      h: int = REPORT_TOP, target: str | None = None) -> DataFrame:
    """Top ``h`` products by distinct buyers in one country.

    The number of input rows and of distinct qualifying pairs are logged and written to
    ``<target>/counts``.
    """
    lines = T.invoice_lines(spark, folder)
    base = target or scratch_table_dir(spark, "popularity_report")
    store.write_report(R.transaction_counts(lines, country), f"{base}/counts")
    return R.popularity_report(lines, h, country)


def filter_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return R.purchases(T.invoice_lines(spark, folder)).select(*I.INVOICE_COLUMNS)


def filter_country(spark: SparkSession, folder: str, country: str = "ITALY") -> DataFrame:
    return R.in_country(T.invoice_lines(spark, folder), country).select(*I.INVOICE_COLUMNS)


def transaction_counts(spark: SparkSession, folder: str, country: str = "germany") -> DataFrame:
    return R.transaction_counts(T.invoice_lines(spark, folder), country)


def product_customer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_customer_pairs(T.invoice_lines(spark, folder))


def product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_popularity(T.invoice_lines(spark, folder))


def top_products(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    return R.top_products(R.product_popularity(T.invoice_lines(spark, folder)), h)


def products_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return R.products_by_id(R.product_popularity(T.invoice_lines(spark, folder)))


def popularity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.popularity_by_country(T.invoice_lines(spark, folder))


def top_products_per_country(spark: SparkSession, folder: str, h: int = 3) -> DataFrame:
    return R.top_products_per_country(T.invoice_lines(spark, folder), h)


def customer_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_breadth(T.invoice_lines(spark, folder))


def monthly_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_popularity(T.invoice_lines(spark, folder))


def approx_product_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_product_popularity(T.invoice_lines(spark, folder))


def popularity_with_descriptions(spark: SparkSession, folder: str, h: int = 10) -> DataFrame:
    return R.popularity_with_descriptions(T.invoice_lines(spark, folder), T.product_catalog(spark, folder), h)


def products_bought_together(spark: SparkSession, folder: str, h: int = 5) -> DataFrame:
    """For every product the ``h`` products with the most similar buyers, over all countries."""
    return R.bought_together(R.product_customer_pairs(T.invoice_lines(spark, folder)), h)


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    return R.unknown_products(T.invoice_lines(spark, folder), T.product_catalog(spark, folder))


def invoice_line_quality(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Counts of the five checks; the failing rows are written to a quarantine table first."""
    flags = I.quality_flags(T.invoice_lines(spark, folder), T.product_catalog(spark, folder))
    path = quarantine or scratch_table_dir(spark, "invoice_quarantine")
    # The counts need only the rows set aside, so the lines are checked once.
    return I.quality_counts(store.write_table(I.quarantined_rows(flags), path))


def dedupe_invoice_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct invoice rows, written to a table and read back."""
    path = target or scratch_table_dir(spark, "invoice_lines_dedup")
    return store.write_table(I.dedupe_lines(T.invoice_lines(spark, folder)), path)


def _month(ts: str) -> Column:
    return F.trunc(utc_date(F.col(ts)), "month")


def upsert_loads(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Merge the loads into a table keyed by ``(transaction_id, line_no)``, oldest month first.

    The table keeps the latest ``loaded_at`` per key, so re-running a month or restarting
    after a stop leaves the same table. A merge writes the month's lines only (see
    :mod:`kestrel.sources.store`).
    """
    current = None
    for row in lines.select(_month("loaded_at").alias("month")).distinct().orderBy("month").collect():
        batch = lines.where(_month("loaded_at").eqNullSafe(F.lit(row.month))).select(*I.INVOICE_COLUMNS)
        current = store.merge_into(spark, target, batch, I.latest_versions)
    return current if current is not None else I.latest_versions(lines)


def upsert_invoice_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    path = target or scratch_table_dir(spark, "invoice_lines_current")
    return upsert_loads(spark, T.invoice_lines(spark, folder), path)


def current_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity over the latest version of every invoice line."""
    lines = T.invoice_lines(spark, folder)
    return R.product_popularity(I.latest_versions(lines, ["product_id", "quantity", "customer_id", "country"]))


def merge_pair_days(lines: DataFrame, target: str) -> DataFrame:
    """Upsert the load days found in ``lines`` into the pairs table; returns all of the table.

    The table has a partition for each UTC day of ``loaded_at``, holding that day's
    ``[product_id, customer_id, day, first_ts, last_ts]``. Merging a day replaces its own
    partition and touches no other, so a day can be merged again at any time, and many days
    can be caught up in one job. ``lines`` must hold all rows of the days in it.
    """
    days = (
        R.qualifying(lines)
        .groupBy(utc_date(F.col("loaded_at")).alias("load_day"), "product_id", "customer_id",
                 utc_date(F.col("invoice_ts")).alias("day"))
        .agg(F.min("invoice_ts").alias("first_ts"), F.max("invoice_ts").alias("last_ts"))
    )
    (days.repartition("load_day", F.pmod(F.hash("product_id", "customer_id"), F.lit(8)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_day").parquet(target))
    return lines.sparkSession.read.schema(days.schema).parquet(target)


def pairs_table(pair_days: DataFrame) -> DataFrame:
    """``[product_id, customer_id, first_purchase_ts, last_purchase_ts, n_days]`` over all load days."""
    per_day = pair_days.groupBy("product_id", "customer_id", "day").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return per_day.groupBy("product_id", "customer_id").agg(
        F.min("first_ts").alias("first_purchase_ts"),
        F.max("last_ts").alias("last_purchase_ts"),
        F.count("day").cast("int").alias("n_days"),
    )


def daily_pair_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct purchase pairs with first and last purchase time and days bought, merged by load day."""
    path = target or scratch_table_dir(spark, "pair_days")
    return pairs_table(merge_pair_days(T.invoice_lines(spark, folder), path))


def ingest_feed_files(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Load the feed files not loaded yet into ``target``; returns every loaded typed row.

    ``target`` holds ``rows/``, ``quarantine/`` and ``manifest/``. Each run writes its
    rows and rejects below its own ``run=<id>`` folder and then records its files in
    the manifest; only runs in the manifest count. A run stopped before it records
    its files is ignored, and its files are loaded again by the next run, so no file
    is loaded twice or skipped.
    """
    import uuid

    manifest_path = f"{target}/manifest"
    manifest = spark.read.parquet(manifest_path) if store.path_exists(spark, manifest_path) else None
    todo = feed
    if manifest is not None:
        todo = feed.join(manifest.select("file_name").distinct(), "file_name", "left_anti")
    run = uuid.uuid4().hex
    rows, rejects = FD.parse_feed(todo)
    rows.write.mode("overwrite").parquet(f"{target}/rows/run={run}")
    rejects.write.mode("overwrite").parquet(f"{target}/quarantine/run={run}")
    (todo.select("file_name").distinct().withColumn("run", F.lit(run))
     .write.mode("append").parquet(manifest_path))
    return loaded_rows(spark, target, "rows")


def loaded_rows(spark: SparkSession, target: str, part: str) -> DataFrame:
    """Rows (``part='rows'``) or rejects (``part='quarantine'``) of the recorded runs."""
    runs = spark.read.parquet(f"{target}/manifest").select("run").distinct()
    return spark.read.parquet(f"{target}/{part}").join(F.broadcast(runs), "run").drop("run")


def ingest_retail_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Typed invoice rows from the delivered text files (see :mod:`kestrel.sources.feed`),
    loaded into a table with a quarantine of the lines that do not parse."""
    path = target or scratch_table_dir(spark, "retail_feed_ingest")
    return ingest_feed_files(spark, T.retail_feed(spark, folder), path)


def retail_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, rejects = FD.parse_feed(T.retail_feed(spark, folder))
    return rejects


def feed_report(feed: DataFrame, h: int, country: str, base: str) -> DataFrame:
    """Popularity from feed lines ``[file_name, line_no, line]``, parsed once.

    Lines that do not parse go to ``<base>/quarantine``; the number of non-blank lines
    (``n_lines``) and of distinct qualifying pairs in ``country`` (``n_pairs``) are logged
    and written to ``<base>/counts``. ``h`` as in :func:`kestrel.operators.retail.popularity_report`.
    """
    typed = FD.typed_lines(FD.classify_feed(feed)).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    lines = store.write_table(typed.select("file_name", "line_no", "line", "reason", "product_id", "quantity", "customer_id",
                                           "country"), f"{base}/lines")
    store.write_table(FD.rejected_lines(lines), f"{base}/quarantine")
    rows = lines.where(F.col("reason").isNull())
    n_lines = lines.agg(F.count_if(~F.col("reason").eqNullSafe("blank")).alias("n_lines"))
    pairs = R.product_customer_pairs(rows, country).agg(F.count(F.lit(1)).cast("long").alias("n_pairs"))
    store.write_report(join_one_row(n_lines, pairs), f"{base}/counts")
    return R.popularity_report(rows, h, country)


def popularity_report_from_feed(spark: SparkSession, folder: str, country: str = "all", h: int = 20,
                                target: str | None = None) -> DataFrame:
    """The whole popularity report straight from the feed table (see :func:`feed_report`)."""
    return feed_report(T.retail_feed(spark, folder), h, country, target or scratch_table_dir(spark, "feed_report"))


def popularity_from_text_files(spark: SparkSession, path: str, country: str = "all", h: int = 0,
                               target: str | None = None) -> DataFrame:
    """The popularity report of delivered text files: every product if ``h`` is 0, else the top ``h``.

    ``path`` is a file, a folder or a pattern. See :func:`feed_report` for what is written.
    """
    return feed_report(text_files.feed_files(spark, path), h, country, target or scratch_table_dir(spark, "text_file_report"))
