"""Jobs about customers over time: who comes back, what to recommend, and what late loads changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import utc_month
from kestrel.operators import invoices as I
from kestrel.operators import retail as R
from kestrel.session import scratch_table_dir
from kestrel.sources import store
from kestrel.sources import tables as T



def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers who first bought in one month buy in each month after.

    ``[cohort, month, n_customers, n_active]`` for every cohort and month up to the last with
    a purchase, months without any included.
    """
    months = (R.qualifying(T.invoice_lines(spark, folder))
              .select("customer_id", utc_month(F.col("invoice_ts")).alias("month")).distinct())
    # One small array of months for each customer instead of a second pass over the lines.
    customers = months.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    active = customers.select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").count()
    cohorts = active.where("cohort = month").select("cohort", F.col("count").alias("n_customers"))
    last = F.max(F.max("month")).over(Window.partitionBy())
    spans = active.groupBy("cohort").agg(last.alias("last"))
    day = lambda month: F.to_date(F.concat(month, F.lit("-01")))
    steps = F.explode(F.sequence(day(F.col("cohort")), day(F.col("last")), F.expr("interval 1 month")))
    every = spans.select("cohort", steps.alias("day")).select("cohort", F.date_format("day", "yyyy-MM").alias("month"))
    return (every.join(cohorts, "cohort").join(active, ["cohort", "month"], "left")
            .select("cohort", "month", "n_customers", F.coalesce("count", F.lit(0)).cast("long").alias("n_active")))


def popularity_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose popularity of a month is not what it was when the month closed.

    ``[month, product_id, popularity_at_close, popularity_now]``. A version of an invoice line
    counts at the close of its month if it was loaded before and replaced only after it, and
    counts now if nothing replaced it. So each line's versions are looked at once, in order.
    """
    lines = T.invoice_lines(spark, folder).select(*I.LINE_KEY, "loaded_at", "product_id", "quantity", "customer_id", "invoice_ts")
    versions = lines.dropDuplicates([*I.LINE_KEY, "loaded_at"])
    replaced = F.lead("loaded_at").over(Window.partitionBy(*I.LINE_KEY).orderBy("loaded_at"))
    versions = versions.withColumns({"replaced": replaced, "month": utc_month(F.col("invoice_ts"))})
    loaded_by_close = lambda ts: utc_month(ts) <= F.col("month")
    counted = versions.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()).select(
        "month", "product_id", "customer_id", F.col("replaced").isNull().alias("now"),
        (loaded_by_close(F.col("loaded_at")) & ~F.coalesce(loaded_by_close(F.col("replaced")), F.lit(False))).alias("at_close"))
    buyers = counted.groupBy("month", "product_id", "customer_id").agg(F.max("now").alias("now"), F.max("at_close").alias("at_close"))
    return (buyers.groupBy("month", "product_id")
            .agg(F.count_if("at_close").alias("popularity_at_close"), F.count_if("now").alias("popularity_now"))
            .where("popularity_at_close <> popularity_now"))


def recommend_products(spark: SparkSession, folder: str, h: int = 5, target: str | None = None) -> DataFrame:
    """Up to ``h`` products for every customer that they have not bought, written to a table.

    ``[customer_id, position, product_id, score]``: the score adds up how similar the product's
    buyers are to those of each product that the customer has (see
    :func:`kestrel.operators.retail.bought_together`).
    """
    base = target or scratch_table_dir(spark, "recommendations")
    pairs = store.write_table(R.product_customer_pairs(T.invoice_lines(spark, folder)), f"{base}/pairs")
    partners = store.write_table(R.bought_together(pairs, h), f"{base}/partners")
    scored = (pairs.join(partners, "product_id").groupBy("customer_id", F.col("partner_id").alias("product_id"))
              .agg(F.round(F.sum("similarity"), 9).alias("score"))
              .join(pairs, ["customer_id", "product_id"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return store.write_table(scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= h)
                             .select("customer_id", "position", "product_id", "score"), f"{base}/products")


def popularity_forecast(spark: SparkSession, folder: str, first_forecast: int = 4, target: str | None = None) -> DataFrame:
    """How many customers will buy each product in each month, forecast from the months before.

    ``[month, product_id, forecast, popularity]`` from the ``first_forecast``-th month on and
    for the month after the last, where ``popularity`` is null. A forecast lies between the
    product's popularity in the month before and its share of all months before, taken of
    the month before. How far it leans to the share is what would have given the least total
    error up to then. The total
    error of the forecasts and of repeating the month before are logged and written to
    ``<target>/errors``.
    """
    base = target or scratch_table_dir(spark, "popularity_forecast")
    lines = R.qualifying(T.invoice_lines(spark, folder))
    seen = store.write_table(lines.groupBy(utc_month(F.col("invoice_ts")).alias("month"), "product_id")
                             .agg(F.countDistinct("customer_id").alias("popularity")), f"{base}/monthly")
    start, end = seen.agg(F.min("month"), F.max("month")).first()
    schema = "month string, product_id string, forecast double, popularity long"
    if start is None:
        return spark.createDataFrame([], schema)
    # Every product in every month, and one month more; ``at`` counts the months from 0.
    at = F.months_between(F.to_date(F.concat("month", F.lit("-01"))), F.lit(f"{start}-01").cast("date")).cast("int")
    last = spark.range(1).select(F.months_between(F.lit(f"{end}-01").cast("date"), F.lit(f"{start}-01").cast("date"))).first()[0]
    months = F.explode(F.sequence(F.lit(0), F.lit(int(last) + 1))).alias("at")
    whole = (seen.groupBy("product_id").agg(F.min(at).alias("since")).select("product_id", "since", months)
             .join(seen.select("product_id", at.alias("at"), "popularity"), ["product_id", "at"], "left")
             .withColumn("popularity", F.when(F.col("at") <= int(last), F.coalesce("popularity", F.lit(0)))))
    order = Window.partitionBy("product_id").orderBy("at")
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)  # over one row a month
    levels = (whole.groupBy("at").agg(F.sum("popularity").alias("total"))
              .select("at", F.lag("total").over(Window.orderBy("at")).alias("level"), F.sum("total").over(earlier).alias("all")))
    known = whole.withColumns({"before": F.lag("popularity").over(order),
                               "own": F.sum("popularity").over(order.rowsBetween(Window.unboundedPreceding, -1))})
    known = known.join(levels, "at").withColumn("share", F.col("own") / F.col("all") * F.col("level"))
    leaning = F.explode(F.array(*[F.lit(i / 10) for i in range(11)])).alias("lean")
    tried = (known.where("at > since").select("*", leaning)
             .withColumn("forecast", F.col("before") + F.col("lean") * (F.col("share") - F.col("before"))))
    errors = tried.groupBy("at", "lean").agg(F.coalesce(F.sum(F.abs(F.col("forecast") - F.col("popularity"))), F.lit(0.0)).alias("error"))
    so_far = Window.partitionBy("lean").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    best = errors.withColumn("past", F.sum("error").over(so_far)).groupBy("at").agg(F.min(F.struct("past", "lean"))["lean"].alias("lean"))
    month = F.date_format(F.add_months(F.lit(f"{start}-01").cast("date"), F.col("at")), "yyyy-MM").alias("month")
    found = store.write_table(tried.where(F.col("at") >= first_forecast - 1).join(best, ["at", "lean"])
                              .select(month, "product_id", "forecast", "popularity", "before"), f"{base}/forecasts")
    store.write_report(found.agg(F.sum(F.abs(F.col("forecast") - F.col("popularity"))).alias("forecast_error"),
                                 F.sum(F.abs(F.col("before") - F.col("popularity"))).alias("repeated_error")), f"{base}/errors")
    return found.select("month", "product_id", "forecast", F.col("popularity").cast("long").alias("popularity"))
