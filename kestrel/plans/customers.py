"""Customer segments: customers clustered by how often and how widely they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import coreset as CS
from kestrel.operators import geometry as G
from kestrel.operators import retail as R
from kestrel.session import scratch_table_dir
from kestrel.sources import store
from kestrel.sources import tables as T

DIM = 2
GROUP = ["set_name"]


def buying_habits(lines: DataFrame) -> DataFrame:
    """``[customer_id, n_invoices, n_products]``: distinct invoices and products of each
    customer's purchases. Repeated lines change nothing."""
    def distinct(column: str, name: str) -> DataFrame:
        return (R.qualifying(lines).select("customer_id", column).distinct()
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)))

    return distinct("transaction_id", "n_invoices").join(distinct("product_id", "n_products"), "customer_id")


def customer_segments(spark: SparkSession, folder: str, k: int = 5, z: int = 20, n_buckets: int = 8,
                      target: str | None = None) -> DataFrame:
    """``[customer_id, n_invoices, n_products, segment, distance]``, one row per buying customer.

    The customers are clustered by the two-round coreset method; ``segment`` is the rank of the
    nearest center. The ``z`` customers farthest from every center, the smaller ids first on
    ties, belong to no segment. The centers are written to ``<target>/centers``.
    """
    base = target or scratch_table_dir(spark, "customer_segments")
    habits = store.write_table(buying_habits(T.invoice_lines(spark, folder)), f"{base}/habits")
    points = habits.select(
        F.lit("customers").alias("set_name"), F.col("customer_id").alias("point_id"),
        F.array(F.col("n_invoices").cast("double"), F.col("n_products").cast("double")).alias("coords"),
        "n_invoices", "n_products")
    coreset, solution = CS.coreset_kcenter(points, GROUP, k, z, n_buckets, DIM)
    centers = store.write_table(
        solution.where(F.col("rank").isNotNull()).select("rank", "point_id")
        .join(coreset.select(*GROUP, "point_id", "coords"), "point_id"), f"{base}/centers")
    near = store.write_table(
        G.nearest_center(points, centers, GROUP, DIM, keep=("n_invoices", "n_products")), f"{base}/nearest")
    aside = near.orderBy(F.col("distance").desc(), "point_id").limit(z).select("point_id", F.lit(True).alias("_aside"))
    return near.join(F.broadcast(aside), "point_id", "left").select(
        F.col("point_id").alias("customer_id"), "n_invoices", "n_products",
        F.when(F.col("_aside").isNull(), F.col("center_rank")).alias("segment"), "distance")
