"""Readers for the typed Parquet tables: invoice lines, the product catalog, pickups and vector points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_catalog")


def retail_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_feed")


def pickup_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pickup_points")


def point_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "point_lines")


def vector_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_points")
