"""Readers for delivered text files: every line with its file and its number, from 1.

The results feed :func:`kestrel.sources.feed.parse_feed` and
:func:`kestrel.sources.points.parse_point_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``[file_name, line_no, line]`` of text files, ``file_name`` being the full path.

    A large file is read in blocks by several tasks. Lines are numbered within their block,
    and the line counts of a file's earlier blocks are added.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return lines.join(blocks, ["file_name", "_block"]).select(
        "file_name", (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def feed_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Retail feed files as ``[file_name, line_no, line]``."""
    return read_lines(spark, path)


def point_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Point files as ``[set_name, line_no, line]``; each file is a point set."""
    return read_lines(spark, path).withColumnRenamed("file_name", "set_name")
