"""Epoch-versioned tables for ``foreachBatch`` streaming jobs.

A streaming job keeps its state and results as folders ``v<epoch>`` of one table.
Batch ``e`` reads the newest complete version older than ``e`` and writes version
``e``. Structured Streaming re-runs a batch that did not commit with the same epoch
and the same rows, so the rewrite lands on the same folder with the same content:
each input row is counted once, however often the job stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.sources import store


def previous(spark: SparkSession, table: str, epoch: int) -> DataFrame | None:
    """The newest complete version of ``table`` written before ``epoch``, or None."""
    versions = [v for v in store._versions(spark, table) if v < epoch]
    if not versions:
        return None
    return spark.read.parquet(store._version_path(table, versions[-1]))


def all_previous(spark: SparkSession, table: str, epoch: int) -> DataFrame | None:
    """The rows of every complete version of ``table`` written before ``epoch``, or None: for tables
    whose versions hold only the rows that their own batch added."""
    versions = [v for v in store._versions(spark, table) if v < epoch]
    if not versions:
        return None
    return spark.read.parquet(*[store._version_path(table, v) for v in versions])


def latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``, or None."""
    return store.read_current(spark, table)


def write(df: DataFrame, table: str, epoch: int) -> None:
    """Write ``df`` as version ``epoch`` (replacing a half-written attempt of the same epoch)."""
    df.write.mode("overwrite").parquet(store._version_path(table, epoch))
