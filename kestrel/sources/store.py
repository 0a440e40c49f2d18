"""Parquet tables that jobs write and merge into.

A merged table is a folder of numbered versions, ``v00000001`` and so on. A merge adds a
version with the new rows only, and reading combines the versions, so a merge costs as much
as what it brings. Every ``FOLD_EVERY``-th version holds the whole table, and reading starts
from the newest of these. Spark's ``_SUCCESS`` marker says a version is complete, so a merge
stopped half way leaves the table as it was and can simply run again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Merges after which the table is written as a whole again.
FOLD_EVERY = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(figures: DataFrame, path: str) -> None:
    """Write a one-row table of figures about a run, and log them."""
    for row in write_table(figures, path).collect():
        log.info("%s: %s", path, row.asDict())


def _versions(spark: SparkSession, table: str) -> list[int]:
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[1:]))
    return sorted(out)


def _version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/v{version:08d}"


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of a table whose versions are all whole, or None before the first."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(_version_path(table, versions[-1]))


def read_merged(spark: SparkSession, table: str, combine: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The rows of a merged table, or None before the first merge."""
    versions = _versions(spark, table)
    if not versions:
        return None
    whole = versions[-1] - versions[-1] % FOLD_EVERY
    kept = [_version_path(table, v) for v in versions if v >= whole]
    rows = spark.read.parquet(*kept)
    return rows if len(kept) == 1 else combine(rows)


def merge_into(spark: SparkSession, table: str, rows: DataFrame,
               combine: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``rows`` into the table, which then reads as ``combine(current ∪ rows)``.

    ``combine`` must be idempotent (merging the same rows twice changes nothing), must not
    depend on row order, and must give the same whether parts are combined first; then
    re-running a merge after a stop is safe.
    """
    versions = _versions(spark, table)
    nxt = (versions[-1] + 1) if versions else 1
    if nxt % FOLD_EVERY == 0:
        rows = read_merged(spark, table, combine).unionByName(rows)
    combine(rows).write.mode("overwrite").parquet(_version_path(table, nxt))
    return read_merged(spark, table, combine)
