"""Mixing sources to target weights without sorting: thresholds on a hash of each document.

Every document has a fixed 48-bit hash. A source's share is filled by the documents whose
hash lies below a threshold, which comes from a histogram: words by source and hash
bucket, added up from below until the budget is reached. Only the bucket that crosses it is
split again, three more times. A larger budget has a higher threshold, so the selections
of growing budgets are nested, and a rerun selects the same documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kestrel.functions.columns import with_global_position
from kestrel.llm import text as T
from kestrel.llm.staging import spare_names, staged

BUCKET_BITS, LEVELS = 12, 4
BROADCAST_SOURCES = 10_000  # sources whose thresholds may be sent to every task: less than a megabyte


@F.arrow_udf(LongType())
def word_count(text: pa.Array) -> pa.Array:
    """Runs without ASCII white space; 0 for null."""
    return pa.array(np.concatenate([words.counts() for _, _, words in T.slices(text, T.SPACED)] or [[]]), pa.int64())


def _targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Adds each source's ``target``: its share of all words by weight, at most ``max_repeats`` times its size.

    What a limit cuts off is shared again by weight among the sources below theirs, until
    none is above. Each step is an aggregate over the sources.
    """
    ranked = with_global_position(sources, [F.col("source").isNull(), F.col("source")], "rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    ranked = staged(ranked.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size")), "weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.col("most") <= F.col("weight") * level
        got = ranked.agg(F.count(F.when(over, 1)).alias("full"), F.sum(F.when(over, F.col("most"))).alias("spent"),
                         F.sum(F.when(~over, F.col("weight"))).alias("open")).first()
        if got.full == full or not got.open:
            break
        full, level = got.full, (total - (got.spent or 0)) / got.open
    return ranked.withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(level))))


def _by_source(rows: DataFrame, sources: DataFrame, count: int, how: str = "inner") -> DataFrame:
    name = spare_names(rows, "_source")[0]
    sources = sources.withColumnRenamed("source", name)
    if count <= BROADCAST_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, F.col("source").eqNullSafe(F.col(name)), how).drop(name)


def _thresholds(sizes: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Adds ``repeats`` (times that all of a source is taken) and ``limit`` (hashes below it are taken once more)."""
    budget = targets.withColumn("repeats", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    budget = staged(budget.withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
                    .withColumn("bucket", F.lit(0).cast("long")), "budgets")
    rows = sizes
    for level in range(1, LEVELS + 1):
        shift = BUCKET_BITS * (LEVELS - level)
        open_buckets = budget.select("source", "bucket")
        rows = _by_source(sizes, open_buckets, count).where(F.shiftright("hash", shift + BUCKET_BITS) == F.col("bucket"))
        filled = rows.groupBy("source", F.shiftright("hash", shift).alias("next")).agg(F.sum("size").alias("words"))
        below = Window.partitionBy("source").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
        filled = (_by_source(filled, budget.select("source", "rest"), count)
                  .withColumn("below", F.coalesce(F.sum("words").over(below), F.lit(0)))
                  .where("below <= rest").groupBy("source")
                  .agg(F.max(F.struct("next", "below", "words")).alias("crossing")))
        budget = _by_source(budget, filled, count, "left").withColumn("bucket", F.coalesce("crossing.next", F.lit(0)))
        if level < LEVELS:
            budget = budget.withColumn("rest", F.col("rest") - F.coalesce("crossing.below", F.lit(0)))
        else:  # the last bucket is taken if that comes closer to the budget
            nearer = F.col("rest") - F.col("crossing.below") > F.col("crossing.words") / 2
            budget = budget.withColumn("limit", F.col("bucket") + F.when(nearer, 1).otherwise(0))
        budget = staged(budget.drop("crossing"), "budgets")
    return budget.select("source", "source_size", "target", "repeats", "limit")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """``documents`` with the number of times that the mix takes each of them.

    Adds ``size`` (words), ``source_size`` (words of its source), ``target`` (words that the
    mix wants from the source), ``copies`` and ``taken`` (``copies * size``). Sources in
    code-point order, null last, have the given weights in turn and share as many words as
    there are in all. No document is taken more than ``max_repeats`` times.

    A source's taken words differ from the target by at most half of the words that share
    one hash, usually one document. Null and blank texts have size 0. Repeated rows have
    equal hashes and are taken alike. Columns that have one of the new names are replaced.
    """
    new = ["size", "source_size", "target", "copies", "taken"]
    size = word_count("text")
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BUCKET_BITS * LEVELS)
    sizes = staged(documents.select("source", size.alias("size"), hashed.alias("hash")), "sizes")
    targets = _targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    count = targets.count()
    limits = _thresholds(sizes, targets, count)
    hash_, repeats, limit = spare_names(documents, "_hash", "_repeats", "_limit")
    limits = limits.withColumnsRenamed({"repeats": repeats, "limit": limit})
    rows = documents.drop(*new).withColumn("size", size).withColumn(hash_, hashed)
    rows = _by_source(rows, limits, count).withColumn(
        "copies", F.col(repeats) + F.when(F.col(hash_) < F.col(limit), 1).otherwise(0))
    return (rows.withColumn("taken", F.col("copies") * F.col("size"))
            .select(*[c for c in documents.columns if c not in new], *new))
