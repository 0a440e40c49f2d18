"""URL filter lists joined by time: each capture is judged by the entries in force when it was fetched.

A list changes over the years. Its dated entries become intervals in which a domain was
listed, and a capture is blocked if its host or a parent domain lies in one at its fetch
time. All intervals of a domain travel as one row, and the captures of one domain are spread
over several parts, so a host with a large share of all captures is not handled as one key.
Only columns of the capture's address and time are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.staging import spare_names

PARTS = 16  # of the captures of one domain

HOST = r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)"


def host(url: Column) -> Column:
    """The lower-case host of a URL without a final dot; empty if it has none."""
    return F.rtrim(F.regexp_extract(F.lower(F.trim(url)), HOST, 1), F.lit("."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, domain, since, until): when each domain was on each list.

    ``entries`` has one row per change: ``list_name``, ``domain``, ``changed_at`` and
    ``listed`` (true: added, false: removed). A change holds until the next one of the
    same list and domain; the last one holds on (``until`` is null). Of changes at the same
    time, an addition counts. Rows with a null in any of the columns are ignored.
    """
    entries = entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "changed_at", "listed").na.drop()
    changes = entries.groupBy("list_name", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (changes.withColumn("until", F.lead("changed_at").over(following)).where("listed")
            .select("list_name", "domain", F.col("changed_at").alias("since"), "until"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the verdict of the lists at its fetch time.

    ``captures`` needs ``url`` and ``fetched_at``; other columns are passed through. Adds
    ``host``, ``blocked``, ``lists`` (names of the lists that held the host or a parent
    domain, sorted) and ``domain`` (the longest listed one). An interval starts at its
    first instant and ends before the next change.

    A capture without a host or a fetch time matches no entry and is not blocked. Repeated
    captures are returned as often as they occur. Columns with one of the new names are replaced.
    """
    new = ["host", "blocked", "lists", "domain"]
    captures = captures.drop(*new).withColumn("host", host(F.col("url")))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = (captures.where("host <> '' and fetched_at is not null").select("host", "fetched_at").distinct()
             .withColumn("domain", F.explode(parents))
             .withColumn("part", F.pmod(F.xxhash64("host", "fetched_at"), F.lit(PARTS))))
    intervals = (validity_intervals(entries).groupBy("domain")
                 .agg(F.collect_list(F.struct("since", "until", "list_name")).alias("intervals"))
                 .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long")))))
    in_force = F.filter("intervals", lambda i: (F.col("fetched_at") >= i["since"]) & (
        i["until"].isNull() | (F.col("fetched_at") < i["until"])))["list_name"]
    host_, at = spare_names(captures, "_host", "_at")
    verdicts = (asked.join(intervals, ["domain", "part"])
                .select("host", "fetched_at", "domain", in_force.alias("names")).where(F.size("names") > 0)
                .groupBy(F.col("host").alias(host_), F.col("fetched_at").alias(at))
                .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("lists"),
                     F.max_by("domain", F.length("domain")).alias("domain")))
    joined = captures.join(verdicts, (F.col("host") == F.col(host_)) & (F.col("fetched_at") == F.col(at)), "left")
    return (joined.withColumn("blocked", F.col("lists").isNotNull())
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
            .select(*[c for c in captures.columns if c != "host"], *new))
