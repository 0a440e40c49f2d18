"""Streaming jobs: popularity, hourly purchases, quarter-hour pickup counts and pickup alerts.

Each job reads a folder of Parquet files as they arrive (``readStream``), oldest file
first. ``run_*`` processes everything available and stops (``availableNow``), so calling
it again after a stop resumes where the last committed batch ended. The stream's
checkpoint and its output lie below ``work``. Popularity keeps its table in versions
(:mod:`kestrel.streaming.state`).

The windowed counts are streaming aggregates with a watermark in append mode: a window is
written once, when no counted row can come any more. An exact test of each row's arrival
decides what is too late, so the result does not depend on where batches end. Input
arrives in arrival order and events do not come from the future, which keeps the
watermark behind every row that still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import next_month, utc_month
from kestrel.operators import geometry as G
from kestrel.operators import retail as R
from kestrel.sources import store
from kestrel.streaming import state


def _stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _run(stream: DataFrame, work: str, handler, name: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{work}/_stream_{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------------ popularity

def run_streaming_popularity(spark: SparkSession, source: str, schema: T.StructType, work: str,
                             files_per_batch: int = 1) -> DataFrame:
    """Keep distinct-buyer popularity up to date as invoice lines arrive.

    The set of seen (product, customer) pairs is the stream's state
    (``dropDuplicates``), so each batch yields only pairs never seen before; their
    counts per product are added to the previous version of the popularity table.
    Returns the current popularity table ``[product_id, popularity]``.
    """
    lines = _stream(spark, source, schema, files_per_batch)
    new_pairs = R.qualifying(lines).select("product_id", "customer_id").dropDuplicates(["product_id", "customer_id"])
    table = f"{work}/popularity"

    def handle(batch: DataFrame, epoch: int) -> None:
        delta = batch.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
        prev = state.previous(spark, table, epoch)
        merged = delta if prev is None else prev.unionByName(delta)
        state.write(merged.groupBy("product_id").agg(F.sum("popularity").cast("long").alias("popularity")),
                    table, epoch)

    _run(new_pairs, work, handle, "popularity")
    current = state.latest(spark, table)
    if current is None:
        return spark.createDataFrame([], "product_id string, popularity bigint")
    return current


# ---------------------------------------------------------------------- windowed counts

def _window_end(ts: str, seconds: int):
    """End of the UTC window of ``seconds`` that holds the column ``ts``."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(ts) / seconds) + 1) * seconds)


def hourly_purchases(lines: DataFrame) -> DataFrame:
    """Purchase lines and distinct buyers per UTC hour of invoice time, lines up to one day late.

    A line counts when ``quantity > 0`` and it was loaded before its hour's end plus 24
    hours. Works on a stream and on a table. Buyers are first counted one by one, so no
    hour's buyers are held in one row.
    """
    counted = lines.where((F.col("quantity") > 0)
                          & (F.col("loaded_at") < _window_end("invoice_ts", 3600) + F.expr("INTERVAL 24 HOURS")))
    buyers = (counted.withWatermark("invoice_ts", "24 hours")
              .groupBy(F.window("invoice_ts", "1 hour").alias("hour"), "customer_id").agg(F.count("*").alias("n")))
    return (buyers.groupBy(F.window(F.window_time("hour"), "1 hour").alias("w"))
            .agg(F.sum("n").alias("n_lines"), F.count("customer_id").alias("n_customers"))
            .select(F.col("w.start").alias("window_start"), "n_lines", "n_customers"))


def pickup_counts(records: DataFrame) -> DataFrame:
    """Pickups per UTC quarter hour, each reading once, records up to an hour late.

    Only the earliest-received record of a ``point_id`` can count, and only when it arrived
    before its quarter hour's end plus one hour. Copies carry the same reading, so they meet
    in the same window. Works on a stream and on a table.
    """
    located = (F.col("lat").isNotNull() & F.col("lon").isNotNull()).cast("long")
    on_time = F.col("received_at") < _window_end("pickup_ts", 900) + F.expr("INTERVAL 1 HOUR")
    first = (records.withColumns({"located": located, "on_time": on_time}).withWatermark("pickup_ts", "1 hour")
             .groupBy(F.window("pickup_ts", "15 minutes").alias("quarter"), "point_id")
             .agg(F.min(F.struct("received_at", "on_time", "located")).alias("r")))
    return (first.where("r.on_time").groupBy(F.window(F.window_time("quarter"), "15 minutes").alias("w"))
            .agg(F.count("*").alias("n_pickups"), F.sum("r.located").alias("n_located"))
            .select(F.col("w.start").alias("window_start"), "n_pickups", "n_located"))


def _run_windowed(spark: SparkSession, source: str, schema: T.StructType, work: str, name: str, count, event: str,
                  files_per_batch: int, complete: bool) -> DataFrame:
    """Appends final windows to ``<work>/<name>``; ``complete`` adds those still open, which are never stored."""
    path = f"{work}/{name}"
    stream = count(_stream(spark, source, schema, files_per_batch))
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{work}/_stream_{name}").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    final = spark.read.schema(stream.schema).parquet(path)
    if not complete:
        return final
    rows = spark.read.schema(schema).parquet(source)
    last = final.agg(F.max("window_start")).first()[0]
    if last is not None:  # windows close in order, so only later ones can be open
        rows = rows.where(F.col(event) >= F.lit(last))
    return final.unionByName(count(rows).join(final.select("window_start"), "window_start", "left_anti"))


def run_hourly_purchases(spark: SparkSession, source: str, schema: T.StructType, work: str,
                         files_per_batch: int = 1, complete: bool = True) -> DataFrame:
    """:func:`hourly_purchases` of the files that have arrived: ``[window_start, n_lines, n_customers]``."""
    return _run_windowed(spark, source, schema, work, "hourly", hourly_purchases, "invoice_ts", files_per_batch, complete)


def run_pickup_counts(spark: SparkSession, source: str, schema: T.StructType, work: str,
                      files_per_batch: int = 1, complete: bool = True) -> DataFrame:
    """:func:`pickup_counts` of the files that have arrived: ``[window_start, n_pickups, n_located]``."""
    return _run_windowed(spark, source, schema, work, "pickups", pickup_counts, "pickup_ts", files_per_batch, complete)


# ------------------------------------------------------------------------ pickup alerts

def pickup_alerts(records: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Pickups that lie farther from every hotspot of the month before than those hotspots' cost.

    ``hotspots`` is ``[month, rank, point_id, coords, objective]``, a few rows per month, so
    they are sent to every task. A reading is reported once, however often it is re-sent;
    only reported readings are remembered. Months after one without hotspots, or with a
    null cost, have no alerts. Works on a stream and on a table.
    """
    judged = hotspots.where(F.col("objective").isNotNull()).withColumn("month", next_month(F.col("month")))
    threshold = judged.groupBy("month").agg(F.first("objective").alias("threshold"))
    located = records.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        utc_month(F.col("pickup_ts")).alias("month"), "point_id", "pickup_ts", "lat", "lon", F.array("lat", "lon").alias("coords"))
    near = G.nearest_center(located, judged, ["month"], 2, keep=("pickup_ts", "lat", "lon"))
    return (near.join(F.broadcast(threshold), "month").where(F.col("distance") > F.col("threshold"))
            .select("point_id", "pickup_ts", "lat", "lon", "distance", "threshold").dropDuplicates(["point_id"]))


def run_pickup_alerts(spark: SparkSession, source: str, schema: T.StructType, work: str, hotspots: DataFrame,
                      files_per_batch: int = 1) -> DataFrame:
    """:func:`pickup_alerts` of the files that have arrived, each appended in the batch that brings its pickup.

    The hotspots are stored below ``work`` by the first run, and later runs go on with the stored ones.
    """
    stored, path = f"{work}/hotspots", f"{work}/alerts"
    if not store.path_exists(spark, f"{stored}/_SUCCESS"):
        store.write_table(hotspots, stored)
    alerts = pickup_alerts(_stream(spark, source, schema, files_per_batch), spark.read.schema(hotspots.schema).parquet(stored))
    query = (alerts.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", f"{work}/_stream_alerts").outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(alerts.schema).parquet(path)
