"""Structured Streaming over the order feed: running totals, favourites, daily units.

Landed feed rows are read as a file stream.  Each line is parsed with the
same column expressions as the batch queries, and a *streaming aggregation*
keeps, per key, the state that the feed can update:

* for totals and favourites, the current line per (orderID, productID): the
  latest arrival wins, so a line resent later with a new status replaces
  the earlier one;
* for daily units, the first arrival of every distinct typed line.

The aggregation runs in update mode, so each micro-batch emits only the keys
it changed, with their new state.  A ``foreachBatch`` sink writes those rows
under the micro-batch id, overwriting that id's partition, so a replayed
batch after a failure rewrites the same rows instead of adding them again.
Spark's checkpoint records the consumed files and the state store, so a
restarted query neither skips nor repeats input.  The final answers are
cheap aggregations over the emitted state rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.ranking import argmax_with_ties
from ledgerline.plans import feed
from ledgerline.sources.tables import ORDER_FEED

LINE_FIELDS = ["received_at", "file_name", "line_no", "customerID", "numberOfProduct", "orderDate", "status"]


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 16) -> DataFrame:
    """Stream the landed feed rows found at ``source`` (a folder or a glob)."""
    return (spark.readStream.schema(ORDER_FEED)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source))


def _good(stream: DataFrame) -> DataFrame:
    return feed.parse_feed(stream).filter(~F.col("malformed")).drop("malformed")


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))
    return write


def start_latest_lines(stream: DataFrame, state_log: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the current line per (orderID, productID) and emit changes to ``state_log``."""
    good = _good(stream).filter(F.col("orderID").isNotNull() & F.col("productID").isNotNull())
    latest = good.groupBy("orderID", "productID").agg(F.max(F.struct(*LINE_FIELDS)).alias("w"))
    rows = latest.select("orderID", "productID", *[F.col(f"w.{c}").alias(c) for c in LINE_FIELDS])
    writer = (rows.writeStream.outputMode("update").foreachBatch(_write_batch(state_log))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_first_arrivals(stream: DataFrame, state_log: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the first arrival of every distinct typed line and emit changes to ``state_log``."""
    first = _good(stream).groupBy(*feed.ORDER_COLUMNS).agg(F.min("received_at").alias("first_received_at"))
    writer = (first.writeStream.outputMode("update").foreachBatch(_write_batch(state_log))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_lines(spark: SparkSession, state_log: str) -> DataFrame:
    """The current line per (orderID, productID) from the emitted state rows."""
    return feed.latest_per_key(spark.read.parquet(state_log))


def current_first_arrivals(spark: SparkSession, state_log: str) -> DataFrame:
    """Each distinct typed line with its first arrival, from the emitted state rows."""
    return spark.read.parquet(state_log).groupBy(*feed.ORDER_COLUMNS) \
        .agg(F.min("first_received_at").alias("first_received_at"))


def running_totals(lines: DataFrame) -> DataFrame:
    """Delivered units per (customerID, productID) over the current lines."""
    return (lines.filter(F.col("status") == "delivered")
            .groupBy("customerID", "productID")
            .agg(F.sum("numberOfProduct").cast("bigint").alias("sum_num")))


def current_favorites(lines: DataFrame) -> DataFrame:
    """Each customer's products at their maximum current delivered total, ties kept."""
    totals = running_totals(lines).filter(F.col("productID").isNotNull())
    return argmax_with_ties(totals, ["customerID"], "sum_num") \
        .select("customerID", "productID", F.col("sum_num").alias("units"))


def on_time_daily_units(first_arrivals: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Delivered units per order day, counting only lines that arrived within the lateness."""
    return feed.daily_units(first_arrivals, lateness_days)
