"""Loading landed order-feed files into a typed order-lines table, exactly once.

Layout under the caller's folders:

* ``table``      typed good lines, Parquet, partitioned by ``load_batch``;
* ``quarantine`` bad lines with their reason, partitioned the same way;
* ``ledger``     one row per committed file: file_name, load_batch, committed_at.

A run takes every file not yet in the ledger, writes its good and bad lines
under a new ``load_batch`` id, and only then appends the files to the
ledger.  The ledger append (one small file) is the commit point: readers see
only rows whose (file_name, load_batch) is in the ledger.  If a run stops
before its ledger append, its partial batch is invisible and the next run
loads those files again under a fresh batch id, so no line is lost or
counted twice.  A file redelivered under another name is a new file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.feed import FEED_KEY, ORDER_COLUMNS, classify_lines, good_lines, latest_per_key

LOADED_COLUMNS = FEED_KEY + ORDER_COLUMNS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed_files(spark: SparkSession, ledger: str) -> DataFrame:
    """(file_name, load_batch) of every committed file."""
    if not _exists(spark, ledger):
        return spark.createDataFrame([], "file_name string, load_batch string")
    return spark.read.parquet(ledger).select("file_name", "load_batch")


def load_feed(spark: SparkSession, feed: DataFrame, table: str, quarantine: str, ledger: str) -> int:
    """Load every not-yet-committed file of ``feed``; returns the number of files committed."""
    done = committed_files(spark, ledger).select("file_name")
    pending = feed.join(done, "file_name", "left_anti")
    batch = f"batch-{uuid.uuid4().hex}"
    classified = classify_lines(pending).withColumn("load_batch", F.lit(batch))
    # Materialise once: the same classified rows feed the table, the quarantine and the ledger.
    classified = classified.checkpoint(eager=True)
    files = classified.select("file_name").distinct()
    if files.isEmpty():
        return 0
    (classified.filter(F.col("reason").isNull()).select(*LOADED_COLUMNS, "load_batch")
     .write.mode("append").partitionBy("load_batch").parquet(table))
    (classified.filter(F.col("reason").isNotNull())
     .select("file_name", "line_no", "received_at", "reason", "line", "load_batch")
     .write.mode("append").partitionBy("load_batch").parquet(quarantine))
    entries = files.withColumn("load_batch", F.lit(batch)).withColumn("committed_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(ledger)
    return files.count()


def _committed_rows(spark: SparkSession, path: str, ledger: str, cols) -> DataFrame:
    done = committed_files(spark, ledger)
    if not _exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    return rows.join(done, ["file_name", "load_batch"], "left_semi").select(*cols)


def read_loaded(spark: SparkSession, table: str, ledger: str) -> DataFrame:
    """The committed order lines."""
    rows = _committed_rows(spark, table, ledger, LOADED_COLUMNS)
    if rows is None:
        return spark.createDataFrame([], "file_name string, line_no int, received_at timestamp_ntz, "
                                         "customerID bigint, orderID bigint, productID bigint, "
                                         "numberOfProduct int, orderDate date, status string")
    return rows


def read_quarantine(spark: SparkSession, quarantine: str, ledger: str) -> DataFrame:
    """The committed quarantined lines, with their reasons."""
    rows = _committed_rows(spark, quarantine, ledger, ["file_name", "line_no", "received_at", "reason", "line"])
    if rows is None:
        return spark.createDataFrame([], "file_name string, line_no int, received_at timestamp_ntz, "
                                         "reason string, line string")
    return rows


MERGED_COLUMNS = ["orderID", "productID", "customerID", "numberOfProduct", "orderDate", "status",
                  "received_at", "file_name", "line_no"]


# Order ids per state-table partition.  New orders arrive with new ids, so a
# batch of landed files touches few ranges; resent lines touch their old range.
ORDER_IDS_PER_PARTITION = 1 << 20


def upsert_order_lines(spark: SparkSession, feed: DataFrame, table: str,
                       ids_per_partition: int = ORDER_IDS_PER_PARTITION) -> DataFrame:
    """Upsert the feed's good lines into the order-line state table at ``table``.

    The state holds one row per (orderID, productID): the line with the
    latest received_at, then greatest file_name, then greatest line_no.
    Taking that maximum over (state + new lines) gives the same state in
    whatever order files are merged, and merging the same files again
    changes nothing.

    The table is partitioned by orderID range (``order_range``), a function
    of the key, so a key lives in exactly one partition.  Only the ranges the
    new lines touch are read, merged and rewritten (dynamic partition
    overwrite); the rest of the table is left alone.  The merged ranges are
    checkpointed before they replace the partitions they were read from.
    """
    part = F.floor(F.col("orderID") / F.lit(ids_per_partition)).cast("bigint")
    incoming = latest_per_key(good_lines(feed)).select(*MERGED_COLUMNS).withColumn("order_range", part)
    if _exists(spark, table):
        touched = incoming.select("order_range").distinct()
        current = spark.read.parquet(table).join(touched, "order_range", "left_semi") \
            .select(*MERGED_COLUMNS, "order_range")
        incoming = latest_per_key(incoming.unionByName(current)).select(*MERGED_COLUMNS) \
            .withColumn("order_range", part)
    merged = incoming.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_range").parquet(table))
    return spark.read.parquet(table).select(*MERGED_COLUMNS)
