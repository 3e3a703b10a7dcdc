"""Order lines from a stream, with state that is folded while readers go on reading.

Every micro-batch leaves one row per order line that it touched: how many
rows it had of the line, and the latest of them.  Such rows can be merged in
any order and any grouping, so the state of the feed is the merge of all rows
that batches and folds have left.  A fold replaces many folders of them by one
snapshot.

Batches and folds are published in a :class:`PublishedTable`.  Its list also
holds the number of the last batch, so a batch that the stream repeats after
a stop isn't counted again, whether or not a fold has taken it in meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import feed
from ledgerline.sources.published import PublishedTable

LATEST = ["received_at", "file_name", "line_no", "customerID", "numberOfProduct", "orderDate", "status"]
STATE = ("orderID bigint, productID bigint, lines bigint, latest struct<received_at:timestamp_ntz,file_name:string,"
         "line_no:int,customerID:bigint,numberOfProduct:int,orderDate:date,status:string>")


def line_rows(lines: DataFrame) -> DataFrame:
    """State rows of good feed lines, one per line and not yet merged."""
    good = feed.good_lines(lines).where("orderID is not null and productID is not null")
    return good.select("orderID", "productID", F.lit(1).cast("bigint").alias("lines"), F.struct(*LATEST).alias("latest"))


def merge_rows(rows: DataFrame) -> DataFrame:
    """One state row per order line."""
    return rows.groupBy("orderID", "productID").agg(F.sum("lines").alias("lines"), F.max("latest").alias("latest"))


def start(stream: DataFrame, table: PublishedTable, checkpoint: str, fold_every: int = 0) -> StreamingQuery:
    """Consume the feed rows that are there; with ``fold_every``, fold after each so many batches."""

    def keep(batch: DataFrame, number: int) -> None:
        if number > table.current()[1].get("last_batch", -1):
            folder = table.write(merge_rows(line_rows(batch)))
            table.change(lambda now: None if number <= now.get("last_batch", -1) else {"last_batch": number, "folders": [*now.get("folders", []), folder]})
        if fold_every and (number + 1) % fold_every == 0:
            fold(table)

    return stream.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _read(table: PublishedTable, folders: list[str]) -> DataFrame:
    if not folders:
        return table.spark.createDataFrame([], STATE)
    return table.spark.read.schema(STATE).parquet(*folders)


def fold(table: PublishedTable) -> bool:
    """Merge all published state rows into one snapshot; False if there was nothing to do.

    Batches that are published meanwhile stay beside the snapshot.  If another
    fold has replaced the same folders first, this one's result is left unused.
    """
    old = table.current()[1].get("folders", [])
    if len(old) < 2:
        return False
    snapshot = table.write(merge_rows(_read(table, old)))
    return table.change(lambda now: {**now, "folders": [snapshot, *(f for f in now["folders"] if f not in old)]} if set(old) <= set(now["folders"]) else None)


def current_lines(table: PublishedTable) -> DataFrame:
    """One row per order line over exactly the published batches: its latest values and its number of feed lines."""
    merged = merge_rows(_read(table, table.current()[1].get("folders", [])))
    return merged.select("orderID", "productID", *[f"latest.{name}" for name in ("customerID", "numberOfProduct", "orderDate", "status", "received_at")], "lines")


STREAM_STATE_COMPACTION_SQL = f"""
WITH p AS ({feed.ORDER_FEED_PARSE_SQL}), k AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY orderID, productID ORDER BY received_at DESC, file_name DESC, line_no DESC) AS place,
         COUNT(*) OVER (PARTITION BY orderID, productID) AS lines
  FROM p WHERE NOT malformed AND orderID IS NOT NULL AND productID IS NOT NULL
)
SELECT orderID, productID, customerID, numberOfProduct, orderDate, status, received_at, lines FROM k WHERE place = 1
"""
