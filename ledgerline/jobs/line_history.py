"""The full history of every order line, with the period in which each version was valid.

Files may be loaded in any order.  A late one can put a version between two
others, so all versions are kept, also those that changed nothing, and the
periods of a line are worked out anew whenever a file touches its range of
order ids.  Other ranges keep their folders.  Versions and periods of all
touched ranges are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.running import exact_median
from ledgerline.plans import feed
from ledgerline.sources.published import PublishedTable

KEY = ["orderID", "productID"]
VALUES = ["customerID", "numberOfProduct", "orderDate", "status"]
VERSIONS = "orderID bigint, productID bigint, received_at timestamp_ntz, latest struct<file_name:string,line_no:int,customerID:bigint,numberOfProduct:int,orderDate:date,status:string>"
HISTORY = "orderID bigint, productID bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, customerID bigint, numberOfProduct int, orderDate date, status string"
#: Order ids in a range: what is rewritten when one of its lines gets a new version.
IDS_PER_RANGE = 1 << 20


def one_per_arrival(versions: DataFrame) -> DataFrame:
    """Of versions that arrived together, the one from the greatest file and line."""
    return versions.groupBy(*KEY, "received_at").agg(F.max("latest").alias("latest"))


def periods(versions: DataFrame) -> DataFrame:
    """Rows of the history: versions that differ from the one before, each valid until the next."""
    in_turn = Window.partitionBy(*KEY).orderBy("received_at")
    values = F.struct(*[F.col("latest")[name].alias(name) for name in VALUES])
    rows = versions.select(*KEY, F.col("received_at").alias("valid_from"), values.alias("now"), F.lag(values).over(in_turn).alias("before"))
    changed = rows.where("before is null or not now <=> before")
    later = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("valid_from"))
    return changed.select(*KEY, "valid_from", later.alias("valid_to"), "now.*")


def load(lines: DataFrame, table: PublishedTable, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Take feed lines into the history.  Lines that it has already change nothing."""
    spark = table.spark
    good = feed.good_lines(lines).where("orderID is not null and productID is not null")
    part = F.floor(F.col("orderID") / F.lit(ids_per_range)).cast("string").alias("part")
    incoming = one_per_arrival(good.select(*KEY, "received_at", F.struct("file_name", "line_no", *VALUES).alias("latest")))
    new = table.write(incoming.select("*", part), "part")
    touched = {str(row[0]) for row in spark.read.parquet(new).select(F.col("part").cast("string")).distinct().collect()} if not incoming.isEmpty() else set()

    def merged(now: dict) -> dict | None:
        if not touched:
            return None
        old = [now["versions"][name] for name in sorted(touched) if name in now.get("versions", {})]
        rows = spark.read.schema(VERSIONS).parquet(*(f"{new}/part={name}" for name in sorted(touched)), *old)
        versions = table.write(one_per_arrival(rows).select("*", part), "part")
        kept = spark.read.schema(VERSIONS).parquet(*(f"{versions}/part={name}" for name in sorted(touched)))
        history = table.write(periods(kept).select("*", part), "part")
        return {kind: {**now.get(kind, {}), **{name: f"{path}/part={name}" for name in touched}} for kind, path in (("versions", versions), ("history", history))}

    table.change(merged)


def read_history(table: PublishedTable) -> DataFrame:
    """One row per period of an order line; the last one has no end."""
    folders = table.current()[1].get("history", {})
    if not folders:
        return table.spark.createDataFrame([], HISTORY)
    return table.spark.read.schema(HISTORY).parquet(*folders.values())


def status_moves(history: DataFrame) -> DataFrame:
    """One row per change of an order line's status, with the hours that the earlier status lasted."""
    in_turn = Window.partitionBy(*KEY).orderBy("valid_from")
    rows = history.select(*KEY, "valid_from", "status", F.lag(F.struct("status")).over(in_turn).alias("before"))
    begins = rows.where("before is null or not status <=> before.status")
    stays = begins.select(*KEY, F.col("status").alias("to_status"), "valid_from", F.lag(F.struct("status", "valid_from")).over(in_turn).alias("before"))
    # Times without a zone are subtracted as such: a change of clocks doesn't count.
    seconds = (F.col("valid_from") - F.col("before.valid_from")).cast("interval second").cast("decimal(18,6)").cast("double")
    return stays.where("before is not null").select(*KEY, F.col("before.status").alias("from_status"), "to_status", (seconds / 3600).alias("hours"))


def status_transitions(history: DataFrame) -> DataFrame:
    """How often order lines move from one status to another, how many lines do, and the median time it takes."""
    moves, kind = status_moves(history), ["from_status", "to_status"]
    per_line = moves.groupBy(*KEY, *kind).agg(F.count(F.lit(1)).alias("moves"))
    counts = per_line.groupBy(*kind).agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("lines"))
    medians = exact_median(moves, kind, "hours", "median_hours").select(F.struct(*kind).alias("_kind"), "median_hours")
    return counts.join(medians, F.struct(*kind).eqNullSafe(F.col("_kind"))).drop("_kind")


ORDER_LINE_HISTORY_SQL = f"""
WITH p AS ({feed.ORDER_FEED_PARSE_SQL}), v AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY orderID, productID, received_at ORDER BY file_name DESC, line_no DESC) AS place
  FROM p WHERE NOT malformed AND orderID IS NOT NULL AND productID IS NOT NULL
), c AS (
  SELECT *, LAG(received_at) OVER w IS NULL OR customerID IS DISTINCT FROM LAG(customerID) OVER w
    OR numberOfProduct IS DISTINCT FROM LAG(numberOfProduct) OVER w OR orderDate IS DISTINCT FROM LAG(orderDate) OVER w
    OR status IS DISTINCT FROM LAG(status) OVER w AS opens
  FROM v WHERE place = 1 WINDOW w AS (PARTITION BY orderID, productID ORDER BY received_at)
)
SELECT orderID, productID, received_at AS valid_from, LEAD(received_at) OVER (PARTITION BY orderID, productID ORDER BY received_at) AS valid_to,
       customerID, numberOfProduct, orderDate, status
FROM c WHERE opens
"""

STATUS_TRANSITIONS_SQL = f"""
WITH h AS ({ORDER_LINE_HISTORY_SQL}), c AS (
  SELECT *, ROW_NUMBER() OVER w = 1 OR status IS DISTINCT FROM LAG(status) OVER w AS opens
  FROM h WINDOW w AS (PARTITION BY orderID, productID ORDER BY valid_from)
), m AS (
  SELECT orderID, productID, LAG(status) OVER w AS from_status, status AS to_status, ROW_NUMBER() OVER w AS place,
         (EPOCH_US(valid_from) - EPOCH_US(LAG(valid_from) OVER w)) / 3.6e9 AS hours
  FROM c WHERE opens WINDOW w AS (PARTITION BY orderID, productID ORDER BY valid_from)
)
SELECT from_status, to_status, COUNT(*) AS moves, COUNT(DISTINCT (orderID, productID)) AS lines, MEDIAN(hours) AS median_hours
FROM m WHERE place > 1 GROUP BY ALL
"""
