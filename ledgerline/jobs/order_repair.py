"""Repair exported order lines: one spelling per status, gaps filled from the same order, copies folded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.published import PublishedTable

LINE = ["customerID", "orderID", "productID", "numberOfProduct", "orderDate", "status"]
#: What all lines of an order share.
SHARED = ["customerID", "orderDate", "status"]


def repaired(purchases: DataFrame) -> DataFrame:
    """One row per distinct repaired line, with the number of rows it stands for.

    A gap is filled where the order's other lines agree on one value.  Only
    lines with a gap meet their order; all others go past that join.
    """
    status = F.lower(F.trim("status"))
    tidy = purchases.withColumn("status", F.when(status != "", status)).groupBy(*LINE).agg(F.count(F.lit(1)).alias("copies"))
    gap = F.lit(False)
    for name in SHARED:
        gap = gap | F.col(name).isNull()
    gap = gap & F.col("orderID").isNotNull()
    agreed = [F.when(F.min(name) == F.max(name), F.min(name)).alias(f"_{name}") for name in SHARED]
    orders = tidy.where("orderID is not null").groupBy("orderID").agg(*agreed, F.max(gap).alias("_gap")).where("_gap")
    filled = tidy.where(gap).join(orders, "orderID").select(
        *[F.coalesce(name, f"_{name}").alias(name) if name in SHARED else F.col(name) for name in LINE], "copies")
    return tidy.where(~gap).union(filled).groupBy(*LINE).agg(F.sum("copies").alias("copies"))


def repair_job(purchases: DataFrame, table: PublishedTable) -> DataFrame:
    """Write the repaired lines in place of the earlier ones and return them."""
    folder = table.write(repaired(purchases))
    table.change(lambda _: {"order_lines": folder})
    return table.spark.read.parquet(folder)


ORDER_LINES_REPAIR_SQL = """
WITH t AS (
  SELECT * REPLACE (NULLIF(LOWER(TRIM(status, ' ')), '') AS status) FROM purchases
), o AS (
  SELECT orderID AS id,
         CASE WHEN COUNT(DISTINCT customerID) = 1 THEN MIN(customerID) END AS c,
         CASE WHEN COUNT(DISTINCT orderDate) = 1 THEN MIN(orderDate) END AS d,
         CASE WHEN COUNT(DISTINCT status) = 1 THEN MIN(status) END AS s
  FROM t WHERE orderID IS NOT NULL GROUP BY orderID
), f AS (
  SELECT COALESCE(customerID, c) AS customerID, orderID, productID, numberOfProduct,
         COALESCE(orderDate, d) AS orderDate, COALESCE(status, s) AS status
  FROM t LEFT JOIN o ON o.id = t.orderID
)
SELECT *, COUNT(*) AS copies FROM f GROUP BY ALL
"""
