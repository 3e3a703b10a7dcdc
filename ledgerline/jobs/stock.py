"""Promise the stock in the catalog to pending order lines, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.running import total_before
from ledgerline.sources.published import PublishedTable

LINE = ["customerID", "orderID", "productID", "numberOfProduct", "orderDate"]
#: Who is served first, NULLs last.
TURN = ["orderDate", "orderID", "customerID", "numberOfProduct"]


def stock_per_product(catalog: DataFrame) -> DataFrame:
    """productID and stock: the smallest count among the rows of an id, 0 if it is unknown or negative."""
    least = F.greatest(F.coalesce(F.min("numberOfProducts"), F.lit(0)), F.lit(0)).cast("bigint")
    return catalog.where("id is not null").groupBy(F.col("id").alias("productID")).agg(least.alias("stock"))


def allocate(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every pending line with the units it gets (``allocated``) and those it lacks (``missing``).

    Equal lines are counted first and served one after the other.  A product
    that everybody waits for is spread over many tasks.
    """
    pending = purchases.where("status = 'pending' and productID is not null and numberOfProduct > 0")
    lines = pending.groupBy(*LINE).agg(F.count(F.lit(1)).alias("_copies"))
    units = F.col("numberOfProduct").cast("bigint")
    queue = total_before(lines.withColumn("_units", units * F.col("_copies")), ["productID"], TURN, "_units", "_before")
    served = queue.join(stock_per_product(catalog), "productID", "left")
    copies = served.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1)))
    left = F.coalesce("stock", F.lit(0)) - F.col("_before") - F.col("_copy") * units
    allocated = F.greatest(F.least(left, units), F.lit(0)).cast("bigint")
    return copies.select(*LINE, allocated.alias("allocated"), (units - allocated).alias("missing"))


def stock_left(allocation: DataFrame, catalog: DataFrame) -> DataFrame:
    """productID, stock and what is left of it, for every id in the catalog."""
    given = allocation.groupBy("productID").agg(F.sum("allocated").alias("_given"))
    rest = F.col("stock") - F.coalesce("_given", F.lit(0))
    return stock_per_product(catalog).join(given, "productID", "left").select("productID", "stock", rest.alias("left"))


def allocation_job(purchases: DataFrame, catalog: DataFrame, table: PublishedTable) -> DataFrame:
    """Write the allocation and the stock left, publish both together and return the allocation."""
    lines = table.write(allocate(purchases, catalog))
    allocation = table.spark.read.parquet(lines)
    rest = table.write(stock_left(allocation, catalog))
    table.change(lambda _: {"allocation": lines, "stock_left": rest})
    return allocation


STOCK_ALLOCATION_SQL = """
WITH s AS (
  SELECT id, GREATEST(COALESCE(MIN(numberOfProducts), 0), 0) AS stock FROM catalog WHERE id IS NOT NULL GROUP BY id
), q AS (
  SELECT *, COALESCE(SUM(numberOfProduct) OVER (
    PARTITION BY productID ORDER BY orderDate NULLS LAST, orderID NULLS LAST, customerID NULLS LAST, numberOfProduct
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM purchases WHERE status = 'pending' AND productID IS NOT NULL AND numberOfProduct > 0
), a AS (
  SELECT q.*, CAST(GREATEST(LEAST(COALESCE(stock, 0) - earlier, numberOfProduct), 0) AS BIGINT) AS allocated
  FROM q LEFT JOIN s ON s.id = q.productID
)
SELECT customerID, orderID, productID, numberOfProduct, orderDate, allocated, numberOfProduct - allocated AS missing FROM a
"""
