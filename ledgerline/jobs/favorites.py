"""Keep every customer's favourite products, and refresh only those whom new order lines concern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import argmax_with_ties
from ledgerline.operators.spread import spread
from ledgerline.plans import feed, retail
from ledgerline.sources.published import PublishedTable

FAVORITES = "customerID bigint, products array<bigint>"


def favorite_sets(purchases: DataFrame) -> DataFrame:
    """customerID and its products with the most delivered units, in ascending order."""
    return _best_sets(retail.quantity_totals(purchases))


def _best_sets(totals: DataFrame) -> DataFrame:
    best = argmax_with_ties(totals, ["customerID"], "sum_num").select("customerID", "productID")
    return best.groupBy("customerID").agg(F.array_sort(F.collect_set("productID")).alias("products"))


def store(purchases: DataFrame, table: PublishedTable) -> None:
    """Store the favourites of all customers, unless the table holds some already."""
    if not table.current()[0]:
        folder = table.write(favorite_sets(purchases))
        table.change(lambda now: None if now else {"favorites": folder})


def read(table: PublishedTable, name: str = "favorites") -> DataFrame:
    return table.spark.read.schema(FAVORITES).parquet(table.current()[1][name])


def refresh(purchases: DataFrame, lines: DataFrame, batch: str, table: PublishedTable) -> DataFrame:
    """Add order lines to the purchases, refresh the stored favourites, and return whose changed.

    Only customers with a delivered line among ``lines`` can change: theirs are
    worked out from all their purchases, the others' are copied.  ``batch``
    names the lines, so that adding them twice gives the same answer and
    changes nothing.  Returns customerID, before and after.
    """
    if table.current()[1].get("batch") != batch:
        number, now = table.current()
        concerned = retail.delivered(lines).where("customerID is not null").select("customerID").distinct()
        # Summed first, a customer has a row per product here, however many lines it has.
        # Spark would move a semi join before the sums.
        own = spread(retail.quantity_totals(purchases), "customerID").join(concerned, "customerID")
        totals = own.unionByName(retail.quantity_totals(lines)).groupBy("customerID", "productID").agg(F.sum("sum_num").alias("sum_num"))
        kept = read(table).join(concerned, "customerID", "left_anti")
        folder = table.write(kept.unionByName(_best_sets(totals)))
        if not table.publish(number, {"favorites": folder, "before": now["favorites"], "batch": batch}):
            raise RuntimeError("the favourites were refreshed by another run; start again from its purchases")
    old = read(table, "before").withColumnRenamed("products", "before")
    new = read(table).withColumnRenamed("products", "after")
    none = F.array().cast("array<bigint>")
    both = old.join(new, "customerID", "full").select("customerID", F.coalesce("before", none).alias("before"), F.coalesce("after", none).alias("after"))
    return both.where(F.col("before") != F.col("after"))


def _sets_sql(lines: str) -> str:
    return f"""SELECT customerID, list_sort(list(productID)) AS products FROM (
    SELECT customerID, productID, SUM(numberOfProduct) AS n, MAX(SUM(numberOfProduct)) OVER (PARTITION BY customerID) AS most
    FROM {lines} WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL GROUP BY customerID, productID
  ) WHERE n = most GROUP BY customerID"""


FAVORITE_CHANGES_SQL = f"""
WITH m AS ({feed.ORDER_FEED_MERGE_SQL}), a AS (
  SELECT customerID, productID, numberOfProduct, status FROM purchases UNION ALL SELECT customerID, productID, numberOfProduct, status FROM m
), o AS ({_sets_sql("purchases")}), n AS ({_sets_sql("a")})
SELECT customerID, COALESCE(o.products, []) AS before, COALESCE(n.products, []) AS after
FROM o FULL JOIN n USING (customerID) WHERE o.products IS DISTINCT FROM n.products
"""
