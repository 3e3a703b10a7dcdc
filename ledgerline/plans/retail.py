"""Retail queries: favourite products, delivered totals and order-line checks.

Inputs are the exported ``shoppers``, ``catalog`` and ``purchases`` tables
(see :mod:`ledgerline.sources.tables`).  Nothing in those exports is
enforced: ids repeat, any column may be NULL, and one customer places a large
share of all lines.  The rules every query follows:

* A line counts as delivered only when ``status`` is exactly ``'delivered'``;
  ``'Delivered'`` or ``'delivered '`` do not.
* Favourites keep every tied product and drop NULL keys and NULL totals
  before competing.
* Repeated shopper or catalog ids multiply rows; nothing is de-duplicated.
* Spend is compared as an exact decimal (prices have at most two decimals),
  so ties do not depend on floating-point summation order.

Aggregations run before joins wherever the result allows it, so the large
``purchases`` table is shuffled once, already reduced to one row per
(customer, product) by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.checks import check_foreign_key, check_primary_key
from ledgerline.operators.pairs import co_occurring_pairs
from ledgerline.operators.sketches import approx_distinct, bernoulli_sample, heavy_hitters
from ledgerline.operators.ranking import argmax_with_ties, rank_within, rank_global
from ledgerline.operators.spread import spread

DELIVERED = "delivered"
# Exact decimal type used for catalog prices when spend must compare exactly.
PRICE_DECIMAL = "decimal(18,2)"


def delivered(purchases: DataFrame) -> DataFrame:
    """Order lines whose status is exactly 'delivered'."""
    return purchases.filter(F.col("status") == DELIVERED)


def customer_product_totals(purchases: DataFrame) -> DataFrame:
    """Delivered units per (customerID, productID); NULL keys form their own groups."""
    return (delivered(purchases)
            .groupBy("customerID", "productID")
            .agg(F.sum("numberOfProduct").cast("bigint").alias("sum_num")))


def quantity_totals(purchases: DataFrame) -> DataFrame:
    """Totals that can compete for a favourite: no NULL key and a non-NULL total.

    Dropping NULL quantities before grouping gives the same groups as
    dropping NULL totals afterwards, and keeps the shuffle smaller.
    """
    lines = (delivered(purchases)
             .filter(F.col("customerID").isNotNull() & F.col("productID").isNotNull()
                     & F.col("numberOfProduct").isNotNull())
             .select("customerID", "productID", "numberOfProduct"))
    return (spread(lines, "customerID", "productID")
            .groupBy("customerID", "productID")
            .agg(F.sum("numberOfProduct").cast("bigint").alias("sum_num")))


def favorite_ids_by_quantity(purchases: DataFrame) -> DataFrame:
    """(customerID, productID, sum_num) for every product at its customer's maximum."""
    return argmax_with_ties(quantity_totals(purchases), ["customerID"], "sum_num")


def catalog_prices(catalog: DataFrame) -> DataFrame:
    """Per catalog id, the sum of its rows' non-NULL prices as an exact decimal.

    A line paired with every catalog row of its product spends
    ``qty * price_1 + qty * price_2 + ...`` = ``qty * (price_1 + price_2 + ...)``,
    so one row per id is enough and the join cannot fan out.
    """
    return (catalog.filter(F.col("id").isNotNull() & F.col("price").isNotNull())
            .groupBy("id")
            .agg(F.sum(F.col("price").cast(PRICE_DECIMAL)).alias("price_sum")))


def spend_totals(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """(customerID, productID, spend) at catalog price, exact, for known products.

    Quantities are summed per (customer, product) first; with exact decimals
    ``sum(qty) * price`` equals the per-line sum, so the wide table is
    reduced before it meets the catalog.
    """
    units = quantity_totals(purchases)
    prices = catalog_prices(catalog)
    return (units.join(prices, units["productID"] == prices["id"], "inner")
            .select("customerID", "productID",
                    (F.col("sum_num").cast("decimal(20,0)") * F.col("price_sum")).alias("spend")))


def favorite_ids_by_spend(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """(customerID, productID, spend) for every product at its customer's maximum spend."""
    return argmax_with_ties(spend_totals(purchases, catalog), ["customerID"], "spend")


def _label_favorites(shoppers: DataFrame, catalog: DataFrame, winners: DataFrame) -> DataFrame:
    """Attach product names, then keep every shopper row (NULL product if none)."""
    names = catalog.filter(F.col("id").isNotNull()).select(F.col("id").alias("_pid"), F.col("name").alias("productName"))
    named = winners.join(names, winners["productID"] == names["_pid"], "inner") \
        .select(F.col("customerID").alias("_cid"), "productName")
    people = shoppers.select(F.col("id").alias("customerID"), F.col("name").alias("customerName"))
    return (people.join(named, people["customerID"] == named["_cid"], "left")
            .select("customerID", "customerName", "productName"))


def favorite_by_quantity(shoppers: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each shopper's most-ordered products by delivered units, ties kept.

    The winner is chosen before the catalog lookup: if the only winner is
    missing from the catalog the shopper gets a NULL product, never the
    runner-up.
    """
    return _label_favorites(shoppers, catalog, favorite_ids_by_quantity(purchases))


def favorite_by_spend(shoppers: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each shopper's products with the highest delivered spend at catalog price.

    Unknown products drop out before competing, since they have no price.
    """
    return _label_favorites(shoppers, catalog, favorite_ids_by_spend(purchases, catalog))


def favorite_names(favorites: DataFrame) -> DataFrame:
    """The two-column report: shopper name and favourite product name."""
    return favorites.select("customerName", "productName")


def product_units_delivered(purchases: DataFrame) -> DataFrame:
    """Delivered units, lines and distinct buyers per product id (NULL id its own group)."""
    return (delivered(purchases).groupBy("productID")
            .agg(F.sum("numberOfProduct").cast("bigint").alias("units"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("customerID").alias("buyers")))


def _customer_spend_exact(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """customerID, units, orders and exact decimal spend over delivered lines."""
    lines = delivered(purchases).filter(F.col("customerID").isNotNull())
    counts = lines.groupBy("customerID").agg(
        F.sum("numberOfProduct").cast("bigint").alias("units"),
        F.count_distinct("orderID").alias("orders"))
    pair_units = (lines.filter(F.col("productID").isNotNull() & F.col("numberOfProduct").isNotNull())
                  .groupBy("customerID", "productID")
                  .agg(F.sum("numberOfProduct").alias("q")))
    prices = catalog_prices(catalog)
    spend = (pair_units.join(prices, pair_units["productID"] == prices["id"], "inner")
             .groupBy(F.col("customerID").alias("_cid"))
             .agg(F.sum(F.col("q").cast("decimal(20,0)") * F.col("price_sum")).alias("spend")))
    return (counts.join(spend, counts["customerID"] == spend["_cid"], "left")
            .select("customerID", "units", "orders", "spend"))


def customer_spend_totals(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Delivered units, distinct orders and spend at catalog price per customer."""
    exact = _customer_spend_exact(purchases, catalog)
    return exact.select("customerID", "units", "orders", F.col("spend").cast("double").alias("spend"))


def spend_rank_global(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank of every customer with spend, highest first, ties sharing a rank.

    The rank compares exact decimal spend and is computed with
    :func:`rank_global`, which never gathers all customers in one task.
    """
    pairs = spend_totals(purchases, catalog)
    exact = pairs.groupBy("customerID").agg(F.sum("spend").alias("spend"))
    ranked = rank_global(exact, "spend", descending=True, nulls_first=False)
    return ranked.select("customerID", F.col("spend").cast("double").alias("spend"), "rank")


def top_buyers_per_product(purchases: DataFrame) -> DataFrame:
    """For each product, the customers with the most delivered units of it, ties kept."""
    winners = argmax_with_ties(quantity_totals(purchases), ["productID"], "sum_num")
    return winners.select("productID", "customerID", F.col("sum_num").alias("units"))


def favorite_product_popularity(purchases: DataFrame) -> DataFrame:
    """How many customers have each product among their favourites by units."""
    winners = favorite_ids_by_quantity(purchases)
    per_customer = winners.groupBy(F.col("customerID").alias("_cid")).agg(F.count(F.lit(1)).alias("_n"))
    tagged = winners.join(per_customer, winners["customerID"] == per_customer["_cid"])
    return (tagged.groupBy("productID")
            .agg(F.count_distinct("customerID").alias("fans"),
                 F.count(F.when(F.col("_n") == 1, F.lit(1))).alias("sole_fans")))


def favorite_quantity_vs_spend(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Customers whose favourite products by units differ from those by spend."""
    units = (favorite_ids_by_quantity(purchases).groupBy("customerID")
             .agg(F.array_sort(F.collect_set("productID")).alias("by_units")))
    spend = (favorite_ids_by_spend(purchases, catalog).groupBy(F.col("customerID").alias("_cid"))
             .agg(F.array_sort(F.collect_set("productID")).alias("by_spend")))
    empty = F.array().cast("array<bigint>")
    both = units.join(spend, units["customerID"] == spend["_cid"], "full_outer")
    out = both.select(F.coalesce(F.col("customerID"), F.col("_cid")).alias("customerID"),
                      F.coalesce(F.col("by_units"), empty).alias("by_units"),
                      F.coalesce(F.col("by_spend"), empty).alias("by_spend"))
    return out.filter(F.col("by_units") != F.col("by_spend"))


def shoppers_without_favorite(shoppers: DataFrame, catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shopper rows that get only the NULL-product row in the favourites report, and why.

    Each customer id gets the furthest stage it reaches: 1 = has delivered
    lines, 2 = has a competing (customer, product) total, 3 = a winner exists
    in the catalog.  Shoppers below stage 3 get no favourite.
    """
    lines = delivered(purchases).filter(F.col("customerID").isNotNull())
    stage1 = lines.select("customerID").distinct().withColumn("_stage", F.lit(1))
    winners = favorite_ids_by_quantity(purchases)
    stage2 = winners.select("customerID").distinct().withColumn("_stage", F.lit(2))
    known = catalog.filter(F.col("id").isNotNull()).select(F.col("id").alias("_pid")).distinct()
    stage3 = (winners.join(known, winners["productID"] == known["_pid"], "left_semi")
              .select("customerID").distinct().withColumn("_stage", F.lit(3)))
    stages = (stage1.unionByName(stage2).unionByName(stage3)
              .groupBy(F.col("customerID").alias("_cid")).agg(F.max("_stage").alias("_stage")))
    people = shoppers.select(F.col("id").alias("customerID"), F.col("name").alias("customerName"))
    joined = people.join(stages, people["customerID"] == stages["_cid"], "left")
    reason = (F.when(F.col("_stage").isNull(), F.lit("no_delivered_lines"))
              .when(F.col("_stage") == 1, F.lit("no_quantities"))
              .when(F.col("_stage") == 2, F.lit("favourite_not_in_catalog")))
    return (joined.filter(F.col("_stage").isNull() | (F.col("_stage") < 3))
            .select("customerID", "customerName", reason.alias("reason")))


def order_status_counts(purchases: DataFrame) -> DataFrame:
    """Lines and units per customer and raw, un-normalised status value."""
    return (purchases.groupBy("customerID", "status")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("numberOfProduct").cast("bigint").alias("units")))


def catalog_never_delivered(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog rows whose id (or NULL id) never appears on a delivered line."""
    # Distinct ids first: the delivered lines shrink to one row per product
    # (map-side) before they meet the catalog.
    sold = delivered(purchases).filter(F.col("productID").isNotNull()).select("productID").distinct()
    return catalog.join(sold, catalog["id"] == sold["productID"], "left_anti") \
        .select("id", "name", "price", "numberOfProducts")


def oversold_products(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Catalog rows whose delivered units exceed the stock the catalog lists."""
    units = (delivered(purchases).filter(F.col("productID").isNotNull())
             .groupBy(F.col("productID").alias("_pid"))
             .agg(F.sum("numberOfProduct").cast("bigint").alias("units")))
    stock = catalog.filter(F.col("id").isNotNull() & F.col("numberOfProducts").isNotNull())
    joined = stock.join(units, stock["id"] == units["_pid"], "inner") \
        .filter(F.col("units") > F.col("numberOfProducts"))
    return joined.select("id", "name", "numberOfProducts", "units",
                         (F.col("units") - F.col("numberOfProducts")).cast("bigint").alias("excess"))


def monthly_favorite_by_quantity(purchases: DataFrame) -> DataFrame:
    """Each customer's most-ordered products in each calendar month, ties kept."""
    monthly = (delivered(purchases)
               .filter(F.col("customerID").isNotNull() & F.col("productID").isNotNull()
                       & F.col("orderDate").isNotNull() & F.col("numberOfProduct").isNotNull())
               .groupBy("customerID", F.trunc("orderDate", "month").alias("month"), "productID")
               .agg(F.sum("numberOfProduct").cast("bigint").alias("units")))
    return argmax_with_ties(monthly, ["customerID", "month"], "units") \
        .select("customerID", "month", "productID", "units")


def inactive_shopper_demand(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Delivered lines and units still going to shopper ids marked banned or canceled."""
    flagged = (shoppers.filter(F.col("id").isNotNull())
               .groupBy(F.col("id").alias("customerID"))
               .agg(F.max(F.col("status").isin("banned", "canceled")).alias("_inactive"),
                    F.array_sort(F.collect_set("status")).alias("statuses"))
               .filter(F.col("_inactive")))
    demand = (delivered(purchases).filter(F.col("customerID").isNotNull())
              .groupBy(F.col("customerID").alias("_cid"))
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum("numberOfProduct").cast("bigint").alias("units")))
    return (flagged.join(demand, flagged["customerID"] == demand["_cid"], "inner")
            .select("customerID", "statuses", "lines", "units"))


def orders_before_join(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Order lines dated before the ordering shopper's join date."""
    lines = purchases.filter(F.col("customerID").isNotNull() & F.col("orderDate").isNotNull()) \
        .select("customerID", "orderID", "productID", "orderDate")
    people = shoppers.filter(F.col("id").isNotNull() & F.col("joinDate").isNotNull()) \
        .select(F.col("id").alias("_sid"), "joinDate")
    return (lines.join(people, (lines["customerID"] == people["_sid"])
                       & (lines["orderDate"] < people["joinDate"]), "inner")
            .select("customerID", "orderID", "productID", "orderDate", "joinDate"))


def duplicate_order_lines(purchases: DataFrame) -> DataFrame:
    """Order lines stored two or more times as exact copies, with the copy count."""
    cols = ["customerID", "orderID", "productID", "numberOfProduct", "orderDate", "status"]
    return spread(purchases, *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def customer_order_span(purchases: DataFrame) -> DataFrame:
    """First and last delivered order date and distinct delivered orders per customer."""
    return (delivered(purchases).filter(F.col("customerID").isNotNull())
            .groupBy("customerID")
            .agg(F.min("orderDate").alias("first_order"), F.max("orderDate").alias("last_order"),
                 F.count_distinct("orderID").alias("orders"))
            .withColumn("active_days", F.datediff("last_order", "first_order")))


def repeat_product_buyers(purchases: DataFrame) -> DataFrame:
    """(customer, product) pairs delivered in two or more distinct orders."""
    lines = (delivered(purchases)
             .filter(F.col("customerID").isNotNull() & F.col("productID").isNotNull()
                     & F.col("orderID").isNotNull())
             .select("customerID", "productID", "orderID", "numberOfProduct"))
    return (spread(lines, "customerID", "productID")
            .groupBy("customerID", "productID")
            .agg(F.count_distinct("orderID").alias("orders"),
                 F.sum("numberOfProduct").cast("bigint").alias("units"))
            .filter(F.col("orders") >= 2))


def top_products_per_customer(purchases: DataFrame, k: int = 3) -> DataFrame:
    """Each customer's top-k products by delivered units; ties at the cut are kept."""
    totals = quantity_totals(purchases).withColumnRenamed("sum_num", "units")
    return rank_within(totals, ["customerID"], "units", descending=True, max_rank=k) \
        .select("customerID", "productID", "units", "rank")


def shopper_key_violations(shoppers: DataFrame) -> DataFrame:
    """Shopper ids that are NULL or repeated, with row and distinct-row counts."""
    full = F.struct(*[F.col(c) for c in shoppers.columns])
    return (shoppers.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(full).alias("distinct_rows"))
            .filter(F.col("id").isNull() | (F.col("rows") > 1)))


def catalog_key_violations(catalog: DataFrame) -> DataFrame:
    """Catalog ids that are NULL or repeated, and how many distinct prices the copies carry."""
    return (catalog.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("price").alias("prices"))
            .filter(F.col("id").isNull() | (F.col("rows") > 1)))


def order_line_key_violations(purchases: DataFrame) -> DataFrame:
    """(orderID, productID) keys that repeat or contain NULL, with row counts."""
    return check_primary_key(purchases, ["orderID", "productID"])


def order_reference_orphans(purchases: DataFrame, shoppers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order line and failing reference ('customer' or 'product')."""
    cols = ["customerID", "orderID", "productID"]
    lines = purchases.select(*cols)
    customers = check_foreign_key(lines, shoppers, "customerID", "id").withColumn("ref", F.lit("customer"))
    products = check_foreign_key(lines, catalog, "productID", "id").withColumn("ref", F.lit("product"))
    return customers.unionByName(products)


def frequent_product_pairs(purchases: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products delivered together in at least ``min_orders`` distinct orders."""
    return co_occurring_pairs(delivered(purchases), "orderID", "productID", min_baskets=min_orders,
                              out=("product_a", "product_b", "orders"))


def approx_distinct_buyers_per_product(purchases: DataFrame) -> DataFrame:
    """Estimated distinct customers per product over delivered lines (HyperLogLog)."""
    lines = delivered(purchases).filter(F.col("productID").isNotNull())
    return approx_distinct(lines, ["productID"], "customerID", out="buyers")


def approx_heavy_hitter_products(purchases: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products taking at least ``min_share`` of all delivered units."""
    return heavy_hitters(delivered(purchases), "productID", "numberOfProduct", min_share, out="units")


def sample_orders_by_status(purchases: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A random sample keeping each order line with probability ``fraction``.

    Each raw status value (NULL included) is a stratum, and every stratum is
    sampled at the same fraction.
    """
    return bernoulli_sample(purchases, fraction, seed)


def customer_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-order month have delivered lines in later months.

    One row per cohort (a month's first day) and number of calendar months
    since; ``share`` is that of the cohort's customers.
    """
    lines = delivered(purchases).filter(F.col("customerID").isNotNull() & F.col("orderDate").isNotNull())
    months = lines.select("customerID", F.trunc("orderDate", "month").alias("month")).distinct()
    first = months.groupBy("customerID").agg(F.min("month").alias("cohort"))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    counts = (months.join(first, "customerID").groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("customers")))
    # A cohort has one row per month by now; its size is the row of month 0.
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / size)


def delivered_status_variants(purchases: DataFrame) -> DataFrame:
    """Lines left out of every delivered total because their status only looks delivered.

    A variant is a status that is 'delivered' after trimming spaces and
    lower-casing but is not exactly 'delivered' ('Delivered', 'DELIVERED',
    'delivered ').  One row per customer (NULL included) and raw variant,
    with its lines and units, to size what the exact-status rule excludes.
    """
    near = (F.lower(F.trim(F.col("status"))) == DELIVERED) & (F.col("status") != DELIVERED)
    return (purchases.filter(near).groupBy("customerID", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("numberOfProduct").cast("bigint").alias("units")))


def shopper_status_normalised(shoppers: DataFrame) -> DataFrame:
    """Shopper rows per status after trimming and lower-casing, with the raw spellings seen."""
    norm = F.lower(F.trim(F.col("status")))
    return (shoppers.groupBy(norm.alias("status"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"),
                 F.array_sort(F.collect_set("status")).alias("spellings")))


CUSTOMER_PRODUCT_TOTALS_SQL = """
SELECT customerID, productID, CAST(SUM(numberOfProduct) AS BIGINT) AS sum_num
FROM purchases WHERE status = 'delivered'
GROUP BY customerID, productID
"""

_QTY_WINNERS_SQL = """
qty AS (
  SELECT customerID, productID, SUM(numberOfProduct) AS total
  FROM purchases
  WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL
  GROUP BY customerID, productID
  HAVING SUM(numberOfProduct) IS NOT NULL
), qty_win AS (
  SELECT q.customerID, q.productID, q.total FROM qty q
  JOIN (SELECT customerID, MAX(total) AS m FROM qty GROUP BY customerID) b
    ON q.customerID = b.customerID AND q.total = b.m
)"""

_SPEND_WINNERS_SQL = """
spend AS (
  SELECT p.customerID, p.productID,
         SUM(p.numberOfProduct * CAST(c.price AS DECIMAL(18,2))) AS total
  FROM purchases p JOIN catalog c ON c.id = p.productID
  WHERE p.status = 'delivered' AND p.customerID IS NOT NULL AND p.productID IS NOT NULL
  GROUP BY p.customerID, p.productID
  HAVING SUM(p.numberOfProduct * CAST(c.price AS DECIMAL(18,2))) IS NOT NULL
), spend_win AS (
  SELECT s.customerID, s.productID, s.total FROM spend s
  JOIN (SELECT customerID, MAX(total) AS m FROM spend GROUP BY customerID) b
    ON s.customerID = b.customerID AND s.total = b.m
)"""

FAVORITE_BY_QUANTITY_SQL = f"""
WITH {_QTY_WINNERS_SQL}
SELECT s.id AS customerID, s.name AS customerName, n.productName
FROM shoppers s LEFT JOIN (
  SELECT w.customerID, c.name AS productName FROM qty_win w JOIN catalog c ON c.id = w.productID
) n ON n.customerID = s.id
"""

FAVORITE_BY_SPEND_SQL = f"""
WITH {_SPEND_WINNERS_SQL}
SELECT s.id AS customerID, s.name AS customerName, n.productName
FROM shoppers s LEFT JOIN (
  SELECT w.customerID, c.name AS productName FROM spend_win w JOIN catalog c ON c.id = w.productID
) n ON n.customerID = s.id
"""

FAVORITE_NAMES_SQL = f"""
SELECT customerName, productName FROM ({FAVORITE_BY_QUANTITY_SQL}) f
"""

PRODUCT_UNITS_DELIVERED_SQL = """
SELECT productID, CAST(SUM(numberOfProduct) AS BIGINT) AS units, COUNT(*) AS lines,
       COUNT(DISTINCT customerID) AS buyers
FROM purchases WHERE status = 'delivered' GROUP BY productID
"""

CUSTOMER_SPEND_TOTALS_SQL = """
WITH lines AS (
  SELECT * FROM purchases WHERE status = 'delivered' AND customerID IS NOT NULL
), spend AS (
  SELECT l.customerID, SUM(l.numberOfProduct * CAST(c.price AS DECIMAL(18,2))) AS spend
  FROM lines l JOIN catalog c ON c.id = l.productID GROUP BY l.customerID
)
SELECT l.customerID, CAST(SUM(l.numberOfProduct) AS BIGINT) AS units,
       COUNT(DISTINCT l.orderID) AS orders, CAST(ANY_VALUE(s.spend) AS DOUBLE) AS spend
FROM lines l LEFT JOIN spend s ON s.customerID = l.customerID
GROUP BY l.customerID
"""

SPEND_RANK_GLOBAL_SQL = """
WITH lines AS (
  SELECT * FROM purchases WHERE status = 'delivered' AND customerID IS NOT NULL
), spend AS (
  SELECT l.customerID, SUM(l.numberOfProduct * CAST(c.price AS DECIMAL(18,2))) AS spend
  FROM lines l JOIN catalog c ON c.id = l.productID GROUP BY l.customerID
)
SELECT customerID, CAST(spend AS DOUBLE) AS spend,
       CAST(RANK() OVER (ORDER BY spend DESC) AS BIGINT) AS rank
FROM spend WHERE spend IS NOT NULL
"""

TOP_BUYERS_PER_PRODUCT_SQL = """
WITH qty AS (
  SELECT customerID, productID, SUM(numberOfProduct) AS total
  FROM purchases
  WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL
  GROUP BY customerID, productID HAVING SUM(numberOfProduct) IS NOT NULL
)
SELECT q.productID, q.customerID, CAST(q.total AS BIGINT) AS units FROM qty q
JOIN (SELECT productID, MAX(total) AS m FROM qty GROUP BY productID) b
  ON q.productID = b.productID AND q.total = b.m
"""

FAVORITE_PRODUCT_POPULARITY_SQL = f"""
WITH {_QTY_WINNERS_SQL}, n AS (SELECT customerID, COUNT(*) AS k FROM qty_win GROUP BY customerID)
SELECT w.productID, COUNT(DISTINCT w.customerID) AS fans,
       COUNT(*) FILTER (WHERE n.k = 1) AS sole_fans
FROM qty_win w JOIN n ON n.customerID = w.customerID
GROUP BY w.productID
"""

FAVORITE_QUANTITY_VS_SPEND_SQL = f"""
WITH {_QTY_WINNERS_SQL}, {_SPEND_WINNERS_SQL},
u AS (SELECT customerID, list_sort(list(DISTINCT productID)) AS ids FROM qty_win GROUP BY customerID),
s AS (SELECT customerID, list_sort(list(DISTINCT productID)) AS ids FROM spend_win GROUP BY customerID)
SELECT COALESCE(u.customerID, s.customerID) AS customerID,
       COALESCE(u.ids, []::BIGINT[]) AS by_units, COALESCE(s.ids, []::BIGINT[]) AS by_spend
FROM u FULL OUTER JOIN s ON u.customerID = s.customerID
WHERE COALESCE(u.ids, []::BIGINT[]) <> COALESCE(s.ids, []::BIGINT[])
"""

SHOPPERS_WITHOUT_FAVORITE_SQL = f"""
WITH {_QTY_WINNERS_SQL},
d AS (SELECT DISTINCT customerID FROM purchases WHERE status = 'delivered'),
named AS (SELECT DISTINCT w.customerID FROM qty_win w WHERE EXISTS (SELECT 1 FROM catalog c WHERE c.id = w.productID))
SELECT s.id AS customerID, s.name AS customerName,
       CASE WHEN s.id IS NULL OR s.id NOT IN (SELECT customerID FROM d WHERE customerID IS NOT NULL)
              THEN 'no_delivered_lines'
            WHEN s.id NOT IN (SELECT customerID FROM qty_win) THEN 'no_quantities'
            ELSE 'favourite_not_in_catalog' END AS reason
FROM shoppers s
WHERE s.id IS NULL OR s.id NOT IN (SELECT customerID FROM named)
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT customerID, status, COUNT(*) AS lines, CAST(SUM(numberOfProduct) AS BIGINT) AS units
FROM purchases GROUP BY customerID, status
"""

CATALOG_NEVER_DELIVERED_SQL = """
SELECT id, name, price, numberOfProducts FROM catalog c
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.status = 'delivered' AND p.productID = c.id)
"""

OVERSOLD_PRODUCTS_SQL = """
WITH u AS (
  SELECT productID, SUM(numberOfProduct) AS units FROM purchases
  WHERE status = 'delivered' AND productID IS NOT NULL GROUP BY productID
)
SELECT c.id, c.name, c.numberOfProducts, CAST(u.units AS BIGINT) AS units,
       CAST(u.units - c.numberOfProducts AS BIGINT) AS excess
FROM catalog c JOIN u ON u.productID = c.id
WHERE c.numberOfProducts IS NOT NULL AND u.units > c.numberOfProducts
"""

MONTHLY_FAVORITE_BY_QUANTITY_SQL = """
WITH m AS (
  SELECT customerID, CAST(date_trunc('month', orderDate) AS DATE) AS month, productID,
         SUM(numberOfProduct) AS units
  FROM purchases
  WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL
    AND orderDate IS NOT NULL
  GROUP BY 1, 2, 3 HAVING SUM(numberOfProduct) IS NOT NULL
)
SELECT m.customerID, m.month, m.productID, CAST(m.units AS BIGINT) AS units FROM m
JOIN (SELECT customerID, month, MAX(units) AS best FROM m GROUP BY 1, 2) b
  ON b.customerID = m.customerID AND b.month = m.month AND b.best = m.units
"""

INACTIVE_SHOPPER_DEMAND_SQL = """
WITH f AS (
  SELECT id AS customerID, list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
  FROM shoppers WHERE id IS NOT NULL GROUP BY id
  HAVING bool_or(status IN ('banned', 'canceled'))
), d AS (
  SELECT customerID, COUNT(*) AS lines, CAST(SUM(numberOfProduct) AS BIGINT) AS units
  FROM purchases WHERE status = 'delivered' AND customerID IS NOT NULL GROUP BY customerID
)
SELECT f.customerID, f.statuses, d.lines, d.units FROM f JOIN d ON d.customerID = f.customerID
"""

ORDERS_BEFORE_JOIN_SQL = """
SELECT p.customerID, p.orderID, p.productID, p.orderDate, s.joinDate
FROM purchases p JOIN shoppers s ON s.id = p.customerID
WHERE p.orderDate IS NOT NULL AND s.joinDate IS NOT NULL AND p.orderDate < s.joinDate
"""

DUPLICATE_ORDER_LINES_SQL = """
SELECT customerID, orderID, productID, numberOfProduct, orderDate, status, COUNT(*) AS copies
FROM purchases GROUP BY ALL HAVING COUNT(*) > 1
"""

CUSTOMER_ORDER_SPAN_SQL = """
SELECT customerID, MIN(orderDate) AS first_order, MAX(orderDate) AS last_order,
       COUNT(DISTINCT orderID) AS orders,
       CAST(MAX(orderDate) - MIN(orderDate) AS INTEGER) AS active_days
FROM purchases WHERE status = 'delivered' AND customerID IS NOT NULL GROUP BY customerID
"""

REPEAT_PRODUCT_BUYERS_SQL = """
SELECT customerID, productID, COUNT(DISTINCT orderID) AS orders,
       CAST(SUM(numberOfProduct) AS BIGINT) AS units
FROM purchases
WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL AND orderID IS NOT NULL
GROUP BY customerID, productID HAVING COUNT(DISTINCT orderID) >= 2
"""

TOP_PRODUCTS_PER_CUSTOMER_SQL = """
WITH qty AS (
  SELECT customerID, productID, SUM(numberOfProduct) AS units
  FROM purchases
  WHERE status = 'delivered' AND customerID IS NOT NULL AND productID IS NOT NULL
  GROUP BY customerID, productID HAVING SUM(numberOfProduct) IS NOT NULL
), r AS (
  SELECT customerID, productID, CAST(units AS BIGINT) AS units,
         CAST(RANK() OVER (PARTITION BY customerID ORDER BY units DESC) AS BIGINT) AS rank
  FROM qty
)
SELECT * FROM r WHERE rank <= 3
"""

SHOPPER_KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT (id, name, email, joinDate, status)) AS distinct_rows
FROM shoppers GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
"""

CATALOG_KEY_VIOLATIONS_SQL = """
SELECT id, COUNT(*) AS rows, COUNT(DISTINCT price) AS prices
FROM catalog GROUP BY id HAVING id IS NULL OR COUNT(*) > 1
"""

ORDER_LINE_KEY_VIOLATIONS_SQL = """
SELECT orderID, productID, COUNT(*) AS rows FROM purchases GROUP BY orderID, productID
HAVING orderID IS NULL OR productID IS NULL OR COUNT(*) > 1
"""

ORDER_REFERENCE_ORPHANS_SQL = """
SELECT customerID, orderID, productID, 'customer' AS ref FROM purchases p
WHERE customerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.id = p.customerID)
UNION ALL
SELECT customerID, orderID, productID, 'product' FROM purchases p
WHERE productID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.id = p.productID)
"""

FREQUENT_PRODUCT_PAIRS_SQL = """
WITH i AS (
  SELECT DISTINCT orderID, productID FROM purchases
  WHERE status = 'delivered' AND orderID IS NOT NULL AND productID IS NOT NULL
)
SELECT a.productID AS product_a, b.productID AS product_b, COUNT(*) AS orders
FROM i a JOIN i b ON a.orderID = b.orderID AND a.productID < b.productID
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""

APPROX_HEAVY_HITTER_PRODUCTS_SQL = """
WITH d AS (SELECT * FROM purchases WHERE status = 'delivered')
SELECT productID, CAST(SUM(numberOfProduct) AS DOUBLE) AS units FROM d
WHERE productID IS NOT NULL GROUP BY productID
HAVING SUM(numberOfProduct) >= 0.01 * (SELECT SUM(numberOfProduct) FROM d)
"""

DELIVERED_STATUS_VARIANTS_SQL = """
SELECT customerID, status, COUNT(*) AS lines, CAST(SUM(numberOfProduct) AS BIGINT) AS units
FROM purchases WHERE lower(trim(status)) = 'delivered' AND status <> 'delivered'
GROUP BY customerID, status
"""

SHOPPER_STATUS_NORMALISED_SQL = """
SELECT lower(trim(status)) AS status, COUNT(*) AS rows, COUNT(DISTINCT id) AS ids,
       COALESCE(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []::VARCHAR[]) AS spellings
FROM shoppers GROUP BY lower(trim(status))
"""

CUSTOMER_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customerID, date_trunc('month', orderDate) AS month FROM purchases
  WHERE status = 'delivered' AND customerID IS NOT NULL AND orderDate IS NOT NULL
), c AS (SELECT *, MIN(month) OVER (PARTITION BY customerID) AS cohort FROM m)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS customers,
       COUNT(*) / (SELECT COUNT(DISTINCT customerID) FROM c AS s WHERE s.cohort = c.cohort) AS share
FROM c GROUP BY cohort, month
"""
