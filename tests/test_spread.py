"""Tasks that group order lines stay small: the stated number of partitions isn't reduced to one to a core."""

import datetime as dt

from ledgerline.jobs import favorites
from ledgerline.plans import retail


def order_lines(spark):
    rows = [(k % 7, k % 50, k % 11, 1, dt.date(2024, 1, 1), "delivered") for k in range(400)]
    return spark.createDataFrame(rows, "customerID bigint, orderID bigint, productID bigint, numberOfProduct int, orderDate date, status string").coalesce(1)


def partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_duplicate_order_lines_are_grouped_in_all_partitions(spark):
    lines = order_lines(spark)
    found = retail.duplicate_order_lines(lines.union(lines))
    assert found.rdd.getNumPartitions() == partitions(spark)
    assert found.agg({"copies": "sum"}).first()[0] == 800


def test_repeat_buyers_are_grouped_in_all_partitions(spark):
    found = retail.repeat_product_buyers(order_lines(spark))
    assert found.rdd.getNumPartitions() == partitions(spark)
    assert {(r["orders"], r["units"]) for r in found.collect()} <= {(n, m) for n in range(2, 9) for m in range(2, 9)}


def stated_exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM")


def test_product_pairs_are_joined_in_all_partitions(spark):
    found = retail.frequent_product_pairs(order_lines(spark))
    assert stated_exchanges(found) >= 3
    baskets = [{k % 11 for k in range(order, 400, 50)} for order in range(50)]
    expected = {(a, b, sum({a, b} <= basket for basket in baskets)) for a in range(11) for b in range(a + 1, 11)}
    assert {tuple(row) for row in found.collect()} == {row for row in expected if row[2] >= 2}


def test_favorites_are_summed_in_all_partitions(spark):
    lines = order_lines(spark)
    assert retail.quantity_totals(lines).rdd.getNumPartitions() == partitions(spark)
    most = {c: [p for p in range(11) if sum(k % 7 == c and k % 11 == p for k in range(400)) == 6] for c in range(7)}
    assert {r["customerID"]: r["products"] for r in favorites.favorite_sets(lines).collect()} == most
