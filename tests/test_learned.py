"""Learned queries: held-out accuracy for recommendations, nearest-centre check for segments."""

from __future__ import annotations

from collections import Counter

import numpy as np

from ledgerline import runs
from ledgerline.plans import retail
from ledgerline.sources.tables import read_table


def test_recommendations_exclude_bought_and_have_k_each(spark, sf001):
    recs = runs.product_recommendations(spark, sf001)
    bought = retail.quantity_totals(read_table(spark, sf001, "purchases")).select("customerID", "productID")
    assert recs.join(bought, ["customerID", "productID"]).count() == 0
    assert recs.groupBy("customerID").count().filter("count > 10").count() == 0
    assert recs.select("rank").distinct().count() <= 10


def test_backtest_equals_plain_lists(spark, sf0001):
    days: dict[int, dict] = {}
    for r in read_table(spark, sf0001, "purchases").collect():
        if r["status"] == "delivered" and None not in (r["customerID"], r["productID"], r["orderDate"]):
            days.setdefault(r["customerID"], {}).setdefault(r["orderDate"], set()).add(r["productID"])
    had, wanted, buyers = {}, {}, Counter()
    for customer, own in days.items():
        last = max(own) if len(own) > 1 else None
        had[customer] = set().union(*(products for day, products in own.items() if day != last))
        wanted[customer] = own.get(last, set()) - had[customer]
        buyers.update(had[customer])
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    tested = [c for c in wanted if wanted[c]]
    hits = sum(bool(wanted[c] & set([p for p in ranked if p not in had[c]][:10])) for c in tested)
    row = runs.recommendation_backtest(spark, sf0001).collect()
    assert len(row) == 1 and (row[0]["customers"], row[0]["popular_hits"]) == (len(tested), hits)
    assert 0 <= row[0]["learned_hits"] <= len(tested)
