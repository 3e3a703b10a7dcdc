"""Edge cases the sample data never reaches, on small rows built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.plans import retail
from ledgerline.sources.tables import CATALOG, PAY_BANDS, PURCHASES, SHOPPERS, STAFF

D = dt.date(2020, 1, 1)


@pytest.fixture(scope="module")
def shop(spark):
    shoppers = spark.createDataFrame([
        (1, "Ann", None, D, "active"),      # only order is 'Delivered'
        (2, "Bob", None, D, "active"),      # all quantities NULL
        (3, "Cid", None, D, "banned"),      # top product missing from the catalog
        (4, "Dee", None, D, "active"),      # two tied products with the same name
        (5, "Eve", None, D, "active"),      # no orders at all
        (5, "Eve", None, D, "active"),      # repeated shopper row
        (None, "Nul", None, D, "active"),   # NULL id
    ], SHOPPERS)
    catalog = spark.createDataFrame([
        (10, "Widget", 2.5, 100), (11, "Gadget", 10.0, 5), (12, "Twin", 1.0, 1), (13, "Twin", 1.0, 1),
    ], CATALOG)
    purchases = spark.createDataFrame([
        (1, 100, 10, 5, D, "Delivered"),
        (2, 101, 10, None, D, "delivered"),
        (3, 102, 99, 50, D, "delivered"),   # unknown product wins on units
        (3, 102, 11, 2, D, "delivered"),    # known product wins on spend (20.0 vs nothing)
        (4, 103, 12, 3, D, "delivered"), (4, 103, 13, 3, D, "delivered"),
        (77, 104, 10, 1, D, "delivered"),   # unknown customer
    ], PURCHASES)
    return shoppers, catalog, purchases


def test_favourites_edge_cases(shop):
    got = Counter(map(tuple, retail.favorite_by_quantity(*shop).collect()))
    assert got == Counter({(1, "Ann", None): 1, (2, "Bob", None): 1, (3, "Cid", None): 1,
                           (4, "Dee", "Twin"): 2, (5, "Eve", None): 2, (None, "Nul", None): 1})
    spend = Counter(map(tuple, retail.favorite_by_spend(*shop).collect()))
    assert spend[(3, "Cid", "Gadget")] == 1 and spend[(1, "Ann", None)] == 1


def test_totals_keep_unknown_customers(shop):
    _, _, purchases = shop
    totals = {(r[0], r[1]): r[2] for r in retail.customer_product_totals(purchases).collect()}
    assert totals[(77, 10)] == 1 and totals[(2, 10)] is None and (1, 10) not in totals


def test_reasons_for_no_favourite(shop):
    got = {(r[0], r[2]) for r in retail.shoppers_without_favorite(*shop).collect()}
    assert got == {(1, "no_delivered_lines"), (2, "no_quantities"), (3, "favourite_not_in_catalog"),
                   (5, "no_delivered_lines"), (None, "no_delivered_lines")}


@pytest.fixture(scope="module")
def staff(spark):
    def row(emp, name, mgr, hired, pay, dep):
        return (emp, name, "CLERK", mgr, hired, None if pay is None else Decimal(pay), None, dep)
    return spark.createDataFrame([
        row(1, "BOSS", None, dt.date(2000, 1, 1), "3000.00", 10),
        row(2, "SAME", 1, dt.date(2001, 1, 1), "3000.00", 10),      # equal to the manager's pay
        row(3, "LOWA", 1, dt.date(2002, 1, 1), "1000.00", 10),
        row(4, "LOWB", 1, dt.date(2002, 1, 1), "1000.00", 10),      # tied lowest
        row(5, "NOPAY", 1, None, None, 10),                          # NULL pay, NULL hire date
        row(6, "GHOST", 999, dt.date(2003, 1, 1), "5000.00", 20),   # unknown manager
        row(7, "ND1", 1, dt.date(2004, 1, 1), "1250.50", None),     # between bands
        row(8, "ND2", 1, dt.date(2004, 1, 1), "1500.00", None),     # in two overlapping bands
        row(9, "ND3", 1, dt.date(2004, 1, 1), "800.00", None),
        row(10, "ND4", 1, dt.date(2004, 1, 1), "800.00", None),
    ], STAFF)


@pytest.fixture(scope="module")
def bands(spark):
    return spark.createDataFrame([(1, 700, 1250), (2, 1251, 1600), (3, 1500, 2000), (4, 9000, 9999), (5, 100, None)],
                                 PAY_BANDS)


def test_retention_counts_customers_once_a_month(spark):
    day = dt.date.fromisoformat
    lines = [(1, "2020-01-05"), (1, "2020-01-20"), (1, "2021-02-01"), (2, "2020-01-31"), (3, "2020-02-01"), (3, None), (None, "2020-01-01")]
    purchases = spark.createDataFrame([(c, 1, 1, 1, d and day(d), "delivered") for c, d in lines] + [(4, 1, 1, 1, D, "Delivered")], PURCHASES)
    got = {tuple(r) for r in retail.customer_retention(purchases).collect()}
    assert got == {(day("2020-01-01"), 0, 2, 1.0), (day("2020-01-01"), 13, 1, 0.5), (day("2020-02-01"), 0, 1, 1.0)}
