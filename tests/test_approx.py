"""Sketches, sampling and pair counting, checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import runs
from ledgerline.operators.pairs import co_occurring_pairs
from ledgerline.plans import retail
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_frequent_pairs_match_sql(spark, sf001, odd, where):
    folder = sf001 if where == "sf0.01" else odd
    assert_same(runs.frequent_product_pairs(spark, folder), folder, retail.FREQUENT_PRODUCT_PAIRS_SQL)


def test_pairs_split_huge_baskets_exactly(spark):
    # Made-up baskets: one with 60 items (split into blocks of 7), several small ones.
    rows = [(1, i) for i in range(60)] + [(2, 1), (2, 2), (2, 2), (3, 1), (3, 2), (3, 59), (4, None), (None, 5)]
    rows += [(5, i) for i in range(0, 60, 3)]
    df = spark.createDataFrame(rows, "b long, i long")
    got = Counter({(r[0], r[1]): r[2] for r in co_occurring_pairs(df, "b", "i", 2, block=7).collect()})
    baskets = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    want = Counter()
    for items in baskets.values():
        for a, c in combinations(sorted(items), 2):
            want[(a, c)] += 1
    want = Counter({k: v for k, v in want.items() if v >= 2})
    assert got == want


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_heavy_hitters_match_sql(spark, sf001, odd, where):
    folder = sf001 if where == "sf0.01" else odd
    assert_same(runs.approx_heavy_hitter_products(spark, folder), folder, retail.APPROX_HEAVY_HITTER_PRODUCTS_SQL)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approx_distinct_buyers_within_bounds(spark, sf001, odd, where):
    folder = sf001 if where == "sf0.01" else odd
    _, exact = duck(folder, """SELECT productID, COUNT(DISTINCT customerID) FROM purchases
                               WHERE status = 'delivered' AND productID IS NOT NULL GROUP BY productID""")
    exact = dict(exact)
    got = {r[0]: r[1] for r in runs.approx_distinct_buyers_per_product(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_salary_quantiles_within_rank_error(spark, sf001, odd, where):
    folder = sf001 if where == "sf0.01" else odd
    staff = read_table(spark, folder, "staff").filter(F.col("dep_id").isNotNull() & F.col("salary").isNotNull())
    groups = {}
    for r in staff.select("dep_id", "salary").collect():
        groups.setdefault(r[0], []).append(r[1])
    rows = runs.approx_salary_quantiles_by_department(spark, folder).collect()
    assert {r["dep_id"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r["dep_id"]])
        assert r["n"] == len(vals)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in vals
            frac = sum(1 for x in vals if x <= v) / len(vals)
            nearest = vals[max(0, math.ceil(q * len(vals)) - 1)]
            assert abs(frac - q) <= 0.01 or v == nearest


def test_sample_is_a_stratified_sub_multiset(spark, sf001):
    full = read_table(spark, sf001, "purchases")
    a = runs.sample_orders_by_status(spark, sf001)
    b = runs.sample_orders_by_status(spark, sf001)
    rows_a, rows_b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert rows_a == rows_b
    every = Counter(map(tuple, full.collect()))
    assert not rows_a - every
    f = 0.01
    strata = Counter(r[5] for r in every.elements())
    got = Counter(r[5] for r in rows_a.elements())
    for s, n in strata.items():
        assert abs(got[s] - n * f) <= 5 * math.sqrt(n * f * (1 - f)) + 1


def test_sample_does_not_depend_on_the_split(spark, sf001):
    size = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(size), []
    for limit in ("128m", "64k"):
        spark.conf.set(size, limit)
        samples.append(Counter(map(tuple, runs.sample_orders_by_status(spark, sf001).collect())))
    spark.conf.set(size, before)
    assert samples[0] == samples[1]
