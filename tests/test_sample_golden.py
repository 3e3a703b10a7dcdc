"""Golden results on the original exercise's small sample tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pytest

from ledgerline.jobs import report
from ledgerline.plans import retail
from ledgerline.sources.delimited import scan_tsv
from ledgerline.sources.tables import CATALOG, PURCHASES, SHOPPERS, STAFF
from tests import sample_data as S


@pytest.fixture(scope="module")
def retail_files():
    folder = tempfile.mkdtemp(prefix="sample-retail-")
    paths = {}
    for name, rows in (("customer", S.CUSTOMERS), ("product", S.PRODUCTS), ("order", S.ORDERS)):
        paths[name] = os.path.join(folder, f"{name}.csv")
        with open(paths[name], "w") as fh:
            fh.write("\n".join("\t".join(r) for r in rows))
    return paths


@pytest.fixture(scope="module")
def retail_frames(spark, retail_files):
    return (scan_tsv(spark, retail_files["customer"], SHOPPERS),
            scan_tsv(spark, retail_files["product"], CATALOG),
            scan_tsv(spark, retail_files["order"], PURCHASES))


NAMES = {int(p[0]): p[1] for p in S.PRODUCTS}
CUSTOMER_NAMES = {int(c[0]): c[1] for c in S.CUSTOMERS}


def _expected(favourites: dict) -> Counter:
    rows = Counter()
    for cid in CUSTOMER_NAMES:
        ids = favourites.get(cid)
        if not ids:
            rows[(cid, CUSTOMER_NAMES[cid], None)] += 1
        for pid in ids or []:
            rows[(cid, CUSTOMER_NAMES[cid], NAMES[pid])] += 1
    return rows


BY_QUANTITY = {1: [1], 2: [1, 2], 3: [1], 4: [1, 2], 5: [4], 6: [8]}
BY_SPEND = {1: [3], 2: [3], 3: [1], 4: [2], 5: [5], 6: [3]}


def test_totals_row_count(retail_frames):
    _, _, orders = retail_frames
    assert retail.customer_product_totals(orders).count() == 25


def test_favourite_by_quantity(retail_frames):
    got = Counter(map(tuple, retail.favorite_by_quantity(*retail_frames).collect()))
    assert got == _expected(BY_QUANTITY)
    assert sum(got.values()) == 12


def test_favourite_by_spend(retail_frames):
    got = Counter(map(tuple, retail.favorite_by_spend(*retail_frames).collect()))
    assert got == _expected(BY_SPEND)
    assert sum(got.values()) == 10


@pytest.mark.parametrize("by,expected", [("quantity", BY_QUANTITY), ("spend", BY_SPEND)])
def test_report_job_from_tsv_files(spark, retail_files, by, expected):
    out = tempfile.mkdtemp(prefix="sample-report-")
    path = report.favorite_report_job(spark, retail_files["customer"], retail_files["product"],
                                      retail_files["order"], out, by=by, fmt="tsv")
    with open(path.replace("file:", "")) as fh:
        lines = fh.read().splitlines()
    rows = [ln.split("\t") for ln in lines]
    assert Counter((int(r[0]), r[1], r[2] or None) for r in rows) == _expected(expected)
    keys = [(int(r[0]), r[2]) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] != "", k[1]))


@pytest.fixture(scope="module")
def staff(spark):
    rows = [(e[0], e[1], e[2], e[3], dt.date.fromisoformat(e[4]), Decimal(e[5]),
             Decimal(e[6]) if e[6] is not None else None, e[7]) for e in S.EMPLOYEES]
    return spark.createDataFrame(rows, STAFF)


@pytest.fixture(scope="module")
def departments(spark):
    return spark.createDataFrame(S.DEPARTMENTS, "dep_id bigint, dep_name string, dep_location string")


@pytest.fixture(scope="module")
def grades(spark):
    return spark.createDataFrame(S.GRADES, "grade bigint, min_salary int, max_salary int")
