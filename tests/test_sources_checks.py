"""Delimited-text round trips, catalog tables, and the integrity checks on planted violations."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.cells import classify_cell, split_trim
from ledgerline.operators.checks import (check_foreign_key, check_not_null, check_primary_key,
                                         check_type_bounds, duplicate_rows)
from ledgerline.sources.catalog import create_table, drop_table, insert_rows, scan_table
from ledgerline.sources import delimited
from ledgerline.sources.delimited import scan_padded_text, scan_tsv, sink_tsv
from ledgerline.sources.tables import PURCHASES, read_table


def test_tsv_round_trip_keeps_nulls_and_spaces(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    rows = [(1, "plain"), (2, None), (3, ""), (4, "  padded  "), (None, "tab\tinside"), (6, 'quote "q"')]
    out = tempfile.mkdtemp(prefix="tsv-") + "/t"
    sink_tsv(spark.createDataFrame(rows, schema), out)
    sink_tsv(spark.createDataFrame(rows, schema), out)  # a rerun replaces the output
    back = Counter(map(tuple, scan_tsv(spark, out, schema).collect()))
    # The file tells NULL (empty field) from the empty string ("") apart, but
    # Spark's CSV reader returns NULL for both, so row 3 reads back as NULL.
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    assert '3\t""' in text.splitlines() and "2\t" in text.splitlines()
    assert back == Counter([r if r[1] != "" else (r[0], None) for r in rows])


def test_permissive_tsv_read(spark):
    # Made-up order lines: a bad integer, a bad date, a short row and a long row.
    text = "1\t10\t5\t2\t2020-01-02\tdelivered\n2x\t11\t5\t1\t2020-13-01\tdelivered\n3\t12\n4\t13\t6\t1\t2020-01-05\tcanceled\textra"
    path = os.path.join(tempfile.mkdtemp(prefix="perm-"), "order.csv")
    with open(path, "w") as fh:
        fh.write(text)
    rows = scan_tsv(spark, path, PURCHASES).collect()
    assert len(rows) == 4
    assert rows[1]["customerID"] is None and rows[1]["orderID"] == 11
    assert rows[2]["productID"] is None and rows[2]["status"] is None
    assert rows[3]["status"] == "canceled"


def test_padded_printout_read(spark):
    # Made-up printout in the padded pipe layout.
    text = " grade | min_salary | max_salary\n     1 |        700 |       1250\n     2 |       1251 |           \n"
    path = os.path.join(tempfile.mkdtemp(prefix="pad-"), "grades.txt")
    with open(path, "w") as fh:
        fh.write(text)
    schema = "grade bigint, min_salary int, max_salary int"
    rows = [tuple(r) for r in scan_padded_text(spark, path, T._parse_datatype_string(schema)).collect()]
    assert rows == [(1, 700, 1250), (2, 1251, None)]


def test_split_and_classify_cells(spark):
    df = spark.createDataFrame([(" 12 |\t-3 | 4.5 |  | abc |",)], "line string")
    cells = df.select(F.posexplode(split_trim(F.col("line"), "|")).alias("pos", "cell")) \
        .select("pos", "cell", classify_cell(F.col("cell")).alias("kind")).collect()
    assert [(r.cell, r.kind) for r in cells] == [("12", "integer"), ("-3", "text"), ("4.5", "text"),
                                                 (None, "null"), ("abc", "text"), (None, "null")]


def test_checks_find_planted_violations(spark):
    df = spark.createDataFrame(
        [(1, "ANN", Decimal("100.00"), 10), (1, "ANN", Decimal("100.00"), 10), (2, None, Decimal("99999999.99"), 99),
         (None, "A NAME MUCH TOO LONG", Decimal("5.00"), None), (4, "BO", None, 20)],
        "id bigint, name string, pay decimal(12,2), dep bigint")
    parents = spark.createDataFrame([(10,), (20,), (20,)], "dep bigint")
    assert check_not_null(df, ["id", "name"]).count() == 2
    assert Counter(map(tuple, check_primary_key(df, ["id"]).collect())) == Counter({(1, 2): 1, (None, 1): 1})
    assert [r.id for r in check_foreign_key(df, parents, "dep", "dep").collect()] == [2]
    bad = check_type_bounds(df, varchar={"name": 15}, decimal={"pay": (7, 2)}).collect()
    assert sorted(r.id if r.id is not None else -1 for r in bad) == [-1, 2]
    assert [tuple(r) for r in duplicate_rows(df).collect()] == [(1, "ANN", Decimal("100.00"), 10, 2)]


def test_catalog_create_load_drop_repeats(spark, sf0001):
    db = "ledgerline_test_catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    location = tempfile.mkdtemp(prefix="tables-") + "/orders"
    for _ in range(2):
        drop_table(spark, f"{db}.orders")
        create_table(spark, f"{db}.orders", "customerID BIGINT, orderID BIGINT, orderDate DATE, status VARCHAR(20)",
                     location)
        text = spark.createDataFrame([("5", "7", "2020-01-02", "delivered")],
                                     "customerID string, orderID string, orderDate string, status string")
        insert_rows(text, f"{db}.orders", overwrite=True)
    rows = scan_table(spark, f"{db}.orders", alias="o").collect()
    assert [tuple(r) for r in rows] == [(5, 7, dt.date(2020, 1, 2), "delivered")]
    purchases = read_table(spark, sf0001, "purchases").select("customerID", "orderID", "orderDate", "status")
    insert_rows(purchases.filter(F.col("status").isNotNull() & (F.length("status") <= 20)), f"{db}.orders")
    assert scan_table(spark, f"{db}.orders").count() > 1
    drop_table(spark, f"{db}.orders")


def test_single_file_keeps_order_and_odd_text(spark, tmp_path):
    texts = ["", None, " a ", 'say "x"', "tab\there", "line\nend", "\\", "\\\"", "é", "''"]
    rows = [(k, texts[k % len(texts)], None if k % 7 else "") for k in range(4000)]
    df = spark.createDataFrame(rows, "customerID bigint, customerName string, productName string").repartition(6)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")  # several sorted ranges, so several files to join
    try:
        for part in (df, df.where("customerID < 3000"), df.limit(0)):
            path = delimited.sink_single_file(part, str(tmp_path), "report.tsv", ["customerID"])
            read = delimited.scan_report(spark, path, part.schema).collect()
            assert [tuple(r) for r in read] == rows[: len(read)] and len(read) == part.count()
            assert [f.name for f in tmp_path.iterdir() if not f.name.endswith(".crc")] == ["report.tsv"]
    finally:
        spark.conf.set(name, before)
