"""Whole jobs: report files, feed loading, upserts and the workforce reload."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import runs
from ledgerline.jobs import favorites, feed_load, report, workforce_load
from ledgerline.plans import feed
from ledgerline.session import input_tag
from ledgerline.sources.printouts import scan_printouts
from ledgerline.sources.tables import read_table, table_path
from tests.oracle import assert_same

CASES = [
    ("favorite_product_report", report.FAVORITE_PRODUCT_REPORT_SQL),
    ("favorite_product_report_by_spend", report.FAVORITE_PRODUCT_REPORT_BY_SPEND_SQL),
    ("order_feed_load", feed.ORDER_FEED_LOAD_SQL),
    ("order_feed_merge", feed.ORDER_FEED_MERGE_SQL),
    ("workforce_reload", workforce_load.WORKFORCE_RELOAD_SQL),
    ("staff_merge_from_roster", workforce_load.STAFF_MERGE_FROM_ROSTER_SQL),
    ("staff_change_log", workforce_load.STAFF_CHANGE_LOG_SQL),
    ("favorite_changes_from_feed", favorites.FAVORITE_CHANGES_SQL),
    ("feed_purchase_reconciliation", feed.FEED_PURCHASE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(runs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(runs, name)(spark, odd), odd, sql)


def test_report_file_is_sorted_and_rerun_replaces_it(spark, sf0001):
    out = tempfile.mkdtemp(prefix="report-")
    args = [table_path(sf0001, t) for t in ("shoppers", "catalog", "purchases")]
    first = report.favorite_report_job(spark, *args, out, by="quantity")
    second = report.favorite_report_job(spark, *args, out, by="quantity")
    assert first == second
    path = first.replace("file:", "")
    files = [f for f in os.listdir(out) if not f.startswith(".") and not f.startswith("_")]
    assert files == [report.REPORT_FILE]
    rows = report.read_report(spark, path).collect()
    keys = [((r[0] is not None, r[0]), (r[2] is not None, r[2] or "")) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == runs.favorite_by_quantity(spark, sf0001).count()


def test_feed_load_resumes_without_loss_or_repeats(spark, sf0001):
    base = tempfile.mkdtemp(prefix="feedload-")
    table, quarantine, ledger = f"{base}/t", f"{base}/q", f"{base}/l"
    lines = read_table(spark, sf0001, "order_feed")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    first_half = lines.filter(F.col("file_name").isin(files[: len(files) // 2]))
    assert feed_load.load_feed(spark, first_half, table, quarantine, ledger) == len(files) // 2
    # A stopped run: its lines were written but its files never reached the ledger.
    stray = feed.classify_lines(lines.filter(F.col("file_name") == files[-1])) \
        .filter(F.col("reason").isNull()).select(*feed_load.LOADED_COLUMNS).withColumn("load_batch", F.lit("batch-stopped"))
    stray.write.mode("append").partitionBy("load_batch").parquet(table)
    feed_load.load_feed(spark, lines, table, quarantine, ledger)
    assert feed_load.load_feed(spark, lines, table, quarantine, ledger) == 0
    got = Counter(map(tuple, feed_load.read_loaded(spark, table, ledger).collect()))
    want = Counter(map(tuple, feed.good_lines(lines).select(*feed_load.LOADED_COLUMNS).collect()))
    assert got == want
    bad = Counter(map(tuple, feed_load.read_quarantine(spark, quarantine, ledger).collect()))
    assert bad == Counter(map(tuple, feed.bad_lines(lines).collect()))


def test_upsert_is_order_independent_and_idempotent(spark, sf0001):
    lines = read_table(spark, sf0001, "order_feed")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    late, early = files[len(files) // 2:], files[: len(files) // 2]
    table = tempfile.mkdtemp(prefix="upsert-") + "/state"
    feed_load.upsert_order_lines(spark, lines.filter(F.col("file_name").isin(late)), table)
    feed_load.upsert_order_lines(spark, lines.filter(F.col("file_name").isin(early)), table)
    cols = feed_load.MERGED_COLUMNS
    once = Counter(map(tuple, spark.read.parquet(table).select(*cols).collect()))
    feed_load.upsert_order_lines(spark, lines, table)
    again = Counter(map(tuple, spark.read.parquet(table).select(*cols).collect()))
    whole = Counter(map(tuple, feed.merge_feed(lines).select(*feed_load.MERGED_COLUMNS).collect()))
    assert once == again == whole


def test_change_log_turns_staff_into_the_merged_table(spark, odd):
    staff = {r["emp_id"]: [None if v is None else str(v) for v in r] for r in read_table(spark, odd, "staff").collect()}
    for emp, column, old, new in runs.staff_change_log(spark, odd).collect():
        row = staff.setdefault(emp, [None] * len(workforce_load.EMPLOYEE_COLUMNS))
        k = workforce_load.EMPLOYEE_COLUMNS.index(column)
        assert row[k] == old != new
        row[k] = new
    merged = runs.staff_merge_from_roster(spark, odd).collect()
    assert sorted(staff.values(), key=str) == sorted(([None if v is None else str(v) for v in r] for r in merged), key=str)


def test_printouts_keep_their_line_numbers(spark, tmp_path):
    # Made-up sheets; small blocks, so that a file is read in several pieces.
    for sheet, n in ((1, 3000), (2, 1), (3, 500)):
        folder = tmp_path / f"sheet_id={sheet}" / "sheet_name=employees" / "printed_at=2020-01-02 03%3A04%3A05"
        folder.mkdir(parents=True)
        (folder / "a.txt").write_text("".join(f"{sheet}|{k}\n" if k % 7 else "\n" for k in range(1, n + 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = scan_printouts(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r["printed_at"].isoformat() for r in got} == {"2020-01-02T03:04:05"}
    assert sorted((r["sheet_id"], r["line_no"], r["line"]) for r in got) == [(s, k, f"{s}|{k}" if k % 7 else "") for s, n in ((1, 3000), (2, 1), (3, 500)) for k in range(1, n + 1)]


def test_reload_tables_hold_keys_and_reference(spark, sf001):
    runs.workforce_reload(spark, sf001).collect()
    db = f"workforce_{input_tag(sf001)}"
    emps = spark.table(f"{db}.employees")
    deps = spark.table(f"{db}.department")
    assert emps.groupBy("emp_id").count().filter("count > 1").count() == 0
    assert deps.groupBy("dep_id").count().filter("count > 1").count() == 0
    assert emps.filter(F.col("dep_id").isNotNull()).join(deps, "dep_id", "left_anti").count() == 0
    again = runs.workforce_reload(spark, sf001).collect()
    assert spark.table(f"{db}.employees").count() == emps.count()
    assert {r[0] for r in again} == {"department", "employees", "salary_grade"}


def test_upsert_rewrites_only_touched_order_ranges(spark, sf0001):
    lines = read_table(spark, sf0001, "order_feed")
    table = tempfile.mkdtemp(prefix="upsert-ranges-") + "/state"
    feed_load.upsert_order_lines(spark, lines, table, ids_per_partition=10)

    def files():
        return {d: sorted(os.listdir(os.path.join(table, d))) for d in os.listdir(table) if d.startswith("order_range=")}

    before = files()
    assert len(before) > 2
    one = feed.good_lines(lines).filter(F.col("orderID").isNotNull()).select("orderID").first()[0]
    feed_load.upsert_order_lines(spark, lines.filter(F.col("line").contains(str(one))), table, ids_per_partition=10)
    after = files()
    changed = [d for d in before if before[d] != after.get(d)]
    assert changed == [f"order_range={one // 10}"]
