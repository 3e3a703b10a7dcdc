"""Order-feed and roster parsing and checks against DuckDB, on regular and odd data."""

from __future__ import annotations

import pytest

from ledgerline import runs
from ledgerline.plans import feed, retail, roster
from tests.oracle import assert_same

CASES = [
    ("shopper_key_violations", retail.SHOPPER_KEY_VIOLATIONS_SQL),
    ("catalog_key_violations", retail.CATALOG_KEY_VIOLATIONS_SQL),
    ("order_line_key_violations", retail.ORDER_LINE_KEY_VIOLATIONS_SQL),
    ("order_reference_orphans", retail.ORDER_REFERENCE_ORPHANS_SQL),
    ("order_feed_parse", feed.ORDER_FEED_PARSE_SQL),
    ("order_feed_bad_lines", feed.ORDER_FEED_BAD_LINES_SQL),
    ("order_feed_dedupe", feed.ORDER_FEED_DEDUPE_SQL),
    ("order_feed_merge", feed.ORDER_FEED_MERGE_SQL),
    ("order_feed_late_lines", feed.ORDER_FEED_LATE_LINES_SQL),
    ("order_feed_file_summary", feed.ORDER_FEED_FILE_SUMMARY_SQL),
    ("roster_staff_parse", roster.ROSTER_STAFF_PARSE_SQL),
    ("roster_department_parse", roster.ROSTER_DEPARTMENT_PARSE_SQL),
    ("roster_grade_parse", roster.ROSTER_GRADE_PARSE_SQL),
    ("roster_cell_kinds", roster.ROSTER_CELL_KINDS_SQL),
    ("roster_required_values", roster.ROSTER_REQUIRED_VALUES_SQL),
    ("roster_key_violations", roster.ROSTER_KEY_VIOLATIONS_SQL),
    ("roster_department_orphans", roster.ROSTER_DEPARTMENT_ORPHANS_SQL),
    ("roster_type_bound_violations", roster.ROSTER_TYPE_BOUND_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(runs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(runs, name)(spark, odd), odd, sql)


def test_cells_with_a_line_end_are_not_numbers_or_dates(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions import cells

    rows = [("1\r",), ("3\n",), ("2020-01-01\n",), ("0000-01-01",), ("1.5\r",)]  # made-up damaged cells
    df = spark.createDataFrame(rows, "c string")
    got = df.select(*[f(F.col("c")).alias(str(k)) for k, f in enumerate((cells.date_value, lambda c: cells.decimal_value(c, 10)))]).collect()
    assert all(value is None for row in got for value in row)
