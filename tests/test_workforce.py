"""Workforce queries against DuckDB over the same tables, on regular and odd data."""

from __future__ import annotations

import pytest

from ledgerline import runs
from tests.oracle import assert_same


def test_headcount_by_grade_is_ordered(spark, sf001):
    rows = runs.headcount_by_grade(spark, sf001).collect()
    keys = [(-r["count_employees"], r["grade"]) for r in rows]
    assert keys == sorted(keys)
