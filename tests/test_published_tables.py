"""Tables that change at once: folded stream state and order-line history, also when a step stops halfway."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline import runs
from ledgerline.jobs import line_history
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_history_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd, odd):  # the second run on loaded files changes nothing
        assert_same(runs.order_line_history(spark, folder), folder, line_history.ORDER_LINE_HISTORY_SQL)
