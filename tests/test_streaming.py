"""Streaming feed queries: final results and restart behaviour."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline import runs
from ledgerline.plans import feed
from ledgerline.sources.tables import read_table
from ledgerline.streaming import feed_stream
from tests.oracle import assert_same

CASES = [
    ("order_feed_stream_totals", feed.ORDER_FEED_STREAM_TOTALS_SQL),
    ("order_feed_stream_favorites", feed.ORDER_FEED_STREAM_FAVORITES_SQL),
    ("order_feed_daily_units", feed.ORDER_FEED_DAILY_UNITS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(runs, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(runs, name)(spark, odd), odd, sql)


def test_restart_picks_up_new_files_once(spark, sf0001):
    lines = read_table(spark, sf0001, "order_feed")
    cut = lines.select(F.expr("percentile_approx(received_at, 0.5)")).first()[0]
    base = tempfile.mkdtemp(prefix="stream-")
    src, log, ck = f"{base}/landing", f"{base}/log", f"{base}/ck"
    lines.filter(F.col("received_at") <= cut).coalesce(1).write.parquet(f"{src}/part=1")
    feed_stream.start_latest_lines(feed_stream.read_feed_stream(spark, f"{src}/*"), log, ck).awaitTermination()
    lines.filter(F.col("received_at") > cut).coalesce(1).write.parquet(f"{src}/part=2")
    for _ in range(2):  # the second restart finds nothing new
        feed_stream.start_latest_lines(feed_stream.read_feed_stream(spark, f"{src}/*"), log, ck).awaitTermination()
    got = Counter(map(tuple, feed_stream.running_totals(feed_stream.current_lines(spark, log)).collect()))
    want = Counter(map(tuple, feed_stream.running_totals(feed.merge_feed(lines)).collect()))
    assert got == want
