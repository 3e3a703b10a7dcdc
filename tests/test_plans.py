"""Physical-plan checks: pruning, pushdown, no Python in the hot path, bounded broadcasts."""

from __future__ import annotations

from ledgerline import runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_favourites_prune_push_down_and_stay_in_the_jvm(spark, sf001):
    df = runs.favorite_by_quantity(spark, sf001)
    text = _formatted(df)
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)" in text
    # Only the columns the query needs are read from the order lines.
    assert "ReadSchema: struct<customerID:bigint,productID:bigint,numberOfProduct:int,status:string>" in text


def test_band_join_broadcasts_the_counted_band_table(spark, sf001):
    text = _formatted(runs.headcount_by_grade(spark, sf001))
    assert "BroadcastNestedLoopJoin" in text or "BroadcastExchange" in text
    assert "CartesianProduct" not in text


def test_feed_parse_splits_each_line_once(spark, sf001):
    text = _plan(runs.order_feed_parse(spark, sf001))
    assert text.count("split(") == 1
    assert "EvalPython" not in text


def test_per_department_rank_has_no_unpartitioned_window(spark, sf001):
    text = _formatted(runs.tenure_rank_by_department(spark, sf001))
    assert "SinglePartition" not in text


def test_global_rank_gathers_only_range_totals(spark, sf001):
    text = _formatted(runs.tenure_rank(spark, sf001))
    # One single-partition step over a handful of rows: the prefix sum over the
    # per-range totals (grouped by range first).  The rows themselves stay partitioned.
    assert text.count("Arguments: SinglePartition") == 1
    assert "hashpartitioning(_range" in text
    assert "EvalPython" not in text
