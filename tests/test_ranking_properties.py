"""Property tests: the skew-safe ranking operators equal a brute-force rank, whatever the partitioning."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.ranking import argmax_with_ties, argmin_with_ties, rank_global, rank_within

ROWS = st.lists(st.tuples(st.sampled_from([None, 1, 2, 3]), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=0, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_rank(rows, desc, nulls_first, by_key):
    def ahead(a, b):  # is b strictly ahead of a?
        va, vb = a[1], b[1]
        if va is None and vb is None:
            return False
        if vb is None:
            return nulls_first
        if va is None:
            return not nulls_first
        return vb > va if desc else vb < va
    out = Counter()
    for i, a in enumerate(rows):
        group = [b for b in rows if (b[0] == a[0] if by_key else True)]
        out[(i, 1 + sum(ahead(a, b) for b in group))] += 1
    return out


def _frame(spark, rows, parts):
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "i int, k int, v int")
    return df.repartition(parts) if parts else df


@SETTINGS
@given(rows=ROWS, desc=st.booleans(), nulls_first=st.booleans(), parts=st.sampled_from([0, 1, 3]), size=st.sampled_from([1, 3, 200_000]))
def test_rank_within_matches_brute_force(spark, rows, desc, nulls_first, parts, size):
    got = rank_within(_frame(spark, rows, parts), ["k"], "v", descending=desc, nulls_first=nulls_first, values_per_range=size)
    assert Counter((r.i, r["rank"]) for r in got.collect()) == _brute_rank(rows, desc, nulls_first, True)


@SETTINGS
@given(rows=ROWS, desc=st.booleans(), nulls_first=st.booleans(), size=st.sampled_from([1, 2, 200_000]))
def test_rank_global_matches_brute_force(spark, rows, desc, nulls_first, size):
    got = rank_global(_frame(spark, rows, 2), "v", descending=desc, nulls_first=nulls_first, values_per_range=size)
    assert Counter((r.i, r["rank"]) for r in got.collect()) == _brute_rank(rows, desc, nulls_first, False)


@SETTINGS
@given(rows=ROWS, parts=st.sampled_from([0, 2]))
def test_extremes_keep_every_tie_and_drop_nulls(spark, rows, parts):
    df = _frame(spark, rows, parts)
    for fn, pick in ((argmax_with_ties, max), (argmin_with_ties, min)):
        best = {}
        for k, v in rows:
            if k is not None and v is not None:
                best[k] = pick(best.get(k, v), v)
        want = Counter(i for i, (k, v) in enumerate(rows) if k is not None and v is not None and v == best[k])
        assert Counter(r.i for r in fn(df, ["k"], "v").collect()) == want
