"""Hierarchy walks against a brute-force walk in plain Python."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import types as T

from ledgerline import runs
from ledgerline.sources.tables import read_table


def brute(links: dict):
    """links: emp_id -> manager_id (or None). Returns chain, depth and cycle facts."""
    chains, depth, cycles = {}, {}, {}
    for e in links:
        seen, path, cur = {e}, [], e
        while True:
            m = links[cur]
            if m is None or m not in links or m in seen:
                ends = "top" if m is None else ("unknown" if m not in links else "cycle")
                break
            path.append(m)
            seen.add(m)
            cur = m
        chains[e] = path
        depth[e] = (len(path), path[-1] if path else e, ends)
    for e in links:
        cur, steps, visited = links[e], 1, []
        while cur is not None and cur in links and cur != e and steps <= len(links):
            visited.append(cur)
            cur, steps = links[cur], steps + 1
        if cur == e:
            loop = [e] + visited
            cycles[e] = (len(loop), min(loop))
    return chains, depth, cycles


def _links(spark, folder):
    return {r["emp_id"]: r["manager_id"] for r in read_table(spark, folder, "staff").select("emp_id", "manager_id").collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001, odd):
    folder = sf001 if request.param == "sf0.01" else odd
    return folder, brute(_links(spark, folder))


def test_chain(spark, case):
    folder, (chains, _, _) = case
    want = Counter((e, a, i + 1) for e, path in chains.items() for i, a in enumerate(path))
    got = Counter(tuple(r) for r in runs.management_chain(spark, folder).collect())
    assert got == want


def test_depth(spark, case):
    folder, (_, depth, _) = case
    want = Counter((e, d, t, k) for e, (d, t, k) in depth.items())
    got = Counter(tuple(r) for r in runs.management_depth(spark, folder).collect())
    assert got == want


def test_cycles(spark, case):
    folder, (_, _, cycles) = case
    want = Counter((e, n, c) for e, (n, c) in cycles.items())
    got = Counter(tuple(r) for r in runs.management_cycles(spark, folder).collect())
    assert got == want


def _report_counts(chains):
    direct, reports = Counter(), Counter()
    for e, path in chains.items():
        for i, a in enumerate(path):
            reports[a] += 1
            direct[a] += i == 0
    return Counter((e, direct[e], reports[e]) for e in chains)


def test_subtree(spark, case):
    folder, (chains, _, _) = case
    want = _report_counts(chains)
    got = Counter(tuple(r) for r in runs.org_subtree_size(spark, folder).collect())
    assert got == want
