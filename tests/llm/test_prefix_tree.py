"""The prefix tree of small made-up conversations, against a plain walk over all beginnings."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import prefix_tree

TURNS = "conv_id bigint, turn bigint, role string, text string, node string, depth int"  # extra columns with clashing names


def expected_tree(rows: list[tuple], others: list[int]) -> tuple[list[tuple], dict]:
    talks: dict[int, list] = {conv: [] for conv in others}
    for conv, turn, role, text in sorted(((c, t, r or "", x or "") for c, t, r, x in rows if c is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2], r[3])):
        talks.setdefault(conv, []).append((role, text))
    members: dict[tuple, list[int]] = {}
    for conv in sorted(talks):
        for d in range(len(talks[conv]) + 1):
            members.setdefault(tuple(talks[conv][:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and len(m) == len(n) + 1 for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        out.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved))
    return sorted(out, key=str), {conv: len(talk) for conv, talk in talks.items()}


@pytest.mark.parametrize("parts", [1, 7])
def test_tree_equals_a_plain_walk(spark, parts):
    rng = random.Random(parts)
    # Made-up chat turns: few kinds, so that beginnings are shared; one long talk, repeated rows and nulls.
    rows = [(conv, turn, rng.choice(("user", "assistant")) if turn % 3 else "user", rng.choice(("a b", "c", "", "d e f"))) for conv in range(60) for turn in range(rng.randrange(1, 11))]
    rows += [(100, k, "user", "so it goes" if k % 2 else "on") for k in range(150)] + [(101, k + 5, "user", "so it goes" if k % 2 else "on") for k in range(90)]
    rows += [rows[0], rows[0], (7, None, None, None), (8, None, "user", None), (None, 1, "user", "x"), (102, None, None, "a b")]
    others = [-4, 3, 200]
    df = spark.createDataFrame([(*row, "x", 1) for row in rows], TURNS)
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        nodes, ends = prefix_tree.prefix_tree(df, spark.createDataFrame([(conv,) for conv in others], "conv_id bigint"))
        got = nodes.collect()
        ends = {row["conv_id"]: bytes(row["node"]) for row in ends.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected, sizes = expected_tree(rows, others)
    assert sorted((tuple(row)[1:] for row in got), key=str) == expected
    depths = {bytes(row["node"]): row["depth"] for row in got}
    assert {conv: depths[node] for conv, node in ends.items()} == sizes


def test_no_conversations(spark):
    nodes, ends = prefix_tree.prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.collect() == ends.collect() == []
