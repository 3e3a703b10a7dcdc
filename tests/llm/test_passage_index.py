"""Removal of repeated word passages, against brute force on small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import passage_index
from tests.llm.test_text_operators import made_texts, odd_docs


def expected_rest(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0))
    seen, out = {}, []
    for k in order:
        words = texts[k]
        gone = set()
        for a in range(len(words) - 19):
            if seen.setdefault(tuple(words[a : a + 20]), (rows[k], a)) != (rows[k], a):
                gone.update(range(a, a + 20))
        out.append((rows[k][0], len(words), len(gone), " ".join(w for a, w in enumerate(words) if a not in gone)))
    return sorted(out, key=str)


def test_backward_search_finds_first_places():
    rng = random.Random(1)
    for size in (2, 3, 200):
        text = np.array([rng.randrange(1, size + 1) for _ in range(500)] + [0])
        windows = [tuple(text[k : k + 4]) for k in range(497)]
        expected = [windows.index(w) if windows.count(w) > 1 else -1 for w in windows]
        assert passage_index.PassageIndex(text).first_places(np.arange(497), 4).tolist() == expected


@pytest.mark.parametrize("most", [1000, 1])
def test_repeated_windows_go(spark, monkeypatch, most):
    monkeypatch.setattr(passage_index, "SEGMENTS_PER_SHARD", most)  # at 1, common marks are split
    monkeypatch.setattr(passage_index, "GROUP_BYTES", 3000)  # several groups
    monkeypatch.setattr(passage_index, "PIECE_BYTES", 50)
    rows, df = odd_docs(spark, [*made_texts(8, 60), "a b\x0bc d \x1f e\r\n" * 9, " ".join(f"n{k}" for k in range(20))])
    rows.append((None, rows[0][1]))
    df = df.union(spark.createDataFrame([(None, rows[0][1], "x", "y")], df.schema))
    got = passage_index.without_repeats(df).collect()
    assert sorted(map(tuple, got), key=str) == expected_rest(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert passage_index.without_repeats(docs).collect() == []
