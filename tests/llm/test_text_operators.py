"""Operators on text, against brute-force versions on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from datetime import date, timedelta

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, jaccard_join, phrase_index, pseudonyms, quality_votes, suffix_dedup, unigram_count

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCS = "doc_id bigint, text string, score string, ids string"  # extra columns with clashing names


def made_texts(seed: int, n: int, words: int = 60) -> list[str]:
    """Made-up prose that shares passages."""
    rng = random.Random(seed)
    shared = [" ".join(f"w{rng.randrange(500)}" for _ in range(words)) for _ in range(5)]
    out = []
    for _ in range(n):
        text = shared[rng.randrange(5)].split()
        for _ in range(rng.randrange(6)):
            text[rng.randrange(len(text))] = f"z{rng.randrange(99)}"
        out.append(" ".join(text[rng.randrange(20) :]))
    return out


def odd_docs(spark, texts: list[str]):
    rows = [(k, text) for k, text in enumerate(texts)] + [(9000, None), (9001, ""), (9002, "!!"), (3, texts[0]), (3, texts[0]), (9003, "long " * 20000)]
    return rows, spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)


def test_byte_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab s t'r'e'l'v'dm 12!\n\t é中") for _ in range(rng.randrange(40))) for _ in range(500)] + ["x" * 3000, "'", " ", "a  b", "don't we'll"]
    rows, df = odd_docs(spark, texts)
    got = df.select("doc_id", "text", byte_bpe.encode(F.col("text"), path).alias("ids"), byte_bpe.round_trip(F.col("text"), path).alias("r"))
    for row in got.withColumn("back", byte_bpe.decode(F.col("ids"), path)).collect():
        assert row["ids"] == own.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]) == (row["text"] or "").encode()
        assert tuple(row["r"]) == (len(row["ids"]), hashlib.sha256(",".join(map(str, row["ids"])).encode()).hexdigest(), hashlib.sha256(row["back"]).hexdigest())
    assert df.limit(0).select(byte_bpe.encode(F.col("text"), path)).collect() == []


def test_unigram_counts_equal_the_library(spark, sf0001, odd):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=unigram_count.model_with_floor(path))
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "the", " ", "  ", "\n", ",.", "é", "ß", "中", "𝔘"]) for _ in range(rng.randrange(30))) for _ in range(2000)]
    _, df = odd_docs(spark, texts)
    for folder in (sf0001, odd):
        df = df.select("doc_id", "text").union(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    got = df.select("text", unigram_count.token_count(F.col("text"), path).alias("n")).collect()
    assert [row["n"] for row in got] == [len(library.encode(row["text"] or "")) for row in got]
    assert df.limit(0).select(unigram_count.token_count(F.col("text"), path)).collect() == []


def test_suffix_order_is_sorted():
    import numpy as np

    rng = random.Random(3)
    for n, size in ((1, 2), (7, 2), (400, 2), (400, 60), (500, 1)):
        text = [rng.randrange(1, size + 1) for _ in range(n)] + [0]
        assert suffix_dedup.suffix_order(np.array(text), 10**6).tolist() == sorted(range(n + 1), key=lambda k: text[k:])


def test_repeated_passages_go(spark):
    rows, df = odd_docs(spark, made_texts(4, 60))
    first: dict[bytes, int] = {}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k : k + 50], doc)
    expected = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first[data[k : k + 50]] < doc:
                gone[k : k + 50] = b"\1" * 50
        runs = bytes(gone).replace(b"\0", b" ").split()
        expected.append((doc, len(data), sum(gone), len(runs), hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.without_repeats(df).collect())) == sorted(expected)
    assert suffix_dedup.without_repeats(df.limit(0)).count() == 0


def test_many_small_groups_give_the_same_passages(spark, monkeypatch):
    _, df = odd_docs(spark, made_texts(4, 60))
    expected = sorted(map(tuple, suffix_dedup.without_repeats(df).collect()))
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 9000)
    monkeypatch.setattr(suffix_dedup, "GROUP_BYTES", (20_000, 20_000))
    assert sorted(map(tuple, suffix_dedup.without_repeats(df).collect())) == expected


def test_only_segments_that_can_share_a_window_are_sorted(monkeypatch):
    import numpy as np

    sizes, order = [], suffix_dedup.suffix_order
    monkeypatch.setattr(suffix_dedup, "suffix_order", lambda text, depth: sizes.append(len(text)) or order(text, depth))
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 100)
    line = bytes(range(60))
    parts = [b"x" * 70, line, b"-" + line, b"y" * 80, line[5:] + b"+", line[:55]]
    found = suffix_dedup.repeated_spans(parts, np.array([1, 2, 2, 3, 4, 4]), np.array([7, 5, 9, 8, 6, 3, 2]), np.array([0, 1, 2, 3, 4, 5, 3]), 50)
    assert sorted(zip(*(x.tolist() for x in found))) == [(2, 1, 61), (3, 0, 80), (4, 0, 50)]
    assert sorted(sizes) == [len(parts[4]) + len(parts[5]), len(parts[1]) + len(parts[2])]


def test_similar_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)  # so that buckets are split
    rows, df = odd_docs(spark, made_texts(5, 80))

    def parts(text):
        words = (text or "").replace("!", "").split()
        return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [parts(text) for _, text in rows]
    links = [sum(1 for m, b in enumerate(sets) if m != k and a and len(a & b) >= 0.8 * len(a | b)) for k, a in enumerate(sets)]
    got = jaccard_join.similar_texts(df).collect()
    assert sorted((r["doc_id"], r["n_links"]) for r in got) == sorted((doc, n) for (doc, _), n in zip(rows, links))
    assert all(r["group_id"] <= r["doc_id"] for r in got)
    assert jaccard_join.similar_texts(df.limit(0)).count() == 0


@pytest.mark.parametrize("slop", [0, 2])
def test_phrases_are_found(spark, slop):
    docs = spark.createDataFrame([(1, "x A b, c d y"), (2, "a b"), (3, None), (None, "a b c d"), (4, "a b q c d")], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "a b c d"), (8, ""), (9, None), (None, "x")], "item_id bigint, text string")
    found = phrase_index.search(spark, phrase_index.build_index(docs), items, slop=slop).collect()
    got = {r["doc_id"]: ([tuple(s) for s in r["spans"]], r["item_ids"]) for r in found}
    assert got[1] == ([(1, 5)], [7]) and got[None] == ([(0, 4)], [7]) and got[2] == got[3] == ([], [])
    assert got[4] == (([(0, 5)], [7]) if slop else ([], []))


def test_items_stay_out_of_the_driver(spark, monkeypatch):
    def refuse(*_):
        raise AssertionError("items were brought to the driver")

    monkeypatch.setattr(type(spark.range(0)), "toLocalIterator", refuse)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    monkeypatch.setattr(phrase_index, "BLOCK_BYTES", 12)  # so that there are several blocks
    texts = [" ".join(f"w{k}x{n}" for n in range(4)) for k in range(9)]
    docs = spark.createDataFrame([(k, f"so {text} {texts[0]}") for k, text in enumerate(texts)], "doc_id bigint, text string")
    items = spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")
    index = phrase_index.build_index(docs)
    assert {r["doc_id"]: r["item_ids"] for r in phrase_index.search(spark, index, items).collect()} == {k: sorted({0, k}) for k in range(9)}
    assert all(r["item_ids"] == [] for r in phrase_index.search(spark, index, items.limit(0)).collect())


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up values: test card numbers, documentation addresses and invented names.
    values = ["4111 1111 1111 1111", "4111111111111112", "+1 (908) 555-0100", "192.0.2.7", "999.0.2.7", "123-45-6789", "2020-02-29", "2020-02-30", "a.b@c.example.com", "password=abcdef012345", "none", "", None]
    df = spark.createDataFrame([(k, value, "x") for k, value in enumerate([*values, "see 192.0.2.7, 192.0.2.7"])], "doc_id bigint, text string, n_replaced string")
    got = {r["doc_id"]: (r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(df, "key").collect()}
    shape = lambda text: "".join("9" if c.isdigit() else c for c in text)
    for k in (0, 2, 5, 6):
        assert got[k][1] == 1 and got[k][0] != values[k] and shape(got[k][0]) == shape(values[k])
    for k in (1, 4, 7, 10, 11, 12):
        assert got[k] == (values[k], 0)
    assert got[13] == (f"see {got[3][0]}, {got[3][0]}", 2)


def test_secrets_are_replaced_to_their_end(spark):
    # Made-up secrets: a long one, one with padding at its end and one with separators inside.
    secrets = ["Zq7-" * 250, "QUJDREVGR0hJSktMTU5PUA==", "first:second=third"]
    df = spark.createDataFrame([(f"use token={secret}, then go",) for secret in secrets], "text string")
    for secret, row in zip(secrets, pseudonyms.pseudonymise(df, "key").collect()):
        new = row["text"].removeprefix("use token=").removesuffix(", then go")
        assert row["n_replaced"] == 1 and len(new) == len(secret) and set(new) <= set("0123456789abcdef")


def test_secrets_are_found_under_compound_names(spark):
    names = ["access_token", "client_secret", "DB_PASSWORD", "AWS_SECRET_ACCESS_KEY", "accessToken", "Api-Key", "secretKey"]
    df = spark.createDataFrame([(f"{name}=made-up-for-this-test",) for name in names], "text string")
    for name, row in zip(names, pseudonyms.pseudonymise(df, "key").collect()):
        assert row["n_replaced"] == 1 and row["text"].startswith(f"{name}=") and "made-up" not in row["text"]


def test_every_date_moves_to_a_date_of_its_own(spark):
    days = [date(1800, 1, 1) + timedelta(k) for k in range(146097)]
    month_first = [f"{day:%m/%d/%Y}" for day in days if day.day > 12]
    texts = month_first + [f"{day:%d/%m/%Y}" for day in days]
    df = spark.createDataFrame([(text,) for text in texts], "text string").repartition(8)
    got = [(r["old"], r["text"], r["n_replaced"]) for r in pseudonyms.pseudonymise(df.withColumn("old", F.col("text")), "key").collect()]
    assert all(n == 1 for _, _, n in got)
    assert {new for _, new, _ in got} == set(texts)
    assert {new for old, new, _ in got if int(old[3:5]) > 12} == set(month_first)


def test_quality_votes_split_held_out_texts(spark):
    good, bad = made_texts(6, 120), [f"{w.upper()}!! " * 30 for w in made_texts(7, 120, 25)]
    docs = spark.createDataFrame(list(enumerate(good + bad)) + [(None, "x"), (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(240) if k % 3] + [(5, None), (None, 1)], "doc_id bigint, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_votes.score(docs, quality_votes.train(docs, labels)).collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    assert sum((scores[k] >= 0.7) == (k < 120) for k in range(0, 240, 3)) >= 78
    assert scores[900] == scores[901] == quality_votes.UNKNOWN
    unlabelled = quality_votes.train(docs, labels.limit(0))
    assert quality_votes.score(docs, unlabelled).count() == 243
