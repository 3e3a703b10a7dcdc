"""Similarity join of texts on the Jaccard similarity of their word shingles.

Texts with the same words are one class.  Classes that agree in a band of
MinHash values meet in a bucket, where pairs are compared a few values at a
time: after each step a pair is dropped if the posterior probability that its
similarity reaches the threshold is below ``TOLERANCE``.  The texts of what is
left are fetched and compared exactly.

A pair is counted only in the first band in which it agrees, and a large
bucket is split into blocks that meet two at a time, so no pair is ever a row
and no bucket has to fit in one task.  With 16 bands of 3 values, a pair at a
similarity of 0.8 meets in some band with a probability of 0.99999, and more
similar pairs more surely.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.memory import tidy
from ledgerline.llm.words import mix, owned_words, shingles, text_chunks

WIDTH, THRESHOLD = 5, 0.8
BANDS, ROWS = 16, 3
VALUES = BANDS * ROWS
TOLERANCE = 1e-6
#: Classes that a task compares with each other at a time.
BLOCK = 1000
STEP = 8
CHUNK_BYTES = 2_000_000


def _same_words(hashes: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """A 128-bit hash of each text's words in order; None for a text without words."""
    full = counts > 0
    same = np.zeros((len(counts), 2), np.uint64)
    if full.any():
        heads = (np.cumsum(counts) - counts)[full]
        place = (np.arange(len(hashes)) - np.repeat(heads, counts[full])).astype(np.uint64)
        for k in range(2):
            same[full, k] = np.add.reduceat(mix(hashes + mix(place * np.uint64(2) + np.uint64(k))), heads)
    return [key.tobytes() if there else None for key, there in zip(same, full)]


def _signatures(hashes: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Each text's MinHash values, 16 bits of each."""
    signs, full = np.zeros((len(counts), VALUES), np.uint16), counts > 0
    if not full.any():
        return signs
    parts, many = shingles(hashes, counts, width)
    parts, heads = (parts >> np.uint64(32)).astype(np.uint32), (np.cumsum(many) - many)[full]
    seeds = np.random.default_rng(7).integers(0, 2**32, (VALUES, 2), np.uint32)
    for k, (own, factor) in enumerate(seeds):
        least = np.minimum.reduceat((parts ^ own) * (factor | np.uint32(1)), heads)
        signs[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
    return signs


@lru_cache(8)
def least_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """For every number of compared values, the fewest matches at which a pair stays.

    With a uniform prior, the similarity after m matches in n values follows
    Beta(m + 1, n - m + 1); its chance to reach t is that of at most m
    successes in n + 1 trials of probability t.
    """
    table = []
    for n in range(VALUES + 1):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        table.append(m)
    return tuple(table)


def _survivors(signs: np.ndarray, left: np.ndarray, right: np.ndarray, band: np.ndarray, least: tuple[int, ...]) -> np.ndarray:
    """Which pairs stay: first agreeing in their bucket's band, and never below the fewest matches."""
    if len(left) > 200_000:
        return np.concatenate([k + _survivors(signs, left[k : k + 200_000], right[k : k + 200_000], band[k : k + 200_000], least) for k in range(0, len(left), 200_000)])
    matches, alive = np.zeros(len(left), np.int64), np.arange(len(left))
    for k in range(0, VALUES, STEP):
        matches[alive] += (signs[left[alive], k : k + STEP] == signs[right[alive], k : k + STEP]).sum(1)
        alive = alive[matches[alive] >= least[min(k + STEP, VALUES)]]
    equal = (signs[left[alive]] == signs[right[alive]]).reshape(-1, BANDS, ROWS).all(2)
    return alive[equal.any(1) & (equal.argmax(1) == band[alive])]


def _pairs(group: np.ndarray, side: np.ndarray, halves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the same group, a bounded number at a time; in a group of two blocks, one from each."""
    rows = np.arange(len(group))
    for apart in range(1, len(group)):
        rows = rows[rows + apart < len(group)]
        rows = rows[group[rows] == group[rows + apart]]
        if not len(rows):
            return
        good = rows[~halves[rows] | (side[rows] != side[rows + apart])]
        yield good, good + apart


def _groups(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Whole groups (equal in the first column, which is sorted) of about ``rows`` rows together."""
    held, size = [], 0
    for batch in (whole.slice(k, rows) for whole in batches for k in range(0, whole.num_rows, rows)):
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), len(keys) - cut
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _flags(table: pa.Table) -> tuple[np.ndarray, ...]:
    return tuple(table[name].to_numpy() for name in ("bucket", "side", "halves", "band"))


def _sets(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts one after another, and their text."""
    parts, many = shingles(hashes, counts, width)
    owner = np.repeat(np.arange(len(counts)), many)
    order = np.lexsort((parts, owner))
    parts, owner = parts[order], owner[order]
    new = np.append(True, (parts[1:] != parts[:-1]) | (owner[1:] != owner[:-1]))[: len(parts)]
    return parts[new], owner[new]


def _common(parts: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` texts share."""
    _, column, uses = np.unique(parts, return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner, common, width = owner[shared], np.zeros((n, n), np.float32), max(1, 4_000_000 // n)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (first, first + width))
        held = np.zeros((n, min(width, int(column[b - 1]) - first + 1)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with."""
    root = np.arange(len(linked))
    a, b = np.nonzero(linked)
    while len(a):
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = least[least]
        if (least == root).all():
            break
        root = least
    return root


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, width: int = WIDTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): ``doc_id``, ``class_id``, ``n_links``, ``group_id``.

    ``class_id`` is the smallest id among texts of the same words, ``n_links``
    the number of other documents at ``threshold`` or more, ``group_id`` the
    smallest id that can be reached over links.  Texts without words (null,
    empty, signs only) are linked with nothing.  Rows that repeat an id count
    as documents of their own in ``n_links`` but share a group; rows without
    an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").where("doc_id IS NOT NULL")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, CHUNK_BYTES):
            hashes, counts = owned_words(texts)
            signs = _signatures(hashes, counts, width)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(_same_words(hashes, counts), pa.binary()), pa.array([s.tobytes() for s in signs], pa.binary())], ["doc_id", "words", "signs"])

    signed = docs.mapInArrow(tidy(sign), "doc_id bigint, words binary, signs binary").checkpoint()
    classes = signed.where("words IS NOT NULL").groupBy("words").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.min("signs").alias("signs"))
    classes = classes.checkpoint()

    slices = F.array(*[F.struct(F.lit(k).alias("band"), F.xxhash64(F.lit(k), F.substring("signs", 2 * ROWS * k + 1, 2 * ROWS)).alias("key")) for k in range(BANDS)])
    keys = classes.select("words", F.inline(slices))
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("words"), blocks).cast("int")
    met = keys.join(sizes, "key").withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))}).select(
        "words", "band", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), F.col("own").alias("side"), (F.col("own") != F.col("other")).alias("halves"))
    # In a meeting of two blocks both sides carry halves = true; a block's meeting with itself carries false.
    placed = met.join(classes, "words")
    least = least_matches(threshold, TOLERANCE)
    kept = "bucket bigint, words binary, class_id bigint, band int, side int, halves boolean, copies bigint, signs binary"

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 20_000):
            signs, (bucket, side, halves, band) = _matrix(table["signs"]), _flags(table)
            stays = np.zeros(len(table), bool)
            for left, right in _pairs(bucket, side, halves):
                good = _survivors(signs, left, right, band[left], least)
                stays[left[good]] = stays[right[good]] = True
            yield from table.filter(pa.array(stays)).to_batches()

    near = placed.select(*[part.split()[0] for part in kept.split(", ")]).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(tidy(prune), kept)
    texts = docs.withColumnRenamed("doc_id", "class_id")
    found = "words binary, class_id bigint, links bigint, root bigint"

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 1000):
            hashes, counts = owned_words([text.as_buffer().to_pybytes() if text.is_valid else b"" for text in table["text"]])
            # Rows that share an id bring each other's texts, too; one row with the class's own words is wanted.
            own = _same_words(hashes, counts)
            seen = set()
            right = np.array([w == o and not ((b, w) in seen or seen.add((b, w))) for b, w, o in zip(table["bucket"].to_pylist(), table["words"].to_pylist(), own)])
            table, hashes, counts = table.filter(pa.array(right)), hashes[np.repeat(right, counts)], counts[right]
            signs, (bucket, side, halves, band) = _matrix(table["signs"]), _flags(table)
            ids, copies = table["class_id"].to_numpy(), table["copies"].to_numpy()
            parts, owner = _sets(hashes, counts, width)
            sizes = np.bincount(owner, minlength=len(table))
            heads = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(bucket))
            links, root = np.zeros(len(table), np.int64), ids.copy()
            for a, b in zip(heads.tolist(), heads[1:].tolist()):
                p, q = np.searchsorted(owner, (a, b))
                common = _common(parts[p:q], owner[p:q] - a, b - a)
                reach = common >= threshold * (sizes[a:b, None] + sizes[None, a:b] - common) - 1e-6
                left, right = np.nonzero(np.triu(reach, 1))
                good = ~halves[a + left] | (side[a + left] != side[a + right])
                left, right = left[good], right[good]
                good = _survivors(signs[a:b], left, right, band[a + left], least)
                linked = np.zeros((b - a, b - a), bool)
                linked[left[good], right[good]] = linked[right[good], left[good]] = True
                links[a:b] = linked.astype(np.float64) @ copies[a:b]
                root[a:b] = ids[a:b][_roots(linked)]
            yield pa.RecordBatch.from_arrays([table["words"].combine_chunks(), pa.array(ids), pa.array(links), pa.array(root)], ["words", "class_id", "links", "root"])

    chosen = near.join(texts, "class_id")
    pairs = chosen.repartition("bucket").sortWithinPartitions("bucket", "class_id").mapInArrow(tidy(verify), found).where("links > 0").checkpoint()
    linked = pairs.groupBy("words").agg(F.sum("links").alias("links"))
    groups = components(pairs.select("class_id", "root"))
    known = classes.join(linked, "words", "left").join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "words", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "class_id").alias("group_id"))
    return signed.select("doc_id", "words").join(known, "words", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("group_id", "doc_id").alias("group_id"))
