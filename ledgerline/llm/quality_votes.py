"""Text quality by a vote of the nearest labelled texts.

A text is counted in terms: its three-byte sequences, and marks for words that
repeat the word before.  Damped counts, weighted by rarity, are projected on
the main directions of the labelled sample (latent semantic analysis).  The
labelled vectors go to every task; each text is compared with all of them by
cosine, in blocks, and its nearest neighbours vote with their labels, weighted
by similarity.

The sample holds at most ``SAMPLE`` texts, half of either label, so what is
broadcast has a fixed size (``SAMPLE`` x ``DIRECTIONS`` numbers).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.memory import give_back, tidy
from ledgerline.llm.words import owned_words, text_chunks

#: Hashed byte sequences; one more term marks repeated words.
SEQUENCES = 2048
TERMS, DIRECTIONS, SAMPLE, NEIGHBOURS = SEQUENCES + 1, 48, 4000, 25
#: How much a text of nothing but repeated words weighs in the term that marks them.
REPEAT_WEIGHT = 20
#: A similarity's weight in the vote is its power.
SHARPNESS = 8
#: Score of a text that resembles no labelled one, such as an empty text.
UNKNOWN = 0.0
CHUNK_BYTES = 1_000_000


def term_counts(texts: list[bytes]) -> np.ndarray:
    """Damped and normed counts of hashed terms, a row for each text."""
    b = np.frombuffer(b"\n".join([*texts, b"\n\n"]), np.uint8).astype(np.uint32)
    hashed = ((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1)) >> np.uint32(21)
    counts, start = np.zeros((len(texts), TERMS), np.float32), 0
    words, sizes = owned_words(texts)
    repeats = np.append(False, words[1:] == words[:-1])[: len(words)]
    first = np.cumsum(sizes) - sizes
    for k, text in enumerate(texts):
        if len(text) > 2:
            counts[k, :SEQUENCES] = np.log1p(np.bincount(hashed[start : start + len(text) - 2], minlength=SEQUENCES))
        counts[k, SEQUENCES] = REPEAT_WEIGHT * repeats[first[k] + 1 : first[k] + sizes[k]].sum() / max(1, sizes[k])
        start += len(text) + 1
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled vectors and the way to them."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        vectors = counts @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The weighted share of label 1 among each text's nearest neighbours, from 0 to 1."""
        if not len(self.vectors):
            return np.full(len(texts), UNKNOWN)
        cosine = self.project(term_counts(texts)) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.vectors))
        near = np.argpartition(cosine, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 0).astype(np.float64) ** SHARPNESS
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-300), UNKNOWN)


def fit(counts: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent-semantic vectors of labelled term counts (a randomised decomposition with a fixed seed)."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
    weighted = counts * rarity
    size = min(DIRECTIONS + 16, len(counts))
    basis = np.random.default_rng(5).standard_normal((counts.shape[1], size)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(weighted.T @ (weighted @ basis))[0] if size else basis
    voters = Voters(np.zeros((counts.shape[1], 1), np.float32), np.zeros((0, 1), np.float32), labels.astype(np.float64))
    if size:
        _, _, main = np.linalg.svd(weighted @ basis, full_matrices=False)
        voters.projection = (rarity[:, None] * (basis @ main[:DIRECTIONS].T)).astype(np.float32)
        voters.vectors = voters.project(counts)
    return voters


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Voters:
    """Fit on a bounded sample of ``labels`` (doc_id, label 0 or 1) and their texts in ``docs`` (doc_id, text).

    Of either label the ids with the lowest hashes are taken, so the sample is
    the same in every run.  Labels that are null, other than 0 or 1 or without
    a text are left out; without any, every text scores ``UNKNOWN``.
    """
    chosen = None
    for label in (0, 1):
        part = labels.where(F.col("label") == label).select("doc_id", F.col("label").cast("int").alias("label")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
        chosen = part if chosen is None else chosen.union(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, texts in text_chunks(batches, CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([x["doc_id"] for x in own], pa.int64()), pa.array([x["label"] for x in own], pa.int32()), pa.array([row.astype(np.float16).tobytes() for row in term_counts(texts)], pa.binary())], ["doc_id", "label", "counts"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), "label").alias("own"), "text")
    rows = texts.mapInArrow(tidy(count), "doc_id bigint, label int, counts binary").orderBy(F.xxhash64("doc_id"), "doc_id", "counts").limit(sample).collect()
    counts = np.frombuffer(b"".join(row["counts"] for row in rows), np.float16).reshape(-1, TERMS).astype(np.float32)
    return fit(counts, np.array([row["label"] for row in rows], np.float64))


def score(docs: DataFrame, voters: Voters, column: str = "score") -> DataFrame:
    """``docs`` (with a column ``text``) and a column of scores; a column of that name is replaced.

    Null and empty texts get ``UNKNOWN``.  Labels and other columns have no part in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def vote(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], ["own", "text"])
        scores = [shared.value.score(part[k : k + 256]) for _, part in text_chunks([batch], CHUNK_BYTES) for k in range(0, len(part), 256)]
        give_back()
        return pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return docs.withColumn(column, vote("text"))
