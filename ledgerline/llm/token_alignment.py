"""Align the tokens of two tokenizers on the same text, and rate their links by how common they are.

Tokens of both kinds lie on the same bytes.  As-of joins, keyed by document,
find for each token's start the other kind's token that covers it; both
directions together give every overlap.  Where tokens of both kinds end at the
same byte, a group ends.

How many documents hold a pair of linked ids is counted over all documents.
Texts are aligned in chunks with a numbered list of their pairs.  Only these
lists meet the counts of other chunks, not the links of every document.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.memory import tidy
from ledgerline.llm.words import text_chunks
from ledgerline.session import work_table

BATCH_BYTES, CHUNK_BYTES = 400_000, 20_000_000
#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encoder = Callable[[list[str]], list[list[int]]]


@lru_cache(2)
def byte_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """A byte-level BPE from a file of ranks, which reads a space before each text, and the bytes of its ids."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    own = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return lambda texts: [own.encode_ordinary(f" {text}") for text in texts], pieces


@lru_cache(2)
def piece_encoder(path: str) -> tuple[Encoder, list[bytes]]:
    """A sentencepiece model, which adds a space before each text itself, and the bytes of its ids."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(own.get_piece_size())
    pieces = [bytes([int(own.id_to_piece(k)[3:5], 16)]) if own.is_byte(k) else own.id_to_piece(k).replace("▁", " ").encode() for k in ids]
    return lambda texts: own.encode(texts, num_threads=1), pieces


class _Tokens:
    """Tokens of several texts one after another: text, id, first byte and end, counted over all texts."""

    def __init__(self, ids: list[list[int]], sizes: np.ndarray):
        self.counts = np.array([len(own) for own in ids], np.int64)
        self.id = np.fromiter((k for own in ids for k in own), np.int64, int(self.counts.sum()))
        self.text = np.repeat(np.arange(len(ids)), self.counts)
        self.end = np.cumsum(sizes[self.id])
        self.start = self.end - sizes[self.id]

    def covering(self, other: _Tokens) -> np.ndarray:
        """The token of these that covers each start of the others."""
        own = pd.DataFrame({"start": self.start, "text": self.text, "token": np.arange(len(self.id))})
        return pd.merge_asof(pd.DataFrame({"start": other.start, "text": other.text}), own, on="start", by="text")["token"].to_numpy(np.int64)


def _group_texts(a: _Tokens, b: _Tokens, names: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """Each text's number of groups, and its groups: 'a1,a2|b1;a3|b2,b3'."""
    cuts = np.intersect1d(a.end, b.end, assume_unique=True)
    group = np.concatenate((np.searchsorted(cuts, a.end), np.searchsorted(cuts, b.end)))
    side = np.repeat((0, 1), (len(a.id), len(b.id)))
    order = np.argsort(2 * group + side, kind="stable")
    ids, group, side = np.concatenate((a.id, b.id))[order], group[order], side[order]
    mark = np.append(np.where(group[1:] != group[:-1], 2, side[1:] != side[:-1]), 2)[: len(ids)]
    words, ends = names[mark, ids].tolist(), np.cumsum(a.counts + b.counts).tolist()
    texts = ["".join(words[start:end])[:-1] for start, end in zip([0, *ends[:-1]], ends)]
    return np.bincount(a.text[np.searchsorted(a.end, cuts)], minlength=len(a.counts)), texts


class _Pairs:
    """A chunk's pairs of linked ids, numbered as they come, and how many texts hold each."""

    def __init__(self):
        self.sorted, self.numbers, self.texts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, pairs: np.ndarray) -> np.ndarray:
        """Numbers of the pairs, each of which is one text's."""
        distinct, which = np.unique(pairs, return_inverse=True)
        new = distinct[~np.isin(distinct, self.sorted, assume_unique=True)]
        merged = np.concatenate((self.sorted, new))
        numbers = np.concatenate((self.numbers, len(self.numbers) + np.arange(len(new))))
        order = np.argsort(merged, kind="stable")
        self.sorted, self.numbers = merged[order], numbers[order]
        found = self.numbers[np.searchsorted(self.sorted, distinct)][which]
        self.texts = np.append(self.texts, np.zeros(len(new), np.int64)) + np.bincount(found, minlength=len(self.numbers))
        return found

    def in_order(self) -> np.ndarray:
        pairs = np.empty_like(self.sorted)
        pairs[self.numbers] = self.sorted
        return pairs


_ALIGNED = "chunk bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<int>, times array<int>, pairs array<bigint>"


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values, pa.int32()))


def _aligner(encoders: Callable[[], tuple]):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encode_a, pieces_a), (encode_b, pieces_b) = encoders()
        sizes_a, sizes_b = (np.array([len(piece) for piece in pieces]) for pieces in (pieces_a, pieces_b))
        names = np.array([[f"{k}{mark}" for k in range(max(len(pieces_a), len(pieces_b)))] for mark in ",|;"], object)
        chunk, pairs, size = TaskContext.get().partitionId() << 32, _Pairs(), 0

        def listed() -> pa.RecordBatch:
            """A chunk's own row: its pairs, and the number of texts that hold each."""
            column = pa.array([pairs.in_order()], pa.list_(pa.int64()))
            none = pa.nulls(1, pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), *[none] * 4, pa.nulls(1, pa.string()), _lists(np.zeros(0), np.zeros(1, int)), _lists(pairs.texts, np.array([len(pairs.texts)])), column], names=[part.split()[0] for part in _ALIGNED.split(", ")])

        for ids, texts in text_chunks(batches, BATCH_BYTES):
            both = []
            for encode, pieces in ((encode_a, pieces_a), (encode_b, pieces_b)):
                both.append(encode([text.decode() for text in texts]))
            for k, text in enumerate(texts):
                if not text or any(b"".join([pieces[i] for i in own[k]]) != b" " + text for own, pieces in zip(both, (pieces_a, pieces_b))):
                    both[0][k] = both[1][k] = []
            a, b = _Tokens(both[0], sizes_a), _Tokens(both[1], sizes_b)
            groups, grouped = _group_texts(a, b, names)
            # A start that both kinds share gives one link, found from either side.
            from_a, from_b = b.covering(a), a.covering(b)
            more = b.start != a.start[from_b]
            linked = np.concatenate((a.id << 32 | b.id[from_a], (a.id[from_b] << 32 | b.id)[more]))
            owner = np.concatenate((a.text, b.text[more]))
            order = np.lexsort((linked, owner))
            linked, owner = linked[order], owner[order]
            first = np.flatnonzero(np.append(True, (linked[1:] != linked[:-1]) | (owner[1:] != owner[:-1]))[: len(linked)])
            links, times = pairs.add(linked[first]), np.diff(np.append(first, len(linked)))
            many = np.bincount(owner[first], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([
                pa.array([chunk] * len(texts), pa.int64()), pa.array(ids, pa.int64()), pa.array(a.counts), pa.array(b.counts), pa.array(groups, pa.int64()), pa.array(grouped, pa.string()),
                _lists(links, many), _lists(times, many), pa.nulls(len(texts), pa.list_(pa.int64()))], names=[part.split()[0] for part in _ALIGNED.split(", ")])
            size += sum(map(len, texts))
            if size >= CHUNK_BYTES:
                yield listed()
                chunk, pairs, size = chunk + 1, _Pairs(), 0
        yield listed()
    return align


def _rated(own: pa.Table, notes: pa.Table) -> pa.Table:
    """Sums over each text's links, given the counts of its chunk's pairs."""
    order = np.argsort(notes["number"].to_numpy())
    counts, best = notes["count"].to_numpy()[order], notes["best"].to_numpy()[order]
    links, times = (own[name].combine_chunks() for name in ("links", "times"))
    ends = np.append(0, np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))
    links, times = links.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
    sums = [np.append(0, np.cumsum(x))[ends] for x in (times, times * best[links], times * counts[links])]
    rows = own.drop_columns(["links", "times", "chunk"])
    for name, total in zip(("n_links", "n_best", "count_sum"), sums):
        rows = rows.append_column(name, pa.array(np.diff(total), pa.int64()))
    return rows


def aligned(docs: DataFrame, encoders: Callable[[], tuple], groups: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how the tokens of two tokenizers lie on it.

    ``encoders`` returns two pairs of an encoder and its ids' bytes, as
    :func:`byte_encoder` and :func:`piece_encoder` make them; it is called in
    tasks.  Columns: doc_id, n_a and n_b (tokens), n_groups, ``groups`` (their
    ids, as 'a1,a2|b1;a3|b2,b3'), n_links (overlapping tokens), n_best (links
    whose pair of ids is in as many documents as any pair of its first id) and
    count_sum (how many documents hold each link's pair, summed over links).
    The groups are several times as long as the text, and are stored before
    the counts are known: ``groups`` may say what to keep of them.

    Texts that are null or empty, or that either tokenizer changes, have no
    tokens.  Repeated rows count as documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tidy(_aligner(encoders)), _ALIGNED)
    rows = work_table(rows.withColumn("groups", groups(F.col("groups"))), "aligned")
    pair = F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "pair")
    pairs = rows.where("pairs is not null").select("chunk", pair).select("chunk", "number", "pair.pairs", F.col("pair.times").alias("texts"))
    counts = pairs.groupBy("pairs").agg(F.sum("texts").alias("count")).withColumn("a", F.shiftright("pairs", 32))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(most, "a").select("pairs", "count", (F.col("count") == F.col("most")).cast("int").alias("best"))
    notes = pairs.join(counts, "pairs").select(F.col("chunk").alias("home"), "number", "count", "best")
    texts = rows.where("pairs is null").drop("pairs")
    kind = texts.schema["groups"].dataType.simpleString()
    schema = f"doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups {kind}, n_links bigint, n_best bigint, count_sum bigint"
    return texts.groupBy("chunk").cogroup(notes.groupBy("home")).applyInArrow(_rated, schema)
