"""Find passages of test items in training text with a positional inverted index.

``build_index`` turns documents into index shards: for every term, the
positions where it occurs, with the documents of a shard laid end to end.
``search`` takes the phrases of the items to each shard, starts from every
phrase's rarest term there, and keeps the starts at which the other terms'
lists, shifted by their offsets, agree.  With ``slop`` the terms may also
stand in the given order with a few other words between them (proximity).
Tasks build the phrases and write them in blocks below the shared checkpoint
folder; a search reads one block after another, so items of any size fit.

A term is a word of letters, digits and non-ASCII characters, lower-cased in
A to Z and held as a 64-bit hash.  An item's phrases are its runs of ``width``
words; an item of fewer words is one phrase, an item without words has none.

Documents with null text have no words.  Repeated rows and repeated ids each
keep their own result; a null id stays null.  Items with a null id are left
out, and items that repeat an id add their phrases to it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.memory import tidy
from ledgerline.llm.words import text_chunks, words
from ledgerline.session import work_folder

WIDTH = 10
SHARD_BYTES = 4_000_000
#: Characters of items whose phrases a task holds at a time; more items come in further blocks.
BLOCK_BYTES = 8_000_000

INDEX = "docs array<struct<doc_id bigint, n_words int, first int>>, terms binary, ends binary, positions binary"
BLOCK = "terms binary, sizes binary, items array<array<bigint>>"
FOUND = "doc_id bigint, n_words bigint, spans array<struct<start:bigint,stop:bigint>>, item_ids array<bigint>"


def _shard(ids: list, texts: list[bytes], gap: int) -> dict:
    """Postings of some documents; ``gap`` empty positions keep phrases from running over a document's end."""
    terms, starts, _ = words(b"\n".join(texts))
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    owner = np.searchsorted(np.cumsum(sizes), starts, "right")
    counts = np.bincount(owner, minlength=len(texts))
    firsts = np.cumsum(counts + gap) - counts - gap
    positions = (np.arange(len(terms)) + owner * gap).astype(np.int32)
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    heads = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
    return {
        "docs": [{"doc_id": i, "n_words": n, "first": f} for i, n, f in zip(ids, counts.tolist(), firsts.tolist())],
        "terms": terms[heads].tobytes(), "ends": np.append(heads[1:], len(terms))[: len(heads)].astype(np.int32).tobytes(), "positions": positions[order].tobytes(),
    }


def build_index(docs: DataFrame, gap: int = 64) -> DataFrame:
    """Index shards of ``docs`` (doc_id, text); ``gap`` must be at least the longest reach of a later search."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(INDEX))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, SHARD_BYTES):
            yield pa.RecordBatch.from_pylist([_shard(ids, texts, gap)], schema)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tidy(shards), INDEX)


class Phrases:
    """The distinct phrases of some items, as rows of term hashes; short ones are filled up with zeros."""

    def __init__(self, terms: np.ndarray, sizes: np.ndarray, items: list[list[int]]):
        self.terms, self.sizes, self.items = terms, sizes, items

    @classmethod
    def of(cls, items: list[tuple[int, str]], width: int) -> Phrases:
        rows: dict[tuple, set[int]] = {}
        for item, text in items:
            terms = words(text.encode("utf-8", "surrogatepass"))[0].tolist()
            for k in range(max(1, len(terms) - width + 1) if terms else 0):
                rows.setdefault(tuple(terms[k : k + width]), set()).add(item)
        filled = np.array([[*row, *[0] * (width - len(row))] for row in rows], np.uint64).reshape(-1, width)
        return cls(filled, np.array([len(row) for row in rows], np.int64), [sorted(owners) for owners in rows.values()])

    def find(self, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrase, first position and last position of every match in a shard."""
        nothing = (np.zeros(0, np.int64),) * 3
        if not len(terms) or not len(self.terms):
            return nothing
        place = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        known = terms[place] == self.terms
        begins = np.append(0, ends[:-1]).astype(np.int64)
        counts = np.where(known, (ends - begins)[place], 0)
        used = np.arange(self.terms.shape[1]) < self.sizes[:, None]
        phrase = np.flatnonzero((known | ~used).all(1))
        if not len(phrase):
            return nothing
        order = np.argsort(np.where(used, counts, np.iinfo(np.int64).max)[phrase], axis=1, kind="stable")
        if slop:
            order = np.broadcast_to(np.arange(order.shape[1]), order.shape)
        # All lists in one sorted array: the place of the term first, then the position.
        keys = np.repeat(np.arange(len(terms)), ends - begins) << 32 | positions
        rare = order[:, 0]
        here = place[phrase, rare]
        each = (ends - begins)[here]
        row = np.repeat(np.arange(len(phrase)), each)
        at = positions[np.arange(int(each.sum())) + np.repeat(begins[here] - np.cumsum(each) + each, each)].astype(np.int64)
        start, last = at - rare[row], at.copy()
        for k in range(1, order.shape[1]):
            offset, many = order[row, k], self.sizes[phrase[row]] > k
            term = place[phrase[row], offset] << 32
            wanted = term | (last + 1 if slop else np.maximum(start + offset, 0))
            found = keys[hit := np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)]
            fits = ~many | ((found >= wanted) & (found - wanted <= slop))
            last = np.where(many & fits, positions[hit], last)
            row, start, last = row[fits], start[fits], last[fits]
            if not len(row):
                return nothing
        sizes = self.sizes[phrase[row]]
        return phrase[row], start, last if slop else start + sizes - 1


def write_phrases(spark: SparkSession, items: DataFrame, width: int) -> str:
    """Write the phrases of ``items`` (item_id, text) in blocks of bounded size, each in a file; returns their folder."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(BLOCK))
    items = items.select(F.col("item_id").cast("bigint"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")

    def packed(block: list[tuple[int, str]]) -> pa.RecordBatch:
        phrases = Phrases.of(block, width)
        return pa.RecordBatch.from_pylist([{"terms": phrases.terms.tobytes(), "sizes": phrases.sizes.tobytes(), "items": phrases.items}], schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for item, text in zip(batch["item_id"], batch["text"]):
                block.append((item.as_py(), text.as_py()))
                size += len(block[-1][1])
                if size >= BLOCK_BYTES:
                    yield packed(block)
                    block, size = [], 0
        if block:
            yield packed(block)

    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    place = work_folder(spark, f"phrases-{uuid.uuid4().hex}")
    items.coalesce(total // BLOCK_BYTES + 1).mapInArrow(build, BLOCK).write.option("maxRecordsPerFile", 1).parquet(place)
    return place


@lru_cache(1)
def _read_phrases(folder: str, path: str, width: int) -> list[Phrases]:
    """The blocks in a file; the last file stays in memory, as it is often the only one."""
    store, _ = fs.FileSystem.from_uri(folder)
    with store.open_input_file(path) as file:
        rows = pq.read_table(file).to_pylist()
    return [Phrases(np.frombuffer(row["terms"], np.uint64).reshape(-1, width), np.frombuffer(row["sizes"], np.int64), row["items"]) for row in rows]


def search(spark: SparkSession, index: DataFrame, items: DataFrame, width: int = WIDTH, slop: int = 0) -> DataFrame:
    """Per document: its words, the maximal runs of words inside matches (start, stop) and the matching items.

    ``slop``: the most other words between two neighbouring terms of a phrase.
    With it, the nearest next term is taken from each first term on.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    place = write_phrases(spark, items, width)
    schema = to_arrow_schema(_parse_datatype_string(FOUND))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(place)
        paths = sorted(file.path for file in store.get_file_info(fs.FileSelector(root)) if file.path.endswith(".parquet"))
        for batch in batches:
            shards = []
            for shard in range(batch.num_rows):
                docs = batch["docs"][shard].values.flatten()
                postings = [np.frombuffer(batch[name][shard].as_buffer(), kind) for name, kind in (("terms", np.uint64), ("ends", np.int32), ("positions", np.int32))]
                shards.append((docs, docs[2].to_numpy(), postings, {}, {}))
            for block in (block for path in paths for block in _read_phrases(place, path, width)):
                for _, firsts, postings, spans, items_in in shards:
                    phrase, start, last = block.find(*postings, slop)
                    doc = np.searchsorted(firsts, start, "right") - 1
                    for p, d, a, z in zip(phrase.tolist(), doc.tolist(), (start - firsts[doc]).tolist(), (last - firsts[doc]).tolist()):
                        spans.setdefault(d, set()).add((a, z + 1))
                        items_in.setdefault(d, set()).update(block.items[p])
            for docs, firsts, _, spans, items_in in shards:
                runs = [_runs(spans.get(d, ())) for d in range(len(firsts))]
                yield pa.RecordBatch.from_arrays([docs[0], docs[1].cast(pa.int64()), pa.array(runs, schema.field(2).type), pa.array([sorted(items_in.get(d, ())) for d in range(len(firsts))], schema.field(3).type)], schema=schema)

    return index.mapInArrow(tidy(look), FOUND)


def _runs(spans) -> list[dict]:
    """Spans that touch or overlap, joined."""
    runs: list[dict] = []
    for start, stop in sorted(spans):
        if runs and start <= runs[-1]["stop"]:
            runs[-1]["stop"] = max(stop, runs[-1]["stop"])
        else:
            runs.append({"start": start, "stop": stop})
    return runs
