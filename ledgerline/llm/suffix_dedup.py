"""Remove passages that an earlier document holds, byte for byte, with suffix arrays.

A window is a run of ``length`` bytes.  Its mark is the least hash of the
16-byte strings in it, so equal windows have equal marks wherever they stand.
Neighbouring windows of one mark form a segment.  Segments whose mark occurs in
a single document are left alone; the others are dealt to shards by mark.
There, the distinct segments whose mark others have are joined and their
suffixes sorted; common prefixes of neighbours, put back in text order, show
which windows are equal and which document is the first to hold each.

Texts are dealt once to groups, and that exchange serves all three passes over
them.  Documents whose whole text an earlier one has are settled beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import mix

LENGTH, GRAM = 50, 16
#: Text to a shard of marks, text marked at once, and segments sorted at once.
SHARD_BYTES, PIECE_BYTES, BLOCK_BYTES = 4_000_000, 500_000, 1_000_000
#: Text to a group.  Every group sends a row to every shard, so groups grow first, up to the larger size.
GROUP_BYTES, GROUPS = (4_000_000, 16_000_000), 64


# Suffix sorting -------------------------------------------------------------

def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes; beyond the end count zeros.

    Suffixes are ranked by their first few bytes, then by twice as many in each
    turn: the ranks of a suffix and of the one that starts where it was cut.
    A key and its place are sorted as one number where they fit in 63 bits.
    """
    n, bits = len(text), len(text).bit_length()
    reach = max(1, (63 - bits) // 8)
    keys = (_loads(np.append(text.astype(np.uint8), np.zeros(7, np.uint8))).byteswap() >> np.uint64(64 - 8 * reach)).astype(np.int64)
    while True:
        if int(keys.max()).bit_length() + bits <= 63:
            ordered = np.sort(keys << bits | np.arange(n))
            order, ordered = ordered & ((1 << bits) - 1), ordered >> bits
        else:
            order = np.argsort(keys)
            ordered = keys[order]
        ranks = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        if reach >= min(depth, n) or ranks[-1] == n:
            return order
        keys[order] = ranks
        after = keys[reach:].copy()
        keys *= ranks[-1] + 1
        keys[:-reach] += after
        reach *= 2


# Windows and segments --------------------------------------------------------

def _loads(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", np.ascontiguousarray(data), strides=(1,))


def _slide(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one mark: text, first byte, size in bytes and mark; then the joined texts and places in them."""
    held: list[tuple[int, int, bytes]] = []
    size = 0
    for k, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, PIECE_BYTES):
            held.append((k, at, text[at : at + PIECE_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= PIECE_BYTES:
                yield _marked(held, length)
                held, size = [], 0
    if held:
        yield _marked(held, length)


def _marked(held: list[tuple[int, int, bytes]], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(piece for _, _, piece in held), np.uint8)
    loads = _loads(data)
    marks = _slide(mix(loads[:-8] ^ mix(loads[8:])), length - GRAM + 1)
    sizes = np.array([len(piece) for _, _, piece in held])
    owner = np.repeat(np.arange(len(held)), sizes)[: len(marks)]
    valid = np.arange(len(marks)) + length <= np.cumsum(sizes)[owner]
    new = np.append(True, (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1]) | (valid[1:] != valid[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(marks))
    good = valid[first]
    first, last = first[good], last[good]
    text, offset = np.array([k for k, _, _ in held]), np.array([at for _, at, _ in held]) - np.cumsum(sizes) + sizes
    return text[owner[first]], first + offset[owner[first]], last - first + length - 1, marks[first], data, first


def repeated_spans(parts: list[bytes], marks: np.ndarray, documents: np.ndarray, part: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of occurrences (document, part: a number in ``parts``) the bytes that a smaller document has, too.

    Parts that share a window have equal ``marks``, so a part whose mark no
    other has isn't sorted.  The others are, in blocks of whole marks.
    Returns occurrence, first byte and end.
    """
    least = np.full(len(parts), np.iinfo(np.int64).max)
    np.minimum.at(least, part, documents)
    later = np.flatnonzero(documents > least[part])
    sizes = np.array([len(p) for p in parts])
    found = [(later, np.zeros(len(later), np.int64), sizes[part[later]])]
    firsts = np.flatnonzero(documents == least[part])
    firsts = firsts[np.argsort(part[firsts], kind="stable")]
    many = np.bincount(part[firsts], minlength=len(parts))

    order = np.argsort(marks, kind="stable")
    heads = np.flatnonzero(np.append(True, marks[order][1:] != marks[order][:-1]))
    alike = np.diff(np.append(heads, len(order)))
    block = np.repeat(np.cumsum(np.add.reduceat(sizes[order], heads)) // BLOCK_BYTES, alike)
    shared = np.repeat(alike > 1, alike)
    order, block = order[shared], block[shared]
    for own in np.split(order, np.flatnonzero(np.diff(block)) + 1) if len(order) else []:
        which, begin, end = _earlier([parts[k] for k in own.tolist()], least[own], length)
        which = own[which]
        each = many[which]
        at = firsts[np.arange(int(each.sum())) + np.repeat((np.cumsum(many) - many)[which] - np.cumsum(each) + each, each)]
        found.append((at, np.repeat(begin, each), np.repeat(end, each)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _earlier(parts: list[bytes], least: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, first byte and end of the runs of windows that another part with a smaller ``least`` has."""
    sizes = np.array([len(p) for p in parts])
    data, starts = np.frombuffer(b"".join(parts), np.uint8), np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(parts)), sizes)
    order = suffix_order(data, length)
    order = order[order + length <= (starts + sizes)[owner[order]]]
    loads, equal = _loads(data), np.ones(max(0, len(order) - 1), bool)
    for k in (*range(0, length - 7, 8), length - 8):
        own = loads[order + k]
        equal &= own[1:] == own[:-1]
    # Common prefixes of neighbours, cut at a window's length, show which windows are equal.
    heads = np.flatnonzero(np.append(True, ~equal))
    group = np.minimum.reduceat(least[owner[order]], heads)
    earlier = np.zeros(len(owner), bool)
    earlier[order] = np.repeat(group, np.diff(np.append(heads, len(order)))) < least[owner[order]]
    hit = np.flatnonzero(earlier)
    first = np.append(True, (hit[1:] > hit[:-1] + length) | (owner[hit[1:]] != owner[hit[:-1]]))[: len(hit)]
    begin, end = hit[first], hit[np.append(first[1:], True)[: len(hit)]] + length
    return owner[begin], begin - starts[owner[begin]], end - starts[owner[begin]]


# The distributed job ----------------------------------------------------------

def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of one value of the first column, which is sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for a, b in zip(cuts := [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist()], [*cuts[1:], len(keys)]):
            if b > a:
                if held and held[-1].column(0)[0].as_py() != keys[a]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Removed is every byte inside a string of ``length`` bytes that also stands
    in a document with a smaller id.  Null text counts as empty.  Rows without
    an id come after all others; rows that share an id don't affect each other.
    ``length`` must be at least 24.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("place"), data.alias("data")).withColumn("same", F.unhex(F.md5("data")))
    texts = texts.withColumn("row", F.unhex(F.md5(F.concat(F.col("place").cast("string").cast("binary"), F.lit(b"|"), "same"))))
    rows = texts.select("doc_id", "place", "row", "same", F.length("data").cast("bigint").alias("n_bytes"), F.when(F.length("data") < length, F.sha2("data", 256)).alias("short")).checkpoint()
    total = rows.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    shards = max(1, -(-total // SHARD_BYTES))
    groups = max(1, -(-total // min(GROUP_BYTES[1], max(GROUP_BYTES[0], total // GROUPS))))
    firsts = rows.where(F.length("same") > 0).groupBy("same").agg(F.min("place").alias("first"))
    rows = rows.join(firsts, "same").withColumn("copy", F.col("place") > F.col("first")).drop("same", "first", "place").checkpoint()

    home = F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("home")
    dealt = texts.where(F.length("data") >= length).select(home, "row", "place", "data").repartition("home")
    copies = rows.where("copy").select(home, F.lit(-1).alias("part"), F.col("row").alias("first"), F.lit(None).cast("binary").alias("second"))

    def originals(own: pa.Table, notes: pa.Table) -> tuple[list[bytes], list[int], list[bytes]]:
        """Keys, ids and texts of a group's documents, without copies and repeated rows, in a fixed order."""
        seen = {key for part, key in zip(notes["part"].to_pylist(), notes["first"].to_pylist()) if part < 0}
        keys, kept = own["row"].to_pylist(), {}
        for k, key in enumerate(keys):
            if key not in seen:
                kept.setdefault(key, k)
        order = sorted(kept)
        return order, [own["place"][kept[key]].as_py() for key in order], [own["data"][kept[key]].as_py() for key in order]

    def meet(notes: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return dealt.groupBy("home").cogroup(notes.groupBy("home")).applyInArrow(function, schema)

    def marks(own: pa.Table, notes: pa.Table) -> pa.Table:
        """A group's marks by part, once each; ``second``: those in several of its documents."""
        _, _, data = originals(own, notes)
        found = [(mark, text) for text, _, _, mark, _, _ in segments(data, length)]
        mark, text = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.lexsort((text, mark))
        mark, text = mark[order], text[order]
        new = np.append(True, mark[1:] != mark[:-1])[: len(mark)]
        several = np.zeros(len(mark), bool)
        several[1:] = ~new[1:] & (text[1:] != text[:-1])
        table = []
        for which in (mark[new], np.unique(mark[several])):
            part = (which % np.uint64(shards)).astype(np.int64)
            which = (which >> np.uint64(32)).astype(np.uint32)[np.argsort(part, kind="stable")]
            ends = np.cumsum(np.bincount(part, minlength=shards))
            table.append([which[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())])
        used = [k for k in range(shards) if table[0][k]]
        home = own["home"][0].as_py() if len(own) else 0
        return pa.table({"part": pa.array(used, pa.int32()), "home": pa.array([home] * len(used), pa.int32()), "first": pa.array([table[0][k] for k in used], pa.binary()), "second": pa.array([table[1][k] for k in used], pa.binary())})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Back to each group: its marks that several documents have."""
        for table in _parts(batches):
            lists = [np.frombuffer(x, np.uint32) for x in table["first"].to_pylist()]
            values = np.concatenate([*lists, _numbers(table["second"], np.uint32), _numbers(table["second"], np.uint32)])
            order = np.argsort(values, kind="stable")
            equal = values[order[1:]] == values[order[:-1]]
            several = np.zeros(len(values), bool)
            several[order] = np.append(equal, False) | np.append(False, equal)
            ends = np.cumsum([len(own) for own in lists]).tolist()
            kept = [own[several[end - len(own) : end]].tobytes() for own, end in zip(lists, ends)]
            table = pa.table({"home": table["home"], "part": table["part"], "first": pa.array(kept, pa.binary()), "second": pa.nulls(len(kept), pa.binary())})
            yield from table.filter(pa.array([bool(x) for x in kept])).to_batches()

    sent = {"part": pa.int32(), "home": pa.int32()} | dict.fromkeys(("ids", "texts", "starts", "sizes", "marks", "bytes"), pa.binary())

    def cut(own: pa.Table, notes: pa.Table) -> pa.Table:
        """The segments of a group with shared marks, by part."""
        _, ids, data = originals(own, notes)
        wanted = np.unique(np.concatenate([np.zeros(0, np.uint64), *[np.uint64(part << 32) | np.frombuffer(x, np.uint32).astype(np.uint64) for part, x in zip(notes["part"].to_pylist(), notes["first"].to_pylist()) if part >= 0]]))
        found = []
        for text, at, size, mark, _, _ in segments(data, length) if len(wanted) else ():
            part = mark % np.uint64(shards)
            keys = part << np.uint64(32) | mark >> np.uint64(32)
            good = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys)
            found.append((part[good].astype(np.int64), text[good], at[good], size[good], (mark[good] >> np.uint64(32)).astype(np.uint32)))
        if not found:
            return pa.table({name: pa.array([], kind) for name, kind in sent.items()})
        part, text, at, size, mark = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(part, kind="stable")
        part, text, at, size, mark = part[order], text[order], at[order], size[order], mark[order]
        joined, starts = np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])
        place, ends, taken = starts[text] + at, np.cumsum(np.append(0, size)), np.empty(int(size.sum()), np.uint8)
        for a in range(0, len(size), 10_000):
            b = min(a + 10_000, len(size))
            taken[ends[a] : ends[b]] = joined[np.arange(ends[a], ends[b]) + np.repeat(place[a:b] - ends[a:b], size[a:b])]
        heads = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        cuts = list(zip(heads.tolist(), [*heads[1:].tolist(), len(part)])) if len(heads) else []
        lists = (np.array(ids, np.int64)[text], text.astype(np.int32), at.astype(np.int64), size.astype(np.int32), mark)
        values = [part[heads], np.full(len(heads), own["home"][0].as_py()), *[[x[a:b].tobytes() for a, b in cuts] for x in lists], [taken[ends[a] : ends[b]].tobytes() for a, b in cuts]]
        return pa.table({name: pa.array(x, kind) for x, (name, kind) in zip(values, sent.items())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Back to each group: text, first byte and end of what goes."""
        for table in _parts(batches):
            ids, texts, starts, sizes, marks = (_numbers(table[name], kind) for name, kind in (("ids", np.int64), ("texts", np.int32), ("starts", np.int64), ("sizes", np.int32), ("marks", np.uint32)))
            homes = np.repeat(table["home"].to_numpy(), [len(x) // 8 for x in table["ids"].to_pylist()])
            joined, ends, known = b"".join(table["bytes"].to_pylist()), np.cumsum(sizes, dtype=np.int64), {}
            part = np.array([known.setdefault(joined[a:b], len(known)) for a, b in zip((ends - sizes).tolist(), ends.tolist())])
            own = np.empty(len(known), np.uint32)
            own[part] = marks
            which, begin, end = repeated_spans(list(known), own, ids, part, length)
            order = np.argsort(homes[which], kind="stable")
            which, begin, end = which[order], begin[order], end[order]
            spans, home = np.stack((texts[which], starts[which] + begin, starts[which] + end), 1).astype(np.int64), homes[which]
            heads = np.flatnonzero(np.append(True, home[1:] != home[:-1]))[: len(home)].tolist()
            yield pa.RecordBatch.from_arrays([pa.array(home[heads], pa.int32()), pa.array([0] * len(heads), pa.int32()), pa.array([spans[a:b].tobytes() for a, b in zip(heads, [*heads[1:], len(home)])], pa.binary()), pa.nulls(len(heads), pa.binary())], ["home", "part", "first", "second"])

    def remove(own: pa.Table, notes: pa.Table) -> pa.Table:
        """What is left of each text."""
        keys, _, data = originals(own, notes)
        spans = np.concatenate([np.zeros((0, 3), np.int64), *[np.frombuffer(x, np.int64).reshape(-1, 3) for part, x in zip(notes["part"].to_pylist(), notes["first"].to_pylist()) if part >= 0]])
        spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
        ends, out = np.searchsorted(spans[:, 0], np.arange(len(data) + 1)).tolist(), []
        for k, text in enumerate(data):
            runs: list[list[int]] = []
            for _, a, b in spans[ends[k] : ends[k + 1]].tolist():
                if runs and a <= runs[-1][1]:
                    runs[-1][1] = max(b, runs[-1][1])
                else:
                    runs.append([a, b])
            left, last = hashlib.sha256(), 0
            for a, b in runs:
                left.update(text[last:a])
                last = b
            left.update(text[last:])
            out.append((keys[k], sum(b - a for a, b in runs), len(runs), left.hexdigest()))
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["row", "removed", "spans", "digest"])

    note = "home int, part int, first binary, second binary"
    marked = meet(copies, marks, "part int, home int, first binary, second binary")
    answers = marked.repartition("part").sortWithinPartitions("part").mapInArrow(shared, note)
    taken = meet(answers.unionByName(copies), cut, "part int, home int, ids binary, texts binary, starts binary, sizes binary, marks binary, bytes binary")
    spans = taken.repartition("part").sortWithinPartitions("part").mapInArrow(compare, note)
    results = meet(spans.unionByName(copies), remove, "row binary, removed bigint, spans bigint, digest string")

    gone = F.col("copy") & (F.col("n_bytes") >= length)
    return rows.join(results, "row", "left").select(
        "doc_id", "n_bytes", F.when(gone, F.col("n_bytes")).otherwise(F.coalesce("removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(gone, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("bigint").alias("n_spans"), F.when(gone, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("short", "digest")).alias("kept_sha256"))
