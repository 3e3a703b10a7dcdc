"""Remove passages of words that stand earlier in the corpus, with compressed full-text indexes.

A window is a run of ``WINDOW`` words.  Its mark is the least hash of the runs
of ``GRAM`` words in it, so equal windows have equal marks wherever they
stand.  Neighbouring windows of one mark form a segment.  Only segments whose
mark occurs more than once can hold a repeated window, and equal segments are
counted together, so that thousands of copies weigh as much as one.

Where a mark has unlike segments, or one that may repeat itself, these go to a shard by their mark.  The
shard joins them in corpus order and indexes them: the Burrows-Wheeler
transform of their words, kept in a wavelet matrix.  Backward search for every
window then tells how far it matches other text and, where it does so to its
end, the first place that holds it.

Texts are dealt once to groups, and that exchange serves all passes over them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import hashed_runs, mix

WINDOW, GRAM = 20, 10
GROUP_BYTES, PIECE_BYTES = 4_000_000, 500_000
#: A mark with more unlike segments than this is dealt to several shards, window by window.
SEGMENTS_PER_SHARD = 1000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_FACTOR = 0x9E3779B97F4A7C15


# The index -------------------------------------------------------------------

def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, comparing twice as many signs in each turn."""
    rank, reach = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while True:
        follow = np.zeros(len(rank), np.int64)
        follow[: max(0, len(rank) - reach)] = rank[reach:] + 1
        pair = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(pair, kind="stable")
        pair = pair[order]
        rank[order] = np.append(0, np.cumsum(pair[1:] != pair[:-1]))
        reach *= 2
        if int(rank[order[-1]]) + 1 == len(rank):
            return order


class WaveletMatrix:
    """A sequence of small whole numbers, one bit vector for each binary digit, that counts a sign before any place."""

    def __init__(self, signs: np.ndarray, size: int):
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (signs >> digit) & 1 == 1
            packed = np.packbits(np.append(bits, np.zeros(64 + -len(bits) % 64, bool)), bitorder="little").view(np.uint64)
            before = (np.cumsum(np.bitwise_count(packed)) - np.bitwise_count(packed)).astype(np.int32)
            self.levels.append((digit, packed, before, len(bits) - int(bits.sum())))
            signs = np.concatenate((signs[~bits], signs[bits]))

    def place(self, signs: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where each sign's occurrences before ``at`` end in the sorted sequence."""
        for digit, packed, before, zeros in self.levels:
            block, inner = at >> 6, (at & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << inner) - np.uint64(1)))
            at = np.where((signs >> digit) & 1 == 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """A compressed index of word sequences.  ``text`` joins them, each one followed by a 1, and ends with its only 0."""

    def __init__(self, text: np.ndarray):
        size = int(text.max()) + 1
        self.text, self.order = text, suffix_array(text)
        self.signs = WaveletMatrix(text[self.order - 1], size)
        self.heads = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size))))
        self.shift = self.heads[:-1] - self.signs.place(np.arange(size), np.zeros(size, np.int64))

    def first_places(self, starts: np.ndarray, length: int) -> np.ndarray:
        """For each window of the text its first place in the text; -1 if it stands nowhere else.

        Searches backwards from a window's last word.  A window leaves as soon
        as what has been read of it matches no other place.
        """
        found = np.full(len(starts), -1, np.int64)
        left = np.arange(len(starts))
        sign = self.text[starts + length - 1]
        low, high = self.heads[sign], self.heads[sign + 1]
        for k in range(2, length + 1):
            several = high - low > 1
            left, low, high = left[several], low[several], high[several]
            sign = self.text[starts[left] + length - k]
            low, high = (self.signs.place(sign, bound) + self.shift[sign] for bound in (low, high))
        several = high - low > 1
        left, low, high = left[several], low[several], high[several]
        if len(left):  # intervals of one length are equal or apart
            low, which = np.unique(low, return_inverse=True)
            ends = np.empty(len(low), np.int64)
            ends[which] = high
            found[left] = np.minimum.reduceat(np.append(self.order, 0), np.stack((low, ends), 1).ravel())[::2][which]
        return found


def earlier_spans(passages: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of word sequences that stand earlier in them, joined where they touch: sequence, first word and end."""
    sizes = np.array([len(p) for p in passages])
    starts = np.cumsum(sizes + 1) - sizes - 1
    text = np.ones(int(sizes.sum()) + len(sizes) + 1, np.int64)
    text[-1] = 0
    inside = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
    text[inside] = np.unique(np.concatenate(passages), return_inverse=True)[1] + 2
    many = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), many)
    at = np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)
    first = PassageIndex(text).first_places(starts[owner] + at, length)
    hit = (first >= 0) & (first < starts[owner] + at)
    owner, at = owner[hit], at[hit]
    new = np.append(True, (owner[1:] != owner[:-1]) | (at[1:] > at[:-1] + length))[: len(at)]
    return owner[new], at[new], at[np.append(new[1:], True)[: len(at)]] + length


# Windows and segments ----------------------------------------------------------

def joined_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts one after another, and where each text's words end."""
    text, found, starts, at = b" ".join(texts), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        stop = space.start() if space else len(text)
        b = np.frombuffer(text, np.uint8, stop - at, at)
        hashes, first, _ = hashed_runs(b, (b != 32) & ((b < 9) | (b > 13)))
        found.append(hashes)
        starts.append(first + at)
        at = stop
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), ends)


def _in_order(words: np.ndarray, place: np.ndarray) -> np.ndarray:
    return mix(words + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(_FACTOR))


def segments(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mark, first word and size of each run of windows that share a mark, and whether the run may repeat itself.

    ``ends`` tells where texts end; no window reaches over an end.
    """
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams += mix(words[k : k + len(grams)] + np.uint64((k + 1) * _FACTOR % 2**64))
    grams, reach, width = mix(grams), 1, WINDOW - GRAM + 1
    least = grams
    while reach * 2 <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    marks = np.minimum(least[:n], least[width - reach : width - reach + n])
    text = np.repeat(np.arange(len(ends)), np.diff(np.append(0, ends)))
    inside = text[:n] == text[WINDOW - 1 :]
    first = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (text[1:n] != text[: n - 1]) | (inside[1:] != inside[:-1])))
    size = np.diff(np.append(first, n)) + WINDOW - 1
    first, size = first[inside[first]], size[inside[first]]
    # Equal windows of one run hold its mark more than once, each time within reach of the last.
    again = np.zeros(len(grams) + 1, np.int64)
    for k in range(1, min(width, len(grams) - 1) + 1):
        again[1 : len(grams) + 1 - k] |= grams[k:] == grams[:-k]
    again = np.cumsum(again)
    return marks[first], first, size, again[first + size - GRAM + 1] > again[first]


def _documents(table: pa.Table, wanted: set | None = None) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Place and key of each distinct document of a group, their joined words, and where each one's words end."""
    found = {}
    for place, key, data in zip(table["place"].to_pylist(), table["key"].to_pylist(), table["data"]):
        if wanted is None or (place, key) in wanted:
            found[place, key] = data.as_buffer().to_pybytes()
    return list(found), *joined_words(list(found.values()))


def _asked(groups: int):
    """For each group and part of the marks, the group's marks; twice those that it has several times."""
    def ask(own: pa.Table) -> pa.Table:
        mark, _, _, again = segments(*_documents(own)[1:])
        marks = np.sort(np.concatenate((mark, mark[again])))
        third = np.zeros(len(marks), bool)
        third[2:] = marks[2:] == marks[:-2]
        marks = marks[~third]
        part = (marks % np.uint64(groups)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        marks, part = marks[order], part[order]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))[: len(part)]
        lists = [marks[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(marks)))]
        return pa.table({"part": part[first], "home": pa.array([own["home"][0].as_py()] * len(first), pa.int64()), "marks": pa.array(lists, pa.binary())})
    return ask


def _shared(own: pa.Table) -> pa.Table:
    """Of the marks that groups ask about, those that occur more than once in all."""
    lists = [np.frombuffer(x, np.uint64) for x in own["marks"].to_pylist()]
    marks, counts = np.unique(np.concatenate(lists), return_counts=True)
    marks = marks[counts > 1]
    kept = [x[np.isin(x, marks)].tobytes() for x in lists]
    return pa.table({"home": own["home"], "marks": pa.array(kept, pa.binary())}).filter(pa.array([len(x) > 0 for x in kept]))


def _occurrences(own: pa.Table, notes: pa.Table) -> pa.Table:
    """A group's segments with shared marks."""
    shared = np.concatenate([np.zeros(0, np.uint64), *[np.frombuffer(x, np.uint64) for x in notes["marks"].to_pylist()]])
    names, words, ends = _documents(own)
    mark, first, size, again = segments(words, ends)
    good = np.isin(mark, shared)
    mark, first, size, again = mark[good], first[good], size[good], again[good]
    inner = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    content = np.add.reduceat(_in_order(words[inner + np.repeat(first, size)], inner), np.cumsum(size) - size) if len(size) else mark
    text = np.searchsorted(ends, first, side="right")
    place, key = np.array(names, np.int64).reshape(-1, 2)[text].T
    columns = [mark.view(np.int64), content.view(np.int64), place, key, first - np.append(0, ends)[text], size, again.astype(np.int64)]
    return pa.table(columns, ["mark", "content", "place", "key", "at", "size", "again"])


def _passages(own: pa.Table, notes: pa.Table) -> pa.Table:
    """The words of the segments that ``notes`` name; those of very common marks window by window."""
    wanted = list(zip(notes["place"].to_pylist(), notes["key"].to_pylist()))
    names, words, ends = _documents(own, set(wanted))
    starts, out = dict(zip(names, [0, *ends.tolist()])), []
    for name, mark, at, size, split in zip(wanted, *(notes[column].to_pylist() for column in ("mark", "at", "size", "split"))):
        begin = starts[name] + at
        if split:
            for k in range(size - WINDOW + 1):
                part = words[begin + k : begin + k + WINDOW]
                out.append((int(np.add.reduce(_in_order(part, np.arange(WINDOW))).view(np.int64)), *name, at + k, part.tobytes()))
        else:
            out.append((mark, *name, at, words[begin : begin + size].tobytes()))
    columns = list(zip(*out)) or [[]] * 5
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, (*[pa.int64()] * 4, pa.binary()))], ["deal", "place", "key", "at", "words"])


def _searched(own: pa.Table) -> pa.Table:
    """What of a shard's passages stands earlier, as spans of their documents."""
    own = own.sort_by([("place", "ascending"), ("key", "ascending"), ("at", "ascending")])
    which, first, end = earlier_spans([np.frombuffer(x, np.uint64) for x in own["words"].to_pylist()], WINDOW)
    place, key, at = (own[name].to_numpy()[which] for name in ("place", "key", "at"))
    return pa.table({"place": place, "key": key, "first": at + first, "end": at + end})


def _cut(own: pa.Table, notes: pa.Table) -> pa.Table:
    """Each text without the words of its spans."""
    spans: dict[tuple[int, int], list] = {}
    for place, key, first, end in zip(*(notes[name].to_pylist() for name in ("place", "key", "first", "end"))):
        spans.setdefault((place, key), []).append((first, end))
    counts, removed, kept = [], [], []
    for place, key, data in zip(own["place"].to_pylist(), own["key"].to_pylist(), own["data"]):
        words = data.as_buffer().to_pybytes().split()
        left, last = [], 0
        for first, end in sorted(spans.get((place, key), ())):
            left += words[last:first]
            last = max(last, end)
        left += words[last:]
        counts.append(len(words))
        removed.append(len(words) - len(left))
        kept.append(b" ".join(left).decode())
    return pa.table({"doc_id": own["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``kept``, the words left, joined by spaces.

    Words are runs of characters other than space and the controls from tab to
    carriage return.  Removed is every word inside a window that also starts
    earlier: in a document with a smaller id, or further ahead in the same
    one.  Windows are judged on the texts as they came.  Null text has no
    words.  Rows without an id come after all others.  Unlike texts that share
    an id come in a fixed order; rows equal in id and text count as one, and
    each gets its result.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("place"), data.alias("data"))
    texts = texts.withColumn("key", F.xxhash64("data"))
    groups = max(1, -(-(texts.agg(F.sum(F.length("data"))).first()[0] or 0) // GROUP_BYTES))
    home = F.pmod(F.xxhash64("place", "key"), F.lit(groups)).alias("home")
    dealt = texts.select(home, "*").repartition("home").groupBy("home")

    asked = dealt.applyInArrow(_asked(groups), "part bigint, home bigint, marks binary")
    shared = asked.groupBy("part").applyInArrow(_shared, "home bigint, marks binary")
    found = dealt.cogroup(shared.groupBy("home")).applyInArrow(_occurrences, "mark bigint, content bigint, place bigint, key bigint, at bigint, size bigint, again bigint")

    origin = F.struct("place", "key", "at")
    equal = found.groupBy("mark", "content").agg(F.min(origin).alias("origin"), F.first("size").alias("size"), F.max("again").alias("again"), F.count("*").alias("n"))
    later = found.join(equal.where("n > 1").select("mark", "content", "origin"), ["mark", "content"]).where(origin > F.col("origin"))
    later = later.select("place", "key", F.col("at").alias("first"), (F.col("at") + F.col("size")).alias("end"))

    unlike = equal.groupBy("mark").agg(F.count("*").alias("many"), F.max("again").alias("again")).where("many > 1 or again > 0").drop("again")
    notes = equal.join(unlike, "mark").select("mark", "origin.*", "size", (F.col("many") > SEGMENTS_PER_SHARD).alias("split"))
    passages = dealt.cogroup(notes.select(home, "*").groupBy("home")).applyInArrow(_passages, "deal bigint, place bigint, key bigint, at bigint, words binary")
    # A group's text bounds the words it sends on, so as many shards as groups are small enough.
    searched = passages.groupBy(F.pmod(F.xxhash64("deal"), F.lit(groups))).applyInArrow(_searched, "place bigint, key bigint, first bigint, end bigint")

    spans = later.union(searched).select(home, "*")
    return dealt.cogroup(spans.groupBy("home")).applyInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
