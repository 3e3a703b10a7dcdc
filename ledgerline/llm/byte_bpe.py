"""Byte-level BPE: text to token ids and back, with a public rank file.

``encode`` and ``decode`` turn a column into a column, so every other column
stays in the JVM.  Inside a task, the texts of an Arrow batch are joined and
cut in pieces of about a million characters.  Word boundaries come from a
small state machine over character classes, run as an associative scan: every
block of characters is first reduced to a function from its first to its last
state, the functions are composed, and then all blocks run side by side from
their known first state.  Each slice between two boundaries is merged by rank
once and remembered.

Null texts count as empty and give no ids.  Ids that the vocabulary lacks
raise an error when decoded.
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import repeat

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.memory import give_back

CHUNK_CHARS, SLICE_ROWS = 400_000, 256
#: Remembered slices per worker, and their characters in all; beyond either the memory starts afresh.
CACHED_PIECES, CACHED_CHARS = 200_000, 4_000_000
#: Bytes up to which scanning all pairs for the lowest is faster than a heap of them.
SHORT_PIECE = 64
_NEVER = 1 << 40
_BLOCK = 128

# Symbols: what the state machine reads for a character.
LETTER, NUMBER, OTHER, SHORT, LONG, SPACES, JOINED, LAST = range(8)
# States: the token that the character before belongs to.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_JOINED, TWO_LEFT, ONE_LEFT, CLOSED = range(8)


@lru_cache(1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACES for every code point, by the Unicode tables of the tiktoken library."""
    points = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACES)):
        members = tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        table[np.frombuffer(bytes(members.encode_ordinary(points)).decode().encode("utf-32-le"), np.uint32)] = kind
    return table


@lru_cache(1)
def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a token starts here", by symbol * 8 + state; symbols from 8 on are a text's first."""
    goes, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    for symbol, own in ((LETTER, IN_LETTERS), (NUMBER, IN_NUMBERS), (OTHER, IN_OTHERS), (SPACES, IN_SPACES)):
        goes[symbol] = own
        starts[symbol, own] = False
        if symbol != SPACES:
            starts[symbol, AFTER_JOINED] = False
    for symbol, left in ((SHORT, ONE_LEFT), (LONG, TWO_LEFT)):  # an apostrophe that may open 's or 're
        goes[symbol] = left
        goes[symbol, [IN_OTHERS, AFTER_JOINED]] = IN_OTHERS
        starts[symbol, [IN_OTHERS, AFTER_JOINED]] = False
    goes[JOINED], goes[LAST] = AFTER_JOINED, CLOSED
    goes[:, TWO_LEFT], goes[:, ONE_LEFT] = ONE_LEFT, CLOSED
    starts[:, [TWO_LEFT, ONE_LEFT]] = False
    goes[8:], starts[8:] = goes[:8, [CLOSED]], True
    return goes.ravel(), starts.ravel()


def token_starts(text: str, firsts: np.ndarray) -> np.ndarray:
    """Positions where a token starts in texts that are joined; ``firsts``: where each of them starts."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points)
    kind = _classes()[points]
    opens = np.zeros(n + 3, bool)
    opens[firsts] = opens[n:] = True
    following = np.append(kind[1:], SPACES)
    following[opens[1 : n + 1]] = SPACES
    symbol = kind.copy()
    last = (kind == SPACES) & (following != SPACES)
    symbol[last] = np.where(points[last] == 0x20, JOINED, LAST)
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[~opens[quotes + 1]]
    one = points[quotes + 1]
    symbol[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    pairs = quotes[~opens[quotes + 2]]
    two = points[pairs + 1].astype(np.uint64) << np.uint64(32) | points[pairs + 2]
    symbol[pairs[np.isin(two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    symbol[firsts] += 8

    goes, starts = _machine()
    lanes = -(-n // _BLOCK)
    steps = np.zeros(lanes * _BLOCK, np.uint8)
    steps[:n] = symbol
    steps = np.ascontiguousarray(steps.reshape(lanes, _BLOCK).T) * np.uint8(8)
    whole = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
    for step in steps:
        whole = goes[step[:, None] + whole]
    reach = 1
    while reach < lanes:  # after each turn a function covers twice as many blocks
        whole[reach:] = np.take_along_axis(whole[reach:], whole[:-reach].copy(), 1)
        reach *= 2
    state = np.append(np.uint8(CLOSED), whole[:-1, CLOSED])
    found = np.empty(steps.shape, bool)
    for k, step in enumerate(steps):
        found[k] = starts[step + state]
        state = goes[step + state]
    return np.flatnonzero(found.T.reshape(-1)[:n])


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one slice: the adjacent pair of lowest rank, leftmost first, is merged until none is left."""
    n = len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[piece[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, mid, end = heapq.heappop(heap)
        if after[i] != mid or mid >= n or after[mid] != end:
            continue
        after[i], after[mid] = end, -1
        if end < n:
            before[end] = i
            if (rank := ranks.get(piece[i : after[end]])) is not None:
                heapq.heappush(heap, (rank, i, end, after[end]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, i, end))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Merger:
    """Merges many slices side by side: each turn joins the lowest-ranked pair of every slice that has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items() for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks)
        self.pairs, self.joined = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all slices one after another, and how many each has."""
        counts, done = np.zeros(len(pieces), np.int64), []
        for k, piece in enumerate(pieces):
            if len(piece) > SHORT_PIECE:
                ids = np.array(merge_long(piece, self.ranks), np.int64)
                done.append((np.full(len(ids), k), ids))
        short = np.array([k for k, piece in enumerate(pieces) if len(piece) <= SHORT_PIECE], np.int64)
        ids = self.single[np.frombuffer(b"".join(pieces[k] for k in short.tolist()), np.uint8)]
        owner = np.repeat(short, [len(pieces[k]) for k in short.tolist()])
        rank = np.full(len(ids), _NEVER)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self._lookup(ids[:-1], ids[1:]), _NEVER)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(ids)))
            least = np.repeat(np.minimum.reduceat(rank, first), sizes)
            if (over := least == _NEVER).any():
                done.append((owner[over], ids[over]))
                ids, owner, rank, least = (x[~over] for x in (ids, owner, rank, least))
            at = np.flatnonzero(rank == least)
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])] if len(at) else at
            ids[at] = rank[at]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                inner = left[left + 1 < len(ids)]
                rank[left] = _NEVER
                rank[inner] = np.where(owner[inner] == owner[inner + 1], self._lookup(ids[inner], ids[inner + 1]), _NEVER)
        owner, ids = (np.concatenate(x) for x in zip(*done)) if done else (short, short)
        np.add.at(counts, owner, 1)
        return ids[np.argsort(owner, kind="stable")], counts


class _Pieces:
    """The ids of slices that were merged before; ``places`` leads to where a slice's ids lie."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.chars = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def find(self, pieces: list[str], merger: Merger) -> np.ndarray:
        if len(self.places) > CACHED_PIECES or self.chars > CACHED_CHARS:
            self.__init__()
        found = np.fromiter(map(self.places.get, pieces, repeat(-1)), np.int64, len(pieces))
        if len(missing := np.flatnonzero(found < 0)):
            unknown = [pieces[k] for k in missing.tolist()]
            new = list(dict.fromkeys(unknown))
            ids, counts = merger.merge([piece.encode("utf-8", "surrogatepass") for piece in new])
            self.chars += sum(map(len, new))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.ids = np.append(self.ids, ids.astype(np.int32))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(counts))
            found[missing] = np.fromiter(map(self.places.__getitem__, unknown), np.int64, len(unknown))
        return found


@lru_cache(2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(2)
def _memory(path: str) -> tuple[_Pieces, Merger]:
    return _Pieces(), Merger(_ranks(path))


def spread(table: np.ndarray, limits: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``table[limits[p]:limits[p + 1]]`` of all places one after another, and where each ends."""
    first, each = limits[places], np.diff(limits)[places]
    ends = np.cumsum(each)
    return table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + each, each)], ends


def render(lists: pa.ListArray, words: list[bytes]) -> pa.Array:
    """For each list of ids the words that they stand for, joined."""
    table, limits = np.frombuffer(b"".join(words), np.uint8), np.append(0, np.cumsum([len(word) for word in words]))
    bounds, k, out = lists.offsets.to_numpy(), 0, []
    while k < len(lists):  # some lists at a time, to keep the work arrays small
        last = max(k + 1, int(np.searchsorted(bounds, bounds[k] + CHUNK_CHARS, "right")) - 1)
        ids = lists.values.slice(bounds[k], bounds[last] - bounds[k]).to_numpy()
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(words):
            raise ValueError("an id is not in the vocabulary")
        joined, ends = spread(table, limits, ids)
        cuts = np.append(0, ends)[bounds[k : last + 1] - bounds[k]].astype(np.int32)
        out.append(pa.BinaryArray.from_buffers(pa.binary(), last - k, [None, pa.py_buffer(cuts), pa.py_buffer(joined)]))
        k = last
    return pa.concat_arrays(out) if out else pa.array([], pa.binary())


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, and how many each text has."""
    counts, out, k = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)], 0
    memory, merger = _memory(path)
    while k < len(texts):
        first, size = k, 0
        while k < len(texts) and (k == first or size + len(texts[k]) <= CHUNK_CHARS):
            size += len(texts[k])
            k += 1
        lengths = np.fromiter(map(len, texts[first:k]), np.int64)
        if not size:
            continue
        joined, ends = "".join(texts[first:k]), np.cumsum(lengths)
        at = token_starts(joined, (ends - lengths)[lengths > 0])
        cuts = [*at.tolist(), size]
        places = memory.find([joined[a:b] for a, b in zip(cuts, cuts[1:])], merger)
        table, limits = memory.ids, memory.ends
        ids, total = spread(table, limits, places)
        out.append(ids)
        counts[first:k] = np.diff(np.append(0, total)[np.searchsorted(at, np.append(0, ends))])
    return np.concatenate(out), counts


@lru_cache(2)
def _tokens(path: str) -> list[bytes]:
    return sorted(_ranks(path), key=_ranks(path).get)


def _lists(texts: pa.Array, path: str) -> Iterator[pa.ListArray]:
    """Ids of a batch of texts, a few texts at a time."""
    for k in range(0, len(texts), SLICE_ROWS):
        values, counts = encode_texts(texts.slice(k, SLICE_ROWS).to_pylist(), path)
        yield pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids (array<int>) of a text column; ``vocabulary``: path of a rank file that every worker can open."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *_lists(texts, vocabulary)])
        give_back()
        return found

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes (binary) that token ids stand for; a null list gives no bytes."""

    @F.arrow_udf("binary")
    def joined(lists: pa.Array) -> pa.Array:
        return render(lists, _tokens(vocabulary))

    return joined(F.coalesce(ids, F.array().cast("array<int>")))


def round_trip(text: Column, vocabulary: str) -> Column:
    """A struct to check a corpus by: ``n_tokens``, and SHA-256 of the ids and of the bytes decoded from them.

    Ids are written in decimal with commas between them.  They stay in the
    worker, so this takes much less memory than encoding and decoding columns.
    """

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        tokens, out = _tokens(vocabulary), []
        decimals = [b"%d," % k for k in range(len(tokens))]
        for lists in _lists(texts, vocabulary):
            listed, decoded = (render(lists, words) for words in (decimals, tokens))
            for n, ids, data in zip(np.diff(lists.offsets).tolist(), listed, decoded):
                out.append((n, sha256(memoryview(ids.as_buffer())[:-1]).hexdigest(), sha256(data.as_buffer()).hexdigest()))
        columns = list(zip(*out)) or [[]] * 3
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.int64()), *(pa.array(x, pa.string()) for x in columns[1:])], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(F.coalesce(text, F.lit("")))
