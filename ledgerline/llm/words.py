"""Words and word shingles of many texts at once, as 64-bit hashes.

A word is a run of ASCII letters and digits and of non-ASCII characters, with
A to Z lower-cased.  A shingle is a run of neighbouring words; a text of fewer
words is one shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_chunks(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[list, list[bytes]]]:
    """The first column's values and the second's UTF-8 texts (null: empty), in runs of about ``most_bytes``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(own)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            size += len(texts[-1])
            if size >= most_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of the words of a UTF-8 text."""
    b = np.frombuffer(text, np.uint8)
    b = np.where((b >= 65) & (b <= 90), b + 32, b).astype(np.uint8)
    return hashed_runs(b, (b >= 0x80) | ((b >= 97) & (b <= 122)) | ((b >= 48) & (b <= 57)))


def hashed_runs(b: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and ends of the runs of bytes that are ``inside``."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # Eight bytes at a time: the words' bytes are laid in rows of eight, mixed, and summed by their row.
    sizes = ends - starts
    rows = -(-sizes // 8)
    total = int(rows.sum())
    row0 = np.cumsum(rows) - rows
    laid = np.zeros(total * 8, np.uint8)
    laid[np.arange(int(sizes.sum())) + np.repeat(row0 * 8 - np.cumsum(sizes) + sizes, sizes)] = b[inside]
    part = laid.view(np.uint64)
    turn = (np.arange(total) - np.repeat(row0, rows)).astype(np.uint64)
    part = mix(part + (turn + np.uint64(1)) * _FACTOR)
    return mix(np.add.reduceat(part, row0) + sizes.astype(np.uint64)), starts, ends


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def owned_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts one after another, and how many each text has."""
    hashes, starts, _ = words(b"\n".join(texts))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.append(0, np.searchsorted(starts, ends)))


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts one after another, and how many each text has; repeats included."""
    whole = np.append(hashes, np.zeros(width, np.uint64))
    long = np.zeros(len(hashes), np.uint64)
    ends = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(hashes))
    for k in range(width):
        inside = at + k < ends
        long += np.where(inside, mix(whole[k : k + len(hashes)] + np.uint64((k + 1) * int(_FACTOR) % 2**64)), np.uint64(0))
    many = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    place = at - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(long)[place < np.repeat(many, counts)], many
