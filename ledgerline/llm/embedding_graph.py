"""Near duplicates among vectors, found with navigable small-world graphs.

The distinct vectors are dealt to shards.  Each shard's task builds a
hierarchical graph of its vectors and then answers the stream of all vectors.
A search walks from the thin upper layers to the full one with a beam; a beam
that is full of near duplicates is widened, and so are all beams of the task as
long as an exact comparison of every sixteenth query finds links that the graph
missed.  Similarities that count are computed in double precision.

A task gives back a count for each query and a spanning set of links, never all
pairs, so large groups of near duplicates don't multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components

THRESHOLD = 0.9
#: Shards at least, and vectors that a shard holds at most.
SHARDS, SHARD_SIZE = 12, 500_000
LINKS, BUILD_BEAM, FIRST_BEAM, EXPANDED = 16, 48, 16, 4
#: Share of the audited links that the graph must find, and how many queries lie between two audited ones.
RECALL, AUDIT_STEP = 0.99, 16
SEEN_CELLS = 16_000_000


class Graph:
    """A hierarchical navigable small-world graph of unit vectors (rows)."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = vectors
        n = len(vectors)
        levels = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
        self.layers: list[tuple[int, np.ndarray]] = []  # a node to start from, and every node's links
        self.upper = levels.max(initial=0)
        for level in range(levels.max(initial=0), -1, -1):
            members = np.flatnonzero(levels >= level)
            members = members[np.argsort(-levels[members], kind="stable")]
            self._build(members, LINKS * (1 + (level == 0)))

    def _build(self, members: np.ndarray, width: int) -> None:
        links = np.full((len(self.vectors), width), -1, np.int32)
        inside = np.zeros(len(self.vectors), bool)
        done = 0
        while done < len(members):
            new = members[done : done + max(64, min(512, done))]
            near = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near, -2)
            found, close = np.broadcast_to(new, near.shape), near
            if done:
                start = self.descend(self.vectors[new])
                start = np.where(inside[start], start, members[0])
                old, old_close = self._walk(links, self.vectors[new], start, BUILD_BEAM)
                found, close = np.hstack((old, found)), np.hstack((old_close, close))
            links[new] = self._choose(new, found, close, width)
            inside[new] = True
            # Links back: each chosen node weighs the new ones against those it has.
            a, b = np.repeat(new, width), links[new].ravel()
            a, b = a[b >= 0], b[b >= 0]
            order = np.argsort(b, kind="stable")
            a, b = a[order], b[order]
            hit, first, many = np.unique(b, return_index=True, return_counts=True)
            place = np.arange(len(b)) - np.repeat(first, many)
            offers = np.full((len(hit), max(many, default=1)), -1, np.int64)
            offers[np.repeat(np.arange(len(hit)), many), place] = a
            offers = np.hstack((links[hit], offers))
            for k in range(0, len(hit), 256):
                part = offers[k : k + 256]
                close = np.where(part >= 0, np.einsum("ad,akd->ak", self.vectors[hit[k : k + 256]], self.vectors[part]), -2)
                links[hit[k : k + 256]] = self._choose(hit[k : k + 256], part, close, width)
            done += len(new)
        self.layers.append((int(members[0]) if len(members) else 0, links))

    def _choose(self, nodes: np.ndarray, found: np.ndarray, close: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` links of each node: near ones that no link chosen before is nearer to, then the nearest."""
        order = np.argsort(-close, axis=1, kind="stable")[:, : BUILD_BEAM + width]
        found, close = np.take_along_axis(found, order, 1).copy(), np.take_along_axis(close, order, 1)
        found[close <= -2] = -1
        again = (found[:, :, None] == found[:, None, :]) & (np.arange(found.shape[1])[:, None] > np.arange(found.shape[1]))
        found[again.any(2)] = -1
        among = np.einsum("aid,ajd->aij", self.vectors[found], self.vectors[found], optimize=True)
        chosen = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            nearest = np.where(chosen[:, :k], among[:, k, :k], -2).max(1, initial=-2)
            chosen[:, k] = (found[:, k] >= 0) & (nearest < close[:, k]) & (chosen[:, :k].sum(1) < width)
        rank = np.argsort(np.where(found < 0, 2, 1 - chosen), axis=1, kind="stable")[:, :width]
        best = np.take_along_axis(found, rank, 1)
        return np.pad(best, ((0, 0), (0, width - best.shape[1])), constant_values=-1)

    def descend(self, queries: np.ndarray) -> np.ndarray:
        """The node where each query enters the next layer."""
        at = np.full(len(queries), self.layers[0][0] if self.layers else 0)
        for _, links in self.layers[: self.upper]:
            at = self._walk(links, queries, at, 1)[0][:, 0]
        return at

    def _walk(self, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest nodes that a walk from ``start`` meets, and their cosines; -1 and -2 fill up."""
        most = max(1, SEEN_CELLS // max(1, len(self.vectors)))
        if len(queries) > most:
            parts = [self._walk(links, queries[k : k + most], start[k : k + most], beam) for k in range(0, len(queries), most)]
            return np.concatenate([x[0] for x in parts]), np.concatenate([x[1] for x in parts])
        n, step = len(queries), min(EXPANDED, beam)
        ids, close, fresh = np.full((n, beam), -1, np.int64), np.full((n, beam), -2, np.float32), np.zeros((n, beam), bool)
        ids[:, 0], close[:, 0], fresh[:, 0] = start, np.einsum("ad,ad->a", queries, self.vectors[start]), True
        seen = np.zeros((n, len(self.vectors)), bool)
        seen[np.arange(n), start] = True
        active = np.arange(n)
        while len(active := active[fresh[active].any(1)]):
            rows = active[:, None]
            pick = np.argsort(np.where(fresh[active], -close[active], 3), axis=1)[:, :step]
            nodes = np.where(fresh[rows, pick], ids[rows, pick], -1)
            fresh[rows, pick] = False
            near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
            near.sort(axis=1)
            good = (near >= 0) & ~seen[rows, near]
            good[:, 1:] &= near[:, 1:] != near[:, :-1]
            r, c = np.nonzero(good)
            seen[active[r], near[r, c]] = True
            new = np.full(near.shape, -2, np.float32)
            new[r, c] = np.einsum("ad,ad->a", queries[active[r]], self.vectors[near[r, c]])
            all_close = np.hstack((close[active], new))
            keep = np.argpartition(-all_close, beam - 1, axis=1)[:, :beam]
            close[active] = np.take_along_axis(all_close, keep, 1)
            ids[active] = np.take_along_axis(np.hstack((ids[active], np.where(good, near, -1))), keep, 1)
            fresh[active] = np.take_along_axis(np.hstack((fresh[active], good)), keep, 1)
        order = np.argsort(-close, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(close, order, 1)

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of at least this cosine; full beams are widened until they hold something farther."""
        start, rows, pairs = self.descend(queries), np.arange(len(queries)), []
        while len(rows):
            width = min(beam, len(self.vectors))
            ids, close = self._walk(self.layers[-1][1], queries[rows], start[rows], width)
            full = (close[:, -1] >= least) & (width < len(self.vectors))
            r, c = np.nonzero((close >= least) & ~full[:, None])
            pairs.append((rows[r], ids[r, c]))
            rows, beam = rows[full], beam * 4
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect ``a`` and ``b`` in a forest where every node points to its root."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        if (low == high).all():
            return parent
        np.minimum.at(parent, high, low)
        while (parent != parent[parent]).any():
            parent = parent[parent]


class Shard:
    """A shard's graph, the width of its beams and which of its vectors are connected."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, threshold: float):
        self.ids, self.copies, self.exact, self.threshold = ids, copies, vectors, threshold
        self.graph, self.beam, self.parent = Graph(vectors.astype(np.float32)), FIRST_BEAM, np.arange(len(ids))

    def links(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the documents linked with it, and one of them (or itself)."""
        single = vectors.astype(np.float32)
        audited = np.arange(0, len(ids), AUDIT_STEP)
        a, b = np.nonzero(vectors[audited] @ self.exact.T >= self.threshold)
        wanted = audited[a] * len(self.ids) + b
        while True:
            query, node = self.graph.within(single, self.threshold - 1e-5, self.beam)
            if self.beam >= len(self.ids) or np.isin(wanted, query * len(self.ids) + node).sum() >= RECALL * len(wanted):
                break
            self.beam *= 2
        good = np.concatenate([np.einsum("ad,ad->a", vectors[query[k : k + 50_000]], self.exact[node[k : k + 50_000]]) >= self.threshold for k in range(0, len(query), 50_000)] or [np.zeros(0, bool)])
        good &= ids[query] != self.ids[node]
        query, node = query[good], node[good]
        count, other = np.bincount(query, self.copies[node], len(ids)).astype(np.int64), ids.copy()
        other[query] = self.ids[node]
        one = np.zeros(len(ids), np.int64)
        one[query] = node
        self.parent = _join(self.parent, node, one[query])
        return count, other


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links``: other vectors with a cosine of ``threshold`` or more.
    ``component_id``: the smallest id that links lead to.  Vectors that are
    null, empty, zero or hold a null or non-finite number link with nothing, and
    so do rows without an id; vectors of different lengths aren't compared.
    Rows that repeat an id count as vectors of their own and share a component.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.where(F.col("vec_id").isNotNull() & sound)
    distinct = valid.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).withColumn("size", F.size("embedding")).checkpoint()
    shards = max(SHARDS, -(-distinct.count() // SHARD_SIZE))
    # An id may stand for several vectors if rows repeat it, so the vector takes part in the shard's choice.
    own = distinct.withColumns({"query": F.lit(False), "shard": F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int")})
    asked = distinct.withColumns({"query": F.lit(True), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
    dealt = own.unionByName(asked).select("shard", "size", "query", "node", "copies", "embedding").repartitionByRange(shards, "shard").sortWithinPartitions("shard", "size", "query")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard, place = [], None, None
        give = lambda *columns: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["node", "links", "other"])
        for key, query, rows in _runs(batches):
            if key != place:
                if shard:
                    yield give(shard.ids, np.zeros(len(shard.ids), np.int64), shard.ids[shard.parent])
                held, shard, place = [], None, key
            if not query:
                held.append(rows)
                continue
            if held:
                shard, held = Shard(*(np.concatenate(x) for x in zip(*held)), threshold), []
            if shard:
                ids, _, exact = rows
                yield give(ids, *shard.links(ids, exact))
        if shard:
            yield give(shard.ids, np.zeros(len(shard.ids), np.int64), shard.ids[shard.parent])

    found = dealt.mapInArrow(answer, "node bigint, links bigint, other bigint").where("links > 0 OR node <> other").checkpoint()
    groups = components(found.select("node", "other"))
    # Repeated ids: a node's links are summed over its vectors' searches.
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    return vectors.join(known, "embedding", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Rows of one shard, length and kind: ids, copies and unit vectors."""
    for batch in (whole.slice(k, 2048) for whole in batches for k in range(0, whole.num_rows, 2048)):
        shard, size, query, node, copies = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(5))
        cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0) | (query[1:] != query[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(node)]):
            part = batch.column(5).slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            part = part / np.abs(part).max(1, keepdims=True)  # keeps squares finite
            yield (int(shard[a]), int(size[a])), bool(query[a]), (node[a:b], copies[a:b], part / np.linalg.norm(part, axis=1, keepdims=True))
