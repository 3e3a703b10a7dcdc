"""A prefix tree of conversations: which share their first turns, and what storing or reading those once saves.

Every distinct sequence of first turns is a node, named by a 128-bit hash that
runs along the conversation.  Turns are first taken in blocks of ``BLOCK``:
conversations with equal blocks on equal beginnings are counted together, and
a block without a sibling yields its nodes as they are.  Only where siblings
diverge are the blocks cut into turns to find out where.

Sums over whole subtrees take no walk through the tree.  A node belongs to its
smallest conversation, and from some turn on every conversation has its nodes
for itself, so a sum over a subtree is a sum over the node's conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_table

#: Turns in a block.
BLOCK = 4
#: The node before any turn.
ROOT = bytes(16)
_FACTOR = 0x9E3779B97F4A7C15F39CC0605CEDC835


def _after(state: int, turn: int) -> int:
    return (state * _FACTOR + turn) % 2**128


def numbered(turns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Turns with their ``depth`` (1 for the first), the nodes ``before`` and after them (``node``), and word counts.

    ``turns`` has conv_id, turn, role and text; ``keep`` names columns to carry
    along.  Turns are ordered by turn, nulls first, then role and text; null
    role and text count as empty, and rows without a conv_id are left out.
    ``words`` counts the turn's own words, ``told`` those before it.

    The whole table is sorted in ranges, so that a conversation of any length
    is spread over tasks.  What a conversation has had at the end of a range is
    added to its turns in the next.
    """
    extra = [F.col(name).alias(f"kept_{name}") for name in keep]
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), *extra)
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    kept = [field for field in rows.schema if field.name.startswith("kept_")]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, state = TaskContext.get().partitionId(), None, (0, 0, 0)
        for batch in batches:
            out = []
            for conv, role, text in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "text"))):
                depth, told, node = state if conv == last else (0, 0, 0)
                data = text.encode()
                name = hashlib.blake2b(b"%d %s%s" % (len(role), role.encode(), data), digest_size=16).digest()
                words, after = len(data.split()), _after(node, int.from_bytes(name))
                out.append((part, conv, depth + 1, told, words, node.to_bytes(16), after.to_bytes(16)))
                last, state = conv, (depth + 1, told + words, after)
            columns = [pa.array(x, kind) for x, kind in zip(zip(*out), (*[pa.int64()] * 5, pa.binary(), pa.binary()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([*columns, *(batch[f.name] for f in kept)], ["part", "conv_id", "depth", "told", "words", "before", "node", *(f.name for f in kept)])

    schema = "part bigint, conv_id bigint, depth bigint, told bigint, words bigint, before binary, node binary" + "".join(f", {f.name} {f.dataType.simpleString()}" for f in kept)
    placed = work_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(follow, schema), "turns")

    # Conversations that go on in the next range: at most one for each range.
    ends = placed.groupBy("conv_id", "part").agg(F.max(F.struct("depth", F.expr("told + words").alias("told"), "node")).alias("end"))
    split = ends.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select("conv_id")
    had: dict[tuple[int, int], tuple[int, int, int]] = {}
    last, state = None, (0, 0, 0)
    for conv, part, (depth, told, node) in sorted(map(tuple, ends.join(split, "conv_id").collect())):
        if conv != last:
            last, state = conv, (0, 0, 0)
        else:
            had[part, conv] = state
        state = (state[0] + depth, state[1] + told, (state[2] * pow(_FACTOR, depth, 2**128) + int.from_bytes(node)) % 2**128)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_pylist() for name in ("part", "conv_id", "depth", "told", "before", "node")}
            for k, key in enumerate(zip(columns["part"], columns["conv_id"])):
                if key in had:
                    depth, told, node = had[key]
                    for name, turns_since in (("before", columns["depth"][k] - 1), ("node", columns["depth"][k])):
                        columns[name][k] = ((node * pow(_FACTOR, turns_since, 2**128) + int.from_bytes(columns[name][k])) % 2**128).to_bytes(16)
                    columns["depth"][k] += depth
                    columns["told"][k] += told
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else batch[f.name] for f in batch.schema], schema=batch.schema)

    whole = placed.mapInArrow(go_on, placed.schema) if had else placed
    return whole.drop("part").withColumnsRenamed({f"kept_{name}": name for name in keep})


def _by_turn(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks: how many conversations have each, the smallest of them, and sums over them."""
    sums = (F.sum("n").alias("n"), F.min("least").alias("least"), F.sum("repeated").alias("repeated"), F.sum("leaves").alias("leaves"))
    equal = blocks.select("start", "stop", "turns", F.lit(1).alias("n"), F.struct("conv_id", "repeated").alias("least"), "repeated", "leaves").groupBy("start", "stop").agg(F.first("turns").alias("turns"), *sums)
    siblings = equal.groupBy("start").agg((F.count("*") > 1).alias("diverge"))
    turns = equal.join(siblings, "start").select("diverge", F.explode("turns").alias("turn"), "n", "least", "repeated", "leaves")
    turns = turns.select("diverge", "turn.*", "n", "least", "repeated", "leaves")
    own = ["depth", "before", "node", "told", "words"]
    alone = turns.where("not diverge").select(*own, "n", "least", "repeated", "leaves")
    return alone.union(turns.where("diverge").groupBy(*own).agg(*sums))


def prefix_tree(turns: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and the node at which each conversation ends.

    ``turns`` is as for :func:`numbered`; ``others`` may name further
    conversations (conv_id), which have no turns.  Nodes have: node, conv_id
    (the smallest conversation that begins so), depth, parent_conv_id (that of
    the node above; null for the root), n_convs, n_children, n_leaves (nodes
    without children from here down), and saved_tokens: the words that are
    repeated from here down, every node's words once for each conversation
    after its first.  Conversations have conv_id and node.  Without any
    conversation there are no nodes.
    """
    turns = numbered(turns)
    whole = turns.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end"), F.max(F.expr("told + words")).alias("told")).select("conv_id", "end.node", "told")
    if others is not None:
        whole = whole.union(others.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.lit(ROOT), F.lit(0))).groupBy("conv_id").agg(F.max("node").alias("node"), F.max("told").alias("told"))
    turn = F.struct("depth", "before", "node", "told", "words")
    blocks = turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    blocks = work_table(blocks.select("conv_id", F.col("turns")[0]["before"].alias("start"), F.element_at("turns", -1)["node"].alias("stop"), "turns"), "blocks")

    first = _by_turn(blocks.withColumns({"repeated": F.lit(0), "leaves": F.lit(0)})).select("depth", "before", "node", "told", "least.conv_id")
    first = work_table(first, "nodes")
    children = first.groupBy(F.col("before").alias("node")).agg(F.count("*").alias("n_children"))
    # What a conversation repeats are the words before the first node that it has for itself.
    own = first.join(children, "node", "left").groupBy("conv_id").agg(F.min("told").alias("repeated"), F.max(F.struct("depth", F.col("n_children").isNull().cast("int").alias("leaves"))).alias("end"))
    known = whole.join(own, "conv_id", "left").select("conv_id", "node", F.coalesce("repeated", "told").alias("repeated"), F.coalesce("end.leaves", F.lit(0)).alias("leaves"))
    known = work_table(known, "conversations")

    nodes = _by_turn(blocks.join(known.drop("node"), "conv_id")).select("node", "before", "depth", "told", "n", "least", "repeated", "leaves")
    root = known.agg(F.count("*").alias("n"), F.min(F.struct("conv_id", "repeated")).alias("least"), F.sum("repeated").alias("repeated"), F.sum("leaves").alias("leaves")).where("n > 0")
    nodes = nodes.union(root.select(F.lit(ROOT), F.lit(None), F.lit(0), F.lit(0), "n", "least", "repeated", "leaves"))
    above = first.select(F.col("node").alias("before"), F.col("conv_id").alias("parent_conv_id")).union(root.select(F.lit(ROOT), "least.conv_id"))
    nodes = nodes.join(children, "node", "left").join(above, "before", "left").select(
        "node", "least.conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.greatest("leaves", F.lit(1)).alias("n_leaves"), F.expr("repeated - least.repeated - (n - 1) * told").alias("saved_tokens"))
    return nodes, known.select("conv_id", "node")
