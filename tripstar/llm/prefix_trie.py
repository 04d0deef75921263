"""Trie of the turns that conversations share from their start, found with vertical bitmaps.

Conversations are taken in shards, neighbouring ids together.  A shard notes for each turn at each
position the set of its conversations that have it there, as the bits of one integer.  From the
root down, a node's set and such a posting have the conversations of a child in common: counts
are numbers of bits, and bits without a further turn are the node's ends.  Shards of one node
differ only in conversations, so their counts add up; a first turn that a third of all
conversations have is one row a shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored

SHARD_CONVERSATIONS = 1024
SHARD_TURNS = 50_000  # a shard ends after this many turns, so long conversations share it with few
ROOT = bytes(16)
NEVER = 2**31 - 1

_NODES = "node binary, parent binary, depth int, conv_id long, n_convs long, chars long, n_leaves long, saved long, ends array<long>"


class Trie(NamedTuple):
    """``nodes`` has one row per node, ``ends`` the conversations that end at a node, in pieces.

    The pieces of a node, ordered by ``first_id``, hold its ids in ascending order.
    """

    nodes: DataFrame
    ends: DataFrame


class _Conversation:
    def __init__(self, conv_id: int):
        self.conv_id, self.turns, self.chars, self.own, self.leaf = conv_id, [], [], NEVER, False


def shard_nodes(shard: list[_Conversation]) -> list[list]:
    """Rows of the nodes that the conversations of a shard pass, in the order of ``_NODES``."""
    postings, ending = defaultdict(int), defaultdict(int)
    for i, conv in enumerate(shard):
        ending[len(conv.turns)] |= 1 << i
        for at in enumerate(conv.turns):
            postings[at] |= 1 << i
    rows, above = [], []
    waiting = [((1 << len(shard)) - 1, ROOT, None, 0, -1)]
    while waiting:
        members, node, parent, depth, parent_row = waiting.pop()
        first = shard[(members & -members).bit_length() - 1]
        size, ended = members.bit_count(), members & ending[depth]
        ends, bits = [], ended
        while bits:
            ends.append(shard[(bits & -bits).bit_length() - 1].conv_id)
            bits &= bits - 1
        chars = first.chars[depth - 1] if depth else 0
        # All conversations but the node's first one repeat its last turn.
        saved = (size - (first.own <= depth)) * chars
        row = len(rows)
        rows.append([node, parent, depth, first.conv_id, size, chars, int(first.leaf and len(first.turns) == depth), saved, ends or None])
        above.append(parent_row)
        rest = members ^ ended
        while rest:
            turn = shard[(rest & -rest).bit_length() - 1].turns[depth]
            child = rest & postings[depth, turn]
            rest ^= child
            waiting.append((child, hashlib.md5(node + turn).digest(), node, depth + 1, row))
    for row in range(len(rows) - 1, 0, -1):
        rows[above[row]][6] += rows[row][6]
        rows[above[row]][7] += rows[row][7]
    return rows


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[_Conversation]]:
    shard, turns = [], 0
    for batch in batches:
        for conv_id, turn, chars, own, leaf in zip(*(c.to_pylist() for c in batch.columns)):
            if not shard or shard[-1].conv_id != conv_id:
                if len(shard) == SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                    yield shard
                    shard, turns = [], 0
                shard.append(_Conversation(conv_id))
            if turn is not None:
                shard[-1].turns.append(turn)
                shard[-1].chars.append(chars)
                turns += 1
            elif own is not None:
                shard[-1].own, shard[-1].leaf = own, leaf
    if shard:
        yield shard


def _nodes(turns: DataFrame) -> DataFrame:
    """Nodes of each shard of ``turns``, one row a shard and node."""
    kinds = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int64())]
    names = [field.split()[0] for field in _NODES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            rows = shard_nodes(shard)
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at : at + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # Ranges of ids keep neighbours together and the ends of a shard apart from those of others.
    ordered = turns.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "role", "hash")
    return ordered.select("conv_id", "hash", "chars", "own", "leaf").mapInArrow(run, _NODES)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations' turns.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, ties by role and a digest, a null number first;
    repeated rows are repeated turns.  Null roles and texts count as empty.  Rows with a null
    ``conv_id`` belong to no conversation and are left out.  ``conversations`` may name more ids in
    its ``conv_id``: those without turns end at the root.  Without conversations there is no node.

    ``nodes``: ``node`` and ``parent`` (names made from the turns), ``depth``, ``conv_id`` (the
    smallest with these first turns), ``parent_conv_id`` (that of the parent), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in the subtree, itself included) and
    ``saved_tokens``: code points of turns in the subtree that need not be stored or computed
    again, as an earlier conversation has them too.  ``ends``: ``node``, ``first_id``, ``conv_ids``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    known = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), digest.alias("hash"), F.char_length(text).cast("long").alias("chars")
    )
    if conversations is not None:
        known = known.unionByName(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    known = stored(known, "turn-digests")
    mark = lambda own, leaf: {"own": own.cast("int"), "leaf": leaf.cast("boolean")}

    # First the nodes, which tell the conversation that owns each, then what lies below them.
    found = stored(_nodes(known.withColumns(mark(F.lit(None), F.lit(None)))).drop("n_leaves", "saved", "ends"), "shard-nodes")
    merged = found.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = stored(merged, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, "n_children"), "trie-nodes")

    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("own"), F.max(F.col("n_children") == 0).alias("leaf"))
    marks = owners.select("conv_id", *(c.alias(name) for name, c in mark(F.col("own"), F.col("leaf")).items()))
    below = stored(_nodes(known.unionByName(marks, allowMissingColumns=True)).select("node", "conv_id", "n_leaves", "saved", "ends"), "shard-subtrees")
    sums = below.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return Trie(
        nodes.join(sums, "node").join(parents, "parent", "left").select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        below.filter("ends is not null").select("node", F.col("conv_id").alias("first_id"), F.col("ends").alias("conv_ids")),
    )


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``sha256`` (hex) of the comma-joined ids of the conversations that end there.

    The pieces of a node pass one after the other, so its ids never stand in memory together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                piece = ",".join(map(str, ids.as_py())).encode()
                if name == node:
                    digest.update(b"," + piece)
                else:
                    done.append((node, digest))
                    node, digest = name, hashlib.sha256(piece)
            yield _digest_rows(done)
        yield _digest_rows([(node, digest)])

    return ends.repartition("node").sortWithinPartitions("node", "first_id").select("node", "conv_ids").mapInArrow(run, "node binary, sha256 string")


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    done = [(node, digest.hexdigest()) for node, digest in done if node is not None]
    return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["node", "sha256"])
