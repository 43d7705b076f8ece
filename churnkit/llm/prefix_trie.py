"""The prefix trie of a table of conversations, from vertical bitmaps.

Conversations that begin with the same turns share the nodes of those turns. A
node is a distinct sequence of first turns, and its members are the
conversations that begin with it.

Conversations are dealt in order of their id into shards of bounded size. A
shard keeps one bitset of its conversations per (position, turn). A depth-first
walk intersects the bitset of a node with these postings, which yields the
node's children, how many members they have, and who ends there. Equal nodes of
several shards then add up, so a first turn that very many conversations share
is one row per shard.

Sums over the subtree of a node need no walk through the levels. Each node is
owned by its smallest member, which then owns the rest of its own path as well.
The subtree of a node holds all nodes that its members own, but for those that
its smallest member owns further up.

Edge cases: a null role or text counts as empty; turns follow their number, null
first, and those with equal numbers keep a fixed order; rows without a
conversation id belong to no conversation; an empty table has no node. A
conversation that is longer than a shard goes on in the next one.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnkit.operators.records import with_attributes
from churnkit.sources.workspace import materialize

SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 1 << 18
ROOT = b""


@dataclass
class PrefixTrie:
    """``nodes`` has one row per node. ``ends`` lists who ends at a node, in rows of bounded size.

    Nodes: ``node`` and ``parent`` (keys), ``conv_id`` (smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes of
    the subtree) and ``saved_bytes`` (over the subtree, the bytes of each node's last
    text that its members after the first repeat). Ends: ``node``, ``first``
    (smallest id of the row) and ``ids``; rows of one node follow each other by ``first``.
    """

    nodes: DataFrame
    ends: DataFrame


# -- one shard ---------------------------------------------------------------------------
def shard_nodes(ids: list[int], paths: list[list[tuple[bytes, int]]]) -> Iterator[tuple]:
    """(node, parent, depth, size, members, ends) of every node of a few conversations, depth first.

    ``paths`` holds each conversation's turns as (digest, bytes of the text).
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for i, path in enumerate(paths):
        for position, (turn, _) in enumerate(path):
            postings[position, turn] |= 1 << i
            longer[position] |= 1 << i
    stack = [(ROOT, None, 0, 0, (1 << len(ids)) - 1)]
    while stack:
        node, parent, depth, size, members = stack.pop()
        left = members & longer[depth]
        yield node, parent, depth, size, listed(members, ids), listed(members & ~left, ids)
        while left:
            turn, turn_size = paths[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, turn]
            left ^= child
            stack.append((below(node, turn), node, depth + 1, turn_size, child))


def below(node: bytes, turn: bytes) -> bytes:
    """The key of the child that a turn leads to."""
    return hashlib.blake2b(node + turn, digest_size=16).digest()


def listed(members: int, ids: list[int]) -> list[int]:
    """The ids of a bitset, smallest first."""
    out = []
    while members:
        low = members & -members
        out.append(ids[low.bit_length() - 1])
        members ^= low
    return out


def continued(conv: int, node: bytes, depth: int, path: list[tuple[bytes, int]], ended: bool) -> Iterator[tuple]:
    """The nodes of a conversation that goes on below a node of an earlier shard."""
    for i, (turn, size) in enumerate(path):
        parent, node, depth = node, below(node, turn), depth + 1
        yield node, parent, depth, size, [conv], [conv] if ended and i == len(path) - 1 else []


NODE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.BinaryType()),
        T.StructField("parent", T.BinaryType()),
        T.StructField("depth", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("members", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
    ]
)
ARROW_TYPES = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]


def _batches(nodes: Iterator[tuple], at_once: int = 8192) -> Iterator[pa.RecordBatch]:
    rows = []
    for node in nodes:
        rows.append(node)
        if len(rows) == at_once:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), ARROW_TYPES)], names=NODE_SCHEMA.names)


def _shards(shard_conversations: int, shard_turns: int):
    """Cut rows sorted by conversation and turn into shards, and return the nodes of each."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids: list[int] = []
        paths: list[list[tuple[bytes, int]]] = []
        held = 0
        above: tuple[bytes, int] | None = None  # the node at which the first conversation goes on

        def close(unfinished: bool) -> Iterator[tuple]:
            nonlocal ids, paths, held, above
            if above and ids:
                yield from continued(ids[0], *above, paths[0], not (unfinished and len(ids) == 1))
                if unfinished and len(ids) == 1:
                    above = _end(*above, paths[0])
                    paths, held = [[]], 0
                    return
                ids, paths = ids[1:], paths[1:]
            above = None
            if unfinished:
                going_on = ids[-1]
                for *node, ends in shard_nodes(ids, paths):
                    yield *node, [c for c in ends if c != going_on]
                above = _end(ROOT, 0, paths[-1])
                ids, paths, held = [going_on], [[]], 0
            elif ids:
                yield from shard_nodes(ids, paths)
            if not unfinished:
                ids, paths, held = [], [], 0

        for batch in batches:
            for conv, turn, size in zip(*(batch[c].to_pylist() for c in ("conv", "digest", "size"))):
                if not ids or conv != ids[-1]:
                    if len(ids) >= shard_conversations or held >= shard_turns:
                        yield from close(unfinished=False)
                    ids.append(conv)
                    paths.append([])
                elif turn is not None and held >= shard_turns:
                    yield from close(unfinished=True)
                if turn is not None:
                    paths[-1].append((turn, size))
                    held += 1
        yield from close(unfinished=False)

    return lambda batches: _batches(nodes(batches))


def _end(node: bytes, depth: int, path: list[tuple[bytes, int]]) -> tuple[bytes, int]:
    for turn, _ in path:
        node = below(node, turn)
    return node, depth + len(path)


# -- the whole trie ------------------------------------------------------------------------
def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    shard_conversations: int = SHARD_CONVERSATIONS,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that have no turn."""
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col(id_column).cast("bigint").alias("conv"), F.col(turn_column).alias("no"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).cast("bigint").alias("conv")).distinct(), allowMissingColumns=True)
    # Ranges of ids keep the lists of ends in order from shard to shard.
    rows = rows.where("conv IS NOT NULL").repartitionByRange("conv").sortWithinPartitions("conv", F.col("no").asc_nulls_first(), "digest")
    parts = materialize(rows.mapInArrow(_shards(shard_conversations, shard_turns), NODE_SCHEMA), spark, "trie-shards")

    nodes = parts.groupBy("node").agg(
        F.min(F.get("members", F.lit(0))).alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent").alias("parent"),
        F.sum(F.size("members")).alias("n_convs"),
        F.max("size").alias("size"),
    )
    nodes = materialize(nodes, spark, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumn("leaf", (F.col("n_children") == 0).cast("bigint")).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    further_up = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    owned = {c: F.coalesce(F.sum(c).over(further_up), F.lit(0)).alias(f"{c}_above") for c in ("leaf", "saved")}
    nodes = materialize(nodes.select("*", *owned.values()), spark, "trie-nodes")

    totals = nodes.groupBy(F.col("conv_id").alias("member")).agg(F.sum("leaf").alias("leaves"), F.sum("saved").alias("bytes"))
    below_it = parts.select("node", F.explode("members").alias("member")).join(totals, "member")
    below_it = below_it.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("bytes").alias("bytes"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = with_attributes(nodes, parents, "parent").join(below_it, "node")
    placed = placed.select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        (F.col("leaves") - F.col("leaf_above")).alias("n_leaves"),
        (F.col("bytes") - F.col("saved_above")).alias("saved_bytes"),
    )
    ends = parts.where(F.size("ends") > 0).select("node", F.get("ends", F.lit(0)).alias("first"), F.col("ends").alias("ids"))
    return PrefixTrie(placed, ends)


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the comma-joined ids that end at each node, read row by row and never held together."""
    rows = ends.select("node", "first", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            out = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], names=["node", "sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "sha256"])

    return rows.repartition("node").sortWithinPartitions("node", "first").mapInArrow(run, "node binary, sha256 string")
