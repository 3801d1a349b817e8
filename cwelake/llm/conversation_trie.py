"""The prefix trie of conversations: which openings they share, and how much text that saves.

Conversations are dealt into shards of neighbouring ids.  A shard keeps one
bitmap of conversations for each (position, turn) and walks its trie depth
first: the bitmap of a node and the postings of the next turn give the child.
Nodes of all shards that stand for the same turns are then merged by a hash of
those turns, so an opening that a third of all conversations share is one row
for each shard, not one for each conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cwelake.llm.common import WORD, written

#: A shard ends after this many conversations or turns, whichever comes first.
SHARD_CONVERSATIONS, SHARD_TURNS = 1024, 1 << 16
ROOT = bytes(16)

NODES = pa.schema([
    ("shard", pa.int64()), ("place", pa.int32()), ("stop", pa.int32()), ("parent", pa.int32()), ("node", pa.binary()),
    ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("words", pa.int64()),
    ("ends", pa.list_(pa.int64()))])
MERGED = ("node binary, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, "
          "saved_tokens long")


def shard_trie(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> list[list]:
    """Columns ``place, stop, parent, node, depth, conv_id, n_convs, words, ends`` of a shard's nodes, depth first.

    The subtree of a node takes the places from ``place`` up to ``stop``.
    """
    postings: dict[tuple, int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for at in enumerate(own):
            postings[at] |= 1 << i
        ending[len(own)] |= 1 << i
    nodes: list[tuple] = []
    stack = [((1 << len(ids)) - 1, 0, ROOT, -1, 0)]
    while stack:
        members, depth, node, parent, size = stack.pop()
        place, done = len(nodes), members & ending.get(depth, 0)
        nodes.append((parent, node, depth, ids[_lowest(members)], members.bit_count(), size,
                      [ids[i] for i in _bits(done)]))
        rest = members ^ done
        while rest:
            i = _lowest(rest)
            turn = turns[i][depth]
            child = members & postings[depth, turn]
            rest &= ~child
            stack.append((child, depth + 1, hashlib.blake2b(node + turn, digest_size=16).digest(), place,
                          words[i][depth]))
    size = [1] * len(nodes)
    for place in range(len(nodes) - 1, 0, -1):
        size[nodes[place][0]] += size[place]
    places = range(len(nodes))
    return [list(places), [p + n for p, n in zip(places, size)], *map(list, zip(*nodes))]


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shard_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tries of a partition whose rows (conv_id, turn hash or null, words) are in order."""
    ids, turns, words, held = [], [], [], 0
    shard = TaskContext.get().partitionId() << 32

    def trie() -> pa.RecordBatch:
        columns = shard_trie(ids, turns, words)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip([[shard] * len(columns[0]), *columns], NODES)], schema=NODES)

    for batch in batches:
        for conv_id, turn, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "content", "words"))):
            if not ids or ids[-1] != conv_id:
                if len(ids) == SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield trie()
                    ids, turns, words, held, shard = [], [], [], 0, shard + 1
                ids.append(conv_id)
                turns.append([])
                words.append([])
            if turn is not None:
                turns[-1].append(turn)
                words[-1].append(size)
                held += 1
    if ids:
        yield trie()


def _subtree_sums(nodes: pa.Table) -> pa.Table:
    """What one shard adds to the children, leaves and saved tokens of its nodes; each node counts in its first shard."""
    nodes = nodes.sort_by("place")
    col = {name: nodes[name].to_numpy() for name in ("place", "stop", "parent", "shard", "first_shard", "n_convs",
                                                     "words", "conv_id", "leaf")}
    own = col["shard"] == col["first_shard"]

    def below(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
        return total[col["stop"]] - total[col["place"]]

    parent = col["parent"]
    children = np.bincount(parent[own & (parent >= 0)], minlength=len(parent))
    return pa.table({
        "node": nodes["node"], "conv_id": col["conv_id"], "depth": nodes["depth"], "n_convs": col["n_convs"],
        "parent_conv_id": pa.array(col["conv_id"][parent], mask=parent < 0), "n_children": children,
        "n_leaves": below(col["leaf"].astype(np.int64)), "saved_tokens": below((col["n_convs"] - 1) * col["words"])})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of ``turns`` (conv_id, turn, role, text), and the conversations that end at each.

    A node of depth d stands for the first d turns, (role, text) each, of all
    its ``n_convs`` conversations.  It is named by the smallest of them
    (``conv_id``); ``node`` is a hash of its turns.  ``n_leaves`` counts the
    childless nodes of its subtree, and ``saved_tokens`` the words that
    storing each turn of the subtree once saves.  The second table holds, for
    nodes where conversations end, their ascending ids in one or more parts
    (``node, part, conv_ids``).

    Turns are ordered by ``turn``, null first, then by a hash of role and
    text.  Null role or text counts as empty; repeated rows are turns of their
    own; rows without conv_id are left out; an empty table gives no nodes.
    ``conversations`` (conv_id) adds conversations that may have no turns;
    other columns are not read.  A task holds the hashes of one shard, or of
    one conversation if that is longer.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("content"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    if conversations is not None:
        slim = slim.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    slim = slim.where(F.col("conv_id").isNotNull())
    ordered = slim.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "content")
    local = written(ordered.mapInArrow(_shard_tries, _ddl(NODES)), "conversation-tries")
    shared = local.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.min("shard").alias("first_shard"),
        (F.max(F.col("stop") - F.col("place")) == 1).alias("leaf"))
    joined = local.select("shard", "place", "stop", "parent", "node", "depth", "words").join(shared, "node")
    parts = joined.groupBy("shard").applyInArrow(_subtree_sums, MERGED)
    nodes = parts.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "n_convs", "parent_conv_id")],
        *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])
    ends = local.where(F.size("ends") > 0).select("node", F.col("shard").alias("part"), F.col("ends").alias("conv_ids"))
    return nodes, ends


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "long", pa.int32(): "int", pa.binary(): "binary", pa.list_(pa.int64()): "array<long>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def list_digests(ends: DataFrame) -> DataFrame:
    """``node, sha256`` of the comma-joined conversation ids of each node, read part by part."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha = None, None
        done: list[tuple[bytes, str]] = []
        for batch in batches:
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("conv_ids").to_pylist()):
                joined = ",".join(map(str, ids)).encode()
                if node == current:
                    sha.update(b"," + joined)
                    continue
                if current is not None:
                    done.append((current, sha.hexdigest()))
                current, sha = node, hashlib.sha256(joined)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "sha256"])
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([sha.hexdigest()])], ["node", "sha256"])

    return (ends.repartition("node").sortWithinPartitions("node", "part")
            .mapInArrow(digest, "node binary, sha256 string"))
