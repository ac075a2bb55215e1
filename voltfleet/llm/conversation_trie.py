"""The trie of conversations by their turns: what shared beginnings would save.

Two conversations share a node for each leading turn that they have in common. Conversations are sorted
by their turns, so each node's members stand together, and cut into shards. Each shard writes its part
of the trie as balanced parentheses: subtrees end where the excess falls below that of their top, leaves
are adjacent pairs, and sums over subtrees are differences of running totals. Only nodes on the path
where two shards meet lie in several shards. A shard learns from its neighbours which ones these are, so every node, leaf
and turn is counted in one shard alone, and the parts of a shared node simply add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltfleet.llm.parentheses import ParenthesisTrie
from voltfleet.llm.steps import join_groups, write_step
from voltfleet.session import run_dir

ITEM = 16  # bytes that stand for one turn in a path

_SHARD = "shard long, first binary, last binary, conv_ids array<long>, paths array<binary>, lengths array<array<int>>"
_FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES = ("shard long, key binary, parent_key binary, parent_conv_id long, conv_id long, depth long, "
          + ", ".join(f"{c} long" for c in _FIGURES) + ", ends_sha256 string, ends array<long>")


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (``ITEM`` bytes a turn) and lengths (code points of each turn)."""
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text"))
    item = F.substring(F.sha2(F.concat(F.sha2("role", 256), "text"), 256), 1, 2 * ITEM)
    listed = (filled.select("conv_id", place.alias("place"), item.alias("item"), F.length("text").alias("length"))
              .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "item", "length"))).alias("t")))
    paths = listed.select("conv_id", F.unhex(F.array_join("t.item", "")).alias("path"), F.col("t.length").alias("lengths"))
    if members is None:
        return paths
    silent = members.select("conv_id").where("conv_id IS NOT NULL").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<int>").alias("lengths")))


def _sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of sorted conversations as one row."""
    for number, batch in enumerate(batches):
        if batch.num_rows:
            whole = [pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(c)) for c in ("conv_id", "path", "lengths")]
            path = batch.column("path")
            yield pa.RecordBatch.from_arrays([pa.array([(TaskContext.get().partitionId() << 32) + number]), path.slice(0, 1),
                                              path.slice(batch.num_rows - 1, 1), *whole], ["shard", "first", "last", "conv_ids", "paths", "lengths"])


def _common(one: bytes, two: bytes) -> int:
    """Number of leading turns that two paths share."""
    size = min(len(one), len(two)) // ITEM
    a, b = (np.frombuffer(p, f"V{ITEM}", size) for p in (one, two))
    return int(np.argmin(np.append(a == b, False)))


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


_NO_ENDS = _digest([])


def shard_nodes(conv_ids: np.ndarray, paths: list[bytes], lengths: np.ndarray, before: bytes | None, after: bytes | None) -> dict[str, list]:
    """Nodes of one shard, with its own part of the figures of nodes that it shares with a neighbour.

    ``lengths`` holds those of all turns in order; ``before`` and ``after`` are the neighbours' nearest
    paths. Shared nodes have a key and list the members that end there.
    """
    depth = np.array([len(p) // ITEM for p in paths])
    shared = np.array([0, *(_common(a, b) for a, b in zip(paths, paths[1:], strict=False))])
    trie = ParenthesisTrie(depth, shared)
    nodes = len(trie.depth)

    first_turn = np.cumsum(depth) - depth
    turn = np.arange(depth.sum()) - np.repeat(first_turn, depth)
    new = turn >= np.repeat(shared, depth)
    running = np.concatenate([[0], np.cumsum(lengths)])
    length = np.append(0, lengths[new])
    above = np.append(0, (running[:-1] - np.repeat(running[first_turn], depth))[new])

    opened, leaf, key = np.ones(nodes, bool), trie.leaf.copy(), [None] * nodes
    if before is not None:
        known = _common(before, paths[0])
        opened[:known + 1] = False  # the first conversation's nodes come first
        _name(key, range(known + 1), paths[0])
    if after is not None:
        known = _common(paths[-1], after)
        if known == depth[-1]:
            leaf[trie.end[-1]] = False  # it goes on, or is repeated, in the next shard
        spine = [int(trie.end[-1])]
        while spine[-1]:
            spine.append(int(trie.parent[spine[-1]]))
        _name(key, spine[::-1][:known + 1], paths[-1])

    members = trie.below(np.bincount(trie.end, minlength=nodes))
    spoken = np.bincount(trie.end, running[first_turn + depth] - running[first_turn], nodes).astype(np.int64)
    start = np.concatenate([[0], np.repeat(np.arange(len(depth)), depth - shared)])
    lowest = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), np.column_stack([start, start + members]).ravel())[::2]
    ends: list[list[int]] = [[] for _ in range(nodes)]
    for conv_id, node in zip(conv_ids.tolist(), trie.end.tolist(), strict=True):
        ends[node].append(conv_id)
    parents = trie.parent.tolist()
    return {
        "key": key, "parent_key": [key[p] if p >= 0 else None for p in parents],
        "parent_conv_id": [int(lowest[p]) if p >= 0 and key[p] is None else None for p in parents],
        "conv_id": lowest, "depth": trie.depth, "n_convs": members,
        "n_children": np.bincount(trie.parent[1:][opened[1:]], minlength=nodes), "n_leaves": trie.below(leaf),
        "saved_tokens": trie.below(spoken) - members * above - trie.below(length * opened),
        "ends_sha256": [None if k is not None else _digest(e) if e else _NO_ENDS for k, e in zip(key, ends, strict=True)],
        "ends": [None if k is None else e for k, e in zip(key, ends, strict=True)],
    }


def _name(key: list[bytes | None], spine: range | list[int], path: bytes) -> None:
    """Give the nodes along ``path``, from the root down, keys that every shard finds alike."""
    name = b"root"
    for depth, node in enumerate(spine):
        if depth:
            name = hashlib.blake2b(name + path[(depth - 1) * ITEM:depth * ITEM], digest_size=16).digest()
        key[node] = name


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        for k in range(batch.num_rows):
            conv_ids, lengths = batch.column("conv_ids")[k].values.to_numpy(), batch.column("lengths")[k].values.flatten()
            found = shard_nodes(conv_ids, batch.column("paths")[k].values.to_pylist(), lengths.to_numpy().astype(np.int64),
                                batch.column("before")[k].as_py(), batch.column("after")[k].as_py())
            schema = schema or pa.schema([("shard", pa.int64()), ("key", pa.binary()), ("parent_key", pa.binary()), ("parent_conv_id", pa.int64()),
                                          ("conv_id", pa.int64()), ("depth", pa.int64()), *((c, pa.int64()) for c in _FIGURES),
                                          ("ends_sha256", pa.string()), ("ends", pa.list_(pa.int64()))])
            found["shard"] = [batch.column("shard")[k].as_py()] * len(found["key"])
            yield pa.RecordBatch.from_pydict(found, schema)


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key, fed piece by piece; rows come sorted by key and shard."""
    key, digest, some = None, None, False
    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": [key], "joined": [digest.hexdigest()]})
                key, digest, some = row["key"], hashlib.sha256(), False
            if row["ends"]:
                digest.update(("," * some + ",".join(map(str, row["ends"]))).encode())
                some = True
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": [key], "joined": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, folder: str | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (smallest member), depth, parent_conv_id (the parent's conv_id, NULL for the root), n_convs
    (members), n_children, n_leaves (in the subtree), saved_tokens (code points that storing each shared
    turn once would save in the subtree) and ends_sha256 (digest of the members that end here).

    Turns are ordered by ``turn``, NULL first, then by role and text; NULL roles and texts are empty.
    Repeated rows are further turns. ``members`` may name conversations (conv_id) without turns, which
    end at the root. Rows without conv_id are left out, other columns ignored. Without conversations
    there is no node.
    """
    folder = folder or run_dir(turns.sparkSession, "conversation-trie")
    ordered = conversation_paths(turns, members).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    shards = write_step(ordered.mapInArrow(_sharded, _SHARD), f"{folder}/shards")
    # one short row per shard of thousands of conversations
    in_order = Window.orderBy("shard")
    neighbours = shards.select("shard", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    parts = write_step(shards.drop("first", "last").join(neighbours, "shard").mapInArrow(_nodes, _NODES), f"{folder}/parts")

    shared = parts.where("key IS NOT NULL")
    ends = (shared.select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
            .select("key", "ends").mapInArrow(_joined_ends, "key binary, joined string"))
    merged = write_step(shared.groupBy("key").agg(F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                                  *(F.sum(c).alias(c) for c in _FIGURES)).join(ends, "key")
                        .withColumnRenamed("joined", "ends_sha256"), f"{folder}/shared")

    columns = ["conv_id", "depth", "parent_conv_id", *_FIGURES, "ends_sha256"]
    whole = parts.where("key IS NULL")
    top = merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    inner = whole.where("parent_key IS NULL").select(columns).unionByName(top.select(columns))
    hanging = whole.where("parent_key IS NOT NULL").drop("key", "parent_conv_id").select("parent_key", "conv_id", "depth", *_FIGURES, "ends_sha256")
    hanging = hanging.unionByName(merged.where("parent_key IS NOT NULL").select(hanging.columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("joining"))
    total = merged.agg(F.sum("n_children")).first()[0] or 0
    return inner.unionByName(join_groups(hanging, parents, "parent_key", "joining", total).select(columns))
