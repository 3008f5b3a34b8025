"""The tree of common beginnings of conversations, built from sorted neighbours by union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyframe.llm.common import written

SPREAD = np.uint64(0x9E3779B97F4A7C15)
PARTS = ("depth int, key_a long, key_b long, up_a long, up_b long, open boolean, open_parent boolean, conv_id long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, bytes long, "
         "ends array<bigint>")
MERGED = ("depth int, key_a long, key_b long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long")
NODE_KEY = ["depth", "key_a", "key_b"]


def ordered_turns(rows: DataFrame, *ids: str) -> DataFrame:
    """One row per conversation: ``ids`` and its ``turns`` (role, text) in order.

    Turns without a number come first, turns with equal numbers follow role
    and text. A null role or text becomes empty.
    """
    role, text = (F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    found = rows.groupBy(*ids).agg(F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns"))
    return found.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


class Forest:
    """The compressed trie of sorted sequences: one node per branching, end, or common end.

    Node i < len(sizes) is the end of sequence i. A node keeps its sums over
    what hangs below it, except parts that other partitions may continue:
    these are ``open``, and hold the first or the last sequence.
    """

    def __init__(self, convs: np.ndarray, sizes: np.ndarray, weights: list[np.ndarray]):
        count = len(sizes)
        self.depth, self.least, self.weights = sizes.tolist(), convs.tolist(), weights
        self.first, self.top, self.alias = list(range(count)), list(range(count)), list(range(count))
        self.n, self.parent = [1] * count, [-1] * count
        self.children, self.leaves, self.saved = [0] * count, [0] * count, [0] * count
        self.open = [i in (0, count - 1) for i in range(count)]

    def find(self, node: int) -> int:
        """The topmost node above ``node`` so far."""
        top = self.top
        while top[node] != node:
            top[node] = top[top[node]]
            node = top[node]
        return node

    def add(self, depth: int, first: int) -> int:
        for column, value in ((self.depth, depth), (self.least, self.least[first]), (self.first, first),
                              (self.top, len(self.top)), (self.alias, len(self.alias)), (self.n, 0), (self.parent, -1),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.open, False)):
            column.append(value)
        return len(self.top) - 1

    def absorb(self, node: int, below: int) -> None:
        self.top[below] = node
        self.n[node] += self.n[below]
        self.least[node] = min(self.least[node], self.least[below])
        self.open[node] |= self.open[below]

    def attach(self, node: int, below: int) -> None:
        """Make the finished node ``below`` a child of ``node``."""
        self.absorb(node, below)
        self.parent[below] = node
        if not self.open[below]:
            weight = self.weights[self.first[below]]
            self.children[node] += 1
            self.leaves[node] += self.leaves[below] or 1
            self.saved[node] += self.saved[below] + (self.n[below] - 1) * int(
                weight[self.depth[below]] - weight[self.depth[node]])

    def join(self, left: int, right: int, depth: int) -> None:
        """Sequences ``left`` and ``right`` have their first ``depth`` turns in common, and no pair joined later more."""
        ends = [self.find(left), self.find(right)]
        level = [node for node in ends if self.depth[node] == depth]
        node = level[0] if level else self.add(depth, self.first[ends[0]])
        for below in ends:
            if self.depth[below] > depth:
                self.attach(node, below)
        if len(level) == 2:  # both end here: one node
            other = level[1]
            self.absorb(node, other)
            self.alias[other] = node
            for sums in (self.children, self.leaves, self.saved):
                sums[node] += sums[other]


def common_turns(begin: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many turns each sequence has in common with the one before it (the first: 0)."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    depth = np.arange(len(keys)) - begin[owner]
    before = owner - 1
    able = (before >= 0) & (depth < sizes[before])
    same = able & (keys[np.where(able, begin[before] + depth, 0)] == keys).all(axis=1)
    common = sizes.copy()
    common[owner[~same][::-1]] = depth[~same][::-1]  # the first difference is written last
    common[:1] = 0
    return common


def partition_forest(convs: np.ndarray, sizes: np.ndarray, keys: np.ndarray, byte_sizes: np.ndarray) -> list:
    """Columns of PARTS: every node that the sorted sequences of one partition reach."""
    begin = np.cumsum(sizes) - sizes
    place = (np.arange(len(keys)) - np.repeat(begin, sizes)).astype(np.uint64)[:, None]
    mixed = (keys.view(np.uint64) + place * np.uint64(2) + np.uint64(1)) * SPREAD
    mixed = (mixed ^ (mixed >> np.uint64(29))) * SPREAD
    prefix = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(32)), axis=0)])
    weight = np.concatenate([[0], np.cumsum(byte_sizes)])

    forest = Forest(convs, sizes, [weight[b:b + n + 1] for b, n in zip(begin.tolist(), sizes.tolist())])
    common = common_turns(begin, sizes, keys)
    for i in (np.argsort(-common[1:], kind="stable") + 1).tolist():
        forest.join(i - 1, i, int(common[i]))

    alias = np.array(forest.alias)
    while (alias != alias[alias]).any():
        alias = alias[alias]
    depth, least, first, n, is_open, children, leaves, saved = (np.array(c) for c in (
        forest.depth, forest.least, forest.first, forest.n, forest.open, forest.children, forest.leaves, forest.saved))
    parent = np.where(np.array(forest.parent) < 0, -1, alias[forest.parent])
    above = np.where(parent < 0, -1, depth[parent])
    real = np.flatnonzero(alias == np.arange(len(alias)))
    node = np.repeat(real, (depth - above)[real])  # a node stands for all depths down to its parent's
    last = np.cumsum((depth - above)[real]) - 1
    level = depth[node] - (np.repeat(last, (depth - above)[real]) - np.arange(len(node)))
    at, up, end = (begin[first[node]] + d for d in (level, np.maximum(level - 1, 0), depth[node]))
    key, up_key = ((prefix[x] - prefix[begin[first[node]]]).view(np.int64) for x in (at, up))
    own, lowest, closed = weight[at] - weight[up], level == depth[node], ~is_open[node]
    highest = level == above[node] + 1
    entry = np.zeros(len(alias), np.int64)
    entry[real] = last
    entry = entry[alias[:len(convs)]]
    ends = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(np.bincount(entry, minlength=len(node)))).astype(np.int32),
        convs[np.argsort(entry, kind="stable")])
    return [
        level, key[:, 0], key[:, 1], up_key[:, 0], up_key[:, 1], ~closed, highest & (parent[node] >= 0) & is_open[parent[node]],
        least[node], pa.array(least[np.where(highest, parent[node], node)], mask=level == 0), n[node],
        np.where(lowest, children[node], closed), np.where(closed, np.maximum(leaves[node], 1), lowest * leaves[node]),
        np.where(closed, saved[node] + (n[node] - 1) * (weight[end] - weight[up]), lowest * saved[node]), own, ends]


def merge_open_nodes(parts: pa.Table, result: pa.Schema) -> pa.RecordBatch:
    """Merge the open nodes of all partitions and finish their sums, deepest first.

    They are the beginnings of each partition's first and last sequence, so
    their number follows the number of partitions, not that of conversations.
    """
    rows = parts.to_pandas()
    nodes = rows.groupby(NODE_KEY, sort=True).agg({
        "up_a": "first", "up_b": "first", "conv_id": "min", "n_convs": "sum", "n_children": "sum",
        "n_leaves": "sum", "saved_tokens": "sum", "bytes": "first"}).reset_index()
    number = {key: i for i, key in enumerate(zip(*(nodes[c] for c in NODE_KEY)))}
    parent = np.array([number.get(key, -1) for key in zip(nodes.depth - 1, nodes.up_a, nodes.up_b)], np.int64)
    children, leaves, saved = (nodes[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    own = ((nodes.n_convs - 1) * nodes.bytes).to_numpy()
    for i in range(len(nodes) - 1, -1, -1):
        leaves[i] = leaves[i] or 1
        saved[i] += own[i]
        if parent[i] >= 0:
            children[parent[i]] += 1
            leaves[parent[i]] += leaves[i]
            saved[parent[i]] += saved[i]
    conv = nodes.conv_id.to_numpy()
    columns = [nodes.depth, nodes.key_a, nodes.key_b, conv, pa.array(conv[parent], mask=parent < 0), nodes.n_convs,
               children, leaves, saved]
    return typed_batch(columns, result)


def typed_batch(columns: list, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns]
    return pa.RecordBatch.from_arrays([c.cast(field.type) for c, field in zip(arrays, schema)], schema=schema)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the ``conversations`` (conv_id, turns: array of role and text) as one node.

    A node of depth d stands for d turns that one or more conversations, its
    members, begin with; the root has depth 0. Returns conv_id (the smallest
    member), depth, parent_conv_id (the parent's conv_id, null for the root),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree, top
    included), saved_tokens (what is not processed again if each node's last text
    is processed once: its UTF-8 bytes times the members but one, summed over the
    subtree) and ends (ids of the members that end here, ascending).
    conv_id and depth identify a node.

    Turns are replaced by 128-bit hashes, and conversations are sorted over the
    cluster. In each partition, neighbours are joined in descending order of
    the turns they have in common, and every merge creates or extends a
    branching node. Nodes that other partitions may share are then merged.
    A conversation that very many ids repeat spreads over partitions; only the
    ids in ``ends`` are brought together, as one array of longs.

    A conversation without turns is a member of the root. Rows that repeat an
    id are members of their own. An empty table gives no rows. Null ids are not allowed.
    """
    parts_schema, merged_schema = (to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (PARTS, MERGED))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if sum(map(len, batches)):
            rows = pa.Table.from_batches(batches).combine_chunks()
            turns = rows["turns"].chunk(0)
            flat = turns.flatten()
            columns = partition_forest(
                rows["conv_id"].to_numpy(), np.diff(turns.offsets.to_numpy()).astype(np.int64),
                np.stack([flat.field(c).to_numpy() for c in ("a", "b")], axis=1), flat.field("bytes").to_numpy())
            yield typed_batch(columns, parts_schema)

    hashed = conversations.select("conv_id", F.transform("turns", lambda t: F.struct(
        F.xxhash64(t["role"], t["text"]).alias("a"), F.xxhash64(F.lit(1), t["text"], t["role"]).alias("b"),
        F.octet_length(t["text"]).cast("long").alias("bytes"))).alias("turns"))
    ordered = hashed.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = written(ordered.mapInArrow(run, PARTS), "trie-parts")
    shared = parts.where("open")

    def merge(nodes: pa.Table) -> pa.Table:
        return pa.Table.from_batches([merge_open_nodes(nodes, merged_schema)])

    merged = written(shared.drop("ends").groupBy().applyInArrow(merge, MERGED), "trie-merged")
    ends = shared.groupBy(*NODE_KEY).agg(F.sort_array(F.flatten(F.collect_list("ends"))).alias("ends"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"),
                            F.col("key_b").alias("up_b"), F.col("conv_id").alias("merged_id"), F.lit(True).alias("open_parent"))
    closed = (parts.where("not open").join(parents, ["depth", "up_a", "up_b", "open_parent"], "left")
              .withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id")))
    return closed.select(*result).unionByName(merged.join(ends, NODE_KEY).select(*result))


def node_summary(nodes: DataFrame) -> DataFrame:
    """``nodes`` of ``prefix_trie`` with the digest of the ids that end there, comma-joined, in place of the ids."""
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.sha2(F.array_join(F.col("ends").cast("array<string>"), ",").cast("binary"), 256).alias("ends_sha256"))
