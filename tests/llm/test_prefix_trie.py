"""The conversation trie against one built by listing every beginning of every conversation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import prefix_trie as T

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"


def brute(convs):
    """{(conv_id, depth): (parent, members, children, leaves, saved, ends)} of all nodes."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in convs:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    ends = defaultdict(list)
    for c, turns in convs:
        ends[tuple(turns)].append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = sum(saved[q] for q in children[p]) + (len(p[-1][1].encode()) * (len(members[p]) - 1) if p else 0)
    return {(min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
                               sorted(ends[p])) for p, m in members.items()}


def trie(spark, convs):
    rows = T.prefix_trie(spark.createDataFrame(convs, SCHEMA).repartition(3)).collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("partitions", [1, 7])
def test_random_conversations(spark, partitions):
    """Made-up turns with few different texts; few and many partitions, a hot conversation across several."""
    rng = random.Random(partitions)
    turn = lambda: (rng.choice("ua"), rng.choice(["", "x", "é", "long text"]))
    convs = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for i in rng.sample(range(1000), 300)]
    convs += [(i, [("u", "hot"), ("a", "hot too")]) for i in range(1000, 1150)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        assert trie(spark, convs) == brute(convs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_few_conversations(spark):
    assert trie(spark, [(3, [])]) == {(3, 0): (None, 1, 0, 1, 0, [3])}
    long = [("u", f"turn {k}") for k in range(3000)]
    for convs in ([(1, long), (2, long[:2500])], [(5, [("u", "x")]), (4, [("u", "x")])], [(1, []), (2, [("u", "x")])]):
        assert trie(spark, convs) == brute(convs)
    assert T.prefix_trie(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_table(spark, odd_dir, sf_mid):
    """Rows with null turns, roles and texts, repeated rows and extra columns."""
    for folder in (odd_dir, sf_mid):
        rows = spark.read.parquet(f"{folder}/conversations.parquet").withColumn("ends", F.lit(1))
        convs = defaultdict(list)
        for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
            convs[r.conv_id].append((r.role or "", r.text or ""))
        found = T.prefix_trie(T.ordered_turns(rows, "conv_id")).collect()
        assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == brute(list(convs.items()))
    assert T.node_summary(T.prefix_trie(T.ordered_turns(rows, "conv_id"))).count() == len(found)
