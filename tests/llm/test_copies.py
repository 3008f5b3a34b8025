"""Exact copies, repeated lines and near copies against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyframe.llm import exact_dedup, jaccard_join, line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def last_null(i):
    return (i is None, i or 0)


def test_exact_groups(spark, odd_docs, sf_mid):
    for docs in (odd_docs, spark.read.parquet(f"{sf_mid}/documents.parquet")):
        groups = defaultdict(list)
        rows = docs.select("doc_id", "text").collect()
        for r in rows:
            groups[re.sub(r"[\x20\x09-\x0d]+", " ", r.text or "")].append(r.doc_id)
        want = Counter((i, min(ids, key=last_null), len(ids), hashlib.sha256(t.encode()).hexdigest())
                       for t, ids in groups.items() for i in ids)
        got = exact_dedup.exact_groups(docs).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups)
        kept = exact_dedup.drop_exact_copies(docs)
        assert kept.columns == docs.columns and kept.count() == len(groups)


def test_repeated_lines(spark, odd_docs, sf_mid):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for docs in (odd_docs, spark.read.parquet(f"{sf_mid}/documents.parquet")):
        rows = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
        first = {}
        for i, text in rows:
            for line in text.split("\n"):
                first[key(line)] = min(first.get(key(line), (True, 1)), last_null(i))
        want = Counter()
        for i, text in rows:
            lines = text.split("\n")
            left = [x for x in lines if len(key(x)) < 10 or first[key(x)] == last_null(i)]
            want[i, len(lines), len(lines) - len(left), "\n".join(left)] += 1
        assert Counter(map(tuple, line_dedup.dedup_lines(docs).collect())) == want


def brute_components(rows, width, percent):
    sets, parent = [], {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        sets.append((i, {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()))
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = defaultdict(list)
    for a, (i, own) in enumerate(sets):
        for b, both in Counter(b for s in own for b in seen[s]).items():
            if 100 * both >= percent * len(own | sets[b][1]):
                x, y = sorted((root(i), root(sets[b][0])))
                parent[y] = x
        for s in own:
            seen[s].append(a)
    return Counter((i, len(s), root(i)) for i, s in sets)


def test_near_copies(spark, odd_docs, sf_mid):
    for docs in (odd_docs.where("doc_id is not null and doc_id != 5"), spark.read.parquet(f"{sf_mid}/documents.parquet")):
        rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
        for width, percent in ((4, 85), (5, 80)):
            got = jaccard_join.near_duplicates(docs, width, percent).collect()
            assert Counter(map(tuple, got)) == brute_components(rows, width, percent)
    assert jaccard_join.near_duplicates(odd_docs, 4, 85).count() == odd_docs.count()


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]  # 90 of 110 shingles of 5 words in common, 92 of 110 of 4 words
    changed = [f"x{k}" if 40 <= k < 46 else w for k, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.near_dedup(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("percent", [85, 80])
def test_linked_sets_share_signatures_and_blocks_find_all_links(percent):
    rng, sets = np.random.default_rng(0), []
    for size in (7, 20, 60, 300):
        for _ in range(5):
            base = rng.integers(0, 2 ** 60, size).astype(np.uint64)
            for _ in range(8):
                changed = base.copy()
                at = rng.choice(size, rng.integers(0, size // 8 + 1), replace=False)
                changed[at] = rng.integers(0, 2 ** 60, len(at))
                sets.append(np.unique(changed))
    keys, nodes = [jaccard_join.signatures(s, percent) for s in sets], np.arange(len(sets))
    parents = {True: list(nodes), False: list(nodes)}

    def join(parent, a, b):
        x, y = sorted((parent[a], parent[b]))
        parent[:] = [x if p == y else p for p in parent]

    for a in nodes:
        for b in nodes[:a]:
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                join(parents[True], a, b)
                least = jaccard_join.SHARED if min(len(sets[a]), len(sets[b])) >= jaccard_join.SMALL * 1.7 else 1
                assert both == len(sets[a]) == len(sets[b]) or len(np.intersect1d(keys[a], keys[b])) >= least
    for a, b in zip(*jaccard_join.block_links(nodes, sets, percent)):
        join(parents[False], a, b)
    assert parents[True] == parents[False]


def test_empty_tables(no_docs):
    assert exact_dedup.exact_groups(no_docs).isEmpty()
    assert line_dedup.dedup_lines(no_docs).isEmpty()
    assert jaccard_join.near_duplicates(no_docs, 4, 85).isEmpty()
    assert exact_dedup.drop_exact_copies(no_docs).where(F.lit(True)).isEmpty()
