"""Benchmark passages in texts against a search of every window in every text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import decontamination as D

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def brute(docs, items, size=10):
    """(doc_id, n_words, words inside occurrences, item ids) of each text."""
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if ids := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        yield doc_id, len(words), frozenset(hit), frozenset(found)


def found_rows(found):
    for r in found.collect():
        hit = [range(s.start, s.start + s.length) for s in r.spans]
        assert sum(map(len, hit)) == len(set().union(*hit)) and set(r["items"]) <= set(r.near_items)
        yield r.doc_id, r.n_words, frozenset().union(*hit), frozenset(r["items"])


def key(row):
    return str(row[:2]), sorted(row[2])


def test_tables(spark, sf_mid):
    docs, items = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "benchmark"))
    want = list(brute(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()))
    assert any(row[3] for row in want)
    assert sorted(found_rows(D.find_items(docs, items)), key=key) == sorted(want, key=key)
    got = {r.doc_id: r for r in D.contaminated_documents(spark, sf_mid).collect()}
    for doc_id, n_words, hit, found in want:
        ids = ",".join(sorted(map(str, found)))
        assert tuple(got[doc_id])[1:6] == (n_words, len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))


def test_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    """Made-up items: short, repeated, null and empty ones, and one that overlaps itself; many small segments."""
    monkeypatch.setattr(D, "SEGMENT_BYTES", 50)
    items = spark.createDataFrame(
        [(1, "Five, six!"), (1, "five six"), (2, "long " * 12), (3, None), (4, " .. "), (None, "SHARED line"),
         (5, "é WORD"), (6, "three four five six seven eight nine ten eleven twelve thirteen"), (7, "not there")],
        "item_id long, text string").withColumn("doc_id", F.lit("x"))
    rows = [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    want = list(brute(rows, items.select("item_id", "text").collect()))
    assert sorted(found_rows(D.find_items(odd_docs, items)), key=key) == sorted(want, key=key)
    assert D.find_items(no_docs, items).isEmpty()
    assert all(not r.spans for r in D.find_items(odd_docs, items.limit(0)).collect())


def test_random_phrases():
    """Few different words, so that windows of all kinds occur often; proximity against its definition."""
    rng = np.random.default_rng(3)
    tokens = rng.integers(0, 4, 3000)
    order = np.argsort(tokens, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(np.bincount(tokens, minlength=4)), [len(tokens)]])
    windows, _ = D.item_windows([rng.integers(0, 4, n) for n in (3, 5, 9)], 5)
    for slack in (0, 1):
        got = {(w, p, e) for block in D.phrase_places(windows, order, offsets, slack)
               for w, p, e in zip(*(a.tolist() for a in block))}
        exact = {(w, p) for w in range(len(windows)) for p in range(len(tokens))
                 if all(t == D.PAD or (p + k < len(tokens) and tokens[p + k] == t) for k, t in enumerate(windows[w]))}
        assert {(w, p) for w, p, e in got if e} == exact
        for w, p, _ in got:
            assert all(t == D.PAD or t in tokens[max(0, p + k - slack):p + k + slack + 1] for k, t in enumerate(windows[w]))
    assert any(not e for _, _, e in got)


def test_changed_passage_is_near(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda my"
    docs = spark.createDataFrame([(1, "intro " + passage.replace("zeta", "zeta so")), (2, "beta alpha"), (3, passage)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in D.find_items(docs, items).collect()}
    assert got == {1: ([], ["a"]), 2: ([], []), 3: (["a"], ["a"])}
