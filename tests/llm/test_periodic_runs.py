"""Periodic runs against a brute-force search on small alphabets, where runs of all kinds abound."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tallyframe.llm import periodic_runs as P


def brute_runs(words):
    """(start, length, period) by comparing every lag, smallest period first."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((s, n, p) for (s, n), p in found.items())


def brute_rest(words):
    dropped = {i for s, n, p in brute_runs(words) for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_texts(rng, n):
    """Random words with periodic stretches of all periods, some of them touching or nested."""
    for _ in range(n):
        words = []
        for _ in range(rng.integers(1, 6)):
            letters = rng.integers(1, 5)
            unit = rng.integers(0, letters, rng.integers(1, 70)).tolist()
            words += (unit * 8)[:rng.integers(0, 6 * len(unit) + 2)] + rng.integers(0, 3, rng.integers(0, 9)).tolist()
        yield [f"w{k}" for k in words]


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_brute_force(seed):
    texts = list(random_texts(np.random.default_rng(seed), 60))
    runs, rest = P.runs_and_rest([" ".join(words) for words in texts])
    for words, found, left in zip(texts, runs, rest):
        assert found == brute_runs(words)
        assert left == brute_rest(words)


def test_long_periods():
    rng = np.random.default_rng(9)
    for period in (500, 1733, 4000):
        unit = [f"w{k}" for k in rng.integers(0, 50, period)]
        words = ["a"] + unit * 4 + unit[:7] + ["b"]
        assert P.runs_and_rest([" ".join(words)])[0] == [[(1, 4 * period + 7, period)]]


def test_odd_rows(spark, odd_docs, no_docs):
    """Null, empty and blank texts have no runs; repeated rows stay; a text of one word 50,000 times is one run."""
    rows = P.periodic_runs(odd_docs).collect()
    texts = [r.text for r in odd_docs.select("text").collect()]
    assert len(rows) == len(texts) and set(rows[0].asDict()) == {"doc_id", "runs", "collapsed"}
    for row, text in zip(rows, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) < 1000:
            assert [tuple(r) for r in row.runs] == brute_runs(words) and row.collapsed == brute_rest(words)
        else:
            assert [tuple(r) for r in row.runs] == [(16, 50_000, 1)]
    assert P.run_summary(P.periodic_runs(no_docs)).isEmpty()


def test_summary(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 8 + "d"), (2, "no run")], "doc_id long, text string")
    one, two = P.run_summary(P.periodic_runs(docs)).orderBy("doc_id").collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 2, 1, 8, 2, 4000, digest("1,8,2\n9,8,1\n"), digest("x a b c d"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest("no run"))
