"""Approximate summaries against exact counts of the same messages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyframe.operators import products as P
from tallyframe.operators import sketches
from tallyframe.sources.tables import read_table


def _exact(spark, tables_dir):
    valid = P.valid_messages(read_table(spark, tables_dir, "product_messages"))
    rows = valid.where(F.col("id").isNotNull()).select("id").collect()
    return valid, Counter(r.id for r in rows)


def test_distinct_estimate_within_five_percent(spark, sf_mid):
    valid, exact = _exact(spark, sf_mid)
    est = sketches.approx_distinct(valid).first().distinct_ids
    assert abs(est - len(exact)) <= 0.05 * len(exact)


def test_heavy_hitters_are_exact(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        valid, exact = _exact(spark, folder)
        total = sum(exact.values())
        got = {r.id: r["count"] for r in sketches.heavy_hitters(valid).collect()}
        want = {k: float(v) for k, v in exact.items() if v >= total / 100}
        assert got == want


def test_count_min_bounds(spark, sf_mid):
    valid, exact = _exact(spark, sf_mid)
    total = sum(exact.values())
    got = {r.id: r.estimate for r in sketches.count_min_estimates(valid).collect()}
    assert set(got) == set(exact)
    assert all(got[k] >= v for k, v in exact.items())
    within = sum(1 for k, v in exact.items() if got[k] <= v + total / 1000)
    assert within >= 0.99 * len(exact)


def test_count_min_on_built_rows(spark):
    """A skewed column: one value holds a third of the rows (made up for the test)."""
    rows = [("hot",)] * 3000 + [(f"k{i % 500}",) for i in range(6000)] + [(None,)] * 10
    df = spark.createDataFrame(rows, "id string")
    got = {r.id: r.estimate for r in sketches.count_min_estimates(df, epsilon=0.01).collect()}
    exact = Counter(r[0] for r in rows if r[0] is not None)
    assert set(got) == set(exact)
    assert all(got[k] >= v for k, v in exact.items())
    assert got["hot"] <= 3000 + 0.01 * 9000
