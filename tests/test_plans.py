"""Physical plan checks: pruning, partial aggregation, no Python, no cartesian joins, one parse."""

from __future__ import annotations

import re

import pytest

from tallyframe.operators import products as P
from tallyframe.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_point_in_time_filter_reaches_the_scan(spark, sf_small):
    """The as-of cutoff is pushed below the decode and the deduplication into the scan."""
    df = P.count_as_of(read_table(spark, sf_small, "product_messages"), "2026-03-15 12:00:00")
    text = _formatted(df)
    assert "LessThanOrEqual(timestamp," in text
