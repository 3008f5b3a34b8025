"""Approximate and bounded-memory summaries of product ids.

* distinct ids: HyperLogLog++ (``approx_count_distinct``), one partial sketch
  per task merged into one row, no shuffle of the ids themselves.
* heavy hitters: the frequent-items algorithm of Karp, Shenker and
  Papadimitriou (``DataFrame.stat.freqItems``) finds a candidate set of at
  most ``1 / support`` ids in bounded memory; the candidates are then counted
  exactly with a broadcast semi join, whose size that bound proves.
* count-min sketch: a ``depth x width`` table of counters built with one
  aggregation; its size depends only on the error parameters, so it is
  broadcast to estimate the count of every id.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# The least support that Spark's frequent-items summary accepts.
MIN_SUPPORT = 1e-4


def approx_distinct(df: DataFrame, col: str = "id", rsd: float = 0.01) -> DataFrame:
    """One row: ``distinct_ids``, an estimate of the distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("distinct_ids"))


def heavy_hitters(df: DataFrame, col: str = "id", fraction: float = 0.01,
                  slack: float = 0.9) -> DataFrame:
    """Values holding at least ``fraction`` of the non-null rows, with their counts.

    Candidates come from the frequent-items summary at support
    ``slack * fraction``, which contains every value above that support.
    One aggregation then counts each candidate exactly and all other rows
    together (one group), which gives the total; the candidate list is
    broadcast, its size bounded by ``1 / support``. ``df`` should be
    deduplicated already.
    """
    rows = df.where(F.col(col).isNotNull()).select(col)
    support = slack * fraction
    if support < MIN_SUPPORT:
        raise ValueError(f"fraction must be at least {MIN_SUPPORT / slack}; count exactly below it")
    candidates = (rows.stat.freqItems([col], support)
                  .select(F.explode(F.col(f"{col}_freqItems")).alias(col))
                  .withColumn("_candidate", F.lit(True)))
    marked = rows.join(F.broadcast(candidates), col, "left")
    groups = marked.groupBy(F.when(F.col("_candidate"), F.col(col)).alias(col)).agg(
        F.count(F.lit(1)).alias("count"))
    # At most 1 / support + 1 groups, so one partition for the total is fine.
    total = F.sum("count").over(Window.partitionBy())
    return (groups.withColumn("_total", total)
            .where(F.col(col).isNotNull() & (F.col("count") >= F.lit(fraction) * F.col("_total")))
            .select(col, F.col("count").cast("double").alias("count")))


def _cms_shape(epsilon: float, confidence: float) -> tuple[int, int]:
    width = math.ceil(math.e / epsilon)
    depth = math.ceil(math.log(1.0 / (1.0 - confidence)))
    return depth, width


def _cms_cells(col: str, depth: int, width: int):
    """Column of the counters of a value, one in each of ``depth`` rows, by double hashing."""
    h1 = F.pmod(F.xxhash64(F.col(col)), F.lit(width))  # reduced first, so sums cannot overflow
    h2 = F.pmod(F.hash(F.col(col)).cast("long"), F.lit(width))
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda r: r.cast("long") * width + F.pmod(h1 + r.cast("long") * h2, F.lit(width)),
    )


def count_min_estimates(df: DataFrame, col: str = "id", epsilon: float = 0.001,
                        confidence: float = 0.99) -> DataFrame:
    """Estimated rows of every distinct non-null value of ``col``: ``col``, estimate.

    An estimate is never below the true count and, with probability at least
    ``confidence``, at most the true count plus ``epsilon`` times the total.
    """
    depth, width = _cms_shape(epsilon, confidence)
    rows = df.where(F.col(col).isNotNull()).select(col)
    filled = (rows.select(F.explode(_cms_cells(col, depth, width)).alias("cell"))
              .groupBy("cell").agg(F.count(F.lit(1)).alias("n")))
    # One array of depth * width counters, whatever the input size.
    counters = (df.sparkSession.range(depth * width).withColumnRenamed("id", "cell").join(filled, "cell", "left")
                .agg(F.sort_array(F.collect_list(F.struct("cell", F.coalesce("n", F.lit(0)).alias("n"))))["n"].alias("n")))
    cells = _cms_cells(col, depth, width)
    return (rows.distinct().withColumns({"_cells": cells, "_counters": counters.scalar()})
            .select(col, F.array_min(F.transform("_cells", lambda c: F.get("_counters", c.cast("int")))).alias("estimate")))
