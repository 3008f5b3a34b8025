"""Ordered "last value so far" scans that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(order)`` sends every row of a key to one
task; when one key holds a large share of the rows, that task does the
whole job. ``last_before`` splits each key's rows into ordered buckets:
a window inside each (key, bucket) finds the last value within the bucket,
a small per-bucket aggregate carries the last value of all earlier buckets,
and a join on (key, bucket) combines the two. The last non-null value is an
associative summary, so the result equals the single window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_before(df: DataFrame, key: str, order: str, values: dict[str, Column],
                bucket: Column, inclusive: bool = False) -> DataFrame:
    """Add, per row, the last non-null value of each expression among the
    earlier rows of its key (ordered by the unique column ``order``).

    ``values`` maps output names to expressions over ``df``; ``bucket`` is a
    column that is non-decreasing in ``order`` within a key (for example
    ``order`` divided by a width). With ``inclusive`` the row itself counts.
    """
    end = 0 if inclusive else -1
    rows = df.withColumn("_scan_b", bucket)
    for name, expr in values.items():
        rows = rows.withColumn(f"_scan_v_{name}", expr)
    local = (Window.partitionBy(key, "_scan_b").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, end))
    for name in values:
        rows = rows.withColumn(f"_scan_l_{name}",
                               F.last(f"_scan_v_{name}", ignorenulls=True).over(local))
    per_bucket = rows.groupBy(key, "_scan_b").agg(*[
        F.max_by(F.col(f"_scan_v_{name}"),
                 F.when(F.col(f"_scan_v_{name}").isNotNull(), F.col(order))).alias(f"_scan_e_{name}")
        for name in values
    ])
    earlier = Window.partitionBy(key).orderBy("_scan_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_scan_b", *[
        F.last(f"_scan_e_{name}", ignorenulls=True).over(earlier).alias(f"_scan_c_{name}")
        for name in values
    ])
    out = rows.join(carry, [key, "_scan_b"])
    for name in values:
        out = out.withColumn(name, F.coalesce(F.col(f"_scan_l_{name}"), F.col(f"_scan_c_{name}")))
    helper = [c for c in out.columns if c.startswith("_scan_")]
    return out.drop(*helper)


def running_total(df: DataFrame, keys: list[str], order: str, value: Column, bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up to and including the row.

    Works like ``last_before``, in ordered buckets. Without keys all rows are
    one history, and only the sums of its buckets meet in one task.
    """
    rows = df.withColumn("_scan_b", bucket).withColumn("_scan_v", value)
    local = Window.partitionBy(*keys, "_scan_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_scan_b").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_scan_b").agg(F.sum("_scan_v").alias("_scan_s"))
    carried = sums.select(*keys, "_scan_b", F.coalesce(F.sum("_scan_s").over(earlier), F.lit(0)).alias("_scan_c"))
    return (rows.withColumn("_scan_l", F.sum("_scan_v").over(local)).join(carried, [*keys, "_scan_b"])
            .withColumn(out, (F.col("_scan_l") + F.col("_scan_c")).cast("long"))
            .drop("_scan_b", "_scan_v", "_scan_l", "_scan_c"))
