"""Mix document sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import WORD, read_corpus, written

WEIGHTS = (5, 2, 1)  # of the sources in order, repeating
SHARE = 1.5  # words to take, as a share of all words
MAX_COPIES = 2  # times that a document may be taken
STEPS = 100  # Newton steps at most; some ten are usual
STEPS_PER_OCTAVE = 16  # sizes that are summed together lie in one of so many steps between powers of two
CLOSE = 0.001  # distance from the target at which the Newton steps end; rounding does the rest
FREE = 16  # bins whose every choice is tried
BINS = 1024  # hash bins per source and size class that are taken or left whole


def source_targets(totals: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add each source's ``target`` words to ``totals`` (source, source_size).

    Sources take the weights in code-point order, null last. A target is the
    lesser of weight times a common level and ``max_copies`` times the source's
    size. With sources in the order in which they reach their limit, that level
    is the greatest of those at which the first k are full and the rest share
    what is left. The window holds one row per source.
    """
    all_rows = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
    budget = F.sum("source_size").over(all_rows) * share
    full = F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (totals.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * max_copies)
            .withColumn("level", (budget - full) / open_weight)
            .withColumn("target", F.least(F.col("limit").cast("double"),
                                          F.col("weight") * F.max("level").over(all_rows)))
            .select("source", "source_size", "target"))


def document_rate(size: Column, tilt: Column, max_copies: int) -> Column:
    """How often a document of ``size`` words is taken, before rounding; an infinite tilt means as often as allowed."""
    return F.when(size > 0, F.least(F.exp(F.least(tilt * size, F.lit(50.0))), F.lit(float(max_copies)))).otherwise(0.0)


def balanced_tilts(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's ``tilt`` to its target: the solution of the convex dual of entropy balancing.

    Of all rates that bring a source's words to its target, exp(tilt * size) stays
    closest to taking each document once, in relative entropy. Words are first
    summed over the cluster by size, in steps of a few percent. The Newton steps
    of all sources then run side by side on these sums, some hundred for each source.
    """
    step = F.floor(F.log2("size") * STEPS_PER_OCTAVE)
    sums = (sizes.where("size > 0").groupBy("source", step.alias("step"))
            .agg(F.count("*").alias("docs"), F.sum("size").alias("words")))

    def newton(bins: pd.DataFrame) -> pd.DataFrame:
        words, target = bins["words"].to_numpy(float), bins["target"].iloc[0]
        size = words / bins["docs"].to_numpy()
        low, high, tilt = -50.0, 50.0, 0.0
        if target >= max_copies * words.sum() or target <= 0:
            tilt, low, high = (np.inf, 0.0, 0.0) if target > 0 else (-np.inf, 0.0, 0.0)
        for _ in range(STEPS if high > low else 0):
            rate = np.minimum(np.exp(np.minimum(tilt * size, 50)), max_copies)
            miss = target - (words * rate).sum()
            if abs(miss) <= CLOSE * target:
                break
            low, high = (tilt, high) if miss > 0 else (low, tilt)
            slope = (words * size * rate)[rate < max_copies].sum()
            following = tilt + miss / slope if slope > 0 else high
            tilt = following if low < following < high else (low + high) / 2  # a step too far halves the bounds
        return pd.DataFrame({"source": bins["source"].iloc[:1], "tilt": [tilt]})

    of_source = targets.select(F.col("source").alias("of"), "target")
    tilts = (sums.join(of_source, F.col("source").eqNullSafe(F.col("of"))).select("source", "docs", "words", "target")
             .groupBy("source").applyInPandas(newton, "source string, tilt double").withColumnRenamed("source", "of"))
    return targets.join(tilts, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", F.coalesce("tilt", F.lit(0.0)).alias("tilt"))


def _choose_bins(bins: pd.DataFrame) -> pd.DataFrame:
    """The bins of one source that get one more copy, so that its words meet the target.

    Size classes come from large to small. Each takes the words that its rates
    ask for in whole bins, as far as they fit, and passes the rest on. At last
    the best of all choices among FREE bins of different sizes closes the gap.
    A source has at most BINS bins for each power of two.
    """
    bins = bins.sort_values(["size_class", "bin"], ascending=[False, True], ignore_index=True)
    tokens, asked = bins["tokens"].to_numpy(), bins["asked"].to_numpy()
    chosen, left = np.zeros(len(bins), bool), 0.0
    for rows in bins.groupby("size_class", sort=False).indices.values():
        left += asked[rows].sum()
        for row in rows:
            if tokens[row] <= left:
                chosen[row] = True
                left -= tokens[row]
    order = np.argsort(tokens, kind="stable")
    free = np.unique(order[np.linspace(0, len(order) - 1, FREE).astype(int)])
    wanted = bins["extra"].iloc[0] - tokens[np.setdiff1d(np.flatnonzero(chosen), free)].sum()
    sums = np.zeros(1)
    for row in free:
        sums = np.concatenate([sums, sums + tokens[row]])
    chosen[free] = np.abs(sums - wanted).argmin() >> np.arange(len(free)) & 1
    return bins.loc[chosen, ["source", "size_class", "bin"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), source_size, target, rate and copies,
    one row per input row. Every document gets the whole part of its rate;
    documents in chosen hash bins get one copy more. The choice depends
    only on the ids and sizes, so reruns agree. Null texts have size 0 and a
    null source is a source of its own. An empty table gives no rows.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = written(docs.select("doc_id", "source", size.alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    tilts = written(balanced_tilts(sizes, source_targets(totals, weights, share, max_copies), max_copies), "mix-tilts")
    of_source = tilts.withColumnRenamed("source", "of")
    rated = (sizes.join(of_source, F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("rate", document_rate(F.col("size"), F.col("tilt"), max_copies))
             .withColumn("base", F.floor("rate"))
             .withColumn("size_class", F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int"))
             .withColumn("bin", F.pmod(F.xxhash64("doc_id"), F.lit(BINS)).cast("int")))
    base_words = rated.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("base") * F.col("size")).alias("base_words"))
    open_bins = rated.where((F.col("size") > 0) & (F.col("base") < max_copies)).groupBy("source", "size_class", "bin").agg(
        F.sum("size").alias("tokens"), F.sum((F.col("rate") - F.col("base")) * F.col("size")).alias("asked"))
    extra = base_words.select(F.col("source").alias("of"), (F.col("target") - F.col("base_words")).alias("extra"))
    chosen = (open_bins.join(extra, F.col("source").eqNullSafe(F.col("of"))).where("extra >= 1")
              .select("source", "size_class", "bin", "tokens", "asked", "extra")
              .groupBy("source").applyInPandas(_choose_bins, "source string, size_class int, bin int")
              .select(F.col("source").alias("in_source"), F.col("size_class").alias("in_class"),
                      F.col("bin").alias("in_bin")))
    picked = rated.join(chosen, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("size_class") == F.col("in_class"))
                        & (F.col("bin") == F.col("in_bin")) & (F.col("base") < max_copies), "left")
    return picked.select("doc_id", "source", "size", "source_size", "target", "rate",
                         (F.col("base") + F.col("in_bin").isNotNull().cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it, all columns unchanged, whatever their names."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    copies = mix_sources(docs).groupBy("doc_id", "source", "size").agg(F.max("copies").cast("int").alias("copies"))
    packed = docs.select(F.struct("*").alias("doc"), size.alias("doc_size"))
    joined = packed.join(copies, F.col("doc.doc_id").eqNullSafe(F.col("doc_id"))
                         & F.col("doc.source").eqNullSafe(F.col("source")) & (F.col("doc_size") == F.col("size")))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")
