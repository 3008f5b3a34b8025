"""Weak supervision of document quality: rules vote, and their accuracies are estimated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import let, read_corpus, words_of, written

WINDOW = 8  # words
SYMBOLS = r"[#*$%&|<>]"
ROUNDS = 50  # of expectation-maximisation
PRIOR_ACCURACY = 0.9  # of a rule, before any votes are seen
PRIOR_WEIGHT = 0.05  # the prior counts as this share of all documents


def covered_words(windows: Column, width: int = WINDOW) -> Column:
    """Number of words inside windows that occur twice or more in ``windows``.

    ``windows`` has the hash of the window at each position. Sorted with their
    positions, equal hashes are neighbours.
    """
    def repeated(pairs: Column) -> Column:
        same = lambda e, i: ((i > 0) & (F.get(pairs, i - 1)["h"] == e["h"])) | F.coalesce(
            F.get(pairs, i + 1)["h"] == e["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, same), lambda e: e["at"]))

    def span(at: Column) -> Column:
        reach = F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(reach, F.lit(0), lambda n, x: n + x)

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(let(pairs, repeated), span))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, computed row by row without a shuffle."""
    def window_hashes(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= WINDOW, F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1))
        return F.coalesce(F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW))),
                          F.array().cast("array<bigint>"))

    def of_words(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            let(let(hashes, window_hashes), covered_words).cast("long").alias("n_repeat_words"))

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0)
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return docs.select(
        "doc_id", let(words_of(F.col("text")), of_words).alias("w"),
        (F.size(F.split(text, SYMBOLS)) - 1).cast("long").alias("n_symbols"),
        (F.size(F.split(text, "[A-Z]")) - 1).cast("long").alias("n_capitals"),
        dup_lines.cast("long").alias("n_dup_lines"), F.size(lines).cast("long").alias("n_lines"),
    ).select("doc_id", "w.*", "n_symbols", "n_capitals", "n_dup_lines", "n_lines")


def rule_votes() -> dict[str, Column]:
    """Each rule says 1 (good), -1 (bad) or 0 (abstains)."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    def bad_above(value: Column, limit: float, good_below: float = -1.0) -> Column:
        return F.when(value > limit, -1).when(value < good_below, 1).otherwise(0)

    length = share("word_chars", "n_words")
    return {
        "symbols": bad_above(share("n_symbols", "n_words"), 0.1),
        "capitals": bad_above(share("n_capitals", "word_chars"), 0.3),
        "duplicate_lines": bad_above(share("n_dup_lines", "n_lines"), 0.5),
        "repeated_words": bad_above(share("n_repeat_words", "n_words"), 0.3),
        "vocabulary": F.when(F.col("n_words") < 50, 0).otherwise(
            bad_above(1 - share("n_distinct", "n_words"), 0.9)),
        "word_length": F.when((length < 2) | (length > 15), -1).when((length > 3) & (length < 9), 1).otherwise(0),
    }


def rule_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> list[float]:
    """Expectation-maximisation over counts of vote patterns.

    A pattern is the tuple of all votes, so there are at most 3 ** rules of
    them, whatever the number of documents. Both classes start equally likely;
    a document on which all rules abstain tells nothing.
    """
    total = sum(n for _, n in patterns) or 1
    accuracy = [PRIOR_ACCURACY] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(ROUNDS):
        right, cast = [PRIOR_ACCURACY * PRIOR_WEIGHT * total] * len(accuracy), [PRIOR_WEIGHT * total] * len(accuracy)
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))))
            for j, vote in enumerate(votes):
                if vote:
                    right[j] += n * (good if vote > 0 else 1 - good)
                    cast[j] += n
        accuracy = [min(0.99, max(0.55, r / c)) for r, c in zip(right, cast)]
    return accuracy


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, votes and the posterior probability that a document is good.

    Returns doc_id, the counts of ``text_statistics``, the rules' votes and
    ``p_good``, one row per input row. A null or empty text has no words; its
    counts are 0 and all rules abstain but that on word length. An empty table gives no rows.
    """
    rules = rule_votes()
    voted = written(text_statistics(docs).select("*", *[v.alias(f"votes_{k}") for k, v in rules.items()]),
                    "quality-votes")
    names = [f"votes_{k}" for k in rules]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    accuracy = rule_accuracies(sorted(patterns)) or [PRIOR_ACCURACY] * len(names)
    log_odds = sum(F.col(name) * F.lit(math.log(a / (1 - a))) for name, a in zip(names, accuracy))
    return voted.withColumn("p_good", 1 / (1 + F.exp(-log_odds)))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass two fixed limits and the vote of the rules."""
    judged = judge_quality(read_corpus(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")
