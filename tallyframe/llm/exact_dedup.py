"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import SPACE, read_corpus, written

PREFIX_CHARS = 128  # code points that the second step compares


def text_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: length, prefix hash and digest of its normalised text.

    Runs of ASCII white space count as one space; null counts as empty. The
    digest is part of the result, so the single scan that measures the text
    takes it too, and no text ever enters a shuffle. ``row`` tells repeated
    rows apart; it is only stable once the frame has been written.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE + "+", " ")
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        F.length(text).alias("n_chars"),
        F.xxhash64(F.substring(text, 1, PREFIX_CHARS)).alias("prefix"),
        F.sha2(text.cast("binary"), 256).alias("text_sha256"),
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts; one row per input row.

    Each step passes on only rows that still share their key with another row:
    first the length, then the prefix hash, and last the full hash. Counts are
    combined before each shuffle, so a group may hold any share of the rows.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256. Exactly one row of a group is kept, also if rows repeat. A
    null id loses against any other. An empty table gives no rows.
    """
    keys = written(text_keys(docs, id_col, text_col), "exact-dedup")
    alive = keys
    for key in (["n_chars"], ["n_chars", "prefix"]):
        shared = alive.groupBy(*key).count().where("count > 1").drop("count")
        alive = alive.join(shared, key, "left_semi")
    full = ["n_chars", "prefix", "text_sha256"]
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = (alive.groupBy(*full)
              .agg(F.min(rank).alias("first"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    alone = F.col("first").isNull()
    return keys.join(groups, full, "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged, whatever their names."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACE + "+", " ")
    kept = exact_groups(docs).where("kept").select("doc_id", "text_sha256")
    packed = docs.select(F.struct("*").alias("doc"), F.sha2(text.cast("binary"), 256).alias("sha"))
    found = packed.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("sha") == F.col("text_sha256")),
                        "left_semi").withColumn("id", F.col("doc.doc_id"))
    return found.dropDuplicates(["id", "sha"]).select("doc.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_groups(read_corpus(spark, tables_dir, "documents"))
