"""Repeated lines across documents, dropped by per-document bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import SPACE_CHARS, lower_ascii, read_corpus

MIN_CHARS = 10  # shorter lines always stay
SLICES = 16  # parts that the occurrences of one line are first split into
HEADS = -1  # the slice of each slice's first document in the second pass
WORD_BITS = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    return lower_ascii(F.btrim(line, F.lit(SPACE_CHARS)))


def _not_first(lines: DataFrame) -> Column:
    """True where a smaller document holds the same line in the same slice."""
    run = Window.partitionBy("h", "h2", "slice").orderBy(F.col("doc_id").asc_nulls_last())
    return F.rank().over(run) > 1


def repeated_lines(lines: DataFrame) -> DataFrame:
    """The (doc_id, version, pos) of ``lines`` whose key a smaller doc_id also holds.

    Line hashes are range-partitioned and sorted by document, so the first
    document of a run is known as the run streams by. The occurrences of one
    line are first split by document into slices. In the second pass only the
    first document of each slice meets the others; lines already decided stay
    with their slice. So no partition gathers all copies of a common line.
    """
    keyed = lines.select(
        "doc_id", "version", "pos",
        F.xxhash64("key").alias("h"), F.hash("key").alias("h2"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int").alias("slice"))
    first_pass = keyed.repartitionByRange("h", "slice").withColumn("later", _not_first(keyed))
    between = first_pass.withColumn(
        "slice", F.when(F.col("later"), F.col("slice")).otherwise(HEADS))
    second_pass = between.repartitionByRange("h", "slice").withColumn(
        "later", F.col("later") | (_not_first(between) & (F.col("slice") == HEADS)))
    return second_pass.where("later").select("doc_id", "version", "pos")


def drop_bitmaps(positions: DataFrame) -> DataFrame:
    """One row per document that loses lines: ``bits`` maps pos div 64 to a 64-bit mask."""
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    return (positions
            .groupBy("doc_id", "version", F.expr(f"int(pos div {WORD_BITS})").alias("word"))
            .agg(F.bit_or(bit).alias("mask"))
            .groupBy("doc_id", "version")
            .agg(F.map_from_entries(F.collect_list(F.struct("word", "mask"))).alias("bits")))


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop each line of ``min_chars`` or more that a document with a smaller id also has.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z. The smallest document keeps all its occurrences. Returns
    doc_id, n_lines, n_dropped and text (the lines left, joined by newlines),
    one row per input row. A null or empty text is one empty line. Null ids
    count as one document after all others; rows that repeat an id count as
    parts of one document. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    lines = (texts.select("doc_id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .withColumn("key", line_key(F.col("line")))
             .where(F.length("key") >= min_chars))
    bitmaps = drop_bitmaps(repeated_lines(lines)).select(
        F.col("doc_id").alias("id"), F.col("version").alias("v"), "bits")
    found = texts.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("v")), "left")
    split = F.split("text", "\n")
    masks = F.map_values("bits")
    stays = F.filter(split, lambda line, i: F.coalesce(F.getbit(
        F.col("bits")[(i / WORD_BITS).cast("int")], i % WORD_BITS), F.lit(0)) == 0)
    return found.select(
        "doc_id", F.size(split).cast("long").alias("n_lines"),
        F.when(F.col("bits").isNull(), F.lit(0)).otherwise(
            F.aggregate(masks, F.lit(0), lambda n, m: n + F.bit_count(m))).cast("long").alias("n_dropped"),
        F.when(F.col("bits").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every document."""
    left = dedup_lines(read_corpus(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
