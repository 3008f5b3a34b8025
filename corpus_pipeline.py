"""From raw documents to token ids: the stages of the training-corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.common import read_corpus, written
from tallyframe.llm.exact_dedup import drop_exact_copies
from tallyframe.llm.jaccard_join import one_of_each
from tallyframe.llm.mixing import mixed_documents
from tallyframe.llm.quality_classifier import accepted_documents, quality_labels
from tallyframe.llm.sentence_pieces import MODEL, encode_texts


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return accepted_documents(docs, quality_labels(spark, tables_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 80 % of their 5-word shingles in common."""
    return one_of_each(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace each text by its token ids; TOKENIZER_DIR names the tokenizer's folder."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_dedup),
    ("n-gram Jaccard join", near_dedup),
    ("source mix", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written once."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
