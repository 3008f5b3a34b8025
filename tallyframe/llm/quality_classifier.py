"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import id_bucket, labelled_sample, map_texts, read_corpus

FIT_ROWS, FIT_CHARS = 10_000, 20_000  # bound of the labelled sample that the densities are fitted on
SHRINKAGE = 0.2  # towards a covariance without correlations
FLOOR = 0.05  # least variance of a scaled statistic
CUT = 0.3  # score from which a document is accepted
CLASSES = {  # bytes that are counted together
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&<>@^~=_\\/+",
    "bar": b"|", "shout": b"!?", "stop": b".,;:", "line": b"\n",
}
TYPICAL = 20
PROSE = np.array([0.15, 0, 0, 0, 0, 0.2, 0.03])  # of each class for a word of plain prose
BYTE_GROUPS = np.stack([np.isin(np.arange(256), list(group)) for group in CLASSES.values()], axis=1).astype(float)


def statistics(text: str) -> np.ndarray:
    """Transformed counts of the whole text: square roots of shares, ratios of logs.

    TYPICAL words of plain prose are added to each share, so a text of a few
    words is not judged by chance.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words) + TYPICAL
    groups = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_GROUPS
    same = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([
        np.log((len(data) + 7 * TYPICAL) / n),
        np.log(len(set(words)) + TYPICAL) / np.log(n), np.sqrt(same / n),
        *np.sqrt(np.minimum((groups + PROSE * TYPICAL) / n, 10)),
    ])


class Discriminant:
    """One Gaussian for each class, with Cholesky factors made once."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.mean, self.scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        rows = (rows - self.mean) / self.scale
        self.parts = []
        for label in (0, 1):
            own = rows[labels == label]
            covariance = np.cov(own, rowvar=False, bias=True)
            covariance = (1 - SHRINKAGE) * covariance + SHRINKAGE * np.diag(np.diag(covariance))
            factor = np.linalg.cholesky(covariance + FLOOR * np.eye(rows.shape[1]))
            constant = np.log(len(own) / len(rows)) - np.log(np.diag(factor)).sum()
            self.parts.append((own.mean(axis=0), np.linalg.inv(factor), constant))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Of label 1, from the difference of the log densities."""
        rows = (rows - self.mean) / self.scale
        bad, good = (constant - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1)
                     for mean, inverse, constant in self.parts)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, good from CUT) to the columns of ``docs``, without its text.

    ``labelled`` has doc_id and label (0 or 1); at most FIT_ROWS of them, with
    at most FIT_CHARS of each text, fit the densities. Their statistics are taken on
    the executors. Null and empty texts score as a text without words. Without
    two labels of each kind all scores are 1, so nothing is rejected.
    """
    sample = map_texts(labelled_sample(docs, labelled, FIT_ROWS, FIT_CHARS),
                       lambda texts: [[statistics(t).tolist() for t in texts]], "found array<double>").collect()
    sample.sort(key=lambda r: (r.doc_id, r.label, r.found))
    labels = np.array([int(r.label) for r in sample], int)
    if np.bincount(labels, minlength=2)[:2].min() < 2:
        return docs.drop("text").withColumn("score", F.lit(1.0))
    model = Discriminant(np.array([r.found for r in sample]), labels)
    return map_texts(docs, lambda texts: [model.probability(np.array([statistics(t) for t in texts])).tolist()],
                     "score double")


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels that may be learned from: four of five folds of ids."""
    labels = read_corpus(spark, tables_dir, "labels").where(id_bucket(F.col("doc_id"), 5) != 0)
    return labels.select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four of five folds of ids."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"),
                           quality_labels(spark, tables_dir))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))


def accepted_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores CUT or more, all columns unchanged."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    kept = docs.select(*[F.col(c).alias(n) for c, n in zip(docs.columns, names)],
                       F.col("doc_id"), F.col("text"))
    return (score_quality(kept, labelled).where(F.col("score") >= CUT)
            .select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)]))
