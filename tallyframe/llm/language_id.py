"""Language identification by a convolutional network over bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import id_bucket, labelled_sample, map_texts, read_corpus
from tallyframe.llm.convnet import ConvNet

WINDOW = 256  # bytes
FIT_ROWS, FIT_CHARS = 4000, 20_000  # bound of the labelled sample that the network is fitted on
WIDTHS, FILTERS, DIM, STEPS = (2, 3, 4), 8, 8, 700
UNKNOWN = "und"


def byte_ids(text: str) -> np.ndarray:
    """Bytes of the lower-cased text; id 0, which no text needs, is left for padding."""
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def fit_languages(texts: list[str], langs: list[str]) -> tuple[ConvNet, list[str]]:
    """A network fitted on random windows, some of them short, of the given texts."""
    rng = np.random.default_rng(0)
    names = sorted(set(langs))
    windows, labels = [], []
    for text, lang in zip(texts, langs):
        ids = byte_ids(text)
        for size in (WINDOW, int(rng.integers(8, WINDOW))):
            start = int(rng.integers(0, max(1, len(ids) - size + 1)))
            windows.append(ids[start:start + size])
            labels.append(names.index(lang))
    net = ConvNet(rng.normal(0, 0.5, (256, DIM)), len(names), WIDTHS, FILTERS, WINDOW)
    net.fit(windows, np.array(labels), STEPS)
    return net, names


def language_scorer(net: ConvNet, names: list[str]):
    """A function from whole texts to the likeliest language and its probability.

    The network reads every text whole, in windows of WINDOW bytes.
    """
    def score(texts: list[str]) -> list[list]:
        odds = net.predict([byte_ids(t) for t in texts]).astype(float)
        known = np.array([any(map(str.isalpha, t)) for t in texts])
        return [[names[k] if ok else UNKNOWN for k, ok in zip(odds.argmax(axis=1), known)],
                np.where(known, odds.max(axis=1), 0.0).tolist()]

    return score


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add lang_pred and score to the columns of ``docs``, without its text.

    ``labelled`` has doc_id and label; at most FIT_ROWS of them, with at
    most FIT_CHARS of each text, fit the network. Texts without a letter, null and empty
    ones included, are ``und`` with score 0. So are all texts if nothing is
    labelled. Every window of a text counts, however long the text.
    """
    sample = labelled_sample(docs, labelled, FIT_ROWS, FIT_CHARS).select("doc_id", "text", "label").collect()
    if not sample:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    sample.sort(key=lambda r: (r.doc_id, r.text, r.label))
    net, names = fit_languages([r.text for r in sample], [r.label for r in sample])
    return map_texts(docs, language_scorer(net, names), "lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds of ids."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    labelled = docs.where(~held_out).select("doc_id", F.col("lang").alias("label"))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), labelled)
