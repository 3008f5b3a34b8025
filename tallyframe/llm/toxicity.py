"""Toxicity scores by a convolutional network over hashed word embeddings."""

from __future__ import annotations

import copy
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import id_bucket, map_texts, read_corpus, written
from tallyframe.llm.convnet import ConvNet

BUCKETS = 1 << 18  # of words and stems
WINDOW = 32  # words
PASSAGE = 64  # words that are scored together; the highest score counts, so a long text hides nothing
STEM = 4  # characters; inflected forms share their first ones
PART_ROWS, PART_WORDS = 6000, 4_000_000  # texts and words that one task fits the network on
SLOTS = 1 << 26  # bits of the bitmap of labelled ids
UNIT = 1 << 30  # of weight changes, which are summed as whole numbers
WIDTHS, FILTERS, DIM, STEPS, TABLE_RATE = (1, 2, 3), 8, 8, 250, 0.003
LEAST_TOXIC = 4  # texts that a language needs for a threshold of its own
CACHE = 200_000  # words whose ids a task remembers
CUT = 0.3  # score from which a text counts as toxic
WORDS = re.compile(r"\w+")
# Frequent words that tell languages apart well enough to choose a threshold.
FUNCTION_WORDS = {
    "en": {"the", "of", "and", "to", "is"},
    "de": {"der", "die", "und", "das", "nicht"},
    "fr": {"le", "les", "des", "et", "une"},
    "es": {"el", "los", "las", "una", "por"},
}


class WordIds(dict):
    """Ids of a word and of its stem in one number (the lower and the upper half), remembered for the words of a task."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE:
            self.clear()
        data = word.encode("utf-8", "replace")
        stem = word[:STEM].encode("utf-8", "replace")
        ids = self[word] = 1 + crc32(data) % (BUCKETS - 1) + (1 + crc32(stem, 7) % (BUCKETS - 1) << 32)
        return ids


def guess_language(words: set[str]) -> str:
    return max(FUNCTION_WORDS, key=lambda lang: len(FUNCTION_WORDS[lang] & words))


def _sequence(words: list[str], ids: WordIds) -> np.ndarray:
    return np.fromiter(map(ids.__getitem__, words), "<i8", len(words)).view("<i4").reshape(-1, 2)


def word_reader():
    """A function from texts to the ids of their words and their languages."""
    ids = WordIds()

    def read(texts: list[str]) -> list[list]:
        words = [WORDS.findall(t.lower()) for t in texts]
        return [[_sequence(w, ids).ravel() for w in words], [guess_language(set(w)) for w in words]]

    return read


def sequences_of(column: pa.ListArray) -> list[np.ndarray]:
    pairs = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
    ends = np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False)) // 2
    return np.split(pairs, ends[:-1])


def word_weights(texts: DataFrame) -> pa.Table:
    """For each word id of all ``texts`` (ids, label): its weight in clean and in toxic ones, and its number of texts.

    A text adds the root of a word's occurrences, in thousandths, so that sums are exact in any order.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = np.zeros((2, BUCKETS), np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for sequence, label in zip(sequences_of(batch["ids"]) if len(batch) else [], batch["label"].to_pylist()):
                ids, times = np.unique(sequence, return_counts=True)
                weights[label, ids] += np.rint(1000 * np.sqrt(times)).astype(np.int64)
                seen[ids] += 1
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (found, *weights[:, found], seen[found])],
                                         ["id", "clean", "toxic", "texts"])

    parts = texts.select("ids", "label").mapInArrow(add, "id long, clean long, toxic long, texts long")
    return parts.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts"))).toArrow()


def first_table(weights: pa.Table) -> np.ndarray:
    """Embeddings that begin with how much likelier a word is in toxic texts.

    Ids in fewer than three texts say nothing yet, so they begin near zero.
    """
    counts, texts = np.zeros((2, BUCKETS)), np.zeros(BUCKETS)
    ids = weights["id"].to_numpy()
    counts[:, ids] = np.stack([weights["clean"].to_numpy(), weights["toxic"].to_numpy()]) / 1000
    texts[ids] = weights["texts"].to_numpy()
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 1)
    table = np.random.default_rng(0).normal(0, 0.01, (BUCKETS, DIM))
    table[:, 0] = np.where(texts >= 3, np.log(share[1] / share[0]) / 4, 0)
    return table


def fit_network(texts: DataFrame, rows: int, words: int) -> ConvNet:
    """A network fitted on all ``texts`` (mark, ids, label), of which there are ``rows`` with ``words`` in all.

    The texts are dealt into parts of bounded size. Each part fits the same first
    network on its own texts, every one at least once, and the changes are averaged.
    """
    first = ConvNet(first_table(word_weights(texts)), 2, WIDTHS, FILTERS, WINDOW)
    parts = max(-(-rows // PART_ROWS), -(-words // PART_WORDS), 1)

    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by([("mark", "ascending"), ("label", "ascending")])
        net = copy.deepcopy(first)
        net.fit(sequences_of(part["ids"].combine_chunks()), part["label"].to_numpy(),
                max(STEPS, -(-len(part) // 64)), table_rate=TABLE_RATE)
        change = np.rint((flat_weights(net) - flat_weights(first)) * UNIT).astype(np.int64)
        moved = np.flatnonzero(change)
        return pa.table({"place": moved, "change": change[moved]})

    changes = (texts.select("mark", "ids", "label", F.pmod(F.shiftright("mark", 8), F.lit(parts)).alias("part"))
               .groupBy("part").applyInArrow(fit, "place long, change long")
               .groupBy("place").agg(F.sum("change").alias("change")).toArrow())
    weights = flat_weights(first)
    weights[changes["place"].to_numpy()] += changes["change"].to_numpy() / (UNIT * parts)
    net, ends = copy.deepcopy(first), np.cumsum([first.table.size, first.kernel.size])
    for name, values in zip(("table", "kernel", "dense"), np.split(weights, ends)):
        setattr(net, name, values.reshape(getattr(first, name).shape).astype(np.float32))
    return net


def flat_weights(net: ConvNet) -> np.ndarray:
    return np.concatenate([w.ravel() for w in (net.table, net.kernel, net.dense)]).astype(float)


def worst_passage(net: ConvNet, sequences: list[np.ndarray]) -> np.ndarray:
    """The log odds of each text's most toxic passage."""
    count = np.array([max(1, -(-len(s) // PASSAGE)) for s in sequences])
    passages = [part for s, n in zip(sequences, count) for part in np.array_split(s, n)]
    found = np.concatenate([net.predict(passages[i:i + 4000]) for i in range(0, len(passages), 4000)])
    odds = np.log((found[:, 1] + 1e-12) / (found[:, 0] + 1e-12)).astype(float)
    return np.maximum.reduceat(odds, np.cumsum(count) - count)


def best_threshold(odds: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap at which F1 is greatest, from the numbers of all and of toxic texts at each odds."""
    order = np.argsort(-odds, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + max(toxic.sum(), 1))
    ranked = np.append(odds[order], odds.min() - 1)
    top = np.flatnonzero(f1 >= f1.max() - 1e-9)
    k = top[np.argmax(ranked[top] - ranked[top + 1])]
    return float((ranked[k] + ranked[k + 1]) / 2)


def choose_thresholds(net: ConvNet, texts: DataFrame) -> dict[str, float]:
    """For each language, the log odds that become a score of CUT, from all ``texts`` (ids, lang, label).

    The texts are counted by language and hundredth of log odds, so few numbers leave the cluster.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                step = np.rint(100 * worst_passage(net, sequences_of(part["ids"]))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part["lang"], pa.array(step), part["label"]], ["lang", "step", "label"])

    found = (texts.select("ids", "lang", "label").mapInArrow(judge, "lang string, step long, label int")
             .groupBy("lang", "step").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic")).collect())
    threshold = {}
    for lang in FUNCTION_WORDS:  # with few toxic texts, all languages share a threshold
        own = [r for r in found if r.lang == lang]
        rows = own if sum(r.toxic for r in own) >= LEAST_TOXIC else found
        steps, place = np.unique([r.step for r in rows], return_inverse=True)
        texts_at, toxic_at = (np.bincount(place, [r[c] for r in rows]) for c in ("texts", "toxic"))
        threshold[lang] = best_threshold(steps / 100, texts_at, toxic_at) if toxic_at.any() else 0.0
    return threshold


def toxicity_scorer(net: ConvNet, threshold: dict[str, float]):
    read = word_reader()

    def score(texts: list[str]) -> list[list]:
        ids, langs = read(texts)
        above = worst_passage(net, [i.reshape(-1, 2) for i in ids]) - [threshold[lang] for lang in langs]
        return [(1 / (1 + (1 - CUT) / CUT * np.exp(-above))).tolist()]

    return score


def labelled_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, text and label of the ``docs`` with text that ``known`` (doc_id, label) has a label for.

    Whole texts go through the shuffle of the join, so those without a label are
    dropped before it: every task gets a bitmap of the hashed ids with a label, whose
    size has a bound. The join is exact, and is a shuffle at any size, so that disk
    use follows the input.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(SLOTS))
    place, bit = F.shiftright(slot, 6), F.pmod(slot, F.lit(64)).cast("int")
    taken = known.select(place.alias("_place"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bitmap = taken.groupBy("_place").agg(F.bit_or("_bit").alias("_bits"))
    likely = (docs.where(F.length("text") > 0).select("doc_id", "text")
              .join(F.broadcast(bitmap), (place == F.col("_place")) & (F.getbit("_bits", bit) == 1), "left_semi"))
    return likely.join(known.hint("merge"), "doc_id")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1, toxic from CUT) to the columns of ``docs``, without its text.

    ``labelled`` has doc_id and label (0 or 1). All of them are learned from, with their
    whole texts: three of four fit the network, the others choose the thresholds.
    A text is as toxic as its worst passage. Null and empty texts score as a text
    without words. Without labels of both kinds all scores are 0.
    """
    known = labelled.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
    marked = labelled_texts(docs, known).select(F.xxhash64("doc_id", "text").alias("mark"), "label", "text")
    read = written(map_texts(marked, word_reader(), "ids array<int>, lang string"), "toxicity")
    fitting = F.pmod("mark", F.lit(4)) != 0
    kinds = read.groupBy("label").agg(F.count_if(fitting).alias("rows"), F.sum(
        F.when(fitting, F.size("ids") / 2)).cast("long").alias("words")).collect()
    if len(kinds) < 2:
        return docs.drop("text").withColumn("score", F.lit(0.0))
    net = fit_network(read.where(fitting), sum(k.rows for k in kinds), sum(k.words or 0 for k in kinds))
    return map_texts(docs, toxicity_scorer(net, choose_thresholds(net, read.where(~fitting))), "score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of ids."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = read_corpus(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"),
                            labels.select("doc_id", F.col("toxic").alias("label")))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
