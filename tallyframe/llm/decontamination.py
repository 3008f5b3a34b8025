"""Benchmark passages in training texts, found with a positional inverted index."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.llm.common import map_texts, read_corpus, text_pieces, written

WINDOW = 10  # words of a benchmark item that must occur together
SLACK = 2  # places that each word of a proximity match may be off
GAP = 64  # unused positions between two texts of a segment; above any slack
SEGMENT_BYTES = 1 << 22  # text that one segment of the index covers
BLOCK = 1 << 21  # candidate places that are checked at once
PAD = -1  # stands for "no word" in windows of short items

# Words are runs of 0-9, a-z and all bytes above ASCII, once A-Z is in lower case.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def plain_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


def positional_index(docs: DataFrame) -> DataFrame:
    """Postings of every word of every text, by segments of about SEGMENT_BYTES.

    Texts of a segment stand in a row, GAP positions apart. Each of its words
    has one row: segment, term, n (occurrences) and at (their positions,
    ascending). One more row without a term lists the segment's documents and
    their numbers of words. So a segment can be searched without any other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL("segment long, term binary, n long, at array<int>, "
                                f"docs array<struct<doc_id: {id_type}, n_words: bigint>>")
    kinds = [to_arrow_type(field.dataType) for field in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, SEGMENT_BYTES):
                texts = [plain_words(text or "") for text in part["text"].to_pylist()]
                sizes = np.array(list(map(len, texts)))
                known: defaultdict[bytes, int] = defaultdict(count().__next__)
                terms = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int32, sizes.sum())
                places = np.arange(len(terms)) + GAP * np.repeat(np.arange(len(texts)), sizes)
                held = np.bincount(terms, minlength=len(known))
                lists = pa.ListArray.from_arrays(
                    np.concatenate([[0, 0], np.cumsum(held)]).astype(np.int32),
                    places[np.argsort(terms, kind="stable")].astype(np.int32))
                directory = [dict(zip(("doc_id", "n_words"), pair)) for pair in zip(part["doc_id"].to_pylist(), sizes)]
                columns = [np.full(len(held) + 1, part["row"][0].as_py()), [None, *known], np.append(0, held), lists,
                           [directory] + [None] * len(held)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(kind) if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, kinds)],
                    schema.names)

    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(run, schema)


def item_windows(items: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """All windows of ``size`` terms, one per row, and the item of each; a shorter item is one padded window."""
    windows, owners = [np.zeros((0, size), np.int64)], [np.zeros(0, np.int64)]
    for i, terms in enumerate(items):
        if 0 < len(terms) < size:
            terms = np.pad(terms, (0, size - len(terms)), constant_values=PAD)
        if len(terms):
            windows.append(np.lib.stride_tricks.sliding_window_view(terms, size))
            owners.append(np.full(len(windows[-1]), i))
    return np.concatenate(windows), np.concatenate(owners)


def phrase_places(windows: np.ndarray, at: np.ndarray, offsets: np.ndarray, slack: int
                  ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(window, place, exact) of all occurrences, in blocks.

    Term t occurs at ``at[offsets[t]:offsets[t + 1]]``. The list of a window's
    rarest term, less the term's offset in the window, gives the candidates.
    They are then intersected with the lists of the others, rarest first. A
    word may be ``slack`` places off; ``exact`` marks those where none is.
    """
    keys = np.repeat(np.arange(len(offsets) - 1) << 32, np.diff(offsets)) + at
    keys = np.append(keys, np.iinfo(np.int64).max)
    held = np.where(windows == PAD, np.iinfo(np.int64).max, np.diff(offsets)[windows])
    order = np.argsort(held, axis=1, kind="stable")
    terms = np.take_along_axis(windows, order, axis=1)
    rarest = np.take_along_axis(held, order[:, :1], axis=1)[:, 0]
    block = np.cumsum(rarest) // BLOCK
    for start, end in zip(*(np.searchsorted(block, np.unique(block), side) for side in ("left", "right"))):
        window = np.repeat(np.arange(start, end), rarest[start:end])
        within = np.arange(len(window)) - np.repeat(np.cumsum(rarest[start:end]) - rarest[start:end], rarest[start:end])
        place = at[offsets[terms[window, 0]] + within] - order[window, 0]
        exact = np.ones(len(window), bool)
        for k in range(1, windows.shape[1]):
            term = terms[window, k]
            wanted = (term << 32) + place + order[window, k]
            near = keys[np.searchsorted(keys, wanted - slack)] <= wanted + slack
            same = keys[np.searchsorted(keys, wanted)] == wanted if slack else near
            stays, exact = near | (term == PAD), exact & (same | (term == PAD))
            window, place, exact = window[stays], place[stays], exact[stays]
        yield window, place, exact


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """What each text has of the benchmark ``items`` (item_id, text): doc_id, n_words, spans, items, near_items.

    An item occurs where ``size`` consecutive words of it do; an item of fewer
    words must occur whole. ``spans`` are the stretches (start, length, in
    words from 0) of a text that such occurrences cover, ``items`` the ids of
    the items. ``near_items`` are those found if each word may be up to
    ``slack`` places off, exact ones included. Case of A-Z and punctuation don't count.

    Each segment of the index is searched on its own, for those items only
    that have a window whose rarest word occurs in it. One row per input row.
    Null and empty texts have no words, and items without words never occur.
    Repeated items count once. Other columns are left out.
    """
    index = written(positional_index(docs), "positional-index")
    stored = items.select("item_id", "text", F.monotonically_increasing_id().alias("item"))
    stored = written(map_texts(stored, lambda texts: [list(map(plain_words, texts))], "words array<binary>"), "items")
    places = stored.select("item", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "term"))
    counts = (index.join(places.select("term").distinct(), "term", "left_semi")
              .groupBy("term").agg(F.sum("n").alias("n")))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, size - 1)
    rarest = (places.join(counts, "term", "left")
              .withColumn("rarest", F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term")).over(ahead))
              .where((F.col("rarest.n") > 0) & (F.col("place") <= F.greatest(F.lit(0), F.col("n_words") - size)))
              .select("item", "rarest.term").distinct())
    wanted = (index.select("segment", "term").join(rarest, "term").select("segment", "item").distinct()
              .join(stored, "item").select(F.col("segment").alias("searched"), "item_id", "words"))
    postings = (index.join(places.select("term").distinct(), "term", "left_semi")
                .unionByName(index.where("term is null")).select("segment", "term", "n", "at", "docs"))
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = StructType.fromDDL(f"doc_id {id_type}, n_words long, spans array<struct<start: bigint, length: bigint>>, "
                                f"items array<{item_type}>, near_items array<{item_type}>")
    kinds = [to_arrow_type(field.dataType) for field in schema]

    def search(part: pa.Table, asked: pa.Table) -> pa.Table:
        part = part.combine_chunks()
        directory = next(row for row in part["docs"].to_pylist() if row is not None)
        n_words = np.array([d["n_words"] for d in directory])
        begin = np.cumsum(n_words + GAP) - n_words - GAP
        rows = part.filter(part["term"].is_valid())
        offsets = np.append(0, np.cumsum(rows["n"].to_numpy()))
        at = np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in rows["at"].chunks)]).astype(np.int64)
        number = {term: i for i, term in enumerate(rows["term"].to_pylist())}
        absent = len(number)  # a term without places
        windows, owner = item_windows(
            [np.array([number.get(w, absent) for w in words], np.int64) for words in asked["words"].to_pylist()], size)
        covers = np.zeros(int((n_words + GAP).sum()) + 1, np.int64)
        found, ids = [defaultdict(set), defaultdict(set)], asked["item_id"].to_pylist()
        for window, place, exact in phrase_places(windows, at, np.append(offsets, offsets[-1]), slack):
            length = (windows[window] != PAD).sum(axis=1)
            np.add.at(covers, place[exact], 1)
            np.add.at(covers, (place + length)[exact], -1)
            doc = np.searchsorted(begin, np.maximum(place, 0) + slack, "right") - 1
            for which, kept in enumerate((exact, slice(None))):
                for d, i in np.unique(np.stack([doc[kept], owner[window[kept]]]), axis=1).T.tolist():
                    found[which][d].add(ids[i])
        hit = np.flatnonzero(np.diff(np.cumsum(covers) > 0, prepend=False, append=False))
        spans: defaultdict[int, list] = defaultdict(list)
        for start, end in zip(hit[::2].tolist(), hit[1::2].tolist()):
            doc = int(np.searchsorted(begin, start, "right")) - 1
            spans[doc].append((start - int(begin[doc]), end - start))
        every = range(len(directory))
        columns = [[d["doc_id"] for d in directory], n_words, [spans[d] for d in every],
                   *([list(of_doc[d]) for d in every] for of_doc in found)]
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], schema.names)

    return postings.groupBy("segment").cogroup(wanted.groupBy("searched")).applyInArrow(search, schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_items(*(read_corpus(spark, tables_dir, name) for name in ("documents", "benchmark")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))
