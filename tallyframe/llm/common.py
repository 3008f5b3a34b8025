"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyframe.session import new_run_dir

SPACE = r"[\x20\x09-\x0D]"  # the six ASCII white-space characters
SPACE_CHARS = " \t\n\x0b\f\r"  # the same, as plain text
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and every branch that reads them sees the same rows.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters unchanged."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def words_of(text: Column) -> Column:
    """The words of ``text`` (runs of anything but ASCII white space); none for null."""
    split = F.split(F.coalesce(text, F.lit("")), SPACE + "+")
    return F.filter(split, lambda w: w != "")


def id_bucket(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of the id's text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def text_pieces(batch: pa.RecordBatch, piece_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``piece_bytes`` of its column ``text``; no text is cut."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // piece_bytes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_texts(docs: DataFrame, score: Callable[[list[str]], list], added: str,
              piece_bytes: int = 1 << 21) -> DataFrame:
    """Replace the column ``text`` of ``docs`` by the columns that ``score`` makes of it.

    ``score`` gets a list of whole texts ('' for null) and returns one list per
    column named in ``added``, a schema such as ``"score double"``. Arrow
    batches are cut into pieces of about ``piece_bytes`` of text, so memory
    follows the longest text and not the batch. A column of ``docs`` that has the
    name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    taken = {"text", *(name.lower() for name in new.names)}
    rest = [c for c in docs.columns if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in rest] + list(new))
    names, kinds = schema.names, [to_arrow_type(field.dataType) for field in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_pieces(batch, piece_bytes):
                columns = score([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([part[c] for c in rest] + [
                    pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return docs.select(*rest, "text").mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, max_chars: int) -> DataFrame:
    """``docs`` joined with at most ``rows`` rows of ``labels`` (doc_id, label), picked by hash of the id.

    Only models are fitted on it. The picked ids are few enough to broadcast.
    Of a text over ``max_chars`` it has a stretch of that length from a place
    chosen by hash, which bounds what a model is given.
    """
    picked = (labels.where("doc_id is not null and label is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - max_chars, F.lit(0)) + 1).cast("int") + 1
    return (docs.where(F.length("text") > 0).join(F.broadcast(picked), "doc_id")
            .select("doc_id", F.substring("text", start, F.lit(max_chars)).alias("text"), "label"))
