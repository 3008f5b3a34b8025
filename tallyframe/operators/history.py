"""What became of records over time: their versions, why requests missed them, and undoing bad requests.

All start from the outcomes of a replayed request log (``records.apply_commands``).
A change is a request that stored, renamed or removed a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators import records as R
from tallyframe.operators.scans import last_before, running_total

CHANGES = (R.CREATE, R.UPDATE, R.DELETE)


def _bucket(width: int):
    return F.floor(F.col("at") / F.lit(width))


def version_history(records: DataFrame, outcomes: DataFrame, width: int = R.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every version of every record: id, version, name, from_seq, to_seq.

    A stored record is version 1 without ``from_seq``; each create and each
    rename that succeeds writes the next, also with an unchanged name, and also
    after a delete. ``to_seq`` is the request that next replaced, renamed or
    removed the record. Requests of one id are numbered in buckets of ``width``
    seqs, so an id with very many requests stays parallel. Records without
    changes skip the ordering.
    """
    changes = outcomes.where(F.col("op").isin(*CHANGES) & (F.col("status") == 200)).select("id", "seq", "op", "name")
    changed = changes.select("id").distinct()
    stored = records.select("id", F.lit(None).cast("long").alias("seq"), F.lit("stored").alias("op"), "name")
    rows = (changes.unionByName(stored.join(changed, "id", "left_semi"))
            .withColumn("at", F.coalesce("seq", F.lit(-1))))
    numbered = running_total(rows, ["id"], "at", (F.col("op") != R.DELETE).cast("int"), _bucket(width), "version")
    backwards = numbered.withColumn("at", -F.col("at"))
    ended = last_before(backwards, "id", "at", {"to_seq": F.col("seq")}, _bucket(width))
    untouched = stored.join(changed, "id", "left_anti").select(
        "id", F.lit(1).cast("long").alias("version"), "name", F.col("seq").alias("from_seq"),
        F.lit(None).cast("long").alias("to_seq"))
    return ended.where(F.col("op") != R.DELETE).select(
        "id", "version", "name", F.col("seq").alias("from_seq"), "to_seq").unionByName(untouched)


def explain_missing(outcomes: DataFrame, width: int = R.DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Why each request that found no record (404) did so: seq, op, id, cause, cause_seq.

    ``deleted``: the latest request before it that removed the record. Else
    ``early``: the first one after it that creates the record. Else ``unknown``.
    """
    missed = (F.col("status") == 404) & F.col("op").isin(R.GET, *CHANGES)
    wanted = outcomes.where(missed & F.col("id").isNotNull())
    rows = (outcomes.where(missed | ((F.col("status") == 200) & F.col("op").isin(R.CREATE, R.DELETE)))
            .join(wanted.select("id").distinct(), "id", "left_semi")
            .select("seq", "op", "id", "status", F.col("seq").alias("at")))
    removal, creation = (F.when((F.col("op") == op) & (F.col("status") == 200), F.col("seq")) for op in (R.DELETE, R.CREATE))
    found = last_before(rows, "id", "at", {"removed": removal}, _bucket(width))
    found = last_before(found.withColumn("at", -F.col("at")), "id", "at", {"created": creation}, _bucket(width))
    cause = (F.when(F.col("removed").isNotNull(), F.lit("deleted"))
             .when(F.col("created").isNotNull(), F.lit("early")).otherwise(F.lit("unknown")))
    return found.where(missed).select("seq", "op", "id", cause.alias("cause"),
                                      F.coalesce("removed", "created").alias("cause_seq"))


def repairs(current: DataFrame, restored: DataFrame) -> DataFrame:
    """What turns the ``current`` records into the ``restored`` ones: id, repair, current_name, restored_name."""
    return R.diff(current, restored).select(
        "id", F.col("change").alias("repair"), F.col("old_name").alias("current_name"),
        F.col("new_name").alias("restored_name"))
