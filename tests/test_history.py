"""Record history, rollbacks and watermark losses with tiny buckets; count streams handed over to more ids."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from tallyframe.operators import products as P
from tallyframe.plans import history as PH
from tallyframe.plans import products as PP
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table, read_table_stream
from tallyframe.streaming import counts as C

from oracle import as_multiset, duckdb_rows
from record_model import replay
from test_streams import ONCE


def test_watermark_losses_with_tiny_blocks(spark, odd_dir):
    messages = read_table(spark, odd_dir, "product_messages").orderBy(F.rand(1))
    got = P.watermark_losses(messages, PP.WATERMARK_DELAYS, width=5)
    assert as_multiset(got.collect()) == as_multiset(duckdb_rows(odd_dir, PP.WATERMARK_LOSS_REPORT_SQL)[1])
    assert [r.messages for r in P.watermark_losses(messages.limit(0), [60], ["123"]).collect()] == [0]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_rollback_equals_replay_without_the_day(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    stored = {r.id: r.name for r in read_table(spark, tables_dir, "applications").collect()}
    log = {tuple(r) for r in read_table(spark, tables_dir, "record_commands").collect()}
    tables = [replay(stored, [(seq, m, p, b) for seq, at, m, p, b in log if keep or at.date() != PH.BAD_DAY])[1]
              for keep in (True, False)]
    kinds = {(True, False): "delete", (False, True): "insert", (True, True): "update"}
    want = {(i, kinds[i in tables[0], i in tables[1]], tables[0].get(i), tables[1].get(i))
            for i in tables[0].keys() | tables[1].keys()
            if (i in tables[0], tables[0].get(i)) != (i in tables[1], tables[1].get(i))}
    assert want and {tuple(r) for r in PH.roll_back_requests(spark, tables_dir).collect()} == want


def test_handover_counts_each_message_once(spark):
    """Made-up messages; one is delivered again after the switch, and the backfill runs twice."""
    work = tempfile.mkdtemp(prefix="tallyframe-handover-")

    def arrive(*rows):
        made = [(None, f'{{"id":"{i}"}}'.encode(), "products", 0, offset, dt.datetime(2024, 1, 1), 0) for offset, i in rows]
        spark.createDataFrame(made, read_table_stream(spark, work, "product_messages").schema) \
            .coalesce(1).write.mode("append").parquet(f"{work}/topic")

    def count(ids):
        stream = read_table_stream(spark, f"{work}/topic", "product_messages")
        C.start_count_stream(stream, work, ids=ids, trigger=ONCE, with_rejects=False).await_termination()
        return {r.id: (r.backfilled, r.streamed, r["count"]) for r in C.read_totals(spark, work).collect()}

    arrive((0, "old"), (1, "new"), (2, "old"), (3, "new"), (4, "else"))
    assert count(["old"]) == {"old": (0, 2, 2)}
    earlier = spark.read.parquet(f"{work}/topic")
    C.backfill_counts(earlier, ["new", "unseen"], work)
    arrive((3, "new"), (2, "old"), (5, "new"), (6, "unseen"), (7, "old"))
    want = {"old": (0, 3, 3), "new": (2, 1, 3), "unseen": (0, 1, 1)}
    assert count(["old", "new", "unseen"]) == want
    C.backfill_counts(spark.read.parquet(f"{work}/topic"), ["new", "unseen"], work)
    assert count(["old", "new", "unseen"]) == want
    assert versioned.committed_versions(spark, f"{work}/backfill") == [1]
