"""The session feed, the silence watch and the topic archive: any split, restarts, replays and repeated runs give the same rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import streams as ST
from tallyframe.sources.tables import read_table, read_table_stream
from tallyframe.streaming import archive, feeds, session_feed, silences

from oracle import as_multiset, assert_same, duckdb_rows
from test_streams import ONCE, _drop_last_commit

CASES = {"session_feed_stream": (ST.session_feed_stream, ST.SESSION_FEED_STREAM_SQL),
         "silent_client_stream": (ST.silent_client_stream, ST.SILENT_CLIENT_STREAM_SQL),
         "product_topic_archive": (ST.product_topic_archive, ST.PRODUCT_TOPIC_ARCHIVE_SQL)}


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)


def write_in_parts(df, folder, order, parts):
    """One file per stretch of ``order``, with rising modification times; rows of one time may fall apart."""
    rows = df.orderBy(order).collect()
    size = -(-len(rows) // parts)
    for n in range(parts):
        path = os.path.join(folder, f"part-{n:03d}")
        df.sparkSession.createDataFrame(rows[n * size:(n + 1) * size], df.schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_700_000_000 + n * 10,) * 2)


def test_feed_over_restarts_and_replays(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="tallyframe-session-feed-")
    write_in_parts(read_table(spark, odd_dir, "socket_connections"), work, "happened_at", 6)

    def run(paths):
        stream = read_table_stream(spark, os.path.join(work, paths), "socket_connections", max_files_per_trigger=1)
        session_feed.start_session_feed(stream, f"{work}/out", trigger=ONCE).awaitTermination()
        return feeds.read_events(spark, f"{work}/out")

    want = as_multiset(duckdb_rows(odd_dir, ST.SESSION_FEED_STREAM_SQL)[1])
    early = as_multiset(run("part-00[0-2]").collect())
    assert early and not early - want  # nothing was sent that later rows take back
    assert as_multiset(run("part-*").collect()) == want
    _drop_last_commit(f"{work}/out/_checkpoints/feed")
    assert as_multiset(run("part-*").collect()) == want
    lines = spark.read.text(f"{work}/out/feed/*/*/*.txt")
    assert lines.count() == sum(want.values()) and lines.distinct().count() == lines.count()


def test_clock_drives_an_idle_feed(spark):
    """One made-up session that never closes; only the clock goes on."""
    work = tempfile.mkdtemp(prefix="tallyframe-idle-feed-")
    at = lambda s: F.timestamp_seconds(F.lit(1_772_366_400 + s))
    spark.range(1).select(F.lit("a").alias("session_id"), F.lit("open").alias("event"), at(0).alias("happened_at")) \
        .write.parquet(f"{work}/connections")
    spark.range(1).select(at(4.5).alias("tick_at")).write.parquet(f"{work}/clock")
    clock = spark.readStream.schema("tick_at timestamp").parquet(f"{work}/clock")
    stream = read_table_stream(spark, f"{work}/connections", "socket_connections")
    session_feed.start_session_feed(stream, work, clock=clock, trigger=ONCE).awaitTermination()
    assert sorted(r.event_dt for r in feeds.read_events(spark, work).collect()) == [
        f"2026-03-01T12:00:0{k}" for k in range(1, 5)]


@pytest.mark.parametrize("lagging", ["socket_connections", "socket_messages"])
def test_silences_over_restarts_and_replays(spark, odd_dir, lagging):
    """One of the streams arrives in the first run only in part, so it lags behind the other."""
    work = tempfile.mkdtemp(prefix="tallyframe-silences-")
    for name, time in (("socket_connections", "happened_at"), ("socket_messages", "received_at")):
        os.mkdir(f"{work}/{name}")
        write_in_parts(read_table(spark, odd_dir, name), f"{work}/{name}", time, 4)

    def run(paths):
        streams = [read_table_stream(spark, f"{work}/{name}/{paths if name == lagging else 'part-*'}", name,
                                     max_files_per_trigger=1) for name in ("socket_connections", "socket_messages")]
        silences.start_silence_watch(*streams, f"{work}/out", trigger=ONCE).awaitTermination()
        return as_multiset(silences.read_silences(spark, f"{work}/out").collect())

    want = as_multiset(duckdb_rows(odd_dir, ST.SILENT_CLIENT_STREAM_SQL)[1])
    assert run("part-00[01]") != want
    assert run("part-*") == want
    _drop_last_commit(f"{work}/out/_checkpoints/silences")
    assert run("part-*") == want


def test_silence_is_reported_while_it_lasts(spark):
    """One made-up session: silent from second 1 on, until a message at second 9."""
    work = tempfile.mkdtemp(prefix="tallyframe-silence-")
    at = lambda s: F.timestamp_seconds(F.lit(1_772_366_400 + s))

    def add(folder, second, time, **columns):
        spark.range(1).select(*(F.lit(v).alias(k) for k, v in columns.items()), at(second).alias(time)) \
            .write.mode("append").parquet(f"{work}/{folder}")

    def run():
        streams = [read_table_stream(spark, f"{work}/{name}", name) for name in ("socket_connections", "socket_messages")]
        clock = spark.readStream.schema("tick_at timestamp").parquet(f"{work}/clock")
        silences.start_silence_watch(*streams, f"{work}/out", clock=clock, trigger=ONCE).awaitTermination()
        return [(r.silent_from.second, r.silent_to and r.silent_to.second)
                for r in silences.read_silences(spark, f"{work}/out").collect()]

    add("socket_connections", 0, "happened_at", session_id="a", event="open")
    add("socket_messages", 1, "received_at", session_id="a")
    add("clock", 2.5, "tick_at")
    assert run() == []
    add("clock", 5, "tick_at")
    assert run() == [(1, None)]
    add("socket_messages", 9, "received_at", session_id="a")
    assert run() == [(1, 9)]


def test_archive_takes_each_message_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="tallyframe-archive-")
    topic = read_table(spark, odd_dir, "product_messages")
    write_in_parts(topic, work, "timestamp", 3)
    want = as_multiset(duckdb_rows(odd_dir, ST.PRODUCT_TOPIC_ARCHIVE_SQL)[1])

    def run(paths, root):
        stream = read_table_stream(spark, os.path.join(work, paths), "product_messages", max_files_per_trigger=1)
        query = archive.start_topic_archive(stream, f"{work}/out", trigger=ONCE)
        query.awaitTermination()
        return as_multiset(archive.read_archive(spark, f"{work}/out").collect())

    run("part-00[01]", "out")
    assert run("part-*", "out") == want
    _drop_last_commit(f"{work}/out/_checkpoints/archive")
    assert run("part-*", "out") == want
    archive.add_to_archive(topic, f"{work}/out/archive")  # a second job over the same input
    assert as_multiset(archive.read_archive(spark, f"{work}/out").collect()) == want
    days = [d for d in os.listdir(f"{work}/out/archive") if d.startswith("day=")]
    assert len(days) == topic.select(F.date_trunc("day", "timestamp")).distinct().count()
