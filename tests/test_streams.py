"""Streaming jobs: batch equals stream, restarts resume, replayed micro-batches change nothing."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import products as P
from tallyframe.operators.sessions import session_ticks
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table, read_table_stream
from tallyframe.streaming import counts as C
from tallyframe.streaming import feeds
from tallyframe.streaming import records as RS
from tallyframe.streaming import report

ONCE = {"availableNow": True}


def _split(df, folder, column, parts):
    """Write df as one file per range of ``column``, oldest range first."""
    edges = sorted(r[0] for r in df.select(column).distinct().collect())
    step = max(1, len(edges) // parts)
    bounds = [edges[i] for i in range(0, len(edges), step)][:parts] + [edges[-1] + 1]
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        df.where((F.col(column) >= lo) & (F.col(column) < hi)).coalesce(1) \
            .write.parquet(os.path.join(folder, f"part-{n:03d}"))
    return len(bounds) - 1


def _drop_last_commit(checkpoint):
    """Forget the last committed micro-batch, so that a restart runs it again."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _totals(df):
    return {r.id: r["count"] for r in df.collect()}


def test_count_stream_restarts_and_replays(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="tallyframe-count-stream-")
    topic = read_table(spark, odd_dir, "product_messages")
    src = os.path.join(work, "topic")
    n = _split(topic, src, "partition", 4)
    root = os.path.join(work, "out")

    def run(paths):
        stream = read_table_stream(spark, paths, "product_messages", max_files_per_trigger=1)
        C.start_count_stream(stream, root, trigger=ONCE).await_termination()

    run(os.path.join(src, "part-00[01]"))
    run(os.path.join(src, "part-*"))
    changelog = C.read_changelog(spark, root)
    assert changelog.select("batch_id").distinct().count() == n
    want = _totals(P.tracked_counts(topic))
    assert _totals(C.compact_changelog(changelog)) == want

    _drop_last_commit(os.path.join(root, "_checkpoints", "counts"))
    run(os.path.join(src, "part-*"))
    changelog = C.read_changelog(spark, root)
    assert _totals(C.compact_changelog(changelog)) == want
    assert _totals(C.read_current_counts(spark, os.path.join(root, "_checkpoints", "counts"))) == want
    # Laws of the changelog: totals rise with batch_id, every tracked id seen has a row.
    by_id = {}
    for r in changelog.orderBy("batch_id").collect():
        by_id.setdefault(r.id, []).append(r["count"])
    assert all(a < b for counts in by_id.values() for a, b in zip(counts, counts[1:]))
    assert set(by_id) == set(want)
    # The published records decode to the same totals.
    records = spark.read.parquet(os.path.join(root, "product-counts", "batch-*", "*")) \
        .withColumn("source", F.input_file_name())
    latest = {}
    for r in sorted(records.collect(), key=lambda r: r.source.split("/batch-")[1][:9]):
        latest[bytes(r.key).decode()] = int.from_bytes(bytes(r.value), "big", signed=True)
    assert latest == want
    rejects = C.read_rejects(spark, root)
    assert sorted(rejects.distinct().collect()) == sorted(P.rejected_messages(topic).collect())


def test_counts_are_read_beside_the_running_stream(spark, sf_small):
    """Null before the first commit, then the totals so far; a wrong path is an error."""
    work = tempfile.mkdtemp(prefix="tallyframe-live-counts-")
    topic = read_table(spark, sf_small, "product_messages")
    topic.limit(0).write.parquet(f"{work}/topic")
    messages = read_table_stream(spark, f"{work}/topic", "product_messages")
    stream = C.start_count_stream(messages, f"{work}/out", trigger={"processingTime": "200 milliseconds"}, with_rejects=False)
    try:
        assert C.read_current_counts(spark, stream.checkpoint).count() == 0
        for half in (topic.where("partition < 6"), topic.where("partition >= 6")):
            before = C.read_current_counts(spark, stream.checkpoint)
            seen = _totals(before)
            half.write.mode("append").parquet(f"{work}/topic")
            stream.counts.processAllAvailable()
            now = _totals(C.read_current_counts(spark, stream.checkpoint))
            assert stream.counts.isActive and now == _totals(P.tracked_counts(spark.read.parquet(f"{work}/topic")))
            assert _totals(before) == seen != now  # an earlier read stays as it was
    finally:
        stream.stop()
    with pytest.raises(FileNotFoundError):
        C.read_current_counts(spark, f"{work}/elsewhere")


def test_reports_come_on_time_from_an_idle_topic(spark, sf_small):
    """First after 2 seconds, then every 3; a restarted report keeps to these times."""
    work = tempfile.mkdtemp(prefix="tallyframe-report-")
    read_table(spark, sf_small, "product_messages").limit(0).write.parquet(f"{work}/topic")
    messages = read_table_stream(spark, f"{work}/topic", "product_messages")
    stream = C.start_count_stream(messages, f"{work}/counts", with_rejects=False)
    started = time.time()

    def run(reports):
        query = report.start_report_stream(spark, stream.checkpoint, work, first_delay=2, period=3)
        while report.read_reports(spark, work).count() < 3 * reports and time.time() < started + 60:
            query.awaitTermination(1)
        query.stop()
        return report.read_reports(spark, work).collect()

    run(2)
    rows = run(3)
    stream.stop()
    assert {r.line for r in rows} == {f"Product ID: {i} Count: null" for i in ("123", "124", "125")}
    times = sorted({r.report_at.timestamp() for r in rows})
    assert len(rows) == 3 * len(times) and times[0] >= started + 2
    assert all((t - times[0]) % 3 == 0 for t in times)


def test_snapshot_export_resumes_without_repeats(spark, sf_small):
    work = tempfile.mkdtemp(prefix="tallyframe-export-")
    table = read_table(spark, sf_small, "applications")
    versioned.write_version(table.repartition(6, "id"), os.path.join(work, "records"), 1)
    path = versioned.version_path(spark, os.path.join(work, "records"), 1)
    # Stop the export after its first piece, as if the job were killed.
    first = feeds.start_snapshot_export(spark, path, work, trigger={"processingTime": "1 hour"})
    while not any(p["numInputRows"] > 0 for p in first.recentProgress):
        time.sleep(0.2)
    first.stop()
    partial = spark.read.parquet(os.path.join(work, "export")).count()
    assert 0 < partial < table.count()
    feeds.start_snapshot_export(spark, path, work).awaitTermination()
    exported = spark.read.parquet(os.path.join(work, "export"))
    assert sorted(exported.collect()) == sorted(table.collect())


def test_event_feed_round_trip(spark, sf_small):
    work = tempfile.mkdtemp(prefix="tallyframe-feed-")
    sessions = read_table(spark, sf_small, "socket_sessions")
    session_ticks(sessions).write.parquet(os.path.join(work, "ticks"))
    ticks = spark.readStream.schema("session_id string, tick bigint, tick_at timestamp") \
        .parquet(os.path.join(work, "ticks"))
    feeds.start_event_feed(ticks, work, key_cols=["session_id", "tick"], trigger=ONCE).awaitTermination()
    lines = [r.value for r in spark.read.text(os.path.join(work, "feed", "batch-*", "*")).collect()]
    events = spark.read.parquet(os.path.join(work, "events", "batch-*", "*")).collect()
    assert sorted(lines) == sorted(e.message for e in events)
    assert len({e.event_id for e in events}) == len(events)
    expected = 0
    for s in sessions.collect():
        if s.closed_at is not None and s.closed_at >= s.opened_at:
            expected += int((s.closed_at - s.opened_at).total_seconds())
    assert len(events) == expected


def test_record_stream_writes_only_touched_buckets(spark):
    """Requests for one record rewrite its bucket; the last record of a bucket can be deleted."""
    work = tempfile.mkdtemp(prefix="tallyframe-buckets-")
    base = spark.range(500).select(F.concat(F.lit("r"), "id").alias("id"), F.lit("old").alias("name"))
    requests = [(1, "PUT", "/applications/r7", '{"name":"new"}'), (2, "DELETE", "/applications/application/r8", None)]
    for seq, method, path, body in requests:
        spark.createDataFrame([(seq, None, method, path, body)], "seq long, received_at timestamp, method string, "
                              "path string, body string").coalesce(1).write.parquet(f"{work}/log/part-{seq}")
        log = read_table_stream(spark, f"{work}/log/part-*", "record_commands")
        RS.start_command_stream(log, base, f"{work}/records", buckets=200, trigger=ONCE).awaitTermination()
    files = {v: glob.glob(f"{work}/records/_buckets/version-00000000{v}/*/*/*.parquet") for v in (0, 1, 2)}
    assert len(files[0]) > 150 and len(files[1]) == 1 and len(files[2]) <= 1
    got = {r.id: r.name for r in RS.latest_table(spark, f"{work}/records").collect()}
    assert got == {f"r{i}": "new" if i == 7 else "old" for i in range(500) if i != 8}


def test_message_audit_counts_rows(spark, sf_small):
    work = tempfile.mkdtemp(prefix="tallyframe-audit-")
    broken = spark.range(1).select(F.lit("s"), F.timestamp_seconds(F.lit(1_772_366_400)), F.lit(b"a\xff"))  # made up
    table = read_table(spark, sf_small, "socket_messages").union(broken)
    _split(table.withColumn("day", F.dayofmonth("received_at")), os.path.join(work, "in"), "day", 3)

    def run(paths):
        messages = read_table_stream(spark, os.path.join(work, "in", paths), "socket_messages", max_files_per_trigger=1)
        feeds.start_message_audit(messages, work, trigger=ONCE).awaitTermination()

    run("part-00[01]")
    run("part-*")
    _drop_last_commit(os.path.join(work, "_checkpoints", "audit"))
    run("part-*")
    audit = feeds.read_audit(spark, work)
    counts = feeds.read_audit_counts(spark, work).collect()
    assert sorted(c.batch_id for c in counts) == [0, 1, 2]
    assert sum(c.rows for c in counts) == audit.count() == table.count()
    assert sum(c.replaced for c in counts) == audit.where(F.col("text").contains("\ufffd")).count() > 0


def test_running_count_stream_over_batches(spark, sf_small):
    from tallyframe.streaming import running

    work = tempfile.mkdtemp(prefix="tallyframe-running-")
    topic = read_table(spark, sf_small, "product_messages")
    src = os.path.join(work, "topic")
    _split(topic, src, "offset", 3)
    root = os.path.join(work, "out")

    def run():
        stream = read_table_stream(spark, os.path.join(src, "part-*"), "product_messages",
                                   max_files_per_trigger=1)
        running.start_running_count_stream(stream, root, trigger=ONCE).awaitTermination()

    run()
    _drop_last_commit(os.path.join(root, "_checkpoints", "running"))
    run()
    rows = running.read_running_counts(spark, root).collect()
    tracked = P.tracked_messages(topic).collect()
    assert len(rows) == len(tracked)
    # Per id the totals run 1..n, each message once, and the last equals the batch count.
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r.running_count)
    want = _totals(P.tracked_counts(topic))
    assert {k: sorted(v) for k, v in by_id.items()} == {k: list(range(1, n + 1)) for k, n in want.items()}


def test_count_stream_decoding_once(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="tallyframe-decode-once-")
    topic = read_table(spark, odd_dir, "product_messages")
    src = os.path.join(work, "topic")
    _split(topic, src, "partition", 3)
    root = os.path.join(work, "out")

    def run():
        stream = read_table_stream(spark, os.path.join(src, "part-*"), "product_messages",
                                   max_files_per_trigger=1)
        C.start_count_stream(stream, root, trigger=ONCE, decode_once=True).await_termination()

    run()
    want = _totals(P.tracked_counts(topic))
    assert _totals(C.compact_changelog(C.read_changelog(spark, root))) == want
    _drop_last_commit(os.path.join(root, "_checkpoints", "counts"))
    run()
    assert _totals(C.compact_changelog(C.read_changelog(spark, root))) == want
    assert _totals(C.read_current_counts(spark, os.path.join(root, "_checkpoints", "counts"))) == want
    rejects = C.read_rejects(spark, root)
    assert sorted(rejects.distinct().collect()) == sorted(P.rejected_messages(topic).collect())
