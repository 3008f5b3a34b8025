"""Streaming jobs run to completion over the tables of a folder, each a function of (spark, tables_dir).

Each job reads its input table as a file stream from the earliest data,
runs with the ``availableNow`` trigger until everything present has been
processed, and returns what its sink holds. The same ``start_*`` functions
run the jobs live with a processing-time trigger, or on Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.products import lookup_counts
from tallyframe.plans.products import (DECODED_MESSAGES_SQL, PRODUCT_RUNNING_COUNT_SQL,
                                       TRACKED_PRODUCT_COUNTS_SQL)
from tallyframe.plans.records import LIST_RECORDS_SQL, RECORDS_AFTER_COMMANDS_SQL
from tallyframe.session import new_run_dir
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table, read_table_stream
from tallyframe.streaming import archive
from tallyframe.streaming import counts as C
from tallyframe.streaming import feeds
from tallyframe.streaming import records as RS
from tallyframe.streaming import report
from tallyframe.streaming import running
from tallyframe.streaming import session_feed
from tallyframe.streaming import silences

ONCE = {"availableNow": True}


def table_glob(tables_dir: str, name: str) -> str:
    """A glob that matches exactly one table file, usable as a file-stream path."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def _topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_stream(spark, table_glob(tables_dir, "product_messages"), "product_messages")


def run_count_stream(spark: SparkSession, tables_dir: str, ids=None, with_rejects: bool = True,
                     decode_once: bool = False) -> C.CountStream:
    root = new_run_dir(spark, "product_count_stream")
    kwargs = {} if ids is None else {"ids": ids}
    stream = C.start_count_stream(_topic_stream(spark, tables_dir), root, trigger=ONCE,
                                  with_rejects=with_rejects, decode_once=decode_once, **kwargs)
    stream.await_termination()
    return stream


def product_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole count stream over the topic; returns the totals it published (latest per id).

    The topic is decoded once into a decoded table (its rows with a reason
    are the rejects output), and the counts stream from that table.
    """
    stream = run_count_stream(spark, tables_dir, decode_once=True)
    return C.compact_changelog(C.read_changelog(spark, stream.root))


def product_changelog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog the count stream wrote: batch_id, id, new total."""
    stream = run_count_stream(spark, tables_dir, with_rejects=False)
    return C.read_changelog(spark, stream.root)


def watchlist_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count stream for the ids of the watch list, read as a static table beside the stream."""
    watch = read_table(spark, tables_dir, "watchlist")
    stream = run_count_stream(spark, tables_dir, ids=watch, with_rejects=False)
    return C.compact_changelog(C.read_changelog(spark, stream.root))


def product_count_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point reads of the count state for each distinct watch-list id, while the stream runs (null when not stored)."""
    root = new_run_dir(spark, "product_count_lookup")
    stream = C.start_count_stream(_topic_stream(spark, tables_dir), root, with_rejects=False)
    try:
        stream.counts.processAllAvailable()
        found = lookup_counts(C.read_current_counts(spark, stream.checkpoint), read_table(spark, tables_dir, "watchlist"))
        versioned.write_once(found, f"{root}/lookups", "watchlist")
    finally:
        stream.stop()
    return versioned.read_committed(spark, f"{root}/lookups", found.schema)


def product_report_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live report beside the running count stream, up to its second report.

    The first comes 5 seconds after the start, the second 30 seconds later.
    Returns every report line written: report_at, id, count, line.
    """
    root = new_run_dir(spark, "product_report_stream")
    stream = C.start_count_stream(_topic_stream(spark, tables_dir), f"{root}/counts", with_rejects=False)
    clock = report.start_report_stream(spark, stream.checkpoint, root)
    try:
        while report.read_reports(spark, root).select("report_at").distinct().count() < 2:
            clock.awaitTermination(1)  # passes on the error if the report has failed
    finally:
        clock.stop()
        stream.stop()
    return report.read_reports(spark, root)


def product_running_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every total of the changelog, computed on the stream: each message's id count after it."""
    root = new_run_dir(spark, "product_running_count_stream")
    running.start_running_count_stream(_topic_stream(spark, tables_dir), root, trigger=ONCE) \
        .awaitTermination()
    return running.read_running_counts(spark, root)


def apply_command_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log replayed as a stream into table versions; returns the last version."""
    root = new_run_dir(spark, "apply_command_stream")
    base = read_table(spark, tables_dir, "applications")
    requests = read_table_stream(spark, table_glob(tables_dir, "record_commands"), "record_commands")
    RS.start_command_stream(requests, base, f"{root}/records", trigger=ONCE).awaitTermination()
    return RS.latest_table(spark, f"{root}/records")


def records_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pin the stored table as a version, then export it piece by piece; returns the export."""
    root = new_run_dir(spark, "records_snapshot_export")
    table = read_table(spark, tables_dir, "applications")
    versioned.write_version(table, f"{root}/records", 1)
    feeds.start_snapshot_export(spark, versioned.version_path(spark, f"{root}/records", 1), root) \
        .awaitTermination()
    return spark.read.schema("id string, name string").parquet(f"{root}/export")


def audit_inbound_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound frames appended to the audit table as text; returns the table."""
    root = new_run_dir(spark, "audit_inbound_messages")
    messages = read_table_stream(spark, table_glob(tables_dir, "socket_messages"), "socket_messages")
    feeds.start_message_audit(messages, root, trigger=ONCE).awaitTermination()
    return feeds.read_audit(spark, root)


def session_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per second for each open session, until it closes; returns the events sent."""
    root = new_run_dir(spark, "session_feed_stream")
    connections = read_table_stream(spark, table_glob(tables_dir, "socket_connections"), "socket_connections")
    session_feed.start_session_feed(connections, root, trigger=ONCE).awaitTermination()
    return feeds.read_events(spark, root)


def silent_client_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of over 1.5 seconds in which a client with an open session sent no message."""
    root = new_run_dir(spark, "silent_client_stream")
    connections, messages = (read_table_stream(spark, table_glob(tables_dir, name), name)
                             for name in ("socket_connections", "socket_messages"))
    silences.start_silence_watch(connections, messages, root, trigger=ONCE).awaitTermination()
    return silences.read_silences(spark, root)


def product_topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole topic landed in a table by day, each message once; returns the table."""
    root = new_run_dir(spark, "product_topic_archive")
    archive.start_topic_archive(_topic_stream(spark, tables_dir), root, trigger=ONCE).awaitTermination()
    return archive.read_archive(spark, root)


# Reference SQL (DuckDB) of the final results of the streams above, over
# views named after the input tables; the tests compare each job with it.

PRODUCT_COUNT_STREAM_SQL = TRACKED_PRODUCT_COUNTS_SQL

WATCHLIST_COUNT_STREAM_SQL = DECODED_MESSAGES_SQL + """
SELECT id, count(*)::BIGINT AS count FROM valid
WHERE id IN (SELECT product_id FROM watchlist) GROUP BY id
"""

PRODUCT_COUNT_LOOKUP_SQL = DECODED_MESSAGES_SQL + """
, counts AS (SELECT id, count(*)::BIGINT AS count FROM tracked GROUP BY id)
SELECT w.id, c.count
FROM (SELECT DISTINCT product_id AS id FROM watchlist WHERE product_id IS NOT NULL) w
LEFT JOIN counts c USING (id)
"""

APPLY_COMMAND_STREAM_SQL = RECORDS_AFTER_COMMANDS_SQL

# On one micro-batch (the whole table) the stream's totals equal the batch ones.
PRODUCT_RUNNING_COUNT_STREAM_SQL = PRODUCT_RUNNING_COUNT_SQL

RECORDS_SNAPSHOT_EXPORT_SQL = LIST_RECORDS_SQL

PRODUCT_TOPIC_ARCHIVE_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", "timestampType",
       CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM product_messages
"""

# Ticks of every opened session up to its close, or to the last connect or disconnect known.
SESSION_FEED_STREAM_SQL = r"""
WITH s AS (
  SELECT session_id, epoch_us(min(happened_at) FILTER (WHERE event = 'open')) AS opened,
         coalesce(epoch_us(min(happened_at) FILTER (WHERE event = 'close')),
                  (SELECT epoch_us(max(happened_at)) FROM socket_connections)) AS closed
  FROM socket_connections GROUP BY session_id
), ticks AS (
  SELECT session_id, opened, unnest(generate_series(1, (closed - opened) // 1000000)) AS tick
  FROM s WHERE opened IS NOT NULL AND closed >= opened
), stamped AS (
  SELECT session_id, tick, sha256('event:' || session_id || '|' || tick) AS h,
    strftime(make_timestamp(opened + tick * 1000000), '%Y-%m-%dT%H:%M:%S.%g') AS full_dt
  FROM ticks
), formatted AS (
  SELECT session_id, tick,
    concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), '8' || substr(h, 14, 3),
              lower(printf('%x', (CAST(('0x' || substr(h, 17, 1)) AS INTEGER) & 3) | 8)) || substr(h, 18, 3),
              substr(h, 21, 12)) AS event_id,
    regexp_replace(regexp_replace(full_dt, '\.000$', ''), '(T\d\d:\d\d):00$', '\1') AS event_dt
  FROM stamped
)
SELECT session_id, tick, event_id, event_dt,
  '{"eventId":"' || event_id || '","eventDt":"' || event_dt || '"}' AS message
FROM formatted
"""

# From the open or a message to the next message, the close, or the last time known.
SILENT_CLIENT_STREAM_SQL = """
WITH s AS (
  SELECT session_id, min(happened_at) FILTER (WHERE event = 'open') AS opened,
         min(happened_at) FILTER (WHERE event = 'close') AS closed
  FROM socket_connections GROUP BY session_id
), final AS (
  SELECT greatest((SELECT max(happened_at) FROM socket_connections),
                  (SELECT max(received_at) FROM socket_messages)) AS at
), points AS (
  SELECT session_id, opened AS at FROM s WHERE opened IS NOT NULL
  UNION
  SELECT session_id, received_at FROM s JOIN socket_messages USING (session_id)
  WHERE received_at >= opened AND (closed IS NULL OR received_at <= closed)
), stretches AS (
  SELECT session_id, p.at AS silent_from,
         coalesce(lead(p.at) OVER (PARTITION BY session_id ORDER BY p.at), closed) AS silent_to
  FROM points p JOIN s USING (session_id)
)
SELECT session_id, silent_from, silent_to FROM stretches, final
WHERE epoch_us(coalesce(silent_to, final.at)) - epoch_us(silent_from) > 1500000
"""
