"""Batch jobs over the products topic, each a function of (spark, tables_dir).

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that keep
a result (the count table, the rejects) write it below the session's shared
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import new_run_dir, shared_dir
from tallyframe.functions.encoding import (decode_count_key, decode_count_value,
                                           encode_count_key, encode_count_value)
from tallyframe.operators import products as P
from tallyframe.operators import sketches
from tallyframe.schemas import PRODUCT_COUNT
from tallyframe.session import shared_dir
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table

REPORT_START = "2026-03-01 00:00:00"  # first day of the report history (UTC)
REPORT_END = "2026-03-31 00:00:00"  # last report time of the history (UTC)
AS_OF = "2026-03-15 12:00:00"  # default moment of the point-in-time totals (UTC)
WATERMARK_DELAYS = (60, 600, 3600, 21600)  # seconds that the loss report compares
COUNTS_TOPIC = "product-counts"  # topic that receives the count changelog


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_messages")


def write_count_table(counts: DataFrame, root: str) -> DataFrame:
    """Write (id, count) as the next version of the count table at ``root``; return it."""
    spark = counts.sparkSession
    latest = versioned.latest_version(spark, root)
    version = 1 if latest is None else latest + 1
    versioned.write_version(counts.select("id", "count"), root, version)
    return versioned.read_version(spark, root, version, PRODUCT_COUNT)


def tracked_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per tracked product id over the whole topic, as a new count table version.

    The batch twin of the count stream: decode, keep tracked ids, drop
    redelivered copies, count. One row per tracked id seen.
    """
    counts = P.tracked_counts(_messages(spark, tables_dir))
    return write_count_table(counts, f"{shared_dir(spark)}/tallyframe/product_counts")


def product_report_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report line of every tracked id with its total, ``null`` when never seen."""
    return P.tracked_report(P.tracked_counts(_messages(spark, tables_dir)))


def product_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every periodic report (each 30 s from 5 s after the start) of March 2026."""
    return P.report_history(_messages(spark, tables_dir), REPORT_START, REPORT_END)


def product_changelog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked id's running total at the end of every UTC day it changed."""
    return P.daily_changelog(_messages(spark, tables_dir))


def product_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid tracked message, its id's count after it."""
    return P.running_count(P.tracked_messages(_messages(spark, tables_dir)))


def product_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per product id, for every id: the backfill for newly tracked ids."""
    return P.all_product_counts(_messages(spark, tables_dir))


def product_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per UTC day and tracked id."""
    return P.daily_counts(_messages(spark, tables_dir))


def distinct_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct product ids among valid messages.

    Copies of a message carry the same id, so no deduplication is needed.
    """
    return sketches.approx_distinct(
        P.valid_messages(_messages(spark, tables_dir), dedupe=False, columns=["id"]))


def heavy_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids holding at least 1% of the valid messages that have an id."""
    return sketches.heavy_hitters(P.valid_messages(_messages(spark, tables_dir), columns=["id"]))


def product_counts_sketch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min sketch estimates (error at most N/1000 with 99% confidence) for every id.

    The sketch and the list of ids both read the valid messages, which are
    checkpointed once so that the topic is decoded once.
    """
    shared_dir(spark)  # fails early where checkpoints have no shared folder
    messages = _messages(spark, tables_dir)
    valid = P.valid_messages(messages, columns=["id"], tasks=P.task_count(messages)).checkpoint()
    return sketches.count_min_estimates(valid)


def decode_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded product messages: topic, partition, offset, timestamp, id."""
    return P.valid_messages(_messages(spark, tables_dir))


def quarantine_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable messages with the reason, written beside the decoded rows.

    One pass over the topic writes both outputs: decoded rows and rejects go
    to ``decoded`` and ``rejects`` below one run folder.
    """
    run = new_run_dir(spark, "decode_products")
    out = P.decode_messages(_messages(spark, tables_dir)).select(
        *P.MESSAGE_KEY, "timestamp", "id", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("rejects")).alias("outcome"),
    ).distinct()  # payloads of decoded messages are gone before the shuffle
    out.write.mode("error").partitionBy("outcome").parquet(f"{run}/messages")
    rejects = spark.read.schema(out.schema).parquet(f"{run}/messages").where("outcome = 'rejects'")
    return rejects.select(*P.MESSAGE_KEY, "value", "reason")


def rekey_tracked_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid tracked messages re-keyed by product id with the value ``{"id":"<id>"}``."""
    return P.rekey(P.tracked_messages(_messages(spark, tables_dir)))


def encode_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked totals as product-counts records: UTF-8 id key, 8-byte big-endian count."""
    counts = P.tracked_counts(_messages(spark, tables_dir))
    return counts.select(F.lit(COUNTS_TOPIC).alias("topic"),
                         encode_count_key(F.col("id")).alias("key"),
                         encode_count_value(F.col("count")).alias("value"))


def decode_count_records(records: DataFrame) -> DataFrame:
    """Product-counts records back into (id, count), as a downstream consumer reads them."""
    return records.select(decode_count_key(F.col("key")).alias("id"),
                          decode_count_value(F.col("value")).alias("count"))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered more than once: topic, partition, offset, copies."""
    return P.redelivered(_messages(spark, tables_dir).select(*P.MESSAGE_KEY))


def near_miss_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that miss a tracked id only by padding, zeros, number form or width."""
    return P.near_miss_ids(_messages(spark, tables_dir))


def _watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")


def watchlist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for each distinct id of the watch list, exactly as stored; null when none."""
    watch = _watchlist(spark, tables_dir)
    counts = P.count_by_key(P.tracked_messages(_messages(spark, tables_dir), watch, columns=["id"]))
    return P.lookup_counts(counts, watch)


def product_count_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tracked id's total by event time as of 2026-03-15 12:00 UTC."""
    return P.count_as_of(_messages(spark, tables_dir), AS_OF)


def watermark_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a watermark on the count stream would lose: messages dropped per tracked id and delay."""
    return P.watermark_losses(_messages(spark, tables_dir), WATERMARK_DELAYS)


# Reference SQL (DuckDB) of what the jobs above compute, over views named
# after the input tables; the tests compare each job with its statement.

# Decoded messages, one row per (topic, partition, offset): reason and id.
DECODED_MESSAGES_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM product_messages
), txt AS (
  SELECT *, CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS t FROM msgs
), decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
         WHEN t IS NULL THEN 'not_utf8'
         WHEN NOT json_valid(t) THEN 'not_object'
         WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(t, '$.id') IN ('OBJECT', 'ARRAY') THEN 'bad_id' END AS reason,
    t
  FROM txt
), valid AS (
  SELECT topic, "partition", "offset", "timestamp", json_extract_string(t, '$.id') AS id
  FROM decoded WHERE reason IS NULL
), tracked AS (
  SELECT * FROM valid WHERE id IN ('123', '124', '125')
)
"""

TRACKED_PRODUCT_COUNTS_SQL = DECODED_MESSAGES_SQL + """
SELECT id, count(*)::BIGINT AS count FROM tracked GROUP BY id
"""

PRODUCT_REPORT_LATEST_SQL = DECODED_MESSAGES_SQL + """
, counts AS (SELECT id, count(*)::BIGINT AS count FROM tracked GROUP BY id)
SELECT w.id, c.count, 'Product ID: ' || w.id || ' Count: ' || coalesce(c.count::VARCHAR, 'null') AS line
FROM (VALUES ('123'), ('124'), ('125')) w(id) LEFT JOIN counts c USING (id)
"""

PRODUCT_REPORT_HISTORY_SQL = DECODED_MESSAGES_SQL + """
, times AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:05+00', TIMESTAMPTZ '2026-03-31 00:00:00+00',
                                INTERVAL 30 SECOND)) AS report_at
), reports AS (SELECT id, report_at AS at_time, 0 AS n, 1 AS is_report FROM times, (VALUES ('123'), ('124'), ('125')) w(id)),
events AS (SELECT id, "timestamp" AS at_time, 1 AS n, 0 AS is_report FROM tracked UNION ALL SELECT * FROM reports),
running AS (
  SELECT id, at_time, is_report,
    sum(n) OVER (PARTITION BY id ORDER BY at_time, is_report ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM events
)
SELECT at_time AS report_at, id, CASE WHEN total > 0 THEN total END::BIGINT AS count,
       'Product ID: ' || id || ' Count: ' || coalesce(CASE WHEN total > 0 THEN total::BIGINT::VARCHAR END, 'null') AS line
FROM running WHERE is_report = 1
"""

PRODUCT_CHANGELOG_DAILY_SQL = DECODED_MESSAGES_SQL + """
, daily AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, id, count(*) AS n FROM tracked GROUP BY 1, 2
)
SELECT day, id, sum(n) OVER (PARTITION BY id ORDER BY day)::BIGINT AS count FROM daily
"""

PRODUCT_RUNNING_COUNT_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", "timestamp", id,
  count(*) OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset", topic
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_count
FROM tracked
"""

PRODUCT_COUNTS_ALL_SQL = DECODED_MESSAGES_SQL + """
SELECT id, count(*)::BIGINT AS count FROM valid WHERE id IS NOT NULL GROUP BY id
"""

PRODUCT_COUNTS_DAILY_SQL = DECODED_MESSAGES_SQL + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, id, count(*)::BIGINT AS messages
FROM tracked GROUP BY 1, 2
"""

HEAVY_PRODUCTS_SQL = DECODED_MESSAGES_SQL + """
, counts AS (SELECT id, count(*) AS n FROM valid WHERE id IS NOT NULL GROUP BY id)
SELECT id, n::DOUBLE AS count FROM counts WHERE n >= (SELECT sum(n) FROM counts) / 100.0
"""

DECODE_PRODUCTS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", "timestamp", id FROM valid
"""

QUARANTINE_PRODUCTS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", value, reason FROM decoded WHERE reason IS NOT NULL
"""

REKEY_TRACKED_PRODUCTS_SQL = DECODED_MESSAGES_SQL + """
SELECT topic, "partition", "offset", id AS key, '{"id":"' || id || '"}' AS value FROM tracked
"""

ENCODE_COUNT_RECORDS_SQL = DECODED_MESSAGES_SQL + """
SELECT 'product-counts' AS topic, encode(id) AS key,
       unhex(lpad(printf('%x', count(*)), 16, '0')) AS value
FROM tracked GROUP BY id
"""

REDELIVERY_AUDIT_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies
FROM product_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

WATCHLIST_COUNTS_SQL = DECODED_MESSAGES_SQL + """
, watch AS (SELECT DISTINCT product_id AS id FROM watchlist WHERE product_id IS NOT NULL),
counts AS (SELECT id, count(*)::BIGINT AS count FROM valid WHERE id IN (SELECT id FROM watch) GROUP BY id)
SELECT w.id, c.count FROM watch w LEFT JOIN counts c USING (id)
"""

PRODUCT_COUNT_AS_OF_SQL = DECODED_MESSAGES_SQL + """
, counts AS (
  SELECT id, count(*)::BIGINT AS count FROM tracked
  WHERE "timestamp" <= TIMESTAMPTZ '2026-03-15 12:00:00+00' GROUP BY id
)
SELECT w.id, c.count FROM (VALUES ('123'), ('124'), ('125')) w(id) LEFT JOIN counts c USING (id)
"""

WATERMARK_LOSS_REPORT_SQL = DECODED_MESSAGES_SQL + """
, seen AS (
  SELECT topic, "partition", "offset", max("timestamp") OVER (
    PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS top
  FROM msgs
)
SELECT w.id, d.delay::BIGINT AS delay_seconds, count(t.id)::BIGINT AS messages,
  count(*) FILTER (WHERE epoch_us(s.top) - epoch_us(t."timestamp") > d.delay::BIGINT * 1000000)::BIGINT AS dropped
FROM (VALUES ('123'), ('124'), ('125')) w(id) CROSS JOIN (VALUES (60), (600), (3600), (21600)) d(delay)
LEFT JOIN tracked t ON t.id = w.id
LEFT JOIN seen s ON s.topic = t.topic AND s."partition" = t."partition" AND s."offset" = t."offset"
GROUP BY 1, 2
"""
