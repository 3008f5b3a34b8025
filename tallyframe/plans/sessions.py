"""Batch jobs over socket sessions and their inbound messages, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import sessions as S
from tallyframe.sources.tables import read_table


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "socket_messages")


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "socket_sessions")


def stamp_message_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbound message stamped with an event id and its local time, encoded as JSON."""
    msgs = _messages(spark, tables_dir).select("session_id", "received_at")
    return S.stamp_events(msgs, "received_at")


def session_message_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-session volume, time range, undecodable frames and whether the session is known."""
    return S.session_summary(_messages(spark, tables_dir), _sessions(spark, tables_dir))


def inbound_payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound frames and bytes by payload kind."""
    return S.payload_profile(_messages(spark, tables_dir))


def orphan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbound frames of unknown sessions or outside their session's open time."""
    return S.orphans(_messages(spark, tables_dir), _sessions(spark, tables_dir))


def event_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outbound feed every recorded session received, one event per second."""
    return S.event_feed(_sessions(spark, tables_dir))


def open_session_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of open sessions after every connect and disconnect: the feed's load, in events per second."""
    return S.open_session_load(read_table(spark, tables_dir, "socket_connections"))


# Reference SQL (DuckDB) of what the jobs above compute, over views named
# after the input tables; the tests compare each job with its statement.

# Each inbound frame with its kind.
PAYLOAD_KINDS_SQL = """
WITH frames AS (
  SELECT *, CASE WHEN octet_length(payload) > 0 THEN try(decode(payload)) END AS t FROM socket_messages
), kinds AS (
  SELECT *, CASE WHEN octet_length(payload) = 0 THEN 'empty'
                 WHEN t IS NULL THEN 'invalid_utf8'
                 WHEN NOT json_valid(t) THEN 'text'
                 WHEN json_type(t) = 'OBJECT' THEN 'json_object'
                 ELSE 'json_other' END AS kind
  FROM frames
)
"""

INBOUND_PAYLOAD_PROFILE_SQL = PAYLOAD_KINDS_SQL + """
SELECT kind, count(*)::BIGINT AS messages, sum(octet_length(payload))::BIGINT AS bytes
FROM kinds GROUP BY kind
"""

SESSION_MESSAGE_SUMMARY_SQL = PAYLOAD_KINDS_SQL + """
SELECT k.session_id, count(*)::BIGINT AS messages, min(received_at) AS first_at, max(received_at) AS last_at,
  count(*) FILTER (WHERE kind <> 'json_object')::BIGINT AS not_json,
  bool_or(s.session_id IS NOT NULL) AS known
FROM kinds k LEFT JOIN (SELECT DISTINCT session_id FROM socket_sessions) s ON s.session_id = k.session_id
GROUP BY k.session_id
"""

ORPHAN_MESSAGES_SQL = """
SELECT m.session_id, m.received_at, m.payload,
  CASE WHEN s.session_id IS NULL THEN 'unknown_session' ELSE 'outside_session' END AS reason
FROM socket_messages m LEFT JOIN socket_sessions s ON s.session_id = m.session_id
WHERE s.session_id IS NULL OR m.received_at < s.opened_at
   OR (s.closed_at IS NOT NULL AND m.received_at > s.closed_at)
"""

OPEN_SESSION_LOAD_SQL = """
WITH s AS (
  SELECT min(happened_at) FILTER (WHERE event = 'open') AS opened_at,
         min(happened_at) FILTER (WHERE event = 'close') AS closed_at
  FROM socket_connections GROUP BY session_id
  HAVING opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)
), changes AS (
  SELECT opened_at AS changed_at, 1 AS opened, 0 AS closed FROM s
  UNION ALL SELECT closed_at, 0, 1 FROM s WHERE closed_at IS NOT NULL
), per_time AS (
  SELECT changed_at, sum(opened)::BIGINT AS opened, sum(closed)::BIGINT AS closed FROM changes GROUP BY 1
)
SELECT *, sum(opened - closed) OVER (ORDER BY changed_at)::BIGINT AS open_sessions FROM per_time
"""
