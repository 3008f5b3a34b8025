"""Socket session operators: inbound message audit, profile and quarantine, and the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.encoding import iso_local_time, json_object, uuid_text
from tallyframe.functions.json import lenient_utf8_text
from tallyframe.functions.payloads import with_payload_kind
from tallyframe.operators.scans import running_total

EVENT_NAMESPACE = "event"  # namespace of the deterministic event ids


def audit_text(messages: DataFrame) -> DataFrame:
    """Inbound frames decoded as text, unparsed: session_id, received_at, text.

    Ill-formed UTF-8 is replaced by U+FFFD per maximal subpart; valid text,
    JSON or not, is unchanged.
    """
    return messages.select("session_id", "received_at",
                           lenient_utf8_text(F.col("payload")).alias("text"))


def payload_profile(messages: DataFrame) -> DataFrame:
    """Frames and bytes per payload kind (empty, invalid_utf8, json_object, json_other, text)."""
    kinds = with_payload_kind(messages.select("payload"), "payload")
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("messages"),
                                     F.sum(F.octet_length("payload")).cast("long").alias("bytes"))


def session_summary(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session id seen in messages: volume, time range, frames that are not one
    JSON object, and whether the session is known.

    The messages are aggregated first (partial aggregation before the
    shuffle), then the per-session result is joined to the session ids.
    """
    kinds = with_payload_kind(messages.select("session_id", "received_at", "payload"), "payload")
    per = kinds.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count(F.when(F.col("kind") != "json_object", F.lit(1))).alias("not_json"),
    )
    known = sessions.select("session_id", F.lit(True).alias("_known")).dropDuplicates(["session_id"])
    return per.join(known, "session_id", "left").select(
        "session_id", "messages", "first_at", "last_at", "not_json",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"))


def orphans(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Frames of an unknown session, or outside their session's open time, with the reason."""
    s = sessions.select("session_id", "opened_at", "closed_at", F.lit(True).alias("_known"))
    joined = messages.join(s, "session_id", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_session"))
              .when((F.col("received_at") < F.col("opened_at"))
                    | (F.col("closed_at").isNotNull() & (F.col("received_at") > F.col("closed_at"))),
                    F.lit("outside_session")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("session_id", "received_at", "payload", "reason"))


def stamp_events(rows: DataFrame, time_col: str, key_cols: list[str] | None = None,
                 namespace: str = EVENT_NAMESPACE) -> DataFrame:
    """Add event_id, event_dt and message (the JSON event) to each driving row.

    With ``key_cols`` (a unique key of the rows), ``event_id`` is a UUID
    derived from ``namespace`` and the key, so a replay stamps the same ids.
    Without one (rows may repeat exactly), it is a random UUID per row, which
    Spark seeds per partition so that a retried task stamps the same ids.
    ``event_dt`` is the UTC wall clock of ``time_col`` in ISO form.
    """
    if key_cols:
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols])
        event_id = uuid_text(namespace, key)
    else:
        event_id = F.expr("uuid()")
    return (rows.withColumn("event_id", event_id)
            .withColumn("event_dt", iso_local_time(F.col(time_col)))
            .withColumn("message", json_object(F.col("event_id").alias("eventId"),
                                               F.col("event_dt").alias("eventDt"))))


TICKS_PER_CHUNK = 3600  # ticks generated together; longer sessions are split into chunks
TICKS_PER_TASK = 1 << 18


def session_ticks(sessions: DataFrame) -> DataFrame:
    """One row per second of each closed, well-ordered session: session_id, tick, tick_at.

    Tick k = 1, 2, ... falls at opened_at + k seconds while at or before
    closed_at. A session is first split into chunks of ``TICKS_PER_CHUNK``
    ticks, which are spread over tasks by a small shuffle of the chunk rows,
    so a very long session neither builds one huge array nor lands on one task.
    The number of tasks follows the number of ticks, since the chunk rows are
    too small for Spark to see how much comes of them.
    """
    ok = sessions.where(F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at")))
    n = F.floor((F.unix_micros("closed_at") - F.unix_micros("opened_at")) / F.lit(1_000_000)).cast("long")
    chunks = ok.where(n >= 1).select(
        "session_id", "opened_at", n.alias("_n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(TICKS_PER_CHUNK)).cast("long")))
        .alias("_chunk"))
    total = ok.agg(F.sum(n)).first()[0] or 0
    chunks = chunks.repartition(total // TICKS_PER_TASK + 1, "session_id", "_chunk")
    first = F.col("_chunk") * F.lit(TICKS_PER_CHUNK) + 1
    last = F.least(F.col("_n"), first + F.lit(TICKS_PER_CHUNK - 1))
    ticks = chunks.select("session_id", "opened_at", F.explode(F.sequence(first, last)).alias("tick"))
    return ticks.select("session_id", "tick",
                        F.timestamp_micros(F.unix_micros("opened_at") + F.col("tick") * F.lit(1_000_000))
                        .alias("tick_at"))


def open_session_load(connections: DataFrame) -> DataFrame:
    """Open sessions over time: changed_at, opened, closed, open_sessions (right after it), one row per change.

    A session opens at its earliest open and closes at its earliest close; one
    without an open, or with a close at or before it, is left out. The running
    sum is taken per day and carried over, so only days meet in one task.
    """
    first = lambda event: F.min(F.when(F.col("event") == event, F.col("happened_at")))
    spans = (connections.groupBy("session_id").agg(first("open").alias("opened_at"), first("close").alias("closed_at"))
             .where(F.col("opened_at").isNotNull() & (F.col("closed_at").isNull() | (F.col("closed_at") > F.col("opened_at")))))
    change = F.explode(F.array(*(F.struct(F.col(c).alias("changed_at"), F.lit(n).alias("by")) for c, n in (
        ("opened_at", 1), ("closed_at", -1)))))
    changes = (spans.select(change.alias("c")).select("c.*").where(F.col("changed_at").isNotNull())
               .groupBy("changed_at").agg(F.count_if(F.col("by") > 0).alias("opened"), F.count_if(F.col("by") < 0).alias("closed")))
    return running_total(changes, [], "changed_at", F.col("opened") - F.col("closed"),
                         F.floor(F.unix_micros("changed_at") / F.lit(86_400_000_000)), "open_sessions")


def event_feed(sessions: DataFrame) -> DataFrame:
    """The outbound feed of every session: session_id, tick, event_id, event_dt, message."""
    stamped = stamp_events(session_ticks(sessions), "tick_at", ["session_id", "tick"])
    return stamped.select("session_id", "tick", "event_id", "event_dt", "message")
