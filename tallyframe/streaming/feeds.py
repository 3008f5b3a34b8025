"""Streaming edges of the socket flow and the record export.

* ``start_event_feed``: stamp and encode each row of a driving stream (by
  default Spark's ``rate`` source, one row per second) and publish each JSON
  event as one line of a checkpointed text sink.
* ``start_message_audit``: append every inbound frame, decoded as text and
  unparsed, to an audit table, and each micro-batch's row counts to another.
* ``start_snapshot_export``: deliver one pinned table version piece by piece
  (files per trigger), resumable from its checkpoint, ending after the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import sessions as S
from tallyframe.schemas import APPLICATION_RECORD
from tallyframe.sources import versioned


def rate_ticks(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """A live one-row-per-second clock: tick (from 1) and tick_at."""
    return (spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
            .select((F.col("value") + 1).alias("tick"), F.col("timestamp").alias("tick_at")))


def start_event_feed(ticks: DataFrame, root: str, key_cols: list[str] | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish one stamped JSON event per driving row to a text sink at ``root/feed``.

    ``ticks`` needs a ``tick_at`` timestamp; ``key_cols`` (unique per row)
    make event ids repeatable on replay. The stamped rows are kept in
    ``root/events``, and the text lines are made from them in the same
    micro-batch, so a task holds no more than its split of a file.
    """
    stamped = S.stamp_events(ticks, "tick_at", key_cols)
    kept = stamped.drop("tick_at").schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        name = versioned.batch_name(batch_id)
        if not versioned.write_once(batch.drop("tick_at"), f"{root}/events", name):
            # State below the batch commits only once every partition is read, also on a replay.
            batch.write.format("noop").mode("overwrite").save()
        events = batch.sparkSession.read.schema(kept).parquet(
            versioned.committed_attempt(batch.sparkSession, f"{root}/events", name))
        versioned.write_once(events.select(F.col("message").alias("value")), f"{root}/feed", name, fmt="text")

    return (stamped.writeStream.foreachBatch(publish)
            .option("checkpointLocation", f"{root}/_checkpoints/feed")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """The events that a feed of session ticks has sent."""
    return versioned.read_committed(
        spark, f"{root}/events", "session_id string, tick bigint, event_id string, event_dt string, message string")


AUDIT = "session_id string, received_at timestamp, text string"
AUDIT_COUNTS = "batch_id bigint, rows bigint, replaced bigint"


def start_message_audit(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Append inbound frames as text to ``root/audit``, and one row for each micro-batch to ``root/audit_counts``.

    Both are written once for each micro-batch, also across restarts and replays.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        name = versioned.batch_name(batch_id)
        versioned.write_once(batch, f"{root}/audit", name)
        landed = batch.sparkSession.read.schema(AUDIT).parquet(
            versioned.committed_attempt(batch.sparkSession, f"{root}/audit", name))
        versioned.write_once(landed.agg(
            F.lit(batch_id).cast("long").alias("batch_id"), F.count("*").alias("rows"),
            F.count_if(F.col("text").contains("\ufffd")).alias("replaced")), f"{root}/audit_counts", name)

    return (S.audit_text(messages).writeStream.foreachBatch(append)
            .option("checkpointLocation", f"{root}/_checkpoints/audit")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_committed(spark, f"{root}/audit", AUDIT)


def read_audit_counts(spark: SparkSession, root: str) -> DataFrame:
    """For each micro-batch its rows, and how many of them had ill-formed text replaced."""
    return versioned.read_committed(spark, f"{root}/audit_counts", AUDIT_COUNTS)


def start_snapshot_export(spark: SparkSession, version_path: str, root: str,
                          files_per_piece: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Deliver the files of one pinned version to ``root/export``, piece by piece.

    The file source remembers which files it delivered in its checkpoint,
    so a stopped export resumes without repeats or gaps, and the default
    ``availableNow`` trigger ends it after the last piece; later writes go
    to new version folders and are never seen.
    """
    pieces = (spark.readStream.schema(APPLICATION_RECORD)
              .option("maxFilesPerTrigger", str(files_per_piece))
              .parquet(version_path))
    return (pieces.writeStream.format("parquet").outputMode("append")
            .option("path", f"{root}/export")
            .option("checkpointLocation", f"{root}/_checkpoints/export")
            .trigger(**(trigger or {"availableNow": True})).start())
