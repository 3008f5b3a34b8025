"""The product count stream: decode, quarantine, count tracked ids, publish the changelog.

One source definition feeds two checkpointed queries:

* ``rejects``: undecodable messages with their reason, appended to parquet
  by the exactly-once file sink; the count query keeps running past them.
* ``counts``: valid tracked messages, deduplicated on (topic, partition,
  offset) in state, counted per id in update mode. Each micro-batch's new
  totals go through ``foreachBatch`` to the changelog table and to the
  product-counts topic (UTF-8 id key, 8-byte big-endian count value).

Totals live in the state store of the checkpoint (RocksDB when configured),
so a restart resumes them, and a replayed micro-batch recomputes from the
previous state version and finds its outputs already written, so nothing is
counted twice. There is no watermark and no state expiry: the count state
holds one row per tracked id, and the deduplication state one key per
counted message (the price of exact counts under redelivery at any lag).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe import TRACKED_PRODUCT_IDS
from tallyframe.functions.encoding import encode_count_key, encode_count_value
from tallyframe.operators import products as P
from tallyframe.schemas import COUNT_CHANGELOG, DECODED_MESSAGE, PRODUCT_COUNT
from tallyframe.sources import versioned

COUNTS_TOPIC = "product-counts"


@dataclass
class CountStream:
    """Handles and folders of a running count stream."""

    counts: StreamingQuery
    rejects: StreamingQuery | None
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoints/counts"

    def await_termination(self) -> None:
        self.counts.awaitTermination()
        if self.rejects is not None:
            self.rejects.awaitTermination()

    def stop(self) -> None:
        for q in (self.counts, self.rejects):
            if q is not None and q.isActive:
                q.stop()


def running_totals(messages: DataFrame, ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS,
                   counted: DataFrame | None = None) -> DataFrame:
    """Streaming (or batch) totals per tracked id: decode, filter, deduplicate, count.

    Messages whose key is in ``counted`` are left out.
    """
    valid = P.valid_messages(P.may_be_tracked(messages, ids), dedupe=False)
    return _totals(valid, ids, counted)


def _totals(valid: DataFrame, ids: Sequence[str] | DataFrame, counted: DataFrame | None = None) -> DataFrame:
    tracked = P.filter_tracked(valid, ids).select(*P.MESSAGE_KEY, "id")
    if counted is not None:
        tracked = tracked.join(counted, P.MESSAGE_KEY, "left_anti")
    return tracked.dropDuplicates(P.MESSAGE_KEY).groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def decoded_rows(messages: DataFrame) -> DataFrame:
    """Every message decoded once: key columns, timestamp, id, reason, and the
    value of rejected messages only (decoded ones do not need it again)."""
    return P.decode_messages(messages).select(
        *P.MESSAGE_KEY, "timestamp", "id", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))


def _runs_to_end(trigger: dict) -> bool:
    return bool(trigger.get("availableNow") or trigger.get("once"))


def _publish(root: str, topic_target: str | None, topic_format: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("id", F.col("count").cast("long").alias("count")).persist()
        try:
            # Read the whole batch first: the state below it commits only when
            # every partition is consumed, also when a replay writes nothing.
            totals.write.format("noop").mode("overwrite").save()
            versioned.write_once(
                totals.select(F.lit(batch_id).cast("long").alias("batch_id"), "id", "count"),
                f"{root}/changelog", versioned.batch_name(batch_id))
            records = totals.select(encode_count_key(F.col("id")).alias("key"),
                                    encode_count_value(F.col("count")).alias("value"))
            if topic_format == "kafka":
                (records.write.format("kafka").option("kafka.bootstrap.servers", topic_target)
                 .option("topic", COUNTS_TOPIC).save())
            else:
                versioned.write_once(records, f"{root}/{COUNTS_TOPIC}", versioned.batch_name(batch_id))
        finally:
            totals.unpersist()
    return publish


def start_count_stream(messages: DataFrame, root: str, *,
                       ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS,
                       trigger: dict | None = None, with_rejects: bool = True,
                       topic_target: str | None = None, topic_format: str = "parquet",
                       query_name: str | None = None, decode_once: bool = False) -> CountStream:
    """Start the count stream over a streaming DataFrame of topic messages.

    ``root`` is a shared folder that receives ``changelog/``, the published
    ``product-counts/`` records, the rejects and the checkpoints. The
    default trigger is one micro-batch per second.

    By default the counts and the rejects are two queries over the topic,
    each decoding it. With ``decode_once``, one query decodes every message
    into the ``decoded/`` table (Spark's exactly-once file sink; the rejects
    are its rows with a reason) and the count query streams from that table,
    so each payload is parsed once and the decoded table serves any other
    reader. The count query then lags the decode by one trigger, and its
    micro-batches follow the decoded files. With an ``availableNow`` or
    ``once`` trigger the decode query runs to its end before counting starts.

    Messages that ``backfill_counts`` has counted for this ``root`` are not
    counted again.
    """
    trig = trigger or {"processingTime": "1 second"}
    counted = backfilled_keys(messages.sparkSession, root)
    if decode_once:
        decoded = decoded_rows(messages)
        if not with_rejects:
            decoded = decoded.where(F.col("reason").isNull())
        decode_q = (decoded.writeStream.format("parquet").outputMode("append")
                    .option("path", f"{root}/decoded")
                    .option("checkpointLocation", f"{root}/_checkpoints/decode")
                    .trigger(**trig).start())
        if _runs_to_end(trig):
            decode_q.awaitTermination()
        source = (messages.sparkSession.readStream.schema(DECODED_MESSAGE)
                  .parquet(f"{root}/decoded"))
        counts = _start_counts(_totals(source.where(F.col("reason").isNull()), ids, counted), root, trig,
                               topic_target, topic_format, query_name)
        return CountStream(counts, decode_q, root)
    counts = _start_counts(running_totals(messages, ids, counted), root, trig, topic_target, topic_format,
                           query_name)
    rejects = None
    if with_rejects:
        bad = P.decode_messages(messages).where(F.col("reason").isNotNull()) \
            .select(*P.MESSAGE_KEY, "value", "reason")
        rejects = (bad.writeStream.format("parquet").outputMode("append")
                   .option("path", f"{root}/rejects")
                   .option("checkpointLocation", f"{root}/_checkpoints/rejects")
                   .trigger(**trig).start())
    return CountStream(counts, rejects, root)


def _start_counts(totals: DataFrame, root: str, trig: dict, topic_target: str | None,
                  topic_format: str, query_name: str | None) -> StreamingQuery:
    counts_q = (
        totals.writeStream.outputMode("update")
        .foreachBatch(_publish(root, topic_target, topic_format))
        .option("checkpointLocation", f"{root}/_checkpoints/counts")
        .trigger(**trig)
    )
    if query_name:
        counts_q = counts_q.queryName(query_name)
    return counts_q.start()


def backfill_counts(earlier: DataFrame, ids: Sequence[str] | DataFrame, root: str) -> None:
    """Count the ``earlier`` messages of ``ids`` for the stopped count stream at ``root``.

    For ids that the stream is to track from now on, and for a new stream that
    takes over from a lost one. Each id is backfilled once; later calls skip it.
    The counted messages are kept by key, and the stream started next leaves
    them out, so messages on both sides of the handover count once.
    """
    spark = earlier.sparkSession
    if not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(i,) for i in ids], "id string")
    wanted = ids.toDF("id").where(F.col("id").isNotNull()).distinct()
    wanted = wanted.join(_backfills(spark, root).select("id").distinct(), "id", "left_anti").persist()
    try:
        if wanted.count():  # counts all, so Spark knows the size and sends a short list to the messages
            found = P.tracked_messages(earlier, wanted, columns=["id"])
            version = (versioned.latest_version(spark, f"{root}/backfill") or 0) + 1
            # Each id has one row without a key: it is done, also without messages. A join
            # with the ids would bring all messages of a frequent id into one task.
            versioned.write_version(found.unionByName(wanted, allowMissingColumns=True), f"{root}/backfill", version)
    finally:
        wanted.unpersist()


def _backfills(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_committed(spark, f"{root}/backfill", "id string, topic string, partition int, offset bigint")


def backfilled_keys(spark: SparkSession, root: str) -> DataFrame | None:
    """Keys of the messages that backfills have counted, or None where there was no backfill."""
    if versioned.latest_version(spark, f"{root}/backfill") is None:
        return None
    return _backfills(spark, root).where(F.col("offset").isNotNull()).select(*P.MESSAGE_KEY)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals of the stream and its backfills: id, backfilled, streamed, count; ids without messages have no row."""
    earlier = _backfills(spark, root).groupBy("id").agg(F.count("offset").alias("backfilled"))
    later = compact_changelog(read_changelog(spark, root)).withColumnRenamed("count", "streamed")
    both = earlier.join(later, "id", "full_outer").select(
        "id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("backfilled", "streamed")))
    return both.withColumn("count", F.col("backfilled") + F.col("streamed")).where(F.col("count") > 0)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rejects the stream wrote (either layout): topic, partition, offset, value, reason."""
    cols = [*P.MESSAGE_KEY, "value", "reason"]
    if versioned.path_exists(spark, f"{root}/decoded"):
        decoded = spark.read.schema(DECODED_MESSAGE).parquet(f"{root}/decoded")
        return decoded.where(F.col("reason").isNotNull()).select(*cols)
    return spark.read.schema("topic string, partition int, offset bigint, value binary, reason string") \
        .parquet(f"{root}/rejects").select(*cols)


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The written changelog: batch_id, id, count (each a new total, not a delta)."""
    return versioned.read_committed(spark, f"{root}/changelog", COUNT_CHANGELOG)


def compact_changelog(changelog: DataFrame) -> DataFrame:
    """Latest total per id: the count of its row with the greatest batch_id."""
    return changelog.groupBy("id").agg(F.max_by("count", "batch_id").cast("long").alias("count"))


def read_current_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals in the count state of a stream, running or stopped, after its last committed micro-batch: id, count.

    The micro-batch is fixed when this is called, so the result stays the same
    while the stream goes on. Before the first commit it is empty, and every
    looked-up id has a null count. A path that is no checkpoint is an error.
    """
    if not versioned.path_exists(spark, f"{checkpoint}/metadata"):
        raise FileNotFoundError(f"no checkpoint of a stream at {checkpoint}")
    batch = versioned.last_numbered_file(spark, f"{checkpoint}/commits")
    if batch is None:
        return spark.createDataFrame([], PRODUCT_COUNT)
    operator = (spark.read.format("state-metadata").load(checkpoint)
                .where(F.col("operatorName") == "stateStoreSave").select("operatorId").first().operatorId)
    state = spark.read.format("statestore").options(operatorId=operator, batchId=batch).load(checkpoint)
    return state.select(F.col("key.id").alias("id"), F.col("value.count").cast("long").alias("count"))
