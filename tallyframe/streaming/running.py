"""Every total of the changelog on a stream: each message's id count after it.

Each micro-batch numbers its messages per id in (timestamp, partition,
offset) order with the two-level scan of ``operators.products.running_count``
(no single task for a hot id), goes on from the id's total before the batch,
and writes the new totals as the next version of a small totals table
(one row per id). Batches apply in arrival order. A replayed micro-batch
finds its totals version committed and changes nothing; redelivered copies
are dropped by (topic, partition, offset) in streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe import TRACKED_PRODUCT_IDS
from tallyframe.operators import products as P
from tallyframe.schemas import PRODUCT_COUNT
from tallyframe.sources import versioned

RUNNING_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "id string, running_count bigint")


def _apply(root: str, buckets: int | None):
    totals_root = f"{root}/totals"

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if versioned.is_committed(spark, totals_root, version):
            batch.write.format("noop").mode("overwrite").save()
            return
        earlier = versioned.version_before(spark, totals_root, version)
        prior = (spark.createDataFrame([], PRODUCT_COUNT) if earlier is None
                 else versioned.read_version(spark, totals_root, earlier, PRODUCT_COUNT))
        rows = batch.persist()
        try:
            out = P.running_count(rows, buckets or P.task_count(rows), prior)
            versioned.write_once(out, f"{root}/running", versioned.batch_name(batch_id))
            added = P.count_by_key(rows, out="_added")
            totals = prior.join(added, "id", "full_outer").select(
                "id", (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0)))
                .cast("long").alias("count"))
            versioned.write_version(totals, totals_root, version)
        finally:
            rows.unpersist()
    return apply


def start_running_count_stream(messages: DataFrame, root: str, *,
                               ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS,
                               trigger: dict | None = None, buckets: int | None = None
                               ) -> StreamingQuery:
    """Start writing each tracked message's running count below ``root/running``."""
    tracked = (P.filter_tracked(P.valid_messages(messages, dedupe=False), ids)
               .select(*P.MESSAGE_KEY, "timestamp", "id").dropDuplicates(P.MESSAGE_KEY))
    return (tracked.writeStream.foreachBatch(_apply(root, buckets))
            .option("checkpointLocation", f"{root}/_checkpoints/running")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_running_counts(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_committed(spark, f"{root}/running", RUNNING_SCHEMA)
