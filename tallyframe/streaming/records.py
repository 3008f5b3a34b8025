"""Streaming replay of a request log into a versioned record table.

Each micro-batch applies its requests, in seq order, to the previous table
version and commits the next one: version ``batch_id + 1`` below ``root``;
version 0 is the table before all requests. The table lies in buckets by id.
A micro-batch reads and writes only the buckets that its requests name, so
its work follows its requests and not the table. It first writes its
outcomes, then commits the version, each once; a replayed micro-batch whose
version is already committed changes nothing. Requests repeated in the log
are dropped by seq in streaming state, so each seq applies once even when
its copy arrives in a later micro-batch. One writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators import records as R
from tallyframe.sources import bucketed, versioned


def _apply_batch(root: str, namespace: str, buckets: int):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if versioned.is_committed(spark, root, version):
            # A replay: the version exists. The batch is still read to the end,
            # as the streaming state below it must see every partition.
            batch.write.format("noop").mode("overwrite").save()
            return
        commands = R.resolve_ids(batch, namespace).persist()
        try:
            ids = commands.where(F.col("id").isNotNull())
            touched = [r.bucket for r in ids.select(bucketed.bucket_of(F.col("id"), buckets).alias("bucket")).distinct().collect()]
            previous = bucketed.read_version(spark, root, versioned.version_before(spark, root, version), touched)
            outcomes, table = R.apply_commands(previous, commands, namespace)
            versioned.write_once(outcomes, f"{root}/_outcomes", versioned.batch_name(batch_id))
            bucketed.write_version(table, root, version, buckets, touched)
        finally:
            commands.unpersist()
    return apply


def start_command_stream(requests: DataFrame, base: DataFrame, root: str, *,
                         namespace: str = R.DEFAULT_NAMESPACE, buckets: int = bucketed.BUCKETS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Start replaying a streaming request log (``record_commands`` rows) onto ``base``.

    ``base`` is written once, as version 0. The number of ``buckets`` must stay the same for a table.
    """
    bucketed.write_version(base, root, 0, buckets)
    commands = R.parse_requests(requests)
    return (commands.writeStream.foreachBatch(_apply_batch(root, namespace, buckets))
            .option("checkpointLocation", f"{root}/_checkpoints/commands")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version."""
    return bucketed.read_version(spark, root, versioned.latest_version(spark, root))


def read_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_committed(spark, f"{root}/_outcomes",
                                    "seq bigint, op string, id string, status int, name string")
