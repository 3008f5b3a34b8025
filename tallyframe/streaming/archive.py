"""The products topic kept as a table partitioned by day, so that counts can be rebuilt after it expires.

A micro-batch adds only messages that the archive does not hold yet. So a
replayed micro-batch, a second run with a new checkpoint or an overlapping
input changes nothing, and no streaming state has to remember old messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.operators.products import MESSAGE_KEY, utc_day
from tallyframe.schemas import TOPIC_ENVELOPE
from tallyframe.sources import versioned

BLOCK = 1 << 15  # offsets of a day that one task writes, for all topic partitions
TASK_ROWS = 1 << 19
COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestampType"]
ARCHIVED = ", ".join(f"{c} {TOPIC_ENVELOPE[c].dataType.simpleString()}" for c in COLUMNS) + ", day date"


def add_to_archive(messages: DataFrame, path: str) -> None:
    """Append those ``messages`` to the table at ``path`` that it does not hold yet, each once.

    Copies of a message are identical, so they belong to one day, and only the
    days and offsets at hand are looked up. Files hold ranges of offsets, which
    lets that look-up skip most of a day. One writer at a time is assumed.
    """
    spark = messages.sparkSession
    rows = (messages.select(*COLUMNS, utc_day(F.col("timestamp")).alias("day"))
            .withColumn("block", F.floor(F.col("offset") / BLOCK)))
    # One row per day at hand, however many messages there are.
    spans = rows.groupBy("day").agg(F.min("offset").alias("low"), F.max("offset").alias("high"),
                                    F.count("*").alias("rows")).collect()
    tasks = max(spark.sparkContext.defaultParallelism, sum(r.rows for r in spans) // TASK_ROWS + 1)
    found = rows.repartition(tasks, "day", "block").dropDuplicates(["day", "block", *MESSAGE_KEY])
    if spans and versioned.path_exists(spark, path):
        held = (spark.read.schema(ARCHIVED).parquet(path)
                .where(F.col("day").isin([r.day for r in spans]))
                .where(F.col("offset").between(min(r.low for r in spans), max(r.high for r in spans))))
        found = found.join(held.select("day", *MESSAGE_KEY), ["day", *MESSAGE_KEY], "left_anti")
    (found.select(*COLUMNS, "day").sortWithinPartitions("day", "partition", "offset")
     .write.partitionBy("day").mode("append").parquet(path))


def start_topic_archive(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep landing the stream of topic messages in ``root/archive``."""
    return (messages.writeStream.foreachBatch(lambda batch, _: add_to_archive(batch, f"{root}/archive"))
            .option("checkpointLocation", f"{root}/_checkpoints/archive")
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(ARCHIVED).parquet(f"{root}/archive")
