"""The products topic as a batch or streaming DataFrame with Kafka's columns.

On a cluster with the Kafka connector, ``format="kafka"`` reads the topic
itself from the earliest offset; any other format reads files that hold the
same envelope columns (key, value, topic, partition, offset, timestamp,
timestampType). The Kafka path needs the spark-sql-kafka package on the
classpath; the file path is what the tests exercise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.schemas import TOPIC_ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in TOPIC_ENVELOPE.fields]


def read_topic(spark: SparkSession, source: str, *, fmt: str = "parquet", topic: str = "products",
               streaming: bool = False, options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read the ``topic`` messages from ``source``.

    For Kafka, ``source`` is the bootstrap server list and reading starts from
    the earliest offset. Offset ranges are split over at least as many tasks
    as the session has cores (``minPartitions``), so a topic with few
    partitions still decodes in parallel without a shuffle;
    ``max_offsets_per_trigger`` bounds each micro-batch. For files,
    ``source`` is a folder or glob.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", source)
        opts.setdefault("subscribe", topic)
        opts.setdefault("startingOffsets", "earliest")
        opts.setdefault("minPartitions", str(spark.sparkContext.defaultParallelism))
        if streaming and max_offsets_per_trigger:
            opts.setdefault("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**opts).load().select(*ENVELOPE_COLUMNS)
    if streaming:
        reader = spark.readStream.schema(TOPIC_ENVELOPE).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.format(fmt).load(source)
    return spark.read.schema(TOPIC_ENVELOPE).options(**opts).format(fmt).load(source)


def write_topic(df: DataFrame, target: str, *, fmt: str = "parquet", topic: str | None = None,
                mode: str = "append") -> None:
    """Publish ``df`` (key and value, binary or string) to a topic or files.

    With ``fmt="kafka"`` the rows go to ``topic`` on the brokers in ``target``;
    otherwise they are written as files below ``target``.
    """
    if fmt == "kafka":
        out = df.select("key", "value")
        out.write.format("kafka").option("kafka.bootstrap.servers", target) \
            .option("topic", topic).save()
        return
    df.write.mode(mode).format(fmt).save(target)
