"""Product message operators: decode, quarantine, filter, re-key, count and report.

Every operator takes and returns DataFrames, so the same code serves a
batch backfill over the whole topic and each micro-batch of a stream.

Messages are identified by (topic, partition, offset). At-least-once delivery
repeats a message with every column equal, so counting deduplicates on that
key. Because copies are identical, ``distinct()`` over any columns that
include the key removes them, as a hash aggregate with no per-row buffer.
Deduplication runs after the cheap filters, on narrow rows, so the shuffle
it needs carries only the messages that are counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_dir
from tallyframe import TRACKED_PRODUCT_IDS
from tallyframe.functions.payloads import with_product_decoding

MESSAGE_KEY = ["topic", "partition", "offset"]
TASK_ROWS = 1 << 21  # narrow rows that one task sorts or hashes
MOST_SEARCHED = 16  # ids that payloads are searched for before decoding
# Total order of messages inside a product id's history.
MESSAGE_ORDER = ["timestamp", "partition", "offset", "topic"]


def _ids_frame(spark: SparkSession, ids: Sequence[str], name: str = "id") -> DataFrame:
    return spark.createDataFrame([(i,) for i in dict.fromkeys(ids)], f"{name} string")


def utc_micros(moment: datetime | str) -> int:
    """Microseconds since the epoch of a moment; naive values are taken as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(moment: datetime | str) -> Column:
    """A timestamp literal for ``moment``, independent of the session time zone."""
    return F.timestamp_micros(F.lit(utc_micros(moment)))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def task_count(rows: DataFrame) -> int:
    """Tasks for a shuffle of ``rows`` that hold at most about TASK_ROWS each, however many rows there are."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_ROWS + 1)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode every message: its key columns, timestamp, value, ``reason`` and ``id``."""
    return with_product_decoding(
        messages.select(*MESSAGE_KEY, "timestamp", "value"), "value")


def valid_messages(messages: DataFrame, dedupe: bool = True,
                   columns: Sequence[str] = ("timestamp", "id"), tasks: int | None = None) -> DataFrame:
    """Decodable messages, one row each: topic, partition, offset and ``columns``.

    Ask only for the columns needed: the scan then reads nothing more and
    the deduplication shuffle carries nothing more. With ``tasks``, that many
    deduplicate, and only after the shuffle: copies are rare, so hash tables
    before it would hold nearly every row.
    """
    out = (decode_messages(messages).where(F.col("reason").isNull())
           .select(*MESSAGE_KEY, *columns))
    if dedupe and tasks:
        out = out.repartition(tasks, *MESSAGE_KEY)
    return out.distinct() if dedupe else out


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Undecodable messages, one row each: topic, partition, offset, value, reason."""
    return (decode_messages(messages).where(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "value", "reason")
            .distinct())


def filter_tracked(df: DataFrame, ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS,
                   id_col: str = "id") -> DataFrame:
    """Keep rows whose id equals a tracked id exactly (no trimming, no number forms).

    A list becomes an ``IN`` set that Spark evaluates as a hash set in the
    scan's stage. A DataFrame of ids (column ``product_id`` or ``id``) is
    matched with a semi join; Spark broadcasts it when its measured size is
    under the broadcast threshold and shuffles otherwise.
    """
    if isinstance(ids, DataFrame):
        col = "product_id" if "product_id" in ids.columns else "id"
        keys = ids.select(F.col(col).alias("_tracked_id")).where(F.col("_tracked_id").isNotNull())
        return (df.join(keys, F.col(id_col) == F.col("_tracked_id"), "left_semi"))
    return df.where(F.col(id_col).isin(list(ids)))


def may_be_tracked(messages: DataFrame, ids: Sequence[str] | DataFrame) -> DataFrame:
    """Drop messages that can't have one of ``ids``, before they are decoded.

    A payload spells its id out, unless it escapes characters with a backslash.
    A table of ids, or a list too long to search for, leaves all messages.
    """
    if isinstance(ids, DataFrame) or len(ids) > MOST_SEARCHED:
        return messages
    text = F.col("value").cast("string")
    return messages.where(reduce(or_, [text.contains(part) for part in ("\\", *ids) if part is not None]))


def tracked_messages(messages: DataFrame, ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS,
                     columns: Sequence[str] = ("timestamp", "id")) -> DataFrame:
    """Valid messages with a tracked id, deduplicated: topic, partition, offset and ``columns``."""
    decoded = valid_messages(may_be_tracked(messages, ids), dedupe=False, columns=tuple(dict.fromkeys([*columns, "id"])))
    return filter_tracked(decoded, ids).select(*MESSAGE_KEY, *columns).distinct()


def rekey(df: DataFrame) -> DataFrame:
    """Key each message by its product id with the canonical value ``{"id":"<id>"}``."""
    return df.select(*MESSAGE_KEY, F.col("id").alias("key"),
                     F.to_json(F.struct(F.col("id"))).alias("value"))


def count_by_key(df: DataFrame, key: str = "id", out: str = "count") -> DataFrame:
    """Rows per key; keys without rows have no row. Partial counts are combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def tracked_counts(messages: DataFrame, ids: Sequence[str] | DataFrame = TRACKED_PRODUCT_IDS
                   ) -> DataFrame:
    """Number of valid messages per tracked id that has any: id, count."""
    return count_by_key(tracked_messages(messages, ids, columns=["id"]))


def report_line(id_col: Column, count_col: Column) -> Column:
    """``Product ID: <id> Count: <count>``, with ``null`` for a missing count."""
    return F.format_string("Product ID: %s Count: %s", id_col,
                           F.coalesce(count_col.cast("string"), F.lit("null")))


def tracked_report(counts: DataFrame, ids: Sequence[str] = TRACKED_PRODUCT_IDS) -> DataFrame:
    """One row per tracked id, all always: id, count (null when unseen), line."""
    spark = counts.sparkSession
    wanted = _ids_frame(spark, ids)
    joined = wanted.join(counts.select("id", "count"), "id", "left")
    return joined.select("id", "count", report_line(F.col("id"), F.col("count")).alias("line"))


def lookup_counts(counts: DataFrame, requested: DataFrame, id_col: str = "product_id") -> DataFrame:
    """Current count of each distinct requested id; null when the store has none."""
    keys = requested.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return keys.join(counts.select("id", "count"), "id", "left")


def count_as_of(messages: DataFrame, as_of: datetime | str,
                ids: Sequence[str] = TRACKED_PRODUCT_IDS) -> DataFrame:
    """Each tracked id's valid messages with timestamp at or before ``as_of``; null when none."""
    cutoff = utc_timestamp(as_of)
    rows = tracked_messages(messages, ids).where(F.col("timestamp") <= cutoff)
    wanted = _ids_frame(messages.sparkSession, ids)
    return wanted.join(count_by_key(rows), "id", "left")


def daily_counts(messages: DataFrame, ids: Sequence[str] = TRACKED_PRODUCT_IDS) -> DataFrame:
    """Valid messages per UTC day and tracked id, days without messages omitted."""
    rows = tracked_messages(messages, ids).withColumn("day", utc_day(F.col("timestamp")))
    return rows.groupBy("day", "id").agg(F.count(F.lit(1)).alias("messages"))


def daily_changelog(messages: DataFrame, ids: Sequence[str] = TRACKED_PRODUCT_IDS) -> DataFrame:
    """Running total of each tracked id at the end of every UTC day on which it changed.

    The window runs over the daily aggregate (days x ids rows), not over messages.
    """
    daily = daily_counts(messages, ids)
    upto = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "id", F.sum("messages").over(upto).cast("long").alias("count"))


def running_count(tracked: DataFrame, buckets: int | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """For each message, its id's number of messages up to and including it.

    Order is (timestamp, partition, offset). A single window partitioned by
    id would put all of a hot id's messages into one task, and so would a
    fixed time bucket during a burst. Instead the messages are range
    partitioned on (id, order) into ``buckets`` parts (default: by their
    number), whose split points Spark samples so that the parts hold about
    equal rows; each part is a contiguous stretch of one or more ids'
    histories. Sorted parts number their rows without a window. A small table
    of part sizes gives each part the total of the id's earlier parts, and of
    ``earlier`` (id, count), the totals to go on from. The parts are
    checkpointed, since both sides of the join must see the same ones.
    """
    shared_dir(tracked.sparkSession)  # fails early where checkpoints have no shared folder
    if buckets is None:
        tracked = tracked.checkpoint()
        buckets = task_count(tracked)
    rows = (tracked.repartitionByRange(buckets, "id", *MESSAGE_ORDER).sortWithinPartitions("id", *MESSAGE_ORDER)
            .withColumns({"_bucket": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}).checkpoint())
    parts = rows.groupBy("id", "_bucket").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("id", "_bucket", "_first", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    if earlier is not None:
        starts = (starts.join(earlier.select("id", F.col("count").alias("_earlier")), "id", "left")
                  .withColumn("_before", F.col("_before") + F.coalesce("_earlier", F.lit(0))))
    return (rows.join(starts, ["id", "_bucket"])
            .select(*MESSAGE_KEY, "timestamp", "id",
                    (F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("long").alias("running_count")))


def report_history(messages: DataFrame, start: datetime | str, end: datetime | str,
                   ids: Sequence[str] = TRACKED_PRODUCT_IDS, first_delay_seconds: int = 5,
                   period_seconds: int = 30) -> DataFrame:
    """The periodic report as it would have printed: every ``period_seconds``
    from ``start + first_delay_seconds`` while at or before ``end``, each
    tracked id's total of messages with timestamp at or before the report time.

    Messages are counted per report slot (the first report at or after their
    timestamp) and summed cumulatively over the slot grid. The grid has
    (end - start) / period x ids rows, set by the parameters, not the data.
    """
    spark = messages.sparkSession
    period_us = period_seconds * 1_000_000
    first_us = utc_micros(start) + first_delay_seconds * 1_000_000
    n_slots = (utc_micros(end) - first_us) // period_us
    ts_us = F.unix_micros("timestamp")
    # Slot k reports at first + k * period; a message lands in the first slot at or after it.
    slot = F.greatest(F.lit(0), F.ceil((ts_us - F.lit(first_us)) / F.lit(period_us))).cast("long")
    last_report = F.timestamp_micros(F.lit(first_us + n_slots * period_us))
    per_slot = (tracked_messages(messages.where(F.col("timestamp") <= last_report), ids)
                .withColumn("slot", slot)
                .groupBy("id", "slot").agg(F.count(F.lit(1)).alias("_n")))
    grid = (spark.range(0, n_slots + 1).withColumnRenamed("id", "slot")
            .select("slot", F.explode(F.array(*[F.lit(i) for i in dict.fromkeys(ids)])).alias("id")))
    upto = Window.partitionBy("id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(upto)
    out = grid.join(per_slot, ["id", "slot"], "left").select(
        F.timestamp_micros(F.lit(first_us) + F.col("slot") * F.lit(period_us)).alias("report_at"),
        "id",
        F.when(total > 0, total).cast("long").alias("count"),
    )
    return out.select("report_at", "id", "count", report_line(F.col("id"), F.col("count")).alias("line"))


def all_product_counts(messages: DataFrame) -> DataFrame:
    """Valid messages per product id, for every id (the empty string included)."""
    return count_by_key(valid_messages(messages, columns=["id"]).where(F.col("id").isNotNull()))


def redelivered(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) keys present in more than one row, with their copies."""
    return (messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def watermark_losses(messages: DataFrame, delays: Sequence[int], ids: Sequence[str] = TRACKED_PRODUCT_IDS,
                     width: int = 1 << 16) -> DataFrame:
    """Valid messages of each tracked id, and how many a watermark would drop at each delay in seconds.

    A message is dropped if its timestamp is more than the delay before the
    greatest one at any lower offset of its partition. That running maximum is
    taken inside blocks of ``width`` offsets and carried from block to block, so
    a partition is not one task. Returns id, delay_seconds, messages, dropped
    for every id and delay, also those without messages.
    """
    block = F.floor(F.col("offset") / F.lit(width)).alias("block")
    line = ["topic", "partition"]
    tops = messages.groupBy(*line, block).agg(F.max("timestamp").alias("top"))
    earlier = Window.partitionBy(*line).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select(*line, "block", F.max("top").over(earlier).alias("carried"))
    # Copies share offset and timestamp, so counting the row itself changes no comparison.
    so_far = Window.partitionBy(*line, "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    decoded = decode_messages(messages).select(*MESSAGE_KEY, "timestamp", block, F.when(F.col("reason").isNull(), F.col("id")).alias("id"))
    seen = (decoded.withColumn("seen", F.max("timestamp").over(so_far)).where(F.col("id").isin(*ids)).distinct()
            .join(carried, [*line, "block"]))
    lag = F.unix_micros(F.greatest("seen", "carried")) - F.unix_micros("timestamp")
    counts = seen.groupBy("id").agg(F.count("*").alias("messages"), *(
        F.count_if(lag > delay * 1_000_000).alias(f"dropped_{delay}") for delay in delays))
    per_delay = F.explode(F.array(*(F.struct(
        F.lit(delay).cast("long").alias("delay_seconds"), F.coalesce("messages", F.lit(0)).alias("messages"),
        F.coalesce(f"dropped_{delay}", F.lit(0)).alias("dropped")) for delay in delays))).alias("_of")
    return _ids_frame(messages.sparkSession, ids).join(counts, "id", "left").select("id", per_delay).select("id", "_of.*")


def near_miss_ids(messages: DataFrame, ids: Sequence[str] = TRACKED_PRODUCT_IDS) -> DataFrame:
    """Ids that are not tracked but normalize to a tracked id, with their valid messages.

    Normalization (NFKC, trimming, number form) runs as Spark expressions on
    each valid message's id before any shuffle, so only the near misses are
    deduplicated and counted.
    """
    from tallyframe.functions.normalize import with_normalized_id

    tracked = list(dict.fromkeys(ids))
    decoded = valid_messages(messages, dedupe=False).where(F.col("id").isNotNull())
    near = (with_normalized_id(decoded.where(~F.col("id").isin(tracked)))
            .where(F.col("normalized").isin(tracked)))
    return (near.distinct()
            .groupBy("id", F.col("normalized").alias("tracked_id"))
            .agg(F.count(F.lit(1)).alias("messages")))
