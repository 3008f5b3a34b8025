"""The live periodic report: every period, each tracked id's current total.

The clock is a stream of one row per second, counted from the first start. Its
checkpoint keeps that start, so reports keep their times across restarts, and
an idle product topic doesn't stop them. A report is due ``first_delay`` seconds
after the start and then every ``period`` seconds. It reads the current totals
from the count stream's state (before its first commit all are null), formats
one line per tracked id, prints it when asked, and appends it to the report table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe import TRACKED_PRODUCT_IDS
from tallyframe.operators.products import tracked_report
from tallyframe.sources import versioned
from tallyframe.streaming import feeds
from tallyframe.streaming.counts import read_current_counts

FIRST_DELAY, PERIOD = 5, 30  # seconds
REPORT_SCHEMA = "report_at timestamp, id string, count bigint, line string"


def start_report_stream(spark: SparkSession, counts_checkpoint: str, root: str, *,
                        ids: Sequence[str] = TRACKED_PRODUCT_IDS, first_delay: int = FIRST_DELAY, period: int = PERIOD,
                        echo: bool = False, clock: DataFrame | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start the report of the count stream whose checkpoint is given.

    ``clock`` may replace the live one: a stream of second number ``tick`` (1 is
    the start) and its time ``tick_at``. Where several reports have become due
    at once, as after a stop, only the last is made: earlier totals are gone.
    """
    since_start = F.col("tick") - 1 - first_delay
    due = (clock or feeds.rate_ticks(spark)).where((since_start >= 0) & (since_start % period == 0))

    def report(ticks: DataFrame, batch_id: int) -> None:
        report_at = ticks.agg(F.max("tick_at")).first()[0]
        if report_at is None:
            return
        current = read_current_counts(spark, counts_checkpoint)
        lines = tracked_report(current, ids).select(F.lit(report_at).alias("report_at"), "id", "count", "line")
        versioned.write_once(lines, f"{root}/reports", versioned.batch_name(batch_id))
        if echo:
            for row in lines.select("line").collect():
                print(row.line)

    return (due.writeStream.foreachBatch(report).option("checkpointLocation", f"{root}/_checkpoints/report")
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_committed(spark, f"{root}/reports", REPORT_SCHEMA)
