"""Batch jobs on the history of the record table, each a function of (spark, tables_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import history as H
from tallyframe.operators import records as R
from tallyframe.operators.products import utc_day
from tallyframe.plans.records import REPLAYED_LOG_SQL, apply_command_log, parse_requests, write_table_version
from tallyframe.session import new_run_dir
from tallyframe.sources.tables import read_table

BAD_DAY = dt.date(2026, 3, 15)


def record_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the log and write every version of every record as a table; returns the table."""
    history = H.version_history(read_table(spark, tables_dir, "applications"), apply_command_log(spark, tables_dir))
    path = f"{new_run_dir(spark, 'record_version_history')}/versions"
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def explain_not_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered with 404, and whether its record was deleted, comes later or never exists."""
    return H.explain_missing(apply_command_log(spark, tables_dir))


def roll_back_requests(spark: SparkSession, tables_dir: str, bad_day: dt.date = BAD_DAY) -> DataFrame:
    """Undo the requests received on ``bad_day`` (UTC) and list the repairs.

    The log is replayed with and without them. The table after all requests is
    written as a version, the restored one as the next.
    """
    run = new_run_dir(spark, "roll_back_requests")
    records, commands = read_table(spark, tables_dir, "applications"), parse_requests(spark, tables_dir)
    kept = commands.where(utc_day(F.col("received_at")) != F.lit(bad_day))
    current, restored = (write_table_version(R.apply_commands(records, log)[1], f"{run}/records") for log in (commands, kept))
    return H.repairs(current, restored)


# Reference SQL (DuckDB) of what the jobs above compute.

RECORD_VERSION_HISTORY_SQL = REPLAYED_LOG_SQL + """
, changes AS (
  SELECT id, seq, op, name FROM outcomes WHERE status = 200 AND op IN ('create', 'update', 'delete')
  UNION ALL SELECT id, NULL, 'stored', name FROM applications
), numbered AS (
  SELECT *, sum(CASE WHEN op <> 'delete' THEN 1 ELSE 0 END) OVER w AS version, lead(seq) OVER w AS to_seq
  FROM changes WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, version::BIGINT AS version, name, seq AS from_seq, to_seq FROM numbered WHERE op <> 'delete'
"""

EXPLAIN_NOT_FOUND_SQL = REPLAYED_LOG_SQL + """
, found AS (
  SELECT seq, op, id,
    (SELECT max(seq) FROM outcomes d WHERE d.id = o.id AND d.op = 'delete' AND d.status = 200 AND d.seq < o.seq) AS removed,
    (SELECT min(seq) FROM outcomes c WHERE c.id = o.id AND c.op = 'create' AND c.status = 200 AND c.seq > o.seq) AS created
  FROM outcomes o WHERE status = 404 AND op IN ('get', 'update', 'delete')
)
SELECT seq, op, id,
  CASE WHEN removed IS NOT NULL THEN 'deleted' WHEN created IS NOT NULL THEN 'early' ELSE 'unknown' END AS cause,
  coalesce(removed, created) AS cause_seq
FROM found
"""
