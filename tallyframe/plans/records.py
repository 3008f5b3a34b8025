"""Batch jobs over the record table and its request log, each a function of (spark, tables_dir).

The stored table is ``applications`` (id, name); the request log is
``record_commands``. Jobs that produce a new table version write it below
the session's shared folder, beside (never over) the version they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.encoding import json_object
from tallyframe.operators import records as R
from tallyframe.schemas import APPLICATION_RECORD
from tallyframe.session import new_run_dir
from tallyframe.sources import versioned
from tallyframe.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications")


def _commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_requests(read_table(spark, tables_dir, "record_commands"))


def write_table_version(table: DataFrame, root: str) -> DataFrame:
    """Write ``table`` as the next version at ``root``, rows sorted by id inside
    each file for row-group skipping on point reads; return the written version."""
    spark = table.sparkSession
    latest = versioned.latest_version(spark, root)
    version = 1 if latest is None else latest + 1
    versioned.write_version(table.select("id", "name"), root, version, sort_within_by="id")
    return versioned.read_version(spark, root, version, APPLICATION_RECORD)


def replay_log(spark: SparkSession, tables_dir: str, commands: DataFrame | None = None
               ) -> tuple[DataFrame, DataFrame]:
    """Outcomes and final table of the whole request log replayed on the stored table."""
    if commands is None:
        commands = _commands(spark, tables_dir)
    return R.apply_commands(_records(spark, tables_dir), commands)


def apply_command_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: decode and validate the log, replay it, write outcomes and the next table.

    Returns the outcomes table as written: seq, op, id, status, name.
    """
    run = new_run_dir(spark, "apply_command_log")
    # Both outputs read the parsed log; keep it for the second write.
    commands = _commands(spark, tables_dir).persist()
    try:
        outcomes, table = replay_log(spark, tables_dir, commands)
        outcomes.write.mode("error").parquet(f"{run}/outcomes")
        write_table_version(table, f"{run}/records")
    finally:
        commands.unpersist()
    return spark.read.schema("seq bigint, op string, id string, status int, name string") \
        .parquet(f"{run}/outcomes")


def records_after_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table after the whole log, written as a new version beside the stored one."""
    _, table = replay_log(spark, tables_dir)
    return write_table_version(table, f"{new_run_dir(spark, 'records')}/records")


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request log as typed commands, invalid bodies flagged."""
    return _commands(spark, tables_dir)


def lookup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Get-by-id requests answered from the stored table: 200 with the record, or 404."""
    return R.lookup(_records(spark, tables_dir), _commands(spark, tables_dir))


def upsert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the creates applied: the resulting table, written as a new version.

    The rejected creates (status 400) are written beside it.
    """
    run = new_run_dir(spark, "upsert_records")
    table, rejected = R.upsert(_records(spark, tables_dir), _commands(spark, tables_dir))
    rejected.write.mode("error").parquet(f"{run}/rejected")
    return write_table_version(table, f"{run}/records")


def update_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the updates applied: one outcome per request; the updated table is written."""
    run = new_run_dir(spark, "update_records")
    outcomes, table = R.update(_records(spark, tables_dir), _commands(spark, tables_dir))
    write_table_version(table, f"{run}/records")
    return outcomes


def delete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the deletes applied: one outcome per request; the table without them is written."""
    run = new_run_dir(spark, "delete_records")
    outcomes, table = R.delete(_records(spark, tables_dir), _commands(spark, tables_dir))
    write_table_version(table, f"{run}/records")
    return outcomes


def assign_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generated ids of the valid creates without a string id."""
    return R.assign_ids(_commands(spark, tables_dir))


def command_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome totals of the replayed log by op and status."""
    outcomes, _ = replay_log(spark, tables_dir)
    return R.status_counts(outcomes)


def list_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored record, unordered and unpaged, with the fixed schema (id, name)."""
    return _records(spark, tables_dir)


def records_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored record as the JSON object the record service returns."""
    recs = _records(spark, tables_dir)
    return recs.select("id", json_object(F.col("id"), F.col("name")).alias("json"))


def records_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes between the stored table and the table after the log, written beside it."""
    run = new_run_dir(spark, "records_diff")
    _, table = replay_log(spark, tables_dir)
    new = write_table_version(table, f"{run}/records")
    changes = R.diff(_records(spark, tables_dir), new)
    changes.write.mode("error").parquet(f"{run}/changes")
    return spark.read.schema("id string, change string, old_name string, new_name string") \
        .parquet(f"{run}/changes")


def audit_stored_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records that break the required-name rule: their ids."""
    return R.missing_names(_records(spark, tables_dir))


# Reference SQL (DuckDB) of what the jobs above compute, over views named
# after the input tables; the tests compare each job with its statement.

# Typed commands of the request log, one row per seq.
PARSED_REQUESTS_SQL = """
WITH reqs AS (SELECT DISTINCT seq, received_at, method, path, body FROM record_commands),
typed AS (
  SELECT *, CASE WHEN method = 'POST' AND path = '/applications' THEN 'create'
                 WHEN method = 'GET' AND path = '/applications' THEN 'list'
                 WHEN method = 'GET' AND path = '/applications/stream' THEN 'stream'
                 WHEN method = 'GET' AND regexp_full_match(path, '/applications/[^/]+') THEN 'get'
                 WHEN method = 'PUT' AND regexp_full_match(path, '/applications/[^/]+') THEN 'update'
                 WHEN method = 'DELETE' AND regexp_full_match(path, '/applications/application/[^/]+')
                   THEN 'delete' END AS op,
    CASE WHEN body IS NULL THEN false WHEN NOT json_valid(body) THEN false
         ELSE json_type(body) = 'OBJECT' END AS is_object
  FROM reqs
), commands AS (
  SELECT seq, received_at, op,
    CASE WHEN op IN ('get', 'update', 'delete')
           THEN regexp_extract(path, '^/applications/(?:application/)?([^/]+)$', 1)
         WHEN op = 'create' AND is_object AND json_type(body, '$.id') = 'VARCHAR'
           THEN json_extract_string(body, '$.id') END AS id,
    CASE WHEN op IN ('create', 'update') AND is_object AND json_type(body, '$.name') = 'VARCHAR'
           THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN op IN ('create', 'update') THEN
      CASE WHEN NOT is_object THEN 'bad_body'
           WHEN coalesce(json_type(body, '$.name'), '') <> 'VARCHAR' THEN 'no_name' END END AS error
  FROM typed
)
"""

PARSE_REQUESTS_SQL = PARSED_REQUESTS_SQL + """
SELECT seq, received_at, op, id, name, error FROM commands
"""

ASSIGN_RECORD_IDS_SQL = PARSED_REQUESTS_SQL + """
SELECT seq, substr(sha256('applications:' || seq), 1, 24) AS id
FROM commands WHERE op = 'create' AND error IS NULL AND id IS NULL
"""

# The log replayed on the stored table: outcomes and final table.
REPLAYED_LOG_SQL = PARSED_REQUESTS_SQL + """
, resolved AS (
  SELECT seq, op, error, name,
    CASE WHEN op = 'create' THEN
      CASE WHEN error IS NULL THEN coalesce(id, substr(sha256('applications:' || seq), 1, 24)) END
    ELSE id END AS id
  FROM commands
), keyed AS (
  SELECT seq, op, id, name, error, false AS initial FROM resolved WHERE id IS NOT NULL
  UNION ALL
  SELECT -9223372036854775808, NULL, id, name, NULL, true FROM applications
  WHERE id IN (SELECT id FROM resolved WHERE id IS NOT NULL)
), ev AS (
  SELECT *,
    CASE WHEN initial THEN true WHEN op = 'create' AND error IS NULL THEN true
         WHEN op = 'delete' THEN false END AS ex,
    (initial OR (op IN ('create', 'update') AND error IS NULL)) AS sets
  FROM keyed
), scan AS (
  SELECT *,
    coalesce(last_value(ex IGNORE NULLS) OVER w, false) AS existed,
    last_value(CASE WHEN sets THEN {'v': name} END IGNORE NULLS) OVER w AS named
  FROM ev
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), outcomes AS (
  SELECT seq, op, id,
    CASE WHEN error IS NOT NULL THEN 400 WHEN op = 'create' THEN 200 WHEN existed THEN 200
         ELSE 404 END::INTEGER AS status,
    CASE WHEN error IS NOT NULL THEN NULL WHEN op = 'create' THEN name
         WHEN op = 'update' AND existed THEN name WHEN op = 'get' AND existed THEN named.v END AS name
  FROM scan WHERE NOT initial
  UNION ALL
  SELECT seq, op, NULL,
    CASE WHEN error IS NOT NULL THEN 400 WHEN op IN ('list', 'stream') THEN 200 ELSE 404 END::INTEGER, NULL
  FROM resolved WHERE id IS NULL
), last_state AS (
  SELECT id, arg_max({'v': name}, seq) FILTER (WHERE sets) AS named,
         arg_max(ex, seq) FILTER (WHERE ex IS NOT NULL) AS ex
  FROM ev GROUP BY id
), final AS (
  SELECT id, named.v AS name FROM last_state WHERE ex
  UNION ALL
  SELECT id, name FROM applications WHERE id NOT IN (SELECT id FROM resolved WHERE id IS NOT NULL)
)
"""

APPLY_COMMAND_LOG_SQL = REPLAYED_LOG_SQL + "SELECT seq, op, id, status, name FROM outcomes"

RECORDS_AFTER_COMMANDS_SQL = REPLAYED_LOG_SQL + "SELECT id, name FROM final"

COMMAND_STATUS_COUNTS_SQL = REPLAYED_LOG_SQL + """
SELECT op, status, count(*)::BIGINT AS requests FROM outcomes GROUP BY op, status
"""

RECORDS_DIFF_SQL = REPLAYED_LOG_SQL + """
SELECT coalesce(o.id, n.id) AS id,
  CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS change,
  o.name AS old_name, n.name AS new_name
FROM applications o FULL OUTER JOIN final n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name
"""

LOOKUP_RECORDS_SQL = PARSED_REQUESTS_SQL + """
SELECT c.seq, c.id, CASE WHEN a.id IS NULL THEN 404 ELSE 200 END::INTEGER AS status, a.name
FROM commands c LEFT JOIN applications a ON a.id = c.id WHERE c.op = 'get'
"""

UPSERT_RECORDS_SQL = PARSED_REQUESTS_SQL + """
, creates AS (
  SELECT coalesce(id, substr(sha256('applications:' || seq), 1, 24)) AS id, name, seq
  FROM commands WHERE op = 'create' AND error IS NULL
), latest AS (SELECT id, arg_max(name, seq) AS name FROM creates GROUP BY id)
SELECT id, name FROM latest
UNION ALL SELECT id, name FROM applications WHERE id NOT IN (SELECT id FROM latest)
"""

UPDATE_RECORDS_SQL = PARSED_REQUESTS_SQL + """
SELECT c.seq, c.id,
  CASE WHEN c.error IS NOT NULL THEN 400 WHEN a.id IS NULL THEN 404 ELSE 200 END::INTEGER AS status,
  CASE WHEN c.error IS NULL AND a.id IS NOT NULL THEN c.name END AS name
FROM commands c LEFT JOIN applications a ON a.id = c.id WHERE c.op = 'update'
"""

DELETE_RECORDS_SQL = PARSED_REQUESTS_SQL + """
, deletes AS (
  SELECT seq, id, min(seq) OVER (PARTITION BY id) AS first_seq FROM commands WHERE op = 'delete'
)
SELECT d.seq, d.id,
  CASE WHEN a.id IS NOT NULL AND d.seq = d.first_seq THEN 200 ELSE 404 END::INTEGER AS status
FROM deletes d LEFT JOIN applications a ON a.id = d.id
"""

LIST_RECORDS_SQL = "SELECT id, name FROM applications"

AUDIT_STORED_RECORDS_SQL = "SELECT id FROM applications WHERE name IS NULL"

RECORDS_AS_JSON_SQL = "SELECT id, json_object('id', id, 'name', name) AS json FROM applications"
