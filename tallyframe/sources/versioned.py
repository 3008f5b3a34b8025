"""Write-once folders: numbered table versions and per-micro-batch outputs.

Every write goes to a new attempt folder ``<parent>/<name>/<attempt id>``
and counts once Spark's commit marker (``_SUCCESS``) is present in it. So a
name is looked up in its own folder, however many others there are.
When a committed attempt of a name exists, writing that name again does
nothing, so a replayed micro-batch or a retried job changes nothing; an
attempt that failed leaves a folder without a marker, which readers skip
(its data is still under Spark's ``_temporary``) and which is never
deleted. Nothing here removes or overwrites files.

A keyed table keeps version ``n`` under the name ``version-<n>``. Writers
never write the version they read: each change produces the next version
beside the old one. This is a thin sink for one writer; a deployment that
needs concurrent writers or ``MERGE`` should use a table format with them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_WIDTH = 9
_VERSION = re.compile(r"^version-(\d+)$")


def version_name(version: int) -> str:
    return f"version-{version:0{_WIDTH}d}"


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:0{_WIDTH}d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory()]


def last_numbered_file(spark: SparkSession, folder: str) -> int | None:
    """The greatest number that is the name of a file in ``folder``, such as the last commit of a checkpoint."""
    fs, jpath = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return max((int(name) for name in names if name.isdigit()), default=None)


def committed_attempt(spark: SparkSession, parent: str, name: str) -> str | None:
    """Path of the committed attempt folder of ``name`` under ``parent``, if any."""
    fs, pattern = _fs(spark, f"{parent.rstrip('/')}/{name}/*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    paths = sorted(str(s.getPath().getParent().toString()) for s in found)
    return paths[0] if paths else None


def write_once(df: DataFrame, parent: str, name: str, fmt: str = "parquet",
               sort_within_by: str | None = None, partition_by: str | None = None) -> bool:
    """Write ``df`` as ``name`` under ``parent`` unless a committed attempt exists.

    Returns False when it was already written. ``sort_within_by`` sorts rows
    inside each file so that parquet row-group statistics let point reads on
    that column skip most of a file.
    """
    spark = df.sparkSession
    if committed_attempt(spark, parent, name) is not None:
        return False
    out = df.sortWithinPartitions(sort_within_by) if sort_within_by else df
    writer = out.write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(f"{parent.rstrip('/')}/{name}/{uuid.uuid4().hex[:12]}")
    return True


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """All committed version numbers under ``root``, ascending."""
    fs, pattern = _fs(spark, f"{root.rstrip('/')}/version-*/*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    versions = set()
    for status in found:
        match = _VERSION.match(status.getPath().getParent().getParent().getName())
        if match:
            versions.add(int(match.group(1)))
    return sorted(versions)


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return committed_attempt(spark, root, version_name(version)) is not None


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The committed version that ``version`` follows; usually the one below it, found without listing the others."""
    if version > 0 and is_committed(spark, root, version - 1):
        return version - 1
    return max((v for v in committed_versions(spark, root) if v < version), default=None)


def version_path(spark: SparkSession, root: str, version: int) -> str:
    """Folder holding the committed files of ``version``."""
    path = committed_attempt(spark, root, version_name(version))
    if path is None:
        raise FileNotFoundError(f"version {version} is not committed under {root}")
    return path


def read_version(spark: SparkSession, root: str, version: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read ``version`` (default: the latest committed one) of the table at ``root``."""
    if version is None:
        version = latest_version(spark, root)
        if version is None:
            raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(spark, root, version))


def write_version(df: DataFrame, root: str, version: int, *,
                  sort_within_by: str | None = None) -> bool:
    """Write ``df`` as ``version`` unless that version is already committed."""
    return write_once(df, root, version_name(version), sort_within_by=sort_within_by)


def read_committed(spark: SparkSession, parent: str, schema: StructType | str,
                   fmt: str = "parquet") -> DataFrame:
    """Read what was committed under every name below ``parent`` (empty when nothing was)."""
    fs, pattern = _fs(spark, f"{parent.rstrip('/')}/*/*/_SUCCESS")
    attempts = sorted(str(s.getPath().getParent().toString()) for s in (fs.globStatus(pattern) or []))
    paths = list({path.rsplit("/", 1)[0]: path for path in reversed(attempts)}.values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(paths)
