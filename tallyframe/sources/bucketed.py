"""A keyed table in hash buckets of its ids, with numbered versions that share unchanged buckets.

Version ``n`` is a small list of folders, one for each bucket that has rows. A
new version writes only the buckets that changed and takes the others from the
version before, so a change costs what its buckets hold, not what the table
holds. Like all versions, it counts once it is committed and is never changed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.schemas import APPLICATION_RECORD
from tallyframe.sources import versioned

BUCKETS = 32  # choose it so that a bucket holds some hundred MB
FOLDERS = "bucket int, folder string"


def bucket_of(record_id: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(record_id), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, root: str, version: int) -> dict[int, str]:
    """Where each bucket of a version lies; at most one entry for each bucket."""
    return {r.bucket: r.folder for r in versioned.read_version(spark, root, version).collect()}


def write_version(records: DataFrame, root: str, version: int, buckets: int = BUCKETS,
                  changed: Iterable[int] | None = None) -> bool:
    """Commit ``records`` as the new content of the ``changed`` buckets (default: of all buckets).

    Other buckets stay as in the version before. Returns False, and writes
    nothing, when the version is already committed.
    """
    spark = records.sparkSession
    if versioned.is_committed(spark, root, version):
        return False
    kept = {}
    if changed is not None:
        before = versioned.version_before(spark, root, version)
        kept = {b: f for b, f in _folders(spark, root, before).items() if b not in set(changed)}
    parts = records.withColumn("bucket", bucket_of(F.col("id"), buckets)).repartition("bucket")
    name = versioned.version_name(version)
    versioned.write_once(parts.sortWithinPartitions("bucket", "id"), f"{root}/_buckets", name, partition_by="bucket")
    written = versioned.committed_attempt(spark, f"{root}/_buckets", name)
    found = {int(f.rsplit("=", 1)[1]): f for f in versioned.subfolders(spark, written) if "/bucket=" in f}
    rows = spark.createDataFrame(sorted((kept | found).items()), FOLDERS)
    return versioned.write_version(rows.coalesce(1), root, version)


def read_version(spark: SparkSession, root: str, version: int, buckets: Iterable[int] | None = None) -> DataFrame:
    """The records of a version, or only those in some of its ``buckets``."""
    folders = _folders(spark, root, version)
    wanted = [f for b, f in sorted(folders.items()) if buckets is None or b in set(buckets)]
    if not wanted:
        return spark.createDataFrame([], APPLICATION_RECORD)
    return spark.read.schema(APPLICATION_RECORD).parquet(*wanted)
