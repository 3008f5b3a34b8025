"""Versioned parquet tables: commit markers, replays and the latest version."""

from __future__ import annotations

import os
import tempfile

from tallyframe.sources import versioned


def test_versions_commit_once_and_replays_change_nothing(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tallyframe-versions-"), "records")
    assert versioned.latest_version(spark, root) is None
    first = spark.createDataFrame([("a", "alpha")], "id string, name string")
    second = spark.createDataFrame([("a", "alpha"), ("b", "beta")], "id string, name string")
    assert versioned.write_version(first, root, 1)
    assert versioned.write_version(second, root, 2, sort_within_by="id")
    # A replay of version 2 with other rows is ignored: committed versions never change.
    assert not versioned.write_version(first, root, 2)
    assert versioned.committed_versions(spark, root) == [1, 2]
    assert sorted(versioned.read_version(spark, root).collect()) == sorted(second.collect())
    assert versioned.read_version(spark, root, 1).collect() == first.collect()


def test_uncommitted_leftover_is_skipped_and_kept(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="tallyframe-versions-"), "records")
    # A folder without the commit marker, as a failed attempt would leave it.
    leftover = os.path.join(root, versioned.version_name(1), "failedattempt", "_temporary")
    os.makedirs(leftover)
    assert versioned.committed_versions(spark, root) == []
    rows = spark.createDataFrame([("x", "y")], "id string, name string")
    assert versioned.write_version(rows, root, 1)
    assert versioned.committed_versions(spark, root) == [1]
    assert os.path.isdir(leftover)
    assert versioned.read_version(spark, root, 1).collect() == rows.collect()
