"""Readers for the input tables, batch and streaming, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read parquet files at ``path`` (a folder or glob) as a stream of ``name`` rows.

    Files are taken oldest first, so a folder that receives one file per
    micro-batch replays in arrival order.
    """
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
