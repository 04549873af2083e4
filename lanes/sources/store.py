"""Versioned table writes under the shared work folder.

A job never overwrites the table it reads: each write goes to a fresh version folder
and the reader is handed that folder.  Reading back the written version also cuts the
lineage, so a lost executor re-reads files instead of recomputing the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanes.config import new_version_path


def write_version(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``table``; returns the version's path."""
    path = new_version_path(spark, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(spark: SparkSession, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version of ``table`` and return a DataFrame over the written files."""
    path = write_version(spark, df, table, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
