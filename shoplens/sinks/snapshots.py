"""Versioned table writes.

Parquet has no MERGE, so every change is written as a new version folder and
never over its input. Reading the written version back cuts the lineage: a
later stage (or a retried one) reads stable files instead of recomputing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoplens.session import new_version_dir


def write_version(
    df: DataFrame, table: str, partition_by: Sequence[str] | None = None, path: str | None = None
) -> str:
    """Write ``df`` as a new version of ``table`` and return its folder."""
    target = path or new_version_dir(df.sparkSession, table)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def write_and_read(df: DataFrame, table: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write a new version and return a DataFrame over the written files."""
    target = write_version(df, table, partition_by)
    return df.sparkSession.read.parquet(target)
