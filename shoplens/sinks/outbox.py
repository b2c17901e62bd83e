"""JSON outbox: one JSON document per line, in a new folder per run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import new_version_dir


def write_json_outbox(df: DataFrame, name: str) -> str:
    """Write ``df`` as JSON lines to a fresh outbox folder and return its path."""
    path = new_version_dir(df.sparkSession, name)
    df.write.mode("errorifexists").json(path)
    return path
