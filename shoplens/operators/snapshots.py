"""Merging change sets into keyed snapshot tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(current: DataFrame, changes: DataFrame, key: Column | str, change_key: Column | str | None = None) -> DataFrame:
    """Change rows replace rows with the same key; other rows stay; new keys are added.

    ``key`` is evaluated on both tables (a column name or an expression over
    column names, such as ``lower(code)``). Applying the same change set twice
    gives the same table. If a change set repeats a key, its first row by the
    change columns' natural order is not guaranteed: pass one row per key.
    """
    key_expr = F.col(key) if isinstance(key, str) else key
    ck = key_expr if change_key is None else (F.col(change_key) if isinstance(change_key, str) else change_key)
    change_keys = changes.select(ck.alias("_k")).distinct()
    kept = current.withColumn("_k", key_expr).join(change_keys, "_k", "left_anti").drop("_k")
    return kept.unionByName(changes.select(*current.columns))
