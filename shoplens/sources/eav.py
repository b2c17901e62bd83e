"""Pivot of entity-attribute-value rows into one typed row per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_attributes(
    meta: DataFrame,
    entity_col: str,
    order_col: str,
    keys: Sequence[str],
    key_col: str = "meta_key",
    value_col: str = "meta_value",
) -> DataFrame:
    """One row per entity with one text column per requested key.

    Each column holds the value of the row with the lowest ``order_col`` for
    that (entity, key); a missing key is NULL. Only the requested keys are
    read (the filter reaches the Parquet scan), and the pivot is a single
    aggregation keyed by entity, so a later join on the entity id reuses its
    partitioning.
    """
    wanted = meta.where(F.col(key_col).isin(list(keys))).select(entity_col, order_col, key_col, value_col)
    aggs = [
        F.min_by(F.col(value_col), F.when(F.col(key_col) == F.lit(k), F.col(order_col))).alias(k)
        for k in keys
    ]
    return wanted.groupBy(entity_col).agg(*aggs)
