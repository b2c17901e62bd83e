"""Payment mix: orders per gateway, folded by display title, with shares.

Counts are taken at order grain over identified orders and partial-aggregated
per (period, gateway id), so only a handful of rows per period reach the
title lookup. The gateway registry is a small dimension: it is broadcast after
its size is checked and joined normally otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import CARD_METHOD_ID, CARD_TITLE, card_like, share
from shoplens.operators.orders import identified_orders
from shoplens.operators.periods import Period, tag_periods
from shoplens.operators.sizing import broadcast_if_small

PERIOD_KEY = ["period_id", "role"]


def gateway_counts(identified: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Identified orders per raw gateway id (case kept); missing and '' ids are skipped."""
    method = F.col("payment_method")
    return (
        identified.where(method.isNotNull() & (method != F.lit("")))
        .groupBy(*group_cols, method.alias("gateway_id"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def payment_counts(qualifying: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Identified in-period orders per (period, raw gateway id)."""
    tagged = tag_periods(identified_orders(qualifying), periods)
    return gateway_counts(tagged, PERIOD_KEY)


def fold_methods(counts: DataFrame, gateways: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Titles from the registry (else the id); card-like gateways fold into one row.

    Other gateways merge by exact title and keep the smallest id. Rows with no
    orders are dropped.
    """
    registry = broadcast_if_small(gateways.select("gateway_id", "title"))
    titled = counts.join(registry, "gateway_id", "left").withColumn(
        "title", F.coalesce(F.col("title"), F.col("gateway_id"))
    )
    is_card = card_like(F.col("gateway_id"), F.col("title"))
    keyed = titled.select(
        *group_cols,
        F.when(is_card, F.lit(CARD_TITLE)).otherwise(F.col("title")).alias("title"),
        F.when(is_card, F.lit(CARD_METHOD_ID)).otherwise(F.col("gateway_id")).alias("method_id"),
        "orders",
    )
    return (
        keyed.groupBy(*group_cols, "title")
        .agg(F.min("method_id").alias("method_id"), F.sum("orders").alias("orders"))
        .where(F.col("orders") > 0)
    )


def payment_mix(counts: DataFrame, gateways: DataFrame, group_cols: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Folded methods per group, ranked by orders descending, then method id."""
    folded = fold_methods(counts, gateways, group_cols)
    # At most one row per title per group: the window holds a few rows.
    order = Window.partitionBy(*group_cols).orderBy(F.col("orders").desc(), F.col("method_id").asc())
    return folded.select(*group_cols, "method_id", "title", "orders", F.row_number().over(order).cast("int").alias("rank"))


def payment_share(mix: DataFrame, order_counts: DataFrame, group_cols: Sequence[str] = PERIOD_KEY) -> DataFrame:
    """Each method's share of all qualifying orders of the group (email or not)."""
    joined = mix.join(order_counts, list(group_cols), "left")
    return joined.select(
        *group_cols,
        "title",
        "orders",
        share(F.col("orders"), F.coalesce(F.col("total_orders"), F.lit(0))).alias("share"),
    )
