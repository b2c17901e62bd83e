"""Data-quality checks on the raw shop tables, run before reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import PLAIN_DECIMAL
from shoplens.sources.shop import ORDER_MONEY_KEYS


def duplicate_keys(meta: DataFrame, entity_col: str) -> DataFrame:
    """(entity, key) pairs stored more than once."""
    return meta.groupBy(entity_col, "meta_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def orphan_meta(meta: DataFrame, entity_col: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Attribute rows whose entity is absent from the parent table."""
    parents = parent.select(F.col(parent_key).alias(entity_col))
    return meta.join(parents, entity_col, "left_anti")


def bad_money(meta: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Money attribute rows whose text is not a plain decimal number (NULL included)."""
    value = F.col("meta_value")
    return meta.where(F.col("meta_key").isin(list(keys)) & ~F.coalesce(value.rlike(PLAIN_DECIMAL), F.lit(False)))


def missing_email(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Order posts without a billing email attribute, or whose first one is ''."""
    emails = (
        postmeta.where(F.col("meta_key") == F.lit("_billing_email"))
        .groupBy("post_id")
        .agg(F.min_by("meta_value", "meta_id").alias("email"))
    )
    orders = posts.where(F.col("post_type") == F.lit("shop_order")).select(F.col("ID").alias("post_id"))
    joined = orders.join(emails, "post_id", "left")
    # A present attribute with NULL text counts as missing too.
    return joined.where(F.coalesce(F.col("email"), F.lit("")) == F.lit(""))


def raw_quality_audit(
    posts: DataFrame,
    postmeta: DataFrame,
    items: DataFrame,
    itemmeta: DataFrame,
    users: DataFrame,
    usermeta: DataFrame,
) -> DataFrame:
    """One row per (table, defect) with the number of affected rows or pairs (zeros listed)."""
    checks = [
        ("shop_postmeta", "duplicate_key", duplicate_keys(postmeta, "post_id")),
        ("order_line_meta", "duplicate_key", duplicate_keys(itemmeta, "order_item_id")),
        ("site_usermeta", "duplicate_key", duplicate_keys(usermeta, "user_id")),
        ("shop_postmeta", "orphan_meta", orphan_meta(postmeta, "post_id", posts, "ID")),
        ("order_line_meta", "orphan_meta", orphan_meta(itemmeta, "order_item_id", items, "order_item_id")),
        ("site_usermeta", "orphan_meta", orphan_meta(usermeta, "user_id", users, "ID")),
        ("shop_postmeta", "bad_money", bad_money(postmeta, ORDER_MONEY_KEYS)),
        ("order_line_meta", "bad_money", bad_money(itemmeta, ("_line_total",))),
        ("shop_posts", "missing_email", missing_email(posts, postmeta)),
    ]
    out = None
    for table, defect, rows in checks:
        counted = rows.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.lit(defect).alias("defect"), F.col("n").cast("bigint")
        )
        out = counted if out is None else out.unionByName(counted)
    return out
