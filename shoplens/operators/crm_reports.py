"""What the CRM should know about the shop, and what it promised that the shop can't keep."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.operators.customers import lifetime_bucket
from shoplens.operators.orders import identified_orders, with_net_revenue
from shoplens.operators.wallet import match_crm_profiles
from shoplens.sources.shop import coupon_lookup


def crm_coupon_gaps(matches: DataFrame, crm_codes: DataFrame, coupons: DataFrame, today: dt.date) -> DataFrame:
    """Codes the CRM gave a user that can't be used in the shop as of ``today``, each with the first reason that applies.

    ``missing``, ``unpublished``, ``expired`` or ``used_up``. Allow-lists don't matter, since the coupon sync extends them.
    """
    codes = crm_codes.where(F.col("unique_code") != F.lit("")).select("profile_id", F.lower("unique_code").alias("code"))
    given = matches.select("user_id", "profile_id").join(codes, "profile_id").select("user_id", "code").distinct()
    live = coupon_lookup(coupons).select(
        F.col("code_key").alias("code"), "coupon_id", "status", "expires_at", "usage_limit", "usage_count"
    )
    midnight = F.lit(dt.datetime.combine(today, dt.time(), tzinfo=dt.timezone.utc)).cast("timestamp")
    reason = (
        F.when(F.col("coupon_id").isNull(), "missing")
        .when(F.col("status") != "publish", "unpublished")
        .when(F.col("expires_at") < midnight, "expired")
        .when((F.col("usage_limit") > 0) & (F.col("usage_count") >= F.col("usage_limit")), "used_up")
    )
    return given.join(live, "code", "left").select("user_id", "code", reason.alias("reason")).where(F.col("reason").isNotNull())


def crm_segment_updates(qualifying: DataFrame, profiles: DataFrame) -> DataFrame:
    """Segment, order count, net revenue and last order of every customer with a CRM profile, with or without an account."""
    customers = with_net_revenue(identified_orders(qualifying)).groupBy("email").agg(
        F.count(F.lit(1)).alias("lifetime_orders"),
        F.sum("net").cast(MONEY).alias("net_revenue"),
        F.max("order_ts").alias("last_order_ts"),
    )
    known = match_crm_profiles(customers.withColumn("user_id", F.lit(None)), profiles).select("email", "profile_id")
    return customers.join(known, "email").select(
        "email",
        "profile_id",
        lifetime_bucket(F.col("lifetime_orders")).alias("segment"),
        "lifetime_orders",
        "net_revenue",
        "last_order_ts",
    )


def segment_payloads(updates: DataFrame) -> DataFrame:
    """One CRM profile update document per customer."""
    properties = F.struct("segment", "lifetime_orders", "net_revenue", "last_order_ts")
    profile = F.struct(
        F.lit("profile").alias("type"),
        F.col("profile_id").alias("id"),
        F.struct(properties.alias("properties")).alias("attributes"),
    )
    return updates.select(profile.alias("data"))
