"""What the referral programme yields per referrer, and which rewards look undeserved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import lower_or_none
from shoplens.operators.referrals import attribute_referrals, trigger_orders
from shoplens.session import materialize
from shoplens.sources.shop import coupon_lookup


def credited_orders(
    status_log: DataFrame, orders: DataFrame, order_coupons: DataFrame, coupons: DataFrame, users: DataFrame
) -> DataFrame:
    """Every completed order that a referral code is to be thanked for, rewarded already or not, credited once."""
    triggers = trigger_orders(status_log, orders.withColumn("reward_processed", F.lit(False)))
    return attribute_referrals(triggers, order_coupons, coupons, users)


def referral_funnel(
    credited: DataFrame, orders: DataFrame, order_coupons: DataFrame, coupons: DataFrame, users: DataFrame
) -> DataFrame:
    """Per referrer: orders that used a code, orders credited, rewards issued and rewards used.

    A referrer is a user whom a coupon names as such, or who has earned a reward; counts may be 0. Uses are counted per
    code and order before they meet the referrers, so a popular code's orders never gather in one task.
    """
    known = users.select("user_id")
    live = materialize(coupon_lookup(coupons).select("code_key", "referrer_user_id", "usage_count"))
    named = coupons.where(F.col("status") != F.lit("trash")).select(F.col("referrer_user_id").alias("user_id"))
    entries = users.select("user_id", F.explode("earned_codes").alias("code"))
    referrers = named.unionByName(entries.select("user_id")).distinct().join(known, "user_id", "left_semi")

    placed = order_coupons.join(orders.select("order_id"), "order_id", "left_semi")
    applied = placed.select("order_id", F.lower("code").alias("code_key")).distinct()
    owned = live.where(F.col("referrer_user_id").isNotNull()).select("code_key", F.col("referrer_user_id").alias("user_id"))
    uses = applied.join(owned, "code_key").distinct().groupBy("user_id").agg(F.countDistinct("order_id").alias("code_uses"))
    earned = credited.groupBy(F.col("referrer_id").alias("user_id")).agg(F.count(F.lit(1)).alias("attributed_orders"))
    used = live.where(F.col("usage_count") > 0).select("code_key", F.lit(True).alias("used"))
    rewards = (
        entries.withColumn("code_key", F.lower("code"))
        .join(used, "code_key", "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rewards_issued"), F.count_if("used").alias("rewards_used"))
    )
    funnel = referrers.join(uses, "user_id", "left").join(earned, "user_id", "left").join(rewards, "user_id", "left")
    counts = ["code_uses", "attributed_orders", "rewards_issued", "rewards_used"]
    return funnel.select("user_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts])


def referral_abuse(credited: DataFrame, orders: DataFrame) -> DataFrame:
    """Credited orders whose buyer seems to be the referrer or had used the one-time code before, with the first reason.

    ``own_email``: the order has the referrer's email. ``shared_email``: the referrer has ordered with the order's email.
    ``used_before``: an earlier credited order has the same email and code. Orders without an email are left out.
    """
    email = lower_or_none("billing_email")
    placed = orders.select("order_id", "order_ts", email.alias("email"), "user_id").where(F.col("email").isNotNull())
    rows = credited.join(placed.drop("user_id"), "order_id").withColumn("code_key", F.lower("code"))
    # one row per buyer and email, and per email and code: written first, so that the joins can split a hot email
    bought = materialize(
        placed.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("referrer_id"), "email").distinct()
    )
    rows = materialize(rows.select("order_id", "order_ts", "email", "code_key", "referrer_id", "referrer_email"))
    firsts = materialize(rows.groupBy("email", "code_key").agg(F.min(F.struct("order_ts", "order_id")).alias("first")))
    known = rows.join(bought.withColumn("shared", F.lit(True)), ["referrer_id", "email"], "left").join(firsts, ["email", "code_key"])
    reason = (
        F.when(F.col("email") == F.lower("referrer_email"), "own_email")
        .when(F.col("shared"), "shared_email")
        .when(F.col("first.order_id") != F.col("order_id"), "used_before")
    )
    return known.select("order_id", "referrer_id", reason.alias("reason")).where(F.col("reason").isNotNull())
