"""Referral programme: referral codes, attribution of completed orders and rewards.

A referral coupon carries its owner's user id. When an order completes, the
first applied code whose coupon names an existing user other than the buyer
earns that user a reward coupon. Everything runs over whole tables: all users
without a code, all unprocessed completed orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, format_utc
from shoplens.operators.codes import CodesInUse, assign_unique_codes
from shoplens.operators.ranking import rank_within
from shoplens.session import materialize
from shoplens.sources.shop import coupon_lookup

REWARD_PREFIX = "GIFT-"
REWARD_LIFETIME = dt.timedelta(days=60)
REFERRAL_CODE_LENGTH = 8
REWARD_CODE_LENGTH = 6


def _session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def amount_text(amount: Decimal | float | int | str) -> str:
    """The amount as a plain number: 10 for 10.00, 7.5 for 7.50."""
    value = Decimal(str(amount)).normalize()
    text = format(value, "f")
    return text


def taken_code_keys(coupons: DataFrame, users: DataFrame) -> DataFrame:
    """Lower-cased codes already in use: every coupon post and every stored referral code."""
    return (
        coupons.select(F.lower("code").alias("code_key"))
        .unionByName(users.where(F.col("referral_code").isNotNull()).select(F.lower("referral_code").alias("code_key")))
        .where(F.col("code_key").isNotNull())
    )


def issue_referral_codes(users: DataFrame, coupons: DataFrame, amount: Decimal | float | int, key: str) -> DataFrame:
    """A new 8-character code and referral coupon for every user without a code."""
    needing = users.where(F.col("referral_code").isNull()).select("user_id")
    codes = assign_unique_codes(
        needing, "user_id", taken_code_keys(coupons, users), key, "referral", REFERRAL_CODE_LENGTH
    )
    return codes.select(
        "user_id",
        "code",
        F.lit("fixed_cart").alias("discount_type"),
        F.lit(Decimal(str(amount))).cast(MONEY).alias("amount"),
        F.lit(True).alias("individual_use"),
        F.lit(0).alias("usage_limit"),
        F.lit(1).alias("usage_limit_per_user"),
        F.lit(None).cast("timestamp").alias("expires_at"),
        F.col("user_id").alias("referrer_user_id"),
    )


def sync_referral_amounts(users: DataFrame, coupons: DataFrame, amount: Decimal | float | int) -> DataFrame:
    """Users whose existing (not trashed) referral coupon is priced differently from ``amount``."""
    live = coupon_lookup(coupons).select("code_key", "coupon_id", F.col("code").alias("coupon_code"), F.col("amount").alias("old_amount"))
    with_code = users.where(F.col("referral_code").isNotNull()).select("user_id", "referral_code")
    new_amount = F.lit(Decimal(str(amount))).cast(MONEY)
    joined = with_code.join(live, F.lower(with_code["referral_code"]) == live["code_key"], "inner")
    return joined.where(F.col("old_amount") != new_amount).select(
        "user_id", "coupon_id", F.col("coupon_code").alias("code"), "old_amount", new_amount.alias("new_amount")
    )


def trigger_orders(status_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with a ``completed`` status row, an existing order post and no reward yet."""
    completed = status_log.where(F.col("status") == F.lit("completed")).select("order_id").distinct()
    open_orders = orders.where(~F.col("reward_processed")).select(
        "order_id", F.coalesce(F.col("user_id"), F.lit(0).cast("bigint")).alias("buyer_id")
    )
    return completed.join(open_orders, "order_id", "inner")


def attribute_referrals(
    triggers: DataFrame, order_coupons: DataFrame, coupons: DataFrame, users: DataFrame
) -> DataFrame:
    """For each trigger order, the first applied code that earns its referrer a reward.

    A code qualifies when its (not trashed) coupon names an existing user who
    is not the buyer (a guest buyer is user 0). Later codes are ignored.
    """
    referral = coupon_lookup(coupons).where(F.col("referrer_user_id").isNotNull()).select("code_key", "referrer_user_id")
    referral = materialize(referral)  # lets the join split a hot promo code
    referrers = users.select(
        F.col("user_id").alias("referrer_id"), F.col("email").alias("referrer_email"), F.col("login").alias("referrer_login")
    )
    applied = order_coupons.join(triggers, "order_id", "inner")
    matched = applied.join(referral, F.lower(applied["code"]) == referral["code_key"], "inner")
    eligible = matched.join(referrers, matched["referrer_user_id"] == referrers["referrer_id"], "inner").where(
        F.col("referrer_id") != F.col("buyer_id")
    )
    first = eligible.groupBy("order_id").agg(
        F.min_by(
            F.struct("buyer_id", "code", "referrer_id", "referrer_email", "referrer_login"), F.col("item_id")
        ).alias("a")
    )
    return first.select("order_id", "a.buyer_id", "a.code", "a.referrer_id", "a.referrer_email", "a.referrer_login")


def issue_rewards(
    attributions: DataFrame,
    taken_keys: DataFrame | CodesInUse,
    amount: Decimal | float | int,
    issued_at: dt.datetime,
    key: str,
) -> DataFrame:
    """One reward coupon per attributed order, restricted to the referrer's email, valid 60 days."""
    codes = assign_unique_codes(
        attributions.select("order_id"), "order_id", taken_keys, key, "reward", REWARD_CODE_LENGTH, REWARD_PREFIX
    )
    issued = F.lit(issued_at).cast("timestamp")
    return attributions.drop("code").join(codes, "order_id", "inner").select(
        "order_id",
        "referrer_id",
        "code",
        F.lit(Decimal(str(amount))).cast(MONEY).alias("amount"),
        F.lit("fixed_cart").alias("discount_type"),
        F.lit(True).alias("individual_use"),
        F.lit(1).alias("usage_limit"),
        F.array(F.col("referrer_email")).alias("allowed_emails"),
        issued.alias("issued_at"),
        # exact elapsed time, independent of the session time zone's daylight saving
        F.timestamp_micros(F.unix_micros(issued) + F.lit(int(REWARD_LIFETIME.total_seconds()) * 1_000_000)).alias(
            "expires_at"
        ),
    )


def existing_ledger(users: DataFrame) -> DataFrame:
    """Stored earned-code lists as ledger rows (user_id, seq, code, order_id NULL)."""
    return users.select("user_id", F.posexplode("earned_codes").alias("pos", "code")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("seq"), "code", F.lit(None).cast("bigint").alias("order_id")
    )


def append_reward_ledger(ledger: DataFrame, rewards: DataFrame) -> DataFrame:
    """Existing entries unchanged, then each referrer's new rewards by order id."""
    last = ledger.groupBy("user_id").agg(F.max("seq").alias("last_seq"))
    new = rewards.select(F.col("referrer_id").alias("user_id"), "code", "order_id")
    ranked = rank_within(new, ["user_id"], [F.col("order_id").asc()], "n")
    appended = ranked.join(last, "user_id", "left").select(
        "user_id",
        (F.coalesce(F.col("last_seq"), F.lit(0)) + F.col("n")).cast("int").alias("seq"),
        "code",
        "order_id",
    )
    return ledger.select("user_id", "seq", "code", "order_id").unionByName(appended)


def mark_rewarded_orders(rewards: DataFrame, attributions: DataFrame, amount: Decimal | float | int) -> DataFrame:
    """Processed flag and audit note for rewarded orders only."""
    logins = attributions.select("order_id", "referrer_login")
    joined = rewards.select("order_id", "code").join(logins, "order_id", "inner")
    note = F.concat(
        F.lit("Referral Reward ("),
        F.col("code"),
        F.lit(f") of amount {amount_text(amount)} sent to: "),
        F.col("referrer_login"),
    )
    return joined.select("order_id", F.lit(True).alias("reward_processed"), note.alias("note"))


def reward_statement(users: DataFrame, coupons: DataFrame, now: dt.datetime) -> DataFrame:
    """Each user's earned rewards, newest first, skipping codes whose coupon is gone.

    ``USED`` if the coupon was used at all; else ``EXPIRED`` once ``now`` is
    past its expiry; else ``AVAILABLE``. No expiry reads ``Lifetime``.
    """
    entries = users.select("user_id", F.posexplode("earned_codes").alias("pos", "code"))
    live = coupon_lookup(coupons).select("code_key", "amount", "usage_count", "expires_at")
    kept = entries.join(live, F.lower(entries["code"]) == live["code_key"], "inner")
    now_ts = F.lit(now).cast("timestamp")
    status = (
        F.when(F.col("usage_count") > 0, F.lit("USED"))
        .when(F.col("expires_at").isNotNull() & (now_ts > F.col("expires_at")), F.lit("EXPIRED"))
        .otherwise(F.lit("AVAILABLE"))
    )
    # Newest first: the last stored entry gets position 1, counting kept
    # entries only. A user's entries all come from one stored list value, so
    # the per-user window is bounded by the size of that one value.
    newest_first = Window.partitionBy("user_id").orderBy(F.col("pos").desc())
    ranked = kept.withColumn("position", F.row_number().over(newest_first).cast("int"))
    return ranked.select(
        "user_id",
        "position",
        "code",
        "amount",
        F.coalesce(format_utc(F.col("expires_at"), "dd MMM yyyy", _session_zone(kept)), F.lit("Lifetime")).alias(
            "expiry_text"
        ),
        status.alias("status"),
    )
