"""Referral and reward jobs over a raw shop export folder.

The batch reward job attributes every unprocessed completed order, issues the
reward coupons, appends them to the referrers' ledgers and flags the orders,
writing each table as a new version. Rerunning it on its own output issues
nothing, because the rewarded orders are then flagged.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY
from shoplens.operators import referrals as R
from shoplens.operators.snapshots import upsert
from shoplens.sinks.snapshots import write_and_read, write_version
from shoplens.sources import shop
from shoplens.session import materialize
from shoplens.sources.raw import RawTables

DEFAULT_AMOUNT = Decimal("10")
DEFAULT_ISSUED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
_DEMO_KEY = "shoplens-demo-key"


def code_key(spark: SparkSession) -> str:
    """Secret for code generation: ``spark.shoplens.codeKey``, else a demo key."""
    return spark.conf.get("spark.shoplens.codeKey", None) or _DEMO_KEY


@dataclass
class ShopState:
    """Typed tables the referral jobs read and update."""

    orders: DataFrame
    order_coupons: DataFrame
    coupons: DataFrame
    users: DataFrame

    @property
    def ledger(self) -> DataFrame:
        return R.existing_ledger(self.users)


def load_shop_state(spark: SparkSession, data_dir: str) -> ShopState:
    """Typed orders, applied coupons, coupons and users from the raw export."""
    raw = RawTables(spark, data_dir)
    return ShopState(
        orders=shop.build_orders(raw.shop_posts, raw.shop_postmeta),
        order_coupons=shop.build_order_coupons(raw.order_line_items),
        coupons=shop.build_coupons(raw.shop_posts, raw.shop_postmeta),
        users=shop.build_users(raw.site_users, raw.site_usermeta),
    )


def load_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order status log."""
    return RawTables(spark, data_dir).order_status_log


def attributions(state: ShopState, status_log: DataFrame) -> DataFrame:
    """Unprocessed completed orders attributed to their first eligible referral code."""
    triggers = R.trigger_orders(status_log, state.orders)
    return R.attribute_referrals(triggers, state.order_coupons, state.coupons, state.users)


def reward_coupon_rows(rewards: DataFrame, coupons: DataFrame) -> DataFrame:
    """Reward coupons in the coupon table's layout (no post id until imported)."""
    return rewards.select(
        F.lit(None).cast("bigint").alias("coupon_id"),
        "code",
        F.lit("publish").alias("status"),
        F.col("issued_at").cast("timestamp_ntz").alias("created_at"),
        "discount_type",
        "amount",
        "individual_use",
        "usage_limit",
        F.lit(0).alias("usage_limit_per_user"),
        F.lit(0).alias("usage_count"),
        "expires_at",
        "allowed_emails",
        F.lit(None).cast("bigint").alias("referrer_user_id"),
    ).select(*coupons.columns)


def reward_batch(
    state: ShopState,
    status_log: DataFrame,
    amount: Decimal | float | int = DEFAULT_AMOUNT,
    issued_at: dt.datetime = DEFAULT_ISSUED_AT,
    key: str = _DEMO_KEY,
) -> dict[str, DataFrame]:
    """All outputs of one reward run: rewards, coupons, ledger, order flags and notes."""
    attributed = materialize(attributions(state, status_log))
    rewards = R.issue_rewards(attributed, R.taken_code_keys(state.coupons, state.users), amount, issued_at, key)
    flags = R.mark_rewarded_orders(rewards, attributed, amount)
    ledger = R.append_reward_ledger(state.ledger, rewards)
    coupons = state.coupons.unionByName(reward_coupon_rows(rewards, state.coupons))
    flagged = flags.select("order_id", F.lit(True).alias("_flag"))
    orders = (
        state.orders.join(flagged, "order_id", "left")
        .withColumn("reward_processed", F.col("reward_processed") | F.coalesce(F.col("_flag"), F.lit(False)))
        .drop("_flag")
    )
    return {"rewards": rewards, "flags": flags, "ledger": ledger, "coupons": coupons, "orders": orders}


def write_reward_batch(outputs: dict[str, DataFrame]) -> dict[str, str]:
    """Write every output as a new version; the rewards table first, then the rest."""
    return {name: write_version(df, f"reward_batch/{name}") for name, df in outputs.items()}


# ---------------------------------------------------------------- queries


def run_issue_referral_codes(spark: SparkSession, data_dir: str, amount: Decimal | float | int = DEFAULT_AMOUNT) -> DataFrame:
    """New referral codes and coupons for users without one; users and coupons written as new versions."""
    state = load_shop_state(spark, data_dir)
    issued = R.issue_referral_codes(state.users, state.coupons, amount, code_key(spark))
    issued = write_and_read(issued, "referral_codes")
    users = upsert(
        state.users,
        state.users.join(issued.select("user_id", F.col("code").alias("new_code")), "user_id", "inner")
        .withColumn("referral_code", F.col("new_code"))
        .drop("new_code"),
        "user_id",
    )
    write_version(users, "users")
    new_coupons = issued.select(
        F.lit(None).cast("bigint").alias("coupon_id"),
        "code",
        F.lit("publish").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        "discount_type",
        "amount",
        "individual_use",
        "usage_limit",
        "usage_limit_per_user",
        F.lit(0).alias("usage_count"),
        "expires_at",
        F.array().cast("array<string>").alias("allowed_emails"),
        "referrer_user_id",
    )
    write_version(state.coupons.unionByName(new_coupons), "coupons")
    return issued


def run_sync_referral_amounts(spark: SparkSession, data_dir: str, amount: Decimal | float | int = DEFAULT_AMOUNT) -> DataFrame:
    """Referral coupons re-priced to the current amount; coupons written as a new version."""
    state = load_shop_state(spark, data_dir)
    changed = write_and_read(R.sync_referral_amounts(state.users, state.coupons, amount), "referral_repricing")
    repriced = state.coupons.join(changed.select("coupon_id", "new_amount"), "coupon_id", "inner").withColumn(
        "amount", F.col("new_amount").cast(MONEY)
    ).drop("new_amount")
    write_version(upsert(state.coupons, repriced, "coupon_id"), "coupons")
    return changed


def run_attribute_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unprocessed completed order attributed to its first eligible referral code."""
    return attributions(load_shop_state(spark, data_dir), load_status_log(spark, data_dir))


def _batch(spark: SparkSession, data_dir: str, amount: Decimal | float | int) -> dict[str, DataFrame]:
    return reward_batch(load_shop_state(spark, data_dir), load_status_log(spark, data_dir), amount, key=code_key(spark))


def run_issue_rewards(spark: SparkSession, data_dir: str, amount: Decimal | float | int = DEFAULT_AMOUNT) -> DataFrame:
    """One reward coupon per attributed order."""
    return _batch(spark, data_dir, amount)["rewards"]


def run_append_reward_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reward ledger with new rewards appended per referrer, written as a new version."""
    ledger = _batch(spark, data_dir, DEFAULT_AMOUNT)["ledger"]
    return write_and_read(ledger, "reward_ledger")


def run_mark_rewarded_orders(spark: SparkSession, data_dir: str, amount: Decimal | float | int = DEFAULT_AMOUNT) -> DataFrame:
    """Processed flags and audit notes of rewarded orders, written as a new version."""
    flags = _batch(spark, data_dir, amount)["flags"]
    return write_and_read(flags, "order_flags")


def run_reward_batch(spark: SparkSession, data_dir: str, amount: Decimal | float | int = DEFAULT_AMOUNT) -> DataFrame:
    """Whole batch job; returns the written rewards with their audit notes."""
    paths = write_reward_batch(_batch(spark, data_dir, amount))
    rewards = spark.read.parquet(paths["rewards"])
    flags = spark.read.parquet(paths["flags"])
    return rewards.join(flags.select("order_id", "note"), "order_id", "left")


def run_reward_statement(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Each user's earned reward coupons, newest first, with amount, expiry and status."""
    state = load_shop_state(spark, data_dir)
    return R.reward_statement(state.users, state.coupons, now)


def coupon_snapshot(coupons: DataFrame) -> DataFrame:
    """The coupon snapshot layout used for upserts: code, status, amount, allow-list.

    One row per code ignoring case: of several coupons the one with the lowest id, where ids are given.
    """
    columns = ["code", "status", "amount", "allowed_emails"]
    order = F.col("coupon_id") if "coupon_id" in coupons.columns else F.struct(*columns)
    first = coupons.groupBy(F.lower("code").alias("code_key")).agg(F.min_by(F.struct(*columns), order).alias("c"))
    return first.select("c.*")


def upsert_coupon_snapshot(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into the coupon snapshot by code ignoring case, as a new version."""
    merged = upsert(coupon_snapshot(current), coupon_snapshot(changes), F.lower(F.col("code")))
    return write_and_read(merged, "coupon_snapshot")
