"""Streaming reward job over the order status log.

Each micro-batch takes the newly delivered ``completed`` events, drops orders already in the
durable reward ledger, attributes the rest and adds their rewards to the ledger. Shop tables,
ledger and codes in use are kept by key, so that a micro-batch reads only what belongs to the
orders and codes it holds, however large the shop. A micro-batch that Spark repeats after a
failure has no further effect once it was published.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.operators import referrals as R
from shoplens.operators.codes import CodesInUse
from shoplens.session import materialize
from shoplens.sinks.keyed_table import KeyedTable, keyed_table
from shoplens.streaming.batches import StreamLedger, run_available

LEDGER_SCHEMA = (
    "order_id long, referrer_id long, code string, amount decimal(18,2), referrer_login string, "
    "allowed_emails array<string>, issued_at timestamp, expires_at timestamp, note string"
)
ISSUED_SCHEMA = "code_key string"


@dataclass(frozen=True)
class KeyedShop:
    """The shop tables that rewards depend on, each stored by the key it is looked up with."""

    orders: KeyedTable
    order_coupons: KeyedTable
    coupons: KeyedTable
    users: KeyedTable
    codes: KeyedTable


def keyed_shop(state, folder: str) -> KeyedShop:
    """Store the typed tables of ``state`` (orders, order_coupons, coupons, users) by key under ``folder``."""
    coupons = state.coupons.select("coupon_id", "code", "status", "referrer_user_id", F.lower("code").alias("code_key"))
    return KeyedShop(
        orders=keyed_table(state.orders.select("order_id", "user_id", "reward_processed"), "order_id", folder + "/orders"),
        order_coupons=keyed_table(state.order_coupons.select("order_id", "code", "item_id"), "order_id", folder + "/order_coupons"),
        coupons=keyed_table(coupons, "code_key", folder + "/coupons"),
        users=keyed_table(state.users.select("user_id", "login", "email"), "user_id", folder + "/users"),
        codes=keyed_table(R.taken_code_keys(state.coupons, state.users), "code_key", folder + "/codes"),
    )


def _ledger(spark: SparkSession, folder: str, published: dict[str, Any]) -> KeyedTable:
    return KeyedTable(spark, folder + "/rewards", StructType.fromDDL(LEDGER_SCHEMA), "order_id", tuple(map(tuple, published.get("rewards", []))))


def _issued(spark: SparkSession, folder: str, published: dict[str, Any]) -> KeyedTable:
    return KeyedTable(spark, folder + "/issued", StructType.fromDDL(ISSUED_SCHEMA), "code_key", tuple(map(tuple, published.get("issued", []))))


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """All rewards given so far, one row per order."""
    return _ledger(spark, ledger_dir, StreamLedger(spark, ledger_dir).published()).read()


def attribute_batch(completed: DataFrame, shop: KeyedShop) -> DataFrame:
    """Attribute completed orders (order_id, status), looking up only their own coupons and referrers."""
    triggers = materialize(R.trigger_orders(completed, shop.orders.lookup(completed.select("order_id"))))
    applied = materialize(shop.order_coupons.lookup(triggers.select("order_id")))
    coupons = materialize(shop.coupons.lookup(applied.select(F.lower("code"))).drop("code_key"))
    users = shop.users.lookup(coupons.where(F.col("referrer_user_id").isNotNull()).select("referrer_user_id"))
    return R.attribute_referrals(triggers, applied, coupons, users)


def run_reward_stream(
    spark: SparkSession,
    source_dir: str,
    state,
    ledger_dir: str,
    checkpoint: str,
    outbox_dir: str | None = None,
    amount: Decimal | float | int = Decimal("10"),
    issued_at: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    key: str = "shoplens-demo-key",
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Process every status-log file available now; returns the finished query.

    ``state`` holds the typed shop tables, or is a :class:`KeyedShop` stored before. Every micro-batch writes its reward
    coupons and order flags (with audit notes) to a new folder under ``outbox_dir`` before the ledger names its rewards.
    """
    stream = StreamLedger(spark, ledger_dir)
    outbox = outbox_dir or ledger_dir + "_outputs"
    shop = state if isinstance(state, KeyedShop) else keyed_shop(state, stream.new_folder("shop"))

    def write(batch: DataFrame, published: dict[str, Any]) -> dict[str, Any]:
        ledger, issued = _ledger(spark, ledger_dir, published), _issued(spark, ledger_dir, published)
        completed = materialize(batch.select("order_id", "status").distinct())
        fresh = completed.join(ledger.lookup(completed).select("order_id"), "order_id", "left_anti")
        attributed = materialize(attribute_batch(fresh, shop))
        in_use = CodesInUse(
            among=lambda candidates: shop.codes.lookup(candidates).unionByName(issued.lookup(candidates)),
            count=lambda: shop.codes.read().count() + issued.read().count(),
        )
        rewards = R.issue_rewards(attributed, in_use, amount, issued_at, key)
        notes = R.mark_rewarded_orders(rewards, attributed, amount)
        out = materialize(
            rewards.join(attributed.select("order_id", "referrer_login"), "order_id").join(
                notes.select("order_id", "note"), "order_id"
            )
        )
        attempt = uuid.uuid4().hex
        out.select(
            "code", "amount", F.lit("fixed_cart").alias("discount_type"), F.lit(True).alias("individual_use"),
            F.lit(1).alias("usage_limit"), "allowed_emails", "expires_at", "issued_at",
        ).write.mode("errorifexists").parquet(f"{outbox}/coupons/attempt={attempt}")
        flags = out.select("order_id", F.lit(True).alias("reward_processed"), "note")
        flags.write.mode("errorifexists").parquet(f"{outbox}/order_flags/attempt={attempt}")
        return {
            "rewards": ledger.appended(out).parts,
            "issued": issued.appended(out.select(F.lower("code").alias("code_key"))).parts,
        }

    return run_available(stream, source_dir, checkpoint, write, max_files_per_trigger)
