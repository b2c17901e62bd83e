"""Typed tables built from the raw shop export.

Orders, coupons and products are rows of one posts table with attributes in a
key-value table; order lines and users are stored the same way. Each builder
pivots only the keys it needs and parses text once, at the edge, so every
downstream operator works on typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    MONEY,
    parse_bool_yes,
    parse_epoch_instant,
    parse_int,
    parse_long,
    parse_money,
    parse_truncated_long,
    serialized_list,
)
from shoplens.sources.eav import pivot_attributes

ORDER_KEYS = (
    "_billing_email",
    "_payment_method",
    "_order_total",
    "_order_tax",
    "_order_shipping_tax",
    "_cart_tax",
    "_customer_user",
    "_referral_reward_processed",
)
ORDER_MONEY_KEYS = ("_order_total", "_order_tax", "_order_shipping_tax", "_cart_tax")

COUPON_KEYS = (
    "discount_type",
    "coupon_amount",
    "individual_use",
    "usage_limit",
    "usage_limit_per_user",
    "usage_count",
    "date_expires",
    "customer_email",
    "_referrer_user_id",
)

LINE_KEYS = ("_product_id", "_qty", "_line_total")
USER_KEYS = ("my_unique_referral_code", "_billing_birthdate", "earned_referral_coupons")


def _posts_of_type(posts: DataFrame, post_type: str) -> DataFrame:
    return posts.where(F.col("post_type") == F.lit(post_type))


# Typed order columns and the attribute that each is read from.
_ORDER_SOURCES = {
    "billing_email": "_billing_email",
    "user_id": "_customer_user",
    "payment_method": "_payment_method",
    "total": "_order_total",
    "order_tax": "_order_tax",
    "shipping_tax": "_order_shipping_tax",
    "cart_tax": "_cart_tax",
    "reward_processed": "_referral_reward_processed",
}


def order_attributes(posts: DataFrame, postmeta: DataFrame, keys: Sequence[str] = ORDER_KEYS) -> DataFrame:
    """Order posts (any status) joined with the raw text of the attributes ``keys``."""
    orders = _posts_of_type(posts, "shop_order").select(
        F.col("ID").alias("order_id"),
        F.col("post_date").alias("order_ts"),
        F.col("post_status").alias("status"),
    )
    attrs = pivot_attributes(postmeta, "post_id", "meta_id", keys).withColumnRenamed("post_id", "order_id")
    return orders.join(attrs, "order_id", "left")


def build_orders(posts: DataFrame, postmeta: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One typed row per order post, whatever its status.

    Money text that is missing or not a plain decimal number becomes 0 and is
    flagged in ``bad_money`` so loads can report it. With ``columns``, only those are read from the
    attributes, and there is no flag.
    """
    wanted = {name: key for name, key in _ORDER_SOURCES.items() if columns is None or name in columns}
    parsed = {}
    bad = F.lit(False)
    for name, key in wanted.items():
        value = F.col(key)
        if key in ORDER_MONEY_KEYS:
            amount = parse_money(key)
            bad = bad | amount.isNull()
            value = F.coalesce(amount, F.lit(0).cast(MONEY))
        elif name == "user_id":
            value = parse_long(key)
        elif name == "reward_processed":
            value = parse_bool_yes(key)
        parsed[name] = value
    typed = [value.alias(name) for name, value in parsed.items()]
    flag = [bad.alias("bad_money")] if columns is None else []
    return order_attributes(posts, postmeta, [*wanted.values()]).select("order_id", "order_ts", "status", *typed, *flag)


ORDER_COLUMNS = (
    "order_id",
    "order_ts",
    "status",
    "billing_email",
    "user_id",
    "payment_method",
    "total",
    "order_tax",
    "shipping_tax",
    "cart_tax",
    "reward_processed",
)


def with_order_month(orders: DataFrame) -> DataFrame:
    """Adds ``order_month`` (first day of the order's month), the typed table's partition column."""
    return orders.withColumn("order_month", F.trunc(F.col("order_ts").cast("date"), "month"))


def checked_order_lines(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Every ``line_item`` row typed, with the product text as stored and ``rejected``: whether it names no product.

    Variations roll up to their parent product id. Quantities are truncated
    toward zero and line totals rounded half-up to cents per line; missing or
    malformed values are NULL.
    """
    lines = items.where(F.col("order_item_type") == F.lit("line_item")).select(
        F.col("order_item_id").alias("item_id"),
        "order_id",
        F.col("order_item_name").alias("item_name"),
    )
    attrs = pivot_attributes(itemmeta, "order_item_id", "meta_id", LINE_KEYS).withColumnRenamed(
        "order_item_id", "item_id"
    )
    product = parse_long("_product_id")
    return lines.join(attrs, "item_id", "left").select(
        "item_id",
        "order_id",
        "item_name",
        product.alias("product_id"),
        parse_truncated_long("_qty").alias("qty"),
        parse_money("_line_total").alias("line_total"),
        F.col("_product_id").alias("product_text"),
        product.isNull().alias("rejected"),
    )


LINE_COLUMNS = ("item_id", "order_id", "item_name", "product_id", "qty", "line_total")


def build_order_lines(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """Typed order lines: ``line_item`` rows with an integer ``_product_id``."""
    return checked_order_lines(items, itemmeta).where(F.col("product_id").isNotNull()).select(*LINE_COLUMNS)


def build_products(posts: DataFrame) -> DataFrame:
    """Catalogue dimension: every product post with its current name and status."""
    return _posts_of_type(posts, "product").select(
        F.col("ID").alias("product_id"),
        F.col("post_title").alias("name"),
        F.col("post_status").alias("status"),
    )


def build_coupons(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """One typed row per coupon post, with its allow-list, limits, expiry and referrer."""
    coupons = _posts_of_type(posts, "shop_coupon").select(
        F.col("ID").alias("coupon_id"),
        F.col("post_title").alias("code"),
        F.col("post_status").alias("status"),
        F.col("post_date").alias("created_at"),
    )
    attrs = pivot_attributes(postmeta, "post_id", "meta_id", COUPON_KEYS).withColumnRenamed("post_id", "coupon_id")
    return coupons.join(attrs, "coupon_id", "left").select(
        "coupon_id",
        "code",
        "status",
        "created_at",
        F.col("discount_type"),
        parse_money("coupon_amount", 0).alias("amount"),
        parse_bool_yes("individual_use").alias("individual_use"),
        parse_int("usage_limit", 0).alias("usage_limit"),
        parse_int("usage_limit_per_user", 0).alias("usage_limit_per_user"),
        parse_int("usage_count", 0).alias("usage_count"),
        parse_epoch_instant("date_expires").alias("expires_at"),
        serialized_list("customer_email").alias("allowed_emails"),
        parse_long("_referrer_user_id").alias("referrer_user_id"),
    )


def build_users(users: DataFrame, usermeta: DataFrame) -> DataFrame:
    """One typed row per registered user with referral code, birthdate and earned codes."""
    attrs = pivot_attributes(usermeta, "user_id", "umeta_id", USER_KEYS)
    base = users.select(
        F.col("ID").alias("user_id"),
        F.col("user_login").alias("login"),
        F.col("user_email").alias("email"),
    )
    return base.join(attrs, "user_id", "left").select(
        "user_id",
        "login",
        "email",
        F.when(F.col("my_unique_referral_code") != F.lit(""), F.col("my_unique_referral_code")).alias(
            "referral_code"
        ),
        F.col("_billing_birthdate").alias("birthdate"),
        serialized_list("earned_referral_coupons").alias("earned_codes"),
    )


def build_order_coupons(items: DataFrame) -> DataFrame:
    """Codes applied to each order, 0-based ``pos`` in item order; repeats kept."""
    coupons = items.where(F.col("order_item_type") == F.lit("coupon"))
    by_item = Window.partitionBy("order_id").orderBy("order_item_id")
    return coupons.select(
        "order_id",
        (F.row_number().over(by_item) - 1).cast("int").alias("pos"),
        F.col("order_item_name").alias("code"),
        F.col("order_item_id").alias("item_id"),
    )


def coupon_lookup(coupons: DataFrame, include_trash: bool = False) -> DataFrame:
    """One coupon per lower-cased code: the lowest coupon id among matching posts."""
    live = coupons if include_trash else coupons.where(F.col("status") != F.lit("trash"))
    cols = [c for c in live.columns if c != "coupon_id"]
    picked = live.groupBy(F.lower("code").alias("code_key")).agg(
        F.min_by(F.struct("coupon_id", *cols), F.col("coupon_id")).alias("c")
    )
    return picked.select("code_key", "c.*")


def build_reward_ledger(users: DataFrame, coupons: DataFrame) -> DataFrame:
    """Seed the reward ledger from each user's stored list of earned codes.

    One row per list element (repeats kept) with 1-based ``seq``. Amount and
    issue time come from the coupon post with that code ignoring case (lowest
    id, any status); the order behind a seeded reward is unknown.
    """
    entries = users.select("user_id", F.posexplode("earned_codes").alias("pos", "code")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("seq"), "code"
    )
    lookup = coupon_lookup(coupons, include_trash=True).select(
        "code_key", F.col("amount"), F.col("created_at").alias("issued_at")
    )
    return entries.join(lookup, F.lower(entries["code"]) == lookup["code_key"], "left").select(
        "user_id",
        "seq",
        "code",
        F.lit(None).cast("bigint").alias("order_id"),
        "amount",
        "issued_at",
    )


def completed_order_events(status_log: DataFrame) -> DataFrame:
    """One row per order with any ``completed`` status row: first time and delivery count."""
    return (
        status_log.where(F.col("status") == F.lit("completed"))
        .groupBy("order_id")
        .agg(F.min("ts").alias("first_completed_ts"), F.count(F.lit(1)).alias("deliveries"))
    )
