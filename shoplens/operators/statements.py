"""Money by month for the books, and discounts by coupon code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, parse_money
from shoplens.sources.eav import pivot_attributes

STATEMENT_STATUSES = ("wc-completed", "wc-processing", "wc-refunded")
ORDER_MONEY = ("_order_total", "_order_tax", "_order_shipping_tax", "_cart_tax")
# Item types that carry money, and the attribute that holds it.
ITEM_MONEY = {"line_item": "_line_total", "shipping": "cost", "coupon": "discount_amount"}
REWARD_PREFIX = "gift-"


def item_amounts(items: DataFrame, itemmeta: DataFrame) -> DataFrame:
    """(order_id, item_type, item_name, amount) of every line, shipping and coupon item; missing or malformed money is 0."""
    kept = items.where(F.col("order_item_type").isin(list(ITEM_MONEY))).select(
        "order_item_id", "order_id", F.col("order_item_type").alias("item_type"), F.col("order_item_name").alias("item_name")
    )
    values = pivot_attributes(itemmeta, "order_item_id", "meta_id", list(ITEM_MONEY.values()))
    amount = F.lit(0).cast(MONEY)
    for item_type, key in ITEM_MONEY.items():
        amount = F.when(F.col("item_type") == item_type, parse_money(key, 0)).otherwise(amount)
    return kept.join(values, "order_item_id", "left").select("order_id", "item_type", "item_name", amount.alias("amount"))


def _total(column: str, item_type: str | None = None) -> F.Column:
    value = F.col(column) if item_type is None else F.when(F.col("item_type") == item_type, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY)


def monthly_sales_statement(posts: DataFrame, postmeta: DataFrame, amounts: DataFrame) -> DataFrame:
    """One row per month with an order or a refund: what was sold, how it is made up, and what refunds leave of it.

    A refunded order stays a sale of its month; its refund is subtracted in the refund's own month. ``amounts`` is the
    table of :func:`item_amounts`. Items are summed per order before they meet the orders' months.
    """
    month = F.trunc(F.col("post_date").cast("date"), "month").alias("month")
    is_sale = (F.col("post_type") == "shop_order") & F.col("post_status").isin(list(STATEMENT_STATUSES))
    is_refund = (F.col("post_type") == "shop_order_refund") & (F.col("post_status") != "trash")
    money = pivot_attributes(postmeta, "post_id", "meta_id", ORDER_MONEY).select(
        F.col("post_id").alias("order_id"), *[parse_money(key, 0).alias(key) for key in ORDER_MONEY]
    )
    booked = posts.where(is_sale | is_refund).select(F.col("ID").alias("order_id"), month, is_sale.alias("sale"))
    parts = amounts.groupBy("order_id").agg(*[_total("amount", t).alias(t) for t in ITEM_MONEY])
    rows = booked.join(money, "order_id", "left").join(parts, "order_id", "left")

    def sales(*columns: str) -> F.Column:
        values = [F.coalesce(F.sum(F.when(F.col("sale"), F.col(c))), F.lit(0)) for c in columns]
        return sum(values[1:], values[0]).cast(MONEY)

    refunds = (-F.coalesce(F.sum(F.when(~F.col("sale"), F.col("_order_total"))), F.lit(0))).cast(MONEY)
    statement = rows.groupBy("month").agg(
        F.count_if("sale").alias("orders"),
        sales("line_item").alias("goods"),
        sales("shipping").alias("shipping"),
        sales("coupon").alias("discounts"),
        sales("_order_tax", "_order_shipping_tax", "_cart_tax").alias("tax"),
        sales("_order_total").alias("gross"),
        refunds.alias("refunds"),
    )
    return statement.withColumn("after_refunds", (F.col("gross") - F.col("refunds")).cast(MONEY))


def referral_codes(posts: DataFrame, postmeta: DataFrame) -> DataFrame:
    """Lower-cased codes of coupons, of any status, that name a referrer."""
    referrer = pivot_attributes(postmeta, "post_id", "meta_id", ["_referrer_user_id"])
    named = referrer.where(~F.col("_referrer_user_id").isin("", "0")).select(F.col("post_id").alias("ID"))
    coupons = posts.where(F.col("post_type") == "shop_coupon")
    return coupons.join(named, "ID", "left_semi").select(F.lower("post_title").alias("code")).distinct()


def coupon_usage_by_source(qualifying: DataFrame, amounts: DataFrame, referral: DataFrame) -> DataFrame:
    """Orders and discount per applied code, compared ignoring case: ``referral``, ``reward`` or ``promo``.

    An order that repeats a code counts once, its discounts all count. Uses are summed per code and order first.
    """
    applied = amounts.where(F.col("item_type") == "coupon").join(qualifying.select("order_id"), "order_id")
    by_order = applied.groupBy("order_id", F.lower("item_name").alias("code")).agg(F.sum("amount").alias("discount"))
    by_code = by_order.groupBy("code").agg(F.count(F.lit(1)).alias("orders"), F.sum("discount").cast(MONEY).alias("discount"))
    source = (
        F.when(F.col("is_referral"), "referral").when(F.col("code").startswith(REWARD_PREFIX), "reward").otherwise("promo")
    )
    return by_code.join(referral.withColumn("is_referral", F.lit(True)), "code", "left").select(
        "code", source.alias("source"), "orders", "discount"
    )
