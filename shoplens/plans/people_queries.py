"""Who the shop's customers are, and who won them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.identities import MAX_LINKS, customer_identities
from shoplens.operators.orders import identified_orders, qualifying_orders
from shoplens.operators.referral_network import referral_network, won_customers
from shoplens.session import materialize
from shoplens.sources.shop import build_order_coupons
from shoplens.sources.typed import ShopExport, load_coupons, load_orders, load_users, raw_tables


def run_customer_identities(spark: SparkSession, data_dir: str | ShopExport, max_links: int = MAX_LINKS) -> DataFrame:
    """Every billing email with the person it belongs to, its orders and the person's first order."""
    orders = load_orders(spark, data_dir, ["billing_email", "user_id"])
    identified = materialize(identified_orders(qualifying_orders(orders)).select("email", "user_id", "order_ts"))
    return customer_identities(identified, load_users(spark, data_dir).select("user_id", "email"), max_links)


def run_referral_network(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Per referrer: customers won directly and through the customers they won, with the net revenue of both."""
    columns = ["billing_email", "user_id", "total", "order_tax", "shipping_tax", "cart_tax"]
    identified = identified_orders(qualifying_orders(load_orders(spark, data_dir, columns)))
    built = data_dir.order_coupons if isinstance(data_dir, ShopExport) else None
    applied = build_order_coupons(raw_tables(spark, data_dir).order_line_items) if built is None else built
    users = load_users(spark, data_dir).select("user_id", "email")
    return referral_network(won_customers(identified, applied, load_coupons(spark, data_dir), users))
