"""Queries on baskets, returning customers, coupons and the books, over a raw shop export folder or typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets as B
from shoplens.operators import retention as N
from shoplens.operators import statements as S
from shoplens.plans.customer_queries import load_qualifying
from shoplens.sources.typed import ShopExport, load_lines, load_products, raw_tables


def run_products_bought_together(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Product pairs that share orders, with their lift, for bundles and recommendations."""
    return B.products_bought_together(B.order_products(load_lines(spark, data_dir), load_qualifying(spark, data_dir, [])))


def run_customer_retention(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """How many customers of each first-order month come back in later months, and the revenue they bring."""
    return N.customer_retention(N.customer_months(load_qualifying(spark, data_dir)))


def run_acquisition_products(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Which products of first orders win customers who return."""
    firsts = N.first_purchases(load_qualifying(spark, data_dir))
    return N.acquisition_products(firsts, load_lines(spark, data_dir), load_products(spark, data_dir))


def run_monthly_sales_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods, shipping, discounts, tax, gross sales and refunds of every month, for the books."""
    raw = raw_tables(spark, data_dir)
    amounts = S.item_amounts(raw.order_line_items, raw.order_line_meta)
    return S.monthly_sales_statement(raw.shop_posts, raw.shop_postmeta, amounts)


def run_coupon_usage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and discount of every applied coupon code, told apart by where the code comes from."""
    raw = raw_tables(spark, data_dir)
    amounts = S.item_amounts(raw.order_line_items, raw.order_line_meta)
    return S.coupon_usage_by_source(load_qualifying(spark, data_dir, []), amounts, S.referral_codes(raw.shop_posts, raw.shop_postmeta))
