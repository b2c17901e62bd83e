"""Typed shop tables, from load jobs that have already run or else from the raw export.

Every report and wallet job takes the folder of a raw export. Where typed
tables have been written before, a :class:`ShopExport` names them beside the
folder; jobs then read those and leave the key-value tables alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import shop
from shoplens.sources.raw import RawTables


@dataclass(frozen=True)
class ShopExport:
    """A raw export folder and the typed tables already built from it; those left out are built when needed."""

    folder: str
    orders: DataFrame | None = None
    order_lines: DataFrame | None = None
    order_coupons: DataFrame | None = None
    products: DataFrame | None = None
    coupons: DataFrame | None = None
    users: DataFrame | None = None
    daily_customers: DataFrame | None = None


def _raw_and_built(spark: SparkSession, source: str | ShopExport, name: str) -> tuple[RawTables, DataFrame | None]:
    return raw_tables(spark, source), getattr(source, name) if isinstance(source, ShopExport) else None


def raw_tables(spark: SparkSession, source: str | ShopExport) -> RawTables:
    """The raw tables of an export."""
    return RawTables(spark, source.folder if isinstance(source, ShopExport) else source)


def load_orders(spark: SparkSession, source: str | ShopExport, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed orders of every status. From a raw export, only the attributes behind ``columns`` are read, if given."""
    raw, built = _raw_and_built(spark, source, "orders")
    return shop.build_orders(raw.shop_posts, raw.shop_postmeta, columns) if built is None else built


def load_lines(spark: SparkSession, source: str | ShopExport) -> DataFrame:
    """Typed order lines."""
    raw, built = _raw_and_built(spark, source, "order_lines")
    return shop.build_order_lines(raw.order_line_items, raw.order_line_meta) if built is None else built


def load_products(spark: SparkSession, source: str | ShopExport) -> DataFrame:
    """The product catalogue."""
    raw, built = _raw_and_built(spark, source, "products")
    return shop.build_products(raw.shop_posts) if built is None else built


def load_coupons(spark: SparkSession, source: str | ShopExport) -> DataFrame:
    """Typed coupons."""
    raw, built = _raw_and_built(spark, source, "coupons")
    return shop.build_coupons(raw.shop_posts, raw.shop_postmeta) if built is None else built


def load_users(spark: SparkSession, source: str | ShopExport) -> DataFrame:
    """Typed users."""
    raw, built = _raw_and_built(spark, source, "users")
    return shop.build_users(raw.site_users, raw.site_usermeta) if built is None else built
