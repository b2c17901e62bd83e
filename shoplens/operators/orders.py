"""Order-grain filters and projections that every report starts from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, lower_or_none

QUALIFYING_STATUSES = ("wc-completed", "wc-processing")


def qualifying_orders(orders: DataFrame, statuses: Sequence[str] = QUALIFYING_STATUSES) -> DataFrame:
    """Orders in a reportable status, with ``email`` = lower-cased billing email.

    The email is not trimmed: trailing spaces make a different customer. NULL
    and '' both mean the order has no customer identity (``email`` is NULL).
    """
    return orders.where(F.col("status").isin(list(statuses))).withColumn("email", lower_or_none("billing_email"))


def identified_orders(qualifying: DataFrame) -> DataFrame:
    """Qualifying orders that carry a customer identity."""
    return qualifying.where(F.col("email").isNotNull())


def with_net_revenue(orders: DataFrame) -> DataFrame:
    """Adds ``tax`` (order + shipping + cart tax) and ``net`` = total - tax.

    Shipping stays in net revenue and refunds are not subtracted.
    """
    tax = (F.col("order_tax") + F.col("shipping_tax") + F.col("cart_tax")).cast(MONEY)
    return orders.withColumn("tax", tax).withColumn("net", (F.col("total") - F.col("tax")).cast(MONEY))
