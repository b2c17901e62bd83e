"""Approximate distinct-customer counts from mergeable daily sketches.

One small row is kept per order day: the number of orders and a Theta sketch of the
customers' emails. Sketches of days can be united and subtracted, so the customers
of any period, and those of them who never ordered before it, follow from these rows
alone. Building them needs no shuffle by customer: partial sketches of a day are
merged within each task first.

A sketch holds up to 2^18 emails and is exact below that. Beyond, the standard error of a
count is about the square root of (all customers compared) / (2^18 * count): 0.2% for the customers
of a period, and 2.8% for new customers who are one in 200 of all customers so far.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.customers import PERIOD_KEY
from shoplens.operators.periods import Period, period_keys

LG_ENTRIES = 18


def daily_customers(qualifying: DataFrame) -> DataFrame:
    """(day, total_orders, sketch): all orders of each day, and a sketch of the emails on them."""
    return qualifying.groupBy(F.col("order_ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.theta_sketch_agg("email", LG_ENTRIES).alias("sketch")
    )


def _united(condition: Column) -> Column:
    return F.theta_union_agg(F.when(condition, F.col("sketch")), LG_ENTRIES)


def approx_key_metrics(days: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Exact total orders and estimated unique and new customers per period, from the rows of :func:`daily_customers`.

    New customers are those of the period without those of any earlier day.
    """
    keys = period_keys(days.sparkSession, periods)
    until = days.where(F.col("day") < F.lit(max(p.end_excl for p in periods)))
    inside = F.col("day") >= F.col("start")
    merged = until.join(F.broadcast(keys), F.col("day") < F.col("end_excl")).groupBy(*PERIOD_KEY).agg(
        F.sum(F.when(inside, F.col("total_orders"))).alias("total_orders"),
        _united(inside).alias("customers"),
        _united(~inside).alias("earlier"),
    )
    estimates = merged.select(
        *PERIOD_KEY,
        "total_orders",
        F.theta_sketch_estimate("customers").cast("double").alias("approx_unique"),
        F.theta_sketch_estimate(F.theta_difference("customers", "earlier")).cast("double").alias("approx_new"),
    )
    filled = keys.select(*PERIOD_KEY).join(estimates, PERIOD_KEY, "left")
    return filled.na.fill(0, ["total_orders", "approx_unique", "approx_new"])


def approx_monthly_unique_customers(days: DataFrame) -> DataFrame:
    """Estimated distinct customers per calendar month with identified orders, from the rows of :func:`daily_customers`."""
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", LG_ENTRIES)).cast("double")
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(estimate.alias("approx_customers"))
    return months.where(F.col("approx_customers") > 0)
