"""Customer report queries over a raw shop export folder.

Each ``run_*`` function takes a session and the folder holding the raw tables,
or a ``ShopExport`` that also names typed tables, and returns a DataFrame. Periods default to the last quarter of 2024 compared
with the previous period (which is one day longer, 2024-06-30 to 2024-09-30).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, share
from shoplens.operators import customers as C
from shoplens.operators.approx import approx_key_metrics, approx_monthly_unique_customers, daily_customers
from shoplens.operators.orders import identified_orders, qualifying_orders, with_net_revenue
from shoplens.operators.periods import (
    PRESETS,
    Period,
    preset_periods,
    report_periods,
    tag_periods,
)
from shoplens.session import materialize
from shoplens.sources.typed import ShopExport, load_orders

DEFAULT_PERIODS: tuple[Period, ...] = tuple(report_periods("q4", "2024-10-01", "2024-12-31", "previous_period"))
DEFAULT_AS_OF = dt.date(2025, 1, 10)


def load_qualifying(spark: SparkSession, data_dir: str | ShopExport, columns: Sequence[str] | None = None) -> DataFrame:
    """Typed orders in a reportable status, with the lower-cased email identity.

    ``columns`` names the attributes that are needed besides the email; all if not given.
    """
    needed = None if columns is None else ["billing_email", *columns]
    return qualifying_orders(load_orders(spark, data_dir, needed))


def run_qualifying_orders(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Every completed or processing order of all history with its email identity."""
    return load_qualifying(spark, data_dir, []).select("order_id", "order_ts", "status", "email")


def run_identified_orders(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Qualifying orders that carry an email, with the email lower-cased."""
    return identified_orders(load_qualifying(spark, data_dir, [])).select("order_id", "order_ts", "email")


def run_net_revenue_orders(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Gross total, summed tax and net revenue of every identified qualifying order."""
    orders = with_net_revenue(identified_orders(load_qualifying(spark, data_dir)))
    return orders.select("order_id", "email", "total", "tax", "net")


def run_tag_periods(
    spark: SparkSession, data_dir: str | ShopExport, as_of: dt.date | str = DEFAULT_AS_OF, presets: Sequence[str] = PRESETS
) -> DataFrame:
    """Each qualifying order labelled with every date preset (as of a day) that contains it."""
    tagged = tag_periods(load_qualifying(spark, data_dir, []), preset_periods(as_of, presets))
    return tagged.select(
        "order_id",
        "period_id",
        F.col("start").alias("period_start"),
        F.col("end_excl").alias("period_end_excl"),
    )


def run_tag_comparison(
    spark: SparkSession,
    data_dir: str | ShopExport,
    start: dt.date | str = "2024-10-01",
    last_day: dt.date | str = "2024-12-31",
    mode: str = "previous_period",
) -> DataFrame:
    """Qualifying orders labelled current or comparison for a main range and a comparison mode."""
    periods = report_periods("main", start, last_day, mode)
    tagged = tag_periods(load_qualifying(spark, data_dir, []), periods)
    return tagged.select(
        "order_id",
        "role",
        F.col("start").alias("range_start"),
        F.date_sub(F.col("end_excl"), 1).alias("range_end"),
    )


def run_cohort_orders(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """A period's identified orders of one cohort (all, new or returning) with in-period counts."""
    return C.cohort_orders(load_qualifying(spark, data_dir, []), periods, cohort)


def run_order_count(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Qualifying orders per period, with or without email."""
    return C.order_count(load_qualifying(spark, data_dir, []), periods)


def run_first_orders(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Each customer's first and last qualifying order time and lifetime order count."""
    return C.first_orders(load_qualifying(spark, data_dir, [])).select("email", "first_ts", "last_ts", "lifetime_orders")


def run_new_returning_orders(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Each in-period identified order flagged new or returning by the customer's first order."""
    qualifying = load_qualifying(spark, data_dir, [])
    tagged = tag_periods(identified_orders(qualifying), periods)
    history = materialize(C.first_orders(qualifying).select("email", "first_ts"))  # lets the join split a hot email
    start_ts = F.col("start").cast("timestamp_ntz")
    return tagged.join(history, "email", "inner").select(
        "period_id", "role", "order_id", "email", (F.col("first_ts") >= start_ts).alias("is_new")
    )


def _summary(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period]) -> DataFrame:
    return C.period_summary(load_qualifying(spark, data_dir), periods)


def run_key_metrics(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Total orders and unique, new and returning customers per period."""
    return C.key_metrics(_summary(spark, data_dir, periods))


def run_revenue_totals(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Gross revenue, tax and net revenue of identified orders per period."""
    return C.revenue_totals(_summary(spark, data_dir, periods))


def run_revenue_split(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Net revenue of new and returning customers per period, with rounded shares."""
    return C.revenue_split(_summary(spark, data_dir, periods))


def run_average_order_value(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Net revenue of identified orders over all qualifying orders, per period."""
    return C.average_order_value(_summary(spark, data_dir, periods))


def run_customer_insights(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """New and returning customer counts, revenue per customer and shares per period."""
    return C.customer_insights(_summary(spark, data_dir, periods))


def _customers(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period]) -> DataFrame:
    return C.customer_periods(load_qualifying(spark, data_dir), periods)


def run_customer_revenue(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Net revenue and order count per customer and period, with the new flag."""
    return C.customer_revenue(_customers(spark, data_dir, periods))


def run_order_frequency(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """In-period and lifetime order counts of every customer active in a period."""
    return C.order_frequency(_customers(spark, data_dir, periods))


def run_lifetime_segments(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Active customers per period bucketed by lifetime order count (eleven buckets)."""
    return C.lifetime_segments(_customers(spark, data_dir, periods))


def run_period_segments(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Active customers per period bucketed by in-period order count (eleven buckets)."""
    return C.period_segments(_customers(spark, data_dir, periods))


def run_segment_members(
    spark: SparkSession, data_dir: str | ShopExport, min_orders: int = 11, max_orders: int | None = None
) -> DataFrame:
    """Customers with a lifetime order count in [min, max], least recently active first."""
    history = C.first_orders(load_qualifying(spark, data_dir))
    return C.segment_members(history, min_orders, max_orders)


def run_preset_dashboard(
    spark: SparkSession, data_dir: str | ShopExport, as_of: dt.date | str = DEFAULT_AS_OF, presets: Sequence[str] = PRESETS
) -> DataFrame:
    """Key metrics and net revenue for every date preset in one pass over the orders."""
    summary = C.period_summary(load_qualifying(spark, data_dir), preset_periods(as_of, presets))
    return summary.select(
        F.col("period_id").alias("preset"),
        "start",
        "end_excl",
        "total_orders",
        "unique_customers",
        "new_customers",
        F.col("net").alias("net_revenue"),
    )


def run_monthly_key_metrics_history(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Key metrics for every calendar month of history, months without orders as zeros.

    The month is computed per order (no range join): one aggregate by
    (month, email) is joined to the per-email history aggregate.
    """
    base = load_qualifying(spark, data_dir)
    monthly = with_net_revenue(base).withColumn("month", F.trunc(F.col("order_ts").cast("date"), "month"))
    grain = monthly.groupBy("month", "email").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net").cast(MONEY).alias("net")
    )
    history = C.first_orders(base).select("email", "first_ts")
    joined = grain.join(history, "email", "left")
    ident = F.col("email").isNotNull()
    is_new = ident & (F.col("first_ts") >= F.col("month").cast("timestamp_ntz"))
    per_month = joined.groupBy("month").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(ident, F.col("orders"))).alias("identified"),
        F.count_if(ident).alias("unique_customers"),
        F.count_if(is_new).alias("new_customers"),
        F.sum(F.when(ident, F.col("net"))).cast(MONEY).alias("net_revenue"),
    )
    span = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = spine.join(per_month, "month", "left")
    has = F.coalesce(F.col("identified"), F.lit(0)) > 0

    def z(name: str, dtype: str = "bigint") -> F.Column:
        return F.when(has, F.coalesce(F.col(name), F.lit(0).cast(dtype))).otherwise(F.lit(0).cast(dtype))

    return filled.select(
        "month",
        z("total_orders").alias("total_orders"),
        z("unique_customers").alias("unique_customers"),
        z("new_customers").alias("new_customers"),
        (z("unique_customers") - z("new_customers")).alias("returning_customers"),
        z("net_revenue", "decimal(18,2)").alias("net_revenue"),
    )


def load_daily_customers(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Orders and customer sketch of every day: those stored before, if the export names them."""
    stored = data_dir.daily_customers if isinstance(data_dir, ShopExport) else None
    return daily_customers(load_qualifying(spark, data_dir, [])) if stored is None else stored


def run_approx_key_metrics(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Exact total orders with sketch-estimated unique and new customers per period."""
    return approx_key_metrics(load_daily_customers(spark, data_dir), periods)


def run_approx_monthly_unique_customers(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Sketch-estimated distinct customers per calendar month."""
    return approx_monthly_unique_customers(load_daily_customers(spark, data_dir))


def run_new_vs_returning(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """How many customers were new or returning in each period, and the net revenue of each group."""
    summary = _summary(spark, data_dir, periods)
    return summary.select(
        "period_id",
        "role",
        "total_orders",
        "unique_customers",
        "new_customers",
        (F.col("unique_customers") - F.col("new_customers")).alias("returning_customers"),
        "start",
        "end_excl",
        "net",
        "new_net",
        "returning_net",
        share(F.col("new_net"), F.col("net")).alias("new_share"),
        share(F.col("returning_net"), F.col("net")).alias("returning_share"),
    )


def run_daily_new_customers(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """New customers per day (first qualifying order that day), the additive table behind new-customer dashboards."""
    return C.daily_new_customers(C.first_orders(load_qualifying(spark, data_dir)))
