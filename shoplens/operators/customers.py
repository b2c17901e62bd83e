"""Customer analytics: new versus returning customers, revenue and order frequency.

Everything is computed from two aggregates:

* the **period grain**: one row per (period, role, email) with in-period order
  count and money sums, built in one pass over the tagged orders (orders
  without an email form one NULL-email row per period, which keeps the total
  order count in the same pass); and
* the **history grain** (:func:`first_orders`): one row per email over all
  history with first and last order time and lifetime order count.

Both are partial-aggregated before the shuffle, so a placeholder email that
holds a large share of orders never concentrates raw rows in one task. The
two grains are joined on email, one row per key on each side.

"New" has three meanings, each under its own name: ``is_new`` (first order
ever at or after the period start), the ``new`` cohort (exactly one order in
the period) and the ``new_customers`` lifetime bucket (one order ever).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, share
from shoplens.operators.orders import identified_orders, with_net_revenue
from shoplens.operators.periods import Period, period_keys, tag_periods
from shoplens.operators.ranking import global_rank
from shoplens.session import materialize

PERIOD_KEY = ["period_id", "role"]

# Lifetime and in-period order-count buckets, in report order: (orders, key).
# Eleven or more orders fall in the last bucket.
BUCKETS = (
    (1, "new_customers"),
    (2, "returning_2"),
    (3, "repeat_3"),
    (4, "repeat_4"),
    (5, "repeat_5"),
    (6, "repeat_6"),
    (7, "repeat_7"),
    (8, "repeat_8"),
    (9, "repeat_9"),
    (10, "repeat_10"),
    (11, "loyal_customers"),
)

COHORTS = ("all", "new", "returning")


def _zero(dtype: str = "bigint"):
    return F.lit(0).cast(dtype)


def first_orders(qualifying: DataFrame) -> DataFrame:
    """Per email over all history: first and last order time and lifetime order count.

    No date bound is applied, so later orders change past reports' lifetime
    counts by design.
    """
    return (
        identified_orders(qualifying)
        .groupBy("email")
        .agg(
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("lifetime_orders"),
        )
    )


def period_grain(qualifying: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """One row per (period, role, email) including a NULL-email row for orders without identity."""
    tagged = tag_periods(with_net_revenue(qualifying), periods)
    return tagged.groupBy("period_id", "role", "start", "email").agg(
        F.count(F.lit(1)).alias("orders_in_period"),
        F.sum("total").cast(MONEY).alias("gross"),
        F.sum("tax").cast(MONEY).alias("tax"),
        F.sum("net").cast(MONEY).alias("net_revenue"),
    )


def customer_periods(
    qualifying: DataFrame,
    periods: Sequence[Period],
    grain: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Identified (period, email) rows with history columns and the ``is_new`` flag.

    A customer is new in a period iff its first qualifying order ever is at or
    after the period start; so every in-period order of a new customer is new.
    ``grain`` and ``history`` may be passed in when several sections share them.
    """
    grain = (grain if grain is not None else period_grain(qualifying, periods)).where(F.col("email").isNotNull())
    history = history if history is not None else first_orders(qualifying)
    joined = grain.join(history, "email", "inner")
    start_ts = F.col("start").cast("timestamp_ntz")
    return joined.withColumn("is_new", F.col("first_ts") >= start_ts)


def order_count(qualifying: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Qualifying orders per period, with or without email; zero for empty periods."""
    counts = (
        tag_periods(qualifying, periods)
        .groupBy(*PERIOD_KEY)
        .agg(F.count(F.lit(1)).alias("total_orders"))
    )
    keys = period_keys(qualifying.sparkSession, periods).select(*PERIOD_KEY)
    return keys.join(counts, PERIOD_KEY, "left").select(
        *PERIOD_KEY, F.coalesce("total_orders", _zero()).alias("total_orders")
    )


def period_summary(
    qualifying: DataFrame,
    periods: Sequence[Period],
    grain: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """All per-period measures in one row per given period.

    ``total_orders_all`` keeps the true count of qualifying orders; the report
    measures treat a period without any identified order as all zeros.
    """
    spark = qualifying.sparkSession
    grain = grain if grain is not None else period_grain(qualifying, periods)
    history = history if history is not None else first_orders(qualifying)
    start_ts = F.col("start").cast("timestamp_ntz")
    with_history = grain.join(history, "email", "left").withColumn(
        "is_new", F.col("email").isNotNull() & (F.col("first_ts") >= start_ts)
    )
    ident = F.col("email").isNotNull()
    summary = with_history.groupBy(*PERIOD_KEY).agg(
        F.sum("orders_in_period").alias("total_orders_all"),
        F.sum(F.when(ident, F.col("orders_in_period"))).alias("identified_orders"),
        F.count_if(ident).alias("unique_customers"),
        F.count_if(F.col("is_new")).alias("new_customers"),
        F.sum(F.when(ident, F.col("gross"))).cast(MONEY).alias("gross"),
        F.sum(F.when(ident, F.col("tax"))).cast(MONEY).alias("tax"),
        F.sum(F.when(ident, F.col("net_revenue"))).cast(MONEY).alias("net"),
        F.sum(F.when(F.col("is_new"), F.col("net_revenue"))).cast(MONEY).alias("new_net"),
        F.sum(F.when(ident & ~F.col("is_new"), F.col("net_revenue"))).cast(MONEY).alias("returning_net"),
    )
    keys = period_keys(spark, periods)
    out = keys.join(summary, PERIOD_KEY, "left")
    has_ident = F.coalesce(F.col("identified_orders"), _zero()) > 0

    def guarded(name: str, dtype: str) -> F.Column:
        return F.when(has_ident, F.coalesce(F.col(name), _zero(dtype))).otherwise(_zero(dtype)).alias(name)

    return out.select(
        *PERIOD_KEY,
        "start",
        "end_excl",
        F.coalesce("total_orders_all", _zero()).alias("total_orders_all"),
        guarded("total_orders_all", "bigint").alias("total_orders"),
        guarded("unique_customers", "bigint"),
        guarded("new_customers", "bigint"),
        guarded("gross", "decimal(18,2)"),
        guarded("tax", "decimal(18,2)"),
        guarded("net", "decimal(18,2)"),
        guarded("new_net", "decimal(18,2)"),
        guarded("returning_net", "decimal(18,2)"),
    )


def key_metrics(summary: DataFrame) -> DataFrame:
    """Total orders and unique, new and returning customers per period."""
    return summary.select(
        *PERIOD_KEY,
        "total_orders",
        "unique_customers",
        "new_customers",
        (F.col("unique_customers") - F.col("new_customers")).alias("returning_customers"),
    )


def revenue_totals(summary: DataFrame) -> DataFrame:
    """Gross revenue, tax and net revenue over identified orders per period."""
    return summary.select(*PERIOD_KEY, "gross", "tax", "net")


def revenue_split(summary: DataFrame) -> DataFrame:
    """Net revenue of new and returning customers, each with its own rounded share."""
    total = F.col("net")
    return summary.select(
        *PERIOD_KEY,
        "new_net",
        "returning_net",
        share(F.col("new_net"), total).alias("new_share"),
        share(F.col("returning_net"), total).alias("returning_share"),
    )


def average_order_value(summary: DataFrame) -> DataFrame:
    """Net revenue of identified orders over all qualifying orders, half-up to cents."""
    aov = F.round(F.col("net").cast("decimal(38,10)") / F.col("total_orders").cast("decimal(38,10)"), 2)
    return summary.select(
        *PERIOD_KEY,
        F.when(F.col("total_orders") > 0, aov).otherwise(F.lit(0)).cast(MONEY).alias("aov"),
    )


def customer_insights(summary: DataFrame) -> DataFrame:
    """Two rows per period (new, returning): customers, revenue per customer, share.

    The returning share is 100 minus the new share, so an empty period reads
    0 and 100.
    """
    returning = F.col("unique_customers") - F.col("new_customers")
    new_share = share(F.col("new_customers"), F.col("unique_customers"))

    def per_customer(net: str, customers: F.Column) -> F.Column:
        value = F.round(F.col(net).cast("decimal(38,10)") / customers.cast("decimal(38,10)"), 2)
        return F.when(customers > 0, value).otherwise(F.lit(0)).cast(MONEY)

    rows = F.array(
        F.struct(
            F.lit("new").alias("segment"),
            F.col("new_customers").alias("customers"),
            per_customer("new_net", F.col("new_customers")).alias("revenue_per_customer"),
            new_share.alias("share"),
        ),
        F.struct(
            F.lit("returning").alias("segment"),
            returning.alias("customers"),
            per_customer("returning_net", returning).alias("revenue_per_customer"),
            (F.lit(100.0) - new_share).alias("share"),
        ),
    )
    return summary.select(*PERIOD_KEY, F.inline(rows))


def customer_revenue(customers: DataFrame) -> DataFrame:
    """Net revenue and order count per customer and period, with ``is_new``."""
    return customers.select(*PERIOD_KEY, "email", "is_new", "orders_in_period", "net_revenue")


def order_frequency(customers: DataFrame) -> DataFrame:
    """In-period and lifetime order counts of each customer active in a period."""
    return customers.select(
        *PERIOD_KEY,
        "email",
        F.col("orders_in_period").alias("period_orders"),
        "lifetime_orders",
    )


def lifetime_bucket(n: F.Column) -> F.Column:
    """Name of the bucket that a customer with ``n`` orders belongs to."""
    expr = None
    for orders, key in BUCKETS:
        cond = n >= F.lit(orders) if orders == BUCKETS[-1][0] else n == F.lit(orders)
        expr = F.when(cond, F.lit(key)) if expr is None else expr.when(cond, F.lit(key))
    return expr


def _histogram(customers: DataFrame, count_col: str) -> DataFrame:
    """Eleven zero-filled bucket rows per period with active customers, with shares."""
    counted = customers.groupBy(*PERIOD_KEY, F.least(F.col(count_col), F.lit(11)).alias("bucket_n")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    active = counted.groupBy(*PERIOD_KEY).agg(F.sum("customers").alias("active"))
    spine = active.select(*PERIOD_KEY, "active", F.explode(F.sequence(F.lit(1), F.lit(11))).alias("bucket_n"))
    filled = spine.join(counted, PERIOD_KEY + ["bucket_n"], "left")
    n = F.coalesce(F.col("customers"), _zero())
    return filled.select(
        *PERIOD_KEY,
        lifetime_bucket(F.col("bucket_n")).alias("bucket"),
        n.alias("customers"),
        share(n, F.col("active")).alias("share"),
    )


def lifetime_segments(customers: DataFrame) -> DataFrame:
    """Active customers of each period bucketed by lifetime order count."""
    return _histogram(customers, "lifetime_orders")


def period_segments(customers: DataFrame) -> DataFrame:
    """Active customers of each period bucketed by in-period order count."""
    return _histogram(customers, "orders_in_period")


def segment_members(history: DataFrame, min_orders: int = 11, max_orders: int | None = None) -> DataFrame:
    """Customers whose lifetime order count is in [min, max], least recently active first."""
    n = F.col("lifetime_orders")
    cond = n >= F.lit(min_orders)
    if max_orders is not None:
        cond = cond & (n <= F.lit(max_orders))
    members = history.where(cond).select("email", "lifetime_orders", F.col("last_ts").alias("last_order_ts"))
    return global_rank(members, [F.col("last_order_ts").asc(), F.col("email").asc()], "rank")


def cohort_orders(qualifying: DataFrame, periods: Sequence[Period], cohort: str = "all") -> DataFrame:
    """A period's identified orders of one cohort, by in-period order count per email.

    ``all`` keeps every identified order, ``new`` those of emails with exactly
    one order in the period and ``returning`` those with more than one.
    """
    if cohort not in COHORTS:
        raise ValueError(f"unknown cohort {cohort!r}; expected one of {COHORTS}")
    tagged = tag_periods(identified_orders(qualifying), periods).select(*PERIOD_KEY, "order_id", "email")
    counts = tagged.groupBy(*PERIOD_KEY, "email").agg(F.count(F.lit(1)).alias("orders_in_period"))
    if cohort == "new":
        counts = counts.where(F.col("orders_in_period") == 1)
    elif cohort == "returning":
        counts = counts.where(F.col("orders_in_period") > 1)
    # The counts are written out first: adaptive execution splits a hot email only
    # if both sides of the join are shuffled for it, which an aggregate on the same key is not.
    return tagged.join(materialize(counts), PERIOD_KEY + ["email"], "inner").select(
        *PERIOD_KEY, "order_id", "email", "orders_in_period"
    )


def daily_new_customers(history: DataFrame) -> DataFrame:
    """Customers per day of their first qualifying order: additive, so any period's new count is a sum of days."""
    return history.groupBy(F.col("first_ts").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("new_customers"))
