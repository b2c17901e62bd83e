"""What becomes of customers after their first order: monthly retention, and the products that won them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, share
from shoplens.operators.orders import identified_orders, with_net_revenue
from shoplens.operators.products import with_product_names


def customer_months(qualifying: DataFrame) -> DataFrame:
    """(email, month, orders, net_revenue): what each customer ordered in each calendar month.

    The table from which any cohort report follows. It can be stored once and extended by month.
    """
    month = F.trunc(F.col("order_ts").cast("date"), "month")
    return (
        with_net_revenue(identified_orders(qualifying))
        .groupBy("email", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").cast(MONEY).alias("net_revenue"))
    )


def customer_retention(activity: DataFrame) -> DataFrame:
    """Per month of first order and months since: who came back, and what they brought.

    ``activity`` is the table of :func:`customer_months`. A customer has at most one row in it per month, so the window over
    a customer stays small even for one with a large share of all orders.
    """
    cohort = F.min("month").over(Window.partitionBy("email"))
    since = F.months_between("month", "cohort_month").cast("int")
    grid = (
        activity.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("orders").alias("orders"),
            F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        )
    )
    # everybody is active in the month of their first order
    size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return grid.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "orders",
        "net_revenue",
        share(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def first_purchases(qualifying: DataFrame) -> DataFrame:
    """One row per customer: the id of the first order, whether more followed, and the net revenue of those.

    The first order is the earliest, then the one with the lowest id. Orders are summed up per customer before they are
    shuffled, so no customer's orders gather in one task.
    """
    orders = with_net_revenue(identified_orders(qualifying)).withColumn("place", F.struct("order_ts", "order_id"))
    customers = orders.groupBy("email").agg(
        F.min("place").alias("first"),
        F.min_by("net", "place").alias("first_net"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("net").alias("net"),
    )
    return customers.select(
        "email",
        F.col("first.order_id").alias("order_id"),
        (F.col("orders") > 1).alias("returned"),
        (F.col("net") - F.col("first_net")).cast(MONEY).alias("later_revenue"),
    )


def acquisition_products(firsts: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product of any first order: customers won, customers who came back and their later revenue.

    ``firsts`` is the table of :func:`first_purchases`. A product on several lines of an order counts once.
    """
    held = lines.join(firsts, "order_id").groupBy("order_id", "product_id").agg(
        F.max("item_name").alias("item_name"), F.first("returned").alias("returned"), F.first("later_revenue").alias("later_revenue")
    )
    won = held.groupBy("product_id").agg(
        F.max("item_name").alias("item_name"),
        F.count(F.lit(1)).alias("new_customers"),
        F.count_if("returned").alias("returned_customers"),
        F.sum("later_revenue").cast(MONEY).alias("later_revenue"),
    )
    rate = share(F.col("returned_customers"), F.col("new_customers"))
    return with_product_names(won, products).select(
        "product_id", "name", "new_customers", "returned_customers", rate.alias("return_rate"), "later_revenue"
    )
