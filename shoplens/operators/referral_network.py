"""What each referrer is worth: the customers they won, and all those whom these won in turn.

A customer is won once, by one referrer, so customers form trees. Sums over whole trees are built by doubling: in every
step each customer hands its sum to the ancestor twice as far away as before. The number of steps grows with the
logarithm of the longest chain, and no pair of referrer and distant customer ever becomes a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import MONEY, lower_or_none
from shoplens.operators.orders import with_net_revenue
from shoplens.session import materialize
from shoplens.sources.shop import coupon_lookup


def won_customers(identified: DataFrame, order_coupons: DataFrame, coupons: DataFrame, users: DataFrame) -> DataFrame:
    """One row per customer: ``email``, ``revenue``, and who won them (``winner`` and ``winner_email``, NULL if nobody did).

    The first code on the first order that names another person as its referrer decides.
    """
    first = F.min_by(F.struct("order_id", "user_id"), F.struct("order_ts", "order_id"))
    customers = with_net_revenue(identified).groupBy("email").agg(F.sum("net").alias("revenue"), first.alias("first"))
    customers = materialize(customers.select("email", "revenue", "first.order_id", F.col("first.user_id").alias("buyer")))
    codes = coupon_lookup(coupons).where(F.col("referrer_user_id").isNotNull())
    people = users.select(F.col("user_id").alias("winner"), lower_or_none("email").alias("winner_email"))
    named = codes.select("code_key", F.col("referrer_user_id").alias("winner")).join(people, "winner")
    named = materialize(named)  # one row per code: lets the join split a popular code
    applied = order_coupons.select("order_id", "item_id", F.lower("code").alias("code_key"))
    others = ~F.col("winner").eqNullSafe(F.col("buyer")) & ~F.col("winner_email").eqNullSafe(F.col("email"))
    used = customers.drop("revenue").join(applied, "order_id").join(named, "code_key").where(others)
    winners = used.groupBy("email").agg(F.min_by(F.struct("winner", "winner_email"), "item_id").alias("by"))
    return customers.join(winners, "email", "left").select("email", "revenue", "by.winner", "by.winner_email")


def _circles(links: DataFrame) -> DataFrame:
    """``email`` and ``circle`` (its least email) of customers who won each other in a circle.

    ``links`` leads from each customer ``email`` to the customer ``up`` who won them.
    """
    chains, steps, before = materialize(links.withColumn("circle", F.col("email"))), 1, -1
    n = chains.count()
    while n and (n != before or steps < n):  # a chain that ends shrinks the table, so an equal count means circles only
        above = chains.select(F.col("email").alias("up"), F.col("up").alias("next"), F.col("circle").alias("more"))
        climbed = chains.join(above, "up").select("email", F.col("next").alias("up"), F.least("circle", "more").alias("circle"))
        chains, steps, before = materialize(climbed), 2 * steps, n
        n = chains.count()
    return chains.join(chains.select(F.col("up").alias("email")).distinct(), "email").select("email", "circle")


def _tree_sums(customers: DataFrame) -> DataFrame:
    """``email``, ``n`` and ``total``: customers and revenue of the whole tree below each customer, themselves included."""
    sums = materialize(customers.select("email", "up", F.lit(1).cast("long").alias("n"), F.col("revenue").alias("total")))
    while not (linked := sums.where(F.col("up").isNotNull())).isEmpty():
        handed = linked.groupBy(F.col("up").alias("email")).agg(F.sum("n").alias("more_n"), F.sum("total").alias("more_total"))
        above = linked.select(F.col("email").alias("up"), F.col("up").alias("next"))
        climbed = linked.select("email", "up").join(above, "up").select("email", "next")
        joined = sums.drop("up").join(handed, "email", "left").join(climbed, "email", "left")
        n = F.col("n") + F.coalesce("more_n", F.lit(0))
        total = (F.col("total") + F.coalesce("more_total", F.lit(0))).cast("decimal(38,2)")
        sums = materialize(joined.select("email", F.col("next").alias("up"), n.alias("n"), total.alias("total")))
    return sums.drop("up")


def referral_network(customers: DataFrame) -> DataFrame:
    """Per user who won anyone: customers won directly and at any further remove, and the net revenue of both.

    ``customers`` is the result of ``won_customers``. Nobody counts twice, and the referrer never counts, even where
    people won each other in a circle: there, everybody in the circle and below it counts for each of them.
    """
    customers = materialize(customers)
    known = customers.select(F.col("email").alias("winner_email"), F.col("email").alias("up"))
    links = customers.where(F.col("winner").isNotNull()).select("email", "winner_email").join(known, "winner_email")
    links = materialize(links.select("email", "up"))
    circles = materialize(_circles(links))
    cut = links.join(circles, "email", "left_anti")
    trees = customers.select("email", "revenue").join(cut, "email", "left")
    trees = materialize(_tree_sums(trees).join(circles, "email", "left"))
    whole = trees.where(F.col("circle").isNotNull()).groupBy("circle").agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))

    won = customers.where(F.col("winner").isNotNull()).join(trees, "email")
    users = won.groupBy("winner", "winner_email").agg(
        F.count(F.lit(1)).alias("direct"),
        F.sum("revenue").alias("direct_total"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.max("circle").alias("circle"),
    )
    own = customers.select(F.col("email").alias("winner_email"), F.col("revenue").alias("own"))
    users = users.join(whole, "circle", "left").join(own, "winner_email", "left")
    in_circle = F.col("circle").isNotNull()
    n = F.when(in_circle, F.col("all_n") - 1).otherwise(F.col("n")) - F.col("direct")
    total = F.when(in_circle, F.col("all_total") - F.col("own")).otherwise(F.col("total")) - F.col("direct_total")
    return users.select(
        F.col("winner").alias("user_id"),
        F.col("direct").alias("direct_customers"),
        n.alias("indirect_customers"),
        F.col("direct_total").cast(MONEY).alias("direct_revenue"),
        total.cast(MONEY).alias("indirect_revenue"),
    )
