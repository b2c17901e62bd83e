"""Which billing emails belong to one person, so that nobody counts as a new customer twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components
from shoplens.session import materialize

MAX_LINKS = 5


def account_links(identified: DataFrame, users: DataFrame) -> DataFrame:
    """Every different ``email`` and ``account`` that an order or a registration names together."""
    ordered = identified.where(F.col("user_id") > 0).select("email", F.col("user_id").alias("account"))
    registered = users.select(F.lower("email").alias("email"), F.col("user_id").alias("account"))
    return ordered.union(registered.where(F.col("email").isNotNull())).distinct()


def personal_links(links: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Links between emails and accounts of a single person.

    An email or account with more than ``max_links`` links is shared, like that of a till, and links nobody. Links are
    counted before any is left out. Text without ``@`` is no email and links nobody either.
    """
    links = materialize(links)  # both counts read it, and the joins can split a till's many links
    emails, accounts = (
        links.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_links).select(key)
        for key in ("email", "account")
    )
    return links.where(F.contains("email", F.lit("@"))).join(emails, "email", "left_anti").join(accounts, "account", "left_anti")


def customer_identities(identified: DataFrame, users: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """One row per email with an order: ``person`` (that person's least email), ``orders`` and ``first_order_ts``.

    Emails that a chain of personal links joins are one person. The chain may pass through emails without an order.
    ``orders`` counts those of the email, ``first_order_ts`` is the earliest of the person.
    """
    links = materialize(personal_links(account_links(identified, users), max_links))
    first = materialize(links.groupBy("email").agg(F.min("account").alias("first_account")))
    same = links.join(first, "email").where(F.col("account") != F.col("first_account"))
    groups = connected_components(same, "account", "first_account").toDF("first_account", "group")
    grouped = first.join(groups, "first_account", "left").select("email", F.coalesce("group", "first_account").alias("group"))

    emails = identified.groupBy("email").agg(F.count(F.lit(1)).alias("orders"), F.min("order_ts").alias("first_order_ts"))
    emails = materialize(emails.join(grouped, "email", "left"))
    linked = emails.where(F.col("group").isNotNull())
    people = linked.groupBy("group").agg(F.min("email").alias("person"), F.min("first_order_ts").alias("first_order_ts"))
    columns = ["email", "person", "orders", "first_order_ts"]
    alone = emails.where(F.col("group").isNull()).withColumn("person", F.col("email"))
    return linked.drop("first_order_ts").join(people, "group").select(*columns).union(alone.select(*columns))
