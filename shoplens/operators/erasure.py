"""Replace the personal data of inactive customers, so that reports keep their figures.

Every erased email gets a stand-in: always the same for one email, so that orders still group by customer, and made
with a secret that is not stored, so that nobody can find the email by trying.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import lower_or_none, parse_long, serialized_list
from shoplens.session import materialize
from shoplens.sources.shop import order_attributes

USER_FIELDS = ("user_email", "user_login", "display_name")
USER_ATTRIBUTES = ("first_name", "last_name", "_billing_birthdate")
EMAIL_ATTRIBUTE, LIST_ATTRIBUTE = "_billing_email", "customer_email"


def inactive_emails(posts: DataFrame, postmeta: DataFrame, users: DataFrame, visits: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Lower-cased emails of orders and users without an order, registration or visit from ``cutoff`` (UTC) on."""
    since = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    billing = postmeta.where(F.col("meta_key") == EMAIL_ATTRIBUTE).select("post_id", lower_or_none("meta_value").alias("email"))
    accounts = users.select(F.col("ID").alias("user_id"), lower_or_none("user_email").alias("email"), "user_registered")
    recent = posts.where((F.col("post_type") == "shop_order") & (F.col("post_date") >= since))

    buyers = order_attributes(recent, postmeta, ["_customer_user"]).select(parse_long("_customer_user").alias("user_id"))
    seen = visits.where(F.col("ts") >= F.lit(cutoff.isoformat(" ") + "+00:00").cast("timestamp")).select("user_id")
    present = accounts.where(F.col("user_registered") >= since).select("user_id").union(buyers).union(seen).distinct()
    active = billing.join(recent.select(F.col("ID").alias("post_id")), "post_id", "left_semi").select("email")
    active = active.union(accounts.join(present, "user_id", "left_semi").select("email")).distinct()
    every = billing.select("email").union(accounts.select("email")).where(F.col("email").isNotNull()).distinct()
    return every.join(active, "email", "left_anti")


def stand_in(value: Column, secret: str) -> Column:
    """An address that cannot receive mail, the same for equal values whatever their case."""
    return F.concat(F.lit("erased-"), F.sha2(F.concat(F.lit(secret), F.lower(value)), 256), F.lit("@erased.invalid"))


def _marked(rows: DataFrame, column: str, emails: DataFrame, mark: str) -> DataFrame:
    """Adds ``mark``: true where ``column`` holds one of ``emails``, else NULL."""
    keys = emails.select(F.col("email").alias("_email"), F.lit(True).alias(mark))
    return rows.join(keys, F.lower(column) == F.col("_email"), "left").drop("_email")


def _replaced(value: str, own: str, gone: Column, secret: str, otherwise: Column) -> Column:
    """``value``, a stand-in where it is an erased email itself, or ``otherwise`` where its user is gone."""
    return F.when(F.col(own), stand_in(F.col(value), secret)).when(gone & (F.col(value) != ""), otherwise).otherwise(F.col(value))


def erased_users(users: DataFrame, emails: DataFrame, secret: str) -> DataFrame:
    """``users`` with replaced fields, and for each field ``was_<field>``, its former text."""
    rows = users
    for field in USER_FIELDS:
        rows = _marked(rows, field, emails, f"own_{field}")
    gone = F.col("own_user_email")
    login = stand_in(F.concat(F.lit("user "), F.col("ID")), secret)  # logins stay unique
    other = {"user_email": F.col("user_email"), "user_login": login, "display_name": F.lit("")}
    new = {f: _replaced(f, f"own_{f}", gone, secret, other[f]) for f in USER_FIELDS}
    return rows.select(*[new.get(c, F.col(c)).alias(c) for c in users.columns], *[F.col(f).alias(f"was_{f}") for f in USER_FIELDS])


def erased_user_attributes(usermeta: DataFrame, gone: DataFrame, emails: DataFrame, secret: str) -> DataFrame:
    """Names and birthdates from ``usermeta``, emptied for the users in ``gone``, with their former text in ``was``."""
    rows = usermeta.where(F.col("meta_key").isin(*USER_ATTRIBUTES))
    rows = _marked(rows, "meta_value", emails, "own").join(gone.withColumn("gone", F.lit(True)), "user_id", "left")
    value = _replaced("meta_value", "own", F.col("gone"), secret, F.lit(""))
    return rows.select(*[value.alias(c) if c == "meta_value" else F.col(c) for c in usermeta.columns], F.col("meta_value").alias("was"))


def erased_post_attributes(postmeta: DataFrame, emails: DataFrame, secret: str) -> DataFrame:
    """Billing emails and coupons' allow-lists from ``postmeta`` with stand-ins, and their former text in ``was``."""
    billing = _marked(postmeta.where(F.col("meta_key") == EMAIL_ATTRIBUTE), "meta_value", emails, "own")
    billing = billing.withColumn("new", F.when(F.col("own"), stand_in(F.col("meta_value"), secret)).otherwise(F.col("meta_value")))

    lists = postmeta.where(F.col("meta_key") == LIST_ATTRIBUTE)
    named = lists.select("meta_id", F.explode(serialized_list("meta_value")).alias("element"))
    found = named.select("meta_id", F.lower("element").alias("email")).join(emails, "email", "left_semi")
    found = found.groupBy("meta_id").agg(F.collect_set("email").alias("own"))
    elements = F.transform(
        serialized_list("meta_value"),
        lambda e: F.when(F.array_contains("own", F.lower(e)), stand_in(e, secret)).otherwise(e),
    )
    coded = F.transform(elements, lambda e, i: F.concat(F.lit("i:"), i, F.lit(";s:"), F.octet_length(e), F.lit(':"'), e, F.lit('";')))
    text = F.concat(F.lit("a:"), F.size(elements), F.lit(":{"), F.array_join(coded, ""), F.lit("}"))
    lists = lists.join(found, "meta_id", "left").withColumn("new", F.when(F.col("own").isNotNull(), text).otherwise(F.col("meta_value")))
    columns = [F.col("new").alias(c) if c == "meta_value" else F.col(c) for c in postmeta.columns]
    return billing.select(*columns, F.col("meta_value").alias("was")).union(lists.select(*columns, F.col("meta_value").alias("was")))


def with_replaced_rows(table: DataFrame, replaced: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``table`` with its rows of the attributes ``keys`` taken from ``replaced``; the others are not shuffled."""
    others = ~F.coalesce(F.col("meta_key").isin(*keys), F.lit(False))
    return table.where(others).union(replaced.select(*table.columns))


def changed_rows(table: str, rows: DataFrame, changed: dict[str, Column]) -> DataFrame:
    """One row per field: how many of ``rows`` meet the field's condition, also where none does."""
    counts = rows.agg(*[F.count_if(condition).alias(field) for field, condition in changed.items()])
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("changed_rows")) for f in changed])
    return counts.select(F.lit(table).alias("table_name"), F.inline(fields))


def gone_users(users: DataFrame, emails: DataFrame) -> DataFrame:
    """``user_id`` of the users whose email is erased."""
    return materialize(_marked(users, "user_email", emails, "own").where("own").select(F.col("ID").alias("user_id")).distinct())
