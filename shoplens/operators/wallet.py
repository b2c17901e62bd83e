"""Coupon wallet and CRM reconciliation.

Users are linked to CRM profiles by email ignoring case (the first profile in
export order wins). CRM-assigned codes add the user's email to the shop
coupon's allow-list; the wallet lists the published coupons whose allow-list
names the user. All joins are equi-joins on lower-cased emails or codes; the
allow-lists are exploded instead of substring-matched per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import format_utc
from shoplens.sources.crm import BIRTHDAY_PROPERTY
from shoplens.sources.shop import coupon_lookup


def match_crm_profiles(users: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each user's first CRM profile (by page, then position) with the same email ignoring case."""
    first = (
        profiles.where(F.col("email").isNotNull())
        .groupBy(F.lower("email").alias("email_key"))
        .agg(F.min_by(F.struct("profile_id", "birthday"), F.struct("page_id", "pos")).alias("p"))
    )
    keyed = users.select("user_id", "email", F.lower("email").alias("email_key"))
    return keyed.join(first, "email_key", "inner").select("user_id", "email", "p.profile_id", "p.birthday")


def sync_coupon_emails(matches: DataFrame, crm_codes: DataFrame, coupons: DataFrame) -> DataFrame:
    """Coupons whose allow-list lacks users the CRM assigned them to, with the new list.

    New list = old list, then the missing emails (as stored on the user)
    sorted ascending. An email is present only if equal to a list element.
    Never removes emails or creates coupons. Lists are compared element by
    element, so a popular coupon's long list is never copied to each of its users.
    """
    codes = crm_codes.where(F.col("unique_code").isNotNull() & (F.col("unique_code") != F.lit("")))
    wanted = matches.select("profile_id", "email").join(codes.select("profile_id", "unique_code"), "profile_id")
    ids = coupon_lookup(coupons.select("coupon_id", "code"), include_trash=True).select("code_key", "coupon_id")
    paired = wanted.join(ids, F.lower(wanted["unique_code"]) == ids["code_key"], "inner").select("coupon_id", "email")
    listed = coupons.select("coupon_id", F.explode("allowed_emails").alias("email"))
    missing = paired.where(F.col("email").isNotNull()).join(listed, ["coupon_id", "email"], "left_anti")
    added = missing.groupBy("coupon_id").agg(F.array_sort(F.collect_set("email")).alias("add"))
    return added.join(coupons.select("coupon_id", "code", "allowed_emails"), "coupon_id").select(
        "coupon_id",
        "code",
        F.col("allowed_emails").alias("old_emails"),
        F.concat("allowed_emails", "add").alias("new_emails"),
    )


def _plain_number(amount: F.Column) -> F.Column:
    """Decimal text without trailing zeros: 15.00 as 15, 12.50 as 12.5."""
    text = amount.cast("string")
    return F.when(text.contains("."), F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")).otherwise(text)


def coupon_wallet(users: DataFrame, coupons: DataFrame, today: dt.date) -> DataFrame:
    """Published coupons whose allow-list names the user, minus those expired before today.

    Elements and emails are compared lower-cased and whole, so ``*@domain``
    patterns never match.
    """
    published = coupons.where(F.col("status") == F.lit("publish"))
    midnight = F.lit(dt.datetime.combine(today, dt.time(), tzinfo=dt.timezone.utc)).cast("timestamp")
    visible = published.where(F.col("expires_at").isNull() | (F.col("expires_at") >= midnight))
    listed = visible.select(
        "coupon_id",
        "code",
        "discount_type",
        "amount",
        "usage_limit",
        "usage_count",
        "expires_at",
        F.explode(F.array_distinct(F.transform("allowed_emails", F.lower))).alias("email_key"),
    )
    keyed = users.select("user_id", F.lower("email").alias("email_key"))
    joined = keyed.join(listed, "email_key", "inner")
    discount = F.when(
        F.col("discount_type") == F.lit("percent"), F.concat(_plain_number(F.col("amount")), F.lit("%"))
    ).otherwise(F.col("amount").cast("decimal(18,2)").cast("string"))
    return joined.select(
        "user_id",
        "code",
        "discount_type",
        discount.alias("discount_text"),
        format_utc(F.col("expires_at"), "dd/MM/yyyy", users.sparkSession.conf.get("spark.sql.session.timeZone")).alias(
            "expires_text"
        ),
        ((F.col("usage_limit") > 0) & (F.col("usage_count") >= F.col("usage_limit"))).alias("fully_used"),
    )


def birthday_prompts(matches: DataFrame, profiles_with_codes: DataFrame) -> DataFrame:
    """Users with a profile but no CRM coupon rows; a known birthday does not exclude them."""
    return matches.join(profiles_with_codes, "profile_id", "left_anti").select(
        "user_id", "profile_id", F.col("birthday").alias("current_birthday")
    )


def apply_birthdays(users: DataFrame, prompts: DataFrame, forms: DataFrame) -> DataFrame:
    """For prompted users, the last non-empty form post (by time, then id) replaces the birthdate."""
    filled = forms.where(F.col("birthday").isNotNull() & (F.col("birthday") != F.lit("")))
    last = filled.groupBy("user_id").agg(
        F.max_by("birthday", F.struct("ts", "submission_id")).alias("new_birthdate")
    )
    prompted = prompts.select("user_id")
    stored = users.select("user_id", F.col("birthdate").alias("old_birthdate"))
    return prompted.join(last, "user_id", "inner").join(stored, "user_id", "left").select(
        "user_id", "old_birthdate", "new_birthdate"
    )


def profile_update_payloads(applied: DataFrame, matches: DataFrame) -> DataFrame:
    """One CRM profile update document per applied birthday change."""
    joined = applied.join(matches.select("user_id", "profile_id"), "user_id", "inner")
    doc = F.struct(
        F.struct(
            F.lit("profile").alias("type"),
            F.col("profile_id").alias("id"),
            F.struct(F.create_map(F.lit(BIRTHDAY_PROPERTY), F.col("new_birthdate")).alias("properties")).alias(
                "attributes"
            ),
        ).alias("data")
    )
    return joined.select("user_id", "profile_id", F.to_json(doc).alias("payload"))
