"""Coupon wallet and CRM reconciliation jobs over a raw shop export folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import wallet as W
from shoplens.operators.snapshots import upsert
from shoplens.operators.throttle import throttle_visits
from shoplens.session import materialize
from shoplens.sinks.outbox import write_json_outbox
from shoplens.sinks.snapshots import write_and_read, write_version
from shoplens.sources import crm
from shoplens.sources.typed import ShopExport, load_coupons, load_users, raw_tables

DEFAULT_TODAY = dt.date(2024, 12, 1)


def load_matches(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Each user's first CRM profile by email."""
    raw = raw_tables(spark, data_dir)
    return W.match_crm_profiles(load_users(spark, data_dir), crm.load_crm_profiles(raw.crm_profile_pages))


def run_match_crm_profiles(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Each user's first CRM profile by email ignoring case."""
    return load_matches(spark, data_dir)


def coupon_email_updates(spark: SparkSession, data_dir: str | ShopExport, matches: DataFrame, coupons: DataFrame) -> DataFrame:
    """Coupons whose allow-lists gain the emails of the given matched users."""
    codes = crm.load_crm_coupon_codes(raw_tables(spark, data_dir).crm_coupon_pages)
    return W.sync_coupon_emails(matches, codes, coupons)


def write_coupon_updates(coupons: DataFrame, updates: DataFrame) -> str:
    """New coupon version with the grown allow-lists."""
    changed = coupons.join(updates.select("coupon_id", "new_emails"), "coupon_id", "inner").withColumn(
        "allowed_emails", F.col("new_emails")
    ).drop("new_emails")
    return write_version(upsert(coupons, changed, "coupon_id"), "coupons")


def run_sync_coupon_emails(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Allow-lists grown by CRM assignments; coupons written as a new version."""
    coupons = materialize(load_coupons(spark, data_dir))
    updates = coupon_email_updates(spark, data_dir, load_matches(spark, data_dir), coupons)
    updates = write_and_read(updates, "coupon_email_updates")
    write_coupon_updates(coupons, updates)
    return updates


def run_coupon_wallet(spark: SparkSession, data_dir: str | ShopExport, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Each user's listed coupons as of a day, with discount, expiry and fully-used flag."""
    return W.coupon_wallet(load_users(spark, data_dir), load_coupons(spark, data_dir), today)


def prompts(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Users with a CRM profile but no CRM coupon rows."""
    raw = raw_tables(spark, data_dir)
    return W.birthday_prompts(load_matches(spark, data_dir), crm.profiles_with_coupon_rows(raw.crm_coupon_pages))


def run_birthday_prompts(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Users to ask for their birthday: a CRM profile and no CRM coupon rows."""
    return prompts(spark, data_dir)


def applied_birthdays(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Prompted users' last non-empty birthday form post against the stored birthdate."""
    forms = raw_tables(spark, data_dir).birthday_forms
    return W.apply_birthdays(load_users(spark, data_dir), prompts(spark, data_dir), forms)


def run_apply_birthdays(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Birthdate changes of prompted users; users written as a new version."""
    applied = write_and_read(applied_birthdays(spark, data_dir), "birthday_changes")
    users = load_users(spark, data_dir)
    updated = users.join(applied.select("user_id", "new_birthdate"), "user_id", "inner").withColumn(
        "birthdate", F.col("new_birthdate")
    ).drop("new_birthdate")
    write_version(upsert(users, updated, "user_id"), "users")
    return applied


def run_birthday_profile_updates(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """CRM update payloads, also written as JSON lines to an outbox folder."""
    payloads = W.profile_update_payloads(applied_birthdays(spark, data_dir), load_matches(spark, data_dir))
    path = write_json_outbox(payloads, "crm_profile_outbox")
    return spark.read.schema("user_id bigint, profile_id string, payload string").json(path)


def run_crm_coupon_sync(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Throttled account visits trigger profile matching and allow-list updates.

    Accepted visits are recorded as a new version; only users with an
    accepted visit whose profile lookup did not fail are synced, and the
    grown allow-lists are written as a new coupon version.
    """
    accepted = write_and_read(throttle_visits(raw_tables(spark, data_dir).account_visits), "accepted_visits")
    synced_users = accepted.where(F.col("starts_timer")).select("user_id").distinct()
    matches = load_matches(spark, data_dir).join(synced_users, "user_id", "left_semi")
    coupons = materialize(load_coupons(spark, data_dir))
    updates = write_and_read(coupon_email_updates(spark, data_dir, matches, coupons), "coupon_email_updates")
    write_coupon_updates(coupons, updates)
    return updates.select("coupon_id", "code", "new_emails")


def run_throttle_visits(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Account visits let through by the 12-hour CRM sync throttle."""
    return throttle_visits(raw_tables(spark, data_dir).account_visits)
