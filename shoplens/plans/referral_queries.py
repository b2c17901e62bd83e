"""Reports on the referral programme and on the CRM's coupons and segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import crm_reports as G
from shoplens.operators import referral_reports as P
from shoplens.plans.customer_queries import load_qualifying
from shoplens.plans.reward_jobs import ShopState, load_shop_state, load_status_log
from shoplens.plans.wallet_jobs import DEFAULT_TODAY, load_matches
from shoplens.session import materialize
from shoplens.sinks.outbox import write_json_outbox
from shoplens.sinks.snapshots import write_and_read, write_version
from shoplens.sources import crm
from shoplens.sources.typed import ShopExport, load_coupons, raw_tables


def _state_and_credits(spark: SparkSession, data_dir: str) -> tuple[ShopState, DataFrame]:
    """The shop's typed tables, written once for the several times they are read, and the credited orders."""
    loaded = load_shop_state(spark, data_dir)
    state = ShopState(*(materialize(t) for t in (loaded.orders, loaded.order_coupons, loaded.coupons, loaded.users)))
    return state, P.credited_orders(
        load_status_log(spark, data_dir), state.orders, state.order_coupons, state.coupons, state.users
    )


def run_referral_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per referrer: orders with the code, orders credited, rewards issued and rewards used."""
    state, credited = _state_and_credits(spark, data_dir)
    return P.referral_funnel(credited, state.orders, state.order_coupons, state.coupons, state.users)


def run_referral_abuse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited orders whose buyer seems to be the referrer, or had used the code before."""
    state, credited = _state_and_credits(spark, data_dir)
    return P.referral_abuse(credited, state.orders)


def run_crm_coupon_gaps(spark: SparkSession, data_dir: str | ShopExport, today: dt.date = DEFAULT_TODAY) -> DataFrame:
    """Codes the CRM gave a user that stay unusable in the shop, with the reason."""
    codes = crm.load_crm_coupon_codes(raw_tables(spark, data_dir).crm_coupon_pages)
    return G.crm_coupon_gaps(load_matches(spark, data_dir), codes, load_coupons(spark, data_dir), today)


def run_crm_segment_updates(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Send every known customer's shop history to the CRM: one update document each in a new outbox folder.

    Profile pages that are no valid JSON are kept aside in a quarantine table.
    """
    pages = raw_tables(spark, data_dir).crm_profile_pages
    write_version(crm.invalid_profile_pages(pages), "crm_profile_quarantine")
    updates = write_and_read(
        G.crm_segment_updates(load_qualifying(spark, data_dir), crm.load_crm_profiles(pages)), "crm_segment_updates"
    )
    write_json_outbox(G.segment_payloads(updates), "crm_segment_outbox")
    return updates
