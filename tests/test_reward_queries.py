"""Referral attribution, rewards and load jobs at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplens.plans import reward_jobs as J
from shoplens.plans import reward_sql as S


def test_reward_batch_is_idempotent(spark, sf_dir):
    state = J.load_shop_state(spark, sf_dir)
    log = J.load_status_log(spark, sf_dir)
    out = J.reward_batch(state, log, key="test-key")
    rewards = out["rewards"].collect()
    assert rewards, "the sample has attributable orders"
    codes = [r.code for r in rewards]
    assert len(codes) == len(set(c.lower() for c in codes))
    assert all(c.startswith("GIFT-") and len(c) == 11 for c in codes)
    assert len({r.order_id for r in rewards}) == len(rewards)
    taken = {r.code_key for r in J.R.taken_code_keys(state.coupons, state.users).collect()}
    assert not taken & {c.lower() for c in codes}
    again = J.ShopState(out["orders"], state.order_coupons, out["coupons"], state.users)
    assert J.attributions(again, log).count() == 0


def test_reward_codes_are_stable(spark, sf_dir):
    state = J.load_shop_state(spark, sf_dir)
    log = J.load_status_log(spark, sf_dir)
    first = {(r.order_id, r.code) for r in J.reward_batch(state, log, key="k1")["rewards"].collect()}
    second = {(r.order_id, r.code) for r in J.reward_batch(state, log, key="k1")["rewards"].collect()}
    assert first == second


def test_ledger_appends_after_existing(spark, sf_dir):
    state = J.load_shop_state(spark, sf_dir)
    out = J.reward_batch(state, J.load_status_log(spark, sf_dir), key="k")
    ledger = out["ledger"]
    dup = ledger.groupBy("user_id", "seq").count().where("count > 1").count()
    assert dup == 0
    existing = state.ledger.select("user_id", "seq", "code")
    assert existing.subtract(ledger.select("user_id", "seq", "code")).count() == 0
    gaps = ledger.groupBy("user_id").agg(F.max("seq").alias("m"), F.count("*").alias("n")).where("m <> n").count()
    assert gaps == 0


def test_referral_codes_then_rerun_issues_nothing(spark, sf_dir):
    state = J.load_shop_state(spark, sf_dir)
    issued = J.R.issue_referral_codes(state.users, state.coupons, 10, "k").collect()
    needing = state.users.where("referral_code IS NULL").count()
    assert len(issued) == needing > 0
    codes = [r.code for r in issued]
    assert all(len(c) == 8 and c.isalnum() and c == c.upper() for c in codes)
    taken = {r.code_key for r in J.R.taken_code_keys(state.coupons, state.users).collect()}
    assert len({c.lower() for c in codes}) == len(codes) and not taken & {c.lower() for c in codes}
    assert all(r.referrer_user_id == r.user_id and r.usage_limit_per_user == 1 for r in issued)
    filled = spark.createDataFrame([(r.user_id, r.code) for r in issued], "user_id long, new_code string")
    users = state.users.join(filled, "user_id", "left").selectExpr(
        "user_id", "login", "email", "coalesce(referral_code, new_code) AS referral_code", "birthdate", "earned_codes"
    )
    assert J.R.issue_referral_codes(users, state.coupons, 10, "k").count() == 0


def test_repricing_then_rerun_changes_nothing(spark, sf_dir):
    state = J.load_shop_state(spark, sf_dir)
    changed = J.R.sync_referral_amounts(state.users, state.coupons, 10)
    assert changed.count() > 0
    repriced = state.coupons.join(changed.select("coupon_id", "new_amount"), "coupon_id", "left").selectExpr(
        *[c if c != "amount" else "coalesce(new_amount, amount) AS amount" for c in state.coupons.columns]
    )
    assert J.R.sync_referral_amounts(state.users, repriced, 10).count() == 0
