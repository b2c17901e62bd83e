"""Whole report jobs agree with the section queries they stack."""

from __future__ import annotations

from shoplens.plans import customer_queries as CQ
from shoplens.plans import report_jobs as RJ
from shoplens.plans import report_queries as RQ


def test_stacked_sections_equal_their_queries(spark, sf_dir):
    stacked = RJ.run_stack_breakdowns(spark, sf_dir).collect()
    by_section = {}
    for r in stacked:
        by_section.setdefault(r.section, set()).add((r.period_id, r.role, r.label, r["count"], r.share))
    insights = {(r.period_id, r.role, r.segment, r.customers, r.share) for r in CQ.run_customer_insights(spark, sf_dir).collect()}
    lifetime = {(r.period_id, r.role, r.bucket, r.customers, r.share) for r in CQ.run_lifetime_segments(spark, sf_dir).collect()}
    period = {(r.period_id, r.role, r.bucket, r.customers, r.share) for r in CQ.run_period_segments(spark, sf_dir).collect()}
    payments = {(r.period_id, r.role, r.title, r.orders, r.share) for r in RQ.run_payment_share(spark, sf_dir).collect()}
    assert by_section == {
        "insights": insights,
        "lifetime_segments": lifetime,
        "period_segments": period,
        "payments": payments,
    }
    # rows within a section and period come with a 1-based order
    orders = [r.row_order for r in stacked if r.section == "lifetime_segments" and r.role == "current"]
    assert sorted(orders) == list(range(1, 12))


def test_customer_report_carries_the_comparison_rows(spark, sf_dir):
    report = RJ.run_customer_report(spark, sf_dir).where("section IN ('key_metrics', 'revenue')").collect()
    got = {(r.section, r.label): (r.current, r.comparison, r.change) for r in report}
    km = {r.metric: (r.current, r.comparison, r.change) for r in RQ.run_compare_key_metrics(spark, sf_dir).collect()}
    rev = {r.metric: (r.current, r.comparison, r.change) for r in RQ.run_compare_revenue(spark, sf_dir).collect()}
    for metric, (cur, prev, change) in km.items():
        assert got[("key_metrics", metric)] == (cur, prev, change)
    for metric, (cur, prev, change) in rev.items():
        assert got[("revenue", metric)] == (cur, prev, change)
