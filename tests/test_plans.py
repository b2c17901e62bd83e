"""Plan checks: filters reach the scans, report operators stay in the JVM, range joins only hit small tables."""

from __future__ import annotations

import pytest

from shoplens.plans import customer_queries as CQ
from shoplens.plans import report_queries as RQ
from shoplens.plans import wallet_jobs as W

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return str(jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))


def test_period_bounds_and_keys_reach_the_scans(spark, sf_dir):
    text = plan_text(CQ.run_key_metrics(spark, sf_dir))
    assert "GreaterThanOrEqual(post_date,2024-06-30T00:00)" in text
    assert "LessThan(post_date,2025-01-01T00:00)" in text
    assert "In(meta_key, [" in text
    assert "EqualTo(post_type,shop_order)" in text


def test_attribute_pivot_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(CQ.run_order_count(spark, sf_dir))
    # the order count needs no attribute at all, so the key-value table is not read
    assert "shop_postmeta" not in text
    assert "post_title" not in text


@pytest.mark.parametrize(
    "run",
    [
        CQ.run_key_metrics,
        CQ.run_customer_insights,
        CQ.run_lifetime_segments,
        CQ.run_monthly_key_metrics_history,
        RQ.run_payment_mix,
        RQ.run_product_sales_named,
        RQ.run_product_cohort_matrix,
        W.run_coupon_wallet,
        lambda spark, d: W.coupon_email_updates(spark, d, W.load_matches(spark, d), W.load_coupons(spark, d)),
    ],
    ids=lambda f: f.__name__,
)
def test_report_plans_have_no_python_stage(spark, sf_dir, run):
    text = plan_text(run(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert "WholeStageCodegen" in text or "AdaptiveSparkPlan" in text


def test_nested_loop_joins_only_against_the_period_table(spark, sf_dir):
    tree = plan_text(CQ.run_key_metrics(spark, sf_dir)).split("\n\n\n")[0]
    # every nested-loop join in the plan is the broadcast range join to the periods
    assert tree.count("BroadcastNestedLoopJoin") == tree.count("BroadcastNestedLoopJoin Inner BuildRight") == 1
    text = tree
    assert "CartesianProduct" not in text
