"""Customer report queries against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from shoplens.operators.approx import approx_key_metrics, daily_customers
from shoplens.operators.periods import report_periods
from shoplens.plans import customer_queries as Q
from shoplens.plans import customer_sql as S
from tests.compare import assert_same_rows

CASES = [
    (Q.run_qualifying_orders, S.QUALIFYING_ORDERS_SQL),
    (Q.run_identified_orders, S.IDENTIFIED_ORDERS_SQL),
    (Q.run_net_revenue_orders, S.NET_REVENUE_ORDERS_SQL),
    (Q.run_order_count, S.ORDER_COUNT_SQL),
    (Q.run_first_orders, S.FIRST_ORDERS_SQL),
    (Q.run_new_returning_orders, S.NEW_RETURNING_ORDERS_SQL),
    (Q.run_key_metrics, S.KEY_METRICS_SQL),
    (Q.run_revenue_totals, S.REVENUE_TOTALS_SQL),
    (Q.run_revenue_split, S.REVENUE_SPLIT_SQL),
    (Q.run_average_order_value, S.AVERAGE_ORDER_VALUE_SQL),
    (Q.run_customer_insights, S.CUSTOMER_INSIGHTS_SQL),
    (Q.run_customer_revenue, S.CUSTOMER_REVENUE_SQL),
    (Q.run_order_frequency, S.ORDER_FREQUENCY_SQL),
    (Q.run_lifetime_segments, S.LIFETIME_SEGMENTS_SQL),
    (Q.run_period_segments, S.PERIOD_SEGMENTS_SQL),
    (Q.run_segment_members, S.SEGMENT_MEMBERS_SQL),
    (Q.run_cohort_orders, S.COHORT_ORDERS_ALL_SQL),
    (Q.run_tag_comparison, S.TAG_COMPARISON_SQL),
    (Q.run_monthly_key_metrics_history, S.MONTHLY_KEY_METRICS_HISTORY_SQL),
    (Q.run_daily_new_customers, S.DAILY_NEW_CUSTOMERS_SQL),
    (Q.run_approx_key_metrics, S.APPROX_KEY_METRICS_SQL),
    (Q.run_approx_monthly_unique_customers, S.APPROX_MONTHLY_UNIQUE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, run, sql):
    df = run(spark, sf_dir)
    expected = duck.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


def test_approximate_counts_are_exact_when_small(spark, duck, sf_dir):
    approx = {r.role: r for r in Q.run_approx_key_metrics(spark, sf_dir).collect()}
    exact = {r.role: r for r in Q.run_key_metrics(spark, sf_dir).collect()}
    for role, a in approx.items():
        e = exact[role]
        assert a.total_orders == e.total_orders
        assert a.approx_unique == float(e.unique_customers) and a.approx_new == float(e.new_customers)
    monthly = {r.month: r.approx_customers for r in Q.run_approx_monthly_unique_customers(spark, sf_dir).collect()}
    sql = S.ORDERS_CTE + """
        SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, count(DISTINCT email) AS n
        FROM q WHERE email IS NOT NULL GROUP BY 1
    """
    truth = dict(duck.execute(sql).fetchall())
    assert set(monthly) == set(truth)
    for month, n in truth.items():
        assert abs(monthly[month] - n) <= (0 if n < 1000 else 0.05 * n)


def test_sketches_estimate_within_five_percent(spark):
    """600,000 customers, of whom an eighth order in the period for the first time, are far more than a sketch holds."""
    first = spark.range(600_000).selectExpr("concat('c', id) as email", "if(id % 8 = 0, 300, id % 200) as n")
    later = spark.range(0, 600_000, 3).selectExpr("concat('c', id) as email", "310 as n")
    orders = first.union(later).selectExpr("email", "cast(date_add(date'2024-01-01', cast(n as int)) as timestamp_ntz) as order_ts")
    period = report_periods("p", "2024-10-01", "2024-12-31")[:1]
    (row,) = approx_key_metrics(daily_customers(orders), period).collect()
    unique, new = 600_000 // 8 + 200_000 - 25_000, 600_000 // 8
    assert row.total_orders == 275_000
    assert abs(row.approx_unique - unique) < 0.05 * unique and abs(row.approx_new - new) < 0.05 * new
