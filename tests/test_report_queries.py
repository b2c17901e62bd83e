"""Payment, product and comparison queries against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from shoplens.operators.periods import report_periods
from shoplens.plans import report_jobs as RJ
from shoplens.plans import report_queries as Q
from shoplens.plans import report_sql as S
from tests.compare import assert_same_rows

CASES = [
    (Q.run_payment_counts, S.PAYMENT_COUNTS_SQL),
    (Q.run_payment_mix, S.PAYMENT_MIX_SQL),
    (Q.run_payment_share, S.PAYMENT_SHARE_SQL),
    (Q.run_product_sales, S.PRODUCT_SALES_SQL),
    (Q.run_product_sales_named, S.PRODUCT_SALES_NAMED_SQL),
    (Q.run_rank_products, S.RANK_PRODUCTS_SQL),
    (Q.run_compare_products, S.COMPARE_PRODUCTS_SQL),
    (Q.run_product_cohort_matrix, S.PRODUCT_COHORT_MATRIX_SQL),
    (Q.run_compare_key_metrics, S.COMPARE_KEY_METRICS_SQL),
    (RJ.run_stack_breakdowns, S.STACK_BREAKDOWNS_SQL),
    (RJ.run_customer_report, S.CUSTOMER_REPORT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, duck, sf_dir, run, sql):
    df = run(spark, sf_dir)
    expected = duck.execute(sql)
    expected_cols = [d[0] for d in expected.description]
    assert df.columns == expected_cols
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


def test_reports_without_a_period_column_refuse_two_period_ids(spark, sf_dir):
    two = [*report_periods("a", "2024-01-01", "2024-01-31"), *report_periods("b", "2024-02-01", "2024-02-29")]
    for run in (Q.run_compare_key_metrics, Q.run_compare_revenue, Q.run_compare_products, Q.run_rank_products, Q.run_product_cohort_matrix):
        with pytest.raises(ValueError, match="one period id"):
            run(spark, sf_dir, periods=two)
