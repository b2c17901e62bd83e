"""Basket, retention, coupon, referral and statement queries against reference SQL, and hand-sized cases (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal as D

import duckdb
import pytest

from shoplens.operators.baskets import products_bought_together
from shoplens.operators.retention import acquisition_products, customer_months, customer_retention, first_purchases
from shoplens.plans import referral_queries as RQ
from shoplens.plans import referral_reports_sql as RS
from shoplens.plans import sales_queries as Q
from shoplens.plans import sales_sql as S
from tests.compare import assert_same_rows
from tests.conftest import RAW_TABLES, data_root

CASES = [
    (Q.run_products_bought_together, S.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (Q.run_customer_retention, S.CUSTOMER_RETENTION_SQL),
    (Q.run_acquisition_products, S.ACQUISITION_PRODUCTS_SQL),
    (Q.run_monthly_sales_statement, S.MONTHLY_SALES_STATEMENT_SQL),
    (Q.run_coupon_usage_by_source, S.COUPON_USAGE_BY_SOURCE_SQL),
    (RQ.run_referral_funnel, RS.REFERRAL_FUNNEL_SQL),
    (RQ.run_referral_abuse_audit, RS.REFERRAL_ABUSE_AUDIT_SQL),
    (RQ.run_crm_coupon_gaps, RS.CRM_COUPON_GAPS_SQL),
    (RQ.run_crm_segment_updates, RS.CRM_SEGMENT_UPDATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {folder}")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    df = run(spark, path)
    expected = con.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@pytest.mark.parametrize("products_per_part", [1000, 4])  # whole orders, and orders cut into parts
def test_pairs_of_small_and_very_large_orders(spark, products_per_part):
    orders = {1: [1, 2, 3], 2: [2, 3], 3: [9], 4: list(range(20)), 5: [3, 2]}
    baskets = spark.createDataFrame([(o, p) for o, own in orders.items() for p in own], "order_id long, product_id long")
    together = Counter((a, b) for own in orders.values() for a in own for b in own if a < b)
    each = Counter(p for own in orders.values() for p in own)
    rows = products_bought_together(baskets, products_per_part).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in rows} == together and len(rows) == len(together)
    for r in rows:
        assert (r.orders_a, r.orders_b) == (each[r.product_a], each[r.product_b])
        assert r.lift == pytest.approx(r.orders_together * 5 / (r.orders_a * r.orders_b))


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        (1, "2024-01-31", "ann", 10),
        (2, "2024-01-31", "ann", 20),  # same time as her first order, higher id
        (3, "2024-02-01", "ann", 30),
        (4, "2024-01-05", "bob", 5),
        (5, "2024-12-31", "bob", 7),
        (6, "2024-02-02", "cy", 1),
        (7, "2024-02-03", None, 99),
    ]
    zero = D("0.00")
    typed = [(i, dt.datetime.fromisoformat(day), email, D(total), zero, zero, zero) for i, day, email, total in rows]
    schema = "order_id long, order_ts timestamp_ntz, email string, total decimal(18,2), order_tax decimal(18,2), "
    return spark.createDataFrame(typed, schema + "shipping_tax decimal(18,2), cart_tax decimal(18,2)")


def test_retention_of_two_cohorts(orders):
    found = {(f"{r.cohort_month:%m}", r.months_since): tuple(r)[2:] for r in customer_retention(customer_months(orders)).collect()}
    assert found == {
        ("01", 0): (2, 2, 3, D("35.00"), 100.0),
        ("01", 1): (2, 1, 1, D("30.00"), 50.0),
        ("01", 11): (2, 1, 1, D("7.00"), 50.0),
        ("02", 0): (1, 1, 1, D("1.00"), 100.0),
    }


def test_products_that_win_returning_customers(spark, orders):
    # order 2 is not ann's first; product 70 is on two lines of order 1 and no longer in the catalogue
    held = [(1, 70, "mug"), (1, 70, "old mug"), (1, 80, "pen"), (2, 90, "cap"), (4, 80, "pen"), (6, 80, "pen"), (7, 80, "pen")]
    lines = spark.createDataFrame(held, "order_id long, product_id long, item_name string")
    products = spark.createDataFrame([(80, "Pen, blue")], "product_id long, name string")
    rows = acquisition_products(first_purchases(orders), lines, products).collect()
    assert {tuple(r) for r in rows} == {
        (70, "old mug", 1, 1, 100.0, D("50.00")),
        (80, "Pen, blue", 3, 2, 66.7, D("57.00")),
    }
