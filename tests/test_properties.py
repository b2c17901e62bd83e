"""Invariants of the customer report on generated orders (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import customers as C
from shoplens.operators.orders import qualifying_orders
from shoplens.operators.periods import report_periods

ORDER_SCHEMA = (
    "order_id long, order_ts timestamp_ntz, status string, billing_email string, user_id long, "
    "payment_method string, total decimal(18,2), order_tax decimal(18,2), shipping_tax decimal(18,2), "
    "cart_tax decimal(18,2), reward_processed boolean"
)

EMAILS = ["ann@example.com", "ANN@example.com", "bob@example.com", "bob@example.com ", "", None, "0", "cy@example.com"]
STATUSES = ["wc-completed", "wc-processing", "wc-cancelled", "wc-pending"]
BASE = dt.datetime(2024, 1, 1)

order_rows = st.lists(
    st.tuples(
        st.sampled_from(EMAILS),
        st.sampled_from(STATUSES),
        st.integers(min_value=0, max_value=365 * 24),
        st.integers(min_value=0, max_value=50_000),
        st.integers(min_value=0, max_value=5_000),
    ),
    min_size=0,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _orders(spark, rows):
    data = [
        (i + 1, BASE + dt.timedelta(hours=h), status, email, 0, "paypal", D(total) / 100, D(tax) / 100, D(0), D(0), False)
        for i, (email, status, h, total, tax) in enumerate(rows)
    ]
    return qualifying_orders(spark.createDataFrame(data, ORDER_SCHEMA))


PERIODS = report_periods("p", "2024-06-01", "2024-08-31", "previous_period")


@SETTINGS
@given(rows=order_rows)
def test_report_invariants(spark, rows):
    qualifying = _orders(spark, rows)
    summary = C.period_summary(qualifying, PERIODS)
    metrics = {r.role: r for r in C.key_metrics(summary).collect()}
    sums = {r.role: r for r in summary.collect()}
    customers = C.customer_periods(qualifying, PERIODS)
    lifetime = {}
    for r in C.lifetime_segments(customers).collect():
        lifetime[r.role] = lifetime.get(r.role, 0) + r.customers
    in_period = {}
    for r in C.period_segments(customers).collect():
        in_period[r.role] = in_period.get(r.role, 0) + r.customers
    for role, m in metrics.items():
        assert m.new_customers + m.returning_customers == m.unique_customers
        s = sums[role]
        assert s.new_net + s.returning_net == s.net
        if m.unique_customers:
            assert lifetime[role] == m.unique_customers == in_period[role]
        else:
            assert role not in lifetime and m.total_orders == 0


@SETTINGS
@given(rows=order_rows)
def test_cohorts_partition_all(spark, rows):
    qualifying = _orders(spark, rows)
    everyone = {(r.role, r.order_id) for r in C.cohort_orders(qualifying, PERIODS, "all").collect()}
    new = {(r.role, r.order_id) for r in C.cohort_orders(qualifying, PERIODS, "new").collect()}
    returning = {(r.role, r.order_id) for r in C.cohort_orders(qualifying, PERIODS, "returning").collect()}
    assert new | returning == everyone and not new & returning


@SETTINGS
@given(rows=order_rows)
def test_history_counts_every_identified_order(spark, rows):
    qualifying = _orders(spark, rows)
    identified = sum(
        1 for e, s, *_ in rows if s in ("wc-completed", "wc-processing") and e is not None and e != ""
    )
    total = sum(r.lifetime_orders for r in C.first_orders(qualifying).collect())
    assert total == identified
