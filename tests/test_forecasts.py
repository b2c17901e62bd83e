"""Forecasts against what did happen next, and hand-sized cases (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import forecasts as P
from shoplens.plans import forecast_queries as Q
from shoplens.plans.customer_queries import load_qualifying
from shoplens.sources.typed import load_lines
from tests.conftest import data_root


@pytest.mark.parametrize("month", [dt.date(2024, 12, 1), dt.date(2024, 6, 1)])
def test_demand_forecast_is_close_to_what_was_sold(spark, month):
    folder = os.path.join(data_root(), "sf0.1")
    lines, qualifying = load_lines(spark, folder), load_qualifying(spark, folder, [])
    in_month = qualifying.where(F.trunc(F.col("order_ts").cast("date"), "month") == F.lit(month))
    sold = {r.product_id: r.n or 0 for r in lines.join(in_month, "order_id").groupBy("product_id").agg(F.sum("qty").alias("n")).collect()}
    rows = Q.run_product_demand_forecast(spark, folder, month).collect()
    actual = [sold.get(r.product_id, 0) for r in rows]
    assert all(r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - n) for r, n in zip(rows, actual)) < 0.25 * sum(actual)


def test_forecast_of_steady_and_new_products(spark):
    orders = [(i, dt.datetime(2023, 1, 5) + dt.timedelta(days=30.4 * i)) for i in range(24)]
    qualifying = spark.createDataFrame([*orders, (99, dt.datetime(2025, 1, 1))], "order_id long, order_ts timestamp_ntz")
    sold = [(i, 1, 4) for i in range(24)] + [(23, 2, 6), (11, 3, 5), (99, 1, 1000), (99, 4, 1)]  # order 99 is from that month on
    lines = spark.createDataFrame(sold, "order_id long, product_id long, qty long")
    rows = {r.product_id: tuple(r)[1:] for r in P.product_demand_forecast(P.monthly_units(lines, qualifying, dt.date(2025, 1, 1))).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1] == (4, 4, 4.0) and rows[2] == (6, 0, 6.0) and rows[3][:2] == (0, 0)
    assert P.product_demand_forecast(P.monthly_units(lines.limit(0), qualifying, dt.date(2025, 1, 1))).count() == 0


def test_return_scores_tell_returning_customers_apart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    rows = Q.run_customer_return_scores(spark, folder).collect()
    after = load_qualifying(spark, folder, []).where("order_ts >= '2024-10-01' and order_ts < '2024-12-30' and email is not null")
    came = {r.email for r in after.select("email").distinct().collect()}
    returned = np.array([r.email in came for r in rows])
    score = np.array([r.score for r in rows])
    assert len(rows) > 300 and ((score >= 0) & (score <= 1)).all()
    above = np.mean([np.mean((s > score[~returned]) + 0.5 * (s == score[~returned])) for s in score[returned]])
    assert above >= 0.7
    assert np.mean((score - returned) ** 2) <= 0.9 * returned.mean() * (1 - returned.mean())


def test_scores_do_not_look_ahead_and_survive_short_histories(spark):
    rows = [("ann", dt.datetime(2024, 9, 30, 23)), ("ann", dt.datetime(2024, 10, 1)), ("bob", dt.datetime(2024, 11, 1))]
    orders = spark.createDataFrame(rows, "email string, order_ts timestamp_ntz")
    (row,) = P.customer_return_scores(orders, dt.date(2024, 10, 1)).collect()
    assert tuple(row) == ("ann", 1, dt.datetime(2024, 9, 30, 23), 0.0)
    assert P.customer_return_scores(orders.limit(0), dt.date(2024, 10, 1)).count() == 0
