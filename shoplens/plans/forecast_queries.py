"""Planning jobs: product demand next month, and customers likely to return."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import forecasts as P
from shoplens.plans.customer_queries import load_qualifying
from shoplens.sinks.snapshots import write_and_read
from shoplens.sources.typed import ShopExport, load_lines

DEFAULT_MONTH = dt.date(2024, 12, 1)
DEFAULT_AS_OF = dt.date(2024, 10, 1)


def run_product_demand_forecast(spark: SparkSession, data_dir: str | ShopExport, month: dt.date = DEFAULT_MONTH) -> DataFrame:
    """Units expected in ``month`` for every product sold before it, written as a new version for reordering."""
    history = P.monthly_units(load_lines(spark, data_dir), load_qualifying(spark, data_dir, []), month)
    return write_and_read(P.product_demand_forecast(history), "product_demand_forecast")


def run_customer_return_scores(spark: SparkSession, data_dir: str | ShopExport, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The chance that each customer orders again within 90 days of ``as_of``, written as a new version for win-back mails."""
    return write_and_read(P.customer_return_scores(load_qualifying(spark, data_dir, []), as_of), "customer_return_scores")
