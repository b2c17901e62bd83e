"""Payment, product and comparison report queries over a raw shop export folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import share
from shoplens.operators import compare as X
from shoplens.operators import customers as C
from shoplens.operators import payments as M
from shoplens.operators import products as P
from shoplens.operators.orders import identified_orders
from shoplens.operators.periods import Period, one_period_id
from shoplens.plans.customer_queries import DEFAULT_PERIODS, load_qualifying
from shoplens.sources.typed import ShopExport, load_lines, load_products, raw_tables

PERIOD_KEY = ["period_id", "role"]


def load_gateways(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """The payment gateway registry."""
    return raw_tables(spark, data_dir).payment_gateways


# ---------------------------------------------------------------- payments


def run_payment_counts(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Identified in-period orders per raw payment gateway id."""
    return M.payment_counts(load_qualifying(spark, data_dir, ["payment_method"]), periods).select(*PERIOD_KEY, "gateway_id", "orders")


def run_payment_mix(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Payment methods per period by display title, card gateways folded, ranked by orders."""
    counts = M.payment_counts(load_qualifying(spark, data_dir, ["payment_method"]), periods)
    return M.payment_mix(counts, load_gateways(spark, data_dir))


def run_payment_share(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Each payment method's share of all qualifying orders of the period."""
    qualifying = load_qualifying(spark, data_dir, ["payment_method"])
    mix = M.payment_mix(M.payment_counts(qualifying, periods), load_gateways(spark, data_dir))
    return M.payment_share(mix, C.order_count(qualifying, periods))


def run_payment_mix_history(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Folded payment mix for every calendar month, as a share of all qualifying orders of the month."""
    qualifying = load_qualifying(spark, data_dir, ["payment_method"]).withColumn("month", F.trunc(F.col("order_ts").cast("date"), "month"))
    counts = M.gateway_counts(identified_orders(qualifying), ["month"])
    folded = M.fold_methods(counts, load_gateways(spark, data_dir), ["month"])
    totals = qualifying.groupBy("month").agg(F.count(F.lit(1)).alias("total_orders"))
    return folded.join(totals, "month", "left").select(
        "month", "title", "orders", share(F.col("orders"), F.col("total_orders")).alias("share")
    )


# ---------------------------------------------------------------- products


def _product_sales(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period], cohort: str
) -> DataFrame:
    return P.product_sales(load_lines(spark, data_dir), load_qualifying(spark, data_dir, []), periods, cohort)


def run_product_sales(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Units and net sales per product for a period's cohort orders."""
    sales = _product_sales(spark, data_dir, periods, cohort)
    return sales.select(*PERIOD_KEY, "product_id", "item_name", "units", "net_sales")


def run_product_sales_named(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Product sales named from the catalogue (sold name for deleted products)."""
    named = P.with_product_names(_product_sales(spark, data_dir, periods, cohort), load_products(spark, data_dir))
    return named.select(*PERIOD_KEY, "product_id", "name", "units", "net_sales")


def _current_named(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period], cohort: str) -> DataFrame:
    named = P.with_product_names(_product_sales(spark, data_dir, periods, cohort), load_products(spark, data_dir))
    return named.where(F.col("role") == F.lit("current"))


def run_rank_products(
    spark: SparkSession,
    data_dir: str | ShopExport,
    measure: str = "net_sales",
    descending: bool = True,
    periods: Sequence[Period] = DEFAULT_PERIODS,
) -> DataFrame:
    """The current period's product report ranked by a measure and direction."""
    current = _current_named(spark, data_dir, one_period_id(periods), "all").select("product_id", "name", "units", "net_sales")
    return P.rank_products(current, measure, descending)


def product_comparison(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Current cohort products with comparison values (cohorts recomputed per period).

    The comparison columns are NULL where no comparison order of the cohort holds a product line.
    """
    qualifying = load_qualifying(spark, data_dir, [])
    counts = P.order_counts(qualifying, periods)
    grain = P.customer_product_grain(load_lines(spark, data_dir), qualifying, periods)
    named = P.with_product_names(P.cohort_sales(grain, counts, cohort), load_products(spark, data_dir))
    current = named.where(F.col("role") == F.lit("current"))
    comparison = named.where(F.col("role") == F.lit("comparison"))
    return P.compare_products(current, comparison)


def run_compare_products(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Current cohort products with comparison units, sales and changes."""
    return product_comparison(spark, data_dir, cohort, one_period_id(periods))


def run_product_cohort_matrix(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Units and net sales per product for all three cohorts of the current period."""
    current = [p for p in one_period_id(periods) if p.role == "current"]
    qualifying = load_qualifying(spark, data_dir, [])
    grain = P.customer_product_grain(load_lines(spark, data_dir), qualifying, current)
    return P.cohort_matrix(grain, P.order_counts(qualifying, current))


# ---------------------------------------------------------------- comparison


def run_compare_key_metrics(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS
) -> DataFrame:
    """Key metrics as rows with current, comparison and percentage change."""
    summary = C.period_summary(load_qualifying(spark, data_dir), one_period_id(periods))
    return X.compare_key_metrics(C.key_metrics(summary))


def run_compare_revenue(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Revenue measures as rows with current, comparison and change (none for tax)."""
    summary = C.period_summary(load_qualifying(spark, data_dir), one_period_id(periods))
    return X.compare_revenue(summary)
