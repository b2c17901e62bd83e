"""Whole report jobs: raw tables to every section of the customer and product reports.

The typed order table is built once per run and written as a version, so all
sections read the same files instead of re-pivoting the attribute table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import compare as X
from shoplens.operators import customers as C
from shoplens.operators import payments as M
from shoplens.operators import products as P
from shoplens.operators.orders import qualifying_orders
from shoplens.operators.periods import MONTH_PARTITION, Period, one_period_id
from shoplens.plans.customer_queries import DEFAULT_PERIODS
from shoplens.plans.report_queries import load_gateways
from shoplens.session import materialize
from shoplens.sinks.csv_reports import csv_line, literal_lines, plain_number, write_report_files
from shoplens.sinks.snapshots import write_and_read
from shoplens.sources.shop import ORDER_COLUMNS, with_order_month
from shoplens.sources.typed import ShopExport, load_lines, load_orders, load_products

PERIOD_KEY = ["period_id", "role"]

# Bucket labels and range texts of the segment sections, in report order.
BUCKET_TEXT = (
    ("new_customers", "New Customers", "First-time customers"),
    ("returning_2", "Returning Customers", "2nd order overall"),
    ("repeat_3", "Returning Customers", "3rd order"),
    ("repeat_4", "Returning Customers", "4th order"),
    ("repeat_5", "Returning Customers", "5th order"),
    ("repeat_6", "Returning Customers", "6th order"),
    ("repeat_7", "Returning Customers", "7th order"),
    ("repeat_8", "Returning Customers", "8th order"),
    ("repeat_9", "Returning Customers", "9th order"),
    ("repeat_10", "Returning Customers", "10th order"),
    ("loyal_customers", "Returning Customers", "10+ orders"),
)


def materialized_qualifying(spark: SparkSession, data_dir: str | ShopExport) -> DataFrame:
    """Typed orders in the reportable statuses: those of the export, else written once for this run by month."""
    orders = load_orders(spark, data_dir)
    if isinstance(data_dir, ShopExport) and data_dir.orders is not None:
        return qualifying_orders(orders)
    typed = with_order_month(orders.select(*ORDER_COLUMNS)).hint("rebalance", MONTH_PARTITION)
    return qualifying_orders(write_and_read(typed, "report_orders", partition_by=[MONTH_PARTITION]))


def customer_sections(qualifying: DataFrame, gateways: DataFrame, periods: Sequence[Period]) -> dict[str, DataFrame]:
    """Every section of the customer report for the given periods.

    The (period, email) grain and the per-email history are computed once and
    written to the checkpoint folder; every section reads them.
    """
    grain = materialize(C.period_grain(qualifying, periods))
    history = materialize(C.first_orders(qualifying))
    summary = C.period_summary(qualifying, periods, grain, history)
    customers = C.customer_periods(qualifying, periods, grain, history)
    mix = M.payment_mix(M.payment_counts(qualifying, periods), gateways)
    return {
        "key_metrics": X.compare_key_metrics(C.key_metrics(summary)),
        "revenue": X.compare_revenue(summary),
        "insights": C.customer_insights(summary),
        "lifetime_segments": C.lifetime_segments(customers),
        "period_segments": C.period_segments(customers),
        "payments": M.payment_share(mix.drop("rank"), C.order_count(qualifying, periods)).join(
            mix.select(*PERIOD_KEY, "title", "rank"), PERIOD_KEY + ["title"]
        ),
    }


def breakdowns(sections: dict[str, DataFrame]) -> DataFrame:
    """Insights, both histograms and payment mix of every period in one labelled table."""
    bucket_order = F.create_map(*[x for i, (k, _, _) in enumerate(BUCKET_TEXT) for x in (F.lit(k), F.lit(i + 1))])
    parts = {
        "insights": sections["insights"].select(
            *PERIOD_KEY,
            F.col("segment").alias("label"),
            F.when(F.col("segment") == "new", 1).otherwise(2).alias("row_order"),
            F.col("customers").alias("count"),
            "revenue_per_customer",
            "share",
        ),
        "lifetime_segments": sections["lifetime_segments"].select(
            *PERIOD_KEY,
            F.col("bucket").alias("label"),
            bucket_order[F.col("bucket")].alias("row_order"),
            F.col("customers").alias("count"),
            "share",
        ),
        "period_segments": sections["period_segments"].select(
            *PERIOD_KEY,
            F.col("bucket").alias("label"),
            bucket_order[F.col("bucket")].alias("row_order"),
            F.col("customers").alias("count"),
            "share",
        ),
        "payments": sections["payments"].select(
            *PERIOD_KEY, F.col("title").alias("label"), F.col("rank").alias("row_order"), F.col("orders").alias("count"), "share"
        ),
    }
    return X.stack_breakdowns(parts)


def run_stack_breakdowns(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """Insights, both histograms and payment mix of both periods in one labelled table."""
    sections = customer_sections(materialized_qualifying(spark, data_dir), load_gateways(spark, data_dir), periods)
    return breakdowns(sections)


def run_customer_report(spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS) -> DataFrame:
    """All sections in one long table: (section, period_id, role, label, row_order, measures)."""
    sections = customer_sections(materialized_qualifying(spark, data_dir), load_gateways(spark, data_dir), periods)
    metric_rows = {
        "key_metrics": sections["key_metrics"].select(
            F.col("metric").alias("label"),
            F.col("current").cast("decimal(20,2)").alias("current"),
            F.col("comparison").cast("decimal(20,2)").alias("comparison"),
            "change",
        ),
        "revenue": sections["revenue"].select(
            F.col("metric").alias("label"),
            F.col("current").cast("decimal(20,2)").alias("current"),
            F.col("comparison").cast("decimal(20,2)").alias("comparison"),
            "change",
        ),
    }
    return X.stack_breakdowns(metric_rows).unionByName(breakdowns(sections), allowMissingColumns=True)


def product_report(
    spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all", periods: Sequence[Period] = DEFAULT_PERIODS
) -> tuple[DataFrame, bool]:
    """Named, compared and ranked products; also says whether any product was sold in the comparison period.

    The comparison columns are NULL when the comparison cohort has no orders.
    """
    periods = one_period_id(periods)
    qualifying = materialized_qualifying(spark, data_dir)
    counts = P.order_counts(qualifying, periods)
    grain = P.customer_product_grain(load_lines(spark, data_dir), qualifying, periods)
    named = materialize(P.with_product_names(P.cohort_sales(grain, counts, cohort), load_products(spark, data_dir)))
    current = named.where(F.col("role") == F.lit("current"))
    comparison = named.where(F.col("role") == F.lit("comparison"))
    has_sales = not comparison.isEmpty()
    no_orders = not has_sales and P.cohort_is_empty(counts, cohort, "comparison")
    return P.rank_products(P.compare_products(current, comparison, no_orders), "net_sales", True), has_sales


def run_product_report(spark: SparkSession, data_dir: str | ShopExport, cohort: str = "all") -> DataFrame:
    """The compared, named and ranked product report, written as a table."""
    report, _ = product_report(spark, data_dir, cohort)
    return write_and_read(report, "product_report")


def _period_name(periods: Sequence[Period], role: str) -> str:
    for p in periods:
        if p.role == role:
            return p.name or f"{p.start:%Y-%m-%d} - {p.last_day:%Y-%m-%d}"
    return ""


def run_export_product_report_csv(
    spark: SparkSession,
    data_dir: str | ShopExport,
    cohort: str = "all",
    periods: Sequence[Period] = DEFAULT_PERIODS,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Product report CSV (3 columns, or 7 if products were sold in the comparison period); returns the lines of its files."""
    report, has_comparison = product_report(spark, data_dir, cohort, periods)
    head = literal_lines(
        spark,
        0,
        [["Product Analysis Report"], [f"Filter: {cohort}"], [f"Period: {_period_name(periods, 'current')}"], []],
        bom=True,
    )
    columns = ["Product Name", "Current Units", "Current Revenue"]
    fields = [F.col("name"), F.col("units"), plain_number(F.col("net_sales"))]
    if has_comparison:
        columns += ["Previous Units", "Previous Revenue", "Units Change %", "Revenue Change %"]
        fields += [
            F.col("prev_units"),
            plain_number(F.col("prev_net_sales")),
            F.concat(plain_number(F.col("units_change")), F.lit("%")),
            F.concat(plain_number(F.col("sales_change")), F.lit("%")),
        ]
    header = literal_lines(spark, 1, [columns])
    body = report.select(F.lit(2).alias("section"), F.col("rank").alias("row"), csv_line(*fields).alias("line"))
    day = run_date or dt.date.today()
    paths = write_report_files(head.unionByName(header).unionByName(body), None, f"report-products-{day:%Y-%m-%d}.csv")
    return spark.read.text(paths)


def run_export_customer_report_csv(
    spark: SparkSession, data_dir: str | ShopExport, periods: Sequence[Period] = DEFAULT_PERIODS, run_date: dt.date | None = None
) -> DataFrame:
    """Customer report CSV in six sections; comparison sections repeated per period."""
    sections = customer_sections(materialized_qualifying(spark, data_dir), load_gateways(spark, data_dir), periods)
    has_comparison = any(p.role == "comparison" for p in periods)
    cur_name, cmp_name = _period_name(periods, "current"), _period_name(periods, "comparison")
    title = [["Client Analysis Report"], [f"Period: {cur_name}"]]
    if has_comparison:
        title.append([f"Comparison Period: {cmp_name}"])
    title.append([])
    blocks = [literal_lines(spark, 0, title, bom=True)]
    section = 1

    def add_table(headers: list[list[str]], body: DataFrame | None) -> None:
        nonlocal section
        blocks.append(literal_lines(spark, section, headers))
        if body is not None:
            blocks.append(body.select(F.lit(section + 1).alias("section"), "row", "line"))
        section += 2

    change = F.concat(plain_number(F.col("change")), F.lit("%"))
    metric_names = {
        "total_orders": ("Total Orders", 1),
        "unique_customers": ("Unique Clients", 2),
        "new_customers": ("New Clients", 3),
        "returning_customers": ("Returning Clients", 4),
        "net_revenue": ("Total Revenue (Net)", 1),
        "tax": ("Total Tax", 2),
        "new_revenue": ("New Customer Revenue", 3),
        "returning_revenue": ("Returning Customer Revenue", 4),
    }
    label = F.create_map(*[x for k, (n, _) in metric_names.items() for x in (F.lit(k), F.lit(n))])
    order = F.create_map(*[x for k, (_, i) in metric_names.items() for x in (F.lit(k), F.lit(i))])

    km = sections["key_metrics"]
    km_fields = [label[F.col("metric")], F.col("current")] + ([F.col("comparison"), change] if has_comparison else [])
    km_head = ["Metric", "Current Period"] + (["Comparison Period", "Change (%)"] if has_comparison else [])
    add_table([km_head], km.select(order[F.col("metric")].alias("row"), csv_line(*km_fields).alias("line")))

    rev = sections["revenue"]
    rev_change = F.when(F.col("metric") == "tax", F.lit("-")).otherwise(change)
    rev_fields = [label[F.col("metric")], F.format_number(F.col("current"), 2)] + (
        [F.format_number(F.col("comparison"), 2), rev_change] if has_comparison else []
    )
    rev_head = ["Metric", "Current Amount"] + (["Comparison Amount", "Change (%)"] if has_comparison else [])
    add_table([[], ["Revenue Analysis"], rev_head], rev.select(order[F.col("metric")].alias("row"), csv_line(*rev_fields).alias("line")))

    roles = [("current", "Current Period", cur_name)] + ([("comparison", "Comparison Period", cmp_name)] if has_comparison else [])
    bucket_label = F.create_map(*[x for k, lab, _ in BUCKET_TEXT for x in (F.lit(k), F.lit(lab))])
    bucket_range = F.create_map(*[x for k, _, rng in BUCKET_TEXT for x in (F.lit(k), F.lit(rng))])
    bucket_order = F.create_map(*[x for i, (k, _, _) in enumerate(BUCKET_TEXT) for x in (F.lit(k), F.lit(i))])

    for role, role_text, name in roles:
        ins = sections["insights"].where(F.col("role") == role)
        add_table(
            [[], [f"Customer Insights - {role_text}: {name}"], ["Type", "Count", "Avg Revenue", "Percentage"]],
            ins.select(
                F.when(F.col("segment") == "new", 0).otherwise(1).alias("row"),
                csv_line(
                    F.when(F.col("segment") == "new", F.lit("New Customers")).otherwise(F.lit("Returning Customers")),
                    F.col("customers"),
                    plain_number(F.col("revenue_per_customer")),
                    F.concat(plain_number(F.col("share")), F.lit("%")),
                ).alias("line"),
            ),
        )
    for key, title_text in (("lifetime_segments", "Segments (Lifetime)"), ("period_segments", "Segments (Selected Period)")):
        for role, role_text, name in roles:
            seg = sections[key].where(F.col("role") == role)
            add_table(
                [[], [f"{title_text} - {role_text}: {name}"], ["Customer Type", "Range", "Count", "Percentage"]],
                seg.select(
                    bucket_order[F.col("bucket")].alias("row"),
                    csv_line(
                        bucket_label[F.col("bucket")],
                        bucket_range[F.col("bucket")],
                        F.col("customers"),
                        F.concat(plain_number(F.col("share")), F.lit("%")),
                    ).alias("line"),
                ),
            )
    for role, role_text, name in roles:
        pay = sections["payments"].where(F.col("role") == role)
        add_table(
            [[], [f"Payment Methods - {role_text}: {name}"], ["Method", "Count", "Percentage"]],
            pay.select(
                F.col("rank").alias("row"),
                csv_line(F.col("title"), F.col("orders"), F.concat(plain_number(F.col("share")), F.lit("%"))).alias("line"),
            ),
        )
    lines = blocks[0]
    for b in blocks[1:]:
        lines = lines.unionByName(b)
    day = run_date or dt.date.today()
    paths = write_report_files(lines, None, f"report-clients-{day:%Y-%m-%d}.csv")
    return spark.read.text(paths)
