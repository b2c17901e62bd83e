"""Period comparison: current against comparison values with percentage change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import pct_change

KEY_METRICS = ("total_orders", "unique_customers", "new_customers", "returning_customers")
REVENUE_METRICS = (("net_revenue", "net"), ("tax", "tax"), ("new_revenue", "new_net"), ("returning_revenue", "returning_net"))


def _compare(table: DataFrame, metrics: Sequence[tuple[str, str]], no_change: Sequence[str], dtype: str) -> DataFrame:
    """Unpivot one row per role into metric rows, then pivot the roles into columns."""
    long = table.select(
        "role",
        F.inline(
            F.array(*[F.struct(F.lit(name).alias("metric"), F.col(src).cast(dtype).alias("value")) for name, src in metrics])
        ),
    )
    wide = long.groupBy("metric").pivot("role", ["current", "comparison"]).agg(F.first("value"))
    cur = F.coalesce(F.col("current"), F.lit(0).cast(dtype))
    prev = F.coalesce(F.col("comparison"), F.lit(0).cast(dtype))
    change = F.when(F.col("metric").isin(list(no_change)), F.lit(None).cast("double")).otherwise(pct_change(cur, prev))
    return wide.select("metric", cur.alias("current"), prev.alias("comparison"), change.alias("change"))


def compare_key_metrics(metrics: DataFrame) -> DataFrame:
    """The four key metrics as rows: current, comparison and % change."""
    return _compare(metrics, [(m, m) for m in KEY_METRICS], (), "bigint")


def compare_revenue(summary: DataFrame) -> DataFrame:
    """Net, tax, new and returning revenue as rows; tax has no change value."""
    return _compare(summary, REVENUE_METRICS, ("tax",), "decimal(18,2)")


def stack_breakdowns(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack report sections into one labelled table (columns missing in a section are NULL)."""
    out = None
    for name, df in sections.items():
        labelled = df.select(F.lit(name).alias("section"), *df.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    return out
