"""Streaming sales dashboard: completed orders and their net revenue per day.

An order counts on the day of its earliest completion. That may only become known
later, when an earlier completion arrives late: the order then moves, and the day it
was on gives back what it had reported. Each micro-batch looks up only the orders it
names, adds its changes to the daily totals and publishes totals and ledger together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.functions.columns import MONEY
from shoplens.operators.orders import with_net_revenue
from shoplens.session import materialize
from shoplens.sinks.keyed_table import KeyedTable, keyed_table
from shoplens.sinks.snapshots import write_version
from shoplens.streaming.batches import StreamLedger, run_available

LEDGER_SCHEMA = "order_id long, first_ts timestamp, net decimal(18,2)"
TOTALS_SCHEMA = "day date, completed_orders bigint, net_revenue decimal(18,2)"


def utc_day(instant: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(
        F.sum("completed_orders").cast("bigint").alias("completed_orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )


def completion_changes(completed: DataFrame, ledger: KeyedTable, orders: KeyedTable) -> DataFrame:
    """Orders whose earliest completion is new or earlier than known.

    ``completed`` has rows of (order_id, ts). Returns ``order_id``, ``first_ts`` and ``net``, and where the order stood until now: ``old_ts``
    and ``old_net``, null for new ones. Orders without an order post are left out.
    """
    first = materialize(completed.groupBy("order_id").agg(F.min("ts").alias("first_ts")))
    known = ledger.lookup(first).groupBy("order_id").agg(
        F.min("first_ts").alias("old_ts"), F.min_by("net", "first_ts").alias("old_net")
    )
    earlier = first.join(known, "order_id", "left").where(F.col("old_ts").isNull() | (F.col("first_ts") < F.col("old_ts")))
    return earlier.join(orders.lookup(first), "order_id").select("order_id", "first_ts", "net", "old_ts", "old_net")


def apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Daily totals after each changed order has left its old day and joined its new one."""
    added = changes.select(utc_day(F.col("first_ts")).alias("day"), F.lit(1).alias("completed_orders"), F.col("net").alias("net_revenue"))
    moved = changes.where(F.col("old_ts").isNotNull())
    taken = moved.select(
        utc_day(F.col("old_ts")).alias("day"), F.lit(-1).alias("completed_orders"), (-F.col("old_net")).alias("net_revenue")
    )
    # summed by day before the totals join in, so that these are one row per day on each side
    return _daily(totals.unionByName(_daily(added.unionByName(taken)))).where(F.col("completed_orders") > 0)


def read_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The totals as of the last finished micro-batch: ``day``, ``completed_orders``, ``net_revenue``."""
    published = StreamLedger(spark, folder).published()
    return spark.read.parquet(published["totals"]) if published else spark.createDataFrame([], TOTALS_SCHEMA)


def run_revenue_stream(
    spark: SparkSession, source_dir: str, orders: DataFrame, folder: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Process every status-log file available now; returns the finished query.

    ``orders`` are the typed orders of every status. ``folder`` keeps the totals and the
    ledger of counted orders between runs; :func:`read_daily_revenue` reads the totals.
    """
    stream = StreamLedger(spark, folder)
    net = with_net_revenue(orders).select("order_id", "net")
    by_id = keyed_table(net, "order_id", stream.new_folder("orders"))

    def write(batch: DataFrame, published: dict) -> dict:
        parts = tuple(map(tuple, published.get("ledger", [])))
        ledger = KeyedTable(spark, folder + "/ledger", StructType.fromDDL(LEDGER_SCHEMA), "order_id", parts)
        changes = materialize(completion_changes(batch.select("order_id", "ts"), ledger, by_id))
        totals = apply_changes(read_daily_revenue(spark, folder), changes)
        path = write_version(totals.coalesce(1), "totals", path=stream.new_folder("totals"))  # one row per day
        return {"ledger": ledger.appended(changes).parts, "totals": path}

    return run_available(stream, source_dir, checkpoint, write, max_files_per_trigger)
