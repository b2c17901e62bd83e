"""Global 1-based ranking without funnelling all rows through one task.

A window with no partition key sorts every row in a single task. Instead the
rows are range-partitioned and sorted within partitions, each row records its
position inside its partition, the staged rows are written once to the
checkpoint folder (so positions stay fixed even if an executor is lost), and a rank is the
row's position plus the sizes of all earlier partitions. Only one count per
partition reaches the driver-side plan, as a broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (end it with a unique key) for the rank to
    be deterministic.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POS_BITS))
    )
    sizes = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = staged.join(F.broadcast(offsets), "_pid", "inner")
    cols = [c for c in df.columns]
    return ranked.select(*cols, (F.col("_offset") + F.col("_pos") + 1).cast("int").alias(name))


def rank_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its ``keys`` group.

    Works like :func:`global_rank` with the group keys leading the sort, so a
    hot key is spread over several range partitions instead of one window
    task. A row's rank is its position inside its partition plus the number
    of rows of the same key in earlier partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    full_order = [F.col(k).asc() for k in keys] + list(order)
    staged = materialize(
        df.repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    key_cols = list(keys)
    sizes = staged.groupBy(*key_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *key_cols, "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = staged.join(offsets, key_cols + ["_pid"], "inner")
    cols = list(df.columns)
    position = F.col("_mid") - F.col("_first")
    return ranked.select(*cols, (F.col("_offset") + position + 1).cast("int").alias(name))
