"""Which products share orders, and how much more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

# An order with more products is cut into parts of about this many, whose pairs are counted in tasks of their own.
PRODUCTS_PER_PART = 1_000


def order_products(lines: DataFrame, qualifying: DataFrame) -> DataFrame:
    """(order_id, product_id): each product of a reportable order once, however many lines hold it."""
    return lines.join(qualifying.select("order_id"), "order_id").select("order_id", "product_id").distinct()


def _product_pairs(baskets: DataFrame, products_per_part: int) -> DataFrame:
    """Every pair of products of an order once, the smaller id first.

    A product belongs to one part of its order. It meets the products of part ``j`` on the block (own part, j) if it
    comes first in the pair, and on (j, own part) if second, so an order of p parts is spread over p * p joins.
    """
    large = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > products_per_part)
    parts = F.coalesce(F.ceil(F.col("n") / products_per_part), F.lit(1)).cast("int")
    placed = baskets.join(large, "order_id", "left").select(
        "order_id", "product_id", parts.alias("parts"), F.pmod(F.xxhash64("product_id"), parts).cast("int").alias("own")
    )
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))

    def side(name: str, row: str, column: str) -> DataFrame:
        return met.select("order_id", F.col(row).alias("row"), F.col(column).alias("column"), F.col("product_id").alias(name))

    joined = side("product_a", "own", "other").join(side("product_b", "other", "own"), ["order_id", "row", "column"])
    return joined.where(F.col("product_a") < F.col("product_b")).select("product_a", "product_b")


def products_bought_together(baskets: DataFrame, products_per_part: int = PRODUCTS_PER_PART) -> DataFrame:
    """Pairs of products that share at least one order, with their lift.

    ``lift`` is how often the pair shares an order compared with what the products' own shares of all orders would
    give: above 1 they attract each other. ``baskets`` has each product of an order once.
    """
    baskets = materialize(baskets)
    orders = baskets.select("order_id").distinct().count()
    each = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    pairs = _product_pairs(baskets, products_per_part).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together")
    )

    def counted(rows: DataFrame, product: str, name: str) -> DataFrame:
        return rows.join(each.select(F.col("product_id").alias(product), F.col("orders").alias(name)), product)

    found = counted(counted(pairs, "product_a", "orders_a"), "product_b", "orders_b")
    lift: Column = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return found.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
