"""Connected components of a link table, without gathering a component in one place."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import materialize

LINKS_PER_TASK = 250_000


def _stars(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node that it reaches over the given links."""
    nodes, at = np.unique(np.concatenate([high, low]), return_inverse=True)
    a, b = at[: len(high)], at[len(high) :]
    root = np.arange(len(nodes))
    while True:
        upper, lower = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        open_links = upper != lower
        if not open_links.any():
            break
        np.minimum.at(root, upper[open_links], lower[open_links])
        while (root[root] != root).any():
            root = root[root]
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _local_stars(links_per_task: int):
    """Arrow function: links -> fewer links that connect the same nodes, at most ``links_per_task`` in memory at once."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            waiting.clear()
            stars = _stars(table.column("high").to_numpy(), table.column("low").to_numpy())
            return pa.RecordBatch.from_arrays([pa.array(x) for x in stars], ["high", "low"])

        for batch in batches:
            for begin in range(0, batch.num_rows, links_per_task):
                part = batch.slice(begin, links_per_task)
                if waiting and sum(x.num_rows for x in waiting) + part.num_rows > links_per_task:
                    yield flush()
                waiting.append(part)
        if waiting:
            yield flush()

    return contract


def _least_neighbours(links: DataFrame, node: str, other: str) -> DataFrame:
    """Written out so that the join that follows can split a node with very many links."""
    return materialize(links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("least")))


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no other, or only larger ones."""
    ends = links.select(F.col("high").alias("node"), F.col("low").alias("up"), F.lit(False).alias("centre")).union(
        links.select("low", F.lit(None).cast("long"), F.lit(True))
    )
    per_node = ends.groupBy("node").agg(F.min("up").alias("least"), F.max("up").alias("most"), F.max("centre").alias("centre"))
    return per_node.filter("least < most or (centre and least is not null)").isEmpty()


def connected_components(
    links: DataFrame, a: str = "a", b: str = "b", links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node that has a link.

    Every task first contracts its own share of the links to stars around the
    smallest node of each connected piece. Where pieces of several tasks
    belong together, every node then hands its larger neighbours to its
    smallest neighbour, and its smaller ones after that, and the tasks contract
    again. This ends when only separate stars are left, after a number of steps
    that grows with the logarithm of the longest path. Node ids are whole
    numbers. Self-links, repeated links and nulls are ignored.
    """
    high, low = F.greatest(a, b).cast("long"), F.least(a, b).cast("long")
    links = materialize(links.filter(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")))
    while True:
        tasks = max(1, math.ceil(links.count() / links_per_task))
        links = materialize(links.coalesce(tasks).mapInArrow(_local_stars(links_per_task), "high long, low long"))
        if _all_stars(links):
            break
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = _least_neighbours(both, "node", "other")
        stars = both.join(least, "node").filter(F.col("other") > F.col("node"))
        stars = materialize(stars.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = _least_neighbours(stars, "high", "low")
        joined = stars.join(least, stars["high"] == least["node"])
        closer = joined.filter(F.col("low") != F.col("least")).select(F.col("low").alias("high"), "least")
        links = materialize(closer.union(least.select("node", "least")).toDF("high", "low").distinct())
    links = links.distinct()
    centres = links.select("low", "low").distinct()
    return links.union(centres).toDF("node", "component")
