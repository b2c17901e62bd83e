"""Streaming form of the CRM sync throttle with per-user state.

Per micro-batch each user's new visits are taken in (ts, visit_id) order and
checked against the user's running timer, kept in Spark's state store, so it
survives a restart from the checkpoint. A visit that arrives after a later
visit was accepted is suppressed, whether or not that one started the timer.
The timers of many users lie together in one state entry: handing each user to
Python alone costs far more than checking their visits. A group of users in one batch
is bounded by the batch size, however active they are overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoplens.operators.throttle import OUTPUT_SCHEMA, TTL_SECONDS, make_acceptor
from shoplens.sources.raw import RAW_SCHEMAS

USER_GROUPS = 256  # fixed for the life of a checkpoint
STATE_SCHEMA = "user_id array<long>, last_timer_us array<long>, last_accepted_us array<long>"


def _throttle_users(ttl_us: int):
    accept = make_acceptor(ttl_us)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        rows = rows.drop_duplicates(["user_id", "visit_id"])
        rows = rows.sort_values(["user_id", "t", "visit_id"], kind="stable")
        known = {user: (last, newest) for user, last, newest in zip(*state.get)} if state.exists else {}
        users = rows["user_id"].fillna(0).to_numpy(np.int64)  # visits without a user are a group of their own
        t, starts = rows["t"].to_numpy(), rows["starts_timer"].to_numpy()
        cuts = np.flatnonzero(np.diff(users)) + 1
        keep = np.zeros(len(rows), dtype=bool)
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rows)]):
            user = int(users[low])
            last, newest = known.get(user, (None, None))
            if newest is not None:
                low += int(np.searchsorted(t[low:high], newest))
            keep[low:high], last = accept(t[low:high], starts[low:high], last)
            accepted = np.flatnonzero(keep[low:high])
            if len(accepted):
                newest = int(t[low + accepted[-1]])
            if newest is not None:
                known[user] = (last, newest)
        if known:
            state.update((list(known), *map(list, zip(*known.values()))))
        yield rows.loc[keep, ["user_id", "visit_id", "ts", "starts_timer"]]

    return step


def throttled_stream(visits: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Accepted visits of a streaming visit source."""
    prepared = visits.select(
        "user_id",
        "visit_id",
        "ts",
        (~F.coalesce(F.col("profile_lookup_failed"), F.lit(False))).alias("starts_timer"),
        F.unix_micros("ts").alias("t"),
        F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).alias("user_group"),
    )
    return prepared.groupBy("user_group").applyInPandasWithState(
        _throttle_users(ttl_seconds * 1_000_000),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def run_throttle_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, max_files_per_trigger: int = 1
) -> StreamingQuery:
    """Process every visit file available now into ``output_dir``; returns the finished query."""
    visits = (
        spark.readStream.schema(RAW_SCHEMAS["account_visits"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )
    query = (
        throttled_stream(visits)
        .writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def accepted_visits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Accepted visits written by the stream, one row per visit."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output_dir).dropDuplicates(["visit_id"])
