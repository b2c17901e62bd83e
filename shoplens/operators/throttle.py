"""The CRM sync throttle: at most one sync per user per 12 hours.

A visit is accepted when no timer is running. Only accepted visits whose CRM
profile lookup did not fail start the timer, so the rule is neither a
tumbling nor a session window. It is a greedy chain per user: the first
timer-starting visit, then the first one more than 12 hours after it, and so
on; any visit is accepted iff it comes more than 12 hours after the last chain
member before it.

The batch form scans each user's visits in one grouped pass while a user has
at most ``MAX_GROUP_ROWS`` visits. Busier users (one user may make a large
share of all visits) never gather in one task; their chain is computed as
follows:

1. Time is cut into 12-hour buckets. Each bucket holds at most one chain
   member, and a visit's blocking timer lies in its own or the previous bucket.
2. For every timer-capable visit, its successor (the first timer-capable visit
   more than 12 hours later) is found with windows keyed by (user, one-minute
   slot), falling back to the first visit of a later slot with a window over
   the user's non-empty slots (one row per slot, bounded by the time span).
3. The chain from each user's first timer-capable visit is expanded by pointer
   doubling: jump tables for 1, 2, 4, ... steps, each a join on visit id.
4. Every visit is checked against the chain member of its own and the previous
   bucket with two equi-joins.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize

TTL_SECONDS = 12 * 3600

# Users with more visits than this take the distributed chain path.
MAX_GROUP_ROWS = 200_000

# Slot width of the successor search on the chain path (one minute).
SLOT_MICROS = 60 * 1_000_000


def prepared_visits(visits: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """Distinct visits with microsecond time, 12-hour bucket and the timer flag."""
    ttl = ttl_seconds * 1_000_000
    return visits.dropDuplicates(["visit_id"]).select(
        "user_id",
        "visit_id",
        "ts",
        (~F.coalesce(F.col("profile_lookup_failed"), F.lit(False))).alias("starts_timer"),
        F.unix_micros("ts").alias("t"),
        F.floor(F.unix_micros("ts") / F.lit(ttl)).alias("b"),
    )


def _successors(capable: DataFrame, ttl: int, slot: int = SLOT_MICROS) -> DataFrame:
    """(visit_id -> next_id): first timer-capable visit of the user more than ``ttl`` later.

    Time is cut into short slots. A query point ``t + ttl`` is answered inside
    its own slot by a window keyed by (user, slot), or else by the first visit
    of the next non-empty slot, found with a window over the user's non-empty
    slots (at most one row per slot, a number bounded by the time span).
    """
    data = capable.select(
        "user_id",
        F.floor(F.col("t") / F.lit(slot)).alias("s"),
        "t",
        F.lit(0).alias("is_query"),
        F.lit(None).cast("bigint").alias("qid"),
        F.col("visit_id").alias("did"),
    )
    x = F.col("t") + F.lit(ttl)
    queries = capable.select(
        "user_id",
        F.floor(x / F.lit(slot)).alias("s"),
        x.alias("t"),
        F.lit(1).alias("is_query"),
        F.col("visit_id").alias("qid"),
        F.lit(None).cast("bigint").alias("did"),
    )
    # Descending scan: the nearest data row seen so far is the first one after
    # the query time; a data row at exactly the query time comes after the
    # query in this order and so does not count ("more than").
    w = Window.partitionBy("user_id", "s").orderBy(
        F.col("t").desc(), F.col("is_query").desc(), F.col("did").desc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = queries.unionByName(data).select(
        "user_id", "s", "is_query", "qid", F.last("did", ignorenulls=True).over(w).alias("in_slot")
    )
    found = scanned.where(F.col("is_query") == 1).select("user_id", F.col("s").alias("qs"), "qid", "in_slot")

    # Fallback: the first timer-capable visit of the first non-empty slot
    # after the query's slot.
    firsts = capable.groupBy("user_id", F.floor(F.col("t") / F.lit(slot)).alias("s")).agg(
        F.min(F.struct("t", "visit_id")).alias("f")
    )
    need = found.where(F.col("in_slot").isNull()).select("user_id", (F.col("qs") + 1).alias("s")).distinct()
    ws = Window.partitionBy("user_id").orderBy(F.col("s").desc(), F.col("is_query").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fallback = (
        firsts.select("user_id", "s", F.lit(0).alias("is_query"), F.col("f.visit_id").alias("fid"))
        .unionByName(need.select("user_id", "s", F.lit(1).alias("is_query"), F.lit(None).cast("bigint").alias("fid")))
        .select("user_id", "s", "is_query", F.last("fid", ignorenulls=True).over(ws).alias("later"))
        .where(F.col("is_query") == 1)
        .select("user_id", (F.col("s") - 1).alias("qs"), "later")
    )
    return found.join(fallback, ["user_id", "qs"], "left").select(
        F.col("qid").alias("visit_id"), F.coalesce("in_slot", "later").alias("next_id")
    )


def timer_starts(visits: DataFrame, ttl_seconds: int = TTL_SECONDS) -> DataFrame:
    """The chain of timer-starting accepted visits: (user_id, visit_id, t, b)."""
    ttl = ttl_seconds * 1_000_000
    capable = materialize(visits.where(F.col("starts_timer")).select("user_id", "visit_id", "t", "b"))
    jump = materialize(_successors(capable, ttl))

    # The chain has at most one member per bucket, so its length is bounded
    # by the number of non-empty buckets of the user.
    longest = capable.groupBy("user_id").agg(F.countDistinct("b").alias("n")).agg(F.max("n")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(longest + 1)))

    tables = [jump]
    for _ in range(1, rounds):
        prev = tables[-1]
        nxt = prev.alias("a").join(prev.alias("c"), F.col("a.next_id") == F.col("c.visit_id"), "left").select(
            F.col("a.visit_id").alias("visit_id"), F.col("c.next_id").alias("next_id")
        )
        tables.append(materialize(nxt))

    starts = capable.groupBy("user_id").agg(F.min(F.struct("t", "visit_id")).alias("f")).select(
        F.col("f.visit_id").alias("visit_id")
    )
    reached = starts
    for table in tables:
        stepped = reached.join(table, "visit_id", "inner").where(F.col("next_id").isNotNull()).select(
            F.col("next_id").alias("visit_id")
        )
        reached = materialize(reached.unionByName(stepped).distinct())
    return capable.join(reached, "visit_id", "left_semi")


def _chain_throttle(prepared: DataFrame, ttl_seconds: int) -> DataFrame:
    """Accepted visits via buckets and pointer doubling (any number of visits per user)."""
    ttl = ttl_seconds * 1_000_000
    timers = timer_starts(prepared, ttl_seconds).select(
        "user_id", "b", F.col("visit_id").alias("tid"), F.col("t").alias("tt")
    )

    def blocked_by(shift: int) -> F.Column:
        return (
            F.col(f"tid{shift}").isNotNull()
            & (F.struct(F.col(f"tt{shift}"), F.col(f"tid{shift}")) < F.struct(F.col("t"), F.col("visit_id")))
            & (F.col("t") <= F.col(f"tt{shift}") + F.lit(ttl))
        )

    checked = prepared
    for shift in (0, 1):
        side = timers.select(
            "user_id",
            (F.col("b") + shift).alias("b"),
            F.col("tid").alias(f"tid{shift}"),
            F.col("tt").alias(f"tt{shift}"),
        )
        checked = checked.join(side, ["user_id", "b"], "left")
    accepted = checked.where(~blocked_by(0) & ~blocked_by(1))
    return accepted.select("user_id", "visit_id", "ts", "starts_timer")


def make_acceptor(ttl_us: int):
    """The throttle rule over one user's visits already sorted by (time, id).

    The returned function maps (times, timer flags, running timer) to the
    accepted mask and the timer after the last visit. The timer chain is
    walked with a binary-search jump per member (at most one member per 12
    hours), and each visit is then checked against the last member before it,
    so the work is vectorised apart from the short chain walk. It is built as
    a closure so Python workers receive it by value.
    """

    def accept(t: np.ndarray, starts: np.ndarray, last: int | None = None) -> tuple[np.ndarray, int | None]:
        t = np.asarray(t, dtype=np.int64)
        starts = np.asarray(starts, dtype=bool)
        capable = np.flatnonzero(starts)
        ct = t[capable]
        jump = np.searchsorted(ct, ct + ttl_us, side="right")
        k = 0 if last is None else int(np.searchsorted(ct, last + ttl_us, side="right"))
        members = []
        while k < len(ct):
            members.append(k)
            k = int(jump[k])
        positions = capable[members] if members else np.zeros(0, dtype=np.int64)
        before = np.searchsorted(positions, np.arange(len(t)), side="left") - 1
        prior = np.where(before >= 0, t[positions[np.maximum(before, 0)]] if len(positions) else 0, -1)
        has_prior = before >= 0
        if last is not None:
            prior = np.where(has_prior, prior, last)
            has_prior = np.ones(len(t), dtype=bool)
        keep = ~has_prior | (t > prior + ttl_us)
        keep[positions] = True
        new_last = int(t[positions[-1]]) if len(positions) else last
        return keep, new_last

    return accept


OUTPUT_SCHEMA = "user_id long, visit_id long, ts timestamp, starts_timer boolean"


def _scan_partitions(ttl_us: int):
    """Per-partition scan over rows sorted by (user, time, id).

    Arrow batches may cut a user's run, so the trailing user's rows are held
    back and joined to the next batch; every user is then checked in one
    vectorised call.
    """
    accept = make_acceptor(ttl_us)
    columns = ["user_id", "visit_id", "ts", "starts_timer"]

    def check(pdf: pd.DataFrame) -> pd.DataFrame:
        users = pdf["user_id"].to_numpy()
        t = pdf["t"].to_numpy()
        starts = pdf["starts_timer"].to_numpy()
        cuts = np.flatnonzero(users[1:] != users[:-1]) + 1
        keep = np.zeros(len(users), dtype=bool)
        for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(users)]):
            keep[lo:hi] = accept(t[lo:hi], starts[lo:hi])[0]
        return pdf.loc[keep, columns]

    def run(batches):
        held = None
        for pdf in batches:
            if held is not None:
                pdf = pd.concat([held, pdf], ignore_index=True)
            if pdf.empty:
                continue
            users = pdf["user_id"].to_numpy()
            trailing = users == users[-1]
            held = pdf[trailing]
            if (~trailing).any():
                yield check(pdf[~trailing])
        if held is not None and not held.empty:
            yield check(held)

    return run


def throttle_visits(
    visits: DataFrame, ttl_seconds: int = TTL_SECONDS, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Accepted visits: (user_id, visit_id, ts, starts_timer).

    Users with at most ``max_group_rows`` distinct visits are scanned in one
    pass over user-partitioned, sorted rows (a task never holds more than one
    user's bounded run at a time beyond its batch); busier users go through
    the bucketed pointer-doubling path, which spreads one user's visits over
    many tasks.
    """
    prepared = materialize(prepared_visits(visits, ttl_seconds))
    sizes = prepared.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    hot = materialize(sizes.where(F.col("n") > F.lit(max_group_rows)).select("user_id"))
    calm = prepared.join(hot, "user_id", "left_anti")
    n = int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = calm.repartition(n, "user_id").sortWithinPartitions("user_id", "t", "visit_id")
    scanned = ordered.mapInPandas(_scan_partitions(ttl_seconds * 1_000_000), OUTPUT_SCHEMA)
    if hot.isEmpty():
        return scanned
    busy = prepared.join(hot, "user_id", "left_semi")
    return scanned.unionByName(_chain_throttle(busy, ttl_seconds))
