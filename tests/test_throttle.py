"""The 12-hour sync throttle against a brute-force sequential scan (generated visits are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd

from shoplens.operators.throttle import throttle_visits
from shoplens.sources.raw import RAW_SCHEMAS

TTL = dt.timedelta(hours=12)


def brute_force(rows):
    """Sequential per-user scan: the rule as stated, one visit at a time."""
    seen = {}
    for r in rows:
        seen.setdefault(r[1], r)
    by_user = {}
    for r in seen.values():
        by_user.setdefault(r[0], []).append(r)
    accepted = set()
    for visits in by_user.values():
        visits.sort(key=lambda r: (r[2], r[1]))
        last = None
        for user_id, visit_id, ts, failed in visits:
            if last is None or ts > last + TTL:
                accepted.add(visit_id)
                if not failed:
                    last = ts
    return accepted


def _frame(spark, rows):
    data = [(v, u, ts, "/account", f) for u, v, ts, f in rows]
    return spark.createDataFrame(data, RAW_SCHEMAS["account_visits"])


def test_hand_example(spark):
    start = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    hours = [0, 1, 7, 12, 14, 25, 27]
    rows = [(5, i + 1, start + dt.timedelta(hours=h), h == 0) for i, h in enumerate(hours)]
    for bound in (1_000, 2):
        got = throttle_visits(_frame(spark, rows), max_group_rows=bound).collect()
        assert sorted(r.visit_id for r in got) == [1, 2, 5, 7]
        assert {r.visit_id: r.starts_timer for r in got} == {1: False, 2: True, 5: True, 7: True}


def test_random_visits_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = []
    vid = 0
    for user in range(1, 7):
        # user 1 is hot: many visits, including exact 12-hour gaps and ties
        n = 400 if user == 1 else rng.randint(0, 40)
        for _ in range(n):
            vid += 1
            minutes = rng.choice([rng.randint(0, 60 * 24 * 20), 720 * rng.randint(0, 40)])
            failed = rng.random() < 0.2 if rng.random() < 0.9 else None
            rows.append((user, vid, base + dt.timedelta(minutes=minutes), failed))
    rows += rows[:25]  # repeated deliveries count once
    expected = brute_force([(u, v, ts, bool(f)) for u, v, ts, f in rows])
    got = {r.visit_id for r in throttle_visits(_frame(spark, rows)).collect()}
    assert got == expected
    # Tiny Arrow batches cut users' runs across batches inside the scan.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small_batches = {r.visit_id for r in throttle_visits(_frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert small_batches == expected
    # A tiny group bound sends every busy user through the distributed chain path.
    chained = {r.visit_id for r in throttle_visits(_frame(spark, rows), max_group_rows=10).collect()}
    assert chained == expected


def test_sample_table_matches_brute_force(spark, sf_dir):
    pdf = pd.read_parquet(os.path.join(sf_dir, "account_visits.parquet"))
    rows = [
        (int(u), int(v), ts.to_pydatetime(), bool(f) if f is not None and not pd.isna(f) else False)
        for u, v, ts, f in zip(pdf.user_id, pdf.visit_id, pdf.ts, pdf.profile_lookup_failed)
    ]
    expected = brute_force(rows)
    visits = spark.read.schema(RAW_SCHEMAS["account_visits"]).parquet(os.path.join(sf_dir, "account_visits.parquet"))
    got = {r.visit_id for r in throttle_visits(visits).select("visit_id").collect()}
    assert got == expected
    chained = {r.visit_id for r in throttle_visits(visits, max_group_rows=1_000).select("visit_id").collect()}
    assert chained == expected


def test_acceptor_carries_the_running_timer():
    from shoplens.operators.throttle import make_acceptor

    hour = 3_600_000_000
    accept = make_acceptor(12 * hour)
    t = [h * hour for h in (0, 1, 7, 12, 14, 25, 27)]
    keep, last = accept(t, [False, True, True, True, True, True, True])
    assert keep.tolist() == [True, True, False, False, True, False, True] and last == 27 * hour
    # split in two batches with the timer carried between them
    k1, l1 = accept(t[:4], [False, True, True, True])
    k2, l2 = accept(t[4:], [True, True, True], l1)
    assert k1.tolist() + k2.tolist() == keep.tolist() and l2 == last
    # a late visit is checked against the carried timer
    k3, _ = accept([2 * hour], [True], 1 * hour)
    assert k3.tolist() == [False]
