"""Streaming jobs over landing folders the tests fill file by file (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.operators.throttle import throttle_visits
from shoplens.plans.reward_jobs import ShopState
from shoplens.sinks.keyed_table import IDS_PER_BLOCK, PARTS_TO_MERGE, KeyedTable
from shoplens.sources.raw import RAW_SCHEMAS
from shoplens.streaming.batches import StreamLedger
from shoplens.streaming.revenue import read_daily_revenue, run_revenue_stream
from shoplens.streaming.rewards import read_ledger, run_reward_stream
from shoplens.streaming.throttle import USER_GROUPS, accepted_visits, run_throttle_stream

UTC = dt.timezone.utc


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_throttle_stream_equals_batch_across_a_restart(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 7, 1, tzinfo=UTC)
    rows, vid = [], 0
    for user in range(1, 6):
        for _ in range(60 if user == 1 else 15):
            vid += 1
            failed = rng.random() < 0.2
            rows.append((vid, user, base + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 6)), "/account", failed))
    rows.sort(key=lambda r: r[2])
    visits = spark.createDataFrame(rows, RAW_SCHEMAS["account_visits"])
    run = tempfile.mkdtemp(prefix="stream-")
    landing, out, ck = run + "/landing", run + "/out", run + "/ck"
    chunks = [rows[i : i + 50] for i in range(0, len(rows), 50)]
    for chunk in chunks[: len(chunks) // 2]:
        _land(spark.createDataFrame(chunk, RAW_SCHEMAS["account_visits"]), landing)
    run_throttle_stream(spark, landing, out, ck)
    for chunk in chunks[len(chunks) // 2 :]:
        _land(spark.createDataFrame(chunk, RAW_SCHEMAS["account_visits"]), landing)
    # a repeated delivery of already-seen rows after the restart
    _land(spark.createDataFrame(chunks[0][:5], RAW_SCHEMAS["account_visits"]), landing)
    run_throttle_stream(spark, landing, out, ck)
    streamed = {r.visit_id for r in accepted_visits(spark, out).collect()}
    batch = {r.visit_id for r in throttle_visits(visits).collect()}
    assert streamed == batch


def test_throttle_stream_keeps_the_timers_of_many_users_together(spark):
    base = dt.datetime(2024, 7, 1, tzinfo=UTC)
    run = tempfile.mkdtemp(prefix="stream-")
    users = range(3 * USER_GROUPS)
    for hour in (0, 11, 13):
        rows = [(1000 * hour + u, u, base + dt.timedelta(hours=hour), "/account", False) for u in users]
        _land(spark.createDataFrame(rows, RAW_SCHEMAS["account_visits"]), run + "/landing")
        query = run_throttle_stream(spark, run + "/landing", run + "/out", run + "/ck")
        stored = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert 0 < max(stored) <= USER_GROUPS
    found = {r.visit_id for r in accepted_visits(spark, run + "/out").collect()}
    assert found == {1000 * hour + u for hour in (0, 13) for u in users}


def test_late_visit_after_an_accepted_failed_lookup_is_suppressed(spark):
    base = dt.datetime(2024, 7, 1, tzinfo=UTC)
    run = tempfile.mkdtemp(prefix="stream-")
    # (visit, hour, failed lookup); visits 2 and 5 arrive after a later visit was accepted
    for rows in ([(1, 10, True)], [(2, 8, False), (3, 11, False)], [(4, 30, True)], [(5, 29, False), (6, 31, False)]):
        visits = [(v, 1, base + dt.timedelta(hours=h), "/account", failed) for v, h, failed in rows]
        _land(spark.createDataFrame(visits, RAW_SCHEMAS["account_visits"]), run + "/landing")
        run_throttle_stream(spark, run + "/landing", run + "/out", run + "/ck")
    assert {r.visit_id for r in accepted_visits(spark, run + "/out").collect()} == {1, 3, 4, 6}


def _shop_state(spark):
    order_schema = (
        "order_id long, order_ts timestamp_ntz, status string, billing_email string, user_id long, "
        "payment_method string, total decimal(18,2), order_tax decimal(18,2), shipping_tax decimal(18,2), "
        "cart_tax decimal(18,2), reward_processed boolean"
    )
    when = dt.datetime(2024, 3, 1, 10)
    orders = spark.createDataFrame(
        [(o, when, "wc-completed", "x", b, "", D("1"), D("0"), D("0"), D("0"), o == 106) for o, b in
         [(101, 2), (102, 1), (103, 1), (104, 0), (105, 3), (106, 3), (107, 3)]],
        order_schema,
    )
    applied = [(101, "annref01"), (102, "annref01"), (103, "promo10"), (103, "bobref02"), (104, "annref01"), (105, "ghost003"), (106, "annref01")]
    order_coupons = spark.createDataFrame(
        [(o, 0, c, i) for i, (o, c) in enumerate(applied)], "order_id long, pos int, code string, item_id long"
    )
    coupon_schema = (
        "coupon_id long, code string, status string, created_at timestamp_ntz, discount_type string, amount decimal(18,2), "
        "individual_use boolean, usage_limit int, usage_limit_per_user int, usage_count int, expires_at timestamp, "
        "allowed_emails array<string>, referrer_user_id long"
    )
    coupons = spark.createDataFrame(
        [(i, c, "publish", when, "fixed_cart", D("10"), True, 0, 1, 0, None, [], r) for i, c, r in
         [(11, "annref01", 1), (12, "bobref02", 2), (13, "ghost003", 99), (14, "promo10", None)]],
        coupon_schema,
    )
    users = spark.createDataFrame(
        [(1, "ann", "ann@example.com", "ANNREF01", None, []), (2, "bob", "bob@example.com", "BOBREF02", None, []), (3, "cy", "cy@example.com", None, None, [])],
        "user_id long, login string, email string, referral_code string, birthdate string, earned_codes array<string>",
    )
    return ShopState(orders, order_coupons, coupons, users)


def test_reward_stream_rewards_each_order_once(spark):
    state = _shop_state(spark)
    run = tempfile.mkdtemp(prefix="stream-")
    landing, ledger, ck = run + "/landing", run + "/ledger", run + "/ck"
    t0 = dt.datetime(2024, 3, 1, tzinfo=UTC)

    def events(ids, start):
        rows = [(start + i, o, "completed", t0, t0 + dt.timedelta(minutes=i)) for i, o in enumerate(ids)]
        return spark.createDataFrame(rows, RAW_SCHEMAS["order_status_log"])

    _land(events([101, 101, 102], 1), landing)
    _land(events([103], 10), landing)
    run_reward_stream(spark, landing, state, ledger, ck, key="k")
    # late and repeated completions after a restart
    _land(events([101, 104, 105, 106, 107], 20), landing)
    _land(events([103, 104], 30), landing)
    run_reward_stream(spark, landing, state, ledger, ck, key="k")
    got = {r.order_id: r.referrer_id for r in read_ledger(spark, ledger).collect()}
    assert got == {101: 1, 103: 2, 104: 1}
    flags = spark.read.parquet(ledger + "_outputs/order_flags").select("order_id").distinct()
    assert {r.order_id for r in flags.collect()} == {101, 103, 104}
    notes = spark.read.parquet(ledger + "_outputs/order_flags").where(F.col("order_id") == 103).first().note
    assert notes.endswith("of amount 10 sent to: bob")


def _status_rows(spark, rows):
    """Status-log rows of (event, order, status, day and hour in March 2024)."""
    times = [(e, o, s, dt.datetime(2024, 3, d, h, tzinfo=UTC)) for e, o, s, (d, h) in rows]
    return spark.createDataFrame([(*r, r[-1]) for r in times], RAW_SCHEMAS["order_status_log"])


def test_revenue_moves_to_the_day_of_an_earlier_completion(spark):
    state = _shop_state(spark)
    run = tempfile.mkdtemp(prefix="stream-")

    def totals_after(rows):
        _land(_status_rows(spark, rows), run + "/landing")
        run_revenue_stream(spark, run + "/landing", orders, run + "/revenue", run + "/ck")
        return {r.day.day: (r.completed_orders, r.net_revenue) for r in read_daily_revenue(spark, run + "/revenue").collect()}

    orders = state.orders.withColumn("total", F.col("order_id").cast("decimal(18,2)"))
    assert totals_after([(1, 101, "completed", (5, 23)), (2, 102, "completed", (5, 1)), (3, 103, "pending", (5, 1))]) == {5: (2, D("203"))}
    # repeated later, unknown order, other case
    later = [(4, 101, "completed", (9, 1)), (5, 999, "completed", (5, 1)), (6, 103, "Completed", (5, 1)), (7, 104, "completed", (6, 0))]
    assert totals_after(later) == {5: (2, D("203")), 6: (1, D("104"))}
    # an earlier completion arrives late: order 101 moves; order 104 leaves its day empty
    moved = [(8, 101, "completed", (4, 23)), (9, 101, "completed", (4, 22)), (10, 104, "completed", (5, 3))]
    assert totals_after(moved) == {4: (1, D("101")), 5: (2, D("206"))}
    # an earlier hour of the same day changes nothing, and a second move counts from the latest place
    assert totals_after([(11, 102, "completed", (5, 0)), (12, 101, "completed", (3, 0))]) == {3: (1, D("101")), 5: (2, D("206"))}


def test_a_repeated_micro_batch_has_no_further_effect(spark):
    ledger = StreamLedger(spark, tempfile.mkdtemp(prefix="stream-"))

    def add(before):
        return {"n": before.get("n", 0) + 1}

    for batch in (0, 1, 1, 0):
        ledger.apply("a", batch, add)
    assert ledger.published()["n"] == 2
    with pytest.raises(ZeroDivisionError):  # a micro-batch that fails half-way publishes nothing
        ledger.apply("a", 2, lambda before: {"n": 1 / 0})
    assert ledger.published()["n"] == 2
    ledger.apply("another stream", 0, add)
    assert ledger.published()["n"] == 3


def test_keyed_table_finds_text_keys_in_parts_of_any_size(spark, monkeypatch):
    monkeypatch.setattr("shoplens.sinks.keyed_table.TEXTS_PER_BLOCK", 10)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), StructType.fromDDL("code string"), "code")
    for n in (5, 95):
        table = table.appended(spark.range(n).selectExpr(f"concat('c', {n}, '-', id) as code"))
    assert [blocks for _, _, blocks in table.parts] == [1, 10]
    found = table.lookup(spark.createDataFrame([("c5-3",), ("c95-90",), ("c95-1",), ("none",), (None,)], "code string"))
    assert sorted(r.code for r in found.collect()) == ["c5-3", "c95-1", "c95-90"]


def test_keyed_table_reads_only_the_blocks_of_the_keys(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), StructType.fromDDL("id long, batch long"), "id")
    assert table.lookup(spark.range(5)).count() == 0
    first = None
    for batch in range(PARTS_TO_MERGE * 2 + 1):
        ids = spark.range(3).select((F.col("id") * IDS_PER_BLOCK + batch).alias("id"), F.lit(batch).cast("long").alias("batch"))
        table = table.appended(ids)
        first = first or table
    assert sorted(size for _, size, _ in table.parts) == [0, 1, 1]
    assert table.read().count() == 3 * (PARTS_TO_MERGE * 2 + 1) and first.read().count() == 3
    found = table.lookup(spark.createDataFrame([(IDS_PER_BLOCK + 4,), (5,), (77,), (None,)], "key long"))
    assert sorted((r.id, r.batch) for r in found.collect()) == [(5, 5), (IDS_PER_BLOCK + 4, 4)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [key_block" in plan
