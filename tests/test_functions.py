"""Column helpers and ranking helpers on small rows made up for the tests (malformed values included)."""

from __future__ import annotations

import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    card_like,
    keyed_code,
    lower_or_none,
    parse_epoch_instant,
    parse_int,
    parse_long,
    parse_money,
    parse_truncated_long,
    pct_change,
    serialized_list,
    share,
)
from shoplens.operators.ranking import global_rank, rank_within


def test_over_long_numbers_do_not_fail_the_job(spark):
    df = spark.createDataFrame([("9" * 20,), ("-" + "9" * 30,), ("9" * 30 + ".5",), ("9" * 50,)], "v string")
    parsers = [parse_money("v"), parse_long("v"), parse_int("v"), parse_truncated_long("v"), parse_epoch_instant("v")]
    assert {tuple(r) for r in df.select(*parsers).collect()} == {(None,) * 5}
    assert {r[0] for r in df.select(parse_money("v", 0)).collect()} == {D("0.00")}


def test_money_and_integer_parsing(spark):
    rows = [("12.5",), ("60.005",), ("-3",), ("7,88",), ("n/d",), ("",), (None,), ("1e3",), (" 5",)]
    df = spark.createDataFrame(rows, "v string")
    got = [tuple(r) for r in df.select(parse_money("v"), parse_money("v", 0), parse_int("v"), parse_truncated_long("v")).collect()]
    assert got == [
        (D("12.50"), D("12.50"), None, 12),
        (D("60.01"), D("60.01"), None, 60),
        (D("-3.00"), D("-3.00"), -3, -3),
        (None, D("0.00"), None, None),
        (None, D("0.00"), None, None),
        (None, D("0.00"), None, None),
        (None, D("0.00"), None, None),
        (None, D("0.00"), None, None),
        (None, D("0.00"), None, None),
    ]


def test_serialized_lists(spark):
    rows = [
        ('a:2:{i:0;s:15:"ann@example.com";i:1;s:15:"*@example.com";}',),
        ("a:0:{}",),
        ("",),
        (None,),
        ("plain text",),
        ('a:1:{i:0;s:11:"GIFT-NEKS3A";}',),
    ]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(serialized_list("v")).collect()]
    assert got == [["ann@example.com", "*@example.com"], [], [], [], [], ["GIFT-NEKS3A"]]


def test_identity_shares_and_changes(spark):
    df = spark.createDataFrame([("ANN@x.example ",), ("",), (None,), ("0",)], "e string")
    assert [r[0] for r in df.select(lower_or_none("e")).collect()] == ["ann@x.example ", None, None, "0"]
    nums = spark.createDataFrame(
        [(1, 8, D("204.00"), D("70.00")), (0, 0, D("5"), D("0")), (1, 3, D("0"), D("0")), (2, 3, D("-5"), D("10"))],
        "a int, b int, cur decimal(18,2), prev decimal(18,2)",
    )
    got = [tuple(r) for r in nums.select(share(F.col("a"), F.col("b")), pct_change(F.col("cur"), F.col("prev"))).collect()]
    assert got == [(12.5, 191.4), (0.0, 100.0), (33.3, 0.0), (66.7, -150.0)]


def test_card_detection(spark):
    rows = [
        ("stripe", "Carta di credito (Stripe)"),
        ("payplug", None),
        ("store_credit", "Store credit"),
        ("stripe_sepa", "Addebito diretto SEPA"),
        ("amex_gateway", "American Express"),
        ("paypal", "PayPal"),
        ("bacs", "Bonifico bancario"),
        ("american_express", None),
        ("direct_debit", None),
    ]
    df = spark.createDataFrame(rows, "gateway_id string, title string")
    got = [r[0] for r in df.select(card_like(F.col("gateway_id"), F.col("title"))).collect()]
    # substring matching: "Addebito" (direct debit) contains "debit", so it folds too
    assert got == [True, True, True, True, True, False, False, True, True]


def test_keyed_codes_are_stable_and_shaped(spark):
    df = spark.range(2000).select(
        keyed_code("k", "reward", F.col("id"), F.lit(0), 6).alias("a"),
        keyed_code("k", "reward", F.col("id"), F.lit(0), 6).alias("b"),
        keyed_code("other", "reward", F.col("id"), F.lit(0), 6).alias("c"),
        keyed_code("k", "referral", F.col("id"), F.lit(1), 8).alias("d"),
    )
    rows = df.collect()
    assert all(r.a == r.b for r in rows)
    assert sum(r.a == r.c for r in rows) < 5
    assert all(len(r.a) == 6 and r.a.isalnum() and r.a == r.a.upper() for r in rows)
    assert all(len(r.d) == 8 and r.d.isalnum() and r.d == r.d.upper() for r in rows)
    assert len({r.a for r in rows}) > 1990


def test_global_rank_matches_a_window(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50), f"e{rng.randint(0, 999):03d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score int, name string")
    order = [F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_rank(df, order, "rank", partitions=7).collect()}
    want = {r.id: r.rank for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rank")).collect()}
    assert got == want


def test_rank_within_matches_a_window_with_a_hot_key(spark):
    rng = random.Random(4)
    # key 0 holds about a third of the rows
    rows = [(i, 0 if rng.random() < 0.35 else rng.randint(1, 40), rng.randint(0, 10**6)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, k long, v long")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.n for r in rank_within(df, ["k"], order, "n", partitions=9).collect()}
    w = Window.partitionBy("k").orderBy(*order)
    want = {r.id: r.n for r in df.select("id", F.row_number().over(w).alias("n")).collect()}
    assert got == want
