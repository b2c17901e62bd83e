"""Customer identities and the referral network against reference SQL and plain searches (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal as D

import duckdb
import pytest

from shoplens.operators.components import connected_components
from shoplens.operators.identities import customer_identities
from shoplens.operators.referral_network import referral_network
from shoplens.plans import people_queries as Q
from shoplens.plans import people_sql as S
from shoplens.plans.privacy_jobs import MANIFESTS, run_erase_inactive_customers
from shoplens.plans.privacy_sql import ERASE_INACTIVE_CUSTOMERS_SQL
from shoplens.session import output_root
from shoplens.sinks.manifests import latest_manifest
from shoplens.sources.raw import RawTables
from shoplens.sources.shop import build_coupons, build_orders
from tests.compare import assert_same_rows
from tests.conftest import RAW_TABLES, data_root

CASES = [
    (Q.run_customer_identities, S.CUSTOMER_IDENTITIES_SQL),
    (Q.run_referral_network, S.REFERRAL_NETWORK_SQL),
    (run_erase_inactive_customers, ERASE_INACTIVE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, run, sql):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no tables in {folder}")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    df = run(spark, path)
    expected = con.execute(sql)
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@pytest.mark.parametrize("links_per_task", [250_000, 3])
def test_components_of_a_long_chain(spark, links_per_task):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 91), (None, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, links_per_task=links_per_task).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_people_behind_emails(spark):
    day = dt.datetime(2024, 1, 1)
    orders = [
        ("b@x", 1, 5), ("b@x", 1, 6), ("c@x", 2, 3),  # joined by z@x, which registered account 2 and ordered with 1
        ("z@x", 1, 9),
        ("guest@x", 0, 1), ("guest@x", None, 2),
        ("till", 8, 1), ("d@x", 8, 4),  # text without @ links nobody
        *[(f"t{i}@x", 7, i) for i in range(6)],  # a till's account has six emails
    ]
    identified = spark.createDataFrame([(e, u, day + dt.timedelta(n)) for e, u, n in orders], "email string, user_id long, order_ts timestamp_ntz")
    users = spark.createDataFrame([(2, "Z@x"), (3, "never@x"), (4, None)], "user_id long, email string")
    found = {r.email: (r.person, r.orders, (r.first_order_ts - day).days) for r in customer_identities(identified, users).collect()}
    expected = {"b@x": ("b@x", 2, 3), "c@x": ("b@x", 1, 3), "z@x": ("b@x", 1, 3), "guest@x": ("guest@x", 2, 1)}
    expected |= {"till": ("till", 1, 1), "d@x": ("d@x", 1, 4)} | {f"t{i}@x": (f"t{i}@x", 1, i) for i in range(6)}
    assert found == expected
    assert customer_identities(identified.limit(0), users).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_network_equals_a_plain_search(spark, seed):
    draw = random.Random(seed)  # chains, circles and two users with one email
    names = [f"c{i}" for i in range(60)]
    email_of = {i: names[i] for i in range(50)} | {100: names[0], 101: names[1], 102: "no customer"}
    won = {}
    for i, name in enumerate(names):
        winner = i - 1 if 30 <= i < 50 else draw.choice([None, *email_of])
        won[name] = None if winner is None or email_of[winner] == name else winner
    won |= {names[0]: 1, names[1]: 2, names[2]: 0}
    rows = [(name, D(i), w, email_of.get(w)) for i, (name, w) in enumerate(won.items())]
    found = referral_network(spark.createDataFrame(rows, "email string, revenue decimal(28,2), winner long, winner_email string"))

    expected = set()
    for user in {w for w in won.values() if w is not None}:
        direct = {c for c, w in won.items() if w == user}
        reached, todo = set(direct), list(direct)
        while todo:
            by = todo.pop()
            more = {c for c, w in won.items() if w is not None and email_of[w] == by} - reached
            reached |= more
            todo += more
        further = reached - direct - {email_of[user]}
        worth = [sum(names.index(c) for c in part) for part in (direct, further)]
        expected.add((user, len(direct), len(further), D(worth[0]), D(worth[1])))
    assert {tuple(r) for r in found.collect()} == expected


def test_erased_tables_keep_customers_apart(spark, small_dir):
    changed = {(r.table_name, r.field): r.changed_rows for r in run_erase_inactive_customers(spark, small_dir).collect()}
    folders = latest_manifest(spark, f"{output_root(spark)}/{MANIFESTS}")[1]
    raw, new = RawTables(spark, small_dir), {name: spark.read.parquet(path) for name, path in folders.items()}
    for name, table in new.items():
        before, after = getattr(raw, name), table
        assert after.schema.names == before.schema.names and after.count() == before.count()
    before = {r.order_id: r for r in build_orders(raw.shop_posts, raw.shop_postmeta).collect()}
    after = {r.order_id: r for r in build_orders(raw.shop_posts, new["shop_postmeta"]).collect()}
    pairs = {((before[i].billing_email or "").lower(), (after[i].billing_email or "").lower()) for i in before}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})  # one stand-in for each email
    erased = {a for a, b in pairs if a != b}
    assert erased and changed["shop_postmeta", "_billing_email"] >= len(erased)
    assert all(before[i].total == after[i].total for i in before)
    left = [v.lower() for table in new.values() for r in table.collect() for v in r if isinstance(v, str)]
    assert not erased & set(left)
    lists = [
        {r.coupon_id: r.allowed_emails for r in build_coupons(raw.shop_posts, meta).collect()}
        for meta in (raw.shop_postmeta, new["shop_postmeta"])
    ]
    assert {i: len(x) for i, x in lists[0].items()} == {i: len(x) for i, x in lists[1].items()}
    assert not erased & {e.lower() for x in lists[1].values() for e in x}
