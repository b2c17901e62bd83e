"""Hand-sized cases with values worked out by hand (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shoplens.operators import compare as X
from shoplens.operators import customers as C
from shoplens.operators import payments as M
from shoplens.operators import referrals as R
from shoplens.operators import wallet as W
from shoplens.operators.orders import qualifying_orders
from shoplens.operators.periods import comparison_range, preset_range, report_periods
from shoplens.plans.customer_queries import load_qualifying
from shoplens.plans.reward_jobs import upsert_coupon_snapshot

ORDER_SCHEMA = (
    "order_id long, order_ts timestamp_ntz, status string, billing_email string, user_id long, "
    "payment_method string, total decimal(18,2), order_tax decimal(18,2), shipping_tax decimal(18,2), "
    "cart_tax decimal(18,2), reward_processed boolean"
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _order(i, when, status, email, method, total, tax=None, ship=None, cart=None):
    z = D("0.00")
    return (i, ts(when), status, email, 1, method, D(total), D(tax) if tax else z, D(ship) if ship else z, D(cart) if cart else z, False)


@pytest.fixture(scope="module")
def g1_orders(spark):
    rows = [
        _order(1, "2024-01-29 10:00:00", "wc-completed", "ann@example.com", "paypal", "61.00", "11.00"),
        _order(2, "2024-02-29 23:59:59", "wc-completed", "bob@example.com", "bacs", "24.40", "4.40"),
        _order(3, "2024-03-01 00:00:00", "wc-completed", "ANN@example.com", "payplug", "122.00", "20.00", "2.00"),
        _order(4, "2024-03-05 12:00:00", "wc-processing", "cy@example.com", "stripe", "50.00", "5.00", "0.00", "1.00"),
        _order(5, "2024-03-20 12:00:00", "wc-completed", "cy@example.com", "paypal", "30.00"),
        _order(6, "2024-03-31 23:59:59", "wc-completed", "di@example.com", "ppcp", "12.20", "2.20"),
        _order(7, "2024-03-10 12:00:00", "wc-completed", "", "bacs", "99.00", "9.00"),
        _order(8, "2024-03-11 12:00:00", "wc-cancelled", "bob@example.com", "bacs", "500.00"),
        _order(9, "2024-04-01 00:00:00", "wc-completed", "di@example.com", "paypal", "10.00"),
        _order(10, "2024-03-15 12:00:00", "wc-completed", "ed@example.com", "", "20.00"),
    ]
    return qualifying_orders(spark.createDataFrame(rows, ORDER_SCHEMA))


@pytest.fixture(scope="module")
def g1_periods():
    first, last = preset_range("last_month", "2024-04-10")
    return report_periods("m", first, last, "previous_period")


@pytest.fixture(scope="module")
def gateways(spark):
    rows = [("paypal", "PayPal", True), ("ppcp", "PayPal", True), ("stripe", "Carta di credito", True), ("bacs", "Bonifico", True)]
    return spark.createDataFrame(rows, "gateway_id string, title string, enabled boolean")


def _by_role(rows):
    return {r.role: r for r in rows}


def test_g1_key_metrics_and_revenue(g1_orders, g1_periods):
    summary = C.period_summary(g1_orders, g1_periods)
    km = _by_role(C.key_metrics(summary).collect())
    assert (km["current"].total_orders, km["current"].unique_customers, km["current"].new_customers) == (6, 4, 3)
    assert km["current"].returning_customers == 1
    assert (km["comparison"].total_orders, km["comparison"].unique_customers, km["comparison"].new_customers) == (2, 2, 2)
    rev = _by_role(C.revenue_totals(summary).collect())
    assert (rev["current"].gross, rev["current"].tax, rev["current"].net) == (D("234.20"), D("30.20"), D("204.00"))
    assert rev["comparison"].net == D("70.00")
    split = _by_role(C.revenue_split(summary).collect())["current"]
    assert (split.new_net, split.returning_net, split.new_share, split.returning_share) == (D("104.00"), D("100.00"), 51.0, 49.0)
    assert _by_role(C.average_order_value(summary).collect())["current"].aov == D("34.00")


def test_g1_insights_and_histograms(g1_orders, g1_periods):
    summary = C.period_summary(g1_orders, g1_periods)
    ins = {(r.role, r.segment): r for r in C.customer_insights(summary).collect()}
    assert (ins[("current", "new")].customers, ins[("current", "new")].revenue_per_customer, ins[("current", "new")].share) == (3, D("34.67"), 75.0)
    assert (ins[("current", "returning")].customers, ins[("current", "returning")].revenue_per_customer) == (1, D("100.00"))
    assert ins[("current", "returning")].share == 25.0
    customers = C.customer_periods(g1_orders, g1_periods)
    life = {r.bucket: (r.customers, r.share) for r in C.lifetime_segments(customers).where("role = 'current'").collect()}
    assert life["new_customers"] == (1, 25.0) and life["returning_2"] == (3, 75.0)
    assert len(life) == 11 and sum(c for c, _ in life.values()) == 4
    period = {r.bucket: (r.customers, r.share) for r in C.period_segments(customers).where("role = 'current'").collect()}
    assert period["new_customers"] == (3, 75.0) and period["returning_2"] == (1, 25.0)


def test_g1_payments(g1_orders, g1_periods, gateways):
    mix = M.payment_mix(M.payment_counts(g1_orders, g1_periods), gateways)
    shares = M.payment_share(mix, C.order_count(g1_orders, g1_periods)).where("role = 'current'").collect()
    got = {r.title: (r.orders, r.share) for r in shares}
    assert got == {"Credit / Debit Card (All Types)": (2, 33.3), "PayPal": (2, 33.3)}


def test_g1_comparison_rows(g1_orders, g1_periods):
    summary = C.period_summary(g1_orders, g1_periods)
    km = {r.metric: (r.current, r.comparison, r.change) for r in X.compare_key_metrics(C.key_metrics(summary)).collect()}
    assert km == {
        "total_orders": (6, 2, 200.0),
        "unique_customers": (4, 2, 100.0),
        "new_customers": (3, 2, 50.0),
        "returning_customers": (1, 0, 100.0),
    }
    rev = {r.metric: (r.current, r.comparison, r.change) for r in X.compare_revenue(summary).collect()}
    assert rev["net_revenue"] == (D("204.00"), D("70.00"), 191.4)
    assert rev["tax"] == (D("30.20"), D("15.40"), None)
    assert rev["new_revenue"] == (D("104.00"), D("70.00"), 48.6)
    assert rev["returning_revenue"] == (D("100.00"), D("0.00"), 100.0)


def test_empty_period_reads_zeros(spark, g1_orders):
    periods = report_periods("none", "2030-01-01", "2030-01-31", None)
    summary = C.period_summary(g1_orders, periods)
    row = C.key_metrics(summary).first()
    assert (row.total_orders, row.unique_customers, row.new_customers, row.returning_customers) == (0, 0, 0, 0)
    ins = {r.segment: r.share for r in C.customer_insights(summary).collect()}
    assert ins == {"new": 0.0, "returning": 100.0}
    assert C.lifetime_segments(C.customer_periods(g1_orders, periods)).count() == 0


@pytest.fixture(scope="module")
def g2_lines(spark):
    rows = [
        (1, 1, "Tea", 100, 2, D("50.00")),
        (2, 2, "Mug", 300, 1, D("20.00")),
        (3, 3, "Tea", 100, 3, D("60.01")),
        (4, 4, "Tea", 100, 1, D("20.01")),
        (5, 4, "Pot A", 200, 1, D("24.00")),
        (6, 5, "Pot B", 200, 2, D("30.00")),
        (7, 6, "Tea", 100, None, D("10.00")),
        (8, 7, "Tea", 100, 9, D("90.00")),
    ]
    return spark.createDataFrame(rows, "item_id long, order_id long, item_name string, product_id long, qty long, line_total decimal(18,2)")


@pytest.fixture(scope="module")
def g2_products(spark):
    return spark.createDataFrame([(100, "Green Tea", "publish"), (300, "Mug", "publish")], "product_id long, name string, status string")


@pytest.mark.parametrize(
    "preset, as_of, expected",
    [
        ("week_to_date", "2024-04-14", ("2024-04-08", "2024-04-14")),
        ("last_week", "2024-04-14", ("2024-04-01", "2024-04-07")),
        ("last_month", "2024-03-31", ("2024-02-01", "2024-02-29")),
        ("last_quarter", "2024-02-10", ("2023-10-01", "2023-12-31")),
        ("custom", "2024-04-10", ("2024-04-01", "2024-04-10")),
    ],
)
def test_g3_presets(preset, as_of, expected):
    first, last = preset_range(preset, as_of, custom_start="2024-04-01" if preset == "custom" else None)
    assert (first.isoformat(), last.isoformat()) == expected


def test_g3_comparisons():
    d = dt.date.fromisoformat
    assert comparison_range(d("2024-04-10"), d("2024-04-10"), "previous_period") == (d("2024-04-08"), d("2024-04-09"))
    assert comparison_range(d("2024-02-01"), d("2024-02-29"), "previous_year") == (d("2023-02-01"), d("2023-03-01"))
    assert comparison_range(d("2024-03-01"), d("2024-03-31"), "previous_period") == (d("2024-01-29"), d("2024-02-29"))
    assert comparison_range(d("2024-03-01"), d("2024-03-31"), "nonsense") is None


COUPON_SCHEMA = (
    "coupon_id long, code string, status string, created_at timestamp_ntz, discount_type string, amount decimal(18,2), "
    "individual_use boolean, usage_limit int, usage_limit_per_user int, usage_count int, expires_at timestamp, "
    "allowed_emails array<string>, referrer_user_id long"
)
USER_SCHEMA = "user_id long, login string, email string, referral_code string, birthdate string, earned_codes array<string>"


def _coupon(i, code, referrer=None, status="publish", emails=(), expires=None, limit=0, count=0, kind="fixed_cart", amount="10.00"):
    return (i, code, status, ts("2024-01-01 00:00:00"), kind, D(amount), True, limit, 0, count, expires, list(emails), referrer)


def test_g4_referral_attribution(spark):
    users = spark.createDataFrame(
        [(1, "ann", "ann@example.com", "ANNREF01", None, []), (2, "bob", "bob@example.com", "BOBREF02", None, []), (3, "cy", "cy@example.com", None, None, [])],
        USER_SCHEMA,
    )
    coupons = spark.createDataFrame(
        [_coupon(11, "annref01", 1), _coupon(12, "bobref02", 2), _coupon(13, "ghost003", 99), _coupon(14, "promo10")], COUPON_SCHEMA
    )
    orders = spark.createDataFrame(
        [
            (101, ts("2024-03-01 10:00:00"), "wc-completed", "x", 2, "", D("1"), D("0"), D("0"), D("0"), False),
            (102, ts("2024-03-01 10:00:00"), "wc-completed", "x", 1, "", D("1"), D("0"), D("0"), D("0"), False),
            (103, ts("2024-03-01 10:00:00"), "wc-completed", "x", 1, "", D("1"), D("0"), D("0"), D("0"), False),
            (104, ts("2024-03-01 10:00:00"), "wc-completed", "x", 0, "", D("1"), D("0"), D("0"), D("0"), False),
            (105, ts("2024-03-01 10:00:00"), "wc-completed", "x", 3, "", D("1"), D("0"), D("0"), D("0"), False),
            (106, ts("2024-03-01 10:00:00"), "wc-completed", "x", 3, "", D("1"), D("0"), D("0"), D("0"), True),
            (107, ts("2024-03-01 10:00:00"), "wc-completed", "x", 3, "", D("1"), D("0"), D("0"), D("0"), False),
        ],
        ORDER_SCHEMA,
    )
    applied = [(101, "annref01"), (102, "annref01"), (103, "promo10"), (103, "ANNREF01"), (103, "bobref02"), (104, "annref01"), (104, "bobref02"), (105, "ghost003"), (106, "annref01")]
    order_coupons = spark.createDataFrame(
        [(o, 0, c, i) for i, (o, c) in enumerate(applied)], "order_id long, pos int, code string, item_id long"
    )
    when = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(1, o, "completed", when, when) for o in (101, 101, 102, 103, 104, 105, 106, 107)],
        "event_id long, order_id long, status string, ts timestamp, received_at timestamp",
    )
    attributed = R.attribute_referrals(R.trigger_orders(log, orders), order_coupons, coupons, users)
    got = {r.order_id: (r.referrer_id, r.code) for r in attributed.collect()}
    assert got == {101: (1, "annref01"), 103: (2, "bobref02"), 104: (1, "annref01")}
    rewards = R.issue_rewards(attributed, R.taken_code_keys(coupons, users), 10, when, "k").collect()
    assert len(rewards) == 3 and all(r.code.startswith("GIFT-") and len(r.code) == 11 for r in rewards)
    assert all(r.expires_at == dt.datetime(2024, 4, 30) for r in rewards)
    notes = {r.order_id: r.note for r in R.mark_rewarded_orders(R.issue_rewards(attributed, R.taken_code_keys(coupons, users), 10, when, "k"), attributed, 10).collect()}
    assert notes[103].startswith("Referral Reward (GIFT-") and notes[103].endswith(") of amount 10 sent to: bob")


@pytest.mark.parametrize(
    "now, used, expected",
    [
        ("2024-04-30 00:00:00", 0, "AVAILABLE"),
        ("2024-04-30 00:00:01", 0, "EXPIRED"),
        ("2030-01-01 00:00:00", 1, "USED"),
    ],
)
def test_g4_statement_status(spark, now, used, expected):
    expiry = dt.datetime(2024, 4, 30, tzinfo=dt.timezone.utc)
    coupons = spark.createDataFrame([_coupon(1, "GIFT-ABC123", expires=expiry, count=used)], COUPON_SCHEMA)
    users = spark.createDataFrame([(1, "ann", "ann@example.com", None, None, ["gift-abc123", "GIFT-GONE00"])], USER_SCHEMA)
    moment = dt.datetime.fromisoformat(now).replace(tzinfo=dt.timezone.utc)
    rows = R.reward_statement(users, coupons, moment).collect()
    assert [(r.position, r.code, r.status, r.expiry_text) for r in rows] == [(1, "gift-abc123", expected, "30 Apr 2024")]


def test_g5_wallet(spark):
    utc = dt.timezone.utc
    ann = ["ann@example.com"]
    coupons = spark.createDataFrame(
        [
            _coupon(1, "EXP-TODAY", emails=ann, expires=dt.datetime(2024, 4, 10, tzinfo=utc)),
            _coupon(2, "EXP-YESTERDAY", emails=ann, expires=dt.datetime(2024, 4, 9, 23, 59, 59, tzinfo=utc)),
            _coupon(3, "USED-UP", emails=ann, limit=1, count=1),
            _coupon(4, "NO-LIMIT", emails=["ANN@example.com"], limit=0, count=5, kind="percent", amount="12.50"),
            _coupon(5, "DRAFT", emails=ann, status="draft"),
            _coupon(6, "JOANN", emails=["joann@example.com"]),
            _coupon(7, "DOMAIN", emails=["*@example.com"]),
        ],
        COUPON_SCHEMA,
    )
    users = spark.createDataFrame([(1, "ann", "Ann@Example.com", None, None, [])], USER_SCHEMA)
    got = {r.code: r for r in W.coupon_wallet(users, coupons, dt.date(2024, 4, 10)).collect()}
    assert set(got) == {"EXP-TODAY", "USED-UP", "NO-LIMIT"}
    assert got["USED-UP"].fully_used and not got["NO-LIMIT"].fully_used
    assert got["NO-LIMIT"].discount_text == "12.5%" and got["EXP-TODAY"].discount_text == "10.00"
    assert got["EXP-TODAY"].expires_text == "10/04/2024" and got["NO-LIMIT"].expires_text is None


def test_g5_sync_and_prompts(spark):
    users = spark.createDataFrame(
        [(1, "ann", "ann@example.com", None, "1990-01-01", []), (2, "bob", "bob@example.com", None, None, []), (3, "cy", "cy@example.com", None, None, [])],
        USER_SCHEMA,
    )
    profiles = spark.createDataFrame(
        [(1, 0, "p-ann", "ANN@example.com", "1990-01-01"), (1, 1, "p-bob", "bob@example.com", ""), (2, 0, "p-ann-2", "ann@example.com", "")],
        "page_id long, pos int, profile_id string, email string, birthday string",
    )
    matches = W.match_crm_profiles(users, profiles)
    assert {(r.user_id, r.profile_id) for r in matches.collect()} == {(1, "p-ann"), (2, "p-bob")}
    coupons = spark.createDataFrame([_coupon(9, "SHARED", emails=["bob@example.com"])], COUPON_SCHEMA)
    codes = spark.createDataFrame([(1, "p-ann", "shared"), (2, "p-ann", ""), (3, "p-bob", "NOT-IN-SHOP")], "page_id long, profile_id string, unique_code string")
    changed = W.sync_coupon_emails(matches, codes, coupons).collect()
    assert [(r.coupon_id, r.new_emails) for r in changed] == [(9, ["bob@example.com", "ann@example.com"])]
    synced = coupons.withColumn("allowed_emails", F.array(F.lit("bob@example.com"), F.lit("ann@example.com")))
    assert W.sync_coupon_emails(matches, codes, synced).count() == 0
    many = [f"user{i}@example.com" for i in range(5000)]
    popular = spark.createDataFrame([_coupon(9, "SHARED", emails=many)], COUPON_SCHEMA)
    assert W.sync_coupon_emails(matches, codes, popular).first().new_emails == [*many, "ann@example.com"]
    with_codes = spark.createDataFrame([("p-bob",)], "profile_id string")
    prompts = {r.user_id: r.current_birthday for r in W.birthday_prompts(matches, with_codes).collect()}
    assert prompts == {1: "1990-01-01"}


def test_period_names():
    from shoplens.operators.periods import preset_report_periods

    cur, comp = preset_report_periods("last_month", "2024-04-10", "previous_year")
    assert (cur.name, comp.name) == ("Last Month", "Previous Year")
    assert (comp.start.isoformat(), comp.last_day.isoformat()) == ("2023-03-01", "2023-03-31")
    custom = report_periods("c", "2024-10-01", "2024-12-31", "custom", custom_start="2024-01-01", custom_end="2024-01-31")
    assert custom[0].name == "Custom (Oct 01, 2024 - Dec 31, 2024)"
    assert custom[1].name == "Custom (Jan 01, 2024 - Jan 31, 2024)"


def test_coupon_snapshot_has_one_row_per_code(spark):
    schema = "coupon_id long, code string, status string, amount decimal(18,2), allowed_emails array<string>"
    old = spark.createDataFrame([(3, "SPRING", "publish", D("5"), []), (2, "spring", "draft", D("7"), ["a@b.c"]), (4, "fall", "publish", D("1"), [])], schema)
    new = spark.createDataFrame([(9, "Fall", "publish", D("2"), []), (8, "FALL", "publish", D("3"), [])], schema)
    merged = upsert_coupon_snapshot(old, new)
    assert {(r.code, r.amount) for r in merged.collect()} == {("spring", D("7.00")), ("FALL", D("3.00"))}
    assert sorted(upsert_coupon_snapshot(merged, new).collect()) == sorted(merged.collect())


def test_order_pivot_reads_only_the_needed_attributes(spark, sf_dir):
    plan = load_qualifying(spark, sf_dir, [])._jdf.queryExecution().executedPlan().toString()
    assert "_billing_email" in plan and "_order_total" not in plan
