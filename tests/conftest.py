"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shoplens.session import build_session

RAW_TABLES = (
    "shop_posts",
    "shop_postmeta",
    "order_line_items",
    "order_line_meta",
    "site_users",
    "site_usermeta",
    "crm_profile_pages",
    "crm_coupon_pages",
    "order_status_log",
    "account_visits",
    "birthday_forms",
    "payment_gateways",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="shoplens-tests")
    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    session.conf.set("spark.shoplens.output.dir", scratch + "/outputs")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()
