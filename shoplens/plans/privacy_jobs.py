"""The privacy job: erase what identifies customers who have been inactive for long."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import erasure as E
from shoplens.session import materialize, output_root
from shoplens.sinks.manifests import publish_manifest
from shoplens.sinks.snapshots import write_version
from shoplens.sources.raw import RawTables

DEFAULT_CUTOFF = dt.datetime(2023, 1, 1)
MANIFESTS = "erased_shop_tables"


def run_erase_inactive_customers(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Write the shop's tables anew without personal data of customers inactive since ``cutoff``; return the rows changed per field.

    The new versions of ``shop_postmeta``, ``site_users`` and ``site_usermeta`` are published together, by a
    manifest in the folder ``erased_shop_tables`` of the output folder. The export itself stays as it is.
    """
    raw, secret = RawTables(spark, data_dir), secrets.token_hex(32)
    emails = materialize(E.inactive_emails(raw.shop_posts, raw.shop_postmeta, raw.site_users, raw.account_visits, cutoff))
    users = materialize(E.erased_users(raw.site_users, emails, secret))
    gone = E.gone_users(raw.site_users, emails)
    usermeta = materialize(E.erased_user_attributes(raw.site_usermeta, gone, emails, secret))
    postmeta = materialize(E.erased_post_attributes(raw.shop_postmeta, emails, secret))

    versions = {
        "shop_postmeta": E.with_replaced_rows(raw.shop_postmeta, postmeta, (E.EMAIL_ATTRIBUTE, E.LIST_ATTRIBUTE)),
        "site_users": users.select(*raw.site_users.columns),
        "site_usermeta": E.with_replaced_rows(raw.site_usermeta, usermeta, E.USER_ATTRIBUTES),
    }
    folders = {name: write_version(table, name) for name, table in versions.items()}
    publish_manifest(spark, f"{output_root(spark)}/{MANIFESTS}", folders)

    new = F.col("meta_value") != F.col("was")
    of_post = {key: (F.col("meta_key") == key) & new for key in (E.EMAIL_ATTRIBUTE, E.LIST_ATTRIBUTE)}
    of_user = {key: (F.col("meta_key") == key) & new for key in E.USER_ATTRIBUTES}
    fields = {field: F.col(field) != F.col(f"was_{field}") for field in E.USER_FIELDS}
    counts = E.changed_rows("shop_postmeta", postmeta, of_post).union(E.changed_rows("site_users", users, fields))
    return counts.union(E.changed_rows("site_usermeta", usermeta, of_user))
