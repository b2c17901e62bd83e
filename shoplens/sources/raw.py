"""Declared schemas of the raw shop tables and a reader that applies them.

Reading with a declared schema keeps the job independent of file-footer
inference and fails early when an export changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_posts": _schema(
        ("ID", LongType()),
        ("post_type", StringType()),
        ("post_status", StringType()),
        ("post_date", TimestampNTZType()),
        ("post_title", StringType()),
    ),
    "shop_postmeta": _schema(
        ("meta_id", LongType()),
        ("post_id", LongType()),
        ("meta_key", StringType()),
        ("meta_value", StringType()),
    ),
    "order_line_items": _schema(
        ("order_item_id", LongType()),
        ("order_item_name", StringType()),
        ("order_item_type", StringType()),
        ("order_id", LongType()),
    ),
    "order_line_meta": _schema(
        ("meta_id", LongType()),
        ("order_item_id", LongType()),
        ("meta_key", StringType()),
        ("meta_value", StringType()),
    ),
    "site_users": _schema(
        ("ID", LongType()),
        ("user_login", StringType()),
        ("user_email", StringType()),
        ("user_registered", TimestampNTZType()),
        ("display_name", StringType()),
    ),
    "site_usermeta": _schema(
        ("umeta_id", LongType()),
        ("user_id", LongType()),
        ("meta_key", StringType()),
        ("meta_value", StringType()),
    ),
    "crm_profile_pages": _schema(
        ("page_id", LongType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "crm_coupon_pages": _schema(
        ("page_id", LongType()),
        ("profile_id", StringType()),
        ("http_status", IntegerType()),
        ("fetched_at", TimestampType()),
        ("body", StringType()),
    ),
    "order_status_log": _schema(
        ("event_id", LongType()),
        ("order_id", LongType()),
        ("status", StringType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
    ),
    "account_visits": _schema(
        ("visit_id", LongType()),
        ("user_id", LongType()),
        ("ts", TimestampType()),
        ("path", StringType()),
        ("profile_lookup_failed", BooleanType()),
    ),
    "birthday_forms": _schema(
        ("submission_id", LongType()),
        ("user_id", LongType()),
        ("ts", TimestampType()),
        ("birthday", StringType()),
    ),
    "payment_gateways": _schema(
        ("gateway_id", StringType()),
        ("title", StringType()),
        ("enabled", BooleanType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Path of one raw table inside an export folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


class RawTables:
    """Lazy accessor for the raw tables of one shop export folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)


def read_raw_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str],
    table: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one raw table straight from the shop database, cast to its declared schema.

    With ``partition_column`` (a numeric id such as ``meta_id``) and bounds,
    Spark splits the read into ``num_partitions`` range queries so a large
    attribute table is pulled in parallel instead of through one connection.
    ``table`` is the database table name when it differs (site prefixes).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    df = reader.load()
    schema = RAW_SCHEMAS[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
