"""CRM export pages: raw JSON response bodies flattened to profile and coupon-code rows.

Bodies are validated with ``try_parse_json`` (truncated pages give NULL, not an
error) and parsed with a declared schema; invalid pages are kept aside with
their ids so a load can report or re-fetch them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

PROFILE_PAGE_SCHEMA = StructType(
    [
        StructField(
            "data",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType()),
                        StructField("id", StringType()),
                        StructField(
                            "attributes",
                            StructType(
                                [
                                    StructField("email", StringType()),
                                    StructField("properties", MapType(StringType(), StringType())),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)

COUPON_PAGE_SCHEMA = StructType(
    [
        StructField(
            "data",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType()),
                        StructField("id", StringType()),
                        StructField(
                            "attributes",
                            StructType([StructField("unique_code", StringType()), StructField("status", StringType())]),
                        ),
                    ]
                )
            ),
        )
    ]
)

BIRTHDAY_PROPERTY = "Compleanno"


def _valid_json(body: F.Column) -> F.Column:
    return F.try_parse_json(body).isNotNull()


def invalid_profile_pages(pages: DataFrame) -> DataFrame:
    """Profile pages whose body is not valid JSON (the quarantine)."""
    return pages.where(~F.coalesce(_valid_json(F.col("body")), F.lit(False))).select("page_id", "fetched_at", "body")


def load_crm_profiles(pages: DataFrame) -> DataFrame:
    """One row per profile element of every valid page, with its position in the page."""
    valid = pages.where(_valid_json(F.col("body")))
    parsed = valid.select("page_id", F.from_json("body", PROFILE_PAGE_SCHEMA).alias("doc"))
    elements = parsed.select("page_id", F.posexplode("doc.data").alias("pos", "p"))
    return elements.where(F.col("p.id").isNotNull()).select(
        "page_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.id").alias("profile_id"),
        F.col("p.attributes.email").alias("email"),
        F.coalesce(F.col("p.attributes.properties").getItem(BIRTHDAY_PROPERTY), F.lit("")).alias("birthday"),
    )


def failed_coupon_responses(responses: DataFrame) -> DataFrame:
    """Coupon responses that count as failed requests: non-200 or invalid JSON."""
    ok = (F.col("http_status") == 200) & F.coalesce(_valid_json(F.col("body")), F.lit(False))
    return responses.where(~ok).select("page_id", "profile_id", "http_status")


def load_crm_coupon_codes(responses: DataFrame) -> DataFrame:
    """One row per (response, code element); a response without codes gives one NULL-code row."""
    ok = responses.where((F.col("http_status") == 200) & _valid_json(F.col("body")))
    parsed = ok.select("page_id", "profile_id", F.from_json("body", COUPON_PAGE_SCHEMA).alias("doc"))
    return parsed.select("page_id", "profile_id", F.explode_outer("doc.data").alias("c")).select(
        "page_id", "profile_id", F.col("c.attributes.unique_code").alias("unique_code")
    )


def profiles_with_coupon_rows(responses: DataFrame) -> DataFrame:
    """Profiles with at least one successful, valid response holding a non-empty data list."""
    ok = responses.where((F.col("http_status") == 200) & _valid_json(F.col("body")))
    parsed = ok.select("profile_id", F.from_json("body", COUPON_PAGE_SCHEMA).alias("doc"))
    return parsed.where(F.coalesce(F.size("doc.data"), F.lit(-1)) > 0).select("profile_id").distinct()
