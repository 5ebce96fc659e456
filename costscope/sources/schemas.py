"""Declared schemas of the three inputs.

Reading with a declared schema keeps the plan independent of file footers and lets
Spark prune nested columns down to the struct leaves a report uses.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUANTITY = DecimalType(18, 6)
PRICE = DecimalType(18, 6)


def _s(name: str, dtype: DataType = StringType()) -> StructField:
    return StructField(name, dtype, True)


IDENTITY_METADATA = StructType(
    [_s("run_as"), _s("created_by"), _s("owned_by"), _s("run_by")]
)
USAGE_METADATA = StructType(
    [
        StructField(
            "assistant",
            StructType([_s("surface"), _s("channel"), _s("agent_id")]),
            True,
        ),
        _s("job_id"),
    ]
)
PRODUCT_FEATURES = StructType(
    [StructField("assistant", StructType([_s("offering_type")]), True)]
)

USAGE_SCHEMA = StructType(
    [
        _s("record_id"),
        _s("account_id"),
        _s("workspace_id"),
        _s("sku_name"),
        _s("cloud"),
        _s("usage_start_time", TimestampType()),
        _s("usage_end_time", TimestampType()),
        _s("usage_date", DateType()),
        _s("ingestion_date", DateType()),
        _s("usage_unit"),
        _s("usage_quantity", QUANTITY),
        _s("usage_type"),
        _s("record_type"),
        _s("billing_origin_product"),
        StructField("identity_metadata", IDENTITY_METADATA, True),
        StructField("usage_metadata", USAGE_METADATA, True),
        StructField("product_features", PRODUCT_FEATURES, True),
    ]
)

PRICING = StructType(
    [
        _s("default", PRICE),
        StructField("effective_list", StructType([_s("default", PRICE)]), True),
    ]
)

PRICES_SCHEMA = StructType(
    [
        _s("account_id"),
        _s("cloud"),
        _s("sku_name"),
        _s("usage_unit"),
        _s("currency_code"),
        _s("price_start_time", TimestampType()),
        _s("price_end_time", TimestampType()),
        StructField("pricing", PRICING, True),
    ]
)

ACTIVITY_SCHEMA = StructType(
    [
        _s("event_id"),
        _s("account_id"),
        _s("workspace_id"),
        _s("event_time", TimestampType()),
        _s("event_date", DateType()),
        _s("initiated_by"),
        _s("user_agent"),
    ]
)

# Fields a usage row may not lack (the source guarantees them non-NULL).
USAGE_REQUIRED = [
    "record_id",
    "account_id",
    "workspace_id",
    "sku_name",
    "cloud",
    "usage_start_time",
    "usage_end_time",
    "usage_date",
    "ingestion_date",
    "usage_unit",
    "usage_quantity",
    "record_type",
    "billing_origin_product",
]

# The three record types of the billing source, in their stored (upper) case.
RECORD_TYPES = ["ORIGINAL", "RETRACTION", "RESTATEMENT"]

# Price key: a list price applies to one account, cloud, SKU and unit.
PRICE_KEYS = ["account_id", "cloud", "sku_name", "usage_unit"]
