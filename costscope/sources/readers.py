"""Scans of the three inputs, schema checks, and flattening of nested fields.

Flattening happens once, at the source, so every operator downstream works on
plain columns. ``col('a.b.c')`` yields NULL when any struct on the path is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from costscope.sources.schemas import ACTIVITY_SCHEMA, PRICES_SCHEMA, USAGE_SCHEMA


class SchemaMismatch(ValueError):
    """The input lacks a declared field or carries it with another type."""


def _type_problems(actual: DataType, expected: DataType, path: str) -> list[str]:
    if isinstance(expected, StructType):
        if not isinstance(actual, StructType):
            return [f"{path}: expected struct, found {actual.simpleString()}"]
        found = {f.name: f.dataType for f in actual.fields}
        out: list[str] = []
        for f in expected.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name not in found:
                out.append(f"{sub}: missing")
            else:
                out.extend(_type_problems(found[f.name], f.dataType, sub))
        return out
    if actual != expected:
        return [f"{path}: expected {expected.simpleString()}, found {actual.simpleString()}"]
    return []


def check_schema(df: DataFrame, expected: StructType) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every declared field with its type.

    Extra fields are allowed. The check reads only the schema, so it runs before
    any data is written.
    """
    problems = _type_problems(df.schema, expected, "")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def _read(spark: SparkSession, path: str, schema: StructType, verify: bool) -> DataFrame:
    if verify:
        check_schema(spark.read.parquet(path), schema)
    return spark.read.schema(schema).parquet(path)


def read_usage(spark: SparkSession, path: str, verify: bool = False) -> DataFrame:
    """Billing records with their declared nested schema."""
    return _read(spark, path, USAGE_SCHEMA, verify)


def read_prices(spark: SparkSession, path: str, verify: bool = False) -> DataFrame:
    """List-price history with its declared schema."""
    return _read(spark, path, PRICES_SCHEMA, verify)


def read_activity(spark: SparkSession, path: str, verify: bool = False) -> DataFrame:
    """The assistant's interaction log with its declared schema."""
    return _read(spark, path, ACTIVITY_SCHEMA, verify)


# Flat usage columns, in output order.
USAGE_FLAT_COLUMNS = [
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
    "usage_type",
    "record_type",
    "billing_origin_product",
    "run_as",
    "created_by",
    "owned_by",
    "run_by",
    "surface",
    "channel",
    "agent_id",
    "offering_type",
]


def flatten_usage(raw: DataFrame) -> DataFrame:
    """Lift the eight nested attribution fields of a usage scan to top-level columns."""
    return raw.select(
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
        "usage_type",
        "record_type",
        "billing_origin_product",
        F.col("identity_metadata.run_as").alias("run_as"),
        F.col("identity_metadata.created_by").alias("created_by"),
        F.col("identity_metadata.owned_by").alias("owned_by"),
        F.col("identity_metadata.run_by").alias("run_by"),
        F.col("usage_metadata.assistant.surface").alias("surface"),
        F.col("usage_metadata.assistant.channel").alias("channel"),
        F.col("usage_metadata.assistant.agent_id").alias("agent_id"),
        F.col("product_features.assistant.offering_type").alias("offering_type"),
    )


PRICE_FLAT_COLUMNS = [
    "account_id",
    "cloud",
    "sku_name",
    "usage_unit",
    "currency_code",
    "price_start_time",
    "price_end_time",
    "unit_price",
    "default_price",
]


def flatten_prices(raw: DataFrame) -> DataFrame:
    """One row per price row with ``unit_price`` = the effective list price."""
    return raw.select(
        "account_id",
        "cloud",
        "sku_name",
        "usage_unit",
        "currency_code",
        "price_start_time",
        "price_end_time",
        F.col("pricing.effective_list.default").alias("unit_price"),
        F.col("pricing.default").alias("default_price"),
    )


ACTIVITY_COLUMNS = [
    "event_id",
    "account_id",
    "workspace_id",
    "event_time",
    "event_date",
    "initiated_by",
    "user_agent",
]


def select_activity(raw: DataFrame) -> DataFrame:
    """The event log's columns; it has no nesting."""
    return raw.select(*ACTIVITY_COLUMNS)


def load_inputs(spark: SparkSession, usage_path: str, prices_path: str, activity_path: str | None = None):
    """Flattened usage, flattened prices and (optionally) the event log."""
    usage = flatten_usage(read_usage(spark, usage_path))
    prices = flatten_prices(read_prices(spark, prices_path))
    activity = select_activity(read_activity(spark, activity_path)) if activity_path else None
    return usage, prices, activity
