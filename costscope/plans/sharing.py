"""Exports of usage and activity in which a keyed hash stands for each person."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import normalize_identity
from costscope.plans.storage import read_columns, write_partitions
from costscope.plans.tables import PRICED_USAGE_COLUMNS, priced_usage
from costscope.sources.readers import ACTIVITY_COLUMNS

HASH_BLOCK = 64


def user_key(identity: str | Column, secret: str) -> Column:
    """The HMAC-SHA-256 of an identity without outer white space and in lower case; NULL for NULL.

    Equal people have equal keys in every table and run with the same secret. Without the secret, trying known
    names tells nothing. Spark's plans and event logs hold values made from the secret, so keep them private too.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, normalize_identity(identity).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def shareable_usage_export(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, target: str, secret: str, product: str = "ASSISTANT"
) -> DataFrame:
    """Write ``usage`` and ``activity`` under ``target`` with ``user_key`` for each person; return the usage.

    Usage is every priced row of the product. Activity leaves out the user agent, which can single out a person.
    """
    columns = ["user_key" if c == "run_as" else c for c in PRICED_USAGE_COLUMNS]
    shared = priced_usage(usage, prices, product).withColumn("user_key", user_key("run_as", secret)).select(*columns)
    write_partitions(shared, f"{target}/usage", ["usage_date"])
    kept = ["user_key" if c == "initiated_by" else c for c in ACTIVITY_COLUMNS if c != "user_agent"]
    write_partitions(activity.withColumn("user_key", user_key("initiated_by", secret)).select(*kept), f"{target}/activity", ["event_date"])
    return read_columns(usage.sparkSession, f"{target}/usage", columns)
