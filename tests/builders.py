"""Small hand-built tables with the declared schemas, written as a data folder.

The rows are made up for the tests: ids, users and prices are invented.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import SparkSession

from costscope.sources.schemas import ACTIVITY_SCHEMA, PRICES_SCHEMA, USAGE_SCHEMA


def usage_row(
    record_id: str,
    start: dt.datetime,
    quantity: str = "1.000000",
    workspace_id: str = "1000000000000001",
    sku_name: str = "SKU_A",
    run_as: str | None = "ana@example.com",
    ingestion_date: dt.date | None = None,
    record_type: str = "ORIGINAL",
    product: str = "ASSISTANT",
    surface: str | None = "CHAT",
    channel: str | None = "WEB",
    agent_id: str | None = None,
    account_id: str = "acct-1",
    cloud: str = "AWS",
    usage_unit: str = "TOKEN_1K",
):
    return (
        record_id,
        account_id,
        workspace_id,
        sku_name,
        cloud,
        start,
        start + dt.timedelta(hours=1),
        start.date(),
        ingestion_date or start.date(),
        usage_unit,
        Decimal(quantity),
        "TOKEN_USAGE",
        record_type,
        product,
        (run_as, run_as, run_as, run_as),
        ((surface, channel, agent_id), None),
        (("ON_DEMAND",),),
    )


def price_row(
    sku_name: str,
    start: dt.datetime,
    end: dt.datetime | None,
    price: str | None,
    currency: str = "USD",
    account_id: str = "acct-1",
    cloud: str = "AWS",
    usage_unit: str = "TOKEN_1K",
):
    unit = None if price is None else Decimal(price)
    return (account_id, cloud, sku_name, usage_unit, currency, start, end, (unit, (unit,)))


def event_row(event_id: str, at: dt.datetime, user: str | None = "ana@example.com",
              workspace_id: str = "1000000000000001", user_agent: str | None = "client/1.0",
              account_id: str = "acct-1"):
    return (event_id, account_id, workspace_id, at, at.date(), user, user_agent)


def write_table(spark: SparkSession, folder: str, name: str, rows, schema, append: bool = False) -> None:
    """Write ``rows`` as one Parquet file into ``folder/name.parquet`` (a folder of files)."""
    path = os.path.join(folder, f"{name}.parquet")
    df = spark.createDataFrame(rows, schema).coalesce(1)
    df.write.mode("append" if append else "overwrite").parquet(path)


def write_usage(spark, folder, rows, append=False):
    write_table(spark, folder, "billing_usage", rows, USAGE_SCHEMA, append)


def write_prices(spark, folder, rows):
    write_table(spark, folder, "list_prices", rows, PRICES_SCHEMA)


def write_events(spark, folder, rows, append=False):
    write_table(spark, folder, "assistant_events", rows, ACTIVITY_SCHEMA, append)


def arrive_in_order(folder: str, name: str) -> None:
    """Give the data files of a table strictly increasing modification times, in write order.

    A file stream takes files in modification-time order, so the files become
    successive arrivals.
    """
    path = os.path.join(folder, f"{name}.parquet")
    files = sorted(
        (os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")),
        key=os.path.getmtime,
    )
    base = time.time() - len(files) * 10
    for i, f in enumerate(files):
        os.utime(f, (base + i * 10, base + i * 10))
