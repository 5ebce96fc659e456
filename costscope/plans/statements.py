"""Monthly cost statements that close once, with later records as adjustments in a later statement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import money12
from costscope.operators.pricing import price_usage
from costscope.plans.storage import path_exists, write_partitions
from costscope.scope import for_product
from costscope.session import shared_dir
from costscope.sources.schemas import PRICE_KEYS

STATEMENT_SCHEMA = """statement_month date, account_id string, usage_month date, currency_code string, is_adjustment boolean,
    billing_records bigint, usage_quantity decimal(38,6), list_cost decimal(38,12)"""


def last_open_month(day: Column, close_day: int) -> Column:
    """The earliest month whose statement is still open on ``day``; it closes after ``close_day`` of the next month."""
    month = F.trunc(day, "month")
    return F.when(F.day(day) <= close_day, F.add_months(month, -1)).otherwise(month)


def statements(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", close_day: int = 5) -> DataFrame:
    """Cost per statement, account, month of usage and currency.

    A record is in the statement of its own month or, if it was ingested after that closed, in the first one
    still open. A record id delivered again counts once, at its first ingestion.
    """
    rows = for_product(usage, product)
    # A struct is shuffled whole, so it holds only what prices and totals need.
    needed = ["ingestion_date", *PRICE_KEYS, "usage_start_time", "usage_date", "usage_quantity"]
    first = rows.groupBy("record_id").agg(F.min(F.struct(*needed)).alias("first")).select("first.*")
    month = F.trunc("usage_date", "month")
    statement = F.greatest(month, last_open_month(F.col("ingestion_date"), close_day))
    return (
        price_usage(first, prices, how="left")
        .groupBy(statement.alias("statement_month"), "account_id", month.alias("usage_month"), "currency_code")
        .agg(
            F.count("*").alias("billing_records"),
            F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
            money12(F.sum("list_cost")).alias("list_cost"),
        )
        .select(
            "statement_month", "account_id", "usage_month", "currency_code", (F.col("usage_month") < F.col("statement_month")).alias("is_adjustment"),
            "billing_records", "usage_quantity", "list_cost",
        )
    )


def monthly_statement_close(
    usage: DataFrame, prices: DataFrame, target: str, as_of: dt.date, product: str = "ASSISTANT", close_day: int = 5
) -> DataFrame:
    """Write every statement that has closed by ``as_of`` and is not in ``target`` yet; return all statements.

    ``as_of`` is the last ingestion date that has fully arrived. A closed statement is written once and read from
    then on, so new records, prices or runs never change it. Statements still open are computed anew each time.
    A run that was stopped is repeated; it writes the months that are missing.
    """
    spark = usage.sparkSession
    shared_dir(spark)
    ledger = f"{target}/closed"
    closed = lambda: spark.read.schema(STATEMENT_SCHEMA).parquet(ledger)
    current = statements(usage, prices, product, close_day)
    if path_exists(spark, ledger):
        done = [r[0] for r in closed().select("statement_month").distinct().collect()]
        current = current.where(~F.col("statement_month").isin(done)) if done else current
    # Closed statements are written and open ones returned, so the few total rows are kept instead of pricing usage twice.
    current = current.withColumn("closes", F.date_add(F.add_months("statement_month", 1), close_day - 1)).checkpoint()
    due = F.col("closes") < F.lit(as_of)
    write_partitions(current.where(due).drop("closes"), ledger, ["statement_month"])
    return closed().select(*current.drop("closes").columns).unionByName(current.where(~due).drop("closes"))
