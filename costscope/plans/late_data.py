"""Late-arriving billing records: what a report knew at a cutoff, and how much changed after.

Billing records land after their usage date (``ingestion_date >= usage_date``),
sometimes weeks later. These views use ``ingestion_date`` to replay what was known
and to size restatement windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import money12, ratio
from costscope.operators.pricing import price_usage
from costscope.scope import for_product


def cost_as_of_ingestion(usage: DataFrame, prices: DataFrame, cutoff: dt.date, product: str = "ASSISTANT") -> DataFrame:
    """Daily workspace cost as known on ``cutoff``: rows ingested later are ignored."""
    known = for_product(usage, product).where(F.col("ingestion_date") <= F.lit(cutoff))
    p = price_usage(known, prices, how="left")
    return p.groupBy("usage_date", "workspace_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def late_arrival_restatement(usage: DataFrame, prices: DataFrame, cutoff: dt.date, product: str = "ASSISTANT") -> DataFrame:
    """Per usage date up to ``cutoff``: cost known at the cutoff, cost that arrived later, late share."""
    rows = for_product(usage, product).where(F.col("usage_date") <= F.lit(cutoff))
    p = price_usage(rows, prices, how="left")
    known = F.col("ingestion_date") <= F.lit(cutoff)
    zero = F.lit(0)
    g = p.groupBy("usage_date").agg(
        F.count_if(known).alias("known_records"),
        money12(F.coalesce(F.sum(F.when(known, F.col("list_cost"))), zero)).alias("known_cost"),
        F.count_if(~known).alias("late_records"),
        money12(F.coalesce(F.sum(F.when(~known, F.col("list_cost"))), zero)).alias("late_cost"),
    )
    g = g.withColumn("total_cost", money12(F.col("known_cost") + F.col("late_cost")))
    return g.withColumn("late_share", ratio("late_cost", "total_cost"))


def ingestion_lag_profile(usage: DataFrame) -> DataFrame:
    """Per usage date, the distribution of ingestion delay in days, with cumulative shares."""
    lagged = usage.select("usage_date", F.datediff("ingestion_date", "usage_date").cast("int").alias("lag_days"))
    g = lagged.groupBy("usage_date", "lag_days").agg(F.count(F.lit(1)).alias("records"))
    upto = Window.partitionBy("usage_date").orderBy("lag_days").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("usage_date")
    return g.withColumn("cumulative_share", ratio(F.sum("records").over(upto), F.sum("records").over(whole)))
