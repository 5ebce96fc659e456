"""Point-in-time price join: each usage record meets the list price in force at its start.

A price row applies to a record when the four price keys are equal (plain,
case-sensitive equality) and ``price_start_time <= at < price_end_time``, a NULL end
being open. Nothing enforces one price per instant and currency is not a key, so
overlapping price rows multiply records. The reports keep that on purpose, so a
bad price history shows up in the cost; ``price_interval_audit`` reports such overlaps.

The join is an equality join on the four price keys with the interval as a further
condition, for batches and for streams alike. Spark broadcasts a price table under
``spark.sql.autoBroadcastJoinThreshold`` by itself, so that usage is not shuffled, and
shuffles both sides of a larger one, where adaptive execution splits a hot price key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import list_cost as _list_cost
from costscope.sources.schemas import PRICE_KEYS

def _price_side(prices: DataFrame, keys: list[str]) -> DataFrame:
    return prices.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("price_start_time").alias("_p_start"),
        F.col("price_end_time").alias("_p_end"),
        "currency_code",
        "unit_price",
        F.lit(True).alias("_p_matched"),
    )


def _in_force(at: Column) -> Column:
    start, end = F.col("_p_start"), F.col("_p_end")
    return (at >= start) & ((at < end) | end.isNull())


def join_effective(
    facts: DataFrame,
    prices: DataFrame,
    how: str = "left",
    at: str = "usage_start_time",
    keys: list[str] | None = None,
) -> DataFrame:
    """Attach ``currency_code``, ``unit_price`` and ``price_matched`` to each fact row.

    ``how`` is ``'left'`` (unpriced facts kept once, with NULL price columns and
    ``price_matched`` false) or ``'inner'`` (unpriced facts dropped).
    ``prices`` is a flattened price table (``flatten_prices``).
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    keys = list(keys or PRICE_KEYS)
    p = _price_side(prices, keys)
    fact_columns = list(facts.columns)
    # Price-side columns carry a ``_p_`` prefix, so plain names are unambiguous.
    at_col = F.col(at)
    cond = [F.col(k) == F.col(f"_p_{k}") for k in keys] + [_in_force(at_col)]

    joined = facts.join(p, cond, how)
    return joined.select(
        *fact_columns,
        F.col("currency_code"),
        F.col("unit_price"),
        F.coalesce(F.col("_p_matched"), F.lit(False)).alias("price_matched"),
    )


def price_usage(
    usage: DataFrame,
    prices: DataFrame,
    how: str = "left",
) -> DataFrame:
    """``join_effective`` on the record start time plus the exact, unrounded ``list_cost``."""
    joined = join_effective(usage, prices, how=how)
    return joined.withColumn("list_cost", _list_cost("usage_quantity", "unit_price"))
