"""Approximate and sampled views: cheap at scale, with stated error bounds.

* Distinct users use mergeable HLL sketches (``hll_sketch_agg``): each task builds
  a sketch, sketches merge in the shuffle, and small cardinalities are counted
  exactly in the sketch's list mode.
* Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per task,
  merged), which returns actual input values with rank error at most n/accuracy.
* Heavy hitters sum cost per user with map-side partial aggregation and keep the
  users above a fraction of the total; no global sort or ranking is done.
* Sampling keeps each billing row independently with probability ``f`` using a
  seeded Bernoulli sample, so the same seed over the same files gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costscope.functions.columns import UNATTRIBUTED, label, month_start
from costscope.operators.pricing import price_usage
from costscope.scope import Scope, for_product, scope_usage

# lg_config_k of the HLL sketches: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_users(usage: DataFrame, product: str = "ASSISTANT", lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct billed users per (usage_date, workspace_id)."""
    rows = for_product(usage, product).where(F.col("run_as").isNotNull())
    g = rows.groupBy("usage_date", "workspace_id").agg(F.hll_sketch_agg("run_as", lg_k).alias("_sketch"))
    return g.select("usage_date", "workspace_id", F.hll_sketch_estimate("_sketch").cast("bigint").alias("approx_users"))


def approx_cost_quantiles(
    usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT", accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimated median, 90th and 99th percentile of per-record cost in each workspace."""
    p = price_usage(for_product(usage, product), prices, how="inner").where(F.col("list_cost").isNotNull())
    g = p.groupBy("workspace_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx(F.col("list_cost").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "workspace_id",
        "records",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_users(usage: DataFrame, prices: DataFrame, scope: Scope, threshold: float = 0.01) -> DataFrame:
    """Users whose cost is at least ``threshold`` of the scope's total cost.

    Per-user sums are combined map-side, and the total enters as a scalar subquery
    over those sums; the reported cost is the user's exact sum, within any stated
    error bound.
    """
    p = price_usage(scope_usage(usage, scope), prices, how="inner")
    per_user = p.groupBy(label("run_as", UNATTRIBUTED).alias("user_name")).agg(F.sum("list_cost").alias("_cost"))
    # The total is the sum of the per-user sums, so it is read from the same
    # aggregate (whose shuffle Spark reuses) instead of scanning the input again.
    total = per_user.agg(F.sum("_cost").cast("double")).scalar()
    est = F.col("_cost").cast("double")
    return per_user.where(est >= F.lit(threshold) * total).select("user_name", est.alias("est_cost"))


def sampled_rows(table: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a Parquet table with probability ``fraction``, repeated rows independently.

    A row is chosen by a hash of the seed, its file's name and its place in the file. So the
    sample stays the same however Spark splits the files into tasks.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return table.where(F.pmod(place, F.lit(1 << 30)) < F.lit(round(fraction * (1 << 30))))


def sampled_monthly_cost(
    sample: DataFrame, prices: DataFrame, fraction: float = 0.01, product: str = "ASSISTANT"
) -> DataFrame:
    """Monthly cost per account estimated from ``sample``, billing rows kept with probability ``fraction``.

    The relative error shrinks with the square root of the number of sampled records: about
    100 of them still leave an error of 10% or more.
    """
    p = price_usage(for_product(sample, product), prices, how="inner")
    g = p.groupBy(month_start("usage_date").alias("usage_month"), "account_id").agg(
        F.count(F.lit(1)).alias("sampled_records"),
        F.sum("list_cost").cast("double").alias("_cost"),
    )
    return g.select(
        "usage_month",
        "account_id",
        "sampled_records",
        (F.coalesce(F.col("_cost"), F.lit(0.0)) / F.lit(fraction)).alias("est_cost"),
    )
