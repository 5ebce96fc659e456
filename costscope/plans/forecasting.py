"""Anomaly scores, linear forecasts and usage personas over daily workspace cost.

Daily cost comes from the product's priced rows of every date (unmatched rows left
out, a day whose costs are all NULL counting 0). Calendar days without rows count
as 0 in histories and fits. Both statistics are computed per workspace with
built-in array and window functions; a workspace's history is bounded by the
calendar span, not by its data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import UNKNOWN, label
from costscope.operators.pricing import price_usage
from costscope.scope import for_product
from costscope.session import shared_dir


def daily_workspace_cost(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """(usage_date, workspace_id, daily_cost as double) over the product's priced rows."""
    p = price_usage(for_product(usage, product), prices, how="inner")
    return p.groupBy("usage_date", "workspace_id").agg(
        F.coalesce(F.sum("list_cost"), F.lit(0)).cast("double").alias("daily_cost")
    )


def _median_of_sorted(arr, n: int):
    """Median of a sorted array of length ``n`` (average of the middle two when even)."""
    if n % 2:
        return F.element_at(arr, n // 2 + 1)
    return (F.element_at(arr, n // 2) + F.element_at(arr, n // 2 + 1)) / F.lit(2.0)


def cost_anomaly_scores(
    usage: DataFrame, prices: DataFrame, history_days: int = 28, threshold: float = 3.5, product: str = "ASSISTANT"
) -> DataFrame:
    """Robust (median / MAD) anomaly score of each workspace's daily cost against its previous days.

    For a date ``d`` with rows and at least ``history_days`` calendar days after the
    table's earliest usage date: ``med`` and ``mad`` are the median and the median
    absolute deviation of the ``history_days`` daily costs before ``d`` (absent days
    as 0); ``score = 0.6745 * (cost - med) / mad``, NULL when ``mad`` is 0.
    """
    daily = daily_workspace_cost(usage, prices, product)
    first_day = usage.agg(F.min("usage_date").alias("_first_day")).scalar()
    w = Window.partitionBy("workspace_id").orderBy(F.unix_date("usage_date")).rangeBetween(-history_days, -1)
    hist = F.collect_list("daily_cost").over(w)
    zeros = F.array_repeat(F.lit(0.0), F.lit(history_days) - F.size(hist))
    with_hist = daily.withColumn("_hist", F.array_sort(F.concat(hist, zeros)))
    with_hist = with_hist.withColumn("baseline_median", _median_of_sorted(F.col("_hist"), history_days))
    devs = F.array_sort(F.transform("_hist", lambda x: F.abs(x - F.col("baseline_median"))))
    with_hist = with_hist.withColumn("baseline_mad", _median_of_sorted(devs, history_days))
    eligible = with_hist.where(F.datediff("usage_date", first_day) >= F.lit(history_days))
    score = F.try_divide(F.lit(0.6745) * (F.col("daily_cost") - F.col("baseline_median")), F.col("baseline_mad"))
    scored = eligible.withColumn(
        "score", F.when(F.col("baseline_mad") == 0, F.lit(None).cast("double")).otherwise(score)
    )
    return scored.select(
        "usage_date",
        "workspace_id",
        "daily_cost",
        "baseline_median",
        "baseline_mad",
        "score",
        (F.col("score") > F.lit(threshold)).alias("anomaly"),
    )


def cost_forecast_linear(
    usage: DataFrame,
    prices: DataFrame,
    as_of: dt.date,
    fit_days: int = 28,
    horizon: int = 7,
    product: str = "ASSISTANT",
) -> DataFrame:
    """Least-squares linear trend of each workspace's daily cost, projected ``horizon`` days ahead.

    Over the ``fit_days`` dates ending ``as_of``, indexed t = 0 .. fit_days-1 with
    absent days as 0, the fit needs only the sums of y and t*y per workspace:
    ``b = (S_ty - t_mean * S_y) / S_tt`` and ``a = S_y / N - b * t_mean``. It is one
    aggregation, with no dense calendar.
    """
    start = as_of - dt.timedelta(days=fit_days - 1)
    daily = daily_workspace_cost(usage, prices, product).where(
        (F.col("usage_date") >= F.lit(start)) & (F.col("usage_date") <= F.lit(as_of))
    )
    t = F.datediff("usage_date", F.lit(start)).cast("double")
    sums = daily.groupBy("workspace_id").agg(
        F.sum("daily_cost").alias("_sy"),
        F.sum(t * F.col("daily_cost")).alias("_sty"),
    )
    n = float(fit_days)
    t_mean = (n - 1.0) / 2.0
    s_tt = n * (n * n - 1.0) / 12.0
    slope = (F.col("_sty") - F.lit(t_mean) * F.col("_sy")) / F.lit(s_tt)
    fitted = sums.withColumn("slope", slope).withColumn("_a", F.col("_sy") / F.lit(n) - F.col("slope") * F.lit(t_mean))
    steps = fitted.withColumn("_h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.select(
        "workspace_id",
        F.date_add(F.lit(as_of), F.col("_h")).alias("forecast_date"),
        "slope",
        (F.col("_a") + F.col("slope") * (F.lit(fit_days - 1) + F.col("_h"))).alias("forecast_cost"),
    )


def forecast_backtest(usage: DataFrame, prices: DataFrame, fit_days: int = 28, horizon: int = 7, product: str = "ASSISTANT") -> DataFrame:
    """How far ``cost_forecast_linear`` missed the actual cost, per workspace and days ahead, over all past dates.

    All fits come from one pass: on a calendar without gaps, the sums of y and t*y over the last ``fit_days`` dates
    are sums over a moving window. ``naive_absolute_error`` is the error of repeating the cost of ``horizon`` days
    before. Dates count from ``fit_days`` days after the first priced row to ``horizon`` days before the last.
    """
    shared_dir(usage.sparkSession)
    daily = daily_workspace_cost(usage, prices, product).checkpoint()
    first, last = daily.agg(F.min("usage_date"), F.max("usage_date")).first()
    days = 0 if first is None else (last - first).days
    calendar = daily.select("workspace_id").distinct().select("workspace_id", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("day"))
    costs = daily.select("workspace_id", F.datediff("usage_date", F.lit(first or dt.date.today())).alias("day"), "daily_cost")
    dense = calendar.join(costs, ["workspace_id", "day"], "left").withColumn("y", F.coalesce("daily_cost", F.lit(0.0)))
    by_day = Window.partitionBy("workspace_id").orderBy("day")
    fitted = by_day.rowsBetween(1 - fit_days, 0)
    sums = dense.select(
        "workspace_id",
        "day",
        F.sum("y").over(fitted).alias("sy"),
        (F.sum(F.col("y") * F.col("day")).over(fitted)).alias("sdy"),
        F.count("daily_cost").over(fitted).alias("billed_days"),
        F.collect_list("y").over(by_day.rowsBetween(1 - horizon, horizon)).alias("near"),
    ).where((F.col("day") >= fit_days - 1) & (F.col("day") <= days - horizon) & (F.col("billed_days") > 0))
    t_mean = (fit_days - 1) / 2
    slope = (F.col("sdy") - (F.col("day") - t_mean) * F.col("sy")) / (fit_days * (fit_days**2 - 1) / 12)
    ahead = sums.withColumn("slope", slope).withColumn("horizon_days", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    h = F.col("horizon_days")
    compared = ahead.select(
        "workspace_id",
        "horizon_days",
        (F.col("sy") / fit_days + F.col("slope") * (t_mean + h)).alias("forecast"),
        F.get("near", h + horizon - 1).alias("actual"),
        F.get("near", h - 1).alias("week_before"),
    )
    return compared.groupBy("workspace_id", "horizon_days").agg(
        F.count("*").alias("forecasts"),
        F.avg("actual").alias("mean_actual_cost"),
        F.avg(F.col("forecast") - F.col("actual")).alias("mean_error"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("actual") - F.col("week_before"))).alias("naive_absolute_error"),
    )


def user_usage_features(
    usage: DataFrame, prices: DataFrame, activity: DataFrame, product: str = "ASSISTANT"
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Per billed user: total cost, record and event counts, and shares of cost; and what the shares are of.

    Column ``share_<i>`` is the share of the i-th (kind, value) in the returned list, a kind
    being surface, channel or SKU. These categories are few and fixed by the product, not by
    volume; one single-row aggregate finds them. Then two grouped aggregations (per user and
    day, then per user) compute every feature.
    """
    p = price_usage(for_product(usage, product).where(F.col("run_as").isNotNull()), prices, how="inner")
    categories = {
        "surface": F.lower(label("surface", UNKNOWN)),
        "channel": F.lower(label("channel", UNKNOWN)),
        "sku": F.col("sku_name"),
    }
    tagged = p.select(
        F.col("run_as").alias("user_name"),
        F.coalesce(F.col("list_cost"), F.lit(0)).cast("double").alias("_cost"),
        "usage_date",
        *[c.alias(f"_{name}") for name, c in categories.items()],
    )
    found = tagged.agg(*[F.array_sort(F.collect_set(f"_{name}")).alias(name) for name in categories]).first()
    shares = [(name, value) for name in categories for value in found[name]]
    # Per user and day first, then per user: active days are a row count, so no
    # distinct aggregate has to expand the rows.
    daily = tagged.groupBy("user_name", "usage_date").agg(
        F.sum("_cost").alias("list_cost"),
        F.count(F.lit(1)).alias("billing_records"),
        *[F.sum(F.when(F.col(f"_{n}") == F.lit(v), F.col("_cost"))).alias(f"share_{i}") for i, (n, v) in enumerate(shares)],
    )
    feats = daily.groupBy("user_name").agg(
        F.sum("list_cost").alias("list_cost"),
        F.sum("billing_records").alias("billing_records"),
        F.count(F.lit(1)).alias("active_days"),
        *[F.try_divide(F.sum(f"share_{i}"), F.sum("list_cost")).alias(f"share_{i}") for i in range(len(shares))],
    )
    events = (
        activity.where(F.col("initiated_by").isNotNull())
        .groupBy(F.col("initiated_by").alias("user_name"))
        .agg(F.count(F.lit(1)).alias("assistant_events"))
    )
    return feats.join(events, "user_name", "left").fillna(0), shares


def user_usage_clusters(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    k: int = 4,
    seed: int = 7,
    product: str = "ASSISTANT",
) -> DataFrame:
    """Group billed users into ``k`` usage personas with k-means on standardised features.

    Features: cost shares by surface, channel and SKU, plus log cost, log records,
    log events and active days. They are one row per user, and are stored once in the
    shared checkpoint folder, since k-means passes over them many times.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    feats, shares = user_usage_features(usage, prices, activity, product)
    share_cols = [f"share_{i}" for i in range(len(shares))]
    shared_dir(usage.sparkSession)
    feats = (
        feats.withColumn("log_cost", F.log1p(F.greatest(F.col("list_cost"), F.lit(0.0))))
        .withColumn("log_records", F.log1p(F.col("billing_records").cast("double")))
        .withColumn("log_events", F.log1p(F.col("assistant_events").cast("double")))
        .checkpoint()
    )
    inputs = share_cols + ["log_cost", "log_records", "log_events", "active_days"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(feats)
    clustered = model.transform(feats)
    top_surface = F.lit(None).cast("string")
    surfaces = [(value, F.col(f"share_{i}")) for i, (name, value) in enumerate(shares) if name == "surface"]
    if surfaces:
        best = F.array_max(F.array(*[share for _, share in surfaces]))
        for value, share in reversed(surfaces):
            top_surface = F.when(share == best, F.lit(value)).otherwise(top_surface)
    return clustered.select(
        "user_name",
        F.col("cluster").cast("int").alias("cluster"),
        "list_cost",
        "billing_records",
        "assistant_events",
        "active_days",
        top_surface.alias("top_surface"),
    )
