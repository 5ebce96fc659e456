"""Data-quality audits of the billing records and the price history.

Price-history audits work per price key (account, cloud, SKU, unit). A key's
history grows with its price changes, not with usage, so windows partitioned by the
key hold a handful of rows each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costscope.functions.columns import list_cost, money12, month_start
from costscope.operators.pricing import join_effective, price_usage
from costscope.scope import for_product
from costscope.sources.schemas import PRICE_KEYS, RECORD_TYPES, USAGE_REQUIRED


def _open_end() -> Column:
    """Stand-in for an open (NULL) price end when comparing or taking running maxima."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp")


def duplicate_delivery_audit(raw_usage: DataFrame) -> DataFrame:
    """Record ids delivered more than once, with their copy count and whether all copies agree.

    Copies agree when the whole row (nested fields included, NULL equal to NULL)
    is the same: the least and greatest row of the id are then equal. The ids alone
    are counted first, so only the few rows whose id repeats are compared in full.
    """
    repeated = raw_usage.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    row = F.struct(*[F.col(c) for c in raw_usage.columns]).alias("_row")
    rows = raw_usage.select("record_id", row).join(repeated, "record_id")
    return rows.groupBy("record_id", "copies").agg((F.min("_row") == F.max("_row")).alias("identical"))


def _price_rows(prices: DataFrame) -> DataFrame:
    return prices.select(*PRICE_KEYS, "price_start_time", "price_end_time", "currency_code", "unit_price")


def price_interval_audit(prices: DataFrame) -> DataFrame:
    """Pairs of price rows of one key whose validity intervals overlap.

    Identical rows are first collapsed with their multiplicity ``m``, so pairs are
    counted without numbering rows: a row that overlaps itself (a non-empty
    interval) yields ``m*(m-1)/2`` pairs, and two different overlapping rows yield
    ``m1*m2``. The self-join is on the key, whose history is small.
    """
    rows = _price_rows(prices).groupBy(*PRICE_KEYS, "price_start_time", "price_end_time", "currency_code", "unit_price").agg(
        F.count(F.lit(1)).alias("m")
    )

    def order_key(side: str) -> Column:
        return F.struct(
            F.col(f"{side}.price_start_time"),
            F.col(f"{side}.price_end_time").isNull(),
            F.coalesce(F.col(f"{side}.price_end_time"), _open_end()),
            F.col(f"{side}.currency_code"),
            F.col(f"{side}.unit_price").isNull(),
            F.coalesce(F.col(f"{side}.unit_price"), F.lit(0).cast("decimal(18,6)")),
        )

    a = rows.alias("a")
    b = rows.alias("b")
    a_end = F.coalesce(F.col("a.price_end_time"), _open_end())
    b_end = F.coalesce(F.col("b.price_end_time"), _open_end())
    cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in PRICE_KEYS]
    cond += [
        order_key("a") < order_key("b"),
        F.col("a.price_start_time") < b_end,
        F.col("b.price_start_time") < a_end,
    ]
    cross = a.join(b, cond).select(
        *[F.col(f"a.{k}").alias(k) for k in PRICE_KEYS],
        *[F.col(f"a.{c}").alias(f"first_{c}") for c in ("price_start_time", "price_end_time", "currency_code", "unit_price")],
        *[F.col(f"b.{c}").alias(f"second_{c}") for c in ("price_start_time", "price_end_time", "currency_code", "unit_price")],
        (F.col("a.m") * F.col("b.m")).alias("_pairs"),
    )
    self_pairs = rows.where(
        (F.col("m") > 1) & (F.col("price_start_time") < F.coalesce(F.col("price_end_time"), _open_end()))
    ).select(
        *PRICE_KEYS,
        *[F.col(c).alias(f"first_{c}") for c in ("price_start_time", "price_end_time", "currency_code", "unit_price")],
        *[F.col(c).alias(f"second_{c}") for c in ("price_start_time", "price_end_time", "currency_code", "unit_price")],
        (F.col("m") * (F.col("m") - 1) / 2).cast("bigint").alias("_pairs"),
    )
    pairs = cross.unionByName(self_pairs)
    pairs = pairs.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_pairs").cast("int"))))
    return pairs.select(
        *PRICE_KEYS,
        F.col("first_price_start_time").alias("first_start"),
        F.col("first_price_end_time").alias("first_end"),
        F.col("first_currency_code").alias("first_currency"),
        F.col("first_unit_price").alias("first_unit_price"),
        F.col("second_price_start_time").alias("second_start"),
        F.col("second_price_end_time").alias("second_end"),
        F.col("second_currency_code").alias("second_currency"),
        F.col("second_unit_price").alias("second_unit_price"),
        F.greatest("first_price_start_time", "second_price_start_time").alias("overlap_start"),
        F.least("first_price_end_time", "second_price_end_time").alias("overlap_end"),
    )


def unpriced_usage_audit(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per price key, the product's usage that no price row covers.

    ``key_has_prices`` tells a key with some price rows (the usage fell into a gap
    or before the first price) from a key with none at all.
    """
    p = price_usage(for_product(usage, product), prices, how="left")
    unpriced = p.where(~F.col("price_matched"))
    g = unpriced.groupBy(*PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("unpriced_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("unpriced_quantity"),
        F.min("usage_start_time").alias("first_start"),
        F.max("usage_start_time").alias("last_start"),
    )
    keys = prices.select(*PRICE_KEYS).distinct().withColumn("key_has_prices", F.lit(True))
    out = g.join(keys, PRICE_KEYS, "left")
    return out.withColumn("key_has_prices", F.coalesce(F.col("key_has_prices"), F.lit(False)))


def record_type_netting(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day, workspace and SKU: originals, retractions and restatements beside the net quantity."""
    rows = for_product(usage, product)
    rt = F.col("record_type")
    aggs = []
    for kind in RECORD_TYPES:
        name = kind.lower()
        aggs.append(F.count_if(rt == F.lit(kind)).alias(f"{name}_records"))
        aggs.append(
            F.coalesce(F.sum(F.when(rt == F.lit(kind), F.col("usage_quantity"))), F.lit(0))
            .cast("decimal(38,6)")
            .alias(f"{name}_quantity")
        )
    aggs.append(F.count_if(rt.isNull() | ~rt.isin(*RECORD_TYPES)).alias("other_records"))
    aggs.append(F.sum("usage_quantity").cast("decimal(38,6)").alias("net_quantity"))
    return rows.groupBy("usage_date", "workspace_id", "sku_name").agg(*aggs)


# A retraction pairs with an original of the same record shape and the negated quantity.
CORRECTION_MATCH_KEYS = [
    "usage_date",
    "account_id",
    "workspace_id",
    "cloud",
    "sku_name",
    "usage_unit",
    "usage_start_time",
    "usage_end_time",
]


def retraction_pairing_audit(usage: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day, workspace and SKU: how many retractions have an original they negate.

    No field links a correction to its original, so a retraction is paired by
    shape: an ORIGINAL with the same account, workspace, cloud, SKU, unit and span,
    whose quantity is the retraction's negated. Within one such key, ``min(originals,
    retractions)`` retractions are paired and the rest are unpaired. Re-delivered
    copies (same record id) count once.

    Counting per key instead of ranking records inside it keeps the plan to three
    evenly spread aggregations with map-side combining; a key holding very many
    identical records is never sorted or listed in one task.
    """
    rt = F.col("record_type")
    q = F.col("usage_quantity")
    rows = (
        for_product(usage, product)
        .where(rt.isin("ORIGINAL", "RETRACTION"))
        .select(*CORRECTION_MATCH_KEYS, "record_id", "record_type", "usage_quantity")
        .distinct()
    )
    shape = F.when(rt == F.lit("RETRACTION"), -q).otherwise(q)
    per_key = rows.groupBy(*CORRECTION_MATCH_KEYS, shape.alias("_shape_quantity")).agg(
        F.count_if(rt == F.lit("ORIGINAL")).alias("_originals"),
        F.count_if(rt == F.lit("RETRACTION")).alias("_retractions"),
    )
    paired = F.least(F.col("_originals"), F.col("_retractions"))
    unpaired = F.col("_retractions") - paired
    return per_key.groupBy("usage_date", "workspace_id", "sku_name").agg(
        F.sum("_originals").cast("bigint").alias("original_records"),
        F.sum("_retractions").cast("bigint").alias("retraction_records"),
        F.sum(paired).cast("bigint").alias("paired_retractions"),
        F.sum(unpaired).cast("bigint").alias("unpaired_retractions"),
        F.sum(-F.col("_shape_quantity") * F.col("_retractions")).cast("decimal(38,6)").alias("retracted_quantity"),
        F.sum(-F.col("_shape_quantity") * unpaired).cast("decimal(38,6)").alias("unpaired_quantity"),
    )


def unit_price_drift_audit(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Per day and price key: the rates and currencies records were priced at, and the rate billed.

    A key drifts on a day when its records met more than one unit price or more
    than one currency: a price change inside the day, or overlapping price rows
    that bill a record twice. ``effective_unit_price`` is the summed cost over
    the summed quantity of the priced rows (NULL when the quantity nets to 0).
    """
    p = price_usage(for_product(usage, product), prices, how="inner")
    g = p.groupBy("usage_date", *PRICE_KEYS).agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
        F.count_distinct("currency_code").alias("currencies"),
    )
    rate = F.try_divide(F.col("list_cost").cast("double"), F.col("usage_quantity").cast("double"))
    drifted = (F.col("min_unit_price") != F.col("max_unit_price")) | (F.col("currencies") > 1)
    return g.select("*", rate.alias("effective_unit_price"), F.coalesce(drifted, F.lit(False)).alias("drifted"))


def _covered_before(order: list[Column]) -> Column:
    """Latest coverage end among the earlier rows of the key (open ends as far future)."""
    w = Window.partitionBy(*PRICE_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.max(F.coalesce(F.col("price_end_time"), _open_end())).over(w)


def price_gap_audit(prices: DataFrame) -> DataFrame:
    """Periods inside a key's price history that no price row covers (all currencies count).

    A row that ends where it starts covers nothing and does not split a gap.
    """
    rows = _price_rows(prices).where("price_end_time IS NULL OR price_end_time > price_start_time")
    order = [F.col("price_start_time"), F.coalesce(F.col("price_end_time"), _open_end())]
    with_prev = rows.withColumn("_covered_to", _covered_before(order))
    gaps = with_prev.where(F.col("_covered_to") < F.col("price_start_time"))
    return gaps.select(
        *PRICE_KEYS,
        F.col("_covered_to").alias("gap_start"),
        F.col("price_start_time").alias("gap_end"),
    ).distinct()


def price_point_in_time(prices: DataFrame, at) -> DataFrame:
    """Price rows in force at instant ``at``; repeated rows appear repeatedly."""
    t = F.lit(at).cast("timestamp")
    live = prices.where(
        (F.col("price_start_time") <= t) & (F.col("price_end_time").isNull() | (t < F.col("price_end_time")))
    )
    return live.select(*PRICE_KEYS, "currency_code", "price_start_time", "price_end_time", "unit_price")


def price_interval_coalesce(prices: DataFrame) -> DataFrame:
    """Merge touching or overlapping intervals that carry the same currency and price.

    Gaps-and-islands: within a (key, currency, price) group ordered by start, a row
    opens a new island when it starts after every earlier row has ended; a running
    count of openings numbers the islands.
    """
    group = [*PRICE_KEYS, "currency_code", "unit_price"]
    rows = _price_rows(prices)
    order = [F.col("price_start_time"), F.coalesce(F.col("price_end_time"), _open_end())]
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.max(F.coalesce(F.col("price_end_time"), _open_end())).over(before)
    opens = F.when(covered.isNull() | (F.col("price_start_time") > covered), 1).otherwise(0)
    flagged = rows.withColumn("_opens", opens).withColumn("_island", F.sum("_opens").over(upto))
    merged = flagged.groupBy(*group, "_island").agg(
        F.min("price_start_time").alias("valid_from"),
        F.when(F.count_if(F.col("price_end_time").isNull()) > 0, F.lit(None).cast("timestamp"))
        .otherwise(F.max("price_end_time"))
        .alias("valid_to"),
        F.count(F.lit(1)).alias("source_rows"),
    )
    return merged.select(*group, "valid_from", "valid_to", "source_rows")


def price_change_impact(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """For each price change, usage in the week before and after and the cost effect of the new price.

    A change is an old row ending exactly where a new row of the same key and
    currency starts. Each usage row meets only the changes of its key.
    """
    old = _price_rows(prices).alias("o")
    new = _price_rows(prices).alias("n")
    cond = [F.col(f"o.{k}") == F.col(f"n.{k}") for k in [*PRICE_KEYS, "currency_code"]]
    cond.append(F.col("o.price_end_time") == F.col("n.price_start_time"))
    changes = (
        old.join(new, cond)
        .select(
            *[F.col(f"n.{k}").alias(k) for k in PRICE_KEYS],
            F.col("n.currency_code").alias("currency_code"),
            F.col("n.price_start_time").alias("changed_at"),
            F.col("o.unit_price").alias("old_price"),
            F.col("n.unit_price").alias("new_price"),
        )
        .distinct()
    )
    change_key = [*PRICE_KEYS, "currency_code", "changed_at", "old_price", "new_price"]
    u = for_product(usage, product).select(*PRICE_KEYS, "usage_start_time", "usage_quantity")
    c = changes.select(*[F.col(k).alias(f"_c_{k}") for k in change_key])
    week = F.expr("INTERVAL 7 DAYS")
    at = F.col("_c_changed_at")
    jcond = [u[k] == c[f"_c_{k}"] for k in PRICE_KEYS]
    jcond += [u["usage_start_time"] >= at - week, u["usage_start_time"] < at + week]
    joined = u.join(c, jcond, "inner")
    before = F.col("usage_start_time") < at
    after = F.col("usage_start_time") >= at
    delta = F.col("_c_new_price") - F.col("_c_old_price")
    sums = joined.groupBy(*[f"_c_{k}" for k in change_key]).agg(
        F.sum(F.when(before, F.col("usage_quantity"))).alias("_before"),
        F.sum(F.when(after, F.col("usage_quantity"))).alias("_after"),
        F.sum(F.when(after, F.col("usage_quantity") * delta)).alias("_delta_cost"),
    )
    sums = sums.select(*[F.col(f"_c_{k}").alias(k) for k in change_key], "_before", "_after", "_delta_cost")
    # Null-safe so that a change to or from a NULL price keeps its usage.
    out = changes.join(sums, [changes[k].eqNullSafe(sums[k]) for k in change_key], "left").select(
        *[changes[k] for k in change_key], "_before", "_after", "_delta_cost"
    )
    return out.select(
        *change_key,
        F.coalesce(F.col("_before"), F.lit(0)).cast("decimal(38,6)").alias("before_quantity"),
        F.coalesce(F.col("_after"), F.lit(0)).cast("decimal(38,6)").alias("after_quantity"),
        F.when(F.col("old_price").isNull() | F.col("new_price").isNull(), F.lit(None).cast("decimal(38,12)"))
        .otherwise(money12(F.coalesce(F.col("_delta_cost"), F.lit(0))))
        .alias("after_cost_delta"),
    )


# The checks applied to every raw billing row, in report order.
VALIDATION_CHECKS = ["required", "end_before_start", "date_mismatch", "ingested_early", "record_type", "sign"]


def validation_failures(flat_usage: DataFrame) -> Column:
    """Array of the names of the checks a flattened usage row fails (empty when clean).

    A check whose inputs are NULL does not fail, except ``required``.
    """
    rt = F.col("record_type")
    qty = F.col("usage_quantity")
    checks = {
        "required": F.greatest(*[F.col(c).isNull() for c in USAGE_REQUIRED]),
        "end_before_start": F.col("usage_end_time") < F.col("usage_start_time"),
        "date_mismatch": F.col("usage_date") != F.to_date(F.col("usage_start_time")),
        "ingested_early": F.col("ingestion_date") < F.col("usage_date"),
        "record_type": ~rt.isin(*RECORD_TYPES),
        "sign": ((rt == F.lit("RETRACTION")) & (qty > 0)) | (rt.isin("ORIGINAL", "RESTATEMENT") & (qty < 0)),
    }
    flags = [F.when(F.coalesce(checks[name], F.lit(False)), F.lit(name)) for name in VALIDATION_CHECKS]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def validation_report(checked: DataFrame, failures_col: str = "failed_checks") -> DataFrame:
    """One row per (record_id, check) failed by at least one row, with the failing row count."""
    exploded = checked.select("record_id", F.explode(F.col(failures_col)).alias("check"))
    return exploded.groupBy("record_id", "check").agg(F.count(F.lit(1)).alias("failing_rows"))


# ---------------------------------------------------------------- deliveries and overstated cost


def delivery_volume_check(usage: DataFrame, activity: DataFrame) -> DataFrame:
    """Rows delivered per feed, account and day against the same weekday of the last four weeks.

    Every calendar day from an account's first delivery to the feed's last one has a row.
    ``expected_records`` is the median of the counts 7, 14, 21 and 28 days earlier, and NULL
    in an account's first 28 days. Repeated rows count, since a doubled delivery is one of
    the faults to find. The windows hold one account's days, not its records.
    """

    def days(feed: str, rows: DataFrame, date_col: str) -> DataFrame:
        account = Window.partitionBy("account_id").orderBy("date")
        last = rows.agg(F.max(date_col)).scalar()
        counted = rows.groupBy("account_id", F.col(date_col).alias("date")).agg(F.count(F.lit(1)).alias("n"))
        until = F.date_sub(F.coalesce(F.lead("date").over(account), F.date_add(last, 1)), 1)
        filled = counted.withColumn("until", until).select(
            "account_id", "date", "n", F.explode(F.sequence("date", "until")).alias("delivery_date")
        )
        here = F.when(F.col("delivery_date") == F.col("date"), F.col("n")).otherwise(F.lit(0))
        return filled.select(F.lit(feed).alias("feed"), "account_id", "delivery_date", here.alias("records"))

    every = days("billing_usage", usage, "ingestion_date").unionByName(days("assistant_events", activity, "event_date"))
    by_day = Window.partitionBy("feed", "account_id").orderBy("delivery_date")
    earlier = every.withColumn("earlier", F.array(*[F.lag("records", 7 * week).over(by_day) for week in range(1, 5)]))
    middle = F.array_sort("earlier")
    expected = F.when(~F.exists("earlier", lambda n: n.isNull()), (middle[1] + middle[2]) / F.lit(2.0))
    records, usual = F.col("records"), F.col("expected_records")
    status = (
        F.when(usual.isNull(), "No history")
        .when((records == 0) & (usual > 0), "Missing")
        .when((records > 0) & (records < usual / 2), "Low")
        .when(records > usual * 2, "High")
        .otherwise("Normal")
    )
    return earlier.withColumn("expected_records", expected).withColumn("status", status).drop("earlier")


def reported_cost_bridge(
    usage: DataFrame, raw_prices: DataFrame, currency: str = "USD", product: str = "ASSISTANT"
) -> DataFrame:
    """From each account's reported monthly cost to its net cost, by what overstates it.

    The reports count a record once for each delivery and each matching price row, and add
    currencies together. In this order, the columns hold the cost of repeated deliveries, of
    repeated price rows, of prices in other currencies, and of all but one of the prices that
    overlap. The price kept is the latest to start; of several, the lowest. What remains is
    ``net_cost``. ``raw_prices`` are the price rows as delivered, with all their columns.

    Equal records and equal price rows are counted before the join, which then meets each once.
    """
    record = [*PRICE_KEYS, "record_id", "usage_date", "usage_start_time", "usage_quantity"]
    records = for_product(usage, product).groupBy(*record).agg(F.count(F.lit(1)).alias("deliveries"))
    prices = raw_prices.groupBy(*raw_prices.columns).agg(F.count(F.lit(1)).alias("copies"))
    # The join hands on the price column as it is, so the start and the copies travel inside it.
    price = F.struct(F.col("pricing.effective_list.default").alias("unit"), F.col("price_start_time").alias("start"), "copies")
    priced = join_effective(records, prices.withColumn("unit_price", price), how="inner")

    def times(cost: Column, n: str | Column) -> Column:
        """An exact product: 18 digits before the point and 12 after it, for up to ten million copies."""
        return money12(cost.cast("decimal(30,12)") * F.col(n).cast("decimal(7,0)"))

    def total(cost: Column) -> Column:
        return money12(F.coalesce(F.sum(cost), F.lit(0)))

    unit = F.col("unit_price.unit")
    cost = F.coalesce(list_cost("usage_quantity", unit), F.lit(0))
    wanted = F.col("currency_code") == F.lit(currency)
    preference = F.when(wanted, F.struct(F.col("unit_price.start"), unit.isNotNull(), -unit))
    steps = priced.groupBy(*record, "deliveries").agg(
        total(times(cost, "unit_price.copies")).alias("once"),
        total(cost).alias("distinct_prices"),
        total(F.when(wanted, cost)).alias("one_currency"),
        money12(F.coalesce(F.max_by(cost, preference), F.lit(0))).alias("net"),
    )
    sums = steps.groupBy(month_start("usage_date").alias("usage_month"), "account_id").agg(
        total(times(F.col("once"), "deliveries")).alias("reported_cost"),
        *[total(F.col(c)).alias(c) for c in ("once", "distinct_prices", "one_currency", "net")],
    )
    removed = lambda before, after: money12(F.col(before) - F.col(after))
    return sums.select(
        "usage_month",
        "account_id",
        "reported_cost",
        removed("reported_cost", "once").alias("repeated_records_cost"),
        removed("once", "distinct_prices").alias("repeated_prices_cost"),
        removed("distinct_prices", "one_currency").alias("other_currency_cost"),
        removed("one_currency", "net").alias("overlapping_prices_cost"),
        F.col("net").alias("net_cost"),
    )
