"""Jobs that write tables: flat loads, the priced-usage table and its incremental
maintenance, record upserts, validation with quarantine, late-data refresh, the
dashboard refresh and the cross-report invariant check.

Every writer is restartable: partitioned tables are written with dynamic
partition overwrite (a rerun replaces what it writes), progress is recorded only
after the data it describes has been committed, and tables that must change
atomically are written as new committed versions (``costscope.plans.storage``).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costscope.functions.columns import money12
from costscope.operators.pricing import price_usage
from costscope.plans import reports
from costscope.plans.audits import validation_failures, validation_report
from costscope.plans.storage import (
    committed,
    current_version,
    next_version_path,
    path_exists,
    rebalanced,
    read_columns,
    write_partitions,
)
from costscope.scope import Scope, for_product
from costscope.sources.readers import (
    ACTIVITY_COLUMNS,
    PRICE_FLAT_COLUMNS,
    USAGE_FLAT_COLUMNS,
    check_schema,
    flatten_prices,
    flatten_usage,
)
from costscope.session import shared_dir
from costscope.sources.schemas import ACTIVITY_SCHEMA, PRICES_SCHEMA, USAGE_SCHEMA


# ---------------------------------------------------------------- flat loads


def usage_flat_load(raw: DataFrame, target: str) -> DataFrame:
    """Flatten raw billing records into ``target``, partitioned by ``usage_date``.

    The input's schema is checked against the declared one before anything is
    written. Rows are copied unchanged, repeats kept; a rerun replaces the
    partitions it writes.
    """
    check_schema(raw, USAGE_SCHEMA)
    write_partitions(flatten_usage(raw), target, ["usage_date"])
    return read_columns(raw.sparkSession, target, USAGE_FLAT_COLUMNS)


def price_flat_load(raw: DataFrame, target: str) -> DataFrame:
    """Flatten the price history into ``target``, replacing the whole table."""
    check_schema(raw, PRICES_SCHEMA)
    flatten_prices(raw).write.mode("overwrite").parquet(target)
    return read_columns(raw.sparkSession, target, PRICE_FLAT_COLUMNS)


def activity_load(raw: DataFrame, target: str) -> DataFrame:
    """Copy the event log into ``target``, partitioned by ``event_date``."""
    check_schema(raw, ACTIVITY_SCHEMA)
    write_partitions(raw.select(*ACTIVITY_COLUMNS), target, ["event_date"])
    return read_columns(raw.sparkSession, target, ACTIVITY_COLUMNS)


# ---------------------------------------------------------------- priced usage

PRICED_USAGE_COLUMNS = [
    "record_id",
    "usage_date",
    "usage_start_time",
    "ingestion_date",
    "account_id",
    "workspace_id",
    "run_as",
    "surface",
    "channel",
    "agent_id",
    "cloud",
    "sku_name",
    "usage_unit",
    "record_type",
    "usage_quantity",
    "price_matched",
    "currency_code",
    "unit_price",
    "list_cost",
]


def priced_usage(usage: DataFrame, prices: DataFrame, product: str = "ASSISTANT") -> DataFrame:
    """Every product record of every date joined to its point-in-time price, exact cost."""
    p = price_usage(for_product(usage, product), prices, how="left")
    return p.select(*PRICED_USAGE_COLUMNS[:-1], money12("list_cost").alias("list_cost"))


def priced_usage_table(usage: DataFrame, prices: DataFrame, target: str, product: str = "ASSISTANT") -> DataFrame:
    """Write the shared priced-usage table, partitioned by ``usage_date``."""
    write_partitions(priced_usage(usage, prices, product), target, ["usage_date"])
    return read_columns(usage.sparkSession, target, PRICED_USAGE_COLUMNS)


PRICED_USAGE_SCHEMA = """record_id string, usage_date date, usage_start_time timestamp, ingestion_date date, account_id string,
    workspace_id string, run_as string, surface string, channel string, agent_id string, cloud string, sku_name string,
    usage_unit string, record_type string, usage_quantity decimal(18,6), price_matched boolean, currency_code string,
    unit_price decimal(18,6), list_cost decimal(38,12)"""

def refresh_prices(usage: DataFrame, prices: DataFrame, target: str, product: str = "ASSISTANT") -> DataFrame:
    """Bring a table of ``priced_usage_table`` up to date with a new price list; only dates with changed rows are rewritten.

    Returns one row per rewritten date: how many records changed, and the date's cost before and after. A record
    changed if its priced rows differ, counting how often each occurs. A stopped run is repeated: dates that it
    finished no longer differ.
    """
    spark = usage.sparkSession
    shared_dir(spark)
    before = spark.read.schema(PRICED_USAGE_SCHEMA).parquet(target).select(*PRICED_USAGE_COLUMNS)
    after = priced_usage(usage, prices, product)
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    changed = both.groupBy(*PRICED_USAGE_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    changed = changed.groupBy("usage_date").agg(F.count_distinct("record_id").alias("changed_records"))
    cost = lambda side: money12(F.sum(F.when(F.col("_n") == side, F.col("list_cost"))))
    costs = both.groupBy("usage_date").agg(cost(-1).alias("old_cost"), cost(1).alias("new_cost"))
    # The old costs must be known before their rows are replaced.
    report = changed.join(costs, "usage_date").checkpoint()
    dates = [row.usage_date for row in report.select("usage_date").collect()]
    if dates:
        write_partitions(after.where(F.col("usage_date").isin(dates)), target, ["usage_date"])
    return report


PROGRESS_SCHEMA = "ingestion_date date, input_records bigint, priced_rows bigint, run_id string"


def _read_progress(spark: SparkSession, progress: str) -> DataFrame:
    """Recorded progress. With its schema given, a folder that a stopped write left without files reads as empty."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress)


def _pending_dates(spark: SparkSession, rows: DataFrame, date_col: str, progress: str, limit: int | None) -> list[dt.date]:
    """Dates of ``rows`` not yet recorded in ``progress``, ascending (at most ``limit``)."""
    dates = rows.select(date_col).distinct()
    if path_exists(spark, progress):
        done = _read_progress(spark, progress).select(F.col("ingestion_date").alias(date_col))
        dates = dates.join(done, date_col, "left_anti")
    found = sorted(r[0] for r in dates.collect() if r[0] is not None)
    return found[:limit] if limit else found


def _record_progress(spark: SparkSession, stats: DataFrame, progress: str, run_id: str) -> DataFrame:
    stats.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(progress)
    return _read_progress(spark, progress).where(F.col("run_id") == F.lit(run_id)).drop("run_id")


def priced_usage_incremental(
    usage: DataFrame,
    prices: DataFrame,
    target: str,
    product: str = "ASSISTANT",
    max_dates: int | None = None,
) -> DataFrame:
    """Bring the priced-usage table up to date, one batch of new ingestion dates per run.

    Layout under ``target``: ``table`` (partitioned by ingestion_date, then
    usage_date) and ``progress`` (one row per processed ingestion date). The batch's
    partitions are replaced, never appended, and progress is appended only after the
    data commit, so a run stopped anywhere and rerun neither loses nor doubles a day.
    Returns one row per ingestion date processed in this run; a date without rows of the
    product has zeros. ``max_dates`` leaves later dates for the next run, and until then the
    table lacks them.
    """
    spark = usage.sparkSession
    table, progress = f"{target}/table", f"{target}/progress"
    rows = for_product(usage, product)
    pending = _pending_dates(spark, usage, "ingestion_date", progress, max_dates)
    if not pending:
        return spark.createDataFrame([], "ingestion_date date, input_records bigint, priced_rows bigint")
    batch = rows.where(F.col("ingestion_date").isin(*pending))
    write_partitions(priced_usage(batch, prices, product), table, ["ingestion_date", "usage_date"])
    written = (
        read_priced_usage_incremental(spark, target)
        .where(F.col("ingestion_date").isin(*pending))
        .groupBy("ingestion_date")
        .agg(F.count(F.lit(1)).alias("priced_rows"))
    )
    inputs = (
        usage.where(F.col("ingestion_date").isin(*pending))
        .groupBy("ingestion_date")
        .agg(F.count_if(F.col("billing_origin_product") == F.lit(product)).alias("input_records"))
    )
    stats = inputs.join(written, "ingestion_date", "left").select(
        "ingestion_date", "input_records", F.coalesce("priced_rows", F.lit(0)).cast("bigint").alias("priced_rows")
    )
    return _record_progress(spark, stats, progress, uuid.uuid4().hex)


def read_priced_usage_incremental(spark: SparkSession, target: str) -> DataFrame:
    """The incrementally maintained priced-usage table, in the shared column order.

    With its schema given, it reads as empty as long as no date had rows of the product.
    """
    return spark.read.schema(PRICED_USAGE_SCHEMA).parquet(f"{target}/table").select(*PRICED_USAGE_COLUMNS)


# ---------------------------------------------------------------- upsert

UPSERT_COLUMNS = [c for c in USAGE_FLAT_COLUMNS if c not in ("created_by", "owned_by", "run_by")]


# More copies of one record than this are combined before they are shuffled, so that no task gets them all.
MOST_COPIES = 1000


def _few_copies_on_one_date(rows: DataFrame) -> bool:
    """True when each record id has one ``usage_date`` and at most ``MOST_COPIES`` rows.

    Ids are compared by two hashes, which shuffle less than the ids. Different ids that share both could
    only make this False without need.
    """
    day = F.coalesce("usage_date", F.to_date(F.lit("0001-01-01")))
    ids = rows.groupBy(F.xxhash64("record_id"), F.hash("record_id")).agg(
        F.min(day).alias("first"), F.max(day).alias("last"), F.count("*").alias("copies")
    )
    return ids.where((F.col("first") != F.col("last")) | (F.col("copies") > MOST_COPIES)).count() == 0


def one_row_per_record(rows: DataFrame) -> DataFrame:
    """One row per ``record_id``, clustered on ``usage_date`` for a write partitioned by it.

    Copies of a record normally are few and have the same usage date. Then one shuffle by date and id both
    brings them together and lays out the table, and a busy date is spread over several tasks by id.
    Otherwise the rows are reduced by id first and laid out with a second shuffle.
    """
    if not _few_copies_on_one_date(rows):
        return rebalanced(rows.dropDuplicates(["record_id"]), ["usage_date"])
    copy = F.row_number().over(Window.partitionBy("usage_date", "record_id").orderBy("ingestion_date"))
    return rows.repartitionByRange("usage_date", "record_id").withColumn("_copy", copy).where("_copy = 1").drop("_copy")


def usage_record_upsert(raw: DataFrame, target: str) -> DataFrame:
    """Merge delivered billing records into ``target``, keyed by ``record_id``.

    The merged table holds each record id once: a delivered id replaces the row
    already held, and repeated deliveries collapse to one row. The result is
    committed as a new version; merging the same input again yields the same rows.
    """
    spark = raw.sparkSession
    delivered = flatten_usage(raw).select(*UPSERT_COLUMNS)
    merged = one_row_per_record(delivered)
    current = current_version(spark, target)
    if current is not None:
        held = read_columns(spark, current, UPSERT_COLUMNS)
        kept = held.join(delivered.select("record_id"), "record_id", "left_anti")
        merged = rebalanced(kept, ["usage_date"]).unionByName(merged)
    out = next_version_path(spark, target)
    merged.write.mode("errorifexists").partitionBy("usage_date").parquet(out)
    return read_columns(spark, out, UPSERT_COLUMNS)


def read_upserted(spark: SparkSession, target: str) -> DataFrame:
    """The latest committed version of an upserted record table."""
    current = current_version(spark, target)
    if current is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return read_columns(spark, current, UPSERT_COLUMNS)


# ---------------------------------------------------------------- validation


def usage_validation_quarantine(raw: DataFrame, clean_target: str, quarantine_target: str) -> DataFrame:
    """Check raw billing rows; clean rows go unchanged to one table, failing rows to quarantine.

    Quarantined rows carry ``failed_checks``. Returns one row per (record_id, check)
    with the number of failing rows, read from the quarantine table.
    """
    spark = raw.sparkSession
    checked = raw.withColumn("failed_checks", validation_failures(raw))
    clean = checked.where(F.size("failed_checks") == 0).drop("failed_checks")
    quarantine = checked.where(F.size("failed_checks") > 0)
    clean.write.mode("overwrite").parquet(clean_target)
    quarantine.write.mode("overwrite").parquet(quarantine_target)
    return validation_report(spark.read.parquet(quarantine_target))


# ---------------------------------------------------------------- late refresh

DAILY_COST_COLUMNS = ["usage_date", "workspace_id", "sku_name", "billing_records", "usage_quantity", "list_cost"]


def daily_cost_totals(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """(usage_date, workspace_id, sku_name) totals, unmatched rows counted without cost."""
    p = price_usage(rows, prices, how="left")
    return p.groupBy("usage_date", "workspace_id", "sku_name").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )


def daily_cost_late_refresh(
    usage: DataFrame,
    prices: DataFrame,
    target: str,
    product: str = "ASSISTANT",
    max_dates: int | None = None,
) -> DataFrame:
    """Rewrite only the daily cost rows whose usage dates received newly ingested records.

    Each run takes the unprocessed ingestion dates (ascending), finds the usage
    dates they touch, recomputes those dates from every row ingested so far and
    replaces their partitions; untouched dates are not read or written. Progress
    is recorded after the data commit. Returns the target table.
    """
    spark = usage.sparkSession
    table, progress = f"{target}/table", f"{target}/progress"
    rows = for_product(usage, product)
    pending = _pending_dates(spark, rows, "ingestion_date", progress, max_dates)
    if pending:
        newest = max(pending)
        fresh = rows.where(F.col("ingestion_date").isin(*pending))
        # Touched dates are calendar days. As literals they prune the scan to their partitions.
        touched = [r[0] for r in fresh.select("usage_date").distinct().collect()]
        affected = rows.where((F.col("ingestion_date") <= F.lit(newest)) & F.col("usage_date").isin(*touched))
        write_partitions(daily_cost_totals(affected, prices), table, ["usage_date"])
        stats = fresh.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("input_records"))
        _record_progress(spark, stats, progress, uuid.uuid4().hex)
    if not path_exists(spark, table):
        return spark.createDataFrame(
            [],
            "usage_date date, workspace_id string, sku_name string, billing_records bigint, "
            "usage_quantity decimal(38,6), list_cost decimal(38,12)",
        )
    return read_columns(spark, table, DAILY_COST_COLUMNS)


# ---------------------------------------------------------------- dashboard

DASHBOARD_REPORTS = [
    "billing_records",
    "hourly_detail",
    "top_cost_drivers",
    "daily_trend",
    "metadata_coverage",
    "hourly_activity",
    "cost_activity_context",
    "sku_daily_billing",
]


def dashboard_frames(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    n: int = 15,
    baseline_days: int = 7,
    code_surface: str = "CODE",
) -> dict[str, DataFrame]:
    """The eight reports for one scope, as lazy plans."""
    return {
        "billing_records": reports.billing_records(usage, prices, scope),
        "hourly_detail": reports.hourly_detail(usage, prices, scope),
        "top_cost_drivers": reports.top_cost_drivers(usage, prices, scope, n),
        "daily_trend": reports.daily_trend(usage, prices, scope, baseline_days),
        "metadata_coverage": reports.metadata_coverage(usage, prices, scope),
        "hourly_activity": reports.hourly_activity(activity, scope),
        "cost_activity_context": reports.cost_activity_context(usage, prices, activity, scope, code_surface),
        "sku_daily_billing": reports.sku_daily_billing(usage, prices, scope),
    }


def dashboard_refresh(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    target: str,
    n: int = 15,
    baseline_days: int = 7,
    code_surface: str = "CODE",
) -> DataFrame:
    """Write the eight reports of one scope, each to its own table, and commit them together.

    Each report is written under ``<target>/<report>/scope=<key>/v=<n>``; after all
    eight are committed, a manifest ``<target>/_manifest/scope=<key>/v=<n>`` with
    their row counts is committed, and readers (``read_dashboard_table``) use the
    latest version that has a manifest. A run stopped midway has no manifest, so
    readers keep seeing the previous run's complete set. Returns (report, row_count).
    """
    spark = usage.sparkSession
    manifest_table = f"{target}/_manifest/scope={scope.key()}"
    version = next_version_path(spark, manifest_table).rsplit("/", 1)[1]
    counts = []
    for name, frame in dashboard_frames(usage, prices, activity, scope, n, baseline_days, code_surface).items():
        out = f"{target}/{name}/scope={scope.key()}/{version}"
        frame.write.mode("overwrite").parquet(out)
        counts.append(spark.read.parquet(out).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        ))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    manifest = f"{manifest_table}/{version}"
    summary.coalesce(1).write.mode("errorifexists").parquet(manifest)
    return spark.read.parquet(manifest)


def read_dashboard_table(spark: SparkSession, target: str, report: str, scope: Scope) -> DataFrame:
    """The latest completely refreshed table of ``report`` for ``scope``."""
    current = current_version(spark, f"{target}/_manifest/scope={scope.key()}")
    if current is None:
        raise FileNotFoundError(f"no completed refresh for scope {scope.key()} under {target}")
    version = current.rsplit("/", 1)[1]
    path = f"{target}/{report}/scope={scope.key()}/{version}"
    if not committed(spark, path):
        raise FileNotFoundError(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- invariants


def report_invariants(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    baseline_days: int = 7,
    code_surface: str = "CODE",
) -> DataFrame:
    """Totals that must agree across the reports of one scope, from unrounded sums.

    Every total is a one-row aggregate. The first is the outer query and the others
    enter it as scalar subqueries (one struct each), then the row is turned into one
    row per check.
    """
    priced = reports.priced_in_scope(usage, prices, scope, "left")
    hourly = reports.hourly_totals(usage, prices, scope)
    coverage = reports.coverage_counts(usage, prices, scope)
    sku = reports.sku_daily_totals(usage, prices, scope)
    trend = reports.daily_series(usage, prices, scope, baseline_days)
    events = reports.hourly_activity(activity, scope)
    context = reports.cost_activity_context(usage, prices, activity, scope, code_surface)

    def total(column: str) -> Column:
        """The sum as an exact decimal; 0 where the scope has no rows or no costs."""
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,12)")

    def one(df: DataFrame, **aggs) -> DataFrame:
        return df.agg(*[total(c).alias(name) for name, c in aggs.items()])

    parts = [
        priced.agg(
            F.count(F.lit(1)).cast("decimal(38,12)").alias("r1_records"),
            total("list_cost").alias("r1_cost"),
        ),
        one(hourly, r2_records="billing_records", r2_cost="list_cost"),
        one(coverage, r5_records="billing_records", r5_cost="list_cost", r5_priced="records_with_price"),
        one(sku, r8_records="billing_records", r8_cost="list_cost"),
        one(trend, r4_records="billing_records"),
        one(events, r6_events="assistant_events"),
        one(context, r7_events="assistant_events"),
    ]
    others = [p.select(F.struct(*p.columns).alias(f"_part{i}")).scalar().alias(f"_part{i}") for i, p in enumerate(parts[1:])]
    totals = parts[0].select("*", *others).select(
        *parts[0].columns, *[f"_part{i}.*" for i in range(len(parts) - 1)]
    )
    checks = [
        ("records_r1_r2", "r1_records", "r2_records"),
        ("records_r1_r5", "r1_records", "r5_records"),
        ("records_r1_r8", "r1_records", "r8_records"),
        ("cost_r1_r2", "r1_cost", "r2_cost"),
        ("cost_r1_r5", "r1_cost", "r5_cost"),
        ("cost_r1_r8", "r1_cost", "r8_cost"),
        ("priced_r4_r5", "r4_records", "r5_priced"),
        ("events_r6_r7", "r6_events", "r7_events"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.col(left).alias("left_value"),
                F.col(right).alias("right_value"),
            )
            for name, left, right in checks
        ]
    )
    out = totals.select(F.inline(rows))
    out = out.withColumn("passed", F.col("left_value").eqNullSafe(F.col("right_value")))
    return out


def report_invariant_check(
    usage: DataFrame,
    prices: DataFrame,
    activity: DataFrame,
    scope: Scope,
    baseline_days: int = 7,
    code_surface: str = "CODE",
) -> DataFrame:
    """``report_invariants``, failing the Spark job that evaluates it if any check does not pass."""
    out = report_invariants(usage, prices, activity, scope, baseline_days, code_surface)
    guard = F.assert_true(F.col("passed"), F.concat(F.lit("report invariant failed: "), F.col("check")))
    return out.where(guard.isNull())
