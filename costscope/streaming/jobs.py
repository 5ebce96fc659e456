"""Structured Streaming jobs over the billing records and the event log.

Every job reads its table as a file stream, runs until the files present are
processed (``availableNow``), and returns the batch view of its sink. Each keeps
its progress in a checkpoint folder, so a stopped job restarted on the same
folders continues where it stopped and produces the same final result.

Two sink patterns are used:

* append sinks (priced rows, de-duplicated rows, closed watermark windows) write
  Parquet through the file sink, whose commit log makes output exactly-once;
* running aggregates without a watermark (late rows must still update their day
  or hour) run in update mode; every micro-batch writes its changed groups to
  ``changes/batch_id=<n>`` (a rerun of a batch overwrites it), and the batch view
  keeps, per key, the row of the latest batch. Only changed groups are written per
  batch, so the cost of a batch follows its input, not the size of the result.

State of the de-duplication and running aggregates is kept for every key, as late
copies and late rows must be recognised however late they come; on a cluster use
the RocksDB state store provider for such state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costscope.functions.columns import hour_utc, money12
from costscope.operators.pricing import price_usage
from costscope.plans.storage import hadoop_fs
from costscope.plans.tables import PRICED_USAGE_COLUMNS, priced_usage
from costscope.scope import for_product
from costscope.sources.readers import ACTIVITY_COLUMNS, flatten_usage
from costscope.sources.schemas import ACTIVITY_SCHEMA, USAGE_SCHEMA


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet table as a file stream with a declared schema.

    A table stored as a folder is streamed directly; a table stored as one file is
    streamed from its folder with a file-name filter, since file streams read
    folders.
    """
    p, fs = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        folder = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", folder[1]).parquet(folder[0])
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_update_stream(aggregated: DataFrame, work_dir: str) -> None:
    """Run a streaming aggregate in update mode, writing each batch's changed groups."""
    changes = f"{work_dir}/changes"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    writer = aggregated.writeStream.outputMode("update").foreachBatch(write_batch)
    _run(writer, f"{work_dir}/checkpoint")


def latest_groups(spark: SparkSession, work_dir: str, keys: list[str], measures: list[str], schema: str) -> DataFrame:
    """Per key, the measures written by the latest batch (the running aggregate's current value)."""
    changes = f"{work_dir}/changes"
    p, fs = hadoop_fs(spark, changes)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(changes)
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(m) for m in measures]), F.col("batch_id")).alias("_m")
    )
    return latest.select(*keys, *[F.col(f"_m.{m}").alias(m) for m in measures])


def usage_stream_daily_cost(
    spark: SparkSession,
    usage_path: str,
    prices: DataFrame,
    work_dir: str,
    product: str = "ASSISTANT",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily priced cost per workspace over the billing stream; late rows update their day."""
    stream = for_product(flatten_usage(stream_table(spark, usage_path, USAGE_SCHEMA, max_files_per_trigger)), product)
    priced = price_usage(stream, prices, how="left")
    agg = priced.groupBy("usage_date", "workspace_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        F.count_if(F.col("price_matched")).alias("priced_records"),
        F.sum("usage_quantity").cast("decimal(38,6)").alias("usage_quantity"),
        money12(F.sum("list_cost")).alias("list_cost"),
    )
    run_update_stream(agg, work_dir)
    return latest_groups(
        spark,
        work_dir,
        ["usage_date", "workspace_id"],
        ["billing_records", "priced_records", "usage_quantity", "list_cost"],
        "usage_date date, workspace_id string, billing_records bigint, priced_records bigint, "
        "usage_quantity decimal(38,6), list_cost decimal(38,12)",
    )


def activity_stream_hourly_counts(
    spark: SparkSession, activity_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Interactions and distinct users per hour and workspace over the event stream.

    The stream keeps a count per (hour, workspace, user); distinct users per hour
    and workspace are the non-NULL users among those groups, so no distinct
    aggregate is needed in the stream.
    """
    stream = stream_table(spark, activity_path, ACTIVITY_SCHEMA, max_files_per_trigger)
    agg = stream.groupBy(hour_utc("event_time").alias("event_hour_utc"), "workspace_id", "initiated_by").agg(
        F.count(F.lit(1)).alias("events")
    )
    run_update_stream(agg, work_dir)
    per_user = latest_groups(
        spark,
        work_dir,
        ["event_hour_utc", "workspace_id", "initiated_by"],
        ["events"],
        "event_hour_utc timestamp, workspace_id string, initiated_by string, events bigint",
    )
    return per_user.groupBy("event_hour_utc", "workspace_id").agg(
        F.sum("events").cast("bigint").alias("assistant_events"),
        F.count("initiated_by").alias("distinct_users"),
    )


def hourly_cost_by_workspace_stream_window(
    spark: SparkSession,
    usage_path: str,
    prices: DataFrame,
    work_dir: str,
    product: str = "ASSISTANT",
    window: str = "1 hour",
    slide: str = "15 minutes",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sliding windows of priced cost per workspace, updated as records stream in; none dropped."""
    stream = for_product(flatten_usage(stream_table(spark, usage_path, USAGE_SCHEMA, max_files_per_trigger)), product)
    priced = price_usage(stream, prices, how="left")
    agg = priced.groupBy(F.window("usage_start_time", window, slide).alias("w"), "workspace_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        money12(F.sum("list_cost")).alias("list_cost"),
    ).select(F.col("w.start").alias("window_start"), "workspace_id", "billing_records", "list_cost")
    run_update_stream(agg, work_dir)
    return latest_groups(
        spark,
        work_dir,
        ["window_start", "workspace_id"],
        ["billing_records", "list_cost"],
        "window_start timestamp, workspace_id string, billing_records bigint, list_cost decimal(38,12)",
    )


def _append(df: DataFrame, work_dir: str) -> str:
    sink = f"{work_dir}/sink"
    _run(df.writeStream.outputMode("append").format("parquet").option("path", sink), f"{work_dir}/checkpoint")
    return sink


def _sink_or_empty(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    p, fs = hadoop_fs(spark, sink)
    if not fs.exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink)


def priced_usage_stream_sink(
    spark: SparkSession,
    usage_path: str,
    prices: DataFrame,
    work_dir: str,
    product: str = "ASSISTANT",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Price records as they stream in and append them to a Parquet sink, exactly once."""
    stream = flatten_usage(stream_table(spark, usage_path, USAGE_SCHEMA, max_files_per_trigger))
    sink = _append(priced_usage(stream, prices, product), work_dir)
    return spark.read.parquet(sink).select(*PRICED_USAGE_COLUMNS)


def activity_stream_dedup(
    spark: SparkSession, activity_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each event id once, however late a re-delivered copy arrives."""
    stream = stream_table(spark, activity_path, ACTIVITY_SCHEMA, max_files_per_trigger)
    sink = _append(stream.select(*ACTIVITY_COLUMNS).dropDuplicates(["event_id"]), work_dir)
    return spark.read.parquet(sink).select(*ACTIVITY_COLUMNS)


USAGE_DEDUP_COLUMNS = [
    "record_id",
    "account_id",
    "workspace_id",
    "sku_name",
    "cloud",
    "usage_start_time",
    "usage_date",
    "ingestion_date",
    "usage_unit",
    "usage_quantity",
    "record_type",
    "billing_origin_product",
    "run_as",
    "surface",
    "channel",
    "agent_id",
]


def usage_stream_dedup(
    spark: SparkSession, usage_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each billing record id once; corrections have their own ids and all pass."""
    stream = flatten_usage(stream_table(spark, usage_path, USAGE_SCHEMA, max_files_per_trigger))
    sink = _append(stream.select(*USAGE_DEDUP_COLUMNS).dropDuplicates(["record_id"]), work_dir)
    return spark.read.parquet(sink).select(*USAGE_DEDUP_COLUMNS)


def hourly_cost_watermarked_stream(
    spark: SparkSession,
    usage_path: str,
    prices: DataFrame,
    work_dir: str,
    product: str = "ASSISTANT",
    delay: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Final hourly priced cost per workspace, emitted once the event-time watermark closes the hour.

    Each micro-batch closes the hours that end at or before the watermark (the
    latest start seen in earlier batches minus ``delay``) and appends their rows. A
    record whose hour was already closed by an earlier batch is dropped as too late,
    so every hour is written exactly once. Hours still open when the stream stops
    are emitted by a later run.
    """
    stream = for_product(flatten_usage(stream_table(spark, usage_path, USAGE_SCHEMA, max_files_per_trigger)), product)
    stream = stream.withWatermark("usage_start_time", delay)
    priced = price_usage(stream, prices, how="left")
    agg = priced.groupBy(F.window("usage_start_time", "1 hour").alias("w"), "workspace_id").agg(
        F.count(F.lit(1)).alias("billing_records"),
        money12(F.sum("list_cost")).alias("list_cost"),
    ).select(
        F.col("w.start").alias("hour_utc"),
        F.col("w.end").alias("hour_end_utc"),
        "workspace_id",
        "billing_records",
        "list_cost",
    )
    sink = _append(agg, work_dir)
    return _sink_or_empty(
        spark,
        sink,
        "hour_utc timestamp, hour_end_utc timestamp, workspace_id string, billing_records bigint, "
        "list_cost decimal(38,12)",
    )
