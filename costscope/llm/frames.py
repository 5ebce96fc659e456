"""Helpers on DataFrames that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costscope.session import fresh_dir, shared_dir

MAX_BROADCAST_ROWS = 1_000_000
TEXTS_AT_ONCE = 256


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read from there.

    Later steps neither compute it again nor lose it with an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read from there.

    Takes less space than ``stored`` and computes ``df`` once. What Spark shuffled for it is removed at once.
    """
    spark, cleanup = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = fresh_dir(spark, "step"), spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def lookup_side(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """``df``, stored and ready to be joined to a much larger side.

    Its rows are counted, and it is broadcast only if they are few. The large side then stays
    where it is. Else Spark shuffles both sides and splits keys with very many rows. Where a
    row holds a list or a long string, ``weight`` says for how many short rows it counts.
    """
    df = stored(df)
    size = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_ROWS else df


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``doc_ids``; a null id is never in it."""
    return docs.join(lookup_side(doc_ids), "doc_id", "left_anti")


def map_texts(docs: DataFrame, fields: str, prepare: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """``doc_id`` and ``fields`` for each row of ``docs``; other columns are not used.

    ``fields`` declares the new columns as DDL. ``prepare`` runs once in each task and gives the
    function that turns a text into their values. Results leave the task a few hundred texts at
    a time, so its memory does not depend on the size of Spark's batches.
    """
    kept, made = docs.select("doc_id", "text"), StructType.fromDDL(fields)
    columns = to_arrow_schema(made)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(start, TEXTS_AT_ONCE)
                values = [work(text) for text in rows.column("text").to_pylist()]
                arrays = [pa.array([v[i] for v in values], column.type) for i, column in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *arrays], names=["doc_id", *columns.names])

    return kept.mapInArrow(run, StructType([kept.schema["doc_id"], *made]))
