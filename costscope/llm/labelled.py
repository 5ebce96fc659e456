"""Labelled documents for the operators that learn from labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of every labelled document outside the held-out fold.

    Labels that are null are left out, and copies of a label row count once.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents outside the held-out fold.

    The sample is the same for the same labels: it takes the lowest hashes of
    ``doc_id``. ``max_rows`` bounds the side that is broadcast, so the texts are never
    shuffled. A null text counts as empty.
    """
    chosen = training_labels(labels, label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
