"""Turns raw documents into clean training tokens, one stage after another.

Every stage takes ``(spark, docs, data_dir)``. All but the last return documents with the
columns they came with; the last returns their tokens. ``run`` writes the result of each
stage as Parquet in the cluster's shared folder and reads it again for the next one, so a
lost executor never sends the job back beyond the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm import bpe, decontamination, line_dedup, pairwise_quality, simhash
from costscope.llm.queries import table
from costscope.session import fresh_dir


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose learned quality score reaches the cut."""
    return pairwise_quality.keep_good(docs, pairwise_quality.fit_documents(docs, table(spark, data_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one already has."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, ids, decoded) of each document, by the tokenizer in the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_documents(docs, bpe.read_definition(path))


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of the documents in ``data_dir`` that pass all stages."""
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
