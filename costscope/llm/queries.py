"""Each operator applied to the whole tables of one data folder.

A data folder holds ``documents``, ``labels``, ``benchmark`` and ``pages`` as Parquet.
Every function takes ``(spark, data_dir)`` first, then its own parameters.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costscope.llm import (
    bpe,
    collocations,
    decontamination,
    licenses,
    line_dedup,
    pairwise_quality,
    periodic_runs,
    pseudonyms,
    quality_rules,
    similar_sets,
    simhash,
    toxicity,
    web_text,
)
from costscope.llm.labelled import is_held_out, labelled_sample
from costscope.session import table_path

TRAINING_ROWS = 12_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def predictions(scored: DataFrame, score: str, cut: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col(score).alias("score"),
        (F.col(score) >= cut).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the held-out fold.

    ``training_rows`` bounds the labelled documents the model learns from.
    """
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", training_rows))
    return predictions(toxicity.score_documents(docs, model), "toxicity", 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out fold."""
    docs = table(spark, data_dir, "documents")
    model = pairwise_quality.fit_documents(docs, table(spark, data_dir, "labels"))
    return predictions(pairwise_quality.score_documents(docs, model), "quality", pairwise_quality.CUT)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and in which items'."""
    found = decontamination.find_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    n_hit = F.size("hit_words").cast("long")
    items = F.sort_array(F.transform("item_ids", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    definition = bpe.read_definition(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode_documents(table(spark, data_dir, "documents"), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate group that it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that it or an earlier document already had."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and statements in every document, with labels and a confidence."""
    found = licenses.scan_documents(table(spark, data_dir, "documents"))
    phrase_labels = F.col("phrases.label")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(phrase_labels).alias("base_labels"),
        labels(F.concat(phrase_labels, "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.score"), F.lit(0.0)).alias("score"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Text statistics of every document, and whether fixed and learned quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    rules = quality_rules.fit(labelled_sample(docs, table(spark, data_dir, "labels"), "quality", training_rows))
    return quality_rules.judge_documents(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal values replaced by pseudonyms of the same format.

    Pass a secret ``key``; equal keys give equal pseudonyms from run to run. Without one, the run makes
    its own and forgets it.
    """
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents"), key or secrets.token_hex(32)).select(
        "doc_id",
        "text",
        F.size("kinds").cast("long").alias("n_replaced"),
        F.array_join(F.array_sort(F.array_distinct("kinds")), ",").alias("kinds"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return web_text.extract_pages(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most unusually often."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """For every document, its number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_documents(docs)
    longest = F.array_sort("runs", lambda a, b: F.when(a.length != b.length, b.length - a.length).when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period).cast("int"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run.start, run.length, run.period))
    return found.withColumn("longest", F.get(longest, 0)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of word shingles, and the group of similar documents that it belongs to."""
    return similar_sets.similar_documents(table(spark, data_dir, "documents"))
