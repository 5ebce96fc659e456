"""Learned scores: held-out accuracy on texts made up for the test, odd rows, missing labels."""

from __future__ import annotations

import numpy as np
import pytest

from costscope.llm import pairwise_quality, quality_rules, toxicity
from costscope.llm.labelled import is_held_out, labelled_sample
from costscope.llm.queries import quality_scores
from tests.llm.rows import empty_documents, odd_documents, words


def labelled_rows(spark, spoil, n=240):
    """Made-up texts, of which every third is spoilt and has label 0 for quality and 1 for toxicity."""
    texts = [words(80 + i % 60, i) for i in range(n)]
    rows = [(spoil(t) if i % 3 == 0 else t, int(i % 3 != 0)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "text string, label int")


def insult(text):
    """Puts an invented swear word into a text."""
    middle = len(text) // 2
    return f"{text[:middle]} Zwrgh! {text[middle:]}"


def test_toxicity_finds_the_word_that_marks_toxic_texts(spark):
    rows = labelled_rows(spark, insult)
    model = toxicity.fit(rows.selectExpr("text", "1 - label AS label"), n_features=512)
    fresh = [words(100, seed) for seed in range(900, 940)]
    assert all(model.score(text) < 0.5 for text in fresh)
    assert all(model.score(insult(text)) >= 0.5 for text in fresh)
    assert model.score(None) == model.score("") < 0.5


def test_ngrams_of_a_long_text_do_not_depend_on_the_blocks(monkeypatch):
    text = words(500, 3)
    whole = np.unique(np.concatenate(list(toxicity.ngram_buckets(text))))
    monkeypatch.setattr(toxicity, "CHUNK", 64)
    assert (np.unique(np.concatenate(list(toxicity.ngram_buckets(text)))) == whole).all()


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([0, 0], 0.25), ([1, 1], 0.75)])
def test_toxicity_without_both_classes_is_the_smoothed_share(spark, labels, expected):
    sample = spark.createDataFrame([("a b c", label) for label in labels], "text string, label int")
    assert toxicity.fit(sample).score("anything") == pytest.approx(expected)


def test_pairwise_quality_ranks_unseen_texts(spark):
    model = pairwise_quality.fit(labelled_rows(spark, lambda t: t.replace(" ", "!! ").upper()))
    fresh = [words(100, seed) for seed in range(900, 940)]
    assert all(model.score(text) >= pairwise_quality.CUT for text in fresh)
    assert all(model.score(text.replace(" ", "!! ").upper()) < pairwise_quality.CUT for text in fresh)


def test_quality_learns_from_every_labelled_document(spark, tmp_path):
    # Made-up texts: the lowest hashes of doc_id are all good, so only the other rows tell what is poor.
    n = 16_000
    ranked = spark.range(n).selectExpr("id AS doc_id", "row_number() OVER (ORDER BY xxhash64(id)) AS place")
    rows = ranked.selectExpr("doc_id", "int(place <= 15500) AS quality")
    text = "CASE WHEN quality = 1 THEN concat('plain words stand here ', doc_id) ELSE concat('LOUD!! WORDS!! ', doc_id) END AS text"
    rows.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    rows.selectExpr("doc_id", text).write.parquet(f"{tmp_path}/documents.parquet")
    wrong = quality_scores(spark, str(tmp_path)).join(rows, "doc_id").where("predicted <> quality")
    assert wrong.count() == 0


def test_quality_without_both_classes_rejects_nothing(spark):
    docs = odd_documents(spark)
    model = pairwise_quality.fit(spark.createDataFrame([("a", 1)], "text string, label int"))
    assert pairwise_quality.keep_good(docs, model).count() == docs.count()


def test_learned_rules_are_short_and_reject_only_spoilt_texts(spark):
    rules = quality_rules.fit(labelled_rows(spark, lambda t: t.replace(" ", "### ")))
    assert 1 <= len(rules) <= 3 and all(len(rule) <= 4 for rule in rules)
    good, bad = words(100, 901), words(100, 902).replace(" ", "### ")
    docs = spark.createDataFrame([(1, good), (2, bad), (3, "too short")], "doc_id long, text string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_documents(docs, rules).collect()}
    assert judged == {1: (False, True), 2: (False, False), 3: (True, False)}


def test_text_counts():
    text = "a b c x\na b c x\n\n a b c é# <\r\n"
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts(text)))
    assert counts["n_words"] == 12 and counts["word_chars"] == 15
    assert (counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (2, 1, 9)


def test_scores_of_odd_rows(spark):
    docs = odd_documents(spark)
    sample = labelled_rows(spark, insult, 30)
    for scored in (
        toxicity.score_documents(docs, toxicity.fit(sample, n_features=64)),
        pairwise_quality.score_documents(docs, pairwise_quality.fit(sample)),
    ):
        scores = [row[1] for row in scored.collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality_rules.judge_documents(docs, []).count() == docs.count()
    assert quality_rules.judge_documents(empty_documents(spark), []).count() == 0


def test_sample_leaves_out_the_held_out_fold_and_null_labels(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    labels = spark.range(50).selectExpr("id AS doc_id", "CASE WHEN id < 40 THEN 1 END AS toxic")
    labels = labels.unionByName(labels)
    learned = {int(r.text) for r in labelled_sample(docs, labels, "toxic", 1000).collect()}
    held_out = {r.doc_id for r in docs.where(is_held_out(docs.doc_id)).collect()}
    assert learned == set(range(40)) - held_out
    assert labelled_sample(docs, labels, "toxic", 5).count() == 5
