"""Groups of similar documents against a comparison of every two documents."""

from __future__ import annotations

import random

import pytest

from costscope.llm import similar_sets
from tests.llm.rows import empty_documents, odd_documents, words
from tests.test_plans import _final_plan as final_plan


def groups_by_every_pair(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """(size of the set, smallest id of the group) of each document."""
    sets = {}
    for i, text in texts.items():
        found = text.lower().split()
        size = min(5, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("group_sets", [2, 64])
def test_groups_equal_those_of_every_pair(spark, monkeypatch, group_sets):
    monkeypatch.setattr(similar_sets, "GROUP_SETS", group_sets)
    rng = random.Random(4)
    passage = words(30, 1).split()
    texts = {}
    for start in range(12):
        text = words(rng.choice([3, 8, 30, 90]), start).split() + rng.choice([[], passage])
        for _ in range(rng.randint(1, 14)):
            texts[len(texts)] = " ".join(text)
            # Drifts away step by step, so that the ends of a group are not similar.
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice("abcdef")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert found == groups_by_every_pair(texts)


def test_odd_rows_have_defined_groups(spark):
    found = similar_sets.similar_documents(odd_documents(spark)).collect()
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in found}
    assert len(found) == 10
    assert rows[0] == (0, 0) and rows[1] == (0, 1) and rows[2] == (0, 2)
    assert rows[4] == (36, 4) and rows[5] == (36, 4) and rows[7] == (1, 7) and rows[None] == (26, None)
    assert similar_sets.similar_documents(empty_documents(spark)).count() == 0


def test_keys_of_all_documents_are_shuffled_once(spark):
    rows = [(1, 9, [5, 6]), (2, 9, [6, 7]), (2, 9, [6, 7]), (3, 9, [8])]
    found = similar_sets.shared_keys(spark.createDataFrame(rows, "set long, size long, keys array<long>"))
    assert {tuple(r) for r in found.select("key", "set", "size", "n").collect()} == {(6, 1, 9, 3), (6, 2, 9, 3)}
    plan = final_plan(found)
    assert plan.count("ReusedExchange") == 1 and plan.count("Generate explode") == 1, plan
