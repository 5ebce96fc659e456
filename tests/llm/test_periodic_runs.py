"""Periodic runs against trying every period at every place."""

from __future__ import annotations

import random

from costscope.llm import periodic_runs
from tests.llm.rows import empty_documents, odd_documents


def runs_by_every_period(words: list[bytes]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_every_period():
    rng = random.Random(1)
    for _ in range(1500):
        words: list[bytes] = []
        while len(words) < rng.randint(0, 120):
            part = [rng.choice([b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 7))[: rng.randint(1, 60)]
        assert periodic_runs.find_runs(words) == runs_by_every_period(words)


def test_documents_collapse_to_the_first_period(spark):
    texts = {1: "start " + "say it again " * 5 + "end", 2: "no no no no no", 3: "ha " * 6, 4: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs.collapse_documents(docs).collect()}
    assert rows == {1: ([(1, 15, 3)], "start say it again end"), 2: ([], "no no no no no"), 3: ([(0, 6, 1)], "ha"), 4: ([], "")}


def test_odd_rows_and_empty_tables(spark):
    assert all(not r.runs for r in periodic_runs.collapse_documents(odd_documents(spark)).collect())
    assert periodic_runs.collapse_documents(empty_documents(spark)).count() == 0
