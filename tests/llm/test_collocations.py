"""Phrase collocations against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from costscope.llm import collocations
from tests.llm.rows import empty_documents, odd_documents


def counted_one_by_one(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, n in counts.items():
        common = {phrase: a for phrase, a in n.items() if len(phrase) > 1 and a >= 10}
        rows = []
        for phrase, a in common.items():
            if any(100 * b >= 50 * a and phrase in (other[:-1], other[1:]) for other, b in common.items()):
                continue
            cuts = [(10**6 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase), n[phrase[:k]], n[phrase[k:]]))
        found += [(lang, rank, phrase, -a, l, r, totals[lang], -score) for rank, (score, a, phrase, l, r) in enumerate(sorted(rows), 1)]
    return sorted(found)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 4)
    monkeypatch.setattr(collocations, "CHARS_AT_ONCE", 500)
    monkeypatch.setattr(collocations, "BLOCK_CHARS", 2000)
    rng = random.Random(3)
    stock = [" ".join(rng.choice(["New", "york", "city", "of", "the", "a.", "b,", "c\t", "d\n"]) for _ in range(30)) for _ in range(20)]
    rows = [(" ".join(rng.choices(stock, k=rng.randint(1, 4))), rng.choice(["en", "fr", None])) for _ in range(120)] + [(None, "en"), ("", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.mine_collocations(docs).collect())) == counted_one_by_one(rows)


def test_odd_rows_and_empty_tables(spark):
    assert collocations.mine_collocations(odd_documents(spark)).count() == 0
    assert collocations.mine_collocations(empty_documents(spark)).count() == 0
