"""Small made-up documents with the oddities that real corpora have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, line string, score double, component_id long"


def words(n: int, seed: int) -> str:
    """``n`` invented words that hardly repeat."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(n))


def odd_documents(spark):
    """Null and empty texts, white space only, a long text, equal texts, a repeated row, no id, clashing column names."""
    long_text = "\n".join(words(300, seed) for seed in range(60))
    texts = [None, "", " \n\t ", long_text, words(40, 1), words(40, 1), "Ünïcode ß 中文 😀  ", "one"]
    rows = [(i, text, None, "x", 0.5, 7) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, words(30, 2), None, None, None, None)], SCHEMA)


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
