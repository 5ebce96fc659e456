"""Quality rules learned from labelled documents as an ordered list of readable conditions.

Sequential covering learns one rule after another. A rule is a conjunction of thresholds on
text statistics. It grows on two thirds of the labelled rows by the condition that tells
rejected documents apart best, and is pruned on the rest. Rows that it covers are then set
aside, and the next rule is learned from what is left. The list becomes one conditional
expression that Spark evaluates on every document's statistics.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import ge, le

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_exclamations", "n_capitals", "n_distinct_words",
)
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` over the whole text; a null text has none of anything.

    ASCII white space parts words. ``n_repeat_words`` counts the words in any window of three
    that occurs twice or more in the text. ``n_dup_lines`` counts lines with a word that equal
    an earlier line.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = np.zeros(len(words) + 2, dtype=bool)
    repeated[: len(windows)] = [seen[w] > 1 for w in windows]
    covered = repeated.copy()
    covered[1:] |= repeated[:-1]
    covered[2:] |= repeated[:-2]
    lines = [line for line in raw.split(b"\n") if line.split(None, 1)]
    continuation = sum(len(w) for w in words) - len(b"".join(words).translate(None, bytes(range(0x80, 0xC0))))
    without = lambda drop: len(raw) - len(raw.translate(None, drop))
    return (
        len(words), sum(map(len, words)) - continuation, without(SYMBOLS), len(lines) - len(set(lines)), int(covered.sum()),
        len(lines), raw.count(b"!"), without(CAPITALS), len(set(words)),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs``' doc_id and the counts of its text."""
    fields = ", ".join(f"{name}: long" for name in COUNTS)

    @F.pandas_udf(f"struct<{fields}>")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(text) for text in texts], columns=COUNTS, dtype="int64")

    return docs.select("doc_id", count("text").alias("counts")).select("doc_id", "counts.*")


def measures() -> dict[str, Column]:
    """What conditions are put on: sizes, and counts in proportion to them."""
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "exclamations_per_word": F.col("n_exclamations") / words,
        "capitals_per_character": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "distinct_words": F.col("n_distinct_words") / words,
        "repeated_lines": F.col("n_dup_lines") / lines,
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    at_least: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        return (ge if self.at_least else le)(rows[self.measure].to_numpy(), self.threshold)

    def __str__(self) -> str:
        return f"{self.measure} {'>=' if self.at_least else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), dtype=bool)


def precision(rule: Rule, rows: pd.DataFrame) -> float:
    """Share of rejected documents among the covered ones, pulled to a half where they are few."""
    bad = rows["bad"].to_numpy()[covers(rule, rows)]
    return (bad.sum() + 1) / (len(bad) + 2)


def grow(rows: pd.DataFrame, names: list[str], cuts: int, max_conditions: int) -> Rule:
    """Adds the condition with the highest information gain until only rejected rows are covered."""
    rule: Rule = ()
    while len(rule) < max_conditions and not rows["bad"].all():
        bad, best, gain = rows["bad"].to_numpy(), None, 1e-9
        before = np.log2(bad.mean())
        for name in names:
            values = rows[name].to_numpy()
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, cuts + 1))):
                for at_least in (True, False):
                    held = bad[Condition(name, at_least, threshold).holds(rows)]
                    if held.any() and (g := held.sum() * (np.log2(held.mean()) - before)) > gain:
                        best, gain = Condition(name, at_least, float(threshold)), g
        if best is None:
            break
        looser = [c for c in rule if (c.measure, c.at_least) == (best.measure, best.at_least)]
        rule = (*(c for c in rule if c not in looser), best)
        rows = rows[best.holds(rows)]
    return rule


def learn_rules(
    rows: pd.DataFrame, names: list[str], max_rules: int = 12, min_precision: float = 0.9, cuts: int = 64
) -> list[Rule]:
    """Ordered rules that each cover rejected rows; ``rows`` has the measures and ``bad``.

    A rule whose precision on the pruning rows is under ``min_precision`` ends the search.
    """
    order = np.random.default_rng(11).permutation(len(rows))
    growing, pruning = rows.iloc[order[len(rows) // 3 :]], rows.iloc[order[: len(rows) // 3]]
    rules: list[Rule] = []
    while len(rules) < max_rules and growing["bad"].any() and not growing["bad"].all():
        rule = grow(growing, names, cuts, max_conditions=4)
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=lambda r: precision(r, pruning), default=())
        if not rule or precision(rule, pruning) < min_precision:
            break
        rules.append(rule)
        growing, pruning = growing[~covers(rule, growing)], pruning[~covers(rule, pruning)]
    return rules


def fit(sample: DataFrame) -> list[Rule]:
    """Rules from ``sample`` (text, label), a bounded set of labelled documents.

    Without both classes there is nothing to learn, and the list is empty.
    """
    counted = text_statistics(sample.select(F.col("label").alias("doc_id"), "text"))
    named = measures()
    rows = counted.select((F.col("doc_id") <= 0).alias("bad"), *[m.alias(n) for n, m in named.items()]).toPandas()
    return learn_rules(rows, list(named))


def passes(rules: list[Rule]) -> Column:
    """True for statistics that no rule covers: the rules in order, as one conditional expression."""
    named, verdict = measures(), F.lit(True)
    for rule in reversed(rules):
        held = F.lit(True)
        for c in rule:
            held = held & (named[c.measure] >= c.threshold if c.at_least else named[c.measure] <= c.threshold)
        verdict = F.when(held, F.lit(False)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id, the counts, ``base_failed`` and ``kept`` for each row of ``docs``.

    Texts that are too short or mostly repetition fail without regard to the learned rules.
    """
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    judged = text_statistics(docs).withColumn("base_failed", too_short | repetitive)
    return judged.withColumn("kept", ~F.col("base_failed") & passes(rules))
