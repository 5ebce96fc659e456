"""Document quality learned from preference pairs with the Bradley-Terry model.

A pair holds an accepted and a rejected document. The model gives every document a
strength, a weighted sum of simple text features, such that the strength difference of
a pair is the log odds that the accepted one wins. A quantile of the strengths then
separates what to keep from what to reject.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from costscope.llm.frames import stored
from costscope.llm.labelled import is_held_out, training_labels

FEATURES = (
    "log_words", "log_word_length", "capitals", "symbols", "shouts", "pipes",
    "stops", "repeated_neighbours", "distinct_words", "repeated_lines", "symbol_share_high", "shout_share_high",
)
SYMBOLS = np.frombuffer(b"#*$%&<>", dtype=np.uint8)
CUT = 0.3
#: About how many documents of the larger class, and at least of the smaller one, are compared with each other.
GROUP_LARGER = 48
GROUP_SMALLER = 8
#: The threshold's rank among all strengths is right to one part in so many.
RANK_PARTS = 100_000


def text_features(text: str | None) -> np.ndarray:
    """The features named in ``FEATURES``, over the whole text; an empty text has zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return np.zeros(len(FEATURES))
    n = len(words)
    byte = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    letters = byte[65:91].sum() + byte[97:123].sum()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    symbols, shouts = byte[SYMBOLS].sum() / n, byte[ord("!")] / n
    return np.array([
        np.log(n),
        np.log(sum(map(len, words)) / n),
        byte[65:91].sum() / (letters + 1),
        np.log1p(symbols),
        np.log1p(shouts),
        np.log1p(byte[ord("|")] / n),
        np.log1p((byte[ord(".")] + byte[ord(",")]) / n),
        sum(map(eq, words, words[1:])) / n,
        np.log(len(set(words)) / n) / np.log(n + 1),
        1 - len(set(lines)) / len(lines),
        float(symbols > 0.1),
        float(shouts > 0.1),
    ])


@dataclass(frozen=True)
class QualityModel:
    """``score = logistic(slope * (strength - threshold) + log odds of CUT)``.

    A document whose strength equals the quantile threshold scores exactly ``CUT``.
    """

    weight: np.ndarray
    threshold: float
    slope: float

    def score(self, text: str | None) -> float:
        margin = self.slope * (float(text_features(text) @ self.weight) - self.threshold) + np.log(CUT / (1 - CUT))
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))


def preference_groups(rows: DataFrame, n_accepted: int, n_rejected: int) -> DataFrame:
    """(accepted, rejected): the features of documents to compare, in small groups that hold every row of ``rows``.

    Each accepted document of a group is preferred to each rejected one. Rows of the smaller class
    join several groups if there are too few of them for all.
    """
    larger, smaller = max(n_accepted, n_rejected), min(n_accepted, n_rejected)
    groups = -(-larger // GROUP_LARGER)
    copies = F.when((F.col("label") > 0) == F.lit(n_accepted <= n_rejected), -(-groups * GROUP_SMALLER // smaller)).otherwise(1)
    dealt = rows.select("features", "label", "key", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    return dealt.groupBy(F.pmod(F.xxhash64("key", "copy"), F.lit(groups)).alias("group")).agg(
        F.collect_list(F.when(F.col("label") > 0, F.col("features"))).alias("accepted"),
        F.collect_list(F.when(F.col("label") <= 0, F.col("features"))).alias("rejected"),
    )


def loss_terms(accepted: np.ndarray, rejected: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Of all pairs of the two: their number, and the sums of the loss's slope and curvature at ``weight``."""
    lead = (accepted[:, None] - rejected[None]).reshape(-1, len(weight))
    lose = 1.0 / (1.0 + np.exp(np.clip(lead @ weight, -500, 500)))
    curve = (lead.T * (lose * (1 - lose))) @ lead
    return np.concatenate([[len(lead)], -lead.T @ lose, curve.ravel()])


def bradley_terry(terms: Callable[[np.ndarray], np.ndarray], ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss of the winners' feature lead, by Newton's method.

    ``terms`` gives the ``loss_terms`` of all pairs at some weights.
    """
    size = len(FEATURES)
    weight = np.zeros(size)
    for _ in range(steps):
        pairs, found = np.split(terms(weight), [1])
        slope = ridge * weight + found[:size] / pairs
        curve = found[size:].reshape(size, size) / pairs + ridge * np.eye(size)
        step = np.linalg.solve(curve, slope)
        weight -= step
        if np.abs(step).max() < 1e-6:
            break
    return weight


def spread_terms(groups: DataFrame, scale: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The ``loss_terms`` of all pairs in ``groups``, summed by Spark, with features divided by ``scale``."""

    def at(weight: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + len(weight) + len(weight) ** 2)
            for batch in batches:
                for sides in zip(batch.column("accepted"), batch.column("rejected")):
                    accepted, rejected = (side.values.flatten().to_numpy().reshape(-1, len(weight)) / scale for side in sides)
                    total += loss_terms(accepted, rejected, weight)
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["terms"])

        return np.sum([row.terms for row in groups.mapInArrow(add, "terms array<double>").collect()], axis=0)

    return at


def middle_above(values: DataFrame, rank: int, n: int) -> float:
    """The middle between the value that has ``rank`` among the ``n`` in ``values``, from 1, and the next larger one."""
    low = values.agg(F.percentile_approx("value", (rank - 0.5) / n, RANK_PARTS)).first()[0]
    high = values.where(F.col("value") > low).agg(F.min("value")).first()[0]
    return low if high is None else (low + high) / 2


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(texts: pd.Series) -> pd.Series:
    return texts.map(text_features, na_action=None)


def fit_features(rows: DataFrame) -> QualityModel:
    """Learn from every row of ``rows`` (key, features, label), where ``key`` deals the rows into groups.

    Spark holds the rows and sums over their pairs; the driver only receives the sums. The
    threshold is the quantile of all strengths at the share of rejected documents. Without both
    classes there is no pair to learn from: every text then scores above the cut, so that
    nothing is rejected without evidence.
    """
    rows = stored(rows)
    deviations = [F.stddev_pop(F.col("features")[i]) for i in range(len(FEATURES))]
    n, n_accepted, *scale = rows.agg(F.count("*"), F.count_if(F.col("label") > 0), *deviations).first()
    if n_accepted in (0, n):
        return QualityModel(np.zeros(len(FEATURES)), -1.0, 1.0)
    scale = np.array([value or 1.0 for value in scale])
    groups = stored(preference_groups(rows, n_accepted, n - n_accepted))
    weight = bradley_terry(spread_terms(groups, scale)) / scale
    strength = sum((F.col("features")[i] * float(w) for i, w in enumerate(weight)), F.lit(0.0))
    return QualityModel(weight, middle_above(rows.select(strength.alias("value")), n - n_accepted, n), 1.0)


def fit(texts: DataFrame) -> QualityModel:
    """Learn from every row of ``texts`` (text, label)."""
    return fit_features(texts.select(F.xxhash64("text").alias("key"), features_of("text").alias("features"), "label"))


def fit_documents(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from all documents that have a label and are outside the held-out fold.

    Labels are joined to the features, so that texts are never shuffled.
    """
    seen = docs.where(~is_held_out(F.col("doc_id"))).select("doc_id", features_of("text").alias("features"))
    return fit_features(seen.join(training_labels(labels, label), "doc_id").select(F.col("doc_id").alias("key"), "features", "label"))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Quality from 0 to 1; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, quality): one row for each row of ``docs``, whose other columns are not used."""
    return docs.select("doc_id", quality_score(model, F.col("text")).alias("quality"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose score reaches the cut."""
    return docs.where(quality_score(model, F.col("text")) >= CUT)
