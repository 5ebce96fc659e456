"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Training counts, for every hashed n-gram, in how many toxic and in how many clean
documents it occurs. The log ratio of the two rates scales the n-gram's feature, and
a logistic regression learns one weight for each of the n-grams whose ratio says most.
Scoring hashes every n-gram of a text once and adds up the weights of those present.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (3, 4, 5, 6)
BUCKET_BITS = 20
CHUNK = 1 << 20
#: ASCII characters that part words: all but letters and digits.
PARTS_WORDS = np.array([not chr(c).isalnum() for c in range(128)])
SMOOTHING = 1.0


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text, in blocks that bound the memory of long texts.

    Every run of white space and ASCII punctuation counts as one space, and a space is put
    before and after the text, so that an n-gram can tell where a word ends.
    """
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    parts = PARTS_WORDS[np.minimum(codes, 127)] & (codes < 128)
    codes = np.where(parts, np.uint32(32), codes)[~(parts & np.roll(parts, 1)) | (np.arange(len(codes)) == 0)]
    longest = max(ORDERS)
    for start in range(0, len(codes), CHUNK):
        block = codes[start : start + CHUNK + longest - 1]
        rolled = block
        for n in range(2, longest + 1):
            if len(block) < n:
                break
            rolled = rolled[:-1] * np.uint32(0x01000193) + block[n - 1 :]
            if n in ORDERS:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1)
                yield mixed >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` maps an n-gram's bucket to its feature (0: none); ``weight`` is by feature."""

    slot: np.ndarray
    weight: np.ndarray
    intercept: float

    def present(self, text: str) -> np.ndarray:
        """One flag for each feature that occurs in the text; feature 0 stands for none."""
        found = np.zeros(len(self.weight), dtype=bool)
        for buckets in ngram_buckets(text):
            found[self.slot[buckets]] = True
        found[0] = False
        return found

    def score(self, text: str | None) -> float:
        margin = self.intercept + float(self.weight[self.present(text or "")].sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500))))


def class_counts(sample: DataFrame) -> DataFrame:
    """For every n-gram bucket: the number of toxic and of clean documents that hold it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
                for buckets in ngram_buckets(text):
                    seen[buckets] = True
                totals[int(label > 0)] += seen
        used = np.flatnonzero(totals.any(axis=0))
        yield pd.DataFrame({"bucket": used, "clean": totals[0, used], "toxic": totals[1, used]})

    partial = sample.mapInPandas(count, "bucket long, clean long, toxic long")
    return partial.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def fit(sample: DataFrame, n_features: int = 4096, regularisation: float = 0.0003) -> ToxicityModel:
    """Learn from ``sample`` (text, label), a bounded set of labelled documents.

    ``n_features`` is the number of n-grams that get a weight. Where the sample lacks
    one of the two classes there is nothing to tell apart, and every text gets the
    smoothed share of toxic documents in the sample (0.5 when it is empty).
    """
    sample = sample.persist()
    try:
        sizes = {bool(toxic): n for toxic, n in sample.groupBy(F.col("label") > 0).count().collect()}
        n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
        slot = np.zeros(1 << BUCKET_BITS, dtype=np.int16)
        if not n_toxic or not n_clean:
            prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
            return ToxicityModel(slot, np.zeros(1), float(np.log(prior / (1 - prior))))

        toxic_rate = (F.col("toxic") + SMOOTHING) / (n_toxic + 2 * SMOOTHING)
        clean_rate = (F.col("clean") + SMOOTHING) / (n_clean + 2 * SMOOTHING)
        ratios = class_counts(sample).select("bucket", "toxic", "clean", F.log(toxic_rate / clean_rate).alias("ratio"))
        telling = F.abs("ratio") * F.sqrt(F.col("toxic") + F.col("clean"))
        chosen = ratios.orderBy(telling.desc(), "bucket").limit(n_features).select("bucket", "ratio").toPandas()
        slot[chosen["bucket"].to_numpy()] = np.arange(1, len(chosen) + 1)
        ratio = np.concatenate([[0.0], chosen["ratio"].to_numpy()])

        unweighted = sample.sparkSession.sparkContext.broadcast(ToxicityModel(slot, ratio, 0.0))

        def features(text):
            model = unweighted.value
            used = np.flatnonzero(model.present(text))
            return Vectors.sparse(len(model.weight), used, model.weight[used])

        rows = sample.select(
            F.udf(features, VectorUDT())("text").alias("features"), (F.col("label") > 0).cast("double").alias("label")
        )
        learner = LogisticRegression(regParam=regularisation, maxIter=60, standardization=False)
        learned = learner.fit(rows)
        return ToxicityModel(slot, ratio * learned.coefficients.toArray(), float(learned.intercept))
    finally:
        sample.unpersist()


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that ``text`` is toxic; a null text is scored as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score, na_action=None).astype("float64")

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, toxicity): one row for each row of ``docs``, whose other columns are not used."""
    return docs.select("doc_id", toxicity_score(model, F.col("text")).alias("toxicity"))
