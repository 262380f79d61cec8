"""Toxicity scores by logistic regression over hashed word features, learned with FTRL-proximal."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcycles.llm.words import LETTERS_AND_DIGITS, Words, mixed, words

#: Number of hashed features; weights are one 32-bit number each, so a model takes 4 MB at most.
FEATURES = 1 << 20
#: Most labelled rows that a model learns from.
TRAINING_ROWS = 10_000
#: Features of fewer training rows than this stay out of the model.
MIN_ROWS = 3
REJECT_SCORE = 0.7


def _features(run: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the row of each.

    They are single words, pairs of neighbours, pairs with one word between, and the first 4 to 9 bytes of longer words,
    by which inflected and compound words share a feature with their stem.
    """
    row_of, h = run.row_of, run.hashes
    found, rows = [h], [row_of]
    for gap, salt in ((1, 11), (2, 13)):
        if len(h) > gap:
            same = row_of[gap:] == row_of[:-gap]
            found.append(mixed(h[:-gap][same] * np.uint64(3) + h[gap:][same] + np.uint64(salt)))
            rows.append(row_of[gap:][same])
    for n in range(4, 10):
        longer = np.flatnonzero(run.ends - run.starts > n)
        found.append(mixed(run.spans(run.starts[longer], run.starts[longer] + n) + np.uint64(17)))
        rows.append(row_of[longer])
    return (np.concatenate(found) & np.uint64(FEATURES - 1)).astype(np.int64), np.concatenate(rows)


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression with a learning rate of its own for each coordinate.

    The L1 term keeps the weight of a coordinate at zero until its gradients add up to more than ``l1``.
    """

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, passes: int = 5) -> tuple[np.ndarray, float]:
        """Weights and intercept; each row is the set of its features, and loses the rare ones."""
        count = np.zeros(FEATURES, np.int32)
        for row in rows:
            count[row] += 1
        for k, row in enumerate(rows):
            rows[k] = row[count[row] >= MIN_ROWS]
        z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
        order = np.random.default_rng(7)
        for _ in range(passes):
            for k in order.permutation(len(rows)):
                at = rows[k]
                w = self.weights(z[at], n[at])
                bias = self.weights(z[-1:], n[-1:], l1=0.0)[0]
                p = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30)))
                g = p - labels[k]
                grown = np.sqrt(n[at] + g * g)
                z[at] += g - (grown - np.sqrt(n[at])) / self.alpha * w
                n[at] += g * g
                grown = np.sqrt(n[-1] + g * g)
                z[-1] += g - (grown - np.sqrt(n[-1])) / self.alpha * bias
                n[-1] += g * g
        return self.weights(z[:-1], n[:-1]).astype(np.float32), float(self.weights(z[-1:], n[-1:], l1=0.0)[0])

    def weights(self, z: np.ndarray, n: np.ndarray, l1: float | None = None) -> np.ndarray:
        l1 = self.l1 if l1 is None else l1
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))


def train(labelled: DataFrame, text: str = "text", label: str = "toxic", max_rows: int = TRAINING_ROWS):
    """A sparse model from rows with a 0/1 ``label``: feature ids, their weights and the intercept.

    It learns in one task from at most ``max_rows`` different texts, chosen by a hash.  Rows without label are left
    out.  Without any labelled row, every score is one half.
    """
    order = F.xxhash64(text, label)
    bounded = (
        labelled.where(F.col(label).isin(0, 1))
        .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"), order.alias("order"))
        .dropDuplicates(["order"])
        .orderBy("order")
        .limit(max_rows)
    )

    def fit(batches):
        rows, labels = [], []
        for batch in batches:
            for run in words(batch.column("text"), LETTERS_AND_DIGITS, fold=True):
                features, row_of = _features(run)
                once = np.unique(row_of * FEATURES + features)
                at = np.searchsorted(once, np.arange(len(run.rows)) * FEATURES)
                rows += np.split((once % FEATURES).astype(np.int32), at[1:-1])
            labels += batch.column("label").to_pylist()
        weights, bias = Ftrl().fit(rows, np.array(labels))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"at": [at], "weights": [weights[at].astype(float)], "bias": [bias]})

    model = bounded.coalesce(1).mapInArrow(fit, "at array<bigint>, weights array<double>, bias double").first()
    if model is None:  # an empty table may have no task
        return np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0
    return np.array(model["at"], np.int64), np.array(model["weights"], np.float32), model["bias"]


def scorer(spark: SparkSession, model):
    """Column function: text to its score from 0 to 1; null and empty texts get the score of no features."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        at, values, bias = sent.value
        weights = np.zeros(FEATURES, np.float32)
        weights[at] = values
        sums = [np.zeros(0)]
        for run in words(texts, LETTERS_AND_DIGITS, fold=True):
            features, rows = _features(run)
            heavy = weights[features] != 0
            once = np.unique(rows[heavy] * FEATURES + features[heavy])  # a feature counts once in a text
            sums.append(
                np.bincount(once // FEATURES, weights[once % FEATURES], minlength=len(run.rows) - 1).astype(float)
            )
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + bias, -30, 30))))

    return score


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scorer(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS):
    """A scorer learned from at most ``max_rows`` different labelled texts outside the held-out third.

    They are chosen by id and hash of the text; only then are their texts looked up, so no other text is shuffled.
    """
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    rows = docs.where(~held_out("doc_id")).select("doc_id", "text", F.xxhash64("text").alias("content"))
    labelled = rows.select("doc_id", "content").distinct().join(known, "doc_id")
    labelled = labelled.groupBy("content", "toxic").agg(F.min("doc_id").alias("doc_id"))  # copies count once
    chosen = labelled.orderBy(F.xxhash64("content", "toxic"), "doc_id").limit(max_rows)
    return scorer(spark, train(rows.join(F.broadcast(chosen), ["doc_id", "content"]), max_rows=max_rows))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity score, and whether it reaches the score for rejection."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    score = toxicity_scorer(spark, docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= REJECT_SCORE).cast("int")
    )
