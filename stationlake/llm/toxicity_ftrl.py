"""Toxicity: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each labelled text is one online step with a learning rate for each
coordinate.  The L1 term keeps a weight at exactly zero until the evidence for
it is strong, so the trained model is a short list of weights that every task
can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.words import FOLDED_CODES, NOT_ALPHANUMERIC, Words, mix, split_words, text_slices

#: Labelled documents that the model is trained on, at most about this many.
TRAINING_ROWS = 12_000
BUCKETS = 1 << 22
ALPHA, BETA, L1, L2 = 1.0, 1.0, 25.0, 1.0
EPOCHS = 4
#: A toxic example weighs as many steps as there are other examples to each, up to this.
MOST_WEIGHT = 9.0
#: Constant of a model that saw no example: every text then scores 0.02.
NO_EXAMPLE = -4.0
#: Bucket of the constant feature that every text has.
BIAS = 0


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of every word, pair of neighbours, and pair with one word between."""
    rows, buckets = [words.rows], [words.hashes]
    for gap in (1, 2):
        if len(words.hashes) > gap:
            same = words.rows[gap:] == words.rows[:-gap]
            rows.append(words.rows[gap:][same])
            buckets.append(mix(words.hashes[:-gap] * np.uint64(2 * gap + 1) + words.hashes[gap:])[same])
    return np.concatenate(rows), (np.concatenate(buckets) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct buckets of every text, as bytes of 32-bit integers."""
    for batch in text_slices(batches):
        rows, buckets = _buckets(split_words(batch.column("text"), NOT_ALPHANUMERIC, FOLDED_CODES))
        distinct = np.unique(rows * BUCKETS + buckets)
        parts = np.split((distinct % BUCKETS).astype(np.int32), np.searchsorted(distinct, np.arange(1, len(batch)) * BUCKETS))
        features = pa.array([p.tobytes() for p in parts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), features], ["doc_id", "toxic", "features"])


def train(examples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Run FTRL-proximal over the examples EPOCHS times; return the buckets with a weight, and the weights."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.where(at == BIAS, z[at], np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0))
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    toxic = sum(label for _, label in examples)
    toxic_weight = min(MOST_WEIGHT, max(1.0, (len(examples) - toxic) / max(toxic, 1)))
    for _ in range(EPOCHS):
        for features, label in examples:
            at = np.append(features, BIAS)
            w = weights(at)
            slope = (_sigmoid(w.sum()) - label) * (toxic_weight if label else 1.0)
            rate = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope**2
    used = np.flatnonzero((np.abs(z) > L1) | (np.arange(BUCKETS) == BIAS))
    return used, weights(used)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Train on rows of (doc_id, text, toxic), in the order of a hash of doc_id.

    The rows must be a bounded sample: features are made in parallel, then one
    task goes through them.  Without rows the model is the constant NO_EXAMPLE.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(features, np.int32), label)
            for batch in batches
            for features, label in zip(batch.column("features").to_pylist(), batch.column("toxic").to_pylist())
        ]
        used, weights = train(examples)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights, pa.float64())], ["bucket", "weight"])

    featured = labelled.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    featured = featured.mapInArrow(_features, "doc_id long, toxic int, features binary")
    if featured.isEmpty():
        return np.array([BIAS]), np.array([NO_EXAMPLE])
    ordered = featured.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic", "features")
    model = ordered.mapInArrow(learn, "bucket long, weight double").toPandas().sort_values("bucket")
    return model["bucket"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Probability that each whole text is toxic; null and empty texts get the constant's."""
    used, weights = model

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = np.zeros(BUCKETS, bool)
        weighted[used] = True
        bias = weights[used == BIAS].sum()
        for batch in text_slices(batches):
            rows, buckets = _buckets(split_words(batch.column("text"), NOT_ALPHANUMERIC, FOLDED_CODES))
            counts = weighted[buckets]
            distinct = np.unique(rows[counts] * BUCKETS + buckets[counts])
            worth = weights[np.searchsorted(used, distinct % BUCKETS)]
            total = bias + np.bincount(distinct // BUCKETS, worth, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_sigmoid(total))], ["doc_id", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(apply, "doc_id long, score double")


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on labelled documents outside the held-out fifth and score every document.

    A document is held out if crc32 of its id as text is divisible by 5.  Of
    the other labelled ones about TRAINING_ROWS, chosen by a hash of the id,
    train the model.  Repeated rows are scored alike.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    marked = labels.where("toxic is not null").where(~held_out).select("doc_id", "toxic")
    share = TRAINING_ROWS / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    model = fit(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scored = score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document of the ``documents`` table, learned from ``labels``."""
    return score_toxicity(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
