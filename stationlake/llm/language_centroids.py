"""Language identification by the nearest of several centroids of each language.

A text is the vector of its byte trigrams, weighted by TF-IDF and scaled to
length one.  Each language is described by the centres of a few clusters of
such vectors, since lists, headings and prose of one language differ.  A text
gets the language of the centroid with the largest cosine, and is rejected if
even that cosine is far below what the language's own texts reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.words import mix, text_bytes, text_slices

#: Documents of each language that its centroids are fitted on, at most about this many.
SAMPLE_PER_LANGUAGE = 1_500
CENTROIDS = 4
BUCKETS = 4096
#: A text is rejected below this share of a low quantile of the cosines of the language's sampled texts.
#: The quantile leaves out odd texts, such as one word repeated, which are as far off as another language.
REJECT_SHARE = 0.9
FLOOR_QUANTILE = 0.05
UNKNOWN = "und"

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _counts(texts: pa.Array) -> np.ndarray:
    """Letter trigrams of each lower-cased text by bucket; every other character counts as a space."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    codes = np.where(_LETTERS[data], data, 32).astype(np.uint64)
    if len(codes) < 3:
        return np.zeros((len(texts), BUCKETS), np.float32)
    keys = codes[:-2] | codes[1:-1] << np.uint64(8) | codes[2:] << np.uint64(16)
    real = (rows[2:] == rows[:-2]) & (codes[1:-1] != 32)
    buckets = (mix(keys[real]) % np.uint64(BUCKETS)).astype(np.int64)
    return np.bincount(rows[2:][real] * BUCKETS + buckets, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


def _vectors(texts: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one; all zero for a text without trigrams."""
    vectors = (_counts(texts) * rarity).astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def trigram_rarity(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all given texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for batch in text_slices(batches, rows=256):
            seen[:-1] += (_counts(batch.column("text")) > 0).sum(axis=0)
            seen[-1] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1), pa.int64()), pa.array(seen)], ["bucket", "seen"])

    totals = documents.select("text").mapInArrow(count, "bucket long, seen long").groupBy("bucket").agg(F.sum("seen").alias("seen"))
    seen = np.zeros(BUCKETS + 1)
    for bucket, n in totals.collect():
        seen[bucket] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters by cosine, started from evenly spaced texts."""
    centres = vectors[np.linspace(0, len(vectors) - 1, k).astype(int)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.stack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i] for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def fit_centroids(labelled: DataFrame, rarity: np.ndarray) -> pd.DataFrame:
    """Centroids of every language, from a sample of rows (doc_id, text, lang).

    The sample is drawn by a hash of the text's id, about SAMPLE_PER_LANGUAGE
    texts for each language, and each language is clustered in a task of its own.
    Returns lang, centroid (bytes of 32-bit floats) and floor, the cosine under
    which a text is rejected.
    """
    volume = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    chosen = (
        labelled.select("doc_id", "lang")
        .join(F.broadcast(volume), "lang")
        .where(chance * F.col("texts") < SAMPLE_PER_LANGUAGE)
        .select("doc_id")
    )

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        texts = pa.array(rows.sort_values(["doc_id", "text"])["text"], pa.large_string())
        vectors = np.concatenate([_vectors(texts.slice(i, 256), rarity) for i in range(0, len(texts), 256)])
        vectors = vectors[vectors.any(axis=1)]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centroid": [], "floor": []})
        centres = _cluster(vectors, min(CENTROIDS, len(vectors)))
        floor = REJECT_SHARE * float(np.quantile((vectors @ centres.T).max(axis=1), FLOOR_QUANTILE))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centres], "floor": floor})

    sampled = labelled.join(F.broadcast(chosen.distinct()), "doc_id")
    fitted = sampled.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary, floor double")
    return fitted.toPandas().sort_values(["lang", "centroid"]).reset_index(drop=True)


def predict_language(documents: DataFrame, rarity: np.ndarray, centroids: pd.DataFrame) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (cosine, 0 to 1) and rejected.

    A null text, or one without a letter, is ``und`` with score 0 and rejected,
    and so is every text if there are no centroids.
    """
    matrix = np.stack([np.frombuffer(c, np.float32) for c in centroids["centroid"]]) if len(centroids) else np.zeros((1, BUCKETS))
    names = np.array(list(centroids["lang"]) or [UNKNOWN], object)
    floors = centroids["floor"].to_numpy(float) if len(centroids) else np.ones(1)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, rows=256):
            texts = batch.column("text")
            cosines = np.clip(_vectors(texts, rarity) @ matrix.T, 0, 1).astype(float)
            best = np.argmax(cosines, axis=1)
            score = cosines[np.arange(len(texts)), best]
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            columns = [
                batch.column("doc_id"),
                pa.array(np.where(lettered, names[best], UNKNOWN), pa.string()),
                pa.array(np.where(lettered, score, 0.0)),
                pa.array(~lettered | (score < floors[best])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "rejected"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn the languages from three quarters of the documents and name each document's.

    A document is held out of learning if crc32 of its id as text is 2 modulo 4.
    Rows without a language teach nothing.  Repeated rows are judged alike.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = documents.where(~held_out).where("lang is not null and text is not null")
    known = known.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    rarity = trigram_rarity(known)
    predicted = predict_language(documents, rarity, fit_centroids(known, rarity))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    return identify_languages(tables.read(spark, tables_dir, "documents"))
