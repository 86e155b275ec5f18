"""Vectors compressed to one byte for each part: the nearest entry of that part's codebook.

The nearest entry is found by slice and intersect.  For every dimension the
entries are sorted by their coordinate, and a 64-bit mask tells for each place
of that order which entries lie before it.  Two masks then give the entries
within a radius of a value, and the intersection over all dimensions gives the
entries of a box around a part.  Only these are measured.  If the nearest of
them is not farther than the radius, no entry outside the box can be nearer;
otherwise the radius doubles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables

PARTS = 16
#: Entries of a codebook; one bit of a mask each.
ENTRIES = 64
#: Times that entries move to the mean of their parts.
ROUNDS = 2
#: Components are multiplied by this and rounded down, so that all sums are exact.
SCALE = 256
#: Scaled components beyond this are cut to it, so that squared distances fit 64 bits.
LARGEST = 1 << 26

MOVED = "part int, entry int, parts long, sums array<long>"


class EntryMasks:
    """The entries of one codebook, sorted along every dimension, with the masks of those that lie before each place."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        gaps = np.abs(entries[:, None] - entries[None]).max(axis=2) + np.where(np.eye(len(entries), dtype=bool), np.iinfo(np.int64).max >> 1, 0)
        #: Half of the usual distance between neighbouring entries: such a box tends to hold few of them.
        self.radius = max(1, int(np.median(gaps.min(axis=1))) // 2) if len(entries) > 1 else 1

    def within(self, parts: np.ndarray, radius: int) -> np.ndarray:
        """Mask of the entries that differ from each part by at most the radius in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            low = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of the nearest entry of every part; the lowest index on ties."""
        found, least = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
        open_, radius = np.arange(len(parts)), self.radius
        while len(open_):
            masks, rows = self.within(parts[open_], radius), open_
            while len(rows):
                some = masks != 0
                masks, rows = masks[some], rows[some]
                lowest = masks & (~masks + np.uint64(1))
                entry = np.log2(lowest.astype(np.float64)).astype(np.int64)
                distance = ((parts[rows] - self.entries[entry]) ** 2).sum(axis=1)
                nearer = distance < least[rows]
                found[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
                masks ^= lowest
            # an entry outside the box differs by more than the radius in some dimension
            open_ = open_[least[open_] > radius * radius]
            least[open_] = np.iinfo(np.int64).max
            radius *= 2
        return found, least


def _parts(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of PARTS equal parts."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), PARTS, -1)


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the whole-number components of every usable vector.

    Left out: null ids, null or empty vectors, null or non-finite components, and
    lengths other than that of the first usable vector by id.
    """
    given = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = given.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
    first = given.agg(F.min(F.struct("vec_id", F.size("vector").alias("length")))["length"]).first()[0]
    if first and first % PARTS:
        raise ValueError(f"vectors of {first} components do not divide into {PARTS} equal parts")
    whole = F.transform("vector", lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x * SCALE, F.lit(1e15)), F.lit(-1e15))), F.lit(LARGEST)), F.lit(-LARGEST)))
    return given.where(F.size("vector") == F.lit(first)).select("vec_id", "label", whole.cast("array<long>").alias("vector"))


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after every entry has moved to the mean of its parts, rounded down; unused ones stay."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in books]
        counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            parts = _parts(batch.column("vector"))
            for p, book in enumerate(masks):
                found, _ = book.nearest(parts[:, p])
                counts[p] += np.bincount(found, minlength=len(book.entries))
                np.add.at(sums[p], found, parts[:, p])
        part, entry = np.nonzero(counts)
        columns = [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["part", "entry", "parts", "sums"])

    width = books.shape[2]
    totals = vectors.select("vector").mapInArrow(total, MOVED).groupBy("part", "entry")
    totals = totals.agg(F.sum("parts").alias("parts"), *[F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"sum_{i}") for i in range(width)])
    books = books.copy()
    for row in totals.collect():  # at most PARTS * ENTRIES rows
        books[row.part, row.entry] = [int(row[f"sum_{i}"]) // row.parts for i in range(width)]
    return books


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks by part, entry and position: the first vectors by id, moved ROUNDS times over all vectors."""
    first = vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(ENTRIES).collect()
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.array([row.vector for row in first], np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    return reduce(lambda books, _: _moved(vectors, books), range(ROUNDS), books)


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (one byte for each part) and error, the squared distances summed over parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = [EntryMasks(book) for book in books]
        for batch in batches:
            parts = _parts(batch.column("vector"))
            codes, errors = np.zeros((len(batch), PARTS), np.uint8), np.zeros(len(batch), np.int64)
            for p, book in enumerate(masks):
                codes[:, p], distance = book.nearest(parts[:, p])
                errors += distance
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, label {label}, code binary, error long")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector of the ``embeddings`` table, with the error summed over its label."""
    vectors = tables.staged(scaled_vectors(tables.read(spark, tables_dir, "embeddings")), "scaled-vectors")
    books = learn_codebooks(vectors)
    codes = tables.staged(encode(vectors, books), "vector-codes")
    labels = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
