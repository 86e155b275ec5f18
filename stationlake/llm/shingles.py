"""Sets of word shingles: hashed from whole texts, and compared pair by pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.llm.words import FOLDED_CODES, Words, mix, split_words, text_slices, window_hashes

#: Hashing takes many times the memory of the text, so few texts are taken at once.
SLICE_BYTES = 1 << 18

_SEEDS = np.random.default_rng(12).integers(1, 2**63, 2, dtype=np.uint64)


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every distinct run of ``size`` words, in order; a shorter text is one run."""
    first, hashes = window_hashes(words, size)
    rows = words.rows[first]
    lengths = np.diff(words.first)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = [mix(np.array([_fold(words.hashes[words.first[r] : words.first[r + 1]])], np.uint64))[0] for r in short]
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _fold(hashes: np.ndarray) -> int:
    """One number for a short sequence of word hashes, by order and length."""
    total = len(hashes)
    for value in hashes.tolist():
        total = (total * 0x100000001B3 + value) % 2**64
    return total


def set_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The sets of :func:`shingle_sets` for batches of doc_id and text, a few texts at a time."""
    for batch in text_slices(batches, size=SLICE_BYTES):
        rows, hashes = distinct_shingles(split_words(batch.column("text"), codes=FOLDED_CODES), size)
        sizes = np.bincount(rows, minlength=len(batch))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        filled = np.flatnonzero(sizes)
        prints = np.zeros((2, len(batch)), np.uint64)
        for i in range(2 if len(filled) else 0):
            prints[i, filled] = np.add.reduceat(mix(hashes ^ _SEEDS[i]), bounds[filled])
        packed = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
        columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(p.view(np.int64)) for p in prints), packed]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_high", "set_low", "shingles"])


def shingle_sets(documents: DataFrame, size: int) -> DataFrame:
    """The shingles of every whole text as sorted 64-bit hashes, back to back.

    Returns doc_id, n_shingles, set_high and set_low (equal for equal sets), and
    shingles.  Letters A to Z count as lower case; null texts have no shingles.
    """
    rows = documents.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(lambda batches: set_batches(batches, size), "doc_id long, n_shingles long, set_high long, set_low long, shingles binary")


def similar_pairs(pairs: DataFrame, similarity: int) -> DataFrame:
    """The rows whose sets ``one`` and ``other`` agree in at least ``similarity`` hundredths of their union.

    Returns the other columns of those rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, other in zip(batch.column("one"), batch.column("other")):
                a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                merged = np.concatenate([a, b])
                merged.sort(kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                similar.append(100 * common >= similarity * (len(merged) - common))
            yield batch.select(kept.names).filter(pa.array(similar, pa.bool_()))

    kept = pairs.drop("one", "other").schema
    return pairs.mapInArrow(run, kept)
