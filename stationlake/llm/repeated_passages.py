"""Substring deduplication: passages of WINDOW words or more that an earlier text already holds.

Every run of WINDOW consecutive words gets a Rabin-Karp hash.  Spark groups the
hashes, and each run but the first in order of (doc_id, position) is a repeat.
Repeated runs that touch or overlap merge into maximal intervals of words.

Hashes travel packed: one row holds all runs of a slice of texts that fall into
one range of the hash space, so a run costs little more than its eight bytes.
Within a slice only the first of equal runs travels, since the others are known
to be repeats; a passage that a third of all texts share thus reaches the
counting task once for each slice, not once for each text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.words import mix, split_words, text_slices, window_hashes

WINDOW = 20
#: Bytes of text whose runs one task counts at a time.
GROUP_BYTES = 12 << 20


def _pack(values: np.ndarray) -> bytes:
    """Compress integers that mostly grow by small steps."""
    steps = np.diff(values, prepend=np.int64(0)).astype(np.int64)
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * n, codec="zstd"), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64)[:, 0]) if n else np.zeros(0, np.int64)


def _intervals(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of WINDOW words, given in order of (doc, start), where they touch or overlap."""
    breaks = np.flatnonzero((docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + WINDOW)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks - 1, [len(docs) - 1]])
    return docs[first], starts[first], starts[last] + WINDOW


def _hash_runs(groups: int):
    """Map slices of texts to packed runs by hash range, and to intervals that repeat within the slice."""
    schema = pa.schema(
        [("part", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary()), ("starts", pa.binary())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = 0
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            first, hashes = window_hashes(words, WINDOW)
            rows = words.rows[first]
            held.append((hashes, batch.column("doc_id").to_numpy()[rows], first - words.first[rows]))
            size += len(hashes)
            if size >= 1 << 20:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    def pack(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        hashes, docs, starts = (np.concatenate(part) for part in zip(*held))
        if (docs[1:] < docs[:-1]).any():
            order = np.argsort(docs, kind="stable")
            hashes, docs, starts = hashes[order], docs[order], starts[order]
        _, earliest = np.unique(hashes, return_index=True)
        again = np.ones(len(hashes), bool)
        again[earliest] = False
        earliest.sort()
        parts = (hashes[earliest] >> np.uint64(32)).astype(np.int64) * groups >> 32
        earliest = earliest[np.argsort(parts, kind="stable")]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(parts, minlength=groups))])
        out = []
        for part in np.flatnonzero(np.diff(bounds)):
            at = earliest[bounds[part] : bounds[part + 1]]
            out.append((int(part), len(at), hashes[at].tobytes(), _pack(docs[at]), _pack(starts[at])))
        if again.any():  # known repeats need no counting: they pass through some task as they are
            at = np.flatnonzero(again)
            out.append((int(hashes[at[0]] % np.uint64(groups)), len(at), None, _pack(docs[at]), _pack(starts[at])))
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*out) if out else [[]] * 5, schema)], schema=schema)

    return run


def _find_repeats(table: pa.Table, groups: int) -> pa.Table:
    """Runs of one hash range that are not the first with their hash, packed by group of documents."""
    runs = [(h, _unpack(d, n), _unpack(s, n)) for _, n, h, d, s in zip(*(c.to_pylist() for c in table.columns))]
    known = [(d, s) for h, d, s in runs if h is None]
    counted = [(np.frombuffer(h, np.uint64), d, s) for h, d, s in runs if h is not None]
    if counted:
        hashes, docs, starts = (np.concatenate(part) for part in zip(*counted))
        order = np.argsort(hashes)
        same = hashes[order[1:]] == hashes[order[:-1]]
        shared = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        shared = shared[np.lexsort((starts[shared], docs[shared], hashes[shared]))]
        repeats = shared[1:][hashes[shared[1:]] == hashes[shared[:-1]]]
        known.append((docs[repeats], starts[repeats]))
    docs, starts = (np.concatenate(part) for part in zip(*known))
    targets = (mix(docs.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
    order = np.lexsort((starts, docs, targets))
    cuts = np.flatnonzero(np.diff(targets[order], prepend=-1)) if len(order) else []
    out = [(int(targets[at[0]]), len(at), _pack(docs[at]), _pack(starts[at])) for at in np.split(order, cuts[1:]) if len(at)]
    types = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], ["part", "n", "docs", "starts"])


def _merge(table: pa.Table) -> pa.Table:
    """Maximal intervals of a group of documents from their repeated runs."""
    runs = [(_unpack(d, n), _unpack(s, n)) for _, n, d, s in zip(*(c.to_pylist() for c in table.columns))]
    docs, starts = (np.concatenate(part) for part in zip(*runs))
    order = np.lexsort((starts, docs))
    docs, begins, ends = _intervals(docs[order], starts[order])
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    bounds = pa.array(np.append(first, len(docs)), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in (begins, ends)]
    return pa.table([pa.array(docs[first], pa.int64()), *lists], ["doc_id", "begins", "ends"])


def repeated_intervals(documents: DataFrame) -> DataFrame:
    """Maximal intervals of words that repeat earlier text: doc_id, begins, ends.

    ``begins`` and ``ends`` are arrays of word positions, from 0, the end not
    included.  Documents without a repeat, null and empty texts have no row.
    ``doc_id`` must tell documents apart; rows that share one count as copies
    of it, and only runs that repeat at another position or id are found.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(volume // GROUP_BYTES) + 1
    runs = rows.mapInArrow(_hash_runs(groups), "part int, n int, hashes binary, docs binary, starts binary")
    repeats = runs.groupBy("part").applyInArrow(
        lambda table: _find_repeats(table, groups), "part int, n int, docs binary, starts binary"
    )
    return repeats.groupBy("part").applyInArrow(_merge, "doc_id long, begins array<long>, ends array<long>")


def remove_intervals(documents: DataFrame, intervals: DataFrame) -> DataFrame:
    """Cut the intervals out of the texts: doc_id, n_words, n_removed, text (kept words joined by one space)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = []
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "text", "begins", "ends"))
            for doc, text, begins, ends in zip(*columns):
                words = text.encode().split()
                kept, at = [], 0
                for begin, end in zip(begins or [], ends or []):
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(intervals.hint("merge"), "doc_id", "left")
    return rows.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")


def document_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document of the ``documents`` table once repeated passages are cut."""
    documents = tables.read(spark, tables_dir, "documents")
    intervals = tables.staged(repeated_intervals(documents), "repeated-passages")
    left = remove_intervals(documents, intervals)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
