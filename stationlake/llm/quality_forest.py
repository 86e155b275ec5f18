"""Quality filter: an isolation forest over rule statistics of whole texts.

Rule statistics (symbols, repeated lines and words, capitals, marks, word
length) are counted for every text.  A forest of random splits is grown on
labelled good documents; a document that few splits part from them is an
anomaly.  The path length below which documents are dropped is the one that
best separates the labelled good documents from the labelled bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables
from stationlake.llm.words import covered, mix, split_words, text_slices, window_hashes

#: Labelled documents that the forest is grown and calibrated on, at most about this many.
LABELLED_ROWS = 20_000
TREES = 200
SAMPLE_PER_TREE = 256
#: A split is drawn from the range of the values at hand, widened by this share on both sides,
#: so that values beyond all good documents can be parted from them.
MARGIN = 0.5
MIN_WORDS = 50
#: Added to the lines and words of a text before repeats are divided by them, so that one
#: repeated line in a short text does not count as much as many in a long one.
FEW_LINES = 20
FEW_WORDS = 200

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

_bytes = np.arange(256)
_SYMBOLS = np.isin(_bytes, list(b"#*$%&|<>"))
_CAPITALS = (_bytes >= 65) & (_bytes <= 90)
_MARKS = np.isin(_bytes, [b for b in range(33, 127) if not chr(b).isalnum()])


def rule_statistics(documents: DataFrame) -> DataFrame:
    """Count the rule statistics of every whole text; null texts count as empty.

    Returns doc_id and the columns of STATISTICS (all long), one row per input row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = split_words(batch.column("text"))
            inside = np.repeat(np.tile([False, True], len(words.starts) + 1)[:-1], _gaps(words.starts, words.ends, len(words.data)))
            starts, hashes = window_hashes(words, 3)
            keys = hashes ^ mix(words.rows[starts].astype(np.uint64) + np.uint64(1))
            _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
            repeated = covered(starts[times[inverse] > 1], 3, len(words.hashes))
            lines = [_count_lines(text) for text in batch.column("text").to_pylist()]
            columns = [
                np.diff(words.first),
                words.per_row(inside & ((words.data & 0xC0) != 0x80)),
                words.per_row(_SYMBOLS[words.data]),
                [repeats for _, repeats in lines],
                words.per_row(repeated) if len(repeated) else np.zeros(len(batch), np.int64),
                [n for n, _ in lines],
                words.per_row(_CAPITALS[words.data]),
                words.per_row(_MARKS[words.data]),
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *STATISTICS]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(count, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


def _gaps(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Lengths of the stretches outside and inside words, in turn."""
    edges = np.empty(2 * len(starts) + 2, np.int64)
    edges[0], edges[-1], edges[1:-1:2], edges[2:-1:2] = 0, n, starts, ends
    return np.diff(edges)


def _count_lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines), len(lines) - len(set(lines))


def _features(statistics: np.ndarray) -> np.ndarray:
    """Shares that do not depend on a text's length, from rows of STATISTICS."""
    words, chars, symbols, dup_lines, repeats, lines, capitals, marks = statistics.astype(float).T
    words, chars, lines = (np.maximum(x, 1) for x in (words, chars, lines))
    return np.stack(
        [
            symbols / words,
            dup_lines / (lines + FEW_LINES),
            repeats / (words + FEW_WORDS),
            capitals / chars,
            marks / words,
            chars / words,
        ],
        axis=1,
    )


def _grow(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple:
    """A random tree: (feature, threshold, left, right), or (path length,) at a leaf."""
    low, high = points.min(axis=0), points.max(axis=0)
    open_features = np.flatnonzero(high > low)
    if depth == 0 or len(points) <= 1 or not len(open_features):
        return (_mean_path(len(points)),)
    feature = rng.choice(open_features)
    pad = MARGIN * (high[feature] - low[feature])
    threshold = rng.uniform(low[feature] - pad, high[feature] + pad)
    left = points[:, feature] < threshold
    if left.all() or not left.any():
        inner = _grow(points, depth - 1, rng)
        return (feature, threshold, inner, (0.0,)) if left.all() else (feature, threshold, (0.0,), inner)
    return (feature, threshold, _grow(points[left], depth - 1, rng), _grow(points[~left], depth - 1, rng))


def _mean_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` points."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(good: np.ndarray, seed: int = 7) -> list[tuple]:
    """Grow TREES trees, each on a random sample of the good documents' features."""
    rng = np.random.default_rng(seed)
    size = min(SAMPLE_PER_TREE, len(good))
    depth = int(np.ceil(np.log2(max(size, 2)))) + 2
    return [_grow(good[rng.choice(len(good), size, replace=False)], depth, rng) for _ in range(TREES)]


def path_lengths(forest: list[tuple], features: np.ndarray) -> np.ndarray:
    """Mean number of splits that part each row from the good documents."""
    total = np.zeros(len(features))

    def follow(node: tuple, rows: np.ndarray, depth: int) -> None:
        if not len(rows):
            return
        if len(node) == 1:
            total[rows] += depth + node[0]
            return
        feature, threshold, left, right = node
        goes_left = features[rows, feature] < threshold
        follow(left, rows[goes_left], depth + 1)
        follow(right, rows[~goes_left], depth + 1)

    for tree in forest:
        follow(tree, np.arange(len(features)), 0)
    return total / max(len(forest), 1)


def calibrate(good: np.ndarray, bad: np.ndarray) -> float:
    """Path length that separates labelled good from bad documents best.

    The best threshold has the highest sum of the share of good documents at
    or above it and of bad ones below it; midway between neighbours, ties to the lowest.
    """
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[-np.inf], (values[1:] + values[:-1]) / 2])
    kept = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    dropped = np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmax(kept + dropped)])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document: its statistics, path length, and whether it is kept.

    ``base_failed`` marks texts of fewer than MIN_WORDS words or with more than
    half of their words in repeated three-word windows; they are never kept.
    Without labelled good documents there is no forest and the base rule alone
    decides; without labelled bad ones no path length is too short.  Null and
    empty texts have zero statistics.  Repeated rows are judged alike.
    """
    statistics = tables.staged(rule_statistics(documents), "rule-statistics")
    marked = labels.where("quality is not null").select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
    share = LABELLED_ROWS / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    known = statistics.join(F.broadcast(chosen), "doc_id").where(f"n_words >= {MIN_WORDS}")
    rows = known.toPandas().sort_values(["doc_id", "quality", *STATISTICS])
    features, good = _features(rows[STATISTICS].to_numpy()), rows["quality"].to_numpy() == 1
    forest = grow_forest(features[good]) if good.any() else []
    lengths = path_lengths(forest, features)
    shortest = calibrate(lengths[good], lengths[~good]) if forest else -np.inf

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.stack([batch.column(s).to_numpy() for s in STATISTICS], axis=1)
            path = path_lengths(forest, _features(values))
            failed = (values[:, 0] < MIN_WORDS) | (100 * values[:, 4] > 50 * values[:, 0])
            extra = [pa.array(failed), pa.array(~failed & (path >= shortest)), pa.array(path)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "base_failed", "kept", "path_length"])

    schema = "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS) + ", base_failed boolean, kept boolean, path_length double"
    return statistics.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdict on every document of the ``documents`` table, calibrated from ``labels``."""
    judged = score_quality(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "labels"))
    return judged.select("doc_id", *STATISTICS[:5], "base_failed", "kept", "path_length")
