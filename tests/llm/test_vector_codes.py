"""Vector codes against a plain search of every codebook entry."""

import math
import random

import numpy as np

from stationlake.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def brute_codes(vectors):
    """Codebooks and (code, error) by id, with Python integers only."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(vectors.items())}
    width = len(next(iter(whole.values()))) // 16
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(16)] for i, v in whole.items()}
    books = [[parts[i][p] for i in list(parts)[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(2):
        for p, book in enumerate(books):
            members = {}
            for v in parts.values():
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            books[p] = [tuple(sum(c) // len(members[k]) for c in zip(*members[k])) if k in members else e for k, e in enumerate(book)]
    codes = {}
    for i, v in parts.items():
        found = [nearest(v[p], books[p]) for p in range(16)]
        codes[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found))
    return books, codes


def made_vectors(n, length=32, seed=1):
    rng = random.Random(seed)
    values = [float(np.float32(rng.gauss(0, 0.2))) for _ in range(40)]
    return {7 * i - 50: [rng.choice(values) for _ in range(length)] for i in range(n)}


def check(spark, vectors, odd=()):
    rows = [(i, v, 1, "extra") for i, v in vectors.items()] + list(odd)
    scaled = vector_codes.scaled_vectors(spark.createDataFrame(rows, VECTORS).repartition(4))
    books = vector_codes.learn_codebooks(scaled)
    expected, codes = brute_codes(vectors)
    assert books.tolist() == [[list(entry) for entry in book] for book in expected]
    assert {r.vec_id: (r.code.hex(), r.error) for r in vector_codes.encode(scaled, books).collect()} == codes


def test_codes_equal_plain_search(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1, ""), (901, [None] * 32, 1, ""), (902, [nan] * 32, None, ""), (903, [-inf] + [0.0] * 31, 1, ""), (None, [0.0] * 32, 1, "")]
    odd += [(904, [], 1, ""), (905, [0.0] * 16, 1, "")]
    check(spark, made_vectors(300), odd)


def test_fewer_vectors_than_entries_and_equal_ones(spark):
    check(spark, made_vectors(5) | {100 + i: [0.5] * 32 for i in range(4)})


def test_far_outliers(spark):
    check(spark, made_vectors(80) | {1000: [50_000.0] * 32, 1001: [-50_000.0] * 16 + [0.001] * 16})


def test_no_usable_vectors(spark):
    scaled = vector_codes.scaled_vectors(spark.createDataFrame([(1, None, 1, "")], VECTORS))
    books = vector_codes.learn_codebooks(scaled)
    assert vector_codes.encode(scaled, books).count() == 0
