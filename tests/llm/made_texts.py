"""Small made-up corpora for the tests: invented words, no real text."""

import random

from pyspark.sql import types as T

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(seed, n, vocabulary="lorem"):
    """``n`` invented words that depend on the seed only."""
    rng = random.Random(seed)
    return " ".join(f"{vocabulary}{rng.randrange(10**6)}" for _ in range(n))


def documents(spark, rows):
    """A documents table from (doc_id, text) or (doc_id, text, lang, source), with a clashing extra column."""
    full = [(*r, *(None,) * (4 - len(r)), None, "extra") for r in rows]
    return spark.createDataFrame(full, DOCUMENTS)


def empty(spark, schema=DOCUMENTS):
    return spark.createDataFrame([], T._parse_datatype_string(schema) if isinstance(schema, str) else schema)
