"""Benchmark decontamination with spaced-seed hashes.

A spaced seed hashes some of the words in a span and ignores the rest, by a
fixed mask, so a passage still shares hashes after single words were replaced.
Hashes of the benchmark items are joined with those of every position of every
document, and all aligned stretches of an overlap's length around a hit are compared.
Both sides are hashed with every mask at every word, and the masks are chosen so that
wherever the replaced words of an overlap lie, some mask fits between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables

#: Word offsets that each mask reads.
MASKS = ((0, 1, 2, 5), (0, 2, 3, 4))
#: Shorter items are not searched for.
LEAST_ITEM_WORDS = 9
#: An overlap is this many aligned words of an item, at least so many of them equal.
OVERLAP_WORDS = 13
EQUAL_WORDS = 10
#: A text is searched in stretches of this many words, so that the cost of a very long one stays in
#: proportion to its length.
STRETCH_WORDS = 512
#: Words of an item that an overlap around a seed can reach before it, and in all.
REACH_BEFORE = OVERLAP_WORDS - min(max(mask) for mask in MASKS) - 1
REACH = REACH_BEFORE + OVERLAP_WORDS
#: Seeds up to this number are broadcast.  A seed carries REACH words of 8 bytes, however long its item is:
#: with keys and headers under 300 bytes, so at most 90 MB.  More are joined by a shuffle.
BROADCAST_SEEDS = 300_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case; ASCII marks and white space part words."""
    words = F.array_remove(F.split(F.lower(text), _SEPARATORS, -1), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _seed(words: str, mask: int) -> str:
    """Hash of the words that a mask reads at position ``i``."""
    return f"xxhash64({mask}, {', '.join(f'get({words}, i + {offset})' for offset in MASKS[mask])})"


def _seeds(words: str) -> str:
    """Position and hash for every mask at every word where it fits."""
    by_mask = []
    for mask, offsets in enumerate(MASKS):
        positions = f"if(size({words}) <= {max(offsets)}, array(), sequence(0, size({words}) - {max(offsets) + 1}))"
        by_mask.append(f"transform({positions}, i -> struct(i as at, {_seed(words, mask)} as seed))")
    return f"concat({', '.join(by_mask)})"


def _stretches(documents: DataFrame) -> DataFrame:
    """Every text in stretches that share OVERLAP_WORDS - 1 words: doc_id, begin (its first word), words."""
    texts = documents.where("text is not null").select("doc_id", _word_hashes(F.col("text")).alias("all_words"))
    begins = f"sequence(0, greatest(size(all_words) - 1, 0), {STRETCH_WORDS})"
    cut = f"transform({begins}, b -> struct(b as begin, slice(all_words, b + 1, {STRETCH_WORDS + OVERLAP_WORDS - 1}) as words))"
    return texts.select("doc_id", F.expr(f"inline({cut})"))


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    """Seeds of all items, each with the words that overlaps around it can reach.

    Columns: item_id, seed, length (words of an overlap), around (the words),
    before (how many of them precede the seed), lowest and highest (where
    overlaps start, counted from the seed).  Places of an item that repeat its
    own words give one row.
    """
    items = benchmark.where("text is not null").select("item_id", _word_hashes(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= LEAST_ITEM_WORDS)
    seeds = items.select("*", F.expr(f"inline({_seeds('words')})").alias("at", "seed"))
    length = f"least({OVERLAP_WORDS}, size(words))"
    return seeds.selectExpr(
        "item_id",
        "seed",
        f"{length} as length",
        f"slice(words, greatest(at - {REACH_BEFORE}, 0) + 1, least(at, {REACH_BEFORE}) + {OVERLAP_WORDS}) as around",
        f"least(at, {REACH_BEFORE}) as before",
        f"greatest(-at, {OVERLAP_WORDS - REACH_BEFORE} - {length}) as lowest",
        f"least(0, size(words) - {length} - at) as highest",
    ).distinct()


def find_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold benchmark text: doc_id, item_id, first_word, last_word, most_equal.

    One row for each document and item with an overlap: OVERLAP_WORDS words of
    the item (all, if it has fewer) stand in the document with at most
    OVERLAP_WORDS - EQUAL_WORDS replaced.  first_word and last_word are the first
    starts of such overlaps, most_equal the equal words of the best.  Items of
    fewer than LEAST_ITEM_WORDS words, null texts and clean documents give no row.
    """
    seeds = tables.staged(_item_seeds(benchmark), "benchmark-seeds")
    texts = _stretches(documents)
    positions = F.expr(f"inline({_seeds('words')})").alias("at", "seed")
    if seeds.count() <= BROADCAST_SEEDS:
        hits = texts.select("*", positions).join(F.broadcast(seeds), "seed")
    else:
        # positions are shuffled without their words; stretches with a hit get them back
        found = texts.select(F.col("doc_id").alias("_found"), F.col("begin").alias("_begin"), positions).join(seeds, "seed")
        hits = texts.join(found, F.col("doc_id").eqNullSafe(F.col("_found")) & (F.col("begin") == F.col("_begin")))
    starts = F.expr("explode(if(greatest(lowest, -at) > highest, array(), sequence(greatest(lowest, -at), highest)))").alias("start")
    aligned = hits.select("doc_id", "item_id", "begin", "words", "at", "around", "before", "length", starts)
    equal = F.expr(
        "size(filter(zip_with(slice(words, at + start + 1, length), slice(around, before + start + 1, length), (a, b) -> a = b), same -> same))"
    )
    overlaps = aligned.select("doc_id", "item_id", F.expr("begin + at + start").alias("start"), equal.alias("equal"), "length")
    return (
        overlaps.where(F.col("equal") >= F.ceil(F.col("length") * EQUAL_WORDS / OVERLAP_WORDS))
        .groupBy("doc_id", "item_id")
        .agg(F.min("start").cast("long").alias("first_word"), F.max("start").cast("long").alias("last_word"), F.max("equal").alias("most_equal"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any overlap with the benchmark, all columns kept."""
    found = tables.staged(find_overlaps(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps between the ``documents`` and ``benchmark`` tables."""
    return find_overlaps(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
