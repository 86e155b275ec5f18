"""License scan: an exact set-similarity join of text blocks with license notices.

A block (a line) matches a notice if it holds at least CONTAINMENT of the
notice's distinct words.  The words of each notice are ordered from rare to
frequent in the whole corpus.  A matching block must hold one of the first few,
the notice's prefix; joining on those words alone finds every match, and the
length and positional filters discard most candidates before words are counted.

Notices are often wrapped, so runs of words that cross line breaks are blocks too,
each as long as the notice it is compared with.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import tables

CONTAINMENT = 0.9

#: Phrases whose every place is counted, and the license each names.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of common license notices.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("public-domain", "free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def phrase_places(documents: DataFrame) -> DataFrame:
    """Word count of every text and the places of PHRASES: doc_id, n_words, places.

    ``places`` is an array of (word, label), words counted from 0; null texts are empty.
    """
    text = F.coalesce("text", F.lit(""))
    pieces = F.split(text, _SEPARATORS, -1)  # one more than the separators, and empty at an end that has one
    n_words = F.size(pieces) - (F.get(pieces, F.lit(0)) == "").cast("int") - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")
    words = F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), _SEPARATORS, -1), "")
    last_words = {phrase.split()[-1] for phrase in PHRASES}
    possible = reduce(Column.__or__, [F.lower(text).contains(word) for word in sorted(last_words)])
    found = documents.select(
        "doc_id", n_words.cast("long").alias("n_words"), F.when(possible, words).otherwise(F.array().cast("array<string>")).alias("words")
    )
    places = []
    for phrase, label in PHRASES.items():
        same = " and ".join(f"words[i + {k}] = '{word}'" for k, word in enumerate(phrase.split()))
        starts = f"filter(sequence(0, size(words) - {len(phrase.split())}), i -> {same})"
        places.append(f"if(size(words) < {len(phrase.split())}, array(), transform({starts}, i -> struct(i as word, '{label}' as label)))")
    return found.select("doc_id", "n_words", F.expr(f"concat({', '.join(places)})").alias("places"))


def wrapped_matches(documents: DataFrame, order: dict[str, int], notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Matches in texts of several lines, by runs of as many words as the notice has.

    ``order`` ranks the notices' words from rare to frequent.  A run that holds
    enough of a notice holds one of its first few in that order, so only runs
    around these are compared.  Returns doc_id, block (the line where a run starts), label
    and containment.
    """
    rows = []
    for label, text in notices:
        words = sorted(set(_split(text)), key=order.get)
        least = ceil(CONTAINMENT * len(words))
        first = words[: len(words) - least + 1]
        rows += [(word, label, words, first, len(_split(text)), least) for word in first]
    index = documents.sparkSession.createDataFrame(
        rows, "word string, label string, notice_words array<string>, first_words array<string>, length int, least int"
    )
    known = F.array(*[F.lit(w) for w in sorted({w for r in rows for w in r[2]})])
    firsts = F.array(*[F.lit(w) for w in sorted({r[0] for r in rows})])
    held = F.array_intersect(F.split(F.lower("text"), _SEPARATORS, -1), known)
    texts = documents.where(F.col("text").contains("\n")).select("doc_id", "text", held.alias("held"))
    # each text meets a notice once, by the first of its words that the text holds
    pairs = texts.withColumn("word", F.explode(F.array_intersect("held", firsts))).join(F.broadcast(index), "word")
    pairs = pairs.where(F.get(F.array_intersect("first_words", "held"), F.lit(0)) == F.col("word"))
    pairs = pairs.where(F.size(F.array_intersect("held", "notice_words")) >= F.col("least"))
    notice = F.struct("label", "notice_words", "first_words", "length", "least")
    pairs = tables.staged(pairs.select("doc_id", "text", notice.alias("notice")), "license-texts")
    tokens = F.transform(
        F.split("text", "\n", -1),
        lambda line, n: F.transform(F.array_remove(F.split(F.lower(line), _SEPARATORS, -1), ""), lambda word: F.struct(word.alias("word"), n.alias("line"))),
    )
    texts = pairs.select("doc_id", "notice.*", F.flatten(tokens).alias("tokens"))
    texts = texts.withColumn("words", F.col("tokens.word")).withColumn("lines", F.col("tokens.line"))
    places = "filter(sequence(0, size(words) - 1), i -> array_contains(first_words, words[i]))"
    around = f"array_distinct(flatten(transform({places}, i -> sequence(greatest(0, i - length + 1), i))))"
    starts = f"filter({around}, i -> array_contains(notice_words, words[i]))"
    runs = f"transform({starts}, i -> struct(lines[i] as block, size(array_intersect(slice(words, i + 1, length), notice_words)) as common))"
    found = texts.select("doc_id", "label", "least", F.size("notice_words").alias("size"), F.expr(f"inline({runs})"))
    return found.where("common >= least").select("doc_id", "block", "label", (F.col("common") / F.col("size")).alias("containment"))


def notice_matches(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Every block that matches a notice: doc_id, block (line number from 0), label, containment."""
    spark = documents.sparkSession
    templates = sorted({(label, frozenset(w for w in _split(text))) for label, text in notices}, key=lambda t: (t[0], sorted(t[1])))
    vocabulary = sorted({word for _, words in templates for word in words})
    known = F.array(*[F.lit(word) for word in vocabulary])
    blocks = documents.where("text is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("block", "line"))
    # only words of some notice can count towards a match, so a block is reduced to those
    held = F.array_intersect(F.split(F.lower("line"), _SEPARATORS, -1), known)
    blocks = blocks.select("doc_id", "block", held.alias("words")).where(F.size("words") > 0)
    blocks = tables.staged(blocks, "license-blocks")

    counts = dict(blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect())  # one row for each notice word
    order = {word: rank for rank, word in enumerate(sorted(vocabulary, key=lambda w: (counts.get(w, 0), w)))}
    prefixes = []
    for number, (label, words) in enumerate(templates):
        ranked, least = sorted(words, key=order.get), ceil(CONTAINMENT * len(words))
        for position, word in enumerate(ranked[: len(ranked) - least + 1]):
            rarer = [w for w in vocabulary if order[w] < order[word]]
            prefixes.append((word, number, label, least, position, ranked, rarer))
    index = spark.createDataFrame(
        prefixes, "word string, notice int, label string, least int, position int, notice_words array<string>, rarer array<string>"
    )
    long_enough = blocks.where(F.size("words") >= min(p[3] for p in prefixes))
    candidates = long_enough.withColumn("word", F.explode("words")).join(F.broadcast(index), "word")
    candidates = candidates.where(F.size("words") >= F.col("least"))
    # every common word is at least as frequent as the first one, and these are all such words of the block
    after = F.size("words") - F.size(F.array_intersect("words", "rarer"))
    candidates = candidates.where(after >= F.col("least"))
    common = F.size(F.array_intersect("words", "notice_words"))
    matches = candidates.where(common >= F.col("least")).select("doc_id", "block", "label", (common / F.size("notice_words")).alias("containment"))
    matches = matches.union(wrapped_matches(documents, order, notices))
    return matches.groupBy("doc_id", "block", "label").agg(F.max("containment").alias("containment"))


def _split(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licenses that every document names or carries a notice of.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word
    (their smallest and largest start, or null), base_labels and labels (distinct,
    sorted, joined by commas; labels adds the matched notices) and score: 1 with a
    phrase, else the best containment, else 0.  Rows that share a doc_id share notices.
    """
    matches = notice_matches(documents).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    named = F.expr("array_sort(array_distinct(transform(places, p -> p.label)))")
    joined = phrase_places(documents).join(matches, "doc_id", "left").withColumn("named", named)
    starts = F.expr("transform(places, p -> cast(p.word as long))")
    labels = F.array_sort(F.array_union("named", F.coalesce("found", F.array().cast("array<string>"))))
    return joined.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document of the ``documents`` table."""
    return scan_licenses(tables.read(spark, tables_dir, "documents"))
