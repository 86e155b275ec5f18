"""Benchmark overlaps, license notices, the source mix and the whole pipeline."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import corpus_pipeline
from stationlake.llm import decontamination, license_scan, source_mix
from tests.llm.made_texts import documents, empty, prose

ITEMS = "item_id long, text string"


def test_overlaps_survive_replaced_words(spark, monkeypatch):
    item = prose(1, 40)
    words = item.split()
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    rows = [(1, f"{prose(2, 50)} {item.upper()}, {prose(3, 5)}"), (2, f"{prose(4, 9)} {changed}"), (3, " ".join(words[10:23])), (4, " ".join(words[:8])),
            (5, prose(5, 300)), (6, None), (7, ""), (8, " ".join(reversed(words)))]
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], ITEMS)
    docs = documents(spark, rows)
    found = decontamination.find_overlaps(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1), (3, 1)]
    assert next(r.first_word for r in found if r.doc_id == 1) == 50
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [4, 5, 6, 7, 8]
    assert decontamination.find_overlaps(docs, empty(spark, ITEMS)).count() == 0
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", 0)
    assert sorted(decontamination.find_overlaps(docs, benchmark).collect()) == sorted(found)


def test_license_phrases_and_notices(spark):
    rows = [(1, "Under the MIT-License and the mit\nlicense."), (2, "x\nAll   rights, reserved!\ny"), (3, None), (4, "permit licensed apache"),
            (5, "licensed under cc by nc 4 0 for all"), (6, "  GENERAL public LICENSE"), (7, "all rights are mine"), (8, "MİT license")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(documents(spark, rows)).collect()}
    got = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for i, r in found.items()}
    assert got[1] == (8, 2, 2, 6, "mit", "mit")
    assert got[2] == (5, 0, None, None, "", "all-rights-reserved")
    assert got[3] == (0, 0, None, None, "", "")
    assert got[4] == (3, 0, None, None, "", "")
    assert got[5][5] == "cc-by-nc" and got[6] == (3, 1, 0, 0, "gpl", "gpl") and got[7][5] == "" and got[8][1] == 0
    assert license_scan.scan_licenses(empty(spark)).count() == 0


def test_notices_wrapped_over_lines(spark):
    mit = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this file */"""
    apart = "all of them went home\nand the rights to the song\nwere reserved"
    rows = [(1, f"x = 1\n{mit}"), (2, f"{bsd}\nint x;"), (3, mpl), (4, apart), (5, " ".join(reversed(bsd.split())).replace(" in ", "\n" + "word " * 30))]
    found = {r.doc_id: r.labels for r in license_scan.scan_licenses(documents(spark, rows)).collect()}
    assert found == {1: "mit", 2: "bsd", 3: "mpl", 4: "", 5: ""}


def test_notice_join_equals_comparing_every_block(spark):
    notices = [("a", "one two three four five six seven eight nine ten"), ("b", "one eleven")]
    texts = ["one two three four five six seven eight nine", "one two three four five six seven eight", "eleven one", "ten nine eight seven six five four three two x\none"]
    found = {(r.doc_id, r.block, r.label) for r in license_scan.notice_matches(documents(spark, list(enumerate(texts))), notices).collect()}
    want = {(i, b, label) for i, t in enumerate(texts) for b, line in enumerate(t.split("\n")) for label, n in notices
            if len(set(line.split()) & set(n.split())) >= 0.9 * len(n.split())}
    assert found == want


def test_targets_never_pass_their_limit():
    sizes = pd.Series([100, 1000, 0, 50])
    targets = source_mix.target_words(sizes, pd.Series([5.0, 2.0, 1.0, 5.0]))
    assert (targets <= 2 * sizes).all() and abs(targets.sum() - 1725) < 1e-6


def test_quotas_and_permutation_are_exact():
    quotas = np.array([10, 0, 501, 77])
    split = source_mix.split_quotas(quotas, 7)
    assert (split.sum(axis=0) == quotas).all() and split.sum(axis=1).max() - split.sum(axis=1).min() <= 3
    for total in (1, 2, 3, 100, 1025):
        at = source_mix.permute(np.arange(total), np.full(total, total), np.full(total, 9, np.uint64))
        assert sorted(at) == list(range(total))


def test_mix_takes_each_source_to_its_target(spark):
    rows = [(i, prose(i, 20 + i % 300), None, f"s{i % 3}" if i % 5 else None) for i in range(300)] + [(900, None, None, "s0"), (901, "", None, "only empty")]
    docs = documents(spark, rows)
    sizes = source_mix.document_sizes(docs)
    plan = source_mix.plan_sources(sizes)
    spans = source_mix.draw_mix(sizes, plan).toPandas()
    words = {i: len((t or "").split()) for i, t, *_ in rows}
    taken = spans.groupby("doc_id").n_words.sum()
    assert all(n <= 2 * words[i] for i, n in taken.items())
    by_source = taken.groupby({i: s or "none" for i, _, _, s in rows}).sum()
    for source, target in zip(plan["source"].fillna("none"), plan["target"]):
        assert abs(by_source.get(source, 0) - target) <= source_mix.BLOCK_WORDS
    again = source_mix.draw_mix(sizes, plan).toPandas()
    order = ["doc_id", "shard", "place", "first_word"]
    assert spans.sort_values(order).reset_index(drop=True).equals(again.sort_values(order).reset_index(drop=True))
    mixed = source_mix.mix_documents(docs).toPandas()
    assert mixed["text"].str.split().str.len().sum() == taken.sum()
    assert source_mix.mix_documents(empty(spark)).count() == 0


def test_shards_hold_the_dealt_blocks_in_shuffled_order(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARDS", 5)
    docs = documents(spark, [(i, prose(i, 30 + i % 90), None, f"s{i % 3}") for i in range(200)])
    plan = source_mix.plan_sources(source_mix.document_sizes(docs))
    dealt = source_mix.split_quotas(plan["quota"].to_numpy(), 5)
    shards = source_mix.mix_documents(docs).rdd.glom().collect()
    assert len(shards) == 5
    for n, rows in enumerate(shards):
        order = [(r.place, r.piece) for r in rows]
        assert {r.shard for r in rows} == {n} and order == sorted(order) and len(set(order)) == len(order)
        blocks = {r.place: r.source for r in rows}
        assert [list(blocks.values()).count(s) for s in plan["source"]] == dealt[n].tolist()
        assert sum(a != b for a, b in zip(list(blocks.values()), list(blocks.values())[1:])) > 5


def test_long_items_and_repeated_words_give_small_seeds(spark):
    item = prose(1, 20_000).split()
    items = [(1, " ".join(item)), (2, "la " * 5000)]
    seeds = decontamination._item_seeds(spark.createDataFrame(items, ITEMS))
    sizes = {r.item_id: r for r in seeds.groupBy("item_id").agg(F.count("*").alias("n"), F.max(F.size("around")).alias("words")).collect()}
    assert sizes[1].n < 2 * len(item) and sizes[1].words == sizes[2].words == decontamination.REACH and sizes[2].n < 50
    rows = [(1, " ".join(item[-13:])), (2, " ".join(item[:13])), (3, " ".join(item[9000:9013])), (4, "la " * 3000), (5, " ".join(item[:9]))]
    found = decontamination.find_overlaps(documents(spark, rows), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.most_equal) for r in found} == {(1, 1, 0, 13), (2, 1, 0, 13), (3, 1, 0, 13), (4, 2, 0, 13)}


def test_pipeline_stages_keep_clean_documents(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, prose(500, 30))], ITEMS)
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [(i, prose(i, 60), "aa", "s") for i in range(40)]
    rows = clean + [(100, prose(0, 60), "aa", "s"), (101, None, None, None), (102, f"{prose(77, 20)} {prose(500, 30)}", "aa", "s")]
    docs = documents(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score"]
    assert sorted(r.doc_id for r in docs.collect()) == list(range(40))


def test_overlaps_are_found_wherever_they_lie_in_a_long_text(spark):
    item = " ".join(f"item{i}" for i in range(13))
    filler = [f"word{i}" for i in range(3 * decontamination.STRETCH_WORDS)]
    edge = decontamination.STRETCH_WORDS
    places = [0, *range(edge - 14, edge + 3), 2 * edge - 6, len(filler)]
    texts = [(at, " ".join([*filler[:at], item, *filler[at:]])) for at in places]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_overlaps(documents, benchmark).where("most_equal = 13").collect()
    assert {r.doc_id for r in found} == set(places)
    assert all(r.first_word <= r.doc_id <= r.last_word for r in found)


def test_overlaps_are_found_wherever_their_words_are_replaced(spark):
    item = prose(1, 30).split()
    rows, items = [], [(0, " ".join(item))]
    for n, passage, replaced in ((0, item[9:22], 3), (1, prose(2, 9).split(), 2)):
        items += [(n, " ".join(passage))] if n else []
        for gone in combinations(range(len(passage)), replaced):
            changed = " ".join("other" if i in gone else w for i, w in enumerate(passage))
            rows.append((1000 * n + len(rows), f"{prose(3, 12)} {changed} {prose(4, 12)}"))
    found = decontamination.find_overlaps(documents(spark, rows), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((i, i // 1000) for i, _ in rows)
