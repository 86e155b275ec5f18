"""Quality, language, toxicity and page text."""

import random

import numpy as np
import pytest

from stationlake.llm import language_centroids, page_text, quality_forest, toxicity_ftrl
from tests.llm.made_texts import documents, empty, prose

LABELS = "doc_id long, quality int, toxic int"


def test_quality_drops_labelled_kinds_of_junk(spark):
    good = [(i, prose(i, 80) + ".") for i in range(120)]
    junk = [(i, " ".join(w + "###$$$" for w in prose(i, 80).split())) for i in range(200, 240)]
    odd = [(900, None), (901, ""), (902, "short text"), (903, "same " * 100), (904, prose(1, 9000))]
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in good[:90]] + [(i, 0, 0) for i, _ in junk[:30]] + [(None, None, None)], LABELS)
    rows = {r.doc_id: r for r in quality_forest.score_quality(documents(spark, good + junk + odd), labels).collect()}
    assert len(rows) == len(good + junk + odd)
    assert np.mean([rows[i].kept for i, _ in good]) > 0.9
    assert not any(rows[i].kept for i, _ in junk)
    assert rows[900].n_words == rows[901].n_words == 0 and rows[900].base_failed
    assert rows[903].n_repeat_words == 100 and rows[903].base_failed and rows[904].n_words == 9000


def test_quality_without_labels_is_the_base_rule(spark):
    docs = documents(spark, [(1, prose(1, 60)), (1, prose(1, 60)), (2, "few")])
    rows = quality_forest.score_quality(docs, empty(spark, LABELS)).collect()
    assert sorted((r.doc_id, r.kept) for r in rows) == [(1, True), (1, True), (2, False)]
    assert quality_forest.score_quality(empty(spark), empty(spark, LABELS)).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    alphabets = {"aa": "lorem ipsum dolor ", "bb": "quixo zanty wubble ", "cc": "ähmü ßöta üllen "}
    rows = [(i, words * (i % 7 + 1) + prose(i, 3, words[:4]), lang, "s") for i, (lang, words) in enumerate(list(alphabets.items()) * 40)]
    odd = [(990, None, "aa", None), (991, "12345 !!", None, None), (992, "Привет мир это другой язык совсем", None, None)]
    found = {r.doc_id: r for r in language_centroids.identify_languages(documents(spark, rows + odd)).collect()}
    assert all(found[r[0]].lang_pred == r[2] for r in rows)
    assert {found[990].lang_pred, found[991].lang_pred} == {"und"} and found[990].score == 0
    assert found[992].rejected and not any(found[r[0]].rejected for r in rows)
    assert language_centroids.identify_languages(empty(spark)).count() == 0


def test_texts_of_an_unlearned_language_are_rejected(spark):
    rng = random.Random(4)
    # invented languages that share their letters
    words = {lang: ["".join(rng.choices("abcde", k=rng.randrange(3, 8))) for _ in range(60)] for lang in ("aa", "bb", "cc")}
    rows = [(i, " ".join(rng.choices(words[lang], k=80)), lang if lang != "cc" else None, None) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    found = {r.doc_id: r.rejected for r in language_centroids.identify_languages(documents(spark, rows)).collect()}
    assert [found[i] for i, *_ in rows] == [lang is None for _, _, lang, _ in rows]


def test_toxicity_is_learned_for_held_out_texts(spark):
    # "vilx" and "grubo" are invented stand-ins for insults
    insults = ("vilx", "grubo")
    rows = [(i, prose(i, 30) + (f" {insults[i % 2]}, {prose(-i, 5)}" if i % 3 == 0 else "")) for i in range(900)]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in rows] + [(5000, None, None)], LABELS)
    scored = toxicity_ftrl.score_toxicity(documents(spark, rows + [(2000, None), (2001, "")]), labels).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 900]
    assert len(scored) == 902 and held
    assert np.mean([r.predicted == int(r.doc_id % 3 == 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in scored)


def test_toxicity_without_examples_flags_nothing(spark):
    docs = documents(spark, [(1, "any text"), (2, None)])
    assert {r.predicted for r in toxicity_ftrl.score_toxicity(docs, empty(spark, LABELS)).collect()} == {0}


PAGES = [
    ("", ""),
    (None, ""),
    ("<nav><a href=x>Home</a></nav><article><h1>A &eacute;</h1><p>Two  <b>wo</b>rds\n here</p><p>End.</article><footer>&copy; x</footer>", "A é Two words here End."),
    ("<script>var a='<p>no</p>';</script><article><p>Text &amp; more<div class='ad'>Buy this now</div><p>Last</p></article>", "Text & more Last"),
    ("<article><p>Body text</p><section id=comments><p>I liked reading this very much indeed</p></section></article>", "Body text"),
    ("<article><p>unclosed <b>bold<br><p>next", "unclosed bold next"),
]


@pytest.fixture(scope="module")
def extracted(spark):
    pages = spark.createDataFrame([(i, f"u{i}", html) for i, (html, _) in enumerate(PAGES)], "page_id long, url string, html string")
    return {r.page_id: r for r in page_text.extract_text(pages).collect()}


@pytest.mark.parametrize("i", range(len(PAGES)))
def test_main_text(extracted, i):
    assert extracted[i].text == PAGES[i][1]
    assert extracted[i].n_chars == len(PAGES[i][1])
