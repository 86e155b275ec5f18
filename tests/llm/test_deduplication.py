"""Near duplicates, shared lines and repeated passages against brute force."""

import hashlib
import random

from pyspark.sql import functions as F

from stationlake.llm import line_runs, near_duplicates, repeated_passages
from stationlake.llm.components import connected_components
from tests.llm.made_texts import documents, empty, prose


def edited(text, seed, share):
    rng = random.Random(seed)
    return " ".join(f"new{rng.random()}" if rng.random() < share else w for w in text.split())


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    return component


def test_near_duplicates_equal_all_pairs(spark):
    base = prose(1, 200)
    rows = [(i, edited(base, i, 0.004 * i)) for i in range(12)]
    rows += [(20, base.upper()), (21, base), (22, None), (23, ""), (24, "Two words"), (25, "two  WORDS"), (26, "words two")]
    rows += [(30 + i, prose(100 + i, 60)) for i in range(20)]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents(spark, rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == brute_components(rows)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(shingles(t)) for i, t in rows}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def test_near_copies_among_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HUB_PARTS", 1)  # crowds the keys with few pages
    template = prose(1, 170).split()
    rows = []
    for i in range(100):
        page = template + prose(1000 + i, 35).split()
        at = random.Random(i).randrange(5, 145)
        rows += [(i, " ".join(page)), (1000 + i, " ".join(page[:at] + prose(2000 + i, 20).split() + page[at + 20 :]))]
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(documents(spark, rows)).collect()}
    assert found == {i: i % 1000 for i, _ in rows} == brute_components(rows)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.group_near_duplicates(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(40), 40)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r.component for r in near_duplicates.connected_components(links).where("node != 0").collect()} == {0}


def test_components_of_groups_linked_in_many_tasks(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), 1000 + rng.randrange(40)) for _ in range(500)] + [(2000 + rng.randrange(90), 2000 + rng.randrange(90)) for _ in range(60)]
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(31)).collect()
    assert sorted(map(tuple, found)) == sorted((n, low) for n, low in least.items() if n != low)


def test_shared_lines_stay_only_in_the_last_document(spark):
    shared, rare, short = prose(5, 6), prose(6, 6), "short line"
    rows = [(i, f"{prose(i, 8)}\n  {shared.upper() if i % 2 else shared}\t\n{short}") for i in range(1, 8)]
    rows += [(i, f"{rare}\n") for i in range(10, 14)] + [(20, None), (21, ""), (22, f"{rare}x\n{rare}x")]
    found = {r.doc_id: r for r in line_runs.drop_common_lines(documents(spark, rows)).collect()}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not (i < 7 and line.strip().lower() == shared)]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert found[1].score == "extra"
    assert line_runs.drop_common_lines(empty(spark)).count() == 0


def test_dropped_lines_equal_brute_force(spark):
    rng = random.Random(8)
    pool = [prose(k, 5 + k % 3) for k in range(12)] + ["é" * 39, "É" * 40, "é" * 40, "\u00a0" + "z" * 39, "", "  "]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice(pool) + rng.choice(["", "\r"]) for _ in range(rng.randrange(9)))) for i in range(60)]
    rows += [(99, " ".join(pool[:3]) * 3000)]
    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            holders.setdefault(line.strip(" \t\r").lower() if line.isascii() else line.strip(" \t\r"), set()).add(i)
    common = {key: max(ids) for key, ids in holders.items() if len(key) >= 40 and len(ids) >= 5}
    assert len(common) > 5
    found = {r.doc_id: r.text for r in line_runs.drop_common_lines(documents(spark, rows)).collect()}
    key = {line: line.strip(" \t\r").lower() if line.isascii() else line.strip(" \t\r") for _, t in rows for line in t.split("\n")}
    assert found == {i: "\n".join(line for line in t.split("\n") if common.get(key[line], i) == i) for i, t in rows}


def test_columns_named_like_the_counts(spark):
    docs = documents(spark, [(1, "a\nb")]).withColumn("n_lines", F.lit("theirs")).withColumn("drops", F.lit("theirs"))
    assert line_runs.drop_common_lines(docs, with_counts=False).first() == docs.first()
    counted = line_runs.drop_common_lines(docs)
    assert counted.columns == [*docs.columns, "n_dropped"] and counted.first().n_lines == 2


def test_runs_find_new_lines_and_merge(spark):
    runs = line_runs.LineRuns(spark)
    seen = set()
    for batch in range(7):
        texts = [prose(k, 8) for k in range(batch * 2, batch * 2 + 4)]
        lines = line_runs.document_lines(documents(spark, [(100 * batch + i, t) for i, t in enumerate(texts)]).select("doc_id", "text"))
        new = runs.add(lines).collect()
        assert len(new) == len(set(texts) - seen) and all(r.keeper >= 100 * batch for r in new)
        seen |= set(texts)
    assert len(runs._runs()) < 7
    totals = runs.merged().agg(F.count("*"), F.sum("documents")).first()
    assert tuple(totals) == (len(seen), 28)


def test_repeated_passages_equal_brute_force(spark):
    passage, long_text = prose(9, 60), prose(10, 25)
    rows = [(5, f"{prose(1, 30)} {passage} {prose(2, 10)}"), (2, f"{passage}\n{prose(3, 4)} {passage[:200]}"), (9, passage), (9 + 1, None), (11, "")]
    rows += [(12, f"{long_text} {long_text} {long_text}"), (13, "la " * 70), (14, " ".join(passage.split()[:19]))]
    docs = documents(spark, rows)
    left = repeated_passages.remove_intervals(docs, repeated_passages.repeated_intervals(docs))
    found = {r.doc_id: r for r in left.collect()}
    seen = set()
    for i, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert found[i].text == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
    assert repeated_passages.repeated_intervals(empty(spark)).count() == 0


def test_digest_of_an_empty_text_is_that_of_no_bytes(spark):
    docs = documents(spark, [(1, None)])
    left = repeated_passages.remove_intervals(docs, repeated_passages.repeated_intervals(docs))
    assert left.select(F.sha2("text", 256)).first()[0] == hashlib.sha256(b"").hexdigest()
