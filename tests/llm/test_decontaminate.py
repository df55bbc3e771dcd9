"""Benchmark decontamination: bounded search against plain scoring, and planted items."""

import random

import numpy as np

from faceoff.llm import decontaminate

DOCS = "doc_id long, text string, score double"
ITEMS = "item_id long, question string, answer string"


def words(rng, n):
    return " ".join(rng.choice(["the", "of", "a"]) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(n))


def test_bounds_lose_nothing():
    rng = random.Random(2)
    items = [(i, words(rng, rng.randrange(3, 60)), words(rng, 4)) for i in range(200)]
    index = decontaminate.ItemIndex(items)
    coded = np.array([rng.randrange(len(index.terms) + 1) for _ in range(3000)], np.int64)
    for at in range(0, 2900, 100):  # parts of items among other words
        item = np.concatenate(index.parts[rng.randrange(200)])
        coded[at : at + len(item)] = item
    starts = np.arange(0, 2960, 20)
    ends = starts + 60
    for least in (0.3, 0.6, 0.9):
        got = {(p, i): s for p, i, s in index.search(coded, starts, ends, least)}
        expected = {}
        for p, (a, b) in enumerate(zip(starts, ends)):
            score = np.zeros(200)
            for t in set(coded[a:b].tolist()) - {len(index.terms)}:
                where = slice(index.post_at[t], index.post_at[t + 1])
                score[index.post_item[where]] += index.post_score[where]
            expected |= {(p, i): s for i, s in enumerate(score.tolist()) if s >= least}
        assert got.keys() == expected.keys() and len(got) > 0
        assert all(abs(got[k] - min(1, expected[k])) < 1e-9 for k in got)


def test_planted_items_are_found_and_clean_ones_left(spark):
    rng = random.Random(4)
    items = [(i, words(rng, rng.randrange(8, 50)) + ".", words(rng, rng.randrange(7, 12)) + ".") for i in range(60)]
    docs, expected = [(1, None, 0.5), (2, "", 0.5), (3, "!?", None)], set()
    for d in range(10, 90):
        text = words(rng, rng.randrange(0, 400))
        if d % 4 == 0:
            i, q, a = rng.choice(items)
            text += f" -- {q.upper().replace(' ', ', ')} {a}\n" + words(rng, rng.randrange(0, 200))
            expected.add((d, i))
        elif d % 4 == 1:  # the question alone is no leak when its answer is missing
            text += " " + items[d % 60][1]
        docs.append((d, text, 1.0))
    items += [(900, None, None), (901, "...", "")]
    table, tests = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS)
    for size in (50_000, 25):
        found = decontaminate.contaminated(table, tests, items_per_index=size).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    clean = decontaminate.clean_documents(table, tests)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, _, _ in docs} - {d for d, _ in expected}


def test_near_copies_of_whole_texts_are_found(spark):
    # The made-up items share most words; the few rare ones, which weigh most, are at the end.
    common = [f"c{i}" for i in range(30)]
    rng = random.Random(6)
    texts = [" ".join(rng.sample(common, 30)) + f". Rare{i} odd{i} few{i} last{i} end{i}." for i in range(20)]
    items = decontaminate.whole_items(spark.createDataFrame(list(enumerate(texts)), "item_id long, text string"))
    start = texts[3].split(".")[0]
    docs = [
        (1, f"before {start} after", 1.0),  # 26 of 31 runs
        (2, texts[4].replace("few4", "other"), 1.0),
        (3, texts[5], 1.0),
        (4, " ".join(start.split()[:28]), 1.0),  # 24 of 31 runs
        (5, " ".join(common), 1.0),
    ]
    table = spark.createDataFrame(docs, DOCS)
    found = decontaminate.contaminated(table, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 3), (2, 4), (3, 5)]
    assert {r.doc_id for r in decontaminate.clean_documents(table, items).collect()} == {4, 5}


def test_question_and_answer_split(spark):
    texts = ["One two. Three four?  Five.", "Only one", "", None, "Ends here.\n"]
    table = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    got = {r.item_id: (r.question, r.answer) for r in decontaminate.question_and_answer(table).collect()}
    assert got[0] == ("One two. Three four?  ", "Five.")
    assert got[1] == ("Only one", "") and got[2] == got[3] == ("", "") and got[4] == ("Ends here.\n", "")


def test_leaks_without_an_id_are_removed(spark):
    item = "what is the name of the river that runs through the town"
    items = decontaminate.whole_items(spark.createDataFrame([(1, item)], "item_id long, text string"))
    rows = [(None, f"so {item} then"), (None, "clean"), (4, "also clean"), (4, item)]
    clean = decontaminate.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(r.text for r in clean.collect()) == ["also clean", "clean"]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a b", 0.0)], DOCS)
    assert decontaminate.contaminated(docs, items).count() == 0
    assert decontaminate.clean_documents(some, items).count() == 1
