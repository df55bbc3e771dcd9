"""Toxicity: gradients against differences, windows against a plain count, held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest

from faceoff.llm import toxicity
from faceoff.llm.toxicity_net import GRAM_ORDERS, WindowNet, character_grams, sum_rows

SCHEMA = "doc_id long, text string, score string"


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = WindowNet(["a", "bb", "ccc"], word_size=2, gram_size=3, hidden=2)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    inputs = rng.normal(size=(6, 5))
    windows = np.array([[0, 1, 2, 3, 5], [4, 2, -1, -1, -1], [5, 5, 1, 0, -1]])
    kept = {}
    net.run(inputs, windows, kept)
    gradients, to_inputs = net.gradients(kept, np.array([1.0, -0.5, 2.0]))
    total = lambda: float(net.run(inputs, windows) @ np.array([1.0, -0.5, 2.0]))

    def slope(array, place, d=1e-2):
        old = array[place]
        array[place] = old + d
        high = total()
        array[place] = old - d
        low = total()
        array[place] = old
        return (high - low) / (2 * d)

    for name, g in [*gradients.items(), ("inputs", to_inputs)]:
        array = inputs if name == "inputs" else net.weights[name]
        for _ in range(12):
            place = tuple(rng.integers(0, n) for n in array.shape)
            assert g[place] == pytest.approx(slope(array, place), abs=5e-3), name


def test_windows_overlap_and_cover_every_word():
    sizes = [0, 1, 31, 32, 33, 48, 49, 200, 0, 5]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text, windows = toxicity.windows_of(bounds)
    for i, n in enumerate(sizes):
        own = windows[text == i]
        assert sorted(set(own[own >= 0].tolist())) == list(range(bounds[i], bounds[i] + n))
        if n > 32:
            starts = sorted(own[:, 0].tolist())
            assert all(0 < b - a <= 16 for a, b in zip(starts, starts[1:]))


def test_character_grams_and_row_sums():
    words = ["a", "word", "", "wörd" * 9]
    grams, bounds = character_grams(pa.array(words))
    assert np.diff(bounds).tolist() == [sum(max(0, len(w) + 3 - n) for n in GRAM_ORDERS) for w in words]
    alone = [character_grams(pa.array([w]))[0].tolist() for w in words]
    assert [grams[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == alone
    values = np.arange(8, dtype=np.float32).reshape(4, 2)
    assert sum_rows(4, np.array([2, 0, 2, 2]), values).tolist() == [[2, 3], [0, 0], [10, 13], [0, 0]]


def made_up_docs(n, seed):
    """Made-up texts; those labelled toxic hold a few forms of two made-up stems."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "ko", "mi", "re", "su", "lo"], k=rng.randrange(1, 4)))
    rows, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 150))]
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words[rng.randrange(len(words))] = rng.choice(["zzur", "vexx"]) + word()
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    return rows, labels


def test_learned_on_some_and_right_on_others(spark):
    rows, labels = made_up_docs(1200, 1)
    long = " ".join(text for i, text, _ in rows if i % 4)
    extra = [(5000, None, "c"), (5001, "", "c"), (5002, "...", "c"), (5003, long + " zzurko", "c"), (5004, long, "c"), (None, "ta ko", "c")]
    docs = spark.createDataFrame(rows + extra, SCHEMA)
    table = spark.createDataFrame(labels[:900] + [(5000, None), (7777, 1), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, table)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs.repartition(3), model).collect()}
    assert len(got) == len(rows) + len(extra) and all(0 <= r.score <= 1 for r in got.values())
    assert all(r.predicted == (r.score >= 0.7) for r in got.values())
    right = [got[i].predicted == toxic for i, toxic in labels[900:]]
    assert np.mean(right) >= 0.95
    assert got[5000].score == got[5001].score == got[5002].score < 0.01 and got[5003].predicted == 1
    assert got[5003].score > got[5004].score


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "ta ko", "c")], SCHEMA)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().predicted == 0
    wordless = toxicity.train(["ta ko", "mi re", "", "..."] * 9, np.array([0, 0, 1, 1] * 9))
    assert toxicity.score_toxicity(docs, wordless).first().predicted == 0
    assert 0 <= model.score(pa.array(["", None], pa.string())).max() < 0.01
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_clean_documents_keep_their_columns(spark):
    rows, labels = made_up_docs(400, 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    kept = toxicity.clean_documents(docs, model)
    bad = toxicity.score_toxicity(docs, model).where("predicted = 1")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.join(bad, "doc_id", "left_anti").select(docs.columns).collect()))
