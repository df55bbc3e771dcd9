"""Word search against scoring every document, and the tree's bounds."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from faceoff.llm import ball_tree, lexical_search

DOCS, ITEMS = "doc_id long, text string, score long", "item_id long, text string, rank int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, k):
    split = [(i, terms(t)) for i, t, _ in docs]
    n_docs, n_words = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    df = Counter(w for _, t in split for w in set(t))
    out = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, own in split:
            tf, m = Counter(own), 25 + 75 * len(own) * n_docs // n_words if n_words else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
                for w in terms(text) if tf[w]
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, r, None if none else i, -s) for r, (s, none, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def texts():
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bdgklmst" for b in ("a", "é", "I", "ÉO", "7", "日本")]
    # Two groups of documents with words of their own, so that whole balls can be skipped.
    make = lambda half, n: " ".join(rng.choice(words[half * 24 : half * 24 + 24]) for _ in range(n))
    docs = [(i, make(i % 2, rng.randint(1, 60)), 0) for i in range(600)]
    docs += [(5000 + i, docs[3][1], 1) for i in range(120)]  # copies, with equal scores
    docs += [(900, None, 0), (901, "", 0), (902, "--- !", 0), (903, make(0, 5000), 0), (None, docs[3][1], 0), (3, docs[3][1], 0)]
    items = [(i, make(i % 2, 8), 0) for i in range(20)] + [(30, docs[3][1] * 2, 0), (31, None, 0), (32, "?", 0), (None, "ba", 0), (1, "ba", 0)]
    return docs, items + [(33, "unheard of", 0)]


@pytest.mark.parametrize("at_once", [2_000, 9])
def test_same_as_scoring_all(spark, at_once):
    docs, items = texts()
    got = lexical_search.best_documents(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), 10, at_once
    )
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, 10)


def test_tree_skips_balls_and_loses_nothing():
    rng = np.random.default_rng(5)
    kinds = rng.integers(0, 1000, (30, 40)) * (rng.random((30, 40)) < 0.2)
    dense = kinds[np.arange(900) % 30]
    dense = dense + (dense > 0) * rng.integers(0, 100, dense.shape)
    doc, column = np.nonzero(dense)
    rows = ball_tree.SparseRows(np.searchsorted(doc, np.arange(901)), column, dense[doc, column])
    tree = ball_tree.BallTree(np.arange(900), rows, np.ones(40))
    scored = 0
    queries = dense[:60]
    for query, bounds in zip(queries, tree.bounds(queries)):
        best = ball_tree.Best(10)
        scored += tree.search(query, bounds, best)
        score = dense @ query
        by = np.lexsort((np.arange(900), -score))[:10]
        assert best.id.tolist() == by.tolist() and best.score.tolist() == score[by].tolist()
    assert scored < 0.5 * 60 * 900


def test_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = spark.createDataFrame([(1, "a", 0)], DOCS), spark.createDataFrame([(1, "a", 0)], ITEMS)
    for d, i in ((no_docs, items), (docs, no_items), (no_docs, no_items)):
        assert lexical_search.best_documents(d, i).count() == 0
