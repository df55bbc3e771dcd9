"""Mixing: targets against repeated resharing, and exact totals per source."""

import re
from collections import defaultdict

import pytest

from faceoff.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int"


def reshared(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by handing out the excess again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(order)
    while free:
        per = left / sum(weight[s] for s in free)
        above = {s for s in free if per * weight[s] > most * sizes[s]}
        if not above:
            return target | {s: per * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)
        free -= above
    return target


def rows():
    out, n = [], 0
    for source, docs in (("a", 300), ("b", 40), ("Z", 25), (None, 3), ("é", 10), ("", 5)):
        for i in range(docs):
            out.append((n, " ".join(["word"] * (i % 7)), source, 1))
            n += 1
    return [*out, (n, None, "a", None), (n, None, "a", None), (None, "x\u00a0y \t z", "b", 9)]


def test_targets_and_totals(spark):
    got = mixing.mix_sources(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert len(got) == len(rows())
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", r.doc.text or ""))
        assert r["size"] == words and 0 <= r.taken <= 2 * words
        sizes[r.doc.source] += words
        taken[r.doc.source] += r.taken
        target[r.doc.source] = r.target
    expected = reshared(sizes)
    for source, words in sizes.items():
        assert target[source] == pytest.approx(expected[source])
        assert abs(taken[source] - target[source]) <= 1 + 1e-6


def test_reruns_and_partitions_agree(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 16)
    docs = spark.createDataFrame(rows()[:-3], SCHEMA)
    one = {r.doc.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}
    two = {r.doc.doc_id: r.taken for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert one == two and len(one) == len(rows()) - 3


def test_mixed_documents_keep_columns_and_repeat(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = mixing.mix_sources(docs).agg({"copies": "sum"}).first()[0]
    assert mixed.count() == copies


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
