"""SimHash near-duplicates against a comparison of all pairs."""

import random
import re

from xxhash import xxh64_intdigest

from faceoff.llm import simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}É{'X' * (i % 4)}" for i in range(300)]
    out = [None, "", " \t ", "one", "ONE", "one two", "É a", "é a", "x y z", "dup " * 50000]
    for _ in range(25):
        base = rng.choices(words, k=400)
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(400)] = rng.choice(words)
            out.append("  ".join(copy))
    return out + out[20:40]


def components(prints, limit=3):
    """prints: {doc_id: fingerprint}; the smallest doc_id reachable over close fingerprints."""
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, fa in prints.items():
            for b, fb in prints.items():
                if label[b] < label[a] and (fa ^ fb).bit_count() <= limit:
                    label[a] = label[b]
                    changed = True
    return label


def test_components_match_all_pairs(spark):
    texts = made_up_texts()
    docs = [(3 * i, t, "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    prints = {d: plain_fingerprint(t) for d, t, _ in docs}
    assert {r.doc_id: r.fingerprint for r in got} == {d: f"{f:016x}" for d, f in prints.items()}
    expected = components(prints)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert len(got) == len(docs) and len(set(expected.values())) < len(docs) - 20


def test_pairs_of_random_values(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for n in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    table = spark.createDataFrame(signed, "fingerprint long")
    expected = {
        (a, b) for (a,) in signed for (b,) in signed
        if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    }
    for segments in (2, 3, 4):
        found = simhash.close_pairs(table, segments=segments).collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(
        [(i, t, "c") for i, t in enumerate(made_up_texts())] + [(None, "alone here", "c")], SCHEMA
    )
    kept = simhash.first_of_each_group(docs)
    groups = simhash.near_duplicates(docs).select("component_id").distinct().count()
    assert kept.columns == docs.columns and kept.count() == groups


def test_rows_are_dropped_one_by_one_with_or_without_ids(spark):
    a, b, c = ("one two three four five", "six seven eight nine ten", "eleven twelve thirteen fourteen")
    rows = [(None, a), (None, a), (None, b), (7, b), (3, b), (5, c), (5, c)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (3, b), (5, c)], key=str)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
