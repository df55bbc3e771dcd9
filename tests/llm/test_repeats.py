"""Repeated passages against a direct reading of the rule."""

import hashlib
import random
import tempfile
import uuid
from collections import Counter
from pathlib import Path

import pytest

from faceoff.llm import repeats
from faceoff.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, n_bytes int"


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(2000):
        text = bytes(rng.choice(b"abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain(rows):
    first = {}
    data = [(2**63 - 1 if d is None else d, d, (t or "").encode()) for d, t, _ in rows]
    for order, _, b in data:
        for i in range(len(b) - 49):
            first[b[i : i + 50]] = min(order, first.get(b[i : i + 50], order))
    out = []
    for order, doc_id, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - 49):
            if first[b[i : i + 50]] < order:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        rest = bytes(c for c, g in zip(b, gone) if not g)
        out.append((doc_id, len(b), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(7)
    words = ["ta", "koö", "mi", "re ", "su", "lo", " ", "n", "é"]
    some = lambda n: "".join(rng.choice(words) for _ in range(n))
    passages = [some(rng.randrange(20, 120)) for _ in range(8)] + ["-" * 70, "ab" * 60]
    rows = []
    for i in range(120):
        parts = [some(rng.randrange(0, 60))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(passages), some(rng.randrange(0, 40))]
        rows.append((rng.randrange(10_000), "".join(parts), 1))
    near = list(rows[5][1] + some(300))
    for i in range(25):  # near copies
        near[rng.randrange(len(near))] = "X"
        rows.append((20_000 + i, "".join(near), 1))
    return rows + rows[:6] + [(1, None, 1), (2, "", 1), (None, rows[3][1], 1), (None, rows[3][1], None), (3, "z" * 5000, 1), (4, "z" * 49, 1), (5, "z" * 50, 1)]


@pytest.mark.parametrize("chunk", [1 << 24, 3000])
def test_matches_plain_version(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    table = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(4)
    got = sorted(map(tuple, repeats.remove_repeats(table).collect()), key=str)
    assert got == plain(made_up_rows())


def test_no_key_has_too_many_strings(spark, monkeypatch):
    # Made-up texts around one passage: at its edges every document has a string of its own.
    rng = random.Random(11)
    some = lambda: "".join(rng.choice("abcdefghij") for _ in range(80))
    passage = some()
    rows = [(i, some() + passage + some(), 1) for i in range(400)] + made_up_rows()
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 20_000)
    monkeypatch.setattr(repeats, "STRINGS_PER_KEY", 100)
    earlier, folder = repeats._earlier_windows, tempfile.mkdtemp(prefix="keys-")

    def counted(batches):
        batches = list(batches)
        keys = Counter(k for b in batches for k in b.column("key").to_pylist())
        with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
            out.write(str(max(keys.values(), default=0)))
        yield from earlier(batches)

    monkeypatch.setattr(repeats, "_earlier_windows", counted)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted(map(tuple, repeats.remove_repeats(table).collect()), key=str)
    assert got == plain(rows)
    sizes = [int(p.read_text()) for p in Path(folder).iterdir()]
    assert 0 < max(sizes) <= 100


def test_pieces_do_not_matter(monkeypatch):
    import numpy as np

    data = np.frombuffer("".join(t or "" for _, t, _ in made_up_rows()).encode(), np.uint8)
    ends = np.array([700, 730, len(data)])
    covered = []
    for piece in (1 << 20, 333):
        monkeypatch.setattr(repeats, "PIECE", piece)
        first, n, key = repeats.window_runs(data, ends, repeats.GROUP_SEED)
        covered.append({(i, k) for a, m, k in zip(first, n, key) for i in range(a, a + m)})
    assert covered[0] == covered[1] and len(covered[0]) == 700 - 49 + len(data) - 730 - 49


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
