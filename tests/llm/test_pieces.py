"""Piece encoding against the sentencepiece library."""

import os
import random

import pytest

from faceoff.llm.pieces import encode_pieces, load_vocabulary

SCHEMA = "doc_id long, text string, ids int"


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts():
    rng = random.Random(1)
    letters = "ab  e▁thn1 2\n\0é日😀ß<s>.‍�"  # among them a character that vocabularies write for a space
    some = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    return some + ["", " ", "   ", "the " * 9, "a" * 50_000 + "日本" * 9_000, "  two  spaces  "]


def test_encodes_and_decodes_as_the_library(model):
    own = load_vocabulary(model)
    for text in odd_texts():
        ids = own.encode(text).tolist()
        assert ids == own.library.encode(text)
        assert own.decode(ids) == own.library.decode(ids)


def test_remembers_what_stands_between_spaces_as_a_whole(model):
    own = load_vocabulary(model)
    text = "Well-known words, said twice: well-known words,"
    for _ in range(2):
        assert own.encode(text).tolist() == own.library.encode(text)
    assert {"Well-known", "words,", "twice:"} <= own.after_space.keys()


def test_encodes_new_words_of_many_texts_together(model, monkeypatch):
    own, rng = load_vocabulary(model), random.Random(3)
    # Made-up words, which no other test has had encoded; some hold characters that the vocabulary lacks.
    words = ["".join(rng.choice("abdeinrst-é.\n𒍅") for _ in range(rng.randint(9, 50))) for _ in range(3000)]
    texts = [" ".join(words[i : i + 30]) for i in range(0, 3000, 15)] + ["", " ", "two  " + words[0]]
    monkeypatch.setattr(own, "merge", None)  # encodes one word at a time
    assert [ids.tolist() for ids in own.encode_all(texts)] == own.library.encode(texts)


def test_decodes_any_ids(model):
    own, rng = load_vocabulary(model), random.Random(2)
    for _ in range(2000):  # single bytes that form no character, and unknown pieces
        ids = [rng.choice([0, 3, 35, 100, 230, 231, 145, 259, 260, 300, 5000, 28705]) for _ in range(rng.randint(0, 6))]
        assert own.decode(ids) == own.library.decode(ids)


def test_rows(spark, model):
    rows = [(i, t, i) for i, t in enumerate(odd_texts())] + [(None, None, 1), (1, None, None), (1, "again", 1)]
    got = encode_pieces(spark.createDataFrame(rows, SCHEMA).repartition(3), model)
    assert got.columns == ["doc_id", "text", "ids", "decoded", "as_library"]
    found = got.collect()
    assert len(found) == len(rows) and all(r.as_library for r in found)
    own = load_vocabulary(model).library
    assert all(r.ids == own.encode(r.text or "") and r.decoded == own.decode(r.ids) for r in found)
    assert encode_pieces(spark.createDataFrame([], SCHEMA), model).count() == 0
