"""Token files: exact round trips, against the tokenizer run on whole texts."""

import io
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from faceoff.llm import token_files
from faceoff.llm.queries import tokenizer_file

# Made-up texts with odd white space, markers and scripts.
TEXTS = ["", None, "plain words here, and more.", " lead", "two  blanks", "line \n y\n\n  z ", "a\n b",
         "it's <|endoftext|> ok", "\u00a0 x \u3000 y", "日本語 テキスト", "\n", " ", "end ", "word " * 30000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.mark.parametrize("planes", ["byte", "bit"])
def test_file_round_trip(planes):
    rng = np.random.default_rng(1)
    lengths = np.array([0, 5, 1000, 1, 0, 3333])
    ids = rng.integers(0, 50257, lengths.sum(), dtype=np.uint32)
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, planes, block_ids=777)
    writer.add(np.arange(3), lengths[:3], ids[: lengths[:3].sum()])
    writer.add(np.arange(3, 6), lengths[3:], ids[lengths[:3].sum() :])
    writer.close()

    class Source(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    read = token_files.TokenFile(Source(out.getvalue()))
    assert read.doc_ids.tolist() == list(range(6))
    parts = list(read.documents())
    assert [len(p) for p in parts] == lengths.tolist()
    assert np.array_equal(np.concatenate(parts), ids)
    with pytest.raises(ValueError):
        token_files.TokenFile(Source(out.getvalue()[:-3]))


def test_documents_match_whole_text_encoding(spark, tokenizer):
    docs = [(i * 3 - 5, t, "other") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (1, "again", "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, start string").repartition(4)
    manifest = token_files.write_token_files(table, tokenizer_file(), docs_per_shard=4)
    assert manifest.count() > 2
    got = sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r.start)
    at = 0
    expected = sorted(docs, key=lambda d: (d[0] is None, d[0] or 0, d[1] or ""))
    for row, (doc_id, text, _) in zip(got, expected, strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert row.ids_crc32 == zlib.crc32(ids.tobytes())
        at += len(ids)


def test_equal_input_gives_equal_files(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)], "doc_id long, text string")
    files = []
    for name, parts in (("one", 1), ("two", 7)):
        token_files.write_token_files(docs.repartition(parts), tokenizer_file(), str(tmp_path / name), docs_per_shard=9)
        files.append({p: (tmp_path / name / p).read_bytes() for p in sorted(os.listdir(tmp_path / name))})
    assert files[0] == files[1] and len(files[0]) > 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.token_file_index(empty, tokenizer_file()).count() == 0
