"""Web archives: what is read back against a plain pass over the pages."""

import gzip
import hashlib
import os

import pytest

from faceoff.llm import warc

SCHEMA = "page_id long, url string, html string, sha1 string"
BIG, MARK = "ü" * 600, "WARC/1.1\r\n\r\n" * 100


def pages():
    texts = [None, "", "short", BIG, BIG, "short", MARK, "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, BIG]
    return [(i * 2, f"http://h.example/{i}?q=ä b", t, "clash") for i, t in enumerate(texts)] + [
        (None, None, "no id", None), (None, "u", "y" * 1000, None)]


def expected():
    latest = {}
    for page, _, html, _ in pages():
        if page is not None and len((html or "").encode()) >= 1000:
            latest[html] = max(page, latest.get(html, page))
    for page, _, html, _ in pages():
        data = (html or "").encode()
        refers = latest.get(html) if latest.get(html) != page else None
        yield (page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers)


def test_round_trip(spark):
    got = warc.archived_pages(spark.createDataFrame(pages(), SCHEMA).repartition(3)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected()))


def test_files_roll_and_repeat(spark, tmp_path):
    found = []
    for name, parts in (("a", 1), ("b", 5)):
        table = spark.createDataFrame(pages(), SCHEMA).repartition(parts)
        manifest = warc.write_warc(table, str(tmp_path / name), file_bytes=900, pages_per_shard=6)
        assert manifest.agg({"records": "sum"}).first()[0] == len(pages())
        found.append({p: (tmp_path / name / p).read_bytes() for p in os.listdir(tmp_path / name)})
    assert found[0] == found[1] and len(found[0]) > 4
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in found[0].values())


def test_damage_is_noticed():
    record = warc.warc_record(1, "http://a/", b"payload", None)
    assert warc.read_record(record)["payload_bytes"] == 7
    with pytest.raises(ValueError):
        warc.read_record(record.replace(b"payload", b"pAyload"))


def test_empty_table(spark):
    assert warc.archived_pages(spark.createDataFrame([], SCHEMA)).count() == 0
