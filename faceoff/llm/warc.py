"""Web archives (WARC 1.1) written in page order, with repeated payloads as revisits."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.ranges import sorted_shards, spread
from faceoff.llm.shared_files import committed_file, open_input
from faceoff.session import fresh_dir, materialize

LEAST_REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
PAGES_PER_SHARD = 4096
# Pages carry no crawl time; a fixed date keeps files equal between runs.
CRAWL_DATE = "2000-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, file_bytes long, file_sha1 string"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record_id(page_id: int | None, sha1: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{sha1}')}>"


def _sha1_field(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One uncompressed record; a revisit when `refers_to` names the page that holds the payload."""
    sha1 = hashlib.sha1(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, sha1),
        "WARC-Date": CRAWL_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": _sha1_field(payload),
        "WARC-Block-Digest": _sha1_field(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": _record_id(refers_to, sha1),
                   "Refers-To-Page-ID": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The page facts of one record, with digests checked against its content."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    n = int(http.rpartition(b"Content-Length: ")[2])
    kind = fields["WARC-Type"]
    if _sha1_field(block) != fields["WARC-Block-Digest"] or (
        kind == "response"
        and (len(payload) != n or _sha1_field(payload) != fields["WARC-Payload-Digest"])
    ):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    page, refers = fields["Page-ID"], fields.get("Refers-To-Page-ID")
    return {"page_id": int(page) if page else None, "payload_bytes": n, "payload_digest": digest,
            "record_type": kind, "refers_to": int(refers) if refers else None}


def read_records(source) -> Iterator[bytes]:
    """Records of a compressed archive, one gzip member each, holding one at a time."""
    unpack, parts = zlib.decompressobj(31), []
    while data := source.read(1 << 20):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages whose payload a page with a larger id also has: page_id, sha1, refers_to.

    Only digests are shuffled; their largest page_id is combined before that, and
    the join's other side has one row per digest, so a payload that very many
    pages share splits like any skewed join key.
    """
    keys = pages.select("page_id", F.sha1("html").alias("sha1"), F.octet_length("html").alias("n"))
    keys = keys.where(F.col("n") >= least_bytes).select("page_id", "sha1")
    latest = keys.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    joined = keys.join(latest.where("n > 1 and refers_to is not null"), "sha1")
    return joined.where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        "page_id", "sha1", "refers_to"
    )


def write_warc(
    pages: DataFrame,
    out_dir: str | None = None,
    file_bytes: int = FILE_BYTES,
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
    pages_per_shard: int = PAGES_PER_SHARD,
) -> DataFrame:
    """Archive every row of `pages` (page_id, url, html); returns the manifest of files.

    Records are sorted by page_id. A shard starts a new file once the current one
    holds `file_bytes` compressed bytes. Equal input gives byte-equal files. Files
    take their names when complete, and only files in the manifest count. Null
    html is an empty payload; pages with a null page_id come last; repeated rows
    are all written.
    """
    spark = pages.sparkSession
    out_dir = out_dir or fresh_dir(spark, "warc")
    rows = pages.select(
        "page_id", F.lit(1).alias("kind"), "url", F.coalesce("html", F.lit("")).alias("html"),
        F.lit(None).cast("string").alias("sha1"), F.lit(None).cast("long").alias("refers_to"),
    )
    # What a revisit refers to travels as a row of its own, sorted before its
    # page, so that the payloads are shuffled only once.
    notes = revisits(pages, least_revisit_bytes).select(
        "page_id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"),
        F.lit("").alias("html"), "sha1", "refers_to",
    )
    ordered = sorted_shards(
        rows.unionByName(notes), "page_id", pages_per_shard, then=["kind", "url", "html"], keys_from=pages
    )

    def records(batches: Iterable[pa.RecordBatch], shard: list[int]) -> Iterator[bytes]:
        at, known = None, {}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("page_id", "kind", "sha1", "refers_to")}
                shard[:] = [batch.column("shard")[i].as_py()]
                if row["page_id"] != at:
                    at, known = row["page_id"], {}
                if row["kind"] == 0:
                    known[row["sha1"]] = row["refers_to"]
                    continue
                payload = batch.column("html")[i].as_py().encode()
                refers = known.get(hashlib.sha1(payload).hexdigest()) if known else None
                record = warc_record(at, batch.column("url")[i].as_py(), payload, refers)
                pack = zlib.compressobj(wbits=31)
                yield pack.compress(record) + pack.flush()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[int] = []
        waiting, number = records(batches, shard), 0
        record = next(waiting, None)
        while record is not None:
            path = f"{out_dir}/pages-{shard[0]:06d}-{number:04d}.warc.gz"
            size, count, digest = 0, 0, hashlib.sha1()
            with committed_file(path) as out:
                while record is not None and size < file_bytes:
                    out.write(record)
                    digest.update(record)
                    size, count = size + len(record), count + 1
                    record = next(waiting, None)
            number += 1
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "records": count, "file_bytes": size, "file_sha1": digest.hexdigest()}]
            )

    return materialize(ordered.mapInArrow(write, MANIFEST), "warc-manifest")


def read_warc(manifest: DataFrame) -> DataFrame:
    """One row per record of the archives that `manifest` lists."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_input(path) as source:
                    rows = [read_record(r) for r in read_records(source)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spread(manifest.select("path"), "path").mapInArrow(read, RECORD)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive `pages` and return what the archives say about each."""
    return read_warc(write_warc(pages))
