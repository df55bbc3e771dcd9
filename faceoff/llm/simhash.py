"""Near-duplicate documents by SimHash, searched with multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from faceoff.llm.graph import connected_components
from faceoff.llm.rows import numbered
from faceoff.session import materialize

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; zero without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A bit
    is set if it is set in over half of the hashes of all word shingles, repeats
    included; a text shorter than a shingle is one shingle.
    """
    # On bytes, lower() and split() know ASCII letters and white space only.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxh64_intdigest(s, HASH_SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs` (doc_id, text), over whole texts."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values, pa.int64())}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, fingerprint long"
    )


def _segment(value: Column, i: int, segments: int) -> tuple[Column, int]:
    low, high = 64 * i // segments, 64 * (i + 1) // segments
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1)), high - low


def _ball(part: Column, width: int) -> Column:
    """A segment as it is, and with each bit set that it lacks."""
    flips = F.array(*(F.lit(1 << i).cast("long") for i in range(width)))
    lacking = F.filter(flips, lambda flip: part.bitwiseAND(flip) == 0)
    return F.concat(F.array(part), F.transform(lacking, lambda flip: part.bitwiseOR(flip)))


def close_pairs(
    values: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(a, b) of all distinct 64-bit `values` (fingerprint) that differ in 1 to `max_distance` bits.

    Cut into `segments`, two such values differ by at most max_distance // segments
    bits in one segment at least. With fewer than two bits per segment allowed,
    that is none or one: every value looks for its segments as they are and with
    one bit set that it lacks (a pair is found from the value that lacks the bit),
    in a table of all values by segment. What it finds is compared over all 64 bits.
    """
    if max_distance >= 2 * segments:
        raise ValueError("more segments are needed for this distance")
    value = F.col("fingerprint")
    table, probes = [], []
    for i in range(segments):
        part, width = _segment(value, i, segments)
        key = F.struct(F.lit(i).alias("segment"), part.alias("part"))
        near = _ball(part, width) if max_distance >= segments else F.array(part)
        table.append(key)
        probes.append(F.arrays_zip(
            F.array_repeat(F.lit(i), F.size(near)).alias("segment"), near.alias("part")
        ))
    stored = values.select(value.alias("b"), F.explode(F.array(*table)).alias("k")).select("b", "k.*")
    sought = values.select(value.alias("a"), F.explode(F.concat(*probes)).alias("k")).select("a", "k.*")
    far = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = sought.join(stored, ["segment", "part"]).where(far.between(1, max_distance))
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = SEGMENTS,
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of `docs` (doc_id, text).

    Documents link when their fingerprints differ in `max_distance` bits or fewer;
    component_id is the smallest doc_id that links lead to, the own one included.
    Equal fingerprints are one node, however many documents share it. Texts
    without words (null, empty) have fingerprint zero and link like any other.
    Rows without a doc_id get the component of the others, or null.
    """
    hashed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    values = materialize(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "values")
    groups = connected_components(close_pairs(values.select("fingerprint"), max_distance, segments))
    grouped = values.join(groups, values.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    lookup = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(lookup, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """`docs` without near copies: one row of each component, the one with the smallest doc_id.

    Rows without a doc_id come last, so one of them stays only where its component
    has no other document. Of rows that repeat a doc_id one stays.
    """
    rows, row = numbered(docs)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), **settings)
    ids = rows.select(F.col(row).alias("_place"), F.col("doc_id").alias("_id"))
    first = F.min(F.struct(F.col("_id").isNull(), "_id", "_place")).alias("first")
    kept = groups.join(ids, groups.doc_id == ids["_place"]).groupBy("component_id").agg(first)
    return rows.join(kept.select(F.col("first._place").alias(row)), row, "left_semi").select(*docs.columns)
