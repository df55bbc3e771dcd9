"""Ranked search for words: the best documents for each of a set of query texts.

A document's score for a text is a sum over the text's terms, so it is an inner
product of two sparse vectors of whole numbers. Every document is reduced to the
terms that the queries have. Tasks build ball trees over their documents and
search them for all queries; only each task's best documents are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.llm.ball_tree import NO_ID, BallTree, Best, SparseRows
from faceoff.session import materialize

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UNIT = 1_000_000  # the most that one occurrence-saturated term counts
ROWS_PER_TREE = 1 << 12
ENTRIES_PER_TREE = 1 << 20
QUERIES_AT_ONCE = 2_000
FOUND = "item_id long, rank int, doc_id long, score long"

_SPACE = ord(" ")
# Byte for byte: term characters with A-Z lower-cased, everything else a space.
_PLAIN = bytes(c | 32 if chr(c).isalpha() and c < 128 else c if c > 127 or chr(c).isdigit() else _SPACE for c in range(256))


def split_terms(texts: pa.Array) -> pa.ListArray:
    """The terms of each text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    texts = pc.fill_null(texts, "")
    if texts.offset or texts.null_count:
        texts = pa.concat_arrays([texts])
    _, offsets, data = texts.buffers()
    plain = pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(data.to_pybytes().translate(_PLAIN) if data else b"")])
    lists = pc.split_pattern(plain, " ")
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    bounds = ends[lists.offsets.to_numpy()]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), words.filter(real))


@dataclass
class Queries:
    """Query texts as counts of numbered terms."""

    item_ids: list[int | None]
    counts: list[Counter]
    terms: pa.Array

    @classmethod
    def of(cls, rows: list[tuple[int | None, str | None]]) -> Queries:
        words = split_terms(pa.array([text for _, text in rows], pa.string())).to_pylist()
        terms = sorted({w for own in words for w in own})
        number = {w: i for i, w in enumerate(terms)}
        counts = [Counter(number[w] for w in own) for own in words]
        return cls([i for i, _ in rows], counts, pa.array(terms, pa.string()))


def term_counts(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """(doc_id, n, term, tf): each text's number of terms, and how often it has each of `terms`, by number."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 1 << 10):
                batch = whole.slice(i, 1 << 10)
                lists = split_terms(batch.column("text"))
                n = np.diff(lists.offsets.to_numpy())
                term = pc.index_in(lists.flatten(), value_set=shared.value)
                known = pc.is_valid(term).to_numpy(zero_copy_only=False)
                doc = np.repeat(np.arange(len(n)), n)[known]
                pairs, tf = np.unique(
                    doc * len(shared.value) + pc.drop_null(term).to_numpy().astype(np.int64), return_counts=True
                )
                doc, term = np.divmod(pairs, max(1, len(shared.value)))
                at = pa.array(np.searchsorted(doc, np.arange(len(n) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(n.astype(np.int64)),
                        pa.ListArray.from_arrays(at, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(at, pa.array(tf.astype(np.int32))),
                    ],
                    names=["doc_id", "n", "term", "tf"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, term array<int>, tf array<int>"
    )


def documents_with(counts: DataFrame, terms: int) -> np.ndarray:
    """How many documents have each term; tasks count first, so one row per term and task is shuffled."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("term").flatten().to_numpy(), minlength=terms)
        has = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": has.astype(np.int32), "docs": total[has]})

    out = np.zeros(terms, np.int64)
    for row in counts.mapInArrow(count, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, queries_at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """The `k` rows of `docs` (doc_id, text) that score highest for each row of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0.
    Rare terms weigh more; further occurrences in a document add less and less, and
    less so in long documents. Equal scores go to the smaller doc_id, rows without one last.
    Repeated rows are ranked one by one. Null texts and texts without terms find
    nothing and are not found. More than `queries_at_once` items are searched in
    several passes, which bounds what each task holds.
    """
    spark = docs.sparkSession
    passes = -(-items.count() // queries_at_once)
    out = spark.createDataFrame([], FOUND)
    for part in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        rows = sorted((tuple(r) for r in chosen.select(F.col("item_id").cast("long"), "text").collect()), key=str)
        out = out.union(_search(docs, Queries.of(rows), k))
    return out


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark, terms = docs.sparkSession, len(queries.terms)
    counts = materialize(term_counts(docs, queries.terms), "term-counts")
    sizes = counts.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")).first()
    have = documents_with(counts, terms)
    weight = np.array([math.floor(1000 * math.log((2 * sizes.docs + 2) / (2 * d + 1))) for d in have.tolist()], np.int64)
    shared = spark.sparkContext.broadcast((queries.counts, weight, sizes.docs, sizes.words))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight, n_docs, n_words = shared.value
        best = [Best(k) for _ in asked]
        for ids, n, rows in _parts(batches):
            length = 100 - 75 + 75 * n * n_docs // n_words
            per_entry = np.repeat(length, np.diff(rows.at))
            rows.value = 1000 * UNIT * rows.value // (1000 * rows.value + 8 * per_entry)
            tree = BallTree(ids, rows, np.sqrt(weight))
            for at in range(0, len(asked), 256):
                vectors = np.zeros((len(asked[at : at + 256]), len(weight)), np.int64)
                for vector, count in zip(vectors, asked[at : at + 256]):
                    vector[list(count)] = list(count.values())
                vectors *= weight
                for vector, bounds, found in zip(vectors, tree.bounds(vectors), best[at:]):
                    tree.search(vector, bounds, found)
        query = np.repeat(np.arange(len(best)), [len(b.id) for b in best])
        ids = np.concatenate([np.empty(0, np.int64), *[b.id for b in best]])
        score = np.concatenate([np.empty(0, np.int64), *[b.score for b in best]])
        yield pa.RecordBatch.from_pydict({"query": query.astype(np.int32), "doc_id": ids, "score": score})

    found = counts.where("size(term) > 0").mapInArrow(search, "query int, doc_id long, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    item_ids = spark.createDataFrame(list(enumerate(queries.item_ids)), "query int, item_id long")
    doc_id = F.when(F.col("doc_id") < NO_ID, F.col("doc_id"))
    return ranked.join(item_ids, "query").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, SparseRows]]:
    """Ids, lengths and term counts of a task's documents, as many at a time as make up one tree."""
    waiting: list[pa.RecordBatch] = []
    rows = entries = 0

    def done() -> tuple[np.ndarray, np.ndarray, SparseRows]:
        table = pa.Table.from_batches(waiting).combine_chunks()
        ids = pc.fill_null(table.column("doc_id"), NO_ID).to_numpy()
        term, tf = (table.column(c).combine_chunks() for c in ("term", "tf"))
        term, tf = (x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in (term, tf))
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(term).to_numpy())]).astype(np.int64)
        return ids, table.column("n").to_numpy(), SparseRows(
            at, term.flatten().to_numpy().astype(np.int64), tf.flatten().to_numpy().astype(np.int64)
        )

    for whole in batches:
        for i in range(0, whole.num_rows, 1 << 10):
            batch = whole.slice(i, 1 << 10)
            waiting.append(batch)
            rows += batch.num_rows
            entries += len(batch.column("term").flatten())
            if rows >= ROWS_PER_TREE or entries >= ENTRIES_PER_TREE:
                yield done()
                waiting, rows, entries = [], 0, 0
    if waiting:
        yield done()
