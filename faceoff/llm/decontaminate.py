"""Finding benchmark items in training text: BM25 search with block-max bounds, then overlap.

The index holds the test items; every passage of the corpus is a query. An
item's scores are divided by what the item scores against itself, so one
bound fits items of any length: 1 means that the passage has all its terms.
The search keeps every passage that can hold enough of an item; the overlap decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.rows import numbered
from faceoff.llm.words import split_words

SHINGLE_WORDS = 5
LEAST_OVERLAP = 0.8
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 16
ITEMS_PER_INDEX = 50_000
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _shingles(words: np.ndarray, n: int = SHINGLE_WORDS) -> set[bytes]:
    """All runs of n words; a shorter text is one run."""
    n = min(n, len(words))
    return {words[i : i + n].tobytes() for i in range(len(words) - n + 1)} if n else set()


class ItemIndex:
    """Inverted index of test items (item_id, question, answer).

    Postings carry an item's score for a term; for each term and each block of
    items the largest such score bounds what the block can add.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], least_overlap: float = LEAST_OVERLAP):
        self.item_ids = [i for i, _, _ in items]
        parts = split_words(pa.array([t or "" for _, q, a in items for t in (q, a)], pa.string()))
        words = [[w for w in part if w] for part in parts.to_pylist()]
        self.terms = sorted({w for part in words for w in part})
        number = {w: i for i, w in enumerate(self.terms)}
        coded = [np.array([number[w] for w in part], np.int32) for part in words]
        self.parts = [(coded[i], coded[i + 1]) for i in range(0, len(coded), 2)]
        both = [np.concatenate(p) for p in self.parts]
        self.longest = max(map(len, both), default=0)
        counts = [Counter(b.tolist()) for b in both]
        n_docs = Counter(t for c in counts for t in c)
        mean = max(1.0, sum(map(len, both)) / max(1, len(both)))
        postings: list[tuple[int, int, float]] = []
        for i, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(both[i]) / mean)
            own = {
                t: np.log1p((len(items) - n_docs[t] + 0.5) / (n_docs[t] + 0.5)) * f * (K1 + 1) / (f + norm)
                for t, f in c.items()
            }
            whole = sum(own.values())
            postings += [(t, i, s / whole) for t, s in own.items()]
        postings.sort()
        term, item, score = (np.array(x) for x in zip(*postings)) if postings else (np.empty(0, int),) * 3
        self.post_item, self.post_score = item, score.astype(float)
        self.post_at = np.searchsorted(term, np.arange(len(self.terms) + 1))
        block = item // ITEMS_PER_BLOCK
        starts = np.flatnonzero(np.diff(term * (len(items) + 1) + block, prepend=-1))
        self.block, self.block_best = block[starts], (
            np.maximum.reduceat(self.post_score, starts) if len(starts) else self.post_score
        )
        self.block_at = np.searchsorted(term[starts], np.arange(len(self.terms) + 1))
        best = np.zeros(len(self.terms) + 1)  # the last is for words of no item
        np.maximum.at(best, term, self.post_score)
        self.best = best
        self.least_overlap = least_overlap
        self.least_scores = self._least_scores()

    def _least_scores(self) -> np.ndarray:
        """What a passage scores at least for each item if it holds `least_overlap` of both its parts.

        A term is only missing if every run of words around it is, so no more
        terms are missing than runs. At worst they are those that score most.
        """
        missing = np.array(
            [sum(int((1 - self.least_overlap) * len(_shingles(p)) + 1e-9) for p in parts) for parts in self.parts], int
        )
        by = np.lexsort((-self.post_score, self.post_item))
        item, score = self.post_item[by], self.post_score[by]
        lost = np.arange(len(item)) - np.searchsorted(item, item) < missing[item]
        return 1 - np.bincount(item[lost], score[lost], len(self.parts))

    def search(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: float | np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) of everything that scores `least`, one for all items or one for each, or more.

        Three bounds in turn: the sum of the passage's best term scores, the sum
        of its block scores, and the scores themselves where a block can reach
        `least`. Each step only looks at what the step before could not rule out.
        """
        n_blocks, n_items = len(self.item_ids) // ITEMS_PER_BLOCK + 1, len(self.item_ids)
        least = np.broadcast_to(least, n_items) - 1e-9
        block_least = np.full(n_blocks, np.inf)
        np.minimum.at(block_least, np.arange(n_items) // ITEMS_PER_BLOCK, least)
        total = np.concatenate([[0.0], np.cumsum(self.best[words])])
        open_ = np.flatnonzero(total[ends] - total[starts] >= block_least.min())
        for at in range(0, len(open_), 2048):
            some = open_[at : at + 2048]
            size = ends[some] - starts[some]
            where = np.repeat(starts[some] - np.cumsum(size) + size, size) + np.arange(size.sum())
            keys = np.unique(np.repeat(np.arange(len(some)), size) * (len(self.terms) + 1) + words[where])
            passage, term = np.divmod(keys, len(self.terms) + 1)
            known = term < len(self.terms)
            passage, term = passage[known], term[known]
            row, i = _expand(self.block_at, term)
            cells = passage[row] * n_blocks + self.block[i]
            cell, place = np.unique(cells, return_inverse=True)
            bound = np.bincount(place, self.block_best[i], len(cell))
            cell = cell[bound >= block_least[cell % n_blocks]]
            reach = np.unique(cell // n_blocks)
            keep = np.isin(passage, reach)
            passage, term = passage[keep], term[keep]
            row, i = _expand(self.post_at, term)
            inside = np.isin(passage[row] * n_blocks + self.post_item[i] // ITEMS_PER_BLOCK, cell)
            row, i = row[inside], i[inside]
            pair, place = np.unique(passage[row] * n_items + self.post_item[i], return_inverse=True)
            score = np.bincount(place, self.post_score[i], len(pair))
            enough = score >= least[pair % n_items]
            for p, s in zip(pair[enough].tolist(), score[enough].tolist()):
                yield int(some[p // n_items]), p % n_items, min(1.0, s)


def _expand(at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the positions at[key] to at[key + 1], with the key's place."""
    size = at[keys + 1] - at[keys]
    row = np.repeat(np.arange(len(keys)), size)
    return row, np.repeat(at[keys] - np.cumsum(size) + size, size) + np.arange(len(row))


def find_in(texts: pa.Array, index: ItemIndex) -> list[tuple[int, int, float, float, float]]:
    """(text, item, score, question overlap, answer overlap) of the items found in `texts`.

    Passages are as long as one and a half times the longest item and start every
    half of it, so every place where an item could stand lies inside one passage.
    """
    lists = split_words(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = pc.index_in(lists.flatten(), value_set=pa.array(index.terms, pa.string()))
    words = pc.fill_null(coded, len(index.terms)).to_numpy(zero_copy_only=False).astype(np.int64)
    step = max(1, (index.longest + 1) // 2)
    passages = np.maximum(1, -(-(np.diff(bounds) - 2 * step) // step))
    text = np.repeat(np.arange(len(texts)), passages)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages)
    starts = np.minimum(bounds[text] + nth * step, bounds[text + 1])
    ends = np.minimum(starts + 3 * step, bounds[text + 1])
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    for passage, item, score in index.search(words, starts, ends, index.least_scores):
        there = _Passage(words[starts[passage] : ends[passage]].astype(np.int32))
        overlaps = [there.overlap(part) for part in index.parts[item]]
        if min(overlaps) >= index.least_overlap:
            key = (int(text[passage]), item)
            found[key] = max(found.get(key, (0.0,)), (score, *overlaps))
    return [(*key, *values) for key, values in sorted(found.items())]


class _Passage:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.shingles: dict[int, set[bytes]] = {}

    def overlap(self, part: np.ndarray) -> float:
        """Share of the part's shingles that stand in the passage; 1 for an empty part."""
        sought = _shingles(part)
        n = min(SHINGLE_WORDS, len(part))
        if n not in self.shingles:
            self.shingles[n] = _shingles(self.words, n) if len(self.words) >= n else set()
        return len(sought & self.shingles[n]) / len(sought) if sought else 1.0


def whole_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) of items that are one `text`: all of it is the question, and no answer is asked for."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """(item_id, question, answer) of items whose `text` ends with the answer, as its last sentence."""
    text = F.coalesce("text", F.lit(""))
    last = F.regexp_extract(text, r"(?s)[.!?]\s+([^.!?]*[^.!?\s][^.!?]*[.!?]*\s*)$", 1)
    question = F.substring(text, F.lit(1), F.length(text) - F.length(last))
    return benchmark.select("item_id", question.alias("question"), last.alias("answer"))


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    least_overlap: float = LEAST_OVERLAP,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """One row for each item of `items` (item_id, question, answer) found in a row of `docs` (doc_id, text).

    An item is found when a passage holds `least_overlap` of the five-word runs of
    its question, and as much of its answer if it has one. `score` is the passage's
    share of the item's own score. Letter case and punctuation don't count. Items without a word are
    never found; empty and null texts hold nothing. Test sets of more than
    `items_per_index` items are searched part by part, which bounds the index
    that each task holds.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    parts = -(-items.count() // items_per_index)
    out = spark.createDataFrame([], FOUND)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(parts)) == part)
        rows = [tuple(r) for r in chosen.select("item_id", "question", "answer").collect()]
        index = spark.sparkContext.broadcast(
            ItemIndex(
                sorted((r for r in rows if any(c.isalnum() for c in f"{r[1] or ''}{r[2] or ''}")), key=str), least_overlap
            )
        )

        def search(batches: Iterable[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for i in range(0, whole.num_rows, 512):
                    batch = whole.slice(i, 512)
                    found = find_in(batch.column("text"), index.value)
                    if found:
                        text, item, *scores = zip(*found)
                        ids = [index.value.item_ids[i] for i in item]
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(text)), pa.array(ids, pa.int64()), *map(pa.array, scores)],
                            names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                        )

        out = out.union(texts.mapInArrow(search, FOUND))
    return out


def clean_documents(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The rows of `docs` in which no item is found, whether or not they have a doc_id of their own."""
    rows, row = numbered(docs)
    found = contaminated(rows.select(F.col(row).alias("doc_id"), "text"), items, **settings)
    return rows.join(found.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(*docs.columns)
