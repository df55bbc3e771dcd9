"""Language identification by rank-order n-gram profiles and out-of-place distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters, with blanks for everything between words; 21 bits hold any code point.
ORDERS = (1, 2, 3)
PROFILE_GRAMS = 400
DOCS_PER_LANGUAGE = 2000
UNKNOWN = "und"
BITS = 21
BLANK = 32


def letters(text: str) -> np.ndarray:
    """Code points of the lower-cased text, every run of non-letters as one blank."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    kinds, place = np.unique(codes, return_inverse=True)
    is_letter = np.array([chr(c).isalpha() for c in kinds.tolist()], bool)[place]
    codes[~is_letter] = BLANK
    keep = is_letter | np.concatenate([[True], is_letter[:-1]])
    return np.concatenate([[BLANK], codes[keep], [BLANK]])


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as packed code points, and how often each occurs."""
    codes = letters(text)
    codes = codes[np.concatenate([[True], (codes[1:] != BLANK) | (codes[:-1] != BLANK)])]
    grams, joined = [codes[codes != BLANK]], codes
    for n in ORDERS[1:]:
        joined = (joined[:-1] << BITS) | codes[n - 1 :] if len(joined) else joined
        grams.append(joined)
    return np.unique(np.concatenate(grams), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The `n` most frequent n-grams, most frequent first, ties by code."""
    if len(grams) > n:  # leave out what is rarer than the n-th
        least = np.partition(counts, -n)[-n]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.lexsort((grams, -counts))][:n]


class Profiles:
    """Rank of every profile n-gram in every language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, np.int64)
        for i, language in enumerate(self.languages):
            own = np.array(profiles[language], np.int64)
            self.ranks[np.searchsorted(self.grams, own), i] = np.arange(len(own))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language at the smallest out-of-place distance, and how near it is.

        An n-gram costs the difference between its rank in the text and in the
        profile, or the profile's size where the profile lacks it. The score is 1
        for equal ranks and 0 for nothing in common.
        """
        grams, counts = count_grams(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = most_frequent(grams, counts, self.size)
        place = np.searchsorted(self.grams, top)
        known = self.grams[np.minimum(place, len(self.grams) - 1)] == top
        ranks = self.ranks[np.where(known, place, len(self.grams))]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = away.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_GRAMS, docs_per_language: int = DOCS_PER_LANGUAGE
) -> Profiles:
    """Profiles of the languages of `docs` (doc_id, text, lang), from a bounded sample.

    About `docs_per_language` documents of each language are counted whole, picked
    by the hash of doc_id; a language with fewer is counted in full. One list of
    `size` n-grams per language reaches the driver.
    """
    known = docs.where("lang is not null")
    number = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not number:
        return Profiles({}, size)
    share = F.create_map(*(F.lit(x) for lang, n in number.items() for x in (lang, -(-n // docs_per_language))))
    # A third of the hash's range is one in three documents, whatever their ids.
    sample = known.where(F.pmod(F.xxhash64("doc_id", "lang"), share[F.col("lang")]) == 0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[str]] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                by_language.setdefault(lang, []).append(text or "")
            for lang, texts in by_language.items():
                grams, counts = count_grams("\n".join(texts))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts.astype(np.int64)}
                )

    totals = sample.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    totals = totals.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {lang: [] for lang in number}
    for r in sorted(top.select("lang", "gram", "rank").collect(), key=lambda r: r["rank"]):
        profiles[r.lang].append(r.gram)
    return Profiles(profiles, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """doc_id, lang_pred and score of every row of `docs` (doc_id, text), over whole texts.

    Null texts and texts without a letter are `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.identify(t.as_py()) for t in batch.column("text")]
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(lang, pa.string()),
                 "score": pa.array(score, pa.float64())}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double"
    )
