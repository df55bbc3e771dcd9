"""Removing passages that an earlier document also has, to the byte.

A byte goes if a string of WINDOW bytes that covers it also starts in a document
with a smaller doc_id. Documents are cut into runs of windows that share a key:
the smallest hash of any `seed` bytes inside them. Equal windows have equal keys.
Keys of long seeds, which hardly repeat by chance, find the windows that several
documents may have; keys of short seeds, which make longer runs, bring these
together to be compared, key by key, in suffix arrays of their text. Keys that
too many different strings share, such as those at the edges of a passage that
very many documents have, are split by longer seeds, up to whole windows.

Texts are written once to chunk files in shared storage; the steps exchange keys,
runs and results between them, never pairs of documents.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.ranges import spread
from faceoff.llm.shared_files import committed_file, open_input
from faceoff.llm.suffix_array import suffix_array
from faceoff.session import fresh_dir, materialize, remove_own_folder

WINDOW = 50
FILTER_SEED = 24
GROUP_SEED = 12
LONGER_SEEDS = (24, 36, WINDOW)
STRINGS_PER_KEY = 20_000
CHUNK_BYTES = 24 << 20
PIECE = 1 << 16  # what is hashed at once stays in the processor's cache
SORTED_AT_ONCE = 1 << 20
NO_ID = 2**63 - 1
MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _join_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0xD6E8FEB86659FD93) + b
    return (x ^ (x >> np.uint64(32))) * MIX


def window_hashes(data: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n bytes in a row, built from those of halves."""
    have, size, out, at = (data.astype(np.uint64) + np.uint64(1)) * MIX, 1, None, 0
    count = max(0, len(data) - n + 1)
    while n:
        if n & 1:
            part = have[at : at + count]
            out = part if out is None else _join_hashes(out, part)
            at += size
        n >>= 1
        if n:
            have = _join_hashes(have[: len(have) - size], have[size:])
            size *= 2
    return out


def _lowest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every n values in a row."""
    size = 1
    while 2 * size <= n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (n - size)], values[n - size :]) if n > size else values


def window_runs(data: np.ndarray, ends: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of all runs in texts that end at `ends`.

    Windows lie inside one text. A run may be cut anywhere, so long texts are
    worked through piece by piece.
    """
    found = []
    for a in range(0, len(data) - WINDOW + 1, PIECE):
        part = data[a : a + PIECE + WINDOW - 1]
        key = _lowest(window_hashes(part, seed), WINDOW - seed + 1)
        inside = np.ones(len(key), bool)
        for end in ends[np.searchsorted(ends, a, "right") : np.searchsorted(ends, a + len(part))].tolist():
            inside[max(0, end - WINDOW + 1 - a) : end - a] = False  # these windows reach over it
        new = np.ones(len(key) + 1, bool)
        new[1:-1] = (key[1:] != key[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(new)
        first = edges[:-1][inside[edges[:-1]]]
        found.append((a + first, np.diff(edges)[inside[edges[:-1]]], key[first].view(np.int64)))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(x) for x in zip(*found))


Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # first window, number of windows, key


def runs_within(data: np.ndarray, first: np.ndarray, windows: np.ndarray, seed: int) -> Runs:
    """The runs by `seed` of some windows only, given as runs in rising order; no other text is hashed."""
    if not len(first):
        return (np.empty(0, np.int64),) * 3
    opens = np.concatenate([[True], first[1:] != first[:-1] + windows[:-1]])
    first, windows = first[opens], np.add.reduceat(windows, np.flatnonzero(opens))
    size = windows + WINDOW - 1
    ends = np.cumsum(size)
    at = np.repeat(first - (ends - size), size) + np.arange(ends[-1])
    new_first, new_windows, key = window_runs(data[at], ends, seed)
    return at[new_first], new_windows, key


def split_runs(data: np.ndarray, runs: Runs, full: np.ndarray, seed: int) -> tuple[Runs, Runs]:
    """Cut the runs whose key is in `full` anew by `seed`; returns the others and the new ones.

    A window's key follows from its own bytes and the keys that were full before,
    so equal windows still meet.
    """
    again = np.isin(runs[2], full)
    by = np.argsort(runs[0][again], kind="stable")
    return tuple(r[~again] for r in runs), runs_within(data, runs[0][again][by], runs[1][again][by], seed)


# ---------------------------------------------------------------- chunk files


def _save(path: str, **arrays: np.ndarray) -> None:
    data = io.BytesIO()
    np.savez(data, **arrays)
    with committed_file(path) as out:
        out.write(zstandard.ZstdCompressor(level=3).compress(data.getbuffer()))


def _load(path: str) -> dict[str, np.ndarray]:
    with open_input(path) as source:
        return dict(np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(source.read()))))


def write_chunks(docs: DataFrame) -> DataFrame:
    """Write the texts of `docs` in chunks; returns (chunk, path), numbered from 0."""
    folder = fresh_dir(docs.sparkSession, "text-chunks")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        size = 0

        def done() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}"
            _save(f"{path}.text", ids=np.array(ids, np.int64), ends=np.cumsum([len(t) for t in texts]),
                  data=np.frombuffer(b"".join(texts), np.uint8))
            return pa.RecordBatch.from_pydict({"path": [path]})

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append((text.as_py() or "").encode())
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield done()
                    ids, texts, size = [], [], 0
        if ids:
            yield done()

    paths = materialize(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, "path string"), "chunk-files"
    )
    rows = [(i, r.path) for i, r in enumerate(paths.orderBy("path").collect())]  # a path per CHUNK_BYTES
    return docs.sparkSession.createDataFrame(rows, "chunk int, path string")


def _by_chunk(chunks: DataFrame, rows: DataFrame, n: int) -> DataFrame:
    """Each chunk's path, first, and what `rows` (chunk, ...) has for it, in one partition."""
    both = rows.withColumn("path", F.lit(None).cast("string")).unionByName(chunks, allowMissingColumns=True)
    return both.repartitionById(max(1, n), F.col("chunk")).sortWithinPartitions(F.col("path").desc_nulls_last())


# ---------------------------------------------------------------- steps


def _runs_folder(path: str, step: int) -> str:
    """Where the runs of all chunks lie after `step` splits; `path` is any chunk's."""
    return f"{path.rpartition('/')[0]}/runs-{step}"


def _save_runs(path: str, step: int, runs: Runs) -> None:
    first, windows, key = runs
    name = path.rpartition("/")[2]
    _save(f"{_runs_folder(path, step)}/{name}", step=np.diff(first, prepend=0).astype(np.int32), windows=windows.astype(np.uint32), key=key)


def _load_runs(path: str, step: int) -> Runs:
    runs = _load(f"{_runs_folder(path, step)}/{path.rpartition('/')[2]}")
    return np.cumsum(runs["step"], dtype=np.int64), runs["windows"].astype(np.int64), runs["key"]


def _chunk_keys(batches: Iterable[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The distinct keys of each chunk, and whether several of its documents have them, dealt into `parts`."""
    for batch in batches:
        for row in batch.to_pylist():
            chunk = _load(f"{row['path']}.text")
            first, _, key = window_runs(chunk["data"], chunk["ends"], FILTER_SEED)
            doc = chunk["ids"][np.searchsorted(chunk["ends"], first, "right")]
            by = np.argsort(key, kind="stable")
            key, doc = key[by], doc[by]
            at = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else by
            several = np.minimum.reduceat(doc, at) != np.maximum.reduceat(doc, at) if len(at) else at > 0
            part = key[at] % parts
            by = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[by], np.arange(parts + 1))
            cut = lambda values: pa.array([values[by][i:j].tobytes() for i, j in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_pydict(
                {"part": np.arange(parts, dtype=np.int32), "chunk": np.full(parts, row["chunk"], np.int32),
                 "key": cut(key[at]), "several": cut(several)}
            )


def _shared_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all keys in this task's part, those that more than one document has, for each chunk."""
    chunks, keys, flags = [], [], []
    for batch in batches:
        chunks += batch.column("chunk").to_pylist()
        keys += [np.frombuffer(b, np.int64) for b in batch.column("key").to_pylist()]
        flags += [np.frombuffer(b, bool) for b in batch.column("several").to_pylist()]
    if not keys:
        return
    key, ends = np.concatenate(keys), np.cumsum([len(k) for k in keys])
    several = np.concatenate(flags)
    by = np.argsort(key)
    key = key[by]
    same = key[1:] == key[:-1]
    shared = np.zeros(len(key), bool)
    shared[by[1:][same]] = shared[by[:-1][same]] = True
    shared |= several
    for chunk, own, end in zip(chunks, keys, ends.tolist()):
        found = own[shared[end - len(own) : end]]
        yield pa.RecordBatch.from_pydict({"key": pa.array([found.tobytes()], pa.binary()), "chunk": pa.array([chunk], pa.int32())})


def _full_here(data: np.ndarray, runs: Runs, least: int) -> pa.RecordBatch:
    """(key, n): the keys under which a chunk has `least` or more different strings."""
    first, windows, key = runs
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    many = count[place] >= least
    text, stops = data.tobytes() if many.any() else b"", (first + windows + WINDOW - 1)[many].tolist()
    strings = {(k, text[a:b]) for k, a, b in zip(key[many].tolist(), first[many].tolist(), stops)}
    found, counts = np.unique(np.array([k for k, _ in strings], np.int64), return_counts=True)
    enough = counts >= least
    return pa.RecordBatch.from_pydict({"key": found[enough], "n": counts[enough]})


def _choose_windows(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Write down the runs by GROUP_SEED of the windows that other documents may have, by the keys that are shared."""
    path, keys = None, [np.empty(0, np.int64)]
    for batch in batches:
        if batch.num_rows and path is None:
            path = batch.column("path")[0].as_py()
            batch = batch.slice(1)
        keys += [np.frombuffer(b, np.int64) for b in batch.column("key").to_pylist()]
    if path is None:
        return
    chunk, shared = _load(f"{path}.text"), np.concatenate(keys)
    # Hashing again is cheaper than keeping every chunk's runs on disk.
    first, windows, key = window_runs(chunk["data"], chunk["ends"], FILTER_SEED)
    kept = np.isin(key, shared)
    runs = runs_within(chunk["data"], first[kept], windows[kept], GROUP_SEED)
    _save_runs(path, 0, runs)
    yield _full_here(chunk["data"], runs, least)


def split_full_keys(chunks: DataFrame, n: int, counted: DataFrame, strings_per_key: int) -> int:
    """Split the keys that more than `strings_per_key` different strings may have, by one longer seed after the other.

    `counted` has what the chunks report about their runs so far. A chunk only
    reports keys with so many strings that all `n` chunks together can't hide more
    than half of the limit; the other half is counted. Returns how often runs were
    split, which names the files that hold the last ones.
    """
    for step, seed in enumerate(LONGER_SEEDS):
        total = counted.groupBy("key").agg(F.sum("n").alias("n"))
        full = np.array([r.key for r in total.where(F.col("n") > strings_per_key // 2).collect()], np.int64)
        if not len(full):
            return step

        def split(batches: Iterable[pa.RecordBatch], step=step, seed=seed, full=full) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch.column("path").to_pylist():
                    data = _load(f"{path}.text")["data"]
                    rest, new = split_runs(data, _load_runs(path, step), full, seed)
                    _save_runs(path, step + 1, tuple(map(np.concatenate, zip(rest, new))))
                    yield _full_here(data, new, _least(n, strings_per_key))

        counted = materialize(_one_by_one(chunks, n).mapInArrow(split, "key long, n long"), "full-keys")
        remove_own_folder(chunks.sparkSession, _runs_folder(chunks.first().path, step))
    return len(LONGER_SEEDS)


def _least(n: int, strings_per_key: int) -> int:
    return max(1, strings_per_key // (2 * max(1, n)))


def _one_by_one(chunks: DataFrame, n: int) -> DataFrame:
    """Every chunk in a task of its own."""
    return chunks.repartitionById(max(1, n), F.col("chunk"))


def _chunk_strings(batches: Iterable[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
    """The distinct texts of runs that other documents may have, each with its smallest doc_id.

    What the chunk needs later to read the answer is written next to its text:
    every run's place, the number of its text, and whether its document is the
    smallest one.
    """
    for batch in batches:
        for row in batch.to_pylist():
            yield from _strings_of(row["path"], row["chunk"], step)


def _strings_of(path: str, number: int, step: int) -> Iterator[pa.RecordBatch]:
    chunk, (first, windows, key) = _load(f"{path}.text"), _load_runs(path, step)
    doc = chunk["ids"][np.searchsorted(chunk["ends"], first, "right")]
    data, known = chunk["data"].tobytes(), {}
    stops = (first + windows + WINDOW - 1).tolist()
    text = np.array([known.setdefault(data[a:b], len(known)) for a, b in zip(first.tolist(), stops)], np.int32)
    smallest = np.full(len(known), NO_ID)
    np.minimum.at(smallest, text, doc)
    _save(f"{path}.runs", first=first.astype(np.uint32), windows=windows.astype(np.uint32), text=text,
          own=doc == smallest[text])
    keys_of = np.zeros(len(known), np.int64)
    keys_of[text] = key
    texts = list(known)
    for i in range(0, len(texts), 1 << 15):
        part = slice(i, i + (1 << 15))
        yield pa.RecordBatch.from_pydict(
            {"key": keys_of[part], "string": pa.array(texts[part], pa.binary()), "doc_id": smallest[part],
             "chunk": np.full(len(texts[part]), number, np.int32), "text": np.arange(i, i + len(texts[part]), dtype=np.int32)}
        )


def smallest_owners(strings: list[bytes], groups: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For every window of distinct `strings`, joined: the smallest owner of an equal window.

    Equal windows only occur in strings of the same group. Windows that are
    unique by their hash keep their own string's owner and are left out. What
    remains is cut into stretches, equal ones taken together, and the groups that
    still have several stretches go through a suffix array: there, equal windows
    are neighbours.
    """
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(strings), np.uint8)
    counts = sizes - WINDOW + 1
    own = np.repeat(np.arange(len(strings)), counts)
    at = np.arange(len(own)) + np.repeat(np.arange(len(strings)) * (WINDOW - 1), counts)
    hashes = np.concatenate(
        [window_hashes(data[i : i + PIECE + WINDOW - 1], WINDOW) for i in range(0, len(data) - WINDOW + 1, PIECE)]
    )[at]
    by = np.argsort(hashes)
    same = hashes[by][1:] == hashes[by][:-1]
    again = np.zeros(len(at), bool)
    again[by[1:][same]] = again[by[:-1][same]] = True
    del hashes, by, same
    best = owners[own]
    # Stretches of windows that may occur again, within one string.
    edge = np.flatnonzero(np.diff(np.concatenate([[-1], np.where(again, own, -1), [-1]])))
    begin, stop = edge[:-1], edge[1:]
    begin, stop = begin[again[begin]], stop[again[begin]]
    whole, known = data.tobytes(), {}
    stretch = np.array([
        known.setdefault((g, whole[a : b + WINDOW - 1]), len(known))
        for g, a, b in zip(groups[own[begin]].tolist(), at[begin].tolist(), (at[stop - 1] + 1).tolist())
    ], np.int64)
    owner = np.full(len(known), NO_ID)
    np.minimum.at(owner, stretch, owners[own[begin]])
    texts = list(known)
    order = sorted(range(len(texts)), key=lambda i: texts[i][0])
    found: list[np.ndarray] = [np.empty(0)] * len(texts)
    waiting: list[int] = []
    total = i = 0
    while i < len(order):
        j = i
        while j < len(order) and texts[order[j]][0] == texts[order[i]][0]:
            j += 1
        if j - i == 1:  # nothing in the group differs from it
            found[order[i]] = np.full(len(texts[order[i]][1]) - WINDOW + 1, owner[order[i]])
        else:
            waiting += order[i:j]
            total += sum(len(texts[k][1]) for k in order[i:j])
        i = j
        if waiting and (total >= SORTED_AT_ONCE or i == len(order)):
            _match([texts[k][1] for k in waiting], owner[waiting], found, waiting)
            waiting, total = [], 0
    if waiting:
        _match([texts[k][1] for k in waiting], owner[waiting], found, waiting)
    for s, a, b in zip(stretch.tolist(), begin.tolist(), stop.tolist()):
        best[a:b] = np.minimum(best[a:b], found[s])
    return best


def _match(texts: list[bytes], owner: np.ndarray, found: list[np.ndarray], places: list[int]) -> None:
    """Put the smallest owner of each window of `texts` into `found`, by their suffix array."""
    joined = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    order = np.array(suffix_array(joined), np.int64)
    text = np.searchsorted(ends, order, "right")
    inside = order + WINDOW <= ends[text]
    order, text = order[inside], text[inside]
    windows = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), WINDOW)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 1 << 16):
        part = order[i - 1 : i + (1 << 16)]
        new[i : i + (1 << 16)] = (windows[part[1:]] != windows[part[:-1]]).any(axis=1)
    starts = np.flatnonzero(new)
    least = np.minimum.reduceat(owner[text], starts)
    best = np.full(len(joined), NO_ID)
    best[order] = np.repeat(least, np.diff(np.append(starts, len(order))))
    for place, end, size in zip(places, ends.tolist(), sizes.tolist()):
        found[place] = best[end - size : end - WINDOW + 1]


def _earlier_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each string of each chunk, which of its windows a smaller document has: bits, or null for all."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches)
    column = {c: rows.column(c).to_numpy() for c in ("key", "doc_id", "chunk", "text")}
    known: dict[bytes, int] = {}
    string = np.array([known.setdefault(s, len(known)) for s in rows.column("string").to_pylist()], np.int64)
    del rows, batches
    owners, groups = np.full(len(known), NO_ID), np.zeros(len(known), np.int64)
    np.minimum.at(owners, string, column["doc_id"])
    groups[string] = column["key"]
    strings = list(known)
    best = smallest_owners(strings, groups, owners)
    ends = np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)) - WINDOW + 1)
    begins = np.concatenate([[0], ends[:-1]])
    some = np.minimum.reduceat(best, begins)[string] < column["doc_id"]
    every = np.maximum.reduceat(best, begins)[string] < column["doc_id"]
    rows = np.concatenate([np.flatnonzero(every), np.flatnonzero(some & ~every)])
    bits: list[bytes | None] = [None] * int(every.sum())
    for i in rows[len(bits) :].tolist():
        s = string[i]
        bits.append(np.packbits(best[begins[s] : ends[s]] < column["doc_id"][i]).tobytes())
    yield pa.RecordBatch.from_pydict(
        {"chunk": column["chunk"][rows], "text": column["text"][rows], "bits": pa.array(bits, pa.binary())}
    )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove what the answers say from each text of the chunk."""
    path, whole, answers = None, [np.empty(0, np.int64)], {}
    for batch in batches:
        if batch.num_rows and path is None:
            path, batch = batch.column("path")[0].as_py(), batch.slice(1)
        partly = pc.is_valid(batch.column("bits"))
        whole.append(batch.column("text").filter(pc.invert(partly)).to_numpy(zero_copy_only=False).astype(np.int64))
        batch = batch.filter(partly)
        answers |= dict(zip(batch.column("text").to_pylist(), batch.column("bits").to_pylist()))
    if path is None:
        return
    chunk, runs = _load(f"{path}.text"), _load(f"{path}.runs")
    data, ends = chunk["data"], chunk["ends"]
    step = np.zeros(len(data) + 1, np.int32)
    first, windows, text = runs["first"].astype(np.int64), runs["windows"].astype(np.int64), runs["text"]
    texts = int(text.max(initial=-1)) + 1
    all_gone, in_part = np.zeros(texts, bool), np.zeros(texts, bool)
    all_gone[np.concatenate(whole)] = True
    in_part[np.fromiter(answers, np.int64, len(answers))] = True
    # Runs outside their smallest document go whole: that document has them too.
    later = ~runs["own"] | all_gone[text]
    np.add.at(step, first[later], 1)
    np.add.at(step, (first + windows + WINDOW - 1)[later], -1)
    for i in np.flatnonzero(runs["own"] & in_part[text]).tolist():
        bits = np.frombuffer(answers[int(text[i])], np.uint8)
        hit = first[i] + np.flatnonzero(np.unpackbits(bits, count=windows[i]))
        np.add.at(step, hit, 1)
        np.add.at(step, hit + WINDOW, -1)
    gone = np.cumsum(step[:-1], dtype=np.int32) > 0
    rows = []
    for doc_id, a, b in zip(chunk["ids"].tolist(), [0, *ends.tolist()], ends.tolist()):
        out = gone[a:b]
        spans = int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1))
        kept = hashlib.sha256(data[a:b][~out].tobytes()).hexdigest()
        rows.append((None if doc_id == NO_ID else doc_id, b - a, int(out.sum()), spans, kept))
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    types = [pa.int64()] * 4 + [pa.string()]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of `docs` (doc_id, text) without passages of earlier documents.

    Returns doc_id, n_bytes, n_removed, n_spans (stretches removed) and the
    SHA-256 of the rest. All is judged on the texts as they came. Null and empty
    texts and texts shorter than a window stay as they are. Rows with the same
    doc_id don't remove each other's text; rows without one count as the last.
    """
    chunks = write_chunks(docs)
    n = chunks.count()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = _one_by_one(chunks, n).mapInArrow(
        lambda batches: _chunk_keys(batches, parts), "part int, chunk int, key binary, several binary"
    )
    shared = keys.repartitionById(parts, F.col("part")).mapInArrow(_shared_keys, "key binary, chunk int")
    least = _least(n, STRINGS_PER_KEY)
    counted = materialize(
        _by_chunk(chunks, shared, n).mapInArrow(lambda batches: _choose_windows(batches, least), "key long, n long"), "full-keys"
    )
    step = split_full_keys(chunks, n, counted, STRINGS_PER_KEY)
    strings = _one_by_one(chunks, n).mapInArrow(
        lambda batches: _chunk_strings(batches, step), "key long, string binary, doc_id long, chunk int, text int"
    )
    answers = materialize(
        spread(strings, "key").mapInArrow(_earlier_windows, "chunk int, text int, bits binary"), "repeat-answers"
    )
    return _by_chunk(chunks, answers, n).mapInArrow(_cut, FOUND)
