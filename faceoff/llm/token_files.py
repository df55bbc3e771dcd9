"""Token ids in a compact binary format: bit-plane shuffled blocks with a chunk index.

A shard file holds the ids of a range of documents, one after the other:

    magic | chunk planes ... | document planes ... | index (JSON, zstandard) | index length (u32) | magic

Ids are cut into blocks of a fixed number of ids. Each block is transposed into
planes, all first bytes (or bits) of its ids, then all second ones, and so on,
and every plane is compressed on its own; the high planes of small ids are
nearly constant and shrink to almost nothing. The index lists each block's
offset, length and plane sizes, so any block can be read alone.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faceoff.llm.ranges import sorted_shards, spread
from faceoff.llm.shared_files import committed_file, open_input
from faceoff.session import fresh_dir, materialize

MAGIC = b"IDPLANE1"
BLOCK_IDS = 1 << 18
DOCS_PER_SHARD = 4096
END_ID = 2
# White space before a blank: there a blank need not start a new piece of text.
BLANK_AFTER_SPACE = r"[\s\pZ\x0b\x1c-\x1f\x{85}\x{180e}] "
KNOWN_WORDS = 1_000_000


# ---------------------------------------------------------------- planes


def to_planes(values: np.ndarray, planes: str) -> list[bytes]:
    """The bytes of `values`, transposed into byte planes or bit planes."""
    width = values.dtype.itemsize
    as_bytes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width)
    if planes == "byte":
        return [np.ascontiguousarray(as_bytes[:, i]).tobytes() for i in range(width)]
    bits = np.unpackbits(as_bytes, axis=1, bitorder="little")
    return [np.packbits(bits[:, i], bitorder="little").tobytes() for i in range(8 * width)]


def from_planes(parts: list[bytes], n: int, dtype: np.dtype) -> np.ndarray:
    """Inverse of to_planes for `n` values."""
    width = np.dtype(dtype).itemsize
    if len(parts) == width:
        rows = np.stack([np.frombuffer(p, np.uint8) for p in parts], axis=1)
    else:
        bits = np.stack(
            [np.unpackbits(np.frombuffer(p, np.uint8), count=n, bitorder="little") for p in parts],
            axis=1,
        )
        rows = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view(dtype).reshape(-1)


class TokenFileWriter:
    """Writes id blocks as they fill up, and the index when closed."""

    def __init__(self, out, planes: str = "byte", block_ids: int = BLOCK_IDS):
        self.out, self.planes, self.block_ids = out, planes, block_ids
        self.pack = zstandard.ZstdCompressor(level=3)
        self.at = 0
        self.blocks: list[list] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.doc_ids: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        self._put(MAGIC)

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.at += len(data)

    def _block(self, values: np.ndarray) -> list:
        start, sizes = self.at, []
        for plane in to_planes(values, self.planes):
            packed = self.pack.compress(plane)
            sizes.append(len(packed))
            self._put(packed)
        return [start, len(values), sizes]

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents: their numbers, id counts, and all ids joined."""
        self.doc_ids.append(doc_ids.astype("<i8"))
        self.lengths.append(lengths.astype("<u4"))
        self.waiting.append(ids.astype("<u4"))
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.block_ids:
            joined = np.concatenate(self.waiting)
            full = len(joined) // self.block_ids * self.block_ids
            for i in range(0, full, self.block_ids):
                self.blocks.append(self._block(joined[i : i + self.block_ids]))
            self.waiting, self.n_waiting = [joined[full:]], len(joined) - full

    def close(self) -> None:
        if self.n_waiting:
            self.blocks.append(self._block(np.concatenate(self.waiting)))
        docs = np.concatenate(self.doc_ids) if self.doc_ids else np.empty(0, "<i8")
        lengths = np.concatenate(self.lengths) if self.lengths else np.empty(0, "<u4")
        index = {"planes": self.planes, "ids": self.n_ids, "blocks": self.blocks,
                 "doc_ids": self._block(docs), "lengths": self._block(lengths)}
        packed = self.pack.compress(json.dumps(index).encode())
        self._put(packed + struct.pack("<I", len(packed)) + MAGIC)


class TokenFile:
    """Reads a shard file: the document index at once, id blocks one by one."""

    def __init__(self, source):
        self.source = source
        self.unpack = zstandard.ZstdDecompressor()
        size = source.size()
        if size < 2 * len(MAGIC) + 4 or self._at(size - len(MAGIC), len(MAGIC)) != MAGIC:
            raise ValueError("not a complete token file")
        (n,) = struct.unpack("<I", self._at(size - len(MAGIC) - 4, 4))
        self.index = json.loads(self.unpack.decompress(self._at(size - len(MAGIC) - 4 - n, n)))
        self.doc_ids = self.block(self.index["doc_ids"], "<i8")
        self.lengths = self.block(self.index["lengths"], "<u4")

    def _at(self, start: int, n: int) -> bytes:
        self.source.seek(start)
        return self.source.read(n)

    def block(self, entry: list, dtype: str = "<u4") -> np.ndarray:
        start, n, sizes = entry
        data, parts, at = self._at(start, sum(sizes)), [], 0
        for size in sizes:
            parts.append(self.unpack.decompress(data[at : at + size]))
            at += size
        return from_planes(parts, n, np.dtype(dtype))

    def documents(self) -> Iterator[np.ndarray]:
        """The ids of each document in turn, holding a few blocks at a time."""
        blocks = iter(self.index["blocks"])
        have = np.empty(0, "<u4")
        for n in self.lengths.tolist():
            if len(have) < n:
                parts, total = [have], len(have)
                while total < n:
                    parts.append(self.block(next(blocks)))
                    total += len(parts[-1])
                have = np.concatenate(parts)
            yield have[:n]
            have = have[n:]


# ---------------------------------------------------------------- tokenizing


class WordwiseEncoder:
    """Encodes whole texts, running the tokenizer once for each distinct word.

    Byte-level pre-tokenizers start a new piece wherever a blank follows
    something that is not white space, so a text cut there encodes to the same
    ids piece by piece. Texts with white space before a blank are encoded whole.
    Known words are numbered; their ids lie joined in one array.
    """

    def __init__(self, tokenizer_json: str):
        # One thread: the tasks already use every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.starts_word = np.zeros(max(vocabulary.values()) + 1, bool)
        # Byte-level vocabularies write a blank as this letter.
        self.starts_word[[i for t, i in vocabulary.items() if t.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.sizes = np.empty(0, np.int64)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum())), sizes

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with a blank before it, many to a call."""
        plain = [w for w in words if w and not w[-1].isspace()]
        other = [w for w in words if not w or w[-1].isspace()]
        lines = [" " + " ".join(plain[i : i + 512]) for i in range(0, len(plain), 512)]
        ids, _ = self._whole(lines)
        sizes = np.diff(np.append(np.flatnonzero(self.starts_word[ids]), len(ids)))
        if len(sizes) != len(plain):  # a vocabulary that does not keep the blank with its word
            ids, sizes = self._whole([f" {w}" for w in plain])
        other_ids, other_sizes = self._whole([f" {w}" for w in other])
        at = len(self.number)
        self.number.update(zip(chain(plain, other), range(at, at + len(words))))
        self.ids = np.concatenate([self.ids, ids, other_ids])
        self.sizes = np.concatenate([self.sizes, sizes, other_sizes])

    def _numbers(self, words: list[str]) -> np.ndarray:
        if len(self.number) + len(words) > KNOWN_WORDS:
            self._forget()
        self._learn([w for w in words if w not in self.number])
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids joined, and each text's count; every text ends with `end_id`."""
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        odd = pc.match_substring_regex(texts, BLANK_AFTER_SPACE).to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        bounds = lists.offsets.to_numpy()
        coded = lists.flatten().dictionary_encode()
        piece = coded.indices.to_numpy(zero_copy_only=False)
        firsts = coded.dictionary.take(pa.array(piece[bounds[:-1]])).to_pylist()
        piece = self._numbers(coded.dictionary.to_pylist())[piece]
        # Encoded on their own: first words, which no blank precedes, and odd texts.
        own_ids, own_sizes = self._whole(firsts + texts.filter(pa.array(odd)).to_pylist())
        known = len(self.sizes)
        flat = np.concatenate([self.ids, own_ids, np.array([end_id], np.uint32)])
        sizes = np.concatenate([self.sizes, own_sizes, [1]])
        piece[bounds[:-1]] = known + np.arange(len(firsts))
        # The pieces of each text in order, then the end.
        pieces = np.ones(len(texts), np.int64)
        pieces[~odd] = np.diff(bounds)
        stops = np.cumsum(pieces + 1)
        order = np.full(stops[-1], len(sizes) - 1, np.int64)
        inner = np.ones(len(order), bool)
        inner[stops - 1] = False
        from_odd = np.repeat(odd, pieces + 1)
        order[inner & ~from_odd] = piece
        order[inner & from_odd] = known + len(firsts) + np.arange(int(odd.sum()))
        n = sizes[order]
        ends = np.cumsum(n)
        where = (np.cumsum(sizes) - sizes)[order] - (ends - n)
        ids = flat[np.repeat(where, n) + np.arange(ends[-1])]
        return ids, np.add.reduceat(n, stops - pieces - 1)


# One encoder per Python worker: its word table serves all tasks of the worker.
_encoders: dict[int, WordwiseEncoder] = {}


def _encoder(tokenizer_json: str) -> WordwiseEncoder:
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordwiseEncoder(tokenizer_json)
    return _encoders[key]


# ---------------------------------------------------------------- Spark jobs


def write_token_files(
    docs: DataFrame,
    tokenizer_file: str,
    out_dir: str | None = None,
    planes: str = "byte",
    end_id: int = END_ID,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Encode every whole text of `docs` (doc_id, text) and write the ids in doc_id order.

    Returns the manifest: shard, path and n_tokens of each file. Null texts are
    empty; a null doc_id is written last and stored as the smallest integer.
    Rows that repeat a doc_id are all written, side by side. An empty table gives
    an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    out_dir = out_dir or fresh_dir(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = sorted_shards(texts, "doc_id", docs_per_shard, then=["text"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        shard = first.column("shard")[0].as_py()
        path = f"{out_dir}/part-{shard:06d}.ids"
        encoder = _encoder(model.value)
        with committed_file(path) as out:
            writer = TokenFileWriter(out, planes)
            for batch in chain([first], batches):
                # A part at a time: the arrays made on the way are larger than the text.
                for i in range(0, batch.num_rows, 2048):
                    part = batch.slice(i, 2048)
                    ids, n = encoder.encode(part.column("text"), end_id)
                    keys = part.column("doc_id").cast(pa.int64()).fill_null(-(2**63))
                    writer.add(keys.to_numpy(zero_copy_only=False), n, ids)
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [path],
             "n_tokens": pa.array([writer.n_ids], pa.int64())}
        )

    return materialize(
        ordered.mapInArrow(write, "shard int, path string, n_tokens long"), "token-manifest"
    )


def read_token_files(manifest: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, over all files; the
    manifest, one row per file, carries each file's own start.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    files = spread(files.select("shard", "path", "base"), "shard")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_input(row["path"]) as source:
                    shard = TokenFile(source)
                    crcs = [zlib.crc32(ids.tobytes()) for ids in shard.documents()]
                n = shard.lengths.astype(np.int64)
                ids = pa.array(shard.doc_ids, mask=shard.doc_ids == -(2**63))
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": ids, "start": row["base"] + np.cumsum(n) - n, "n_tokens": n,
                     "ids_crc32": pa.array(crcs, pa.int64())}
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write `docs` as token files and return what the files say about each document."""
    return read_token_files(write_token_files(docs, tokenizer_file))
