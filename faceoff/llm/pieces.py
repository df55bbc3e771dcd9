"""Encoding texts with merge-type piece vocabularies, and decoding them again.

A text starts as single characters. An agenda holds every pair of neighbours that
together are a piece of the vocabulary; the pair with the best score merges
first, of equals the leftmost, until no pair is left. Short words share one
agenda, from which the best pair of every word merges at the same time.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # how a vocabulary writes a space
WORDS_REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64
CHARACTERS_PER_BATCH = 1 << 21
PLACE = (1 << 40) - 1
NEVER = np.iinfo(np.int64).max
CHARACTERS = 0x110000
SLOTS = 1 << 20
ENCODED = "ids array<int>, decoded string, as_library boolean"


class Remembered(dict):
    """The ids of short texts, as 32-bit integers.

    `learn` has `make_all` make those of many texts at once; any other is made by
    `make` when it is first asked for.
    """

    def __init__(self, make: Callable[[str], bytes], make_all: Callable[[list[str]], Iterable[bytes]]):
        super().__init__()
        self.make = make
        self.make_all = make_all

    def learn(self, texts: Collection[str]) -> None:
        new = [text for text in texts if text not in self and len(text) <= LONGEST_REMEMBERED]
        if len(self) + len(new) > WORDS_REMEMBERED:
            self.clear()
            new = [text for text in texts if len(text) <= LONGEST_REMEMBERED]
        if new:
            self.update(zip(new, self.make_all(new)))

    def __missing__(self, text: str) -> bytes:
        ids = self.make(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= WORDS_REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class PieceVocabulary:
    """The pieces and merge scores of a model file; `library` is the file's own encoder."""

    def __init__(self, model_file: str):
        self.library = SentencePieceProcessor(model_file=model_file)
        every = range(self.library.vocab_size())
        names = self.library.id_to_piece(list(every))
        self.bytes = {int(names[i][1:-1], 16): i for i in every if self.library.is_byte(i)}
        special = [self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) for i in every]
        self.ids = {names[i]: i for i in every if not special[i]}
        scores = {names[i]: self.library.get_score(i) for i in every if not special[i]}
        place = {score: i for i, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.turns = {piece: place[score] * (PLACE + 1) for piece, score in scores.items()}
        surface = [n.replace(SPACE, " ").encode() for n in names]
        for byte, i in self.bytes.items():
            surface[i] = bytes([byte])
        for i in every:
            if self.library.is_control(i):
                surface[i] = b""
            elif self.library.is_unknown(i):
                surface[i] = self.library.decode([i]).encode()
        self.surface = np.array(surface, object)
        self.spaced = [n.startswith(SPACE) for n in names]
        self.spaces_begin = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.words = re.compile(self._word_pattern())
        self.known = Remembered(self._word, self._short_words)
        self.after_space = Remembered(
            lambda text: self._by_words(SPACE + text), lambda texts: self._short_words([SPACE + t for t in texts])
        )
        one_byte = {i: chr(byte) for byte, i in self.bytes.items() if byte < 128}
        self.names = [one_byte.get(i, name) for i, name in enumerate(names)]
        self._number_pairs()

    def _word_pattern(self) -> str:
        """A pattern of words that no piece reaches beyond, so that each word merges on its own.

        A word is a run of letters or a run of other characters, with the spaces
        before it; letters are all characters that pieces link to the most common one.
        """
        if not self.spaces_begin:
            return r"(?s).+"
        beside: dict[str, set[str]] = {}
        for piece in self.ids:
            for a, b in pairwise(piece.lstrip(SPACE)):
                beside.setdefault(a, set()).add(b)
                beside.setdefault(b, set()).add(a)
        waiting = [max(beside, key=lambda c: len(beside[c]))] if beside else []
        letters: set[str] = set()
        while waiting:
            letter = waiting.pop()
            if letter not in letters:
                letters.add(letter)
                waiting += beside[letter]
        some = re.escape("".join(sorted(letters)))
        return f"{SPACE}*[{some}]+|{SPACE}*[^{some}{SPACE}]+|{SPACE}+" if some else f"{SPACE}*[^{SPACE}]+|{SPACE}+"

    def _number_pairs(self) -> None:
        """Number all symbols, and list the pairs of symbols that together are a piece.

        A piece's number is its id; characters that are no piece follow, then the
        number of what stands between words.
        """
        size = len(self.names)
        self.byte_ids = np.array([self.bytes.get(byte, 0) for byte in range(128)])
        self.between = size + CHARACTERS
        self.symbol_of = np.arange(size, self.between)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        pairs = [(NEVER, NEVER, 0)]
        for piece, i in self.ids.items():
            for at in range(1, len(piece)):
                halves = [self.ids.get(h, size + ord(h) if len(h) == 1 else None) for h in (piece[:at], piece[at:])]
                if None not in halves:
                    pairs.append((halves[0] * (self.between + 1) + halves[1], self.turns[piece], i))
        self.pairs, self.pair_turns, self.pair_ids = np.array(sorted(pairs), np.int64).T.copy()
        # Where each pair stands in the list, by a hash of it; -1 where several have the same hash.
        slots, counts = np.unique(_slot(self.pairs[:-1]), return_counts=True)
        self.slots = np.full(SLOTS, len(pairs) - 1)
        self.slots[_slot(self.pairs[:-1])] = np.arange(len(pairs) - 1)
        self.slots[slots[counts > 1]] = -1

    def _pair(self, left: np.ndarray, right: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The agenda's entries for pairs of symbols, and the ids of the pieces that they make."""
        wanted = left * (self.between + 1) + right
        found = self.slots[_slot(wanted)]
        several = np.flatnonzero(found < 0)
        found[several] = np.searchsorted(self.pairs, wanted[several])
        return np.where(self.pairs[found] == wanted, self.pair_turns[found] + places, NEVER), self.pair_ids[found]

    def _short_words(self, words: list[str]) -> list[bytes]:
        """The ids of many words, as 32-bit integers; the best pair of each word merges at the same time."""
        text = "\0".join(["", *words, ""])
        symbols = self.symbol_of[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = np.append(0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))
        symbols[ends] = self.between
        places = np.arange(len(symbols))
        left, right = places - 1, places + 1
        agenda, makes = self._pair(symbols[:-1], symbols[1:], places[:-1])
        agenda, makes = np.append(agenda, NEVER), np.append(makes, 0)
        merging = ends[:-1]
        while len(merging):
            # Words that are done hold no entries, so they may count as part of the word before.
            best = np.minimum.reduceat(agenda, merging)
            merging, a = merging[best < NEVER], best[best < NEVER] & PLACE
            b = right[a]
            before, after = left[a], right[b]
            symbols[a], symbols[b], agenda[b] = makes[a], -1, NEVER
            right[a], left[after] = after, a
            agenda[a], makes[a] = self._pair(symbols[a], symbols[after], a)
            agenda[before], makes[before] = self._pair(symbols[before], symbols[a], before)
        symbols = symbols[symbols >= 0]
        if self.bytes:  # characters of one byte, such as line ends, that the vocabulary lacks
            lacking = np.flatnonzero((symbols >= len(self.names)) & (symbols < len(self.names) + 128))
            symbols[lacking] = self.byte_ids[symbols[lacking] - len(self.names)]
        ends = np.flatnonzero(symbols == self.between)
        all_ids, places = symbols.astype(np.int32).tobytes(), (4 * ends).tolist()
        ids = [all_ids[begin + 4 : end] for begin, end in pairwise(places)]
        unknown = np.flatnonzero((symbols >= len(self.names)) & (symbols < self.between))
        for word in set((np.searchsorted(ends, unknown) - 1).tolist()):
            some = symbols[ends[word] + 1 : ends[word + 1]].tolist()
            pieces = [self.names[s] if s < len(self.names) else chr(s - len(self.names)) for s in some]
            ids[word] = array("i", self._with_unknown(pieces)).tobytes()
        return ids

    def merge(self, text: str) -> list[str]:
        """The pieces that `text` ends as, once no pair of neighbours is a piece."""
        turn, symbols, n = self.turns.get, list(text), len(text)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        # An entry is a piece's turn plus the place of its left half.
        agenda = [t + i for i, t in enumerate(map(turn, map(add, symbols, symbols[1:]))) if t is not None]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            a = entry & PLACE
            b = right[a]
            # Either side may have merged with another neighbour since.
            if b == n or not symbols[a] or turn(piece := symbols[a] + symbols[b]) != entry - a:
                continue
            symbols[a], symbols[b] = piece, ""
            right[a] = after = right[b]
            if after < n:
                left[after] = a
                if (t := turn(piece + symbols[after])) is not None:
                    heappush(agenda, t + a)
            before = left[a]
            if before >= 0 and (t := turn(symbols[before] + piece)) is not None:
                heappush(agenda, t + before)
        return [s for s in symbols if s]

    def _word(self, word: str) -> bytes:
        """The ids of one word, as 32-bit integers."""
        pieces = self.merge(word)
        try:
            ids = [self.ids[piece] for piece in pieces]
        except KeyError:
            ids = self._with_unknown(pieces)
        return array("i", ids).tobytes()

    def _by_words(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.words.findall(text)))

    def _with_unknown(self, pieces: list[str]) -> list[int]:
        """The ids of `pieces`, some of which are characters that the vocabulary lacks."""
        ids: list[int] = []
        for piece in pieces:
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif ids[-1:] != [self.library.unk_id()]:  # unknown characters in a row are one
                ids.append(self.library.unk_id())
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text`, without begin and end ids."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each of `texts`, without begin and end ids."""
        texts = [self.library.normalize(text) for text in texts]
        # Where spaces only begin pieces, a text falls apart at single spaces, which is faster than by words.
        apart = [self.spaces_begin and text.startswith(SPACE) and SPACE * 2 not in text for text in texts]
        by_spaces = iter(self._by_spaces([text[1:] for text, single in zip(texts, apart) if single]))
        others = [text for text, single in zip(texts, apart) if not single]
        self.known.learn({word for text in others for word in self.words.findall(text)})
        return [
            next(by_spaces) if single else np.frombuffer(self._by_words(text), np.int32)
            for text, single in zip(texts, apart)
        ]

    def _by_spaces(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts that follow a space and fall apart at their spaces."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.large_string()), SPACE)
        parts = split.flatten().dictionary_encode()
        different, which = parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy()
        self.after_space.learn(different)
        ids = list(map(self.after_space.__getitem__, different))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        size = sizes[which]
        ends = np.cumsum(size)
        # Each part's ids are copied from where those of its kind begin.
        shift = (np.cumsum(sizes) - sizes)[which] - (ends - size)
        copied = np.frombuffer(b"".join(ids), np.int32)[np.arange(ends[-1]) + np.repeat(shift, size)]
        return np.split(copied, ends[split.offsets.to_numpy()[1:-1] - 1])

    def decode(self, ids: Sequence[int] | np.ndarray) -> str:
        """The text that `ids` stand for; bytes that form no character become U+FFFD each."""
        text = b"".join(self.surface[np.asarray(ids, np.int32)].tolist())
        # Encoding puts a space before a text.
        first = next((i for i in ids if self.surface[i]), None)
        text = text[1:] if first is not None and self.spaced[first] else text
        try:
            return text.decode()
        except UnicodeDecodeError:
            return text.decode(errors="surrogateescape").translate(_LONE_BYTES)


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A place from 0 to SLOTS - 1 for each of `pairs`."""
    return (pairs * 0x9E3779B97F4A7C1 >> 30) & (SLOTS - 1)


_LONE_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@lru_cache(maxsize=2)
def load_vocabulary(model_file: str) -> PieceVocabulary:
    """The vocabulary of `model_file`, read once per worker process."""
    return PieceVocabulary(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of `docs` (text) with the ids of every whole text, and the text that these decode to.

    Adds ids, decoded and as_library, which tells whether the model's own library
    gives the same ids and the same decoded text. Columns of `docs` with these
    names are replaced. Null and empty texts have no ids and decode to an empty
    text. `model_file` must lie where every executor can read it.
    """
    kept = [c for c in docs.columns if c not in ("ids", "decoded", "as_library")]
    schema = docs.select(*kept).schema
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields)
    text_at = [c.lower() for c in kept].index("text")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model_file)

        def done(batch: pa.RecordBatch, ids: list, decoded: list, same: list) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            return pa.RecordBatch.from_arrays(
                [*batch.columns, lists, pa.array(decoded, pa.string()), pa.array(same, pa.bool_())],
                names=[*batch.schema.names, "ids", "decoded", "as_library"],
            )

        for batch in batches:
            texts = batch.column(text_at)
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
            begin = 0
            while begin < len(texts):
                # As many texts as have so many characters together, at least one.
                most = CHARACTERS_PER_BATCH + (sizes[begin - 1] if begin else 0)
                end = max(begin + 1, int(np.searchsorted(sizes, most, "right")))
                some = [text or "" for text in texts.slice(begin, end - begin).to_pylist()]
                ids = vocabulary.encode_all(some)
                decoded = [vocabulary.decode(own) for own in ids]
                same = []
                for text, own, back in zip(some, ids, decoded):
                    theirs = vocabulary.library.encode_as_numpy(text)
                    same.append(np.array_equal(own, theirs) and back == vocabulary.library.decode(theirs))
                yield done(batch.slice(begin, end - begin), ids, decoded, same)
                begin = end

    return docs.select(*kept).mapInArrow(encode, f"{fields}, {ENCODED}" if fields else ENCODED)
