"""Toxic documents: the worst window of a text, as a recurrent network reads it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faceoff.llm.toxicity_net import WINDOW, Adam, WindowNet, character_grams, sum_rows
from faceoff.llm.words import split_words

DOCS_PER_LABEL = 2000
LEAST_DOCS = 3  # a word of the vocabulary stands in so many documents of the sample
STEP = WINDOW // 2
ROUNDS, STEPS, PASSES, BATCH = 4, 100, 4, 256
THRESHOLD = 0.7


def windows_of(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows of texts whose words lie between `bounds`.

    Returns each window's text and its rows of word places. Windows start every
    half window; the last one ends with the text. Only a text shorter than a
    window leaves places empty (-1).
    """
    size = np.diff(bounds)
    number = np.where(size > 0, np.maximum(0, -(-(size - WINDOW) // STEP)) + 1, 0)
    text = np.repeat(np.arange(len(size)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    start = np.minimum(nth * STEP, np.maximum(0, size[text] - WINDOW))
    inner = start[:, None] + np.arange(WINDOW)
    return text, np.where(inner < size[text, None], bounds[text, None] + inner, -1).astype(np.int32)


def words_of(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of some windows, and the windows as places among these."""
    used, rows = np.unique(windows, return_inverse=True)
    empty = int(used[0] < 0)
    return used[empty:], rows.reshape(windows.shape) - empty


class ToxicityModel:
    """The window network with the scale that turns a text's worst window into a probability."""

    def __init__(self, net: WindowNet):
        self.net, self.slope, self.shift = net, 1.0, 0.0

    def window_logits(self, words: pa.Array, windows: np.ndarray) -> np.ndarray:
        """Logits of windows over `words`; every distinct word is looked up once."""
        coded = words.dictionary_encode()
        place = np.append(coded.indices.to_numpy(), -1)
        inputs = self.net.inputs(self.net.word_numbers(coded.dictionary), *character_grams(coded.dictionary))
        parts = []
        for i in range(0, len(windows), 2048):
            used, rows = words_of(place[windows[i : i + 2048]])
            parts.append(self.net.run(inputs[used], rows))
        return np.concatenate(parts) if parts else np.empty(0, np.float32)

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The largest window logit of each text; minus infinity without words."""
        words, bounds = text_words(texts)
        text, windows = windows_of(bounds)
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, text, self.window_logits(words, windows))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; next to 0 without words."""
        worst = self.worst(texts)
        known = np.isfinite(worst)
        logit = np.where(known, self.slope * np.where(known, worst, 0) + self.shift, -50)
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words joined, and the bounds of each text; null and wordless texts have none."""
    lists = split_words(texts.fill_null(""))
    words, bounds = lists.flatten(), lists.offsets.to_numpy().astype(np.int64)
    empty = np.append(0, np.cumsum(pc.equal(words, "").to_numpy(zero_copy_only=False)))
    return words.filter(pc.not_equal(words, "")), bounds - empty[bounds]


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Learn from labelled texts which windows make a text toxic.

    Labels are of whole texts, and most windows of a toxic text are harmless. The
    first round takes any window of a text for an example of its label. Later
    rounds take the worst windows only: of toxic texts to learn what is toxic, of
    clean ones to unlearn what is not. A fifth of the texts is kept apart to
    scale the scores.
    """
    rng = np.random.default_rng(seed)
    words, bounds = text_words(pa.array(texts, pa.string()))
    text, windows = windows_of(bounds)
    coded = words.dictionary_encode()
    place = np.append(coded.indices.to_numpy(), -1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    seen = np.unique(place[:-1].astype(np.int64) * len(texts) + owner) // max(1, len(texts))
    often = np.flatnonzero(np.bincount(seen, minlength=len(coded.dictionary)) >= LEAST_DOCS)
    model = ToxicityModel(WindowNet(coded.dictionary.take(pa.array(often)).to_pylist(), seed=seed))
    net = model.net
    apart = rng.random(len(texts)) < 0.2
    usable = np.flatnonzero(~apart[text])
    if len(np.unique(toxic[text[usable]])) < 2:
        model.slope, model.shift = 0.0, -5.0  # nothing to tell apart: nothing is toxic
        return model
    number = net.word_numbers(coded.dictionary)
    grams, gram_bounds = character_grams(coded.dictionary)
    adam = Adam(net.weights)
    for round_ in range(ROUNDS):
        if round_ == 0:
            chosen = usable
        else:
            logits = model.window_logits(words, windows)
            by = usable[np.lexsort((-logits[usable], text[usable]))]
            chosen = by[np.arange(len(by)) - np.searchsorted(text[by], text[by]) < 2]
            clean = usable[toxic[text[usable]] == 0]  # some ordinary windows besides the worst
            chosen = np.concatenate([chosen, rng.choice(clean, min(len(clean), len(chosen)), replace=False)])
        label = toxic[text[chosen]]
        sides = chosen[label == 1], chosen[label == 0]
        # A small sample is seen a few times, not until it is known by heart.
        for _ in range(min(STEPS, 10 + PASSES * len(chosen) // BATCH)):
            batch = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
            target = np.repeat([1.0, 0.0], BATCH // 2)
            used, rows = words_of(place[windows[batch]])
            _step(net, adam, used, rows, target, number, grams, gram_bounds, rng)
    _scale(model, [t for t, a in zip(texts, apart) if a], toxic[apart])
    return model


def _step(
    net: WindowNet, adam: Adam, used: np.ndarray, rows: np.ndarray, target: np.ndarray,
    number: np.ndarray, grams: np.ndarray, bounds: np.ndarray, rng: np.random.Generator,
) -> None:
    """One training step; half of the words are shown by their characters only."""
    size = np.diff(bounds)[used]
    own = np.concatenate([[0], np.cumsum(size)])
    flat = grams[np.repeat(bounds[used] - own[:-1], size) + np.arange(own[-1])]
    shown = np.where(rng.random(len(used)) < 0.5, len(net.vocabulary), number[used])
    kept: dict = {}
    logits = net.run(net.inputs(shown, flat, own), rows, kept)
    slope = (1 / (1 + np.exp(-logits)) - target) / len(target)
    gradients, to_inputs = net.gradients(kept, slope.astype(np.float32))
    width = net.weights["word"].shape[1]
    gradients["word"] = sum_rows(len(net.weights["word"]), shown, to_inputs[:, :width])
    by_gram = np.repeat(to_inputs[:, width:] / np.maximum(1, size)[:, None], size, axis=0)
    gradients["gram"] = sum_rows(len(net.weights["gram"]), flat, by_gram)
    adam.step(gradients)


def _scale(model: ToxicityModel, texts: list[str], toxic: np.ndarray) -> None:
    """Fit probability = sigmoid(slope x worst logit + shift) on texts kept apart."""
    x = model.worst(pa.array(texts, pa.string()))
    known = np.isfinite(x)
    x, y = x[known], toxic[known].astype(float)
    # Softened labels keep the slope finite when the classes separate.
    y = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    design = np.column_stack([x, np.ones(len(x))])
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - y) + 1e-3 * (w - [1.0, 0.0])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
    model.slope, model.shift = max(0.05, float(w[0])), float(w[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = DOCS_PER_LABEL) -> ToxicityModel:
    """Train on `labels` (doc_id, toxic 0 or 1) of `docs` (doc_id, text).

    About `docs_per_label` documents of each label reach the driver, picked by the
    hash of doc_id; all, where there are fewer.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    one_in = F.when(F.col("toxic") == 1, -(-counts.get(1, 1) // docs_per_label)).otherwise(
        -(-counts.get(0, 1) // docs_per_label)
    )
    # Two short columns of about 2 x docs_per_label rows, whatever the tables' size.
    picked = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), one_in) == 0))
    rows = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text or "" for r in rows], np.array([r.toxic for r in rows], np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score and predicted (score >= threshold) of every row of `docs` (doc_id, text).

    A text is as toxic as its worst window; every word lies in one window at
    least. Null texts and texts without words score next to 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, shared.value):
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "score": scores,
                 "predicted": (scores >= threshold).astype(np.int32)}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int"
    )


def clean_documents(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, in one pass and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(batches, shared.value):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)


def _scored(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches in parts, since the arrays made on the way are larger than the texts."""
    for batch in batches:
        for i in range(0, batch.num_rows, 1024):
            part = batch.slice(i, 1024)
            yield part, model.score(part.column("text"))
