"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word enters as its own vector, if the vocabulary
has it, next to the mean of the vectors of its character n-grams, so that
unseen forms of a known stem are recognized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 32
GRAM_ORDERS = (3, 4, 5)
GRAM_BITS = 15
WORDS_AT_ONCE = 4096
EDGE = 2


def character_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of each word, edges included: all numbers joined, and bounds per word."""
    parts = [_some_grams(words.slice(i, WORDS_AT_ONCE)) for i in range(0, len(words), WORDS_AT_ONCE)]
    sizes = np.concatenate([[0], *(n for _, n in parts)])
    return np.concatenate([np.empty(0, np.uint16), *(g for g, _ in parts)]), np.cumsum(sizes)


def _some_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of some words, joined, and how many each word has."""
    text = chr(EDGE).join(words.to_pylist())
    codes = np.frombuffer(f"{chr(EDGE)}{text}{chr(EDGE)}".encode("utf-32-le"), "<u4").astype(np.uint64)
    edges = np.flatnonzero(codes == EDGE)
    sizes = np.diff(edges) + 1
    grams = np.maximum(0, sizes[:, None] - np.array(GRAM_ORDERS) + 1)
    total = grams.sum(axis=1)
    out = np.empty(total.sum(), np.uint16)
    at = np.cumsum(total) - total
    for i, n in enumerate(GRAM_ORDERS):
        number = np.zeros(max(0, len(codes) - n + 1), np.uint64)
        for k in range(n):
            number = number * np.uint64(1_000_003) + codes[k : k + len(number)]
        number = (number * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - GRAM_BITS)
        inner = np.arange(grams[:, i].sum()) - np.repeat(np.cumsum(grams[:, i]) - grams[:, i], grams[:, i])
        out[np.repeat(at, grams[:, i]) + inner] = number[np.repeat(edges[:-1], grams[:, i]) + inner]
        at += grams[:, i]
    return out, total


def sum_rows(n: int, index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """`n` rows, each the sum of the `values` that `index` gives it."""
    out = np.zeros((n, values.shape[1]), np.float32)
    by = np.argsort(index, kind="stable")
    if len(by):
        found, starts = np.unique(index[by], return_index=True)
        out[found] = np.add.reduceat(values[by], starts)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class WindowNet:
    """Scores windows; `weights` holds every array that training changes."""

    def __init__(self, vocabulary: list[str], word_size: int = 8, gram_size: int = 12, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.normal(size=shape) * scale).astype(np.float32)
        self.vocabulary = pa.array(vocabulary, pa.string())
        size, self.hidden = word_size + gram_size, hidden
        self.weights = {
            "word": draw(len(vocabulary) + 1, word_size, scale=0.1),  # the last stands for unknown words
            "gram": draw(1 << GRAM_BITS, gram_size, scale=0.3),
            "into": draw(size, 6 * hidden, scale=size**-0.5),  # both directions: update, reset, candidate
            "bias": np.zeros(6 * hidden, np.float32),
            "again": draw(2, hidden, 3 * hidden, scale=hidden**-0.5),
            "look": draw(2 * hidden, 2 * hidden, scale=(2 * hidden) ** -0.5),
            "pick": draw(2 * hidden, scale=0.3),
            "out": draw(2 * hidden + 1, scale=0.3),
        }

    def word_numbers(self, words: pa.Array) -> np.ndarray:
        found = pc.index_in(words, value_set=self.vocabulary)
        return pc.fill_null(found, len(self.vocabulary)).to_numpy(zero_copy_only=False)

    def inputs(self, number: np.ndarray, grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Word vector and mean n-gram vector of each word."""
        table = self.weights["gram"]
        mean = np.empty((len(number), table.shape[1]), np.float32)
        for i in range(0, len(number), WORDS_AT_ONCE):  # n-gram vectors take far more room than words
            own = bounds[i : i + WORDS_AT_ONCE + 1]
            total = np.zeros((own[-1] - own[0] + 1, table.shape[1]))
            np.cumsum(table[grams[own[0] : own[-1]]], axis=0, out=total[1:], dtype=np.float64)
            sums = total[own[1:] - own[0]] - total[own[:-1] - own[0]]
            mean[i : i + len(sums)] = sums / np.maximum(1, np.diff(own))[:, None]
        return np.concatenate([self.weights["word"][number], mean], axis=1)

    def run(self, inputs: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each window, a row of places in `inputs`, filled up with -1.

        `keep` receives what the backward pass needs.
        """
        w, h = self.weights, self.hidden
        gates = (inputs @ w["into"] + w["bias"]).reshape(-1, 2, 3 * h)
        gates = np.concatenate([gates, np.zeros((1, 2, 3 * h), np.float32)])
        n, length = windows.shape
        there = windows >= 0
        state = np.zeros((2, n, h), np.float32)
        states = np.empty((length, 2, n, h), np.float32)
        steps = []
        for t in range(length):
            back = length - 1 - t
            x = np.stack([gates[windows[:, t], 0], gates[windows[:, back], 1]])
            live = np.stack([there[:, t], there[:, back]])[:, :, None]
            again = state @ w["again"]
            zr = _sigmoid(x[..., : 2 * h] + again[..., : 2 * h])
            z, r = zr[..., :h], zr[..., h:]
            new = np.tanh(x[..., 2 * h :] + r * again[..., 2 * h :])
            after = np.where(live, new + z * (state - new), state)
            if keep is not None:
                steps.append((state, again, z, r, new, live))
            state = after
            states[t, 0], states[back, 1] = after[0], after[1]
        both = states.transpose(2, 0, 1, 3).reshape(n, length, 2 * h)
        seen = np.tanh(both @ w["look"])
        weight = np.where(there, seen @ w["pick"], -1e9)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = (weight[:, None] @ both)[:, 0]
        if keep is not None:
            keep |= {"inputs": inputs, "windows": windows, "steps": steps, "both": both, "seen": seen,
                     "weight": weight, "pooled": pooled}
        return pooled @ w["out"][:-1] + w["out"][-1]

    def gradients(self, kept: dict, slope: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the inputs, for a loss with this slope in each logit."""
        w, h = self.weights, self.hidden
        both, seen, weight, windows = kept["both"], kept["seen"], kept["weight"], kept["windows"]
        n, length = windows.shape
        grad = {"out": np.append(slope @ kept["pooled"], slope.sum()).astype(np.float32)}
        pooled = slope[:, None] * w["out"][:-1]
        to_weight = (both @ pooled[:, :, None])[..., 0]
        to_pick = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        grad["pick"] = np.einsum("nt,ntk->k", to_pick, seen)
        to_seen = to_pick[..., None] * w["pick"] * (1 - seen**2)
        grad["look"] = both.reshape(-1, 2 * h).T @ to_seen.reshape(-1, 2 * h)
        to_both = weight[..., None] * pooled[:, None] + to_seen @ w["look"].T
        to_states = to_both.reshape(n, length, 2, h).transpose(1, 2, 0, 3)
        to_gates = np.empty((2, length, n, 3 * h), np.float32)
        grad["again"] = np.zeros_like(w["again"])
        after = np.zeros((2, n, h), np.float32)
        for t in reversed(range(length)):
            state, again, z, r, new, live = kept["steps"][t]
            back = length - 1 - t
            after = after + np.stack([to_states[t, 0], to_states[back, 1]])
            step = np.where(live, after, 0)
            to_new = step * (1 - z) * (1 - new**2)
            to_z = step * (state - new) * z * (1 - z)
            to_r = to_new * again[..., 2 * h :] * r * (1 - r)
            x = np.concatenate([to_z, to_r, to_new], axis=2)
            to_again = np.concatenate([to_z, to_r, to_new * r], axis=2)
            to_gates[0, t], to_gates[1, back] = x
            grad["again"] += state.transpose(0, 2, 1) @ to_again
            after = np.where(live, step * z, after) + to_again @ w["again"].transpose(0, 2, 1)
        by_place = to_gates.transpose(1, 2, 0, 3).reshape(-1, 6 * h)
        # Empty places (-1) hold zeros and go to a last row that is left out.
        flat = sum_rows(len(kept["inputs"]) + 1, windows.T.ravel() % (len(kept["inputs"]) + 1), by_place)[:-1]
        grad["into"], grad["bias"] = kept["inputs"].T @ flat, flat.sum(axis=0)
        return grad, flat @ w["into"].T


class Adam:
    """Adam steps on a dictionary of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float = 0.01):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.n += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.n) / (1 - 0.9**self.n)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
