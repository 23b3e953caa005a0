"""Toxicity of texts by a small bidirectional gated recurrent network with attention pooling.

Each word enters as the sum of its own vector and the mean vector of its
character trigrams. The network reads overlapping windows of words in both
directions, attention picks the states that matter, and the highest window
decides for the text. Fitting is plain numpy on a bounded sample of labelled
documents; labels belong to whole documents, so the window that scores highest
so far stands for each of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.decontamination import plain_words
from partmart.llm.words import Texts, Words, by_chunk, in_chunks, mixed

WINDOW, STRIDE = 32, 16
WORD_ROWS, CHAR_ROWS = 1 << 17, 1 << 14
SIZE, HIDDEN = 8, 8
#: Windows scored at once.
ROWS = 4096


@dataclass
class Vocabulary:
    """Distinct words of some texts: row of each word's own vector, and the rows of its trigrams one after another."""

    own: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: Words) -> tuple[Vocabulary, np.ndarray]:
        """The vocabulary and the index of every word in it."""
        h, at, index = np.unique(words.hashes(), return_index=True, return_inverse=True)
        # trigrams over the word with one blank on each side; a word of n bytes has n of them
        data = np.concatenate([[32], words.texts.data, [32, 32]]).astype(np.uint64)
        start, size = words.starts[at], (words.ends - words.starts)[at]
        first = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(start - first[:-1], size) + np.arange(first[-1])
        left, right = data[place], data[place + 2]
        left[first[:-1]] = right[first[1:] - 1] = 32
        trigram = mixed(left << np.uint64(16) | data[place + 1] << np.uint64(8) | right)
        return cls((h % np.uint64(WORD_ROWS)).astype(np.int64), (trigram % np.uint64(CHAR_ROWS)).astype(np.int64), first), index

    def some(self, words: np.ndarray) -> Vocabulary:
        size = np.diff(self.first)[words]
        first = np.concatenate([[0], np.cumsum(size)])
        return Vocabulary(self.own[words], self.trigrams[np.repeat(self.first[words] - first[:-1], size) + np.arange(first[-1])], first)


def windows(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Matrix of the words of every window, padded with -1, and the text of each; texts without words have none."""
    n = np.where(words.counts > 0, 1 + np.maximum(0, -(-(words.counts - WINDOW) // STRIDE)), 0)
    doc = np.repeat(np.arange(len(n)), n)
    start = words.first[doc] + STRIDE * (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n))
    at = start[:, None] + np.arange(WINDOW)
    inside = at < words.first[doc + 1][:, None]
    return np.where(inside, index[np.minimum(at, len(index) - 1)], -1) if len(doc) else np.zeros((0, WINDOW), int), doc


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def row_sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum of the vectors that belong to each row."""
    return np.stack([np.bincount(row, column, rows) for column in values.T], axis=1).astype(np.float32)


class ToxicityModel:
    """Weights of the network, its scores and its gradients."""

    def __init__(self, seed: int = 3):
        r = np.random.default_rng(seed)
        draw = lambda *shape, scale=0.3: r.normal(0, scale, shape).astype(np.float32)
        self.w = {"word": draw(WORD_ROWS, SIZE, scale=0.05), "char": draw(CHAR_ROWS, SIZE, scale=0.05),
                  "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.full(1, -2, np.float32)}
        for way in "fb":
            self.w |= {f"in_{way}": draw(SIZE, 3 * HIDDEN), f"re_{way}": draw(HIDDEN, 3 * HIDDEN),
                       f"bi_{way}": np.repeat(np.array([1, 0, 0], np.float32), HIDDEN)}

    def inputs(self, v: Vocabulary) -> np.ndarray:
        """Input vector of each word."""
        if not len(v.own):
            return np.zeros((0, SIZE), np.float32)
        return self.w["word"][v.own] + np.add.reduceat(self.w["char"][v.trigrams], v.first[:-1]) / np.diff(v.first)[:, None]

    def run(self, x: np.ndarray, rows: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
        """Logit, attention, states and pooled state of each window; ``keep`` gets what the gradients need."""
        states = np.zeros((WINDOW, len(rows), 2 * HIDDEN), np.float32)
        for way, order in (("f", range(WINDOW)), ("b", range(WINDOW - 1, -1, -1))):
            ready = np.vstack([x @ self.w[f"in_{way}"] + self.w[f"bi_{way}"], np.zeros((1, 3 * HIDDEN), np.float32)])
            h = np.zeros((len(rows), HIDDEN), np.float32)
            part = slice(0, HIDDEN) if way == "f" else slice(HIDDEN, 2 * HIDDEN)
            for t in order:
                given, own = ready[rows[:, t]], h @ self.w[f"re_{way}"]
                gates = sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
                stay, reset, back = gates[:, :HIDDEN], gates[:, HIDDEN:], own[:, 2 * HIDDEN:]
                new = np.tanh(given[:, 2 * HIDDEN:] + reset * back)
                there = (rows[:, t] >= 0)[:, None]
                if keep is not None:
                    keep.append((way, t, h, stay, reset, new, back, there))
                h = np.where(there, new + stay * (h - new), h)
                states[t, :, part] = h
        look = np.where(rows.T >= 0, states @ self.w["look"], -1e9)
        share = np.exp(look - look.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return pooled @ self.w["out"] + self.w["bias"][0], share, states, pooled

    def logits(self, v: Vocabulary, rows: np.ndarray) -> np.ndarray:
        x = self.inputs(v)
        return np.concatenate([np.zeros(0, np.float32), *(self.run(x, rows[k:k + ROWS])[0] for k in range(0, len(rows), ROWS))])

    def scores(self, texts: Texts) -> np.ndarray:
        """Highest window of each text as a probability; 0 for texts without words."""
        words = plain_words(texts)
        v, index = Vocabulary.of(words)
        rows, doc = windows(words, index)
        out = np.zeros(len(texts))
        np.maximum.at(out, doc, sigmoid(self.logits(v, rows).astype(float)))
        return out

    def gradients(self, v: Vocabulary, rows: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss; those of word and character vectors by row."""
        kept: list = []
        x = self.inputs(v)
        logit, share, states, pooled = self.run(x, rows, kept)
        d = ((sigmoid(logit) - labels) / len(rows)).astype(np.float32)
        g = {"out": d @ pooled, "bias": d.sum(keepdims=True)}
        d_pooled = d[:, None] * self.w["out"]
        d_share = np.einsum("bh,tbh->tb", d_pooled, states)
        d_look = share * (d_share - (share * d_share).sum(axis=0))
        g["look"] = np.einsum("tb,tbh->h", d_look, states)
        d_states = share[:, :, None] * d_pooled + d_look[:, :, None] * self.w["look"]
        d_given = np.zeros((WINDOW, len(rows), SIZE), np.float32)
        for way in "fb":
            part = slice(0, HIDDEN) if way == "f" else slice(HIDDEN, 2 * HIDDEN)
            g |= {f"{name}_{way}": np.zeros_like(self.w[f"{name}_{way}"]) for name in ("in", "re", "bi")}
            d_h = np.zeros((len(rows), HIDDEN), np.float32)
            for _, t, before, stay, reset, new, back, there in reversed([k for k in kept if k[0] == way]):
                d_h = d_h + d_states[t, :, part]
                step = np.where(there, d_h, 0)
                d_new = step * (1 - stay) * (1 - new * new)
                d_gates = np.hstack([step * (before - new) * stay * (1 - stay), d_new * back * reset * (1 - reset)])
                d_own = np.hstack([d_gates, d_new * reset])
                d_in = np.hstack([d_gates, d_new])
                g[f"re_{way}"] += before.T @ d_own
                g[f"bi_{way}"] += d_in.sum(axis=0)
                g[f"in_{way}"] += np.vstack([x, np.zeros((1, SIZE), np.float32)])[rows[:, t]].T @ d_in
                d_given[t] += d_in @ self.w[f"in_{way}"].T
                d_h = np.where(there, step * stay + d_own @ self.w[f"re_{way}"].T, d_h)
        d_x = row_sums(rows.T.ravel() + 1, d_given.reshape(-1, SIZE), len(x) + 1)[1:]
        g["word"] = (v.own, d_x)
        g["char"] = (v.trigrams, np.repeat(d_x / np.diff(v.first)[:, None], np.diff(v.first), axis=0))
        return g


def step(model: ToxicityModel, seen: dict, g: dict, rate: float) -> None:
    """One update whose length per weight shrinks with the gradients seen so far."""
    for name, grad in g.items():
        w = model.w[name]
        total = seen.setdefault(name, np.full_like(w, 1e-6))
        if isinstance(grad, tuple):
            rows, at = np.unique(grad[0], return_inverse=True)
            summed = row_sums(at, grad[1], len(rows))
        else:
            rows, summed = slice(None), grad
        total[rows] += summed * summed
        w[rows] -= rate * summed / np.sqrt(total[rows])


def fit(sample: DataFrame, passes: int = 5, batch: int = 128, rate: float = 0.08) -> ToxicityModel:
    """Fit the network to ``text`` and ``label`` (0 or 1) of a sample that the driver can hold.

    Word vectors start with how much more often toxic documents hold the word.
    A toxic label is left out of a pass while no window of its document looks
    toxic, since some labels are wrong. Small samples are passed more often. With labels of one kind only, or none, the
    network stays as drawn.
    """
    model = ToxicityModel()
    table = sample.select("text", "label").toArrow()
    labels = np.asarray(table["label"].to_numpy(), np.float32)
    if not 0 < labels.sum() < len(labels):
        return model
    parts = [(row, *Vocabulary.of(words := plain_words(texts)), words) for row, texts in in_chunks(table["text"])]
    hits = np.zeros((2, WORD_ROWS))
    for row, v, index, words in parts:
        for one in (0, 1):
            mine = labels[row + words.doc] == one
            found = np.unique(words.doc[mine] * WORD_ROWS + v.own[index[mine]]) % WORD_ROWS
            hits[one] += np.bincount(found, minlength=WORD_ROWS)
    odds = np.log((hits[1] + 0.2) / (labels.sum() + 0.4)) - np.log((hits[0] + 0.2) / (len(labels) - labels.sum() + 0.4))
    sure = hits.sum(axis=0)
    odds = np.clip(odds * sure / (sure + 3), -2, 4)
    model.w["word"][:, 0] += odds
    order, seen = np.random.default_rng(5), {}
    passes = max(passes, 8_000 // len(labels))
    for k in range(passes):
        chosen = []
        for row, v, index, words in parts:
            rows, doc = windows(words, index)
            value = model.logits(v, rows) if k else np.where(rows >= 0, odds[v.own][rows], -9).max(axis=1)
            best = np.lexsort([-value, doc])
            top = best[np.flatnonzero(np.diff(doc[best], prepend=-1))]
            sign = 1.5 if k == 0 else 0
            top = top[(labels[row + doc[top]] == 0) | (value[top] > sign)]
            clean = order.permutation(np.flatnonzero(labels[row + doc] == 0))[:len(top)]
            some = np.concatenate([top, clean])
            chosen.append((v, rows[some], labels[row + doc[some]]))
        for v, rows, y in chosen:
            good, bad = np.flatnonzero(y == 0), np.flatnonzero(y == 1)
            for few in np.array_split(order.permutation(good), len(good) // batch + 1):
                some = np.concatenate([few, order.choice(bad, len(few) // 2)]) if len(bad) else few
                used, at = np.unique(rows[some], return_inverse=True)
                at = at.reshape(len(some), WINDOW) - (used[0] < 0)
                step(model, seen, model.gradients(v.some(used[used >= 0]), at, y[some]), rate * (1 - 0.8 * k / passes))
    return model


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; 0 for null texts and texts without words."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(by_chunk(column, model.scores, float), pa.float64())
    return score(text)
