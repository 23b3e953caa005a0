"""Text quality by logistic regression on hashed word n-grams.

The model is fitted on a bounded sample of labelled documents with
follow-the-regularised-leader updates and scores any text as a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.words import LOWER, MIX, SPACE, Texts, Words, by_chunk, in_chunks, joined

#: Weights of the model; n-grams share them by their hash.
BUCKETS = 1 << 18

PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[33:48] = PUNCTUATION[58:65] = PUNCTUATION[91:97] = PUNCTUATION[123:127] = True


def tokens(texts: Texts) -> Words:
    """Words in lower case, where a run of punctuation is a word of its own."""
    lowered = Texts(LOWER[texts.data], texts.offsets)
    plain, marks = lowered.words(SPACE | PUNCTUATION), lowered.words(~PUNCTUATION)
    starts = np.concatenate([plain.starts, marks.starts])
    order = np.argsort(starts, kind="stable")
    return Words(lowered, starts[order], np.concatenate([plain.ends, marks.ends])[order])


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the text of each.

    A word that stands twice in a row gives the same pair whatever the word is.
    """
    words = tokens(texts)
    h = words.hashes()
    pair = np.flatnonzero(words.doc[1:] == words.doc[:-1])
    pairs = np.where(h[pair] == h[pair + 1], MIX, joined(h[pair], h[pair + 1]))
    bucket = (np.concatenate([h, pairs]) % np.uint64(BUCKETS)).astype(np.int64)
    return bucket, np.concatenate([words.doc, words.doc[pair]])


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        bucket, doc = features(texts)
        n = np.bincount(doc, minlength=len(texts))
        total = np.bincount(doc, self.weights[bucket], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.sqrt(np.maximum(n, 1)), -30, 30)))


def counted(batches):
    """Distinct buckets of each text with their share of its n-grams, scaled to the text's length."""
    for batch in batches:
        labels = batch.column("label").to_pylist()
        for row, texts in in_chunks(batch.column("text")):
            bucket, doc = features(texts)
            order = np.argsort(doc, kind="stable")
            ends = np.cumsum(np.bincount(doc, minlength=len(texts)))
            out = []
            for one in np.split(bucket[order], ends[:-1]):
                distinct, count = np.unique(one, return_counts=True)
                out.append((distinct.astype("<i4").tobytes(),
                            (count / np.sqrt(max(1, len(one)))).astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _ in out], pa.binary()), pa.array([v for _, v in out], pa.binary()),
                 pa.array(labels[row:row + len(texts)], pa.int32())], ["buckets", "amounts", "label"])


def fit(sample: DataFrame, passes: int = 4, alpha: float = 1.0, beta: float = 1.0,
        l1: float = 0.02, l2: float = 0.02) -> QualityModel:
    """Fit the model to the ``text`` and ``label`` (0 or 1) of a sample that the driver can hold.

    The sample's n-grams are counted on the executors. Each update looks at one
    document. Without labels every text scores 0.5.
    """
    rows = [(np.frombuffer(r.buckets, "<i4"), np.frombuffer(r.amounts, "<f4").astype(float), r.label)
            for r in sample.mapInArrow(counted, "buckets binary, amounts binary, label int").toLocalIterator()]
    rows.sort(key=lambda r: (len(r[0]), r[0].tobytes(), r[2]))
    rows = [(np.append(i, BUCKETS), np.append(x, 1.0), y) for i, x, y in rows]
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(i) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            i, x, y = rows[k]
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / alpha * w
            n[i] += g * g
    w = weights(np.arange(BUCKETS + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]))


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text has label 1; a null or empty text gets the model's prior."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(by_chunk(column, model.scores, float), pa.float64())
    return score(text)
