"""Documents that hold passages of a benchmark, also with their parts in another order.

Documents and benchmark items that share runs of five words are compared by
greedy string tiling: the longest common run of words not yet covered is marked,
again and again, down to five words. The covered share of the item decides, so
moved sentences don't hide it. Words are compared in lower case and without
ASCII punctuation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmart.llm.words import LOWER, SPACE, Texts, Words, in_chunks
from partmart.session import materialize

#: Shortest tile, in words; items with fewer words are never found.
TILE = 5
#: Benchmark text that is held in memory at once; a larger benchmark is compared in several blocks.
BLOCK_BYTES = 16 << 20

APART = SPACE.copy()
APART[33:48] = APART[58:65] = APART[91:97] = APART[123:127] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def plain_words(texts: Texts) -> Words:
    return Texts(LOWER[texts.data], texts.offsets).words(APART)


class Runs:
    """The tokens of a text, which of them are covered, and Karp-Rabin hashes of its runs of free tokens."""

    def __init__(self, tokens: np.ndarray):
        self.tokens, self.covered = tokens, np.zeros(len(tokens), bool)
        # running sums of a polynomial; the inverse powers move every run to the same place
        powers = np.multiply.accumulate(np.full(len(tokens) + 1, BASE, np.uint64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * powers[:-1])])
        self.back = np.multiply.accumulate(np.full(len(tokens) + 1, INVERSE, np.uint64))

    def of(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all runs of ``size`` free tokens."""
        covered = np.concatenate([[0], np.cumsum(self.covered)])
        at = np.flatnonzero(covered[size:] == covered[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.back[at]


def longest(item: Runs, text: Runs, least: int, most: int) -> int:
    """Length of the longest common run of free tokens from ``least`` to ``most``; less than ``least`` if none."""
    size = most  # whole copies are found at once, other lengths by halving
    while least <= most:
        if np.isin(item.of(size)[1], text.of(size)[1]).any():
            least = size + 1
        else:
            most = size - 1
        size = (least + most + 1) // 2
    return most


def cover(item: Runs, text: Runs, size: int) -> None:
    """Cover common runs of ``size`` free tokens in the order of the item, each with the first free place in the text."""
    (starts, wanted), (places, hashes) = item.of(size), text.of(size)
    order = np.argsort(hashes, kind="stable")
    low, high = (np.searchsorted(hashes[order], wanted, side) for side in ("left", "right"))
    shared = np.flatnonzero(high > low)
    passed: dict[int, int] = {}  # covered places stay covered, so each is looked at once
    for i, a, b in zip(starts[shared].tolist(), low[shared].tolist(), high[shared].tolist(), strict=True):
        if item.covered[i:i + size].any():
            continue
        for k in range(passed.get(a, a), b):
            t = places[order[k]]
            passed[a] = k + 1
            if not text.covered[t:t + size].any() and (item.tokens[i:i + size] == text.tokens[t:t + size]).all():
                item.covered[i:i + size] = text.covered[t:t + size] = True
                break


def tiled(item: np.ndarray, text: np.ndarray, least: int = TILE) -> np.ndarray:
    """Which tokens of the item greedy string tiling covers with tokens of the text."""
    a, b = Runs(item), Runs(text)
    size = min(len(item), len(text))
    while (size := longest(a, b, least, size)) >= least:
        cover(a, b, size)
        size -= 1
    return a.covered


def distinct(seeds: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different seeds of each text, in the order of the seeds, and their texts."""
    order = np.lexsort([doc, seeds])
    seeds, doc = seeds[order], doc[order]
    new = np.ones(len(seeds), bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (doc[1:] != doc[:-1])
    return seeds[new], doc[new]


class Items:
    """A block of benchmark items with their runs of ``TILE`` words."""

    def __init__(self, texts: list[str]):
        (_, packed), = in_chunks_of_one(pa.array(texts, pa.string()))
        words = plain_words(packed)
        self.tokens, self.first = words.hashes(), words.first
        self.start, self.runs = words.windows(self.tokens, TILE)
        self.ends = np.searchsorted(self.start, self.first)
        self.seeds, self.item = distinct(self.runs, words.doc[self.start])
        self.sieve = np.zeros(1 << 22, bool)
        self.sieve[(self.seeds >> np.uint64(42)).astype(np.int64)] = True

    def found_in(self, texts: Texts, coverage: float) -> list[tuple[int, int, int, float]]:
        """Text, item, covered words and covered share of each pair that reaches ``coverage``."""
        words = plain_words(texts)
        tokens = words.hashes()
        start, seeds = words.windows(tokens, TILE)
        ends = np.searchsorted(start, words.first)
        maybe = np.flatnonzero(self.sieve[(seeds >> np.uint64(42)).astype(np.int64)])
        seed, doc = distinct(seeds[maybe], words.doc[start[maybe]])
        low, high = (np.searchsorted(self.seeds, seed, side) for side in ("left", "right"))
        n = high - low
        pair = np.repeat(doc, n) * len(self.first) + self.item[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        seed = np.repeat(seed, n)
        order = np.argsort(pair, kind="stable")
        out = []
        for one in np.split(order, np.flatnonzero(np.diff(pair[order])) + 1) if len(order) else ():
            doc, item = divmod(int(pair[one[0]]), len(self.first))
            a, b = self.first[item], self.first[item + 1]
            mine, theirs = slice(*self.ends[item:item + 2]), slice(*ends[doc:doc + 2])
            seen = np.unique(self.start[mine][np.isin(self.runs[mine], seed[one])][:, None] + np.arange(TILE))
            if len(seen) < coverage * (b - a):
                continue
            # words outside the shared runs cannot be covered; a token of no word keeps the parts apart
            near = np.unique(start[theirs][np.isin(seeds[theirs], seed[one])][:, None] + np.arange(TILE))
            text = np.insert(tokens[near], np.flatnonzero(np.diff(near) > 1) + 1, 0)
            covered = int(tiled(self.tokens[a:b], text).sum())
            if covered >= coverage * (b - a):
                out.append((doc, item, covered, covered / (b - a)))
        return out


def in_chunks_of_one(column: pa.Array) -> list[tuple[int, Texts]]:
    """All texts of a column as one chunk."""
    parts = [texts for _, texts in in_chunks(column)]
    ends = np.cumsum([0, *(len(t.data) for t in parts)])
    offsets = [t.offsets[:-1] + end for t, end in zip(parts, ends, strict=False)]
    return [(0, Texts(np.concatenate([np.zeros(0, np.uint8), *(t.data for t in parts)]),
                      np.concatenate([*offsets, ends[-1:]]).astype(np.int64)))]


def blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the benchmark in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > BLOCK_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    if texts:
        yield ids, texts


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document covers that share of the item's words.

    ``covered`` is the number of covered words and ``coverage`` their share.
    Documents without a pair are clean. Null and empty texts on either side match
    nothing. The benchmark is a query set: it is held in memory block by block
    and compared with all documents.
    """
    ids, items = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {ids}, item_id {items}, covered bigint, coverage double"
    spark, found = docs.sparkSession, []
    for names, texts in blocks(benchmark):
        block = spark.sparkContext.broadcast((pa.array(names), Items(texts)))

        def compare(batches: Iterable[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            names, known = block.value
            for batch in batches:
                for row, texts in in_chunks(batch.column("text")):
                    if rows := known.found_in(texts, coverage):
                        doc, item, covered, part = zip(*rows, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("doc_id").take(pa.array(np.array(doc) + row)), names.take(pa.array(item)),
                             pa.array(covered, pa.int64()), pa.array(part, pa.float64())],
                            ["doc_id", "item_id", "covered", "coverage"])

        found.append(materialize(docs.select("doc_id", "text").mapInArrow(compare, schema)))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)
