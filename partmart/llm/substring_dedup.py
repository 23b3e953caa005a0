"""Removal of word passages that stand earlier in the corpus.

Seeds are winnowed anchors: of every window of words the five-word run with the
smallest hash is its anchor, so equal windows have equal anchors and only about
one word in eight starts one. Anchors found once end there. The others are
extended both ways over all windows that share them (a block); equal blocks are
compared as a whole and only the blocks at the edges of a repeat window by
window. Overlapping repeated windows make up the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.words import MIX, Texts, in_chunks, mixed
from partmart.session import materialize

#: Words of a seed.
SEED = 5
#: Share of all repeated anchors from which one counts as very common.
HOT = 0.001


class Blocks:
    """Runs of neighbouring windows that have the same anchor, for some texts."""

    def __init__(self, texts: Texts, window: int):
        words = texts.words()
        hashes = words.hashes()
        start, self.windows = words.windows(hashes, window)
        at, seeds = words.windows(hashes, SEED)
        rank = np.full(len(words), ~np.uint64(0))
        rank[at] = seeds
        # place of the smallest seed of each window, the first on ties: minima over 1, 2, 4, ... places
        span, smallest, width = window - SEED + 1, np.arange(len(words)), 1
        while 2 * width <= span:
            smallest = self._less(rank, smallest[:-width], smallest[width:])
            width *= 2
        anchor = self._less(rank, smallest[start], smallest[start + span - width])
        #: Index of each block's first window, and the number of windows in it.
        self.first = np.flatnonzero(np.diff(anchor, prepend=-1))
        self.size = np.diff(self.first, append=len(anchor))
        self.anchor = rank[anchor[self.first]]
        self.doc = words.doc[start[self.first]]
        #: Word of its text at which each block's first window starts.
        self.start = start[self.first] - words.first[self.doc]
        #: Position of the block among those of its text.
        self.index = np.arange(len(self.first)) - np.searchsorted(self.doc, self.doc)

    @staticmethod
    def _less(rank: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = min(len(a), len(b))
        a, b = a[:n], b[:n]
        return np.where(rank[b] < rank[a], b, a)

    def hashes(self) -> np.ndarray:
        """One hash per block over all its windows in their order."""
        if not len(self.first):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.windows)) - np.repeat(self.first, self.size)
        return np.add.reduceat(mixed(self.windows + place.astype(np.uint64) * MIX), self.first)


def signed(h: np.ndarray) -> pa.Array:
    return pa.array(h.view(np.int64))


def half(h: np.ndarray) -> pa.Array:
    """Upper half of each hash: with another 64-bit hash beside it, enough to tell values apart."""
    return pa.array((h >> np.uint64(32)).astype(np.uint32).view(np.int32))


def looked_up(rows: DataFrame, table: DataFrame, keys: list[str], many: float) -> DataFrame:
    """``rows`` joined with ``table``, which has one line per value of ``keys`` and in ``n`` the number of its rows.

    Values of more than ``many`` rows are few and looked up by broadcast. Their rows
    then take part in the other join under keys of their own, so that they stay
    spread over all tasks; what they find there does not count.
    """
    values = [c for c in table.columns if c not in (*keys, "n")]
    held = F.struct(F.lit(True).alias("known"), *values)
    often = F.broadcast(table.where(F.col("n") > many).select(*keys, held.alias("_often")))
    others = table.where(F.col("n") <= many).select(*[F.col(k).alias(f"_{k}") for k in keys], held.alias("_seldom"))
    first = keys[0]
    place = F.hash("doc_id", "start" if "start" in rows.columns else "block").cast(rows.schema[first].dataType)
    other_key = F.when(F.col("_often").isNotNull(), place).otherwise(F.col(first))
    marked = rows.join(often, keys, "left").select("*", other_key.alias(f"_{first}"), *[F.col(k).alias(f"_{k}") for k in keys[1:]])
    joined = marked.join(others, [f"_{k}" for k in keys], "left").withColumn("_held", F.coalesce("_often", "_seldom"))
    return joined.where("_held IS NOT NULL").select(*rows.columns, *[F.col(f"_held.{c}").alias(c) for c in values])


def removed_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per ``doc_id`` with repeats: ``cuts``, the first word and number of each run of repeated windows.

    A window is repeated when its words also start earlier: in a smaller
    ``doc_id``, or in the same document further up. Documents without an id take
    no part. Rows that share an id count as one document.
    """
    docs = docs.select("doc_id", "text")

    def anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in in_chunks(batch.column("text")):
                b = Blocks(texts, window)
                yield pa.RecordBatch.from_arrays(
                    [signed(b.anchor), batch.column("doc_id").take(pa.array(row + b.doc)), pa.array(b.index.astype(np.int32))],
                    ["anchor", "doc_id", "block"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    seeds = docs.where(F.col("doc_id").isNotNull()).mapInArrow(anchors, f"anchor bigint, doc_id {ids}, block int")
    shared = materialize(seeds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    many = HOT * (shared.agg(F.sum("n")).first()[0] or 0)
    wanted = materialize(looked_up(seeds, shared, ["anchor"], many).groupBy("doc_id").agg(F.collect_set("block").alias("blocks")))

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, Blocks, np.ndarray]]:
        """The blocks of some texts and the indexes of those that are listed for them."""
        for batch in batches:
            batch = batch.filter(batch.column("blocks").is_valid())
            for row, texts in in_chunks(batch.column("text")):
                b = Blocks(texts, window)
                part = batch.column("blocks").slice(row, len(texts))
                at = part.flatten().to_numpy() + np.repeat(np.searchsorted(b.doc, np.arange(len(texts))), np.diff(part.offsets))
                yield batch, row, b, at[at < len(b.first)]

    def whole_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, b, at in chosen(batches):
            yield pa.RecordBatch.from_arrays(
                [half(b.anchor[at]), signed(b.hashes()[at]), batch.column("doc_id").take(pa.array(row + b.doc[at])),
                 *(pa.array(part[at].astype(np.int32)) for part in (b.start, b.size, b.index))],
                ["anchor", "hash", "doc_id", "start", "n", "block"])

    def single_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, b, at in chosen(batches):
            size = b.size[at]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            yield pa.RecordBatch.from_arrays(
                [half(np.repeat(b.anchor[at], size)), signed(b.windows[np.repeat(b.first[at], size) + step]),
                 batch.column("doc_id").take(pa.array(np.repeat(row + b.doc[at], size))),
                 pa.array((np.repeat(b.start[at], size) + step).astype(np.int32))],
                ["anchor", "hash", "doc_id", "start"])

    def texts_with(listed: DataFrame, find, schema: str) -> DataFrame:
        # Left joins and the same filters everywhere: plans that differ in them would shuffle the texts and
        # blocks again instead of reading what is there.
        return (docs.join(listed.hint("shuffle_hash"), "doc_id", "left").mapInArrow(find, f"anchor int, hash bigint, doc_id {ids}, {schema}")
                .where("anchor IS NOT NULL AND hash IS NOT NULL"))

    place = F.struct("doc_id", "start")
    blocks = texts_with(wanted, whole_blocks, "start int, n int, block int")
    earliest = blocks.groupBy("anchor", "hash").agg(F.min(F.struct("doc_id", "start", "block")).alias("e"), F.count("*").alias("n"))
    whole = (looked_up(blocks, earliest, ["anchor", "hash"], many)
             .where(place != F.struct("e.doc_id", "e.start")).select("doc_id", "start", "n"))
    # an anchor with a single kind of block has no other windows to compare
    varied = earliest.groupBy("anchor").agg(F.count("e").alias("kinds")).where("kinds > 1").select("anchor")
    edges = earliest.join(varied, "anchor").groupBy(F.col("e.doc_id").alias("doc_id")).agg(F.collect_set("e.block").alias("blocks"))
    single = texts_with(edges, single_windows, "start int")
    least = single.groupBy("anchor", "hash").agg(F.min(place).alias("e"), F.count("*").alias("n")).where("n > 1")
    parts = looked_up(single, least, ["anchor", "hash"], many).where(place != F.col("e")).select("doc_id", "start", F.lit(1).alias("n"))
    return whole.unionByName(parts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("cuts"))


def without(text: Column | str, cuts: Column | str, window: int = 20) -> Column:
    """Struct ``n_words``, ``n_removed`` and ``kept``: the words outside the repeats, joined by one blank."""
    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def cut(column: pa.Array, runs: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        starts, sizes = (runs.values.field(k).to_numpy() for k in range(2))
        ends, valid = runs.offsets.to_numpy(), runs.is_valid().to_numpy(zero_copy_only=False)
        for row, texts in in_chunks(column):
            words = texts.words()
            gone = np.zeros(len(words), bool)
            for i in np.flatnonzero(valid[row:row + len(texts)]):
                mine = slice(ends[row + i], ends[row + i + 1])
                edge = np.zeros(words.counts[i] + 1, np.int64)
                np.add.at(edge, np.minimum(starts[mine], words.counts[i]), 1)
                np.add.at(edge, np.minimum(starts[mine] + sizes[mine] + window - 1, words.counts[i]), -1)
                gone[words.first[i]:words.first[i + 1]] = np.cumsum(edge)[:-1] > 0
            data = texts.data.tobytes()
            for i in range(len(texts)):
                left = np.flatnonzero(~gone[words.first[i]:words.first[i + 1]]) + words.first[i]
                kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist())]))
                counts.append(words.counts[i])
                removed.append(words.counts[i] - len(left))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept"])
    return cut(text, cuts)


def dedup_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the text without repeated passages.

    Null and empty texts have no words and keep an empty text. Windows are
    judged on the texts as they came in, not on what is left of them. Documents
    without an id are returned whole. Rows that share an id are told apart by
    their texts; rows with the same id and text count as one document.
    """
    keyed = docs.select(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.hash("text").alias("text"))).alias("doc_id"), "text")
    cuts = removed_passages(keyed, window)
    return (keyed.join(cuts.hint("shuffle_hash"), "doc_id", "left")
            .select("doc_id.doc_id", without("text", "cuts", window).alias("r")).select("doc_id", "r.*"))
