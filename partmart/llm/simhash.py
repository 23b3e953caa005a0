"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints within ``max_bits`` of each other agree in at least
``8 - max_bits`` of their eight bytes. An inverted index on bytes and their
positions therefore brings every such pair together; the shared positional bytes
of a pair are counted, and only pairs that reach the guaranteed number have
their differing bits counted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partmart.llm.words import LOWER, Texts, by_chunk
from partmart.operators.graph import connected_components
from partmart.session import materialize

#: Bytes of a fingerprint that form one key of the index.
KEY_BYTES = 3
#: Fingerprints compared with each other in one go; longer posting lists are split into blocks of this size.
BLOCK = 8192


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """One fingerprint per text: bit i is set where over half of the shingle hashes have it set."""
    words = Texts(LOWER[texts.data], texts.offsets).words()
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    last = np.ones(len(words), bool)
    last[:-1] = words.doc[1:] != words.doc[:-1]
    # one blank between the words of a text: the first separator after each word but the last
    data = np.append(words.texts.data, np.uint8(0))
    kept = np.zeros(len(data) + 1, np.int8)
    np.add.at(kept, words.starts, 1)
    np.add.at(kept, words.ends, -1)
    kept = np.cumsum(kept[:-1]).astype(bool)
    blanks = words.ends[~last]
    kept[blanks], data[blanks] = True, 32
    place = np.cumsum(kept) - kept
    plain = data[kept].tobytes()
    starts, ends = place[words.starts], place[words.ends - 1] + 1
    # shingles of a text begin at each word that has enough words after it; a short text is one shingle
    size = np.minimum(shingle, words.counts)[words.doc]
    first = np.flatnonzero(np.arange(len(words)) + size <= words.first[words.doc + 1])
    bounds = zip(starts[first].tolist(), ends[first + size[first] - 1].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], 42) for a, b in bounds), "<u8", len(first))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    doc = words.doc[first]
    begins = np.flatnonzero(np.diff(doc, prepend=-1))
    votes = np.add.reduceat(bits, begins, axis=0, dtype=np.int32)
    n = np.diff(begins, append=len(first))
    out[doc[begins]] = np.packbits(2 * votes > n[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Fingerprint of a text's lower-cased word shingles, as a signed 64-bit integer; 0 without words."""
    @F.arrow_udf("bigint")
    def fingerprint(column: pa.Array) -> pa.Array:
        return pa.array(by_chunk(column, lambda t: fingerprints(t, shingle), np.uint64).view(np.int64), pa.int64())
    return fingerprint(text)


def key_positions(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``matches`` of the eight positions contain one of them."""
    size = min(KEY_BYTES, matches)
    open_sets, chosen = set(combinations(range(8), matches)), []
    while open_sets:
        hits = Counter(part for whole in sorted(open_sets) for part in combinations(whole, size))
        chosen.append(max(sorted(hits), key=hits.get))
        open_sets = {whole for whole in open_sets if not set(chosen[-1]) <= set(whole)}
    return chosen


def roots(parent: np.ndarray, i: np.ndarray) -> np.ndarray:
    while (parent[i] != i).any():
        i = parent[i]
    return i


def near_pairs(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of one key within ``max_bits``; equal keys stand together.

    Each fingerprint is compared with the next, the second next and so on. Pairs
    that earlier links already connect are left out, so a dense group gives
    about as many links as it has members.
    """
    parent, found = np.arange(len(key)), []
    at, lag = np.arange(len(key)), 0
    while len(at):
        lag += 1
        at = at[at + lag < len(key)]
        at = at[key[at] == key[at + lag]]
        differing = prints[at] ^ prints[at + lag]
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        pair = at[shared >= 8 - max_bits]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + lag]) <= max_bits]
        while len(pair):
            a, b = roots(parent, pair), roots(parent, pair + lag)
            apart = a != b
            pair, a, b = pair[apart], a[apart], b[apart]
            if not len(pair):
                break
            high, low = np.maximum(a, b), np.minimum(a, b)
            parent[high] = low  # of several links to one group the last counts; the others come again
            done = parent[high] == low
            found.append((pair[done], pair[done] + lag))
            pair = pair[~done]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    left, right = (np.concatenate(x) for x in zip(*found, strict=True))
    return prints[left].view(np.int64), prints[right].view(np.int64)


def linked(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each key of a partition sorted by key; a key may go on in the next batch."""
    key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def out(upto: int) -> pa.RecordBatch:
        left, right = near_pairs(key[:upto], prints[:upto], max_bits)
        return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    for batch in batches:
        key = np.concatenate([key, batch.column("key").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        whole = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if whole >= BLOCK:
            yield out(whole)
            key, prints = key[whole:], prints[whole:]
    yield out(len(key))


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``max_bits`` of each other."""
    sets = key_positions(8 - max_bits)
    keys = F.array(*[F.lit(i << 8 * KEY_BYTES).cast("bigint")
                     + sum((F.shiftright("print", 8 * p).bitwiseAND(255) * (1 << 8 * k) for k, p in enumerate(ps)), F.lit(0))
                     for i, ps in enumerate(sets)])
    postings = prints.select("print", F.explode(keys).alias("key"))
    # a posting list longer than a block is compared block by block: each member joins every pair of blocks with its own
    long = (postings.groupBy("key").count().where(F.col("count") > BLOCK)
            .select("key", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint")))
                      .otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    dealt = (postings.join(long, "key", "left").withColumn("own", F.coalesce(own, F.lit(0))).withColumn("other", other)
             .select("print", F.when(F.col("blocks").isNull(), F.col("key"))
                     .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key")))
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(lambda batches: linked(batches, max_bits), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Per document: ``doc_id``, its ``fingerprint`` and ``component_id``, the smallest id it is linked to.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and belong together when a chain of links joins them. Equal
    fingerprints are compared once, whatever number of documents has them. Null
    and empty texts have fingerprint 0 and are linked like any other; documents
    without an id keep their row and never lend their id to others.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must lie between 0 and 7")
    marked = materialize(docs.select("doc_id", simhash("text", shingle).alias("print")))
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(classes, max_bits), "a", "b")
    joined = classes.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(joined.join(smallest, "component").select("print", "component_id"), "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))
