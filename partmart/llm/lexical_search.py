"""Ranked search for whole texts by their terms, over an index of compressed posting lists.

The documents are indexed in shards. In a shard each term has a list of postings
(document and number of occurrences) in blocks, with the best score part that the
term gives any document of the block. A search (Block-Max MaxScore) goes through
a shard's documents in order. Once it has enough good ones, terms whose bounds
together cannot lift a document above the worst of these are no longer essential:
documents are found by the other terms only, and the block's bound decides
whether a posting of a non-essential term is worth decompressing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmart.llm.numbering import stored
from partmart.llm.words import LOWER, Texts, Words, in_chunks
from partmart.operators.topk import top_k_per_group

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
APART = np.zeros(256, bool)
APART[0:48] = APART[58:65] = APART[91:97] = APART[123:128] = True

#: Postings of a block, text bytes of a shard (a longer single text is a shard of its own), query bytes held at once.
BLOCK, SHARD_BYTES, QUERY_BYTES = 128, 16 << 20, 4 << 20
#: Documents a search looks at before it first knows what to skip; each later step takes twice as many.
FIRST_STEP = 256


def terms(texts: Texts) -> Words:
    return Texts(LOWER[texts.data], texts.offsets).words(APART)


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven-bit groups, lowest first, the last byte of each below 128; and the bytes each takes."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        size += values >> bits > 0
    end = np.cumsum(size)
    out = np.zeros(end[-1] if len(end) else 0, np.uint8)
    for k in range(int(size.max(initial=0))):
        has = size > k
        more = (size[has] > k + 1).astype(np.int64) << 7
        out[(end - size)[has] + k] = (values[has] >> 7 * k & 127) | more
    return out, size


def unpacked(data: np.ndarray) -> np.ndarray:
    last = data < 128
    begin = np.flatnonzero(np.concatenate([[True], last[:-1]])) if len(data) else np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(begin, np.diff(begin, append=len(data)))
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, begin) if len(data) else begin


def length_part(n: np.ndarray, docs: int, total: int) -> np.ndarray:
    """How much a document of ``n`` terms is set back for its length: 100 at the average length."""
    return 25 + 75 * n * docs // total


def impact(count: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Score part of a term that occurs ``count`` times, before the term's weight; below 1,000,000."""
    return 1_000_000_000 * count // (1000 * count + 8 * length)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Number of documents with a term, and of all their terms."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.concatenate([np.zeros(0, np.int64), *(terms(t).counts for _, t in in_chunks(batch.column("text")))])
            yield pa.RecordBatch.from_pydict({"docs": pa.array([int((n > 0).sum())]), "terms": pa.array([int(n.sum())])})

    row = docs.select("text").mapInArrow(count, "docs bigint, terms bigint").agg(F.sum("docs"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


class Shard:
    """Postings of neighbouring documents while they are collected."""

    def __init__(self):
        self.bytes, self.docs, self.ids = 0, 0, []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.lengths: list[np.ndarray] = []

    def add(self, texts: Texts, ids: pa.Array) -> None:
        words = terms(texts)
        term, doc = words.hashes().view(np.int64), words.doc
        order = np.lexsort((term, doc))
        new = np.flatnonzero(np.diff(term[order], prepend=0) | np.diff(doc[order], prepend=-1))
        self.parts.append((term[order][new], doc[order][new] + self.docs, np.diff(new, append=len(term))))
        self.lengths.append(words.counts)
        self.ids.append(ids)
        self.docs += len(texts)
        self.bytes += len(texts.data)

    def rows(self, number: int, docs: int, total: int) -> pa.RecordBatch:
        """One row per block of postings, and one row with the documents' ids and lengths."""
        ids = pa.concat_arrays(self.ids)
        by_id = pc.sort_indices(ids, null_placement="at_end").to_numpy()
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        length = length_part(np.concatenate(self.lengths), docs, max(total, 1))[by_id]
        term, doc, count = (np.concatenate(p) for p in zip(*self.parts, strict=True))
        doc = place[doc]
        order = np.lexsort((doc, term))
        term, doc, count = term[order], doc[order], count[order]
        first = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))[:len(term)]
        inside = np.arange(len(term)) - np.repeat(first, np.diff(first, append=len(term)))
        block = np.flatnonzero(inside % BLOCK == 0)
        gap = np.diff(doc, prepend=0)
        gap[block] = doc[block]
        data, size = packed(np.stack([gap, count], 1).ravel())
        ends = np.concatenate([[0], np.cumsum(size)[1::2]])
        to = np.append(block, len(term))[1:]
        best = np.maximum.reduceat(impact(count, length[doc]), block) if len(term) else block
        cut = ends[np.append(block, len(term))].astype(np.int32)
        postings = pa.BinaryArray.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(cut), pa.py_buffer(data)])
        n = len(block)
        lists = pa.ListArray.from_arrays(pa.array(np.array([0] * (n + 1) + [len(ids)], np.int32)), ids.take(pa.array(by_id)))
        return pa.RecordBatch.from_pydict({
            "shard": pa.array(np.full(n + 1, number)), "term": pa.array([*term[block], None], pa.int64()),
            "last": pa.array([*doc[to - 1], None], pa.int64()), "size": pa.array([*(to - block), None], pa.int64()),
            "best": pa.array([*best, None], pa.int64()),
            "postings": pa.concat_arrays([postings, pa.array([length.astype("<i8").tobytes()], pa.binary())]), "ids": lists})


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """Index of all ``docs`` (``doc_id``, ``text``), written to the shared folder, and their number with a term.

    Terms are held as 64-bit hashes. Null and empty texts have no terms and are never found.
    """
    number, total = corpus_size(docs)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for row, texts in in_chunks(batch.column("text")):
                shard.add(texts, batch.column("doc_id").slice(row, len(texts)))
                if shard.bytes > SHARD_BYTES:
                    yield shard.rows(key, number, total)
                    key, shard = key + 1, Shard()
        if shard.docs:
            yield shard.rows(key, number, total)

    ids = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard bigint, term bigint, last bigint, size bigint, best bigint, postings binary, ids array<{ids}>"
    return stored(docs.select("doc_id", "text").mapInArrow(index, schema), "lexical-index"), number


class Postings:
    """A term's list in one shard; blocks are decompressed when they are first needed."""

    def __init__(self, last: np.ndarray, size: np.ndarray, best: np.ndarray, data: list[pa.Scalar], length: np.ndarray):
        self.last, self.best, self.data, self.length = last, best, data, length
        self.first = np.concatenate([[0], np.cumsum(size)])
        self.bound = int(best.max())
        # a block that is not read yet holds its last document everywhere, which keeps the list sorted
        self.docs = np.repeat(last, size)
        self.impacts = np.zeros(len(self.docs), np.int64)
        self.read = np.zeros(len(last), bool)

    def open(self, blocks: np.ndarray) -> None:
        blocks = blocks[~self.read[blocks]]
        if not len(blocks):
            return
        gaps, count = unpacked(np.frombuffer(b"".join([self.data[b].as_py() for b in blocks.tolist()]), np.uint8)).reshape(-1, 2).T
        size = self.first[blocks + 1] - self.first[blocks]
        begin = np.cumsum(size) - size
        total = np.cumsum(gaps)
        here = np.repeat(self.first[blocks] - begin, size) + np.arange(len(gaps))
        self.docs[here] = docs = total - np.repeat(total[begin] - gaps[begin], size)
        self.impacts[here] = impact(count, self.length[docs])
        self.read[blocks] = True

    def between(self, low: int, high: int) -> slice:
        """Postings of the documents from ``low`` up to ``high``."""
        a, b = np.searchsorted(self.last, (low, high))
        self.open(np.arange(a, min(b + 1, len(self.last))))
        return slice(*np.searchsorted(self.docs, (low, high)))

    def of(self, docs: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """Score parts of some documents, each in the given block if it is in the list at all."""
        self.open(np.unique(blocks))
        at = np.minimum(np.searchsorted(self.docs, docs), len(self.docs) - 1)
        return np.where(self.docs[at] == docs, self.impacts[at], 0)


def best_documents(lists: list[tuple[int, Postings]], docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores, earlier ones first on ties, and the scores.

    ``lists`` holds the postings of the query's terms, each with the term's weight.
    """
    lists = sorted(lists, key=lambda entry: entry[0] * entry[1].bound)
    reach = np.cumsum([weight * postings.bound for weight, postings in lists])
    found, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    low, step = 0, FIRST_STEP
    while low < docs:
        high = min(docs, low + step)
        essential = int(np.searchsorted(reach, floor, "right"))
        if essential == len(lists):
            break  # no document can be better than those found
        total = np.zeros(high - low, np.int64)
        for weight, postings in lists[essential:]:
            part = postings.between(low, high)
            total[postings.docs[part] - low] += weight * postings.impacts[part]
        doc = np.flatnonzero(total)
        score = total[doc]
        for i in range(essential - 1, -1, -1):
            weight, postings = lists[i]
            block = np.searchsorted(postings.last, doc + low)
            inside = block < len(postings.last)
            bound = np.where(inside, postings.best[np.minimum(block, len(postings.last) - 1)], 0)
            able = score + weight * bound + (reach[i - 1] if i else 0) > floor
            doc, score, block, inside = doc[able], score[able], block[able], inside[able]
            score[inside] += weight * postings.of(doc[inside] + low, block[inside])
        found, scores = np.concatenate([found, doc + low]), np.concatenate([scores, score])
        order = np.lexsort((found, -scores))[:k]
        found, scores = found[order], scores[order]
        floor = int(scores[-1]) if len(scores) == k else 0
        low, step = high, 2 * step
    return found[scores > 0], scores[scores > 0]


def query_blocks(queries: DataFrame) -> Iterator[tuple[pa.Array, list[dict[int, int]]]]:
    """Ids of the queries and their terms with how often each occurs, in blocks of bounded size."""
    kind = queries.limit(0).toArrow().schema.field("item_id").type
    ids, found, size = [], [], 0
    for row in queries.where(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row.item_id)
        found.append({})
        for _, texts in in_chunks(pa.array([row.text], pa.string())):
            values, counts = np.unique(terms(texts).hashes().view(np.int64), return_counts=True)
            found[-1] = dict(zip(values.tolist(), counts.tolist(), strict=True))
        size += len(row.text)
        if size > QUERY_BYTES:
            yield pa.array(ids, kind), found
            ids, found, size = [], [], 0
    if ids:
        yield pa.array(ids, kind), found


def searcher(block: Broadcast, k: int) -> Callable[[pa.Table], pa.Table]:
    """Search of one shard's index rows for the best documents of every query of a block."""
    def look_up(table: pa.Table) -> pa.Table:
        names, wanted = block.value
        table = table.sort_by([("term", "ascending"), ("last", "ascending")]).combine_chunks()
        n = len(table) - 1  # the row without a term comes last and describes the documents
        length = np.frombuffer(table["postings"][n].as_buffer(), "<i8")
        term, last, size, best = (table[c].slice(0, n).to_numpy() for c in ("term", "last", "size", "best"))
        data = table["postings"]
        begin = np.flatnonzero(np.diff(term, prepend=term[0] - 1 if n else 0))
        lists = {int(term[a]): Postings(last[a:b], size[a:b], best[a:b], [data[i] for i in range(a, b)], length)
                 for a, b in zip(begin.tolist(), [*begin[1:].tolist(), n], strict=False)}
        query, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for q, weights in enumerate(wanted):
            mine = [(w, lists[t]) for t, w in weights.items() if w and t in lists]
            if mine:
                doc, score = best_documents(mine, len(length), k)
                query.append(np.full(len(doc), q))
                found.append(doc)
                scores.append(score)
        return pa.table({"item_id": names.take(pa.array(np.concatenate(query))),
                         "doc_id": table["ids"][n].values.take(pa.array(np.concatenate(found))),
                         "score": pa.array(np.concatenate(scores))})

    return look_up


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Every text of ``queries`` (``item_id``, ``text``) is compared with all ``docs``
    (``doc_id``, ``text``). A document's score sums, over the query's terms with
    repeats, the term's weight (rare terms weigh more) times a part that grows with
    its occurrences and falls with the document's length. Equal scores rank by
    ascending ``doc_id``, missing ids last. Documents without a common term are not
    returned, nor are queries without a term. Repeated rows rank one by one.
    """
    index, number = build_index(docs)
    ids, items = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (queries, "item_id")))
    spark, results = docs.sparkSession, []
    for names, wanted in query_blocks(queries.select("item_id", "text")):
        # bounded like the query block itself
        known = F.broadcast(spark.createDataFrame(pa.table({"term": pa.array(sorted(set().union(*wanted)), pa.int64())})))
        lists = index.join(known, "term", "left_semi")
        held = {r.term: r.n for r in lists.groupBy("term").agg(F.sum("size").alias("n")).toLocalIterator()}
        weight = {t: math.floor(1000 * math.log((2 * number + 2) / (2 * n + 1))) for t, n in held.items()}
        block = spark.sparkContext.broadcast((names, [{t: n * weight[t] for t, n in q.items() if t in weight} for q in wanted]))

        # dealt by number: a search takes long for few bytes, so small partitions must not be put together
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        heaps = (lists.unionByName(index.where("term IS NULL")).repartition(parts, "shard").groupBy("shard")
                 .applyInArrow(searcher(block, k), f"item_id {items}, doc_id {ids}, score bigint"))
        results.append(stored(top_k_per_group(heaps, ["item_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k), "lexical-results"))
    empty = spark.createDataFrame([], f"item_id {items}, doc_id {ids}, score bigint, rank int")
    return reduce(DataFrame.unionByName, results, empty).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
