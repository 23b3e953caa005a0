"""Search, sharding and manifests against brute-force versions on small rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from partmart.llm import lexical_search, merkle, sharding
from partmart.llm.lexical_search import packed, unpacked
from partmart.llm.numbering import numbered

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def found_terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, queries, k: int) -> list[tuple]:
    texts = [(r.doc_id, Counter(found_terms(r.text))) for r in docs.collect()]
    number, total = sum(bool(c) for _, c in texts), sum(sum(c.values()) for _, c in texts)
    held = Counter(t for _, c in texts for t in c)
    out = []
    for q in queries.collect():
        scores = []
        for doc, count in texts:
            m = 25 + 75 * sum(count.values()) * number // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in found_terms(q.text) if count[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(q.item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture
def small_steps(monkeypatch):
    """Several blocks, steps and shards even for few documents."""
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 8)


def test_search_matches_scoring_every_document(spark, docs, small_steps):
    draw = np.random.default_rng(3)
    words = [f"w{int(k)}" for k in draw.zipf(1.3, 40_000) % 500]
    ends = np.cumsum(draw.integers(1, 120, 600))
    many = spark.createDataFrame([(int(i), " ".join(words[a:b])) for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True), 100)],
                                 "doc_id long, text string")
    table = docs.select("doc_id", "text").unionByName(many).unionByName(many.limit(3)).unionByName(docs.select(F.lit(None).alias("doc_id"), "text"))
    queries = spark.createDataFrame([(i, " ".join(words[i * 9:i * 9 + 12])) for i in range(30)] + [
        (100, None), (101, ""), (102, "?!"), (103, "ÑANDÚ ñandú 中文"), (104, "nowhere"), (105, "tie"), (None, "Shared1 shared1 shared2")], "item_id int, text string")
    for k in (1, 10):
        got = sorted(map(tuple, lexical_search.search(table, queries, k).collect()), key=str)
        assert [g[:2] + g[3:] for g in got] == [w[:2] + w[3:] for w in ranking(table, queries, k)]
        assert got == ranking(table, queries, k)


def test_search_of_empty_tables(spark, docs):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0


def test_packed_numbers_come_back():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**40, 5])
    data, size = packed(values)
    assert len(data) == size.sum() and unpacked(data).tolist() == values.tolist()
    assert unpacked(packed(values[:0])[0]).tolist() == []


def test_packing_is_best_fit_decreasing():
    draw = np.random.default_rng(4)
    for _ in range(50):
        sizes = sorted(draw.integers(1, 60, draw.integers(1, 80)).tolist(), reverse=True)
        room, want = [], []
        for size in sizes:
            fits = [(r, s) for s, r in enumerate(room) if r >= size]
            if not fits:
                room.append(64)
            shard = min(fits)[1] if fits else len(room) - 1
            room[shard] -= size
            want.append(shard)
        plan = sharding.best_fit_decreasing(sorted(Counter(sizes).items(), reverse=True), 64)
        assert plan.shards == len(room)
        assert [plan.shard[int(np.searchsorted(plan.start, i, "right")) - 1] for i in range(len(sizes))] == want


def test_shards_are_even_whole_and_gapless(spark, docs):
    draw = np.random.default_rng(5)
    many = spark.createDataFrame([(i, "y" * int(n)) for i, n in enumerate(draw.integers(0, 900, 3000), 100)], "doc_id long, text string")
    table = docs.select("doc_id", "text").where("length(text) < 9000 OR text IS NULL").unionByName(many).unionByName(
        spark.createDataFrame([(None, "z"), (None, None), (5, "z")], "doc_id long, text string"))
    rows = sharding.packed(table, shards=8).collect()
    assert len(rows) == table.count()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len((r.text or "").encode()) + 1) for r in table.collect())
    shards = {k: [r for r in rows if r.shard == k] for k in range(8)}
    assert all(sorted(r.slot for r in mine) == list(range(len(mine))) for mine in shards.values())
    sizes = [sum(r.size for r in mine) for mine in shards.values()]
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    homes = {}
    for r in rows:
        assert homes.setdefault((r.size, r.text_crc32), r.shard) == r.shard
    few = sharding.packed(table, capacity=200_000)
    assert few.groupBy("shard").agg(F.sum("size").alias("s")).where("s > 200000").count() == 0


def test_one_text_with_most_rows_leaves_the_rest_even(spark):
    table = spark.createDataFrame([(i, "same text" * 9) for i in range(900)] + [(i, "a" * (i % 90)) for i in range(900, 2000)], "doc_id int, text string")
    sizes = {r.shard: r.s for r in sharding.packed(table, shards=4).groupBy("shard").agg(F.sum("size").alias("s")).collect()}
    assert sorted(sizes) == [0, 1, 2, 3] and sizes[0] >= 900 * 82
    assert max(sizes[k] for k in (1, 2, 3)) < 1.2 * min(sizes[k] for k in (1, 2, 3))
    assert sharding.packed(table.limit(0), shards=4).count() == 0


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and witnesses of some nodes, level by level."""
    steps, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for i, under in enumerate(above):
            run, k = runs[i // fanout], i % fanout
            for leaf in under:
                steps[leaf].append(("".join(run[:k]), "".join(run[k + 1:])))
        above = [sum(above[i:i + fanout], []) for i in range(0, len(above), fanout)]
        nodes = [digest(*run) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_matches_trees_built_level_by_level(spark, levels):
    trees = {None: 1, "a": 3, "b": 10, "c": 27, "d": 28, "é": 100}
    rows = [(i if i % 7 else None, name, f"Text {i % 9}", "odd") for i, name in enumerate(n for n, size in trees.items() for _ in range(size))]
    table = spark.createDataFrame(rows, "doc_id int, lang string, text string, root string").withColumn("leaf", merkle.row_hash("doc_id", "text"))
    text = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want, subroots = {}, []
    for name in trees:
        mine = sorted((r[0] is not None, r[0] or 0, digest(text(r[0]), text(r[2]))) for r in rows if r[1] == name)
        top, steps = proofs([m[2] for m in mine], 3)
        subroots.append(top)
        want[name] = [(m[1] if m[0] else None, m[2], top, s) for m, s in zip(mine, steps, strict=True)]
    root, last = proofs(subroots, 3)
    want = Counter((name, doc, leaf, top, root, tuple(s + last[k])) for k, name in enumerate(trees) for doc, leaf, top, s in want[name])
    out = merkle.manifest(table, "lang", ["doc_id"], fanout=3, levels=levels).withColumns({
        "folded": merkle.folded("leaf", "witness"), "proof": merkle.witness_hash("witness"), "bad": merkle.folded(F.lit("0"), "witness")})
    got = out.collect()
    assert Counter((r.lang, r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.witness))) for r in got) == want
    assert all(r.folded == root != r.bad and r.proof == digest(*(b + a for b, a in r.witness)) for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    table = spark.createDataFrame([(1, "x", "ab")], "doc_id int, lang string, leaf string")
    row = merkle.manifest(table, "lang", ["doc_id"]).first()
    assert (row.subroot, row.root, row.witness) == ("ab", "ab", [])
    assert merkle.manifest(table.limit(0), "lang", ["doc_id"]).count() == 0


def test_places_count_from_zero_in_every_group(spark):
    table = spark.createDataFrame([(g, v) for g in range(5) for v in range(g * 40)], "g int, v int").repartition(7)
    rows = numbered(table, "g", [F.desc("v")]).collect()
    assert all(r.at == r.g * 40 - 1 - r.v and r.of == r.g * 40 for r in rows) and len(rows) == 400
