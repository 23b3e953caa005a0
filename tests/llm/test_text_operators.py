"""Every text operator against a brute-force version or an exact round trip, on small rows with odd cases."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from partmart.llm import (byte_pairs, decontamination, line_dedup, quality_classifier, quality_rules, simhash,
                          substring_dedup, token_counts, toxicity)

WORD = re.compile("[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_basic_statistics_match_counting(docs):
    order = quality_rules.rule_order(docs)
    assert sorted(order) == sorted(quality_rules.RULES)
    rows = docs.select("doc_id", quality_rules.judged("text", order).alias("r")).select("doc_id", "r.*").collect()
    texts = texts_of(docs)
    for r in rows:
        words = WORD.findall(texts[r.doc_id])
        lines = [line for line in texts[r.doc_id].split("\n") if WORD.search(line)]
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        repeated = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_rule_order_never_changes_the_verdict(docs):
    verdicts = [[r[0] for r in docs.orderBy("doc_id").select(quality_rules.judged("text", order)["kept"]).collect()]
                for order in (list(quality_rules.RULES), list(quality_rules.RULES)[::-1])]
    assert verdicts[0] == verdicts[1]


def test_token_ids_match_the_library_and_decode(spark, docs):
    ranks = byte_pairs.read_ranks(spark)
    known = byte_pairs.vocabulary(ranks)
    size = known.size.tolist()
    table = {known.data[b:b + n].tobytes(): i for i, (b, n) in enumerate(zip(known.begin.tolist(), size, strict=True))}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=table, special_tokens={})
    rows = docs.withColumn("ids", byte_pairs.encode("text", ranks)).withColumn("back", byte_pairs.decode("ids", ranks)).collect()
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert r.back.decode() == (r.text or "")


@pytest.mark.parametrize("hot", [0.0, 0.03, 1.0])
def test_passages_match_a_scan_in_order(docs, monkeypatch, hot):
    monkeypatch.setattr(substring_dedup, "HOT", hot)  # all, some or no anchors looked up by broadcast
    seen, want = set(), {}
    for doc, text in sorted(texts_of(docs).items()):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substring_dedup.dedup_passages(docs).collect()} == want


def test_texts_that_share_an_id_keep_their_own_words(spark):
    """The texts are made up for the test."""
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = spark.createDataFrame([(1, a), (5, a), (5, b), (7, b + " end"), (None, a), (None, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.dedup_passages(rows).collect()), key=str)
    assert got == sorted([(1, 60, 0), (5, 60, 60), (5, 60, 0), (7, 61, 60), (None, 60, 0), (None, 0, 0)], key=str)


def fingerprint(text: str) -> int:
    words = WORD.findall(lower(text))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {doc: fingerprint(text) for doc, text in texts_of(docs).items()}
    assert {doc: int(r.fingerprint, 16) for doc, r in rows.items()} == prints
    group = {doc: doc for doc in prints}
    for _ in prints:
        group = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4) for a in prints}
    assert {doc: r.component_id for doc, r in rows.items()} == group


def test_links_connect_what_lies_within_the_distance(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # long posting lists are split
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 40)
    values = sorted({int(b) ^ sum(1 << int(k) for k in draw.integers(0, 63, draw.integers(0, 6))) for b in base for _ in range(12)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "print long"), 4).collect()
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links)

    def groups(pairs):
        own = {v: v for v in values}

        def root(v):
            while own[v] != v:
                v = own[v]
            return v

        for a, b in pairs:
            own[max(root(a), root(b))] = min(root(a), root(b))
        return {v: root(v) for v in values}

    assert groups((r.a, r.b) for r in links) == groups((a, b) for a in values for b in values if (a ^ b).bit_count() <= 4)


def test_token_counts_match_the_library(spark, docs):
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import Tokenizer, models, pre_tokenizers

    raw = token_counts.read_vocabulary(spark)
    pieces = [(p.piece, p.score) for p in sentencepiece_model_pb2.ModelProto.FromString(raw).pieces]
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="never", split=True)
    for r in docs.where(F.length("text") < 20_000).withColumn("n", token_counts.token_count("text", raw)).collect():
        assert r.n == (len(library.encode("▁" + r.text.replace(" ", "▁"), add_special_tokens=False).ids) if r.text else 0)
    assert docs.where("text IS NULL").select(token_counts.token_count("text", raw)).first()[0] == 0


def test_lines_match_a_scan_in_order(docs):
    first, want = {}, {}
    for doc, text in sorted(texts_of(docs).items()):
        kept = []
        for line in text.split("\n"):
            key = lower(line.strip("\t\n\x0b\x0c\r "))
            if len(key) < 10 or first.setdefault(key, doc) == doc:
                kept.append(line)
        want[doc] = (text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept))
    out = line_dedup.dedup_lines(docs)
    assert sorted(out.columns) == sorted(docs.columns)
    assert {r.doc_id: tuple(r.lines) for r in out.collect()} == want


def test_benchmark_passages_are_found_in_any_order(spark):
    words = [f"w{i}" for i in range(40)]
    moved = words[20:] + words[:20]
    docs = spark.createDataFrame([(1, "before " + " ".join(words) + " after"), (2, " ".join(moved).upper()), (3, " ".join(words[:20])),
                                  (4, None), (5, ""), (6, " ".join(reversed(words)))], "doc_id long, text string")
    items = spark.createDataFrame([(10, " ".join(words)), (11, None), (12, "w1 w2")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(docs, items).collect()}
    assert found == {(1, 10): 1.0, (2, 10): 1.0}
    assert decontamination.contaminated(docs, items.where("item_id = 11")).count() == 0


def greedy_tiles(item: list, text: list, least: int) -> list[bool]:
    """Greedy string tiling by trying every pair of places again for each tile."""
    free = [True] * len(item), [True] * len(text)
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n] and free[0][i + n] and free[1][t + n]:
                    n += 1
                if n > best[0]:
                    best = n, i, t
        n, i, t = best
        if n < least:
            return [not f for f in free[0]]
        free[0][i:i + n] = free[1][t:t + n] = [False] * n


def test_tiling_matches_trying_all_places():
    draw = np.random.default_rng(6)
    for kinds in (1, 2, 3, 8):
        for _ in range(25):
            item, text = (draw.integers(1, kinds + 1, draw.integers(0, 30)).astype(np.uint64) for _ in range(2))
            assert decontamination.tiled(item, text, 3).tolist() == greedy_tiles(item.tolist(), text.tolist(), 3)


def test_very_repetitive_texts_are_compared_whole(spark):
    """The texts are made up for the test: one word or one short phrase, thousands of times."""
    docs = spark.createDataFrame([(1, "so " * 100_000), (2, "so " * 1200), (3, "on and on " * 20_000)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "so " * 1500), (2, "on and on and on " * 300)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.covered for r in decontamination.contaminated(docs, items).collect()}
    assert found[1, 1] == 1500 and found[2, 1] == 1200 and (3, 1) not in found


def test_pipeline_stages_handle_missing_and_repeated_ids(spark, tmp_path):
    """The documents and the benchmark passage are made up for the test."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (3, b), (3, b), (3, c), (2, c), (3, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, left.collect())) == Counter([(None, a), (3, b), (2, c), (3, d), (None, None)])
    spark.createDataFrame([(1, b)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter(map(tuple, clean.collect())) == Counter(row for row in rows if row[1] != b)


def test_pipeline_stages_keep_columns_with_clashing_names(spark, tmp_path):
    """The documents are made up for the test; good texts are plain words, bad ones marks."""
    line = "a line that stands in two documents"
    good = [f"{line}\nthe text number {i} tells of the river and the town" for i in range(40)]
    rows = [(i, t, f"key{i}", i, True) for i, t in enumerate([*good, *["### $$$ >>> ||| %%%"] * 40, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, lines int, column0 boolean")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "something else altogether in here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} - {80} == set(range(40))
    left = corpus_pipeline.drop_known_lines(spark, docs.where("doc_id < 40 OR doc_id = 80"), str(tmp_path))
    want = [(i, t if i == 0 else t.split("\n")[1], f"key{i}", i, True) for i, t in enumerate(good)] + [(80, "", "key80", 80, True)]
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == want
    counted = corpus_pipeline.drop_known_lines(spark, docs.limit(3).withColumn("n_chars", F.lit(0)), str(tmp_path))
    assert all(r.n_chars == len(r.text) for r in counted.collect())
    for stage in (corpus_pipeline.keep_one_of_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert set(map(tuple, out.collect())) <= set(rows)
    ids = corpus_pipeline.tokenize(spark, docs.selectExpr("doc_id", "text", "'en' AS lang", "'s' AS source"), str(tmp_path)).collect()
    assert len(ids) == len(rows) and all(r.exact and r.n_tokens == len(r.ids) // 4 for r in ids)
    assert [r.n_tokens for r in ids if r.doc_id == 80] == [0]


@pytest.mark.parametrize("module, score", [(quality_classifier, quality_classifier.quality_score), (toxicity, toxicity.toxicity_score)])
def test_classifiers_learn_held_out_texts(spark, docs, module, score):
    """The insult is made up for the test."""
    draw = np.random.default_rng(2)
    rows = [(" ".join(f"t{k}" for k in draw.integers(0, 300, 60)) + (" grumblehead" * 5 if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "text string, label int")
    model = module.fit(table.limit(450))
    right = [(r.s >= 0.5) == r.label for r in table.withColumn("s", score("text", model)).collect()[450:]]
    assert np.mean(right) > 0.9
    assert all(0 <= r[0] <= 1 for r in docs.select(score("text", model)).collect())
    assert docs.limit(0).select(score("text", module.fit(table.limit(0)))).count() == 0


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.dedup_passages(none).count() == 0
    assert line_dedup.dedup_lines(none).count() == 0


def test_tokenizer_folder_is_named():
    assert os.path.isdir(os.environ["TOKENIZER_DIR"])
