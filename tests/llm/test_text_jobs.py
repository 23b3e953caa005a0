"""The jobs over stored tables return the digests, folds and references that plain Python finds for the same rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib

import pytest
import tiktoken

from partmart.llm import byte_pairs, queries

WORD = re.compile("[^\x20\x09-\x0D]+")


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def root(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, root) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


def test_token_digests(spark, root, texts):
    known = byte_pairs.vocabulary(byte_pairs.read_ranks(spark))
    table = {known.data[b:b + n].tobytes(): i for i, (b, n) in enumerate(zip(known.begin.tolist(), known.size.tolist(), strict=True))}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=table, special_tokens={})
    want = {}
    for doc, text in texts.items():
        ids = library.encode_ordinary(text)
        want[doc] = len(ids), sha256(b"".join(i.to_bytes(4, "little") for i in ids)), sha256(text)
    got = queries.token_round_trip(spark, root).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == want


def test_digests_of_what_dedup_keeps(spark, root, texts):
    windows, holders, passages, keys = set(), {}, {}, {}
    for doc, text in sorted(texts.items()):
        words = WORD.findall(text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in windows:
                gone.update(range(i, i + 20))
            windows.add(window)
        passages[doc] = len(words), len(gone), sha256(" ".join(w for i, w in enumerate(words) if i not in gone))
        keys[doc] = [(line, re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\t\n\x0b\x0c\r "))) for line in text.split("\n")]
        for _, key in keys[doc]:
            holders.setdefault(key, doc)
    lines = {}
    for doc, mine in keys.items():
        kept = [line for line, key in mine if len(key) < 10 or holders[key] == doc]
        lines[doc] = len(mine), len(mine) - len(kept), sha256("\n".join(kept))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.passage_dedup(spark, root).collect()} == passages
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.shared_line_dedup(spark, root).collect()} == lines


def test_pages_refer_to_the_last_page_with_their_payload(spark, root):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    last = {payload: page for page, payload in sorted(pages.items())}
    want = {page: (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                   *(("response", None) if last[payload] == page else ("revisit", last[payload])))
            for page, payload in pages.items()}
    got = queries.page_archive(spark, root).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == want


def test_scores_mark_the_documents_that_lend_no_labels(spark, root, texts):
    rows = queries.quality_scores(spark, root).collect()
    assert {r.doc_id: r.held_out for r in rows} == {doc: zlib.crc32(str(doc).encode()) % 3 == 1 for doc in texts}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)
