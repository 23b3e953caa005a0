"""Web pages written to archives and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib

from partmart.llm import warc

PAGES = [(1, "http://a/", "<p>same</p>"), (2, "http://b/", "<p>same</p>"), (3, None, None), (4, "http://c/\r\nX: y", ""),
         (5, "http://d/", "<p>ñ 中</p>" * 9000), (6, "http://e/", "<p>same</p>")]


def write(spark, folder: str):
    warc.register_warc(spark)
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.as_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc")


def test_round_trip(spark, tmp_path):
    rows = {r.record_id: r for r in write(spark, str(tmp_path / "a")).load(str(tmp_path / "a")).collect()}
    assert len(rows) == len(PAGES)
    last = {html or "": page for page, _, html in PAGES}
    for page, _, html in PAGES:
        r, payload = rows[f"urn:page:{page}"], (html or "").encode()
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if last[html or ""] == page:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{last[html or '']}", None)


def test_filters_and_headers_only(spark, tmp_path):
    reader = write(spark, str(tmp_path / "a"))
    found = reader.load(str(tmp_path / "a")).where("record_type = 'revisit' AND target_uri LIKE 'http://a%'")
    assert [r.record_id for r in found.collect()] == ["urn:page:1"]
    assert all(r.payload is None for r in reader.option("payloads", "false").load(str(tmp_path / "a")).collect())


def test_members_of_other_writers_are_read(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "b.warc.gz").write_bytes(b"".join(gzip.compress(record % k) for k in range(3)))
    warc.register_warc(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).where("record_id <> 'urn:x:1'").collect()
    assert [(r.record_id, bytes(r.payload)) for r in rows] == [("urn:x:0", b"hello"), ("urn:x:2", b"hello")]


def test_pages_of_other_writers_come_back_whole(spark, tmp_path):
    """The records are made up for the test; a page's own length is missing, wrong or no number."""
    body = "<p>héllo</p>\r\n\r\nmore".encode()
    lengths = [b"", b"Content-Length: 4\r\n", b"Content-Length: 9000\r\n", b"Content-Length: about\r\n", b"Content-Encoding: gzip\r\nContent-Length: %d\r\n" % len(body)]
    records = []
    for k, length in enumerate(lengths):
        block = b"HTTP/1.1 200 OK\r\nServer: x\r\n" + length + b"\r\n" + body
        head = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: %d\r\n\r\n"
        records.append(gzip.compress(head % (k, len(block)) + block + b"\r\n\r\n"))
    head = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:x:9>\r\nContent-Type: application/http\r\nContent-Length: 19\r\n\r\nHTTP/1.1 304 Same\r\n\r\n\r\n"
    (tmp_path / "c.warc.gz").write_bytes(b"".join([*records, gzip.compress(head)]))
    warc.register_warc(spark)
    rows = {r.record_id: r for r in spark.read.format("warc").load(str(tmp_path)).collect()}
    assert {name: (r.payload_bytes, r.payload) for name, r in rows.items()} == {
        f"urn:x:{k}": (len(body), body) for k in range(len(lengths))} | {"urn:x:9": (None, None)}


def test_common_payloads_missing_and_repeated_ids(spark, monkeypatch):
    pages = spark.createDataFrame([(1, "same"), (2, "same"), (None, "same"), (3, "x"), (3, "y"), (4, "y"), (5, "z"), (5, "z"), (None, "n"), (None, None), (None, "")],
                                  "page_id long, html string").selectExpr("page_id", "'u' AS url", "html")
    want = sorted([("1", "revisit", "2"), ("2", "response", None), (None, "revisit", "2"), ("3", "response", None), ("3", "revisit", "4"), ("4", "response", None),
                   ("5", "response", None), ("5", "response", None), (None, "response", None), (None, "response", None), (None, "response", None)], key=str)
    for hot in (0.0, 0.2, 1.0):  # every, some or no payload looked up by broadcast
        monkeypatch.setattr(warc, "HOT", hot)
        short = lambda urn: urn and urn.rsplit(":", 1)[1]
        assert sorted(((short(r.record_id), r.record_type, short(r.refers_to)) for r in warc.as_records(pages).collect()), key=str) == want
    assert warc.as_records(pages.limit(0)).count() == 0
