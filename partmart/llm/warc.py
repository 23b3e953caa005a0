"""WARC archives as a Spark data source, and web pages written to them without repeated payloads.

Every record is a gzip member of its own. Its extra field ``sl`` holds the sizes
of the member, so a reader that has seen the headers can jump over a payload
that nobody asked for; members without the field are decompressed in pieces and
thrown away. Filters on header columns are applied before any payload is decoded.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, StringStartsWith, WriterCommitMessage)

from partmart.session import materialize

#: Columns of a record that its headers give, with the WARC header of each.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes bigint, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

READ_BYTES = 1 << 16
#: Share of all pages from which a payload counts as one of many pages.
HOT = 0.001
#: Payload bytes handed to Spark at once, and archive bytes read by one task if the files are small.
BATCH_BYTES, TASK_BYTES = 8 << 20, 16 << 20


def store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a URI or local path."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the cluster's default file system if it names none, as Spark itself reads it."""
    if ":/" in path:
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return default.rstrip("/") + path if not default.startswith("file:") else path


def member(record: bytes) -> bytes:
    """A record as one gzip member whose extra field gives its packed and plain size."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    extra = b"sl" + struct.pack("<HII", 8, (24 + len(body) + 8) & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def record(row: dict) -> bytes:
    """The bytes of one record; a revisit holds the HTTP headers of its page and no payload."""
    payload = row["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        if (value := row[name]) is not None:
            value = "".join(f"%{ord(c):02X}" if c < " " else c for c in value)
            lines.append(f"{header}: " + (f"<{value}>" if name in ("record_id", "refers_to") else value))
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {PROFILE}")
    else:
        block += payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


class Member:
    """A gzip member that is decompressed only as far as it is asked for."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.read = file, at, 0
        self.inflate, self.plain = zlib.decompressobj(31), b""
        file.seek(at)
        self.raw = file.read(READ_BYTES)
        self.packed = struct.unpack_from("<I", self.raw, 16)[0] if self.raw[3:4] == b"\x04" and self.raw[12:14] == b"sl" else 0

    def more(self) -> bool:
        """Decompress one more piece; False at the end of the member."""
        if self.inflate.eof:
            return False
        raw = self.inflate.unconsumed_tail or self.raw
        self.raw = b""
        if not raw:
            raw = self.file.read(READ_BYTES)
            if not raw:
                raise ValueError(f"archive ends inside the record at byte {self.at}")
        self.plain += self.inflate.decompress(raw, READ_BYTES)
        return True

    def headers(self) -> tuple[dict[str, str], int]:
        """Named headers in lower case and the bytes they take; what follows them stays in ``plain``."""
        while b"\r\n\r\n" not in self.plain and self.more():
            pass
        head, end, self.plain = self.plain.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}, len(head) + len(end)

    def block(self, size: int) -> bytes:
        parts = [self.plain]
        self.plain = b""
        while self.more():
            parts.append(self.plain)
            self.plain = b""
        return b"".join(parts)[:size]

    def end(self) -> int:
        """Where the next member begins; jumps there if the size of this one is known."""
        if self.packed:
            return self.at + self.packed
        while self.more():
            self.plain = b""
        return self.file.tell() - len(self.inflate.unused_data)


@dataclass
class Files(InputPartition):
    paths: list[str]


def accepted(values: dict, filters: Sequence[Filter]) -> bool:
    """Whether a record's header columns meet all filters."""
    for f in filters:
        value = values[f.attribute[0]]
        if isinstance(f, IsNull):
            good = value is None
        elif value is None:
            good = False
        elif isinstance(f, EqualTo):
            good = value == f.value
        elif isinstance(f, In):
            good = value in f.value
        elif isinstance(f, StringStartsWith):
            good = value.startswith(f.value)
        else:
            good = True
        if not good:
            return False
    return True


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In, IsNull, IsNotNull, StringStartsWith)) and f.attribute[0] in HEADERS and len(f.attribute) == 1:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> Sequence[InputPartition]:
        """Whole files, small ones together."""
        where, path = store(self.path)
        found = [f for f in where.get_file_info(fs.FileSelector(path)) if f.is_file and f.base_name.endswith(".warc.gz")]
        tasks, size = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if not tasks or size + f.size > TASK_BYTES:
                tasks.append(Files([]))
                size = 0
            tasks[-1].paths.append(f.path)
            size += f.size
        return tasks or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in partition.paths:
            for row in self.records(path):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield self.batch(rows)
                    rows, size = [], 0
        yield self.batch(rows)

    @staticmethod
    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_pylist(rows, pa.schema([(n, kinds.get(n, pa.string())) for n in [*HEADERS, *kinds]]))

    def records(self, path: str) -> Iterator[dict]:
        """Records of one archive that meet the filters."""
        where, _ = store(self.path)
        with where.open_input_file(path) as file:
            at, end = 0, file.size()
            while at < end:
                one = Member(file, at)
                head, _ = one.headers()
                row = {name: head.get(header.lower()) for name, header in HEADERS.items()}
                for name in ("record_id", "refers_to"):
                    row[name] = row[name] and row[name].strip("<>")
                if accepted(row, self.filters):
                    # the record says how long it is; a page's own length may be missing, wrong or that of packed content
                    size, http = int(head.get("content-length", 0)), {}
                    if head.get("content-type", "").lower().startswith("application/http"):
                        http, begin = one.headers()
                        size = max(0, size - begin)
                    row["payload"] = None
                    if row["record_type"] == "revisit":  # the payload is elsewhere, so only the page tells its length
                        length = http.get("content-length", "")
                        size = int(length) if length.isascii() and length.isdigit() else None
                    elif self.payloads:
                        row["payload"] = one.block(size)
                    row["payload_bytes"] = size
                    yield row
                at = one.end()


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one archive under a hidden name; those of finished tasks get their final name at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        where, folder = store(self.path)
        where.create_dir(folder)
        path = f"{folder}/.{uuid.uuid4().hex}"
        now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        with where.open_output_stream(path, compression=None) as out:
            for batch in iterator:
                columns = [batch.column(k) for k in range(batch.num_columns)]
                for k in range(batch.num_rows):
                    row = {name: column[k].as_py() for name, column in zip(batch.schema.names, columns, strict=True)}
                    out.write(member(record(dict.fromkeys(HEADERS) | row | {"date": row.get("date") or now})))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        where, _ = store(self.path)
        for m in filter(None, messages):
            folder, _, name = m.path.rpartition("/")
            where.move(m.path, f"{folder}/{name[1:]}.warc.gz")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payloads`` = false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], str(self.options.get("payloads", "true")).lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added; write to a new folder or use mode append")
        return WarcWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let it see filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(payload: Column | str) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as archives write it."""
    digest = F.sha1(payload)
    fives = F.concat(*[F.lpad(F.conv(F.substr(digest, F.lit(k), F.lit(10)), 16, 32), 8, "0") for k in (1, 11, 21, 31)])
    return F.translate(fives, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def as_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """One WARC record per page (``page_id``, ``url``, ``html``), with payloads of equal content stored once.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with
    the largest id is the response and the others are revisits of it. A null
    html is an empty payload. Rows that share a ``page_id`` are told apart by their
    payloads; of rows with the same id and payload all are responses. Pages without an id are responses unless another
    page holds the same payload.
    """
    full = (pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
            .withColumn("digest", base32_sha1("payload")))
    firsts = materialize(full.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # payloads of many pages (fewer than 1 / HOT of them) are looked up by broadcast, so that their pages stay spread
    often = F.broadcast(firsts.where(F.col("n") > HOT * pages.count()).select("digest", F.col("first").alias("_often"), F.lit(True).alias("_found")))
    spread = F.when(F.col("_found").isNull(), F.col("digest")).otherwise(F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    seldom = firsts.select(F.col("digest").alias("_key"), F.col("first").alias("_seldom"))
    full = (full.join(often, "digest", "left").withColumn("_key", spread).join(seldom, "_key", "left")
            .withColumn("first", F.coalesce("_often", "_seldom")))
    again = (F.col("first") != F.col("page_id")) | (F.col("page_id").isNull() & F.col("first").isNotNull())
    urn = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return full.select(
        urn("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(again, urn("first")).alias("refers_to"), "payload")
