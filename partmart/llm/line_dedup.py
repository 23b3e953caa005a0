"""Removal of lines that another document already holds.

Known lines are kept as levelled runs: tables of line hashes, bucketed and
sorted by hash, each with the first document that holds the line. Documents
arrive in batches by ascending id. A batch is merge-anti-joined with the runs,
and what is new becomes a run of its own. When a level has ``FAN`` runs they are
merged into one run of the next level, so few runs are read per batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partmart.llm.words import in_chunks
from partmart.session import work_dir

BLANKS = b" \t\n\x0b\x0c\r"
#: Runs of one level that are merged into one of the next.
FAN = 2


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer blanks and in lower case (A to Z); None under ``min_chars`` characters."""
    line = line.strip(BLANKS).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """The lines seen so far, each with the first document that holds it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{work_dir(spark).rstrip('/')}/line-runs-{uuid.uuid4().hex}"
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.written = 0

    def add(self, lines: DataFrame) -> None:
        """Add the lines (``key``, ``doc_id``) of a batch whose documents come after all earlier ones."""
        new = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        for name in (name for level in self.levels for name in level):
            new = new.join(self.spark.table(name).select("key"), "key", "left_anti")
        level, run = 0, self._write(new)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN:
                return
            run = self._write(reduce(DataFrame.unionByName, map(self.spark.table, self.levels[level])))
            self.levels[level] = []
            level += 1

    def first_holders(self) -> DataFrame:
        """Every known line with its first document, read from the files of the runs."""
        schema = self.spark.table(self._name(self.written)).schema
        for k in range(1, self.written + 1):
            self.spark.sql(f"DROP TABLE {self._name(k)}")  # leaves the files
        runs = [self.spark.read.schema(schema).parquet(f"{self.folder}/{name}") for level in self.levels for name in level]
        return reduce(DataFrame.unionByName, runs)

    def _name(self, k: int) -> str:
        return f"{self.folder.rsplit('/', 1)[1].replace('-', '_')}_{k}"

    def _write(self, run: DataFrame) -> str:
        self.written += 1
        name = self._name(self.written)
        (run.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Per ``doc_id`` with lines to drop: ``repeats``, the hashes of these lines.

    A line is dropped when a document with a smaller id holds it too. Repeats
    inside one document stay. Documents without an id neither lose lines nor
    make others lose them.
    """
    spark = docs.sparkSession
    ids = docs.schema["doc_id"].dataType.simpleString()

    def keys(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row, texts in in_chunks(part.column("text")):
                found, owner = [], []
                for i in range(len(texts)):
                    mine = {line_key(line, min_chars) for line in texts.text(i).split(b"\n")} - {None}
                    found += mine
                    owner += [row + i] * len(mine)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.binary()), part.column("doc_id").take(pa.array(owner, pa.int64()))], ["key", "doc_id"])

    known = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    runs = LineRuns(spark)
    bounds = known.approxQuantile("doc_id", [k / batches for k in range(1, batches)], 0.01)
    batch = reduce(lambda total, b: total + (F.col("doc_id") > b).cast("int"), bounds, F.lit(0))
    known.mapInArrow(keys, f"key binary, doc_id {ids}").withColumn("batch", batch).write.partitionBy("batch").parquet(f"{runs.folder}/lines")
    lines = spark.read.schema(f"key binary, doc_id {ids}, batch int").parquet(f"{runs.folder}/lines")
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k))
    first = runs.first_holders().withColumnRenamed("doc_id", "first")
    return (lines.join(first, "key").where("doc_id > first")
            .groupBy("doc_id").agg(F.collect_set("key").alias("repeats")))


def without_lines(text: Column | str, repeats: Column | str, min_chars: int = 10) -> Column:
    """Struct ``n_lines``, ``n_dropped`` and ``kept``: the text without the lines whose hash is listed."""
    @F.arrow_udf("n_lines bigint, n_dropped bigint, kept string")
    def drop(column: pa.Array, lists: pa.Array) -> pa.Array:
        counts, dropped, kept = [], [], []
        for row, texts in in_chunks(column):
            for i in range(len(texts)):
                text = texts.text(i)
                lines = left = text.split(b"\n")
                if lists[row + i].is_valid:
                    gone = set(lists[row + i].as_py())
                    left = [line for line in lines if line_key(line, min_chars) not in gone]
                counts.append(len(lines))
                dropped.append(len(lines) - len(left))
                kept.append(text if len(left) == len(lines) else b"\n".join(left))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_lines", "n_dropped", "kept"])
    return drop(text, repeats)


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """Every row of ``docs`` with a struct ``lines``: ``n_lines``, ``n_dropped`` and ``kept``, the remaining text.

    Lines are compared without outer blanks and in lower case; lines under
    ``min_chars`` characters always stay. A null or empty text is one empty line.
    An input column named ``lines`` is replaced.
    """
    repeats = repeated_lines(docs, min_chars, batches).withColumnRenamed("repeats", "lines")
    return (docs.drop("lines").join(repeats.hint("shuffle_hash"), "doc_id", "left")
            .withColumn("lines", without_lines("text", "lines", min_chars)))
