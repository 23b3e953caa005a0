"""Writers of marts, reports and batch files, and ad-hoc SQL over written marts."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import work_dir

BOM = "﻿"


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared work folder for one run of a job."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex}")


def run_folder(root: str, name: str) -> str:
    """A folder under ``root``/``name`` for one run, so that later runs can share the root."""
    return os.path.join(root, name, uuid.uuid4().hex)


class Build:
    """A rebuild of some marts under ``root``, published as a whole or not at all.

    Used as a context: ``write`` puts each mart into a Parquet folder of its own,
    and the end of the block adds one row that names them all to the table
    ``builds`` under ``root``. Readers take a mart from the newest row that names
    it. A build that fails or stops adds no row, so they go on with what was there,
    and marts that a build leaves out stay as they are. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: dt.date | None = None):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.name = uuid.uuid4().hex
        self.folders: dict[str, str] = {}

    def __enter__(self) -> Build:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None and self.folders:
            row = self.spark.createDataFrame([(self.name, self.as_of, self.folders)], "build string, as_of date, marts map<string, string>")
            (row.coalesce(1).withColumn("built_at", F.current_timestamp())
             .write.mode("append").parquet(os.path.join(self.root, "builds")))

    def write(self, frames: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None,
              sort_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
        """Write marts and return each read back, so that later steps start from the files.

        The frames must not depend on each other: they are written as concurrent
        Spark jobs. ``sort_by`` sorts a mart's rows by key within each file (no
        shuffle), so Parquet row-group statistics let lookups by that key skip
        most of a file.
        """
        def write(name: str, df: DataFrame) -> str:
            keys = (sort_by or {}).get(name)
            if keys:
                df = df.sortWithinPartitions(*keys)
            writer = df.write.mode("errorifexists")
            cols = (partition_by or {}).get(name)
            if cols:
                writer = writer.partitionBy(*cols)
            writer.parquet(os.path.join(self.root, name, self.name))
            return os.path.join(name, self.name)

        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            jobs = {name: pool.submit(write, name, df) for name, df in frames.items()}
            self.folders |= {name: job.result() for name, job in jobs.items()}
        return {name: self.spark.read.parquet(os.path.join(self.root, self.folders[name])) for name in frames}


def write_marts(frames: dict[str, DataFrame], root: str, partition_by: dict[str, list[str]] | None = None,
                sort_by: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Write and publish marts that need only one step; see ``Build``."""
    with Build(next(iter(frames.values())).sparkSession, root) as build:
        return build.write(frames, partition_by, sort_by)


def current_marts(spark: SparkSession, root: str) -> DataFrame:
    """The newest build of each mart: ``mart``, ``folder``, ``as_of`` and ``built_at``."""
    builds = spark.read.schema("build string, as_of date, marts map<string, string>, built_at timestamp").parquet(os.path.join(root, "builds"))
    named = builds.select("build", "as_of", "built_at", F.explode("marts").alias("mart", "folder"))
    newest = named.groupBy("mart").agg(F.max_by(F.struct("folder", "as_of", "built_at"), F.struct("built_at", "build")).alias("b"))
    return newest.select("mart", "b.*")


def read_marts(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """The newest builds of some marts, as of one moment: no build published meanwhile mixes with them."""
    folders = {r.mart: r.folder for r in current_marts(spark, root).collect()}
    for name in names:
        if name not in folders:
            raise ValueError(f"no build of mart {name} under {root}")
    return {name: spark.read.parquet(os.path.join(root, folders[name])) for name in names}


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest build of a mart under ``root``."""
    return read_marts(spark, root, [name])[name]


def write_report(df: DataFrame, path: str, labels: dict[str, str] | None = None, sep: str = ";",
                 bom: bool = True, single_file: bool = True) -> str:
    """Write ``df`` as a delimited report under business column labels, header once.

    ``path`` must not exist yet. ``bom`` starts the file with a UTF-8 byte-order mark (spreadsheet tools read
    the accents right). ``single_file`` writes one file, which one task does;
    keep it for per-item reports and turn it off for line-level exports.
    """
    lists = {f.name: F.concat_ws(", ", f.name) for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    flat = df.withColumns(lists) if lists else df
    renamed = flat.withColumnsRenamed(labels) if labels else flat
    if bom:
        first = renamed.columns[0]
        renamed = renamed.withColumnRenamed(first, BOM + first)
    if single_file:
        renamed = renamed.coalesce(1)
    (renamed.write.mode("errorifexists").option("sep", sep).option("header", "true").option("encoding", "UTF-8")
     .option("emptyValue", "").csv(path))
    return path


def write_batches(df: DataFrame, path: str, batch_col: str, line_col: str, order_col: str | None = None,
                  split_col: str | None = None) -> str:
    """One text file per batch (folder ``batch=<n>``), lines in ``line_col``; each batch is one task.

    Lines stand in the order of ``order_col``, by default of the lines themselves.
    ``path`` must not exist yet. Where ``split_col`` is false, all lines of the batch
    lie in one partition already; they are written from there without a shuffle.
    """
    if split_col:
        rows = df.where(~F.col(split_col)).union(df.where(split_col).repartition(batch_col))
    else:
        rows = df.repartition(batch_col)
    (rows.sortWithinPartitions(batch_col, order_col or line_col).select(batch_col, line_col)
     .write.mode("errorifexists").partitionBy(batch_col).text(path))
    return path


def query_marts(spark: SparkSession, root: str, marts: list[str], sql: str, limit: int | None = None) -> DataFrame:
    """Ad-hoc SQL over the newest builds of some marts, capped at ``limit`` rows if one is given."""
    for name, mart in read_marts(spark, root, marts).items():
        mart.createOrReplaceTempView(name)
    result = spark.sql(sql)
    return result.limit(limit) if limit is not None else result

