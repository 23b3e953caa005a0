"""Training-corpus pipeline: from raw documents to token ids, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partmart.llm import byte_pairs, decontamination, line_dedup, quality_classifier, simhash
from partmart.llm.labelled import labelled_sample
from partmart.llm.queries import SAMPLE_ROWS
from partmart.session import materialize, work_dir
from partmart.sources.tables import read_table


def renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns beside id and text under names that no stage uses for its own."""
    return docs.toDF(*[c if c in ("doc_id", "text") else f"column{i}" for i, c in enumerate(docs.columns)])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier gives at least even odds; a null text is judged as an empty one."""
    labels = read_table(spark, sf_dir, "labels")
    model = quality_classifier.fit(labelled_sample(read_table(spark, sf_dir, "documents"), labels, "quality", SAMPLE_ROWS))
    return docs.where(quality_classifier.quality_score("text", model) >= 0.5)


def drop_known_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one holds and with ``n_chars``, if there, brought up to date.

    A null text becomes an empty one. Documents without an id keep all their lines.
    """
    own = renamed(docs)
    left = line_dedup.dedup_lines(own).withColumn("text", F.col("lines.kept")).select(own.columns).toDF(*docs.columns)
    if "n_chars" not in docs.columns:
        return left
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def text_key() -> Column:
    """Digest of a document's text, the same for equal texts; a null text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    A document without an id stays only if its group has none with an id. Rows
    that share an id are told apart by their texts; of rows with the same id and
    the same text one stays.
    """
    own = renamed(docs)
    keyed = own.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", text_key().alias("text")))
    groups = simhash.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle=4, max_bits=4)
    rows = groups.groupBy(F.col("doc_id").alias("_key")).agg(
        F.first(F.col("doc_id") != F.col("component_id")).alias("later"), F.count("*").alias("copies"))
    marked = materialize(rows.where("later OR copies > 1"))
    left = keyed.join(marked.select("_key"), "_key", "left_anti")
    copied = marked.where("NOT later").select("_key")
    if not copied.isEmpty():
        left = left.unionByName(keyed.join(copied, "_key", "left_semi").dropDuplicates(["_key"]))
    return left.select(own.columns).toDF(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; each row is judged by its text, whatever its id."""
    own = renamed(docs)
    keyed = own.withColumn("_key", text_key())
    leaks = decontamination.contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    clean = keyed.join(leaks.select(F.col("doc_id").alias("_key")).distinct(), "_key", "left_anti")
    return clean.select(own.columns).toDF(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number.

    Every text is decoded again; ``exact`` says that the ids give back its bytes.
    Null and empty texts have no tokens.
    """
    ranks = byte_pairs.read_ranks(spark)
    ids = docs.select("doc_id", "lang", "source", "text", byte_pairs.encode("text", ranks).alias("ids"))
    return ids.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
                      (byte_pairs.decode("ids", ranks) == F.coalesce("text", F.lit("")).cast("binary")).alias("exact"))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_known_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage reads what the one before it has written."""
    folder = f"{work_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
