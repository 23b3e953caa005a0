"""Jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` under a root folder.

Each job applies one operator to its whole table. Texts, token ids and kept
passages are returned as SHA-256 digests, so results stay small and comparable.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partmart.llm import (byte_pairs, decontamination, lexical_search, line_dedup, merkle, quality_classifier,
                          quality_rules, sharding, simhash, substring_dedup, token_counts, toxicity, warc)
from partmart.llm.labelled import labelled_sample, remainder
from partmart.session import work_dir
from partmart.sources.tables import read_table

#: Labelled documents that a classifier is fitted on at most.
SAMPLE_ROWS = 4000


def digest(text: str) -> Column:
    return F.sha2(F.col(text).cast("binary"), 256)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Basic statistics of every document and whether the rule cascade keeps it."""
    docs = read_table(spark, root, "documents")
    order = quality_rules.rule_order(docs.limit(500))
    return docs.select("doc_id", quality_rules.judged("text", order).alias("r")).select("doc_id", "r.*")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = byte_pairs.read_ranks(spark)
    ids = read_table(spark, root, "documents").select("doc_id", byte_pairs.encode("text", ranks).alias("ids"))
    return ids.withColumn("text", byte_pairs.decode("ids", ranks)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        digest("ids").alias("ids_sha256"), digest("text").alias("decoded_sha256"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document and how many of them lie in passages of 20 words that stand earlier."""
    return (substring_dedup.dedup_passages(read_table(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", digest("kept").alias("kept_sha256")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents lends no labels to the model."""
    docs, fold = read_table(spark, root, "documents"), remainder("doc_id", 4)
    labels = read_table(spark, root, "labels").where(fold != 2)
    model = toxicity.fit(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS))
    return (docs.select("doc_id", (fold == 2).alias("held_out"), toxicity.toxicity_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest document it is a near duplicate of, by any chain."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4)


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    vocabulary = token_counts.read_vocabulary(spark)
    return read_table(spark, root, "documents").select("doc_id", token_counts.token_count("text", vocabulary).alias("n_tokens"))


def shared_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every document and how many of them an earlier document holds."""
    return (line_dedup.dedup_lines(read_table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept").cast("binary"), 256).alias("kept_sha256")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and the share of its words they cover."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back, with repeated payloads stored once."""
    warc.register_warc(spark)
    folder = warc.qualified(spark, f"{work_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}")
    warc.as_records(read_table(spark, root, "pages")).write.format("warc").mode("append").save(folder)
    page = lambda urn: F.regexp_extract(urn, r"(-?\d+)$", 1).cast("bigint")
    response = F.col("record_type") == "response"
    return spark.read.format("warc").load(folder).select(
        page("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(response, warc.base32_sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.when(~response, page("refers_to")).alias("refers_to"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the documents lends no labels to the model."""
    docs, fold = read_table(spark, root, "documents"), remainder("doc_id", 3)
    labels = read_table(spark, root, "labels").where(fold != 1)
    model = quality_classifier.fit(labelled_sample(docs, labels, "quality", SAMPLE_ROWS))
    return (docs.select("doc_id", (fold == 1).alias("held_out"), quality_classifier.quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its terms."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes; copies of a text share a shard."""
    return sharding.packed(read_table(spark, root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, checked on a copy in which a third of the texts lost their capitals."""
    leaf = lambda text: merkle.row_hash("doc_id", "source", "lang", "n_chars", text)
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    rows = read_table(spark, root, "documents").select("doc_id", "lang", leaf("text").alias("leaf"), F.when(changed, leaf(small)).alias("changed"))
    return merkle.manifest(rows, "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", merkle.witness_hash("witness").alias("proof_sha256"),
        merkle.folded(F.coalesce("changed", "leaf"), "witness").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
