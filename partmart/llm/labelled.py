"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, of: int) -> Column:
    """CRC-32 of the id as text, modulo ``of``: deals documents into fixed folds."""
    return F.crc32(F.col(doc_id).cast("string")) % of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, text_bytes: int = 50_000) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, the same ones on every run.

    The rows with the smallest hash of their id are taken. Labels without a
    value, without a document or with an empty text teach nothing and are left out.
    So are texts of more than ``text_bytes`` bytes: the whole sample goes to the
    driver, and both bounds together limit its size.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.select("doc_id", "text").where(F.octet_length("text").between(1, text_bytes))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label"))
