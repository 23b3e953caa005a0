"""Dictionary tagging of free-text declarations: brand, equipment class and condition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def _tokens(text) -> F.Column:
    cleaned = F.upper(F.regexp_replace(F.coalesce(text, F.lit("")), "[^\\p{L}\\p{N}\\-]+", " "))
    return F.split(F.trim(cleaned), " ")


def learn_dictionary(labelled: DataFrame, min_rows: int = 5, min_share: float = 0.9) -> DataFrame:
    """Dictionary rows ``kind``, ``term``, ``value`` from declarations with a class, brand and condition.

    Every brand name is a term. A word of the descriptions stands for a class or
    condition if at least ``min_rows`` declarations hold it and ``min_share`` of
    them have that label. 'NA' labels teach nothing.
    """
    known = F.struct(F.lit("class").alias("kind"), F.col("class").alias("value")), F.struct(
        F.lit("condition").alias("kind"), F.col("condition").alias("value"))
    words = (labelled.select(F.explode(F.array_distinct(_tokens(F.col("description")))).alias("term"), F.array(*known).alias("k"))
             .where("term != ''").select("term", F.explode("k").alias("k")).select("term", "k.*"))
    counts = words.groupBy("kind", "term", "value").agg(F.count("*").alias("n"))
    top = counts.groupBy("kind", "term").agg(F.sum("n").alias("total"), F.max("n").alias("most"), F.max_by("value", F.struct("n", "value")).alias("value"))
    learned = top.where((F.col("total") >= min_rows) & (F.col("most") >= min_share * F.col("total")) & (F.col("value") != "NA"))
    brands = labelled.where("brand != 'NA'").select(F.lit("brand").alias("kind"), F.upper(F.trim("brand")).alias("term")).distinct()
    return learned.select("kind", "term", "value").unionByName(brands.select("kind", "term", F.col("term").alias("value")))


def add_words(learned: DataFrame, words: DataFrame) -> DataFrame:
    """Learned dictionary rows together with given ones; a given term replaces what was learned for it."""
    given = words.select("kind", F.upper(F.trim("term")).alias("term"), "value")
    return given.unionByName(learned.join(given, ["kind", "term"], "left_anti"))


def first_terms(declarations: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``class``, ``brand`` and ``condition`` by dictionary (``kind``, ``term``, ``value``) of each declaration with a term.

    Terms are runs of words of any length. The brand is the first one found in
    the description, else in the supplier, else in the importer. The class is
    that of the first class term in the description. The condition is USADO when
    any condition term says so, else that of the first. What no term tells is NULL.
    """
    terms = (dictionary.select("kind", F.upper(F.trim("term")).alias("term"), "value")
             .where(F.col("term").isNotNull() & (F.col("term") != "")).distinct())
    terms = terms.withColumn("words", F.split("term", " ")).withColumn("word", F.get("words", F.lit(0)))
    sources = F.array(*[F.struct(F.lit(i).alias("src"), _tokens(F.col(c)).alias("toks"))
                        for i, c in enumerate(("description", "supplier", "importer"))])
    texts = declarations.select("row_id", F.explode(sources).alias("s")).select("row_id", "s.*")
    # a term is looked up by its first word; only where that stands are its other words compared
    begun = texts.select("row_id", "src", F.posexplode("toks").alias("pos", "word")).join(terms, "word")
    hits = (begun.where((F.col("kind") == "brand") | (F.col("src") == 0)).join(texts, ["row_id", "src"])
            .where(F.slice("toks", F.col("pos") + 1, F.size("words")) == F.col("words")))

    def first(kind: str):
        # of terms that begin at the same word the longest counts
        order = F.struct("src", "pos", -F.length("term"))
        return F.min_by(F.when(F.col("kind") == kind, F.col("value")), F.when(F.col("kind") == kind, order))

    used = F.bool_or((F.col("kind") == "condition") & (F.col("value") == "USADO"))
    return hits.groupBy("row_id").agg(first("class").alias("class"), first("brand").alias("brand"),
                                      F.when(used, "USADO").otherwise(first("condition")).alias("condition"))


def tag_descriptions(declarations: DataFrame, dictionary: DataFrame, as_of: dt.date) -> DataFrame:
    """Brand, class and condition of each declaration from a dictionary (``kind``, ``term``, ``value``).

    Brand and class are those of ``first_terms``. The condition is USADO when a
    condition term says so or a build year other than ``as_of``'s year appears,
    else NUEVO.
    """
    found = first_terms(declarations, dictionary)
    years = F.regexp_extract_all(F.coalesce("description", F.lit("")), F.lit("\\b(19[5-9][0-9]|20[0-9][0-9])\\b"), 1)
    used = F.coalesce(F.col("condition") == "USADO", F.lit(False)) | F.exists(years, lambda y: y != str(as_of.year))
    return declarations.select("row_id", "description").join(found, "row_id", "left").select(
        "row_id", F.coalesce("class", F.lit("NA")).alias("class"), F.coalesce("brand", F.lit("NA")).alias("brand"),
        F.when(used, "USADO").otherwise("NUEVO").alias("condition"))

