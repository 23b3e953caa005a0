"""Declaration labelling jobs: requests, replies, checkpoints, tagging and the resumable run."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ..operators import labelling as lb
from ..operators import tagging as tg
from ..params import AS_OF, GOODS_WORDS
from ..sources.sinks import new_output_dir, write_batches
from ..sources.tables import Tables
from .duckdb_sql import reply_rows

LOG = logging.getLogger(__name__)


def replies(t: Tables) -> DataFrame:
    """Parsed model replies stored with the declarations (NULL reply: none came back)."""
    rows = t.customs_declarations.where(F.col("reply").isNotNull()).select("row_id", "reply")
    return lb.parse_replies(rows)


def load_replies(spark: SparkSession, root: str) -> DataFrame:
    """Reply lines parsed into class, brand and condition, held to their enums; bad lines dropped.

    The number of dropped lines (malformed, or an id that is not one of the
    declarations) is logged.
    """
    parsed = replies(Tables(spark, root))
    LOG.info("dropped %d reply lines", parsed.where(~F.col("kept")).count())
    return parsed.where("kept").select("row_id", "class", "brand", "condition", "status_code")


def dropped_reply_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Number of stored reply lines that a labelling run quarantines, per cause.

    The lines themselves are written to ``out`` with their row id and cause.
    """
    t = Tables(spark, root)
    folder = out or new_output_dir(spark, "quarantined-replies")
    bad = lb.quarantined_lines(t.reply_lines, t.customs_declarations)
    bad.write.mode("errorifexists").parquet(folder)
    counts = spark.read.schema(bad.schema).parquet(folder).groupBy("cause").agg(F.count("*").alias("lines"))
    causes = spark.createDataFrame([(cause,) for cause in lb.CAUSES], "cause string")
    return causes.join(counts, "cause", "left").select("cause", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def labelled_declarations(t: Tables) -> DataFrame:
    """Every declaration with the label of its valid stored reply, NA and unlabelled without one."""
    valid = replies(t).where(F.col("kept") & F.col("valid")).select("row_id", *LABEL_COLUMNS, F.lit(0).alias("saved_round"))
    return lb.saved_labels(t.customs_declarations, valid)


def brand_market_share(spark: SparkSession, root: str) -> DataFrame:
    """Market share of each equipment brand within its class, with its used share and number of importers."""
    t = Tables(spark, root)
    names = t.customs_declarations.select("row_id", F.upper(F.trim("importer")).alias("importer"))
    rows = labelled_declarations(t).where("labelled").join(names, "row_id")
    used, new = F.count_if(F.col("condition") == "USADO"), F.count_if(F.col("condition") == "NUEVO")
    brands = rows.groupBy("class", "brand").agg(
        F.count("*").alias("declarations"), F.when(used + new > 0, used * 100.0 / (used + new)).alias("used_pct"),
        F.count_distinct("importer").alias("importers"))
    of_class = Window.partitionBy("class")
    return brands.select("class", "brand", "declarations", (F.col("declarations") * 100.0 / F.sum("declarations").over(of_class)).alias("share_pct"),
                         "used_pct", "importers", F.row_number().over(of_class.orderBy(F.desc("declarations"), "brand")).alias("position"))


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Declarations that still lack a valid saved label."""
    t = Tables(spark, root)
    done = replies(t).where(F.col("kept") & F.col("valid")).select("row_id")
    return t.customs_declarations.select("row_id").join(done, "row_id", "left_anti")


def build_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One JSON request line per declaration with a description, in batches of 300, one JSONL file per batch."""
    requests = lb.build_requests(Tables(spark, root).customs_declarations)
    write_batches(requests, out or new_output_dir(spark, "label-requests"), "batch", "body", "row_id", "split")
    return requests.select("custom_id", "batch", "text_len", "body")


LABEL_COLUMNS = ("class", "brand", "condition")


def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """Saved labels (row_id, class, brand, condition, saved_round); empty when nothing was saved yet."""
    schema = "row_id BIGINT, class STRING, brand STRING, condition STRING, saved_round BIGINT"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # the limit tells the optimizer that there are no rows, so joins with them are left out
        return spark.createDataFrame([], schema).limit(0)


def save_labels(labels: DataFrame, checkpoint: str) -> None:
    """Append labels to the checkpoint; each finished task's rows count at once, also if the job then stops."""
    labels.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(checkpoint)


def declaration_labelling(spark: SparkSession, root: str, out: str | None = None,
                          batches_per_task: int = 100) -> DataFrame:
    """Label every declaration from the model replies, resumable from a saved checkpoint.

    A run writes the request batches (300 rows each) of the rows that have no
    saved label and copies malformed reply lines to a quarantine folder (both in
    a folder of their own per run). One job then parses the replies and appends
    the labels to the checkpoint. Each of its tasks takes about
    ``batches_per_task`` batches and saves them when it ends, so a stop loses
    only the tasks under way. A run that stops and is started again with the same
    ``out`` skips the rows already saved; the final labels upsert by row id,
    newest save wins.
    """
    t = Tables(spark, root)
    folder = out or new_output_dir(spark, "declaration-labelling")
    checkpoint = os.path.join(folder, "checkpoint")
    parsed = replies(t)
    run = uuid.uuid4().hex
    bad = parsed.where(~F.col("kept")).select("row_id")
    bad.join(t.customs_declarations.select("row_id", "reply"), "row_id").write.mode("errorifexists").parquet(
        os.path.join(folder, "quarantine", run))
    valid = parsed.where(F.col("kept") & F.col("valid")).select("row_id", *LABEL_COLUMNS)
    saved = read_checkpoint(spark, checkpoint)
    last_round, = saved.agg(F.max("saved_round")).first()
    pending = lb.pending_rows(t.customs_declarations, saved)
    write_batches(lb.build_requests(pending), os.path.join(folder, "requests", run), "batch", "body", "row_id", "split")
    tasks = 1 + pending.count() // (lb.BATCH_ROWS * batches_per_task)
    labels = pending.select("row_id").join(valid, "row_id").repartition(tasks, "row_id")
    save_labels(labels.select("row_id", *LABEL_COLUMNS, F.lit((last_round or 0) + 1).cast("bigint").alias("saved_round")), checkpoint)
    return lb.saved_labels(t.customs_declarations, read_checkpoint(spark, checkpoint))


def goods_words(spark: SparkSession) -> DataFrame:
    """Dictionary rows ``kind``, ``term``, ``value`` of the usual class and used-goods words."""
    rows = [(kind, term, value) for (kind, value), terms in GOODS_WORDS.items() for term in terms]
    return spark.createDataFrame(rows, "kind string, term string, value string")


def tagging_dictionary(t: Tables, words: DataFrame | None = None) -> DataFrame:
    """``words`` (by default the usual ones) and what the declarations with a valid model reply teach."""
    valid = replies(t).where(F.col("kept") & F.col("valid")).select("row_id", *LABEL_COLUMNS)
    learned = tg.learn_dictionary(t.customs_declarations.select("row_id", "description").join(valid, "row_id"))
    return tg.add_words(learned, goods_words(t.spark) if words is None else words)


def tag_descriptions(spark: SparkSession, root: str, words: DataFrame | None = None) -> DataFrame:
    """Dictionary tagging of declarations: brand, class and condition from the text.

    ``words`` is a table of class and used-goods words (``kind``, ``term``,
    ``value``) that joins the learned terms.
    """
    t = Tables(spark, root)
    return tg.tag_descriptions(t.customs_declarations, tagging_dictionary(t, words), AS_OF)


def term_model(pdf):
    """A small labelling model over pandas batches: the labels that the dictionary terms of each row stand for."""
    return pdf[["row_id", *LABEL_COLUMNS]]


def label_rows(spark: SparkSession, root: str, words: DataFrame | None = None) -> DataFrame:
    """Apply a labelling model to every declaration: here one that goes by the terms of the tagging dictionary.

    The terms are looked up by a join, so a dictionary of any size counts in full.
    """
    t = Tables(spark, root)
    found = tg.first_terms(t.customs_declarations, tagging_dictionary(t, words))
    return lb.label_rows(t.customs_declarations.join(found, "row_id", "left"), term_model, LABEL_COLUMNS)


LOAD_REPLIES_SQL = f"WITH {reply_rows()} SELECT row_id, class, brand, condition, status_code FROM rp"

PENDING_ROWS_SQL = f"""WITH {reply_rows()}
SELECT row_id FROM customs_declarations WHERE row_id NOT IN (SELECT row_id FROM rp WHERE ok)"""

DECLARATION_LABELLING_SQL = f"""WITH {reply_rows()}
SELECT d.row_id, coalesce(rp.class, 'NA') AS class, coalesce(rp.brand, 'NA') AS brand,
       coalesce(rp.condition, 'NA') AS condition, rp.row_id IS NOT NULL AS labelled
FROM customs_declarations d LEFT JOIN (SELECT * FROM rp WHERE ok) rp USING (row_id)"""


DROPPED_REPLY_LINES_SQL = """WITH l AS (SELECT line, json_valid(line) AND left(regexp_replace(line, '^\\s+', ''), 1) = '{' AS whole
                    FROM reply_lines WHERE regexp_matches(line, '\\S')),
p AS (SELECT whole, CASE WHEN whole THEN line END AS j FROM l),
c AS (SELECT CASE WHEN NOT whole THEN 'bad_json'
                  WHEN coalesce(j->>'$.custom_id' NOT IN (SELECT 'row-' || row_id FROM customs_declarations), true) THEN 'foreign_id'
                  WHEN (j->>'$.error') IS NOT NULL OR coalesce(j->>'$.response.status_code' <> '200', true) THEN 'error_status' END AS cause FROM p)
SELECT k.cause, count(c.cause) AS lines FROM (VALUES ('bad_json'), ('foreign_id'), ('error_status')) k(cause) LEFT JOIN c USING (cause) GROUP BY k.cause"""

BRAND_MARKET_SHARE_SQL = f"""WITH {reply_rows()},
g AS (SELECT class, brand, count(*) AS declarations, count(*) FILTER (WHERE condition = 'USADO') AS used,
             count(*) FILTER (WHERE condition <> 'NA') AS known, count(DISTINCT upper(trim(importer))) AS importers
      FROM (SELECT * FROM rp WHERE ok) JOIN customs_declarations USING (row_id) GROUP BY class, brand)
SELECT class, brand, declarations, 100 * declarations / sum(declarations) OVER (PARTITION BY class) AS share_pct,
       CASE WHEN known > 0 THEN 100 * used / known END AS used_pct, importers,
       row_number() OVER (PARTITION BY class ORDER BY declarations DESC, brand)::INT AS position FROM g"""
