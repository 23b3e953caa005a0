"""Bulk labelling of customs declarations: requests, model replies, checkpoints and tagging."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ordering import dense_positions

# Allowed values of the labels; anything else becomes NA.
CLASSES = ("MEWPS", "FORKLIFT", "TELEHANDLER")
CONDITIONS = ("NUEVO", "USADO")
NA = "NA"
# Field length caps of a request, in characters, and of the joined text.
FIELD_CAPS = {"description": 8000, "supplier": 2000, "importer": 1500}
TEXT_CAP = 12000
BATCH_ROWS = 300
SYSTEM_PROMPT = ("Classify the declared goods as MEWPS, FORKLIFT, TELEHANDLER or NA; give the equipment brand "
                 "(NA if none) and the condition NUEVO, USADO or NA. Answer with JSON keys class, brand, condition.")

REPLY_SCHEMA = T.StructType([
    T.StructField("custom_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("response", T.StructType([
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StructType([
            T.StructField("choices", T.ArrayType(T.StructType([
                T.StructField("message", T.StructType([T.StructField("content", T.StringType())]))])))]))]))])
CONTENT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("class", "brand", "condition")])


def build_requests(declarations: DataFrame, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """One JSON request line per declaration with a description, numbered into batches by row id.

    ``split`` marks the few batches that do not lie whole in one partition.
    """
    rows = declarations.where(F.col("description").isNotNull())
    parts = {k: F.substring(F.trim(F.coalesce(F.col(k), F.lit(""))), 1, cap) for k, cap in FIELD_CAPS.items()}
    text = F.substring(F.concat_ws("\n", parts["description"], parts["supplier"], parts["importer"]), 1, TEXT_CAP)
    df = rows.select("row_id", F.concat(F.lit("row-"), F.col("row_id").cast("string")).alias("custom_id"),
                     text.alias("_text"))
    df = dense_positions(df, ["row_id"], "_rank", span="_span")
    batch = F.floor(F.col("_rank") / batch_rows).cast("bigint")
    split = (batch * batch_rows < F.col("_span.first")) | ((batch + 1) * batch_rows - 1 > F.col("_span.last"))
    body = F.to_json(F.struct(
        "custom_id", F.lit("POST").alias("method"), F.lit("/v1/chat/completions").alias("url"),
        F.struct(F.array(F.struct(F.lit("system").alias("role"), F.lit(SYSTEM_PROMPT).alias("content")),
                         F.struct(F.lit("user").alias("role"), F.col("_text").alias("content"))).alias("messages"))
        .alias("body")))
    return df.select("row_id", "custom_id", batch.alias("batch"), F.length("_text").cast("int").alias("text_len"),
                     body.alias("body"), split.alias("split"))


def _enum(c, allowed) -> F.Column:
    v = F.upper(F.trim(c))
    return F.when(v.isin(list(allowed)), v).otherwise(F.lit(NA))


def is_json_object(text) -> F.Column:
    """Whether a text is exactly one JSON object, apart from white space around it.

    The parser stops after the first whole value. Text behind the object cannot
    continue both a list and an outer object, so it breaks one of the two.
    """
    text = F.col(text) if isinstance(text, str) else text
    item, field = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"_":'), text, F.lit("}"))
    return F.coalesce(text.rlike("^\\s*\\{") & F.try_parse_json(item).isNotNull() & F.try_parse_json(field).isNotNull(), F.lit(False))


CAUSES = ("bad_json", "foreign_id", "error_status")


def quarantined_lines(lines: DataFrame, declarations: DataFrame, line_col: str = "line") -> DataFrame:
    """Reply lines that a run cannot use, with their first ``cause`` and the ``row_id`` they name.

    ``bad_json``: not exactly one JSON object. ``foreign_id``: the id is not
    'row-' and the number of a declaration, without leading zeros.
    ``error_status``: an error is given, or the status is not 200. Missing and
    blank lines are no replies; the labels inside a reply are not judged.
    """
    p = F.from_json(F.col(line_col), REPLY_SCHEMA)
    named = (lines.where(F.col(line_col).rlike("\\S"))
             .withColumns({"_whole": is_json_object(line_col), "_p": p})
             .withColumn("row_id", F.regexp_extract("_p.custom_id", "^row-(0|[1-9][0-9]*)$", 1).try_cast("bigint")))
    known = declarations.select("row_id").distinct().withColumn("_known", F.lit(True))
    cause = (F.when(~F.col("_whole"), "bad_json").when(F.col("_known").isNull(), "foreign_id")
             .when(F.col("_p.error").isNotNull() | ~F.coalesce(F.col("_p.response.status_code") == 200, F.lit(False)), "error_status"))
    return (named.join(known, "row_id", "left").withColumn("cause", cause).where("cause IS NOT NULL")
            .select(*lines.columns, "row_id", "cause"))


def parse_replies(lines: DataFrame, line_col: str = "reply", row_col: str | None = "row_id") -> DataFrame:
    """Parse raw reply lines; keep whole JSON objects whose id is 'row-<digits>' (and equals their row when given).

    Returns row_id, class, brand, condition, status_code, valid and a ``kept`` flag;
    ``kept`` false marks malformed lines and foreign ids, to be counted or quarantined.
    """
    p = F.from_json(F.col(line_col), REPLY_SCHEMA)
    df = lines.withColumn("_p", p)
    cid = F.col("_p.custom_id")
    rid = F.regexp_extract(cid, "^row-([0-9]+)$", 1).try_cast("bigint")
    kept = is_json_object(line_col) & F.coalesce(cid == F.concat(F.lit("row-"), F.col(row_col) if row_col else rid), F.lit(False))
    status = F.col("_p.response.status_code")
    content = F.try_element_at(F.col("_p.response.body.choices"), F.lit(1))["message"]["content"]
    stripped = F.regexp_replace(F.trim(content), "^```[A-Za-z]*\\s*|\\s*```$", "")
    parsed = F.from_json(stripped, CONTENT_SCHEMA)
    good = F.col("_p.error").isNull() & (status == 200)
    ok = F.coalesce(good & is_json_object(stripped), F.lit(False))
    brand = F.upper(F.trim(parsed["brand"]))
    return df.select(
        *[c for c in lines.columns if c != line_col], rid.alias("reply_row_id"),
        F.when(ok, _enum(parsed["class"], CLASSES)).otherwise(F.lit(NA)).alias("class"),
        F.when(ok & brand.isNotNull() & (brand != ""), brand).otherwise(F.lit(NA)).alias("brand"),
        F.when(ok, _enum(parsed["condition"], CONDITIONS)).otherwise(F.lit(NA)).alias("condition"),
        status.alias("status_code"), ok.alias("valid"), kept.alias("kept"))


def merge_labels(declarations: DataFrame, checkpoint: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` labels over ``checkpoint`` by row id (new wins), then join back onto declarations."""
    cols = ["row_id", "class", "brand", "condition"]
    both = (checkpoint.select(*cols, F.lit(0).alias("_v")).unionByName(new.select(*cols, F.lit(1).alias("_v"))))
    latest = both.groupBy("row_id").agg(F.max_by(F.struct("class", "brand", "condition"), F.col("_v")).alias("l"))
    out = declarations.select("row_id").join(latest, "row_id", "left")
    return out.select("row_id", *[F.coalesce(F.col(f"l.{c}"), F.lit(NA)).alias(c) for c in ("class", "brand", "condition")])


def pending_rows(declarations: DataFrame, saved: DataFrame) -> DataFrame:
    """Declarations that have no saved label yet (set difference by row id)."""
    return declarations.join(saved.select("row_id"), "row_id", "left_anti")


def saved_labels(declarations: DataFrame, saved: DataFrame, order_col: str = "saved_round") -> DataFrame:
    """Each declaration's label from the saved rows, the newest save winning; NA and unlabelled without one."""
    latest = saved.groupBy("row_id").agg(
        F.max_by(F.struct("class", "brand", "condition"), F.col(order_col)).alias("l"))
    out = declarations.select("row_id").join(latest, "row_id", "left")
    return out.select("row_id", *[F.coalesce(F.col(f"l.{c}"), F.lit(NA)).alias(c) for c in ("class", "brand", "condition")],
                      F.col("l").isNotNull().alias("labelled"))


def label_rows(declarations: DataFrame, model_fn: Callable[[pd.DataFrame], pd.DataFrame],
               features: tuple[str, ...] = ()) -> DataFrame:
    """Apply a caller-supplied model to every row in Arrow batches; a row on which it fails gets NA labels.

    ``model_fn`` takes a pandas frame with row_id, description, supplier, importer and
    the columns named in ``features``, and returns one with row_id, class, brand, condition.
    """
    inputs = ["row_id", "description", "supplier", "importer", *features]
    schema = "row_id bigint, class string, brand string, condition string, error string"

    def attempt(pdf):
        try:
            out = model_fn(pdf[inputs].copy())
            return pdf[["row_id"]].merge(out, on="row_id", how="left").assign(error=None), False
        except Exception as exc:  # the model is caller code: any failure falls back to defaults
            return pdf[["row_id"]].assign(**{"class": None, "brand": None, "condition": None},
                                          error=f"{type(exc).__name__}: {exc}"[:500]), True

    def run(batches):
        for pdf in batches:
            out, error = attempt(pdf)
            if error and len(pdf) > 1:  # row by row, so that only the rows that fail lose their labels
                out = pd.concat([attempt(pdf.iloc[[k]])[0] for k in range(len(pdf))])
            for c in ("class", "brand", "condition"):
                out[c] = out[c].where(out[c].notna(), NA)
            yield out[["row_id", "class", "brand", "condition", "error"]]

    return declarations.select(*inputs).mapInPandas(run, schema)
