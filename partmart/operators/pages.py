"""Extraction of offers, stock and successors from stored supplier pages, JVM-side with regexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_count_digits, parse_count_us, parse_latin, parse_us

# Labels of the price table rows and the output column each one feeds.
PRICE_LABELS = {"List price": "list_price", "Dealer net": "dealer_net", "Core charge": "core_charge"}


def table_body(html: Column, css_class: str) -> Column:
    """Inner HTML of the first <table> with the given class, or NULL when absent."""
    pattern = "(?is)<table[^>]*class=[\"']" + css_class + "[\"'][^>]*>(.*?)</table>"
    body = F.regexp_extract(html, pattern, 1)
    has = html.rlike("(?is)<table[^>]*class=[\"']" + css_class + "[\"']")
    return F.when(has, body)


def strip_tags(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(c, "<[^>]*>", ""), "&nbsp;", " "))


def data_rows(table: Column) -> Column:
    """Array of cell-text arrays for rows that have <td> cells (header <th> rows skipped)."""
    rows = F.regexp_extract_all(table, F.lit("(?is)<tr[^>]*>(.*?)</tr>"), 1)
    cells = F.transform(rows, lambda r: F.transform(
        F.regexp_extract_all(r, F.lit("(?is)<td[^>]*>(.*?)</td>"), 1), lambda x: strip_tags(x)))
    return F.filter(cells, lambda c: F.size(c) > 0)


def price_number(text: Column, locale: Column) -> Column:
    """Locale-aware number: US takes the first number and drops commas; BR is Latin format."""
    return F.when(F.upper(F.trim(locale)) == "BR", parse_latin(text)).otherwise(parse_us(text))


def count_number(text: Column, locale: Column) -> Column:
    return F.when(F.upper(F.trim(locale)) == "BR", parse_count_digits(text)).otherwise(parse_count_us(text))


def extract_offers(pages: DataFrame) -> DataFrame:
    """Label/value pairs of each page's price table, widened to one row per page."""
    table = table_body(F.col("html"), "price")
    rows = data_rows(table)
    pairs = F.filter(F.transform(rows, lambda c: F.struct(F.trim(F.get(c, 0)).alias("k"), F.trim(F.get(c, 1)).alias("v"))),
                     lambda p: p["v"].isNotNull() & (p["v"] != "") & (p["v"] != "-"))
    df = pages.withColumn("_pairs", pairs).withColumn("status", F.when(table.isNull(), "error").otherwise("ok"))
    for label, name in PRICE_LABELS.items():
        value = F.try_element_at(F.filter("_pairs", lambda p: p["k"] == label), F.lit(1))["v"]
        df = df.withColumn(name, F.when(F.col("status") == "ok", price_number(value, F.col("locale"))))
    return df.drop("_pairs")


def extract_stock(pages: DataFrame) -> DataFrame:
    """Sum of the availability table's second column; 0 when the table is absent."""
    rows = data_rows(table_body(F.col("html"), "availability"))
    counts = F.transform(rows, lambda c: count_number(F.coalesce(F.get(c, 1), F.lit("")), F.col("locale")))
    total = F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return pages.withColumn("stock", F.coalesce(total, F.lit(0).cast("bigint")))


def successors(html: Column) -> Column:
    """Non-blank third cells of the substitutions table's data rows, in row order."""
    rows = data_rows(table_body(html, "substitutions"))
    third = F.transform(rows, lambda c: F.get(c, 2))
    return F.filter(third, lambda x: x.isNotNull() & (x != ""))


def extract_successors(pages: DataFrame) -> DataFrame:
    """One row per (page, position) successor."""
    return pages.select("page_id", F.posexplode(successors(F.col("html"))).alias("pos", "successor")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "successor")
