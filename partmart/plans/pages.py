"""Supplier page jobs: offers, stock, successors and the page offers table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import norm_key
from ..operators import pages as pg
from ..sources.sinks import Build, new_output_dir
from ..sources.tables import Tables
from .duckdb_sql import norm, page_rows


def extract_offers(spark: SparkSession, root: str) -> DataFrame:
    """Price-table values of each stored page, widened per order type."""
    pages = Tables(spark, root).product_pages
    return pg.extract_offers(pages).select("page_id", "order_type", "status", "list_price", "dealer_net", "core_charge")


def extract_stock(spark: SparkSession, root: str) -> DataFrame:
    """Total available quantity from each page's availability table."""
    return pg.extract_stock(Tables(spark, root).product_pages).select("page_id", "stock")


def extract_successors(spark: SparkSession, root: str) -> DataFrame:
    """Successor part numbers from each page's substitutions table, all of them, in order."""
    return pg.extract_successors(Tables(spark, root).product_pages)


def latest_page_offer(spark: SparkSession, root: str) -> DataFrame:
    """Most recent successfully parsed offer per normalised part and order type."""
    pages = Tables(spark, root).product_pages
    ok = pg.extract_offers(pages).where(F.col("status") == "ok").withColumn("part_key", norm_key("part"))
    best = ok.groupBy("part_key", "order_type").agg(
        F.max_by(F.struct("page_id", "list_price", "dealer_net"), F.struct("fetched_at", "page_id")).alias("b"))
    return best.select("part_key", "order_type", "b.page_id", "b.list_price", "b.dealer_net")


def page_extraction_frame(t: Tables) -> DataFrame:
    pages = t.product_pages
    df = pg.extract_stock(pg.extract_offers(pages)).withColumn("successors", pg.successors(F.col("html")))
    ok = F.col("status") == "ok"
    return df.select("page_id", norm_key("part").alias("part_key"), "order_type", "status",
                     F.when(ok, F.col("list_price")).alias("list_price"),
                     F.when(ok, F.col("dealer_net")).alias("dealer_net"),
                     F.when(ok, F.col("stock")).otherwise(F.lit(0).cast("bigint")).alias("stock"),
                     F.when(ok, F.coalesce(F.col("successors"), F.array().cast("array<string>"))).alias("successors"))


def page_extraction(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One offer row per stored page: prices, stock and successors; failed pages flagged.

    Writes the offers table and the list of failed pages; returns the offers.
    """
    folder = out or new_output_dir(spark, "page-extraction")
    with Build(spark, folder) as build:
        offers = build.write({"offers": page_extraction_frame(Tables(spark, root))})["offers"]
        build.write({"failed_pages": offers.where(F.col("status") != "ok").select("page_id", "part_key", "order_type")})
    return offers


EXTRACT_OFFERS_SQL = f"""WITH {page_rows()}
SELECT page_id, order_type, status, list_price, dealer_net, core_charge FROM pgx"""

EXTRACT_STOCK_SQL = f"WITH {page_rows()} SELECT page_id, stock FROM pgx"

EXTRACT_SUCCESSORS_SQL = f"""WITH {page_rows()}
SELECT page_id, position::INT AS position, successor FROM (
  SELECT page_id, unnest(succ) AS successor, unnest(range(1, len(succ) + 1)) AS position FROM pgx)"""

LATEST_PAGE_OFFER_SQL = f"""WITH {page_rows()}
SELECT part_key, order_type, page_id, list_price, dealer_net FROM (
  SELECT *, {norm('part')} AS part_key,
         row_number() OVER (PARTITION BY {norm('part')}, order_type ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM pgx WHERE status = 'ok') WHERE rn = 1"""

PAGE_EXTRACTION_SQL = f"""WITH {page_rows()}
SELECT page_id, {norm('part')} AS part_key, order_type, status,
       CASE WHEN status = 'ok' THEN list_price END AS list_price, CASE WHEN status = 'ok' THEN dealer_net END AS dealer_net,
       CASE WHEN status = 'ok' THEN stock ELSE 0 END AS stock,
       CASE WHEN status = 'ok' THEN coalesce(succ, []) END AS successors FROM pgx"""
