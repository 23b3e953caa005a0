"""Purchasing reports: suppliers side by side, age of the stock, and numbers the supplier has replaced."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import norm_key
from ..functions.numbers import ratio
from ..operators import pages as pg
from ..operators.audit import landed_local
from ..operators.graph import chain_ends
from ..operators.lots import remaining_lots
from ..params import AS_OF, AUDIT_FACTORS
from ..session import materialize
from ..sources.tables import Tables
from .duckdb_sql import landed_local as landed_sql


def supplier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """How much is bought from each supplier, what only it delivers, and whether it charges more than others.

    The premium compares the supplier's value of an item and year with the same
    units at the mean price of all others who delivered it that year.
    """
    value = F.col("quantity") * F.coalesce("unit_usd", F.lit(0))
    priced = (F.col("quantity") > 0) & (F.col("unit_usd") > 0)
    closed = Tables(spark, root).import_lines.where("status = 4").withColumn("supplier", F.trim("supplier"))
    bought = materialize(closed.groupBy("item_id", F.year("import_date").alias("year"), "supplier").agg(
        F.sum(value).alias("value"), F.sum(F.when(priced, value)).alias("paid"), F.sum(F.when(priced, F.col("quantity"))).alias("units")))
    offers = Window.partitionBy("item_id", "year")
    others_paid, others_units = (F.sum(c).over(offers) - F.col(c) for c in ("paid", "units"))
    alike = (bought.where("units > 0").withColumns({"_paid": others_paid, "_units": others_units}).where("_units > 0")
             .groupBy("supplier").agg(F.sum("paid").cast("double").alias("paid"), F.sum(F.col("units").cast("double") * ratio("_paid", "_units")).alias("usual")))
    items = bought.select("item_id", "supplier").distinct().withColumn("_n", F.count("*").over(Window.partitionBy("item_id")))
    range_ = items.groupBy("supplier").agg(F.count("*").alias("items"), F.count_if(F.col("_n") == 1).alias("sole_items"))
    totals = bought.groupBy("supplier").agg(F.sum("value").cast("double").alias("value_usd"))
    everything = F.broadcast(bought.agg(F.sum("value").cast("double").alias("_all")).withColumn("_one", F.lit(1)))
    return (totals.withColumn("_one", F.lit(1)).join(everything, "_one").join(range_, "supplier").join(alike, "supplier", "left")
            .select("supplier", "value_usd", ratio(F.col("value_usd") * 100, "_all").alias("share_pct"), "items", "sole_items",
                    ratio((F.col("paid") - F.col("usual")) * 100, "usual").alias("premium_pct")))


def stock_lot_ageing(spark: SparkSession, root: str, as_of: dt.date = AS_OF, factors: dict = AUDIT_FACTORS) -> DataFrame:
    """Which imports the stock on hand came from: its age and landed value per item, beside its book value."""
    t = Tables(spark, root)
    stock = t.warehouse_stock.where("on_hand > 0").groupBy("item_id").agg(
        F.sum("on_hand").cast("decimal(18,4)").alias("on_hand"), F.sum(F.col("on_hand") * F.coalesce("unit_cost", F.lit(0))).cast("double").alias("book_value"))
    imports = t.import_lines.where((F.col("status") == 4) & (F.col("import_date") <= F.lit(as_of))).select(
        "item_id", F.col("import_date").alias("lot_date"), F.col("line_id").alias("lot_id"), "quantity",
        landed_local(F.col("unit_usd"), F.col("fx"), F.col("country"), factors).alias("landed"))
    days, costed = F.datediff(F.lit(as_of), "lot_date"), F.when(F.col("landed") > 0, F.col("left"))
    lots = remaining_lots(stock, imports).groupBy("item_id").agg(
        F.sum("left").alias("matched"), F.min("lot_date").alias("oldest_date"), ratio(F.sum(F.col("left") * days), F.sum("left")).alias("mean_age_days"),
        F.sum(costed).alias("costed"), F.sum(costed * F.col("landed")).cast("double").alias("lot_value"))
    units = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(18,4)").alias(c)
    return stock.join(lots, "item_id", "left").select(
        "item_id", "on_hand", "book_value", units("matched"), "oldest_date", "mean_age_days", units("costed"), F.coalesce("lot_value", F.lit(0.0)).alias("lot_value"))


def replaced_part_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items the supplier has replaced, with the number to order today and the stock under the old one.

    A part's successor is the first one on its newest page that names another part.
    """
    t = Tables(spark, root)
    named = (pg.extract_successors(t.product_pages).withColumn("next_key", norm_key("successor")).where("next_key IS NOT NULL")
             .join(t.product_pages.select("page_id", "fetched_at", norm_key("part").alias("part_key")), "page_id").where("next_key != part_key"))
    newest = named.groupBy("part_key").agg(F.max_by("next_key", F.struct("fetched_at", "page_id", -F.col("position"))).alias("next_key"))
    ends = chain_ends(newest, "part_key", "next_key").withColumnRenamed("end", "current_key")
    catalog = t.part_master.select("item_id", norm_key("part").alias("part_key"))
    held = t.warehouse_stock.groupBy("item_id").agg(F.sum("on_hand").alias("on_hand"))
    known = catalog.select(F.col("part_key").alias("current_key"), F.lit(True).alias("in_catalog")).distinct()
    return (catalog.join(ends, "part_key").join(known, "current_key", "left").join(held, "item_id", "left")
            .select("item_id", "part_key", "current_key", F.col("steps").cast("int").alias("steps"),
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), F.coalesce("on_hand", F.lit(0)).cast("decimal(18,4)").alias("on_hand")))


SUPPLIER_COMPARISON_SQL = """WITH l AS (SELECT trim(supplier) AS supplier, item_id, year(import_date) AS y, quantity::DOUBLE AS q, unit_usd::DOUBLE AS u,
                  quantity::DOUBLE * coalesce(unit_usd, 0)::DOUBLE AS v FROM import_lines WHERE status = 4),
g AS (SELECT supplier, item_id, y, sum(v) AS v, sum(q) AS q FROM l WHERE q > 0 AND u > 0 GROUP BY ALL),
o AS (SELECT a.supplier, a.item_id, a.y, any_value(a.v) AS v, any_value(a.q) * sum(b.v) / sum(b.q) AS usual
      FROM g a JOIN g b ON a.item_id = b.item_id AND a.y = b.y AND a.supplier <> b.supplier GROUP BY a.supplier, a.item_id, a.y),
p AS (SELECT supplier, 100 * (sum(v) - sum(usual)) / sum(usual) AS premium_pct FROM o GROUP BY supplier),
s AS (SELECT item_id FROM l GROUP BY item_id HAVING count(DISTINCT supplier) = 1)
SELECT supplier, sum(v) AS value_usd, CASE WHEN (SELECT sum(v) FROM l) <> 0 THEN 100 * sum(v) / (SELECT sum(v) FROM l) END AS share_pct,
       count(DISTINCT item_id) AS items, count(DISTINCT item_id) FILTER (WHERE item_id IN (FROM s)) AS sole_items, any_value(premium_pct) AS premium_pct
FROM l LEFT JOIN p USING (supplier) GROUP BY supplier"""

STOCK_LOT_AGEING_SQL = f"""WITH s AS (SELECT item_id, sum(on_hand) AS held, sum(on_hand::DOUBLE * coalesce(unit_cost, 0)::DOUBLE) AS book
                 FROM warehouse_stock WHERE on_hand > 0 GROUP BY item_id),
l AS (SELECT s.item_id, import_date, {landed_sql('unit_usd', 'fx', 'country')} AS landed, least(quantity, held - coalesce(sum(quantity) OVER (
             PARTITION BY s.item_id ORDER BY import_date DESC, line_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS n
      FROM s JOIN import_lines i ON i.item_id = s.item_id AND status = 4 AND quantity > 0 AND import_date <= DATE '2026-07-01')
SELECT s.item_id, any_value(held) AS on_hand, any_value(book) AS book_value, coalesce(sum(n), 0) AS matched, min(import_date) AS oldest_date,
       sum(n::DOUBLE * (DATE '2026-07-01' - import_date)) / sum(n)::DOUBLE AS mean_age_days, coalesce(sum(n) FILTER (WHERE landed > 0), 0) AS costed,
       coalesce(sum(n::DOUBLE * landed::DOUBLE) FILTER (WHERE landed > 0), 0) AS lot_value
FROM s LEFT JOIN (SELECT * FROM l WHERE n > 0) l USING (item_id) GROUP BY s.item_id"""
