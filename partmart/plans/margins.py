"""Margin analytics jobs over stock rows priced at list 09."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.quantiles import quantiles
from ..operators import audit as au
from ..operators import catalog as cat
from ..operators import margins as mg
from ..sources.tables import Tables
from .duckdb_sql import attributes, current_prices, stock_margin_rows, stock_rows


def _priced(t: Tables, list_id: str = "09") -> DataFrame:
    return au.stock_margins(t.warehouse_stock, t.price_history, lists=(list_id,))


def margin_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stock headline figures at list-09 prices."""
    return mg.margin_kpis(_priced(Tables(spark, root)))


def margin_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Number and exact median of list-09 margins per pricing group and turnover class of the items."""
    t = Tables(spark, root)
    groups = cat.pivot_attributes(t.item_criteria).select("item_id", "pricing_group", "turnover")
    rows = _priced(t).where(F.col("margin").isNotNull()).select("item_id", "margin").join(groups, "item_id", "left")
    named = rows.fillna("SIN_DATO", ["pricing_group", "turnover"])
    return quantiles(named, "margin", [0.5], ["pricing_group", "turnover"], ["median_margin"])


def margin_segments(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of list-09 margins of stock rows per warehouse."""
    rows = _priced(Tables(spark, root)).where(F.col("margin").isNotNull())
    agg = rows.groupBy("warehouse").agg(
        F.count("*").alias("n"), F.avg("margin").alias("mean"), F.min("margin").alias("min"),
        F.max("margin").alias("max"), F.count_if(F.col("margin") < 0).alias("negatives"),
        F.sum("on_hand").cast("decimal(18,4)").alias("stock"),
        F.sum(F.col("on_hand") * F.col("unit_cost")).cast("double").alias("value"))
    q = quantiles(rows, "margin", [0.5, 0.25], ["warehouse"], ["median", "q1"]).drop("n")
    out = agg.join(q, agg["warehouse"].eqNullSafe(q["warehouse"]), "left").drop(q["warehouse"])
    return out.select("warehouse", "n", "mean", "median", "q1", "min", "max", "negatives",
                      (F.col("negatives") * 100.0 / F.col("n")).alias("neg_pct"), "stock", "value")


def margin_bands(spark: SparkSession, root: str) -> DataFrame:
    """Rows, items and stock value per margin band and warehouse."""
    rows = _priced(Tables(spark, root)).withColumn("band", mg.margin_band(F.col("margin")))
    return rows.groupBy("warehouse", "band").agg(
        F.count("*").alias("rows"), F.count_distinct("item_id").alias("items"),
        F.sum(F.col("on_hand") * F.col("unit_cost")).cast("double").alias("value"))


def margin_exposure(spark: SparkSession, root: str, n: int = 15, rule: str = "negative",
                    band: tuple[float, float] = (30.0, 50.0)) -> DataFrame:
    """Largest stock value at risk (a top-n report).

    ``negative``: stock value at a negative list margin per pricing group (top 15).
    ``band``: stock value per item whose list margin falls outside ``band``
    (closed below, open above), for stocked rows (pass ``n=20`` for the usual list).
    """
    t = Tables(spark, root)
    if rule == "band":
        m = F.col("margin")
        rows = _priced(t).where(m.isNotNull() & ((m < band[0]) | (m >= band[1])) & (F.col("on_hand") > 0))
        agg = rows.groupBy("item_id").agg(
            F.sum(F.col("on_hand") * F.col("unit_cost")).cast("double").alias("value"), F.count("*").alias("rows"),
            F.min("margin").alias("min_margin"), F.max("margin").alias("max_margin"))
        return agg.orderBy(F.desc_nulls_last("value"), F.asc("item_id")).limit(n)
    groups = cat.pivot_attributes(t.item_criteria).select("item_id", "pricing_group")
    rows = _priced(t).where((F.col("margin") < 0) & (F.col("on_hand") > 0)).join(groups, "item_id", "left")
    agg = rows.groupBy("pricing_group").agg(
        F.sum(F.col("on_hand") * F.col("unit_cost")).cast("double").alias("value"), F.count("*").alias("rows"))
    return agg.orderBy(F.desc_nulls_last("value"), F.asc_nulls_last("pricing_group")).limit(n)


def margin_inconsistency(spark: SparkSession, root: str, min_range: float = 20.0, n: int = 40) -> DataFrame:
    """Items in two or more warehouses whose list margins span over ``min_range`` points (top n)."""
    rows = _priced(Tables(spark, root)).where(F.col("margin").isNotNull())
    agg = rows.groupBy("item_id").agg(F.count("*").alias("warehouses"), F.min("margin").alias("min_margin"),
                                      F.max("margin").alias("max_margin"))
    agg = agg.withColumn("span", F.col("max_margin") - F.col("min_margin"))
    keep = agg.where((F.col("warehouses") >= 2) & (F.col("span") > min_range))
    return keep.orderBy(F.desc("span"), F.asc("item_id")).limit(n)


def cross_tab(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Row-percent table of stock rows: most frequent pricing groups by margin band, zero cells shown."""
    t = Tables(spark, root)
    groups = cat.pivot_attributes(t.item_criteria).select("item_id", "pricing_group")
    rows = (_priced(t).withColumn("band", mg.margin_band(F.col("margin")))
            .join(groups, "item_id", "left").where(F.col("pricing_group").isNotNull()))
    counts = rows.groupBy("pricing_group").agg(F.count("*").alias("_total"))
    top_groups = counts.orderBy(F.desc("_total"), F.asc("pricing_group")).limit(top)
    cells = rows.groupBy("pricing_group", "band").agg(F.count("*").alias("n"))
    grid = top_groups.select("pricing_group", "_total",
                             F.explode(F.array(*[F.lit(b) for b in mg.band_labels()])).alias("band"))
    out = grid.join(cells, ["pricing_group", "band"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    return out.select("pricing_group", "band", "n", (F.col("n") * 100.0 / F.col("_total")).alias("row_pct"))


def sample_rows(spark: SparkSession, root: str, n: int = 12000, seed: int = 42) -> DataFrame:
    """Repeatable sample of at most n stock rows, ordered by an MD5 of key and seed (a sampling operator)."""
    stock = Tables(spark, root).warehouse_stock
    h = F.md5(F.concat_ws("|", F.col("item_id").cast("string"), F.col("warehouse"), F.lit(str(seed))))
    return (stock.withColumn("_h", h).orderBy("_h", "item_id", "site", "warehouse").limit(n)
            .select("item_id", "site", "warehouse", "on_hand", "unit_cost"))


_PRICED = f"{stock_rows()}, {current_prices()}, {stock_margin_rows()}"
_BAND = ("CASE WHEN margin IS NULL THEN 'no data' WHEN margin < 15 THEN '<15' WHEN margin < 30 THEN '15-30' "
         "WHEN margin < 50 THEN '30-50' WHEN margin < 60 THEN '50-60' ELSE '>=60' END")

MARGIN_KPIS_SQL = f"""WITH {_PRICED},
a AS (SELECT count(DISTINCT item_id) AS items, sum(coalesce(on_hand, 0))::DECIMAL(18,4) AS units,
             sum(coalesce(on_hand, 0)::DECIMAL(38,4) * coalesce(unit_cost, 0))::DOUBLE AS value,
             sum(coalesce(on_hand, 0)::DECIMAL(38,4) * coalesce(price, 0))::DOUBLE AS qp
      FROM sm WHERE list_id = '09')
SELECT items, units, value, qp - value AS margin, CASE WHEN qp <> 0 THEN 100 * (1 - value / qp) END AS margin_pct,
       CASE WHEN units <> 0 THEN value / units::DOUBLE END AS mean_cost FROM a"""

MARGIN_SEGMENTS_SQL = f"""WITH {_PRICED}
SELECT warehouse, count(*) AS n, avg(margin) AS mean, quantile_cont(margin, 0.5) AS median,
       quantile_cont(margin, 0.25) AS q1, min(margin) AS min, max(margin) AS max,
       count(*) FILTER (WHERE margin < 0) AS negatives, 100.0 * count(*) FILTER (WHERE margin < 0) / count(*) AS neg_pct,
       sum(on_hand)::DECIMAL(18,4) AS stock, sum(on_hand::DECIMAL(38,4) * unit_cost)::DOUBLE AS value
FROM sm WHERE list_id = '09' AND margin IS NOT NULL GROUP BY warehouse"""

MARGIN_BANDS_SQL = f"""WITH {_PRICED}
SELECT warehouse, band, count(*) AS rows, count(DISTINCT item_id) AS items,
       sum(on_hand::DECIMAL(38,4) * unit_cost)::DOUBLE AS value
FROM (SELECT *, {_BAND} AS band FROM sm WHERE list_id = '09') GROUP BY warehouse, band"""

MARGIN_EXPOSURE_SQL = f"""WITH {_PRICED}, {attributes()}
SELECT pa.pricing_group, sum(on_hand::DECIMAL(38,4) * unit_cost)::DOUBLE AS value, count(*) AS rows
FROM sm LEFT JOIN pa USING (item_id) WHERE list_id = '09' AND margin < 0 AND on_hand > 0
GROUP BY pa.pricing_group ORDER BY value DESC, pricing_group ASC NULLS LAST LIMIT 15"""

MARGIN_INCONSISTENCY_SQL = f"""WITH {_PRICED}
SELECT item_id, count(*) AS warehouses, min(margin) AS min_margin, max(margin) AS max_margin,
       max(margin) - min(margin) AS span
FROM sm WHERE list_id = '09' AND margin IS NOT NULL GROUP BY item_id
HAVING count(*) >= 2 AND max(margin) - min(margin) > 20 ORDER BY span DESC, item_id LIMIT 40"""

CROSS_TAB_SQL = f"""WITH {_PRICED}, {attributes()},
r AS (SELECT pa.pricing_group, {_BAND} AS band FROM sm JOIN pa USING (item_id)
      WHERE list_id = '09' AND pa.pricing_group IS NOT NULL),
tg AS (SELECT pricing_group, count(*) AS total FROM r GROUP BY pricing_group ORDER BY total DESC, pricing_group LIMIT 10)
SELECT tg.pricing_group, b.band, count(r.band) AS n, 100.0 * count(r.band) / tg.total AS row_pct
FROM tg CROSS JOIN (VALUES ('<15'), ('15-30'), ('30-50'), ('50-60'), ('>=60'), ('no data')) b(band)
LEFT JOIN r ON r.pricing_group = tg.pricing_group AND r.band = b.band
GROUP BY tg.pricing_group, b.band, tg.total"""

SAMPLE_ROWS_SQL = f"""WITH {stock_rows()}
SELECT item_id, site, warehouse, on_hand, unit_cost FROM ws
ORDER BY md5(item_id::VARCHAR || '|' || warehouse || '|' || '42'), item_id, site, warehouse LIMIT 12000"""
