"""Reports of sales and imports against the prices and costs that held on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import trimmed_or_null
from ..functions.numbers import ratio
from ..functions.quantiles import quantiles
from ..operators import sales as sa
from ..operators.asof import in_force
from ..operators.audit import landed_local
from ..operators.origins import factor_of, origin_of_country
from ..params import AUDIT_FACTORS, PIPELINE_FACTORS
from ..sources.tables import Tables
from .duckdb_sql import factor, region, sales_rows
from .duckdb_sql import landed_local as landed_sql
from .origin_prices import landed_cost_frame
from .sales import SALES_REFRESH_SQL as _SALES_MART_SQL
from .sales import sales_refresh_frame


def _money(amount, scale: int = 6) -> F.Column:
    """Exact sum that is 0 without rows."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(f"decimal(38,{scale})")


def seller_discount_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each seller sold below the list price in force on the invoice date, per quarter.

    A line whose price in force is missing or 0 counts as a line without a price.
    """
    t = Tables(spark, root)
    lines = sa.sales_lines(t.invoice_lines).select(
        "item_id", sa.expected_list(F.col("warehouse")).alias("list_id"), "invoice_date",
        trimmed_or_null("seller").alias("seller"), "signed_qty", "net_sale")
    prices = t.price_history.select("item_id", F.trim("list_id").alias("list_id"), "activated_on", "id", "price")
    priced = in_force(lines, prices, ["item_id", "list_id"], "invoice_date", "activated_on", "id")
    price = F.when(F.col("in_force.price") != 0, F.col("in_force.price"))
    out = priced.groupBy("seller", F.trunc("invoice_date", "quarter").alias("quarter")).agg(
        F.count("*").alias("lines"), F.count(price).alias("priced"),
        _money(F.when(price.isNotNull(), F.col("net_sale"))).alias("net_sale"),
        _money(price * F.col("signed_qty"), 10).cast("double").alias("list_value"))
    return out.withColumn("discount_pct", ratio((F.col("list_value") - F.col("net_sale").cast("double")) * 100, "list_value"))


def replacement_margin_report(spark: SparkSession, root: str, factors: dict = AUDIT_FACTORS) -> DataFrame:
    """Booked profit against profit at the replacement cost of the invoice day, per business unit and month.

    The replacement cost is the landed cost of the item's last import up to that day.
    """
    t = Tables(spark, root)
    lines = sa.sales_lines(t.invoice_lines).select("item_id", "invoice_date", "business_unit", "nature", "quantity", "signed_qty", "net_sale", "profit")
    imports = t.import_lines.where((F.col("status") == 4) & (F.col("unit_usd") > 0) & (F.col("fx") > 0)).select(
        "item_id", "import_date", "line_id", landed_local(F.col("unit_usd"), F.col("fx"), F.col("country"), factors).alias("cost"))
    costed = in_force(lines, imports, ["item_id"], "invoice_date", "import_date", "line_id").withColumn("cost", F.col("in_force.cost"))
    has = F.col("cost").isNotNull()
    return costed.groupBy("business_unit", F.trunc("invoice_date", "month").alias("month")).agg(
        F.count("*").alias("lines"), F.count("cost").alias("costed"),
        _money(F.when(has, F.col("net_sale"))).alias("net_sale"), _money(F.when(has, F.col("profit"))).alias("profit"),
        _money(F.col("net_sale") - F.col("cost") * F.col("signed_qty")).alias("replacement_profit"),
        F.count_if((F.col("nature") == 2) & (F.col("net_sale") < F.col("cost") * F.col("quantity"))).alias("below_cost"))


def factor_calibration(spark: SparkSession, root: str, factors: dict = PIPELINE_FACTORS) -> DataFrame:
    """The assumed landed-cost factor of each origin against what its imports really cost, per year."""
    t = Tables(spark, root)
    closed = t.import_lines.where(F.col("status") == 4).select(
        "line_id", origin_of_country("country").alias("origin"), F.year("import_date").alias("year"))
    lines = landed_cost_frame(t).where(F.col("goods_value") > 0).join(closed, "line_id").select(
        "origin", "year", "total_cost", "goods_value", ratio("total_cost", "goods_value").alias("factor"))
    sums = lines.groupBy("origin", "year").agg(F.count("*").alias("lines"), ratio(F.sum("total_cost"), F.sum("goods_value")).alias("actual_factor"))
    medians = quantiles(lines, "factor", [0.5], ["origin", "year"], ["median_factor"]).drop("n")
    assumed = factor_of(F.col("origin"), factors)
    return sums.join(medians, ["origin", "year"]).select(
        "origin", "year", "lines", "actual_factor", "median_factor", assumed.alias("assumed_factor"),
        ((F.col("actual_factor") - assumed) * 100 / assumed).alias("gap_pct"))


def supplier_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of the sales mart's lines that found a blended supplier price, per month."""
    mart = sales_refresh_frame(Tables(spark, root))
    out = mart.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(F.count("*").alias("lines"), F.count("supplier_price").alias("found"))
    return out.withColumn("share", ratio("found", "lines"))


SELLER_DISCOUNT_REPORT_SQL = f"""WITH {sales_rows()},
ph AS (SELECT item_id, trim(list_id) AS list_id, activated_on, last(price ORDER BY id) AS price FROM price_history GROUP BY ALL),
l AS (SELECT *, CASE WHEN trim(warehouse) = 'B35' THEN '04' ELSE '09' END AS expected FROM sl),
p AS (SELECT nullif(trim(l.seller), '') AS seller, date_trunc('quarter', l.invoice_date)::DATE AS quarter, l.net_sale, l.signed_qty, nullif(ph.price, 0) AS price
      FROM l ASOF LEFT JOIN ph ON l.item_id = ph.item_id AND l.expected = ph.list_id AND l.invoice_date >= ph.activated_on),
g AS (SELECT seller, quarter, count(*) AS lines, count(price) AS priced, coalesce(sum(net_sale) FILTER (WHERE price IS NOT NULL), 0)::DECIMAL(38,6) AS net_sale,
             coalesce(sum(price::DOUBLE * signed_qty::DOUBLE), 0) AS list_value FROM p GROUP BY seller, quarter)
SELECT *, CASE WHEN list_value <> 0 THEN 100 * (list_value - net_sale::DOUBLE) / list_value END AS discount_pct FROM g"""

REPLACEMENT_MARGIN_REPORT_SQL = f"""WITH {sales_rows()},
im AS (SELECT item_id, import_date, last({landed_sql('unit_usd', 'fx', 'country')} ORDER BY line_id) AS cost
       FROM import_lines WHERE status = 4 AND unit_usd > 0 AND fx > 0 GROUP BY item_id, import_date),
p AS (SELECT sl.*, im.cost AS c FROM sl ASOF LEFT JOIN im ON sl.item_id = im.item_id AND sl.invoice_date >= im.import_date)
SELECT business_unit, date_trunc('month', invoice_date)::DATE AS month, count(*) AS lines, count(c) AS costed,
       coalesce(sum(net_sale) FILTER (WHERE c IS NOT NULL), 0)::DECIMAL(38,6) AS net_sale,
       coalesce(sum(profit) FILTER (WHERE c IS NOT NULL), 0)::DECIMAL(38,6) AS profit,
       coalesce(sum(net_sale - c * signed_qty), 0)::DECIMAL(38,6) AS replacement_profit,
       count(*) FILTER (WHERE nature = 2 AND net_sale < c * quantity) AS below_cost
FROM p GROUP BY ALL"""

FACTOR_CALIBRATION_SQL = f"""WITH c AS (SELECT line_id, sum(amount) FILTER (WHERE concept = 1) AS c1, sum(amount) FILTER (WHERE concept BETWEEN 1 AND 5) AS total
                FROM import_charges GROUP BY line_id),
l AS (SELECT {region('country')} AS origin, year(import_date)::INT AS year, c1, total, {factor('country', 1.25, 1.25, 1.5)}::DOUBLE AS assumed
      FROM c JOIN import_lines USING (line_id) WHERE status = 4 AND c1 > 0)
SELECT origin, year, count(*) AS lines, sum(total)::DOUBLE / sum(c1)::DOUBLE AS actual_factor, median(total::DOUBLE / c1::DOUBLE) AS median_factor,
       max(assumed) AS assumed_factor, 100 * (sum(total)::DOUBLE / sum(c1)::DOUBLE - max(assumed)) / max(assumed) AS gap_pct
FROM l GROUP BY origin, year"""

SUPPLIER_PRICE_COVERAGE_SQL = f"""WITH mart AS ({_SALES_MART_SQL})
SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS lines, count(supplier_price) AS found,
       count(supplier_price)::DOUBLE / count(*) AS share FROM mart GROUP BY ALL"""
