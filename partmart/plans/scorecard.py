"""Scorecard of stock, margins, cost alerts and sales by the item attributes a user picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.quantiles import quantiles
from ..operators import audit as au
from ..operators import sales as sa
from ..operators.catalog import pivot_attributes
from ..operators.rollup import per_dimension
from ..session import materialize
from ..sources.tables import Tables
from .audit import audit_severity
from .duckdb_sql import attributes, audit_chain, current_prices, sales_rows, stock_margin_rows

DIMENSIONS = ("pricing_group", "equipment", "model", "turnover")


def category_scorecard(spark: SparkSession, root: str, dimensions: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Stock value, margin, cost alerts and sales side by side for every value of some item attributes.

    ``dimensions`` are columns of ``pivot_attributes``. All tables are summed per
    item before they meet, so the totals are the same under every dimension.
    """
    t = Tables(spark, root)
    groups = materialize(pivot_attributes(t.item_criteria).select("item_id", *dimensions))
    stock = materialize(au.stock_margins(t.warehouse_stock, t.price_history, lists=("09",)).select("item_id", "on_hand", "unit_cost", "margin"))
    held = stock.groupBy("item_id").agg(
        F.sum(F.col("on_hand") * F.coalesce("unit_cost", F.lit(0))).alias("value_held"),
        F.count("margin").alias("priced"), F.count_if(F.col("margin") < 0).alias("negative"))
    alerts = au.alert_score(audit_severity(t)).select("item_id", (F.col("severity") == "critical").alias("is_critical"), "score")
    sold = sa.sales_lines(t.invoice_lines).groupBy("item_id").agg(F.sum("net_sale").alias("sold"), F.sum("profit").alias("profit"))
    items = held.join(alerts, "item_id", "left").withColumn("stocked", F.lit(1)).join(sold, "item_id", "full")
    sums = per_dimension(items, groups, dimensions).groupBy("dimension", "value").agg(
        F.count("stocked").alias("items"), F.coalesce(F.sum("value_held").cast("double"), F.lit(0.0)).alias("stock_value"),
        ratio(F.sum("negative") * 100, F.sum("priced")).alias("negative_pct"), F.count_if("is_critical").alias("critical"),
        F.avg("score").alias("mean_score"), F.coalesce(F.sum("sold"), F.lit(0)).cast("decimal(38,6)").alias("sales"), F.sum("profit").alias("_profit"))
    margins = per_dimension(stock.where("margin IS NOT NULL").select("item_id", "margin"), groups, dimensions)
    medians = quantiles(margins, "margin", [0.5], ["dimension", "value"], ["median_margin"]).drop("n")
    return sums.join(medians, ["dimension", "value"], "left").select(
        "dimension", "value", "items", "stock_value", "median_margin", "negative_pct", "critical", "mean_score", "sales",
        ratio("_profit", "sales").alias("profit_ratio"))


_VALUES = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, coalesce(pa.{d}, 'SIN_DATO') AS value, x.* FROM x LEFT JOIN pa USING (item_id)" for d in DIMENSIONS)

CATEGORY_SCORECARD_SQL = f"""WITH {audit_chain()}, {current_prices()}, {stock_margin_rows()}, {sales_rows()}, {attributes()},
x AS (SELECT item_id, on_hand::DECIMAL(38,4) * coalesce(unit_cost, 0) AS v, margin, NULL AS critical, NULL AS score, NULL AS sold, NULL AS profit FROM sm WHERE list_id = '09'
      UNION ALL SELECT item_id, NULL, NULL, (severity = 'critical')::INT, score, NULL, NULL FROM sc
      UNION ALL SELECT item_id, NULL, NULL, NULL, NULL, net_sale, profit FROM sl),
d AS ({_VALUES})
SELECT dimension, value, count(score) AS items, coalesce(sum(v)::DOUBLE, 0) AS stock_value, median(margin) AS median_margin,
       CASE WHEN count(margin) > 0 THEN 100 * count(*) FILTER (WHERE margin < 0) / count(margin) END AS negative_pct,
       coalesce(sum(critical), 0)::BIGINT AS critical, avg(score) AS mean_score, coalesce(sum(sold), 0)::DECIMAL(38,6) AS sales,
       CASE WHEN coalesce(sum(sold), 0) <> 0 THEN sum(profit)::DOUBLE / sum(sold)::DOUBLE END AS profit_ratio
FROM d GROUP BY dimension, value"""
