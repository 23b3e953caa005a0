"""Reports on profit: why it changed, and what new list prices would change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.quantiles import quantiles
from ..operators import sales as sa
from ..operators.audit import list_price_of
from ..operators.catalog import pivot_attributes
from ..operators.decisions import attach_policy
from ..operators.rollup import NO_VALUE
from ..params import AS_OF, DEFAULT_POLICY
from ..sources.sinks import new_output_dir, write_marts
from ..sources.tables import Tables
from .decisions import item_category
from .duckdb_sql import attributes, audit_chain, current_prices, first_prices, quote_rows, sales_rows
from .quotes import replacement_price


def _group(t: Tables) -> DataFrame:
    return pivot_attributes(t.item_criteria).select("item_id", "pricing_group")


def profit_bridge(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Why profit changed between the last twelve months and the twelve before, per pricing group.

    Items sold in both periods split their change into price, cost and volume; the
    whole change of all others is ``other_effect``.
    """
    t = Tables(spark, root)
    start, middle = (dt.date(as_of.year - k, as_of.month, as_of.day) for k in (2, 1))
    lines = sa.sales_lines(t.invoice_lines).where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(as_of)))
    recent = F.col("invoice_date") >= F.lit(middle)
    total = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    items = lines.groupBy("item_id").agg(*[total(c, when).alias(f"{name}_{c}") for name, when in (("recent", recent), ("prior", ~recent))
                                           for c in ("signed_qty", "net_sale", "profit")])
    r_units, r_sales, r_profit, p_units, p_sales, p_profit = (F.col(c).cast("double") for c in items.columns[1:])
    both = (r_units > 0) & (p_units > 0)
    r, p = F.when(both, r_units), F.when(both, p_units)
    effects = {"price_effect": r * (r_sales / r - p_sales / p), "cost_effect": r * ((p_sales - p_profit) / p - (r_sales - r_profit) / r),
               "volume_effect": (r - p) * p_profit / p, "other_effect": F.when(~both, r_profit - p_profit)}
    named = items.join(_group(t), "item_id", "left").fillna(NO_VALUE, ["pricing_group"])
    return named.groupBy("pricing_group").agg(
        *[F.sum(f"{name}_profit").cast("decimal(38,6)").alias(f"{name}_profit") for name in ("prior", "recent")],
        *[F.coalesce(F.sum(effect), F.lit(0.0)).alias(name) for name, effect in effects.items()])


def price_list_revision(spark: SparkSession, root: str, out: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """New list prices from today's replacement cost and the policy's target margin, and what they would change.

    Writes the revised list, one price per item that has a cost and a price today,
    and sums it up per pricing group with the units of the last twelve months.
    """
    t = Tables(spark, root)
    targets = attach_policy(item_category(t.item_criteria)).select("item_id", "target_pct")
    costs = replacement_price(spark, root).where("cost_local > 0").select("item_id", "cost_local")
    prices = list_price_of(t.price_history, "09", as_of).where("list_price > 0")
    target = F.coalesce("target_pct", F.lit(DEFAULT_POLICY.target_pct))
    since = dt.date(as_of.year - 1, as_of.month, as_of.day)
    sold = sa.sales_lines(t.invoice_lines).where((F.col("invoice_date") >= F.lit(since)) & (F.col("invoice_date") < F.lit(as_of)))
    revised = (costs.join(prices, "item_id").join(targets, "item_id", "left").join(sold.groupBy("item_id").agg(F.sum("signed_qty").alias("units")), "item_id", "left")
               .join(_group(t), "item_id", "left").fillna(NO_VALUE, ["pricing_group"])
               .select("item_id", "pricing_group", F.col("list_price").cast("double").alias("price"), (F.col("cost_local") / (1 - target / 100)).alias("new_price"),
                       F.coalesce("units", F.lit(0)).cast("double").alias("units")))
    revised = write_marts({"price_list": revised}, out or new_output_dir(spark, "price-revision"), sort_by={"price_list": ["item_id"]})["price_list"]
    changes = revised.withColumn("change", ratio((F.col("new_price") - F.col("price")) * 100, "price"))
    medians = quantiles(changes, "change", [0.5], ["pricing_group"], ["median_change_pct"]).drop("n")
    sums = revised.groupBy("pricing_group").agg(
        F.count("*").alias("items"), F.count_if(F.col("new_price") > F.col("price")).alias("raised"),
        F.sum(F.col("units") * F.col("price")).alias("sales_now"), F.sum(F.col("units") * F.col("new_price")).alias("sales_new"))
    return sums.join(medians, "pricing_group").select("pricing_group", "items", "raised", "median_change_pct", "sales_now", "sales_new")


PROFIT_BRIDGE_SQL = f"""WITH {sales_rows()}, {attributes()},
i AS (SELECT item_id, coalesce(sum(signed_qty::DOUBLE) FILTER (WHERE r), 0) AS ru, coalesce(sum(net_sale::DOUBLE) FILTER (WHERE r), 0) AS rs,
             coalesce(sum(profit) FILTER (WHERE r), 0) AS rp, coalesce(sum(signed_qty::DOUBLE) FILTER (WHERE NOT r), 0) AS pu,
             coalesce(sum(net_sale::DOUBLE) FILTER (WHERE NOT r), 0) AS ps, coalesce(sum(profit) FILTER (WHERE NOT r), 0) AS pp
      FROM (SELECT *, invoice_date >= DATE '2025-07-01' AS r FROM sl WHERE invoice_date BETWEEN DATE '2024-07-01' AND DATE '2026-06-30') GROUP BY item_id),
b AS (SELECT *, ru > 0 AND pu > 0 AS two FROM i)
SELECT coalesce(pricing_group, 'SIN_DATO') AS pricing_group, sum(pp)::DECIMAL(38,6) AS prior_profit, sum(rp)::DECIMAL(38,6) AS recent_profit,
       coalesce(sum(ru * (rs / ru - ps / pu)) FILTER (WHERE two), 0) AS price_effect,
       coalesce(sum(ru * ((ps - pp) / pu - (rs - rp) / ru)) FILTER (WHERE two), 0) AS cost_effect,
       coalesce(sum((ru - pu) * pp / pu) FILTER (WHERE two), 0) AS volume_effect, coalesce(sum((rp - pp)::DOUBLE) FILTER (WHERE NOT two), 0) AS other_effect
FROM b LEFT JOIN pa USING (item_id) GROUP BY 1"""

PRICE_LIST_REVISION_SQL = f"""WITH {first_prices()}, {audit_chain()}, {current_prices()}, {quote_rows()}, {sales_rows()}, {attributes()},
c AS (SELECT item_id, lower(arg_max_null(trim(label), trim(code))) AS category FROM item_criteria WHERE trim(plan) = '12' GROUP BY item_id),
u AS (SELECT item_id, sum(signed_qty)::DOUBLE AS units FROM sl WHERE invoice_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30' GROUP BY item_id),
r AS (SELECT coalesce(pricing_group, 'SIN_DATO') AS pricing_group, cl.price::DOUBLE AS price, coalesce(units, 0) AS units,
             cost_local / (1 - CASE category WHEN 'filtros' THEN 35 WHEN 'lubricantes' THEN 45 ELSE 40 END / 100) AS new_price
      FROM qr2 JOIN cl ON cl.item_id = qr2.item_id AND cl.list_id = '09' AND cl.price > 0
      LEFT JOIN c ON c.item_id = qr2.item_id LEFT JOIN u ON u.item_id = qr2.item_id LEFT JOIN pa ON pa.item_id = qr2.item_id WHERE cost_local > 0)
SELECT pricing_group, count(*) AS items, count(*) FILTER (WHERE new_price > price) AS raised, median(100 * (new_price - price) / price) AS median_change_pct,
       sum(units * price) AS sales_now, sum(units * new_price) AS sales_new FROM r GROUP BY pricing_group"""
