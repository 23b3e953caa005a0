"""Stock-cost audit jobs: stock margins, cost tiers, purchase variation, severity and reports."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio

from ..functions.quantiles import quantiles
from ..operators import audit as au
from ..operators.origins import factor_of, origin_of_country
from ..params import AS_OF, AUDIT_FACTORS, PIPELINE_FACTORS, AlertParams
from ..sources.sinks import Build, new_output_dir, read_marts, run_folder, write_report
from ..session import materialize
from ..sources.tables import Tables
from .duckdb_sql import audit_chain, current_prices, factor, region, stock_margin_rows, stock_rows

SEVERITIES = ["critical", "moderate-high", "moderate-low", "aligned", "no data"]


def audit_gaps(t: Tables, factors: dict = AUDIT_FACTORS) -> DataFrame:
    """Cost tiers of every stocked item and their gap to its last landed price."""
    variation = au.purchase_variation(au.last_two_purchases(t.import_lines), factors)
    return au.cost_gap(au.cost_tiers(t.warehouse_stock), variation)


def audit_severity(t: Tables, factors: dict = AUDIT_FACTORS) -> DataFrame:
    """The gaps with their severity; they are written once, for the batch quartiles and for the rows."""
    return au.cost_severity(materialize(audit_gaps(t, factors)))


def current_list_price(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Current sale price per item and list: the most recent activation up to ``as_of``."""
    return au.current_list_price(Tables(spark, root).price_history, as_of)


def stock_margins(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per stock row and sale list: available units, list margin and idle days."""
    t = Tables(spark, root)
    return au.stock_margins(t.warehouse_stock, t.price_history, as_of=as_of).drop("on_hand", "unit_cost")


def best_margin_per_part(spark: SparkSession, root: str) -> DataFrame:
    """Highest list-09 margin among an item's stocked rows, computed before any user filter."""
    t = Tables(spark, root)
    m = au.stock_margins(t.warehouse_stock, t.price_history, lists=("09",))
    return m.groupBy("item_id").agg(F.max(F.when(F.col("on_hand") > 0, F.col("margin"))).alias("best_margin"))


def cost_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Low, middle and high unit-cost tier per stocked item."""
    return au.cost_tiers(Tables(spark, root).warehouse_stock).drop("n_costs")


def last_two_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Latest and previous closed import of each item."""
    return au.last_two_purchases(Tables(spark, root).import_lines).drop("prev_country")


def purchase_variation(spark: SparkSession, root: str) -> DataFrame:
    """Days between the last two purchases and relative changes in USD, rate and landed price."""
    v = au.purchase_variation(au.last_two_purchases(Tables(spark, root).import_lines))
    return v.select("item_id", "days_between", "usd_change", "fx_change", "landed_local", "landed_change")


def cost_gap(spark: SparkSession, root: str) -> DataFrame:
    """Worst absolute and relative gap between last landed price and stock cost tiers."""
    return audit_gaps(Tables(spark, root)).select("item_id", "landed_local", "gap", "rel_gap")


def cost_severity(spark: SparkSession, root: str) -> DataFrame:
    """Five-level cost severity of each stocked item."""
    return audit_severity(Tables(spark, root)).select("item_id", "severity", "severity_rank")


def approx_cost_severity(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Cost severity from approximate batch quartiles, for very large batches.

    ``store`` is a folder that ``stock_audit_refresh`` has written: its audit mart
    and the sketches kept beside it are used instead of building both.
    """
    if store:
        marts = read_marts(spark, store, ["audit", "gap_sketches"])
        gaps, sketches = marts["audit"], marts["gap_sketches"]
    else:
        gaps = materialize(audit_gaps(Tables(spark, root)))
        sketches = au.gap_sketches(gaps)
    return au.approx_cost_severity(gaps, sketches).select("item_id", "severity")


def alert_score(spark: SparkSession, root: str) -> DataFrame:
    """Risk score, significance flag and quadrant per audited item."""
    return au.alert_score(audit_gaps(Tables(spark, root))).select("item_id", "p", "c", "score", "significant", "quadrant")


def _segments(scored: DataFrame, stock: DataFrame) -> DataFrame:
    """Each audited item once under 'ALL' and once per site where it has stock rows."""
    sites = stock.select("item_id", F.col("site").alias("segment")).distinct()
    per_site = scored.join(sites, "item_id")
    return per_site.unionByName(scored.withColumn("segment", F.lit("ALL")))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audit headline figures overall ('ALL') and per site."""
    t = Tables(spark, root)
    # scored once; the figures and the medians read the written rows
    scored = materialize(au.alert_score(audit_severity(t)).select(
        "item_id", "severity", "gap", "score", "significant", "mid_cost", "high_cost", "total_stock"))
    seg = _segments(scored, t.warehouse_stock)
    sev_counts = [F.count_if(F.col("severity") == s).alias(s.replace("-", "_").replace(" ", "_")) for s in SEVERITIES]
    agg = seg.groupBy("segment").agg(
        F.count("*").alias("items"), *sev_counts,
        F.avg(F.col("gap").cast("double")).alias("mean_gap"),
        F.avg("score").alias("mean_score"), F.max("score").alias("max_score"),
        (F.count_if("significant") * 100.0 / F.count("*")).alias("pct_significant"),
        F.sum(F.coalesce(F.col("mid_cost"), F.lit(0)) * F.col("total_stock")).cast("double").alias("exposed_mid"),
        F.sum(F.col("high_cost") * F.col("total_stock")).cast("double").alias("exposed_full"))
    med = quantiles(seg, "gap", [0.5], ["segment"], ["median_gap"]).drop("n")
    out = agg.join(med, "segment", "left")
    return out.select("segment", "items", "critical", "moderate_high", "moderate_low", "aligned", "no_data",
                      "mean_gap", "median_gap", "mean_score", "max_score", "pct_significant",
                      "exposed_mid", "exposed_full")


def price_direction(spark: SparkSession, root: str, threshold_pct: float = 5.0) -> DataFrame:
    """Audited items whose landed purchase price rose, fell or held, per site, in long form."""
    t = Tables(spark, root)
    audited = materialize(audit_gaps(t).select("item_id", "landed_change"))
    ch = F.col("landed_change") * 100
    scored = audited.where(F.col("landed_change").isNotNull()).withColumn(
        "direction", F.when(ch > threshold_pct, "up").when(ch < -threshold_pct, "down").otherwise("flat"))
    seg = _segments(scored, t.warehouse_stock)
    counts = seg.groupBy("segment").agg(*[F.count_if(F.col("direction") == d).alias(d) for d in ("up", "down", "flat")])
    all_segments = _segments(audited, t.warehouse_stock).select("segment").distinct()
    counts = all_segments.join(counts, "segment", "left")
    long = counts.unpivot("segment", ["up", "down", "flat"], "direction", "items")
    return long.select("segment", "direction", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def cost_to_list_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Last landed purchase as a percent of list-09 price, with threshold counts."""
    t = Tables(spark, root)
    scored = audit_gaps(t).join(au.list_price_of(t.price_history, "09"), "item_id", "left")
    pct = F.when(F.col("list_price") != 0,
                 ratio(F.col("landed_local") * 100, F.col("list_price")))
    r = scored.withColumn("ratio", pct)
    return r.agg(F.count("ratio").alias("items"), F.count_if(F.col("ratio") >= 85).alias("n_85"),
                 F.count_if(F.col("ratio") >= 100).alias("n_100"),
                 F.count_if((F.col("ratio") >= 80) & (F.col("landed_change") > 0)).alias("n_80_rising"))


def action_plan(spark: SparkSession, root: str, focus: str = "cost", n: int = 20) -> DataFrame:
    """Top audited items by a severity-boosted priority index (a top-n report)."""
    scored = au.alert_score(audit_severity(Tables(spark, root)))
    ranked = scored.withColumn("priority", au.priority_index(scored, focus))
    top = ranked.orderBy(F.desc("priority"), F.asc("item_id")).limit(n)
    w = Window.orderBy(F.desc("priority"), F.asc("item_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "item_id", "priority", "severity")


def review_queue(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """Audit review queue: worst severity first, then item (a top-n report)."""
    sev = audit_severity(Tables(spark, root))
    top = sev.orderBy(F.desc("severity_rank"), F.asc("item_id")).limit(n)
    w = Window.orderBy(F.desc("severity_rank"), F.asc("item_id"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "item_id", "severity")


def stock_audit_frames(t: Tables, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """Marts of the audit refresh: the audit mart and the stock margin mart."""
    audit = audit_severity(t).select("item_id", "low_cost", "mid_cost", "high_cost", "total_stock",
                                     "landed_local", "gap", "rel_gap", "severity")
    margins = au.stock_margins(t.warehouse_stock, t.price_history, as_of=as_of).drop("on_hand", "unit_cost")
    return {"audit": audit, "stock_margins": margins}


def stock_audit_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cost audit mart rebuild: per stocked item, tiers, last landed price, gap and severity.

    Writes the audit mart with sketches of its gaps, and the stock margin mart; returns the audit mart.
    """
    with Build(spark, out or new_output_dir(spark, "stock-audit"), AS_OF) as build:
        audit = build.write(stock_audit_frames(Tables(spark, root)), sort_by={"audit": ["item_id"], "stock_margins": ["item_id"]})["audit"]
        build.write({"gap_sketches": au.gap_sketches(audit)})
    return audit


# Business labels of the exported audit report.
AUDIT_REPORT_LABELS = {"item_id": "Referencia", "low_cost": "Costo bajo", "mid_cost": "Costo medio",
                       "high_cost": "Costo alto", "total_stock": "Existencia total",
                       "landed_local": "Última compra nacionalizada", "gap": "Brecha",
                       "rel_gap": "Brecha relativa", "severity": "Severidad"}


def report_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit mart exported as one ';'-separated UTF-8 report (with BOM) under business labels."""
    folder = out or new_output_dir(spark, "audit-report")
    audit = stock_audit_refresh(spark, root, os.path.join(folder, "marts"))
    write_report(audit.orderBy("item_id"), run_folder(folder, "report"), AUDIT_REPORT_LABELS, sep=";")
    return audit.select("item_id", "severity")


def classify_origin(spark: SparkSession, root: str) -> DataFrame:
    """Sourcing region and pipeline landed-cost factor of each import line."""
    imports = Tables(spark, root).import_lines
    o = origin_of_country("country")
    return imports.select("line_id", o.alias("origin"), factor_of(o, PIPELINE_FACTORS).alias("factor"))


CURRENT_LIST_PRICE_SQL = f"WITH {current_prices()} SELECT * FROM cl"

STOCK_MARGINS_SQL = f"""WITH {stock_rows()}, {current_prices()}, {stock_margin_rows()}
SELECT item_id, site, warehouse, list_id, available, price, margin, idle_days FROM sm"""

BEST_MARGIN_PER_PART_SQL = f"""WITH {stock_rows()}, {current_prices()}, {stock_margin_rows()}
SELECT item_id, max(margin) FILTER (WHERE on_hand > 0) AS best_margin FROM sm WHERE list_id = '09' GROUP BY item_id"""

COST_TIERS_SQL = f"""WITH {audit_chain()}
SELECT item_id, low_cost, mid_cost, high_cost, total_stock, n_warehouses FROM tiers"""

LAST_TWO_PURCHASES_SQL = f"""WITH {audit_chain()}
SELECT item_id, last_import, last_date, last_usd, last_fx, last_country, prev_import, prev_date, prev_usd, prev_fx
FROM l2"""

PURCHASE_VARIATION_SQL = f"WITH {audit_chain()} SELECT * FROM var"

COST_GAP_SQL = f"WITH {audit_chain()} SELECT item_id, landed_local, gap, rel_gap FROM gaps"

COST_SEVERITY_SQL = f"WITH {audit_chain()} SELECT item_id, severity, severity_rank FROM sevr"

ALERT_SCORE_SQL = f"WITH {audit_chain()} SELECT item_id, p, c, score, significant, quadrant FROM sc"

AUDIT_SUMMARY_SQL = f"""WITH {audit_chain()}
SELECT segment, count(*) AS items,
       count(*) FILTER (WHERE severity = 'critical') AS critical,
       count(*) FILTER (WHERE severity = 'moderate-high') AS moderate_high,
       count(*) FILTER (WHERE severity = 'moderate-low') AS moderate_low,
       count(*) FILTER (WHERE severity = 'aligned') AS aligned,
       count(*) FILTER (WHERE severity = 'no data') AS no_data,
       avg(gap::DOUBLE) AS mean_gap, quantile_cont(gap::DOUBLE, 0.5) AS median_gap,
       avg(score) AS mean_score, max(score) AS max_score,
       100.0 * count(*) FILTER (WHERE significant) / count(*) AS pct_significant,
       sum(coalesce(mid_cost, 0)::DECIMAL(38,6) * total_stock)::DOUBLE AS exposed_mid,
       sum(high_cost::DECIMAL(38,6) * total_stock)::DOUBLE AS exposed_full
FROM seg GROUP BY segment"""

PRICE_DIRECTION_SQL = f"""WITH {audit_chain()},
d AS (SELECT item_id, CASE WHEN landed_change * 100 > 5 THEN 'up' WHEN landed_change * 100 < -5 THEN 'down'
                           ELSE 'flat' END AS direction FROM sc WHERE landed_change IS NOT NULL),
sd AS (SELECT seg.segment, d.direction FROM seg JOIN d USING (item_id))
SELECT s.segment, dirs.direction, count(sd.direction) AS items
FROM (SELECT DISTINCT segment FROM seg) s CROSS JOIN (VALUES ('up'), ('down'), ('flat')) dirs(direction)
LEFT JOIN sd ON sd.segment = s.segment AND sd.direction = dirs.direction
GROUP BY s.segment, dirs.direction"""

COST_TO_LIST_RATIO_SQL = f"""WITH {audit_chain()}, {current_prices()},
r AS (SELECT sc.*, CASE WHEN cl.price <> 0 THEN 100 * sc.landed_local::DOUBLE / cl.price::DOUBLE END AS ratio
      FROM sc LEFT JOIN cl ON cl.item_id = sc.item_id AND cl.list_id = '09')
SELECT count(ratio) AS items, count(*) FILTER (WHERE ratio >= 85) AS n_85,
       count(*) FILTER (WHERE ratio >= 100) AS n_100,
       count(*) FILTER (WHERE ratio >= 80 AND landed_change > 0) AS n_80_rising
FROM r"""

ACTION_PLAN_SQL = f"""WITH {audit_chain()},
pr AS (SELECT item_id, severity, (c * 0.60 + p * 0.25 + score * 0.15)
              * CASE severity WHEN 'critical' THEN 1.5 WHEN 'moderate-high' THEN 1.2 ELSE 1.0 END AS priority
       FROM sc)
SELECT (row_number() OVER (ORDER BY priority DESC, item_id))::INT AS position, item_id, priority, severity
FROM pr ORDER BY priority DESC, item_id LIMIT 20"""

REVIEW_QUEUE_SQL = f"""WITH {audit_chain()}
SELECT (row_number() OVER (ORDER BY severity_rank DESC, item_id))::INT AS position, item_id, severity
FROM sevr ORDER BY severity_rank DESC, item_id LIMIT 100"""

STOCK_AUDIT_REFRESH_SQL = f"""WITH {audit_chain()}
SELECT item_id, low_cost, mid_cost, high_cost, total_stock, landed_local, gap, rel_gap, severity FROM sevr"""

CLASSIFY_ORIGIN_SQL = f"""
SELECT line_id, {region('country')} AS origin, ({factor('country', 1.25, 1.25, 1.5)})::DOUBLE AS factor
FROM import_lines"""
