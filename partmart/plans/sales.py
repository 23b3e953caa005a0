"""Sales jobs: the sales mart, leakage, monthly and per-dimension reports, Pareto and YoY."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio

from ..operators import catalog as cat
from ..operators import sales as sa
from ..operators.filters import filter_dimensions, filter_ranges, filter_text
from ..operators.ordering import running_sum
from ..operators.topk import top_k_per_group
from ..functions.keys import norm_key
from ..params import AS_OF
from ..session import materialize
from ..sources.sinks import Build, new_output_dir
from ..sources.tables import Tables
from .duckdb_sql import attributes, current_prices, leakage_rows, norm, sales_rows
from .pricing import PRICE_REFRESH_SQL as _PRICE_MART_SQL
from .pricing import price_refresh_frames


def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Signed quantity, net sale, profit, margin and document number per posted line."""
    lines = sa.sales_lines(Tables(spark, root).invoice_lines)
    return lines.select("line_id", "document", "signed_qty", "net_sale", "profit", "margin")


def price_leakage(spark: SparkSession, root: str) -> DataFrame:
    """Expected sale and margin at the current list price per posted line, and the shortfall."""
    t = Tables(spark, root)
    df = sa.price_leakage(sa.sales_lines(t.invoice_lines).join(sa.expected_prices(t.price_history), "item_id", "left"))
    return df.select("line_id", "list_price", "expected_sale", "expected_margin", "shortfall", "used_list")


def attach_supplier_price(spark: SparkSession, root: str) -> DataFrame:
    """Posted lines with their item's blended supplier price (NULL when the item has none)."""
    t = Tables(spark, root)
    prices = price_refresh_frames(t)["list_prices"].select("item_id", "winner_part", "blended_price")
    lines = t.invoice_lines.where(F.col("status") == 1).select("line_id", "item_id")
    return lines.join(prices, "item_id", "left").select(
        "line_id", "item_id", "winner_part", F.col("blended_price").alias("supplier_price"))


def sales_refresh_frame(t: Tables, start: dt.date = dt.date(2024, 1, 1), end: dt.date = AS_OF,
                        prices: DataFrame | None = None) -> DataFrame:
    """The sales mart: posted lines in [start, end) with measures, leakage and supplier price.

    ``prices`` is a list-price mart that is already there; without one it is built.

    All item data is put into one written table first. The lines are joined once,
    so that adaptive execution can split an item with very many lines.
    """
    inv = t.invoice_lines.where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(end)))
    if prices is None:
        prices = price_refresh_frames(t, end)["list_prices"]
    prices = prices.select("item_id", F.col("blended_price").alias("supplier_price"))
    keys = t.part_master.select("item_id", norm_key("part").alias("part_key"))
    items = materialize(keys.join(prices, "item_id", "left").join(sa.expected_prices(t.price_history, end), "item_id", "full"))
    df = sa.price_leakage(sa.sales_lines(inv).join(items, "item_id", "left"))
    return df.select("line_id", "item_id", "part_key", "invoice_date", "document", "signed_qty", "net_sale",
                     "profit", "margin", "list_price", "expected_sale", "shortfall", "supplier_price",
                     "site", "business_unit", "warehouse", "customer", "seller")


SALES_MART_COLUMNS = ["line_id", "item_id", "part_key", "invoice_date", "document", "signed_qty", "net_sale",
                      "profit", "margin", "list_price", "expected_sale", "shortfall", "supplier_price"]


def sales_refresh(spark: SparkSession, root: str, out: str | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Sales mart rebuild: posted lines since 1 January two years back, up to this month.

    The mart replaces the previous one and is partitioned by invoice year, so
    date filters prune whole years. A one-row coverage table reports the share
    of lines that found a blended supplier price. ``prices`` is a list-price mart
    that is already there, such as last night's; without one it is built.
    """
    folder = out or new_output_dir(spark, "sales-refresh")
    mart = sales_refresh_frame(Tables(spark, root), prices=prices).withColumn("year", F.year("invoice_date"))
    with Build(spark, folder, AS_OF) as build:
        written = build.write({"sales": mart}, {"sales": ["year"]}, {"sales": ["item_id", "invoice_date"]})["sales"]
        coverage = written.agg(F.count("*").alias("lines"), F.count("supplier_price").alias("with_supplier_price"))
        build.write({"supplier_price_coverage": coverage.withColumn(
            "pct", F.round(ratio(F.col("with_supplier_price") * 100, F.col("lines")), 2))})
    return written.select(*SALES_MART_COLUMNS)


def latest_sale_per_item(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 7, 1),
                         end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Last posted sale of each item in the window: unit price, margin and customer."""
    inv = Tables(spark, root).invoice_lines
    sales = inv.where((F.col("status") == 1) & (F.col("nature") == 2)
                      & F.col("invoice_date").between(F.lit(start), F.lit(end)))
    net = F.col("gross") - F.col("line_discount") - F.col("global_discount")
    rec = F.struct("line_id", "invoice_date", net.alias("net"), "quantity", "cost", "customer")
    last = sales.groupBy("item_id").agg(F.max_by(rec, F.col("line_id")).alias("r"))
    n = F.col("r.net")
    unit = F.when(F.col("r.quantity") != 0, ratio(n, F.col("r.quantity")))
    margin = F.when((n != 0) & F.col("r.cost").isNotNull(), ratio(n - F.col("r.cost"), n))
    return last.select("item_id", F.col("r.line_id").alias("line_id"), F.col("r.invoice_date").alias("invoice_date"),
                       unit.alias("unit_price"), margin.alias("margin"), F.col("r.customer").alias("customer"))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Net sales, profit and ratio per calendar month and business unit, plus 'ALL'.

    Between the first and last month overall every unit gets every month, zero-filled.
    The lines are read once, into sums per month and unit that the rest is derived from.
    """
    lines = sa.sales_lines(Tables(spark, root).invoice_lines).select(
        F.trunc("invoice_date", "month").alias("month"), F.trim("business_unit").alias("business_unit"),
        "net_sale", "profit")
    cells = materialize(lines.groupBy("month", "business_unit").agg(*sa.sales_measures()))
    units = cells.select("business_unit").unionByName(cells.select(F.lit("ALL").alias("business_unit")))
    total = cells.groupBy("month").agg(*[sa.money_total(c).alias(c) for c in ("sales", "profit")])
    agg = cells.unionByName(total.withColumn("business_unit", F.lit("ALL")))
    bounds = cells.agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    months = bounds.select(F.explode(F.sequence("_first", "_last", F.expr("interval 1 month"))).alias("month"))
    grid = units.distinct().withColumn("_one", F.lit(1)).join(
        F.broadcast(months.withColumn("_one", F.lit(1))), "_one").drop("_one")
    out = grid.join(agg, ["month", "business_unit"], "left")
    zero = F.lit(0).cast("decimal(38,6)")
    out = out.select("month", "business_unit", F.coalesce("sales", zero).alias("sales"),
                     F.coalesce("profit", zero).alias("profit"))
    return sa.with_ratio(out)


def sales_by_dimension(spark: SparkSession, root: str, years=(2026, 2025)) -> DataFrame:
    """Sales, profit and ratio per year for six dimensions plus the year total, in one pass."""
    t = Tables(spark, root)
    attrs = cat.pivot_attributes(t.item_criteria).select("item_id", "pricing_group", "model", "turnover")
    lines = (sa.sales_lines(t.invoice_lines).withColumn("year", F.year("invoice_date"))
             .where(F.col("year").isin(list(years))).join(attrs, "item_id", "left"))
    dims = ["site", "pricing_group", "seller", "customer", "model", "turnover"]
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims],
                    F.struct(F.lit("TOTAL").alias("dimension"), F.lit(None).cast("string").alias("value")))
    long = lines.select("year", "net_sale", "profit", F.explode(pairs).alias("p")).select(
        "p.dimension", "p.value", "year", "net_sale", "profit")
    out = long.groupBy("dimension", "value", "year").agg(*sa.sales_measures())
    return sa.with_ratio(out).select("dimension", "value", F.col("year").cast("int").alias("year"),
                                     "sales", "profit", "ratio")


def year_over_year(spark: SparkSession, root: str, base: int = 2025, comp: int = 2026, n: int = 35) -> DataFrame:
    """Change in sales and margin points per site between two years; top n sites plus their total."""
    lines = sa.sales_lines(Tables(spark, root).invoice_lines).withColumn("year", F.year("invoice_date"))
    lines = lines.where(F.col("year").isin(base, comp))
    per = lines.groupBy("site").agg(
        *[F.sum(F.when(F.col("year") == y, F.col(c))).alias(f"{c}_{y}")
          for y in (base, comp) for c in ("net_sale", "profit")],
        *[F.count_if(F.col("year") == y).alias(f"n_{y}") for y in (base, comp)])

    def measures(df):
        bs = F.when(F.col(f"n_{base}") > 0, F.col(f"net_sale_{base}"))
        cs = F.when(F.col(f"n_{comp}") > 0, F.col(f"net_sale_{comp}"))
        br = F.when(bs != 0, ratio(F.col(f"profit_{base}"), bs))
        cr = F.when(cs != 0, ratio(F.col(f"profit_{comp}"), cs))
        change = cs - bs
        return df.select("site", bs.cast("decimal(38,6)").alias("base_sales"),
                         cs.cast("decimal(38,6)").alias("comp_sales"), change.cast("decimal(38,6)").alias("change"),
                         F.when(bs != 0, ratio(change, bs)).alias("rel_change"),
                         ((cr - br) * 100).alias("margin_points"), F.col(f"n_{base}").alias("_nb"))

    top = measures(per).orderBy(F.desc_nulls_last("base_sales"), F.asc("site")).limit(n)
    top_sites = top.select("site")
    total = (per.join(top_sites, "site", "left_semi")
             .agg(*[F.sum(c).alias(c) for c in per.columns if c != "site"]).withColumn("site", F.lit("TOTAL")))
    return top.unionByName(measures(total)).drop("_nb")


def trailing_comparison(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units, value and mean price per warehouse and item, last 12 months against the 12 before."""
    recent_start = dt.date(as_of.year - 1, as_of.month, 1)
    prior_start = dt.date(as_of.year - 2, as_of.month, 1)
    lines = sa.sales_lines(Tables(spark, root).invoice_lines).where(
        (F.col("invoice_date") >= F.lit(prior_start)) & (F.col("invoice_date") < F.lit(as_of)))
    recent = F.col("invoice_date") >= F.lit(recent_start)
    zq, zv = F.lit(0).cast("decimal(18,4)"), F.lit(0).cast("decimal(18,6)")
    agg = lines.groupBy("warehouse", "item_id").agg(
        F.sum(F.when(recent, F.col("signed_qty")).otherwise(zq)).cast("decimal(18,4)").alias("recent_units"),
        sa.money_total(F.when(recent, F.col("net_sale")).otherwise(zv)).alias("recent_value"),
        F.sum(F.when(~recent, F.col("signed_qty")).otherwise(zq)).cast("decimal(18,4)").alias("prior_units"),
        sa.money_total(F.when(~recent, F.col("net_sale")).otherwise(zv)).alias("prior_value"))

    def price(v, u):
        return F.when(F.col(u) != 0, ratio(F.col(v), F.col(u)))

    return agg.select("warehouse", "item_id", "recent_units", "recent_value",
                      price("recent_value", "recent_units").alias("recent_price"),
                      "prior_units", "prior_value", price("prior_value", "prior_units").alias("prior_price"))


def pareto(spark: SparkSession, root: str, cut: float = 80.0) -> DataFrame:
    """Items ranked by net sales with cumulative percent and whether they fall within the cut."""
    lines = sa.sales_lines(Tables(spark, root).invoice_lines)
    per_item = lines.groupBy("item_id").agg(sa.money_total("net_sale").alias("value"))
    positive = per_item.where(F.col("value") > 0)
    ranked = running_sum(positive, "value", [F.desc("value"), F.asc("item_id")], "_running", "rank")
    total = positive.agg(F.sum("value").alias("_total"))
    df = ranked.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    cum = F.col("_running").cast("double") * 100 / F.col("_total").cast("double")
    prev = (F.col("_running") - F.col("value")).cast("double") * 100 / F.col("_total").cast("double")
    return df.select("item_id", "rank", "value", cum.alias("cum_pct"),
                     ((F.col("rank") == 1) | (prev < cut)).alias("in_cut"))


def recent_sales(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Newest n posted lines of each item (skew-safe top-n per item)."""
    lines = Tables(spark, root).invoice_lines.where(F.col("status") == 1).select(
        "item_id", "line_id", "invoice_date", "customer")
    top = top_k_per_group(lines, ["item_id"], [F.desc("invoice_date"), F.desc("line_id")], n)
    return top.select("item_id", F.col("rank").cast("int").alias("rank"), "line_id", "invoice_date", "customer")


def dimension_values(spark: SparkSession, root: str, limit: int = 5000) -> DataFrame:
    """Sorted distinct non-blank values of each sales filter dimension, at most ``limit`` each."""
    dims = ["site", "warehouse", "seller", "customer", "business_unit", "list_id"]
    lines = Tables(spark, root).invoice_lines.where(F.col("status") == 1)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.trim(F.col(d)).alias("value")) for d in dims]))
    vals = lines.select(pairs.alias("p")).select("p.*").where(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
    top = top_k_per_group(vals, ["dimension"], [F.asc("value")], limit, "position", salt_of=F.xxhash64("value"))
    return top.select("dimension", F.col("position").cast("int").alias("position"), "value")


def filter_sales(spark: SparkSession, root: str, sites=("BOG", "MED"), years=(2025,), months=(),
                 net_range=(1_000_000, 100), customer_text: str = "cli0") -> DataFrame:
    """Sales lines filtered by dimension lists, an inclusive net-sale range and a customer search."""
    lines = sa.sales_lines(Tables(spark, root).invoice_lines).withColumn(
        "year", F.year("invoice_date")).withColumn("month", F.month("invoice_date"))
    df = filter_dimensions(lines, {"site": list(sites), "year": list(years), "month": list(months)})
    df = filter_ranges(df, {"net_sale": net_range}, keep_nulls={"net_sale": "drop"})
    df = filter_text(df, ["customer"], customer_text)
    return df.select("line_id", "site", "invoice_date", "customer", "net_sale")


SALES_LINES_SQL = f"WITH {sales_rows()} SELECT line_id, document, signed_qty, net_sale, profit, margin FROM sl"

PRICE_LEAKAGE_SQL = f"""WITH {sales_rows()}, {current_prices()}, {leakage_rows()}
SELECT line_id, list_price, expected_sale, expected_margin, shortfall, used_list FROM lk"""

ATTACH_SUPPLIER_PRICE_SQL = f"""WITH pm AS ({_PRICE_MART_SQL})
SELECT l.line_id, l.item_id, pm.winner_part, pm.blended_price AS supplier_price
FROM invoice_lines l LEFT JOIN pm USING (item_id) WHERE l.status = 1"""

SALES_REFRESH_SQL = f"""WITH {sales_rows()}, {current_prices()}, {leakage_rows()}, pm AS ({_PRICE_MART_SQL})
SELECT lk.line_id, lk.item_id, {norm('m.part')} AS part_key, lk.invoice_date, lk.document, lk.signed_qty, lk.net_sale,
       lk.profit, lk.margin, lk.list_price, lk.expected_sale, lk.shortfall, pm.blended_price AS supplier_price
FROM lk LEFT JOIN part_master m ON m.item_id = lk.item_id LEFT JOIN pm ON pm.item_id = lk.item_id
WHERE lk.invoice_date >= DATE '2024-01-01' AND lk.invoice_date < DATE '2026-07-01'"""

LATEST_SALE_PER_ITEM_SQL = """
SELECT item_id, line_id, invoice_date, CASE WHEN quantity <> 0 THEN net::DOUBLE / quantity::DOUBLE END AS unit_price,
       CASE WHEN net <> 0 AND cost IS NOT NULL THEN (net - cost)::DOUBLE / net::DOUBLE END AS margin, customer
FROM (SELECT *, gross - line_discount - global_discount AS net,
             row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) AS rn
      FROM invoice_lines WHERE status = 1 AND nature = 2
        AND invoice_date BETWEEN DATE '2023-07-01' AND DATE '2026-06-30') WHERE rn = 1"""

MONTHLY_SALES_SQL = f"""WITH {sales_rows()},
l AS (SELECT date_trunc('month', invoice_date)::DATE AS month, trim(business_unit) AS bu, net_sale, profit FROM sl),
a AS (SELECT month, bu, sum(net_sale) AS sales, sum(profit) AS profit FROM l GROUP BY month, bu
      UNION ALL SELECT month, 'ALL', sum(net_sale), sum(profit) FROM l GROUP BY month),
u AS (SELECT DISTINCT bu FROM l UNION SELECT 'ALL'),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM l)
SELECT m.month, u.bu AS business_unit, coalesce(a.sales, 0)::DECIMAL(38,6) AS sales,
       coalesce(a.profit, 0)::DECIMAL(38,6) AS profit,
       CASE WHEN coalesce(a.sales, 0) <> 0 THEN a.profit::DOUBLE / a.sales::DOUBLE END AS ratio
FROM m CROSS JOIN u LEFT JOIN a ON a.month = m.month AND a.bu = u.bu"""

SALES_BY_DIMENSION_SQL = f"""WITH {sales_rows()}, {attributes()},
l AS (SELECT sl.*, year(invoice_date) AS yr, pa.pricing_group, pa.model, pa.turnover
      FROM sl LEFT JOIN pa USING (item_id) WHERE year(invoice_date) IN (2026, 2025)),
g AS (SELECT 'site' AS dimension, site AS value, yr, net_sale, profit FROM l
      UNION ALL SELECT 'pricing_group', pricing_group, yr, net_sale, profit FROM l
      UNION ALL SELECT 'seller', seller, yr, net_sale, profit FROM l
      UNION ALL SELECT 'customer', customer, yr, net_sale, profit FROM l
      UNION ALL SELECT 'model', model, yr, net_sale, profit FROM l
      UNION ALL SELECT 'turnover', turnover, yr, net_sale, profit FROM l
      UNION ALL SELECT 'TOTAL', NULL, yr, net_sale, profit FROM l),
s AS (SELECT dimension, value, yr::INT AS year, sum(net_sale)::DECIMAL(38,6) AS sales,
             sum(profit)::DECIMAL(38,6) AS profit FROM g GROUP BY dimension, value, yr)
SELECT *, CASE WHEN sales <> 0 THEN profit::DOUBLE / sales::DOUBLE END AS ratio FROM s"""

YEAR_OVER_YEAR_SQL = f"""WITH {sales_rows()},
l AS (SELECT site, year(invoice_date) AS yr, net_sale, profit FROM sl WHERE year(invoice_date) IN (2025, 2026)),
per AS (SELECT site, sum(net_sale) FILTER (WHERE yr = 2025) AS nb, sum(profit) FILTER (WHERE yr = 2025) AS pb,
               sum(net_sale) FILTER (WHERE yr = 2026) AS nc, sum(profit) FILTER (WHERE yr = 2026) AS pc
        FROM l GROUP BY site),
top AS (SELECT * FROM per ORDER BY nb DESC NULLS LAST, site LIMIT 35),
both_ AS (SELECT * FROM top
          UNION ALL SELECT 'TOTAL', sum(nb), sum(pb), sum(nc), sum(pc) FROM top)
SELECT site, nb::DECIMAL(38,6) AS base_sales, nc::DECIMAL(38,6) AS comp_sales, (nc - nb)::DECIMAL(38,6) AS change,
       CASE WHEN nb <> 0 THEN (nc - nb)::DOUBLE / nb::DOUBLE END AS rel_change,
       (CASE WHEN nc <> 0 THEN pc::DOUBLE / nc::DOUBLE END - CASE WHEN nb <> 0 THEN pb::DOUBLE / nb::DOUBLE END) * 100
         AS margin_points
FROM both_"""

TRAILING_COMPARISON_SQL = f"""WITH {sales_rows()},
l AS (SELECT *, invoice_date >= DATE '2025-07-01' AS recent FROM sl
      WHERE invoice_date >= DATE '2024-07-01' AND invoice_date <= DATE '2026-06-30'),
a AS (SELECT warehouse, item_id,
             coalesce(sum(signed_qty) FILTER (WHERE recent), 0)::DECIMAL(18,4) AS recent_units,
             coalesce(sum(net_sale) FILTER (WHERE recent), 0)::DECIMAL(38,6) AS recent_value,
             coalesce(sum(signed_qty) FILTER (WHERE NOT recent), 0)::DECIMAL(18,4) AS prior_units,
             coalesce(sum(net_sale) FILTER (WHERE NOT recent), 0)::DECIMAL(38,6) AS prior_value
      FROM l GROUP BY warehouse, item_id)
SELECT warehouse, item_id, recent_units, recent_value,
       CASE WHEN recent_units <> 0 THEN recent_value::DOUBLE / recent_units::DOUBLE END AS recent_price,
       prior_units, prior_value,
       CASE WHEN prior_units <> 0 THEN prior_value::DOUBLE / prior_units::DOUBLE END AS prior_price FROM a"""

PARETO_SQL = f"""WITH {sales_rows()},
v AS (SELECT item_id, sum(net_sale)::DECIMAL(38,6) AS value FROM sl GROUP BY item_id HAVING sum(net_sale) > 0),
r AS (SELECT item_id, row_number() OVER (ORDER BY value DESC, item_id) AS rank, value,
             sum(value) OVER (ORDER BY value DESC, item_id ROWS UNBOUNDED PRECEDING) AS run,
             sum(value) OVER () AS total FROM v)
SELECT item_id, rank, value, run::DOUBLE * 100 / total::DOUBLE AS cum_pct,
       rank = 1 OR (run - value)::DOUBLE * 100 / total::DOUBLE < 80 AS in_cut FROM r"""

RECENT_SALES_SQL = """
SELECT item_id, rank::INT AS rank, line_id, invoice_date, customer FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY invoice_date DESC, line_id DESC) AS rank
  FROM invoice_lines WHERE status = 1) WHERE rank <= 20"""

DIMENSION_VALUES_SQL = """
WITH p AS (SELECT * FROM invoice_lines WHERE status = 1),
v AS (SELECT 'site' AS dimension, trim(site) AS value FROM p UNION SELECT 'warehouse', trim(warehouse) FROM p
      UNION SELECT 'seller', trim(seller) FROM p UNION SELECT 'customer', trim(customer) FROM p
      UNION SELECT 'business_unit', trim(business_unit) FROM p UNION SELECT 'list_id', trim(list_id) FROM p)
SELECT dimension, position::INT AS position, value FROM (
  SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position FROM v
  WHERE value IS NOT NULL AND value <> '') WHERE position <= 5000"""

FILTER_SALES_SQL = f"""WITH {sales_rows()}
SELECT line_id, site, invoice_date, customer, net_sale FROM sl
WHERE site IN ('BOG', 'MED') AND year(invoice_date) = 2025 AND net_sale BETWEEN 100 AND 1000000
  AND upper(customer) LIKE '%CLI0%'"""
