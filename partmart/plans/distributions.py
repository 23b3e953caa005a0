"""Distribution reports: pooled quartiles, margin summaries, histograms and quantile bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio
from ..functions.quantiles import batch_quantiles, quantiles
from ..operators import pricing as pr
from ..operators import audit as au
from ..operators import sales as sa
from ..sources.tables import Tables
from .duckdb_sql import audit_chain, first_prices, sales_rows


def pooled_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact interpolated quartiles and IQR of BR and USA supplier prices pooled together."""
    first = pr.first_price_per_key(Tables(spark, root).supplier_lists)
    vals = first.where(F.col("origin").isin("BR", "USA") & (F.col("price") > 0))
    q = batch_quantiles(vals, "price", [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    return q.select("q1", "q2", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), "n")


def _margins(t: Tables) -> DataFrame:
    return sa.sales_lines(t.invoice_lines).where(F.col("margin").isNotNull())


def distribution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, deviation, percentiles and outlier fences of line margins per business unit and overall."""
    lines = _margins(Tables(spark, root)).select(F.trim("business_unit").alias("business_unit"), "margin")
    # the lines are read once, into counts of equal margins that count for their unit and for all
    counts = lines.groupBy("business_unit", "margin").agg(F.count("*").alias("lines"))
    both = counts.withColumn("business_unit", F.explode(F.array("business_unit", F.lit("ALL"))))
    names = ["p05", "q1", "median", "q3", "p90", "p95"]
    df = quantiles(both, "margin", [0.05, 0.25, 0.5, 0.75, 0.90, 0.95], ["business_unit"], names, "lines", moments=True)
    iqr = F.col("q3") - F.col("q1")
    return df.select("business_unit", "n", "mean", "stddev", *names,
                     (F.col("q1") - 1.5 * iqr).alias("low_fence"), (F.col("q3") + 1.5 * iqr).alias("high_fence"))


def margin_histogram(spark: SparkSession, root: str, bins: int = 30, tail: float = 0.01) -> DataFrame:
    """Equal-width histogram of line margins between the tail quantiles, with the modal bin."""
    lines = _margins(Tables(spark, root)).select("margin")
    q = batch_quantiles(lines, "margin", [tail, 1 - tail], ["_lo_q", "_hi_q"], empty=None)
    one = F.lit(1)
    kept = lines.withColumn("_one", one).join(F.broadcast(q.withColumn("_one", one)), "_one").where(
        (F.col("margin") >= F.col("_lo_q")) & (F.col("margin") <= F.col("_hi_q")))
    rng = kept.agg(F.min("margin").alias("_min"), F.max("margin").alias("_max"))
    width = (F.col("_max") - F.col("_min")) / bins
    b = F.when(width > 0, F.least(F.floor((F.col("margin") - F.col("_min")) / width) + 1, F.lit(bins))).otherwise(1)
    counts = (kept.drop("_one").withColumn("_one", one).join(F.broadcast(rng.withColumn("_one", one)), "_one")
              .groupBy(b.cast("int").alias("bin")).agg(F.count("*").alias("n")))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_min", "_max").where(
        F.col("_min").isNotNull())
    w = (F.col("_max") - F.col("_min")) / bins
    df = grid.join(counts, "bin", "left").select(
        "bin", (F.col("_min") + (F.col("bin") - 1) * w).alias("lower"), (F.col("_min") + F.col("bin") * w).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    mode = Window.orderBy(F.desc("n"), F.asc("bin"))
    return df.withColumn("is_mode", F.row_number().over(mode) == 1)


def quantile_bin_stats(spark: SparkSession, root: str, q: int = 10) -> DataFrame:
    """Mean, median and lower-quartile line margin per decile of unit price (equal edges merge)."""
    lines = _margins(Tables(spark, root)).where(F.col("signed_qty") > 0)
    lines = lines.select(ratio(F.col("net_sale"), F.col("signed_qty")).alias("unit_price"), "margin").where(
        F.col("unit_price").isNotNull())
    return binned_stats(lines, "unit_price", "margin", q, {"median": 0.5, "q1": 0.25})


def binned_stats(df: DataFrame, by: str, value: str, q: int, probs: dict[str, float]) -> DataFrame:
    """Count, mean and quantiles of ``value`` per q-quantile bin of ``by``; equal edges merge.

    Edges are the interpolated quantiles 0, 1/q, ..., 1 of ``by``; a row goes to
    the bin (lower, upper], the first bin closed.
    """
    names = [f"e{i}" for i in range(q + 1)]
    edges = batch_quantiles(df, by, [i / q for i in range(q + 1)], names, empty=None)
    edges = edges.select(F.array_sort(F.array_distinct(F.array(*names))).alias("_edges")).where(
        F.col("_edges")[0].isNotNull())
    one = F.lit(1)
    rows = df.withColumn("_one", one).join(F.broadcast(edges.withColumn("_one", one)), "_one")
    bin_ = F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col(by))))
    rows = rows.withColumn("bin", F.least(bin_, F.greatest(F.size("_edges") - 1, F.lit(1))).cast("int"))
    stats = rows.groupBy("bin").agg(F.count("*").alias("n"), F.avg(value).alias("mean"),
                                    F.first("_edges").alias("_edges"))
    qs = quantiles(rows, value, list(probs.values()), ["bin"], list(probs)).drop("n")
    out = stats.join(qs, "bin", "left")
    return out.select("bin", F.get("_edges", F.col("bin") - 1).alias("lower"),
                      F.get("_edges", F.col("bin")).alias("upper"), "n", "mean", *probs)


def purchase_interval_bins(spark: SparkSession, root: str, q: int = 8) -> DataFrame:
    """Landed purchase price change per octile of days between an item's last two purchases.

    For items with both a previous purchase and a price change: mean and upper
    quartile of the change in percent per bin of days between the purchases,
    showing whether long gaps between purchases bring larger price moves.
    """
    var = au.purchase_variation(au.last_two_purchases(Tables(spark, root).import_lines))
    rows = var.where(F.col("days_between").isNotNull() & F.col("landed_change").isNotNull()).select(
        F.col("days_between").cast("double").alias("days"), (F.col("landed_change") * 100).alias("change_pct"))
    return binned_stats(rows, "days", "change_pct", q, {"q3": 0.75})


POOLED_QUARTILES_SQL = f"""WITH {first_prices()},
v AS (SELECT price::DOUBLE AS p FROM fp WHERE origin IN ('BR', 'USA') AND price > 0),
q AS (SELECT coalesce(quantile_cont(p, 0.25), 0) AS q1, coalesce(quantile_cont(p, 0.5), 0) AS q2,
             coalesce(quantile_cont(p, 0.75), 0) AS q3, count(*) AS n FROM v)
SELECT q1, q2, q3, q3 - q1 AS iqr, n FROM q"""

DISTRIBUTION_SUMMARY_SQL = f"""WITH {sales_rows()},
l AS (SELECT trim(business_unit) AS bu, margin FROM sl WHERE margin IS NOT NULL),
b AS (SELECT * FROM l UNION ALL SELECT 'ALL', margin FROM l),
s AS (SELECT bu AS business_unit, count(*) AS n, avg(margin) AS mean, stddev_samp(margin) AS stddev,
             quantile_cont(margin, 0.05) AS p05, quantile_cont(margin, 0.25) AS q1, quantile_cont(margin, 0.5) AS median,
             quantile_cont(margin, 0.75) AS q3, quantile_cont(margin, 0.9) AS p90, quantile_cont(margin, 0.95) AS p95
      FROM b GROUP BY bu)
SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence FROM s"""

MARGIN_HISTOGRAM_SQL = f"""WITH {sales_rows()},
m AS (SELECT margin FROM sl WHERE margin IS NOT NULL),
q AS (SELECT quantile_cont(margin, 0.01) AS lo, quantile_cont(margin, 0.99) AS hi FROM m),
k AS (SELECT margin FROM m, q WHERE margin >= lo AND margin <= hi),
r AS (SELECT min(margin) AS mn, max(margin) AS mx FROM k),
c AS (SELECT (CASE WHEN (mx - mn) / 30 > 0 THEN least(floor((margin - mn) / ((mx - mn) / 30)) + 1, 30) ELSE 1 END)::INT
               AS bin, count(*) AS n FROM k, r GROUP BY 1),
g AS (SELECT unnest(range(1, 31))::INT AS bin, mn, mx FROM r WHERE mn IS NOT NULL),
o AS (SELECT g.bin, mn + (g.bin - 1) * ((mx - mn) / 30) AS lower, mn + g.bin * ((mx - mn) / 30) AS upper,
             coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (bin))
SELECT *, row_number() OVER (ORDER BY n DESC, bin) = 1 AS is_mode FROM o"""

QUANTILE_BIN_STATS_SQL = f"""WITH {sales_rows()},
l AS (SELECT CASE WHEN signed_qty <> 0 THEN net_sale::DOUBLE / signed_qty::DOUBLE END AS up, margin
      FROM sl WHERE margin IS NOT NULL AND signed_qty > 0),
l2 AS (SELECT * FROM l WHERE up IS NOT NULL),
e AS (SELECT list_sort(list_distinct([{", ".join(f"quantile_cont(up, {i / 10})" for i in range(11))}])) AS edges
      FROM l2),
b AS (SELECT l2.*, edges, least(greatest(1, len(list_filter(edges, lambda x: x < up))),
                                greatest(len(edges) - 1, 1))::INT AS bin
      FROM l2, e WHERE edges[1] IS NOT NULL)
SELECT bin, edges[bin] AS lower, edges[bin + 1] AS upper, count(*) AS n, avg(margin) AS mean,
       quantile_cont(margin, 0.5) AS median, quantile_cont(margin, 0.25) AS q1 FROM b GROUP BY bin, edges"""

PURCHASE_INTERVAL_BINS_SQL = f"""WITH {audit_chain()},
l2x AS (SELECT days_between::DOUBLE AS days, landed_change * 100 AS change_pct FROM var
        WHERE days_between IS NOT NULL AND landed_change IS NOT NULL),
e AS (SELECT list_sort(list_distinct([{", ".join(f"quantile_cont(days, {i / 8})" for i in range(9))}])) AS edges
      FROM l2x),
b AS (SELECT l2x.*, edges, least(greatest(1, len(list_filter(edges, lambda x: x < days))),
                                 greatest(len(edges) - 1, 1))::INT AS bin
      FROM l2x, e WHERE edges[1] IS NOT NULL)
SELECT bin, edges[bin] AS lower, edges[bin + 1] AS upper, count(*) AS n, avg(change_pct) AS mean,
       quantile_cont(change_pct, 0.75) AS q3 FROM b GROUP BY bin, edges"""
