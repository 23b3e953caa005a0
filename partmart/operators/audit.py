"""Stock-cost audit: list prices, stock margins, cost tiers, purchase variation and severity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import ratio, round_half_up
from ..functions.quantiles import batch_quantiles
from ..params import AS_OF, AUDIT_FACTORS, AlertParams, SeverityThresholds
from .origins import factor_of, priced_origin_of_country

# Order of the severity levels, worst first; "no data" sorts after all others.
SEVERITY_RANK = {"critical": 4, "moderate-high": 3, "moderate-low": 2, "aligned": 0, "no data": -1}


def _one_row_join(df: DataFrame, one: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one.withColumn("_one", F.lit(1))), "_one").drop("_one")


def current_list_price(history: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Most recently activated price per item and list (same-day ties: larger id); NULL prices kept."""
    rows = history.where(F.col("activated_on") <= F.lit(as_of)).select(
        "item_id", F.trim("list_id").alias("list_id"), "id", "activated_on", "price")
    best = rows.groupBy("item_id", "list_id").agg(
        F.max_by(F.struct("price", "activated_on"), F.struct("activated_on", "id")).alias("r"))
    return best.select("item_id", "list_id", F.col("r.price").alias("price"), F.col("r.activated_on").alias("activated_on"))


def list_price_of(history: DataFrame, list_id: str, as_of: dt.date = AS_OF) -> DataFrame:
    """(item_id, list_price) on one list."""
    cur = current_list_price(history, as_of)
    return cur.where(F.col("list_id") == list_id).select("item_id", F.col("price").alias("list_price"))


def stock_margins(stock: DataFrame, history: DataFrame, lists=("09", "04"), as_of: dt.date = AS_OF) -> DataFrame:
    """Per stock row and sale list: available units, margin against the list and idle days."""
    prices = current_list_price(history, as_of).where(F.col("list_id").isin(list(lists)))
    rows = stock.withColumn("list_id", F.explode(F.array(*[F.lit(x) for x in lists])))
    df = rows.join(prices.select("item_id", "list_id", "price"), ["item_id", "list_id"], "left")
    margin = F.when((F.col("price") != 0) & F.col("unit_cost").isNotNull(),
                    ratio((F.col("price") - F.col("unit_cost")) * 100, F.col("price")))
    latest = F.greatest("last_purchase", "last_sale", "last_issue")
    idle = F.when(latest.isNotNull(), F.datediff(F.lit(as_of), latest)).otherwise(
        F.datediff(F.lit(as_of), F.col("last_receipt")))
    return df.select("item_id", "site", "warehouse", "list_id",
                     (F.col("on_hand") - F.col("committed")).cast("decimal(18,4)").alias("available"),
                     F.col("price").cast("decimal(18,6)").alias("price"), margin.alias("margin"),
                     idle.cast("int").alias("idle_days"), "on_hand", "unit_cost")


def cost_tiers(stock: DataFrame) -> DataFrame:
    """Low, middle and high unit-cost tier per item across its warehouses.

    Rows with stock on hand are used when the item has any, else all rows. A cost
    is valid above 0. The middle tier needs three distinct valid costs and is the
    stock-weighted mean of the rows strictly between low and high.
    """
    by_item = Window.partitionBy("item_id")
    df = stock.select("item_id", "on_hand", "unit_cost").withColumn(
        "_stocked", F.max((F.col("on_hand") > 0).cast("int")).over(by_item))
    df = df.withColumn("_used", (F.col("_stocked") == 0) | (F.col("on_hand") > 0))
    valid = F.col("_used") & (F.col("unit_cost") > 0)
    df = (df.withColumn("_lo", F.min(F.when(valid, F.col("unit_cost"))).over(by_item))
            .withColumn("_hi", F.max(F.when(valid, F.col("unit_cost"))).over(by_item)))
    inner = valid & (F.col("unit_cost") > F.col("_lo")) & (F.col("unit_cost") < F.col("_hi"))
    agg = df.groupBy("item_id").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"),
        F.count_distinct(F.when(valid, F.col("unit_cost"))).alias("_ncost"),
        F.sum(F.when(inner, F.col("on_hand") * F.col("unit_cost"))).alias("_mid_value"),
        F.sum(F.when(inner, F.col("on_hand"))).alias("_mid_qty"),
        F.sum("on_hand").alias("total_stock"),
        F.sum(F.col("_used").cast("int")).alias("n_warehouses"))
    mid = F.when((F.col("_ncost") >= 3) & (F.col("_mid_qty") != 0), F.try_divide("_mid_value", "_mid_qty"))
    return agg.select(
        "item_id",
        F.coalesce("_lo", F.lit(0)).cast("decimal(18,6)").alias("low_cost"),
        mid.cast("decimal(18,6)").alias("mid_cost"),
        F.coalesce("_hi", "_lo", F.lit(0)).cast("decimal(18,6)").alias("high_cost"),
        F.col("total_stock").cast("decimal(18,4)").alias("total_stock"),
        F.col("n_warehouses").cast("int").alias("n_warehouses"),
        F.col("_ncost").alias("n_costs"))


def collapse_imports(imports: DataFrame) -> DataFrame:
    """Closed imports collapsed per (item, import document): the max of each column."""
    closed = imports.where(F.col("status") == 4)
    return closed.groupBy("item_id", "import_id").agg(
        F.max("import_date").alias("import_date"), F.max("unit_usd").alias("unit_usd"),
        F.max("fx").alias("fx"), F.max(F.trim("country")).alias("country"))


def last_two_purchases(imports: DataFrame) -> DataFrame:
    """Latest and previous import of each item side by side (by date, then import id, descending).

    Two aggregations instead of a window: partial aggregation keeps an item with
    very many imports from landing whole in one task.
    """
    per_import = collapse_imports(imports)
    rec = F.struct("import_date", "import_id", "unit_usd", "fx", "country")
    last = per_import.groupBy("item_id").agg(F.max(rec).alias("last"))
    older = (per_import.join(last, "item_id")
             .where(F.struct("import_date", "import_id") < F.struct("last.import_date", "last.import_id")))
    prev = older.groupBy("item_id").agg(F.max(rec).alias("prev"))
    both = last.join(prev, "item_id", "left")
    return both.select(
        "item_id", F.col("last.import_id").alias("last_import"), F.col("last.import_date").alias("last_date"),
        F.col("last.unit_usd").alias("last_usd"), F.col("last.fx").alias("last_fx"),
        F.col("last.country").alias("last_country"),
        F.col("prev.import_id").alias("prev_import"), F.col("prev.import_date").alias("prev_date"),
        F.col("prev.unit_usd").alias("prev_usd"), F.col("prev.fx").alias("prev_fx"),
        F.col("prev.country").alias("prev_country"))


def landed_local(usd: Column, fx: Column, country: Column, factors: dict) -> Column:
    """round(round(usd x fx, 2) x factor of the country's region, 2)."""
    local = F.round(usd * fx, 2)
    factor = factor_of(priced_origin_of_country(country), factors).cast("decimal(10,4)")
    return F.round(local * factor, 2).cast("decimal(18,2)")


def _rel_change(new: Column, old: Column) -> Column:
    return F.try_divide((new - old).cast("double"), old.cast("double"))


def purchase_variation(last_two: DataFrame, factors: dict = AUDIT_FACTORS) -> DataFrame:
    """Days between the last two purchases and the relative change in USD, rate and landed price."""
    x_last = landed_local(F.col("last_usd"), F.col("last_fx"), F.col("last_country"), factors)
    x_prev = landed_local(F.col("prev_usd"), F.col("prev_fx"), F.col("prev_country"), factors)
    df = last_two.withColumn("landed_local", x_last).withColumn("_prev_local", x_prev)

    def change(a, b):
        return F.when(F.col(b) != 0, _rel_change(F.col(a), F.col(b)))

    return df.select(
        "item_id", F.datediff("last_date", "prev_date").cast("int").alias("days_between"),
        change("last_usd", "prev_usd").alias("usd_change"), change("last_fx", "prev_fx").alias("fx_change"),
        "landed_local", change("landed_local", "_prev_local").alias("landed_change"),
        "last_date", "last_usd")


def cost_gap(tiers: DataFrame, variation: DataFrame) -> DataFrame:
    """Worst absolute and relative gap between the last landed price and the low/high stock cost."""
    df = tiers.join(variation.select("item_id", "landed_local", "landed_change"), "item_id", "left")
    x, lo, hi = F.col("landed_local"), F.col("low_cost"), F.col("high_cost")
    gap = F.greatest(F.abs(lo - x), F.abs(hi - x))

    def rel(c):
        return F.coalesce(F.when(c != 0, F.try_divide(F.abs(x - c), c)), F.lit(0))

    rel_gap = F.when(x.isNotNull(), F.round(F.greatest(rel(lo), rel(hi)), 4))
    return df.withColumn("gap", F.when(x.isNotNull(), gap).cast("decimal(18,6)")).withColumn(
        "rel_gap", rel_gap.cast("decimal(18,4)"))


def _severity(gap: Column, rel: Column, q1: Column, med: Column, q3: Column, th: SeverityThresholds) -> Column:
    iqr = q3 - q1
    return (F.when(gap.isNull(), F.lit("no data"))
            .when((gap >= q3 + th.critical_iqr * iqr) & (rel >= th.critical_rel), F.lit("critical"))
            .when((gap >= q3) & (rel >= th.moderate_high_rel), F.lit("moderate-high"))
            .when((gap >= med) & (rel >= th.moderate_low_rel), F.lit("moderate-low"))
            .otherwise(F.lit("aligned")))


def severity_rank(severity: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(severity == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def cost_severity(gaps: DataFrame, th: SeverityThresholds = SeverityThresholds()) -> DataFrame:
    """Five-level severity from the batch's exact quartiles of the gap and relative thresholds."""
    q = batch_quantiles(gaps, "gap", [0.25, 0.5, 0.75], ["_q1", "_q2", "_q3"])
    df = _one_row_join(gaps, q.drop("n"))
    sev = _severity(F.col("gap").cast("double"), F.col("rel_gap").cast("double"),
                    F.col("_q1"), F.col("_q2"), F.col("_q3"), th)
    return df.withColumn("severity", sev).withColumn("severity_rank", severity_rank(F.col("severity"))) \
             .drop("_q1", "_q2", "_q3")


def gap_sketches(gaps: DataFrame, parts: int = 64, size: int = 1000) -> DataFrame:
    """One KLL sketch of the cost gaps per ``part`` of the items, to be merged into the quartiles of any choice of parts.

    With ``size`` 1000 a quantile's rank is off by less than half a percent of all gaps.
    """
    known = gaps.where(F.col("gap").isNotNull())
    return known.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part")).agg(
        F.kll_sketch_agg_double(F.col("gap").cast("double"), F.lit(size)).alias("sketch"), F.count("*").alias("n"))


def approx_cost_severity(gaps: DataFrame, sketches: DataFrame, th: SeverityThresholds = SeverityThresholds()) -> DataFrame:
    """As ``cost_severity`` with the quartiles of the merged ``gap_sketches``: the gaps are neither sorted nor read for them."""
    whole = sketches.agg(F.kll_merge_agg_double("sketch").alias("_all"), F.count("*").alias("_parts"))
    known = F.when(F.col("_parts") > 0, F.col("_all"))
    q = whole.select(*[F.coalesce(F.kll_sketch_get_quantile_double(known, F.lit(rank)), F.lit(0.0)).alias(name)
                       for name, rank in (("_q1", 0.25), ("_q2", 0.5), ("_q3", 0.75))])
    df = _one_row_join(gaps, q)
    sev = _severity(F.col("gap").cast("double"), F.col("rel_gap").cast("double"),
                    F.col("_q1"), F.col("_q2"), F.col("_q3"), th)
    return df.withColumn("severity", sev).drop("_q1", "_q2", "_q3")


def alert_score(gaps: DataFrame, p: AlertParams = AlertParams()) -> DataFrame:
    """Risk score, significant-change flag and quadrant from price change and cost gap (percent)."""
    pc = F.coalesce(F.abs(F.col("landed_change")) * 100, F.lit(0.0)).cast("double")
    cc = F.coalesce(F.col("rel_gap").cast("double") * 100, F.lit(0.0))
    df = gaps.withColumn("p", pc).withColumn("c", cc)
    pt, ct = F.col("p") >= p.price_threshold, F.col("c") >= p.cost_threshold
    return (df.withColumn("score", F.col("p") * p.price_weight + F.col("c") * p.cost_weight)
              .withColumn("significant", pt | ct)
              .withColumn("quadrant", F.when(pt & ct, "both").when(pt, "price").when(ct, "cost").otherwise("none")))


def priority_index(df: DataFrame, focus: str = "cost") -> Column:
    """Severity-boosted priority: 0.60 focus + 0.25 other + 0.15 score, x1.5 critical, x1.2 moderate-high."""
    f, o = (F.col("c"), F.col("p")) if focus == "cost" else (F.col("p"), F.col("c"))
    base = f * 0.60 + o * 0.25 + F.col("score") * 0.15
    boost = F.when(F.col("severity") == "critical", 1.5).when(F.col("severity") == "moderate-high", 1.2).otherwise(1.0)
    return base * boost
