"""Demand allocation across sourcing origins, cheapest landed offer first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .origins import factor_of


def _fill(offers: DataFrame, key: str, demand: str, cap: float | None) -> DataFrame:
    """Units taken from each offer when filling ``demand`` in ascending cost order."""
    w = Window.partitionBy(key).orderBy("landed", "origin").rowsBetween(Window.unboundedPreceding, -1)
    avail = F.col("stock").cast("double")
    if cap is not None:
        avail = F.least(avail, F.col(demand) * cap)
    df = offers.withColumn("_avail", avail).withColumn("_before", F.coalesce(F.sum("_avail").over(w), F.lit(0.0)))
    return df.withColumn("units", F.greatest(F.lit(0.0), F.least(F.col("_avail"), F.col(demand) - F.col("_before"))))


def allocate(items: DataFrame, offers: DataFrame, factors: dict, max_share: float | None = None) -> DataFrame:
    """Per item with demand: units per origin, unmet units, expected/pessimistic/optimistic cost, alerts.

    ``items`` has item_id, part_key, demand; ``offers`` has origin, part_key, price, stock.
    """
    o = offers.select("part_key", "origin", (F.col("price").cast("double") * factor_of(F.col("origin"), factors)).alias("landed"),
                      "stock")
    base = items.select("item_id", "part_key", F.col("demand").cast("double").alias("demand")).join(o, "part_key")
    filled = _fill(base, "item_id", "demand", max_share)
    cheapest = Window.partitionBy("item_id").orderBy("landed", "origin")
    ranked = filled.withColumn("_pos", F.row_number().over(cheapest))
    pess = _fill(ranked.where(F.col("_pos") > 1).drop("units", "_avail", "_before"), "item_id", "demand", max_share)
    main = ranked.groupBy("item_id").agg(
        F.first("demand").alias("demand"),
        *[F.sum(F.when(F.col("origin") == x, F.col("units")).otherwise(0.0)).alias(f"units_{x.lower()}")
          for x in ("BR", "USA", "EUR")],
        F.sum("units").alias("_filled"), F.sum(F.col("units") * F.col("landed")).alias("_value"),
        F.min("landed").alias("optimistic_cost"), F.count("*").alias("_offers"),
        F.max_by("origin", F.struct(F.col("units"), -F.col("landed"))).alias("_top_origin"),
        F.max("units").alias("_top_units"))
    p = pess.groupBy("item_id").agg(F.sum("units").alias("_pf"), F.sum(F.col("units") * F.col("landed")).alias("_pv"))
    df = main.join(p, "item_id", "left")
    unmet = F.greatest(F.lit(0.0), F.col("demand") - F.col("_filled"))
    alerts = F.array_compact(F.array(
        F.when(unmet > 0, F.lit("unmet demand")),
        F.when(F.col("_offers") == 1, F.lit("single origin")),
        F.when((F.col("_filled") > 0) & (F.col("_top_units") / F.col("_filled") > 0.8) & (F.col("_offers") > 1),
               F.lit("concentrated")),
        F.when(F.col("_pf").isNull() | (F.col("_pf") < F.col("demand")), F.lit("no backup for full demand"))))
    return df.select("item_id", "demand", "units_br", "units_usa", "units_eur", unmet.alias("unmet"),
                     F.when(F.col("_filled") > 0, F.col("_value") / F.col("_filled")).alias("expected_cost"),
                     F.when(F.col("_pf") > 0, F.col("_pv") / F.col("_pf")).alias("pessimistic_cost"),
                     "optimistic_cost", alerts.alias("alerts"))
