"""Margin analytics over stock rows priced at a sale list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import ratio

# Margin bands in percent, closed on the left; the first has no lower edge.
MARGIN_BANDS = [("<15", None, 15.0), ("15-30", 15.0, 30.0), ("30-50", 30.0, 50.0),
                ("50-60", 50.0, 60.0), (">=60", 60.0, None)]
NO_DATA_BAND = "no data"


def margin_band(margin: Column) -> Column:
    """Band label of a margin percent; NULL margin is 'no data'."""
    expr = F.when(margin.isNull(), F.lit(NO_DATA_BAND))
    for label, lo, hi in MARGIN_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (margin >= lo)
        if hi is not None:
            cond = cond & (margin < hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def band_labels() -> list[str]:
    return [b[0] for b in MARGIN_BANDS] + [NO_DATA_BAND]


def margin_kpis(priced_stock: DataFrame) -> DataFrame:
    """Distinct items, units, value, margin amount, margin percent and mean cost; NULL counts 0."""
    q = F.coalesce(F.col("on_hand"), F.lit(0))
    c = F.coalesce(F.col("unit_cost"), F.lit(0))
    p = F.coalesce(F.col("price"), F.lit(0))
    agg = priced_stock.agg(F.count_distinct("item_id").alias("items"),
                           F.sum(q).cast("decimal(18,4)").alias("units"),
                           F.sum(q * c).cast("double").alias("value"),
                           F.sum(q * p).cast("double").alias("_qp"))
    return agg.select("items", "units", "value", (F.col("_qp") - F.col("value")).alias("margin"),
                      (100 * (1 - ratio(F.col("value"), F.col("_qp")))).alias("margin_pct"),
                      ratio(F.col("value"), F.col("units")).alias("mean_cost"))
