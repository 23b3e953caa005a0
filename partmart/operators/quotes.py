"""Quotes: best landed offer, replacement price, quote sheet gaps and quote risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import ratio, round_half_up
from ..params import ORIGINS, QuoteParams
from .origins import factor_of, priced_origin_of_country

ORIGIN_PRIORITY = {"BR": 0, "USA": 1, "EUR": 2}


def best_origin(items: DataFrame, first_prices: DataFrame, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Cheapest landed offer with stock above ``min_stock`` per item; ties go BR, USA, EUR."""
    offers = first_prices.where((F.col("price") > 0) & (F.col("stock") > p.min_stock))
    prio = F.when(F.col("origin") == "BR", 0).when(F.col("origin") == "USA", 1).otherwise(2)
    landed = F.col("price").cast("decimal(18,6)") * factor_of(F.col("origin"), p.factors).cast("decimal(10,4)")
    offers = offers.select("part_key", "origin", "price", "stock", landed.alias("landed"), prio.alias("_prio"))
    best = offers.groupBy("part_key").agg(F.min_by(F.struct("origin", "price", "stock", "landed"),
                                                   F.struct("landed", "_prio")).alias("b"))
    out = items.join(best, "part_key", "left")
    return out.select("item_id", F.col("b.origin").alias("best_origin"),
                      F.col("b.price").cast("decimal(18,2)").alias("best_price"),
                      F.col("b.stock").alias("best_stock"),
                      round_half_up(F.col("b.landed"), 2).alias("base_usd"))


def held_margin(margin: float) -> float:
    return min(max(margin, 0.01), 0.95)


def replacement_price(best: DataFrame, last_purchase: DataFrame, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Local replacement cost and sale price: best offer, else last purchase x its country's factor."""
    m = held_margin(p.margin)
    lp = last_purchase.select("item_id", "last_usd", "last_country")
    df = best.join(lp, "item_id", "left")
    fallback = F.col("last_usd").cast("double") * factor_of(priced_origin_of_country(F.col("last_country")), p.factors)
    base = F.coalesce(F.col("base_usd").cast("double"), fallback)
    source = F.when(F.col("base_usd").isNotNull(), "offer").when(fallback.isNotNull(), "last purchase")
    return (df.withColumn("source", source).withColumn("base", base)
              .withColumn("cost_local", F.col("base") * p.rate)
              .withColumn("price_local", F.col("cost_local") / (1 - m)))


def pct_gap(a: Column, b: Column) -> Column:
    """100 x |a - b| / max(a, b), 2 places; NULL when an input is missing or the divisor is 0."""
    return F.round(ratio(F.abs(a - b) * 100, F.greatest(a, b)), 2)


def quote_sheet(quotes: DataFrame, tiers: DataFrame, list_prices: DataFrame, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Inventory floor price, stock value and gap percentages per quoted item."""
    df = quotes.join(tiers.select("item_id", "low_cost", "high_cost", "total_stock"), "item_id", "left") \
               .join(list_prices, "item_id", "left")
    low, high = F.col("low_cost").cast("double"), F.col("high_cost").cast("double")
    stock = F.col("total_stock").cast("double")
    floor = F.when((stock > 0) & (low > 0), low / (1 - p.floor_margin))
    return (df.withColumn("floor_price", floor)
              .withColumn("stock_value", stock * low)
              .withColumn("cost_gap_pct", F.round(ratio((high - low) * 100, low), 2))
              .withColumn("price_vs_floor_pct", pct_gap(F.col("price_local"), F.col("floor_price")))
              .withColumn("list_vs_price_pct", pct_gap(F.col("list_price").cast("double"), F.col("price_local"))))


def quote_risk(sheet: DataFrame) -> DataFrame:
    """Recommended price, alert score and status of each quote line, as the user guide describes.

    Recommended = the larger of sale price and floor. Score: cost gap over 35% +2;
    offer spread over 35% +2 or over 55% +4; last sale against price or last
    purchase against cost over 40% +2, +1 more if both; price wins and sits over
    20% from the floor +2; floor wins and price is under half of it +1.
    Status: 0 OK, 1 OK with notes, 2 to 4 review, 5 or more or no inputs blocked;
    the last two withhold the recommended price.
    """
    price, floor = F.col("price_local"), F.col("floor_price")
    rec = F.greatest(price, floor)
    spread = F.col("offer_spread_pct")
    sale_gap = pct_gap(F.col("last_sale_price"), price) > 40
    buy_gap = pct_gap(F.col("last_purchase_local"), F.col("cost_local")) > 40
    sale_gap, buy_gap = F.coalesce(sale_gap, F.lit(False)), F.coalesce(buy_gap, F.lit(False))
    terms = [
        F.when(F.col("cost_gap_pct") > 35, 2).otherwise(0),
        F.when(spread > 55, 4).when(spread > 35, 2).otherwise(0),
        F.when(sale_gap | buy_gap, 2).otherwise(0) + F.when(sale_gap & buy_gap, 1).otherwise(0),
        F.when(floor.isNotNull() & (price >= floor) & (F.col("price_vs_floor_pct") > 20), 2).otherwise(0),
        F.when(floor.isNotNull() & (floor > price) & (price < floor / 2), 1).otherwise(0),
    ]
    score = sum(terms)
    no_inputs = price.isNull() & floor.isNull()
    status = (F.when(no_inputs | (score >= 5), "blocked").when(score >= 2, "review")
              .when(score == 1, "ok with notes").otherwise("ok"))
    df = sheet.withColumn("alert_score", score.cast("int")).withColumn("status", status)
    return df.withColumn("recommended_price", F.when(F.col("status").isin("ok", "ok with notes"), rec))


def offer_spread(first_prices: DataFrame, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Per part key: percent spread of BR/USA landed offers (EUR counted only when it is the cheapest)."""
    landed = F.col("price").cast("double") * factor_of(F.col("origin"), p.factors)
    o = first_prices.where(F.col("price") > 0).select("part_key", "origin", landed.alias("landed"))
    agg = o.groupBy("part_key").agg(
        F.max(F.when(F.col("origin") != "EUR", F.col("landed"))).alias("_hi_core"),
        F.min(F.when(F.col("origin") != "EUR", F.col("landed"))).alias("_lo_core"),
        F.min("landed").alias("_lo_all"), F.min(F.when(F.col("origin") == "EUR", F.col("landed"))).alias("_eur"))
    eur_wins = F.col("_eur").isNotNull() & (F.col("_eur") <= F.coalesce(F.col("_lo_core"), F.col("_eur")))
    hi = F.greatest(F.col("_hi_core"), F.when(eur_wins, F.col("_eur")))
    lo = F.least(F.col("_lo_core"), F.when(eur_wins, F.col("_eur")))
    return agg.select("part_key", pct_gap(hi, lo).alias("offer_spread_pct"))
