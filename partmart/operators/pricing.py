"""Supplier price lists, part families and the blended supplier price per item."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import norm_key
from ..functions.numbers import round_half_up
from ..params import AS_OF, ORIGINS, PIPELINE_FACTORS
from .origins import share_origin_of_country


def supplier_rows(lists: DataFrame) -> DataFrame:
    """Supplier list rows with an upper-cased origin and a normalised key; blank keys dropped."""
    return (lists.select("ordinal", F.upper(F.trim("origin")).alias("origin"),
                         norm_key("part").alias("part_key"), "price", "stock")
            .where(F.col("part_key").isNotNull()))


def first_price_per_key(lists: DataFrame) -> DataFrame:
    """The first row in file order per (origin, key); price rounded to 2 places half up."""
    first = supplier_rows(lists).groupBy("origin", "part_key").agg(
        F.min_by(F.struct("ordinal", "price", "stock"), F.col("ordinal")).alias("r"))
    return first.select("origin", "part_key", "r.ordinal",
                        round_half_up(F.col("r.price"), 2).alias("price"), "r.stock")


def dedupe_supplier_rows(lists: DataFrame) -> DataFrame:
    """The richest row per (origin, key): most stock, then highest price (NULL lowest), then first."""
    rows = supplier_rows(lists)
    rank = F.struct(F.col("stock").isNotNull(), F.coalesce("stock", F.lit(0)),
                    F.col("price").isNotNull(), F.coalesce("price", F.lit(0)), -F.col("ordinal"))
    best = rows.groupBy("origin", "part_key").agg(
        F.max_by(F.struct("ordinal", "price", "stock"), rank).alias("r"))
    return best.select("origin", "part_key", "r.ordinal", "r.price", "r.stock")


def consolidate_prices(first: DataFrame) -> DataFrame:
    """One row per key found in any list with price and stock per origin side by side."""
    aggs = []
    for o in ORIGINS:
        aggs.append(F.max(F.when(F.col("origin") == o, F.col("price"))).alias(f"price_{o.lower()}"))
    for o in ORIGINS:
        aggs.append(F.max(F.when(F.col("origin") == o, F.col("stock"))).alias(f"stock_{o.lower()}"))
    aggs.append(F.max(F.when(F.col("origin").isin(list(ORIGINS)), 1)).alias("_listed"))
    wide = first.groupBy("part_key").agg(*aggs).where(F.col("_listed").isNotNull()).drop("_listed")
    total = sum(F.coalesce(F.col(f"stock_{o.lower()}"), F.lit(0)) for o in ORIGINS)
    return wide.withColumn("total_stock", total.cast("bigint"))


def origin_shares(imports: DataFrame, as_of: dt.date = AS_OF, start: dt.date | None = None) -> DataFrame:
    """Units and 0-to-1 share per origin of closed imports since 1 January two years back.

    Other countries drop out; all shares are 0 when the item has no such imports.
    Every item of ``imports`` gets a row.
    """
    start = start or dt.date(as_of.year - 2, 1, 1)
    origin = share_origin_of_country("country")
    in_window = ((F.col("status") == 4) & (F.col("import_date") >= F.lit(start))
                 & (F.col("import_date") <= F.lit(as_of)))
    agg = imports.groupBy("item_id").agg(
        *[F.sum(F.when(in_window & (origin == o), F.col("quantity"))).alias(f"units_{o.lower()}")
          for o in ORIGINS])
    units = [F.coalesce(F.col(f"units_{o.lower()}"), F.lit(0)).cast("decimal(18,4)") for o in ORIGINS]
    out = agg.select("item_id", *[u.alias(f"units_{o.lower()}") for u, o in zip(units, ORIGINS)])
    total = sum(F.col(f"units_{o.lower()}") for o in ORIGINS)
    for o in ORIGINS:
        share = F.when(total > 0, F.col(f"units_{o.lower()}").cast("double") / total.cast("double"))
        out = out.withColumn(f"share_{o.lower()}", F.coalesce(share, F.lit(0.0)))
    return out


def family_members(items: DataFrame, alternates: DataFrame, include_principal: bool) -> DataFrame:
    """(item_id, own_key, member) rows of each item's family of alternates, one hop.

    With ``include_principal`` the item's own key is always a member; otherwise it
    competes only when it lists itself, and stands alone when it has no alternates.
    """
    own = items.select("item_id", norm_key("part").alias("own_key")).where(F.col("own_key").isNotNull())
    alt = (alternates.select(norm_key("part").alias("own_key"), norm_key("alternate").alias("member"))
           .where(F.col("own_key").isNotNull() & F.col("member").isNotNull()).distinct())
    listed = own.join(alt, "own_key")
    if include_principal:
        members = listed.unionByName(own.withColumn("member", F.col("own_key")))
    else:
        lonely = own.join(alt.select("own_key").distinct(), "own_key", "left_anti")
        members = listed.unionByName(lonely.withColumn("member", F.col("own_key")))
    return members.select("item_id", "own_key", "member").distinct()


def _price_sum(prefix: str = "") -> F.Column:
    return sum(F.coalesce(F.col(f"{prefix}price_{o.lower()}"), F.lit(0)) for o in ORIGINS)


def family_winner(members: DataFrame, consolidated: DataFrame,
                  factors: dict = PIPELINE_FACTORS) -> DataFrame:
    """Winning supplier number per item family, member count and member price ratio.

    Winner: largest total supplier stock, then largest sum of prices, then the
    item's own key, then the smallest key; missing values count 0. A member's
    representative price is the median of its non-NULL landed prices; the ratio
    is the largest over the smallest non-zero representative, to 4 places.
    """
    offers = consolidated.withColumnRenamed("part_key", "member")
    cand = members.join(offers, "member", "left")
    landed = F.filter(F.array(*[F.col(f"price_{o.lower()}").cast("double") * float(factors[o])
                                for o in ORIGINS]), lambda x: x.isNotNull())
    srt = F.array_sort(landed)
    n = F.size(srt)
    median = F.when(n == 0, F.lit(None).cast("double")).when(
        n % 2 == 1, F.element_at(srt, (n / 2).cast("int") + 1)).otherwise(
        (F.element_at(srt, (n / 2).cast("int")) + F.element_at(srt, (n / 2).cast("int") + 1)) / 2)
    cand = cand.withColumn("_rep", median)
    rank = F.struct(-F.coalesce("total_stock", F.lit(0)), -_price_sum(),
                    F.when(F.col("member") == F.col("own_key"), 0).otherwise(1), F.col("member"))
    keep = F.struct("member", *[f"price_{o.lower()}" for o in ORIGINS],
                    *[f"stock_{o.lower()}" for o in ORIGINS], "total_stock")
    rep_pos = F.when(F.col("_rep") != 0, F.col("_rep"))
    out = cand.groupBy("item_id").agg(
        F.min_by(keep, rank).alias("w"),
        # members are distinct per item and each meets at most one offer row
        F.count("member").cast("int").alias("n_members"),
        F.max(rep_pos).alias("_hi"), F.min(rep_pos).alias("_lo"), F.count(rep_pos).alias("_nrep"))
    ratio = F.when(F.col("_nrep") >= 2, F.round(F.col("_hi") / F.col("_lo"), 4))
    return out.select("item_id", F.col("w.member").alias("winner_part"), "n_members",
                      ratio.alias("price_ratio"),
                      *[F.col(f"w.price_{o.lower()}").alias(f"price_{o.lower()}") for o in ORIGINS],
                      F.col("w.total_stock").alias("winner_stock"))


def blended_price(winners: DataFrame, shares: DataFrame) -> DataFrame:
    """Share-weighted winner price; mean of its prices without shares; NULL without prices.

    A missing price with a positive share counts 0. Rounded to 2 places half up.
    """
    df = winners.join(shares.select("item_id", *[f"share_{o.lower()}" for o in ORIGINS]), "item_id", "left")
    for o in ORIGINS:
        df = df.withColumn(f"share_{o.lower()}", F.coalesce(F.col(f"share_{o.lower()}"), F.lit(0.0)))
    share_sum = sum(F.col(f"share_{o.lower()}") for o in ORIGINS)
    weighted = sum(F.coalesce(F.col(f"price_{o.lower()}").cast("double"), F.lit(0.0)) * F.col(f"share_{o.lower()}")
                   for o in ORIGINS)
    prices = F.filter(F.array(*[F.col(f"price_{o.lower()}").cast("double") for o in ORIGINS]),
                      lambda x: x.isNotNull())
    mean = F.when(F.size(prices) > 0,
                  F.aggregate(prices, F.lit(0.0), lambda a, x: a + x) / F.size(prices))
    blended = F.when(share_sum > 0, weighted).otherwise(mean)
    matched = F.size(prices) > 0
    return df.withColumn("blended_price", round_half_up(blended, 2)).withColumn("matched", matched)


def price_scope(part_master: DataFrame, item_types=(1, 3), inactive_status: int = 0,
                excluded_inventory=("OBS",)) -> DataFrame:
    """Active catalog items priced by the list-price mart."""
    inv = F.trim("inventory_type")
    return part_master.where(F.col("item_type").isin(list(item_types))
                             & (F.col("status") != inactive_status)
                             & (inv.isNull() | ~inv.isin(list(excluded_inventory))))
