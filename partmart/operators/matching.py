"""Key matching: resolve requested part numbers to catalog items, search and graph expansion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import norm_key, request_key
from ..session import materialize
from .catalog import alternate_edges

MATCH_ROUTES = {1: "raw", 2: "key", 3: "alternate"}


def resolve_keys(requests: DataFrame, keys: DataFrame, catalog: DataFrame, alternates: DataFrame,
                 supplier_stock: DataFrame) -> DataFrame:
    """Match each request key to one catalog item.

    Candidates are found by equi-joins (never an OR-join): rank 1 the item's
    trimmed raw number equals a trimmed raw request; rank 2 its normalised key
    equals the request key; rank 3 the request key is an alternate of the
    item's key. Best rank wins, then most supplier stock, then smallest item id.

    ``requests`` holds the raw rows (part, request_key); ``keys`` one row per key
    (request_key, ordinal); ``supplier_stock`` (part_key, total_stock).
    """
    items = catalog.select("item_id", F.trim("part").alias("_raw"), norm_key("part").alias("item_key"))
    raw = (requests.select(F.trim("part").alias("_raw"), "request_key").where(F.col("request_key").isNotNull())
           .distinct())
    by_raw = raw.join(items, "_raw").select("request_key", "item_id", "item_key", F.lit(1).alias("route"))
    by_key = (keys.select("request_key").join(items.where(F.col("item_key").isNotNull()),
                                             F.col("request_key") == F.col("item_key"))
              .select("request_key", "item_id", "item_key", F.lit(2).alias("route")))
    edges = alternate_edges(alternates)
    via_alt = (keys.select("request_key").join(edges, F.col("request_key") == F.col("alternate"))
               .join(items, F.col("principal") == F.col("item_key"))
               .select("request_key", "item_id", "item_key", F.lit(3).alias("route")))
    cand = reduce(DataFrame.unionByName, [by_raw, by_key, via_alt])
    cand = cand.join(supplier_stock.withColumnRenamed("part_key", "item_key"), "item_key", "left")
    order = F.struct("route", -F.coalesce(F.col("total_stock"), F.lit(0)), F.col("item_id"))
    best = cand.groupBy("request_key").agg(F.min_by(F.struct("item_id", "route"), order).alias("b"))
    route_name = F.lit(None).cast("string")
    for r, name in MATCH_ROUTES.items():
        route_name = F.when(F.col("b.route") == r, F.lit(name)).otherwise(route_name)
    out = keys.join(best, "request_key", "left")
    return out.select("request_key", "ordinal", F.col("b.item_id").alias("item_id"), route_name.alias("matched_by"),
                      F.col("b.item_id").isNotNull().alias("found"), *[c for c in keys.columns
                                                                        if c not in ("request_key", "ordinal")])


def search_parts(catalog: DataFrame, alternates: DataFrame, text: str, limit: int = 30) -> DataFrame:
    """Items whose key, description or an alternate contains ``text`` (case-blind), best first (a top-n report)."""
    needle = text.strip().upper()
    items = catalog.select("item_id", norm_key("part").alias("part_key"), F.upper("description").alias("_desc"))
    edges = alternate_edges(alternates)
    alt_hit = (edges.where(F.col("alternate").contains(needle)).select(F.col("principal").alias("part_key"))
               .distinct().withColumn("_alt", F.lit(True)))
    df = items.join(alt_hit, "part_key", "left")
    key_hit = F.coalesce(F.col("part_key").contains(needle), F.lit(False))
    desc_hit = F.coalesce(F.col("_desc").contains(needle), F.lit(False))
    alt = F.coalesce(F.col("_alt"), F.lit(False))
    df = df.where(key_hit | desc_hit | alt)
    rank = (F.when(F.coalesce(F.col("part_key").startswith(needle), F.lit(False)), 1)
            .when(F.coalesce(F.col("_desc").startswith(needle), F.lit(False)), 2)
            .when(alt, 3).otherwise(4))
    df = df.select("item_id", "part_key", rank.cast("int").alias("rank")).distinct()
    top = df.orderBy("rank", F.asc_nulls_last("part_key"), "item_id").limit(limit)
    w = Window.orderBy("rank", F.asc_nulls_last("part_key"), "item_id")
    return top.select(F.row_number().over(w).cast("int").alias("position"), "item_id", "part_key", "rank")


def expand_neighbours(edges: DataFrame, seeds: DataFrame, hops: int = 3) -> DataFrame:
    """Keys reachable from each seed within ``hops`` undirected edge steps, with the least hop.

    ``edges`` (principal, alternate); ``seeds`` (seed). A bounded loop of joins,
    one per hop; each hop keeps only keys not reached before. The keys reached
    so far are read twice per hop, so they are checkpointed after each hop and
    the plan does not double with every hop.
    """
    und = (edges.select(F.col("principal").alias("src"), F.col("alternate").alias("dst"))
           .unionByName(edges.select(F.col("alternate").alias("src"), F.col("principal").alias("dst")))
           .distinct())
    reached = seeds.select("seed", F.col("seed").alias("part_key"), F.lit(0).alias("hop"))
    frontier = reached
    for h in range(1, hops + 1):
        nxt = (frontier.join(und, F.col("part_key") == F.col("src")).select("seed", F.col("dst").alias("part_key"))
               .distinct().join(reached.select("seed", "part_key"), ["seed", "part_key"], "left_anti")
               .withColumn("hop", F.lit(h)))
        reached = materialize(reached.unionByName(nxt))
        frontier = reached.where(F.col("hop") == h)
    return reached.select("seed", "part_key", F.col("hop").cast("int").alias("hop"))
