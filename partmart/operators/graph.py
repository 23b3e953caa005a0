"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partmart.session import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Every linked ``node`` with its ``component``, the smallest node it is connected to.

    Links have no direction; NULL ends, self links and repeats add nothing. In
    each round all neighbours of a node are linked to the smallest of them
    instead, first the larger and then the smaller ones, until every group is
    a star. Rounds grow with the logarithm of the longest chain. Each round is
    written to the shared checkpoint folder. No node's neighbours are gathered
    in one place: they are joined to their smallest one.
    """
    edges = (links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where((F.col(left) != F.col(right))).distinct())
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("v").alias("u"), "v").distinct()
    return reduce(DataFrame.unionByName, [edges, roots]).select(F.col("u").alias("node"), F.col("v").alias("component"))


def chain_ends(links: DataFrame, source: str, target: str) -> DataFrame:
    """For every ``source`` the ``end`` of its chain of links and the number of ``steps`` to it.

    Each source has one link. Chains that run into a circle have no end: both are
    NULL. Every round doubles the stretch that is known, so their number grows with
    the logarithm of the longest chain; each is written to the shared checkpoint folder.
    """
    open_ = links.select(F.col(source).alias("node"), F.col(target).alias("end"), F.lit(1).alias("steps"))
    known, before = materialize(open_), None
    while True:
        onward = known.select(F.col("node").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"))
        moved = known.join(onward, "end", "left")
        going = moved.where("_end IS NOT NULL").count()
        if going == before or not going:
            break  # if none has come to its end, nobody is left but those who go in circles
        before = going
        known = materialize(moved.select("node", F.coalesce("_end", "end").alias("end"),
                                         (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps")))
    ended = F.col("_end").isNull()
    return moved.select(F.col("node").alias(source), F.when(ended, F.col("end")).alias("end"), F.when(ended, F.col("steps")).alias("steps"))
