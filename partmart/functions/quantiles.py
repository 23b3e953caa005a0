"""Exact interpolated quantiles computed by a distributed sort.

Equal values of a group are counted first, so a value that fills most of a batch
becomes one row. The distinct values are range-partitioned; a small table with
one row per (partition, group) gives each group's count and each partition's
offset in it. Only partitions that hold a wanted rank are ranked value by value,
so no group needs to fit in one task, whatever its size.

Quantile q of n sorted values is linear interpolation between the values at
0-based positions floor((n - 1) q) and ceil((n - 1) q).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def quantiles(df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (),
              names: Sequence[str] | None = None, count: str | None = None, moments: bool = False) -> DataFrame:
    """One row per group with ``n`` and one column per probability (exact, interpolated).

    A row stands for as many equal values as its column ``count`` says, by default for one.
    Groups without a non-NULL value are absent; NULL group values form their own group.
    With ``moments`` the columns ``mean`` and ``stddev`` (of a sample, NULL for a single value)
    come from the same pass over the values.
    """
    groups = list(groups)
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    key = F.to_json(F.struct(*groups)) if groups else F.lit("")
    label = F.struct(*groups) if groups else F.struct(F.lit(1).alias("_none"))
    counted = (df.select(key.alias("_gk"), label.alias("_grp"), F.col(value).cast("double").alias("_v"),
                         (F.col(count) if count else F.lit(1)).cast("bigint").alias("_c"))
               .where(F.col("_v").isNotNull()).groupBy("_gk", "_v").agg(F.sum("_c").alias("_c"), F.first("_grp").alias("_grp")))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # read twice (partition sizes, then single values), and both reads must see the same range bounds
    dealt = materialize(counted.repartitionByRange(parts, "_gk", "_v").withColumn("_pid", F.spark_partition_id()))
    pieces = dealt.groupBy("_pid", "_gk").agg(
        F.sum("_c").alias("_cnt"), F.sum(F.col("_v") * F.col("_c")).alias("_sum"), F.sum(F.col("_v") * F.col("_v") * F.col("_c")).alias("_sq"))
    whole = Window.partitionBy("_gk")
    before = whole.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
              .withColumns({"n": F.sum("_cnt").over(whole), "_total": F.sum("_sum").over(whole), "_squares": F.sum("_sq").over(whole)}))
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    after = F.col("_offset") + F.col("_cnt")
    asked = reduce(or_, [(F.ceil(at) >= F.col("_offset")) & (F.floor(at) < after) for at in places])
    wanted = pieces.where(asked).select("_pid", "_gk", "_offset", "n", "_total", "_squares")
    running = Window.partitionBy("_pid", "_gk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = dealt.join(wanted, ["_pid", "_gk"]).withColumn("_end", F.col("_offset") + F.sum("_c").over(running))

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    found = ranked.groupBy("_gk", "n").agg(
        F.first("_grp").alias("_grp"), F.first("_total").alias("_total"), F.first("_squares").alias("_squares"),
        *[at_rank(F.floor(at)).alias(f"_lo{i}") for i, at in enumerate(places)],
        *[at_rank(F.ceil(at)).alias(f"_hi{i}") for i, at in enumerate(places)])
    columns = []
    if moments:
        squares = F.greatest(F.col("_squares") - F.col("_total") * F.col("_total") / F.col("n"), F.lit(0.0))
        columns = [(F.col("_total") / F.col("n")).alias("mean"),
                   F.when(F.col("n") > 1, F.sqrt(squares / F.when(F.col("n") > 1, F.col("n") - 1))).alias("stddev")]
    for i, (at, name) in enumerate(zip(places, names, strict=True)):
        low, high = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        columns.append((low + (at - F.floor(at)) * (high - low)).alias(name))
    return found.select(*[F.col(f"_grp.{g}").alias(g) for g in groups], "n", *columns)


def batch_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, empty: float | None = 0.0) -> DataFrame:
    """Exactly one row of quantiles over the whole batch; ``empty`` fills them when it has no values."""
    names = list(names or [f"q{int(round(p * 100)):02d}" for p in probs])
    q = quantiles(df, value, probs, (), names)
    one = df.sparkSession.range(1).select(F.lit(1).alias("_one"))
    out = one.join(q.withColumn("_one", F.lit(1)), "_one", "left").drop("_one")
    fill = F.lit(empty).cast("double")
    return out.select(F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                      *[F.coalesce(F.col(nm), fill).alias(nm) for nm in names])
