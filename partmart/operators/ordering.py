"""Global row positions without a single-partition window.

A global ``row_number()`` or running sum over an unpartitioned window moves
every row into one task. Here rows are range-partitioned and sorted once; a
row's position is its place in its sorted partition plus the count of rows in
earlier partitions, taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_dir

_LOCAL_BITS = 33


def _sorted_with_partition_ids(df: DataFrame, order: Sequence[Column | str], partitions: int | None):
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id())
               .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
               .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # Read twice (partition sizes, then the rows): both reads must see the same
    # range bounds and row ids, so the sorted rows are written once.
    work_dir(spark)
    return ordered.checkpoint(eager=True)


def dense_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                    start: int = 0, partitions: int | None = None, span: str | None = None) -> DataFrame:
    """Add ``name`` = position of each row in the total order ``order`` (0-based unless ``start``).

    ``order`` must be a total order (unique over the rows) for repeatable positions. The column
    ``span``, if named, holds the ``first`` and ``last`` position in the row's partition.
    """
    ordered = _sorted_with_partition_ids(df, order, partitions)
    pieces = ordered.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_local").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = ordered.join(F.broadcast(pieces), "_pid")
    pos = F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(start)
    if span:
        first = F.col("_offset") + F.lit(start)
        out = out.withColumn(span, F.struct(first.alias("first"), (first + F.col("_cnt") - 1).alias("last")))
    return out.withColumn(name, pos.cast("bigint")).drop("_mid", "_pid", "_local", "_cnt", "_first", "_offset")


def running_sum(df: DataFrame, value: str, order: Sequence[Column | str], name: str,
                rank_name: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a running total of ``value`` (and optionally a 1-based rank) in the total order ``order``."""
    ordered = _sorted_with_partition_ids(df, order, partitions)
    pieces = ordered.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.sum(value).alias("_sum"),
                                         F.min("_local").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
              .withColumn("_sum_before", F.sum("_sum").over(w)))
    local = Window.partitionBy("_pid").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    out = ordered.join(F.broadcast(pieces), "_pid")
    zero = F.lit(0).cast(df.schema[value].dataType)
    out = out.withColumn(name, F.coalesce(F.col("_sum_before"), zero) + F.sum(value).over(local))
    if rank_name:
        out = out.withColumn(rank_name, (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("bigint"))
    return out.drop("_mid", "_pid", "_local", "_cnt", "_first", "_offset", "_sum", "_sum_before")
