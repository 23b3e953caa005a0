"""Top-k rows per group that stay balanced when one group is huge.

A plain ``row_number()`` window over ``partitionBy(group)`` sends every row of a
group to one task. Here rows are first ranked within (group, salt) buckets,
where the salt (the input partition unless told otherwise) spreads a hot group over many tasks, and only the best k of each
bucket reach the final per-group ranking, which then sees at most k x salts rows
per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_of: Column | None = None, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k per group under the total order ``order`` (ties must be broken by ``order``)."""
    groups = list(groups)
    salt = salt_of if salt_of is not None else F.spark_partition_id()
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
    w1 = Window.partitionBy(*groups, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*groups).orderBy(*order)
    return pre.withColumn(rank_name, F.row_number().over(w2)).where(F.col(rank_name) <= k)
