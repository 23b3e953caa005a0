"""Places of rows inside their groups, for groups of any size, and intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partmart.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back, so its plan runs once."""
    spark = df.sparkSession
    folder = f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(rows: DataFrame, group: str, order: Sequence[Column | str], at: str = "at", of: str = "of") -> DataFrame:
    """Every row with its place ``at`` in its group, from 0 in the given order, and the group's number of rows ``of``.

    ``group`` is a column without nulls (a struct may hold them). The rows are
    sorted over all tasks, so a group that holds most of them is shared by many.
    Rows that ``order`` cannot tell apart get neighbouring places.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
                   .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "numbered")
    whole = Window.partitionBy(group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
              .select(group, "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(whole).alias(of)))
    # a piece has at most the rows of one sorted task, so this join has no hot key
    return dealt.join(pieces, [group, "_part"]).withColumn(at, F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")
