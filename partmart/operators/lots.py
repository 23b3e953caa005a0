"""Stock on hand traced back to the purchases it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def remaining_lots(stock: DataFrame, lots: DataFrame) -> DataFrame:
    """The lots that the stock on hand still holds, older goods having left first.

    ``stock`` has one row per ``item_id`` with ``on_hand``; ``lots`` has
    ``item_id``, ``lot_date``, ``lot_id`` and ``quantity``. Lots count from the
    latest date (then the largest id) until the stock is reached; ``left`` is what
    remains of each, and lots that are gone don't appear.

    Whole months are summed first, so only the lots of one item and month are put
    in order together, however many lots an item has.
    """
    dated = lots.where(F.col("lot_date").isNotNull() & (F.col("quantity") > 0)).withColumn("_month", F.trunc("lot_date", "month"))
    later = Window.partitionBy("item_id").orderBy(F.desc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (dated.groupBy("item_id", "_month").agg(F.sum("quantity").alias("_units"))
              .withColumn("_later", F.coalesce(F.sum("_units").over(later), F.lit(0))).drop("_units")
              .join(stock.select("item_id", F.col("on_hand").alias("_held")), "item_id").where("_later < _held"))
    newer = Window.partitionBy("item_id", "_month").orderBy(F.desc("lot_date"), F.desc("lot_id")).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.col("_held") - F.col("_later") - F.coalesce(F.sum("quantity").over(newer), F.lit(0))
    return (dated.join(months, ["item_id", "_month"]).withColumn("left", F.least(F.col("quantity"), rest).cast("decimal(18,4)"))
            .where(F.col("left") > 0).drop("_month", "_later", "_held"))
