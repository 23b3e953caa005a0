"""Figures of several fact tables rolled up over one list of item attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_VALUE = "SIN_DATO"


def per_dimension(facts: DataFrame, attributes: DataFrame, dimensions: Sequence[str], no_value: str = NO_VALUE) -> DataFrame:
    """Every row of ``facts`` once for each dimension, with the ``value`` of its item there.

    ``attributes`` has one row per ``item_id`` and a column per dimension. Items
    without a value count under ``no_value``, so every dimension holds all rows.
    """
    value = lambda d: F.coalesce(F.col(d).cast("string"), F.lit(no_value))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), value(f"_{d}").alias("value")) for d in dimensions])
    own = attributes.select("item_id", *[F.col(d).alias(f"_{d}") for d in dimensions])
    return facts.join(own, "item_id", "left").select(*facts.columns, F.explode(pairs).alias("_p")).select(*facts.columns, "_p.*")
