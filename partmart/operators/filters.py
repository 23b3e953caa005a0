"""User filters over marts: IN-lists, inclusive ranges and case-blind text search."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_dimensions(df: DataFrame, selections: dict[str, Sequence]) -> DataFrame:
    """AND of IN-lists; an empty list means no filter on that column."""
    for col, values in selections.items():
        if values:
            df = df.where(F.col(col).isin(list(values)))
    return df


def filter_ranges(df: DataFrame, ranges: dict[str, tuple], keep_nulls: dict[str, str] | None = None) -> DataFrame:
    """Inclusive ranges with reversed bounds swapped; NULLs are kept, dropped or read as 0 per column."""
    keep_nulls = keep_nulls or {}
    for col, (lo, hi) in ranges.items():
        if lo is not None and hi is not None and lo > hi:
            lo, hi = hi, lo
        c = F.col(col)
        mode = keep_nulls.get(col, "drop")
        if mode == "zero":
            c = F.coalesce(c, F.lit(0))
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (c >= F.lit(lo))
        if hi is not None:
            cond = cond & (c <= F.lit(hi))
        if mode == "keep":
            cond = cond | F.col(col).isNull()
        df = df.where(cond)
    return df


def filter_text(df: DataFrame, cols: Sequence[str], text: str | None) -> DataFrame:
    """Rows where any listed column contains ``text``, case-blind; no text means no filter."""
    if not text or not text.strip():
        return df
    needle = text.strip().upper()
    cond = reduce(lambda a, b: a | b, [F.coalesce(F.upper(F.col(c)).contains(needle), F.lit(False)) for c in cols])
    return df.where(cond)
