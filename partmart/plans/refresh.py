"""The nightly refresh: chosen marts rebuilt into one store and published together."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..params import AS_OF
from ..sources.sinks import Build, current_marts, new_output_dir, read_marts
from ..sources.tables import Tables
from .audit import stock_audit_frames
from .origin_prices import origin_history_frames
from .pricing import price_refresh_frames
from .sales import SALES_MART_COLUMNS, sales_refresh_frame

MARTS = ("price", "sales", "origin", "audit")


def refresh_marts(spark: SparkSession, store: str, root: str, as_of: dt.date = AS_OF, marts: Sequence[str] = MARTS) -> None:
    """Rebuild some marts of ``store`` as of a date, from the tables under ``root``.

    The sales mart takes its supplier prices from the price mart of the same
    build. Readers see all new marts at once when the last one is written; if
    anything fails before, they keep the old ones.
    """
    unknown = set(marts) - set(MARTS)
    if unknown:
        raise ValueError(f"unknown marts: {', '.join(sorted(unknown))}")
    t = Tables(spark, root)
    with Build(spark, store, as_of) as build:
        prices = None
        if "price" in marts:
            prices = build.write({"price": price_refresh_frames(t, as_of)["list_prices"]}, sort_by={"price": ["item_id"]})["price"]
        frames = {
            "sales": lambda: sales_refresh_frame(t, end=as_of, prices=prices).select(*SALES_MART_COLUMNS),
            "origin": lambda: origin_history_frames(t, as_of)["origin_board"],
            "audit": lambda: stock_audit_frames(t, as_of)["audit"],
        }
        chosen = {name: frame() for name, frame in frames.items() if name in marts}
        if chosen:
            build.write(chosen, sort_by={name: ["item_id"] for name in chosen})


def store_report(spark: SparkSession, store: str) -> DataFrame:
    """What readers of a store now find: per mart the date of its build, its lines and distinct items."""
    dates = current_marts(spark, store).select("mart", "as_of")
    names = [r.mart for r in dates.collect()]
    counts = [mart.agg(F.lit(name).alias("mart"), F.count("*").alias("lines"), F.count_distinct("item_id").alias("items"))
              for name, mart in read_marts(spark, store, names).items()]
    return dates.join(reduce(DataFrame.unionByName, counts), "mart").select("mart", "as_of", "lines", "items")


def nightly_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A month's full build followed by the nightly build of prices and sales, and what readers find afterwards."""
    store = out or new_output_dir(spark, "marts")
    refresh_marts(spark, store, root, dt.date(AS_OF.year, AS_OF.month - 1, 1))
    refresh_marts(spark, store, root, AS_OF, ("price", "sales"))
    return store_report(spark, store)
