"""As-of join: each row meets the event of its keys that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, events: DataFrame, on: Sequence[str], at: str, since: str, tie: str,
             name: str = "in_force", span: str = "month") -> DataFrame:
    """``rows`` with the struct ``name``: the event of the same keys with the latest ``since`` up to the row's ``at``.

    Of events with the same ``since`` the one with the largest ``tie`` counts; rows
    without an earlier event, key or date get NULL. Every row stays once.

    Rows and events are sorted per key and ``span`` of time, not per key, so a key
    that holds a large part of all rows is spread over as many tasks as it has
    spans. What was in force when a span began is put at its start; it comes from
    one row per key and span.
    """
    on = list(on)
    facts = events.where(F.col(since).isNotNull() & F.forall(F.array(*[F.col(c).isNotNull() for c in on]), lambda known: known))
    facts = facts.select(*on, F.trunc(since, span).alias("_span"), F.col(since).alias("_at"), F.col(tie).alias("_tie"),
                         F.struct(*[c for c in events.columns if c not in on]).alias("_event"))
    newest = facts.groupBy(*on, "_span").agg(F.max_by("_event", F.struct("_at", "_tie")).alias("_event"))
    none = F.lit(None).cast(newest.schema["_event"].dataType)
    used = rows.select(*on, F.trunc(at, span).alias("_span")).distinct().withColumn("_event", none)
    spans = newest.unionByName(used).groupBy(*on, "_span").agg(F.first("_event", ignorenulls=True).alias("_event"))
    earlier = Window.partitionBy(*on).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening = spans.select(*on, "_span", F.last("_event", ignorenulls=True).over(earlier).alias("_event")).where("_event IS NOT NULL")

    whole = F.struct(*rows.columns)
    no_row = F.lit(None).cast(rows.select(whole.alias("r")).schema["r"].dataType)
    no_tie = F.lit(None).cast(facts.schema["_tie"].dataType)
    time = facts.schema["_at"].dataType
    line = (opening.select(*on, "_span", F.col("_span").cast(time).alias("_at"), F.lit(0).alias("_kind"), no_tie.alias("_tie"), "_event", no_row.alias("_row"))
            .unionByName(facts.select("*", F.lit(1).alias("_kind"), no_row.alias("_row")))
            .unionByName(rows.select(*on, F.trunc(at, span).alias("_span"), F.col(at).cast(time).alias("_at"), F.lit(2).alias("_kind"),
                                     no_tie.alias("_tie"), none.alias("_event"), whole.alias("_row"))))
    so_far = Window.partitionBy(*on, "_span").orderBy("_at", "_kind", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    return (line.withColumn(name, F.last("_event", ignorenulls=True).over(so_far)).where("_kind = 2").select("_row.*", name))
