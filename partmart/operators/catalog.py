"""Catalog operators: part keys, families of alternates, scope and item attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import norm_key, request_key
from .ordering import dense_positions

# Criteria plans exposed as attribute columns, by plan code.
ATTRIBUTE_PLANS = {"01": "equipment", "03": "model", "04": "system", "07": "line",
                   "08": "turnover", "12": "pricing_group"}


def normalize_part_keys(raw_columns: Sequence[DataFrame]) -> DataFrame:
    """Canonical key of every distinct raw part text; each input has one column ``raw``."""
    raws = reduce(DataFrame.unionByName, [d.select(F.col(d.columns[0]).alias("raw")) for d in raw_columns])
    return raws.where(F.col("raw").isNotNull()).distinct().select("raw", norm_key("raw").alias("part_key"))


def key_universe(part_master: DataFrame, alternates: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct non-NULL keys with flags telling where each occurs."""
    parts = [
        part_master.select(norm_key("part").alias("part_key"), F.lit(1).alias("src")),
        alternates.select(norm_key("part").alias("part_key"), F.lit(2).alias("src")),
        alternates.select(norm_key("alternate").alias("part_key"), F.lit(2).alias("src")),
        lists.select(norm_key("part").alias("part_key"), F.lit(3).alias("src")),
    ]
    keys = reduce(DataFrame.unionByName, parts).where(F.col("part_key").isNotNull())
    return keys.groupBy("part_key").agg(
        F.max(F.col("src") == 1).alias("in_catalog"),
        F.max(F.col("src") == 2).alias("in_alternates"),
        F.max(F.col("src") == 3).alias("in_lists"))


def alternate_edges(alternates: DataFrame) -> DataFrame:
    """Distinct (principal, alternate) key pairs; NULL alternates dropped."""
    return (alternates.select(norm_key("part").alias("principal"), norm_key("alternate").alias("alternate"))
            .where(F.col("principal").isNotNull() & F.col("alternate").isNotNull())
            .distinct())


def collect_alternates(alternates: DataFrame) -> DataFrame:
    """Each principal's family: itself and its alternates, one hop, sorted and joined."""
    rows = alternates.select(norm_key("part").alias("principal"), norm_key("alternate").alias("alternate"))
    rows = rows.where(F.col("principal").isNotNull())
    members = rows.select("principal", F.col("principal").alias("member")).unionByName(
        rows.select("principal", F.col("alternate").alias("member"))).where(F.col("member").isNotNull())
    fam = members.groupBy("principal").agg(F.array_sort(F.collect_set("member")).alias("members"))
    return fam.select("principal", "members", F.array_join("members", ", ").alias("family_text"),
                      F.size("members").alias("n_members"))


def item_universe(part_master: DataFrame, criteria: DataFrame,
                  lines: Sequence[str] = tuple(f"07{i:02d}" for i in range(1, 10)),
                  restricted: Sequence[str] = ("OBS", "ACT"),
                  item_types: Sequence[int] = (1, 3), line_plan: str = "07") -> DataFrame:
    """Items in scope for pricing: chosen product lines and item types, no restricted inventory type."""
    in_lines = criteria.where((F.trim("plan") == line_plan) & F.trim("code").isin(list(lines))).select("item_id")
    inv = F.trim("inventory_type")
    items = part_master.where(F.col("item_type").isin(list(item_types))
                              & (inv.isNull() | ~inv.isin(list(restricted))))
    return items.join(in_lines, "item_id", "left_semi").select(
        "item_id", "company_id", norm_key("part").alias("part_key"))


def pivot_attributes(criteria: DataFrame, plans: dict | None = None) -> DataFrame:
    """One ``code - label`` column per criteria plan; the largest value wins on repeats."""
    plans = plans or ATTRIBUTE_PLANS
    code, label = F.trim("code"), F.trim("label")
    value = F.when(F.col("label").isNull(), code).otherwise(F.concat(code, F.lit(" - "), label))
    rows = criteria.select("item_id", F.trim("plan").alias("plan"), value.alias("value"))
    return rows.groupBy("item_id").agg(
        *[F.max(F.when(F.col("plan") == p, F.col("value"))).alias(name) for p, name in plans.items()])


def target_margins(cells: DataFrame, group_attr: int = 1154, pct_attr: int = 1156) -> DataFrame:
    """Target margin per pricing group from entity-attribute cells (row_id, attribute_id, text_value, number_value).

    Each entity's group cells are paired with its percent cells (a join on the
    entity id); a group's target is the largest paired percent over 100.
    Entities lacking either attribute drop out.
    """
    groups = cells.where(F.col("attribute_id") == group_attr).select(
        "row_id", F.col("text_value").alias("pricing_group")).where(F.col("pricing_group").isNotNull())
    pcts = cells.where(F.col("attribute_id") == pct_attr).select(
        "row_id", F.col("number_value").cast("double").alias("pct")).where(F.col("pct").isNotNull())
    paired = groups.join(pcts, "row_id")
    return paired.groupBy("pricing_group").agg((F.max("pct") / 100.0).alias("target"))


def read_key_list(requests: DataFrame, part_col: str = "part", ordinal_col: str = "ordinal") -> DataFrame:
    """Distinct normalised request keys with their first ordinal and 0-based position in upload order."""
    keys = (requests.select(request_key(part_col).alias("request_key"), F.col(ordinal_col).alias("ordinal"))
            .where(F.col("request_key").isNotNull())
            .groupBy("request_key").agg(F.min("ordinal").alias("ordinal")))
    return dense_positions(keys, ["ordinal", "request_key"], "position")
