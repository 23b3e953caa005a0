"""Catalog jobs: part keys, key lists, families and item attributes.

Every job takes ``(spark, root)`` where ``root`` is the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import norm_key
from ..functions.numbers import parse_loose
from ..operators import catalog as cat
from ..operators.graph import connected_components
from ..sources.tables import Tables
from .duckdb_sql import norm, plain_number, request_key


def normalize_part_keys(spark: SparkSession, root: str) -> DataFrame:
    """Canonical join key for every raw part text of catalog, alternates, lists, requests and pages."""
    t = Tables(spark, root)
    cols = [t.part_master.select("part"), t.part_alternates.select("part"),
            t.part_alternates.select("alternate"), t.supplier_lists.select("part"),
            t.quote_requests.select("part"), t.product_pages.select("part")]
    return cat.normalize_part_keys(cols)


def key_universe(spark: SparkSession, root: str) -> DataFrame:
    """All distinct keys of catalog, alternates and supplier lists with where they occur."""
    t = Tables(spark, root)
    return cat.key_universe(t.part_master, t.part_alternates, t.supplier_lists)


def collect_alternates(spark: SparkSession, root: str) -> DataFrame:
    """Each principal's family of alternates as a sorted list and joined text."""
    return cat.collect_alternates(Tables(spark, root).part_alternates)


def family_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Part keys with the whole group that alternate rows connect them to, over any number of steps.

    ``wider`` marks groups in which no key is directly linked to all the others.
    """
    pairs = Tables(spark, root).part_alternates.select(norm_key("part").alias("a"), norm_key("alternate").alias("b"))
    keys = pairs.select(F.explode(F.array("a", "b")).alias("part_key")).where("part_key IS NOT NULL").distinct()
    links = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    degree = links.select(F.explode(F.array("a", "b")).alias("part_key")).groupBy("part_key").agg(F.count("*").alias("degree"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "part_key")
    members = (keys.join(groups, "part_key", "left").join(degree, "part_key", "left")
               .select("part_key", F.coalesce("component", "part_key").alias("group_key"), F.coalesce("degree", F.lit(0)).alias("degree")))
    sizes = members.groupBy("group_key").agg(F.count("*").alias("n_members"), F.max("degree").alias("most"))
    return members.join(sizes, "group_key").select("part_key", "group_key", "n_members", (F.col("most") < F.col("n_members") - 1).alias("wider"))


def item_universe(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items in scope for pricing."""
    t = Tables(spark, root)
    return cat.item_universe(t.part_master, t.item_criteria)


def pivot_attributes(spark: SparkSession, root: str) -> DataFrame:
    """One attribute column per criteria plan for each item."""
    return cat.pivot_attributes(Tables(spark, root).item_criteria)


def read_key_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct normalised request keys in upload order."""
    return cat.read_key_list(Tables(spark, root).quote_requests).select("request_key", "ordinal", "position")


def clean_dealer_net(spark: SparkSession, root: str) -> DataFrame:
    """Dealer net price text of the supplier lists as a number (loose format)."""
    lists = Tables(spark, root).supplier_lists
    return lists.select("ordinal", parse_loose("dealer_net_text").alias("dealer_net"))


NORMALIZE_PART_KEYS_SQL = f"""
WITH raw AS (
  SELECT part AS raw FROM part_master UNION SELECT part FROM part_alternates
  UNION SELECT alternate FROM part_alternates UNION SELECT part FROM supplier_lists
  UNION SELECT part FROM quote_requests UNION SELECT part FROM product_pages)
SELECT raw, {norm('raw')} AS part_key FROM raw WHERE raw IS NOT NULL
"""

KEY_UNIVERSE_SQL = f"""
WITH k AS (
  SELECT {norm('part')} AS k, 1 AS src FROM part_master
  UNION ALL SELECT {norm('part')}, 2 FROM part_alternates
  UNION ALL SELECT {norm('alternate')}, 2 FROM part_alternates
  UNION ALL SELECT {norm('part')}, 3 FROM supplier_lists)
SELECT k AS part_key, bool_or(src = 1) AS in_catalog, bool_or(src = 2) AS in_alternates,
       bool_or(src = 3) AS in_lists
FROM k WHERE k IS NOT NULL GROUP BY k
"""

COLLECT_ALTERNATES_SQL = f"""
WITH r AS (SELECT {norm('part')} AS p, {norm('alternate')} AS a FROM part_alternates),
m AS (SELECT p, p AS v FROM r WHERE p IS NOT NULL
      UNION SELECT p, a FROM r WHERE p IS NOT NULL AND a IS NOT NULL)
SELECT p AS principal, list_sort(list(v)) AS members, array_to_string(list_sort(list(v)), ', ') AS family_text,
       count(*)::INT AS n_members
FROM m GROUP BY p
"""

ITEM_UNIVERSE_SQL = f"""
SELECT item_id, company_id, {norm('part')} AS part_key FROM part_master p
WHERE item_type IN (1, 3)
  AND (trim(inventory_type) IS NULL OR trim(inventory_type) NOT IN ('OBS', 'ACT'))
  AND EXISTS (SELECT 1 FROM item_criteria c WHERE c.item_id = p.item_id AND trim(c.plan) = '07'
              AND trim(c.code) IN ('0701','0702','0703','0704','0705','0706','0707','0708','0709'))
"""

PIVOT_ATTRIBUTES_SQL = """
WITH v AS (SELECT item_id, trim(plan) AS plan,
                  CASE WHEN label IS NULL THEN trim(code) ELSE trim(code) || ' - ' || trim(label) END AS v
           FROM item_criteria)
SELECT item_id, max(v) FILTER (WHERE plan = '01') AS equipment, max(v) FILTER (WHERE plan = '03') AS model,
       max(v) FILTER (WHERE plan = '04') AS system, max(v) FILTER (WHERE plan = '07') AS line,
       max(v) FILTER (WHERE plan = '08') AS turnover, max(v) FILTER (WHERE plan = '12') AS pricing_group
FROM v GROUP BY item_id
"""

READ_KEY_LIST_SQL = f"""
WITH k AS (SELECT {request_key('part')} AS request_key, ordinal FROM quote_requests),
d AS (SELECT request_key, min(ordinal) AS ordinal FROM k WHERE request_key IS NOT NULL GROUP BY request_key)
SELECT request_key, ordinal, row_number() OVER (ORDER BY ordinal, request_key) - 1 AS position FROM d
"""

CLEAN_DEALER_NET_SQL = f"""
WITH x AS (SELECT ordinal, regexp_replace(replace(dealer_net_text, ',', '.'), '[^0-9.\\-]', '', 'g') AS t
           FROM supplier_lists)
SELECT ordinal, {plain_number('t')} AS dealer_net FROM x
"""
