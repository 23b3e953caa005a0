"""Origin dashboard jobs: import history by origin, landed prices, consensus and dispersion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import norm_key
from ..functions.numbers import ratio
from ..operators import history as hs
from ..operators import pricing as pr
from ..operators.catalog import item_universe, pivot_attributes
from ..params import AS_OF
from ..sources.sinks import Build, new_output_dir, run_folder, write_report
from ..sources.tables import Tables, company_items
from .catalog import ITEM_UNIVERSE_SQL as _ITEM_UNIVERSE_SQL
from .duckdb_sql import (attributes, consensus_rows, first_prices, history_price_rows, landed_rows,
                         origin_history_rows, shares)
from .sales import LATEST_SALE_PER_ITEM_SQL as _LATEST_SALE_SQL


def origin_history(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Units and percent bought per origin, all time and three rolling years, per item."""
    return hs.origin_history(Tables(spark, root).import_lines, as_of)


def origin_type_frame(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    items = t.import_lines.select("item_id").distinct()
    return hs.origin_type(hs.origin_history(t.import_lines, as_of), items)


def origin_type(spark: SparkSession, root: str) -> DataFrame:
    """Never imported, single origin or mixed, judged on the last three years."""
    return origin_type_frame(Tables(spark, root))


def _landed(t: Tables, items: DataFrame | None = None) -> DataFrame:
    items = items if items is not None else company_items(t.part_master)
    items = items.select("item_id", norm_key("part").alias("part_key"))
    return hs.landed_prices(items, pr.first_price_per_key(t.supplier_lists))


def landed_prices(spark: SparkSession, root: str) -> DataFrame:
    """Landed supplier price per origin, minimum and any-stock flag per company-1 item."""
    return _landed(Tables(spark, root)).drop("part_key")


def consensus_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the landed origin prices that agree within a price-dependent tolerance."""
    return hs.consensus(_landed(Tables(spark, root))).select("item_id", "tolerance_used", "consensus")


def price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise, third-origin and overall gaps between landed prices, and the accepted gap."""
    return hs.consensus(_landed(Tables(spark, root))).select("item_id", "g1", "g2", "g3", "accepted_gap",
                                                             "overall_gap")


def history_weighted_price(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Landed price weighted by rolling-year origin mix and recency, with a has-price status."""
    t = Tables(spark, root)
    prices = hs.consensus(_landed(t))
    return hs.history_weighted(prices, hs.origin_history(t.import_lines, as_of)).select(
        "item_id", "history_price", "has_price")


def origin_history_frames(t: Tables, as_of: dt.date = AS_OF, history: DataFrame | None = None
                          ) -> dict[str, DataFrame]:
    """The origin dashboard mart (one row per active principal) and its history table."""
    items = t.part_master.where(F.col("status") != 0)
    if history is None:
        history = hs.origin_history(t.import_lines, as_of)
    otype = hs.origin_type(history, items.select("item_id"))
    prices = hs.history_weighted(hs.consensus(_landed(t, items)), history)
    board = items.select("item_id").join(otype, "item_id", "left").join(prices, "item_id", "left")
    board = board.select("item_id", "origin_type", "landed_br", "landed_usa", "landed_eur", "consensus",
                         "history_price", "accepted_gap", "has_price")
    return {"origin_board": board, "origin_history": history}


# Business labels of the exported origin dashboard.
ORIGIN_BOARD_LABELS = {"item_id": "Item", "origin_type": "Tipo origen", "landed_br": "Precio BR",
                       "landed_usa": "Precio USA", "landed_eur": "Precio EUR", "consensus": "Precio consenso",
                       "history_price": "Precio histórico", "accepted_gap": "Brecha aceptada",
                       "has_price": "Tiene precio"}


def origin_history_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Origin dashboard rebuild: history type, landed prices, consensus and dispersion per principal.

    Writes the dashboard and history marts and exports the dashboard under
    business labels; returns the dashboard mart.
    """
    folder = out or new_output_dir(spark, "origin-history-refresh")
    t = Tables(spark, root)
    with Build(spark, folder, AS_OF) as build:
        history = build.write({"origin_history": hs.origin_history(t.import_lines)})["origin_history"]
        board = build.write({"origin_board": origin_history_frames(t, history=history)["origin_board"]})["origin_board"]
    # one row per catalog item: written in parallel parts, not through one task
    write_report(board, run_folder(folder, "origin_board_report"), ORIGIN_BOARD_LABELS, single_file=False)
    return board


def landed_cost(spark: SparkSession, root: str) -> DataFrame:
    """Landed unit cost and cost uplift of each import line from its cost concepts."""
    return landed_cost_frame(Tables(spark, root)).drop("goods_value")


def landed_cost_frame(t: Tables) -> DataFrame:
    """Landed cost of each import line with charges, and the value of the goods in it."""
    c = t.import_charges.groupBy("line_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("concept") == k, F.col("amount"))), F.lit(0)).alias(f"c{k}") for k in range(1, 6)])
    df = c.join(t.import_lines.select("line_id", "quantity"), "line_id")
    total = sum(F.col(f"c{k}") for k in range(1, 6))
    extra = sum(F.col(f"c{k}") for k in range(2, 6))
    return df.select("line_id", total.cast("decimal(18,6)").alias("total_cost"),
                     ratio(extra * 100, F.col("c1")).alias("uplift_pct"),
                     ratio(total, F.col("quantity")).alias("unit_cost"), F.col("c1").alias("goods_value"))


def item_master(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Item master mart: in-scope items with attributes, last sale, last import, landed cost and shares."""
    from .sales import latest_sale_per_item
    t = Tables(spark, root)
    items = item_universe(t.part_master, t.item_criteria)
    attrs = pivot_attributes(t.item_criteria).select("item_id", "pricing_group")
    sale = latest_sale_per_item(spark, root).select("item_id", F.col("unit_price").alias("last_sale_price"))
    shares = pr.origin_shares(t.import_lines, as_of)
    closed = t.import_lines.where((F.col("status") == 4) & (F.col("import_date") >= F.lit(since)))
    last = closed.groupBy("item_id").agg(F.max_by(F.struct("import_date", "line_id"),
                                                  F.struct("import_date", "line_id")).alias("li"))
    costs = landed_cost_frame(t).select("line_id", "unit_cost")
    last = last.select("item_id", F.col("li.import_date").alias("last_import_date"), F.col("li.line_id").alias("line_id")) \
               .join(costs, "line_id", "left")
    status = t.part_master.select("item_id", F.when(F.col("status") == 0, "inactive").when(F.col("status") == 2, "blocked")
                                  .otherwise("active").alias("status_text"))
    df = (items.join(attrs, "item_id", "left").join(status, "item_id", "left").join(sale, "item_id", "left")
          .join(last, "item_id", "left").join(shares, "item_id", "left"))
    return df.select("item_id", "part_key", "pricing_group", "status_text", "last_sale_price", "last_import_date",
                     F.col("unit_cost").alias("last_unit_cost"),
                     *[F.coalesce(F.col(f"share_{o}"), F.lit(0.0)).alias(f"share_{o}") for o in ("br", "usa", "eur")])


ORIGIN_HISTORY_SQL = f"WITH {origin_history_rows()} SELECT * FROM h"

ORIGIN_TYPE_SQL = f"""WITH {origin_history_rows()},
po AS (SELECT item_id, origin, sum(units) FILTER (WHERE period IN ('y1', 'y2', 'y3')) AS r,
              sum(units) FILTER (WHERE period = 'all') AS a FROM h GROUP BY item_id, origin),
ag AS (SELECT item_id, count(*) FILTER (WHERE r > 0) AS nr, max(origin) FILTER (WHERE r > 0) AS o_r,
              count(*) FILTER (WHERE a > 0) AS na, max(origin) FILTER (WHERE a > 0) AS o_a FROM po GROUP BY item_id),
x AS (SELECT i.item_id, coalesce(nr, 0) AS nr, o_r, coalesce(na, 0) AS na, o_a
      FROM (SELECT DISTINCT item_id FROM import_lines) i LEFT JOIN ag USING (item_id))
SELECT item_id, CASE WHEN nr = 1 THEN 'single' WHEN nr >= 2 THEN 'mixed' WHEN na = 1 THEN 'single'
                     WHEN na >= 2 THEN 'mixed' ELSE 'none' END AS origin_type,
       CASE WHEN nr = 1 THEN o_r WHEN nr = 0 AND na = 1 THEN o_a END AS single_origin,
       nr = 0 AND na > 0 AS historical FROM x"""

LANDED_PRICES_SQL = f"""WITH {first_prices()}, {landed_rows()}
SELECT item_id, B AS landed_br, U AS landed_usa, E AS landed_eur, least(B, U, E) AS min_landed, any_stock FROM lp"""

CONSENSUS_PRICE_SQL = f"""WITH {first_prices()}, {landed_rows()}, {consensus_rows()}
SELECT item_id, tol AS tolerance_used, consensus FROM cs"""

PRICE_DISPERSION_SQL = f"""WITH {first_prices()}, {landed_rows()}, {consensus_rows()}
SELECT item_id, g1, g2, g3,
       CASE WHEN coalesce(B, U, E) IS NULL THEN NULL WHEN used = 3 THEN g3 WHEN used = 2 THEN g1 ELSE 0 END
         AS accepted_gap, overall_gap FROM cs"""

HISTORY_WEIGHTED_PRICE_SQL = f"""WITH {first_prices()}, {landed_rows()}, {consensus_rows()}, {origin_history_rows()},
{history_price_rows()}
SELECT item_id, history_price, has_price FROM hw"""

ORIGIN_HISTORY_REFRESH_SQL = f"""WITH {first_prices()}, {landed_rows('status <> 0')}, {consensus_rows()},
{origin_history_rows()}, {history_price_rows()},
po AS (SELECT item_id, origin, sum(units) FILTER (WHERE period IN ('y1', 'y2', 'y3')) AS r,
              sum(units) FILTER (WHERE period = 'all') AS a FROM h GROUP BY item_id, origin),
ag AS (SELECT item_id, count(*) FILTER (WHERE r > 0) AS nr, count(*) FILTER (WHERE a > 0) AS na
       FROM po GROUP BY item_id)
SELECT hw.item_id, CASE WHEN coalesce(nr, 0) = 1 THEN 'single' WHEN coalesce(nr, 0) >= 2 THEN 'mixed'
                        WHEN coalesce(na, 0) = 1 THEN 'single' WHEN coalesce(na, 0) >= 2 THEN 'mixed' ELSE 'none' END
         AS origin_type,
       B AS landed_br, U AS landed_usa, E AS landed_eur, consensus, history_price,
       CASE WHEN coalesce(B, U, E) IS NULL THEN NULL WHEN used = 3 THEN g3 WHEN used = 2 THEN g1 ELSE 0 END
         AS accepted_gap, has_price
FROM hw LEFT JOIN ag USING (item_id)"""

LANDED_COST_SQL = """
WITH c AS (SELECT line_id, coalesce(sum(amount) FILTER (WHERE concept = 1), 0) AS c1,
                  coalesce(sum(amount) FILTER (WHERE concept = 2), 0) AS c2,
                  coalesce(sum(amount) FILTER (WHERE concept = 3), 0) AS c3,
                  coalesce(sum(amount) FILTER (WHERE concept = 4), 0) AS c4,
                  coalesce(sum(amount) FILTER (WHERE concept = 5), 0) AS c5 FROM import_charges GROUP BY line_id)
SELECT c.line_id, (c1 + c2 + c3 + c4 + c5)::DECIMAL(18,6) AS total_cost,
       CASE WHEN c1 <> 0 THEN ((c2 + c3 + c4 + c5) * 100)::DOUBLE / c1::DOUBLE END AS uplift_pct,
       CASE WHEN l.quantity <> 0 THEN (c1 + c2 + c3 + c4 + c5)::DOUBLE / l.quantity::DOUBLE END AS unit_cost
FROM c LEFT JOIN import_lines l USING (line_id)"""

ITEM_MASTER_SQL = f"""WITH {attributes()}, {shares()},
iu AS ({_ITEM_UNIVERSE_SQL}), ls AS ({_LATEST_SALE_SQL}), lc AS ({LANDED_COST_SQL}),
li AS (SELECT item_id, import_date, line_id FROM (
         SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY import_date DESC, line_id DESC) AS rn
         FROM import_lines WHERE status = 4 AND import_date >= DATE '2024-01-01')
       WHERE rn = 1)
SELECT iu.item_id, iu.part_key, pa.pricing_group,
       CASE pm.status WHEN 0 THEN 'inactive' WHEN 2 THEN 'blocked' ELSE 'active' END AS status_text,
       ls.unit_price AS last_sale_price, li.import_date AS last_import_date, lc.unit_cost AS last_unit_cost,
       coalesce(sh.share_br, 0) AS share_br, coalesce(sh.share_usa, 0) AS share_usa,
       coalesce(sh.share_eur, 0) AS share_eur
FROM iu JOIN part_master pm USING (item_id) LEFT JOIN pa USING (item_id) LEFT JOIN ls USING (item_id)
LEFT JOIN li USING (item_id) LEFT JOIN lc ON lc.line_id = li.line_id LEFT JOIN sh USING (item_id)"""
