"""Quote jobs: key resolution, best offer, replacement price, quote sheet and bulk quotes."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import norm_key, request_key
from ..operators import audit as au
from ..operators import catalog as cat
from ..operators import matching as mt
from ..operators import pricing as pr
from ..operators import quotes as qt
from ..operators.origins import priced_origin_of_country
from ..params import QuoteParams
from ..session import materialize
from ..sources.sinks import new_output_dir, run_folder, write_batches, write_marts, write_report
from ..sources.tables import Tables, company_items
from .duckdb_sql import (alternate_pairs, audit_chain, consolidated, current_prices, first_prices, norm, quote_rows,
                         region, resolution_rows, stock_rows)
from .origin_prices import ORIGIN_TYPE_SQL as _ORIGIN_TYPE_SQL


def _catalog(t: Tables) -> DataFrame:
    return company_items(t.part_master)


def _supplier_stock(t: Tables) -> DataFrame:
    first = pr.first_price_per_key(t.supplier_lists)
    return first.groupBy("part_key").agg(F.sum(F.coalesce("stock", F.lit(0))).alias("total_stock"))


def resolved_requests(t: Tables) -> DataFrame:
    """Request keys in upload order, each matched to at most one catalog item."""
    raw = t.quote_requests.select("part", request_key("part").alias("request_key"))
    keys = cat.read_key_list(t.quote_requests)
    return mt.resolve_keys(raw, keys, _catalog(t), t.part_alternates, _supplier_stock(t))


def resolve_keys(spark: SparkSession, root: str) -> DataFrame:
    """Match each requested key to one catalog item: raw number, key, alternate, then supplier stock."""
    return resolved_requests(Tables(spark, root)).select("request_key", "ordinal", "item_id", "matched_by", "found")


def _items(t: Tables) -> DataFrame:
    return _catalog(t).select("item_id", norm_key("part").alias("part_key"))


def best_origin(spark: SparkSession, root: str, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Cheapest landed supplier offer with stock per company-1 item."""
    t = Tables(spark, root)
    return qt.best_origin(_items(t), pr.first_price_per_key(t.supplier_lists), p)


def quote_frame(t: Tables, p: QuoteParams = QuoteParams(), wanted: DataFrame | None = None) -> DataFrame:
    """Per company-1 item: best offer, replacement cost and price, floor price and gaps.

    With ``wanted`` (``item_id``), only these items are quoted, and only their rows are aggregated.
    """
    def some(rows: DataFrame) -> DataFrame:
        return rows if wanted is None else rows.join(wanted, "item_id", "left_semi")

    items, offers = some(_items(t)), pr.first_price_per_key(t.supplier_lists)
    if wanted is not None:
        offers = offers.join(items, "part_key", "left_semi")
    best = qt.best_origin(items, offers, p)
    rep = qt.replacement_price(best, au.last_two_purchases(some(t.import_lines)), p)
    return qt.quote_sheet(rep, au.cost_tiers(some(t.warehouse_stock)), au.list_price_of(some(t.price_history), "09"), p)


def replacement_price(spark: SparkSession, root: str, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Local replacement cost and sale price per item, falling back to the last purchase."""
    t = Tables(spark, root)
    best = qt.best_origin(_items(t), pr.first_price_per_key(t.supplier_lists), p)
    rep = qt.replacement_price(best, au.last_two_purchases(t.import_lines), p)
    return rep.select("item_id", "source", F.col("base").alias("base_usd"), "cost_local", "price_local")


def quote_sheet(spark: SparkSession, root: str, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Inventory floor price, stock value and three gap percentages per quoted item."""
    return quote_frame(Tables(spark, root), p).select(
        "item_id", "floor_price", "stock_value", "cost_gap_pct", "price_vs_floor_pct", "list_vs_price_pct")


def quote_risk(spark: SparkSession, root: str, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Recommended price, alert score and status of each quote line."""
    from .sales import latest_sale_per_item
    t = Tables(spark, root)
    sheet = quote_frame(t, p).join(_items(t), "item_id")
    spread = qt.offer_spread(pr.first_price_per_key(t.supplier_lists), p)
    last_sale = latest_sale_per_item(spark, root).select("item_id", F.col("unit_price").alias("last_sale_price"))
    sheet = (sheet.join(spread, "part_key", "left").join(last_sale, "item_id", "left")
             .withColumn("last_purchase_local", F.col("last_usd").cast("double") * p.rate))
    risk = qt.quote_risk(sheet)
    return risk.select("item_id", "price_local", "floor_price", "recommended_price", "alert_score", "status")


def bulk_quote_frame(t: Tables, p: QuoteParams = QuoteParams()) -> DataFrame:
    """Quote sheet for the uploaded key list in upload order."""
    res = materialize(resolved_requests(t))
    sheet = quote_frame(t, p, res.where("found").select("item_id"))
    out = res.join(sheet, "item_id", "left")
    return out.select("ordinal", "request_key", "item_id", "found", "best_origin", "base_usd", "cost_local",
                      "price_local", "floor_price", "price_vs_floor_pct")


# Business labels of the exported quote sheet.
QUOTE_SHEET_LABELS = {"ordinal": "Orden", "request_key": "Referencia solicitada", "item_id": "Item",
                      "found": "Encontrada", "best_origin": "Mejor origen", "base_usd": "Base USD",
                      "cost_local": "Costo reposición", "price_local": "Precio venta",
                      "floor_price": "Precio piso", "price_vs_floor_pct": "% precio vs piso"}


def bulk_quote(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quote sheet for an uploaded key list: resolve, best offer, price and compare with stock cost.

    The key list drops blanks and repeats; the sheet is written as a mart and
    exported in upload order under business labels, in files that follow each other.
    """
    folder = out or new_output_dir(spark, "bulk-quote")
    sheet = write_marts({"quote_sheet": bulk_quote_frame(Tables(spark, root))}, folder)["quote_sheet"]
    write_report(sheet.orderBy("ordinal"), run_folder(folder, "quote_sheet_report"), QUOTE_SHEET_LABELS,
                 single_file=False)
    return sheet


def enrich_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Resolved request keys with cost, stock, list price, last purchase and origin type."""
    from .origin_prices import origin_type_frame
    t = Tables(spark, root)
    res = resolved_requests(t).select("request_key", "item_id")
    tiers = au.cost_tiers(t.warehouse_stock).select("item_id", "low_cost", "total_stock")
    last = au.last_two_purchases(t.import_lines).select("item_id", "last_date", "last_usd")
    otype = origin_type_frame(t).select("item_id", "origin_type")
    df = (res.join(tiers, "item_id", "left").join(au.list_price_of(t.price_history, "09"), "item_id", "left")
          .join(last, "item_id", "left").join(otype, "item_id", "left"))
    return df.select("request_key", "item_id", "low_cost", "total_stock", "list_price", "last_date", "last_usd",
                     "origin_type")


def lookup_part(spark: SparkSession, root: str, key: str = "84000001") -> DataFrame:
    """One part's price card with its stock rows by site and warehouse (pushed-down key filter)."""
    t = Tables(spark, root)
    items = _items(t).where(F.col("part_key") == norm_key(F.lit(key)))
    cons = pr.consolidate_prices(pr.first_price_per_key(t.supplier_lists))
    stock = t.warehouse_stock.select("item_id", "site", "warehouse", "on_hand")
    card = items.join(cons, "part_key", "left").join(stock, "item_id", "left")
    return card.select("item_id", "site", "warehouse", "on_hand", "price_br", "price_usa", "price_eur",
                       (F.coalesce("total_stock", F.lit(0)) > 0).alias("in_stock"))


def search_parts(spark: SparkSession, root: str, text: str = "8400001", limit: int = 30) -> DataFrame:
    """Catalog search: up to ``limit`` items whose key, description or alternate contains ``text``."""
    t = Tables(spark, root)
    return mt.search_parts(t.part_master, t.part_alternates, text, limit)


def expand_neighbours(spark: SparkSession, root: str, n_seeds: int = 50, hops: int = 3) -> DataFrame:
    """Part keys reachable from the first requested keys within ``hops`` alternate edges."""
    t = Tables(spark, root)
    seeds = cat.read_key_list(t.quote_requests).where(F.col("position") < n_seeds).select(
        F.col("request_key").alias("seed"))
    return mt.expand_neighbours(cat.alternate_edges(t.part_alternates), seeds, hops)


def key_batch_export(spark: SparkSession, root: str, size: int = 198, out: str | None = None) -> DataFrame:
    """Normalised request keys numbered in upload order, cut into batches of ``size``, one text file each."""
    keys = cat.read_key_list(Tables(spark, root).quote_requests)
    batches = keys.select((F.floor(F.col("position") / size) + 1).cast("int").alias("batch"), "position",
                          "request_key")
    write_batches(batches, out or new_output_dir(spark, "key-batches"), "batch", "request_key", "position")
    return batches


def purchase_mix_report(spark: SparkSession, root: str, years=(2026, 2025, 2024, 2023)) -> DataFrame:
    """Per resolved request key: units and USD bought per origin and year, with shares and a has-purchases flag."""
    t = Tables(spark, root)
    res = resolved_requests(t).where(F.col("found")).select("request_key", "item_id")
    imports = t.import_lines.where(F.col("status") == 4).select(
        "item_id", F.year("import_date").alias("year"), priced_origin_of_country("country").alias("origin"),
        "quantity", (F.col("quantity") * F.coalesce(F.col("unit_usd"), F.lit(0))).alias("usd"))
    imports = imports.where(F.col("year").isin(list(years)))
    bought = imports.groupBy("item_id", "origin", "year").agg(F.sum("quantity").alias("units"), F.sum("usd").alias("usd"))
    agg = res.join(bought, "item_id").drop("item_id")
    grid = res.select("request_key", F.explode(F.array(*[F.lit(o) for o in ("BR", "USA", "EUR")])).alias("origin")) \
              .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
    df = grid.join(agg, ["request_key", "origin", "year"], "left")
    # an import counts as a purchase whatever its quantity
    df = df.withColumn("_bought", F.col("units").isNotNull()) \
           .withColumn("units", F.coalesce("units", F.lit(0)).cast("decimal(18,4)")) \
           .withColumn("usd", F.coalesce("usd", F.lit(0)).cast("decimal(18,6)"))
    w = Window.partitionBy("request_key", "year")
    wk = Window.partitionBy("request_key")

    def share(c):
        tot = F.sum(c).over(w)
        return F.when(tot != 0, F.round(F.col(c).cast("double") * 100 / tot.cast("double"), 2)).otherwise(0.0)

    return df.select("request_key", "origin", F.col("year").cast("int").alias("year"), "units", "usd",
                     share("units").alias("unit_pct"), share("usd").alias("usd_pct"),
                     F.bool_or("_bought").over(wk).alias("has_purchases"))


RESOLVE_KEYS_SQL = f"""WITH {first_prices()}, {alternate_pairs()}, {resolution_rows()}
SELECT request_key, ordinal, item_id, matched_by, found FROM res"""

BEST_ORIGIN_SQL = f"""WITH {first_prices()}, {audit_chain()}, {current_prices()}, {quote_rows()}
SELECT item_id, best_origin, best_price, best_stock, base_usd FROM bo"""

REPLACEMENT_PRICE_SQL = f"""WITH {first_prices()}, {audit_chain()}, {current_prices()}, {quote_rows()}
SELECT item_id, source, base AS base_usd, cost_local, price_local FROM qr2"""

QUOTE_SHEET_SQL = f"""WITH {first_prices()}, {audit_chain()}, {current_prices()}, {quote_rows()}
SELECT item_id, floor_price, stock_value, cost_gap_pct, price_vs_floor_pct, list_vs_price_pct FROM qsheet"""

BULK_QUOTE_SQL = f"""WITH {first_prices()}, {alternate_pairs()}, {resolution_rows()}, {audit_chain()},
{current_prices()}, {quote_rows()}
SELECT res.ordinal, res.request_key, res.item_id, res.found, q.best_origin, q.base_usd, q.cost_local, q.price_local,
       q.floor_price, q.price_vs_floor_pct FROM res LEFT JOIN qsheet q USING (item_id)"""

ENRICH_LOOKUP_SQL = f"""WITH {first_prices()}, {alternate_pairs()}, {resolution_rows()}, {audit_chain()},
{current_prices()}, ot AS ({_ORIGIN_TYPE_SQL})
SELECT res.request_key, res.item_id, t.low_cost, t.total_stock, cl.price AS list_price, l2.last_date, l2.last_usd,
       ot.origin_type
FROM res LEFT JOIN tiers t USING (item_id) LEFT JOIN (SELECT * FROM cl WHERE list_id = '09') cl USING (item_id)
LEFT JOIN l2 USING (item_id) LEFT JOIN ot USING (item_id)"""

LOOKUP_PART_SQL = f"""WITH {first_prices()}, {consolidated()}, {stock_rows()},
i AS (SELECT item_id, {norm('part')} AS k FROM part_master WHERE company_id = 1 AND {norm('part')} = '84000001')
SELECT i.item_id, ws.site, ws.warehouse, ws.on_hand, cp.price_br, cp.price_usa, cp.price_eur,
       coalesce(cp.total_stock, 0) > 0 AS in_stock
FROM i LEFT JOIN cp ON cp.part_key = i.k LEFT JOIN ws ON ws.item_id = i.item_id"""

SEARCH_PARTS_SQL = f"""WITH {alternate_pairs()},
i AS (SELECT item_id, {norm('part')} AS k, upper(description) AS d FROM part_master),
ah AS (SELECT DISTINCT own FROM alt WHERE contains(m, '8400001')),
c AS (SELECT DISTINCT i.item_id, i.k AS part_key,
             (CASE WHEN starts_with(i.k, '8400001') THEN 1 WHEN starts_with(i.d, '8400001') THEN 2
                   WHEN ah.own IS NOT NULL THEN 3 ELSE 4 END)::INT AS rank
      FROM i LEFT JOIN ah ON ah.own = i.k
      WHERE contains(i.k, '8400001') OR contains(i.d, '8400001') OR ah.own IS NOT NULL)
SELECT (row_number() OVER (ORDER BY rank, part_key NULLS LAST, item_id))::INT AS position, item_id, part_key, rank
FROM c ORDER BY rank, part_key NULLS LAST, item_id LIMIT 30"""

EXPAND_NEIGHBOURS_SQL = f"""WITH RECURSIVE {first_prices()}, {alternate_pairs()}, {resolution_rows()},
und AS (SELECT own AS src, m AS dst FROM alt UNION SELECT m, own FROM alt),
walk AS (SELECT request_key AS seed, request_key AS part_key, 0 AS hop FROM rk WHERE position < 50
         UNION ALL SELECT w.seed, u.dst, w.hop + 1 FROM walk w JOIN und u ON u.src = w.part_key WHERE w.hop < 3)
SELECT seed, part_key, min(hop)::INT AS hop FROM walk GROUP BY seed, part_key"""

KEY_BATCH_EXPORT_SQL = f"""WITH {first_prices()}, {alternate_pairs()}, {resolution_rows()}
SELECT (position // 198 + 1)::INT AS batch, position, request_key FROM rk"""

PURCHASE_MIX_REPORT_SQL = f"""WITH {first_prices()}, {alternate_pairs()}, {resolution_rows()},
imp AS (SELECT item_id, year(import_date) AS yr,
               CASE WHEN {region('country')} = 'OTHER' THEN 'EUR' ELSE {region('country')} END AS o, quantity,
               quantity::DECIMAL(38,4) * coalesce(unit_usd, 0) AS usd
        FROM import_lines WHERE status = 4 AND year(import_date) IN (2026, 2025, 2024, 2023)),
fnd AS (SELECT request_key, item_id FROM res WHERE found),
agg AS (SELECT request_key, o, yr, sum(quantity) AS units, sum(usd) AS usd FROM fnd JOIN imp USING (item_id)
        GROUP BY request_key, o, yr),
g AS (SELECT request_key, o, yr FROM fnd CROSS JOIN (VALUES ('BR'), ('USA'), ('EUR')) a(o)
      CROSS JOIN (VALUES (2026), (2025), (2024), (2023)) b(yr)),
j AS (SELECT g.request_key, g.o AS origin, g.yr::INT AS year, coalesce(agg.units, 0)::DECIMAL(18,4) AS units,
             coalesce(agg.usd, 0)::DECIMAL(18,6) AS usd, agg.units IS NOT NULL AS bought
      FROM g LEFT JOIN agg ON agg.request_key = g.request_key AND agg.o = g.o AND agg.yr = g.yr)
SELECT request_key, origin, year, units, usd,
       CASE WHEN sum(units) OVER (PARTITION BY request_key, year) <> 0
            THEN round(units::DOUBLE * 100 / (sum(units) OVER (PARTITION BY request_key, year))::DOUBLE, 2) ELSE 0 END
         AS unit_pct,
       CASE WHEN sum(usd) OVER (PARTITION BY request_key, year) <> 0
            THEN round(usd::DOUBLE * 100 / (sum(usd) OVER (PARTITION BY request_key, year))::DOUBLE, 2) ELSE 0 END
         AS usd_pct,
       bool_or(bought) OVER (PARTITION BY request_key) AS has_purchases
FROM j"""
