"""Worked cases of the business rules, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from partmart.functions.keys import norm_key
from partmart.operators import audit as au
from partmart.operators import labelling as lb
from partmart.operators import matching as mt
from partmart.operators import pricing as pr
from partmart.operators import quotes as qt
from partmart.operators import sales as sa
from partmart.params import QuoteParams


@pytest.mark.parametrize("raw,key", [
    (" ab_12 ", "AB-12"), ("..a..b..", "A.B"), ("a -- b", "A-B"), ('3/4"  hose#', '3/4" HOSE'),
    ("ñ12", "12"), ("A- -B", "A--B"), ("###", None), ("\t84000001\r\n", "84000001"), ("x–y", "XY"),
    (None, None), ("", None),
])
def test_part_key_normalisation(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(norm_key("raw")).first()[0] == key


@pytest.mark.parametrize("prices,shares,expected", [
    ((10, 20, 30), (0.5, 0.5, 0.0), Decimal("15.00")),
    ((10, None, 30), (0.5, 0.5, 0.0), Decimal("5.00")),
    ((10, None, 30), (0.0, 0.0, 0.0), Decimal("20.00")),
    ((None, None, None), (0.0, 0.0, 0.0), None),
])
def test_blended_price(spark, prices, shares, expected):
    winners = spark.createDataFrame([(1, *[None if p is None else Decimal(p) for p in prices])],
                                    "item_id long, price_br decimal(18,2), price_usa decimal(18,2), "
                                    "price_eur decimal(18,2)")
    sh = spark.createDataFrame([(1, *shares)], "item_id long, share_br double, share_usa double, share_eur double")
    assert pr.blended_price(winners, sh).first()["blended_price"] == expected


def test_clean_and_unclean_part_numbers(spark):
    df = spark.createDataFrame([("ab-12/3 x.4",), ("a" + "-1" * 50_000,), ("a-1\n",), ("a--1",), (".a",), ("-",), (".",)], "raw string")
    keys = df.select("raw", norm_key("raw").alias("key"))
    assert [r.key for r in keys.collect()] == ["AB-12/3 X.4", "A" + "-1" * 50_000, "A-1", "A-1", "A", "-", None]


def test_cost_tiers(spark):
    rows = [(1, "S", f"W{i}", Decimal(q), Decimal(0), Decimal(c)) for i, (c, q) in
            enumerate([(10, 1), (20, 2), (30, 6), (40, 1), (99, 0)])]
    stock = spark.createDataFrame(rows, "item_id long, site string, warehouse string, on_hand decimal(18,4), "
                                        "committed decimal(18,4), unit_cost decimal(18,6)")
    t = au.cost_tiers(stock).first()
    assert (float(t.low_cost), float(t.mid_cost), float(t.high_cost)) == (10.0, 27.5, 40.0)
    assert float(t.total_stock) == 10.0 and t.n_warehouses == 4


def test_cost_tiers_without_stock_or_valid_cost(spark):
    rows = [(1, "S", "A", Decimal(0), Decimal(0), None), (1, "S", "B", Decimal(0), Decimal(0), Decimal(0)),
            (2, "S", "A", Decimal(0), Decimal(0), Decimal(7)), (2, "S", "B", Decimal(0), Decimal(0), Decimal(7))]
    stock = spark.createDataFrame(rows, "item_id long, site string, warehouse string, on_hand decimal(18,4), "
                                        "committed decimal(18,4), unit_cost decimal(18,6)")
    t = {r.item_id: r for r in au.cost_tiers(stock).collect()}
    assert (float(t[1].low_cost), float(t[1].high_cost), t[1].mid_cost) == (0.0, 0.0, None)
    assert (float(t[2].low_cost), float(t[2].high_cost), t[2].n_warehouses) == (7.0, 7.0, 2)


def test_cost_severity(spark):
    cases = [(1, 1, 0.0, "aligned"), (2, 2, 0.9, "aligned"), (3, 3, 0.1, "moderate-low"),
             (4, 4, 0.25, "moderate-high"), (5, 100, 0.5, "critical"), (6, None, None, "no data")]
    gaps = spark.createDataFrame([(i, None if g is None else Decimal(g), None if r is None else Decimal(str(r)))
                                  for i, g, r, _ in cases], "item_id long, gap decimal(18,6), rel_gap decimal(18,4)")
    got = {r.item_id: r.severity for r in au.cost_severity(gaps).collect()}
    assert got == {i: s for i, _, _, s in cases}


def _cost_rows(spark, rows):
    schema = ("item_id long, category string, list_price double, low_cost double, high_cost double, low_qty long, "
              "high_qty long, usa_cost double, br_cost double, usa_stock long, br_stock long")
    return spark.createDataFrame(rows, schema)


DECISION_CASES = [
    # lo, hi, (usa cost, stock), (br cost, stock), list, status, cost, source, confidence
    (80, 90, (100, 10), (95, 10), 200, "OK", 95, "BR", "high"),
    (110, 120, (100, 10), (95, 10), 200, "OK", 120, "stock", "high"),
    (40, 100, (100, 10), (95, 10), 200, "OK", 95, "BR", "medium"),
    (90, 100, None, None, 200, "OK_SOLO_INV", 100, "stock", "medium"),
    (40, 100, None, None, 200, "NC_INV_RANGO_AMPLIO", None, None, "low"),
    (0, 0, None, None, 200, "NC_SIN_DATOS", None, None, "low"),
    (0, 0, (50, 2), (100, 50), 200, "NC_CONFLICTO_ABASTECIMIENTO", None, None, "low"),
    (0, 0, (40, 6), (100, 7), 500, "NC_REPOS_DISP_INSUFICIENTE", None, None, "low"),
]


def test_sales_line_measures(spark):
    lines = spark.createDataFrame(
        [(1, 2, Decimal(100), Decimal(10), Decimal(0), Decimal(60)), (2, 1, Decimal(100), Decimal(10), Decimal(0),
                                                                      Decimal(60))],
        "line_id long, nature int, gross decimal(18,6), line_discount decimal(18,6), global_discount decimal(18,6), "
        "cost decimal(18,6)").withColumns({"status": F.lit(1), "quantity": F.lit(Decimal(1)).cast("decimal(18,4)"),
                                           "doc_type": F.lit("FV "), "doc_number": F.lit(123).cast("long")})
    got = {r.line_id: r for r in sa.sales_lines(lines).collect()}
    assert (float(got[1].net_sale), float(got[1].profit)) == (90.0, 30.0)
    assert got[1].margin == pytest.approx(1 / 3) and got[1].document == "FV-00000123"
    assert (float(got[2].net_sale), float(got[2].profit)) == (-110.0, -50.0)
    assert got[2].margin == pytest.approx(-1 / 3)


def test_quote_chain(spark):
    items = spark.createDataFrame([(1, "K1")], "item_id long, part_key string")
    offers = spark.createDataFrame([("BR", "K1", Decimal(10), 0), ("USA", "K1", Decimal(12), 5),
                                    ("EUR", "K1", Decimal(10), 3)],
                                   "origin string, part_key string, price decimal(18,2), stock long")
    best = qt.best_origin(items, offers, QuoteParams())
    b = best.first()
    assert (b.best_origin, float(b.base_usd)) == ("EUR", 15.5)
    none = spark.createDataFrame([], "item_id long, last_usd decimal(18,6), last_country string")
    rp = qt.replacement_price(best, none, QuoteParams())
    tiers = spark.createDataFrame([(1, Decimal(48000), Decimal(48000), Decimal(3))],
                                  "item_id long, low_cost decimal(18,6), high_cost decimal(18,6), "
                                  "total_stock decimal(18,4)")
    lists = spark.createDataFrame([], "item_id long, list_price decimal(18,6)")
    s = qt.quote_sheet(rp, tiers, lists, QuoteParams()).first()
    assert (s.cost_local, s.price_local, s.floor_price) == (pytest.approx(65100), pytest.approx(86800),
                                                            pytest.approx(80000))
    assert s.price_vs_floor_pct == pytest.approx(7.83)


def test_resolution_prefers_own_number_over_alternate(spark):
    catalog = spark.createDataFrame([(1, "A1"), (2, "B2")], "item_id long, part string")
    alternates = spark.createDataFrame([("B2", "A1")], "part string, alternate string")
    requests = spark.createDataFrame([("A1", "A1")], "part string, request_key string")
    keys = spark.createDataFrame([("A1", 0)], "request_key string, ordinal long")
    stock = spark.createDataFrame([("B2", 100)], "part_key string, total_stock long")
    r = mt.resolve_keys(requests, keys, catalog, alternates, stock).first()
    assert (r.item_id, r.found) == (1, True)


def test_reply_parsing(spark):
    fenced = ('{"custom_id": "row-1", "error": null, "response": {"status_code": 200, "body": {"choices": '
              '[{"message": {"content": "```json\\n{\\"class\\": \\"forklift\\", \\"brand\\": \\" Acme \\", '
              '\\"condition\\": \\"usado\\"}\\n```"}}]}}}')
    failed = '{"custom_id": "row-2", "error": "server", "response": {"status_code": 500, "body": null}}'
    foreign = '{"custom_id": "x-1", "error": null, "response": {"status_code": 200, "body": null}}'
    lines = spark.createDataFrame([(1, fenced), (2, failed), (3, foreign), (4, "not json")],
                                  "row_id long, reply string")
    got = {r.row_id: r for r in lb.parse_replies(lines).where("kept").collect()}
    assert set(got) == {1, 2}
    assert (got[1]["class"], got[1].brand, got[1].condition) == ("FORKLIFT", "ACME", "USADO")
    assert (got[2]["class"], got[2].brand, got[2].condition) == ("NA", "NA", "NA")
