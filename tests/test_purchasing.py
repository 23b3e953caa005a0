"""Chains of replaced numbers and stock lots against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from partmart.functions.keys import norm_key
from partmart.operators.graph import chain_ends
from partmart.operators.lots import remaining_lots
from partmart.plans.pages import extract_successors
from partmart.plans.purchasing import replaced_part_numbers
from partmart.sources.tables import Tables


def test_chains_of_any_length_and_circles(spark):
    rnd = random.Random(9)
    link = {f"c{i}": f"c{i + 1}" for i in range(70)} | {"x": "y", "y": "z", "z": "x", "into": "x", "self": "self", "side": "c40"}
    link |= {f"r{i}": f"r{rnd.randrange(60)}" for i in range(45)}

    def walk(node):
        steps = 0
        while node in link:
            node, steps = link[node], steps + 1
            if steps > len(link):
                return None, None
        return node, steps

    got = {r.a: (r.end, r.steps) for r in chain_ends(spark.createDataFrame(list(link.items()), "a string, b string"), "a", "b").collect()}
    assert got == {node: walk(node) for node in link}
    assert chain_ends(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_stock_is_what_came_last(spark):
    rnd = random.Random(10)
    held = {i: rnd.choice([1, 30, 400]) for i in range(40)}
    lots = [(rnd.choice([0, 0, rnd.randrange(50)]), dt.date(2024, 1, 1) + dt.timedelta(rnd.randrange(300)), n, rnd.choice([0, -2, 1, 5, 9])) for n in range(1500)]
    want = {}
    for item, rest in held.items():
        for _, day, lot, n in sorted((x for x in lots if x[0] == item and x[3] > 0), key=lambda x: (x[1], x[2]), reverse=True):
            if rest > 0:
                want[lot] = min(n, rest)
                rest -= n
    quantity = "CAST(quantity AS DECIMAL(18,4)) AS quantity"
    got = remaining_lots(spark.createDataFrame(list(held.items()), "item_id int, on_hand int").selectExpr("item_id", "CAST(on_hand AS DECIMAL(18,4)) AS on_hand"),
                         spark.createDataFrame(lots, "item_id int, lot_date date, lot_id int, quantity int").selectExpr("item_id", "lot_date", "lot_id", quantity))
    assert {r.lot_id: r.left for r in got.collect()} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replaced_numbers_match_a_walk_over_the_pages(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    t = Tables(spark, root)
    keyed = lambda df, raw="part": df.withColumn("key", norm_key(raw))
    pages = {r.page_id: r for r in keyed(t.product_pages.select("page_id", "part", "fetched_at")).collect()}
    newest = {}
    for r in keyed(extract_successors(spark, root), "successor").collect():
        page = pages[r.page_id]
        if r.key and page.key and r.key != page.key:
            rank = page.fetched_at, r.page_id, -r.position
            newest[page.key] = max(newest.get(page.key, (rank, r.key)), (rank, r.key))
    held = {r.item_id: r.n for r in t.warehouse_stock.groupBy("item_id").agg(F.sum("on_hand").alias("n")).collect()}
    catalog = [(r.item_id, r.key) for r in keyed(t.part_master).collect()]
    want = []
    for item, key in catalog:
        if key in newest:
            end, steps = key, 0
            while end in newest and steps <= len(newest):
                end, steps = newest[end][1], steps + 1
            end, steps = (None, None) if end in newest else (end, steps)
            want.append((item, key, end, steps, end is not None and end in {k for _, k in catalog}, held.get(item, 0)))
    got = [tuple(r) for r in replaced_part_numbers(spark, root).collect()]
    assert sorted(got, key=str) == sorted(want, key=lambda r: str((*r[:5], Decimal(r[5]).quantize(Decimal("0.0001"))))) and got
