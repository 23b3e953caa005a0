"""As-of join against a scan of all events, with hot keys, ties, and missing keys and dates."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from partmart.operators.asof import in_force
from partmart.plans import day_prices


def test_each_row_meets_the_event_in_force(spark):
    rnd = random.Random(8)
    day = lambda: dt.date(2024, 1, 1) + dt.timedelta(rnd.randrange(400))
    keys = [1] * 12 + [2, 3, None]
    events = [(rnd.choice(keys), "x", rnd.choice([day(), None]), i, rnd.choice([None, 1.5, 2.5])) for i in range(150)]
    rows = [(rnd.choice([*keys, 9]), "x", rnd.choice([day(), day(), None]), i % 700) for i in range(900)]
    out = in_force(spark.createDataFrame(rows, "item int, list string, sold date, line int"),
                   spark.createDataFrame(events, "item int, list string, since date, id int, price double"), ["item", "list"], "sold", "since", "id")

    def found(item, sold):
        known = [(e[2], e[3], e[4]) for e in events if None not in (item, sold, e[2]) and e[0] == item and e[2] <= sold]
        return max(known, key=lambda e: e[:2], default=None)

    assert out.columns == ["item", "list", "sold", "line", "in_force"]
    assert Counter((r.item, r.sold, r.line, r.in_force and tuple(r.in_force)) for r in out.collect()) == Counter(
        (item, sold, line, found(item, sold)) for item, _, sold, line in rows)


def test_a_hot_key_is_spread_over_its_months(spark):
    rows = spark.range(4000).selectExpr("1 AS item", "date_add(DATE '2022-01-01', CAST(id % 1400 AS INT)) AS sold", "id")
    events = spark.createDataFrame([(1, dt.date(2021, 5, 1), 1)], "item int, since date, id2 int")
    out = in_force(rows, events, ["item"], "sold", "since", "id2")
    assert out.where("in_force.id2 = 1").count() == 4000
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item#" in plan and "_span#" in plan


def test_a_later_price_changes_no_earlier_quarter(spark, tmp_path):
    """Lines and prices are made up for the test."""
    root = str(tmp_path)
    sale = "1 AS status, 2 AS nature, 'FV' AS doc_type, CAST(7 AS BIGINT) AS doc_number, 'c' AS customer, 'B01' AS warehouse, 's' AS site"
    money = ", ".join(f"CAST({v} AS DECIMAL(18,6)) AS {n}" for n, v in {"gross": 80, "line_discount": 0, "global_discount": 0, "cost": 50}.items())
    (spark.sql(f"""SELECT id AS line_id, 5L AS item_id, add_months(DATE '2025-02-10', CAST(3 * id AS INT)) AS invoice_date, {sale}, {money},
                   'bu' AS business_unit, '09' AS list_id, CAST(1 AS DECIMAL(18,4)) AS quantity, CASE id WHEN 1 THEN ' ' WHEN 2 THEN NULL ELSE ' a ' END AS seller
                   FROM range(4)""").write.parquet(f"{root}/invoice_lines.parquet"))
    prices = [(1, 5, "09 ", dt.date(2025, 1, 1), 100), (2, 5, "09", dt.date(2025, 8, 10), 160), (3, 5, "09", dt.date(2025, 11, 1), None)]
    spark.createDataFrame(prices, "id long, item_id long, list_id string, activated_on date, price int").selectExpr(
        "id", "item_id", "list_id", "activated_on", "CAST(price AS DECIMAL(18,6)) AS price").write.parquet(f"{root}/price_history.parquet")
    got = {(r.seller, r.quarter.month): (r.lines, r.priced, r.discount_pct) for r in day_prices.seller_discount_report(spark, root).collect()}
    assert got == {("a", 1): (1, 1, 20.0), (None, 4): (1, 1, 20.0), (None, 7): (1, 1, 50.0), ("a", 10): (1, 0, None)}
