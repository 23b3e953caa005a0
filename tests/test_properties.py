"""Invariants of cost tiers and purchase shares over generated rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from partmart.operators import audit as au
from partmart.operators import pricing as pr

STOCK_ROW = st.tuples(st.integers(1, 4), st.integers(0, 5), st.integers(0, 20),
                      st.one_of(st.none(), st.integers(-5, 120)))


@settings(max_examples=15, deadline=None)
@given(st.lists(STOCK_ROW, min_size=1, max_size=25))
def test_cost_tiers_are_ordered(spark, rows):
    data = [(item, "S", f"W{w}", Decimal(q), Decimal(0), None if c is None else Decimal(c))
            for item, w, q, c in {(r[0], r[1]): r for r in rows}.values()]
    stock = spark.createDataFrame(data, "item_id long, site string, warehouse string, on_hand decimal(18,4), "
                                        "committed decimal(18,4), unit_cost decimal(18,6)")
    for t in au.cost_tiers(stock).collect():
        assert t.low_cost <= t.high_cost
        assert t.mid_cost is None or t.low_cost < t.mid_cost < t.high_cost
        assert t.n_warehouses >= 1


IMPORT_ROW = st.tuples(st.integers(1, 5), st.sampled_from(["076", "105", "840", "249", "380", "250", "999", None]),
                       st.integers(1, 50), st.sampled_from([4, 1]), st.integers(0, 2000))


@settings(max_examples=15, deadline=None)
@given(st.lists(IMPORT_ROW, min_size=1, max_size=30))
def test_shares_sum_to_zero_or_one(spark, rows):
    data = [(i, item, country, Decimal(q), status, dt.date(2023, 1, 1) + dt.timedelta(days=d))
            for i, (item, country, q, status, d) in enumerate(rows)]
    imports = spark.createDataFrame(data, "line_id long, item_id long, country string, quantity decimal(18,4), "
                                          "status int, import_date date")
    got = pr.origin_shares(imports, dt.date(2026, 7, 1)).collect()
    assert {r.item_id for r in got} == {r[1] for r in data}
    for r in got:
        total = r.share_br + r.share_usa + r.share_eur
        assert abs(total - 1) < 1e-9 or total == 0
