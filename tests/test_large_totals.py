"""Sales totals stay exact beyond 10^12, where the 18 digits of a single amount end. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from compare import assert_same, duck_query
from partmart.plans import sales
from partmart.sources.tables import SCHEMAS, table_path
from partmart.streaming.sales_stream import sales_stream_monthly

AMOUNT = Decimal("900000000000.000001")


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Tables with six lines of 9 * 10^11 each, for two items and in two years; all other tables are empty."""
    root = str(tmp_path_factory.mktemp("large"))
    lines = [(i, 1 + i // 4, dt.date(2025 + i % 2, 3, 1), "FV", i, 1, 2, "C1", "S1", "BOG", "U1", "B10", "09",
              Decimal(1), AMOUNT, Decimal(0), Decimal(0), Decimal(i)) for i in range(6)]
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(lines if name == "invoice_lines" else [], schema).coalesce(1).write.parquet(table_path(root, name))
    return root


def test_pareto_of_items_with_large_totals(spark, large):
    got = [(r.item_id, r["rank"], r.value, r.in_cut) for r in sales.pareto(spark, large).orderBy("rank").collect()]
    assert got == [(1, 1, 4 * AMOUNT, True), (2, 2, 2 * AMOUNT, True)]


@pytest.mark.parametrize("job", ["sales_by_dimension", "monthly_sales", "trailing_comparison", "year_over_year"])
def test_reports_with_large_totals_equal_their_sql(spark, large, job):
    cols, rows = duck_query(large, getattr(sales, f"{job.upper()}_SQL"))
    assert max(v for row in rows for v in row if isinstance(v, Decimal)) > 10**12
    assert_same(getattr(sales, job)(spark, large), cols, rows)


def test_stream_with_large_totals(spark, large):
    got = {(r.month, r.site): (r.sales, r.lines) for r in sales_stream_monthly(spark, large).collect()}
    assert got == {(dt.date(year, 3, 1), "BOG"): (3 * AMOUNT, 3) for year in (2025, 2026)}
