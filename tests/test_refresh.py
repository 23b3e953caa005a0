"""Builds of marts: published as a whole, replaced mart by mart, and unseen while they fail."""

from __future__ import annotations

import datetime as dt

import pytest
from partmart.sources.sinks import Build, current_marts, read_mart, read_marts


def test_a_build_that_stops_changes_nothing_for_readers(spark, tmp_path):
    root = str(tmp_path / "store")
    with Build(spark, root, dt.date(2026, 6, 1)) as build:
        build.write({"a": spark.range(3), "b": spark.range(4)})
    with pytest.raises(RuntimeError), Build(spark, root, dt.date(2026, 7, 1)) as build:
        build.write({"a": spark.range(30)})
        assert read_mart(spark, root, "a").count() == 3  # written, not published
        raise RuntimeError("stopped midway")
    assert {name: mart.count() for name, mart in read_marts(spark, root, ["a", "b"]).items()} == {"a": 3, "b": 4}
    with Build(spark, root, dt.date(2026, 7, 1)) as build:
        build.write({"a": spark.range(5)})
    assert {(r.mart, r.as_of) for r in current_marts(spark, root).collect()} == {("a", dt.date(2026, 7, 1)), ("b", dt.date(2026, 6, 1))}
