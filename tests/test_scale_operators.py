"""Operators built for skew and size give the same rows as the plain window forms on small data."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from partmart.functions.quantiles import quantiles
from partmart.operators.audit import approx_cost_severity, gap_sketches
from partmart.operators.ordering import dense_positions, running_sum
from partmart.operators.topk import top_k_per_group
from partmart.plans.audit import approx_cost_severity as severity_job
from partmart.plans.audit import cost_severity, stock_audit_refresh


def _values(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = [(rnd.choice(["hot"] * 8 + ["a", None]), rnd.choice([None, float(rnd.randint(-20, 60))]), i)
            for i in range(n)]
    return spark.createDataFrame(rows, "g string, v double, id long")


def test_quantiles_match_percentile(spark):
    df = _values(spark)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    want = df.where("v IS NOT NULL").groupBy("g").agg(F.count("v").alias("n"), F.percentile("v", probs).alias("q"))
    assert sorted(quantiles(df, "v", probs, ["g"]).collect(), key=str) == sorted(
        want.select("g", "n", *[F.col("q")[i] for i in range(len(probs))]).collect(), key=str)


def test_quartiles_of_a_value_that_fills_the_batch(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 900, 5.0).otherwise(F.col("id").cast("double")).alias("v"))
    row = quantiles(df, "v", [0.25, 0.5, 0.75, 0.95]).first()
    assert tuple(row) == (1000, 5.0, 5.0, 5.0, 949.05)
    assert quantiles(df.where("v < 0"), "v", [0.5]).count() == 0


def test_dense_positions_and_running_sum(spark):
    df = _values(spark).where(F.col("v").isNotNull())
    w = Window.orderBy(F.desc("v"), "id")
    want = {r.id: (r.pos, r.run) for r in df.select(
        "id", (F.row_number().over(w) - 1).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run")).collect()}
    pos = {r.id: r.position for r in dense_positions(df, [F.desc("v"), "id"]).collect()}
    run = {r.id: (r.rank, r.total) for r in running_sum(df, "v", [F.desc("v"), "id"], "total", "rank").collect()}
    assert pos == {k: v[0] for k, v in want.items()}
    assert run == {k: (v[0] + 1, v[1]) for k, v in want.items()}


def test_top_k_per_group_with_a_hot_group(spark):
    df = _values(spark)
    w = Window.partitionBy("g").orderBy(F.desc("v"), "id")
    want = {(r.g, r.rank): r.id for r in df.withColumn("rank", F.row_number().over(w)).where("rank <= 5").collect()}
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], [F.desc_nulls_last("v"), F.asc("id")], 5,
                                                         salt_of=F.xxhash64("id")).collect()}
    assert got == want


def test_counted_values_have_the_quantiles_of_their_rows(spark):
    df = _values(spark)
    counted = df.groupBy("g", "v").agg(F.count("*").alias("c"))
    probs = [0.1, 0.5, 0.9]
    assert sorted(quantiles(counted, "v", probs, ["g"], count="c").collect(), key=str) == sorted(quantiles(df, "v", probs, ["g"]).collect(), key=str)


def test_merged_gap_sketches_keep_their_rank_error(spark):
    n = 60_000
    gaps = spark.range(n).select(F.col("id").alias("item_id"), F.pow(F.col("id") / n * 20, 3).alias("gap"), F.lit(1.0).alias("rel_gap"))
    gaps = gaps.unionByName(gaps.limit(50).withColumns({"item_id": F.col("item_id") + n, "gap": F.lit(None).cast("double")}))
    sketches = gap_sketches(gaps)
    assert sketches.count() == 64 and sketches.agg(F.sum("n")).first()[0] == n
    got = {r.severity: r["count"] for r in approx_cost_severity(gaps, sketches).groupBy("severity").count().collect()}
    q1, median, q3 = (20 ** 3 * p ** 3 for p in (0.25, 0.5, 0.75))
    fence = ((q3 + 3 * (q3 - q1)) / 20 ** 3) ** (1 / 3)
    assert got["no data"] == 50 and fence > 1 and "critical" not in got
    assert abs(got["moderate-high"] - n / 4) < 0.01 * n and abs(got["moderate-low"] - n / 4) < 0.01 * n
    assert {r.severity for r in approx_cost_severity(gaps.where("gap IS NULL"), sketches.limit(0)).collect()} == {"no data"}


def test_severity_from_a_written_audit_mart(spark, sf001, tmp_path):
    stock_audit_refresh(spark, sf001, str(tmp_path / "store"))
    stored = sorted(severity_job(spark, sf001, str(tmp_path / "store")).collect())
    exact = {r.item_id: r.severity for r in cost_severity(spark, sf001).collect()}
    assert len(stored) == len(exact) and sum(exact[r.item_id] != r.severity for r in stored) < 0.03 * len(exact)


def test_moments_count_every_row_of_a_value(spark):
    rows = [("a", 1.5, 3), ("a", 4.0, 1), ("b", 7.0, 1), (None, 2.0, 2), ("b", None, 5)]
    counted = spark.createDataFrame(rows, "g string, v double, c int")
    got = {r.g: r for r in quantiles(counted, "v", [0.5], ["g"], count="c", moments=True).collect()}
    for g, values in (("a", [1.5, 1.5, 1.5, 4.0]), ("b", [7.0]), (None, [2.0, 2.0])):
        assert got[g].n == len(values) and got[g].mean == pytest.approx(statistics.mean(values))
        assert got[g].stddev == (pytest.approx(statistics.stdev(values)) if len(values) > 1 else None)
