"""The streaming monthly totals equal the batch totals, across a restart with new files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from partmart.streaming.sales_stream import current_totals, monthly_totals, start_monthly_sales_stream


def test_stream_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/invoice_lines.parquet")
    source, sink, checkpoint = (str(tmp_path / n) for n in ("source", "sink", "checkpoint"))
    # late lines with old dates arrive in the second file
    early = lines.where(F.col("line_id") % 2 == 0)
    late = lines.where(F.col("line_id") % 2 == 1)
    early.write.parquet(os.path.join(source, "part1"))
    q = start_monthly_sales_stream(spark, os.path.join(source, "*"), sink, checkpoint, schema=lines.schema)
    q.awaitTermination()
    late.write.parquet(os.path.join(source, "part2"))
    q = start_monthly_sales_stream(spark, os.path.join(source, "*"), sink, checkpoint, schema=lines.schema)
    q.awaitTermination()
    q = start_monthly_sales_stream(spark, os.path.join(source, "*"), sink, checkpoint, schema=lines.schema)
    q.awaitTermination()
    got = {(r.month, r.site): (r.sales, r.lines) for r in current_totals(spark, sink).collect()}
    want = {(r.month, r.site): (r.sales, r.lines) for r in monthly_totals(lines).collect()}
    assert got == want
