"""Monthly net sales per site maintained while invoice lines arrive as a stream.

Lines are read with the file stream source, so every file that lands in the
source folder is processed once. The running totals live in the checkpointed
state store (one row per month and site, a bounded key space), so late lines
with old dates update their old month, and a restart from the same checkpoint
neither loses nor double-counts a line.

Each trigger appends the rows it changed, tagged with the batch id, to the
sink; nothing is ever deleted. The current totals are the newest row per month
and site (a re-run batch after a failure appends identical rows).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sales import money_total, sales_lines
from ..session import work_dir


def stream_source_path(path: str) -> str:
    """A pattern that matches just ``path``: the stream takes a single file only by a pattern, and a folder by either."""
    path = path.rstrip("/")
    return path if set(path) & set("*?[{") else f"{path[:-1]}[{path[-1]}]"


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Monthly net sales and line count per site of posted lines (batch or stream)."""
    s = sales_lines(lines)
    return s.groupBy(F.trunc("invoice_date", "month").alias("month"), "site").agg(
        money_total("net_sale").alias("sales"), F.count("*").alias("lines"))


def start_monthly_sales_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               available_now: bool = True, schema=None) -> StreamingQuery:
    """Start the stream from ``source``; changed totals are appended to ``sink``, state under ``checkpoint``."""
    schema = schema or spark.read.parquet(source).schema
    lines = spark.readStream.schema(schema).parquet(stream_source_path(source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink)

    writer = (monthly_totals(lines).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_totals(spark: SparkSession, sink: str) -> DataFrame:
    """The newest appended row per month and site: the totals as of the last processed batch."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("month", "site").agg(F.max_by(F.struct("sales", "lines"), F.col("batch_id")).alias("r"))
    return latest.select("month", "site", "r.sales", "r.lines")


def sales_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over the invoice lines to completion and return its current monthly totals."""
    base = os.path.join(work_dir(spark), f"sales-stream-{uuid.uuid4().hex}")
    sink, checkpoint = os.path.join(base, "sink"), os.path.join(base, "checkpoint")
    query = start_monthly_sales_stream(spark, f"{root.rstrip('/')}/invoice_lines.parquet", sink, checkpoint)
    query.awaitTermination()
    return current_totals(spark, sink)
