"""Spark session defaults used by the jobs and their tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "true",
    # checkpointed sorts (exact quantiles, global positions) are removed once unreferenced
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "partmart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    On a cluster set ``shuffle_partitions`` for the largest shuffle (about one
    partition per 128 MB of shuffled data); adaptive execution coalesces the
    small ones and splits skewed join partitions.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; it is only set here
    from ``fallback`` when the session has none (as in tests).
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and written intermediate tables.

    It is ``spark.checkpoint.dir``. A session without that setting gets a fresh
    folder in its warehouse, which every executor can reach.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return checkpoint_dir(spark, f"{warehouse}/work-{uuid.uuid4().hex}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from those files.

    For frames read several times by one job (a batch that feeds its own
    quantiles and is then joined back): the plan above runs once, and the
    lineage is cut, so a lost executor recomputes from the files.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
