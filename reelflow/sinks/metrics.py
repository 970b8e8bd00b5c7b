"""The metrics table: job metrics as rows instead of pushes to a gateway.

Each run appends (job, run_id, recorded_at, metric, kind, value) rows to a
Parquet table partitioned by job, so dashboards query it like any table and
a failed run still leaves the rows it recorded before failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

METRIC_COLUMNS = ["job", "metric", "kind", "value"]


def metric_rows(spark: SparkSession, rows: list[tuple[str, str, str, int]]) -> DataFrame:
    """A small frame of (job, metric, kind, value) rows built from counts."""
    return spark.createDataFrame(rows, "job string, metric string, kind string, value bigint")


def append_metrics(metrics: DataFrame, path: str, run_id: str) -> None:
    recorded = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (
        metrics.select(*METRIC_COLUMNS)
        .withColumn("run_id", F.lit(run_id))
        .withColumn("recorded_at", F.lit(recorded).cast("timestamp"))
        .write.mode("append")
        .partitionBy("job")
        .parquet(path)
    )


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
