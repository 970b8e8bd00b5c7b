"""Queries over scraped metric samples.

A series is (instance, job, metric).  Exact duplicate samples count once.
Consecutive-sample queries use the bucketed neighbour scan, so a long series
is spread over many tasks, in buckets that hold about as many samples however
long it grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.operators.sequences import BUCKET_ROWS, fitted_time_bucket, with_previous
from reelflow.sources import tables

SERIES = ["instance", "job", "metric"]
HOUR_MICROS = 3600 * 1_000_000


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return tables.metric_samples(spark, folder)


def metric_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest sample of every series; on a time tie the largest value."""
    latest = F.max(F.struct("sample_time", "value", "metric_type"))
    return (
        _samples(spark, folder)
        .groupBy(*SERIES)
        .agg(latest.alias("l"))
        .select(*SERIES, F.col("l.metric_type").alias("metric_type"), F.col("l.sample_time").alias("sample_time"), F.col("l.value").alias("value"))
    )


METRIC_LATEST_VALUES_SQL = """
SELECT instance, job, metric, metric_type, sample_time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, job, metric
                               ORDER BY sample_time DESC, value DESC, metric_type DESC) AS rn
  FROM metric_samples
) WHERE rn = 1
"""


def counter_increase_hourly(spark: SparkSession, folder: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Hourly increase of each counter series, with resets.

    For consecutive samples (a, b) the increase is b - a, or b when the
    counter went down (the process restarted).  It belongs to the UTC hour of
    b's sample time.
    """
    counters = _samples(spark, folder).filter(F.col("metric_type") == "counter").select(*SERIES, "sample_time", "value").distinct()
    paired = with_previous(
        counters, SERIES, ["sample_time", "value"], ["value"], fitted_time_bucket(counters, SERIES, "sample_time", bucket_rows)
    )
    inc = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(F.col("value"))
    hour = F.timestamp_micros(F.floor(F.unix_micros("sample_time") / HOUR_MICROS) * HOUR_MICROS)
    return (
        paired.filter("prev_exists")
        .groupBy(*SERIES, hour.alias("hour_start"))
        .agg(F.sum(inc).cast("double").alias("increase"))
    )


COUNTER_INCREASE_HOURLY_SQL = """
WITH s AS (SELECT DISTINCT instance, job, metric, sample_time, value FROM metric_samples WHERE metric_type = 'counter'),
p AS (
  SELECT *, lag(value) OVER (PARTITION BY instance, job, metric ORDER BY sample_time, value) AS prev
  FROM s
)
SELECT instance, job, metric, time_bucket(INTERVAL 1 hour, sample_time) AS hour_start,
       CAST(sum(CASE WHEN value >= prev THEN value - prev ELSE value END) AS DOUBLE) AS increase
FROM p WHERE prev IS NOT NULL GROUP BY ALL
"""


def stale_metric_series(spark: SparkSession, folder: str, max_gap: dt.timedelta = dt.timedelta(hours=1), bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Gaps longer than ``max_gap`` between consecutive distinct sample times
    of a series."""
    times = _samples(spark, folder).select(*SERIES, "sample_time").distinct()
    bucket = fitted_time_bucket(times, SERIES, "sample_time", bucket_rows)
    paired = with_previous(times, SERIES, ["sample_time"], ["sample_time"], bucket)
    gap_us = F.unix_micros("sample_time") - F.unix_micros("prev_sample_time")
    return paired.filter(F.col("prev_exists") & (gap_us > F.lit(int(max_gap.total_seconds() * 1_000_000)))).select(
        *SERIES,
        F.col("prev_sample_time").alias("gap_start"),
        F.col("sample_time").alias("gap_end"),
        (gap_us / F.lit(1_000_000.0)).alias("gap_seconds"),
    )


STALE_METRIC_SERIES_SQL = """
WITH s AS (SELECT DISTINCT instance, job, metric, sample_time FROM metric_samples),
p AS (SELECT *, lag(sample_time) OVER (PARTITION BY instance, job, metric ORDER BY sample_time) AS prev FROM s)
SELECT instance, job, metric, prev AS gap_start, sample_time AS gap_end,
       CAST(epoch_us(sample_time) - epoch_us(prev) AS DOUBLE) / 1e6 AS gap_seconds
FROM p WHERE prev IS NOT NULL AND epoch_us(sample_time) - epoch_us(prev) > 3600000000
"""
