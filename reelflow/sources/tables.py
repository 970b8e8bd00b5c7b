"""Read the workload's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  The
readers project the declared columns with their declared types, so column
pruning and filter pushdown still reach the Parquet scan (a cast to the type a
column already has is removed by the optimizer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelflow import schema as S


def _read(spark: SparkSession, folder: str, name: str, declared: T.StructType) -> DataFrame:
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def chart_records(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL snapshot table of records: six nullable fields, no key."""
    return _read(spark, folder, "chart_records", S.RECORD_SCHEMA)


def topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The record topic as a batch: coordinates, producer time, key and payload."""
    return _read(spark, folder, "topic_messages", S.MESSAGE_SCHEMA)


def chart_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched chart pages with their HTML."""
    return _read(spark, folder, "chart_pages", S.PAGE_SCHEMA)


def index_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents already held by the two search indexes."""
    return _read(spark, folder, "index_docs", S.INDEX_DOC_SCHEMA)


def metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped samples of the job metrics."""
    return _read(spark, folder, "metric_samples", S.METRIC_SAMPLE_SCHEMA)
