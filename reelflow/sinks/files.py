"""File outputs: the JSON snapshot and the per-run stage files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelflow.schema import RECORD_SCHEMA


def write_json_snapshot(records: DataFrame, path: str) -> None:
    """Replace the JSON snapshot at ``path``: one object per record, all six
    keys, null fields written as null."""
    records.select(*RECORD_SCHEMA.fieldNames()).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RECORD_SCHEMA).json(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet stage and return it read back, so later steps
    start from the stored files rather than recomputing the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
