"""The two scheduled jobs, ingest and the daily batch, plus the job metrics.

Both jobs take their inputs as DataFrames and an output root on shared
storage, and only counts ever reach the driver.

Ingest:  pages -> extract -> quarantine failed pages (strict: fail)
               -> JSON snapshot (overwrite) -> snapshot table (one-commit
               refresh) and record topic (append), independently
               -> record-count metric.
Batch:   snapshot table -> raw stage -> decade stage -> six rules in one scan
               -> pass: append every row to the batch index, success 1
               -> fail: index nothing, success 0, stop with the gate error
               -> stream-index document count metric.

The streaming job lives in ``reelflow.streaming.job``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from reelflow.functions.records import with_decade
from reelflow.operators import rules as R
from reelflow.plans.index import index_document_count
from reelflow.plans.messages import validated_messages
from reelflow.schema import BATCH_INDEX, DOCUMENT_FIELDS, RECORD_FIELDS
from reelflow.sinks import files, metrics as metric_sink, topic
from reelflow.sinks.index import SearchIndex
from reelflow.sources import tables
from reelflow.sources.pages import chart_extraction, chart_records
from reelflow.sources.snapshot import CatalogSnapshotTable
from reelflow.storage import new_run_id, run_dir, shared_root


class ExtractionError(RuntimeError):
    """Raised in strict mode when any page fails to extract."""


# Ingest ---------------------------------------------------------------------------------


@dataclass
class IngestResult:
    records: DataFrame
    published: int


def run_ingest(
    spark: SparkSession,
    pages: DataFrame,
    root: str,
    snapshot: CatalogSnapshotTable,
    strict: bool = False,
    topic_format: str = "text",
    topic_target: str | None = None,
    run_id: str | None = None,
) -> IngestResult:
    run_id = run_id or new_run_id()
    extracted = chart_extraction(pages).drop("html", "payload").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        failed = extracted.filter(F.col("error").isNotNull()).select("page_id", "status", "error")
        if strict and not failed.isEmpty():
            raise ExtractionError("chart extraction failed for at least one page")
        failed.write.mode("overwrite").parquet(f"{root}/failed_pages/run={run_id}")
        staged = files.stage(chart_records(extracted), f"{root}/records/run={run_id}")
    finally:
        extracted.unpersist()
    files.write_json_snapshot(staged.select(*RECORD_FIELDS), f"{root}/json_snapshot")

    errors: list[Exception] = []
    try:
        snapshot.replace(staged.select(*RECORD_FIELDS))
    except Exception as exc:  # the topic publish must still run
        errors.append(exc)
    published = 0
    try:
        obs = Observation("published")
        observed = staged.select(*RECORD_FIELDS).observe(obs, F.count(F.lit(1)).alias("n"))
        topic.publish(observed, topic_target or f"{root}/topic", topic_format)
        published = int(obs.get["n"])
    except Exception as exc:
        errors.append(exc)

    metric_sink.append_metrics(
        metric_sink.metric_rows(spark, [("chart_scraper", "scraped_records_total", "gauge", staged.count())]),
        f"{root}/metrics",
        run_id,
    )
    if len(errors) > 1:
        raise ExceptionGroup("neither the snapshot table nor the topic was written", errors)
    if errors:
        raise errors[0]
    return IngestResult(staged, published)


def ingest_chart_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ingest job over every given page; return the extracted records."""
    root = run_dir(spark, "ingest")
    snapshot = CatalogSnapshotTable(spark, "chart_snapshot_ingest", f"{root}/snapshot_table")
    result = run_ingest(spark, tables.chart_pages(spark, folder), root, snapshot)
    return result.records


# Daily batch ------------------------------------------------------------------------------


@dataclass
class BatchResult:
    report: DataFrame
    passed: bool
    indexed_path: str | None


def run_batch(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    index: SearchIndex,
    stream_documents: DataFrame,
    last_year: int = R.LAST_YEAR,
    fail_on_violation: bool = True,
    run_id: str | None = None,
) -> BatchResult:
    run_id = run_id or new_run_id()
    raw = files.stage(records.select(*RECORD_FIELDS), f"{root}/stage/run={run_id}/raw")
    staged = files.stage(with_decade(raw), f"{root}/stage/run={run_id}/decade")

    report_rows = R.quality_report(staged, R.batch_rules(last_year)).collect()
    report = spark.createDataFrame(report_rows, "rule string, position int, violations bigint, passed boolean, message string")
    gate = R.quality_gate(report).first()
    passed = bool(gate["passed"])

    indexed, failure = None, None
    if passed:
        try:
            indexed = index.append(staged.select(*DOCUMENT_FIELDS), BATCH_INDEX, run_id)
        except Exception as error:  # raised below, once the failed run is on record
            failure = error

    stream_total = stream_documents.first()["documents"]
    metric_sink.append_metrics(
        metric_sink.metric_rows(
            spark,
            [
                ("batch_and_stream_metrics_collector", "spark_batch_success", "gauge", int(passed and failure is None)),
                ("batch_and_stream_metrics_collector", "stream_valid_rows_total", "gauge", int(stream_total)),
            ],
        ),
        f"{root}/metrics",
        run_id,
    )
    if failure:
        raise failure
    if not passed and fail_on_violation:
        raise R.DataQualityError(gate["error"])
    return BatchResult(report, passed, indexed)


def batch_quality_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily batch job over the snapshot table; return its report.

    A failing gate indexes nothing and records success 0; here the report is
    returned instead of raising, so the failure can be inspected.
    """
    root = run_dir(spark, "batch")
    index = SearchIndex(f"{root}/index")
    result = run_batch(
        spark,
        tables.chart_records(spark, folder),
        root,
        index,
        index_document_count(spark, folder),
        fail_on_violation=False,
    )
    return result.report


# Metrics -----------------------------------------------------------------------------------


def job_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The five job metrics as (job, metric, kind, value) rows.

    The stream counters are the batch evaluation of the stream rules over
    the whole topic, which equals the stream job's final counter values.
    """
    judged = validated_messages(tables.topic_messages(spark, folder))
    stream_counts = judged.agg(F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"))
    gate = R.quality_gate(R.quality_report(tables.chart_records(spark, folder), R.batch_rules()))
    stream_docs = index_document_count(spark, folder)
    scraped = chart_records(chart_extraction(tables.chart_pages(spark, folder))).agg(F.count("*").alias("n"))

    def row(df, job, metric, kind, value):
        return df.select(F.lit(job).alias("job"), F.lit(metric).alias("metric"), F.lit(kind).alias("kind"), value.cast("bigint").alias("value"))

    parts = [
        row(stream_counts, "spark_stream_job", "valid_rows_processed", "counter", F.col("valid")),
        row(stream_counts, "spark_stream_job", "invalid_rows_processed", "counter", F.col("invalid")),
        row(gate, "batch_and_stream_metrics_collector", "spark_batch_success", "gauge", F.when(F.col("passed"), 1).otherwise(0)),
        row(stream_docs, "batch_and_stream_metrics_collector", "stream_valid_rows_total", "gauge", F.col("documents")),
        row(scraped, "chart_scraper", "scraped_records_total", "gauge", F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def record_job_metrics(spark: SparkSession, folder: str, metrics_path: str, run_id: str | None = None) -> DataFrame:
    """Append the five metrics to the metrics table; return the stored rows."""
    run_id = run_id or new_run_id()
    metric_sink.append_metrics(job_metrics(spark, folder), metrics_path, run_id)
    stored = metric_sink.read_metrics(spark, metrics_path).filter(F.col("run_id") == F.lit(run_id))
    return stored.select(*metric_sink.METRIC_COLUMNS)


def collect_job_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The five job metrics, appended to the metrics table of the shared folder."""
    return record_job_metrics(spark, folder, f"{shared_root(spark)}/job_metrics")
