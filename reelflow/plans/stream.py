"""Queries answered by running the streaming job over the record topic.

Each query runs the job to completion (an ``availableNow`` trigger) over the
topic table read as a stream, into a fresh folder below the shared root, and
reads back the sink it is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelflow.operators import rules as R
from reelflow.plans.messages import COORDS, revalidated_range
from reelflow.schema import DOCUMENT_FIELDS, STREAM_INDEX
from reelflow.sinks.index import SearchIndex, document_id
from reelflow.sources import tables
from reelflow.storage import run_dir
from reelflow.streaming import corrections, job, ratings, silence, tables as kept
from reelflow.streaming.repair import repair_rejected


#: Files per micro-batch when the topic table is a folder of Parquet files:
#: keeps each batch, and the copy of it the job persists, bounded however
#: large the table grows.
FILES_PER_BATCH = 64


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """``<folder>/topic_messages.parquet`` as a stream."""
    options = {"maxFilesPerTrigger": str(FILES_PER_BATCH)}
    return job.message_stream(spark, f"{folder.rstrip('/')}/topic_messages.parquet", options=options)


def run_stream_job(spark: SparkSession, folder: str, max_files_per_trigger: int = FILES_PER_BATCH) -> job.StreamOutputs:
    """Run the streaming job over ``<folder>/topic_messages.parquet``."""
    outputs = job.StreamOutputs(run_dir(spark, "stream_job"))
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)}
    job.run(spark, f"{folder.rstrip('/')}/topic_messages.parquet", outputs, source_options=opts)
    return outputs


def stream_validate_index(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the streaming job delivered to the stream index."""
    outputs = run_stream_job(spark, folder)
    return job.read_index(spark, outputs).select(*DOCUMENT_FIELDS)


def index_stream_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The stream index read back with each document's message coordinates."""
    outputs = run_stream_job(spark, folder)
    return job.read_index(spark, outputs).select("topic", "msg_partition", "msg_offset", *DOCUMENT_FIELDS)


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected message with its failed rules and micro-batch."""
    return job.read_quarantine(spark, run_stream_job(spark, folder))


def micro_batch_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid rows of each micro-batch, by batch id."""
    return job.read_batch_counts(spark, run_stream_job(spark, folder))


def running_totals(batch_counts: DataFrame) -> DataFrame:
    """Counter values after each micro-batch: running sums by batch id.

    The counts table holds one row per batch, so a single ordered window
    over it is small.
    """
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batch_counts.select(
        "batch_id",
        "valid",
        "invalid",
        F.sum("valid").over(w).cast("bigint").alias("valid_total"),
        F.sum("invalid").over(w).cast("bigint").alias("invalid_total"),
    )


def running_validity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running valid/invalid totals after each micro-batch."""
    return running_totals(job.read_batch_counts(spark, run_stream_job(spark, folder)))


def validity_totals(batch_counts: DataFrame) -> DataFrame:
    return batch_counts.agg(
        F.coalesce(F.sum("valid"), F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce(F.sum("invalid"), F.lit(0)).cast("bigint").alias("invalid"),
    )


def stream_validity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final values of the job's two counters."""
    return validity_totals(job.read_batch_counts(spark, run_stream_job(spark, folder)))


def hourly_validity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and invalid messages per UTC hour of producer time.

    Each micro-batch stores its partial counts per hour; the answer sums
    them, so a late message lands in its own hour whenever it arrives and
    nothing is dropped.
    """
    return job.read_hourly_counts(spark, run_stream_job(spark, folder))


def reprocess_into_index(messages: DataFrame, index: SearchIndex, start: dt.datetime | None, end: dt.datetime | None) -> None:
    """Backfill: validate messages with start <= msg_time < end again and write
    the valid ones to the stream index.

    Documents keep their message's id, so they replace those of the live stream
    and of overlapping backfills; the same interval again replaces its own.
    """
    docs = revalidated_range(messages, start, end).select(document_id(*COORDS).alias("doc_id"), *COORDS, *DOCUMENT_FIELDS)
    bounds = "-".join(f"{t:%Y%m%dT%H%M%S.%f}" if t else "open" for t in (start, end))
    index.write_batch(docs, STREAM_INDEX, f"backfill-{bounds}")


def reprocess_time_range(
    spark: SparkSession, folder: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Backfill an interval of the topic (without bounds, all of it); return what was indexed."""
    outputs = job.StreamOutputs(run_dir(spark, "backfill"))
    reprocess_into_index(tables.topic_messages(spark, folder), outputs.index, start, end)
    return job.read_index(spark, outputs).select(*DOCUMENT_FIELDS)


#: The stream rules as they are to become: films of one more year are let in.
CHANGED_RULES = R.stream_rules(R.LAST_YEAR + 1)


def quarantine_replay(spark: SparkSession, folder: str, rules: list[R.Rule] = CHANGED_RULES) -> DataFrame:
    """Quarantined messages that break none of the changed ``rules``, with those they broke.

    A report only: the quarantine and the index stay as they are.
    """
    quarantined = job.read_quarantine(spark, run_stream_job(spark, folder))
    return quarantined.filter(R.is_valid(rules)).select(*COORDS, *DOCUMENT_FIELDS, "failed_rules")


def stream_film_state(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed film table the streaming job maintains: latest state per
    (title_key, year) merged across micro-batches."""
    return job.read_film_state(spark, run_stream_job(spark, folder))


def repair_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages completed from valid ones about the same film, and indexed."""
    return repair_rejected(spark, run_stream_job(spark, folder))


def archive_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the topic, archived by UTC day."""
    root = run_dir(spark, "message_archive")
    kept.archive_messages(topic_stream(spark, folder), root)
    return kept.read_archive(spark, root)


def merged_film_table(spark: SparkSession, folder: str) -> DataFrame:
    """The film table after merging the topic: each film's latest state."""
    root = run_dir(spark, "film_table")
    kept.update_films(topic_stream(spark, folder), root)
    return kept.read_films(spark, root)


def film_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every film's states in the stream, each with the time it was valid."""
    root = run_dir(spark, "film_history")
    kept.record_observations(topic_stream(spark, folder), root)
    return kept.write_history(spark, root)


def silent_film_alerts(spark: SparkSession, folder: str, limit: dt.timedelta = silence.SILENCE) -> DataFrame:
    """Every period in which a film was silent for too long, as known at the end of the topic."""
    root = run_dir(spark, "film_sightings")
    silence.watch_films(topic_stream(spark, folder), root, limit)
    return silence.silent_periods(spark, root, limit)


def corrected_rejections(spark: SparkSession, folder: str, patience: dt.timedelta = corrections.PATIENCE) -> DataFrame:
    """Every rejected message with the valid one about the same film that came after it."""
    root = run_dir(spark, "judged_messages")
    corrections.record_judgements(topic_stream(spark, folder), root)
    return corrections.find_corrections(spark, root, patience)


def rolling_rating_quantiles(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """How valid ratings were distributed over the last seven days, as of each day."""
    root = run_dir(spark, "rating_summaries")
    ratings.summarise_ratings(topic_stream(spark, folder), root)
    return ratings.rolling_quantiles(spark, root, days)
