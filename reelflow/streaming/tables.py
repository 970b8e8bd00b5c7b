"""Tables that are kept up to date from the record topic.

* the message archive: every message as it came, stored by UTC day;
* the film table: one row per film with its latest state, merged batch by batch;
* the film history: which state of a film was valid from when to when.

Each reads the topic as a stream with a checkpoint beside its table, so a run after a
restart goes on where the last one ended, and one without new messages changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelflow.functions.records import film_key
from reelflow.operators.sequences import BUCKET_ROWS, fitted_time_bucket, with_previous, with_running_sums
from reelflow.plans.messages import COORDS, utc_day, validated_messages
from reelflow.schema import MESSAGE_SCHEMA
from reelflow.storage import new_run_id, read_if_present
from reelflow.streaming.job import film_rows, film_state_partial, merge_film_states
from reelflow.streaming.levels import merge_batch, read_merged

#: The order of a film's messages.
_ORDER = ["msg_time", "msg_partition", "msg_offset", "topic"]
_STATE = ["title", "image", "rating", "plot"]
_OBSERVATION = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, title_key string, year int,"
    " title string, image string, rating double, plot string, vote_count int"
)


def append_stream(rows: DataFrame, root: str, *partitions: str) -> None:
    """Add the stream's new rows to the Parquet table of ``root``, each exactly once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{root}/_checkpoint")
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.trigger(availableNow=True).start(f"{root}/rows").awaitTermination()


def archive_messages(stream: DataFrame, root: str) -> None:
    """Add new messages, unchanged, to the archive, each under the UTC day of its time."""
    append_stream(stream.withColumn("day", utc_day("msg_time")), root, "day")


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived messages with their ``day``; a filter on it reads only those days."""
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])
    archived = read_if_present(lambda: spark.read.schema(schema).parquet(f"{root}/rows"))
    return spark.createDataFrame([], schema) if archived is None else archived


def merge_films(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one micro-batch of messages into the film table."""
    merge_batch(film_state_partial(validated_messages(batch)), batch_id, f"{root}/films", merge_film_states)


def update_films(stream: DataFrame, root: str) -> None:
    """Merge the stream's new messages into the film table."""
    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint")
    writer.foreachBatch(lambda batch, batch_id: merge_films(batch, batch_id, root)).trigger(availableNow=True).start().awaitTermination()


def read_films(spark: SparkSession, root: str) -> DataFrame:
    """The film table: the latest valid state of each film and its number of messages."""
    return film_rows(read_merged(spark, f"{root}/films", merge_film_states), spark)


def record_observations(stream: DataFrame, root: str) -> None:
    """Add what new valid messages say about their films to the log behind the history."""
    valid = validated_messages(stream).filter(F.col("valid") & ~F.col("title_was_null"))
    keyed = valid.withColumn("title_key", film_key("title"))
    append_stream(keyed.select(*COORDS, "msg_time", "title_key", "year", *_STATE, "vote_count"), root)


def write_history(spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Derive every film's versions from the log, store them and return them.

    A version is a run of messages with the same title, image, rating and plot.  The
    log is ordered anew each time, so a late message takes its place by its own time,
    where it may split or join older versions.
    """
    log = read_if_present(lambda: spark.read.schema(_OBSERVATION).parquet(f"{root}/rows"))
    if log is None:
        log = spark.createDataFrame([], _OBSERVATION)
    film = ["title_key", "year"]
    rows = log.withColumn("state", F.sha2(F.to_json(F.struct(*_STATE)), 256))
    bucket = fitted_time_bucket(log, film, "msg_time", bucket_rows)
    paired = with_previous(rows, film, _ORDER, ["state"], bucket)
    changed = (~F.col("prev_exists") | (F.col("state") != F.col("prev_state"))).cast("int")
    numbered = with_running_sums(paired.withColumn("change", changed), film, _ORDER, ["change"], bucket)
    last = F.max(F.struct(*_ORDER, "vote_count"))
    versions = numbered.groupBy(*film, F.col("total_change").cast("int").alias("version")).agg(
        *[F.any_value(field).alias(field) for field in _STATE],
        last["vote_count"].alias("vote_count"),
        F.count("*").alias("observations"),
        F.min("msg_time").alias("valid_from"),
    )
    path = f"{root}/versions/run={new_run_id()}"
    versions.write.parquet(path)
    stored = spark.read.schema(versions.schema).parquet(path)
    following = stored.select(*film, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return stored.join(following, [*film, "version"], "left")
