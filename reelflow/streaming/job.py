"""The streaming validation job.

    topic -> decode -> parse -> fill defaults -> decade -> stream rules
          -> valid rows:    stream search index, one document per message
          -> rejected rows: quarantine table with the rules each failed
          -> counts:        per micro-batch, per hour of producer time
          -> film state:    latest state per film key, merged across batches

The stream is read from the earliest offset.  All sinks are written inside
one ``foreachBatch`` from a single persisted copy of the micro-batch, and
every sink overwrites only the folder of its own ``batch_id``.  Together with
the checkpoint that makes the job restartable: a batch that failed half-way
(for example because the index write failed, which fails the batch) is
replayed with the same id and replaces its partial output, and a committed
batch is never read again.  Counts are stored after the writes they
describe, keyed by batch id, so running totals are a query over that table
and survive restarts.

Empty micro-batches write nothing at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.operators import rules as R
from reelflow.plans.messages import COORDS, hour_start, validated_messages
from reelflow.schema import DOCUMENT_FIELDS, MESSAGE_SCHEMA, RECORD_FIELDS, STREAM_INDEX
from reelflow.sinks.index import SearchIndex, document_id
from reelflow.storage import read_if_present
from reelflow.streaming.levels import merge_batch, read_merged


@dataclass(frozen=True)
class StreamOutputs:
    """Where one deployment of the job keeps its state and output.

    Keep the checkpoint with the outputs: a new checkpoint restarts batch
    ids at 0 and would overwrite earlier batches' folders.
    """

    root: str
    index_format: str = "json"
    index_options: tuple = ()

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def index(self) -> SearchIndex:
        return SearchIndex(f"{self.root}/index", self.index_format, dict(self.index_options))

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def repaired(self) -> str:
        return f"{self.root}/repaired"

    @property
    def batch_counts(self) -> str:
        return f"{self.root}/batch_counts"

    @property
    def hourly_counts(self) -> str:
        return f"{self.root}/hourly_counts"

    @property
    def film_state(self) -> str:
        return f"{self.root}/film_state"


def message_stream(
    spark: SparkSession, source: str, format: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The record topic as a streaming DataFrame with message columns.

    ``format="kafka"`` subscribes to topic ``source`` from the earliest
    offset (``kafka.bootstrap.servers`` in ``options``) and renames Kafka's
    columns.  Any file format reads a folder (or file) of messages that
    already have the message columns, which local runs use instead of a
    broker.
    """
    opts = dict(options or {})
    if format == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("subscribe", source)
            .option("startingOffsets", "earliest")
            .options(**opts)
            .load()
        )
        return from_kafka_columns(raw)
    return spark.readStream.schema(MESSAGE_SCHEMA).format(format).options(**opts).load(_stream_path(spark, source))


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Kafka source rows (topic, partition, offset, timestamp, key, value) as
    message columns."""
    return records.select(
        "topic",
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("timestamp").alias("msg_time"),
        F.col("key").alias("msg_key"),
        "value",
    )


def _stream_path(spark: SparkSession, path: str) -> str:
    """File stream sources take folders or globs; a glob that matches only
    the path itself accepts both a folder and a single Parquet file."""
    head, _, name = path.rstrip("/").rpartition("/")
    if any(ch in name for ch in "[]*?{}"):
        return path
    return f"{head}/[{name[0]}]{name[1:]}"


def process_batch(batch: DataFrame, batch_id: int, outputs: StreamOutputs, last_year: int = R.LAST_YEAR) -> None:
    """Validate one micro-batch and write every sink for it."""
    judged = validated_messages(batch, last_year).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = judged.agg(
            F.count("*").alias("n"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid")
        ).first()
        if totals is None or totals["n"] == 0:
            return

        docs = judged.filter("valid").select(
            document_id(*COORDS).alias("doc_id"), *COORDS, *DOCUMENT_FIELDS
        )
        outputs.index.write_batch(docs, STREAM_INDEX, batch_id)

        rejected = judged.filter(~F.col("valid")).select(
            *COORDS, *RECORD_FIELDS, "decade", "failed_rules", "corrupt", "title_was_null"
        )
        rejected.write.mode("overwrite").parquet(f"{outputs.quarantine}/batch_id={batch_id}")

        hourly = judged.groupBy(hour_start("msg_time").alias("window_start")).agg(
            F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid")
        )
        hourly.write.mode("overwrite").parquet(f"{outputs.hourly_counts}/batch_id={batch_id}")

        merge_batch(film_state_partial(judged), batch_id, outputs.film_state, merge_film_states)

        counts = batch.sparkSession.createDataFrame(
            [(int(totals["valid"]), int(totals["invalid"]))], "valid bigint, invalid bigint"
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{outputs.batch_counts}/batch_id={batch_id}")
    finally:
        judged.unpersist()


_STATE = ["title", "image", "rating", "vote_count", "plot", "decade"]


def film_state_partial(judged: DataFrame) -> DataFrame:
    """Latest state and observation count per film key within one batch.

    Pre-aggregated by raw title first, so the film key is computed once per
    distinct title.
    """
    from reelflow.functions.records import film_key

    latest = F.max(F.struct("msg_time", "msg_partition", "msg_offset", *_STATE))
    titled = judged.filter(F.col("valid") & ~F.col("title_was_null"))
    per_title = titled.groupBy("title", "year").agg(latest.alias("l"), F.count("*").alias("n"))
    return merge_film_states(per_title.withColumn("title_key", film_key("title")))


def merge_film_states(states: DataFrame) -> DataFrame:
    """One row per film: its latest message ``l``, whatever batch that came in, and its message count ``n``."""
    return states.groupBy("title_key", "year").agg(F.max("l").alias("l"), F.sum("n").alias("n"))


def read_film_state(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """The keyed film table that the job has merged its batches into."""
    return film_rows(read_merged(spark, outputs.film_state, merge_film_states), spark)


def film_rows(films: DataFrame | None, spark: SparkSession) -> DataFrame:
    """Films as stored (latest message ``l``, message count ``n``) with one column per field."""
    if films is None:
        return spark.createDataFrame(
            [], "title_key string, year int, title string, image string, rating double, vote_count int,"
            " plot string, decade int, updated_at timestamp, observations bigint"
        )
    return films.select(
        "title_key", "year", *[F.col(f"l.{f}").alias(f) for f in _STATE],
        F.col("l.msg_time").alias("updated_at"), F.col("n").cast("bigint").alias("observations"),
    )


def run(
    spark: SparkSession,
    source: str,
    outputs: StreamOutputs,
    source_format: str = "parquet",
    source_options: dict | None = None,
    last_year: int = R.LAST_YEAR,
    available_now: bool = True,
):
    """Start the job.  With ``available_now`` it processes everything the
    source holds now (respecting rate limits such as ``maxFilesPerTrigger``)
    and returns when done; otherwise it returns the running query."""
    stream = message_stream(spark, source, source_format, source_options)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, outputs, last_year))
        .outputMode("append")
        .option("checkpointLocation", outputs.checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return query
    return writer.start()


# Reading the outputs back -----------------------------------------------------------


def read_index(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    from reelflow.schema import DOCUMENT_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType(
        [T.StructField("doc_id", T.StringType()), T.StructField("topic", T.StringType()),
         T.StructField("msg_partition", T.IntegerType()), T.StructField("msg_offset", T.LongType())]
        + DOCUMENT_SCHEMA.fields
    )
    docs = read_if_present(lambda: outputs.index.read(spark, STREAM_INDEX, schema))
    return spark.createDataFrame([], schema) if docs is None else docs


def _read_partitioned(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of one sink; a sink that was never written is empty."""
    rows = read_if_present(lambda: spark.read.option("basePath", path).parquet(path + "/batch_id=*"))
    return spark.createDataFrame([], schema) if rows is None else rows


def read_batch_counts(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    df = _read_partitioned(spark, outputs.batch_counts, "valid bigint, invalid bigint, batch_id bigint")
    return df.select(F.col("batch_id").cast("bigint"), F.col("valid").cast("bigint"), F.col("invalid").cast("bigint"))


def read_quarantine(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """Rejected messages that nothing has repaired since."""
    rejected = read_rejected(spark, outputs).drop("title_was_null")
    repaired = read_if_present(lambda: spark.read.parquet(outputs.repaired))
    return rejected if repaired is None else rejected.join(repaired, COORDS, "left_anti")


def read_rejected(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    """Every message the job rejected, and whether its title was null before filling."""
    schema = (
        "topic string, msg_partition int, msg_offset bigint, title string, image string, year int, rating double,"
        " vote_count int, plot string, decade int, failed_rules array<string>, corrupt boolean,"
        " title_was_null boolean, batch_id bigint"
    )
    df = _read_partitioned(spark, outputs.quarantine, schema)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def read_hourly_counts(spark: SparkSession, outputs: StreamOutputs) -> DataFrame:
    df = _read_partitioned(spark, outputs.hourly_counts, "window_start timestamp, valid bigint, invalid bigint, batch_id bigint")
    return df.groupBy("window_start").agg(
        F.sum("valid").cast("bigint").alias("valid"), F.sum("invalid").cast("bigint").alias("invalid")
    )
