"""Which rejected messages the source has corrected since.

The stream is judged once; what later steps need of each message is kept in a narrow
log.  A rejected message is corrected by the next valid one about the same film.  Two
messages are about the same film if they show the same image, or have the same title key
and year, so the log is searched once for each of these two marks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.functions.records import film_key
from reelflow.operators.sequences import BUCKET_ROWS, fitted_time_bucket, with_running_max_before
from reelflow.plans.messages import COORDS, validated_messages
from reelflow.storage import read_if_present
from reelflow.streaming.tables import append_stream

PATIENCE = dt.timedelta(days=2)

_JUDGED = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, failed_rules array<string>,"
    " title_key string, year int, image string, rejected boolean"
)


def record_judgements(stream: DataFrame, root: str) -> None:
    """Add the stream's new messages to the log, each exactly once.

    Valid messages without a title correct nothing and are left out.
    """
    judged = validated_messages(stream).filter(~F.col("valid") | ~F.col("title_was_null"))
    title = film_key(F.when(~F.col("title_was_null"), F.col("title")))
    append_stream(judged.select(*COORDS, "msg_time", "failed_rules", title.alias("title_key"), "year", "image", (~F.col("valid")).alias("rejected")), root)


def find_corrections(spark: SparkSession, root: str, patience: dt.timedelta = PATIENCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every rejected message with the earliest valid one about its film after it, by at most ``patience``.

    Columns: the message's coordinates, msg_time and failed_rules, and corrected_at,
    corrected_partition and corrected_offset, null where there is no correction.
    """
    log = read_if_present(lambda: spark.read.schema(_JUDGED).parquet(f"{root}/rows"))
    if log is None:
        log = spark.createDataFrame([], _JUDGED)
    by_image = F.when(F.col("image") != "", F.concat(F.lit("image "), "image"))
    by_title = F.when(F.col("title_key") != "", F.concat(F.lit("title "), F.col("year").cast("string"), F.lit(" "), "title_key"))
    marked = log.select(*COORDS, "msg_time", "rejected", F.explode(F.array_compact(F.array(by_image, by_title))).alias("film"))

    # Read from the latest message to the earliest, with the rejected of one time first.
    # The greatest of the negated coordinates read so far is then the next valid message.
    back = marked.withColumns({"back": -F.unix_micros("msg_time"), "is_valid": ~F.col("rejected")}).withColumn(
        "valid_at", F.when(F.col("is_valid"), F.struct("back", (-F.col("msg_partition")).alias("partition"), (-F.col("msg_offset")).alias("offset")))
    )
    bucket = -fitted_time_bucket(marked, ["film"], "msg_time", bucket_rows)
    seen = with_running_max_before(back, ["film"], ["back", "is_valid", *COORDS], "valid_at", bucket, "next")
    in_time = F.col("back") - F.col("next.back") <= F.lit(patience // dt.timedelta(microseconds=1))
    found = seen.filter(F.col("rejected") & in_time).groupBy(*COORDS).agg(F.max("next").alias("next"))
    rejected = log.filter("rejected").select(*COORDS, "msg_time", "failed_rules")
    return rejected.join(found, COORDS, "left").select(
        *COORDS, "msg_time", "failed_rules", F.timestamp_micros(-F.col("next.back")).alias("corrected_at"),
        (-F.col("next.partition")).alias("corrected_partition"), (-F.col("next.offset")).alias("corrected_offset"),
    )
