"""Films that the source has stopped publishing.

The stream keeps, for each film and each span of time as long as the permitted silence,
the first and the last message in it.  Two messages of one span are never too far apart,
so this is all that is needed to find every silent period, and it grows with the time
covered, not with the messages.  First and last depend neither on the order of arrival
nor on repeats; a late message simply takes its place.

The greatest time of any message is the clock: a film is reported as soon as the clock
passes the limit, whether or not the film ever comes back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelflow.functions.records import film_key
from reelflow.plans.messages import validated_messages
from reelflow.storage import read_if_present

SILENCE = dt.timedelta(days=3)

_SIGHTING = "title_key string, year int, span long, first timestamp, last timestamp, batch_id long"
_PERIOD = "title_key string, year int, last_seen timestamp, alert_at timestamp, seen_again timestamp"


def _micros(limit: dt.timedelta) -> int:
    return limit // dt.timedelta(microseconds=1)


def _sightings(stream: DataFrame, limit: dt.timedelta) -> DataFrame:
    """First and last message per film and span; those without a film key are the clock."""
    judged = validated_messages(stream).withColumn("named", F.col("valid") & ~F.col("title_was_null"))
    title = film_key(F.when(F.col("named"), F.col("title")))
    seen = judged.select("msg_time", "named", title.alias("title_key"), "year")
    span = F.floor(F.unix_micros("msg_time") / F.lit(_micros(limit)))
    film = F.struct("title_key", "year", span.alias("span"))
    clock = F.struct(F.lit(None).cast("string").alias("title_key"), F.lit(None).cast("int").alias("year"), F.lit(0).cast("long").alias("span"))
    marks = seen.select("msg_time", F.explode(F.when(F.col("named"), F.array(film, clock)).otherwise(F.array(clock))).alias("of"))
    return marks.groupBy("of").agg(F.min("msg_time").alias("first"), F.max("msg_time").alias("last")).select("of.*", "first", "last")


def watch_films(stream: DataFrame, root: str, limit: dt.timedelta = SILENCE, available_now: bool = True):
    """Follow the record topic and keep the films' sightings below ``root``.

    After each micro-batch the alerts that came due or changed with it are added to
    ``<root>/alerts``.  The state survives restarts.  With ``available_now`` this returns
    when all present messages are read, otherwise with the running query.
    """

    def keep(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        given = read_alerts(spark, root).filter(F.col("batch_id") < batch_id).select("title_key", "year", "last_seen")
        changed.write.mode("overwrite").parquet(f"{root}/sightings/batch_id={batch_id}")
        # A late message can change an alert whose time has passed, so times don't tell what is new.
        due = silent_periods(spark, root, limit).filter("seen_again IS NULL")
        due.join(given, given.columns, "left_anti").select(due.columns).write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    writer = _sightings(stream, limit).writeStream.outputMode("update").option("checkpointLocation", f"{root}/_checkpoint")
    writer = writer.foreachBatch(keep)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _read(spark: SparkSession, root: str) -> DataFrame:
    stored = read_if_present(lambda: spark.read.schema(_SIGHTING).parquet(f"{root}/sightings"))
    return spark.createDataFrame([], _SIGHTING) if stored is None else stored


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they were given; later messages may have ended or withdrawn some."""
    given = read_if_present(lambda: spark.read.schema(_PERIOD + ", batch_id long").parquet(f"{root}/alerts"))
    return spark.createDataFrame([], _PERIOD + ", batch_id long") if given is None else given


def silent_periods(spark: SparkSession, root: str, limit: dt.timedelta = SILENCE) -> DataFrame:
    """Every period longer than ``limit`` without a message of a film, by all messages so far.

    Columns: title_key, year, last_seen, alert_at and seen_again, which is null while the
    film is silent.
    """
    stored = _read(spark, root)
    now = stored.filter("title_key IS NULL").agg(F.max("last").alias("now"))
    spans = stored.filter("title_key IS NOT NULL").groupBy("title_key", "year", "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    following = F.lead("first").over(Window.partitionBy("title_key", "year").orderBy("span"))
    ends = spans.withColumn("seen_again", following).join(F.broadcast(now))  # one row
    passed = F.unix_micros(F.coalesce("seen_again", "now")) - F.unix_micros("last")
    alert_at = F.timestamp_micros(F.unix_micros("last") + _micros(limit))
    return ends.filter(passed > _micros(limit)).select(
        "title_key", "year", F.col("last").alias("last_seen"), alert_at.alias("alert_at"), "seen_again"
    )
