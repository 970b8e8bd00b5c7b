"""How ratings were distributed in any period, from one stored summary per day.

A summary is a quantile sketch of the day's valid ratings.  Sketches can be merged, so a
period of any length is answered from its days' summaries and old messages are never read
again.  A micro-batch rewrites only the summaries of days that it has messages of, all in
one commit under the batch's own name, so a batch that is run again counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelflow.plans.messages import utc_day, validated_messages
from reelflow.sinks.store import read_documents, write_changes
from reelflow.storage import ensure_checkpoint_dir

#: Size of a sketch.  Its ranks are off by less than 0.5% of the ratings.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_SUMMARY = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("sketch", T.BinaryType()),
])


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


def summarise_ratings(stream: DataFrame, root: str) -> None:
    """Add the stream's new ratings to the summaries of their days."""

    def add(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        new = validated_messages(batch).filter("valid").groupBy(utc_day("msg_time").alias("day")).agg(
            F.count("*").alias("rows"), F.kll_sketch_agg_double("rating", SKETCH_SIZE).alias("sketch")
        ).checkpoint()
        before = read_documents(batch.sparkSession, f"{root}/days", _SUMMARY).join(F.broadcast(new.select("day")), "day", "left_semi")
        days = _merged(new.unionByName(before.select(new.columns)), "day")
        write_changes(days.select(F.col("day").cast("string").alias("doc_id"), F.lit(False).alias("deleted"), "day", "rows", "sketch"), f"{root}/days", f"batch-{batch_id}")

    writer = stream.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(add)
    writer.trigger(availableNow=True).start().awaitTermination()


def rolling_quantiles(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """For each day with ratings, those of that day and the ``days`` - 1 days before it:
    day, rows and the rating at each of QUANTILES."""
    stored = read_documents(spark, f"{root}/days", _SUMMARY).select("day", "rows", "sketch")
    until = F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day")
    periods = _merged(stored.select("rows", "sketch", until), "day").join(stored.select("day"), "day", "left_semi")
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return periods.select("day", "rows", *at)
