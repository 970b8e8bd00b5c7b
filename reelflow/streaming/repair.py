"""Second chance for messages that the streaming job rejected.

A rejected message often describes a film that valid messages describe too.  What it
lacks is taken from that film's latest state, and the message is indexed after all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.functions.records import film_key, with_decade
from reelflow.operators import rules as R
from reelflow.plans.messages import COORDS
from reelflow.schema import DOCUMENT_FIELDS, RECORD_FIELDS, STREAM_INDEX
from reelflow.sinks.index import document_id
from reelflow.storage import ensure_checkpoint_dir
from reelflow.streaming import job


def complete_records(rejected: DataFrame, films: DataFrame) -> DataFrame:
    """Rejected messages of known films, with every faulty field taken from the film.

    The film is the one with the message's title key and year, else the one with its
    image; if several have that image, the one with most messages.  Messages without a
    known film are left out.  ``repaired_fields`` names what was replaced.
    """
    known = films.filter("title_key != ''").withColumn("film", F.struct(*RECORD_FIELDS))
    by_title = known.select("title_key", "year", F.col("film").alias("same_title"))
    first = F.min(F.struct(-F.col("observations"), "title_key", "year", "film"))
    by_image = known.filter("image != ''").groupBy("image").agg(first["film"].alias("same_image"))
    keyed = rejected.withColumn("title_key", film_key(F.when(~F.col("title_was_null"), F.col("title"))))
    matched = keyed.join(by_title, ["title_key", "year"], "left").join(by_image, "image", "left")
    found = matched.withColumn("film", F.coalesce("same_title", "same_image")).filter("film IS NOT NULL")

    faulty = {field: F.array_contains("failed_rules", field) for field in RECORD_FIELDS}
    faulty["title"] = faulty["title"] | F.col("title_was_null")
    names = F.array_compact(F.array(*[F.when(faulty[r.name], F.lit(r.name)) for r in R.stream_rules()]))
    fields = [F.when(faulty[f], F.col("film")[f]).otherwise(F.col(f)).alias(f) for f in RECORD_FIELDS]
    repaired = found.select(*COORDS, *fields, names.alias("repaired_fields"))
    return with_decade(repaired).select(*COORDS, *DOCUMENT_FIELDS, "repaired_fields")


def repair_rejected(spark: SparkSession, outputs: job.StreamOutputs) -> DataFrame:
    """Repair what the job rejected, index it and take it out of quarantine.

    Documents keep their message's id and a later run replaces those of an earlier one,
    so the index holds one document per message however often this runs.
    """
    ensure_checkpoint_dir(spark)
    repaired = complete_records(job.read_rejected(spark, outputs), job.read_film_state(spark, outputs)).checkpoint()
    docs = repaired.select(document_id(*COORDS).alias("doc_id"), *COORDS, *DOCUMENT_FIELDS)
    outputs.index.write_batch(docs, STREAM_INDEX, "backfill-repaired")
    repaired.select(*COORDS).write.mode("overwrite").parquet(outputs.repaired)
    return repaired
