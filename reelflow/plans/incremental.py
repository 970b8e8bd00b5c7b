"""Ingest only what a fetch has changed in its chart.

The stored charts hold the films of each chart's last successful fetch and say which
fetch that was.  Newer fetches are compared with their predecessors, the first of them
with the stored chart.  The differences are published, one message each, and applied to
the stored charts in one commit together with the new position, so a run over the same
pages finds nothing to do.  A run that stops between the two publishes its messages again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from reelflow.functions.records import film_key
from reelflow.sinks.store import read_documents, write_changes
from reelflow.sources import tables
from reelflow.sources.pages import chart_extraction, chart_path, chart_records
from reelflow.storage import ensure_checkpoint_dir, new_run_id, run_dir

FIELDS = ["title", "image", "rating", "vote_count", "plot"]
_FILM = ["title_key", "year"]
#: A film of a chart, or, without a title key, the chart's last fetch.
_STORED = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("chart", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("title_key", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("image", T.StringType()), T.StructField("rating", T.DoubleType()),
    T.StructField("vote_count", T.IntegerType()), T.StructField("plot", T.StringType()),
])


def _document_id(*parts: str) -> Column:
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def _page_films(extracted: DataFrame) -> DataFrame:
    """The films of each page as (page_id, title_key, year, state); of a repeated film, the best placed."""
    keyed = chart_records(extracted).withColumn("title_key", film_key("title"))
    keyed = keyed.filter((F.col("title_key") != "") & F.col("year").isNotNull())
    return keyed.groupBy("page_id", *_FILM).agg(F.min_by(F.struct(*FIELDS), "rank").alias("state"))


def chart_changes(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """What each fetch newer than the stored charts changes: chart, page_id, fetched_at,
    title_key, year, change, changed_fields and the film's state (of a delete, the old one)."""
    ensure_checkpoint_dir(pages.sparkSession)
    extracted = chart_extraction(pages).filter("error IS NULL AND size(elements) > 0")
    extracted = extracted.select(chart_path("url").alias("chart"), "page_id", "fetched_at", "elements", "error").checkpoint()
    last = stored.filter("title_key IS NULL").select("chart", "page_id", "fetched_at", F.lit(False).alias("is_new"))
    position = F.struct("fetched_at", "page_id")
    known = last.select("chart", position.alias("known"))
    fetches = extracted.select("chart", "page_id", "fetched_at").join(known, "chart", "left")
    fetches = fetches.filter(F.col("known").isNull() | (position > F.col("known"))).drop("known").withColumn("is_new", F.lit(True))
    before = F.lag("page_id").over(Window.partitionBy("chart").orderBy("fetched_at", "page_id"))
    pairs = fetches.unionByName(last).withColumn("before", before).filter("is_new").drop("is_new").checkpoint()

    held = stored.filter("title_key IS NOT NULL").join(last.select("chart", F.col("page_id").alias("at")), "chart")
    films = _page_films(extracted.join(pairs.select("page_id"), "page_id", "left_semi"))
    films = films.unionByName(held.select(F.col("at").alias("page_id"), *_FILM, F.struct(*FIELDS).alias("state"))).checkpoint()
    fetch = ["chart", "page_id", "fetched_at"]
    now = pairs.join(films, "page_id").select(*fetch, *_FILM, F.col("state").alias("new"))
    old = pairs.join(films.withColumnRenamed("page_id", "before"), "before").select(*fetch, *_FILM, F.col("state").alias("old"))
    both = now.join(old, [*fetch, *_FILM], "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{f}").eqNullSafe(F.col(f"old.{f}")), F.lit(f)) for f in FIELDS]))
    in_both = F.col("new").isNotNull() & F.col("old").isNotNull()
    changed = both.withColumn("changed_fields", F.when(in_both, differing).otherwise(F.array().cast("array<string>")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(F.size("changed_fields") > 0, "update")
    return changed.withColumns({"change": change, "state": F.coalesce("new", "old")}).filter("change IS NOT NULL").select(
        *fetch, *_FILM, "change", "changed_fields", "state"
    )


def ingest_changes(pages: DataFrame, root: str) -> DataFrame:
    """Bring the charts below ``root`` up to date with ``pages``; return the changes.

    Of the pages, only fetches newer than a chart's last stored one count.
    """
    spark = pages.sparkSession
    charts = read_documents(spark, f"{root}/charts", _STORED)
    changes = chart_changes(pages, charts).checkpoint()
    rows = changes.select("chart", "page_id", *_FILM, "change", "changed_fields", "state.*")
    if changes.isEmpty():
        return rows
    messages = rows.select(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("value"))
    messages.write.mode("append").text(f"{root}/topic")

    position = F.struct("fetched_at", "page_id")
    final = changes.groupBy("chart", *_FILM).agg(F.max_by(F.struct("page_id", "fetched_at", "change", "state"), position).alias("c"))
    films = final.select(
        _document_id("chart", *_FILM).alias("doc_id"), (F.col("c.change") == "delete").alias("deleted"),
        "chart", "c.page_id", "c.fetched_at", *_FILM, "c.state.*",
    )
    newest = changes.groupBy("chart").agg(F.max(position).alias("p"))
    positions = newest.select(_document_id("chart").alias("doc_id"), F.lit(False).alias("deleted"), "chart", "p.page_id", "p.fetched_at")
    write_changes(films.unionByName(positions, allowMissingColumns=True), f"{root}/charts", new_run_id())
    return rows


def stored_films(spark: SparkSession, root: str) -> DataFrame:
    """The films of every stored chart."""
    return read_documents(spark, f"{root}/charts", _STORED).filter("title_key IS NOT NULL").select("chart", *_FILM, *FIELDS)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all fetched pages by their changes; return one row per change."""
    return ingest_changes(tables.chart_pages(spark, folder), run_dir(spark, "incremental_ingest"))
