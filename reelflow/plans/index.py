"""Queries over the search indexes: counts, duplicates, reconciliation.

Index deliveries carry no content key, so "the same document" means equal
content: index name plus the seven document fields, nulls equal, NaN equal,
text exact.  Content comparisons are written as one grouping over a union of
both sides (a hash aggregate with map-side combining) rather than as a join,
so a hot content value costs one partial row per task and never a skewed
join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from reelflow.functions.records import decade, film_key, with_decade
from reelflow.operators.index_sync import apply_changes, index_changes
from reelflow.operators.sequences import replicate
from reelflow.plans.messages import stream_valid_rows, upsert_latest_film_state
from reelflow.schema import BATCH_INDEX, DOCUMENT_FIELDS, FILM_INDEX, INDEX_DOC_SCHEMA, RECORD_FIELDS, STREAM_INDEX
from reelflow.sinks.index import SearchIndex
from reelflow.sinks.store import read_documents, write_changes
from reelflow.sources import tables
from reelflow.storage import ensure_checkpoint_dir, new_run_id, read_if_present, run_dir

CONTENT = list(DOCUMENT_FIELDS)


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.index_docs(spark, folder)


def count_index_documents(spark: SparkSession, docs: DataFrame | None, index_name: str = STREAM_INDEX) -> DataFrame:
    """One row: the number of documents in ``index_name`` (0 when absent)."""
    if docs is None:
        return spark.createDataFrame([(0,)], "documents bigint")
    return docs.agg(F.count_if(F.col("index_name") == F.lit(index_name)).cast("bigint").alias("documents"))


def index_document_count(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in the stream index: deliveries, not distinct films.

    An index that does not exist counts as empty.
    """
    return count_index_documents(spark, read_if_present(lambda: _docs(spark, folder)))


INDEX_DOCUMENT_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE index_name = 'films_stream') AS BIGINT) AS documents FROM index_docs
"""


def index_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Content delivered to an index more than once, with copies and the
    earliest delivery time."""
    return (
        _docs(spark, folder)
        .groupBy("index_name", *CONTENT)
        .agg(F.count("*").alias("copies"), F.min("indexed_at").alias("first_indexed"))
        .filter(F.col("copies") > 1)
    )


INDEX_DUPLICATE_DOCUMENTS_SQL = """
SELECT index_name, title, image, year, rating, vote_count, plot, decade,
       count(*) AS copies, min(indexed_at) AS first_indexed
FROM index_docs GROUP BY ALL HAVING count(*) > 1
"""


def dedupe_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Delete repeated documents from the indexes; return the documents they hold afterwards."""
    path = run_dir(spark, "index_dedupe")
    write_changes(_docs(spark, folder).withColumn("deleted", F.lit(False)), path, "delivered")
    delete_duplicates(spark, path)
    return read_documents(spark, path, INDEX_DOC_SCHEMA)


def delete_duplicates(spark: SparkSession, path: str) -> None:
    """Delete every document that repeats an earlier one from the store at ``path``, in one commit."""
    docs = read_documents(spark, path, INDEX_DOC_SCHEMA)
    repeated = documents_to_delete(docs).select("doc_id", F.lit(True).alias("deleted"))
    fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in INDEX_DOC_SCHEMA.fields if f.name != "doc_id"]
    write_changes(repeated.select("*", *fields), path)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document per distinct content: the earliest delivered, then the
    smallest id.  The kept document is found by one ``min`` of a struct per
    content group (partial aggregation), with no join back to the index."""
    kept = F.min(F.struct("indexed_at", "doc_id"))
    return (
        docs.groupBy("index_name", *CONTENT)
        .agg(kept.alias("k"))
        .select(F.col("k.doc_id").alias("doc_id"), "index_name", F.col("k.indexed_at").alias("indexed_at"), *CONTENT)
    )


DEDUPE_INDEX_DOCUMENTS_SQL = """
SELECT doc_id, index_name, indexed_at, title, image, year, rating, vote_count, plot, decade
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY index_name, title, image, year, rating, vote_count, plot, decade
      ORDER BY indexed_at, doc_id) AS rn
  FROM index_docs
) WHERE rn = 1
"""


def film_documents(docs: DataFrame) -> DataFrame:
    """One document per film, made of all its deliveries to both indexes.

    Each field comes from the film's newest document that has a usable value for it.
    Documents are reduced by raw title first, so the film key is computed once per
    distinct title and a hot film is one row per task before the shuffle.
    """
    fields = [f for f in RECORD_FIELDS if f != "year"]

    def newest(field: str) -> Column:
        usable = F.col(field).isNotNull()
        if field == "rating":
            usable &= ~F.isnan(field)
        elif field != "vote_count":
            usable &= F.col(field) != ""
        return F.max(F.when(usable, F.struct("indexed_at", "doc_id", F.col(field).alias("value")))).alias(f"_{field}")

    delivered = docs.filter(F.col("index_name").isin(STREAM_INDEX, BATCH_INDEX) & F.col("year").isNotNull())
    per_title = delivered.groupBy(F.col("title").alias("raw_title"), "year").agg(
        *[newest(f) for f in fields],
        F.max("indexed_at").alias("updated_at"),
        F.count_if(F.col("index_name") == STREAM_INDEX).alias("stream_documents"),
        F.count_if(F.col("index_name") == BATCH_INDEX).alias("batch_documents"),
    )
    films = (
        per_title.withColumn("title_key", film_key("raw_title"))
        .filter("title_key != ''")
        .groupBy("title_key", "year")
        .agg(
            *[F.max(f"_{f}")["value"].alias(f) for f in fields],
            F.max("updated_at").alias("updated_at"),
            F.sum("stream_documents").alias("stream_documents"),
            F.sum("batch_documents").alias("batch_documents"),
        )
    )
    return with_decade(films).select(
        "title_key", "year", *fields, "decade", "updated_at", "stream_documents", "batch_documents"
    )


def film_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the film index with one document per film; return its documents."""
    ensure_checkpoint_dir(spark)
    films = film_documents(_docs(spark, folder)).checkpoint()
    keyed = films.withColumn("doc_id", F.concat_ws(":", "year", "title_key"))
    SearchIndex(run_dir(spark, "film_index")).replace(keyed, FILM_INDEX, "doc_id")
    return films


def documents_to_delete(docs: DataFrame) -> DataFrame:
    """Ids of the redundant copies that a dedupe removes from the index."""
    return docs.select("doc_id").join(distinct_documents(docs).select("doc_id"), "doc_id", "left_anti")


def index_decade_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose stored decade disagrees with their year."""
    docs = _docs(spark, folder).withColumn("expected_decade", decade("year"))
    return docs.filter(~F.col("decade").eqNullSafe(F.col("expected_decade"))).select(
        "doc_id", "index_name", "year", "decade", "expected_decade"
    )


INDEX_DECADE_MISMATCHES_SQL = """
SELECT doc_id, index_name, year, decade, CAST(year - (year % 10) AS INTEGER) AS expected_decade
FROM index_docs WHERE decade IS DISTINCT FROM CAST(year - (year % 10) AS INTEGER)
"""


def content_difference(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per content: how often it is expected and how often delivered.

    One grouping over the union of both sides; nulls and NaN group together.
    """
    e = expected.select(*CONTENT, F.lit(1).cast("bigint").alias("_e"), F.lit(0).cast("bigint").alias("_d"))
    d = delivered.select(*CONTENT, F.lit(0).cast("bigint").alias("_e"), F.lit(1).cast("bigint").alias("_d"))
    return e.unionByName(d).groupBy(*CONTENT).agg(F.sum("_e").alias("expected"), F.sum("_d").alias("delivered"))


def unindexed_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot records (with decade) not yet matched by a batch document,
    as a multiset difference: k records against m documents leave
    max(k - m, 0) rows."""
    records = with_decade(tables.chart_records(spark, folder))
    batch = _docs(spark, folder).filter(F.col("index_name") == F.lit(BATCH_INDEX))
    diff = content_difference(records, batch)
    missing = diff.select(*CONTENT, (F.col("expected") - F.col("delivered")).alias("_n"))
    return replicate(missing, "_n")


def index_delivery_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per content, what the stream should have delivered against what the
    stream index holds; only contents where the two differ."""
    expected = stream_valid_rows(spark, folder)
    delivered = _docs(spark, folder).filter(F.col("index_name") == F.lit(STREAM_INDEX))
    diff = content_difference(expected, delivered)
    return diff.filter(F.col("expected") != F.col("delivered")).select(
        *CONTENT,
        "expected",
        "delivered",
        F.greatest(F.col("expected") - F.col("delivered"), F.lit(0)).alias("missing"),
        F.greatest(F.col("delivered") - F.col("expected"), F.lit(0)).alias("extra"),
    )


def empty_index(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], INDEX_DOC_SCHEMA)


UNINDEXED_SNAPSHOT_RECORDS_SQL = """
WITH r AS (
  SELECT title, image, year, rating, vote_count, plot, CAST(year - (year % 10) AS INTEGER) AS decade
  FROM chart_records
), k AS (SELECT title, image, year, rating, vote_count, plot, decade, count(*) AS n FROM r GROUP BY ALL),
m AS (
  SELECT title, image, year, rating, vote_count, plot, decade, count(*) AS n
  FROM index_docs WHERE index_name = 'films_batch' GROUP BY ALL
), d AS (
  SELECT k.title, k.image, k.year, k.rating, k.vote_count, k.plot, k.decade, k.n - coalesce(m.n, 0) AS n
  FROM k LEFT JOIN m
    ON k.title IS NOT DISTINCT FROM m.title AND k.image IS NOT DISTINCT FROM m.image
   AND k.year IS NOT DISTINCT FROM m.year AND k.rating IS NOT DISTINCT FROM m.rating
   AND k.vote_count IS NOT DISTINCT FROM m.vote_count AND k.plot IS NOT DISTINCT FROM m.plot
   AND k.decade IS NOT DISTINCT FROM m.decade
)
SELECT title, image, year, rating, vote_count, plot, decade FROM d, range(d.n) t(i) WHERE d.n > 0
"""


#: What the synchronised index stores of a document.
_STORED = T.StructType([f for f in INDEX_DOC_SCHEMA.fields if f.name != "index_name"])


def sync_stream_index(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stream index in line with the latest film states; return the changes made."""
    path = f"{run_dir(spark, 'stream_index')}/{STREAM_INDEX}"
    delivered = _docs(spark, folder).filter(F.col("index_name") == F.lit(STREAM_INDEX))
    write_changes(delivered.select(*_STORED.fieldNames(), F.lit(False).alias("deleted")), path, "delivered")
    return sync_index(upsert_latest_film_state(spark, folder), path)


def sync_index(films: DataFrame, path: str) -> DataFrame:
    """Make the index at ``path`` hold one document per film, equal to its state."""
    spark = films.sparkSession
    ensure_checkpoint_dir(spark)
    changes = index_changes(films, read_documents(spark, path, _STORED)).checkpoint()
    apply_changes(changes, path)
    return changes
