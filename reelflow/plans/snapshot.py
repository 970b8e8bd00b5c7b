"""Queries over the snapshot table of chart records.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The batch rules are evaluated on the original values; the
stream rules after the stream job's defaults and decade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.functions.records import fill_defaults, film_key, with_decade
from reelflow.operators import rules as R
from reelflow.operators.dependencies import find_dependencies
from reelflow.schema import DOCUMENT_FIELDS, RECORD_FIELDS
from reelflow.sources import tables


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.chart_records(spark, folder)


def stream_prepared(records: DataFrame) -> DataFrame:
    """Records as the streaming job sees them before validation: defaults
    filled, then decade added."""
    return with_decade(fill_defaults(records))


# Derived columns -----------------------------------------------------------


def derive_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot row with its decade; nothing dropped or cleaned."""
    return with_decade(_records(spark, folder))


DERIVE_DECADE_SQL = """
SELECT title, image, year, rating, vote_count, plot,
       CAST(year - (year % 10) AS INTEGER) AS decade
FROM chart_records
"""


def normalize_film_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each title with its normalised matching key (see ``film_key``)."""
    return _records(spark, folder).select("title", film_key("title").alias("title_key"))


# Batch rules -------------------------------------------------------------------


def _violations_of(spark: SparkSession, folder: str, rule_name: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    rule = next(r for r in R.batch_rules(last_year) if r.name == rule_name)
    return _records(spark, folder).filter(rule.violation())


def check_title_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose title is null or exactly '' (no trimming)."""
    return _violations_of(spark, folder, "title_not_empty")


def check_rating_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose rating is null, NaN, below 0 or above 10."""
    return _violations_of(spark, folder, "rating_range")


def check_year_range(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Rows whose year is null or outside 1900..last_year."""
    return _violations_of(spark, folder, "year_range", last_year)


def check_vote_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose vote count is null or negative."""
    return _violations_of(spark, folder, "vote_count_non_negative")


def check_image_url_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a present image that does not start with lower-case 'http'."""
    return _violations_of(spark, folder, "image_url_prefix")


def check_plot_length(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a present plot of at most nine characters on one line."""
    return _violations_of(spark, folder, "plot_min_length")


CHECK_TITLE_NOT_EMPTY_SQL = "SELECT * FROM chart_records WHERE title IS NULL OR title = ''"
CHECK_RATING_RANGE_SQL = "SELECT * FROM chart_records WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 10"
CHECK_YEAR_RANGE_SQL = "SELECT * FROM chart_records WHERE year IS NULL OR year < 1900 OR year > 2025"
CHECK_VOTE_COUNT_SQL = "SELECT * FROM chart_records WHERE vote_count IS NULL OR vote_count < 0"
CHECK_IMAGE_URL_PREFIX_SQL = "SELECT * FROM chart_records WHERE image IS NOT NULL AND NOT starts_with(image, 'http')"
CHECK_PLOT_LENGTH_SQL = r"""
SELECT * FROM chart_records
WHERE plot IS NOT NULL
  AND regexp_full_match(plot, '[^\n\r\x{85}\x{2028}\x{2029}]{0,9}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
"""


def quality_report(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """The six batch rules over the snapshot table, counted in one scan."""
    return R.quality_report(_records(spark, folder), R.batch_rules(last_year))


QUALITY_REPORT_SQL = r"""
WITH c AS (
  SELECT
    count(*) FILTER (WHERE title IS NULL OR title = '') AS v1,
    count(*) FILTER (WHERE rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 10) AS v2,
    count(*) FILTER (WHERE year IS NULL OR year < 1900 OR year > 2025) AS v3,
    count(*) FILTER (WHERE vote_count IS NULL OR vote_count < 0) AS v4,
    count(*) FILTER (WHERE image IS NOT NULL AND NOT starts_with(image, 'http')) AS v5,
    count(*) FILTER (WHERE plot IS NOT NULL AND regexp_full_match(plot,
        '[^\n\r\x{85}\x{2028}\x{2029}]{0,9}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')) AS v6
  FROM chart_records
), r AS (
  SELECT 'title_not_empty' AS rule, 1 AS position, v1 AS violations, ' rows have null or empty titles.' AS t FROM c
  UNION ALL SELECT 'rating_range', 2, v2, ' rows have invalid ratings.' FROM c
  UNION ALL SELECT 'year_range', 3, v3, ' rows have invalid years.' FROM c
  UNION ALL SELECT 'vote_count_non_negative', 4, v4, ' rows have invalid vote counts.' FROM c
  UNION ALL SELECT 'image_url_prefix', 5, v5, ' rows have invalid image URLs.' FROM c
  UNION ALL SELECT 'plot_min_length', 6, v6, ' rows have very short plot descriptions.' FROM c
)
SELECT rule, CAST(position AS INTEGER) AS position, CAST(violations AS BIGINT) AS violations,
       violations = 0 AS passed,
       CASE WHEN violations = 0 THEN NULL ELSE CAST(violations AS VARCHAR) || t END AS message
FROM r
"""


def quality_gate(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """One row deciding whether the snapshot table may be indexed.

    The returned frame describes the decision; ``rules.enforce_gate`` stops
    a run with its error text (the batch job does so).
    """
    return R.quality_gate(quality_report(spark, folder, last_year))


QUALITY_GATE_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL})
SELECT bool_and(passed) AS passed,
       CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS failed_rules,
       CASE WHEN bool_and(passed) THEN NULL
            ELSE 'Data quality check failed:' ||
                 string_agg(chr(10) || message, '' ORDER BY position) FILTER (WHERE NOT passed)
       END AS error
FROM report
"""


# Stream rules on the snapshot table ---------------------------------------------


def filter_valid_records(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Rows fit to index under the stream rules: filled, with decade."""
    valid, _ = R.split(stream_prepared(_records(spark, folder)), R.stream_rules(last_year))
    return valid


_STREAM_PREPARED_SQL = """
SELECT CASE WHEN title IS NULL THEN 'Unknown' ELSE title END AS title, image, year,
       CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END AS rating,
       vote_count, plot, CAST(year - (year % 10) AS INTEGER) AS decade
FROM chart_records
"""

_STREAM_VALID_PREDICATE = """
title <> '' AND year BETWEEN 1900 AND 2025 AND rating BETWEEN 1.0 AND 10.0
AND vote_count >= 0 AND plot IS NOT NULL AND plot <> '' AND image IS NOT NULL AND image <> ''
"""

FILTER_VALID_RECORDS_SQL = f"""
SELECT * FROM ({_STREAM_PREPARED_SQL}) p
WHERE {_STREAM_VALID_PREDICATE}
"""


def rejected_records(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Rows the stream rules reject, with the rules each failed.

    The exact multiset complement of ``filter_valid_records``.
    """
    _, rejected = R.split(stream_prepared(_records(spark, folder)), R.stream_rules(last_year))
    return rejected


REJECTED_RECORDS_SQL = f"""
SELECT * FROM (
  SELECT p.*, list_filter([
      CASE WHEN title = '' THEN 'title' END,
      CASE WHEN year IS NULL OR year NOT BETWEEN 1900 AND 2025 THEN 'year' END,
      CASE WHEN rating NOT BETWEEN 1.0 AND 10.0 THEN 'rating' END,
      CASE WHEN vote_count IS NULL OR vote_count < 0 THEN 'vote_count' END,
      CASE WHEN plot IS NULL OR plot = '' THEN 'plot' END,
      CASE WHEN image IS NULL OR image = '' THEN 'image' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM ({_STREAM_PREPARED_SQL}) p
) WHERE len(failed_rules) > 0
"""


def profile_disagreements(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Rows the stream and batch profiles judge differently.

    Both verdicts are computed on the same scan; the stream verdict on the
    filled copy of the fields, the batch verdict on the original values.
    """
    records = _records(spark, folder)
    batch_ok = R.is_valid(R.batch_rules(last_year))
    originals = [F.col(f).alias(f"_orig_{f}") for f in RECORD_FIELDS]
    with_batch = records.select(*RECORD_FIELDS, batch_ok.alias("batch_valid"), *originals)
    judged = stream_prepared(with_batch).withColumn("stream_valid", R.is_valid(R.stream_rules(last_year)))
    return judged.filter(F.col("stream_valid") != F.col("batch_valid")).select(
        *[F.col(f"_orig_{f}").alias(f) for f in RECORD_FIELDS], "stream_valid", "batch_valid"
    )


# Profiling ------------------------------------------------------------------------


def decade_summary(spark: SparkSession, folder: str, last_year: int = R.LAST_YEAR) -> DataFrame:
    """Index-ready rows summarised by decade: rows, distinct films, mean
    rating and top vote count."""
    valid = filter_valid_records(spark, folder, last_year)
    return (
        valid.select("decade", "year", "rating", "vote_count", film_key("title").alias("title_key"))
        .groupBy("decade")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("title_key", "year").alias("films"),
            F.avg("rating").alias("avg_rating"),
            F.max("vote_count").alias("max_votes"),
        )
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: rows, nulls, empties, distinct values and range.

    One scan and one aggregate for all six columns; distinct counts are
    exact (``count(DISTINCT)`` expands into one shuffle for all columns).
    """
    records = _records(spark, folder)
    text = ("title", "image", "plot")
    numeric = ("year", "rating", "vote_count")
    aggs = [F.count("*").alias("rows")]
    for c in RECORD_FIELDS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if c in text:
            aggs += [
                F.count_if(col == F.lit("")).alias(f"{c}__empties"),
                F.count_distinct(col).alias(f"{c}__distinct"),
                F.min(col).alias(f"{c}__min_text"),
                F.max(col).alias(f"{c}__max_text"),
            ]
        else:
            num = col.cast("double")
            usable = F.when(~F.isnan(num), num)
            aggs += [
                F.count_distinct(col).alias(f"{c}__distinct"),
                F.min(usable).alias(f"{c}__min_number"),
                F.max(usable).alias(f"{c}__max_number"),
            ]
    one = records.agg(*aggs)
    rows = []
    for c in RECORD_FIELDS:
        is_text = c in text
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                (F.col(f"{c}__empties") if is_text else F.lit(None)).cast("bigint").alias("empties"),
                F.col(f"{c}__distinct").cast("bigint").alias("distinct_values"),
                (F.lit(None) if is_text else F.col(f"{c}__min_number")).cast("double").alias("min_number"),
                (F.lit(None) if is_text else F.col(f"{c}__max_number")).cast("double").alias("max_number"),
                (F.col(f"{c}__min_text") if is_text else F.lit(None)).cast("string").alias("min_text"),
                (F.col(f"{c}__max_text") if is_text else F.lit(None)).cast("string").alias("max_text"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def duplicate_record_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicate rows with their multiplicity (nulls and NaN equal).

    Grouping treats nulls as equal and normalises NaN, so one hash
    aggregate with map-side combining finds the groups.
    """
    return (
        _records(spark, folder)
        .groupBy(*RECORD_FIELDS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )


DUPLICATE_RECORD_GROUPS_SQL = """
SELECT title, image, year, rating, vote_count, plot, count(*) AS copies
FROM chart_records GROUP BY ALL HAVING count(*) > 1
"""


def film_record_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Films whose rows disagree on poster or plot."""
    keyed = (
        _records(spark, folder)
        .select("year", "image", "plot", film_key("title").alias("title_key"))
        .filter(F.col("title_key").isNotNull() & (F.col("title_key") != "") & F.col("year").isNotNull())
    )
    return (
        keyed.groupBy("title_key", "year")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("image").alias("images"),
            F.count_distinct("plot").alias("plots"),
        )
        .filter((F.col("images") > 1) | (F.col("plots") > 1))
    )


def similar_plot_pairs(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Different films whose plots are near copies (word 3-shingle Jaccard
    similarity >= ``threshold``), found by MinHash LSH and verified exactly."""
    from reelflow.operators.similarity import similar_pairs, word_count

    items = (
        _records(spark, folder)
        .select(film_key("title").alias("title_key"), "year", "plot")
        .filter(
            F.col("title_key").isNotNull() & (F.col("title_key") != "") & F.col("year").isNotNull()
            & F.col("plot").isNotNull() & (word_count(F.col("plot")) >= 3)
        )
        .distinct()
    )
    pairs = similar_pairs(items, ["title_key", "year", "plot"], "plot", threshold)
    different = ~((F.col("title_key_a") == F.col("title_key_b")) & (F.col("year_a") == F.col("year_b")))
    return pairs.filter(different).select(
        "title_key_a", "year_a", "plot_a", "title_key_b", "year_b", "plot_b", "similarity"
    )


# Reading, staging and delivering the snapshot ------------------------------------------


SNAPSHOT_VIEW = "snapshot_records"


def read_snapshot_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole snapshot table with its declared schema, in parallel splits,
    also registered for SQL as ``snapshot_records``."""
    df = _records(spark, folder)
    df.createOrReplaceTempView(SNAPSHOT_VIEW)
    return spark.table(SNAPSHOT_VIEW)


def stage_snapshot_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw rows and the rows with decade as per-run Parquet files;
    return the decade stage read back."""
    from reelflow.sinks.files import stage
    from reelflow.storage import run_dir

    root = run_dir(spark, "stage")
    raw = stage(_records(spark, folder), f"{root}/raw")
    return stage(with_decade(raw), f"{root}/decade")


def encode_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each row with its decade as the JSON document the batch index gets,
    null fields omitted."""
    from reelflow.functions.records import document_json

    rows = with_decade(_records(spark, folder))
    return rows.select(document_json(rows, DOCUMENT_FIELDS, keep_nulls=False).alias("doc"))


def index_batch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append every row with its decade to the batch index (no ids, null
    fields omitted), written from the executors; return the added documents
    read back."""
    from reelflow.schema import BATCH_INDEX
    from reelflow.sinks.index import SearchIndex
    from reelflow.storage import new_run_id, shared_root

    index = SearchIndex(f"{shared_root(spark)}/search_index")
    path = index.append(with_decade(_records(spark, folder)).select(*DOCUMENT_FIELDS), BATCH_INDEX, new_run_id())
    from reelflow.schema import DOCUMENT_SCHEMA

    return spark.read.schema(DOCUMENT_SCHEMA).json(path)


def publish_record_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every row as one keyless JSON message; return the messages
    read back from the topic folder."""
    from reelflow.sinks.topic import publish
    from reelflow.storage import run_dir

    path = run_dir(spark, "topic") + "/messages"
    publish(_records(spark, folder), path, "text")
    return spark.read.text(path)


COLUMN_PROFILE_SQL = """
SELECT 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls,
       count(*) FILTER (WHERE title = '') AS empties, count(DISTINCT title) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_number, CAST(NULL AS DOUBLE) AS max_number, min(title) AS min_text, max(title) AS max_text
FROM chart_records
UNION ALL
SELECT 'image', count(*), count(*) FILTER (WHERE image IS NULL), count(*) FILTER (WHERE image = ''),
       count(DISTINCT image), NULL, NULL, min(image), max(image) FROM chart_records
UNION ALL
SELECT 'year', count(*), count(*) FILTER (WHERE year IS NULL), NULL, count(DISTINCT year),
       min(year), max(year), NULL, NULL FROM chart_records
UNION ALL
SELECT 'rating', count(*), count(*) FILTER (WHERE rating IS NULL), NULL, count(DISTINCT rating),
       min(rating) FILTER (WHERE NOT isnan(rating)), max(rating) FILTER (WHERE NOT isnan(rating)), NULL, NULL
FROM chart_records
UNION ALL
SELECT 'vote_count', count(*), count(*) FILTER (WHERE vote_count IS NULL), NULL, count(DISTINCT vote_count),
       min(vote_count), max(vote_count), NULL, NULL FROM chart_records
UNION ALL
SELECT 'plot', count(*), count(*) FILTER (WHERE plot IS NULL), count(*) FILTER (WHERE plot = ''),
       count(DISTINCT plot), NULL, NULL, min(plot), max(plot) FROM chart_records
"""

PROFILE_DISAGREEMENTS_SQL = r"""
WITH j AS (
  SELECT title, image, year, rating, vote_count, plot,
    (coalesce(title, 'Unknown') <> '' AND year BETWEEN 1900 AND 2025
     AND (CASE WHEN rating IS NULL OR isnan(rating) THEN 0.0 ELSE rating END) BETWEEN 1.0 AND 10.0
     AND vote_count >= 0 AND plot IS NOT NULL AND plot <> '' AND image IS NOT NULL AND image <> '') IS TRUE AS stream_valid,
    NOT (
      (title IS NULL OR title = '')
      OR (rating IS NULL OR isnan(rating) OR rating < 0 OR rating > 10)
      OR (year IS NULL OR year < 1900 OR year > 2025)
      OR (vote_count IS NULL OR vote_count < 0)
      OR (image IS NOT NULL AND NOT starts_with(image, 'http'))
      OR (plot IS NOT NULL AND regexp_full_match(plot,
            '[^\n\r\x{85}\x{2028}\x{2029}]{0,9}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'))
    ) AS batch_valid
  FROM chart_records
)
SELECT * FROM j WHERE stream_valid <> batch_valid
"""


def discover_record_rules(spark: SparkSession, folder: str, max_error: float = 0.1, min_share: float = 0.1) -> DataFrame:
    """Which record fields determine which others in the snapshot table."""
    return find_dependencies(tables.chart_records(spark, folder), list(RECORD_FIELDS), max_error, min_share)
