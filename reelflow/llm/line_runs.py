"""Lines that many documents share, found through levelled sorted runs of line hashes.

The index of lines grows batch by batch.  A batch is reduced to one entry per line and
merge-anti-joined with the runs of the index: what no run has yet becomes a new sorted
run, and the rest are repeats.  So every line stands in exactly one run.  Whenever a
level holds ``FAN_IN`` runs, they are compacted into one of the next level, so the number
of runs grows only with the logarithm of the number of batches.

Runs are bucketed by line and sorted within each bucket.  All joins with them are merge
joins that read the buckets side by side and shuffle nothing.  Only hashes are indexed,
never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import ascii_lower, join_groups, read_table
from reelflow.storage import new_run_id, run_dir

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
#: Parts of a corpus that are indexed one after the other.
BATCHES = 6
#: Runs of one level that are compacted together.
FAN_IN = 3
#: Entries of one bucket, about.
BUCKET_ENTRIES = 500_000
WHITE_SPACE = " \t\n\x0b\f\r"

_LINE = ["hash", "second_hash"]


def _key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def long_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """One row per line of at least ``min_length`` characters between its outer white space.

    Columns: doc_id, text_hash (of the whole text), place (of the line, from 0), and two
    independent 64-bit hashes of the line without outer white space and with A-Z in lower case.
    """
    lines = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
        F.posexplode(F.split(text, "\n", -1)).alias("place", "line"),
    )
    keys = lines.filter(F.length(F.btrim("line", F.lit(WHITE_SPACE))) >= min_length).withColumn("key", _key(F.col("line")))
    return keys.select("doc_id", "text_hash", "place", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(1), "key").alias("second_hash"))


class LineIndex:
    """The runs and the repeats of an index below ``root``, in ``buckets`` buckets."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark, self.root, self.buckets = spark, root, buckets
        self.levels: list[list[str]] = []
        self.repeats: list[str] = []
        self.tables: list[str] = []

    def _write(self, entries: DataFrame, kind: str) -> str:
        name = f"line_{kind}_{new_run_id()}"
        bucketed = entries.write.bucketBy(self.buckets, *_LINE).sortBy(*_LINE)
        bucketed.option("path", f"{self.root}/{name}").saveAsTable(name)
        self.tables.append(name)
        return name

    def _runs(self) -> list[str]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (doc_id, hash, second_hash); a document comes whole in one batch."""
        per_document = lines.groupBy("doc_id", *_LINE).agg(F.count("*").alias("lines"))
        entries = per_document.groupBy(*_LINE).agg(
            F.count("*").alias("documents"), F.sum("lines").alias("lines"), F.max("doc_id").alias("last")
        )
        batch = self._write(entries.repartition(self.buckets, *_LINE), "batch")
        fresh = self.spark.table(batch)
        for run in self._runs():
            fresh = fresh.join(self.spark.table(run).hint("merge"), _LINE, "left_anti")
        if self._runs():
            own = self._write(fresh, "run")
            self.repeats.append(self._write(self.spark.table(batch).join(self.spark.table(own).hint("merge"), _LINE, "left_anti"), "repeats"))
        else:
            own = batch  # everything is new
        self._insert(own)

    def _insert(self, run: str, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == FAN_IN:
            merged = self.spark.table(self.levels[level][0])
            for other in self.levels[level][1:]:
                merged = merged.unionByName(self.spark.table(other))
            self.levels[level] = []
            self._insert(self._write(merged.repartition(self.buckets, *_LINE), "run"), level + 1)

    def shared(self, min_documents: int) -> DataFrame:
        """Lines that at least ``min_documents`` documents have: their hashes, documents,
        lines and the largest doc_id."""
        found = []
        again = None
        for name in self.repeats:
            table = self.spark.table(name)
            again = table if again is None else again.unionByName(table)
        if again is not None:
            again = again.groupBy(*_LINE).agg(
                F.sum("documents").alias("more_documents"), F.sum("lines").alias("more_lines"), F.max("last").alias("later")
            )
        for run in self._runs():
            entries = self.spark.table(run)
            if again is not None:
                entries = entries.join(again, _LINE, "left").select(
                    *_LINE, (F.col("documents") + F.coalesce("more_documents", F.lit(0))).alias("documents"),
                    (F.col("lines") + F.coalesce("more_lines", F.lit(0))).alias("lines"),
                    F.greatest("last", "later").alias("last"),
                )
            found.append(entries.filter(F.col("documents") >= min_documents))
        shared = found[0]
        for part in found[1:]:
            shared = shared.unionByName(part)
        return shared

    def forget(self) -> None:
        """Take the index's tables out of the catalog; their files stay."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables = []


def drop_shared_lines(
    docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text",
    min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Drop long lines that many documents share from all but the last document that has them.

    Lines are equal if they are so without outer white space and with A-Z in lower case.
    Those of at least ``min_length`` characters in at least ``min_documents`` documents
    stay only in the document with the largest id, as often as it has them.  Rows with the
    same id count as one document, rows without an id as one that comes before all others.

    Returns doc_id, text (the lines that stay), n_lines (before) and n_dropped, one row per
    document.  A null text is an empty one and has one empty line.  Other columns are
    ignored.  ``path`` is a new folder on shared storage, where the index is kept.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)).alias("batch")
    long_lines(rows, min_length=min_length).select("*", batch).write.partitionBy("batch").parquet(f"{path}/lines")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, place int, hash long, second_hash long, batch int"
    lines = spark.read.schema(schema).parquet(f"{path}/lines")
    total = lines.count()
    index = LineIndex(spark, path, max(1, -(-total // BATCHES // BUCKET_ENTRIES)))
    for number in range(BATCHES):
        index.add(lines.filter(F.col("batch") == number))
    index.shared(min_documents).write.parquet(f"{path}/shared")
    index.forget()

    shared = spark.read.parquet(f"{path}/shared").withColumnRenamed("lines", "size")
    repeated = join_groups(lines, shared, _LINE, "size", total).filter(~F.col("doc_id").eqNullSafe(F.col("last")))
    dropped = repeated.groupBy(F.col("doc_id").alias("id"), "text_hash").agg(F.collect_set("place").alias("dropped"))
    same = rows["doc_id"].eqNullSafe(dropped["id"]) & (F.xxhash64(rows["text"]) == dropped["text_hash"])
    parts = rows.join(dropped, same, "left").select(
        "doc_id", F.split("text", "\n", -1).alias("parts"), F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"), "text"
    )
    places = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), F.col("dropped"))
    kept = F.array_join(F.transform(places, lambda i: F.get("parts", i)), "\n")
    return parts.select(
        "doc_id", F.when(F.size("dropped") == 0, F.col("text")).otherwise(kept).alias("text"),
        F.size("parts").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"),
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once shared lines stand in one document only."""
    kept = drop_shared_lines(read_table(spark, folder, "documents"), run_dir(spark, "line_index"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, len(parts) AS n_lines, unnest(parts) AS line, unnest(range(len(parts))) AS place
  FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT keyed.*, last IS NOT NULL AND last <> doc_id AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, any_value(n_lines) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
