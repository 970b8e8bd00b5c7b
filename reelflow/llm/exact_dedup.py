"""Equal documents, found through an extendible-hash index on shared storage.

The index keeps one entry per distinct text.  Entries lie in buckets named by
the leading bits of the text's 64-bit key.  A bucket that would hold more than
``bucket_entries`` is split by one more bit, which doubles the part of the
directory that leads to it; small buckets stay whole.  Each bucket is one folder
of files, so one task owns a range of keys and a later batch opens only the
buckets its keys lead to.  Texts that share a 64-bit key are chained in their
bucket and told apart by byte length and SHA-256 digest.

Copies are counted before anything is shuffled by key, so a text that makes up
a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import ascii_lower, join_groups, read_table
from reelflow.storage import ensure_checkpoint_dir, run_dir

#: Entries in a bucket before it is split.
BUCKET_ENTRIES = 20_000
#: Bits of a key that the directory can use, so it has at most 65,536 slots.
DIRECTORY_BITS = 16

_IDENTITY = ["key", "n_bytes", "digest"]


def _leading_bits(key: Column, n: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", key, (F.lit(64) - n).cast("int"))


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Lead each slot of the directory to its bucket: (slot, depth, bucket).

    A slot's bucket is the shallowest prefix of its bits that is not overfull,
    or the slot itself where every prefix is.
    """
    slots = entries.groupBy(_leading_bits(F.col("key"), DIRECTORY_BITS).alias("slot")).agg(F.count("*").alias("n"))
    prefixes = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS)))).withColumn(
        "bucket", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)")
    )
    fitting = (
        prefixes.groupBy("depth", "bucket")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") <= bucket_entries) | (F.col("depth") == DIRECTORY_BITS))
        .select("depth", "bucket")
    )
    return (
        prefixes.join(fitting, ["depth", "bucket"])
        .groupBy("slot")
        .agg(F.min(F.struct("depth", "bucket")).alias("b"))
        .select("slot", "b.depth", "b.bucket")
    )


def write_index(entries: DataFrame, path: str, bucket_entries: int = BUCKET_ENTRIES) -> None:
    """Write index entries bucket by bucket below ``path``."""
    slots = F.broadcast(directory(entries, bucket_entries))
    slot = _leading_bits(F.col("key"), DIRECTORY_BITS)
    (
        entries.withColumn("slot", slot)
        .join(slots, "slot")
        .drop("slot")
        .repartition("depth", "bucket")
        .write.partitionBy("depth", "bucket")
        .parquet(path)
    )


def find_copies(docs: DataFrame, index_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    Writes the index of distinct texts to ``index_path`` and returns one row per
    document: doc_id, keep_id, group_size, kept, text_sha256.  The document with
    the largest id stays; of rows that repeat that id, exactly one stays.  A null
    text is equal to an empty one, and a null id comes before all others.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    normal = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    rows = (
        docs.select(F.col(doc_id).alias("doc_id"), normal.alias("normal"))
        .select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("normal").alias("key"),
            F.octet_length("normal").alias("n_bytes"),
            F.unhex(F.sha2("normal", 256)).alias("digest"),
        )
        .checkpoint()
    )
    entries = rows.groupBy(_IDENTITY).agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    ).checkpoint()
    write_index(entries, index_path)
    index = spark.read.schema(entries.schema).parquet(index_path)
    return join_groups(rows, index, _IDENTITY, "group_size", rows.count()).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return find_copies(read_table(spark, folder, "documents"), run_dir(spark, "exact_text_index"))


EXACT_COPIES_SQL = """
WITH n AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY t) AS keep_id,
       count(*) OVER (PARTITION BY t) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY t) AS kept,
       sha256(t) AS text_sha256
FROM n
"""
