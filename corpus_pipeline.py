"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before kept and returns those that it
keeps, with their original columns; the last one adds the shard.  ``run`` writes every
stage's result as Parquet below the shared checkpoint folder and reads it back, so a
lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.decontamination import find_passages, is_contaminated
from reelflow.llm.mixing import plan_mix, take_mix, with_levels
from reelflow.llm.sharding import shard_documents
from reelflow.llm.simhash import group_near_copies
from reelflow.llm.texts import read_table
from reelflow.llm.toxicity import THRESHOLD, toxicity, train
from reelflow.storage import ensure_checkpoint_dir, run_dir

SHARDS = 24
#: The part of the remaining tokens that the mix takes, each document once at most.
MIX_SHARE = 0.75


def _whole(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Some columns for an operator to work on, beside the documents with all of theirs, whatever their names."""
    return docs.select(F.struct("*").alias("document"), *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity score is below the threshold."""
    model = train(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id.

    Rows are told apart by a number of their own, since a doc_id may be missing or stand
    for several texts.  Rows without a doc_id stay only where no other in the group has one.
    """
    path = run_dir(spark, "numbered_documents")
    numbered = _whole(docs, F.monotonically_increasing_id().alias("row"))
    numbered.write.parquet(path)  # stored, so that the numbers stay
    rows = spark.read.parquet(path)
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    groups = group_near_copies(rows.select(order.alias("doc_id"), "document.text"))
    dropped = groups.filter("doc_id.row != component_id.row").select("doc_id.row")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that do not repeat the benchmark."""
    found = find_passages(_whole(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return found.filter(~is_contaminated(F.col("found"))).select("document.*")


def take_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of a mix with target weights per kind of text, language and source."""
    ensure_checkpoint_dir(spark)
    levels = with_levels(_whole(docs, "doc_id", "text", "lang", "source"))
    plan = plan_mix(levels.select("doc_id", "tokens", "domain", "lang", "source").checkpoint(), MIX_SHARE, max_epochs=1)
    return take_mix(levels.filter("tokens > 0"), plan).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return shard_documents(docs, SHARDS, run_dir(spark, "corpus_slot_map"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", take_target_mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
