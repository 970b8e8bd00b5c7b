"""A keyed table that takes in small batches without being rewritten for each.

The table is kept in levels, one folder each.  A batch goes to the lowest free level and
takes along the rows of all levels below it, which become free.  Over n batches a row is
so written again about log2(n) times, not n times, and a reader merges log2(n) folders.

A level is free when a higher one holds a later batch.  The folders that a batch takes its
rows from are left as they are, so a batch that is run again after a failure starts from
the same rows and replaces only its own folder.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.storage import read_if_present

#: Brings the rows of several batches to one row per key.
Merge = Callable[[DataFrame], DataFrame]


def _last_batches(stored: DataFrame | None) -> dict[int, int]:
    """The last batch in each level that has rows."""
    if stored is None:
        return {}
    return dict(stored.groupBy("level").agg(F.max("last_batch")).collect())


def _in_use(last: dict[int, int]) -> list[int]:
    return [level for level, batch in last.items() if all(batch > b for above, b in last.items() if above > level)]


def merge_batch(rows: DataFrame, batch_id: int, path: str, merge: Merge) -> None:
    """Merge the rows of one batch into the table at ``path``.

    Batches come in the order of their ids, which may have gaps.  The latest may be run
    again; an earlier one is in the table already and changes nothing.
    """
    stored = read_if_present(lambda: rows.sparkSession.read.parquet(path))
    last = _last_batches(stored)
    if any(batch > batch_id for batch in last.values()):
        return
    used = _in_use({level: batch for level, batch in last.items() if batch < batch_id})
    target = next(level for level in count() if level not in used)
    if target:
        rows = rows.unionByName(stored.filter(F.col("level") < target).drop("level", "last_batch"))
    merged = merge(rows).withColumn("last_batch", F.lit(batch_id).cast("long"))
    merged.write.mode("overwrite").parquet(f"{path}/level={target}")


def read_merged(spark: SparkSession, path: str, merge: Merge) -> DataFrame | None:
    """The table at ``path`` with one row per key, or None where there is none."""
    stored = read_if_present(lambda: spark.read.parquet(path))
    if stored is None:
        return None
    return merge(stored.filter(F.col("level").isin(_in_use(_last_batches(stored)))).drop("level", "last_batch"))
