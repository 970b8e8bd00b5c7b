"""Which columns determine which others, found level by level.

Sets of one column are tried first, then pairs, and so on.  What a set determines is not
tried again with more columns, so only minimal rules are found and most large sets are
never counted.  All candidates of a level are counted in one aggregate, by hashes of
their values.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.storage import ensure_checkpoint_dir


def _value(columns: tuple[str, ...]) -> Column:
    """128 bits that stand for the values of some columns; nulls are values, too."""
    parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(F.lit(0), *parts).alias("h"), F.xxhash64(F.lit(1), *parts).alias("g"))


def _measure(rows: DataFrame, candidates: list[tuple[tuple[str, ...], str]]) -> list:
    """For each candidate, the rows that agree in its determinants with another row, and how
    many of them must go until none disagree in the dependent column."""
    entries = [F.struct(F.lit(i).alias("i"), _value(x).alias("x"), _value((y,)).alias("y")) for i, (x, y) in enumerate(candidates)]
    values = rows.select(F.inline(F.array(*entries))).groupBy("i", "x", "y").agg(F.count("*").alias("n"))
    groups = values.groupBy("i", "x").agg(F.sum("n").alias("n"), F.max("n").alias("most")).filter("n > 1")
    return groups.groupBy("i").agg(F.sum("n").alias("tested"), F.sum(F.col("n") - F.col("most")).alias("removed")).collect()


def find_dependencies(table: DataFrame, columns: list[str], max_error: float = 0.1, min_share: float = 0.1) -> DataFrame:
    """Minimal rules "``determinants`` determine ``dependent``" that the distinct rows obey.

    A rule is tested on rows that agree in all determinants with another row.  These must
    be at least ``min_share`` of all rows, and ``error``, the smallest part of them to
    remove until none contradict, at most ``max_error``.  Returns determinants (joined by
    commas), dependent, tested_rows and error.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    rows = table.select(columns).distinct().checkpoint()
    total, found, rules = rows.count(), {c: [] for c in columns}, []
    for size in range(1, len(columns)):
        candidates = [
            (x, y) for x in combinations(columns, size) for y in columns
            if y not in x and not any(set(known) <= set(x) for known in found[y])
        ]
        for r in _measure(rows, candidates) if candidates else []:
            x, y = candidates[r.i]
            if r.tested >= min_share * total and r.removed <= max_error * r.tested:
                found[y].append(x)
                rules.append((",".join(x), y, r.tested, r.removed / r.tested))
    return spark.createDataFrame(rules, "determinants string, dependent string, tested_rows bigint, error double")
