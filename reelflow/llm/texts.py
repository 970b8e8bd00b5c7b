"""Shared pieces of the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: A group with at least one row in this many is joined by broadcast, so a
#: broadcast never holds more rows than this.
HOT_SHARE = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, total: int) -> DataFrame:
    """Give each row its group's columns, whatever share of the rows a group has.

    ``groups`` has one row per key and in ``size`` the number of its rows.
    Groups that hold at least one in HOT_SHARE of the ``total`` rows are
    broadcast: there are at most HOT_SHARE of them at any scale.  The other
    groups are too small to make a task of the shuffled join uneven.
    """
    hot = F.col(size) * HOT_SHARE >= F.lit(total)
    large, small = F.broadcast(groups.filter(hot)), groups.filter(~hot)
    rest = rows.join(F.broadcast(groups.filter(hot).select(on)), on, "left_anti")
    return rows.join(large, on).unionByName(rest.join(small, on))
