"""Joins that stay even when one key holds a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with at least one row in this many is joined by broadcast, so a broadcast never
#: holds more keys than this.
HOT_SHARE = 1000


def join_by_share(rows: DataFrame, keyed: DataFrame, on: list[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, which has one row per key.

    ``size`` is the column of ``keyed`` with the number of rows that a key has, and
    ``total`` that of all rows.  Keys with a large share are looked up where their rows
    are, so that these don't meet in one task; the others are joined as usual.
    """
    hot = F.col(size) * HOT_SHARE >= F.lit(total)
    rest = rows.join(F.broadcast(keyed.filter(hot).select(on)), on, "left_anti")
    return rows.join(F.broadcast(keyed.filter(hot)), on).unionByName(rest.join(keyed.filter(~hot), on))
