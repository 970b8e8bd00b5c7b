"""Pairs of short texts that differ by a few typing errors, without comparing all pairs.

A text is cut into one piece more than errors are allowed, so in any text within that
distance at least one piece stands unharmed, moved by no more than the number of errors.
Texts look up the pieces of others that are as long or a little shorter at the few places
where they can be; the edit distance decides about each pair found.  No pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _cut(length: Column, part: Column, parts: int) -> Column:
    return F.floor(length * part / F.lit(parts)).cast("int")


def close_pairs(texts: DataFrame, text: str, max_distance: int = 2) -> DataFrame:
    """Pairs of distinct ``texts`` at most ``max_distance`` edits apart: a, b and distance, with a < b.

    An edit inserts, deletes or replaces one Unicode character.
    """
    parts = max_distance + 1
    rows = texts.select(F.col(text).alias("t"), F.length(text).alias("n"))
    each = F.sequence(F.lit(0), F.lit(max_distance))

    def piece(of: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
        start, end = _cut(length, part, parts), _cut(length, part + 1, parts)
        return F.substring(of, start + shift + 1, end - start)

    pieces = rows.select(F.col("t").alias("shorter"), F.col("n").alias("length"), F.explode(each).alias("part"))
    pieces = pieces.select("shorter", "length", "part", piece(F.col("shorter"), F.col("length"), F.col("part")).alias("piece"))
    looked_up = (
        rows.select(F.col("t").alias("longer"), "n", F.explode(F.sequence(F.greatest(F.lit(0), F.col("n") - max_distance), F.col("n"))).alias("length"))
        .select("*", F.explode(each).alias("part"))
        .select("*", F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance))).alias("shift"))
    )
    start = _cut(F.col("length"), F.col("part"), parts) + F.col("shift")
    looked_up = looked_up.filter((start >= 0) & (start <= F.col("n"))).select(
        "longer", "length", "part", piece(F.col("longer"), F.col("length"), F.col("part"), F.col("shift")).alias("piece")
    ).distinct()
    met = pieces.join(looked_up, ["length", "part", "piece"]).filter("shorter != longer")
    pairs = met.select(F.least("shorter", "longer").alias("a"), F.greatest("shorter", "longer").alias("b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", max_distance)).filter("distance >= 0")
