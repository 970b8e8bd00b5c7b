"""Near-duplicate texts: word shingles, MinHash, LSH banding, exact Jaccard.

1. Texts become sets of word 3-shingles (words are maximal runs of letters
   and digits, lower-cased).
2. Items with identical shingle sets form one class; similarity inside a
   class is exactly 1, so classes are compared once, not their members.
3. Each class gets ``bands * rows`` MinHash values (one xxhash64 seed per
   position, generated code, minimums by a partial aggregate).  Classes sharing all ``rows`` values of any band
   become candidates: an equi-join on (band, band hash).  With 20 bands of 5
   rows a pair of similarity 0.8 is found with probability 0.9996.
4. Every candidate is verified with the exact Jaccard index of the two
   shingle sets, so no returned pair is wrong.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.storage import ensure_checkpoint_dir

WORD = r"[\p{L}\p{Nd}]+"


def words(text: Column) -> Column:
    """Maximal runs of letters and digits, lower-cased, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text))


def shingles_of(word_list: Column, k: int = 3) -> Column:
    """Sorted distinct k-shingles of a word array (empty below k words).

    The array is zipped with its shifted slices, so each row is walked a
    fixed number of times; pass a column reference, not an expression.
    """
    length = F.greatest(F.size(word_list) - F.lit(k - 1), F.lit(0))
    grams = F.slice(word_list, 1, length)
    for j in range(1, k):
        grams = F.zip_with(grams, F.slice(word_list, j + 1, length), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_sort(F.array_distinct(grams))


def with_shingles(df: DataFrame, text: str, out: str = "shingles", k: int = 3) -> DataFrame:
    """Add the word k-shingle set of column ``text`` as ``out``."""
    return df.withColumn("_words", words(F.col(text))).withColumn(out, shingles_of(F.col("_words"), k)).drop("_words")


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return inter.cast("double") / union.cast("double")


def minhash_bands(sets: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """(key, band, band hash) for every set in column ``key``.

    MinHash position j of a set is the smallest xxhash64(shingle hash, j).
    The sets are exploded to one row per shingle, the ``bands * rows``
    seeded hashes are plain generated columns, and the minimums are one
    grouped aggregate whose partial (map-side) step collapses each set
    inside its task; only one row per set is shuffled.
    """
    n = bands * rows
    shingle_rows = sets.select(key, F.explode(key).alias("_s"))
    hashed = shingle_rows.select(key, F.xxhash64("_s").alias("_h"))
    seeded = hashed.select(key, *[F.xxhash64("_h", F.lit(j)).alias(f"_m{j}") for j in range(n)])
    mins = seeded.groupBy(key).agg(*[F.min(f"_m{j}").alias(f"_m{j}") for j in range(n)])
    band_hashes = F.array(*[F.xxhash64(*[F.col(f"_m{b * rows + r}") for r in range(rows)]) for b in range(bands)])
    return mins.select(key, F.posexplode(band_hashes).alias("_band", "_bh"))


def similar_pairs(items: DataFrame, key: list[str], text: str, threshold: float = 0.8, bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs of ``items`` (distinct on ``key``) whose texts' shingle sets have
    Jaccard similarity >= ``threshold``; columns ``<k>_a``, ``<k>_b`` and
    ``similarity``, each pair once with side a ordered before side b."""
    ensure_checkpoint_dir(items.sparkSession)
    # Both tables are read several times below; checkpointing them to the
    # shared folder computes each once and keeps the plan short.
    with_sets = (
        with_shingles(items.select(*key, F.col(text).alias("_text")), "_text", "_sh")
        .filter(F.size("_sh") > 0)
        .checkpoint(eager=True)
    )
    classes = with_sets.select("_sh").distinct()
    banded = minhash_bands(classes, "_sh", bands, rows).checkpoint(eager=True)
    a = banded.select(F.col("_sh").alias("sh_a"), "_band", "_bh")
    b = banded.select(F.col("_sh").alias("sh_b"), "_band", "_bh")
    candidates = (
        a.join(b, ["_band", "_bh"])
        .filter(F.col("sh_a") < F.col("sh_b"))
        .select("sh_a", "sh_b")
        .distinct()
    )
    verified = candidates.withColumn("similarity", jaccard(F.col("sh_a"), F.col("sh_b"))).filter(
        F.col("similarity") >= F.lit(threshold)
    )
    same_class = classes.select(F.col("_sh").alias("sh_a"), F.col("_sh").alias("sh_b"), F.lit(1.0).alias("similarity"))
    class_pairs = verified.unionByName(same_class)

    left = with_sets.select(*[F.col(k).alias(f"{k}_a") for k in key], F.col("_text").alias("text_a"), F.col("_sh").alias("sh_a"))
    right = with_sets.select(*[F.col(k).alias(f"{k}_b") for k in key], F.col("_text").alias("text_b"), F.col("_sh").alias("sh_b"))
    pairs = class_pairs.join(left, "sh_a").join(right, "sh_b")
    # Classes are unordered pairs; put the members in item order.
    a_key = F.struct(*[F.col(f"{k}_a") for k in key])
    b_key = F.struct(*[F.col(f"{k}_b") for k in key])
    swap = a_key > b_key
    out = pairs.select(
        *[F.when(swap, F.col(f"{k}_b")).otherwise(F.col(f"{k}_a")).alias(f"{k}_a") for k in key],
        *[F.when(swap, F.col(f"{k}_a")).otherwise(F.col(f"{k}_b")).alias(f"{k}_b") for k in key],
        "similarity",
    )
    return out.filter(F.struct(*[F.col(f"{k}_a") for k in key]) < F.struct(*[F.col(f"{k}_b") for k in key])).distinct()
