"""The most similar texts of each text, found block by block.

Texts are weighted by their rare words (term frequency times inverse document frequency)
and compared by cosine.  They are dealt into blocks of bounded size, and every meeting of
two blocks is one small matrix product, so a task's memory does not depend on how many
texts there are or how many share a word.  A text's own block comes first and gives it a
floor: at least ``top`` others are that similar.  In the other blocks words are read from
rare to common, and a text leaves as soon as the rest of its words is too light to lift
any text there above its floor.  The result is exact.

Equal texts are compared once, however many items have them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from reelflow.operators.similarity import words
from reelflow.storage import ensure_checkpoint_dir

#: Texts in a block, about.
BLOCK = 2000
#: Words whose weights are multiplied at once.
WORDS = 1000
#: Texts whose words are counted in one task, about.
COUNTED = 20_000
#: Most tasks that the meetings of blocks are dealt over.
MOST_TASKS = 10_000
#: Room for rounding where a bound is compared with a similarity.
_ROUNDING = 1e-6


def _vectors(texts: DataFrame, n_texts: int, n_items: int) -> DataFrame:
    """(text_id, words, weights): each text's words as numbers that rise from rare to common, and what they weigh."""
    tasks = n_texts // COUNTED + 1
    each = texts.repartition(tasks, "text_id").select("text_id", "items", F.explode(words(F.col("text"))).alias("word"))
    counts = each.groupBy("text_id", "items", "word").agg(F.count("*").alias("times")).checkpoint()
    frequency = counts.groupBy("word").agg(F.sum("items").alias("found")).orderBy("found", "word")
    frequency = frequency.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    weight = F.col("times") * F.log((F.lit(n_items) + 1) / (F.col("found") + 1))
    entries = counts.join(frequency, "word").select("text_id", F.struct("number", weight.alias("weight")).alias("entry"))
    entries = entries.filter("entry.weight > 0").repartition(tasks, "text_id")
    lists = entries.groupBy("text_id").agg(F.collect_list("entry").alias("entries"))
    return lists.select("text_id", F.col("entries.number").alias("words"), F.col("entries.weight").alias("weights"))


def _nearest(top: int, step: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """For one meeting of two blocks: the up to ``top`` closest answering texts of each asking text."""

    def entries(rows):
        """(text, word, weight) of a block's words, with unit weights per text."""
        text = np.repeat(np.arange(len(rows)), rows["words"].map(len))
        weight = np.concatenate(rows["weights"].tolist())
        length = np.sqrt(np.bincount(text, weight * weight))
        return text, np.concatenate(rows["words"].tolist()), weight / length[text]

    def within(vocabulary, text, word, weight):
        """The entries with words of ``vocabulary``, sorted by the word's place in it."""
        known = np.flatnonzero(np.isin(word, vocabulary))
        known = known[np.argsort(word[known], kind="stable")]
        return text[known], np.searchsorted(vocabulary, word[known]), weight[known]

    def matrix(n_texts, text, place, weight, start):
        """Weights of ``step`` words from place ``start``, one row per text."""
        a, b = np.searchsorted(place, [start, start + step])
        dense = np.zeros((n_texts, step))
        dense[text[a:b], place[a:b] - start] = weight[a:b]
        return dense

    def nearest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text_id")
        asking, answering = rows[rows["asks"]], rows[~rows["asks"]]
        none = pd.DataFrame({"text_id": [], "other": [], "similarity": []})
        if asking.empty or answering.empty:
            return none
        ids, others, floor = asking["text_id"].to_numpy(), answering["text_id"].to_numpy(), asking["floor"].to_numpy()
        own, theirs = entries(asking), entries(answering)
        vocabulary = np.intersect1d(own[1], theirs[1])
        own, theirs = within(vocabulary, *own), within(vocabulary, *theirs)

        live = np.arange(len(ids))
        shared = np.zeros((len(ids), len(others)))
        rest = np.bincount(own[0], own[2] ** 2, minlength=len(ids))
        for start in range(0, len(vocabulary), step):
            weights = matrix(len(ids), *own, start)[live]
            shared += weights @ matrix(len(others), *theirs, start).T
            rest = np.maximum(rest - (weights * weights).sum(axis=1), 0.0)
            hopeful = shared.max(axis=1) + np.sqrt(rest) >= floor[live] - _ROUNDING
            if not hopeful.all():
                live, shared, rest = live[hopeful], shared[hopeful], rest[hopeful]
        if not len(live):
            return none
        shared[ids[live][:, None] == others] = 0.0
        few = min(top, len(others))
        best = np.argpartition(shared, -few, axis=1)[:, -few:]
        similarity = np.take_along_axis(shared, best, axis=1)
        row, place = np.nonzero((similarity > 0) & (similarity >= floor[live][:, None] - _ROUNDING))
        return pd.DataFrame({"text_id": ids[live[row]], "other": others[best[row, place]], "similarity": similarity[row, place]})

    return nearest


def _meetings(asking: DataFrame, answering: DataFrame, partners: Column, tasks: int) -> DataFrame:
    """The texts of both sides, once for each block of ``partners`` that theirs meets."""
    asks = asking.select(F.lit(True).alias("asks"), F.col("block").alias("from"), F.explode(partners).alias("to"), "text_id", "floor", "words", "weights")
    answers = answering.select(
        F.lit(False).alias("asks"), F.explode(partners).alias("from"), F.col("block").alias("to"), "text_id", F.lit(0.0).alias("floor"), "words", "weights"
    )
    # A fixed number of tasks: the work of a meeting is far larger than its rows suggest.
    return asks.unionByName(answers).repartition(min(tasks, MOST_TASKS), "from", "to")


def _closest_texts(vectors: DataFrame, n_texts: int, top: int) -> DataFrame:
    """The ``top`` most similar others of each text: text_id, other, similarity."""
    blocks = n_texts // BLOCK + 1
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("text_id"), F.lit(blocks)).cast("int"))
    schema = "text_id long, other long, similarity double"

    own = _meetings(dealt.withColumn("floor", F.lit(0.0)), dealt, F.array("block"), blocks)
    found = own.groupBy("from", "to").applyInPandas(_nearest(top, WORDS), schema)
    if blocks > 1:
        found = found.checkpoint()
        floor = found.groupBy("text_id").agg(F.when(F.count("*") == top, F.min("similarity")).otherwise(0.0).alias("floor"))
        asking = dealt.join(floor, "text_id", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0)))
        others = F.array_remove(F.sequence(F.lit(0), F.lit(blocks - 1)), F.col("block"))
        across = _meetings(asking, dealt, others, blocks * (blocks - 1))
        found = found.unionByName(across.groupBy("from", "to").applyInPandas(_nearest(top, WORDS), schema))
    best = Window.partitionBy("text_id").orderBy(F.desc("similarity"), "other")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.select("text_id", "other", F.least("similarity", F.lit(1.0)).alias("similarity"))


def most_similar(items: DataFrame, key: list[str], text: str, top: int = 10) -> DataFrame:
    """For each item the ``top`` others with the most similar texts, fewer if fewer share a word.

    Words are runs of letters and digits in lower case.  One that occurs n times in a text
    and in d of all N texts weighs n * ln((N + 1) / (d + 1)).  Returns the ``key`` columns,
    the same columns with the prefix ``related_``, and ``similarity``, which is above 0.
    Of equally similar items any may be returned.  Items without a text have no relations.
    """
    ensure_checkpoint_dir(items.sparkSession)
    items = items.select(*key, F.col(text).alias("text"))
    n_items = items.count()
    texts = items.filter("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("items"))
    texts = texts.withColumn("text_id", F.monotonically_increasing_id()).checkpoint()
    n_texts = texts.count()
    vectors = _vectors(texts, n_texts, n_items).checkpoint()

    # Of many items with one text, top + 1 are enough for everybody, themselves included.
    placed = items.join(texts.select("text", "text_id"), "text").select("text_id", *key).checkpoint()
    few = placed.withColumn("rank", F.row_number().over(Window.partitionBy("text_id").orderBy(*key))).filter(F.col("rank") <= top + 1)
    offered = few.groupBy(F.col("text_id").alias("other")).agg(F.collect_list(F.struct(*key)).alias("offers"))
    same = vectors.select("text_id", F.col("text_id").alias("other"), F.lit(1.0).alias("similarity"))
    related = _closest_texts(vectors, n_texts, top).unionByName(same).join(offered, "other")
    offers = related.select("text_id", F.explode("offers").alias("offer"), "similarity")
    best = Window.partitionBy("text_id").orderBy(F.desc("similarity"), "offer")
    offers = offers.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top + 1)
    lists = offers.groupBy("text_id").agg(F.sort_array(F.collect_list(F.struct("rank", "offer", "similarity"))).alias("offers"))

    own = F.struct(*key)
    others = placed.join(lists, "text_id").select(*key, F.slice(F.filter("offers", lambda o: o["offer"] != own), 1, top).alias("offers"))
    found = others.select(*key, F.explode("offers").alias("o"))
    return found.select(*key, *[F.col(f"o.offer.{k}").alias(f"related_{k}") for k in key], F.col("o.similarity").alias("similarity"))
