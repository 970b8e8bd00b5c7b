"""A training mix whose parts have target weights, planned over a tree.

Every document belongs to a leaf of the tree domain / language / source.  A token
budget runs down the tree: each node splits it among its children by weight.  A
child that cannot supply its part (its documents may be repeated for a few epochs
at most) leaves the shortage to its siblings; only what they cannot take either
goes back to the parent's siblings.  From each leaf the mix then takes a prefix of
documents in a seeded order, epoch after epoch, until the budget is reached.

The tree is a table with one row per leaf, so sources may be many.  A leaf that
holds a third of the corpus is cut into ranges of its seeded order; only the range
in which the budget ends is looked at document by document.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from reelflow.llm.texts import join_groups, read_table
from reelflow.storage import ensure_checkpoint_dir

LEVELS = ("domain", "lang", "source")

#: Target weights of the named nodes; nodes not named weigh ``OTHER_WEIGHT``.
WEIGHTS = {
    "domain": {"note": 0.1, "article": 0.5, "longread": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}
OTHER_WEIGHT = 0.05

#: Documents in one range of a leaf's seeded order, at most about.
RANGE_ROWS = 10_000
#: Places in a seeded order.
PLACES = 1 << 40


def domain_of(tokens: Column) -> Column:
    """Kind of writing by length, for documents that carry no domain."""
    return F.when(tokens < 100, "note").when(tokens < 1000, "article").otherwise("longread")


def count_tokens(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"\S+")).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    named = [F.when(F.col(level) == name, float(w)) for name, w in weights.get(level, {}).items()]
    return F.coalesce(*named, F.lit(OTHER_WEIGHT))


def _path(depth: int) -> Column:
    """Name a node by the values on the way to it; a null value is a node like any other."""
    return F.concat_ws("\x01", F.lit(""), *[F.coalesce(F.col(level), F.lit("\x00")) for level in LEVELS[:depth]])


def _place(epoch: Column, seed: int) -> Column:
    """Where a document stands in the seeded order of an epoch."""
    return F.pmod(F.xxhash64("doc_id", epoch, F.lit(seed)), F.lit(PLACES))


def split_budget(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight``, up to ``capacity``.

    ``nodes`` has one row per child, with its parent's budget; weights are above 0.
    Children are looked at in the order in which they run short as a budget grows:
    one is exhausted if its fair part of what the earlier ones leave is at least what
    it can supply.  All others share the rest by weight.
    """
    siblings = Window.partitionBy("parent")
    earlier = siblings.orderBy(F.col("capacity") / F.col("weight"), "path").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), zero)
    weights = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), zero)
    short = nodes.withColumn("short", F.col("capacity") * weights <= left * F.col("weight"))
    taken = F.coalesce(F.sum(F.when(F.col("short"), F.col("capacity"))).over(siblings), zero)
    sharing = F.sum(F.when(~F.col("short"), F.col("weight"))).over(siblings)
    share = (F.col("budget") - taken) * F.col("weight") / sharing
    return short.withColumn("budget", F.when(F.col("short"), F.col("capacity")).otherwise(share)).drop("short")


def plan_budgets(leaves: DataFrame, total: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int) -> DataFrame:
    """Give each leaf its token budget: (leaf, budget).

    ``leaves`` has the levels of the tree and the ``tokens`` each leaf holds.
    """
    budgets = None
    for depth, level in enumerate(LEVELS):
        nodes = leaves.groupBy(_path(depth).alias("parent"), _path(depth + 1).alias("path"), level).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity")
        ).withColumn("weight", _weight(level, weights))
        nodes = nodes.withColumn("budget", F.lit(float(total))) if budgets is None else nodes.join(budgets, "parent")
        budgets = split_budget(nodes).select(F.col("path").alias("parent"), "budget")
    return budgets.withColumnRenamed("parent", "leaf")


def plan_mix(
    docs: DataFrame, share: float = 0.75, max_epochs: int = 4, seed: int = 17,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
) -> DataFrame:
    """Plan a mix of ``share`` of the corpus's tokens: one row per leaf.

    ``docs`` has doc_id, tokens and the levels.  A leaf is taken whole ``epochs``
    times, and once more up to the place ``cutoff`` of the next epoch's order; it has
    ``n`` documents with words.  It goes over its budget by less than one document
    (rows with the same doc_id stand at the same place and are taken together).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.filter("tokens > 0").select("doc_id", "tokens", _path(len(LEVELS)).alias("leaf"))
    leaves = docs.filter("tokens > 0").groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")).checkpoint()
    held = leaves.agg(F.sum("tokens").alias("tokens"), F.sum("n").alias("n")).first()
    total, n = held.tokens or 0, held.n or 0
    epochs = F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int")
    budgets = (
        plan_budgets(leaves, total * share, weights, max_epochs)
        .join(leaves.select(_path(len(LEVELS)).alias("leaf"), "tokens", "n"), "leaf")
        .select("leaf", "n", epochs.alias("epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("rest"))
        .checkpoint()
    )
    # Find the range of the last epoch's order in which each leaf's budget ends, then the place in it.
    ranges = -(-n // RANGE_ROWS) or 1
    placed = join_groups(rows, budgets, ["leaf"], "n", n).select(
        "leaf", "rest", "tokens", _place(F.col("epochs"), seed).alias("place")
    ).filter("rest > 0.5").withColumn("range", F.floor(F.col("place") * ranges / PLACES)).checkpoint()
    before = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ), F.lit(0))
    ends = (
        placed.groupBy("leaf", "range", "rest").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", before).filter("before < rest")
        .groupBy("leaf").agg(F.max(F.struct("range", "before")).alias("end"))
        .select("leaf", "end.range", "end.before")
    )
    running = F.coalesce(F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    ), F.lit(0))
    cutoffs = (
        placed.join(ends, ["leaf", "range"]).withColumn("running", F.col("before") + running)
        .filter("running < rest").groupBy("leaf").agg(F.max("place").alias("cutoff"))
    )
    return budgets.join(cutoffs, "leaf", "left").select("leaf", "n", "epochs", F.coalesce("cutoff", F.lit(-1)).alias("cutoff"))


def take_mix(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Take documents as planned, one row with its ``epoch`` for each time one is taken.

    ``docs`` has doc_id and the levels, and keeps its other columns.
    """
    total = plan.agg(F.sum("n")).first()[0] or 0
    leaf = plan.select(F.col("leaf").alias("_leaf"), F.struct("epochs", "cutoff").alias("_take"), F.col("n").alias("_n"))
    taken = join_groups(docs.withColumn("_leaf", _path(len(LEVELS))), leaf, ["_leaf"], "_n", total)
    last = F.col("_take.epochs") - F.when(_place(F.col("_take.epochs"), seed) <= F.col("_take.cutoff"), 0).otherwise(1)
    times = F.when(last >= 0, F.sequence(F.lit(0), last))
    return taken.withColumn("epoch", F.explode(times)).drop("_leaf", "_take", "_n")


def with_levels(docs: DataFrame) -> DataFrame:
    """Add ``tokens`` and the ``domain`` level to a table of documents."""
    return docs.withColumn("tokens", count_tokens(F.col("text"))).withColumn("domain", domain_of(F.col("tokens")))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix with target weights, and how often each is seen."""
    ensure_checkpoint_dir(spark)
    docs = with_levels(read_table(spark, folder, "documents")).select("doc_id", *LEVELS, "tokens").checkpoint()
    return take_mix(docs.filter("tokens > 0"), plan_mix(docs))
