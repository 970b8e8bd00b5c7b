"""Ordered-neighbour operations that stay parallel inside one huge group.

"Compare each message with the previous one of its partition" is naturally a
window ``partitionBy(group).orderBy(order)``.  That puts a whole group into
one task: a topic partition of a 100 TB topic, or the one film that holds a
tenth of all messages.  These helpers instead window within bounded buckets
of the ordering key (``group, bucket``) and stitch bucket boundaries through a
per-bucket summary, which holds one row per bucket and is small:

1. window ``partitionBy(group, bucket).orderBy(order)`` - parallel over
   buckets, so a hot group spreads over many tasks;
2. one summary row per (group, bucket) with its last row (or its maximum);
3. a window over the summaries, ``partitionBy(group).orderBy(bucket)``, gives
   each bucket the last row (or running maximum) of everything before it;
4. a join on (group, bucket) hands that to the rows; the rows are already
   partitioned on those keys by step 1, so only the small side moves.

The result equals the plain window exactly; bucketing changes only where the
work happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

_B = "_seq_bucket"

#: Rows of one group that are ordered in one task, about.
BUCKET_ROWS = 200_000


def offset_bucket(order: str, width: int = 1 << 20) -> Column:
    """Bucket of an integer ordering column (for example a message offset)."""
    return F.floor(F.col(order) / F.lit(width)).cast("long")


def fitted_time_bucket(df: DataFrame, group: Sequence[str], order: str, rows: int = BUCKET_ROWS) -> Column:
    """Bucket of a timestamp ordering column, as wide as the data allow.

    Every group of more than ``rows`` rows asks for buckets that hold about that
    many; the narrowest wish wins.  Only that width reaches the driver.
    """
    micros = F.unix_micros(F.col(order))
    groups = df.groupBy(*group).agg(F.count("*").alias("n"), (F.max(micros) - F.min(micros)).alias("span"))
    width = groups.filter(F.col("n") > rows).agg(F.min(F.col("span") / F.ceil(F.col("n") / rows))).first()[0]
    return F.lit(0) if width is None else F.floor(micros / F.lit(max(1, int(width)))).cast("long")


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value of the
    previous row of the same group in ``order`` (null for the first row),
    plus ``prefix + 'exists'``.

    ``order`` must identify rows within a group (ties make "previous"
    ambiguous); ``bucket`` must be a non-decreasing function of ``order``.
    """
    group, order, carry = list(group), list(order), list(carry)
    fields = order + [c for c in carry if c not in order]
    rows = df.withColumn(_B, bucket)

    w = Window.partitionBy(*group, _B).orderBy(*order)
    inner = rows.withColumn("_seq_prev", F.lag(F.struct(*fields)).over(w))

    # The summary comes from the windowed rows, which are already partitioned
    # by (group, bucket): no second scan of the input, no extra exchange.
    last = inner.groupBy(*group, _B).agg(F.max(F.struct(*fields)).alias("_seq_last"))
    sw = Window.partitionBy(*group).orderBy(_B)
    boundary = last.select(*group, _B, F.lag("_seq_last").over(sw).alias("_seq_before"))

    joined = inner.join(boundary, on=[*group, _B], how="left")
    prev = F.coalesce(F.col("_seq_prev"), F.col("_seq_before"))
    out = joined.withColumns({f"{prefix}{c}": prev[c] for c in carry})
    out = out.withColumn(f"{prefix}exists", prev.isNotNull())
    return out.drop(_B, "_seq_prev", "_seq_before")


def with_running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over earlier rows of the same group
    in ``order`` (null for the first row)."""
    group, order = list(group), list(order)
    rows = df.withColumn(_B, bucket)
    w = Window.partitionBy(*group, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.withColumn("_seq_in", F.max(value).over(w))

    per_bucket = inner.groupBy(*group, _B).agg(F.max(value).alias("_seq_bmax"))
    sw = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, _B, F.max("_seq_bmax").over(sw).alias("_seq_before"))

    joined = inner.join(before, on=[*group, _B], how="left")
    return joined.withColumn(name, F.greatest("_seq_in", "_seq_before")).drop(_B, "_seq_in", "_seq_before")


def with_running_sums(
    df: DataFrame, group: Sequence[str], order: Sequence[str], values: Sequence[str], bucket: Column
) -> DataFrame:
    """Add ``total_<v>`` for each ``v`` in ``values``: its sum over the rows of the
    same group up to and including this one in ``order``."""
    rows = df.withColumn(_B, bucket)
    w = Window.partitionBy(*group, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = rows.withColumns({f"_seq_in_{v}": F.sum(v).over(w) for v in values})

    per_bucket = inner.groupBy(*group, _B).agg(*[F.sum(v).alias(v) for v in values])
    sw = Window.partitionBy(*group).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(*group, _B, *[F.sum(v).over(sw).alias(f"_seq_before_{v}") for v in values])

    joined = inner.join(before, on=[*group, _B], how="left")
    totals = {f"total_{v}": F.col(f"_seq_in_{v}") + F.coalesce(f"_seq_before_{v}", F.lit(0)) for v in values}
    return joined.withColumns(totals).drop(_B, *[f"_seq_{part}_{v}" for v in values for part in ("in", "before")])


def replicate(df: DataFrame, count: str, chunk: int = 10_000) -> DataFrame:
    """Repeat each row ``count`` times (rows with count <= 0 vanish).

    A row with a huge count is first cut into chunks of at most ``chunk``
    copies, and the chunks are spread over tasks before they are expanded, so
    no single task generates a hot group's copies alone.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    chunks = df.filter(n > 0).select(
        *cols,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))).alias("_rep_chunk"),
        n.alias("_rep_n"),
    )
    size = F.least(F.lit(chunk).cast("long"), F.col("_rep_n") - F.col("_rep_chunk") * chunk)
    spread = chunks.repartition("_rep_chunk", *cols)
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_rep_i")).drop("_rep_i")
