"""Near-copied documents, by the distance of their SimHash fingerprints.

A fingerprint has a bit for each bit of the shingles' hashes: 1 if most shingles
have it set.  Documents link when their fingerprints differ in few bits, and the
linked ones form groups.

Equal fingerprints are counted first, so only distinct ones are compared.  Two
fingerprints at a distance of ``d`` or less agree on all but ``d`` of any ``b`` blocks
of bits, so they meet in a cell named by the other ``b - d`` blocks; ``b`` grows with the
number of fingerprints, which keeps cells small.  In a cell, each fingerprint has a
table row of distances to fixed reference fingerprints.  Pairs whose rows differ
too much in any coordinate are discarded by the triangle inequality, and only the
survivors are compared.  A cell reports enough links to connect its groups, not
every pair of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import join_groups, read_table
from reelflow.operators.components import connected_components
from reelflow.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
REFERENCES = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, as a signed 64-bit number; 0 for a text without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def cell_masks(n: int, max_distance: int = MAX_DISTANCE) -> list[int]:
    """The bits that name a cell, one mask for each choice of agreeing blocks.

    Takes as few blocks as give cells of about one fingerprint each among ``n``.
    """
    blocks = max_distance + 1
    while blocks < 12 and 64 * (blocks - max_distance) // blocks < n.bit_length():
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def link_cells(cell: np.ndarray, prints: np.ndarray, max_distance: int = MAX_DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Link the fingerprints of each cell that are close, as index pairs.

    ``cell`` is sorted.  In every round the first fingerprint left in a cell leads:
    those within the distance join it and leave.  A leaver's other neighbours are
    within twice the distance of the leader, so each of them is held against the
    leavers and linked to one that is close.  Groups come out connected as if all
    pairs had been compared.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    left, found = np.arange(len(cell)), []
    while len(left):
        own = cell[left]
        first = np.concatenate(([True], own[1:] != own[:-1]))
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(left)))
        alone = np.repeat(sizes == 1, sizes)
        lead = np.repeat(left[starts], sizes)
        far = np.full(len(left), 65, np.int64)
        near = ~alone & (np.abs(table[left] - table[lead]).max(axis=1) <= 2 * max_distance)
        far[near] = np.bitwise_count(prints[left[near]] ^ prints[lead[near]])
        joins = far <= max_distance
        linked = joins & ~first
        found.append((left[linked], lead[linked]))
        around = ~joins & (far <= 2 * max_distance)
        for leader in np.unique(lead[around & np.isin(lead, lead[linked])]):
            ours = lead == leader
            members, others = left[ours & linked], left[ours & around]
            for other in others:
                close = members[np.abs(table[members] - table[other]).max(axis=1) <= max_distance]
                close = close[np.bitwise_count(prints[close] ^ prints[other]) <= max_distance]
                if len(close):
                    found.append((np.array([other]), close[:1]))
        left = left[~(joins | alone | first)]
    a, b = zip(*found) if found else ((), ())
    return np.concatenate(a or ([],)).astype(np.int64), np.concatenate(b or ([],)).astype(np.int64)


def close_pairs(prints: DataFrame, n: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (u, v) that connect all of the ``n`` distinct fingerprints ``fp`` that are close."""
    masks = cell_masks(n, max_distance)
    cells = prints.select(
        "fp", F.explode(F.array(*[
            F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
        ])).alias("cell"),
    ).select("cell.*", "fp")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch], ignore_index=True)
            # The last cell may go on in the next batch.
            last = (batch["mask"] == batch["mask"].iloc[-1]) & (batch["bits"] == batch["bits"].iloc[-1])
            yield _linked(batch[~last], max_distance)
            rest = batch[last]
        if rest is not None:
            yield _linked(rest, max_distance)

    dealt = cells.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return dealt.mapInPandas(links, "u long, v long").distinct()


def _linked(rows: pd.DataFrame, max_distance: int) -> pd.DataFrame:
    mask, bits = rows["mask"].to_numpy(), rows["bits"].to_numpy()
    new = np.concatenate(([1], (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])))[: len(rows)]
    prints = rows["fp"].to_numpy()
    a, b = link_cells(np.cumsum(new), prints.view(np.uint64), max_distance)
    return pd.DataFrame({"u": prints[a], "v": prints[b]})


def group_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Group near-copied documents: doc_id, fp, component_id.

    ``component_id`` is the smallest doc_id of the group (null if none of it has an
    id).  A null text is an empty one; texts without words have fingerprint 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), with_fingerprint(F.col(text), shingle_words).alias("fp")
    ).checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).checkpoint()
    groups = connected_components(close_pairs(prints, prints.count(), max_distance).checkpoint())
    joined = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("fp", "n", "component_id")
    return join_groups(rows, classes, ["fp"], "n", rows.count()).select("doc_id", "fp", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of one another."""
    found = group_near_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
