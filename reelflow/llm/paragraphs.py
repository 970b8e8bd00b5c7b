"""Paragraphs that recur, word for word or nearly, across documents.

Each paragraph becomes a set of five-word shingles and a MinHash signature.  The
signature is cut into bands; paragraphs that agree on a band meet in its bucket.
With 10 bands of 3 values, two paragraphs with a Jaccard similarity of 0.8 meet at
least once with probability 0.999.  Exact similarities decide which of them are
linked, and linked paragraphs form groups of which one copy stays.

Equal paragraphs are compared once, buckets with the same members count as one, and
only paragraphs that meet another one bring their shingles along.  In a bucket, links
are sought around leading members, so a group of ten thousand near copies yields ten
thousand links, not fifty million pairs.  A larger bucket is dealt over tasks in two
passes: the first links most of a family through members that all tasks share, the second
holds whatever is not yet linked to the largest family against every other member.

A passage may also stand inside a longer line or be wrapped over short ones.  So segments
of 24 words are signed over the whole text, whatever its line breaks: of any 16 in a row,
the one with the smallest hash.  The choice depends on the words alone, so a passage of 39
words or more has an equal segment wherever it stands, and the segments leave no gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelflow.llm.texts import join_groups, read_table
from reelflow.operators.components import connected_components
from reelflow.storage import ensure_checkpoint_dir, run_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_VALUES = 10, 3
#: Shorter paragraphs are phrases that may recur by chance and are left alone.
MIN_WORDS = 20
#: Words of a segment, and how many in a row have one that is chosen.  A segment is longer
#: than the row, so no row has segments of two documents.
SEGMENT_WORDS, SEGMENT_ROW = 24, 16
#: Members of a bucket that are compared in one task, about.
PART_MEMBERS = 10_000
#: Members of a large bucket that join all of its parts, about.
SHARED_MEMBERS = 50
#: Ids that are sent to all tasks at most (8 bytes each); beyond that, rows are shuffled to find theirs.
SENT_IDS = 2_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 2**63, BANDS * BAND_VALUES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(0, 2**63, BANDS * BAND_VALUES, dtype=np.uint64)
_POSITIONS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_PLACES = _random.integers(1, 2**63, SEGMENT_WORDS, dtype=np.uint64) | np.uint64(1)

SIGNED = "doc_id {id}, paragraph int, word int, next_word int, id long, bands array<long>, shingles array<int>"


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = h = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        return h


def sign(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids, band keys and sorted shingle sets of paragraphs given as word hashes."""
    lengths = np.array([len(w) for w in words])
    flat = np.concatenate(words).astype(np.uint64)
    keep = np.concatenate([np.arange(a, a + n - SHINGLE_WORDS + 1) for a, n in zip(np.cumsum(lengths) - lengths, lengths)])
    mixed = sum(flat[keep + i] * _POSITIONS[i] for i in range(SHINGLE_WORDS))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    shingles = (mixed >> np.uint64(32)).astype(np.uint64)
    counts = lengths - SHINGLE_WORDS + 1
    starts = np.cumsum(counts) - counts
    least = [np.minimum.reduceat((shingles * f + s) >> np.uint64(24), starts) for f, s in zip(_FACTORS, _SHIFTS)]
    keys = np.empty((len(words), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(words), band + 1, np.uint64)
        for value in least[band * BAND_VALUES : (band + 1) * BAND_VALUES]:
            key = (key ^ value) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    places = np.arange(len(keep), dtype=np.uint64) - np.repeat(starts, counts).astype(np.uint64)
    ids = np.add.reduceat(mixed * (places * np.uint64(2) + np.uint64(0x632BE59BD9B4E019)), starts) ^ counts.astype(np.uint64)
    sets = [np.unique(s) for s in np.split(shingles.astype(np.uint32), starts[1:])]
    return ids.view(np.int64), keys.view(np.int64), sets


def choose_segments(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, stops and ids of the segments of documents that end at ``ends`` in ``words``.

    Equal segments of one document do not overlap: where text repeats itself within a
    segment, the first one reaches up to the next that is clear of it.
    """
    n = len(words) - SEGMENT_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    flat = words.astype(np.uint64) + np.uint64(1)
    ids = sum(flat[i : n + i] * _PLACES[i] for i in range(SEGMENT_WORDS))
    ids = (ids ^ (ids >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    ids ^= ids >> np.uint64(29)
    within = np.ones(len(words) + 1, bool)
    for i in range(1, SEGMENT_WORDS):
        within[np.maximum(ends - i, 0)] = False  # would reach into the next document
    within = within[:n]
    none = np.uint64(0xFFFFFFFF00000000)
    best = np.where(within, ids & none, none) | np.arange(n, dtype=np.uint64)
    best = np.pad(best, SEGMENT_ROW - 1, constant_values=np.iinfo(np.uint64).max)
    step = 1
    while step < SEGMENT_ROW:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    starts = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = starts[np.concatenate(([True], starts[1:] != starts[:-1]))]
    starts = starts[starts < n]
    starts = starts[within[starts]]
    stops, ids, keep = starts + SEGMENT_WORDS, ids[starts].view(np.int64), np.ones(len(starts), bool)
    order = np.lexsort((starts, ids))
    overlap = (np.diff(ids[order]) == 0) & (np.diff(starts[order]) < SEGMENT_WORDS)
    last: dict[int, int] = {}
    for i in np.flatnonzero(np.isin(ids, ids[order[1:][overlap]])) if overlap.any() else ():
        before = last.get(ids[i])
        if before is not None and starts[i] < starts[before] + SEGMENT_WORDS:
            keep[i], stops[before] = False, starts[i] + SEGMENT_WORDS
        else:
            if before is not None:
                stops[before] = min(stops[before], starts[i])
            last[ids[i]] = i
    return starts[keep], stops[keep], ids[keep]


def sign_paragraphs(docs: DataFrame) -> DataFrame:
    """One row for each paragraph (line) of enough words, with its signature, and for each segment."""

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _WordHashes()
        ids, lines, n = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for i, line in enumerate(text.lower().split("\n")):
                    if parts := line.split():
                        lines.append((len(ids), i, np.fromiter(map(known.__getitem__, parts), np.uint32, len(parts))))
                        n += len(parts)
                ids.append(doc_id)
                if n > 500_000:
                    yield from tables(ids, lines)
                    ids, lines, n = [], [], 0
        if lines:
            yield from tables(ids, lines)

    def tables(doc_ids: list, lines: list[tuple[int, int, np.ndarray]]) -> Iterator[pd.DataFrame]:
        doc, number, words = zip(*lines)
        doc, number, lengths = np.array(doc), np.array(number), np.array([len(w) for w in words])
        stops = np.cumsum(lengths)
        starts = stops - lengths
        last = np.append(doc[1:] != doc[:-1], True)
        ends = stops[last]
        first = np.repeat(np.append(0, ends[:-1]), np.diff(np.flatnonzero(last), prepend=-1))  # word of the line's document
        names = np.empty(len(doc_ids), object)
        names[:] = doc_ids

        def table(line: np.ndarray, start: np.ndarray, stop: np.ndarray, ids: np.ndarray) -> pd.DataFrame:
            place = {"paragraph": number[line], "word": start - first[line], "next_word": stop - first[line]}
            return pd.DataFrame({"doc_id": names[doc[line]], **place, "id": ids})

        long = np.flatnonzero(lengths >= MIN_WORDS)
        if len(long):
            ids, bands, sets = sign([words[i] for i in long])
            yield table(long, starts[long], stops[long], ids).assign(bands=list(bands), shingles=[s.view(np.int32) for s in sets])
        start, stop, ids = choose_segments(np.concatenate(words), ends)
        yield table(np.searchsorted(stops, start, "right"), start, stop, ids).assign(bands=None, shingles=None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(signed, SIGNED.format(id=kind))


def link_bucket(ids: np.ndarray, sets: list[np.ndarray], similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect all members of a bucket that are similar.

    The member whose shingles are the most common in the bucket leads; those similar to
    it join and leave.  By the triangle inequality of the Jaccard distance a leaver's
    other neighbours are within twice the distance of the leader; each of these is held
    against the leavers until one is similar.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, flat, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    central = np.add.reduceat(frequency[flat], starts) / sizes
    marked = np.zeros(len(frequency), np.int64)

    def likeness(to: int) -> np.ndarray:
        own = flat[starts[to] : starts[to] + sizes[to]]
        marked[own] = 1
        common = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        return common / (sizes + sizes[to] - common)

    left, links = np.ones(len(sets), bool), []
    for leader in np.argsort(-central, kind="stable"):
        if not left[leader]:
            continue
        alike = likeness(leader)
        left[leader] = False
        joins = left & (alike >= similarity)
        left &= ~joins
        links += [(ids[m], ids[leader]) for m in np.flatnonzero(joins)]
        for other in np.flatnonzero(left & (alike >= 2 * similarity - 1)) if joins.any() else ():
            close = np.flatnonzero(joins & (likeness(other) >= similarity))
            if len(close):
                links.append((ids[other], ids[close[0]]))
    return links


def _link_parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (u, v) between the similar members (key, part, id) of each part of a bucket."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (rows["key"].diff() != 0) | (rows["part"].diff() != 0)
            starts = np.flatnonzero(new)
            yield linked(rows, starts)
            rest = rows[starts[-1]:]  # the last bucket may go on in the next batch
        if rest is not None:
            yield linked(rest, np.array([0, len(rest)]))

    def linked(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        ids, sets = rows["id"].to_numpy(), list(rows["shingles"])
        found = [link for a, b in zip(edges, edges[1:]) if b - a > 1 for link in link_bucket(ids[a:b], sets[a:b])]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    met = members.join(sets, "id").repartition("key", "part").sortWithinPartitions("key", "part", "id")
    return met.select("key", "part", "id", "shingles").mapInPandas(links, "u long, v long").distinct()


def _unmet_members(large: DataFrame, links: DataFrame) -> DataFrame:
    """Members (key, part, id) of large buckets, dealt so that all pairs meet that may still lack a link.

    Members of a bucket's largest family are linked already.  The others are dealt over
    chunks, and each chunk meets each part of the whole bucket.
    """
    family = connected_components(links).withColumnRenamed("node", "id")
    placed = large.join(family, "id", "left").withColumn("family", F.coalesce("component", "id")).select("key", "parts", "id", "family").checkpoint()
    sizes = placed.groupBy("key", "family").agg(F.count("*").alias("n"))
    buckets = sizes.groupBy("key").agg(F.max_by("family", F.struct("n", "family")).alias("main"), (F.sum("n") - F.max("n")).alias("others"))
    buckets = buckets.filter("others > 0").withColumn("chunks", F.ceil(F.col("others") / PART_MEMBERS).cast("int"))
    own_part, own_chunk = (F.pmod(F.xxhash64("id", F.lit(i)), F.col(c)).cast("int") for i, c in enumerate(("parts", "chunks")))
    chunks, parts = (F.sequence(F.lit(0), F.col(c) - 1) for c in ("chunks", "parts"))
    as_member = F.transform(chunks, lambda chunk: chunk * F.col("parts") + own_part)
    as_other = F.transform(parts, lambda part: own_chunk * F.col("parts") + part)
    tasks = F.when(F.col("family") == F.col("main"), as_member).otherwise(F.array_union(as_member, as_other))
    return placed.join(F.broadcast(buckets), "key").select("key", F.explode(tasks).alias("part"), "id")


def _with_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is among distinct ``ids``, which are stored already."""
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "id", "left_semi")


def similar_paragraphs(signed: DataFrame) -> DataFrame:
    """Links (u, v) that connect the ids of different paragraphs that are similar."""
    # Most buckets have one member.  They are left out where they are found, so bands are shuffled once.
    banded = signed.select("id", F.explode("bands").alias("key")).repartition("key").dropDuplicates(["key", "id"])
    banded = banded.withColumn("n", F.count("*").over(Window.partitionBy("key"))).filter("n > 1").checkpoint()
    buckets = (
        banded.groupBy("key", "n").agg(F.min("id").alias("lead"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
        .groupBy("n", "lead", "members").agg(F.min("key").alias("key"))
        .withColumn("parts", F.ceil(F.col("n") / PART_MEMBERS).cast("int"))
        .select("key", "n", "lead", "parts").checkpoint()
    )
    shared = (F.col("id") == F.col("lead")) | (F.pmod(F.xxhash64("id", "key"), F.col("n")) < SHARED_MEMBERS)
    part = F.when(shared, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id", "key"), F.col("parts")).cast("int"))
    )
    members = banded.drop("n").join(buckets, "key").select("key", F.explode(part).alias("part"), "id").checkpoint()
    sets = signed.filter("shingles IS NOT NULL").select("id", "shingles")
    sets = _with_ids(sets, members.select("id").distinct().checkpoint()).dropDuplicates(["id"])
    links = _link_parts(members, sets)
    large = buckets.filter("parts > 1")
    if large.isEmpty():
        return links
    links = links.checkpoint()
    dealt = members.join(F.broadcast(large.select("key", "parts")), "key").select("key", "parts", "id").distinct()
    return links.unionByName(_link_parts(_unmet_members(dealt, links).checkpoint(), sets)).distinct()


def find_repeats(docs: DataFrame, path: str) -> DataFrame:
    """List every passage that recurs: doc_id, paragraph, group_id, group_size, removed, word, next_word.

    A passage is a paragraph or a segment.  It has the words of the text from ``word`` to
    before ``next_word``, counted from 0, and begins in line ``paragraph``.  Of each group
    the passage of the smallest doc_id, and there the first, stays; the others are to be
    removed.  Passages without another like them are not listed.  A null text has none.
    The signatures are kept below ``path``.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sign_paragraphs(docs).write.parquet(f"{path}/signed")
    signed = spark.read.parquet(f"{path}/signed")
    groups = connected_components(similar_paragraphs(signed).checkpoint())
    # Few passages recur.  Only ids are shuffled to find them, and only their rows go on.
    again = signed.groupBy("id").count().filter("count > 1").select("id")
    again.unionByName(groups.select(F.col("node").alias("id"))).distinct().write.parquet(f"{path}/recurring")
    rows = signed.select("doc_id", "paragraph", "word", "next_word", "id")
    rows = _with_ids(rows, spark.read.schema("id long").parquet(f"{path}/recurring")).checkpoint()
    texts = rows.groupBy("id").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "word")).alias("first"))
    texts = texts.join(groups.withColumnRenamed("node", "id"), "id", "left").filter("n > 1 OR component IS NOT NULL")
    texts = texts.withColumn("group_id", F.coalesce("component", "id")).checkpoint()
    sizes = texts.groupBy("group_id").agg(F.sum("n").alias("group_size"), F.min("first").alias("stays"))
    repeated = texts.select("id", "n", "group_id").join(sizes, "group_id").checkpoint()
    return join_groups(rows, repeated, ["id"], "n", rows.count()).select(
        "doc_id", "paragraph", "group_id", "group_size",
        (~F.struct("doc_id", "word").eqNullSafe(F.col("stays"))).alias("removed"), "word", "next_word",
    )


def repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Which paragraphs and passages recur across documents, and which copies to remove."""
    return find_repeats(read_table(spark, folder, "documents"), run_dir(spark, "paragraph_signatures"))
