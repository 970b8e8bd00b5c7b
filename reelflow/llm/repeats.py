"""Long byte strings that occur more than once anywhere in a corpus.

The repeats are read off suffixes in sorted order: a string of 400 bytes occurs again
if its suffix and a neighbour's agree on 400 bytes.  The sorted order and the common
prefixes are built column by column for many texts at once: each round puts one more
byte in front of every text, which takes one stable sort of the round before.

Whole documents would need as many rounds as the longest has bytes, so the rounds run
over short pieces.  Every 400-byte window has an anchor, the inner string with the
smallest hash.  Equal windows have equal anchors at equal places, so pieces are lined
up at their anchors, and only pieces whose anchor recurs are sorted, each with the
bytes around the anchor.  A piece that recurs as a whole is sorted once.

A passage that very many texts share has different bytes around it in each.  Such an
anchor's windows are halved by where they begin, and the pieces of each half are grouped
anew by the bytes that all its windows cover, until every group is small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import join_groups, read_table
from reelflow.storage import ensure_checkpoint_dir, run_dir

LENGTH = 400
#: Windows that can share an anchor; a power of two.
SPREAD = 256
ANCHOR = LENGTH - SPREAD + 1
#: Pieces that are sorted together at most; each takes about 4 KB.
MOST_PIECES = 10_000
#: Bytes of a text that are looked at in one go.
BLOCK = 1 << 21

_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate((np.ones(1, np.uint64), np.full(n, base, np.uint64))).cumprod(dtype=np.uint64)


class Anchors:
    """Finds the anchor of every window of a text."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def runs(self, text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Runs of windows with one anchor: (anchor's hash, its place, first and last window)."""
        for at in range(0, len(text) - LENGTH + 1, BLOCK):
            part = np.frombuffer(text[at : at + BLOCK + LENGTH - 1], np.uint8)
            if len(self.up) <= len(part):
                self.up = _powers(_BASE, len(part))
                self.down = _powers(pow(_BASE, -1, 1 << 64), len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_VALUES[part] * self.down[: len(part)], out=sums[1:])
            n = len(part) - ANCHOR + 1
            hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * self.up[:n]
            hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            # The smallest hash, then the leftmost place, in each window.
            best = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
            step = 1
            while step < SPREAD:
                best = np.minimum(best[:-step], best[step:])
                step *= 2
            places = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
            first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1])))
            last = np.append(first[1:], len(places)) - 1
            yield hashes[places[first]].view(np.int64), places[first] + at, first + at, last + at


def recurring_windows(anchors: np.ndarray, left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Which windows of distinct pieces occur in another piece.

    A piece is an anchor with the bytes to its ``left`` and ``right``.  Returns a table of
    pieces by the number of bytes that a window begins before the anchor.
    """
    _, group = np.unique(anchors, return_inverse=True)
    found = np.zeros((len(anchors), SPREAD), bool)
    chosen = np.flatnonzero(np.bincount(group)[group] > 1)  # others have nothing to be compared with
    group, n, none = group[chosen], len(chosen), 256
    columns = np.full((2 * SPREAD - 2, n), none, np.int64)
    for i, piece in enumerate(chosen):
        a, b = left[piece], right[piece]
        columns[SPREAD - 1 : SPREAD - 1 + len(b), i] = np.frombuffer(b, np.uint8)
        columns[SPREAD - 1 - len(a) : SPREAD - 1, i] = np.frombuffer(a, np.uint8)
    order = np.argsort(group, kind="stable")
    common = np.zeros(n, np.int64)  # bytes shared with the piece before, in order

    def insert(symbols: np.ndarray) -> None:
        nonlocal order, common
        keys = group[order] * (none + 1) + symbols[order]
        place = np.argsort(keys, kind="stable")
        order, keys = order[place], keys[place]
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (keys[1:] % (none + 1) != none))
        # Two pieces now side by side have in common what all between them had.
        shared = np.zeros(n, np.int64)
        if len(same):
            ranges = np.stack((place[same] + 1, place[same + 1] + 1), axis=1).ravel()
            shared[same + 1] = np.minimum.reduceat(np.append(common, 0), ranges)[::2] + 1
        common = shared

    def mark(before: int) -> None:
        again = common >= LENGTH
        again[:-1] |= again[1:]
        found[chosen[order[again]], before] = True

    if n:
        for column in range(2 * SPREAD - 3, SPREAD - 2, -1):
            insert(columns[column])
        common[1:] += ANCHOR * (group[order][1:] == group[order][:-1])
        mark(0)
        for before in range(1, SPREAD):
            insert(columns[SPREAD - 1 - before])
            mark(before)
    return found


def _anchor_runs(docs: DataFrame) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = Anchors()
        for batch in batches:
            found = [(doc, run) for doc, text in zip(batch["doc"], batch["text"]) for run in anchors.runs(text)]
            if found:
                columns = [np.concatenate(parts) for parts in zip(*[run for _, run in found])]
                frame = pd.DataFrame(dict(zip(("anchor", "place", "first", "last"), columns)))
                yield frame.assign(doc=np.repeat([doc for doc, _ in found], [len(run[0]) for _, run in found]))

    return docs.select("doc", "text").mapInPandas(runs, "anchor long, place long, first long, last long, doc long")


def divide_pieces(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small groups of pieces that may share windows, and the windows found to recur on the way.

    In each half of the windows a piece is cut down to the bytes that they cover.  Pieces
    that are then equal share all windows of the half, and one of them goes on.
    """
    side = LENGTH - ANCHOR
    rest = classes.select(F.col("anchor").alias("group"), F.lit(0).alias("low"), "piece", "n", "left", "right")
    small, known, width = [], [], SPREAD
    while True:
        large = rest.groupBy("group").agg(F.count("*").alias("pieces")).filter(F.col("pieces") > MOST_PIECES).select("group").checkpoint()
        if large.isEmpty():
            break
        small.append(rest.join(F.broadcast(large), "group", "left_anti"))
        width //= 2
        halves = (
            rest.join(F.broadcast(large), "group")
            .withColumn("low", F.explode(F.array("low", F.col("low") + width))).withColumn("high", F.col("low") + width - 1)
            .filter(f"length(left) >= low AND length(right) >= {side} - high")
            .withColumn("group", F.expr(
                f"xxhash64(group, low, substring(left, length(left) - low + 1, low), substring(right, 1, {side} - high))"
            ))
            .withColumn("left", F.expr("substring(left, greatest(length(left) - high, 0) + 1)"))
            .withColumn("right", F.expr(f"substring(right, 1, {side} - low)"))
            .withColumn("same", F.xxhash64("group", F.length("left"), "left", "right"))
        )
        halves = _stored(halves.select("group", "low", "piece", "n", "left", "right", "same"))
        equal = halves.groupBy("same").agg(F.count("*").alias("pieces")).filter("pieces > 1").checkpoint()
        least, most = (side - F.length("right")).alias("least"), F.length("left").alias("most")
        known.append(join_groups(halves.select("piece", "n", least, most, "same"), equal, ["same"], "pieces", halves.count()))
        rest = halves.dropDuplicates(["same"]).drop("same").checkpoint()
    groups, found = rest, classes.sparkSession.createDataFrame([], "piece long, n long, least int, most int")
    for part in small:
        groups = groups.unionByName(part)
    for part in known:
        found = found.unionByName(part.select("piece", "n", "least", "most"))
    return groups.select("group", "piece", "n", "left", "right"), found


def _classes_with_repeats(classes: DataFrame) -> DataFrame:
    """For each distinct piece, the windows that recur, as ranges before the anchor."""
    groups, known = divide_pieces(classes)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            whole = (rows["group"] != rows["group"].iloc[-1]).to_numpy()  # the last group may go on
            if whole.any():
                yield recurring(rows[whole])
            rest = rows[~whole]
        if rest is not None:
            yield recurring(rest)

    def recurring(rows: pd.DataFrame) -> pd.DataFrame:
        found = recurring_windows(rows["group"].to_numpy(), list(rows["left"]), list(rows["right"]))
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        piece, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1] - 1
        frame = pd.DataFrame({"piece": rows["piece"].to_numpy()[piece], "n": rows["n"].to_numpy()[piece]})
        return frame.assign(least=low, most=high)

    dealt = groups.repartition("group").sortWithinPartitions("group")
    return dealt.mapInPandas(search, "piece long, n long, least int, most int").unionByName(known)


def _kept(text: Column, spans: Column) -> Column:
    """What is left of a text without the given byte ranges."""

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges):
            at, runs, kept = 0, 0, []
            for start, stop in sorted((r["start"], r["stop"]) for r in found) if found is not None else ():
                if start > at or not runs:
                    kept.append(text[at:start])
                    runs += 1
                at = max(at, stop)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return cut(text, spans)


def _stored(rows: DataFrame) -> DataFrame:
    """Rows kept as a table on shared storage; its columns take less room than a checkpoint."""
    path = run_dir(rows.sparkSession, "recurring_strings")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each text every byte that lies in a 400-byte string found elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans (runs cut out) and kept (the other
    bytes).  All occurrences go, in the same document as well; strings never reach over
    two documents.  Texts are compared as UTF-8 bytes, a null text is empty, and rows
    that repeat a document are occurrences of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("doc_id", "text"))
    runs = _stored(_anchor_runs(texts))
    again = runs.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    runs = join_groups(runs, again.checkpoint(), ["anchor"], "n", runs.count()).drop("n")
    # Rows that repeat a document have equal runs; each row gets them once.
    by_doc = runs.groupBy("doc").agg(F.collect_set(F.struct("anchor", "place", "first", "last")).alias("runs"))
    before = F.expr("substring(text, int(run.first) + 1, int(run.place - run.first))")
    after = F.expr(f"substring(text, int(run.place) + {ANCHOR} + 1, int(run.last - run.place) + {LENGTH - ANCHOR})")
    pieces = (
        texts.join(by_doc, "doc").select("doc", "text", F.explode("runs").alias("run"))
        .select("doc", "run", before.alias("left"), after.alias("right"))
        .withColumn("piece", F.xxhash64("run.anchor", F.length("left"), "left", "right"))
    )
    pieces = _stored(pieces)
    classes = pieces.groupBy(F.col("run.anchor").alias("anchor"), "piece", "left", "right").agg(F.count("*").alias("n"))
    classes = classes.checkpoint()
    repeated = _classes_with_repeats(classes).checkpoint()
    whole = classes.filter("n > 1").select("piece", "n", F.lit(None).cast("int").alias("least"), F.lit(None).cast("int").alias("most"))
    located = join_groups(
        pieces.select("doc", "run", "piece"), repeated.unionByName(whole), ["piece"], "n", pieces.count()
    )
    start = F.coalesce(F.col("run.place") - F.col("most"), F.col("run.first"))
    stop = F.coalesce(F.col("run.place") - F.col("least"), F.col("run.last")) + LENGTH
    spans = located.groupBy("doc").agg(F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias("spans"))
    return texts.join(spans, "doc", "left").withColumn("cut", _kept(F.col("text"), F.col("spans"))).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "cut.n_removed", "cut.n_spans", "cut.kept"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands elsewhere, and what is left of it."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
