"""Benchmark passages inside training documents.

Texts are compared as sequences of lower-cased words.  Every run of 13 consecutive
words of a benchmark item is a pattern, and one Aho-Corasick automaton over all of
them reads each document once.  For the automaton a word is a single symbol, so a
match always covers whole words, and its place leads back to the original text.

The benchmark is small beside the corpus and is broadcast in parts of checked size;
a larger one takes further passes.  Inside a task, one automaton at a time is held,
built from a bounded share of the part.  Where a part needs several, each is built once
for all texts that the task holds, not once for each batch of rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import read_table
from reelflow.storage import ensure_checkpoint_dir

WINDOW_WORDS = 13
#: Benchmark text that is broadcast at a time, and that one automaton is built from.
PART_BYTES = 64_000_000
AUTOMATON_BYTES = 1_000_000
#: Document text that a task holds while its automata read it one after another, about.
HELD_BYTES = 32_000_000

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_NORMAL = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

PASSAGES = "array<struct<word:int,next_word:int,start:int,stop:int>>"
FOUND = f"struct<n_words:long,items:array<string>,passages:{PASSAGES}>"


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased."""
    return (text or b"").lower().translate(_NORMAL).split()


class Windows:
    """An automaton over the word windows of some benchmark items."""

    UNKNOWN = "\x01"

    def __init__(self, items: list[tuple[str, bytes]]):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = defaultdict(set)
        for item_id, text in items:
            line = "".join([self.symbols.setdefault(w, self._symbol(len(self.symbols))) for w in words_of(text)])
            for i in range(max(1, len(line) - WINDOW_WORDS + 1) if line else 0):
                owners[line[i : i + WINDOW_WORDS]].add(item_id)
        self.automaton = ahocorasick.Automaton()
        for window, ids in owners.items():
            self.automaton.add_word(window, (len(window), tuple(ids)))
        self.automaton.make_automaton()
        self.empty = not owners

    @staticmethod
    def _symbol(n: int) -> str:
        code = n + 2
        return chr(code if code < 0xD800 else code + 0x800)  # past the surrogates

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges [from, to) that a window covers, in order of their end, and the items found."""
        if self.empty:
            return [], set()
        ranges, items = [], set()
        for last, (n, ids) in self.automaton.iter("".join(map(self.symbols.get, words, repeat(self.UNKNOWN)))):
            ranges.append((last + 1 - n, last + 1))
            items.update(ids)
        return ranges, items


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _passages(text: bytes, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Word ranges with the character offsets they have in the original text."""
    if not ranges:
        return []
    places = [m.span() for m in WORD.finditer(text.lower())]
    char = lambda at: len(text[:at].decode("utf-8", "replace"))
    return [
        {"word": a, "next_word": b, "start": char(places[a][0]), "stop": char(places[b - 1][1])} for a, b in ranges
    ]


def _blocks(items: list[tuple[str, bytes]]) -> list[list[tuple[str, bytes]]]:
    blocks, size = [[]], 0
    for item in items:
        if blocks[-1] and size + len(item[1]) > AUTOMATON_BYTES:
            blocks.append([])
            size = 0
        blocks[-1].append(item)
        size += len(item[1])
    return blocks


def _held(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[tuple[list, list, list]]:
    """Texts, word ranges and items found so far of about HELD_BYTES of text at a time."""
    texts, ranges, found, size = [], [], [], 0
    for batch, items_before, passages_before in batches:
        texts += list(batch)
        ranges += [[(p["word"], p["next_word"]) for p in before] for before in passages_before]
        found += map(set, items_before)
        size += sum(map(len, batch))
        if size >= HELD_BYTES:
            yield texts, ranges, found
            texts, ranges, found, size = [], [], [], 0
    if texts:
        yield texts, ranges, found


def _search_part(items: Broadcast):
    """A column function that adds what one part of the benchmark shares with each text."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        blocks = _blocks(items.value)
        windows = Windows(blocks[0])
        for texts, ranges, found in _held(batches):
            n_words = [0] * len(texts)
            for block in blocks:
                if len(blocks) > 1:
                    windows = Windows(block)
                for k, text in enumerate(texts):
                    words = words_of(text)
                    n_words[k] = len(words)
                    more, ids = windows.search(words)
                    ranges[k] = _merged(ranges[k] + more)
                    found[k] |= ids
            yield pd.DataFrame({
                "n_words": n_words,
                "items": [sorted(ids) for ids in found],
                "passages": [_passages(t, r) for t, r in zip(texts, ranges)],
            })

    return search


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Add ``found`` to each document: what it shares with the benchmark.

    ``found`` has n_words, the ids of the items found (as sorted strings) and the shared
    passages: their words and their character offsets in the text.  An item with fewer
    words than a window is one window; one without words is never found.  ``benchmark``
    has item_id and text; a null id counts as an empty one.
    """
    spark = docs.sparkSession
    known = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    parts = (known.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0) // PART_BYTES + 1
    found = docs.withColumns({"_items": F.array().cast("array<string>"), "_passages": F.array().cast(PASSAGES)})
    for part in range(parts):
        rows = known.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        search = _search_part(spark.sparkContext.broadcast([(r[0], bytes(r[1])) for r in rows]))
        whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
        found = found.withColumn("found", search(whole, "_items", "_passages"))
        if part < parts - 1:
            ensure_checkpoint_dir(spark)
            found = found.withColumns({"_items": F.col("found.items"), "_passages": F.col("found.passages")}).checkpoint()
    return found.drop("_items", "_passages")


def words_hit(found: Column) -> Column:
    """Words of a document that lie in a passage shared with the benchmark."""
    return F.aggregate(found["passages"], F.lit(0).cast("long"), lambda n, p: n + p["next_word"] - p["word"])


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words are shared with the benchmark."""
    return (words_hit(found) > 0) & (words_hit(found) * 20 >= found["n_words"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is also in the benchmark, and whether it is contaminated."""
    found = find_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    ).select("doc_id", "found")
    f = F.col("found")
    return found.select(
        "doc_id", f["n_words"].alias("n_words"), words_hit(f).alias("n_hit"), F.size(f["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", f["items"]), 256).alias("items_sha256"), is_contaminated(f).alias("contaminated"),
        f["passages"].alias("passages"),
    )
