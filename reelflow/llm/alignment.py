"""How two tokenizers cut the same texts, and which of their tokens belong together.

Both cut a space followed by the text into tokens that cover every byte once.  Where a
token of one and a token of the other end at the same byte, both sequences start anew;
the tokens between two such places form a group, and every pair across the two sides of
a group is linked.

For each batch of documents, an as-of merge by document finds for the start of every
token the token of the other side that covers it.  Both directions together are all
overlaps; those that end together close the groups.

A text is encoded word by word, and words seen before are not encoded again.  That
changes no token, since neither tokenizer joins a word to the space behind it.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from reelflow.llm.texts import read_table
from reelflow.storage import run_dir

#: Characters whose tokens are merged together, unless one text has more.
BATCH_CHARS = 1_000_000
#: Tokens of known words that a worker keeps before it starts anew.
REMEMBERED_TOKENS = 2_000_000
#: Links of one batch that are written out at the same time.
LINKS_AT_ONCE = 4_000_000
#: Frequent pairs of tokens whose counts are sent to all tasks, at most.
FREQUENT_PAIRS = 200_000

#: New words that are encoded together.
WORDS_AT_ONCE = 10_000

#: A single space between two other characters: no token of either side goes over it.
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")
_WIDE_SPACE = re.compile(r"\s |\A | \s| \Z")


def _words(text: str) -> list[str]:
    return _WORD_BREAK.split(text) if _WIDE_SPACE.search(text) else text.split(" ")


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    A printable Latin-1 character stands for itself; the other bytes take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = itertools.count(0x100)
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer (side 0) and a SentencePiece BPE model (side 1)."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.byte_level = tokenizers.Tokenizer.from_str(byte_level)
        self.byte_level.encode_special_tokens = True
        self.byte_level.no_truncation()
        self.byte_level.no_padding()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.token_bytes = (self._byte_tokens(), self._piece_tokens())
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in self.token_bytes]
        self.forget()

    def _byte_tokens(self) -> list[bytes]:
        alphabet, vocabulary = byte_alphabet(), self.byte_level.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(alphabet[c] for c in token)
        return tokens

    def _piece_tokens(self) -> list[bytes]:
        model, tokens = self.pieces, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if " " in piece.lstrip(" "):
                raise ValueError("the model has tokens that go on over white space")
            tokens.append(bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.encode())
        return tokens

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = [np.empty(0, np.int32), np.empty(0, np.int32)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]
        self.faithful = np.empty(0, bool)

    def _encode(self, words: list[str]) -> tuple[list[int], list[int]]:
        """Both sides' tokens of the words in a row, each with a space before it."""
        text = " ".join(words)
        return self.byte_level.encode(" " + text, add_special_tokens=False).ids, self.pieces.encode(text, num_threads=1)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: together, if both sides give them back byte for byte and end a
        token with each, otherwise in ever smaller parts."""
        text = "".join([" " + w for w in words]).encode()
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        encoded = [np.array(ids, np.int32) for ids in self._encode(words)]
        last, faithful = [], True
        for ids, tokens, lengths in zip(encoded, self.token_bytes, self.lengths):
            token_ends = np.cumsum(lengths[ids])
            last.append(np.searchsorted(token_ends, word_ends))
            faithful &= b"".join(map(tokens.__getitem__, ids.tolist())) == text
            faithful = faithful and bool((token_ends[last[-1]] == word_ends).all())
        if not faithful and len(words) > 1:
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        for side in (0, 1):
            ends = last[side] + 1 if faithful else np.array([len(encoded[side])])
            self.ends[side] = np.concatenate([self.ends[side], len(self.ids[side]) + ends])
            self.ids[side] = np.concatenate([self.ids[side], encoded[side]])
        self.faithful = np.append(self.faithful, np.full(len(words), faithful))

    def encode(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each side, the text that each token belongs to and the token's id.

        Texts that are null, empty or not given back by both sides have no tokens.
        """
        if len(self.ids[0]) > REMEMBERED_TOKENS:
            self.forget()
        words = [_words(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, itertools.chain.from_iterable(words)), np.int64, sizes.sum())
        new = list(itertools.islice(self.numbers, known, None))
        # A word with white space at an end would run into its neighbour.
        alone = [w[:1].isspace() or w[-1:].isspace() for w in new]
        for single, group in itertools.groupby(range(len(new)), alone.__getitem__):
            group = [new[i] for i in group]
            step = 1 if single else WORDS_AT_ONCE
            for i in range(0, len(group), step):
                self._learn(group[i : i + step])
        owner = np.repeat(np.arange(len(texts)), sizes)
        broken = np.bincount(owner[~self.faithful[numbers]], minlength=len(texts)) > 0
        kept = ~broken[owner]
        numbers, owner = numbers[kept], owner[kept]
        sides = []
        for ids, ends in zip(self.ids, self.ends):
            first, count = ends[numbers], ends[numbers + 1] - ends[numbers]
            sides.append((np.repeat(owner, count), ids[_ranges(first, count)].astype(np.int64)))
        return sides


@lru_cache(maxsize=1)
def _encoder(byte_level: str, pieces: bytes) -> Encoder:
    """One encoder for all tasks of a worker, so that they share the words."""
    return Encoder(byte_level, pieces)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] numbers), then first[1], ..."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


def find_groups(sides: list[tuple[np.ndarray, np.ndarray]], lengths: list[np.ndarray]) -> list[np.ndarray]:
    """The group of every token of either side, numbered over all texts."""
    tokens, ends = [], []
    for name, (text, ids), length in zip("ab", sides, lengths):
        ends.append(np.cumsum(length[ids]))
        tokens.append(pd.DataFrame({"text": text, "start": ends[-1] - length[ids], name: np.arange(len(ids))}))
    a, b = tokens
    if not len(a):
        return [np.empty(0, np.int64)] * 2
    covering = [pd.merge_asof(a, b, on="start", by="text"), pd.merge_asof(b, a, on="start", by="text")]
    overlaps = {name: np.concatenate([c[name].to_numpy() for c in covering]) for name in "ab"}
    together = ends[0][overlaps["a"]] == ends[1][overlaps["b"]]
    groups = []
    for name, own in zip("ab", tokens):
        closes = np.zeros(len(own), np.int64)
        closes[overlaps[name][together]] = 1
        groups.append(np.cumsum(closes) - closes)
    return groups


def _add_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, times
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(times[order], first)


def link_pairs(
    sides: list[tuple[np.ndarray, np.ndarray]], groups: list[np.ndarray], sizes: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked ids of each text, as (text * sizes[0] + a) * sizes[1] + b, and how often each is linked."""
    distinct = [_add_up(g * n + ids, np.ones(len(ids), np.int64)) for g, (_, ids), n in zip(groups, sides, sizes)]
    (keys_a, times_a), (keys_b, times_b) = distinct
    group_a, group_b = keys_a // sizes[0], keys_b // sizes[1]
    partners = np.bincount(group_b)
    first_b = np.cumsum(partners) - partners
    text = np.zeros(len(partners), np.int64)
    text[groups[0]] = sides[0][0]
    reach = np.cumsum(partners[group_a]) if len(group_a) else np.empty(0, np.int64)
    found, low = (np.empty(0, np.int64), np.empty(0, np.int64)), 0
    while low < len(group_a):
        done = reach[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(reach, done + LINKS_AT_ONCE, "right")))
        own = group_a[low:high]
        left = np.repeat(np.arange(low, high), partners[own])
        right = _ranges(first_b[own], partners[own])
        keys = (text[group_a[left]] * sizes[0] + keys_a[left] % sizes[0]) * sizes[1] + keys_b[right] % sizes[1]
        part = _add_up(keys, times_a[left] * times_b[right])
        found = _add_up(*(np.concatenate(both) for both in zip(found, part))) if len(found[0]) else part
        low = high
    return found


class Writer:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3`` has two groups, each with the ids of both sides."""

    def __init__(self, sizes: tuple[int, int]):
        self.parts = [f"{i}{end}" for size, ends in zip(sizes, (",|", ",;")) for i in range(size) for end in ends]
        self.first_b = 2 * sizes[0]

    def write(self, sides: list[tuple[np.ndarray, np.ndarray]], groups: list[np.ndarray], n_texts: int) -> list[str]:
        (text_a, a), (text_b, b) = sides
        if not len(a):
            return [""] * n_texts
        counts = [np.bincount(g) for g in groups]
        before_b, through_a = np.cumsum(counts[1]) - counts[1], np.cumsum(counts[0])
        codes = np.empty(len(a) + len(b), np.int64)
        last = [np.append(g[1:] != g[:-1], True) for g in groups]
        codes[np.arange(len(a)) + before_b[groups[0]]] = 2 * a + last[0]
        codes[np.arange(len(b)) + through_a[groups[1]]] = self.first_b + 2 * b + last[1]
        ends = np.cumsum(np.bincount(text_a, minlength=n_texts) + np.bincount(text_b, minlength=n_texts))
        part = self.parts.__getitem__
        return ["".join(map(part, codes[i:j].tolist()))[:-1] for i, j in zip([0, *ends], ends)]


def _slices(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    low = chars = 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > BATCH_CHARS:
            yield low, i
            low, chars = i, 0
        chars += len(text or "")
    if low < len(texts):
        yield low, len(texts)


def align(docs: DataFrame, byte_level: str, pieces: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every document.

    ``byte_level`` is the content of a tokenizer file with byte-level BPE, ``pieces``
    that of a SentencePiece BPE model that puts a space before the text.  Special tokens
    are neither added nor looked for.  Returns one row per document, in any order:

    * doc_id; n_a, n_b: its tokens on either side;
    * n_groups, n_links: groups, and pairs of tokens that share one;
    * groups: the groups' ids as ``a1,a2|b1;a3|b2,b3``;
    * pairs: each pair of ids (a, b) that is linked, and how many times.

    Documents whose text is null, empty or not given back exactly by both tokenizers
    have no tokens and no groups.  Other columns are ignored.
    """
    links = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(byte_level, pieces)
        sizes = tuple(len(side) for side in encoder.token_bytes)
        writer = Writer(sizes)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for low, high in _slices(texts):
                n = high - low
                sides = encoder.encode(texts[low:high])
                groups = find_groups(sides, encoder.lengths)
                keys, times = link_pairs(sides, groups, sizes)
                pair_ends = np.searchsorted(keys, np.arange(n + 1) * sizes[0] * sizes[1]).astype(np.int32)
                ids = keys % (sizes[0] * sizes[1])
                pairs = pa.StructArray.from_arrays(
                    [pa.array((ids // sizes[1]).astype(np.int32)), pa.array((ids % sizes[1]).astype(np.int32)), pa.array(times)],
                    fields=list(links),
                )
                closing = np.append(groups[0][1:] != groups[0][:-1], True) if len(groups[0]) else np.empty(0, bool)
                per_text = [np.bincount(t, minlength=n) for t in (sides[0][0], sides[1][0], sides[0][0][closing])]
                owner = keys // (sizes[0] * sizes[1])
                n_links = np.zeros(n, np.int64)
                np.add.at(n_links, owner, times)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[low:high], *[pa.array(c.astype(np.int64)) for c in (*per_text, n_links)],
                     pa.array(writer.write(sides, groups, n), pa.string()), pa.ListArray.from_arrays(pa.array(pair_ends), pairs)],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
                )

    counts = [T.StructField(name, T.LongType()) for name in ("n_a", "n_b", "n_groups", "n_links")]
    pair = T.StructType().add("a", "integer").add("b", "integer").add("times", "long")
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[doc_id].dataType), *counts, T.StructField("groups", T.StringType()),
         T.StructField("pairs", T.ArrayType(pair))]
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids, and whether that is the most for its id ``a``."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = F.expr("max(documents) OVER (PARTITION BY a)")  # as many rows as the other side has tokens, at most
    return counts.select("a", "b", "documents", (F.col("documents") == most).alias("best"))


def link_support(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum up what the corpus says about each document's links.

    ``aligned`` has a column ``row`` that tells its rows apart.  Returns row, n_best
    (links with the pair most frequent for their id ``a``) and count_sum (documents of
    the pair, over all links), for rows that have links.

    Most links are of few pairs.  Pairs that make up at least one in FREQUENT_PAIRS of
    all entries, so no more than that many, are looked up in every task; only links of
    rarer pairs are shuffled.
    """
    entries = aligned.select("row", F.inline("pairs"))
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * FREQUENT_PAIRS >= F.lit(total)
    known = F.broadcast(counts.filter(frequent))
    rest = entries.join(F.broadcast(counts.filter(frequent).select("a", "b")), ["a", "b"], "left_anti")
    sums = [
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    ]
    parts = [part.groupBy("row").agg(*sums) for part in (entries.join(known, ["a", "b"]), rest.join(counts.filter(~frequent), ["a", "b"]))]
    return parts[0].unionByName(parts[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def tokenizer_overlap(spark: SparkSession, folder: str, tokenizers_folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers correspond in every document.

    ``tokenizers_folder`` holds byte_bpe_50k.json and piece_bpe_32k.model; it defaults
    to the folder that the environment variable TOKENIZER_DIR names.
    """
    home = tokenizers_folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(home, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    with open(os.path.join(home, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    path = run_dir(spark, "token_alignment")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align(read_table(spark, folder, "documents"), byte_level, pieces)
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs"
    ).write.parquet(f"{path}/documents")
    stored = spark.read.parquet(f"{path}/documents")
    pair_counts(stored).write.parquet(f"{path}/pairs")
    support = link_support(stored, spark.read.parquet(f"{path}/pairs"))
    return stored.join(support, "row", "left").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )
