"""How many tokens a text has for a given byte-pair tokenizer, without tokenizing it.

The tokenizer's merge rules are compiled into a deterministic transducer: reading a
character moves it to another state and changes the number of tokens so far.  Its
states are made when a text first reaches them.  Which token ends at a character
depends only on the tokens that ended a few characters before, because a token
sequence is the tokenizer's own if each pair of neighbours in it is; so there are
finitely many states, however long the text.

No token goes on from a word into the white space behind it, so every word starts
in the same state.  A long text is cut into chunks; each one is summed up as the
tokens of its whole words and the two ends that wait for their neighbours, and the
summaries are composed in order.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.llm.texts import read_table

SPACE = "▁"
CHUNK_CHARS = 65_536
TOKEN_LIMIT = 4096
#: States and words that a worker remembers before it starts anew.
REMEMBERED = 1_000_000


class Transducer:
    """Counts the tokens of SentencePiece BPE models with byte fallback and no normalisation.

    A state is the text's longest end that can begin a token and, for each place from
    which an open token may come, the token that ended there and how the count at that
    place compares with the count now.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = lambda i: processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
        ids = [i for i in range(processor.get_piece_size()) if not special(i)]
        self.scores = {processor.id_to_piece(i): processor.get_score(i) for i in ids}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model has tokens that go on over white space")
        self.beginnings = {piece[:n] for piece in self.scores for n in range(len(piece))}
        self.edges: dict[str, tuple[list, list]] = {"": ([], [])}
        self.forget()

    def forget(self) -> None:
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.moves: dict[str, tuple] = {}
        start = ("", ("",), (0,))
        self.states, self.numbers = [start], {start: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.words = _Words(self)

    def _edges(self, token: str) -> tuple[list, list] | None:
        """Parts that stand first and last in a token while it is merged, each with the
        score of the merge that takes it up; None if the rules never make this token."""
        if token not in self.edges:
            parts, first, last = list(token), [], []
            while len(parts) > 1:
                # The best score merges first, then the leftmost pair.
                pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not pairs:
                    break
                cost, i = min(pairs)
                if i == 0:
                    first.append((parts[0], -cost))
                if i == len(parts) - 2:
                    last.append((parts[-1], -cost))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            whole = [(token, float("-inf"))]
            self.edges[token] = (first + whole, last + whole) if len(parts) == 1 else None
        return self.edges[token]

    def _follows(self, before: str, token: str) -> bool:
        """Whether the rules keep two tokens apart that stand side by side."""
        if (before, token) not in self.neighbours:
            edges = self._edges(token)
            self.neighbours[before, token] = edges is not None and not any(
                a + b in self.scores and self.scores[a + b] > taken_a and self.scores[a + b] >= taken_b
                for a, taken_a in self._edges(before)[1] for b, taken_b in edges[0]
            )
        return self.neighbours[before, token]

    def _open(self, end: str) -> list[int]:
        return [i for i in range(len(end) + 1) if end[i:] in self.beginnings]

    def _move(self, end: str, char: str) -> tuple[str, list[tuple[int, str]], list[int]]:
        """Where a character leads: the new end, the tokens that may close with it (each
        with its place among the open ones), and which places stay open."""
        text, places = end + char, self._open(end)
        closing = [(k, text[i:]) for k, i in enumerate(places) if text[i:] in self.scores or i == len(end)]
        left = next(i for i in range(len(text) + 1) if text[i:] in self.beginnings)
        places.append(len(text))
        return text[left:], closing, [places.index(left + i) for i in self._open(text[left:])]

    def _compile(self, number: int, char: str) -> tuple[int, int]:
        end, tokens, counts = self.states[number]
        if end + char not in self.moves:
            self.moves[end + char] = self._move(end, char)
        text, closing, kept = self.moves[end + char]
        place, token = next((k, t) for k, t in closing if self._follows(tokens[k], t))
        change = counts[place] + (1 if token in self.scores else len(char.encode("utf-8", "surrogatepass")))
        tokens, counts = (*tokens, token), (*counts, change)
        state = (text, tuple([tokens[k] for k in kept]), tuple([counts[k] - change for k in kept]))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
        self.steps[number][char] = step = (self.numbers[state], change)
        return step

    def run(self, word: str) -> int:
        """Tokens of a word with the white space before it."""
        state = total = 0
        for char in word.replace(" ", SPACE):
            state, change = self.steps[state].get(char) or self._compile(state, char)
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a piece of text that begins and ends between words."""
        if len(self.states) > REMEMBERED:
            self.forget()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        words = text.replace(SPACE, " ").split(" ")
        if not words[0] and "" not in words[1:]:
            return sum(map(self.words.__getitem__, words[1:]))
        return sum(map(self.run, re.findall(" *[^ ]+| +$", text.replace(SPACE, " "))))

    def summarise(self, chunk: str) -> tuple[int, str, str | None]:
        """Tokens of a chunk's whole words, its first part, and its last (none if it has no break)."""
        chunk = chunk.replace(SPACE, " ")
        breaks = [m.start() for m in re.finditer("(?<=[^ ]) ", chunk)]
        if not breaks:
            return 0, chunk, None
        return self.count(chunk[breaks[0] : breaks[-1]]), chunk[: breaks[0]], chunk[breaks[-1] :]

    def compose(self, ends: list[tuple[str, str | None]]) -> int:
        """Tokens of what lies between the whole words of consecutive chunks."""
        total, open_end = 0, " "
        for first, last in ends:
            open_end += first
            if last is not None:
                total, open_end = total + self.count(open_end), last
        return total + self.count(open_end)


class _Words(dict):
    """Tokens of words seen before, each read with one space before it."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        self[word] = n = self.transducer.run(" " + word)
        return n


@lru_cache(maxsize=2)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def count_tokens(docs: DataFrame, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count each text's UTF-8 bytes and tokens: doc_id, n_bytes, n_tokens.

    ``model`` is the content of a SentencePiece model file.  Neither begin, end nor
    other special tokens are added.  A null text is an empty one and has no tokens.
    """

    @F.pandas_udf("tokens long, first string, last string")
    def summaries(chunks: pd.Series, alone: pd.Series) -> pd.DataFrame:
        t = _transducer(model)
        rows = [
            (t.count(" " + c) if c else 0, None, None) if one else t.summarise(c) for c, one in zip(chunks, alone)
        ]
        return pd.DataFrame(rows, columns=["tokens", "first", "last"])

    @F.pandas_udf("long")
    def between(ends: pd.Series) -> pd.Series:
        t = _transducer(model)
        return pd.Series([t.compose([(e["first"], e["last"]) for e in es]) if len(es) else 0 for es in ends], dtype="int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    chunks = F.when(F.length("whole") <= CHUNK_CHARS, F.array("whole")).otherwise(
        F.regexp_extract_all("whole", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))
    )
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole.alias("whole")).select(
        "doc_id", F.octet_length("whole").cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"), chunks.alias("chunks"),
    )
    summed = rows.select(
        "doc_id", "n_bytes", "row", (F.size("chunks") == 1).alias("alone"), F.posexplode("chunks").alias("i", "chunk")
    ).withColumn("summary", summaries("chunk", "alone"))
    ends = F.when(~F.col("alone"), F.struct("i", "summary.first", "summary.last"))
    return (
        summed.groupBy("row", "doc_id", "n_bytes")
        .agg(F.sum("summary.tokens").alias("inside"), F.sort_array(F.collect_list(ends)).alias("ends"))
        .select("doc_id", "n_bytes", (F.col("inside") + between("ends")).alias("n_tokens"))
    )


def document_lengths(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a context of 4096.

    ``tokenizer`` is the path of the model file; it defaults to piece_bpe_32k.model in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    counted = count_tokens(read_table(spark, folder, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
