"""Toxic documents, by weak supervision.

Many simple voters look at a document: each knows one word beginning and votes if the
text has it, or has it often.  No voter is reliable.  A generative label model
estimates from their votes alone how often each one speaks up on toxic and on clean
documents and which of them repeat one another, and so gives every training document
a probability.  A linear classifier learns these probabilities; it scores the corpus.

Only the choice of voters uses given labels: word beginnings that are markedly more
frequent in toxic documents.  That, and the training, look at a bounded sample of the
labelled documents; only counts and votes reach the driver.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelflow.llm.texts import read_table
from reelflow.storage import ensure_checkpoint_dir

#: Labelled documents that voters and classifier are learnt from, at most.
TRAINING_ROWS = 6_000
MAX_VOTERS = 300
BEGINNINGS = (4, 5, 6, 7, 8, 10)
#: How many standard errors more frequent in toxic documents a voter's word must be.
SIGNIFICANT = 5.0
MIN_DOCUMENTS = 5
#: A voter's word is frequent at one occurrence in this many words.
FREQUENT_WORDS = 200
THRESHOLD = 0.7


class Model(NamedTuple):
    """The words that voters know, and the classifier's weights for their votes."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from, only tested on."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def _beginnings(text: str) -> set[str]:
    words = set(re.findall(r"[^\W\d_]{4,}", text.lower()))
    return {w[:n] for w in words for n in BEGINNINGS if len(w) >= n or n == min(BEGINNINGS)}


def choose_terms(sample: DataFrame) -> list[str]:
    """Word beginnings that speak for toxic documents in a sample of (text, toxic)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(_beginnings(text))
            terms = list(counts[0] | counts[1])
            if terms:  # without rows, pandas would take the terms for numbers
                yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})

    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return []
    share = (F.col("toxic") + F.col("clean")) / (n[0] + n[1])
    error = F.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]))
    found = (
        sample.mapInPandas(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.col("toxic") >= MIN_DOCUMENTS)
        .withColumn("strength", (F.col("toxic") / n[1] - F.col("clean") / n[0]) / error)
        .filter(F.col("strength") >= SIGNIFICANT)
        .orderBy(F.desc("strength"), "term").limit(MAX_VOTERS)
    )
    return [r.term for r in found.collect()]


class Voters:
    """Finds all voters' words in one reading of a text."""

    def __init__(self, terms: list[str]):
        self.n = len(terms)
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(term, (i, len(term)))
        self.automaton.make_automaton()

    def votes(self, texts: list[str | None]) -> np.ndarray:
        """For each text: which voters' words it has, which it has often, and how dense
        in them it is altogether."""
        votes = np.zeros((len(texts), 2 * self.n + 3), np.float32)
        for row, text in zip(votes, texts):
            if not text or not self.n:
                continue
            text = text.lower()
            counts, places = np.zeros(self.n), set()
            for last, (i, length) in self.automaton.iter(text):
                start = last + 1 - length
                if not start or not text[start - 1].isalpha():
                    counts[i] += 1
                    places.add(start)
            n_words = text.count(" ") + 1
            row[: self.n] = counts > 0
            row[self.n : 2 * self.n] = counts * FREQUENT_WORDS >= np.maximum(n_words, FREQUENT_WORDS)
            row[2 * self.n :] = [len(places) * k >= max(n_words, k) for k in (400, 100, 25)]
        return votes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_probabilities(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each row is toxic, from the votes alone.

    Expectation maximisation over how often each voter speaks up in either class.
    Voters that agree more than the classes explain share one voice between them.
    """
    toxic = np.where(votes.mean(axis=1) > votes.mean(), 0.9, 0.1)
    for _ in range(rounds):
        rates = []
        for belongs in (toxic, 1 - toxic):
            rates.append((belongs @ votes + 0.5) / (belongs.sum() + 1))
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = rest.std(axis=0) + 1e-6
        correlation = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        voice = 1 / np.maximum(1, (correlation**2).sum(axis=0))
        spoke = voice * np.log(rates[0] / rates[1])
        silent = voice * np.log((1 - rates[0]) / (1 - rates[1]))
        prior = np.log(toxic.mean() / (1 - toxic.mean()))
        toxic = np.clip(_sigmoid(prior + votes @ spoke + (1 - votes) @ silent), 1e-6, 1 - 1e-6)
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.diag([penalty] * votes.shape[1] + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (target - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic) that are not held out.

    Rows without a label are ignored.  Without examples of both kinds there are no
    voters, and nothing is toxic.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    ensure_checkpoint_dir(docs.sparkSession)
    sample = sample.select("text", "toxic").checkpoint()
    terms = choose_terms(sample)
    if not terms:
        return Model([], np.zeros(3), -30.0)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(terms)
        for batch in batches:
            yield pd.DataFrame({"votes": [v.astype(np.uint8).tobytes() for v in voters.votes(list(batch["text"]))]})

    rows = sample.mapInPandas(vote, "votes binary").collect()
    votes = np.array([np.frombuffer(r.votes, np.uint8) for r in rows], dtype=np.float64)
    return Model(terms, *fit_linear(votes, label_probabilities(votes)))


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text, 0 to 1; an empty or null text has the score of one without votes."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(model.terms)
        for texts in batches:
            yield pd.Series(_sigmoid(voters.votes(list(texts)) @ model.weights + model.bias), dtype="float64")

    return score(text)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
