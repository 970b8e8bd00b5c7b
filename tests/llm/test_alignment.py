"""Token alignment against one document at a time, with the tokenizers' own output."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelflow.llm import alignment

HOME = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides():
    byte_level = Tokenizer.from_file(f"{HOME}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=f"{HOME}/piece_bpe_32k.model")


def _groups(sides, text):
    """Groups of ids, cut wherever tokens of both sides end."""
    byte_level, pieces = sides
    alphabet = alignment.byte_alphabet()
    a = byte_level.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text) if text else []
    tokens = (
        [(i, bytes(alphabet[c] for c in t)) for i, t in zip(a.ids, a.tokens)],
        [(i, bytes([int(p[1:-1], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in b for p in [pieces.id_to_piece(i)]],
    )
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in tokens):
        return []
    ends = []
    for side in tokens:
        at, own = 0, []
        for _, t in side:
            at += len(t)
            own.append(at)
        ends.append(own)
    groups, done = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        upto = [own.index(end) + 1 for own in ends]
        groups.append(tuple([i for i, _ in side[d:u]] for side, d, u in zip(tokens, done, upto)))
        done = upto
    return groups


def _expected(sides, texts):
    groups = {k: _groups(sides, t or "") for k, t in texts.items()}
    links = {k: [(a, b) for g in own for a in g[0] for b in g[1]] for k, own in groups.items()}
    counts, best = Counter(pair for own in links.values() for pair in set(own)), defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for k, own in groups.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        yield (
            k, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[k]),
            sum(counts[pair] == best[pair[0]] for pair in links[k]), sum(counts[pair] for pair in links[k]),
            hashlib.sha256(written.encode()).hexdigest() if own else "",
        )


def test_whole_query(spark, sides, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)  # so that rare pairs take their own way
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab é\n世😀\t<'1", k=rng.randint(1, 80))) for _ in range(120)]
    texts += [None, "", " ", "  two  spaces ", "a\n b \n\n c", "<s> </s> <|endoftext|>", "it's ▁ not", "\x1c a", "word " * 3000, "ab" * 4000, "same", "same"]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)]
    # The last columns have names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs int, row int").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, alignment.tokenizer_overlap(spark, str(tmp_path)).collect()))
    assert got == sorted(_expected(sides, dict(enumerate(texts))))


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.tokenizer_overlap(spark, str(tmp_path)).count() == 0
