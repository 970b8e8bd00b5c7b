"""The corpus queries over whole tables, against plain computations of the same results."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from reelflow.llm import alignment, decontamination, exact_dedup, line_runs, mixing, paragraphs, repeats, sharding
from reelflow.llm import simhash, token_counts, toxicity, url_filter, whitening
from reelflow.llm.texts import read_table

BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _texts(spark, folder):
    return {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}


def _by_id(df, documents):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found) and found.keys() == documents.keys()
    return found


def test_benchmark_overlap(spark, sf001):
    windows = {}
    for item in read_table(spark, sf001, "benchmark").collect():
        words = tuple(BENCHMARK_WORD.findall(_lower(item.text or "")))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(words[i : i + 13], set()).add(str(item.item_id))
    lengths, documents = {len(w) for w in windows}, _texts(spark, sf001)
    got = _by_id(decontamination.benchmark_overlap(spark, sf001), documents)
    for i, text in documents.items():
        words, hit, items = tuple(BENCHMARK_WORD.findall(_lower(text))), set(), set()
        for n in lengths:
            for a in range(len(words) - n + 1):
                if found := windows.get(words[a : a + n]):
                    hit.update(range(a, a + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want = len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == want
    assert any(r.contaminated for r in got.values())


def test_shard_layout(spark, sf001):
    documents, places, shards = _texts(spark, sf001), {}, {}
    loads = Counter()
    for i, r in _by_id(sharding.shard_layout(spark, sf001), documents).items():
        text = documents[i].encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 8, zlib.crc32(text), "bytes")
        places.setdefault(r.shard, []).append(r.slot)
        shards.setdefault(text, set()).add(r.shard)
        loads[r.shard] += r.size
    assert places.keys() == set(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert all(len(s) == 1 for s in shards.values())  # copies share a shard
    assert max(loads.values()) - min(loads.values()) <= max(len(t) + 8 for t in shards)


def test_near_copies(spark, sf0001):
    documents, prints = _texts(spark, sf0001), {}
    for i, text in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[a : a + 4]) for a in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    smallest, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for i in prints:
            reach = min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
            changed |= reach < smallest[i]
            smallest[i] = reach
    got = _by_id(simhash.near_copies(spark, sf0001), documents)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}


def test_repeated_strings(spark, sf0001):
    documents = {i: t.encode() for i, t in _texts(spark, sf0001).items()}
    seen = Counter(hash(t[a : a + 400]) for t in documents.values() for a in range(len(t) - 399))
    got = _by_id(repeats.repeated_strings(spark, sf0001), documents)
    for i, text in documents.items():
        gone = bytearray(len(text))
        for a in range(len(text) - 399):
            if seen[hash(text[a : a + 400])] > 1:
                gone[a : a + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        want = len(text), sum(gone), len([run for run in bytes(gone).split(b"\0") if run]), hashlib.sha256(kept).hexdigest()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == want


def test_document_lengths(spark, sf0001):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = _texts(spark, sf0001)
    for i, r in _by_id(token_counts.document_lengths(spark, sf0001), documents).items():
        n = len(library.encode(documents[i]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(documents[i].encode()), n, n > 4096)


def test_tokens_of_texts_longer_than_a_chunk(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, rng = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(3)
    size = token_counts.CHUNK_CHARS
    words = " ".join("".join(rng.choices("etaoin é日", k=rng.randint(1, 9))) for _ in range(size // 2))
    made = [words, "x" * (size - 1) + " the end", "the " * (size // 2), "\n" * (size + 1) + "a", "a" * (size + 3)]
    with open(path, "rb") as file:
        got = token_counts.count_tokens(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string"), file.read())
    assert {r.doc_id: r.n_tokens for r in got.collect()} == {i: len(library.encode(t)) for i, t in enumerate(made)}


def test_toxicity_scores(spark, sf001):
    documents = _texts(spark, sf001)
    for i, r in _by_id(toxicity.toxicity_scores(spark, sf001), documents).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [
    repeats.repeated_strings, decontamination.benchmark_overlap, token_counts.document_lengths, url_filter.url_verdicts,
    paragraphs.repeated_paragraphs, toxicity.toxicity_scores, exact_dedup.exact_copies, mixing.training_mix,
    sharding.shard_layout, simhash.near_copies, alignment.tokenizer_overlap, line_runs.documents_without_shared_lines,
    whitening.whitened_embeddings, corpus_pipeline.run,
])
def test_empty_tables_give_no_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0
