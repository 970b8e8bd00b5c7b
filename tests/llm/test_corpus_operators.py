"""Every corpus operator against a plain computation over small made-up documents."""

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelflow.llm import decontamination, exact_dedup, mixing, paragraphs, repeats, sharding, simhash, texts
from reelflow.llm import token_counts, toxicity, url_filter
from reelflow.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, key long, n long, slot int"


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random prose, copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    base = [_words(rng, rng.randint(30, 400)) for _ in range(40)]
    near = [re.sub(r"^\S+", "changed", base[0]) for _ in range(2)] + [base[1] + " end"]
    shared = _words(rng, 90)
    mixed = [f"{_words(rng, 20)}\n{shared}\n{_words(rng, 30)}" for _ in range(3)]
    odd = [None, "", " ", "\n\n", "A", "a", "word " * 3000, "😀 é", base[2].upper(), base[2], base[2]]
    made = [(i, t, "en" if i % 3 else "de", f"s{i % 2}") for i, t in enumerate(base + near + mixed + odd)]
    return made + [(None, "no id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The last three columns have names that the operators use themselves.
    return spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_copies(spark, docs, empty, rows, tmp_path):
    got = _by_id(exact_dedup.find_copies(docs, str(tmp_path / "index")))
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t, *_ in rows}
    for i, text in lower.items():
        same = [j for j, other in lower.items() if other == text]
        keep = max((j for j in same if j is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(got[i]) == (i, keep, len(same), i == keep, digest)
    assert exact_dedup.find_copies(empty, str(tmp_path / "none")).count() == 0


def test_exact_copies_matches_sql(spark, sf0001):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    want = sorted(duckdb.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_copies(spark, sf0001).collect())) == want


def test_overfull_buckets_split(spark):
    entries = spark.range(4000).selectExpr("xxhash64(id) AS key")
    slots = exact_dedup.directory(entries, bucket_entries=500).collect()
    assert all(r.slot >> (exact_dedup.DIRECTORY_BITS - r.depth) == r.bucket for r in slots)
    assert {r.depth for r in slots} <= {3, 4} and len({(r.depth, r.bucket) for r in slots}) > 7


def _check_kept(got, data):
    n = repeats.LENGTH
    seen = Counter(t[a : a + n] for t in data.values() for a in range(len(t) - n + 1))
    for i, text in data.items():
        gone = bytearray(len(text))
        for a in range(len(text) - n + 1):
            if seen[text[a : a + n]] > 1:
                gone[a : a + n] = b"\1" * n
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (sum(gone), runs, kept), i


def test_repeated_strings(docs, empty, rows):
    _check_kept(_by_id(repeats.remove_repeats(docs)), {i: (t or "").encode() for i, t, *_ in rows})
    assert repeats.remove_repeats(empty).count() == 0


def test_common_passages_make_small_groups(spark, monkeypatch):
    rng, sizes, divide = random.Random(4), [], repeats.divide_pieces

    def divided(classes):
        groups, known = divide(classes)
        sizes.extend(r["count"] for r in groups.groupBy("group").count().collect())
        return groups, known

    monkeypatch.setattr(repeats, "MOST_PIECES", 8)
    monkeypatch.setattr(repeats, "divide_pieces", divided)
    footers = [_words(rng, 200).encode().decode("ascii", "ignore")[:n] for n in (200, 399, 600)]
    made = [(i, _words(rng, 90) + footers[i % 3] + _words(rng, 90 * (i % 2))) for i in range(60)]
    got = _by_id(repeats.remove_repeats(spark.createDataFrame(made, "doc_id long, text string")))
    _check_kept(got, {i: t.encode() for i, t in made})
    assert 1 < max(sizes) <= 8


def test_repeated_rows_cost_in_proportion(spark, monkeypatch):
    sizes, store, largest = [], repeats._stored, {}

    def stored(rows):
        table = store(rows)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(repeats, "_stored", stored)
    text = _words(random.Random(9), 300)
    for copies in (5, 20):
        sizes.clear()
        got = repeats.remove_repeats(spark.createDataFrame([(1, text)] * copies, "doc_id long, text string")).collect()
        assert [(r.n_removed, r.n_spans) for r in got] == [(len(text.encode()), 1)] * copies
        largest[copies] = max(sizes)
    assert largest[20] == 4 * largest[5]


def test_near_copies(docs, empty, rows):
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t, *_ in rows}
    for i, text, *_ in rows[:5]:
        words = text.split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[a : a + 4]).encode(), 42) for a in range(len(words) - 3)]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert prints[i] % (1 << 64) == bits
    group = {i: {i} for i in prints}
    for i in prints:
        for j in prints:
            if ((prints[i] ^ prints[j]) % (1 << 64)).bit_count() <= 4 and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    got = _by_id(simhash.group_near_copies(docs))
    assert {i: r.component_id for i, r in got.items()} == {
        i: min((j for j in g if j is not None), default=None) for i, g in group.items()
    }
    assert simhash.group_near_copies(empty).count() == 0


def test_near_copies_are_dropped_by_row(spark):
    rng = random.Random(6)
    a, b, c = (_words(rng, 80) for _ in range(3))
    made = [(1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, a), (3, a)]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(made, "doc_id long, text string"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (None, c)])


def test_cells_connect_all_close_fingerprints():
    rng = np.random.default_rng(3)
    centre = rng.integers(0, 2**63, 30, dtype=np.uint64)
    prints = np.unique(np.concatenate([centre] + [centre ^ np.uint64(1 << a | 1 << b) for a, b in rng.integers(0, 63, (40, 2))]))
    a, b = simhash.link_cells(np.zeros(len(prints), int), prints)

    def groups(pairs):
        label = list(range(len(prints)))
        for i, j in pairs:
            label = [label[i] if x == label[j] else x for x in label]
        return {frozenset(np.flatnonzero(np.array(label) == x)) for x in label}

    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert groups(zip(a, b)) == groups(close)
    assert len(a) < 4 * len(prints)


def test_repeated_paragraphs(docs, empty, tmp_path):
    found = paragraphs.find_repeats(docs, str(tmp_path / "signatures")).collect()
    groups = Counter()
    members = {}
    for r in found:
        groups[r.group_id] += not r.removed
        members.setdefault(r.group_id, set()).add(r.doc_id)
    assert set(groups.values()) == {1}
    assert {43, 44, 45} in members.values()  # the shared passage
    assert {0, 40, 41} in members.values()  # copies with one word changed
    assert paragraphs.find_repeats(empty, str(tmp_path / "none")).count() == 0


def test_passages_recur_wherever_they_stand(spark, tmp_path):
    rng, made, sizes = random.Random(8), [], {2: 39, 4: 60, 6: 200}
    for i, n in sizes.items():
        shared = _words(rng, n).split()
        inside = " ".join(_words(rng, 150).split() + shared + _words(rng, 150).split())
        wrapped = "\n".join(" ".join(shared[a : a + 9]) for a in range(0, n, 9))
        made += [(i - 1, inside), (i, f"{_words(rng, 15)}\n{wrapped}\n{_words(rng, 15)}")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    gone = {}
    for r in paragraphs.find_repeats(docs, str(tmp_path / "signatures")).filter("removed").collect():
        gone.setdefault(r.doc_id, set()).update(range(r.word, r.next_word))
    assert gone.keys() == sizes.keys()
    for i, n in sizes.items():
        assert gone[i] == set(range(min(gone[i]), max(gone[i]) + 1)) and gone[i] <= set(range(15, 15 + n))
        assert len(gone[i]) >= max(24, n - 30)


def test_large_buckets_link_all_similar_members(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "PART_MEMBERS", 10)
    monkeypatch.setattr(paragraphs, "SHARED_MEMBERS", 1)
    # Pairs of similar members, each unlike all others, and one family of twenty.
    made = [(i, [7], [*range(1000 * (i // 2), 1000 * (i // 2) + 30), -i - 1]) for i in range(40)]
    made += [(i, [7], [*range(90_000, 90_030), -i - 1]) for i in range(40, 60)]
    links = paragraphs.similar_paragraphs(spark.createDataFrame(made, "id long, bands array<long>, shingles array<int>"))
    family = {r.node: r.component for r in connected_components(links).collect()}
    assert family == {i: min(i - i % 2, 40) for i in range(60)}


def test_benchmark_passages(spark, docs, rows):
    text = rows[3][1].split()
    items = [("a", " ".join(text[5:30])), ("b", "A"), ("c", None), ("d", " ".join(text[40:52]).upper()), (None, "nowhere at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r.found for r in decontamination.find_passages(docs, benchmark).collect()}
    assert found[3]["items"] == ["a"]  # upper case É differs from é, so item d is not there
    assert [(p.word, p.next_word) for p in found[3].passages] == [(5, 30)]
    passage = found[3].passages[0]
    assert rows[3][1][passage.start : passage.stop] == " ".join(text[5:30])
    single = next(i for i, t, *_ in rows if t == "a")
    assert found[single]["items"] == ["b"] and found[single].n_words == 1


def test_token_counts(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        model = file.read()
    got = _by_id(token_counts.count_tokens(docs, model))
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(library.encode(t or "")) for i, t, *_ in rows}
    transducer, rng = token_counts.Transducer(model), random.Random(1)
    parts = ["a", " ", "  ", "▁", "the", "ing", "\n", "日", "aaaa", "1", "é", "\x00", "==", "T"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        size = rng.randint(1, 6)
        sums = [transducer.summarise(text[a : a + size]) for a in range(0, len(text), size)]
        assert sum(s[0] for s in sums) + transducer.compose([s[1:] for s in sums]) == len(library.encode(text)), text


def test_toxicity_learns_unseen_documents(spark):
    # Made-up documents; "vile" and "nasty" words stand for toxic ones.
    rng = random.Random(2)
    made, labels = [], []
    for i in range(1200):
        toxic = i % 5 == 0
        words = _words(rng, 60).split()
        for k in range(4 if toxic else 0):
            words[k * 9] = rng.choice(["vileness", "nastily", "wretched"])
        made.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(made + [(5000, None), (5001, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scored = docs.select("doc_id", toxicity.held_out(docs.doc_id).alias("h"), toxicity.toxicity(docs.text, model).alias("s")).collect()
    assert all((r.s >= 0.7) == (r.doc_id % 5 == 0 and r.doc_id < 1200) for r in scored if r.h or r.doc_id >= 5000)


def test_url_parts_and_rules(spark):
    urls = [
        ("http://A.example.org/es/x?y#z", "a.example.org", "/es/x", "example.org/es/"),
        ("https://x.org", "x.org", "", None),
        ("https://xorg/", "xorg", "/", None),
        ("https://x.org/en/1", "x.org", "/en/1", "org/"),
        ("https://example.org/en/12", "example.org", "/en/12", "example.org/en/1"),
        ("no address", "", "", None),
        (None, "", "", None),
        ("ftp://h.com?q=/fr/", "h.com", "", None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [u[1:] for u in urls]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("note", "en", "a", 10), ("note", "en", "b", 1000), ("note", "de", "a", 1000), ("article", "en", "a", 1000)],
        "domain string, lang string, source string, tokens long",
    )
    weights = {"domain": {"note": 1, "article": 1}, "lang": {"en": 1, "de": 1}, "source": {"a": 1, "b": 1}}
    plan = mixing.plan_budgets(leaves, 800, weights, max_epochs=1).collect()
    got = {tuple(r.leaf.split("\x01")[1:]): round(r.budget) for r in plan}
    assert got == {("note", "en", "a"): 10, ("note", "en", "b"): 190, ("note", "de", "a"): 200, ("article", "en", "a"): 400}


def test_mix_meets_its_budget(docs, empty):
    levels = mixing.with_levels(docs)
    plan = mixing.plan_mix(levels, share=0.5, max_epochs=2)
    taken = mixing.take_mix(levels.filter("tokens > 0"), plan).collect()
    total = sum(r.tokens for r in levels.collect())
    longest = max(r.tokens for r in taken)
    assert total / 2 - 1 <= sum(r.tokens for r in taken) <= total / 2 + longest * plan.count()
    assert len({(r.doc_id, r.epoch) for r in taken}) == len(taken)
    assert mixing.plan_mix(mixing.with_levels(empty)).count() == 0


def test_shards_are_level_and_rebalance_moves_little(spark, docs, tmp_path):
    sized = spark.range(20_000).selectExpr("id AS doc_id", "100 + id % 50 AS size", "int(if(id % 3 = 0, 7, id % 4096)) AS slot")
    first = sharding.plan_slots(sized, 10)
    old = {(r.slot, i): s for r in first.collect() for i, s in enumerate(r.shards)}
    loads = Counter()
    for r in sized.join(first, "slot").selectExpr("shards[int(pmod(xxhash64(doc_id), size(shards)))] AS shard", "size").collect():
        loads[r.shard] += r.size
    assert max(loads.values()) < 1.05 * min(loads.values())  # though one slot has a third of the rows
    new = {(r.slot, i): s for r in sharding.plan_slots(sized, 11, first).collect() for i, s in enumerate(r.shards)}
    assert sum(new[p] != s for p, s in old.items()) < 0.2 * len(old)
    placed = sharding.shard_documents(docs, 4, str(tmp_path / "map"))
    assert placed.columns == docs.columns + ["shard"] and placed.count() == docs.count()


def test_copies_share_a_shard(spark, tmp_path):
    made = [(i, f"text {i % 40} " * (1 + i % 40)) for i in range(300)]
    placed = sharding.shard_documents(spark.createDataFrame(made, "doc_id long, text string"), 12, str(tmp_path / "map"))
    assert placed.groupBy("text").agg({"shard": "min"}).count() == placed.select("text", "shard").distinct().count() == 40


def test_few_addresses_repeated_often(spark):
    # Made-up addresses: two with a rule, far more often than the trees take examples, and one without.
    urls = ["https://a.org/x", "https://b.com/de/y", "https://c.net/z"]
    pages = spark.range(60_000).select(F.col("id").alias("page_id"), F.element_at(F.array(*map(F.lit, urls)), (F.col("id") % 3 + 1).cast("int")).alias("url"))
    verdicts = {(r.host, r.verdict) for r in url_filter.judge_urls(pages).select("host", "verdict").distinct().collect()}
    assert {("a.org", "allow"), ("b.com", "block")} <= verdicts and len(verdicts) == 3


def test_toxic_terms_in_batches_without_toxic_documents(spark):
    made = [(f"plain words {i}", 0) for i in range(40)] + [(f"nasty vileness {i}", 1) for i in range(40)] + [("", 0)]
    sample = spark.createDataFrame(made, "text string, toxic int").repartition(60)
    assert "vile" in toxicity.choose_terms(sample)


def test_pipeline_keeps_every_column(spark, sf0001):
    extra = {name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in ("found", "tokens", "domain", "epoch", "_row", "row", "document")}
    docs = texts.read_table(spark, sf0001, "documents").withColumns(extra)
    given = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns + ["shard"] * (name == "sharding")
        rows = kept.select(docs.columns).collect()
        assert rows and all(r == given[r.doc_id] for r in rows)
        assert stage(spark, docs.limit(0), sf0001).count() == 0
        docs = kept


def test_hot_groups_join_like_others(spark):
    rows = spark.createDataFrame([(0,)] * 3000 + [(i,) for i in range(1, 1500)], "k long")
    groups = rows.groupBy("k").count()
    assert texts.join_groups(rows, groups, ["k"], "count", rows.count()).count() == rows.count()
