"""The search for related plots against a comparison of all pairs."""

import math
import random
import re
from collections import Counter

from reelflow.operators import related
from reelflow.plans.messages import related_films, upsert_latest_film_state


def _similarities(plots):
    counts = {k: Counter(re.findall(r"[^\W_]+", p.lower())) for k, p in plots.items() if p}
    found = Counter(w for c in counts.values() for w in c)
    vectors = {}
    for k, c in counts.items():
        v = {w: n * math.log((len(plots) + 1) / (found[w] + 1)) for w, n in c.items()}
        length = math.sqrt(sum(x * x for x in v.values()))
        vectors[k] = {w: x / length for w, x in v.items() if length}
    return lambda a, b: sum(x * vectors.get(b, {}).get(w, 0) for w, x in vectors.get(a, {}).items())


def _check(rows, plots, top):
    similarity, own = _similarities(plots), {}
    for *pair, value in rows:
        a, b = pair
        assert a != b and abs(similarity(a, b) - value) < 1e-9
        own.setdefault(a, {})[b] = value
    assert sum(map(len, own.values())) == len(rows)
    for a in plots:
        best = sorted((s for b in plots if b != a and (s := similarity(a, b)) > 1e-12), reverse=True)[:top]
        got = sorted(own.get(a, {}).values(), reverse=True)
        assert len(got) == len(best) and all(abs(x - y) < 1e-9 for x, y in zip(got, best)), a


def test_films(spark, sf001):
    plots = {(r.title_key, r.year): r.plot for r in upsert_latest_film_state(spark, sf001).collect()}
    _check([((r[0], r[1]), (r[2], r[3]), r[4]) for r in related_films(spark, sf001).collect()], plots, 10)


def test_copies_odd_texts_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(related, "BLOCK", 5)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randint(1, 12))) for _ in range(60)]
    texts += [texts[0]] * 20 + [None, "", "!?", "alone"]
    rows = [(i, t) for i, t in enumerate(texts)]
    got = related.most_similar(spark.createDataFrame(rows, "id int, text string"), ["id"], "text", top=4)
    _check([tuple(r) for r in got.collect()], dict(rows), 4)
    assert related.most_similar(spark.createDataFrame([], "id int, text string"), ["id"], "text").count() == 0


def test_each_comparison_is_bounded(spark, monkeypatch):
    """Texts that all share their words are still compared in small parts, each in a task of its own."""
    monkeypatch.setattr(related, "BLOCK", 10)
    monkeypatch.setattr(related, "WORDS", 2)
    met, meetings = [], related._meetings
    monkeypatch.setattr(related, "_meetings", lambda *a: met.append(meetings(*a)) or met[-1])
    rng = random.Random(5)
    rows = [(i, f"w{i} w{i % 7} " + " ".join(rng.choices("abcdef", k=6))) for i in range(60)]
    got = related.most_similar(spark.createDataFrame(rows, "id int, text string"), ["id"], "text", top=3)
    _check([tuple(r) for r in got.collect()], dict(rows), 3)
    own, across = met
    assert (own.rdd.getNumPartitions(), across.rdd.getNumPartitions()) == (7, 7 * 6)
    sizes = [r["count"] for r in across.groupBy("from", "to").count().collect()]
    assert len(sizes) == 7 * 6 and max(sizes) < 60
