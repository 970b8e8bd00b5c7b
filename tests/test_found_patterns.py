"""Typing errors, record rules and lasting shifts against plain searches over everything."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelflow.functions.messages import parse_messages
from reelflow.functions.records import film_key
from reelflow.operators import rules as R
from reelflow.operators.dependencies import find_dependencies
from reelflow.operators.shifts import best_periods
from reelflow.operators.typos import close_pairs
from reelflow.plans.messages import misspelled_titles, rule_failure_shifts, validated_messages
from reelflow.plans.snapshot import discover_record_rules
from reelflow.schema import RECORD_FIELDS
from reelflow.sources import tables


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2])
def test_close_pairs(spark, limit):
    rng = random.Random(limit)
    texts = {"".join(rng.choices("abé😀", k=rng.randint(1, 9))) for _ in range(250)} | {"x", "xy", "long title about a film", "lonG titl about a film"}
    got = close_pairs(spark.createDataFrame([(t,) for t in texts], "t string"), "t", limit).collect()
    want = {(*sorted(p), d) for p in combinations(texts, 2) if (d := _distance(*p)) <= limit}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_misspelled_titles(spark, sf001):
    keys = parse_messages(tables.topic_messages(spark, sf001), keep=()).select(film_key("title")).collect()
    counts = Counter(r[0] for r in keys if r[0])
    want = set()
    for a, b in combinations(sorted(counts, key=lambda t: (-counts[t], t)), 2):
        if abs(len(a) - len(b)) <= 2 and (d := _distance(a, b)) <= 2:
            want.add((b, counts[b], a, counts[a], d))
    got = misspelled_titles(spark, sf001).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def _rules(rows, names, max_error, min_share):
    """Every set of columns against every other column, then only the minimal rules."""
    rows, found = list(set(rows)), {}
    for size in range(1, len(names)):
        for x in combinations(range(len(names)), size):
            for y in set(range(len(names))) - set(x):
                groups = defaultdict(Counter)
                for r in rows:
                    groups[tuple(r[i] for i in x)][r[y]] += 1
                groups = [g for g in groups.values() if sum(g.values()) > 1]
                tested = sum(sum(g.values()) for g in groups)
                removed = tested - sum(max(g.values()) for g in groups)
                if tested and tested >= min_share * len(rows) and removed <= max_error * tested:
                    found[x, y] = (tested, removed / tested)
    return {
        (",".join(names[i] for i in x), names[y], *value) for (x, y), value in found.items()
        if not any(set(z) < set(x) and w == y for z, w in found)
    }


def test_record_rules(spark, sf001):
    rows = [tuple("NaN" if v != v else v for v in r) for r in tables.chart_records(spark, sf001).collect()]
    want = _rules(rows, RECORD_FIELDS, 0.1, 0.1)
    assert want and {tuple(r) for r in discover_record_rules(spark, sf001).collect()} == want


def test_planted_rules(spark):
    rng = random.Random(1)
    rows = [(a, a % 5 if a else None, rng.randint(0, 9), None if a % 2 else "x") for a in (rng.randint(0, 30) for _ in range(300))]
    schema = "a int, b int, c int, d string"
    got = {tuple(r) for r in find_dependencies(spark.createDataFrame(rows * 2, schema), ["a", "b", "c", "d"]).collect()}
    assert got == _rules(rows, ["a", "b", "c", "d"], 0.1, 0.1) and {("a", "b"), ("a", "d")} <= {r[:2] for r in got}
    assert find_dependencies(spark.createDataFrame([], schema), ["a", "b", "c", "d"]).count() == 0


def _cost(rows, failed, penalty):
    n, f = sum(rows), sum(failed)
    return penalty - sum(k * math.log(k / n) for k in (f, n - f) if k)


def test_divisions_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        n = int(rng.integers(1, 9))
        rows = rng.integers(1, 60, n)
        failed = rng.binomial(rows, rng.choice([0.0, 0.1, 0.6], n))
        penalty = 2 * math.log(n)
        total = lambda cuts: sum(_cost(rows[a:b], failed[a:b], penalty) for a, b in zip([0, *cuts], [*cuts, n]))
        least = min(total(c) for k in range(n) for c in combinations(range(1, n), k))
        found = best_periods(rows, failed)
        assert found[0][0] == 0 and found[-1][1] == n - 1
        assert total([a for a, _ in found[1:]]) <= least + 1e-6


def test_planted_shift():
    rows = np.full(400, 100)
    assert best_periods(rows, np.where(np.arange(400) < 250, 5, 20)) == [(0, 249), (250, 399)]
    assert best_periods(rows, np.full(400, 5)) == [(0, 399)]


def test_failure_shifts_hold_every_message(spark, sf001):
    got = rule_failure_shifts(spark, sf001).collect()
    judged = validated_messages(tables.topic_messages(spark, sf001))
    for rule in R.stream_rules():
        own = sorted((r for r in got if r.rule == rule.name), key=lambda r: r.period_start)
        assert sum(r.messages for r in own) == judged.count()
        assert sum(r.failed for r in own) == judged.filter(F.array_contains("failed_rules", rule.name)).count()
        assert all(a.period_end <= b.period_start for a, b in zip(own, own[1:]))
