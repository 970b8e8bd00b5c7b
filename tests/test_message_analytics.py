"""Message-derived analytics against plain-Python computations at sf0.01."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from reelflow.plans import index as IX
from reelflow.plans import messages as M
from tests.conftest import data_root
from tests.message_spec import FIELDS, parse, stream_valid

EPOCH = dt.datetime(1970, 1, 1)


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _floor(t, step):
    return EPOCH + ((t - EPOCH) // step) * step


@pytest.fixture(scope="module")
def msgs():
    folder = os.path.join(data_root(), "sf0.01")
    rows = duckdb.sql(
        f"SELECT topic, msg_partition, msg_offset, msg_time, value FROM read_parquet('{folder}/topic_messages.parquet')"
    ).fetchall()
    out = []
    for t, p, o, ts, v in rows:
        f, corrupt, reason, keys = parse(v)
        filled = dict(f)
        title_was_null = filled["title"] is None
        if filled["title"] is None:
            filled["title"] = "Unknown"
        if filled["rating"] is None or math.isnan(filled["rating"]):
            filled["rating"] = 0.0
        y = filled["year"]
        filled["decade"] = None if y is None else int(math.trunc(y / 10) * 10)
        out.append(dict(coord=(t, p, o), time=_utc(ts), value=None if v is None else bytes(v), parsed=f, filled=filled,
                        valid=stream_valid(f), title_was_null=title_was_null))
    return folder, out


def test_dedupe_and_late(spark, msgs):
    folder, rows = msgs
    by_part = defaultdict(list)
    for m in rows:
        by_part[m["coord"][:2]].append(m)
    keep, late = set(), {}
    for part in by_part.values():
        part.sort(key=lambda m: m["coord"][2])
        hw = None
        for i, m in enumerate(part):
            prev = part[i - 1] if i else None
            if not (prev and prev["value"] == m["value"] and prev["time"] == m["time"]):
                keep.add(m["coord"])
            if hw is not None and m["time"] < hw - dt.timedelta(minutes=5):
                late[m["coord"]] = (hw, (hw - m["time"]).total_seconds())
            hw = m["time"] if hw is None else max(hw, m["time"])
    got = {tuple(r[:3]) for r in M.dedupe_redelivered_messages(spark, folder, bucket_width=512).collect()}
    assert got == keep and len(keep) < len(rows)
    got_late = {tuple(r[:3]): (r.high_water, r.delay_seconds) for r in M.late_messages(spark, folder, bucket_width=512).collect()}
    assert got_late.keys() == late.keys()
    assert all(got_late[k][0] == late[k][0] and abs(got_late[k][1] - late[k][1]) < 1e-6 for k in late)


def test_quantiles_and_reasons(spark, msgs):
    folder, rows = msgs
    by_dec = defaultdict(list)
    for m in rows:
        if m["valid"]:
            by_dec[m["filled"]["decade"]].append(m["filled"]["rating"])
    for r in M.rating_quantiles_by_decade(spark, folder).collect():
        vals = sorted(by_dec[r.decade])
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            exact_rank = math.ceil(q * len(vals))
            assert got in vals
            lo = vals.index(got) + 1
            hi = len(vals) - vals[::-1].index(got)
            assert lo - 0.01 * len(vals) <= exact_rank <= hi + 0.01 * len(vals)
    names = ["title", "year", "rating", "vote_count", "plot", "image"]
    want = Counter()
    for m in rows:
        f = m["filled"]
        fails = dict(
            title=f["title"] == "",
            year=f["year"] is None or not 1900 <= f["year"] <= 2025,
            rating=not 1.0 <= f["rating"] <= 10.0,
            vote_count=f["vote_count"] is None or f["vote_count"] < 0,
            plot=f["plot"] in (None, ""),
            image=f["image"] in (None, ""),
        )
        want.update(n for n in names if fails[n])
    got = {r.rule: (r.position, r.rejected) for r in M.rejection_reasons(spark, folder).collect()}
    assert got == {n: (i + 1, want[n]) for i, n in enumerate(names)}


def test_delivery_reconcile(spark, msgs):
    folder, rows = msgs
    expected = Counter()
    for m in rows:
        if m["valid"]:
            f = m["filled"]
            expected[tuple(f[x] for x in FIELDS) + (f["decade"],)] += 1
    docs = duckdb.sql(
        f"SELECT title, image, year, rating, vote_count, plot, decade FROM read_parquet('{folder}/index_docs.parquet') "
        "WHERE index_name = 'films_stream'"
    ).fetchall()
    delivered = Counter(tuple(d) for d in docs)
    want = {}
    for c in expected.keys() | delivered.keys():
        e, d = expected[c], delivered[c]
        if e != d:
            want[c] = (e, d, max(e - d, 0), max(d - e, 0))
    got = {tuple(r[:7]): tuple(r[7:]) for r in IX.index_delivery_reconcile(spark, folder).collect()}
    assert got == want
