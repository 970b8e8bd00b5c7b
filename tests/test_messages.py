"""Message parsing and message-level queries against a plain-Python reading."""

from collections import Counter

import duckdb
import pytest

from reelflow.plans import messages as M
from tests.message_spec import FIELDS, parse, stream_valid


def _expected(folder):
    rows = duckdb.sql(
        f"SELECT topic, msg_partition, msg_offset, value FROM read_parquet('{folder}/topic_messages.parquet')"
    ).fetchall()
    return {(t, p, o): parse(v) for t, p, o, v in rows}


@pytest.fixture(scope="module", params=["sf001", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, _expected(folder)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a and b != b:
        return True
    return a == b


def test_parse_record_messages(spark, case):
    folder, ref = case
    got = M.parse_record_messages(spark, folder).collect()
    assert len(got) == len(ref)
    bad = []
    for r in got:
        fields, corrupt, _, _ = ref[(r.topic, r.msg_partition, r.msg_offset)]
        if r.corrupt != corrupt or not all(_same(r[f], fields[f]) for f in FIELDS):
            bad.append((r, fields, corrupt))
    assert not bad, bad[:3]


def test_malformed_reasons(spark, case):
    folder, ref = case
    got = {(r.topic, r.msg_partition, r.msg_offset): r.reason for r in M.malformed_messages(spark, folder).collect()}
    want = {k: v[2] for k, v in ref.items() if v[1]}
    assert got == want


def test_unknown_fields(spark, case):
    folder, ref = case
    want = Counter()
    for fields, corrupt, reason, keys in ref.values():
        if keys is not None:
            want.update(set(keys) - set(FIELDS))
    got = {r.field: r.messages for r in M.unknown_message_fields(spark, folder).collect()}
    assert got == dict(want)


def test_field_type_errors(spark, case):
    folder, _ = case
    rows = duckdb.sql(f"SELECT value FROM read_parquet('{folder}/topic_messages.parquet')").fetchall()
    import json

    want = Counter()
    for (v,) in rows:
        _, _, reason, keys = parse(v)
        if keys is None:
            continue
        text = bytes(v).decode("utf-8", "replace")
        start = len(text) - len(text.lstrip(" \t\r\n"))
        obj = json.JSONDecoder().raw_decode(text, start)[0]
        for f in ("year", "vote_count"):
            x = obj.get(f)
            if x is not None and not (type(x) is int and -(2**31) <= x < 2**31):
                want[f] += 1
        x = obj.get("rating")
        if x is not None and type(x) not in (int, float):
            want["rating"] += 1
    got = {r.field: r.messages for r in M.message_field_type_errors(spark, folder).collect()}
    assert got == dict(want)


def test_valid_rows_match_expected(spark, case):
    folder, ref = case
    want = sum(1 for f, *_ in ref.values() if stream_valid(f))
    got = M.valid_films_by_rating(spark, folder)
    ratings = [r.rating for r in got.collect()]
    assert len(ratings) == want
    assert ratings == sorted(ratings, reverse=True)
