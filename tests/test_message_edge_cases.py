"""Permissive parsing of odd payloads, one made-up message per case."""

import pytest

from reelflow.functions.messages import malformed_reason, parse_messages
from tests.message_spec import FIELDS, parse

# Made-up payloads for the test, covering the malformed shapes a producer sends.
PAYLOADS = [
    b'{"title": "A Film", "image": "https://x/a.jpg", "year": 1994, "rating": 9.3, "vote_count": 100, "plot": "A long enough plot"}',
    b'{"title": "A", "year": "1994"}',
    b'{"title": "A", "year": 1994.0}',
    b'{"title": "A", "vote_count": 3000000000}',
    b'{"title": 12, "rating": 8}',
    b'{"title": {"nested": [1, 2]}}',
    b'{"rating": NaN}',
    b'{"rating": "NaN"}',
    b'{"rating": "Infinity"}',
    b'{"rating": "8.5"}',
    b'{"Title": "wrong case", "genre": "x"}',
    b"{}",
    b'{"title": "a"',
    b"plain text",
    b"null",
    b'[{"title": "x"}]',
    b"",
    None,
    b'{"title": "A"} trailing junk',
    b'  {"title": "leading space"}',
    b'{"title": "Se\\u00f1orita", "plot": "raw \xc3\xb1 utf8"}',
    b'{"title": "bad \xff byte"}',
    b'{"year": -0, "vote_count": -1}',
    b'{"year": true}',
    b'{"title": "a", "title": "b"}',
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("t", 0, i, v) for i, v in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset bigint, value binary")
    out = parse_messages(df.withColumn("msg_time", df.msg_offset.cast("timestamp"))).orderBy("msg_offset").collect()
    reasons = df.select("msg_offset", malformed_reason("value").alias("r")).orderBy("msg_offset").collect()
    return out, [r.r for r in reasons]


@pytest.mark.parametrize("i", range(len(PAYLOADS)))
def test_payload(parsed, i):
    rows, reasons = parsed
    fields, corrupt, reason, _ = parse(PAYLOADS[i])
    got = rows[i]
    assert got.corrupt == corrupt
    for f in FIELDS:
        a, b = got[f], fields[f]
        assert a == b or (a != a and b != b), (f, a, b)
    assert reasons[i] == reason


def test_only_json_is_a_record(spark):
    # Made-up payloads: text that lenient JSON readers take for JSON, and one that is.
    payloads = [
        b"{'title': 'Single', 'year': 1994}",
        b'{"title": "A", "rating": Infinity}',
        b'{"title": "A", "rating": -INF}',
        b'{"title": "A", "rating": "+INF"}',
        b'{"title": "\\"rating\\": INF", "rating": NaN}',
    ]
    df = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(payloads)], "topic string, msg_partition int, msg_offset bigint, value binary")
    rows = parse_messages(df.withColumn("msg_time", df.msg_offset.cast("timestamp"))).orderBy("msg_offset").collect()
    assert [r.corrupt for r in rows] == [True, True, True, True, False]
    assert [r.title for r in rows] == [None, None, None, "A", '"rating": INF']
    assert rows[3].rating is None and rows[4].rating != rows[4].rating


def test_bare_numbers_that_json_lacks_and_numbers_as_text(spark):
    # Made-up payloads.
    payloads = {
        b'{"title":"a","x":Infinity}': (None, None, "bad_json"),
        b'{"title":NaN,"rating":5}': (None, None, "bad_json"),
        b'{"title":"a","rating":7.5} "rating": Infinity': ("a", 7.5, None),
        b'{"title":1e5,"rating":7.50}': ("1e5", 7.5, None),
        b'{"title":"1917","rating":8}': ("1917", 8.0, None),
        b'[1] rest': (None, None, "not_object"),
    }
    rows = [("t", 0, i, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, value binary")
    parsed = parse_messages(df, keep=("msg_offset", "value"))
    reasons = parsed.select("title", "rating", malformed_reason("value", corrupt=parsed["corrupt"]), "msg_offset")
    got = [tuple(r)[:3] for r in sorted(reasons.collect(), key=lambda r: r.msg_offset)]
    assert got == list(payloads.values())
    nan = parse_messages(spark.createDataFrame([("t", 0, 1, b'{"rating" : NaN}')], df.schema), keep=()).first()
    assert nan.rating != nan.rating and not nan.corrupt
