"""Boundary values under both rule profiles, and properties of the split."""

import math

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F, types as T

from reelflow.functions.messages import parse_payload
from reelflow.functions.records import fill_defaults, with_decade
from reelflow.operators import rules as R
from reelflow.schema import RECORD_FIELDS, RECORD_SCHEMA
from reelflow.sinks.topic import encode_messages

# A made-up base record; each case changes one field.
BASE = {"title": "A Film", "image": "https://img.example.com/a.jpg", "year": 1994, "rating": 9.3,
        "vote_count": 100, "plot": "A long enough plot"}

# (field, value, stream outcome, batch rule violated or None)
CASES = [
    ("title", None, "valid", "title_not_empty"),
    ("title", "", "invalid", "title_not_empty"),
    ("title", " ", "valid", None),
    ("rating", None, "invalid", "rating_range"),
    ("rating", float("nan"), "invalid", "rating_range"),
    ("rating", 0.0, "invalid", None),
    ("rating", 0.9, "invalid", None),
    ("rating", 1.0, "valid", None),
    ("rating", 10.0, "valid", None),
    ("rating", -0.1, "invalid", "rating_range"),
    ("rating", 10.1, "invalid", "rating_range"),
    ("year", None, "invalid", "year_range"),
    ("year", 1899, "invalid", "year_range"),
    ("year", 2026, "invalid", "year_range"),
    ("year", 1900, "valid", None),
    ("year", 2025, "valid", None),
    ("vote_count", None, "invalid", "vote_count_non_negative"),
    ("vote_count", -1, "invalid", "vote_count_non_negative"),
    ("vote_count", 0, "valid", None),
    ("image", None, "invalid", None),
    ("image", "", "invalid", "image_url_prefix"),
    ("image", "ftp://x", "valid", "image_url_prefix"),
    ("image", "HTTP://x", "valid", "image_url_prefix"),
    ("image", "httpx", "valid", None),
    ("plot", None, "invalid", None),
    ("plot", "", "invalid", "plot_min_length"),
    ("plot", "123456789", "valid", "plot_min_length"),
    ("plot", "123456789\n", "valid", "plot_min_length"),
    ("plot", "123456789\r\n", "valid", "plot_min_length"),
    ("plot", "1234567890", "valid", None),
    ("plot", "a\nb", "valid", None),
    ("plot", "a\rb", "valid", None),
    ("plot", "été ", "valid", "plot_min_length"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = []
    for i, (field, value, _, _) in enumerate(CASES):
        r = dict(BASE)
        r[field] = value
        rows.append(tuple(r[f] for f in RECORD_FIELDS) + (i,))
    df = spark.createDataFrame(rows, T.StructType(RECORD_SCHEMA.fields + [T.StructField("case", T.IntegerType())]))
    batch = df.select("case", *[R.Rule.violation(r).alias(r.name) for r in R.batch_rules()])
    stream = with_decade(fill_defaults(df)).select("case", R.is_valid(R.stream_rules()).alias("ok"))
    b = {r.case: r for r in batch.collect()}
    s = {r.case: r.ok for r in stream.collect()}
    return b, s


@pytest.mark.parametrize("i", range(len(CASES)), ids=[f"{c[0]}={c[1]!r}" for c in CASES])
def test_boundary(judged, i):
    field, value, stream_outcome, batch_rule = CASES[i]
    batch, stream = judged
    assert stream[i] == (stream_outcome == "valid")
    broken = {r.name for r in R.batch_rules() if batch[i][r.name]}
    assert broken == ({batch_rule} if batch_rule else set())


def test_empty_table_passes(spark):
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    report = R.quality_report(empty, R.batch_rules())
    assert [r.violations for r in report.orderBy("position").collect()] == [0] * 6
    gate = R.quality_gate(report).first()
    assert gate.passed and gate.failed_rules == 0 and gate.error is None
    R.enforce_gate(R.quality_gate(report))


def test_failing_gate_raises(spark):
    rows = [(None, None, 1800, -1.0, -5, "short")] * 2
    report = R.quality_report(spark.createDataFrame(rows, RECORD_SCHEMA), R.batch_rules())
    with pytest.raises(R.DataQualityError) as err:
        R.enforce_gate(R.quality_gate(report))
    lines = str(err.value).split("\n")
    assert lines[0] == R.GATE_HEADER
    assert lines[1:] == [
        "2 rows have null or empty titles.",
        "2 rows have invalid ratings.",
        "2 rows have invalid years.",
        "2 rows have invalid vote counts.",
        "2 rows have very short plot descriptions.",
    ]


texts = st.one_of(st.none(), st.sampled_from(["", " ", "x", "http://a", "ftp://b", "a\nb", "123456789", "A long enough plot"]),
                  st.text(max_size=12))
records = st.tuples(
    texts, texts,
    st.one_of(st.none(), st.integers(-20, 2100)),
    st.one_of(st.none(), st.sampled_from([float("nan"), 0.0, 0.5, 1.0, 9.9, 10.0, 10.5, -1.0])),
    st.one_of(st.none(), st.integers(-3, 10**6)),
    texts,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, max_size=25))
def test_split_is_a_complement_and_round_trips(spark, rows):
    # Generated records, repeats likely, including nulls and NaN.
    df = spark.createDataFrame(rows + rows[:3], RECORD_SCHEMA)
    prepared = with_decade(fill_defaults(df))
    valid, rejected = R.split(prepared, R.stream_rules())
    assert valid.count() + rejected.count() == df.count()
    assert rejected.drop("failed_rules").exceptAll(prepared.exceptAll(valid)).count() == 0
    assert prepared.exceptAll(valid).exceptAll(rejected.drop("failed_rules")).count() == 0
    back = encode_messages(df).select(parse_payload(F.col("value")).alias("p")).select("p.*")
    assert back.filter("corrupt").count() == 0
    assert back.drop("corrupt").exceptAll(df).count() == 0 and df.exceptAll(back.drop("corrupt")).count() == 0
