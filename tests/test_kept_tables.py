"""Tables kept from the topic, repairs, the film index and daily drift, against plain Python."""

import math
import os
import tempfile
from collections import Counter, defaultdict
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F
from reelflow.plans import messages as M
from reelflow.schema import MESSAGE_SCHEMA
from reelflow.streaming import job, tables
from tests.test_message_analytics import msgs


@pytest.fixture(scope="module")
def parts(spark, msgs):
    """The topic in two files, the later half of each partition's time first."""
    folder, _ = msgs
    source = tempfile.mkdtemp(prefix="topic-")
    for name, half in (("a", "msg_time >= m"), ("b", "msg_time < m")):
        duckdb.sql(
            f"COPY (SELECT t.* FROM read_parquet('{folder}/topic_messages.parquet') t,"
            f" (SELECT median(msg_time) AS m FROM read_parquet('{folder}/topic_messages.parquet')) WHERE {half})"
            f" TO '{source}/{name}.parquet' (FORMAT parquet)"
        )
        stamp = {"a": 1_700_000_000, "b": 1_700_001_000}[name]
        os.utime(f"{source}/{name}.parquet", (stamp, stamp))
    return source


def _stream(spark, source):
    return job.message_stream(spark, source, options={"maxFilesPerTrigger": "1"})


def test_film_table_merges_batches_in_any_order(spark, msgs, parts, tmp_path):
    want = {tuple(r) for r in M.upsert_latest_film_state(spark, msgs[0]).collect()}
    for _ in range(2):  # the second run finds no new messages
        tables.update_films(_stream(spark, parts), str(tmp_path))
        assert {tuple(r) for r in tables.read_films(spark, str(tmp_path)).collect()} == want
    tables.merge_films(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{parts}/b.parquet"), 1, str(tmp_path))
    assert {tuple(r) for r in tables.read_films(spark, str(tmp_path)).collect()} == want


def test_archive_holds_every_message_once(spark, msgs, parts, tmp_path):
    rows = lambda df: Counter(tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect())
    topic = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{msgs[0]}/topic_messages.parquet")
    want = rows(topic.withColumn("day", M.utc_day("msg_time")))
    for _ in range(2):
        tables.archive_messages(_stream(spark, parts), str(tmp_path))
        archive = tables.read_archive(spark, str(tmp_path))
        assert rows(archive) == want
    day = archive.agg(F.min("day")).first()[0]
    assert rows(archive.filter(F.col("day") == day)) == Counter({r: n for r, n in want.items() if r[-1] == day})
    assert tables.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_daily_drift(spark, msgs):
    folder, rows = msgs
    days = defaultdict(lambda: defaultdict(list))
    for m in rows:
        for f in ("year", "rating", "vote_count"):
            v = m["parsed"][f]
            if v is not None and v == v:
                days[f][m["time"].date()].append(v)
    want = {}
    for f, by_day in days.items():
        order = sorted(by_day)
        for prev, day in zip(order, order[1:]):
            a, b = by_day[day], by_day[prev]
            share = lambda vs, v: sum(x <= v for x in vs) / len(vs)
            want[f, day] = (prev, len(a), len(b), max(abs(share(a, v) - share(b, v)) for v in {*a, *b}))
    got = {(r.field, r.day): tuple(r[2:]) for r in M.daily_value_drift(spark, folder, values_per_bucket=7).collect()}
    assert got.keys() == want.keys() and want
    for k, (prev, n, m, distance) in want.items():
        assert got[k][:3] == (prev, n, m) and got[k][3] == pytest.approx(distance, abs=1e-12)
