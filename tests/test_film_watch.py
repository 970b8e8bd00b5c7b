"""Silent films and corrected rejections against plain computations, however the topic is cut."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelflow.functions.records import film_key
from reelflow.plans.messages import validated_messages
from reelflow.sources import tables
from reelflow.streaming import corrections, silence
from reelflow.streaming.job import message_stream


@pytest.fixture(scope="module")
def judged(spark, sf001):
    rows = validated_messages(tables.topic_messages(spark, sf001)).withColumn("title_key", film_key(F.when(~F.col("title_was_null"), F.col("title"))))
    return rows.collect()


@pytest.fixture(scope="module")
def cut_topic(spark, sf001, tmp_path_factory):
    """The topic in five files, out of order, so that much of it arrives late."""
    folder = str(tmp_path_factory.mktemp("topic") / "messages")
    tables.topic_messages(spark, sf001).repartition(5).write.parquet(folder)
    return folder


def _stream(spark, folder, files=2):
    return message_stream(spark, folder, options={"maxFilesPerTrigger": str(files)})


def _expected_periods(judged, limit):
    now, seen = max(r.msg_time for r in judged), defaultdict(set)
    for r in judged:
        if r.valid and not r.title_was_null:
            seen[r.title_key, r.year].add(r.msg_time)
    periods = set()
    for film, times in seen.items():
        times = sorted(times)
        for last, after in zip(times, [*times[1:], None]):
            if (after or now) - last > limit:
                periods.add((*film, last, last + limit, after))
    return periods


def test_silent_periods(spark, judged, cut_topic, tmp_path):
    root, limit = str(tmp_path / "watch"), dt.timedelta(days=1)
    silence.watch_films(_stream(spark, cut_topic), root, limit)
    silence.watch_films(_stream(spark, cut_topic), root, limit)  # a restart without new messages
    want = _expected_periods(judged, limit)
    got = [tuple(r) for r in silence.silent_periods(spark, root, limit).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    open_periods = {p for p in want if p[-1] is None}
    given = {tuple(r)[:5] for r in silence.read_alerts(spark, root).collect()}
    assert open_periods <= given


def test_nothing_seen_yet(spark, tmp_path):
    assert silence.silent_periods(spark, str(tmp_path / "none")).count() == 0
    assert silence.read_alerts(spark, str(tmp_path / "none")).count() == 0
    assert corrections.find_corrections(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("bucket_rows", [50, 200_000])
def test_corrections(spark, judged, cut_topic, tmp_path, bucket_rows):
    root = str(tmp_path / "log")
    corrections.record_judgements(_stream(spark, cut_topic), root)
    corrections.record_judgements(_stream(spark, cut_topic), root)
    marks = lambda r: ([("i", r.image)] if r.image else []) + ([("t", r.title_key, r.year)] if r.title_key and r.year is not None else [])
    valid = defaultdict(list)
    for r in judged:
        if r.valid and not r.title_was_null:
            for mark in marks(r):
                valid[mark].append((r.msg_time, r.msg_partition, r.msg_offset))
    want = set()
    for r in judged:
        if not r.valid:
            later = [v for m in marks(r) for v in valid[m] if r.msg_time < v[0] <= r.msg_time + corrections.PATIENCE]
            want.add((r.topic, r.msg_partition, r.msg_offset, *min(later, default=(None, None, None))))
    found = corrections.find_corrections(spark, root, bucket_rows=bucket_rows).drop("msg_time", "failed_rules").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
