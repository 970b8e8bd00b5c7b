"""The streaming job over a folder of topic files: batches, restarts, replays."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelflow.plans import messages as M
from reelflow.plans.stream import running_totals, validity_totals
from reelflow.schema import DOCUMENT_FIELDS
from reelflow.streaming import job


def _write_part(folder, source, k, n):
    table = duckdb.sql(
        f"SELECT * FROM read_parquet('{source}/topic_messages.parquet') WHERE msg_offset % {n} = {k}"
    ).fetch_arrow_table()
    path = os.path.join(folder, f"messages-{k}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return table.num_rows


@pytest.fixture(scope="module")
def stream_run(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    source = os.path.join(work, "topic")
    os.makedirs(source)
    sizes = [_write_part(source, sf001, k, 4) for k in range(3)]
    outputs = job.StreamOutputs(os.path.join(work, "out"))
    job.run(spark, source, outputs, source_options={"maxFilesPerTrigger": "1"})
    return work, source, outputs, sizes


def _bag(df):
    from collections import Counter

    def norm(x):
        if isinstance(x, float) and x != x:
            return "NaN"
        return tuple(x) if isinstance(x, list) else x

    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_batches_and_law(spark, stream_run, sf001):
    work, source, outputs, sizes = stream_run
    counts = job.read_batch_counts(spark, outputs).orderBy("batch_id").collect()
    assert [r.batch_id for r in counts] == [0, 1, 2]
    assert [r.valid + r.invalid for r in counts] == sizes
    totals = validity_totals(job.read_batch_counts(spark, outputs)).first()
    assert totals.valid + totals.invalid == sum(sizes)


def test_index_and_quarantine_match_batch_logic(spark, stream_run):
    work, source, outputs, sizes = stream_run
    msgs = spark.read.parquet(source)
    judged = M.validated_messages(msgs)
    want_valid = _bag(judged.filter("valid").select(*DOCUMENT_FIELDS))
    assert _bag(job.read_index(spark, outputs).select(*DOCUMENT_FIELDS)) == want_valid
    q = job.read_quarantine(spark, outputs)
    assert q.filter(F.size("failed_rules") == 0).count() == 0
    cols = ["topic", "msg_partition", "msg_offset", "failed_rules", "corrupt"]
    assert _bag(q.select(*cols)) == _bag(judged.filter(~F.col("valid")).select(*cols))
    ids = job.read_index(spark, outputs).select("doc_id")
    assert ids.count() == ids.distinct().count()


def test_hourly_counts_match_batch(spark, stream_run):
    work, source, outputs, sizes = stream_run
    want = _bag(M.validated_messages(spark.read.parquet(source)).groupBy(M.hour_start("msg_time").alias("w")).agg(
        F.count_if("valid"), F.count_if(~F.col("valid"))))
    assert _bag(job.read_hourly_counts(spark, outputs)) == want


def test_restart_adds_nothing_then_new_file_adds_one_batch(spark, stream_run, sf001):
    work, source, outputs, sizes = stream_run
    before = _bag(job.read_index(spark, outputs))
    job.run(spark, source, outputs, source_options={"maxFilesPerTrigger": "1"})
    assert _bag(job.read_index(spark, outputs)) == before
    assert job.read_batch_counts(spark, outputs).count() == 3
    extra = _write_part(source, sf001, 3, 4)
    job.run(spark, source, outputs, source_options={"maxFilesPerTrigger": "1"})
    counts = job.read_batch_counts(spark, outputs).orderBy("batch_id").collect()
    assert len(counts) == 4 and counts[-1].valid + counts[-1].invalid == extra
    totals = running_totals(job.read_batch_counts(spark, outputs)).orderBy("batch_id").collect()
    assert totals[-1].valid_total + totals[-1].invalid_total == sum(sizes) + extra


def test_replayed_batch_replaces_its_output(spark, stream_run):
    work, source, outputs, sizes = stream_run
    batch = spark.read.parquet(os.path.join(source, "messages-0.parquet"))
    before = _bag(job.read_index(spark, outputs))
    job.process_batch(batch, 0, outputs)
    job.process_batch(batch, 0, outputs)
    assert _bag(job.read_index(spark, outputs)) == before


def test_empty_batch_writes_nothing(spark, stream_run):
    work, source, outputs, sizes = stream_run
    empty = spark.read.parquet(os.path.join(source, "messages-0.parquet")).limit(0)
    job.process_batch(empty, 99, outputs)
    assert not os.path.exists(os.path.join(outputs.batch_counts, "batch_id=99"))
    assert not os.path.exists(os.path.join(outputs.quarantine, "batch_id=99"))


def test_backfill_replaces_documents_of_its_interval(spark, sf001):
    import datetime as dt

    from reelflow.plans.stream import reprocess_into_index, reprocess_time_range, run_stream_job
    from reelflow.sources import tables

    msgs = tables.topic_messages(spark, sf001)
    start = msgs.agg(F.min("msg_time")).first()[0] + dt.timedelta(hours=12)
    end = start + dt.timedelta(hours=24)
    outputs = run_stream_job(spark, sf001)
    before = _bag(job.read_index(spark, outputs))
    reprocess_into_index(msgs, outputs.index, start, end)
    reprocess_into_index(msgs, outputs.index, start, end)
    reprocess_into_index(msgs, outputs.index, start + dt.timedelta(microseconds=1), end + dt.timedelta(hours=6))
    assert _bag(job.read_index(spark, outputs)) == before

    want = M.revalidated_range(msgs, start, end).select("title", "image", "year", "rating", "vote_count", "plot", "decade")
    assert _bag(reprocess_time_range(spark, sf001, start, end)) == _bag(want) and want.count() > 0
    assert reprocess_time_range(spark, sf001, start, start).count() == 0


def test_last_backfill_wins(spark, sf001):
    import datetime as dt

    from reelflow.plans.stream import reprocess_into_index
    from reelflow.sources import tables

    msgs = tables.topic_messages(spark, sf001)
    start = msgs.agg(F.min("msg_time")).first()[0]
    outputs = job.StreamOutputs(tempfile.mkdtemp(prefix="backfill-"))
    reprocess_into_index(msgs, outputs.index, start + dt.timedelta(hours=1), start + dt.timedelta(hours=24))
    # A payload made up for the test stands in for corrected messages.
    corrected = msgs.withColumn("value", F.lit(
        '{"title": "Corrected", "image": "https://a.example/b.jpg", "year": 1994, "rating": 7.5, "vote_count": 3, "plot": "A plot."}'
    ).cast("binary"))
    reprocess_into_index(corrected, outputs.index, start, start + dt.timedelta(hours=24))
    assert {r.title for r in job.read_index(spark, outputs).select("title").distinct().collect()} == {"Corrected"}


def test_failed_index_write_is_replayed(spark, stream_run, monkeypatch):
    from reelflow.sinks.index import SearchIndex

    _, source, _, _ = stream_run
    outputs = job.StreamOutputs(tempfile.mkdtemp(prefix="replay-"))
    write = SearchIndex.write_batch

    def fail_after_writing(self, docs, *args):
        write(self, docs.limit(5), *args)
        raise OSError("the index is away")

    monkeypatch.setattr(SearchIndex, "write_batch", fail_after_writing)
    with pytest.raises(Exception):
        job.run(spark, source, outputs)
    assert job.read_batch_counts(spark, outputs).count() == 0
    monkeypatch.setattr(SearchIndex, "write_batch", write)
    job.run(spark, source, outputs)
    valid = M.validated_messages(spark.read.parquet(source)).filter("valid")
    assert job.read_index(spark, outputs).count() == valid.count()


def test_quarantine_replay(spark, sf001):
    from reelflow.operators import rules as R
    from reelflow.plans.stream import quarantine_replay

    rows = quarantine_replay(spark, sf001).collect()
    assert rows and all(r.year == 2026 and r.failed_rules == ["year"] for r in rows)
    assert quarantine_replay(spark, sf001, R.stream_rules()).count() == 0


def test_film_state_matches_batch_upsert(spark, stream_run):
    work, source, outputs, sizes = stream_run
    from reelflow.functions.records import film_key

    valid = M.validated_messages(spark.read.parquet(source)).filter("valid").filter(~F.col("title_was_null"))
    want = M.latest_film_state(valid.withColumn("title_key", film_key("title")))
    got = job.read_film_state(spark, outputs)
    assert _bag(got.select(*want.columns)) == _bag(want)


def test_stream_film_state_query(spark, sf001):
    from reelflow.plans.stream import stream_film_state

    got = stream_film_state(spark, sf001)
    want = M.upsert_latest_film_state(spark, sf001)
    assert _bag(got.select(*want.columns)) == _bag(want)
