"""Ingest and batch jobs, sinks read back, metrics and imputation."""

import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelflow.functions.records import with_decade
from reelflow.operators import rules as R
from reelflow.plans import index as IX
from reelflow.plans import jobs as J
from reelflow.plans import messages as M
from reelflow.plans import snapshot as S
from reelflow.schema import DOCUMENT_FIELDS, RECORD_FIELDS
from reelflow.sinks.index import SearchIndex
from reelflow.sources import tables
from reelflow.sources.snapshot import CatalogSnapshotTable


def bag(df):
    def norm(x):
        if isinstance(x, float) and x != x:
            return "NaN"
        return x

    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_publish_round_trip(spark, sf001):
    records = tables.chart_records(spark, sf001)
    messages = S.publish_record_messages(spark, sf001)
    parsed = messages.select(F.from_json("value", "map<string,string>").alias("m"))
    assert parsed.filter(F.size(F.map_keys("m")) != 6).count() == 0
    from reelflow.functions.messages import parse_payload

    back = messages.select(parse_payload(F.col("value")).alias("p")).select("p.*")
    assert back.filter("corrupt").count() == 0
    assert bag(back.select(*RECORD_FIELDS)) == bag(records)


def test_encoded_documents_omit_nulls(spark, odd):
    docs = S.encode_index_documents(spark, odd)
    rows = with_decade(tables.chart_records(spark, odd))
    from reelflow.schema import DOCUMENT_SCHEMA

    back = docs.select(F.from_json("doc", DOCUMENT_SCHEMA).alias("d")).select("d.*")
    assert bag(back) == bag(rows)
    assert docs.filter(F.col("doc").contains("null")).count() == 0


def test_index_batch_documents_append(spark, odd):
    first = S.index_batch_documents(spark, odd)
    assert bag(first) == bag(S.derive_decade(spark, odd))


def test_failed_refresh_keeps_old_rows(spark, sf001):
    records = tables.chart_records(spark, sf001)
    root = tempfile.mkdtemp(prefix="snap-")
    table = CatalogSnapshotTable(spark, "snapshot_failure_test", root)
    table.replace(records)
    # A made-up failure: the year column fails to convert while writing.
    broken = records.withColumn("year", F.expr("CAST(raise_error('write failed') AS INT)"))
    with pytest.raises(Exception):
        table.replace(broken)
    assert table.read().count() == records.count()


def test_batch_job_fails_and_passes(spark, sf001):
    records = tables.chart_records(spark, sf001)
    stream_docs = IX.index_document_count(spark, sf001)
    root = tempfile.mkdtemp(prefix="batch-")
    index = SearchIndex(root + "/index")
    with pytest.raises(R.DataQualityError) as err:
        J.run_batch(spark, records, root, index, stream_docs)
    assert str(err.value).startswith(R.GATE_HEADER)
    assert not os.path.exists(root + "/index")
    metrics = {m.metric: m.value for m in spark.read.parquet(root + "/metrics").collect()}
    assert metrics["spark_batch_success"] == 0
    assert metrics["stream_valid_rows_total"] == stream_docs.first()["documents"]

    clean = records.filter(R.is_valid(R.batch_rules()))
    root2 = tempfile.mkdtemp(prefix="batch-")
    result = J.run_batch(spark, clean, root2, SearchIndex(root2 + "/index"), stream_docs)
    assert result.passed
    indexed = spark.read.schema("title string, image string, year int, rating double, vote_count int, plot string, decade int").json(result.indexed_path)
    assert bag(indexed) == bag(with_decade(clean))
    metrics = {m.metric: m.value for m in spark.read.parquet(root2 + "/metrics").collect()}
    assert metrics["spark_batch_success"] == 1


def test_daily_rule_violations(spark, sf001):
    from reelflow.functions.messages import parse_messages

    parsed = parse_messages(tables.topic_messages(spark, sf001), keep=("msg_time",)).withColumn("day", M.utc_day("msg_time"))
    got = {(r.day, r.rule): (r.violations, r.messages) for r in M.daily_rule_violations(spark, sf001).collect()}
    days = [r.day for r in parsed.select("day").distinct().collect()]
    assert len(got) == 6 * len(days)
    for d in days[:5]:
        sub = parsed.filter(F.col("day") == d)
        report = {r.rule: r.violations for r in R.quality_report(sub, R.batch_rules()).collect()}
        n = sub.count()
        assert all(got[(d, rule)] == (v, n) for rule, v in report.items())


def test_imputation_beats_global_mean_on_held_out(spark, sf001):
    from reelflow.functions.records import film_key
    from reelflow.operators import imputation

    rows = M.validated_messages(tables.topic_messages(spark, sf001)).filter("valid").filter(~F.col("title_was_null"))
    keyed = rows.withColumn("title_key", film_key("title")).select("title_key", "year", "decade", "rating", "msg_offset")
    held = keyed.filter(F.col("msg_offset") % 5 == 0)
    train = keyed.filter(F.col("msg_offset") % 5 != 0)
    pred = imputation.predict(held, imputation.fit(train)).collect()
    err = sum(abs(r.predicted_rating - r.rating) for r in pred) / len(pred)
    mean = sum(r.rating for r in train.collect()) / train.count()
    base = sum(abs(mean - r.rating) for r in pred) / len(pred)
    assert all(r.basis in ("film", "decade", "global") for r in pred)
    assert err < 0.5 * base, (err, base)


def test_impute_query_only_missing_ratings(spark, sf001):
    out = M.impute_missing_rating(spark, sf001)
    assert out.filter(F.col("predicted_rating").isNull() | ~F.col("predicted_rating").between(0.0, 10.0)).count() == 0
    assert out.count() > 0


def test_absent_outputs_read_as_empty(spark):
    from reelflow.streaming import job

    nowhere = tempfile.mkdtemp(prefix="absent-")
    assert IX.index_document_count(spark, nowhere).first()["documents"] == 0
    outputs = job.StreamOutputs(nowhere + "/never-run")
    assert job.read_index(spark, outputs).count() == 0
    assert job.read_batch_counts(spark, outputs).count() == 0
    assert job.read_quarantine(spark, outputs).count() == 0
    assert job.read_hourly_counts(spark, outputs).count() == 0
    assert job.read_film_state(spark, outputs).count() == 0


def test_kafka_rows_become_messages(spark, sf001):
    from reelflow.schema import MESSAGE_SCHEMA
    from reelflow.streaming.job import from_kafka_columns

    msgs = tables.topic_messages(spark, sf001)
    as_kafka = msgs.select(
        "topic", F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"),
        F.col("msg_time").alias("timestamp"), F.col("msg_key").alias("key"), "value",
    )
    back = from_kafka_columns(as_kafka)
    assert back.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert back.exceptAll(msgs).count() == 0 and msgs.exceptAll(back).count() == 0


def test_dedupe_keeps_one_and_deletes_the_rest(spark, odd):
    docs = tables.index_docs(spark, odd)
    kept = IX.dedupe_index_documents(spark, odd).select("doc_id")
    deleted = IX.documents_to_delete(docs)
    assert kept.join(deleted, "doc_id").count() == 0
    assert kept.count() + deleted.count() == docs.count()
    copies = IX.index_duplicate_documents(spark, odd).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert deleted.count() == copies


def test_ingest_counts_records_when_the_publish_fails(spark, sf001):
    root = tempfile.mkdtemp(prefix="ingest-")
    snapshot = CatalogSnapshotTable(spark, "ingest_publish_test", root + "/table")
    with pytest.raises(Exception):
        J.run_ingest(spark, tables.chart_pages(spark, sf001), root, snapshot, topic_format="no-such-format")
    stored = snapshot.read().count()
    assert stored > 0
    assert [m.value for m in spark.read.parquet(root + "/metrics").collect()] == [stored]


def test_failed_index_write_records_no_success(spark, sf001):
    clean = tables.chart_records(spark, sf001).filter(R.is_valid(R.batch_rules()))
    root = tempfile.mkdtemp(prefix="batch-")
    with pytest.raises(Exception):
        J.run_batch(spark, clean, root, SearchIndex(root, "no-such-format"), IX.index_document_count(spark, sf001))
    metrics = {m.metric: m.value for m in spark.read.parquet(root + "/metrics").collect()}
    assert metrics["spark_batch_success"] == 0


def test_renamed_column_is_no_empty_index(spark, sf001):
    folder = tempfile.mkdtemp(prefix="renamed-")
    tables.index_docs(spark, sf001).withColumnRenamed("index_name", "name").write.parquet(folder + "/index_docs.parquet")
    with pytest.raises(Exception):
        IX.index_document_count(spark, folder).collect()


def test_collected_metrics_are_appended(spark, sf001):
    path = tempfile.mkdtemp(prefix="metrics-") + "/table"
    want = bag(J.job_metrics(spark, sf001))
    assert bag(J.record_job_metrics(spark, sf001, path)) == want
    assert bag(J.record_job_metrics(spark, sf001, path)) == want
    stored = spark.read.parquet(path)
    assert stored.count() == 10 and stored.select("run_id").distinct().count() == 2
    assert stored.filter("recorded_at IS NULL").count() == 0


def test_deleted_duplicates_leave_the_index(spark, sf001):
    docs = tables.index_docs(spark, sf001)
    index = SearchIndex(tempfile.mkdtemp(prefix="index-"))
    for name in ("films_stream", "films_batch"):
        index.append(docs.filter(F.col("index_name") == name).drop("index_name"), name, "given")
    for name in ("films_stream", "films_batch"):
        index.delete(IX.documents_to_delete(docs.filter(F.col("index_name") == name)), name, "repeats")
    kept = IX.distinct_documents(docs)
    for name in ("films_stream", "films_batch"):
        left = index.read(spark, name, docs.select("doc_id").schema)
        assert bag(left) == bag(kept.filter(F.col("index_name") == name).select("doc_id"))


def test_database_statements(spark):
    from reelflow.sources.snapshot import JdbcSnapshotTable

    table = JdbcSnapshotTable(spark, "jdbc:postgresql://db.example/films", "records", {"user": "reader"})
    assert table.create_statement() == (
        "CREATE TABLE IF NOT EXISTS records (title TEXT, image TEXT, year INTEGER, rating DOUBLE PRECISION,"
        " vote_count INTEGER, plot TEXT)"
    )
    options = table.read_options(num_partitions=8)
    assert options["partitionColumn"] == "year" and options["numPartitions"] == "8" and options["user"] == "reader"


def test_time_buckets_stay_level_as_a_series_grows(spark):
    from reelflow.operators.sequences import fitted_time_bucket

    largest = []
    for n in (3_000, 30_000):
        rows = spark.range(n).select(F.lit("one").alias("series"), F.timestamp_micros(F.col("id") * (30 * 86_400_000_000 // n)).alias("at"))
        bucket = fitted_time_bucket(rows, ["series"], "at", rows=500)
        largest.append(rows.groupBy(bucket).count().agg(F.max("count")).first()[0])
    assert max(largest) <= 510 and min(largest) >= 400
