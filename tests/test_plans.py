"""Physical-plan properties that the scale design depends on."""

import re

import pytest

from reelflow.plans import index as IX
from reelflow.plans import messages as M
from reelflow.plans import snapshot as S


def plan(df) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_report_is_one_scan_and_one_tiny_exchange(spark, sf001):
    p = plan(S.quality_report(spark, sf001))
    assert p.count("FileScan") == 1
    assert len(re.findall(r"Exchange", p)) == 1 and "SinglePartition" in p
    assert "partial_count" in p


@pytest.mark.parametrize("query", [S.filter_valid_records, S.rejected_records, M.parse_record_messages])
def test_row_local_queries_have_no_exchange(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "Exchange" not in p


@pytest.mark.parametrize("query", [M.valid_films_by_rating, S.quality_report, M.rejection_reasons, M.parse_record_messages])
def test_validation_runs_without_python(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "EvalPython" not in p


@pytest.mark.parametrize(
    "query", [M.valid_films_by_rating, M.upsert_latest_film_state, M.rating_change_anomalies, M.hourly_top_rated]
)
def test_each_message_is_read_once(spark, sf001, query):
    p = plan(query(spark, sf001))
    # One typed parse plus the raw-text look at NaN ratings, which only runs
    # for rows whose rating parsed as NaN or infinity.
    assert p.count("from_json(") <= 3
    assert p.count("FileScan parquet") <= 1


@pytest.mark.parametrize("query", [M.dedupe_redelivered_messages, M.late_messages])
def test_neighbour_scans_read_raw_columns_only(spark, sf001, query):
    # Rows and per-bucket summaries each scan the raw columns; nothing is parsed.
    p = plan(query(spark, sf001))
    assert "from_json(" not in p and p.count("FileScan parquet") == 2


def test_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(M.top_rated_per_decade(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_film_key_runs_after_collapsing_titles(spark, sf001):
    p = plan(M.upsert_latest_film_state(spark, sf001))
    python_at = p.index("ArrowEvalPython")
    # The partial aggregate by raw title sits below (after, in the text) the UDF.
    assert "partial_max" in p[python_at:]


def test_rating_sort_is_tie_broken(spark, sf001):
    p = plan(M.valid_films_by_rating(spark, sf001))
    assert re.search(r"rangepartitioning\(rating DESC NULLS LAST, topic", p)


def test_reconcile_groups_instead_of_joining(spark, sf001):
    p = plan(IX.index_delivery_reconcile(spark, sf001))
    assert "Join" not in p and "partial_sum" in p
