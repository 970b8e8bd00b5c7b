"""Index, metric and profiling queries against DuckDB statements."""

import pytest

from reelflow.plans import index as IX
from reelflow.plans import messages as M
from reelflow.plans import metrics as MT
from reelflow.plans import snapshot as S
from tests.oracle import assert_same

CASES = [
    (IX.index_document_count, IX.INDEX_DOCUMENT_COUNT_SQL),
    (IX.index_duplicate_documents, IX.INDEX_DUPLICATE_DOCUMENTS_SQL),
    (IX.dedupe_index_documents, IX.DEDUPE_INDEX_DOCUMENTS_SQL),
    (IX.index_decade_mismatches, IX.INDEX_DECADE_MISMATCHES_SQL),
    (IX.unindexed_snapshot_records, IX.UNINDEXED_SNAPSHOT_RECORDS_SQL),
    (MT.metric_latest_values, MT.METRIC_LATEST_VALUES_SQL),
    (MT.counter_increase_hourly, MT.COUNTER_INCREASE_HOURLY_SQL),
    (MT.stale_metric_series, MT.STALE_METRIC_SERIES_SQL),
    (M.stream_throughput_per_minute, M.STREAM_THROUGHPUT_PER_MINUTE_SQL),
    (S.column_profile, S.COLUMN_PROFILE_SQL),
    (S.profile_disagreements, S.PROFILE_DISAGREEMENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)
