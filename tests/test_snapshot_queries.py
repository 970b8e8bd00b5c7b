"""Snapshot-table queries against DuckDB statements of the same results."""

import pytest

from reelflow.plans import snapshot as Q
from tests.oracle import assert_same

CASES = [
    (Q.derive_decade, Q.DERIVE_DECADE_SQL),
    (Q.check_title_not_empty, Q.CHECK_TITLE_NOT_EMPTY_SQL),
    (Q.check_rating_range, Q.CHECK_RATING_RANGE_SQL),
    (Q.check_year_range, Q.CHECK_YEAR_RANGE_SQL),
    (Q.check_vote_count, Q.CHECK_VOTE_COUNT_SQL),
    (Q.check_image_url_prefix, Q.CHECK_IMAGE_URL_PREFIX_SQL),
    (Q.check_plot_length, Q.CHECK_PLOT_LENGTH_SQL),
    (Q.quality_report, Q.QUALITY_REPORT_SQL),
    (Q.quality_gate, Q.QUALITY_GATE_SQL),
    (Q.filter_valid_records, Q.FILTER_VALID_RECORDS_SQL),
    (Q.rejected_records, Q.REJECTED_RECORDS_SQL),
    (Q.duplicate_record_groups, Q.DUPLICATE_RECORD_GROUPS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def test_valid_plus_rejected_is_input(spark, sf001):
    from reelflow.sources import tables

    n = tables.chart_records(spark, sf001).count()
    assert Q.filter_valid_records(spark, sf001).count() + Q.rejected_records(spark, sf001).count() == n
