"""Charts kept by their changes, and rating summaries kept by day."""

import datetime as dt
from collections import defaultdict

import pytest
from reelflow.plans.messages import utc_day, validated_messages
from reelflow.sources import tables
from reelflow.streaming import ratings
from reelflow.streaming.job import message_stream


@pytest.fixture(scope="module")
def pages(spark):
    import os

    return tables.chart_pages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.mark.parametrize("days", [1, 7, 40])
def test_rolling_quantiles(spark, sf001, tmp_path, days):
    folder, root = str(tmp_path / "messages"), str(tmp_path / "summaries")
    messages = tables.topic_messages(spark, sf001)
    messages.repartition(4).write.parquet(folder)
    for _ in range(2):  # the second run has no new messages
        ratings.summarise_ratings(message_stream(spark, folder, options={"maxFilesPerTrigger": "1"}), root)
    by_day = defaultdict(list)
    for day, rating in validated_messages(messages).filter("valid").select(utc_day("msg_time"), "rating").collect():
        by_day[day].append(rating)
    got = {r.day: r for r in ratings.rolling_quantiles(spark, root, days).collect()}
    assert set(got) == set(by_day)
    for day, row in got.items():
        period = [x for k in range(days) for x in by_day.get(day - dt.timedelta(days=k), [])]
        assert row.rows == len(period) and row.p10 <= row.p50 <= row.p90
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in period
            assert sum(x < value for x in period) <= (q + 0.01) * len(period)
            assert sum(x <= value for x in period) >= (q - 0.01) * len(period)
