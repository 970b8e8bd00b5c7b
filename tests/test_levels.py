"""A table merged batch by batch in levels, against plain sums."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

from reelflow.streaming.levels import merge_batch, read_merged


def _sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def _read(spark, path):
    return {r.key: r.n for r in read_merged(spark, path, _sums).collect()}


def test_batches_count_once_whatever_is_run_again(spark, tmp_path):
    path, want, rng = str(tmp_path / "table"), Counter(), random.Random(3)
    assert read_merged(spark, path, _sums) is None
    for batch_id in (0, 1, 2, 3, 4, 7, 8, 9, 10):  # 5 and 6 had no rows
        batch = Counter(rng.choices("abcdefgh", k=rng.randint(1, 9))) if batch_id != 4 else Counter()
        rows = spark.createDataFrame(list(batch.items()), "key string, n long")
        for _ in range(1 + batch_id % 3):  # some batches are run again
            merge_batch(rows, batch_id, path, _sums)
        want += batch
        assert _read(spark, path) == want
    merge_batch(rows, 2, path, _sums)  # long since in the table
    assert _read(spark, path) == want


def test_a_batch_rewrites_few_rows(spark, tmp_path):
    path, written = str(tmp_path / "table"), 0

    def counted(rows):
        nonlocal written
        written += rows.count()
        return _sums(rows)

    for batch_id in range(8):
        merge_batch(spark.createDataFrame([(str(batch_id), 1)], "key string, n long"), batch_id, path, counted)
    assert written == 1 + 2 + 1 + 4 + 1 + 2 + 1 + 8  # rewriting the whole table each time would take 36
    assert len(_read(spark, path)) == 8
    assert sorted(os.listdir(path)) == ["level=0", "level=1", "level=2", "level=3"]
