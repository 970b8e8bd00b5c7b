"""Removal of shared lines against SQL, with small buckets and odd lines."""

import random

import duckdb
import pytest

from reelflow.llm import line_runs


def _compare(spark, folder):
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet{'' if folder.endswith('1') else '/*.parquet'}')")
    want = sorted(duckdb.sql(line_runs.DOCUMENTS_WITHOUT_SHARED_LINES_SQL).fetchall())
    got = sorted(map(tuple, line_runs.documents_without_shared_lines(spark, folder).collect()))
    assert got == want
    return sum(r[2] for r in want)


def test_given_documents(spark, sf0001):
    assert _compare(spark, sf0001) > 0


def test_odd_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_runs, "BUCKET_ENTRIES", 20)
    rng = random.Random(8)
    lines = [f"{i} " + "shared wordS é" * 4 for i in range(30)] + ["x" * 39, "y" * 40, "", " \t", "z" * 38 + "é" * 2]
    odd = lambda line: rng.choice(["", " ", "\t\x0b"]) + (line.upper() if rng.random() < 0.3 and line.isascii() else line) + rng.choice(["", "\r", " \x0c"])
    made = [(i, "\n".join(odd(rng.choice(lines)) for _ in range(rng.randint(1, 12))), "k", 1) for i in range(200)]
    made += [(500, None, "k", 1), (501, "", "k", 1), (502, "\n\n", "k", 1), (503, "\n".join(lines * 400), "k", 1)]
    docs = spark.createDataFrame(made, "doc_id long, text string, key string, place int").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert _compare(spark, str(tmp_path)) > 500


def test_rows_without_an_id_or_with_the_same_one(spark, tmp_path):
    line = "a line that is long enough to be compared with others"
    made = [(None, line), (None, line), (1, line), (2, line), (3, line), (4, f"{line}\nend"), (4, f"start\n{line}\n{line}")]
    got = line_runs.drop_shared_lines(spark.createDataFrame(made, "doc_id long, text string"), str(tmp_path / "index"))
    left = sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect())
    assert left == [(0, "", 1), (0, "", 1), (1, "", 1), (2, "", 1), (3, "", 1), (4, f"{line}\nend", 0), (4, f"start\n{line}\n{line}", 0)]


def test_empty_table(spark, tmp_path):
    assert line_runs.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "index")).count() == 0


def test_runs_hold_each_line_once(spark, tmp_path):
    index = line_runs.LineIndex(spark, str(tmp_path), 2)
    for batch in range(5):
        rows = spark.range(batch * 40, batch * 40 + 100).selectExpr(f"{batch} AS doc_id", "id AS hash", "-id AS second_hash")
        index.add(rows)
    runs = [spark.table(r).select("hash") for r in index._runs()]
    assert len(runs) == 3 and sorted(r.hash for run in runs for r in run.collect()) == list(range(260))
    assert index.shared(3).count() == 60 and index.shared(4).count() == 0
    index.forget()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_")]
