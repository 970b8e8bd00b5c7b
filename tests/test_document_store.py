"""The document store shows whole writes only; the stream index follows the film table."""

import os

import pytest
from pyspark.sql import functions as F, types as T

from reelflow.operators.index_sync import index_changes
from reelflow.plans import index as IX
from reelflow.plans.messages import upsert_latest_film_state
from reelflow.sinks.store import read_documents, write_changes

SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("n", T.LongType())])


def _changes(spark, rows):
    return spark.createDataFrame(rows, "doc_id string, n long, deleted boolean").repartition(3)


def _stored(spark, path):
    return {r.doc_id: r.n for r in read_documents(spark, path, SCHEMA).collect()}


def test_changes_replace_and_delete(spark, tmp_path):
    path = str(tmp_path / "store")
    assert _stored(spark, path) == {}
    write_changes(_changes(spark, [("a", 1, False), ("b", 2, False), ("c", None, False)]), path)
    write_changes(_changes(spark, [("a", 5, False), ("b", None, True), ("d", 4, False)]), path)
    assert _stored(spark, path) == {"a": 5, "c": None, "d": 4}
    write_changes(_changes(spark, []), path)
    write_changes(_changes(spark, [("b", 7, False)]), path)
    assert _stored(spark, path) == {"a": 5, "b": 7, "c": None, "d": 4}


def test_a_task_that_fails_midway_leaves_nothing_visible(spark, tmp_path):
    path = str(tmp_path / "store")
    write_changes(_changes(spark, [("a", 1, False)]), path)
    rows = spark.range(0, 4000, numPartitions=4)
    failing = rows.select(
        F.col("id").cast("string").alias("doc_id"), F.when(F.col("id") == 3999, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long").alias("n"),
        F.lit(False).alias("deleted"),
    )
    with pytest.raises(Exception, match="made up"):
        write_changes(failing, path)
    assert _stored(spark, path) == {"a": 1}
    assert len(os.listdir(f"{path}/data")) == 1  # the failed write has cleaned up


def test_a_write_with_a_known_name_adds_nothing(spark, tmp_path):
    path = str(tmp_path / "store")
    write_changes(_changes(spark, [("a", 1, False)]), path, "batch-0")
    write_changes(_changes(spark, [("a", 2, False), ("b", 2, False)]), path, "batch-0")
    assert _stored(spark, path) == {"a": 1}


FILMS = "title_key string, year int, title string, image string, rating double, vote_count int, plot string, decade int"
DOCS = "doc_id string, indexed_at timestamp, title string, image string, year int, rating double, vote_count int, plot string, decade int"


def test_changes_of_an_index(spark):
    film = lambda key, title, plot="p": (key, 1994, title, "i", 9.0, 5, plot, 1990)
    doc = lambda i, day, title, plot="p", year=1994: (i, f"2024-01-{day:02d}", title, "i", year, 9.0, 5, plot, 1990)
    films = spark.createDataFrame([film("a b", "A b"), film("new", "New"), film("same", "Same"), film("", "")], FILMS)
    docs = spark.createDataFrame(
        [doc("1", 1, "A  B"), doc("2", 2, "A b", "old"), doc("3", 2, "A b", None), doc("4", 1, "Same"), doc("5", 1, "Other"), doc("6", 1, None), doc("7", 1, "Same", year=None)],
        DOCS.replace("timestamp", "string"),
    ).withColumn("indexed_at", F.to_timestamp("indexed_at"))
    got = {(r.title_key, r.doc_id, r.action, r.plot) for r in index_changes(films, docs).collect()}
    assert got == {("a b", "1", "delete", None), ("a b", "2", "delete", None), ("a b", "3", "replace", "p"), ("new", None, "insert", "p")}


def test_synchronised_index_equals_the_films(spark, sf001, tmp_path):
    films = upsert_latest_film_state(spark, sf001).filter("title_key <> ''").cache()
    docs = IX._docs(spark, sf001).filter("index_name = 'films_stream'").drop("index_name")
    path = str(tmp_path / "index")
    write_changes(docs.withColumn("deleted", F.lit(False)), path)
    assert IX.sync_index(films, path).count() > 0
    assert IX.sync_index(films, path).count() == 0
    fields = ["title", "image", "year", "rating", "vote_count", "plot", "decade"]
    held = read_documents(spark, path, IX._STORED).select(fields)
    assert films.select(fields).exceptAll(held).count() == 0
