"""Film-key based snapshot queries against brute-force Python."""

import itertools
import os
import re
import unicodedata

import duckdb
import pytest
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(request):
    folder = os.path.join(data_root(), request.param)
    rows = duckdb.sql(
        f"SELECT title, image, year, rating, vote_count, plot FROM read_parquet('{folder}/chart_records.parquet')"
    ).fetchall()
    return folder, rows


def test_key_laws(spark):
    # Made-up titles covering case, accent form and spacing variants.
    titles = ["The  Paper Lighthouse", "the paper lighthouse ", "THE PAPER\tLIGHTHOUSE",
              "Señorita", "Señorita", "Ｔhe Paper Lighthouse", "", "   ", None]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    from reelflow.functions.records import film_key

    keys = [r.k for r in df.select(film_key("title").alias("k")).collect()]
    assert len(set(keys[:3] + [keys[5]])) == 1 and keys[3] == keys[4]
    assert keys[6] == "" and keys[7] == "" and keys[8] is None
    again = [r.k for r in spark.createDataFrame([(k,) for k in keys], "t string").select(film_key("t").alias("k")).collect()]
    assert again == keys


def _shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}
