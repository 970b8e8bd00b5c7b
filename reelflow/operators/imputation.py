"""Predict a missing rating from the ratings the same film, decade and whole
catalogue already have.

The model is a back-off of group means, learned with three aggregations:

* the film's mean rating over its valid observations (same title key and
  year), when the film has been seen;
* else the mean rating of its decade;
* else the mean of all valid ratings.

Film ratings drift slowly between chart fetches, so the film mean is a far
better guess than 0.0 (the stream's fill value, which rejects the row).  The
lookups are equi-joins on small aggregated tables; Spark broadcasts them
when their measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelflow.storage import ensure_checkpoint_dir


def fit(training: DataFrame) -> dict[str, DataFrame]:
    """Group means from rows with ``title_key``, ``year``, ``decade`` and a
    usable ``rating``.

    The rows are read once, for the sums per film; the wider means come from these.
    """
    ensure_checkpoint_dir(training.sparkSession)
    usable = training.filter(F.col("rating").isNotNull() & ~F.isnan("rating"))
    films = usable.groupBy("title_key", "year", "decade").agg(F.sum("rating").alias("total"), F.count("*").alias("n")).checkpoint()

    def means(name: str, *by: str) -> DataFrame:
        return films.groupBy(*by).agg((F.sum("total") / F.sum("n")).alias(name))

    return {"film": means("film_mean", "title_key", "year"), "decade": means("decade_mean", "decade"), "global": means("global_mean")}


def predict(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Add ``predicted_rating`` and ``basis`` ('film', 'decade' or 'global')."""
    joined = (
        rows.join(model["film"], ["title_key", "year"], "left")
        .join(model["decade"], ["decade"], "left")
        .withColumn("global_mean", model["global"].select("global_mean").scalar())
    )
    basis = (
        F.when(F.col("film_mean").isNotNull(), F.lit("film"))
        .when(F.col("decade_mean").isNotNull(), F.lit("decade"))
        .when(F.col("global_mean").isNotNull(), F.lit("global"))
    )
    pred = F.coalesce("film_mean", "decade_mean", "global_mean")
    return joined.withColumn("predicted_rating", F.round(pred, 1)).withColumn("basis", basis).drop(
        "film_mean", "decade_mean", "global_mean"
    )
