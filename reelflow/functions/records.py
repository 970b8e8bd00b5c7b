"""Expressions over film records: decade, defaults, film key, JSON documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F, types as T

from reelflow.schema import DOCUMENT_FIELDS, RECORD_FIELDS

#: Values the streaming job fills in before it validates a record.
DEFAULT_TITLE = "Unknown"
DEFAULT_RATING = 0.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade(year: Column | str = "year", width: int = 10) -> Column:
    """Year truncated toward zero to a multiple of ``width``.

    Spark's ``%`` keeps the sign of the dividend, so ``y - y % 10`` truncates:
    1999 gives 1990, 1899 gives 1890 and -15 gives -10.  Null stays null.
    """
    y = _col(year).cast("int")
    return (y - y % F.lit(width)).cast("int")


def with_decade(df: DataFrame, width: int = 10) -> DataFrame:
    """Append ``decade`` to a frame holding ``year``; nothing else changes."""
    return df.withColumn("decade", decade("year", width))


def fill_defaults(df: DataFrame) -> DataFrame:
    """The streaming job's defaults: a null or NaN rating becomes 0.0 and a
    null title becomes 'Unknown'.  Empty and blank strings stay as they are."""
    return df.withColumns(
        {
            "rating": F.when(F.col("rating").isNull() | F.isnan("rating"), F.lit(DEFAULT_RATING))
            .otherwise(F.col("rating"))
            .cast("double"),
            "title": F.coalesce(F.col("title"), F.lit(DEFAULT_TITLE)),
        }
    )


@F.pandas_udf(T.StringType())
def _nfkc_lower_squeeze(titles: pd.Series) -> pd.Series:
    # NFKC has no JVM-side Spark function; everything else is vectorised str ops.
    return titles.str.normalize("NFKC").str.lower().str.split().str.join(" ")


def film_key(title: Column | str = "title") -> Column:
    """Normalised matching key of a title.

    NFKC normalisation, then Unicode default lower-casing, then outer white
    space removed and inner runs of white space collapsed to one space.  Case,
    composed/decomposed accents and spacing variants of one title share a key;
    the key is idempotent.  Null stays null; '' and blank titles give ''.

    Spark has no built-in NFKC, so this is one Arrow-batched pandas UDF over
    the title column only.
    """
    return _nfkc_lower_squeeze(_col(title))


def document_json(df: DataFrame, fields=DOCUMENT_FIELDS, keep_nulls: bool = False) -> Column:
    """The JSON text of a record or document.

    ``keep_nulls`` writes null fields as JSON null (topic messages); without
    it null fields are omitted (index documents).
    """
    return F.to_json(
        F.struct(*[F.col(f) for f in fields]),
        {"ignoreNullFields": "false" if keep_nulls else "true"},
    )


def record_columns(prefix: str | None = None) -> list[Column]:
    """The six record columns, optionally read from a struct column."""
    if prefix:
        return [F.col(f"{prefix}.{f}").alias(f) for f in RECORD_FIELDS]
    return [F.col(f) for f in RECORD_FIELDS]
