"""Keep one document per film in an index by sending only what has changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reelflow.functions.records import film_key
from reelflow.operators.joins import join_by_share
from reelflow.schema import DOCUMENT_FIELDS
from reelflow.sinks.store import write_changes
from reelflow.storage import ensure_checkpoint_dir

FILM = ["title_key", "year"]
_STATE = [f for f in DOCUMENT_FIELDS if f != "year"]


def new_document_id() -> Column:
    """The id of a film's first document, the same whenever it is made."""
    return F.concat(F.lit("film:"), F.sha2(F.concat_ws("\0", *FILM), 256))


def index_changes(films: DataFrame, docs: DataFrame) -> DataFrame:
    """What turns ``docs`` into one document per film that equals the film's state.

    ``films`` has title_key, year and the document fields; ``docs`` has doc_id,
    indexed_at and the document fields.  A film keeps its newest document.  Columns:
    title_key, year, doc_id, action and the film's state:

    * 'insert' for a film without documents (doc_id is null);
    * 'replace' for a kept document that differs from the state;
    * 'delete' for the film's other documents (the state is null).

    Documents of no film stay as they are, and so do films with an empty key.
    """
    films = films.filter(F.col("title_key") != "").select(*FILM, F.struct(*_STATE).alias("state"))
    keyed = docs.select("doc_id", "indexed_at", film_key("title").alias("title_key"), "year", F.struct(*_STATE).alias("stored"))
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = keyed.filter("title_key IS NOT NULL AND year IS NOT NULL").checkpoint()
    newest = keyed.groupBy(*FILM).agg(F.max(F.struct("indexed_at", "doc_id"))["doc_id"].alias("kept"), F.count("*").alias("documents"))
    known = films.join(newest, FILM, "left").checkpoint()

    placed = join_by_share(keyed, known.filter("kept IS NOT NULL"), FILM, "documents", keyed.count())
    action = F.when(F.col("doc_id") != F.col("kept"), "delete").when(~F.col("stored").eqNullSafe(F.col("state")), "replace")
    changed = placed.withColumn("action", action).filter("action IS NOT NULL").withColumn(
        "state", F.when(F.col("action") == "replace", F.col("state"))
    )
    missing = known.filter("kept IS NULL").withColumns({"doc_id": F.lit(None).cast("string"), "action": F.lit("insert")})
    columns = [*FILM, "doc_id", "action", "state"]
    return changed.select(columns).unionByName(missing.select(columns)).select(
        *FILM, "doc_id", "action", *[F.col(f"state.{f}").alias(f) for f in _STATE]
    )


def apply_changes(changes: DataFrame, index_path: str, write: str | None = None) -> None:
    """Send the changes to the index at ``index_path``, all in one commit.

    Inserted and replaced documents are as new as the session's clock.
    """
    write_changes(
        changes.select(
            F.coalesce("doc_id", new_document_id()).alias("doc_id"), (F.col("action") == "delete").alias("deleted"),
            F.current_timestamp().alias("indexed_at"), *DOCUMENT_FIELDS,
        ),
        index_path, write,
    )
