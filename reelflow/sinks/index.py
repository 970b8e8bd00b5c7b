"""The search index as a Spark sink.

Documents are written from the executors in bulk by ``DataFrameWriter``;
nothing is collected to the driver.  Two delivery modes exist:

* ``append`` - documents without ids; every run adds documents (the batch
  job).  Null fields are omitted from each document.
* ``write_batch`` - documents with ids derived from message coordinates,
  written per micro-batch so that a replayed batch replaces its own output
  and never duplicates it (the streaming job).

``format="json"`` keeps each index as a folder of JSON documents, one
sub-folder per write, which is what tests and local runs use.  Any other
format (for example the Elasticsearch Spark connector,
``org.elasticsearch.spark.sql``) receives the documents and ``options``
unchanged; with it, ``es.resource`` names the index and ``es.mapping.id`` the
id column.  Only the JSON form is exercised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from reelflow.schema import DOCUMENT_SCHEMA, MESSAGE_COORDINATES
from reelflow.storage import read_if_present


def document_id(*coords: str) -> F.Column:
    """Stable document id of a message: its topic, partition and offset."""
    cols = coords or MESSAGE_COORDINATES
    return F.concat_ws(":", *[F.col(c).cast("string") for c in cols])


class SearchIndex:
    def __init__(self, root: str, format: str = "json", options: dict | None = None):
        self.root = root.rstrip("/")
        self.format = format
        self.options = dict(options or {})

    def _path(self, index_name: str) -> str:
        return f"{self.root}/{index_name}"

    def append(self, docs: DataFrame, index_name: str, write_id: str) -> str:
        """Append ``docs`` (null fields omitted) as one delivery; return where."""
        if self.format == "json":
            path = f"{self._path(index_name)}/write={write_id}"
            docs.write.mode("append").option("ignoreNullFields", "true").json(path)
            return path
        (
            docs.write.format(self.format)
            .options(**{"es.resource": index_name, **self.options})
            .mode("append")
            .save()
        )
        return index_name

    def write_batch(self, docs: DataFrame, index_name: str, batch_id: int | str, id_column: str = "doc_id") -> None:
        """Write one micro-batch of documents keyed by ``id_column``.

        Re-running the same batch id replaces that batch's documents.  A batch id
        that starts with ``backfill-`` holds documents that replace those of other
        batches with the same id.
        """
        if self.format == "json":
            path = f"{self._path(index_name)}/batch_id={batch_id}"
            docs.write.mode("overwrite").option("ignoreNullFields", "true").json(path)
            return
        (
            docs.write.format(self.format)
            .options(**{"es.resource": index_name, "es.mapping.id": id_column, **self.options})
            .mode("append")
            .save()
        )

    def replace(self, docs: DataFrame, index_name: str, id_column: str) -> None:
        """Make the index hold exactly ``docs``."""
        if self.format == "json":
            whole = docs.write.mode("overwrite").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            whole.json(f"{self._path(index_name)}/write=whole")
            return
        (
            docs.write.format(self.format)
            .options(**{"es.resource": index_name, "es.mapping.id": id_column, **self.options})
            .mode("overwrite")
            .save()
        )

    def delete(self, ids: DataFrame, index_name: str, write_id: str) -> None:
        """Delete the documents whose ids the column ``doc_id`` lists, for good."""
        if self.format == "json":
            ids.select("doc_id").write.mode("overwrite").parquet(f"{self.root}/deleted/{index_name}/write={write_id}")
            return
        (
            ids.select("doc_id").write.format(self.format)
            .options(**{"es.resource": index_name, "es.mapping.id": "doc_id", "es.write.operation": "delete", **self.options})
            .mode("append")
            .save()
        )

    def read(self, spark: SparkSession, index_name: str, schema: T.StructType = DOCUMENT_SCHEMA) -> DataFrame:
        """All documents of an index, an omitted field read as null.

        Of a backfilled document only the last backfill is read.
        """
        if self.format != "json":
            return spark.read.format(self.format).options(**{"es.resource": index_name, **self.options}).schema(schema).load()
        names = schema.fieldNames()
        stored = schema if "doc_id" in names else T.StructType([*schema.fields, T.StructField("doc_id", T.StringType())])
        path = self._path(index_name)

        def load(folders: str) -> DataFrame:
            return spark.read.schema(stored).option("basePath", path).json(f"{path}/{folders}")

        redone = read_if_present(lambda: load("batch_id=backfill-*"))
        if redone is None:
            docs = load("*")
        else:
            last = Window.partitionBy("doc_id").orderBy(
                F.desc("_metadata.file_modification_time"), F.desc("_metadata.file_path")
            )
            docs = redone.withColumn("_age", F.row_number().over(last)).filter("_age = 1").select(*stored.fieldNames())
            live = read_if_present(lambda: load("{write=*,batch_id=[0-9]*}"))
            if live is not None:
                docs = docs.unionByName(live.select(*docs.columns).join(redone.select("doc_id"), "doc_id", "left_anti"))
        deleted = read_if_present(lambda: spark.read.parquet(f"{self.root}/deleted/{index_name}"))
        if deleted is not None:
            docs = docs.join(deleted.select("doc_id"), "doc_id", "left_anti")
        return docs.select(*names)
