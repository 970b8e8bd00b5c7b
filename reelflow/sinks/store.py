"""A document store that shows each write whole or not at all, as a Spark data source.

``changes.write.format("document_store")`` takes rows that insert, replace or delete
documents by id.  Every task writes its rows to a file of its own, and none of them can
be seen yet.  Only when all tasks have succeeded does the driver add one small commit
file that lists them; a write that fails leaves no trace in any reader's result.  A write
with the name of an earlier one adds nothing, so a job that is run again is safe.

Readers take the files that commits list and, of each document, its latest version.
Plain Parquet scans do that, so filters and column pruning work as usual.  One job at a
time may write to a store.

    <path>/commits/<version>.json    the files of one write
    <path>/data/<write>/<file>       their rows
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from reelflow.storage import new_run_id

FORMAT = "document_store"
#: Columns of a change besides the document's fields.
ID, DELETED = "doc_id", "deleted"
_VERSION = "_version"


@dataclass
class _WrittenFile(WriterCommitMessage):
    path: str | None
    rows: int


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _commits(path: str) -> list[dict]:
    """All commits in order; their number is that of the writes, not of the documents."""
    files, root = _open(path)
    listed = files.get_file_info(pyarrow.fs.FileSelector(f"{root}/commits", allow_not_found=True))
    commits = []
    for info in sorted(listed, key=lambda i: i.base_name):
        if info.base_name.endswith(".json"):
            with files.open_input_stream(info.path) as stream:
                commits.append(json.loads(stream.read()))
    return commits


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str, name: str):
        self.path, self.name = path, name
        commits = _commits(path)
        self.done = any(c["name"] == name for c in commits)
        self.version = max((c["version"] for c in commits), default=0) + 1
        self.folder = f"data/{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WrittenFile:
        files, root = _open(self.path)
        name, writer, rows = f"{self.folder}/{uuid.uuid4().hex}.parquet", None, 0
        try:
            for batch in iterator:
                if self.done or not batch.num_rows:
                    continue
                table = pa.Table.from_batches([batch])
                table = table.append_column(_VERSION, pa.array([self.version] * len(table), pa.int64()))
                if writer is None:
                    files.create_dir(f"{root}/{self.folder}", recursive=True)
                    writer = pyarrow.parquet.ParquetWriter(f"{root}/{name}", table.schema, filesystem=files)
                writer.write_table(table)
                rows += len(table)
        finally:
            if writer is not None:
                writer.close()
        return _WrittenFile(name if rows else None, rows)

    def commit(self, messages: list[_WrittenFile | None]) -> None:
        if self.done:
            return
        written = [m for m in messages if m is not None and m.path]
        commit = {"name": self.name, "version": self.version, "rows": sum(m.rows for m in written), "files": [m.path for m in written]}
        files, root = _open(self.path)
        files.create_dir(f"{root}/commits", recursive=True)
        # Moved into place once it is complete, so that nobody reads half a commit.
        unfinished = f"{root}/commits/{uuid.uuid4().hex}.unfinished"
        with files.open_output_stream(unfinished) as stream:
            stream.write(json.dumps(commit).encode())
        files.move(unfinished, f"{root}/commits/{self.version:012d}.json")

    def abort(self, messages: list[_WrittenFile | None]) -> None:
        """Remove what the failed write's own tasks have left."""
        files, root = _open(self.path)
        if files.get_file_info(f"{root}/{self.folder}").type != pyarrow.fs.FileType.NotFound:
            files.delete_dir(f"{root}/{self.folder}")


class DocumentStore(DataSource):
    """Options: ``path``, and ``write`` for the name of the write."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def writer(self, schema: T.StructType, overwrite: bool) -> _Writer:
        if overwrite:
            raise ValueError("a document store takes changes only: use mode('append')")
        if not {ID, DELETED} <= set(schema.fieldNames()):
            raise ValueError(f"changes need the columns {ID} and {DELETED}")
        return _Writer(self.options["path"].rstrip("/"), self.options.get("write") or new_run_id())


def write_changes(changes: DataFrame, path: str, write: str | None = None) -> None:
    """Apply rows of (doc_id, deleted, fields ...) to the store in one commit.

    A row replaces the document with its id, or deletes it where ``deleted`` is true; an
    id may come once in a write.  ``write`` names the write: one that has been committed
    under this name already is not applied again.
    """
    changes.sparkSession.dataSource.register(DocumentStore)
    writer = changes.write.format(FORMAT).mode("append").option("path", path)
    (writer.option("write", write) if write else writer).save()


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The store's documents with the columns of ``schema``, each in its latest version."""
    listed = [f"{path.rstrip('/')}/{name}" for commit in _commits(path.rstrip("/")) for name in commit["files"]]
    if not listed:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(DELETED, T.BooleanType()), T.StructField(_VERSION, T.LongType())])
    rows = spark.read.schema(stored).parquet(*listed)
    fields = [f for f in schema.fieldNames() if f != ID]
    latest = rows.groupBy(ID).agg(F.max_by(F.struct(DELETED, *fields), _VERSION).alias("d"))
    return latest.filter(~F.col(f"d.{DELETED}")).select(*[ID if f == ID else F.col(f"d.{f}").alias(f) for f in schema.fieldNames()])
