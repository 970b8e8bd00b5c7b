"""The snapshot table of records: read in parallel, replace in one commit.

Two backends share one interface:

* ``JdbcSnapshotTable`` - the SQL database the records live in.  Reads are
  split into parallel range partitions on a numeric column; a refresh loads a
  staging table in parallel from the executors, then swaps its rows into the
  real table inside one database transaction, so readers see either the old
  or the new rows and a failed refresh keeps the old ones.  This needs the
  database's JDBC driver on the classpath and is not exercised here.
* ``CatalogSnapshotTable`` - a Spark catalog table over Parquet.  A refresh
  writes the new rows to a fresh folder and then points the table at it with
  one catalog update; a failed write never reaches that update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelflow.schema import RECORD_SCHEMA

#: Column types as PostgreSQL names them.
_DATABASE_TYPES = {"string": "TEXT", "int": "INTEGER", "double": "DOUBLE PRECISION"}

_DDL = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in RECORD_SCHEMA.fields)


def _declared(df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields])


class CatalogSnapshotTable:
    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")

    def create_if_missing(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({_DDL}) USING parquet LOCATION '{self.root}/version=initial'"
        )

    def replace(self, records: DataFrame) -> None:
        """Make the table hold exactly ``records`` (empty input empties it)."""
        self.create_if_missing()
        location = f"{self.root}/version={uuid.uuid4().hex}"
        _declared(records).write.mode("errorifexists").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{location}'")

    def read(self, view_name: str | None = None) -> DataFrame:
        df = _declared(self.spark.table(self.name))
        if view_name:
            df.createOrReplaceTempView(view_name)
        return df


class JdbcSnapshotTable:
    def __init__(self, spark: SparkSession, url: str, table: str, properties: dict | None = None):
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def read_options(
        self, partition_column: str = "year", lower_bound: int = 1900, upper_bound: int = 2026, num_partitions: int = 32
    ) -> dict[str, str]:
        """Options of a read in parallel ranges of ``partition_column``.

        The bounds only place the cuts: rows outside them, and nulls, are read too.
        """
        return {
            **self.properties,
            "url": self.url,
            "dbtable": self.table,
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        }

    def create_statement(self) -> str:
        columns = ", ".join(f"{f.name} {_DATABASE_TYPES[f.dataType.simpleString()]}" for f in RECORD_SCHEMA.fields)
        return f"CREATE TABLE IF NOT EXISTS {self.table} ({columns})"

    def read(self, view_name: str | None = None, **ranges) -> DataFrame:
        """Read the whole table in parallel; ``ranges`` as in ``read_options``."""
        df = _declared(self.spark.read.format("jdbc").options(**self.read_options(**ranges)).load())
        if view_name:
            df.createOrReplaceTempView(view_name)
        return df

    def replace(self, records: DataFrame, staging_suffix: str = "_staging") -> None:
        """Load a staging table in parallel, then swap rows in one commit."""
        staging = self.table + staging_suffix
        (
            _declared(records)
            .write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", staging)
            .options(**self.properties)
            .mode("overwrite")
            .save()
        )
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(self.url, props)
        try:
            conn.setAutoCommit(False)
            stmt = conn.createStatement()
            stmt.executeUpdate(self.create_statement())
            stmt.executeUpdate(f"DELETE FROM {self.table}")
            cols = ", ".join(RECORD_SCHEMA.fieldNames())
            stmt.executeUpdate(f"INSERT INTO {self.table} ({cols}) SELECT {cols} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()
