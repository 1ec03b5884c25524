"""File and database sources for the operational tables.

Jobs look up tables by name, as in ``source["pedidos"]``, so a dict of DataFrames is a valid source.
"""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType, StructType

from starloom.runtime import checkpoint
from starloom.sources.files import exists
from starloom.sources.query_text import build_query_options
from starloom.sources.schemas import SOURCE_TABLES


class Source(Protocol):
    """Provides operational tables by name, each with its declared schema."""

    def __getitem__(self, table: str, /) -> DataFrame: ...


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them, failing if a column is missing."""
    fields = StructType.fromDDL(schema)
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields
    )
    return df.selectExpr(*casts)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file or a folder, picking up new files as they are added."""
    if not exists(spark, path):
        raise FileNotFoundError(path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source treats a plain path as a folder; a glob can also match a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


@dataclass(frozen=True)
class FolderSource:
    """Reads a folder with one Parquet file or subfolder per table, named ``<table>.parquet``.

    The Parquet reader fills missing columns with nulls. ``check_columns`` raises an error instead,
    at the cost of one small Spark job per table.
    """

    spark: SparkSession
    folder: str
    check_columns: bool = False

    def __getitem__(self, table: str) -> DataFrame:
        if self.check_columns:
            return conform_to_schema(
                self.spark.read.parquet(self.path(table)), SOURCE_TABLES[table]
            )
        return self.spark.read.schema(SOURCE_TABLES[table]).parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.folder}/{table}.parquet"

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        return stream_files(
            self.spark, self.path(table), SOURCE_TABLES[table], files_per_batch
        )


@dataclass(frozen=True)
class JdbcSource:
    """Reads tables over ``connections`` parallel JDBC connections, partitioned by ID column.

    ``names`` maps logical to physical table names where they differ, for example to reach another
    database on the same server. ``options`` holds JDBC reader options, including the credentials.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    fetch_size: int = 50_000

    def __getitem__(self, table: str) -> DataFrame:
        return self.read_table(self.names.get(table, table), SOURCE_TABLES[table])

    def read_table(self, table: str, schema: str) -> DataFrame:
        """Read a table, range-partitioned on the schema's first integer column.

        Filters are pushed down to the database.
        """
        df = self._reader().option("dbtable", table).load()
        db_columns = {name.lower(): name for name in df.columns}
        declared_schema = conform_to_schema(df, schema).schema
        int_columns = [
            db_columns[f.name.lower()]
            for f in declared_schema
            if isinstance(f.dataType, IntegralType)
        ]
        low, high = (
            self._bounds(table, int_columns[0])
            if int_columns and self.connections > 1
            else (None, None)
        )
        if low is not None:
            df = self._reader().load(
                dbtable=table,
                partitionColumn=int_columns[0],
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        return conform_to_schema(df, schema)

    def read_query(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a query in the database and read the result over a single connection."""
        return self._reader().load(
            **build_query_options(self.url, query, parameters or {})
        )

    def execute(self, statement: str) -> None:
        """Run a statement that returns no rows."""
        jvm = self.spark._jvm
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "query": statement}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            scala_options
        )
        with closing(
            self._dialect().createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.createStatement().execute(statement)

    def _bounds(self, table: str, key: str) -> tuple:
        """Query the key's min and max in the database.

        Aggregating in Spark would fetch the whole column over a single connection.
        """
        quoted_key = self._dialect().quoteIdentifier(key)
        query = (
            f"SELECT MIN({quoted_key}) AS low, MAX({quoted_key}) AS high FROM {table}"
        )
        return self._reader().option("query", query).load().first()

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _reader(self) -> DataFrameReader:
        options = {
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": True,
            **self.options,
        }
        return self.spark.read.format("jdbc").options(url=self.url, **options)


@dataclass(frozen=True)
class RoutedSource:
    """Reads each table from its source in ``routes``, falling back to ``default``."""

    default: Source
    routes: Mapping[str, Source]

    def __getitem__(self, table: str) -> DataFrame:
        return self.routes.get(table, self.default)[table]


class SnapshotSource:
    """Provides repeatable reads for jobs that read a source table more than once.

    A live database can change between reads, so each table is checkpointed on first access.
    File-backed tables are not checkpointed.
    """

    def __init__(self, source: Source):
        self._source = source
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            df = self._source[table]
            self._tables[table] = df if df.inputFiles() else checkpoint(df)
        return self._tables[table]
