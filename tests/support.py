"""Helpers for building test tables and comparing results with DuckDB."""

import io
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DecimalType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starloom.sources.schemas import SOURCE_TABLES
from starloom.warehouse.table import Table


def sample_folder(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_publishing(table: str) -> Iterator[None]:
    """Inject a failure before new rows are committed to ``table`` and assert the block raises."""
    original_publish = Table._publish

    def failing_publish(self, added, *args, **kwargs):
        if self.spec.name == table and added.folders:
            raise RuntimeError("stopped for the test")
        original_publish(self, added, *args, **kwargs)

    with patch.object(Table, "_publish", failing_publish), pytest.raises(
        Exception, match="stopped for the"
    ):
        yield


@contextmanager
def folders_read() -> Iterator[list[str]]:
    """Record the warehouse folders scanned within the block, as ``table/folder``."""
    original_scan, scanned_paths = Table._scan, []

    def recording_scan(self, folders):
        scanned_paths.extend(f"{self.spec.name}/{folder}" for folder in folders)
        return original_scan(self, folders)

    with patch.object(Table, "_scan", recording_scan):
        yield scanned_paths


@contextmanager
def results_ahead(
    spark: SparkSession, folder: str, request: pytest.FixtureRequest
) -> Iterator[dict[Callable, Future]]:
    """Run the ``query`` parameters of a module's selected tests concurrently, yielding futures.

    Query planning dominates runtime on small tables, so this saves most of the wall time.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    queries = dict.fromkeys(
        t.callspec.params["query"] for t in tests if "query" in t.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {q: pool.submit(lambda q=q: q(spark, folder).toArrow()) for q in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Omitted columns are null. Timestamps and decimals may be given as strings.
    """
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [_coerce_value(row, struct) for row in rows], to_arrow_schema(struct)
    )


def _coerce_value(value, data_type: DataType):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        field_values = (
            value if isinstance(value, Mapping) else dict(zip(data_type.names, value))
        )
        return {
            field.name: _coerce_value(field_values.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, TimestampType | TimestampNTZType) and isinstance(
        value, str
    ):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if isinstance(data_type, DecimalType) else value


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a test DataFrame. ``schema`` is a DDL string or the name of a source table."""
    schema = SOURCE_TABLES.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_source(spark: SparkSession, **tables: Iterable) -> dict[str, DataFrame]:
    """Build an in-memory source that maps the given table names to DataFrames."""
    return {name: make_df(spark, name, rows) for name, rows in tables.items()}


def add_file(folder: Path, table: str, rows: Iterable) -> None:
    """Append rows to a source table under ``folder`` as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark skips underscore-prefixed files, so a running stream never sees a partial write.
    temp_path = table_dir / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(SOURCE_TABLES[table], rows), temp_path)
    temp_path.rename(table_dir / temp_path.name[1:])


def write_source(folder: Path, **tables: Iterable) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are empty."""
    for name in SOURCE_TABLES:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_TABLES:
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a relative tolerance.
    """
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    if len(actual_rows) != len(expected_rows) or not all(
        map(_rows_equal, actual_rows, expected_rows)
    ):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"extra rows: {list(extra)[:3]}; missing rows: {list(missing)[:3]}"
        )


def _rows_equal(one: tuple, other: tuple) -> bool:
    return one == other or all(
        a == b
        or (isinstance(a, float) and b is not None and math.isclose(a, b, rel_tol=1e-7))
        for a, b in zip(one, other)
    )
