"""Fixture that writes the input tables for the predefined queries."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import make_arrow_table


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_tables(rows, benchmark=()):
        benchmark_table = make_arrow_table("item_id long, text string", benchmark)
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
        )
        pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write_tables
