"""Extract operational data by query, by year, in pages, or incrementally by high-water mark."""

import logging
import re
from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from starloom.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from starloom.jobs.audit import LoadError
from starloom.operators.ordered import nulls_last
from starloom.operators.paging import page, paginate
from starloom.plans.fact import build_sales_extract, join_order_lines
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import scratch_folder
from starloom.sources.files import write_folder
from starloom.sources.operational import FolderSource, JdbcSource, Source
from starloom.sources.query_text import strip_trailing_semicolon
from starloom.sources.schemas import SOURCE_TABLES
from starloom.warehouse.table import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

PAGE_SIZE = 50_000


def extract_query(
    spark: SparkSession,
    source: Source,
    query: str,
    parameters: Mapping[str, object],
    output_dir: str,
    *,
    in_database: bool = False,
) -> tuple[DataFrame, int]:
    """Write a query's result to a new directory and return the written data and its row count.

    The query references source tables and ``:name`` parameters. By default it runs as Spark SQL
    over parallel reads of those tables. With ``in_database`` it is pushed down to the database and
    must use that database's dialect.
    """
    if not in_database:
        result = _run_on_spark(
            spark, source, strip_trailing_semicolon(query), parameters
        )
    elif isinstance(source, JdbcSource):
        result = source.read_query(query, parameters)
    else:
        raise ValueError("only a database can run a query itself")
    written = write_folder(result, output_dir)
    row_count = written.count()
    log.info("extracted %d rows to %s", row_count, output_dir)
    return written, row_count


def _run_on_spark(
    spark: SparkSession, source: Source, query: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run the query with its source tables bound as CTEs, leaving no temp views in the session."""
    tables = {
        name: source[name]
        for name in SOURCE_TABLES
        if re.search(rf"(?i)\b{name}\b", query)
    }
    if not tables:
        raise ValueError("the query names no source table")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", dict(parameters), **tables
    )


def extract_order_lines(source: Source, year: int, output_dir: str) -> DataFrame:
    """Write one year's lines to a new directory with their order, product group and gross amounts."""
    return write_folder(
        build_sales_extract(join_order_lines(source, [year])), output_dir
    )


def extract_pages(
    rows: DataFrame, key: str, output_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate a table by ``key`` and write it to a new directory, partitioned by page.

    Row counts are reconciled with the source to detect a table that changed during the extract.
    """
    source_count = rows.count()
    written = write_folder(
        paginate(rows, [key], page_size), output_dir, partition_by=["page_num"]
    )
    if (row_count := written.count()) != source_count:
        raise LoadError(
            f"copied {row_count} rows to {output_dir}, but the source had {source_count}"
        )
    return written.select(
        key, "row_num", "page_num", *(name for name in rows.columns if name != key)
    )


def extract_increment(
    rows: DataFrame, watermark_column: str, warehouse: Warehouse, table_name: str
) -> Table:
    """Append the rows whose ``watermark_column`` exceeds the previous run's high-water mark.

    Each row records its ``run_num`` and that run's starting watermark (``mark_before``). The new
    watermark is committed atomically with the rows. The filter is pushed down to the source.
    """
    watermark_schema = StructType([rows.schema[watermark_column]])
    watermark_type = watermark_schema[watermark_column].dataType.simpleString()
    schema = (
        f"{rows.schema.toNullable().toDDL()}, run_num int, mark_before {watermark_type}"
    )
    table = warehouse.create(TableSpec(table_name, schema, sort_by=(watermark_column,)))
    metadata = table.notes
    run_num = metadata.get("runs", 0) + 1
    stored_watermark = metadata.get("mark", "{}")
    watermark = from_json(
        lit(stored_watermark), watermark_schema, MICROSECOND_TIMESTAMP_OPTIONS
    )[watermark_column]

    new_rows = rows.dropna(subset=[watermark_column]).where(
        watermark.isNull() | (col(watermark_column) > watermark)
    )
    staged = table.stage(
        new_rows.withColumns({"run_num": lit(run_num), "mark_before": watermark})
    )
    max_value = struct(
        coalesce(F.max(watermark_column), watermark).alias(watermark_column)
    )
    (new_watermark,) = (
        table.read_folders(staged.folders)
        .agg(to_json(max_value, MICROSECOND_TIMESTAMP_OPTIONS))
        .first()
    )
    table.append(staged, {"runs": run_num, "mark": new_watermark})
    return table


def order_lines_extract(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Extract and return one year's joined order lines."""
    return extract_order_lines(
        FolderSource(spark, data_dir), year, scratch_folder(spark, "lines")
    )


def sales_query_extract(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Extract one year of sales lines with their allocated discounts using ``sales_lines.sql``."""
    query = files(__package__).joinpath("sales_lines.sql").read_text(encoding="utf-8")
    source = FolderSource(spark, data_dir)
    output_dir = scratch_folder(spark, "sales-lines")
    return extract_query(spark, source, query, {"ano": year}, output_dir)[0]


def orders_paged_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and return all orders with their row and page numbers."""
    orders = FolderSource(spark, data_dir)["pedidos"]
    return extract_pages(orders, "pedido", scratch_folder(spark, "pages"))


def customer_page(
    spark: SparkSession, data_dir: str, offset: int = 100, size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of raw customers, sorted by every column to break ties on duplicate ids."""
    customers = FolderSource(spark, data_dir)["cliente"]
    order_by = ["id_cliente", *nulls_last("cpf_cnpj", "nome_fantasia", "razao_social")]
    return page(customers, order_by, offset, size).select("row_num", *customers.columns)
