"""Tests for dimension loads, the full refresh, extracts and exports. All names are synthetic."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from starloom.jobs import exports, extracts
from starloom.jobs.audit import LoadError
from starloom.jobs.dimensions import DimensionLoader, merge_batch
from starloom.jobs.exports_sql import FLAT_SALES
from starloom.jobs.fact_sql import FACT_OF_2025
from starloom.jobs.refresh import LOAD_AUDITS, refresh
from starloom.jobs.refresh_sql import LOAD_COUNTS
from starloom.plans import dimensions
from starloom.plans.fact import sales_fact
from starloom.plans.star import PlannedStar, StoredStarSchema
from starloom.sources.operational import FolderSource, RoutedSource
from starloom.warehouse import star
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    folders_read,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_folder,
    make_source,
    stopped_before_publishing,
    write_source,
)

EMPLOYEES = [(1, "Rui Lima"), (2, "Eva Lima"), (3, None), (4, "  "), (4, "  ")]


def test_product_load_builds_descriptions_and_deduplicates_ids(spark, warehouse):
    source = make_source(
        spark,
        skus=[
            (1, 1, 0, 1, 1, "M", "5.32"),
            (2, 1, 0, None, 404, "M", None),
            (3, 1, 0, 2, None, None, 0),
            (4, 2, 0, 1, 1, "M", 1),
            (5, 404, 0, 1, 1, "M", 1),
        ],
        produtos=[(1, "Camisa"), (1, "Camiseta"), (1, None), (2, None)],
        cores=[(1, "Azul"), (1, "Azul Claro"), (2, None), (2, "Verde")],
        unidades=[(1, None), (1, "UN "), (1, "UND")],
    )
    loader = DimensionLoader(source, warehouse)
    loader.products()
    audit = loader.products()
    assert audit.source_rows == dimensions.catalogue(source).count()
    assert (audit.stored_rows, audit.table_rows) == (4, 4)
    assert collect_sorted_rows(
        warehouse.read(star.PRODUCTS).select("id", "descricao", "unidade")
    ) == [
        (1, "Camisa Azul Claro M", "UN"),
        (2, "Camisa  M", ""),
        (3, "Camisa", ""),
        (4, "", "UN"),
    ]


def test_salespeople_load_retains_history_and_pseudonymises_by_default(
    spark, warehouse
):
    source = make_source(spark, funcionario=EMPLOYEES)
    audit = DimensionLoader(
        source, warehouse, datetime(2025, 1, 1, tzinfo=UTC)
    ).salespeople()
    assert (audit.source_rows, audit.duplicate_rows, audit.colliding_labels) == (
        5,
        1,
        2,
    )
    expected_names = ["VENDEDOR Lima", "VENDEDOR Lima #2", "", " #2"]
    assert collect_sorted_rows(StoredStarSchema(warehouse)[star.SALESPEOPLE]) == list(
        enumerate(expected_names, 1)
    )

    assert (
        DimensionLoader(source, warehouse).salespeople(pseudonymise=False).table_rows
        == 8
    )
    assert (
        collect_sorted_rows(StoredStarSchema(warehouse)[star.SALESPEOPLE])[:2]
        == EMPLOYEES[:2]
    )


def test_pseudonymisation_error_writes_no_rows(spark, warehouse):
    loader = DimensionLoader(make_source(spark, funcionario=EMPLOYEES), warehouse)
    failing_expr = raise_error("no labels today").cast("string")
    with patch.object(dimensions, "pseudonym", return_value=failing_expr):
        with pytest.raises(Exception, match="no labels today"):
            loader.salespeople()
    assert warehouse.read(star.SALESPEOPLE).count() == 0


def test_load_with_missing_rows_is_not_published(spark, warehouse):
    source = make_source(spark, grupos=[(1, "Meias"), (2, "Saias")])
    incomplete_df = dimensions.product_groups(source).where("id = 1")
    with patch.object(
        dimensions, "product_groups", return_value=incomplete_df
    ), pytest.raises(LoadError):
        DimensionLoader(source, warehouse).product_groups()
    assert warehouse.read(star.PRODUCT_GROUPS).count() == 0


def test_merge_reports_each_action_and_is_idempotent(spark, warehouse):
    groups = [(1, "Meias"), (2, "Saias"), (3, "Luvas")]
    DimensionLoader(make_source(spark, grupos=groups), warehouse).product_groups()
    table = warehouse.table(star.PRODUCT_GROUPS)
    batch_df = make_df(
        spark, "id bigint, descricao string", [(2, "Saias"), (3, ""), (4, "Botas")]
    )
    assert collect_sorted_rows(merge_batch(table, batch_df, "id")) == [
        (1, "Meias", "kept"),
        (2, "Saias", "unchanged"),
        (3, "", "updated"),
        (4, "Botas", "inserted"),
    ]
    rerun_df = merge_batch(table, batch_df, "id")
    assert [action for *_, action in collect_sorted_rows(rerun_df)] == ["kept"] + [
        "unchanged"
    ] * 3


def test_refresh_resumes_after_interruption_and_restarts_after_completion(
    spark, warehouse
):
    folder = sample_folder("sf0.001")
    as_of = date(2025, 12, 31)
    source = FolderSource(spark, folder)
    with stopped_before_publishing(star.SUPPLIERS.name):
        refresh(source, warehouse, as_of)
    versions = [warehouse.table(spec).version for spec in (star.CUSTOMERS, star.FACT)]
    refresh(source, warehouse, as_of)
    assert [
        warehouse.table(spec).version for spec in (star.CUSTOMERS, star.FACT)
    ] == versions
    assert_same_rows(
        warehouse.read(LOAD_AUDITS).drop("run_id"), run_sql(folder, LOAD_COUNTS)
    )

    new_customer_source = make_source(spark, cliente=[(-77, None, None, "Nova")])
    refresh(RoutedSource(source, {"cliente": new_customer_source}), warehouse, as_of)
    assert warehouse.read(star.CUSTOMERS).where("id_cliente = -77").count() == 1


def test_calendar_load_supports_custom_start_and_far_future_end_date(warehouse):
    DimensionLoader({}, warehouse).calendar(date(2030, 6, 1), start=date(2015, 3, 1))
    date_range_df = warehouse.read(star.CALENDAR).agg(
        F.min("tempo_id"), F.max("tempo_id")
    )
    assert collect_sorted_rows(date_range_df) == [(20150301, 20320601)]


def test_product_upsert_rewrites_only_affected_partition(spark, warehouse):
    table = warehouse.create(star.PRODUCTS)
    batch_schema = star.PRODUCTS.schema.rpartition(", ")[0]
    ids = [n * star.IDS_PER_RANGE for n in range(3)]
    merge_batch(table, make_df(spark, batch_schema, [(n, "old") for n in ids]), "id")
    unaffected_partitions = table.folders([0, 2])
    with folders_read() as read_paths:
        table.upsert(make_df(spark, star.PRODUCTS.schema, [(ids[1], "new")]), ["id"])
    assert table.folders([0, 2]) == unaffected_partitions and all(
        path.endswith("=1") for path in read_paths
    )
    assert [row[1] for row in collect_sorted_rows(table.read())] == [
        "old",
        "new",
        "old",
    ]

    merge_batch(table, make_df(spark, batch_schema, [(5, "new")]), "descricao")
    assert [row[0] for row in collect_sorted_rows(table.read())] == [ids[0], 5, ids[2]]


def round_to_cents(value):
    return (
        Decimal(int(abs(value) * 100 + Fraction(1, 2)) * (1 if value > 0 else -1)) / 100
    )


def test_sales_query_rounds_once_and_preserves_nulls(spark, tmp_path):
    rng = random.Random(5)
    amounts = [None, "0", "1", "1", "-1", "3", "0.0001", "9.99", "0.005", "7777.7777"]
    discounts = [None, "0", "0.01", "0.01", "-10", "99999.99"]
    orders = [
        (n, None, -1, "2025-03-01 10:00:00.5", rng.choice(discounts))
        for n in range(300)
    ]
    lines = [
        (n // 3, n, rng.choice([1, 1, 1, 2]), *rng.choices(amounts, k=2))
        for n in range(903)
    ]
    orders.append((300, 1, 1, "2026-01-01", "1"))
    folder = write_source(tmp_path, pedidos=orders, pedido_itens=lines, skus=[(1,)])

    matched_lines = [line for line in lines[:900] if line[2] == 1]
    gross_by_item = {
        n: Fraction(qty) * Fraction(price)
        for _, n, _, qty, price in matched_lines
        if qty and price
    }
    expected = []
    for order_id, item, *_ in matched_lines:
        line_amounts = [
            value for n, value in gross_by_item.items() if n // 3 == order_id
        ]
        order_gross = sum(line_amounts) if line_amounts else None
        order_discount = orders[order_id][4]
        line_discount = 0 if order_gross == 0 else None
        if order_gross and order_discount and item in gross_by_item:
            line_discount = gross_by_item[item] * Fraction(order_discount) / order_gross
        net = (
            None
            if line_discount is None or item not in gross_by_item
            else round_to_cents(gross_by_item[item] - line_discount)
        )
        expected.append(
            (
                item,
                None if line_discount is None else round_to_cents(line_discount),
                net,
            )
        )
    extracted_df = extracts.sales_query_extract(spark, folder)
    assert (
        collect_sorted_rows(
            extracted_df.select("numero_item", "valor_desconto", "valor_liquido")
        )
        == expected
    )
    assert collect_sorted_rows(
        extracted_df.select("data_venda", "fk_id_cliente", "fk_tempo_id").distinct()
    ) == [(datetime(2025, 3, 1, 10, 0, 0, 500_000), None, 20250301)]


def test_extract_query_supports_order_by_and_propagates_errors(spark, tmp_path):
    source = make_source(spark, grupos=[(1, "{a}"), (2, "b")])
    query = "WITH g AS (SELECT * FROM GRUPOS) SELECT * FROM g WHERE nome IN ('{a}', :n) ORDER BY 1;"
    extracted_df, row_count = extracts.extract_query(
        spark, source, query, {"n": "c"}, f"{tmp_path}/one"
    )
    assert (collect_sorted_rows(extracted_df), row_count) == ([(1, "{a}")], 1)
    with pytest.raises(Exception, match="titulo"):
        extracts.extract_query(
            spark, source, "SELECT titulo FROM grupos", {}, f"{tmp_path}/two"
        )


def test_flat_sales_export_matches_reference_sql(spark, tmp_path):
    folder = write_edge_case_tables(tmp_path)
    flat_df = exports.export_flat_sales(
        PlannedStar.of_folder(spark, folder), f"{tmp_path}/flat"
    )
    assert_same_rows(flat_df.drop("ano_mes"), run_sql(folder, FLAT_SALES))


@pytest.mark.parametrize("rising", ["pedido", "data_venda"])
def test_incremental_extract_does_not_duplicate_rows_after_interruption(
    spark, warehouse, rising
):
    orders = [(n, 1, 1, datetime(2025, 1, 1, microsecond=n)) for n in range(1, 5)]

    def run_extract(order_count):
        orders_df = make_df(spark, "pedidos", orders[:order_count])
        return extracts.extract_increment(orders_df, rising, warehouse, "copy")

    run_extract(2)
    with stopped_before_publishing("copy"):
        run_extract(3)
    run_extract(4)
    extracted_df = run_extract(4).read()
    assert collect_sorted_rows(extracted_df.select("pedido", "run_num")) == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]


def test_paginated_extract_writes_one_partition_per_page(spark, tmp_path):
    groups_df = make_df(spark, "grupos", [(n * 10, "x") for n in range(5)])
    extracted_df = extracts.extract_pages(
        groups_df, "grupo", str(tmp_path / "copy"), page_size=2
    )
    assert [row[2] for row in collect_sorted_rows(extracted_df)] == [1, 1, 2, 2, 3]
    assert len(list((tmp_path / "copy").glob("page_num=*"))) == 3
    with pytest.raises(Exception, match="already exists"):
        extracts.extract_pages(groups_df, "grupo", str(tmp_path / "copy"))


@pytest.mark.usefixtures("many_tasks")
def test_export_is_globally_sorted_by_salesperson_descending(spark, tmp_path):
    folder = write_edge_case_tables(tmp_path)
    fact_df = sales_fact(FolderSource(spark, folder), [2025])
    exported_df = exports.export_by_salesperson(fact_df, str(tmp_path / "export"))
    assert_same_rows(exported_df.drop("row_num"), run_sql(folder, FACT_OF_2025))

    files = sorted((tmp_path / "export").glob("part-*"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    salesperson_ids = [row["fk_id_vendedor"] for row in rows]
    assert len(files) > 1 and salesperson_ids == sorted(salesperson_ids, reverse=True)
    assert [row["row_num"] for row in rows] == list(range(1, len(rows) + 1))
