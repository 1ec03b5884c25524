"""Tests for the sales fact table: pricing rules, duplicate load protection and resumable loads."""

from datetime import datetime
from decimal import Decimal
from unittest.mock import patch

import pytest

from starloom.functions.dates import month_keys
from starloom.jobs.audit import LoadError
from starloom.jobs.fact import FactLoader, aggregate_fact
from starloom.plans.fact import (
    select_valid_lines,
    build_priced_lines,
    select_quarantined_lines,
    sales_fact,
)
from starloom.warehouse.star import FACT, QUARANTINE
from starloom.warehouse.table import Table
from tests.support import collect_sorted_rows, make_source, stopped_before_publishing

SKUS = [(1, 1, 10), (2, 1, None)]

# Each case is (order discount, gross amount per line, expected (discount, net) per line).
PRICING_CASES = {
    "plain": ("10", ["60", "40"], [("6", "54"), ("4", "36")]),
    "a cent is lost": ("10", ["10"] * 3, [("3.33", "6.67")] * 3),
    "halves round away from zero": ("0.01", ["1", "1"], [("0.01", "1")] * 2),
    "a return": ("-0.01", ["-1", "-1"], [("-0.01", "-1")] * 2),
    "no discount figure": (None, ["50"], [("0", "0")]),
    "an exchange worth nothing": (None, ["20", "-20"], [("0", "20"), ("0", "-20")]),
    "no quantity": ("4", [None, "40"], [("0", "0"), ("4", "36")]),
    "discount above the gross": ("15", ["10"], [("15", "-5")]),
}


def make_sales_source(spark, sale_times):
    """Build one order per sale time, with two identical lines worth 10 and one invalid line."""
    orders = [
        (order_id, 1, 1, sale_time, 0) for order_id, sale_time in enumerate(sale_times)
    ]
    lines = [
        (order_id, 1, sku, 1, 10)
        for order_id in range(len(orders))
        for sku in (1, 1, 2)
    ]
    return make_source(spark, pedidos=orders, pedido_itens=lines, skus=SKUS)


def count_rows_by_month(warehouse):
    return dict(collect_sorted_rows(warehouse.read(FACT).groupBy("ano_mes").count()))


def test_discounts_are_prorated_by_gross_amount(spark):
    cases = list(enumerate(PRICING_CASES.values()))
    source = make_source(
        spark,
        pedidos=[
            (order_id, 1, 1, "2025-06-01", discount)
            for order_id, (discount, _, _) in cases
        ],
        pedido_itens=[
            (order_id, i, 1, amount, 1)
            for order_id, (_, gross, _) in cases
            for i, amount in enumerate(gross)
        ],
        skus=SKUS,
    )
    columns = ["id_venda", "numero_item", "valor_desconto", "valor_liquido"]
    assert collect_sorted_rows(sales_fact(source).select(columns)) == [
        (order_id, i, Decimal(discount), Decimal(net))
        for order_id, (_, _, amounts) in cases
        for i, (discount, net) in enumerate(amounts)
    ]
    undiscounted_df = select_valid_lines(
        build_priced_lines(source, null_discount_as_zero=True)
    ).where("id_venda = 4")
    assert undiscounted_df.first().valor_liquido == 50


def test_discount_proration_includes_quarantined_lines_and_excludes_unknown_skus(spark):
    source = make_source(
        spark,
        pedidos=[
            (1, 1, 1, "2025-06-01", 10),
            (2, 1, -1, "2025-06-01", 0),
            (3, 1, 1, "2025-06-01", 0),
            (4, 1, 1, "2025-06-01", "9999999999.99"),
        ],
        pedido_itens=[
            (1, 1, 1, 1, 30),
            (1, 2, 2, 1, 10),
            (1, 3, 404, 1, 60),
            (2, 1, 1, 1, 1),
            (3, 1, 1, 1, "999999.995"),
            (3, 2, 1, 1, "999999.9949"),
            (4, 1, 1, 999999, 999999),
            (4, 2, 1, -999999, 999999),
            (4, 3, 1, "0.0001", "0.0001"),
        ],
        skus=SKUS,
    )
    priced_df = build_priced_lines(source)
    assert collect_sorted_rows(
        select_valid_lines(priced_df).select("id_venda", "valor_liquido")
    ) == [(1, Decimal("22.5")), (3, Decimal("999999.99"))]
    assert collect_sorted_rows(
        select_quarantined_lines(priced_df).select("pedido", "item", "reason")
    ) == [
        (1, 2, "null_key"),
        (2, 1, "negative_key"),
        (3, 1, "amount_overflow"),
        *((4, item, "amount_overflow") for item in (1, 2, 3)),
    ]


def test_load_respects_year_boundaries_and_reports_row_counts(spark, warehouse):
    in_year_times = ["2025-01-01", "2025-12-31 23:59:59.9"]
    sale_times = ["2024-12-31 23:59:59.999999", *in_year_times, "2026-01-01", None]
    (load,) = FactLoader(make_sales_source(spark, sale_times), warehouse).load([2025])
    assert (load.extracted_rows, load.rejected_rows, load.loaded_rows) == (6, 2, 4)
    assert (load.action, load.null_counts) == ("loaded", {"fk_id_produto_grupo": 2})
    assert collect_sorted_rows(
        warehouse.read(FACT).select("fk_tempo_id", "data_venda").distinct()
    ) == [
        (20250101, datetime(2025, 1, 1)),
        (20251231, datetime(2025, 12, 31, 23, 59, 59)),
    ]
    assert warehouse.read(QUARANTINE).count() == 2


def test_reloading_year_fails_skips_appends_or_replaces_by_mode(spark, warehouse):
    loader = FactLoader(
        make_sales_source(spark, ["2022-01-05", "2022-02-05", "2023-01-05"]), warehouse
    )
    loader.load([2022])
    with pytest.raises(LoadError, match="2022"):
        loader.load([2022, 2023])
    loads = loader.load([2023, 2022, 2021], "skip")
    assert [load.action for load in loads] == ["empty", "skipped", "loaded"]
    assert loader.load([2022], "append")[0].rows_after == 8
    assert count_rows_by_month(warehouse) == {202201: 4, 202202: 4, 202301: 2}
    aggregated_df = aggregate_fact(warehouse).select(
        "valor_unitario", "valor_liquido", "merged_rows"
    )
    assert collect_sorted_rows(aggregated_df) == [(10, 20, 2), (10, 40, 4), (10, 40, 4)]

    partitions_2023 = warehouse.table(FACT).folders(month_keys([2023]))
    corrected_loader = FactLoader(make_sales_source(spark, ["2022-01-05"]), warehouse)
    assert corrected_loader.load([2022], "replace")[0].rows_before == 8
    assert count_rows_by_month(warehouse) == {202201: 2, 202301: 2}
    assert warehouse.table(FACT).folders(month_keys([2023])) == partitions_2023
    assert warehouse.read(QUARANTINE).count() == 2

    corrected_loader.load([2022], recreate=True)
    assert count_rows_by_month(warehouse) == {202201: 2}


def test_failed_row_count_is_not_treated_as_empty_year(spark, warehouse):
    loader = FactLoader(make_sales_source(spark, ["2022-01-05"]), warehouse)
    loader.load([2022])
    with patch.object(Table, "read_folders", side_effect=OSError), pytest.raises(
        OSError
    ):
        loader.load([2022], "skip")
    assert count_rows_by_month(warehouse) == {202201: 2}


def test_strict_keys_fails_load_on_null_key(spark, warehouse):
    loader = FactLoader(
        make_sales_source(spark, ["2022-01-05"]), warehouse, strict_keys=True
    )
    with pytest.raises(
        Exception, match="fk_id_produto_grupo = null does not fit 32 unsigned bits"
    ):
        loader.load([2022])
    assert count_rows_by_month(warehouse) == {}


def test_backfill_resumes_from_interrupted_year(spark, warehouse):
    loader = FactLoader(
        make_sales_source(spark, ["2000-05-01", "2022-05-01", "2052-05-01", None]),
        warehouse,
    )
    assert [load.year for load in loader.backfill(years_per_step=1, max_steps=1)] == [
        2000
    ]
    with stopped_before_publishing(FACT.name):
        loader.backfill(years_per_step=1)
    assert [load.year for load in loader.backfill()] == [2022, 2052]
    assert loader.backfill() == []
    assert count_rows_by_month(warehouse) == {200005: 2, 202205: 2, 205205: 2}
    assert warehouse.read(QUARANTINE).count() == 3


def test_incremental_backfill_advances_past_year_without_order_lines(spark, warehouse):
    source = make_sales_source(spark, ["2000-05-01", "2025-05-01"])
    source["pedido_itens"] = source["pedido_itens"].where("pedido = 1")
    steps = [FactLoader(source, warehouse).backfill(1, 1) for _ in range(3)]
    assert [[load.year for load in step] for step in steps] == [[2000], [2025], []]
    assert count_rows_by_month(warehouse) == {202505: 2}


def test_interrupted_append_does_not_duplicate_quarantined_rows(spark, warehouse):
    loader = FactLoader(make_sales_source(spark, ["2022-01-05"]), warehouse)
    loader.load([2022])
    with stopped_before_publishing(FACT.name):
        loader.load([2022], "append")
    loader.load([2022], "append")
    assert (count_rows_by_month(warehouse), warehouse.read(QUARANTINE).count()) == (
        {202201: 4},
        2,
    )


def test_subsequent_loads_use_stored_pricing_rule(spark, warehouse):
    orders = [(1, 1, 1, "2022-01-05", None)]
    lines = [(1, 1, 1, 1, 10)]
    source = make_source(spark, pedidos=orders, pedido_itens=lines, skus=SKUS)
    FactLoader(source, warehouse, null_discount_as_zero=True).load([2022])
    FactLoader(source, warehouse).load([2022], "replace")
    assert collect_sorted_rows(warehouse.read(FACT).select("valor_liquido")) == [(10,)]
    with pytest.raises(LoadError, match="null_discount_as_zero=True"):
        FactLoader(source, warehouse, null_discount_as_zero=False).load([2023])
