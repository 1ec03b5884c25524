"""Sales fact table: order lines with each order's discount prorated across them."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when, year

from starloom.functions.dates import date_key, in_years, month_key, whole_seconds
from starloom.functions.numbers import (
    AMOUNT_LIMIT,
    PRODUCT_SUM_TYPE,
    zero_if_null,
    require_unsigned,
)
from starloom.operators.allocation import join_headers, prorate
from starloom.operators.pruning import bloom_filter_by_keys, within_span
from starloom.operators.skew import find_hot_keys, salted_join_hot_keys
from starloom.runtime import run_concurrently
from starloom.sources.operational import Source

# Fact key columns, mapped to the bit width of their unsigned integer type in a column store.
KEY_BITS = {
    "id_venda": 64,
    "numero_item": 16,
    "fk_id_cliente": 32,
    "fk_id_vendedor": 32,
    "fk_id_produto": 32,
    "fk_id_produto_grupo": 32,
    "fk_tempo_id": 32,
}
CUSTOMER = "fk_id_cliente"
SKU = "fk_id_produto"
GROUP = "fk_id_produto_grupo"
MEASURES = ("quantidade_vendida", "valor_unitario", "valor_desconto", "valor_liquido")
FACT_COLUMNS = (*KEY_BITS, *MEASURES, "data_venda")

# Maps source column names to fact column names.
FACT_COLUMN_MAPPING = {
    "pedido": "id_venda",
    "item": "numero_item",
    "cliente": "fk_id_cliente",
    "vendedor": "fk_id_vendedor",
    "sku": "fk_id_produto",
    "grupo": "fk_id_produto_grupo",
    "qtd": "quantidade_vendida",
    "preco": "valor_unitario",
}


def gross_amount() -> Column:
    """Return a source line's gross amount before discount, excluding freight."""
    return col("qtd") * col("preco")


def join_skus(lines: DataFrame, skus: DataFrame, how: str = "inner") -> DataFrame:
    """Join order lines to their SKUs, salting hot keys to spread them across tasks."""
    return salted_join_hot_keys(
        lines, skus, "sku", find_hot_keys(lines, "sku"), ["pedido", "item"], how
    )


def join_order_lines(
    source: Source,
    years: Collection[int] | None = None,
    sku_columns: Collection[str] = (),
) -> DataFrame:
    """Inner join order lines to their SKUs and dated orders, optionally filtered to ``years``.

    ``weight`` is the line's gross amount, and ``total_weight`` is the order's total over the joined
    lines only. Hot SKUs and orders are detected up front and spread across tasks to avoid skew.
    """
    lines, sale_time = source["pedido_itens"], col("data_venda")
    date_filter = sale_time.isNotNull() if years is None else in_years(sale_time, years)
    orders = source["pedidos"].where(date_filter)
    if years is not None:
        # Lines have no date, but order ids tend to increase over time, so filtering on the id range
        # prunes most other years.
        lines = lines.where(within_span(orders, "pedido"))
        # A single backdated order widens that range, so also apply a Bloom filter before shuffling.
        if not source["pedidos"].where(~date_filter).isEmpty():
            lines = bloom_filter_by_keys(lines, orders.select("pedido"))
    lines_with_skus, hot_orders = run_concurrently(
        lines.sparkSession,
        lambda: join_skus(lines, source["skus"].select("sku", "grupo", *sku_columns)),
        lambda: find_hot_keys(lines, "pedido"),
    )
    return join_headers(
        lines_with_skus, orders, "pedido", gross_amount(), hot=hot_orders
    )


def build_sales_extract(lines: DataFrame) -> DataFrame:
    """Build the extract for downstream teams from :func:`join_order_lines` output.

    No rounding, null filling or filtering is applied.
    """
    return lines.select(
        "pedido",
        "cliente",
        "vendedor",
        "data_venda",
        col("desconto").alias("desconto_total_pedido"),
        "item",
        "sku",
        "grupo",
        "qtd",
        "preco",
        "frete",
        col("weight").cast(PRODUCT_SUM_TYPE).alias("valor_bruto_item"),
        col("total_weight").cast(PRODUCT_SUM_TYPE).alias("valor_bruto_total_pedido"),
    )


def price_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Add discount and net amounts to :func:`join_order_lines` output and map it to fact columns.

    Nulls are not yet filled. ``reason`` holds the rejection reason, or null for a valid line.
    """
    sale_time = col("data_venda")
    priced_lines = prorate(lines, "desconto", "weight", "total_weight").select(
        *(
            col(source_name).alias(fact_name)
            for source_name, fact_name in FACT_COLUMN_MAPPING.items()
        ),
        col("share").alias("valor_desconto"),
        col("remainder").alias("valor_liquido"),
        whole_seconds(sale_time).alias("data_venda"),
        date_key(sale_time).alias("fk_tempo_id"),
        month_key(sale_time).alias("ano_mes"),
        *extra_columns,
    )
    return priced_lines.select(
        *FACT_COLUMNS, "ano_mes", _rejection_reason().alias("reason"), *extra_columns
    )


def _rejection_reason() -> Column:
    keys = [col(name) for name in KEY_BITS if name != "fk_tempo_id"]
    max_abs_amount = greatest(F.abs("valor_desconto"), F.abs("valor_liquido"))
    return (
        when(reduce(or_, (key.isNull() for key in keys)), "null_key")
        .when(least(*keys) < 0, "negative_key")
        .when(max_abs_amount >= AMOUNT_LIMIT, "amount_overflow")
    )


def select_valid_lines(priced_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid priced lines to load into the fact table, filling null measures with 0."""
    filled_measures = {name: zero_if_null(col(name)) for name in MEASURES}
    valid_lines = priced_lines.where(col("reason").isNull())
    return valid_lines.withColumns(filled_measures).select(
        *FACT_COLUMNS, "ano_mes", *extra_columns
    )


def select_quarantined_lines(priced_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return rejected lines with their source column names so they can be traced and fixed."""
    source_columns = (
        col(fact_name).alias(source_name)
        for source_name, fact_name in FACT_COLUMN_MAPPING.items()
    )
    rejected_lines = priced_lines.where(col("reason").isNotNull())
    return rejected_lines.select(
        *source_columns, "reason", year("data_venda").alias("ano"), *extra_columns
    )


def build_priced_lines(
    source: Source,
    years: Collection[int] | None = None,
    *,
    null_discount_as_zero: bool = False,
    strict_keys: bool = False,
) -> DataFrame:
    """Join and price the source order lines.

    An order with a null discount has an unknown net amount, so its lines load with a net of 0. With
    ``null_discount_as_zero`` they load at their gross amount instead. With ``strict_keys``, a key
    that is null or outside its unsigned range fails the job instead of being quarantined or loaded.
    """
    lines = join_order_lines(source, years)
    priced_lines = price_lines(
        lines.fillna({"desconto": 0}) if null_discount_as_zero else lines
    )
    if not strict_keys:
        return priced_lines
    return priced_lines.withColumns(
        {key: require_unsigned(key, bits) for key, bits in KEY_BITS.items()}
    )


def sales_fact(source: Source, years: Collection[int] | None = None) -> DataFrame:
    """Build the sales fact directly from the source, optionally filtered to ``years``."""
    return select_valid_lines(build_priced_lines(source, years))
