"""Export denormalised, sorted and pseudonymised data for analysts and partners."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from starloom.operators.ordered import number_rows
from starloom.operators.pseudonymise import pseudonymise
from starloom.operators.skew import join_lookup
from starloom.plans.dimensions import customers
from starloom.plans.fact import (
    FACT_COLUMNS,
    select_valid_lines,
    join_order_lines,
    price_lines,
    sales_fact,
)
from starloom.plans.star import CLOSING_DATE, PlannedStar, StarSchema
from starloom.runtime import scratch_folder
from starloom.sources.files import write_folder
from starloom.sources.operational import FolderSource, Source
from starloom.warehouse.star import FACT, FOREIGN_KEYS

# Maps each fact foreign key to the dimension columns to look up and their output aliases.
_DIMENSION_LOOKUPS = {
    "fk_id_cliente": {"razao_social": "customer_name"},
    "fk_id_vendedor": {"nome": "salesperson_name"},
    "fk_id_produto": {"descricao": "product_name", "unidade": "unit"},
    "fk_id_produto_grupo": {"descricao": "group_name"},
    "fk_tempo_id": {
        name: name for name in ("mes_nome", "dia_semana_nome", "eh_final_semana")
    },
}
_ORDER_KEYS = {"cliente": "fk_id_cliente", "vendedor": "fk_id_vendedor"}
_SKU_KEYS = {"sku": "fk_id_produto", "grupo": "fk_id_produto_grupo"}


def export_flat_sales(star: StarSchema, output_dir: str) -> DataFrame:
    """Export the stored fact table with dimension names instead of keys, partitioned by sale month.

    Unmatched keys get null names; lookups never drop or duplicate a line. Names are first joined
    to the distinct key pairs, so the order lines go through two joins instead of four.
    """
    flat = fact = star[FACT]
    for keys in (list(_ORDER_KEYS.values()), list(_SKU_KEYS.values())):
        lookup = _join_dimension_names(
            fact.select(keys).distinct(), star, dict(zip(keys, keys))
        )
        flat = join_lookup(flat, lookup, keys)
    return _write_flat(flat, star, output_dir)


def export_flat_source_sales(
    source: Source, star: StarSchema, output_dir: str
) -> DataFrame:
    """Export the same table as :func:`export_flat_sales` directly from the source.

    Names are joined to the orders and SKUs first, so the two joins that build the fact table also
    add them to the order lines.
    """
    enriched_source = {
        "pedidos": _join_dimension_names(source["pedidos"], star, _ORDER_KEYS),
        "skus": _join_dimension_names(
            source["skus"].select(*_SKU_KEYS), star, _SKU_KEYS
        ),
        "pedido_itens": source["pedido_itens"],
    }
    columns = _get_name_columns([*_ORDER_KEYS.values(), *_SKU_KEYS.values()])
    lines = join_order_lines(
        enriched_source, sku_columns=_get_name_columns(_SKU_KEYS.values())
    )
    return _write_flat(
        select_valid_lines(price_lines(lines, *columns), *columns), star, output_dir
    )


def _get_name_columns(foreign_keys: Iterable[str]) -> list[str]:
    return [name for key in foreign_keys for name in _DIMENSION_LOOKUPS[key].values()]


def _build_name_lookup(star: StarSchema, foreign_key: str, key: str) -> DataFrame:
    spec = FOREIGN_KEYS[foreign_key]
    aliases = _DIMENSION_LOOKUPS[foreign_key]
    return star[spec].select(*spec.sort_by, *aliases).toDF(key, *aliases.values())


def _join_dimension_names(
    rows: DataFrame, star: StarSchema, foreign_keys: Mapping[str, str]
) -> DataFrame:
    for join_key, foreign_key in foreign_keys.items():
        rows = join_lookup(
            rows, _build_name_lookup(star, foreign_key, join_key), [join_key]
        )
    return rows


def _write_flat(
    enriched_lines: DataFrame, star: StarSchema, output_dir: str
) -> DataFrame:
    # The calendar is safe to broadcast: it has one row per day regardless of sales volume.
    calendar_lookup = broadcast(_build_name_lookup(star, "fk_tempo_id", "fk_tempo_id"))
    flat = enriched_lines.join(calendar_lookup, "fk_tempo_id", "left").select(
        "id_venda",
        "numero_item",
        "data_venda",
        "quantidade_vendida",
        "valor_desconto",
        "valor_liquido",
        "ano_mes",
        *_get_name_columns(_DIMENSION_LOOKUPS),
    )
    # Each task writes its own part of a month. Repartitioning by month would shuffle every line's
    # names, which costs more than both joins. An order's lines stay adjacent and compress well.
    sorted_lines = flat.sortWithinPartitions("ano_mes", "id_venda")
    return write_folder(sorted_lines, output_dir, partition_by=["ano_mes"])


def export_by_salesperson(fact: DataFrame, output_dir: str) -> DataFrame:
    """Write numbered fact rows, sorted by descending salesperson id across files in name order."""
    order_by = [-col("fk_id_vendedor"), "id_venda", "numero_item"]
    numbered = number_rows(fact.select(*FACT_COLUMNS), order_by)
    return write_folder(numbered.select("row_num", *FACT_COLUMNS), output_dir)


def export_pseudonymised(
    rows: DataFrame, key: str, methods: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Write a table with each column in ``methods`` pseudonymised by its method.

    Original values are never written: any error fails the export.
    """
    return write_folder(pseudonymise(rows, key, methods), output_dir)


def star_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sales denormalised with customer, salesperson, product, group and day names."""
    star = PlannedStar.of_folder(spark, data_dir)
    output_dir = scratch_folder(spark, "flat-sales")
    return export_flat_source_sales(star.source, star, output_dir).drop("ano_mes")


def fact_export_by_salesperson(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Export one year of fact rows, numbered by descending salesperson id."""
    fact = sales_fact(FolderSource(spark, data_dir), [year])
    return export_by_salesperson(fact, scratch_folder(spark, "by-salesperson"))


def customer_pseudonym_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export customers with hashed tax ids, initials for trade names and masked legal names."""
    methods = {"cpf_cnpj": "hash", "nome_fantasia": "initials", "razao_social": "mask"}
    df = customers(FolderSource(spark, data_dir))
    return export_pseudonymised(
        df, "id_cliente", methods, scratch_folder(spark, "customers")
    )
