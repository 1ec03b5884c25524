"""The star schema: an order line fact table, its quarantine table and six dimensions."""

from starloom.warehouse.table import TableSpec

# Load timestamp and yyyyMM partition column (the sale month if there is one, else the load month).
_LOAD_TIMESTAMP_COLUMN = "data_carga timestamp"
_MONTHLY_LOAD_COLUMNS = f"{_LOAD_TIMESTAMP_COLUMN}, ano_mes int"

# Number of ids per range partition, for tables that are updated by id.
IDS_PER_RANGE = 4_000_000

FACT_KEYS = (
    "id_venda bigint, numero_item int, fk_id_cliente bigint, fk_id_vendedor bigint, "
    "fk_id_produto bigint, fk_id_produto_grupo bigint, fk_tempo_id bigint"
)
FACT_SORT_KEY = (
    "fk_tempo_id",
    "fk_id_cliente",
    "fk_id_produto",
    "id_venda",
    "numero_item",
)

FACT = TableSpec(
    "fato_vendas",
    f"{FACT_KEYS}, quantidade_vendida decimal(10,4), valor_unitario decimal(10,4), "
    "valor_desconto decimal(10,4), valor_liquido decimal(10,4), data_venda timestamp_ntz, "
    f"{_MONTHLY_LOAD_COLUMNS}",
    sort_by=FACT_SORT_KEY,
    partition_by="ano_mes",
)

AGGREGATED_FACT = TableSpec(
    "fato_vendas_somado",
    "fk_tempo_id bigint, fk_id_cliente bigint, fk_id_produto bigint, id_venda bigint, "
    "numero_item int, fk_id_vendedor bigint, fk_id_produto_grupo bigint, "
    "data_venda timestamp_ntz, valor_unitario decimal(10,4), quantidade_vendida decimal(28,4), "
    "valor_desconto decimal(28,4), valor_liquido decimal(28,4), merged_rows bigint, ano_mes int",
    sort_by=FACT_SORT_KEY,
    partition_by="ano_mes",
)

QUARANTINE = TableSpec(
    "fato_vendas_quarentena",
    "pedido bigint, item int, cliente bigint, vendedor bigint, sku bigint, grupo bigint, "
    f"qtd decimal(10,4), preco decimal(10,4), reason string, {_LOAD_TIMESTAMP_COLUMN}, ano int",
    partition_by="ano",
)

CUSTOMERS = TableSpec(
    "dim_cliente",
    f"id_cliente bigint, cpf_cnpj string, nome_fantasia string, razao_social string, {_MONTHLY_LOAD_COLUMNS}",
    sort_by=("id_cliente",),
    partition_by="ano_mes",
)

SUPPLIERS = TableSpec(
    "dim_fornecedor",
    "id_fornecedor bigint, cpf_cnpj string, razao_social string, nome_fantasia string, "
    f"fone1 string, {_MONTHLY_LOAD_COLUMNS}",
    sort_by=("id_fornecedor",),
    partition_by="ano_mes",
)

SALESPEOPLE = TableSpec(
    "dim_vendedor",
    f"id_vendedor bigint, nome string, {_MONTHLY_LOAD_COLUMNS}",
    sort_by=("id_vendedor",),
    partition_by="ano_mes",
)

PRODUCTS = TableSpec(
    "dim_produto",
    f"id bigint, descricao string, unidade string, custo decimal(10,4), {_LOAD_TIMESTAMP_COLUMN}",
    sort_by=("id",),
    ids_per_range=IDS_PER_RANGE,
)

PRODUCT_GROUPS = TableSpec(
    "dim_produto_grupo",
    f"id bigint, descricao string, {_LOAD_TIMESTAMP_COLUMN}",
    sort_by=("id",),
    read_whole=True,
)

CALENDAR = TableSpec(
    "dim_tempo",
    "tempo_id bigint, data date, ano int, semestre smallint, trimestre smallint, mes smallint, "
    "mes_nome string, mes_abrev string, dia smallint, dia_semana smallint, "
    "dia_semana_nome string, semana_ano smallint, eh_final_semana smallint",
    sort_by=("tempo_id",),
)

# Maps each fact table foreign key to its dimension, whose primary key is also its sort key.
FOREIGN_KEYS = {
    "fk_id_cliente": CUSTOMERS,
    "fk_id_vendedor": SALESPEOPLE,
    "fk_id_produto": PRODUCTS,
    "fk_id_produto_grupo": PRODUCT_GROUPS,
    "fk_tempo_id": CALENDAR,
}
APPEND_ONLY_DIMENSIONS = (CUSTOMERS, SUPPLIERS, SALESPEOPLE)
STAR_TABLES = (
    CALENDAR,
    CUSTOMERS,
    SUPPLIERS,
    PRODUCTS,
    PRODUCT_GROUPS,
    SALESPEOPLE,
    FACT,
)
