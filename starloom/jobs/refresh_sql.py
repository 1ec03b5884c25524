"""DuckDB SQL for the audit row counts of a full refresh."""

from starloom.plans.dimensions_sql import CALENDAR, PRODUCTS
from starloom.plans.fact_sql import FACT

_DIMENSION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS table_name, count(*) AS source_rows,
           count(*) - count(DISTINCT {key}) AS duplicate_rows, 0::BIGINT AS rejected_rows,
           count(DISTINCT {key}) AS stored_rows
    FROM {source_table}
    """
    for dimension, source_table, key in (
        ("dim_tempo", "calendar", "tempo_id"),
        ("dim_cliente", "cliente", "id_cliente"),
        ("dim_fornecedor", "fornecedores", "fornecedor"),
        ("dim_produto", "catalogue", "id"),
        ("dim_produto_grupo", "grupos", "grupo"),
        ("dim_vendedor", "funcionario", "id_funcionario"),
    )
)

LOAD_COUNTS = f"""
WITH {FACT}, {PRODUCTS}, {CALENDAR}
{_DIMENSION_COUNTS}
UNION ALL
SELECT 'fato_vendas', count(*), 0, count(reason), count(*) - count(reason)
FROM priced WHERE year(data_venda) = 2025
"""
