"""DuckDB reference queries for the data delivered to external stores."""

from starloom.jobs.refresh_sql import LOAD_COUNTS
from starloom.plans.fact_sql import FACT
from starloom.plans.messages_sql import RECORDS, TIMED_PRODUCTS, VERSIONED_PRODUCTS

DELIVERED_ROWS = f"""
SELECT 'column_store' AS store, table_name, stored_rows AS inserted_rows FROM ({LOAD_COUNTS})
UNION ALL (WITH {VERSIONED_PRODUCTS}
    SELECT 'column_store', 'dim_produto_por_versao', count(*) FROM winners)
UNION ALL (WITH {TIMED_PRODUCTS}
    SELECT 'column_store', 'dim_produto_por_carga', count(*) FROM winners)
UNION ALL (WITH {RECORDS}
    SELECT 'document_store', 'colecao_produtos', count(body)
    FROM records WHERE topic = 'produto_documentos')
"""

PUBLISHED_TABLES = f"""
WITH {FACT}, summed AS (
    SELECT 1 FROM fact WHERE ano = 2025
    GROUP BY fk_tempo_id, fk_id_cliente, fk_id_produto, id_venda, numero_item
    HAVING sum(quantidade_vendida) <> 0 OR sum(valor_desconto) <> 0 OR sum(valor_liquido) <> 0
), layouts(table_name, write_policy, sort_key, month_column) AS (VALUES
    ('dim_tempo', 'append', 'data', NULL),
    ('dim_cliente', 'append', 'id_cliente', 'data_carga'),
    ('dim_fornecedor', 'append', 'id_fornecedor', 'data_carga'),
    ('dim_vendedor', 'append', 'id_vendedor', 'data_carga'),
    ('dim_produto', 'replace', 'id', NULL),
    ('dim_produto_grupo', 'replace', 'id', NULL),
    ('fato_vendas', 'sum', 'fk_tempo_id,fk_id_cliente,fk_id_produto,id_venda,numero_item',
     'data_venda')
)
SELECT layouts.*, if(write_policy = 'sum', summed_rows, stored_rows) AS first_rows,
       first_rows * if(month_column = 'data_carga', 2, 1) AS second_rows
FROM layouts JOIN ({LOAD_COUNTS}) USING (table_name),
     (SELECT count(*) AS summed_rows FROM summed)
"""
