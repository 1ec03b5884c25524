"""DuckDB reference queries for the tables derived from the message and CDC logs."""

from starloom.plans.changes_sql import CHANGES
from starloom.plans.dimensions_sql import PRODUCTS
from starloom.plans.messages_sql import TIMED_PRODUCTS, VERSIONED_PRODUCTS

PRODUCT_HISTORY = f"""
WITH {VERSIONED_PRODUCTS}, versions AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY codigo, _version ORDER BY msg_offset DESC, msg_partition DESC) = 1
), real_changes AS (
    SELECT * FROM versions
    QUALIFY (descricao, unidade, custo) IS DISTINCT FROM
        lag((descricao, unidade, custo)) OVER (PARTITION BY codigo ORDER BY _version)
)
SELECT codigo, _version AS valid_from,
       lead(_version) OVER (PARTITION BY codigo ORDER BY _version) AS valid_to,
       descricao, unidade, custo
FROM real_changes
"""

ORDER_HISTORY = f"""
WITH {CHANGES}, chained AS (
    SELECT *, lead(commit_time) OVER chain AS valid_to, lead(op) OVER chain AS closed_by
    FROM usable WHERE tabela = 'pedidos' WINDOW chain AS (PARTITION BY pedido ORDER BY lsn)
)
SELECT pedido, lsn, (row_number() OVER (PARTITION BY pedido ORDER BY lsn))::INT AS version_num,
       depois.cliente, depois.vendedor, depois.data_venda, depois.desconto,
       commit_time AS valid_from, valid_to, closed_by
FROM chained WHERE op <> 'd'
"""

PRODUCTS_PER_LOAD_MONTH = f"""
WITH {VERSIONED_PRODUCTS}
SELECT codigo, strftime(timezone('America/Sao_Paulo', msg_time), '%Y%m')::INT AS ano_mes,
       descricao, unidade, custo, _version,
       count(*) OVER (PARTITION BY codigo, ano_mes) - 1 AS replaced_records
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY codigo, ano_mes ORDER BY _version DESC, msg_offset DESC, msg_partition DESC) = 1
"""

MERGED_PRODUCTS = f"""
WITH {PRODUCTS}, {TIMED_PRODUCTS}
SELECT id, coalesce(w.descricao, p.descricao) AS descricao,
       coalesce(w.unidade, p.unidade) AS unidade, coalesce(w.custo, p.custo) AS custo,
       CASE WHEN p.id IS NULL THEN 'inserted' WHEN w.id IS NULL THEN 'kept'
            WHEN (w.descricao, w.unidade, w.custo) = (p.descricao, p.unidade, p.custo)
                THEN 'unchanged'
            ELSE 'updated' END AS action
FROM products p FULL JOIN winners w USING (id)
"""
