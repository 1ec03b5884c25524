"""DuckDB SQL equivalents of the fact table checks."""

from starloom.plans.dimensions_sql import CALENDAR, PRODUCTS
from starloom.plans.fact_sql import FACT

MISSING_VALUES = f"""
WITH {FACT}, filled AS (
    SELECT count(*) AS row_count, count(cliente) AS fk_id_cliente,
           count(vendedor) AS fk_id_vendedor, count(grupo) AS fk_id_produto_grupo,
           count(qtd) AS quantidade_vendida, count(preco) AS valor_unitario,
           count(discount_cents) AS valor_desconto, count(net_cents) AS valor_liquido
    FROM priced WHERE year(data_venda) = 2025
)
SELECT name AS column_name, row_count - value AS null_count, row_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (row_count))) WHERE value < row_count
"""

KEY_RANGES = """
WITH lines AS (SELECT * FROM pedido_itens JOIN pedidos USING (pedido) JOIN skus USING (sku))
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) - count({value}) AS null_count,
           count(*) FILTER ({value} < 0) AS below_count,
           count(*) FILTER ({value} >= {2**bits}) AS above_count,
           null_count + below_count + above_count = 0 AS passed
    FROM lines
    """
    for name, value, bits in (
        ("id_venda", "pedido", 64),
        ("numero_item", "item", 16),
        ("fk_id_cliente", "cliente", 32),
        ("fk_id_vendedor", "vendedor", 32),
        ("fk_id_produto", "sku", 32),
        ("fk_id_produto_grupo", "grupo", 32),
        ("fk_tempo_id", "strftime(data_venda, '%Y%m%d')::BIGINT", 32),
    )
)

UNBALANCED_DISCOUNTS = f"""
WITH {FACT}
SELECT id_venda, count(*) AS line_count, desconto AS header_discount,
       sum(valor_desconto)::DECIMAL(28,4) AS allocated,
       (allocated - desconto)::DECIMAL(28,4) AS difference,
       CASE WHEN desconto IS NULL THEN 'null_discount'
            WHEN abs(difference) <= 0.005 * line_count THEN 'rounding'
            ELSE 'unallocated' END AS finding
FROM fact JOIN pedidos ON pedido = id_venda
GROUP BY id_venda, desconto HAVING difference IS DISTINCT FROM 0
"""

SOURCE_LINE_RECONCILIATION = f"""
WITH {FACT}, outcomes AS (
    SELECT pedido, data_venda, gross, if(reason IS NULL, 'loaded', 'quarantined') AS outcome
    FROM priced
    UNION ALL
    SELECT l.pedido, data_venda, qtd::DECIMAL(19,4) * preco,
           CASE WHEN o.pedido IS NULL THEN 'no_order' WHEN data_venda IS NULL THEN 'no_date'
                ELSE 'unknown_sku' END
    FROM pedido_itens l LEFT JOIN pedidos o USING (pedido) LEFT JOIN skus s USING (sku)
    WHERE data_venda IS NULL OR s.sku IS NULL
)
SELECT coalesce(year(data_venda), 0)::INT AS ano, outcome, count(*) AS line_count,
       count(DISTINCT pedido) AS order_count, coalesce(sum(gross), 0) AS gross
FROM outcomes GROUP BY 1, 2
"""

MISSING_DIMENSION_KEYS = f"WITH {FACT}, {PRODUCTS}, {CALENDAR}" + " UNION ALL ".join(
    f"""
    SELECT '{key}' AS foreign_key, {key} AS id, count(*) AS line_count,
           sum(valor_liquido)::DECIMAL(28,4) AS net, max(data_venda) AS last_sale
    FROM fact WHERE {key} NOT IN (SELECT d.{parent_key} FROM {parent} d) GROUP BY {key}
    """
    for key, parent, parent_key in (
        ("fk_id_cliente", "cliente", "id_cliente"),
        ("fk_id_vendedor", "funcionario", "id_funcionario"),
        ("fk_id_produto", "products", "id"),
        ("fk_id_produto_grupo", "grupos", "grupo"),
        ("fk_tempo_id", "calendar", "tempo_id"),
    )
)
