"""The product reports in DuckDB SQL."""

from starloom.plans.dimensions_sql import PRODUCTS
from starloom.plans.fact_sql import FACT, SALES_TOTALS
from starloom.plans.messages_sql import VERSIONED_PRODUCTS

BEST_SELLERS = f"""
WITH {FACT}, {PRODUCTS}
SELECT ano, fk_id_produto_grupo,
       (row_number() OVER (
           PARTITION BY ano, fk_id_produto_grupo ORDER BY net DESC, fk_id_produto))::INT AS place,
       fk_id_produto, descricao AS product_name, quantity, net
FROM (SELECT ano, fk_id_produto_grupo, fk_id_produto, {SALES_TOTALS} FROM fact GROUP BY ALL)
LEFT JOIN products ON id = fk_id_produto
QUALIFY place <= 10
"""

ABC_CLASSES = f"""
WITH {FACT}
SELECT fk_id_produto, row_number() OVER best_first AS place, net,
       (sum(net) OVER best_first)::DECIMAL(28,4) AS cumulative_net,
       CASE WHEN (cumulative_net - net) * 100 < sum(net) OVER () * 80 THEN 'A'
            WHEN (cumulative_net - net) * 100 < sum(net) OVER () * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT fk_id_produto, {SALES_TOTALS} FROM fact GROUP BY ALL) WHERE net > 0
WINDOW best_first AS (ORDER BY net DESC, fk_id_produto)
"""

_COST_TOTALS = """
    count(*) AS line_count, count(*) - count(custo) AS uncosted_lines,
    sum(valor_liquido)::DECIMAL(28,4) AS net,
    coalesce(sum(quantidade_vendida::DECIMAL(19,4) * custo), 0) AS cost
"""

MARGIN_AT_CURRENT_COST = f"""
WITH {FACT}
SELECT ano_mes, fk_id_produto_grupo, {_COST_TOTALS},
       coalesce(sum(valor_liquido) FILTER (custo IS NOT NULL), 0)::DECIMAL(38,8) - cost AS margin
FROM fact JOIN skus ON sku = fk_id_produto GROUP BY 1, 2
"""

COST_AT_SALE_TIME = f"""
WITH {FACT}, {VERSIONED_PRODUCTS}, costs AS (
    SELECT codigo, _version, arg_max(custo, (msg_offset, msg_partition)) AS custo
    FROM accepted GROUP BY ALL
)
SELECT ano_mes, fk_id_produto, {_COST_TOTALS}
FROM fact ASOF LEFT JOIN costs
    ON fk_id_produto = codigo
    AND epoch(timezone('America/Sao_Paulo', data_venda))::BIGINT >= _version
GROUP BY 1, 2
"""

PRICE_ELASTICITY = f"""
WITH {FACT}, centred AS (
    SELECT *, ln(valor_unitario) - avg(ln(valor_unitario)) OVER sku AS x,
           ln(quantidade_vendida) - avg(ln(quantidade_vendida)) OVER sku AS y,
           valor_unitario > min(valor_unitario) OVER sku AS price_varies
    FROM fact WHERE quantidade_vendida > 0 AND valor_unitario > 0
    WINDOW sku AS (PARTITION BY fk_id_produto)
)
SELECT fk_id_produto_grupo, count(*) AS line_count, count(DISTINCT fk_id_produto) AS sku_count,
       CASE WHEN NOT bool_or(price_varies) THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY 1
"""
