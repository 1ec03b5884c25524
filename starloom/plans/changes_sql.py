"""DuckDB SQL common table expressions for the CDC log."""

from starloom.plans.fact_sql import FACT_FROM_TABLES

CHANGES = """
changes AS (
    SELECT DISTINCT * FROM vendas_cdc
), usable AS (
    SELECT * FROM changes WHERE op = 'd' OR (op IN ('c', 'r', 'u') AND depois IS NOT NULL)
), sold AS (
    SELECT lsn, pedido, item, depois.sku, depois.qtd, depois.preco, commit_time, arrival_time,
           depois.qtd::DECIMAL(19,4) * depois.preco::DECIMAL(19,4) AS line_gross,
           to_timestamp(floor(epoch(commit_time) / 3600) * 3600) AS hour_start
    FROM usable WHERE tabela = 'pedido_itens' AND op = 'c'
)"""

CURRENT_TABLES = f"""{CHANGES},
order_changes AS (
    SELECT * FROM usable WHERE tabela = 'pedidos' QUALIFY lsn = max(lsn) OVER (PARTITION BY pedido)
), line_changes AS (
    SELECT * FROM usable WHERE tabela = 'pedido_itens' AND item IS NOT NULL
    QUALIFY lsn = max(lsn) OVER (PARTITION BY pedido, item)
), current_orders AS (
    SELECT pedido, depois.cliente, depois.vendedor, depois.data_venda, depois.desconto,
           lsn AS last_lsn
    FROM order_changes WHERE op <> 'd'
    UNION ALL SELECT *, NULL FROM pedidos ANTI JOIN order_changes USING (pedido)
), current_lines AS (
    SELECT pedido, item, depois.sku, depois.qtd, depois.preco, depois.frete, lsn AS last_lsn
    FROM line_changes WHERE op <> 'd'
    UNION ALL SELECT *, NULL FROM pedido_itens ANTI JOIN line_changes USING (pedido, item)
)"""

CURRENT_FACT = f"""{CURRENT_TABLES},
{FACT_FROM_TABLES.format(orders="current_orders", lines="current_lines")}"""
