"""DuckDB SQL common table expressions for the sales fact, reused by other queries."""

FACT_COLUMNS = """
    id_venda, numero_item, fk_id_cliente, fk_id_vendedor, fk_id_produto, fk_id_produto_grupo,
    fk_tempo_id, quantidade_vendida, valor_unitario, valor_desconto, valor_liquido, data_venda
"""

# Template that takes the order and line table names. DuckDB divides decimals as doubles, so
# proration uses integers: g and t are line and order gross in units of 1e-8, and d is the discount
# in cents. A line whose gross or prorated discount exceeds 3,000,000 is quarantined regardless of
# its net amount, so both are clamped to avoid overflow.
FACT_FROM_TABLES = """
joined AS (
    SELECT *, qtd::DECIMAL(19,4) * preco::DECIMAL(19,4) AS gross,
           sum(qtd::DECIMAL(19,4) * preco::DECIMAL(19,4)) OVER (PARTITION BY pedido) AS order_gross
    FROM {orders} JOIN {lines} USING (pedido) JOIN (SELECT sku, grupo FROM skus) USING (sku)
    WHERE data_venda IS NOT NULL
), scaled AS (
    SELECT *, (gross * 100000000)::HUGEINT AS g, (order_gross * 100000000)::HUGEINT AS t,
           (desconto::DECIMAL(18,2) * 100)::HUGEINT AS d
    FROM joined
), fractions AS (
    SELECT *, if(t = 0, 1, abs(t)) AS denominator, if(t = 0, 0, g * d * sign(t)) AS discount
    FROM scaled
), priced AS (
    SELECT *, pedido AS id_venda, item AS numero_item, cliente AS fk_id_cliente,
           vendedor AS fk_id_vendedor, sku AS fk_id_produto, grupo AS fk_id_produto_grupo,
           strftime(data_venda, '%Y%m%d')::BIGINT AS fk_tempo_id,
           sign(g) * least(abs(g), 300000000000000) * denominator
               - sign(discount) * least(abs(discount), 300000000 * denominator) * 1000000 AS net,
           sign(discount) * ((2 * abs(discount) + denominator) // (2 * denominator))
               AS discount_cents,
           sign(net) * ((2 * abs(net) + denominator * 1000000) // (denominator * 2000000))
               AS net_cents,
           CASE WHEN cliente IS NULL OR vendedor IS NULL OR grupo IS NULL THEN 'null_key'
                WHEN least(pedido, item, cliente, vendedor, sku, grupo) < 0 THEN 'negative_key'
                WHEN greatest(abs(discount_cents), abs(net_cents)) >= 100000000
                    THEN 'amount_overflow'
           END AS reason
    FROM fractions
), fact AS (
    SELECT id_venda, numero_item, fk_id_cliente, fk_id_vendedor, fk_id_produto,
           fk_id_produto_grupo, fk_tempo_id,
           coalesce(qtd, 0)::DECIMAL(10,4) AS quantidade_vendida,
           coalesce(preco, 0)::DECIMAL(10,4) AS valor_unitario,
           (coalesce(discount_cents, 0)::DECIMAL(18,0) * 0.01)::DECIMAL(10,4) AS valor_desconto,
           (coalesce(net_cents, 0)::DECIMAL(18,0) * 0.01)::DECIMAL(10,4) AS valor_liquido,
           date_trunc('second', data_venda) AS data_venda,
           year(data_venda)::INT AS ano, (fk_tempo_id // 100)::INT AS ano_mes
    FROM priced WHERE reason IS NULL
)"""

FACT = FACT_FROM_TABLES.format(orders="pedidos", lines="pedido_itens")

SALES_TOTALS = """
    count(*) AS line_count, count(DISTINCT id_venda) AS order_count,
    sum(quantidade_vendida)::DECIMAL(28,4) AS quantity,
    sum(valor_desconto)::DECIMAL(28,4) AS discount, sum(valor_liquido)::DECIMAL(28,4) AS net
"""
