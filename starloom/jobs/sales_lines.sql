-- The order lines of the year :ano, with the order's discount spread over them. Nothing is filled
-- or quarantined. Discount and net are each rounded once from the exact share.
WITH lines AS (
    SELECT pedido, item, data_venda, cliente, vendedor, sku, grupo, qtd, preco,
           qtd * preco AS gross,
           qtd * preco * desconto AS spread
    FROM pedido_itens JOIN skus USING (sku) JOIN pedidos USING (pedido)
    WHERE data_venda >= make_timestamp_ntz(:ano, 1, 1, 0, 0, 0)
      AND data_venda < make_timestamp_ntz(:ano + 1, 1, 1, 0, 0, 0)
),
-- A window would give all of an order's lines to one task. Spark can split this join.
sold AS (
    SELECT lines.*, total
    FROM lines JOIN (
        SELECT pedido, CAST(sum(gross) AS DECIMAL(28, 8)) AS total FROM lines GROUP BY pedido
    ) AS totals ON lines.pedido <=> totals.pedido
),
-- Decimal division would round the share to six places first, which can turn a near tie into a tie.
-- So it is divided in two steps, down to cents and then to eight places.
in_cents AS (
    SELECT *,
           CASE WHEN total = 0 THEN NULL
                WHEN abs(double(spread) / double(total)) > 2e16 THEN raise_error('share too large')
                ELSE spread DIV (total * 0.01)
           END AS cents,
           spread % nullif(total * 0.01, 0) AS rest,
           nullif(total * 0.00000001, 0) AS step
    FROM sold
),
-- Half a step for whatever is left keeps the share on the right side of every half cent.
shared AS (
    SELECT *,
           if(total = 0, 0, cents * 0.01
              + (rest DIV step + int(sign(rest % step) * sign(total)) * 0.5) * 0.00000001) AS share
    FROM in_cents
)
SELECT pedido AS id_venda,
       item AS numero_item,
       data_venda,
       cliente AS fk_id_cliente,
       vendedor AS fk_id_vendedor,
       sku AS fk_id_produto,
       grupo AS fk_id_produto_grupo,
       year(data_venda) * 10000 + month(data_venda) * 100 + day(data_venda) AS fk_tempo_id,
       qtd AS quantidade_vendida,
       preco AS valor_unitario,
       CAST(share AS DECIMAL(18, 2)) AS valor_desconto,
       CAST(gross - share AS DECIMAL(18, 2)) AS valor_liquido
FROM shared
