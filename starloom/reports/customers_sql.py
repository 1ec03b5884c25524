"""The customer reports in DuckDB SQL."""

from starloom.plans.fact_sql import FACT

RFM_SCORES = f"""
WITH {FACT}, habits AS (
    SELECT fk_id_cliente, (DATE '2026-01-01' - max(data_venda)::DATE)::INT AS recency_days,
           count(DISTINCT id_venda) AS order_count, sum(valor_liquido)::DECIMAL(28,4) AS net
    FROM fact WHERE ano < 2026 GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY net) - 1) // count(*) OVER ())::INT AS m_score
FROM habits
"""

COHORT_RETENTION = f"""
WITH {FACT}, aged AS (
    SELECT *, min(ano_mes) OVER customer AS cohort_month,
           date_diff('month', min(data_venda) OVER customer, data_venda)::INT AS months_since
    FROM fact WINDOW customer AS (PARTITION BY fk_id_cliente)
), sizes AS (
    SELECT cohort_month, count(DISTINCT fk_id_cliente) AS cohort_size FROM aged GROUP BY 1
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT fk_id_cliente) AS active_customers,
       sum(valor_liquido)::DECIMAL(28,4) AS net, active_customers / cohort_size AS retention
FROM aged JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
"""

MATCHED_RETURNS = f"""
WITH {FACT}, movements AS (
    SELECT id_venda, fk_id_produto, fk_id_cliente, data_venda,
           sum(quantidade_vendida)::DECIMAL(28,4) AS quantity
    FROM fact GROUP BY ALL
)
SELECT r.id_venda, r.fk_id_produto, r.fk_id_cliente, -r.quantity AS returned_quantity,
       p.id_venda AS original_sale, (r.data_venda::DATE - p.data_venda::DATE)::INT AS days_held
FROM movements r LEFT JOIN movements p
    ON p.fk_id_produto = r.fk_id_produto AND p.fk_id_cliente = r.fk_id_cliente
    AND p.quantity > 0 AND p.data_venda < r.data_venda
WHERE r.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY r.id_venda, r.fk_id_produto ORDER BY p.data_venda DESC, p.id_venda DESC) = 1
"""
