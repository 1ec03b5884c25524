"""The sales reports in DuckDB SQL."""

from starloom.plans.dimensions_sql import DAY_ATTRIBUTES, PRODUCT_GROUPS, SALESPEOPLE
from starloom.plans.fact_sql import FACT, SALES_TOTALS

MONTHLY_GROUP_SALES = f"""
WITH {FACT}, {PRODUCT_GROUPS}, totals AS (
    SELECT ano, ano_mes % 100 AS mes, fk_id_produto_grupo, descricao AS group_name, {SALES_TOTALS}
    FROM fact LEFT JOIN product_groups ON id = fk_id_produto_grupo GROUP BY ALL
)
SELECT t.*, p.net AS prior_year_net
FROM totals t LEFT JOIN totals p
    ON (p.ano + 1, p.mes, p.fk_id_produto_grupo) = (t.ano, t.mes, t.fk_id_produto_grupo)
"""

CALENDAR_ROLLUP = f"""
WITH {FACT}, dated AS (
    SELECT *, ano AS y, month(data_venda)::INT AS m, (m + 2) // 3 AS q, (m + 5) // 6 AS s FROM fact
)
SELECT CASE WHEN m IS NOT NULL THEN 'month' WHEN q IS NOT NULL THEN 'quarter'
            WHEN s IS NOT NULL THEN 'semester' WHEN y IS NOT NULL THEN 'year'
            ELSE 'total' END AS period_level,
       coalesce(y, 0) AS ano, coalesce(s, 0) AS semestre, coalesce(q, 0) AS trimestre,
       coalesce(m, 0) AS mes, line_count, order_count, customer_count, quantity, discount, net
FROM (
    SELECT y, s, q, m, count(DISTINCT fk_id_cliente) AS customer_count, {SALES_TOTALS}
    FROM dated GROUP BY ROLLUP (y, s, q, m) HAVING count(*) > 0
)
"""

DAILY_TREND = f"""
WITH {FACT}, daily AS (
    SELECT fk_id_produto_grupo, data_venda::DATE AS data, sum(valor_liquido) AS sold
    FROM fact WHERE ano BETWEEN 2020 AND 2027 GROUP BY ALL
), days AS (
    SELECT fk_id_produto_grupo,
           unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS data
    FROM daily GROUP BY 1
), series AS (
    SELECT days.*, coalesce(sold, 0)::DECIMAL(28,4) AS net FROM days NATURAL LEFT JOIN daily
)
SELECT *, (sum(net) OVER (by_day ROWS 6 PRECEDING))::DECIMAL(28,4) AS net_7d,
       (sum(net) OVER (by_day ROWS 27 PRECEDING))::DECIMAL(28,4) AS net_28d,
       (sum(net) OVER (PARTITION BY fk_id_produto_grupo, year(data) ORDER BY data))::DECIMAL(28,4)
           AS net_ytd
FROM series WINDOW by_day AS (PARTITION BY fk_id_produto_grupo ORDER BY data)
"""

WEEKDAY_HOUR_PROFILE = f"""
WITH {FACT}, cells AS (
    SELECT ano, dayofweek(data_venda)::INT + 1 AS dia_semana, hour(data_venda)::INT AS sale_hour,
           {SALES_TOTALS}
    FROM fact GROUP BY ALL
)
SELECT ano, dia_semana, sale_hour, (dia_semana IN (1, 7))::SMALLINT AS eh_final_semana,
       order_count, net, order_count / sum(order_count) OVER (PARTITION BY ano) AS order_share
FROM cells
"""

SALESPERSON_RANKING = f"""
WITH {FACT}, {SALESPEOPLE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY ano_mes ORDER BY net DESC) AS net_rank
    FROM (SELECT ano_mes, ano * 12 + ano_mes % 100 AS month_index, fk_id_vendedor, {SALES_TOTALS}
          FROM fact GROUP BY ALL)
)
SELECT r.ano_mes, r.fk_id_vendedor, nome AS salesperson_name, r.order_count, r.discount, r.net,
       r.net_rank, p.net_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.fk_id_vendedor = r.fk_id_vendedor AND p.month_index = r.month_index - 1
LEFT JOIN salespeople ON id_vendedor = r.fk_id_vendedor
"""

CALENDAR_DAY_SALES = f"""
WITH {FACT}, daily AS (SELECT data_venda::DATE AS d, {SALES_TOTALS} FROM fact GROUP BY ALL)
SELECT {DAY_ATTRIBUTES}, daily.* EXCLUDE (d) FROM daily
"""
