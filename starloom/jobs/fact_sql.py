"""DuckDB reference queries for the fact table loads."""

from starloom.plans.fact_sql import FACT, FACT_COLUMNS, SALES_TOTALS

FACT_OF_2025 = f"WITH {FACT} SELECT {FACT_COLUMNS} FROM fact WHERE ano = 2025"

MONTHLY_FACT_TOTALS = (
    f"WITH {FACT} SELECT ano_mes, {SALES_TOTALS} FROM fact GROUP BY ano_mes"
)

GUARDED_YEARS = f"""
WITH {FACT}
SELECT requested::INT AS ano, if(requested = 2022, count(id_venda), 0) AS rows_before,
       CASE WHEN count(id_venda) = 0 THEN 'empty' WHEN requested = 2022 THEN 'skipped'
            ELSE 'loaded' END AS action,
       count(id_venda) AS rows_after
FROM range(2020, 2026) AS years(requested) LEFT JOIN fact ON fact.ano = requested
GROUP BY requested
"""

QUARANTINED_LINES = f"""
WITH {FACT}
SELECT pedido, item, cliente, vendedor, sku, grupo, qtd, preco, reason
FROM priced WHERE reason IS NOT NULL
"""
