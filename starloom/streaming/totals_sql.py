"""DuckDB SQL equivalents of the streaming totals, computed over the full CDC log."""

from starloom.plans.changes_sql import CHANGES

HOURLY_TOTALS = f"""
WITH {CHANGES}
SELECT hour_start AS window_start, count(*) FILTER (NOT late) AS line_count,
       count(*) FILTER (late) AS late_lines,
       coalesce(sum(qtd) FILTER (NOT late), 0)::DECIMAL(28,4) AS quantity,
       coalesce(sum(line_gross) FILTER (NOT late), 0) AS gross
FROM (SELECT *, arrival_time > commit_time + INTERVAL 1 HOUR AS late FROM sold)
GROUP BY hour_start
"""

SLIDING_GROUP_TOTALS = f"""
WITH {CHANGES}
SELECT to_timestamp((floor(epoch(commit_time) / 21600) - slides_back) * 21600) AS window_start,
       coalesce(skus.grupo, -1) AS grupo, count(*) AS line_count,
       coalesce(sum(line_gross), 0) AS gross
FROM (SELECT *, unnest([0, 1, 2, 3]) AS slides_back FROM sold) LEFT JOIN skus USING (sku)
GROUP BY 1, 2
"""

SKU_DELTAS = f"""
WITH {CHANGES}, images AS (
    SELECT tabela, 1 AS sign, depois AS image FROM changes
    WHERE op = 'c' OR (op = 'u' AND antes IS NOT NULL)
    UNION ALL
    SELECT tabela, -1, antes FROM changes WHERE op = 'd' OR (op = 'u' AND depois IS NOT NULL)
)
SELECT image.sku, sum(sign)::BIGINT AS line_delta,
       coalesce(sum(sign * image.qtd), 0)::DECIMAL(28,4) AS quantity_delta,
       coalesce(sum((sign * image.qtd)::DECIMAL(19,4) * image.preco), 0) AS gross_delta
FROM images WHERE tabela = 'pedido_itens' AND image.sku IS NOT NULL GROUP BY 1
"""
