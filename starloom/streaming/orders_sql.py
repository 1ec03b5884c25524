"""DuckDB SQL for the line-to-header join and edit sessions over the full change log."""

from starloom.plans.changes_sql import CHANGES

LINES_WITH_HEADERS = f"""
WITH {CHANGES}
SELECT l.lsn AS line_lsn, h.lsn AS header_lsn, l.pedido, l.item, l.sku, l.qtd, l.preco,
       h.depois.cliente, h.depois.vendedor
FROM sold l LEFT JOIN (SELECT * FROM usable WHERE tabela = 'pedidos' AND op = 'c') h
    ON h.pedido = l.pedido
    AND h.commit_time BETWEEN l.commit_time - INTERVAL 1 HOUR AND l.commit_time
"""

EDIT_SESSIONS = f"""
WITH {CHANGES}, pauses AS (
    SELECT *, commit_time > INTERVAL 30 MINUTE
                  + lag(commit_time) OVER (PARTITION BY pedido ORDER BY commit_time) AS opens
    FROM changes
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pedido ORDER BY commit_time) AS session
    FROM pauses
)
SELECT pedido, min(commit_time) AS session_start, max(commit_time) AS session_end,
       count(*) AS change_count, count(*) FILTER (op = 'c') AS insert_count,
       count(*) FILTER (op = 'u') AS update_count, count(*) FILTER (op = 'd') AS delete_count
FROM numbered GROUP BY pedido, session
"""
