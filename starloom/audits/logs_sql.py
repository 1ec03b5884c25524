"""DuckDB SQL equivalents of the message topic and CDC log checks."""

from starloom.plans.changes_sql import CHANGES
from starloom.plans.dimensions_sql import CLEAN, PRODUCTS
from starloom.plans.messages_sql import RECORDS, VERSIONED_PRODUCTS

PARTITION_HEALTH = """
WITH ordered AS (
    SELECT *, msg_offset - lag(msg_offset) OVER by_offset - 1 AS skipped,
           msg_time < max(msg_time) OVER by_offset AS late
    FROM (SELECT *, count(*) AS deliveries FROM produto_mensagens GROUP BY ALL)
    WINDOW by_offset AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
SELECT topic, msg_partition, count(*) AS records, sum(deliveries - 1)::BIGINT AS redelivered,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (skipped > 0) AS gaps, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) - count(msg_value) AS tombstones, count(*) FILTER (late) AS late_records
FROM ordered GROUP BY 1, 2
"""

FIELD_PROFILE = f"""
WITH {RECORDS}
SELECT topic, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS records, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM records, LATERAL json_each(body) AS field GROUP BY 1, 2, 3
"""

INCONSISTENT_CHANGES = f"""
WITH {CHANGES}
SELECT lsn, tabela, pedido, item, op, lag(lsn) OVER chain AS previous_lsn,
       CASE WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
            WHEN (op <> 'd' AND depois IS NULL) OR (op IN ('u', 'd') AND antes IS NULL)
                THEN 'missing_image'
            WHEN op = 'c' AND lag(op) OVER chain <> 'd' THEN 'insert_over_live_row'
            WHEN op IN ('u', 'd') AND lag(op) OVER chain = 'd' THEN 'change_after_delete'
            WHEN antes::VARCHAR <> (lag(depois) OVER chain)::VARCHAR THEN 'image_mismatch'
       END AS problem
FROM changes WINDOW chain AS (PARTITION BY tabela, pedido, item ORDER BY lsn)
QUALIFY problem IS NOT NULL
"""

ARRIVAL_LAG = f"""
WITH {CHANGES}
SELECT tabela, timezone('America/Sao_Paulo', commit_time)::DATE AS commit_date, count(*) AS changes,
       count(*) FILTER (seconds > 60) AS over_a_minute,
       count(*) FILTER (seconds > 3600) AS over_an_hour,
       count(*) FILTER (seconds > 86400) AS over_a_day, max(seconds) AS longest_seconds
FROM (SELECT *, (epoch_us(arrival_time) - epoch_us(commit_time)) / 1e6 AS seconds FROM changes)
GROUP BY 1, 2
"""

PRODUCT_DRIFT = f"""
WITH {PRODUCTS}, {VERSIONED_PRODUCTS}
SELECT id,
       CASE WHEN codigo IS NULL THEN 'batch_only' WHEN p.id IS NULL THEN 'stream_only'
            ELSE 'differs' END AS status,
       if(status <> 'differs', '', concat_ws(',',
           if(p.descricao <> {CLEAN.format("w.descricao")}, 'descricao', NULL),
           if(p.unidade <> {CLEAN.format("w.unidade")}, 'unidade', NULL),
           if(p.custo <> w.custo, 'custo', NULL))) AS changed_columns,
       p.custo AS batch_custo, w.custo AS stream_custo
FROM products p FULL JOIN (SELECT *, codigo AS id FROM winners) w USING (id)
WHERE status <> 'differs' OR changed_columns <> ''
"""
