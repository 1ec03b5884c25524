"""DuckDB SQL query that parses product documents into typed rows."""

from starloom.plans.dimensions_sql import CLEAN
from starloom.plans.messages_sql import NUMBER, RECORDS

_STRING_FIELD = CLEAN.format(
    "if(json_type(body, '{0}') = 'VARCHAR', body ->> '{0}', NULL)"
)

TYPED_PRODUCT_DOCUMENTS = f"""
WITH {RECORDS}, costs AS (
    SELECT *, trim(body ->> 'custo', ' ') AS cost_text,
           try_cast(cost_text AS DECIMAL(10,4)) AS cost,
           CASE WHEN cost_text IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(cost_text, '{NUMBER}') THEN 'invalid'
                WHEN cost IS NULL THEN 'overflow' ELSE 'ok' END AS cost_status
    FROM records WHERE topic = 'produto_documentos' AND body IS NOT NULL
)
SELECT msg_partition, msg_offset,
       if(regexp_full_match(body ->> 'id', '[0-9]{{1,18}}'), body ->> 'id', NULL)::BIGINT AS id,
       {_STRING_FIELD.format("descricao")} AS descricao,
       {_STRING_FIELD.format("unidade")} AS unidade,
       if(cost_status IN ('ok', 'overflow'), cost, 0)::DECIMAL(10,4) AS custo, cost_status
FROM costs
"""
