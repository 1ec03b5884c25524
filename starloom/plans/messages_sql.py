"""DuckDB SQL common table expressions for decoding product messages."""

NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

RECORDS = """
records AS (
    SELECT *, if(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', msg_value, NULL)::JSON AS body
    FROM (SELECT DISTINCT * FROM produto_mensagens)
)"""

_DECODED = """,
texts AS (
    SELECT *, body ->> '{key}' AS key_text, body ->> '{version}' AS version_text,
           body ->> 'custo' AS cost_text,
           coalesce(key_text, try_cast(msg_key AS JSON) ->> '{key}', msg_key) AS any_key
    FROM records WHERE topic = '{topic}' AND msg_value IS NOT NULL
), decoded AS (
    SELECT *, if(regexp_full_match(any_key, '[0-9]{{1,18}}'), any_key, NULL)::BIGINT AS product,
           {parsed_version} AS version,
           try_cast(if(regexp_full_match(cost_text, '{number}'), cost_text, NULL) AS DECIMAL(10,4))
               AS cost,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN key_text IS NULL AND product IS NULL THEN 'no_key'
                WHEN product IS NULL OR (version_text IS NOT NULL AND version IS NULL)
                    OR (cost_text IS NOT NULL AND cost IS NULL)
                    OR json_type(body, 'descricao') NOT IN ('VARCHAR', 'NULL')
                    OR json_type(body, 'unidade') NOT IN ('VARCHAR', 'NULL') THEN 'bad_field'
           END AS fault
    FROM texts
), accepted AS (
    SELECT product AS {key}, coalesce(body ->> 'descricao', '') AS descricao,
           coalesce(body ->> 'unidade', '') AS unidade, coalesce(cost, 0)::DECIMAL(10,4) AS custo,
           coalesce(version, floor(epoch(msg_time))::BIGINT) AS _version,
           msg_offset, msg_partition, msg_time
    FROM decoded WHERE fault IS NULL
), winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY {key} ORDER BY _version DESC, msg_offset DESC, msg_partition DESC) = 1
)"""

VERSIONED_PRODUCTS = RECORDS + _DECODED.format(
    topic="dim_produto_topic",
    key="codigo",
    version="_version",
    number=NUMBER,
    parsed_version="if(regexp_full_match(version_text, '[0-9]{1,18}'), version_text, NULL)::BIGINT",
)

TIMED_PRODUCTS = RECORDS + _DECODED.format(
    topic="dim_produto",
    key="id",
    version="data_carga",
    number=NUMBER,
    parsed_version=r"""
        regexp_replace(replace(replace(version_text, 'T', ' '), 'Z', '+00:00'), '\.[0-9]+', '')
            AS plain_time,
        coalesce(
            if(regexp_full_match(version_text, '[0-9]{10}'), version_text, NULL)::BIGINT,
            epoch(try_strptime(plain_time, ['%Y-%m-%d %H:%M:%S%z', '%d/%m/%Y %H:%M:%S%z'])),
            epoch(timezone('America/Sao_Paulo', try_strptime(plain_time,
                ['%Y-%m-%d %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d', '%d/%m/%Y'])))
        )::BIGINT""",
)
