"""DuckDB SQL for parsing ``key:value`` lines."""

KEYED_LINES = """
SELECT msg_partition, msg_offset, if(colon > 0, left(msg_value, colon - 1), NULL) AS record_key,
       if(colon > 0, substr(msg_value, colon + 1), NULL) AS record_value,
       if(colon > 0, 'ok', 'no_separator') AS status
FROM (SELECT DISTINCT *, strpos(msg_value, ':') AS colon FROM produto_mensagens)
WHERE topic = 'produto_linhas' AND msg_value IS NOT NULL
"""
