"""DuckDB SQL for the delivery metrics of the three product sinks."""

from starloom.plans.messages_sql import RECORDS, TIMED_PRODUCTS, VERSIONED_PRODUCTS

_DOCUMENTS = f"""{RECORDS},
accepted AS (SELECT * FROM records WHERE topic = 'produto_documentos' AND body IS NOT NULL),
winners AS (SELECT * FROM accepted)"""

SINK_OUTCOME_COUNTS = " UNION ALL ".join(
    f"""(
    WITH {tables}
    SELECT r.topic, msg_partition, count(a.msg_offset) AS delivered,
           count(r.msg_value) - count(a.msg_offset) AS rejected,
           count(*) - count(r.msg_value) AS ignored, count(w.msg_offset) AS current_rows,
           max(r.msg_offset) + 1 AS next_offset
    FROM records r
    LEFT JOIN accepted a USING (msg_partition, msg_offset)
    LEFT JOIN winners w USING (msg_partition, msg_offset)
    WHERE r.topic = '{topic}' GROUP BY ALL
    )"""
    for topic, tables in (
        ("dim_produto_topic", VERSIONED_PRODUCTS),
        ("dim_produto", TIMED_PRODUCTS),
        ("produto_documentos", _DOCUMENTS),
    )
)
