"""The document collection in DuckDB SQL."""

from starloom.plans.messages_sql import RECORDS

PRODUCT_DOCUMENTS = f"""
WITH {RECORDS}
SELECT msg_partition, msg_offset, msg_key, msg_value AS document,
       list_unique(json_keys(body))::INT AS field_count
FROM records WHERE topic = 'produto_documentos' AND body IS NOT NULL
"""
