"""DuckDB SQL for the final output of the product streams."""

from starloom.plans.dimensions_sql import PRODUCTS
from starloom.plans.messages_sql import TIMED_PRODUCTS, VERSIONED_PRODUCTS

PRODUCTS_BY_VERSION = f"""
WITH {VERSIONED_PRODUCTS} SELECT codigo, descricao, unidade, custo, _version FROM winners
"""

PRODUCTS_BY_LOAD_TIME = f"""
WITH {TIMED_PRODUCTS}
SELECT id, descricao, unidade, custo, to_timestamp(_version) AS data_carga FROM winners
"""

REJECTED_RECORDS = f"""
WITH {VERSIONED_PRODUCTS}
SELECT msg_partition, msg_offset, msg_time, msg_key, msg_value, fault AS reason
FROM decoded WHERE fault IS NOT NULL
"""

SYNCED_PRODUCTS = f"""
WITH {PRODUCTS}
SELECT id AS codigo, coalesce(descricao, '') AS descricao, coalesce(unidade, '') AS unidade,
       coalesce(custo, 0)::DECIMAL(10,4) AS custo
FROM first_entries WHERE id BETWEEN 0 AND 999999999999999999
"""
