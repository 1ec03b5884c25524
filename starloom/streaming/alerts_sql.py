"""Cost alerts in DuckDB SQL."""

from starloom.plans.messages_sql import VERSIONED_PRODUCTS

COST_JUMPS = f"""
WITH {VERSIONED_PRODUCTS}, applying AS (
    SELECT * FROM accepted WHERE custo > 0
    QUALIFY _version = max(_version) OVER (PARTITION BY codigo, msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, msg_offset, codigo, _version,
       lag(custo) OVER (PARTITION BY codigo, msg_partition ORDER BY msg_offset) AS old_custo,
       custo AS new_custo
FROM applying QUALIFY abs(new_custo - old_custo) * 5 > old_custo
"""
