"""DuckDB SQL for the state of the replicas after applying the full change log."""

from starloom.plans.changes_sql import CURRENT_TABLES

CURRENT_ORDERS = f"WITH {CURRENT_TABLES} SELECT * FROM current_orders"
CURRENT_ORDER_LINES = f"WITH {CURRENT_TABLES} SELECT * FROM current_lines"
