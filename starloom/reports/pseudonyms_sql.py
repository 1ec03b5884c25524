"""Employee pseudonyms in DuckDB SQL."""

from starloom.plans.dimensions_sql import EMPLOYEES, LABELS, SALESPEOPLE_BY_METHOD

HASHED_NAMES = f"WITH {SALESPEOPLE_BY_METHOD['hash']} SELECT * FROM salespeople"
MASKED_NAMES = f"WITH {SALESPEOPLE_BY_METHOD['mask']} SELECT * FROM salespeople"
INITIALS = f"WITH {SALESPEOPLE_BY_METHOD['initials']} SELECT * FROM salespeople"
GENERIC_LABELS = f"WITH {SALESPEOPLE_BY_METHOD['generic']} SELECT * FROM salespeople"
ROLE_LABELS = f"WITH {SALESPEOPLE_BY_METHOD['vendedor']} SELECT * FROM salespeople"

LABEL_COLLISIONS = f"WITH {EMPLOYEES}" + " UNION ALL ".join(f"""
    SELECT '{method}' AS method, coalesce(sum(holders), 0)::BIGINT AS people, count(*) AS labels,
           count(*) FILTER (holders > 1) AS colliding_labels, people - labels AS suffixed_rows,
           coalesce(max(holders), 0) AS largest_group
    FROM (SELECT count(*) AS holders FROM employees GROUP BY {label.format("real_name")})
    """ for method, label in LABELS.items())
