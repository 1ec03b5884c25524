"""Monthly reconciliation of the fact table before and after all CDC changes, in DuckDB SQL."""

from starloom.plans.changes_sql import CURRENT_FACT
from starloom.plans.fact_sql import FACT

_NET_PER_ORDER = (
    "SELECT id_venda, ano_mes, sum(valor_liquido) AS net FROM fact GROUP BY ALL"
)
_SUMS = ", ".join(
    f"coalesce(sum({value}) FILTER ({condition}), 0)::DECIMAL(28,4) AS {name}"
    for name, value, condition in (
        ("old_net", "was", "old_month = ano_mes"),
        ("added_net", "now", "old_month IS NULL"),
        ("removed_net", "was", "new_month IS NULL"),
        ("moved_in_net", "now", "old_month <> ano_mes"),
        ("moved_out_net", "was", "new_month <> ano_mes"),
        ("edited_net", "now - was", "old_month = new_month"),
    )
)

MONTHLY_RESTATEMENT = f"""
WITH orders AS (
    SELECT o.ano_mes AS old_month, o.net AS was, n.ano_mes AS new_month, n.net AS now
    FROM (WITH {FACT} {_NET_PER_ORDER}) o
    FULL JOIN (WITH {CURRENT_FACT} {_NET_PER_ORDER}) n USING (id_venda)
), months AS (
    SELECT old_month AS ano_mes FROM orders UNION SELECT new_month FROM orders
)
SELECT ano_mes, {_SUMS},
       count(*) FILTER (old_month = new_month AND now <> was) AS edited_orders,
       coalesce(sum(now) FILTER (new_month = ano_mes), 0)::DECIMAL(28,4) AS new_net
FROM months JOIN orders ON ano_mes IN (old_month, new_month)
GROUP BY ano_mes
"""
