"""DuckDB reference queries for the dimension loads."""

from starloom.plans.dimensions_sql import (
    CALENDAR,
    CUSTOMERS,
    PRODUCT_GROUPS,
    PRODUCTS,
    SALESPEOPLE,
    SUPPLIERS,
)

CUSTOMER_DIMENSION = f"WITH {CUSTOMERS} SELECT * FROM customers"
SUPPLIER_DIMENSION = f"WITH {SUPPLIERS} SELECT * FROM suppliers"
PRODUCT_DIMENSION = f"WITH {PRODUCTS} SELECT * FROM products"
PRODUCT_GROUP_DIMENSION = f"WITH {PRODUCT_GROUPS} SELECT * FROM product_groups"
SALESPERSON_DIMENSION = f"WITH {SALESPEOPLE} SELECT id_vendedor, nome FROM salespeople"

CUSTOMERS_AFTER_TWO_LOADS = f"""
WITH {CUSTOMERS}
SELECT id_cliente, data_carga, ano_mes, cpf_cnpj, nome_fantasia, razao_social, is_current
FROM (
    SELECT *, TIMESTAMPTZ '2025-12-01 01:00:00+00' AS data_carga, 202511 AS ano_mes,
           false AS is_current
    FROM customers
    UNION ALL SELECT *, TIMESTAMPTZ '2026-01-01 12:00:00+00', 202601, true FROM customers
)
"""

CALENDAR_WITH_ORDERS = f"""
WITH {CALENDAR}
SELECT *, (SELECT count(*) FROM pedidos WHERE data_venda::DATE = data) AS order_count FROM calendar
"""
