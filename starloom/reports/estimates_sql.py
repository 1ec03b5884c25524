"""The most frequent SKUs in DuckDB SQL. The other estimates have no exact reference result."""

FREQUENT_SKUS = """
SELECT sku, count(*) AS line_estimate FROM pedido_itens WHERE sku IS NOT NULL
GROUP BY sku ORDER BY line_estimate DESC, sku LIMIT 100
"""
