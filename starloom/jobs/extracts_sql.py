"""DuckDB reference queries for the extracts."""

from starloom.plans.fact_sql import FACT

ORDER_LINES_OF_2022 = f"""
WITH {FACT}
SELECT pedido, cliente, vendedor, data_venda, desconto AS desconto_total_pedido, item, sku, grupo,
       qtd, preco, frete, gross AS valor_bruto_item, order_gross AS valor_bruto_total_pedido
FROM joined WHERE year(data_venda) = 2022
"""

PAGED_ORDERS = """
SELECT pedido, row_number() OVER (ORDER BY pedido) AS row_num,
       (row_num - 1) // 50000 + 1 AS page_num, cliente, vendedor, data_venda, desconto
FROM pedidos
"""

CUSTOMER_PAGE = """
SELECT row_number() OVER (ORDER BY id_cliente, cpf_cnpj, nome_fantasia, razao_social) AS row_num, *
FROM cliente QUALIFY row_num BETWEEN 101 AND 50100
"""
