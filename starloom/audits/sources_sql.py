"""DuckDB SQL equivalents of the operational table checks."""

from starloom.plans.dimensions_sql import CLEAN

ORPHAN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS child_column, count(*) AS row_count,
           count(*) - count(value) AS null_rows, count(value) FILTER (missing) AS orphan_rows,
           count(DISTINCT value) FILTER (missing) AS orphan_keys
    FROM (SELECT c.{column} AS value, value NOT IN (SELECT p.{key} FROM {parent} p) AS missing
          FROM {table} c)
    """
    for table, column, parent, key in (
        ("pedidos", "cliente", "cliente", "id_cliente"),
        ("pedidos", "vendedor", "funcionario", "id_funcionario"),
        ("pedido_itens", "pedido", "pedidos", "pedido"),
        ("pedido_itens", "sku", "skus", "sku"),
        ("skus", "produto", "produtos", "produto"),
        ("skus", "grupo", "grupos", "grupo"),
        ("skus", "cor", "cores", "cor"),
        ("skus", "unidade", "unidades", "unidade"),
    )
)

DUPLICATE_KEYS = f"""
WITH masters(table_name, id, texts) AS (
    SELECT 'cliente', id_cliente, [cpf_cnpj, nome_fantasia, razao_social] FROM cliente
    UNION ALL SELECT 'fornecedores', fornecedor, [cpfcnpj, razaosocial, nomefantasia, fone1]
        FROM fornecedores
    UNION ALL SELECT 'funcionario', id_funcionario, [nome] FROM funcionario
    UNION ALL SELECT 'produtos', produto, [descricao_fiscal] FROM produtos
    UNION ALL SELECT 'grupos', grupo, [nome] FROM grupos
    UNION ALL SELECT 'cores', cor, [descricao_fiscal] FROM cores
    UNION ALL SELECT 'unidades', unidade, [sigla] FROM unidades
)
SELECT table_name, id, count(*) AS row_count, count(DISTINCT texts) AS raw_variants,
       count(DISTINCT list_transform(texts, lambda t: {CLEAN.format("t")})) AS clean_variants
FROM masters GROUP BY 1, 2 HAVING row_count > 1
"""

PRICE_OUTLIERS = """
WITH lines AS (
    SELECT pedido, item, sku, year(data_venda)::INT AS ano, preco
    FROM pedido_itens JOIN pedidos USING (pedido) WHERE preco > 0
), medians AS (
    SELECT sku, ano, list(preco ORDER BY preco)[(count(*) + 1) // 2] AS median_price
    FROM lines GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT lines.*, median_price, if(preco > median_price, 'high', 'low') AS direction
FROM lines JOIN medians USING (sku, ano)
WHERE preco > 3 * median_price OR 3 * preco < median_price
"""
