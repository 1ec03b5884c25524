"""Customer entity resolution in DuckDB SQL."""

from starloom.plans.dimensions_sql import CUSTOMERS, SUPPLIERS, WORDS

_DIGITS = "regexp_replace(cpf_cnpj, '[^0-9]', '', 'g')"
_TAX_NUMBER = f"""if(
    length({_DIGITS}) IN (11, 14) AND trim({_DIGITS}, left({_DIGITS}, 1)) <> '', {_DIGITS}, NULL)"""
_MATCH_NAME = f"array_to_string({WORDS.format('lower(razao_social)')}, ' ')"

SHARED_TAX_NUMBERS = f"""
WITH {CUSTOMERS}, {SUPPLIERS}
SELECT tax_number, count(DISTINCT id_cliente) AS customer_count,
       count(DISTINCT id_fornecedor) AS supplier_count, min(id_cliente) AS first_customer,
       min(id_fornecedor) AS first_supplier
FROM (SELECT id_cliente, {_TAX_NUMBER} AS tax_number FROM customers)
JOIN (SELECT id_fornecedor, {_TAX_NUMBER} AS tax_number FROM suppliers) USING (tax_number)
GROUP BY tax_number
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {CUSTOMERS}, clues AS (
    SELECT id_cliente, {_TAX_NUMBER} AS clue FROM customers
    UNION ALL SELECT id_cliente, {_MATCH_NAME} AS clue FROM customers WHERE clue LIKE '% % %'
), links AS (
    SELECT DISTINCT a.id_cliente, b.id_cliente AS other FROM clues a JOIN clues b USING (clue)
), reached(id_cliente, origin) AS (
    SELECT id_cliente, id_cliente FROM customers
    UNION SELECT other, origin FROM reached JOIN links USING (id_cliente) WHERE origin < other
)
SELECT id_cliente, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY id_cliente
"""

# DuckDB's edit distance counts bytes, so match on single-wildcard patterns instead.
NAME_TYPOS = f"""
WITH {CUSTOMERS}, names AS (
    SELECT {_MATCH_NAME} AS name, min(id_cliente) AS id FROM customers
    WHERE length(name) >= 12 GROUP BY 1
), patterns AS (
    SELECT name, id, left(name, kept) AS head,
           unnest([substr(name, kept + 1), substr(name, kept + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS kept FROM names)
)
SELECT DISTINCT a.id AS id_a, b.id AS id_b, a.name AS name_a, b.name AS name_b
FROM patterns a JOIN patterns b USING (head, tail) WHERE a.name < b.name
"""
