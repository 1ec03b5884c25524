"""DuckDB reference queries for the exports."""

from starloom.plans.dimensions_sql import (
    CALENDAR,
    CUSTOMERS,
    LABELS,
    SUFFIXED_LABEL,
    PRODUCT_GROUPS,
    PRODUCTS,
    SALESPEOPLE,
)
from starloom.plans.fact_sql import FACT

FLAT_SALES = f"""
WITH {FACT}, {CUSTOMERS}, {SALESPEOPLE}, {PRODUCTS}, {PRODUCT_GROUPS}, {CALENDAR}
SELECT id_venda, numero_item, data_venda, quantidade_vendida, valor_desconto, valor_liquido,
       razao_social AS customer_name, nome AS salesperson_name, p.descricao AS product_name,
       p.unidade AS unit, g.descricao AS group_name, mes_nome, dia_semana_nome, eh_final_semana
FROM fact
LEFT JOIN customers ON id_cliente = fk_id_cliente
LEFT JOIN salespeople ON id_vendedor = fk_id_vendedor
LEFT JOIN products p ON p.id = fk_id_produto
LEFT JOIN product_groups g ON g.id = fk_id_produto_grupo
LEFT JOIN calendar ON tempo_id = fk_tempo_id
"""

PSEUDONYMISED_CUSTOMERS = f"""
WITH {CUSTOMERS}, labelled AS (
    SELECT id_cliente, {LABELS["hash"].format("cpf_cnpj")} AS tax_label,
           {LABELS["initials"].format("nome_fantasia")} AS trade_label,
           {LABELS["mask"].format("razao_social")} AS legal_label
    FROM customers
)
SELECT id_cliente, {SUFFIXED_LABEL.format("tax_label", "id_cliente")} AS cpf_cnpj,
       {SUFFIXED_LABEL.format("trade_label", "id_cliente")} AS nome_fantasia,
       {SUFFIXED_LABEL.format("legal_label", "id_cliente")} AS razao_social
FROM labelled
"""
