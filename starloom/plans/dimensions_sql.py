"""DuckDB SQL common table expressions and shared fragments for the dimensions."""

# Each fragment is a ``format`` template that takes a column or expression.
CLEAN = (
    r"regexp_replace(coalesce({0}, ''), "
    r"'^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')"
)
WORDS = r"regexp_split_to_array({0}, '[\pZ\t-\r\x1c-\x1f\x85]+')"
MD5_BUCKET = """lpad(((('0x' || md5({0})[1:16])::UBIGINT::UHUGEINT * 18446744073709551616::UHUGEINT
    + ('0x' || md5({0})[17:32])::UBIGINT::UHUGEINT) % 10000::UHUGEINT)::VARCHAR, 4, '0')"""
LABELS = {
    "hash": "if({0} = '', '', sha256({0})[1:16])",
    "mask": f"""CASE WHEN {{0}} = '' THEN ''
        WHEN len({WORDS}) > 1 THEN array_to_string(list_transform({WORDS},
            lambda w, i: if(i > 1 AND i < len({WORDS}) AND length(w) > 3, w, w[1] || '***')), ' ')
        WHEN length({{0}}) <= 2 THEN {{0}}[1] || '*'
        ELSE {{0}}[1] || repeat('*', length({{0}}) - 2) || {{0}}[-1] END""",
    "initials": (
        f"if({{0}} = '', '', array_to_string(list_transform({WORDS}, lambda w: w[1] || '.'), ' '))"
    ),
    "generic": f"if({{0}} = '', '', 'Vendedor_' || {MD5_BUCKET})",
    "vendedor": f"""if({{0}} = '', '', coalesce(
        'VENDEDOR ' || list_filter({WORDS},
            lambda w, i: length(w) > 2 AND i > 1 AND (i = 2 OR i < len({WORDS})))[1],
        'VENDEDOR_' || {MD5_BUCKET}))""",
}
SUFFIXED_LABEL = """{0} || if(row_number() OVER (PARTITION BY {0} ORDER BY {1}) = 1, '',
    ' #' || row_number() OVER (PARTITION BY {0} ORDER BY {1}))"""

CUSTOMERS = f"""
customers AS (
    SELECT id_cliente, {CLEAN.format("c.cpf_cnpj")} AS cpf_cnpj,
           {CLEAN.format("c.nome_fantasia")} AS nome_fantasia,
           {CLEAN.format("c.razao_social")} AS razao_social
    FROM cliente c
    QUALIFY row_number() OVER (
        PARTITION BY id_cliente ORDER BY c.cpf_cnpj, c.nome_fantasia, c.razao_social) = 1
)"""

SUPPLIERS = f"""
suppliers AS (
    SELECT fornecedor AS id_fornecedor, {CLEAN.format("cpfcnpj")} AS cpf_cnpj,
           {CLEAN.format("razaosocial")} AS razao_social,
           {CLEAN.format("nomefantasia")} AS nome_fantasia, {CLEAN.format("f.fone1")} AS fone1
    FROM fornecedores f
    QUALIFY row_number() OVER (
        PARTITION BY fornecedor ORDER BY cpfcnpj, razaosocial, nomefantasia, f.fone1) = 1
)"""

PRODUCT_GROUPS = f"""
product_groups AS (
    SELECT grupo AS id, {CLEAN.format("min(nome)")} AS descricao FROM grupos GROUP BY grupo
)"""

EMPLOYEES = f"""
employees AS (
    SELECT id_funcionario AS id_vendedor, {CLEAN.format("min(nome)")} AS real_name
    FROM funcionario GROUP BY id_funcionario
)"""

SALESPEOPLE_BY_METHOD = {method: f"""{EMPLOYEES},
salespeople AS (
    SELECT id_vendedor, label, {SUFFIXED_LABEL.format("label", "id_vendedor")} AS nome
    FROM (SELECT id_vendedor, {label.format("real_name")} AS label FROM employees)
)""" for method, label in LABELS.items()}
SALESPEOPLE = SALESPEOPLE_BY_METHOD["vendedor"]

PRODUCTS = f"""
catalogue AS (
    SELECT sku AS id,
           p.descricao_fiscal || ' ' || coalesce(c.descricao_fiscal, '') || ' '
               || coalesce(tamanho, '') AS descricao,
           sigla AS unidade, custo
    FROM skus JOIN produtos p USING (produto) LEFT JOIN cores c USING (cor)
    LEFT JOIN unidades USING (unidade)
), first_entries AS (
    SELECT * FROM catalogue
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY descricao, unidade) = 1
), products AS (
    SELECT id, {CLEAN.format("descricao")} AS descricao, {CLEAN.format("unidade")} AS unidade,
           coalesce(custo, 0)::DECIMAL(10,4) AS custo
    FROM first_entries
)"""

DAY_ATTRIBUTES = """
    strftime(d, '%Y%m%d')::BIGINT AS tempo_id, d::DATE AS data, year(d)::INT AS ano,
    ceil(month(d) / 6)::SMALLINT AS semestre, quarter(d)::SMALLINT AS trimestre,
    month(d)::SMALLINT AS mes,
    ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
     'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] AS mes_nome,
    mes_nome[1:3] AS mes_abrev, day(d)::SMALLINT AS dia,
    (dayofweek(d) + 1)::SMALLINT AS dia_semana,
    ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
     'Sexta-feira', 'Sábado'][dia_semana] AS dia_semana_nome,
    strftime(d, '%U')::SMALLINT AS semana_ano, (dia_semana IN (1, 7))::SMALLINT AS eh_final_semana
"""

CALENDAR = f"""
calendar AS (
    SELECT {DAY_ATTRIBUTES}
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) AS t(d)
)"""
