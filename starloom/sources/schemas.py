"""Schemas for all warehouse inputs. The first column of each table is its ID."""

_ORDER_FIELDS = (
    "cliente bigint, vendedor bigint, data_venda timestamp_ntz, desconto decimal(12,2)"
)
_LINE_FIELDS = "sku bigint, qtd decimal(10,4), preco decimal(10,4), frete decimal(12,2)"
_ROW_IMAGE = f"struct<{_ORDER_FIELDS}, {_LINE_FIELDS}>"

# A broker record, identified by topic, partition and offset. A null value is a tombstone.
RECORD_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, "
    "msg_key string, msg_value string"
)
RECORD_KEY = ("topic", "msg_partition", "msg_offset")

# A CDC event for an order or order line, with before and after images. Identified by its LSN.
CHANGE_SCHEMA = (
    "lsn bigint, tabela string, op string, pedido bigint, item int, "
    f"antes {_ROW_IMAGE}, depois {_ROW_IMAGE}, commit_time timestamp, arrival_time timestamp"
)

SOURCE_TABLES = {
    "pedidos": f"pedido bigint, {_ORDER_FIELDS}",
    "pedido_itens": f"pedido bigint, item int, {_LINE_FIELDS}",
    "skus": (
        "sku bigint, produto bigint, grupo bigint, cor bigint, unidade bigint, "
        "tamanho string, custo decimal(10,4)"
    ),
    "produtos": "produto bigint, descricao_fiscal string",
    "cores": "cor bigint, descricao_fiscal string",
    "unidades": "unidade bigint, sigla string",
    "grupos": "grupo bigint, nome string",
    "cliente": "id_cliente bigint, cpf_cnpj string, nome_fantasia string, razao_social string",
    "fornecedores": (
        "fornecedor bigint, cpfcnpj string, razaosocial string, nomefantasia string, fone1 string"
    ),
    "funcionario": "id_funcionario bigint, nome string",
    "produto_mensagens": RECORD_SCHEMA,
    "atributo_mensagens": RECORD_SCHEMA,
    "vendas_cdc": CHANGE_SCHEMA,
    "vendas_envelopes": RECORD_SCHEMA,
}
