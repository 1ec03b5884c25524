"""Small synthetic edge-case source tables in which only the IDs are guaranteed to be non-null.

They contain nulls, duplicate rows and IDs, orphaned foreign keys, and boundary values for each type.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import write_source

IDS = [1, 1, 1, *range(12), -3, 2**32, 2**62]
TEXTS = [
    "",
    " ",
    "\x1f\N{NO-BREAK SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "Sa\N{COMBINING ACUTE ACCENT}",
    "Sá\n",
    "Li",
    "𝒜na de 𝒜",
    'A "B" \\ C',
    "Azul",
    "Azul Claro",
    "Ana Maria Souza",
    "ANA  MARIA\tSOUZA ",
    "Ana Maria Sousa",
    "Ana Maria de Souza",
    "palavra " * 200 + "a",
    "palavra " * 200 + "b",
]
TAX_IDS = [
    "012.345.678-00",
    "01234567800",
    "12.345.678/0001-00",
    "00000000000",
    "ISENTO",
    "",
]
SALE_TIMES = [
    "1899-12-31 23:59:59.5",
    "2021-03-14 02:30",
    "2022-01-01",
    "2022-12-31 23:59:59.999999",
    "2023-06-01",
    "2024-02-29 12:00",
    "2024-12-31",
    "2025-01-01",
    "2025-02-01",
    "2025-08-03 07:15",
    "2025-12-31 23:59:59.999999",
    "9998-06-01",
]
QUANTITIES = [1, 1, 1, 2, 3, "0.5", "0.0001", 0, -1, -2, "999999.9999", "-999999.9999"]
PRICES = [10, 10, 10, "9.99", "0.005", 100, 0, -5, "999999.9999"]
DISCOUNTS = [0, 0, "0.01", 10, -10, "9999999999.99"]
TOPICS = ["dim_produto_topic", "dim_produto", "produto_documentos", "produto_linhas"]
START = datetime(2026, 2, 28, 23, tzinfo=UTC)


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write a seeded set of edge-case source tables and return the folder path."""
    rng = random.Random(seed)

    def sample_nullable(*pools):
        return tuple(None if rng.random() < 0.1 else rng.choice(pool) for pool in pools)

    def with_duplicates(rows):
        return [*rows, *rng.choices(rows, k=len(rows) // 5)]

    def make_master_rows(*pools, n_rows=25):
        return with_duplicates(
            [(rng.choice(IDS), *sample_nullable(*pools)) for _ in range(n_rows)]
        )

    def make_order_header():
        return sample_nullable(IDS, IDS, SALE_TIMES, DISCOUNTS)

    def make_order_line():
        return sample_nullable(IDS, QUANTITIES, PRICES, DISCOUNTS)

    def sample_timestamp():
        return START + timedelta(
            minutes=10 * rng.randrange(60), microseconds=rng.randrange(2)
        )

    def make_kafka_record(offset):
        fields = {
            "codigo": IDS,
            "id": IDS,
            "descricao": TEXTS,
            "unidade": ["UN"] * 9 + [7],
            "custo": [1.5, 2, 5.00005, "3", "3,5", 0, -1, 1e6],
            "_version": [0, 1, 1_700_000_000, 10**18 - 1],
            "data_carga": ["2024-01-01", "01/02/2024 10:00:00", 1_700_000_000, "ontem"],
        }
        payload_fields = rng.sample(
            list(zip(fields, sample_nullable(*fields.values()))), 6
        )
        payloads = [json.dumps(dict(payload_fields))] * 9 + ["", "[]", "{}", '{"id": 1']
        key, value = sample_nullable(
            ["7", '{"codigo": 7}', '{"id": 7}', "sem chave"], payloads
        )
        return (
            rng.choice(TOPICS),
            rng.randrange(2),
            offset,
            sample_timestamp(),
            key,
            value,
        )

    def make_cdc_event(lsn):
        table = rng.choice(["pedidos", "pedido_itens", "pedido_itens", "outra"])
        images = sample_nullable(
            [make_order_header() + make_order_line()],
            [make_order_header() + make_order_line()],
        )
        key = rng.choice(order_ids[:9]), *sample_nullable([1, 2, None])
        return (
            lsn,
            table,
            rng.choice("cccruudx"),
            *key,
            *images,
            sample_timestamp(),
            sample_timestamp(),
        )

    order_ids = [-1, 2**63 - 1, *range(100)]
    return write_source(
        folder,
        pedidos=[(order_id, *make_order_header()) for order_id in order_ids[:-3]],
        pedido_itens=with_duplicates(
            [
                (
                    rng.choice(order_ids),
                    rng.choice([1, 2, 3, 4, -1, 99999]),
                    *make_order_line(),
                )
                for _ in range(500)
            ]
        ),
        skus=[
            (sku, *sample_nullable(IDS, IDS, IDS, IDS, TEXTS, PRICES))
            for sku in sorted(set(IDS) - {5})
        ],
        produtos=make_master_rows(TEXTS),
        cores=make_master_rows(TEXTS),
        unidades=make_master_rows(TEXTS),
        grupos=make_master_rows(TEXTS),
        cliente=make_master_rows(TAX_IDS, TEXTS, TEXTS, n_rows=100)
        + [
            (100 + n, *sample_nullable(TAX_IDS, TEXTS), text)
            for n, text in enumerate(TEXTS)
        ],
        fornecedores=make_master_rows(TAX_IDS, TEXTS, TEXTS, TEXTS),
        funcionario=make_master_rows(TEXTS) + list(enumerate(TEXTS, 100)),
        produto_mensagens=with_duplicates(
            [make_kafka_record(offset) for offset in range(400)]
        ),
        vendas_cdc=with_duplicates([make_cdc_event(lsn) for lsn in range(300)]),
    )
