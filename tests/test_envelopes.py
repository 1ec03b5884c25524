"""Test CDC envelope decoding and the resulting order documents against a Python reference.

All envelopes built here, valid or malformed, are synthetic test data.
"""

import json
import re
from base64 import b64decode, b64encode
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    shiftright,
    struct,
    timestamp_diff,
    to_json,
)

from starloom.functions.dates import year_start
from starloom.plans.changes import ORDERS
from starloom.plans.envelopes import to_change_log, decode_envelopes
from starloom.sources.operational import FolderSource
from starloom.streaming.envelopes import cdc_envelope_decode
from starloom.streaming.order_documents import ORDER_DOCUMENTS, OrderCollection
from starloom.streaming.replicas_sql import CURRENT_ORDERS
from tests.support import (
    add_file,
    make_df,
    collect_sorted_rows,
    run_sql,
    sample_folder,
    stopped_before_publishing,
    write_source,
)

LSN = "0000000A:00000001:00f0"
SCALES = {
    "desconto": (2, 10**10),
    "qtd": (4, 10**6),
    "preco": (4, 10**6),
    "frete": (2, 10**10),
}
COLUMNS = "pedido item cliente vendedor data_venda desconto sku qtd preco frete".split()


def reference_decode_value(name, value):
    if value is None:
        return None
    if name in SCALES:
        scale, limit = SCALES[name]
        if isinstance(value, str):
            unscaled = int.from_bytes(b64decode(value, validate=True), signed=True)
            value = Decimal(unscaled).scaleb(-scale)
        if abs(value) >= limit or round(value, scale) != value:
            raise ValueError(value)
    elif type(value) is not int or abs(value) >= 2 ** (31 if name == "item" else 63):
        raise ValueError(value)
    return (
        datetime(1970, 1, 1) + timedelta(milliseconds=value)
        if name == "data_venda"
        else value
    )


def reference_decode_envelope(message):
    try:
        envelope = json.loads(message, parse_float=Decimal)
        envelope = envelope.get("payload", envelope)
    except (AttributeError, ValueError):
        return ("bad_json",)
    source = envelope.get("source") or {}
    op = envelope.get("op")
    source_fields = (
        source.get(name) or "" for name in ("table", "commit_lsn", "change_lsn")
    )
    table, commit_lsn, change_lsn = map(str.lower, source_fields)
    row_image = envelope.get("before" if op == "d" else "after") or {}
    row = {name.lower(): value for name, value in row_image.items()}
    lsns = [commit_lsn, change_lsn] if change_lsn or op != "r" else [commit_lsn]
    errors = {
        "bad_table": table not in ("pedidos", "pedido_itens"),
        "bad_op": op not in ("c", "r", "u", "d"),
        "bad_lsn": not all(
            re.fullmatch("([0-9a-f]{8}:){2}[0-9a-f]{4}", lsn) for lsn in lsns
        ),
        "no_key": row.get("pedido") is None
        or (table != "pedidos" and row.get("item") is None),
    }
    if any(errors.values()):
        return (max(errors, key=errors.get),)
    try:
        values = [reference_decode_value(name, row.get(name)) for name in COLUMNS]
    except ValueError:
        return ("bad_field",)
    committed_at = reference_decode_value("data_venda", source["ts_ms"]).replace(
        tzinfo=UTC
    )
    return "ok", table, op, commit_lsn, change_lsn or None, committed_at, *values


def reference_decode_log(folder):
    query = "SELECT DISTINCT topic, msg_partition, msg_offset, msg_value FROM vendas_envelopes"
    records = collect_sorted_rows(
        run_sql(folder, f"{query} WHERE msg_value IS NOT NULL")
    )
    return [
        (*key, *reference_decode_envelope(message), *[None] * 15)[:19]
        for *key, message in records
    ]


def assert_documents_are_current(documents_df, folder):
    orders = {
        row[0]: row
        for row in collect_sorted_rows(run_sql(folder, "SELECT * FROM pedidos"))
    }
    lines = defaultdict(lambda: defaultdict(list))
    for order_id, *line in collect_sorted_rows(
        run_sql(folder, "SELECT * FROM pedido_itens")
    ):
        lines[order_id][line[0]].append(tuple(line))
    valid_changes = (row for row in reference_decode_log(folder) if row[3] == "ok")
    for row in sorted(
        valid_changes, key=lambda row: (row[6], row[7] or "", *row[2::-1])
    ):
        (table, op), (order_id, item) = row[4:6], row[9:11]
        if table == "pedido_itens":
            lines[order_id][item] = [] if op == "d" else [(item, *row[15:])]
        else:
            orders[order_id] = None if op == "d" else (order_id, *row[11:15])

    actual_rows = collect_sorted_rows(documents_df)
    assert [row[:5] for row in actual_rows] == sorted(filter(None, orders.values()))
    for order_id, *header, line_count, gross, document_json in actual_rows:
        expected_lines = [
            line
            for _, item_lines in sorted(lines[order_id].items())
            for line in item_lines
        ]
        assert (line_count, gross) == (
            len(expected_lines),
            sum((q or 0) * (p or 0) for _, _, q, p, _ in expected_lines),
        )
        document = json.loads(document_json, parse_float=Decimal)
        actual_lines = [tuple(line.values()) for line in document.pop("itens")]
        document["data_venda"] = header[2] and datetime.fromisoformat(
            document["data_venda"]
        )
        assert (list(document.values()), actual_lines) == (
            [order_id, *header],
            expected_lines,
        )


def make_envelope(row, op="c", table="PEDIDO_ITENS", **source):
    source = {
        "table": table,
        "commit_lsn": LSN,
        "change_lsn": LSN,
        "ts_ms": 5,
        **source,
    }
    image_field = "before" if op == "d" else "after"
    return (
        f'{{"op": "{op}", "{image_field}": {{{row}}}, "source": {json.dumps(source)}}}'
    )


def run_decoder(spark, messages, *columns):
    records = [
        ("t", 0, offset, None, None, message) for offset, message in enumerate(messages)
    ]
    decoded_df = decode_envelopes(make_df(spark, "vendas_envelopes", records))
    return [
        row[1:]
        for row in collect_sorted_rows(decoded_df.select("msg_offset", *columns))
    ]


def test_decoder_matches_python_reference_on_sample_data(spark):
    folder = sample_folder("sf0.01")
    assert collect_sorted_rows(
        cdc_envelope_decode(spark, folder)
    ) == reference_decode_log(folder)


def test_envelope_is_decoded_or_rejected_with_first_validation_error(spark):
    key = '"Pedido": 1, "ITEM": 2'
    cases = {
        make_envelope(key): "ok",
        make_envelope(f'"pedido": "x", {key}', "d"): "ok",
        make_envelope(key, "r", change_lsn=None): "ok",
        f'{{"schema": {{}}, "payload": {make_envelope(key)}}}': "ok",
        **dict.fromkeys(["", "[]", "{'op': 'c'}", make_envelope(key)[:-1]], "bad_json"),
        **dict.fromkeys(
            ["{}", '{"payload": null}', make_envelope(key, "x", "CORES")], "bad_table"
        ),
        make_envelope(key, "C", commit_lsn=None): "bad_op",
        make_envelope("", change_lsn=None): "bad_lsn",
        make_envelope(key, "r", change_lsn=41): "bad_lsn",
        make_envelope('"pedido": 1, "qtd": true'): "no_key",
        make_envelope('"pedido": "1", "item": 2'): "bad_field",
        make_envelope('"pedido": 1, "item": 2147483648'): "bad_field",
        make_envelope(f'{key}, "data_venda": {2**62}'): "bad_field",
        make_envelope(key, ts_ms=1.0): "bad_field",
    }
    expected = [(status, 1 if status == "ok" else None) for status in cases.values()]
    assert run_decoder(spark, [*cases, None], "status", "pedido") == expected


def test_decimals_are_decoded_losslessly_or_rejected(spark):
    def encode_decimal(unscaled, num_bytes):
        return f'"{b64encode(unscaled.to_bytes(num_bytes, signed=True)).decode()}"'

    valid = {
        text: Decimal(text)
        for text in ("3", "-0.50000", "12e-4", "1.23456E+2", "0e99999")
    }
    for unscaled in (0, -1, 128, -256, 9_999_999_999, -9_999_999_999):
        valid |= {
            encode_decimal(unscaled, num_bytes): Decimal(unscaled).scaleb(-4)
            for num_bytes in (5, 40)
        }
    invalid = [
        "1e6",
        "0.00001",
        f"1.{'0' * 50}1",
        "1e-99999",
        '"3.5"',
        '""',
        '"dTA"',
        "[1]",
    ]
    invalid += [encode_decimal(10**10, 5), encode_decimal(2**64 + 5, 9)]
    messages = [
        make_envelope(f'"pedido": 1, "item": 1, "qtd": {text}')
        for text in (*valid, *invalid)
    ]
    assert run_decoder(spark, messages, "status", "qtd") == [
        *(("ok", value) for value in valid.values()),
        *[("bad_field", None)] * len(invalid),
    ]


def test_change_log_round_trip_through_envelopes_yields_same_orders(spark):
    source = FolderSource(spark, sample_folder("sf0.01"))
    hex_lsn = format_string("%08x:%08x:0000", shiftright("lsn", 32), col("lsn") % 2**32)
    epoch_millis = timestamp_diff("MILLISECOND", year_start(1970), "depois.data_venda")
    envelope = struct(
        "op",
        struct(col("pedido").alias("PEDIDO")).alias("before"),
        col("depois")
        .withField("data_venda", epoch_millis)
        .withField("PEDIDO", col("pedido"))
        .alias("after"),
        struct(
            col("tabela").alias("table"),
            hex_lsn.alias("commit_lsn"),
            hex_lsn.alias("change_lsn"),
        ).alias("source"),
    )
    records_df = source["vendas_cdc"].select(
        lit("t").alias("topic"),
        lit(0).alias("msg_partition"),
        (-col("lsn")).alias("msg_offset"),
        to_json(envelope).alias("msg_value"),
    )
    orders_df = ORDERS.after(
        source["pedidos"], to_change_log(decode_envelopes(records_df))
    )
    expected = run_sql(source.folder, CURRENT_ORDERS).drop_columns("last_lsn")
    assert collect_sorted_rows(orders_df.drop("last_lsn")) == collect_sorted_rows(
        expected
    )


def test_order_documents_handle_late_headers_deletes_and_restart(
    spark, warehouse, tmp_path
):
    folder = write_source(
        tmp_path,
        pedidos=[(1, 5, None, "2025-01-01 10:00:00.25", "1.5"), (2,), (3,)],
        pedido_itens=[
            (1, 2, 7, 1, 10),
            (1, 2, 7, 1, 10),
            (1, 1, 7, None, 3),
            (2, 1, 7, 1, 1),
        ],
    )
    source = FolderSource(spark, folder)
    collection = OrderCollection(warehouse)
    first_batch = [
        make_envelope('"pedido": 9, "item": 1, "qtd": 2, "preco": 4'),
        "{cut",
    ]
    first_batch += [
        make_envelope('"pedido": 2', "d", "PEDIDOS"),
        make_envelope('"pedido": 1, "item": 1', "d"),
    ]
    earlier_commit = {"commit_lsn": LSN.replace("A", "9")}
    second_batch = [make_envelope('"pedido": 9', "c", "PEDIDOS")]
    second_batch.append(make_envelope('"pedido": 2', "u", "PEDIDOS", **earlier_commit))

    def ingest(messages):
        records = [
            ("t", 0, offset, None, None, message)
            for offset, message in enumerate(messages)
        ]
        add_file(tmp_path, "vendas_envelopes", records)
        collection.follow(source, source.stream("vendas_envelopes"))

    ingest(first_batch)
    with stopped_before_publishing(ORDER_DOCUMENTS.name):
        ingest(first_batch + second_batch)
    ingest([])
    assert_documents_are_current(collection.read(), folder)
    assert collect_sorted_rows(collection.read().select("pedido", "gross")) == [
        (1, 20),
        (3, 0),
        (9, 8),
    ]
    rejects_df = collection.log.rejects.read().select("msg_value", "reason")
    assert collect_sorted_rows(rejects_df) == [("{cut", "bad_json")]
