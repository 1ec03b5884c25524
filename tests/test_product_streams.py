"""Test product topic decoding, upserts, documents and alerts.

All messages, valid or malformed, are synthetic.
"""

import json
import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from unittest.mock import patch

import pytest

from starloom.operators.pruning import within_span
from starloom.plans.dimensions import catalogue
from starloom.plans.documents import DOCUMENT_TOPIC, parse_product_documents
from starloom.plans.messages import VERSIONED_PRODUCTS, decode_products
from starloom.sources.brokers import FolderBroker
from starloom.sources.operational import FolderSource
from starloom.streaming import alerts, documents, products, runner, topics
from starloom.streaming.evolution import EvolvingTable
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    add_file,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
    make_source,
    stopped_before_publishing,
)

FEED = VERSIONED_PRODUCTS
PRODUCTS = products.product_table(FEED)
REJECTS = topics.rejects_table(FEED.table)


def make_record(offset, value, key=None, topic=FEED.topic, partition=0):
    payload = json.dumps(value) if isinstance(value, dict) else value
    return topic, partition, offset, "1970-01-01 00:00:50.9", key, payload


def version(offset, version_number, cost, partition=0):
    return make_record(
        offset,
        {"codigo": 1, "custo": cost, "_version": version_number},
        partition=partition,
    )


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker.of_source_folder(spark, str(tmp_path))


@pytest.fixture
def send(tmp_path):
    return lambda *records: add_file(tmp_path, "produto_mensagens", records)


def test_invalid_records_get_first_matching_reject_reason(spark):
    cases = [
        (None, '{"codigo": "7", "custo": "1.5", "extra": [1]}', None),
        ("7", '{"CODIGO": 1, "codigo": null}', None),
        ('{"codigo": 7}', "{}", None),
        (None, '{"codigo": "x", "codigo": 7}', None),
        *((None, text, "bad_json") for text in ("", "null", "[{}]")),
        *((None, text, "bad_json") for text in ("{'codigo': 7}", '{"codigo": 7')),
        *(
            (key, '{"custo": true}', "no_key")
            for key in (None, "sem chave", '{"id": 7}', " 7")
        ),
        *(
            ("7", f'{{"codigo": {n}}}', "bad_field")
            for n in ("-7", "7.0", '" 7"', "1" * 19)
        ),
        *(
            ("7", f'{{"custo": {n}}}', "bad_field")
            for n in ('"1,5"', '""', "1e6", "[1]")
        ),
        *(
            ("7", text, "bad_field")
            for text in ('{"unidade": 1}', '{"_version": "v2"}')
        ),
    ]
    records = [make_record(n, value, key) for n, (key, value, _) in enumerate(cases)]
    decoded_df = decode_products(
        make_df(spark, "produto_mensagens", [*records, make_record(99, None)]), FEED
    )
    assert collect_sorted_rows(decoded_df.select("msg_offset", "reason")) == list(
        enumerate(reason for *_, reason in cases)
    )
    valid_df = decoded_df.where("reason IS NULL").select(
        "codigo", "descricao", "custo", "_version"
    )
    assert collect_sorted_rows(valid_df) == [(7, "", 0, 50)] * 3 + [
        (7, "", Decimal("1.5"), 50)
    ]


def test_upsert_keeps_highest_version_across_batches_restarts_and_replays(
    broker, warehouse, send
):
    send(version(0, 10, 5), version(3, 20, 7), make_record(5, "{bad"))
    products.upsert_products(broker, warehouse)
    send(version(1, 20, 6), version(7, 15, 4), make_record(4, None, "1"))
    send(make_record(5, "{bad"), make_record(6, {}))
    with stopped_before_publishing(PRODUCTS.name):
        products.upsert_products(broker, warehouse)
    for from_beginning in (False, True):
        products.upsert_products(broker, warehouse, from_beginning=from_beginning)
        assert collect_sorted_rows(
            warehouse.read(PRODUCTS).select("codigo", "custo")
        ) == [(1, 7)]
        rejects_df = warehouse.read(REJECTS).select("msg_value", "reason")
        assert collect_sorted_rows(rejects_df) == [
            ("{bad", "bad_json"),
            ("{}", "no_key"),
        ]


@pytest.mark.parametrize("odd", [False, True])
def test_catalogue_round_trips_through_published_messages(spark, tmp_path, odd):
    folder = write_edge_case_tables(tmp_path) if odd else sample_folder("sf0.01")
    published_df = products.product_topic_publish(spark, folder)
    expected = collect_sorted_rows(catalogue(FolderSource(spark, folder)))
    assert collect_sorted_rows(published_df.drop("msg_key", "msg_value")) == expected
    for key, value, *fields in collect_sorted_rows(published_df):
        assert key == json.dumps({"codigo": fields[0]})
        assert json.loads(value, parse_float=Decimal) == dict(
            zip(published_df.columns[2:], fields)
        )


def test_repeated_sync_continues_offsets_and_leaves_values_unchanged(
    spark, broker, warehouse
):
    source = make_source(
        spark,
        skus=[(sku, 1) for sku in range(-1, 20)],
        produtos=[(1, None), (1, 'Saia "\U0001d49c"\n'), (1, "Short")],
        cores=[],
        unidades=[],
    )
    for _ in range(2):
        products.sync_products(source, broker, warehouse)
        synced_df = warehouse.read(PRODUCTS).select(
            "codigo", "descricao", "unidade", "custo"
        )
        assert collect_sorted_rows(synced_df) == [
            (sku, 'Saia "\U0001d49c"\n  ', "", 0) for sku in range(20)
        ]

    offsets_by_partition = defaultdict(list)
    key_partitions = set()
    for _, partition, offset, _, key, _ in collect_sorted_rows(broker.read()):
        offsets_by_partition[partition].append(offset)
        key_partitions.add((key, partition))
    assert all(
        offsets == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert set(Counter(key for key, _ in key_partitions).values()) == {1}


def test_archive_deduplicates_records_and_auto_compacts(broker, warehouse, send):
    with patch.object(runner, "COMPACT_AFTER_FOLDERS", 2):
        for offset in range(3):
            send(
                *(
                    make_record(n, None, topic="a topic/{x}")
                    for n in (0, offset, offset)
                )
            )
            topics.archive_topics(broker, warehouse)
    archive = warehouse.table(topics.ARCHIVE)
    assert collect_sorted_rows(archive.read().select("topic", "msg_offset")) == [
        ("a topic/{x}", offset) for offset in range(3)
    ]
    version_before = archive.version
    topics.archive_topics(broker, warehouse)
    assert (archive.version, len(archive.folders())) == (version_before, 2)


def test_running_stream_processes_new_records_until_stopped(
    spark, broker, warehouse, send
):
    archive = warehouse.create(topics.ARCHIVE)
    deadline = time.monotonic() + 120
    send()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            topics.archive_topics, broker, warehouse, every="100 milliseconds"
        )
        try:
            for count in (1, 2):
                broker.publish(
                    make_df(spark, "msg_key string, msg_value string", [("k", "v")]),
                    "t",
                )
                while archive.read().count() < count:
                    assert not future.done() and time.monotonic() < deadline
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(archive.read().select("msg_offset")) == [(0,), (1,)]


def test_lines_are_split_on_first_separator_and_published(
    spark, broker, warehouse, send
):
    lines = ["1=>a=>b", "=>", " k => v ", "no separator", "", None]
    send(
        *(make_record(n, line, topic=topics.LINE_TOPIC) for n, line in enumerate(lines))
    )
    target = FolderBroker.scratch(spark)
    topics.ingest_keyed_lines(
        broker, target, warehouse, target_topic="keyed", separator="=>"
    )
    published_df = target.read("keyed").select("msg_key", "msg_value")
    assert collect_sorted_rows(published_df) == [
        ("", ""),
        (" k ", " v "),
        ("1", "a=>b"),
    ]
    rejects_df = warehouse.table(topics.lines_table(topics.LINE_TOPIC)).read(
        ["no_separator"]
    )
    assert collect_sorted_rows(rejects_df.select("msg_offset")) == [(3,), (4,)]


def test_documents_are_stored_verbatim_and_never_merged(broker, warehouse, send):
    values = ['{"a": 1, "a": null, "A": {"b": 1e400}}', "{}", "{}", "[]", None]
    for batch in (values[:2], values):
        send(
            *(
                make_record(n, value, "same key", DOCUMENT_TOPIC)
                for n, value in enumerate(batch)
            )
        )
        documents.sink_documents(broker, warehouse, collection="docs")
    stored_df = warehouse.read(documents.collection_table("docs"))
    assert [row[4:] for row in collect_sorted_rows(stored_df)] == [
        (values[0], 2),
        ("{}", 0),
        ("{}", 0),
    ]
    assert collect_sorted_rows(
        warehouse.read(topics.rejects_table("docs")).select("msg_value")
    ) == [("[]",)]


def test_document_costs_are_coerced(spark):
    cases = [
        ('" 1.5e1 "', 15, "ok"),
        ("-0.00005", Decimal("-0.0001"), "ok"),
        ("null", 0, "missing"),
        *((text, 0, "invalid") for text in ('"12,90"', '""', "true", "[1]", '"\\t1"')),
        *((text, None, "overflow") for text in ("999999.99995", '"-1e400"')),
    ]
    records = [
        make_record(n, f'{{"custo": {text}}}') for n, (text, *_) in enumerate(cases)
    ]
    parsed_df = parse_product_documents(make_df(spark, "produto_mensagens", records))
    assert [row[-2:] for row in collect_sorted_rows(parsed_df)] == [
        case[1:] for case in cases
    ]


def test_schema_evolution_widens_types_and_preserves_existing_values(
    broker, warehouse, send
):
    table = EvolvingTable(warehouse)
    batches = [
        [{"custo": 10, "ativo": True}],
        [{"custo": 1.25, "CUSTO": None, "Observação": {"a": ["x"]}}, "{cut"],
        [
            {"custo": "sob consulta", "ativo": 1, "CUSTO": 3},
            {"CUSTO": 4, "not asked for": 1},
        ],
    ]
    cost_types = []
    for batch_id, values in enumerate(batches):
        send(
            *(
                make_record(10 * batch_id + n, v, topic=DOCUMENT_TOPIC)
                for n, v in enumerate(values)
            )
        )
        table.follow(broker)
        cost_types.append(dict(table.read(["custo"]).dtypes)["custo"])
    assert cost_types == ["bigint", "decimal(38,10)", "string"]
    columns = ["msg_offset", "custo", "ativo", "observacao", "custo_2", "other_fields"]
    assert collect_sorted_rows(
        table.read(["custo", "ativo", "Observação", "CUSTO"]).select(columns)
    ) == [
        (0, "10", "true", None, None, []),
        (10, "1.25", None, '{"a":["x"]}', None, []),
        (20, "sob consulta", "1", None, 3, []),
        (21, None, None, None, 4, [("not asked for", "1")]),
    ]
    assert warehouse.read(topics.rejects_table(table.name)).count() == 1


def test_cost_alerts_keep_state_across_batches_without_duplicates(
    broker, warehouse, send
):
    first_batch = [
        version(0, 10, 100),
        version(1, 11, 120),
        version(2, 12, 0),
        version(3, 12, 200),
    ]
    send(*first_batch, version(0, 1, 5, partition=1))
    alerts.stream_cost_alerts(broker, warehouse)
    send(
        *first_batch,
        version(4, 11, 1),
        version(5, 12, "159.9999"),
        version(1, 2, 6, partition=1),
    )
    with stopped_before_publishing(alerts.ALERTS.name):
        alerts.stream_cost_alerts(broker, warehouse)
    alerts.stream_cost_alerts(broker, warehouse)
    alerts_df = warehouse.read(alerts.ALERTS).select(
        "msg_offset", "old_custo", "new_custo"
    )
    assert collect_sorted_rows(alerts_df) == [
        (3, 120, 200),
        (5, 200, Decimal("159.9999")),
    ]


def test_out_of_order_offsets_leave_no_false_alerts(broker, warehouse, send):
    for batch in ([version(0, 1, 10), version(2, 3, 21)], [version(1, 2, 20)]):
        send(*batch)
        alerts.stream_cost_alerts(broker, warehouse)
    alerts_df = warehouse.read(alerts.ALERTS).select(
        "msg_offset", "old_custo", "new_custo"
    )
    assert collect_sorted_rows(alerts_df) == [(1, 10, 20)]


def test_topics_share_table_and_type_is_inferred_after_thousands_of_fields(
    broker, warehouse, send
):
    table = EvolvingTable(warehouse)
    extra_fields = {f"junk {n}": True for n in range(2000)}
    send(
        make_record(0, extra_fields, topic="one"),
        make_record(0, {"custo": 5}, topic="two"),
    )
    for topic in ("one", "two"):
        table.follow(broker, topic)
        documents.sink_documents(broker, warehouse, topic, "docs")
    assert warehouse.read(documents.collection_table("docs")).count() == 2
    assert collect_sorted_rows(table.read(["custo"]).select("topic", "custo")) == [
        ("one", None),
        ("two", 5),
    ]
    assert table.read_values().where("flag_value").count() == len(extra_fields)


def test_offset_filter_prunes_all_archived_records_with_uneven_partitions(
    spark, broker, warehouse, send
):
    end_offsets = {("a", 0): 1000, ("a", 1): 10, ("b", 0): 300}
    send(
        *(
            make_record(n, None, None, *topic_partition)
            for topic_partition, end in end_offsets.items()
            for n in range(end)
        )
    )
    topics.archive_topics(broker, warehouse)
    archived_df = warehouse.read(topics.ARCHIVE)
    predicates = []

    def capture_predicate(*args, **kwargs):
        predicates.append(within_span(*args, **kwargs))
        return predicates[-1]

    send(
        *(
            make_record(end, None, None, *topic_partition)
            for topic_partition, end in end_offsets.items()
        )
    )
    with patch.object(runner, "within_span", capture_predicate):
        topics.archive_topics(broker, warehouse)
    filtered_df = archived_df.where(predicates[0])
    assert (
        filtered_df.count() == 0
        and "GreaterThanOrEqual(msg_offset,1000)" in get_physical_plan(filtered_df)
    )
    assert warehouse.read(topics.ARCHIVE).count() == sum(end_offsets.values()) + len(
        end_offsets
    )
