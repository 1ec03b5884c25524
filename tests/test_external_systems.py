"""Tests for JDBC sources, message brokers and delivery to external destinations.

Database tests use the in-memory Derby bundled with Spark, which runs in the test session's JVM.
"""

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from starloom.jobs.delivery import deliver_table, star_target
from starloom.jobs.dimensions import DimensionLoader
from starloom.jobs.extracts import extract_query
from starloom.jobs.fact import FactLoader
from starloom.reports.products import compute_margin_at_current_cost
from starloom.reports.products_sql import MARGIN_AT_CURRENT_COST
from starloom.sources.brokers import FolderBroker, from_kafka, to_kafka
from starloom.sources.destinations import (
    RetryingWriter,
    FolderDestination,
    JdbcDestination,
    StaleRowsError,
)
from starloom.sources.operational import (
    FolderSource,
    JdbcSource,
    RoutedSource,
    SnapshotSource,
)
from starloom.sources.query_text import build_query_options
from starloom.sources.schemas import SOURCE_TABLES
from starloom.sources.targets import TargetTable, WritePolicy
from starloom.streaming.sinks import Sink
from starloom.warehouse.star import CALENDAR, CUSTOMERS, FACT, PRODUCTS
from tests.support import (
    add_file,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    sample_folder,
    make_source,
)


@pytest.fixture
def database(spark):
    return JdbcSource(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )


def make_target_table(table_name):
    return TargetTable(table_name, SOURCE_TABLES[table_name], sort_key=())


def deliver(warehouse, spec, store):
    return deliver_table(
        warehouse, spec, star_target(spec), "store", RetryingWriter(store)
    )


@dataclass
class FlakyStore:
    """A destination whose first `failures` appends write a single row and then raise."""

    store: FolderDestination
    failures: int

    def append(self, df, target):
        if self.failures:
            self.failures -= 1
            self.store.append(df.limit(1), target)
            raise ConnectionError("the store went away")
        self.store.append(df, target)

    def __getattr__(self, name):
        return getattr(self.store, name)


def test_jdbc_round_trip_preserves_rows(spark, database, tmp_path):
    orders_df = FolderSource(spark, sample_folder("sf0.001"))["pedidos"]
    writer = RetryingWriter(JdbcDestination(database, batch_size=100), retries=0)
    assert [
        writer.deliver(orders_df, make_target_table("pedidos")) for _ in range(2)
    ] == [orders_df.count(), 0]
    stored_df = database["pedidos"]
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(orders_df)
    assert stored_df.select(spark_partition_id()).distinct().count() == 3
    assert "*GreaterThan(pedido,5)" in get_physical_plan(stored_df.where("pedido > 5"))

    query = 'SELECT "vendedor", COUNT(*) AS n FROM pedidos WHERE 1 = :one GROUP BY "vendedor";'
    counts_df, row_count = extract_query(
        spark, database, query, {"one": 1}, str(tmp_path / "landed"), in_database=True
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        orders_df.groupBy("vendedor").count()
    )
    assert row_count == counts_df.count()


def test_margin_on_stored_fact_uses_current_database_costs(spark, database, warehouse):
    folder_source = FolderSource(spark, sample_folder("sf0.001"))
    JdbcDestination(database).append(folder_source["skus"], make_target_table("skus"))
    source = RoutedSource(folder_source, {"skus": database})
    FactLoader(source, warehouse).backfill()
    margins_df = compute_margin_at_current_cost(warehouse.read(FACT), source["skus"])
    assert_same_rows(margins_df, run_sql(folder_source.folder, MARGIN_AT_CURRENT_COST))

    database.execute('UPDATE skus SET "custo" = 0')
    zero_cost_df = compute_margin_at_current_cost(warehouse.read(FACT), source["skus"])
    assert (
        collect_sorted_rows(zero_cost_df.select("margin"))
        == collect_sorted_rows(zero_cost_df.select("net"))
        != []
    )


def test_read_error_fails_load(database, warehouse):
    with pytest.raises(Exception, match="(?i)cliente"):
        DimensionLoader(database, warehouse).customers()


def test_retries_insert_only_missing_rows_and_preserve_duplicates(spark, tmp_path):
    store = FolderDestination(spark, str(tmp_path), "json")
    table = TargetTable("t", "id int, at timestamp", ["id"])
    df = make_df(spark, table.schema, [(1, "2025-01-01 00:00:00.000001")] * 3 + [(2,)])
    with pytest.raises(ConnectionError):
        RetryingWriter(
            FlakyStore(store, failures=2), retries=1, pause_seconds=0
        ).deliver(df, table)
    assert (
        RetryingWriter(FlakyStore(store, failures=1), pause_seconds=0).deliver(
            df, table
        )
        == 1
    )
    assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(df)


def test_each_load_is_delivered_once(spark, warehouse, tmp_path):
    store = FolderDestination(spark, str(tmp_path / "store"))
    loader = DimensionLoader(make_source(spark, cliente=[(1,), (2,)]), warehouse)
    inserted_counts = []
    for _ in range(2):
        loader.customers()
        inserted_counts += [deliver(warehouse, CUSTOMERS, store) for _ in range(2)]
    assert inserted_counts == [2, 0, 2, 0]
    delivered_df = store.read(star_target(CUSTOMERS))
    assert collect_sorted_rows(delivered_df) == collect_sorted_rows(
        warehouse.read(CUSTOMERS)
    )


def test_reloaded_year_delivers_only_new_lines_and_raises_on_changed_lines(
    spark, warehouse, tmp_path
):
    store = FolderDestination(spark, str(tmp_path / "store"))

    def reload_and_deliver(*prices):
        source = make_source(
            spark,
            pedidos=[(1, 1, 1, "2025-06-01", 0)],
            pedido_itens=[(1, item, 1, 1, price) for item, price in enumerate(prices)],
            skus=[(1, 1, 1)],
        )
        FactLoader(source, warehouse).load([2025], "replace")
        return deliver(warehouse, FACT, store)

    assert [reload_and_deliver(10, 20), reload_and_deliver(10, 20, 20)] == [2, 1]
    with pytest.raises(StaleRowsError):
        reload_and_deliver(11, 20, 20)
    assert collect_sorted_rows(
        store.read(star_target(FACT)).select("valor_liquido")
    ) == [(10,), (20,), (20,)]
    assert (tmp_path / "store" / FACT.name / "ano_mes=202506").is_dir()


def test_sum_policy_skips_lines_already_aggregated_in_destination(spark, tmp_path):
    writer = RetryingWriter(FolderDestination(spark, str(tmp_path)))
    table = TargetTable(
        "t", "id int, net long", ["id"], WritePolicy.SUM, measures=["net"]
    )
    writer.deliver(make_df(spark, table.schema, [(1, 30), (3, 7)]), table)
    lines_df = make_df(
        spark, table.schema, [(1, 10), (1, 20), (2, 5), (2, -5), (3, 7), (3, 7), (4, 1)]
    )
    assert writer.deliver(lines_df, table, whole_scope=True) == 2
    assert collect_sorted_rows(writer.read(table)) == [(1, 30), (3, 14), (4, 1)]


def test_file_missing_schema_column_is_rejected(spark, tmp_path):
    make_df(spark, "grupo int, titulo string", [(1, "x")]).write.parquet(
        f"{tmp_path}/grupos.parquet"
    )
    with pytest.raises(Exception, match="`nome`"):
        FolderSource(spark, str(tmp_path), check_columns=True)["grupos"]


def test_snapshot_excludes_later_inserts(spark, database):
    groups_df = make_df(spark, "grupos", [(1, "Meias")])
    JdbcDestination(database).append(groups_df, make_target_table("grupos"))
    snapshot = SnapshotSource(database)
    first_read_df = snapshot["grupos"]
    JdbcDestination(database).append(groups_df, make_target_table("grupos"))
    assert (
        first_read_df.count(),
        snapshot["grupos"].count(),
        database["grupos"].count(),
    ) == (1, 1, 2)


def test_stream_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        FolderSource(spark, str(tmp_path)).stream("vendas_cdc")


def test_records_convert_to_and_from_kafka_schema(spark):
    sent_at = datetime(2025, 1, 1, tzinfo=UTC)
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    rows = [(b"7", f"ç{offset}".encode(), "t", 0, offset, sent_at) for offset in (1, 2)]
    records_df = from_kafka(make_df(spark, schema, rows))
    assert records_df.dtypes == make_df(spark, "produto_mensagens", []).dtypes
    assert to_kafka(records_df, [desc("msg_offset")]).collect() == [
        ("7", "ç2"),
        ("7", "ç1"),
    ]


def test_ddl_includes_column_types_engine_partition_and_sort_key(spark):
    assert star_target(PRODUCTS).create_statement().splitlines() == [
        "CREATE TABLE IF NOT EXISTS dim_produto (",
        "    id Int64,",
        "    descricao String,",
        "    unidade String,",
        "    custo Decimal(10,4),",
        "    data_carga DateTime64(6, 'America/Sao_Paulo')",
        ")",
        "ENGINE = ReplacingMergeTree(data_carga)",
        "ORDER BY (id)",
    ]
    expected_suffixes = {
        CALENDAR: "= MergeTree\nORDER BY (data)",
        CUSTOMERS: "= MergeTree\nPARTITION BY toYYYYMM(data_carga)\nORDER BY (id_cliente)",
        FACT: "= SummingMergeTree((quantidade_vendida, valor_desconto, valor_liquido))\n"
        "PARTITION BY toYYYYMM(data_venda)\n"
        "ORDER BY (fk_tempo_id, fk_id_cliente, fk_id_produto, id_venda, numero_item)",
    }
    assert all(
        star_target(spec).create_statement().endswith(suffix)
        for spec, suffix in expected_suffixes.items()
    )


def test_query_options_adapt_ctes_and_order_by_for_subquery_wrapping():
    cte = "-- select :all (\nWITH [a (b] AS (SELECT ':x )' AS n FROM t WHERE d > :day) "
    query = f"{cte}SELECT rank() OVER (ORDER BY n) AS r FROM [a (b] WHERE n <> :name ORDER BY r;"
    params = {"day": date(2025, 1, 1), "name": "d'Ávila"}
    bound_body = "SELECT rank() OVER (ORDER BY n) AS r FROM [a (b] WHERE n <> 'd''Ávila' ORDER BY r\n"
    bound_cte = cte.replace(":day", "'2025-01-01'")
    assert build_query_options("jdbc:sqlserver://erp.example.com", query, params) == {
        "prepareQuery": bound_cte,
        "query": f"{bound_body}OFFSET 0 ROWS",
    }
    postgres_options = build_query_options(
        "jdbc:postgresql://erp.example.com", query, params
    )
    assert postgres_options == {"query": bound_cte + bound_body}


def test_streaming_sink_delivers_each_batch_once_after_failed_run(
    spark, warehouse, tmp_path
):
    def produce_messages(*offsets):
        records = [("t", 0, n, "2025-01-01", "1", f'{{"custo": {n}}}') for n in offsets]
        add_file(tmp_path, "produto_mensagens", records)

    store = FlakyStore(FolderDestination(spark, str(tmp_path / "store")), failures=1)
    sink = Sink("t", "products", RetryingWriter(store, retries=0), key_field="codigo")
    broker = FolderBroker.of_source_folder(spark, str(tmp_path))
    deadline = time.monotonic() + 120
    produce_messages(0, 1)
    with pytest.raises(Exception, match="the store went away"):
        sink.run(broker, warehouse)
    assert sink.account(warehouse).isEmpty()

    with ThreadPoolExecutor() as pool:
        future = pool.submit(sink.run, broker, warehouse, every="100 milliseconds")
        try:
            for expected_count in (2, 3):
                while (
                    sink.account(warehouse)
                    .where(f"delivered = {expected_count}")
                    .isEmpty()
                ):
                    assert not future.done() and time.monotonic() < deadline
                produce_messages(1, 2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_sorted_rows(store.read(sink.target).select("custo")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(sink.account(warehouse)) == [("t", 0, 3, 0, 0, 1, 3)]
