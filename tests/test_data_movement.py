"""Test that jobs avoid unnecessary shuffles of large tables."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, when

from starloom.jobs.fact import FactLoader, aggregate_fact
from starloom.operators import pruning
from starloom.operators.changes import apply_changes
from starloom.plans.fact import sales_fact
from starloom.sources.destinations import RetryingWriter, FolderDestination
from starloom.sources.targets import TargetTable, WritePolicy
from starloom.streaming.order_documents import OrderCollection
from starloom.warehouse.revisions import REVISIONS, read_current_fact
from starloom.warehouse.star import FACT_SORT_KEY, AGGREGATED_FACT
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_source,
    spark_settings,
)

ORDER_COUNT = 400


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def source(spark):
    """Build orders with two lines each, with years interleaved across the order ID range."""
    order_ids = range(ORDER_COUNT)
    return make_source(
        spark,
        pedidos=[
            (n, n % 7, 1, f"{2022 + n % 4}-03-{1 + n % 27:02}", 0) for n in order_ids
        ],
        pedido_itens=[(n, item, item, 1, 10) for n in order_ids for item in (1, 2)],
        skus=[(1, 1, 1), (2, 1, 1)],
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Return a callable that lists the physical plan of each Parquet write, in order."""
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def recording_write(self, *args, **kwargs):
        written_dfs.append(self._df)
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return lambda: [get_physical_plan(df) for df in written_dfs]


def max_shuffle_rows(df):
    """Execute the DataFrame and return the largest row count of any shuffle stage."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", get_physical_plan(df)
    )
    return max(map(float, row_counts))


def test_fact_is_aggregated_and_sorted_with_single_shuffle(
    source, warehouse, written_plans
):
    source["pedido_itens"] = source["pedido_itens"].union(source["pedido_itens"])
    FactLoader(source, warehouse).backfill()
    aggregated_df = aggregate_fact(warehouse).select("merged_rows", "valor_liquido")
    assert collect_sorted_rows(aggregated_df) == [(2, 20)] * 2 * ORDER_COUNT
    assert re.findall(r"(\w+)partitioning\(", written_plans()[-1]) == ["range"]
    tables = map(
        pq.read_table, Path(warehouse.root, AGGREGATED_FACT.name).rglob("*.parquet")
    )
    keys_per_file = sorted(
        list(zip(*table.select(FACT_SORT_KEY).to_pydict().values())) for table in tables
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys)


@pytest.mark.parametrize("words", [1, 2**20])
def test_anti_join_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(pruning, "_FILTER_WORDS", words)
    values = [None, 2**40, 7, *range(-200, 200)]
    excluded_keys = [None, 0, *range(-300, 300, 5)]
    df = make_df(spark, "key bigint", [(value,) for value in values])
    keys_df = make_df(spark, "key int", [(value,) for value in excluded_keys])
    expected = sorted((value,) for value in values if value not in excluded_keys)
    assert collect_sorted_rows(pruning.anti_join_keys(df, keys_df)) == expected


def test_unchanged_documents_are_not_shuffled_on_write_or_read(
    source, warehouse, written_plans
):
    collection = OrderCollection(warehouse)
    collection.seed(source)
    assert not re.search(r"\) Exchange\nInput .*document#", written_plans()[-1])
    changes = {"revision": lit(4), "document": when(col("pedido") == 1, "{}")}
    documents = collection.documents
    documents.append(documents.read().where("pedido < 2").withColumns(changes))
    assert (
        collect_sorted_rows(collection.read())
        == collect_sorted_rows(documents.read().drop("revision"))[1:]
    )
    assert max_shuffle_rows(collection.read()) < 10


def test_read_current_fact_shuffles_only_revised_orders(spark, source, warehouse):
    FactLoader(source, warehouse).backfill()
    tombstone_df = make_df(spark, REVISIONS.schema, [{"id_venda": 0, "revision": 1}])
    warehouse.create(REVISIONS).append(tombstone_df)
    order_ids = collect_sorted_rows(read_current_fact(warehouse).select("id_venda"))
    assert order_ids == [(n,) for n in range(1, ORDER_COUNT) for _ in range(2)]
    assert max_shuffle_rows(read_current_fact(warehouse)) < 10


def test_sales_fact_shuffles_only_lines_of_requested_year(source):
    year_df = sales_fact(source, [2022])
    assert max_shuffle_rows(year_df) == year_df.count() == ORDER_COUNT / 2


def test_apply_changes_shuffles_only_changed_rows(source):
    orders_df = source["pedidos"]
    changes_df = orders_df.where("pedido < 2").withColumn("deleted", col("pedido") == 0)
    current_df = apply_changes(orders_df, changes_df, ["pedido"])
    assert max_shuffle_rows(current_df) < 10
    assert collect_sorted_rows(current_df) == collect_sorted_rows(orders_df)[1:]


def test_second_write_aggregates_only_keys_with_changed_rows(spark, tmp_path):
    schema = "id bigint, amount bigint"
    target = TargetTable("sales", schema, ["id"], WritePolicy.SUM, measures=["amount"])
    writer = RetryingWriter(FolderDestination(spark, str(tmp_path)), retries=0)
    writer.deliver(make_df(spark, schema, [(1, 5), (1, 5), (2, 7)]), target)
    df = make_df(spark, schema, [(1, 5), (1, 5), (2, 3), (2, 4), (3, 9)])
    original_resolve = TargetTable.resolve
    with patch.object(
        TargetTable, "resolve", autospec=True, side_effect=original_resolve
    ) as spy:
        assert writer.deliver(df, target, whole_scope=True) == 1
    assert {
        row[0]
        for call in spy.call_args_list
        for row in collect_sorted_rows(call.args[1])
    } == {2, 3}
    assert collect_sorted_rows(writer.read(target)) == [(1, 10), (2, 7), (3, 9)]
