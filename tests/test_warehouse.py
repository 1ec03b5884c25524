"""Tests for warehouse table layout, atomic writes, and the shared checkpoint directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from starloom.operators.merging import latest_per_key
from starloom.runtime import run_concurrently, get_checkpoint_dir
from starloom.sources.files import VersionedDocument
from starloom.warehouse.table import TableSpec
from tests.support import make_df, collect_sorted_rows, stopped_before_publishing

SCHEMA = "key string, value int, month int"
SPEC = TableSpec("things", SCHEMA, sort_by=("key",), partition_by="month")
ROWS = [("a", 1, 1), ("b", 1, 1), ("c", 1, 2), ("d", 1, 3)]


@pytest.fixture
def table(spark, warehouse):
    new_table = warehouse.create(SPEC)
    new_table.append(make_df(spark, SCHEMA, ROWS))
    return new_table


def test_missing_table_raises_and_new_table_is_empty(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read(SPEC)
    empty_df = warehouse.create(SPEC).read()
    assert (empty_df.columns, empty_df.count()) == (["key", "value", "month"], 0)


def test_create_is_idempotent_and_append_matches_columns_by_name(
    spark, warehouse, table
):
    warehouse.create(SPEC).append(
        make_df(spark, "month int, value int, key string", [(1, 2, "a")])
    )
    assert collect_sorted_rows(table.read([1])) == [
        ("a", 1, 1),
        ("a", 2, 1),
        ("b", 1, 1),
    ]


def test_replace_overwrites_only_specified_partitions(spark, table):
    untouched_dirs = table.folders([3])
    table.replace(
        make_df(spark, SCHEMA, [("z", 9, 1)]), partitions=[1, 2], notes={"done": True}
    )
    assert collect_sorted_rows(table.read()) == [("d", 1, 3), ("z", 9, 1)]
    assert (table.folders([3]), table.notes) == (untouched_dirs, {"done": True})


def test_interrupted_upsert_preserves_data_and_can_be_retried(spark, table):
    batch_df = make_df(spark, SCHEMA, [("a", 2, 2), ("e", 2, 2)])
    untouched_dirs = table.folders([3])
    with stopped_before_publishing(SPEC.name):
        table.upsert(batch_df, ["key"])
    assert collect_sorted_rows(table.read()) == ROWS
    table.upsert(batch_df, ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 2, 2), *ROWS[1:], ("e", 2, 2)]
    assert table.folders([3]) == untouched_dirs


def test_compaction_preserves_merge_on_read_results(spark, warehouse):
    merge_fn = partial(latest_per_key, key=["key"], version=["value"])
    table = warehouse.create(TableSpec("latest", SCHEMA, merge=merge_fn))
    for rows in ([("a", 2, 1), ("a", 1, 1)], [("a", 0, 2), ("b", 5, 2)]):
        table.append(make_df(spark, SCHEMA, rows))
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert (
        rows_before == collect_sorted_rows(table.read()) == [("a", 2, 1), ("b", 5, 2)]
    )
    assert len(table.folders()) == 1


def test_replaced_directories_are_listed_as_unused_but_not_deleted(
    spark, warehouse, table
):
    (replaced_dir,) = table.folders([2])
    table.replace(make_df(spark, SCHEMA, [("c", 2, 2)]), partitions=[2])
    unused_dir, *manifests = warehouse.unused_paths(SPEC.name)
    assert unused_dir.endswith(replaced_dir) and Path(unused_dir).exists()
    assert [int(Path(path).stem) for path in manifests] == list(range(1, table.version))


@pytest.mark.usefixtures("many_tasks")
def test_large_partition_is_written_by_multiple_tasks_in_key_order(spark, warehouse):
    df = spark.range(1000).selectExpr(
        "md5(string(id)) AS key", "0 AS value", "1 AS month"
    )
    warehouse.create(SPEC).append(df)
    files = sorted(Path(warehouse.root).rglob("part-*.parquet"))
    keys = [
        key for file in files for key in pq.ParquetFile(file).read()["key"].to_pylist()
    ]
    assert len(files) > 4 and len(keys) == 1000 and keys == sorted(keys)


def test_failed_write_is_not_committed(spark, table):
    with pytest.raises(Exception, match="broken"):
        table.replace(
            make_df(spark, SCHEMA, ROWS).withColumn("key", raise_error("broken"))
        )
    assert collect_sorted_rows(table.read()) == ROWS


def test_save_rejects_existing_version(spark, tmp_path):
    document = VersionedDocument(spark, str(tmp_path))
    document.save(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        document.save(1, {"writer": "second"})
    assert document.load() == (1, {"writer": "first"})


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
