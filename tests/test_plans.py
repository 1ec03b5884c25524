"""Test physical plans for the pushdown, shuffle and skew handling that large tables need."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from starloom.audits import sources as source_audits
from starloom.jobs import exports
from starloom.jobs.dimensions import DimensionLoader
from starloom.mining import baskets
from starloom.operators import paging
from starloom.operators.as_of import as_of_join
from starloom.operators.cleaning import deduplicate_by_key
from starloom.operators.ordered import number_rows, scan, sum_before
from starloom.operators.skew import materialize_distinct_keys, join_lookup, salted_join
from starloom.plans.fact import join_skus, sales_fact
from starloom.plans.messages import VERSIONED_PRODUCTS, get_valid_products
from starloom.plans.star import PlannedStar
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource
from tests.support import get_physical_plan, sample_folder, spark_settings, write_source

# Simulate large tables: disable automatic broadcasts and treat a few kilobytes as a large partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
ROW_COUNT = 90_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with spark_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def source(spark):
    return FolderSource(spark, sample_folder("sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )


def largest_task_share(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / ROW_COUNT


def test_sales_fact_pushes_down_year_filter_and_prunes_columns(source):
    plan = get_physical_plan(sales_fact(source, [2025]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(data_venda,2025-01-01", plan
    )
    assert re.search(
        r"pedido_itens.*\nPushedFilters: .*GreaterThanOrEqual\(pedido,", plan
    )
    assert "frete" not in plan and "tamanho" not in plan
    assert "Python" not in plan and "SinglePartition" not in plan


def test_order_join_and_order_total_share_one_shuffle_of_lines(source):
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#", get_physical_plan(sales_fact(source))
    )
    assert sorted(shuffle_keys) == ["pedido", "pedido", "sku", "sku"]


def test_messages_are_parsed_once(source):
    plan = get_physical_plan(
        get_valid_products(source["produto_mensagens"], VERSIONED_PRODUCTS)
    )
    assert plan.count("regexp_replace(msg_value") == 1
    assert "EqualTo(topic,dim_produto_topic)" in plan and "Python" not in plan


def test_duplicate_keys_are_dropped_before_shuffle(skewed):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_physical_plan(deduplicate_by_key(skewed, ["key"])),
    )


def test_lookup_join_to_aggregate_splits_hot_key(skewed):
    totals_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(totals_df, "key")) > 1 / 3
    assert largest_task_share(join_lookup(skewed, totals_df, ["key"])) < 0.1


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10**3, False)])
def test_keys_are_broadcast_only_within_size_limit(skewed, limit, is_broadcast):
    keys_df = materialize_distinct_keys(skewed.select("key"), max_broadcast_bytes=limit)
    plan = get_physical_plan(join_lookup(skewed, keys_df, ["key"], "left_semi"))
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_scan_splits_hot_key(skewed):
    assert (
        largest_task_share(scan(skewed, ["key"], ["value"], n=sum_before(lit(1)))) < 0.2
    )


@pytest.mark.parametrize(("hot", "even"), [("pedido", "sku"), ("sku", "pedido")])
def test_sales_fact_splits_hot_key_across_tasks(spark, skewed, hot, even):
    amount = pmod("value", lit(997)).cast("decimal(10,4)")
    source = {
        "pedido_itens": skewed.withColumnRenamed("key", hot).withColumns(
            {
                "item": lit(1),
                even: pmod("value", lit(5000)),
                "qtd": amount,
                "preco": amount,
            }
        ),
        "pedidos": spark.range(5000).selectExpr(
            "id AS pedido",
            "id AS cliente",
            "id AS vendedor",
            "timestamp_ntz'2025-01-01' AS data_venda",
            "CAST(5 AS decimal(12,2)) AS desconto",
        ),
        "skus": spark.range(5000).selectExpr("id AS sku", "id AS grupo"),
    }
    with spark_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        fact_df = sales_fact(source)
        assert fact_df.count() == ROW_COUNT and largest_task_share(fact_df) < 0.1
        assert (
            largest_task_share(join_skus(source["pedido_itens"], source["skus"])) < 0.1
        )


def test_salted_join_splits_hot_key_without_aqe(spark, skewed):
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        lookup_df = spark.range(4000).toDF("key").withColumn("found", lit(True))
        joined_df = salted_join(skewed, lookup_df, ["key"], ["value"], "left")
        assert largest_task_share(joined_df) < 0.1
        assert joined_df.exceptAll(skewed.join(lookup_df, "key", "left")).isEmpty()
        assert joined_df.count() == ROW_COUNT


def test_as_of_join_shuffles_unskewed_keys_once_and_splits_hot_key(skewed):
    history_df = skewed.where("value % 100 = 0")
    matched_df = as_of_join(skewed, history_df, ["key"], "value").select(
        "matched.value"
    )
    assert largest_task_share(matched_df) < 0.1
    unskewed_df = as_of_join(skewed.where("key > 0"), history_df, ["key"], "value")
    assert get_physical_plan(unskewed_df).count(") Exchange") == 1


def test_flat_export_shuffles_lines_only_by_sku_and_order_before_write(spark, source):
    with patch.object(exports, "write_folder", lambda df, *_, **__: df):
        star = PlannedStar.of_folder(spark, source.folder)
        plan = get_physical_plan(
            exports.export_flat_source_sales(source, star, "unwritten")
        )
    line_shuffle_pattern = (
        r"\) Exchange\nInput .*item#.*\nArguments: hashpartitioning\((\w+)#"
    )
    assert re.findall(line_shuffle_pattern, plan) == ["sku", "pedido"]


def test_flat_export_is_partitioned_by_month_without_shuffling_customer_name_per_line(
    spark, source, tmp_path
):
    with patch.object(exports, "write_folder", wraps=exports.write_folder) as write_spy:
        star = PlannedStar.of_folder(spark, source.folder)
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            flat_df = exports.export_flat_source_sales(
                source, star, str(tmp_path / "flat")
            )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*item#.*)",
        get_physical_plan(write_spy.call_args.args[0]),
    )
    assert shuffle_inputs and not any(
        "customer_name" in columns for columns in shuffle_inputs
    )
    expected_partitions = {
        f"ano_mes={sale_date:%Y%m}"
        for (sale_date,) in flat_df.select("data_venda").collect()
    }
    assert {
        folder.name for folder in (tmp_path / "flat").glob("ano_mes=*")
    } == expected_partitions


@pytest.mark.parametrize("offset", [0, 40_000, ROW_COUNT - 5])
def test_page_sorts_only_rows_near_offset(skewed, offset):
    with patch.object(paging, "number_rows", wraps=number_rows) as number_rows_spy:
        page_df = paging.page(skewed, ["value"], offset, 10)
    assert number_rows_spy.call_args.args[0].count() < ROW_COUNT / 10
    values = sorted(skewed.toArrow()["value"].to_pylist())[offset : offset + 10]
    assert sorted(page_df.select("row_num", "value").collect()) == list(
        enumerate(values, offset + 1)
    )


@pytest.mark.parametrize(
    "groups", [[], [(1, "Meias"), (1, "Meia"), (2, "Saias"), (None, None)]]
)
def test_small_dimension_load_and_audit_use_at_most_five_jobs(
    spark, warehouse, tmp_path, groups
):
    folder = write_source(tmp_path / "source", grupos=groups)
    sc = spark.sparkContext
    sc.setJobGroup(folder, "load the product groups")
    try:
        audit = DimensionLoader(FolderSource(spark, folder), warehouse).product_groups()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (audit.source_rows, audit.stored_rows) == (len(groups), len(dict(groups)))
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(folder)) <= 5


def test_price_outliers_joins_orders_once_and_splits_hot_sku(spark, skewed):
    source = {
        "pedido_itens": skewed.selectExpr(
            "pmod(value, 5000) AS pedido",
            "1 AS item",
            "key AS sku",
            "1 + pmod(value, 7) AS preco",
        ),
        "pedidos": spark.range(5000).selectExpr(
            "id AS pedido", "timestamp_ntz'2025-01-01' AS data_venda"
        ),
    }
    with patch.object(source_audits, "checkpoint", wraps=checkpoint) as checkpoint_spy:
        # factor=0 flags every line as an outlier, so the result shows how all lines are partitioned.
        outliers_df = source_audits.price_outliers(source, factor=0, min_lines=1)
    (lines_df,) = (call.args[0] for call in checkpoint_spy.call_args_list)
    assert (
        re.findall(r"hashpartitioning\((\w+)#", get_physical_plan(lines_df.select("*")))
        == ["pedido"] * 2
    )
    assert "hashpartitioning(pedido" not in get_physical_plan(outliers_df)
    with spark_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert 1 / 32 <= largest_task_share(outliers_df) < 0.1


def test_itemsets_with_hot_prefix_are_extended_across_tasks_in_one_shuffle(skewed):
    itemsets_df = skewed.selectExpr(
        "array(key) AS items", "array(value) AS rest", "1 AS baskets"
    )
    extended_df = baskets._extend_itemsets(itemsets_df)
    assert get_physical_plan(extended_df).count(") Exchange") == 1
    assert 1 / 32 <= largest_task_share(extended_df) < 0.1
    with spark_settings(
        skewed.sparkSession, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        frequent_df = checkpoint(
            itemsets_df.groupBy("items").count().where(col("count") > ROW_COUNT / 10)
        )
        assert (
            1 / 96
            <= largest_task_share(baskets._prune_itemsets(itemsets_df, frequent_df))
            < 0.05
        )
