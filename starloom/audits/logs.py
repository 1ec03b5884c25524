"""Data quality checks for the message topics and the CDC log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    size,
    struct,
    to_date,
    unix_micros,
    when,
)

from starloom.functions.dates import to_shop_time
from starloom.functions.json_objects import parse_all_fields, json_value_type
from starloom.operators.cleaning import clean_text
from starloom.operators.merging import compare_by_key
from starloom.operators.ordered import last_before, max_before, scan
from starloom.plans import dimensions
from starloom.plans.messages import (
    VERSIONED_PRODUCTS,
    get_latest_products,
    deduplicate_records,
)
from starloom.sources.operational import FolderSource


def check_partition_health(records: DataFrame) -> DataFrame:
    """Count redeliveries, offset gaps, tombstones and out-of-order records per topic partition."""
    partition_cols = ["topic", "msg_partition"]
    offset = col("msg_offset")
    time = col("msg_time")
    is_tombstone = col("msg_value").isNull().alias("is_tombstone")
    deliveries = records.groupBy(*partition_cols, offset, time, is_tombstone).count()
    ordered = scan(
        deliveries,
        partition_cols,
        [offset],
        previous=max_before(offset),
        latest_time=max_before(time),
    )
    return ordered.groupBy(*partition_cols).agg(
        count("*").alias("records"),
        F.sum(col("count") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset - col("previous") > 1).alias("gaps"),
        (F.max(offset) - F.min(offset) + 1 - count("*")).alias("missing_offsets"),
        count_if("is_tombstone").alias("tombstones"),
        count_if(time < col("latest_time")).alias("late_records"),
    )


def profile_json_fields(records: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by topic and type, with counts and first and last seen times."""
    fields = explode(parse_all_fields(col("msg_value"))).alias("field_name", "member")
    return (
        deduplicate_records(records)
        .select("topic", "msg_time", fields)
        .groupBy(
            "topic", "field_name", json_value_type(col("member")).alias("json_type")
        )
        .agg(
            count("*").alias("records"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )


def find_inconsistent_changes(cdc_log: DataFrame) -> DataFrame:
    """Return CDC events that are malformed or inconsistent with the row's previous event.

    A before image that differs from the previous after image indicates a lost event between them.
    """
    key_cols = ["tabela", "pedido", "item"]
    changes = cdc_log.select("lsn", *key_cols, "op", "antes", "depois").distinct()
    with_previous = scan(
        changes, key_cols, ["lsn"], previous=last_before(struct("lsn", "op", "depois"))
    )
    op, before, after, previous = map(col, ("op", "antes", "depois", "previous"))
    is_missing_image = ((op != "d") & after.isNull()) | (
        op.isin("u", "d") & before.isNull()
    )
    problem = (
        when(~op.isin("c", "r", "u", "d"), "unknown_op")
        .when(is_missing_image, "missing_image")
        .when((op == "c") & (previous["op"] != "d"), "insert_over_live_row")
        .when(op.isin("u", "d") & (previous["op"] == "d"), "change_after_delete")
        .when(before != previous["depois"], "image_mismatch")
    )
    return with_previous.where(problem.isNotNull()).select(
        "lsn",
        *key_cols,
        op,
        previous["lsn"].alias("previous_lsn"),
        problem.alias("problem"),
    )


def compute_arrival_lag(cdc_log: DataFrame) -> DataFrame:
    """Summarize commit-to-broker lag by table and commit date in the shop's time zone.

    Use this to estimate how many lines would arrive late before choosing a stream's watermark delay.
    """
    lag_micros = unix_micros("arrival_time") - unix_micros("commit_time")
    micros_per_second = 10**6
    thresholds = {"over_a_minute": 60, "over_an_hour": 3600, "over_a_day": 86400}
    return (
        cdc_log.select("lsn", "tabela", "commit_time", "arrival_time")
        .distinct()
        .groupBy(
            "tabela", to_date(to_shop_time(col("commit_time"))).alias("commit_date")
        )
        .agg(
            count("*").alias("changes"),
            *(
                count_if(lag_micros > seconds * micros_per_second).alias(name)
                for name, seconds in thresholds.items()
            ),
            (F.max(lag_micros) / micros_per_second).alias("longest_seconds"),
        )
    )


def find_product_drift(batch_df: DataFrame, streamed_df: DataFrame) -> DataFrame:
    """Return products that differ between the batch and streamed dimensions after trimming spaces."""
    status = (
        when(col("new").isNull(), "batch_only")
        .when(col("old").isNull(), "stream_only")
        .when(size("changed") > 0, "differs")
    )
    return (
        compare_by_key(batch_df, clean_text(streamed_df), "id")
        .where(status.isNotNull())
        .select(
            "id",
            status.alias("status"),
            array_join("changed", ",").alias("changed_columns"),
            col("old.custo").alias("batch_custo"),
            col("new.custo").alias("stream_custo"),
        )
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_partition_health` on the tables in ``data_dir``."""
    return check_partition_health(FolderSource(spark, data_dir)["produto_mensagens"])


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`profile_json_fields` on the tables in ``data_dir``."""
    return profile_json_fields(FolderSource(spark, data_dir)["produto_mensagens"])


def cdc_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_inconsistent_changes` on the tables in ``data_dir``."""
    return find_inconsistent_changes(FolderSource(spark, data_dir)["vendas_cdc"])


def cdc_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_arrival_lag` on the tables in ``data_dir``."""
    return compute_arrival_lag(FolderSource(spark, data_dir)["vendas_cdc"])


def dim_product_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_product_drift` on the tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    streamed_df = get_latest_products(source["produto_mensagens"], VERSIONED_PRODUCTS)
    return find_product_drift(dimensions.products(source), streamed_df)
