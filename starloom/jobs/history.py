"""Batch jobs over the message and CDC logs: history tables, monthly versions and a catch-up merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from starloom.functions.dates import month_key, to_shop_time
from starloom.jobs.dimensions import DimensionLoader, merge_batch
from starloom.operators.merging import latest_per_key
from starloom.operators.ordered import last_before, next_row, scan, sum_before
from starloom.plans.changes import ORDERS
from starloom.plans.messages import (
    PRECEDENCE_COLUMNS,
    PRODUCT_FIELDS,
    TIMED_PRODUCTS,
    VERSIONED_PRODUCTS,
    get_valid_products,
    get_latest_products,
    deduplicate_records,
)
from starloom.sources.operational import FolderSource
from starloom.warehouse.star import PRODUCTS
from starloom.warehouse.table import TableSpec, Warehouse

MONTHLY_PRODUCTS = TableSpec(
    "dim_produto_por_mes",
    "codigo bigint, ano_mes int, descricao string, unidade string, custo decimal(10,4), "
    "_version bigint, replaced_records bigint",
    sort_by=("codigo",),
    partition_by="ano_mes",
)


def build_product_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 product history by version, skipping versions that change nothing."""
    valid_products = get_valid_products(records, VERSIONED_PRODUCTS)
    versions = latest_per_key(
        valid_products, ["codigo", "_version"], PRECEDENCE_COLUMNS[1:]
    ).select("codigo", col("_version").alias("valid_from"), *PRODUCT_FIELDS)
    attributes = struct(*PRODUCT_FIELDS)
    with_previous = scan(
        versions, ["codigo"], ["valid_from"], before=last_before(attributes)
    )
    changes = with_previous.where(~attributes.eqNullSafe(col("before"))).drop("before")
    return scan(
        changes, ["codigo"], ["valid_from"], after=next_row("valid_from")
    ).select(
        "codigo",
        "valid_from",
        col("after.valid_from").alias("valid_to"),
        *PRODUCT_FIELDS,
    )


def build_order_history(cdc_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order header history, each row valid from its commit to the next change."""
    changes = ORDERS.usable(cdc_log).select(
        "pedido",
        "lsn",
        "op",
        "commit_time",
        *(f"depois.{name}" for name in ORDERS.values),
    )
    is_upsert = col("op") != "d"
    with_next = scan(
        changes.distinct(),
        ["pedido"],
        ["lsn"],
        states_before=sum_before(is_upsert.cast("int")),
        closing=next_row("commit_time", "op"),
    )
    return with_next.where(is_upsert).select(
        "pedido",
        "lsn",
        (col("states_before") + 1).cast("int").alias("version_num"),
        *ORDERS.values,
        col("commit_time").alias("valid_from"),
        col("closing.commit_time").alias("valid_to"),
        col("closing.op").alias("closed_by"),
    )


def store_monthly_products(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store and return the highest version of each product per load month."""
    valid_products = get_valid_products(
        deduplicate_records(records), VERSIONED_PRODUCTS
    )
    load_month = month_key(to_shop_time(col("data_carga"))).alias("ano_mes")
    monthly_latest = valid_products.groupBy("codigo", load_month).agg(
        F.max(struct(*PRECEDENCE_COLUMNS, *PRODUCT_FIELDS)).alias("winner"),
        (count("*") - 1).alias("replaced_records"),
    )
    table = warehouse.create(MONTHLY_PRODUCTS)
    table.replace(monthly_latest.select("*", "winner.*"))
    return table.read()


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_product_history` on the source tables in ``data_dir``."""
    return build_product_history(FolderSource(spark, data_dir)["produto_mensagens"])


def cdc_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_order_history` on the source tables in ``data_dir``."""
    return build_order_history(FolderSource(spark, data_dir)["vendas_cdc"])


def product_latest_per_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`store_monthly_products` on the source tables in ``data_dir``."""
    records = FolderSource(spark, data_dir)["produto_mensagens"]
    return store_monthly_products(records, Warehouse.scratch(spark))


def dim_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension, then merge in the latest products from the load-time topic."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    DimensionLoader(source, warehouse).products()
    batch = get_latest_products(source["produto_mensagens"], TIMED_PRODUCTS)
    return merge_batch(warehouse.table(PRODUCTS), batch, "id")
