"""Publish the catalogue and maintain a product dimension from a topic of keyed JSON messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_first, from_json

from starloom.operators.merging import latest_per_key
from starloom.plans.dimensions import catalogue
from starloom.plans.messages import (
    PRECEDENCE_COLUMNS,
    PRODUCT_FIELDS,
    TIMED_PRODUCTS,
    VERSIONED_PRODUCTS,
    ProductFeed,
    decode_products,
    encode_products,
)
from starloom.runtime import cached, run_concurrently
from starloom.sources.brokers import Broker, FolderBroker
from starloom.sources.operational import FolderSource, Source
from starloom.sources.schemas import RECORD_KEY
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import rejects_table
from starloom.warehouse.table import TableSpec, Warehouse

_PRODUCT_COLUMNS = "descricao string, unidade string, custo decimal(10,4)"


def product_table(feed: ProductFeed) -> TableSpec:
    """Return the feed's dimension table spec. Offset and partition are stored as tie-breakers."""
    return TableSpec(
        feed.table,
        f"{feed.key_field} bigint, {_PRODUCT_COLUMNS}, data_carga timestamp, _version bigint, "
        "msg_offset bigint, msg_partition int",
        sort_by=(feed.key_field,),
        merge=partial(latest_per_key, key=[feed.key_field], version=PRECEDENCE_COLUMNS),
    )


def publish_catalogue(
    source: Source,
    broker: Broker,
    topic: str = VERSIONED_PRODUCTS.topic,
    key_field: str = "codigo",
) -> None:
    """Publish every raw catalogue row as a JSON message keyed by SKU.

    For duplicate SKUs, the row the batch load would choose is sent last so it takes precedence.
    """
    publish_order = ["id", desc_nulls_first("descricao"), desc_nulls_first("unidade")]
    broker.publish(encode_products(catalogue(source), key_field), topic, publish_order)


def upsert_products(
    broker: Broker,
    warehouse: Warehouse,
    feed: ProductFeed = VERSIONED_PRODUCTS,
    *,
    every: str | None = None,
    from_beginning: bool = False,
) -> None:
    """Upsert each product's highest version and write invalid records to the rejects table."""
    products = warehouse.create(product_table(feed))
    rejects = warehouse.create(rejects_table(feed.table))
    is_valid = col("reason").isNull()

    def process_batch(batch: MicroBatch) -> None:
        with cached(decode_products(batch.spread_rows(), feed)) as decoded:
            run_concurrently(
                warehouse.spark,
                lambda: batch.append(products, decoded.where(is_valid)),
                lambda: batch.append_unseen(
                    rejects, decoded.where(~is_valid), RECORD_KEY
                ),
            )

    records = broker.subscribe(feed.topic)
    stream_name = f"{feed.table}@{feed.topic}"
    consume(
        records,
        warehouse,
        stream_name,
        process_batch,
        every=every,
        from_beginning=from_beginning,
    )


def sync_products(
    source: Source,
    broker: Broker,
    warehouse: Warehouse,
    feed: ProductFeed = VERSIONED_PRODUCTS,
) -> None:
    """Publish the source catalogue to the feed's topic, then upsert it into the feed's table."""
    publish_catalogue(source, broker, feed.topic, feed.key_field)
    upsert_products(broker, warehouse, feed)


def product_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalogue and return the messages with their parsed product fields."""
    broker = FolderBroker.scratch(spark)
    publish_catalogue(FolderSource(spark, data_dir), broker)
    product = from_json("msg_value", f"codigo bigint, {_PRODUCT_COLUMNS}")
    return (
        broker.read()
        .withColumn("product", product)
        .select("msg_key", "msg_value", "product.*")
    )


def product_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalogue through a topic and return the resulting product dimension."""
    warehouse = Warehouse.scratch(spark)
    sync_products(FolderSource(spark, data_dir), FolderBroker.scratch(spark), warehouse)
    return warehouse.read(product_table(VERSIONED_PRODUCTS)).select(
        "codigo", *PRODUCT_FIELDS
    )


def _consume_log(spark: SparkSession, data_dir: str, feed: ProductFeed) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    upsert_products(FolderBroker.of_source_folder(spark, data_dir), warehouse, feed)
    return warehouse


def product_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the versioned topic and return the highest version of each product."""
    feed = VERSIONED_PRODUCTS
    products = _consume_log(spark, data_dir, feed).read(product_table(feed))
    return products.select("codigo", *PRODUCT_FIELDS, "_version")


def product_stream_upsert_by_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the timestamped topic and return each product's latest record by load time."""
    feed = TIMED_PRODUCTS
    products = _consume_log(spark, data_dir, feed).read(product_table(feed))
    return products.select("id", *PRODUCT_FIELDS, "data_carga")


def product_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versioned topic's rejected records with their raw payload and rejection reason."""
    feed = VERSIONED_PRODUCTS
    return (
        _consume_log(spark, data_dir, feed)
        .read(rejects_table(feed.table))
        .drop("topic")
    )
