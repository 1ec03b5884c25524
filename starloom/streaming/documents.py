"""Append a schemaless topic to a document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.plans.documents import DOCUMENT_TOPIC, validate_documents
from starloom.runtime import cached, run_concurrently
from starloom.sources.brokers import Broker, FolderBroker
from starloom.sources.schemas import RECORD_KEY
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import rejects_table
from starloom.warehouse.table import TableSpec, Warehouse

PRODUCT_COLLECTION = "colecao_produtos"


def collection_table(collection: str) -> TableSpec:
    """Return the table spec for a JSON document collection keyed by topic, partition and offset."""
    return TableSpec(
        collection,
        "topic string, msg_partition int, msg_offset bigint, msg_key string, document string, "
        "field_count int",
        sort_by=RECORD_KEY,
    )


def sink_documents(
    broker: Broker,
    warehouse: Warehouse,
    topic: str = DOCUMENT_TOPIC,
    collection: str = PRODUCT_COLLECTION,
    *,
    every: str | None = None,
) -> None:
    """Append one document per valid record, without merging by message key.

    Invalid records are written to the collection's rejects table.
    """
    documents = warehouse.create(collection_table(collection))
    rejects = warehouse.create(rejects_table(collection))
    is_valid = col("reason").isNull()

    def process_batch(batch: MicroBatch) -> None:
        with cached(validate_documents(batch.rows)) as validated:
            run_concurrently(
                warehouse.spark,
                lambda: batch.append_unseen(
                    documents, validated.where(is_valid), RECORD_KEY
                ),
                lambda: batch.append_unseen(
                    rejects, validated.where(~is_valid), RECORD_KEY
                ),
            )

    consume(
        broker.subscribe(topic),
        warehouse,
        f"{collection}@{topic}",
        process_batch,
        every=every,
    )


def product_document_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the entire product document topic and return the resulting collection."""
    warehouse = Warehouse.scratch(spark)
    sink_documents(FolderBroker.of_source_folder(spark, data_dir), warehouse)
    return warehouse.read(collection_table(PRODUCT_COLLECTION)).drop("topic")
