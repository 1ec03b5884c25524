"""Payload-agnostic streaming jobs: archive topics and parse text lines into keyed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, instr, left, substr, when

from starloom.plans.messages import TIMED_PRODUCTS
from starloom.sources.brokers import Broker, FolderBroker
from starloom.sources.schemas import RECORD_SCHEMA, RECORD_KEY
from starloom.streaming.runner import MicroBatch, consume
from starloom.warehouse.table import TableSpec, Warehouse

LINE_TOPIC = "produto_linhas"

# Partition and offset uniquely identify a record within a topic.
POSITION_COLUMNS = ("msg_partition", "msg_offset")

ARCHIVE = TableSpec(
    "arquivo_mensagens", RECORD_SCHEMA, sort_by=POSITION_COLUMNS, partition_by="topic"
)


def rejects_table(table_name: str) -> TableSpec:
    """Return the spec of a dead-letter table that stores raw records and their rejection reason."""
    return TableSpec(
        f"{table_name}_rejeitados",
        f"{RECORD_SCHEMA}, reason string",
        sort_by=RECORD_KEY,
    )


def archive_topics(
    broker: Broker,
    warehouse: Warehouse,
    *,
    every: str | None = None,
    from_beginning: bool = False,
) -> None:
    """Archive the records of all topics, deduplicating redeliveries and replays."""
    archive = warehouse.create(ARCHIVE)
    consume(
        broker.subscribe(),
        warehouse,
        ARCHIVE.name,
        lambda batch: batch.append_unseen(archive, batch.rows, RECORD_KEY),
        every=every,
        from_beginning=from_beginning,
    )


def split_lines(records: DataFrame, separator: str = ":") -> DataFrame:
    """Split each record's value into a key and a value at the first separator, without trimming."""
    line = col("msg_value")
    sep_pos = instr(line, separator)
    return records.where(line.isNotNull()).select(
        *POSITION_COLUMNS,
        when(sep_pos > 0, left(line, sep_pos - 1)).alias("record_key"),
        when(sep_pos > 0, substr(line, sep_pos + len(separator))).alias("record_value"),
        when(sep_pos > 0, "ok").otherwise("no_separator").alias("status"),
    )


def lines_table(topic: str) -> TableSpec:
    """Return the table spec for a topic's lines. Lines with no separator get their own partition."""
    return TableSpec(
        f"{topic}_lidas",
        "msg_partition int, msg_offset bigint, record_key string, record_value string, "
        "status string",
        sort_by=POSITION_COLUMNS,
        partition_by="status",
    )


def ingest_keyed_lines(
    broker: Broker,
    target_broker: Broker,
    warehouse: Warehouse,
    *,
    topic: str = LINE_TOPIC,
    target_topic: str = TIMED_PRODUCTS.topic,
    separator: str = ":",
    every: str | None = None,
) -> None:
    """Parse ``key:value`` console lines and publish them to another topic as keyed records.

    Delivery is at-least-once: if the job stops between publishing and committing a batch, the
    batch is republished. This is harmless for consumers that upsert.
    """
    table = warehouse.create(lines_table(topic))

    def process_batch(batch: MicroBatch) -> None:
        new_lines = batch.append_unseen(
            table, split_lines(batch.rows, separator), POSITION_COLUMNS
        )
        keyed_records = new_lines.where(col("status") == "ok").withColumnsRenamed(
            {"record_key": "msg_key", "record_value": "msg_value"}
        )
        if not keyed_records.isEmpty():
            target_broker.publish(
                keyed_records, target_topic, order_by=["msg_offset", "msg_partition"]
            )

    consume(
        broker.subscribe(topic), warehouse, table.spec.name, process_batch, every=every
    )


def keyed_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all console lines and return each one's parsed key, value and status."""
    warehouse = Warehouse.scratch(spark)
    source_broker = FolderBroker.of_source_folder(spark, data_dir)
    ingest_keyed_lines(source_broker, FolderBroker.scratch(spark), warehouse)
    return warehouse.read(lines_table(LINE_TOPIC))
