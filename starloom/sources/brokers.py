"""Message brokers for keyed text records, backed by Kafka or a Parquet folder."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod

from starloom.operators.ordered import SortKeys, number_rows
from starloom.runtime import scratch_folder
from starloom.sources.files import exists
from starloom.sources.operational import FolderSource, stream_files
from starloom.sources.schemas import RECORD_SCHEMA


class Broker(Protocol):
    """Reads and writes records that follow ``schemas.RECORD_SCHEMA``.

    When reading, ``topic`` is a single topic, a comma-separated list, or ``None`` for all topics.
    """

    def read(self, topic: str | None = None) -> DataFrame:
        """Read the currently available records as a batch DataFrame."""

    def subscribe(self, topic: str | None = None) -> DataFrame:
        """Stream records from the earliest offset or from the consumer's checkpoint."""

    def publish(self, messages: DataFrame, topic: str, order_by: SortKeys = ()) -> None:
        """Publish ``msg_key`` and ``msg_value``, blocking until every record is written.

        Records with the same key go to the same partition, sorted by ``order_by``.
        """


@dataclass(frozen=True)
class FolderBroker:
    """A Parquet-backed broker for replaying topic dumps or running without Kafka.

    Only one job may publish to a folder at a time.
    """

    spark: SparkSession
    path: str
    partitions: int = 8
    files_per_batch: int | None = None

    @classmethod
    def of_source_folder(cls, spark: SparkSession, data_dir: str) -> "FolderBroker":
        """Create a broker over the product message log in the source data folder."""
        return cls(spark, FolderSource(spark, data_dir).path("produto_mensagens"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "FolderBroker":
        """Create an empty broker in the session's shared scratch folder."""
        return cls(spark, scratch_folder(spark, "topics"))

    def read(self, topic: str | None = None) -> DataFrame:
        return _filter_by_topic(
            self.spark.read.schema(RECORD_SCHEMA).parquet(self.path), topic
        )

    def subscribe(self, topic: str | None = None) -> DataFrame:
        return _filter_by_topic(
            stream_files(self.spark, self.path, RECORD_SCHEMA, self.files_per_batch),
            topic,
        )

    def publish(self, messages: DataFrame, topic: str, order_by: SortKeys = ()) -> None:
        with_partition = messages.withColumn(
            "_target", pmod(F.hash("msg_key"), lit(self.partitions))
        )
        numbered = number_rows(with_partition, ["_target", *order_by])
        next_offsets = self._next_offsets(topic)
        offset_deltas = [0] * self.partitions
        for partition, min_row_num in (
            numbered.groupBy("_target").agg(F.min("row_num")).collect()
        ):
            offset_deltas[partition] = next_offsets.get(partition, 0) - min_row_num
        numbered.select(
            lit(topic).alias("topic"),
            col("_target").alias("msg_partition"),
            (col("row_num") + get(lit(offset_deltas), "_target")).alias("msg_offset"),
            lit(datetime.now(UTC)).alias("msg_time"),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.path)

    def _next_offsets(self, topic: str) -> dict[int, int]:
        if not exists(self.spark, self.path):
            return {}
        end_offsets = (
            self.read(topic).groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        )
        return dict(end_offsets.collect())


def _filter_by_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return (
        records if topic is None else records.where(col("topic").isin(topic.split(",")))
    )


@dataclass(frozen=True)
class KafkaBroker:
    """A broker using ``spark-sql-kafka``. ``options`` are passed to both the reader and writer."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, topic: str | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.load(format="kafka", **self._subscription(topic))
        )

    def subscribe(self, topic: str | None = None) -> DataFrame:
        return from_kafka(
            self.spark.readStream.load(format="kafka", **self._subscription(topic))
        )

    def publish(self, messages: DataFrame, topic: str, order_by: SortKeys = ()) -> None:
        producer_options = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}
        options = {"topic": topic, **producer_options, **self._connection()}
        to_kafka(messages, order_by).write.save(format="kafka", **options)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self, topic: str | None) -> dict[str, str]:
        topic_options = (
            {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
        )
        # maxRecordsPerPartition splits a hot Kafka partition across several tasks.
        defaults = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}
        return {**defaults, **topic_options, **self._connection()}


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to broker records, decoding keys and values as UTF-8."""
    return df.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def to_kafka(messages: DataFrame, order_by: SortKeys = ()) -> DataFrame:
    """Convert messages to Kafka sink rows.

    Ordering is guaranteed only per producer, so each key must be written by a single task.
    """
    if order_by:
        messages = messages.repartition("msg_key").sortWithinPartitions(*order_by)
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))
