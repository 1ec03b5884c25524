"""Streaming sinks that write a topic directly to a table or collection in an external store."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from starloom.operators.pruning import within_span
from starloom.plans.documents import DOCUMENT_TOPIC, validate_documents
from starloom.plans.messages import (
    PRECEDENCE_COLUMNS,
    TIMED_PRODUCTS,
    VERSIONED_PRODUCTS,
    ProductFeed,
    decode_products,
)
from starloom.runtime import cached, run_concurrently
from starloom.sources.brokers import Broker
from starloom.sources.destinations import RetryingWriter
from starloom.sources.schemas import RECORD_KEY
from starloom.sources.targets import TargetTable, WritePolicy
from starloom.streaming.documents import PRODUCT_COLLECTION, collection_table
from starloom.streaming.products import product_table
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import POSITION_COLUMNS, rejects_table
from starloom.warehouse.table import TableSpec, Warehouse

_OUTCOMES = ("delivered", "rejected", "ignored")


def product_target(feed: ProductFeed) -> TargetTable:
    """Return the feed's target table, which retains the highest version of each product."""
    spec = product_table(feed)
    policy = WritePolicy.REPLACE
    return TargetTable(
        spec.name, spec.schema, spec.sort_by, policy, version=PRECEDENCE_COLUMNS
    )


def collection_target(collection: str) -> TargetTable:
    """Return the target table for a collection, which retains every document."""
    spec = collection_table(collection)
    return TargetTable(spec.name, spec.schema, spec.sort_by)


@dataclass(frozen=True)
class Sink:
    """Upserts a topic's products by ``key_field``, or appends its documents if no key is set.

    The warehouse stores only the sink's checkpoint, rejected records and per-record outcomes.
    """

    topic: str
    table: str
    courier: RetryingWriter
    key_field: str | None = None
    version_field: str = "_version"

    @property
    def target(self) -> TargetTable:
        """The table that the sink writes to. Every row identifies its source record."""
        if self.key_field is None:
            return collection_target(self.table)
        products = product_target(self._feed)
        return replace(products, schema=f"{products.schema}, topic string")

    def run(
        self, broker: Broker, warehouse: Warehouse, *, every: str | None = None
    ) -> None:
        """Write each batch to the target. The checkpoint advances only after a successful write."""
        outcomes = warehouse.create(self._outcomes)
        rejects = warehouse.create(rejects_table(self._name))
        self.courier.destination.create(self.target)
        is_valid = col("reason").isNull()

        def process_batch(batch: MicroBatch) -> None:
            with cached(self._check(batch.spread_rows())) as validated:
                accepted = validated.where(is_valid).dropDuplicates(
                    list(POSITION_COLUMNS)
                )
                offset_filter = within_span(
                    batch.rows, "msg_offset", per=RECORD_KEY[:-1]
                )
                self.courier.deliver(accepted, self.target, offset_filter)

                tombstones = batch.rows.where(col("msg_value").isNull())
                outcome = (
                    when(is_valid, "delivered").otherwise("rejected").alias("outcome")
                )
                batch_outcomes = validated.select(*POSITION_COLUMNS, outcome).union(
                    tombstones.select(*POSITION_COLUMNS, lit("ignored"))
                )
                run_concurrently(
                    warehouse.spark,
                    lambda: batch.append_unseen(
                        outcomes, batch_outcomes, POSITION_COLUMNS
                    ),
                    lambda: batch.append_unseen(
                        rejects, validated.where(~is_valid), RECORD_KEY
                    ),
                )

        consume(
            broker.subscribe(self.topic),
            warehouse,
            self._name,
            process_batch,
            every=every,
        )

    def account(self, warehouse: Warehouse) -> DataFrame:
        """Return each partition's record counts by outcome, target row count and next offset."""
        counts = (count_if(col("outcome") == name).alias(name) for name in _OUTCOMES)
        stats = (
            warehouse.read(self._outcomes)
            .groupBy("msg_partition")
            .agg(*counts, (F.max("msg_offset") + 1).alias("next_offset"))
        )
        written = self.courier.read(self.target).where(col("topic") == self.topic)
        return stats.join(
            written.groupBy("msg_partition").count(), "msg_partition", "left"
        ).select(
            lit(self.topic).alias("topic"),
            "msg_partition",
            *_OUTCOMES,
            zeroifnull("count").alias("current_rows"),
            "next_offset",
        )

    def _check(self, records: DataFrame) -> DataFrame:
        return (
            decode_products(records, self._feed)
            if self.key_field
            else validate_documents(records)
        )

    @property
    def _feed(self) -> ProductFeed:
        return ProductFeed(self.topic, self.table, self.key_field, self.version_field)

    @property
    def _name(self) -> str:
        return f"envio_{self.table}@{self.topic}"

    @property
    def _outcomes(self) -> TableSpec:
        schema = "msg_partition int, msg_offset bigint, outcome string"
        return TableSpec(self._name, schema, sort_by=POSITION_COLUMNS)


def product_sinks(
    column_store: RetryingWriter, document_store: RetryingWriter
) -> list[Sink]:
    """Return the sinks for the two product tables and the product collection."""
    upsert_sinks = (
        Sink(feed.topic, feed.table, column_store, feed.key_field, feed.version_field)
        for feed in (VERSIONED_PRODUCTS, TIMED_PRODUCTS)
    )
    return [*upsert_sinks, Sink(DOCUMENT_TOPIC, PRODUCT_COLLECTION, document_store)]


def drain_sinks(
    sinks: Sequence[Sink], broker: Broker, warehouse: Warehouse
) -> DataFrame:
    """Run the sinks concurrently until they catch up, and return their delivery metrics."""
    run_concurrently(
        warehouse.spark, *(partial(sink.run, broker, warehouse) for sink in sinks)
    )
    return reduce(DataFrame.union, (sink.account(warehouse) for sink in sinks))
