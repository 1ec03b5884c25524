"""Deliver warehouse tables to a column store and a document store."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.fact import ADDITIVE_MEASURES
from starloom.jobs.refresh import refresh
from starloom.operators.pruning import within_span
from starloom.plans.messages import TIMED_PRODUCTS, VERSIONED_PRODUCTS
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import run_concurrently, create_literal_df, scratch_folder
from starloom.sources.brokers import Broker, FolderBroker
from starloom.sources.destinations import RetryingWriter, FolderDestination
from starloom.sources.files import VersionedDocument
from starloom.sources.operational import FolderSource, Source
from starloom.sources.targets import TargetTable, WritePolicy
from starloom.streaming.documents import (
    PRODUCT_COLLECTION,
    collection_table,
    sink_documents,
)
from starloom.streaming.products import product_table, upsert_products
from starloom.streaming.sinks import collection_target, product_target
from starloom.warehouse import star
from starloom.warehouse.revisions import read_current_fact, list_revision_folders
from starloom.warehouse.table import TableSpec, Warehouse

_FEEDS = (VERSIONED_PRODUCTS, TIMED_PRODUCTS)
# Sums need wider decimals than line amounts. The load timestamp is omitted because a reload would
# otherwise change every row.
_AGGREGATED_FACT_SCHEMA = (
    f"{star.FACT_KEYS}, quantidade_vendida decimal(28,4), valor_unitario decimal(10,4), "
    "valor_desconto decimal(28,4), valor_liquido decimal(28,4), data_venda timestamp_ntz, "
    "ano_mes int"
)


def star_target(spec: TableSpec) -> TargetTable:
    """Return the external target definition for a star schema table."""
    if spec == star.FACT:
        return TargetTable(
            spec.name,
            _AGGREGATED_FACT_SCHEMA,
            spec.sort_by,
            WritePolicy.SUM,
            month_column="data_venda",
            measures=ADDITIVE_MEASURES,
        )
    if spec == star.CALENDAR:
        return TargetTable(spec.name, spec.schema, ["data"])
    if spec in star.APPEND_ONLY_DIMENSIONS:
        return TargetTable(
            spec.name, spec.schema, spec.sort_by, month_column="data_carga"
        )
    return TargetTable(
        spec.name,
        spec.schema,
        spec.sort_by,
        WritePolicy.REPLACE,
        version=["data_carga"],
    )


def deliver_table(
    warehouse: Warehouse,
    spec: TableSpec,
    target: TargetTable,
    store: str,
    courier: RetryingWriter,
) -> int:
    """Deliver the rows written since a table's last delivery and return the number inserted.

    Delivery is insert-only: an updated dimension row is sent as a new version. Reloaded or revised
    months of the fact table are compared in full: new lines are inserted, and a modified line
    fails the delivery.
    """
    table = warehouse.table(spec)
    is_fact = spec == star.FACT
    checkpoint_path = f"{warehouse.root}/_deliveries/{store}/{spec.name}"
    checkpoint_store = VersionedDocument(warehouse.spark, checkpoint_path)
    version, checkpoint = checkpoint_store.load()
    folders = table.folders()
    revisions = list_revision_folders(warehouse) if is_fact else []
    revisions_changed = revisions != checkpoint.get("revisions", [])
    delivered_folders = () if revisions_changed else checkpoint.get("folders", ())
    if (
        not (pending_folders := sorted(set(folders) - set(delivered_folders)))
        and version
        and not revisions_changed
    ):
        return 0
    df = table.read_folders(pending_folders)
    scope_filter = (
        None
        if revisions_changed
        else within_span(df, spec.partition_by or spec.sort_by[-1])
    )
    if is_fact:
        fact_df = read_current_fact(warehouse)
        df = fact_df if revisions_changed else fact_df.where(scope_filter)
    inserted_count = courier.deliver(df, target, scope_filter, whole_scope=is_fact)
    checkpoint_store.save(version + 1, {"folders": folders, "revisions": revisions})
    return inserted_count


def publish_star(
    warehouse: Warehouse, courier: RetryingWriter, store: str = "column_store"
) -> dict[str, int]:
    """Deliver the current star schema tables and return the inserted row count for each."""
    deliveries = [
        (spec, star_target(spec), store, courier) for spec in star.STAR_TABLES
    ]
    return dict(
        zip(
            (spec.name for spec in star.STAR_TABLES),
            _deliver_concurrently(warehouse, deliveries),
        )
    )


def count_published(spark: SparkSession, courier: RetryingWriter) -> dict[str, int]:
    """Count the rows of each star schema table in a store, after applying its write policy."""
    targets = list(map(star_target, star.STAR_TABLES))
    counts = run_concurrently(
        spark, *(courier.read(target).count for target in targets)
    )
    return {target.name: count for target, count in zip(targets, counts)}


def deliver_all(
    source: Source,
    broker: Broker,
    warehouse: Warehouse,
    as_of: date,
    column_store: RetryingWriter,
    document_store: RetryingWriter,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the star schema, consume the product topics and deliver the results.

    Returns the number of rows inserted per store and table. Every step is resumable, so rerunning
    with the same ``run_id`` inserts only the missing rows.
    """
    run_concurrently(
        warehouse.spark,
        partial(refresh, source, warehouse, as_of, run_id=run_id),
        partial(sink_documents, broker, warehouse),
        *(partial(upsert_products, broker, warehouse, feed) for feed in _FEEDS),
    )
    tables = [(spec, star_target(spec)) for spec in star.STAR_TABLES]
    tables += [(product_table(feed), product_target(feed)) for feed in _FEEDS]
    collection = collection_table(PRODUCT_COLLECTION), collection_target(
        PRODUCT_COLLECTION
    )
    deliveries = [(*table, "column_store", column_store) for table in tables]
    deliveries.append((*collection, "document_store", document_store))
    inserted_counts = _deliver_concurrently(warehouse, deliveries)
    report_rows = [
        (store, spec.name, count)
        for (spec, _, store, _), count in zip(deliveries, inserted_counts)
    ]
    schema = "store string, table_name string, inserted_rows bigint"
    return create_literal_df(warehouse.spark, report_rows, schema)


def _deliver_concurrently(
    warehouse: Warehouse, deliveries: Sequence[tuple]
) -> list[int]:
    tasks = (partial(deliver_table, warehouse, *delivery) for delivery in deliveries)
    return run_concurrently(warehouse.spark, *tasks)


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's layout and row counts over two same-day refresh and publish runs.

    Uses a scratch folder in place of the external store.
    """
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    writer = RetryingWriter(FolderDestination(spark, scratch_folder(spark, "store")))
    counts_per_run = []
    for _ in range(2):
        refresh(source, warehouse, CLOSING_DATE)
        publish_star(warehouse, writer)
        counts_per_run.append(count_published(spark, writer))
    report_rows = [
        (target.name, target.policy, ",".join(target.sort_key), target.month_column)
        + tuple(counts[target.name] for counts in counts_per_run)
        for target in map(star_target, star.STAR_TABLES)
    ]
    schema = (
        "table_name string, write_policy string, sort_key string, month_column string, "
        "first_rows bigint, second_rows bigint"
    )
    return create_literal_df(spark, report_rows, schema)


def external_store_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full delivery, using Parquet and JSON folders in place of the two external stores."""
    stores_dir = scratch_folder(spark, "stores")
    return deliver_all(
        FolderSource(spark, data_dir),
        FolderBroker.of_source_folder(spark, data_dir),
        Warehouse.scratch(spark),
        CLOSING_DATE,
        column_store=RetryingWriter(FolderDestination(spark, f"{stores_dir}/columns")),
        document_store=RetryingWriter(
            FolderDestination(spark, f"{stores_dir}/documents", "json")
        ),
    )
