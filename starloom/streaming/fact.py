"""Incrementally update the sales fact table from the change log.

Changing one line or the discount affects the allocation across all lines of the order. Each batch
therefore reprices the affected orders from their id ranges in the replicas and writes them as
revisions; see :mod:`starloom.warehouse.revisions`. No other orders are read or written.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom.jobs.audit import add_load_time
from starloom.jobs.fact import FactLoader, counts_null_discount_as_zero
from starloom.operators.skew import materialize_distinct_keys
from starloom.plans.changes import ORDER_LINES, ORDERS, get_changed_orders
from starloom.plans.fact import build_priced_lines
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.operational import Source
from starloom.streaming.replicas import Replica
from starloom.streaming.runner import MicroBatch, consume
from starloom.warehouse.revisions import REVISIONS
from starloom.warehouse.star import FACT, QUARANTINE
from starloom.warehouse.table import StagedWrite, Warehouse


class FactMaintainer:
    """Applies order and line changes to the fact and quarantine tables as their only writer.

    The change log must cover all changes since the fact table's years were loaded.
    """

    def __init__(self, source: Source, warehouse: Warehouse):
        self.source, self.warehouse = source, warehouse
        self.orders = Replica(warehouse, ORDERS)
        self.lines = Replica(warehouse, ORDER_LINES)
        self.fact = warehouse.create(FACT)
        self.revisions = warehouse.create(REVISIONS)
        warehouse.create(QUARANTINE)

    def seed(self) -> None:
        """Snapshot the source tables and backfill the fact table, skipping completed work."""
        if self.revisions.notes.get("seeded"):
            return
        run_concurrently(
            self.warehouse.spark,
            FactLoader(self.source, self.warehouse).backfill,
            lambda: self.orders.seed(self.source),
            lambda: self.lines.seed(self.source),
        )
        self.revisions.append(StagedWrite(), {"seeded": True})

    def follow(self, log: DataFrame, *, every: str | None = None) -> None:
        """Seed the tables if needed, then apply the change stream."""
        self.seed()
        consume(log, self.warehouse, FACT.name, self.apply, every=every)

    def apply(self, batch: MicroBatch) -> None:
        """Apply one micro-batch to both replicas and write revisions for the affected orders."""
        changed_ids, *_ = run_concurrently(
            self.warehouse.spark,
            lambda: materialize_distinct_keys(get_changed_orders(batch.rows)),
            lambda: self.orders.apply(batch),
            lambda: self.lines.apply(batch),
        )
        orders, lines = run_concurrently(
            self.warehouse.spark,
            lambda: checkpoint(self.orders.read(changed_ids).drop("last_lsn")),
            lambda: checkpoint(self.lines.read(changed_ids).drop("last_lsn")),
        )
        priced = build_priced_lines(
            {"pedidos": orders, "pedido_itens": lines, "skus": self.source["skus"]},
            null_discount_as_zero=counts_null_discount_as_zero(self.fact),
        )
        revised = add_load_time(
            priced.unionByName(changed_ids.toDF("id_venda"), allowMissingColumns=True)
        )
        batch.append(
            self.revisions, revised.withColumn("revision", lit(self.revisions.version))
        )
