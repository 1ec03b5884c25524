"""Maintain replicas of the order and order line tables from their change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starloom.operators.skew import join_lookup
from starloom.plans.changes import ORDER_LINES, ORDERS, CdcTable
from starloom.runtime import run_concurrently
from starloom.sources.operational import FolderSource, Source
from starloom.sources.schemas import CHANGE_SCHEMA, SOURCE_TABLES
from starloom.streaming.runner import MicroBatch, consume
from starloom.warehouse.star import IDS_PER_RANGE
from starloom.warehouse.table import TableSpec, Warehouse


class Replica:
    """A merge-on-read table of an initial snapshot plus changes, partitioned by order id range.

    Each batch appends only its own changes, and order lookups read only the matching ranges.
    Compaction merges the changes into the snapshot one range at a time. A row's latest change is
    determined by LSN alone, so late, duplicate and out-of-order changes are safe.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        cdc_table: CdcTable,
        *,
        prefix: str = "replica",
        lsn_type: str = "bigint",
        ids_per_range: int = IDS_PER_RANGE,
    ):
        self.warehouse, self.logged = warehouse, cdc_table
        name = f"{prefix}_{cdc_table.name}"
        # last_lsn and deleted are null for snapshot rows.
        schema = (
            f"{SOURCE_TABLES[cdc_table.name]}, last_lsn {lsn_type}, deleted boolean"
        )
        self.rows = warehouse.create(
            TableSpec(
                name,
                schema,
                cdc_table.key,
                merge=self._merge,
                ids_per_range=ids_per_range,
            )
        )
        self.unusable = warehouse.create(
            TableSpec(f"{name}_rejeitados", CHANGE_SCHEMA, sort_by=("lsn",))
        )

    def seed(self, source: Source) -> None:
        """Load the initial snapshot of the source table, unless the replica is already seeded."""
        if not self.rows.notes.get("seeded"):
            cdc_defaults = {"last_lsn": lit(None), "deleted": lit(None)}
            self.rows.append(
                source[self.logged.name].withColumns(cdc_defaults), {"seeded": True}
            )

    def store(self, batch: MicroBatch, log: DataFrame) -> None:
        """Append this table's valid changes from ``log`` as part of ``batch``."""
        batch.append(self.rows, self.logged.row_changes(log))

    def apply(self, batch: MicroBatch) -> None:
        """Append this table's changes from a batch, routing invalid ones to the rejects table."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.store(batch, batch.rows),
            lambda: batch.append_unseen(
                self.unusable, self.logged.unusable(batch.rows), ["lsn"]
            ),
        )

    def follow(
        self, source: Source, log: DataFrame, *, every: str | None = None
    ) -> None:
        """Seed the replica if needed, then apply the change stream."""
        self.seed(source)
        consume(log, self.warehouse, self.rows.spec.name, self.apply, every=every)

    def read(self, order_ids: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their ``last_lsn``, optionally filtered by ``pedido``."""
        rows = self.rows.read() if order_ids is None else self.rows.read_keys(order_ids)
        return rows.where(~col("deleted").eqNullSafe(True)).drop("deleted")

    def _merge(self, rows: DataFrame) -> DataFrame:
        key = self.logged.key
        is_snapshot = col("deleted").isNull()
        latest = self.logged.latest(rows.where(~is_snapshot))
        unchanged = join_lookup(
            rows.where(is_snapshot), latest.select(*key), key, "left_anti"
        )
        return unchanged.unionByName(latest)


def _replicate(spark: SparkSession, data_dir: str, cdc_table: CdcTable) -> DataFrame:
    source = FolderSource(spark, data_dir)
    replica = Replica(Warehouse.scratch(spark), cdc_table)
    replica.follow(source, source.stream("vendas_cdc"))
    return replica.read()


def cdc_orders_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the orders replica."""
    return _replicate(spark, data_dir, ORDERS)


def cdc_order_lines_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full change log and return the order lines replica."""
    return _replicate(spark, data_dir, ORDER_LINES)
