"""Derive row changes and sales events from the CDC log of orders and order lines."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from starloom.operators.changes import apply_changes
from starloom.operators.merging import latest_per_key


@dataclass(frozen=True)
class CdcTable:
    """A source table tracked in the CDC log."""

    name: str
    key: tuple[str, ...]
    values: tuple[str, ...]

    def usable(self, change_log: DataFrame) -> DataFrame:
        """Return this table's valid changes: keyed deletes and upserts with an after image."""
        return change_log.where((col("tabela") == self.name) & self._is_usable())

    def unusable(self, change_log: DataFrame) -> DataFrame:
        """Return this table's invalid changes: unknown operation, null key or no after image."""
        return change_log.where((col("tabela") == self.name) & ~self._is_usable())

    def row_changes(self, change_log: DataFrame) -> DataFrame:
        """Project valid changes onto the table's columns, plus ``last_lsn`` and ``deleted``."""
        return self.usable(change_log).select(
            *self.key,
            *(f"depois.{name}" for name in self.values),
            col("lsn").alias("last_lsn"),
            col("op").eqNullSafe("d").alias("deleted"),
        )

    def latest(self, row_changes: DataFrame) -> DataFrame:
        """Return the latest change per key.

        Deletes are retained so that a late-arriving update cannot restore a deleted row.
        """
        return latest_per_key(row_changes, self.key, ["last_lsn"])

    def after(self, snapshot: DataFrame, change_log: DataFrame) -> DataFrame:
        """Return the table state after applying the full change log to its snapshot."""
        return apply_changes(
            snapshot, self.latest(self.row_changes(change_log)), self.key
        )

    def inserts(self, change_log: DataFrame) -> DataFrame:
        """Return the rows as originally inserted, with their LSN, commit time and arrival time."""
        is_insert = (col("op") == "c") & col("depois").isNotNull()
        return change_log.where((col("tabela") == self.name) & is_insert).select(
            "lsn",
            *self.key,
            *(f"depois.{name}" for name in self.values),
            "commit_time",
            "arrival_time",
        )

    def _is_usable(self) -> Column:
        is_upsert = col("op").isin("c", "r", "u") & col("depois").isNotNull()
        has_key = reduce(and_, (col(name).isNotNull() for name in self.key))
        return has_key & ((col("op") == "d") | is_upsert)


ORDERS = CdcTable(
    "pedidos", ("pedido",), ("cliente", "vendedor", "data_venda", "desconto")
)
ORDER_LINES = CdcTable(
    "pedido_itens", ("pedido", "item"), ("sku", "qtd", "preco", "frete")
)


def get_changed_orders(change_log: DataFrame) -> DataFrame:
    """Return the ``pedido`` of each valid change to an order header or line."""
    return (
        ORDERS.usable(change_log).union(ORDER_LINES.usable(change_log)).select("pedido")
    )
