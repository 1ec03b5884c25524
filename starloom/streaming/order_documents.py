"""Maintain a collection of one JSON document per order, with nested lines, from CDC envelopes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from starloom.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from starloom.functions.numbers import PRODUCT_SUM_TYPE, zero_if_null
from starloom.operators.merging import latest_per_key
from starloom.operators.ordered import range_partition_by_key
from starloom.operators.pruning import anti_join_keys
from starloom.operators.skew import materialize_distinct_keys
from starloom.plans.changes import ORDER_LINES, ORDERS
from starloom.plans.envelopes import POSITION_TYPE, to_change_log
from starloom.plans.fact import gross_amount
from starloom.runtime import checkpoint, run_concurrently
from starloom.sources.operational import Source
from starloom.sources.schemas import SOURCE_TABLES
from starloom.streaming.envelopes import EnvelopeLog
from starloom.streaming.replicas import Replica
from starloom.streaming.runner import MicroBatch, consume
from starloom.warehouse.star import IDS_PER_RANGE
from starloom.warehouse.table import TableSpec, Warehouse

# The highest revision of each order wins. A revision with a null document is a tombstone.
ORDER_DOCUMENTS = TableSpec(
    "colecao_pedidos",
    f"{SOURCE_TABLES['pedidos']}, line_count bigint, gross {PRODUCT_SUM_TYPE}, document string, "
    "revision bigint",
    sort_by=("pedido",),
    merge=lambda rows: latest_per_key(rows, ["pedido"], ["revision"]),
    ids_per_range=IDS_PER_RANGE,
)


def nest_orders(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each header with ``line_count``, ``gross`` and a JSON ``document`` nesting its lines.

    A document is a single value, so an order's lines must fit in one row. Headers and lines are
    range-partitioned by order id, so the much larger documents can be written without a shuffle.
    """
    header = struct(*ORDERS.values).alias("header")
    combined = lines.select(*ORDER_LINES.key, *ORDER_LINES.values).unionByName(
        headers.select("pedido", header), allowMissingColumns=True
    )
    is_line = col("header").isNull()
    line = when(is_line, struct("item", *ORDER_LINES.values))
    per_order = (
        range_partition_by_key(combined, ["pedido"])
        .groupBy("pedido")
        .agg(
            collect_list("header").alias("headers"),
            count_if(is_line).alias("line_count"),
            F.sum(gross_amount()).alias("gross"),
            sort_array(collect_list(line)).alias("itens"),
        )
    )
    nested = struct("pedido", *ORDERS.values, "itens")
    return per_order.select("*", inline("headers")).select(
        "pedido",
        *ORDERS.values,
        "line_count",
        zero_if_null(col("gross"), PRODUCT_SUM_TYPE).alias("gross"),
        to_json(
            nested, {**MICROSECOND_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
        ).alias("document"),
    )


class OrderCollection:
    """Rebuilds the documents of the orders changed in each batch, using its own replicas.

    Lines that arrive before their header are buffered in the replica.
    """

    def __init__(self, warehouse: Warehouse):
        name = ORDER_DOCUMENTS.name
        self.warehouse = warehouse
        self.documents = warehouse.create(ORDER_DOCUMENTS)
        self.log = EnvelopeLog(warehouse, f"{name}_mudancas")
        self.orders = Replica(warehouse, ORDERS, prefix=name, lsn_type=POSITION_TYPE)
        self.lines = Replica(
            warehouse, ORDER_LINES, prefix=name, lsn_type=POSITION_TYPE
        )

    def seed(self, source: Source) -> None:
        """Load the collection from the source tables, unless it is already seeded."""
        if self.documents.notes.get("seeded"):
            return
        run_concurrently(
            self.warehouse.spark,
            lambda: self.orders.seed(source),
            lambda: self.lines.seed(source),
        )
        nested = nest_orders(self.orders.read(), self.lines.read())
        staged = self.documents.stage(
            nested.withColumn("revision", lit(0)), in_ranges=True
        )
        self.documents.append(staged, {"seeded": True})

    def follow(
        self, source: Source, envelopes: DataFrame, *, every: str | None = None
    ) -> None:
        """Seed the collection if needed, then apply the stream of CDC envelopes."""
        self.seed(source)
        consume(
            envelopes, self.warehouse, ORDER_DOCUMENTS.name, self._apply, every=every
        )

    def read(self) -> DataFrame:
        """Return the current orders. Only the documents of revised orders are shuffled."""
        stored = self.documents.read_unmerged()
        is_snapshot = col("revision") == 0
        revised = stored.where(~is_snapshot)
        unchanged = anti_join_keys(stored.where(is_snapshot), revised.select("pedido"))
        current = unchanged.unionByName(ORDER_DOCUMENTS.merge(revised))
        return current.dropna(subset=["document"]).drop("revision")

    def _apply(self, batch: MicroBatch) -> None:
        changes = to_change_log(self.log.store(batch))
        changed_ids, *_ = run_concurrently(
            self.warehouse.spark,
            lambda: materialize_distinct_keys(changes.select("pedido")),
            lambda: self.orders.store(batch, changes),
            lambda: self.lines.store(batch, changes),
        )
        headers, lines = run_concurrently(
            self.warehouse.spark,
            lambda: checkpoint(self.orders.read(changed_ids).drop("last_lsn")),
            lambda: checkpoint(self.lines.read(changed_ids).drop("last_lsn")),
        )
        nested = nest_orders(headers, lines)
        revision = 2 * self.documents.version
        tombstones = changed_ids.withColumn("revision", lit(revision))
        upserts = nested.withColumn("revision", lit(revision + 1))
        batch.append(
            self.documents, upserts.unionByName(tombstones, allowMissingColumns=True)
        )
