"""Alert on large cost changes in product messages."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct

from starloom.operators.merging import latest_per_key
from starloom.operators.ordered import max_before, scan
from starloom.operators.pruning import within_span
from starloom.operators.skew import materialize_distinct_keys, join_lookup
from starloom.plans.messages import VERSIONED_PRODUCTS, get_valid_products
from starloom.runtime import run_concurrently
from starloom.sources.brokers import Broker, FolderBroker
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.topics import POSITION_COLUMNS
from starloom.warehouse.table import TableSpec, Warehouse

DEFAULT_JUMP_THRESHOLD = Decimal("0.2")

# Offsets are ordered only within a partition, so state is keyed by partition and product.
_STATE_KEY = ["msg_partition", "codigo"]

ALERTS = TableSpec(
    "alertas_custo",
    "msg_partition int, msg_offset bigint, codigo bigint, _version bigint, "
    "old_custo decimal(10,4), new_custo decimal(10,4)",
    sort_by=POSITION_COLUMNS,
)
_COST_SCHEMA = "msg_partition int, codigo bigint, _version bigint, msg_offset bigint, custo decimal(10,4)"
COST_HISTORY = TableSpec("alertas_custo_diario", _COST_SCHEMA, sort_by=POSITION_COLUMNS)
CURRENT_COSTS = TableSpec(
    "alertas_custo_vigente",
    _COST_SCHEMA,
    merge=partial(latest_per_key, key=_STATE_KEY, version=["_version", "msg_offset"]),
)


def detect_cost_jumps(
    costs: DataFrame, state: DataFrame, jump: Decimal = DEFAULT_JUMP_THRESHOLD
) -> DataFrame:
    """Return the records that change the effective cost by more than the fraction ``jump``.

    The effective cost comes from the highest version at a lower offset, in either ``costs`` or
    ``state``. Stale or redelivered records do not supersede it, so they never trigger an alert.
    """
    record = struct("_version", "msg_offset", "custo")
    with_previous = scan(costs, _STATE_KEY, ["msg_offset"], in_batch=max_before(record))
    state_lookup = state.select(*_STATE_KEY, record.alias("remembered"))
    old_cost = col("in_force.custo")
    new_cost = col("custo")
    return (
        join_lookup(with_previous, state_lookup, _STATE_KEY)
        .withColumn("in_force", greatest("in_batch", "remembered"))
        .where(
            (record > col("in_force")) & (F.abs(new_cost - old_cost) > old_cost * jump)
        )
        .select(
            *POSITION_COLUMNS,
            "codigo",
            "_version",
            old_cost.alias("old_custo"),
            new_cost.alias("new_custo")
        )
    )


def stream_cost_alerts(
    broker: Broker,
    warehouse: Warehouse,
    jump: Decimal = DEFAULT_JUMP_THRESHOLD,
    *,
    every: str | None = None
) -> None:
    """Append an alert for each cost jump.

    In-order batches need only the stored cost state. If a batch contains an out-of-order record,
    alerts for all products in that batch are recomputed from their full cost history.
    """
    alerts = warehouse.create(ALERTS).require_settings(jump=float(jump))
    history = warehouse.create(COST_HISTORY)
    current_costs = warehouse.create(CURRENT_COSTS)

    def write_alerts(batch: MicroBatch, costs: DataFrame, state: DataFrame) -> None:
        at_or_after_batch_start = within_span(
            costs, "msg_offset", per=["msg_partition"], open_ended=True
        )
        if batch.earlier_rows(history).where(at_or_after_batch_start).isEmpty():
            batch.append(alerts, detect_cost_jumps(costs, state, jump))
        else:
            affected_keys = materialize_distinct_keys(costs.select(*_STATE_KEY))
            recomputed = detect_cost_jumps(
                history.read_keys(affected_keys), state.limit(0), jump
            )
            alerts.upsert(recomputed, _STATE_KEY, removing=affected_keys)

    def process_batch(batch: MicroBatch) -> None:
        valid_products = get_valid_products(batch.spread_rows(), VERSIONED_PRODUCTS)
        costs = batch.append_unseen(
            history, valid_products.where(col("custo") > 0), POSITION_COLUMNS
        )
        run_concurrently(
            warehouse.spark,
            partial(write_alerts, batch, costs, batch.earlier_rows(current_costs)),
            partial(batch.append, current_costs, costs),
        )

    consume(
        broker.subscribe(VERSIONED_PRODUCTS.topic),
        warehouse,
        ALERTS.name,
        process_batch,
        every=every,
    )


def stream_cost_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the versioned product topic and return alerts for cost changes above 20%."""
    warehouse = Warehouse.scratch(spark)
    stream_cost_alerts(FolderBroker.of_source_folder(spark, data_dir), warehouse)
    return warehouse.read(ALERTS)
