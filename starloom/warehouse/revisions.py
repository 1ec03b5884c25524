"""Merge-on-read access to the fact table, applying pending order revisions to the stored rows.

Updates are spread across years of sales, so rewriting the affected monthly partitions for every
CDC batch would rewrite most of the fact table. Instead, an order's new rows go to a revisions table
and override its stored rows until the affected months are compacted.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.operators.pruning import anti_join_keys
from starloom.operators.skew import join_lookup
from starloom.plans.fact import select_valid_lines, select_quarantined_lines
from starloom.runtime import checkpoint
from starloom.warehouse.star import FACT, FACT_KEYS, IDS_PER_RANGE, QUARANTINE
from starloom.warehouse.table import TableSpec, Warehouse


def _latest_revisions(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy("id_venda").agg(F.max("revision").alias("revision"))
    return join_lookup(rows, latest, ["id_venda", "revision"], "left_semi")


# Each revised order has one marker row with a null item number, plus all of its current lines.
REVISIONS = TableSpec(
    "fato_vendas_revisoes",
    f"{FACT_KEYS}, quantidade_vendida decimal(10,4), valor_unitario decimal(10,4), "
    "valor_desconto decimal(18,2), valor_liquido decimal(18,2), data_venda timestamp_ntz, "
    "data_carga timestamp, ano_mes int, reason string, revision bigint",
    sort_by=("id_venda",),
    merge=_latest_revisions,
    ids_per_range=IDS_PER_RANGE,
)


def list_revision_folders(warehouse: Warehouse) -> list[str]:
    """List the folders of revisions that have not been compacted yet."""
    table = warehouse.table(REVISIONS)
    return table.folders() if table.version else []


def read_current_fact(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> DataFrame:
    """Read the fact table as of the latest CDC batch, optionally limited to the given months."""
    base_rows = warehouse.table(FACT).read(months)
    if not list_revision_folders(warehouse):
        return base_rows
    return _apply_revisions(base_rows, warehouse.read(REVISIONS), months)


def read_current_quarantine(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines as of the latest CDC batch."""
    base_rows = warehouse.read(QUARANTINE)
    if not list_revision_folders(warehouse):
        return base_rows
    revisions = warehouse.read(REVISIONS)
    unrevised = join_lookup(
        base_rows, _revised_order_ids(revisions).toDF("pedido"), ["pedido"], "left_anti"
    )
    return unrevised.unionByName(
        select_quarantined_lines(_revised_lines(revisions), "data_carga")
    )


def compact_revisions(
    warehouse: Warehouse, months: Collection[int] | None = None
) -> list[int]:
    """Merge revisions into the fact table, for all or the given months, and return those rewritten.

    Compaction is transparent to readers. An order's revision is removed once all its months are
    rewritten. Removal is the last step, so an interrupted compaction is safe to rerun. No stream
    may revise the fact table concurrently.
    """
    if not list_revision_folders(warehouse):
        return []
    fact = warehouse.table(FACT)
    revisions = checkpoint(warehouse.read(REVISIONS))
    stale_rows = join_lookup(
        fact.read(), _revised_order_ids(revisions), ["id_venda"], "left_semi"
    )
    before, after = (
        df.select("id_venda", "ano_mes")
        for df in (stale_rows, _revised_lines(revisions))
    )
    order_months = checkpoint(before.union(after).distinct())
    revised_months = sorted(
        month for (month,) in order_months.select("ano_mes").distinct().collect()
    )
    target_months = [
        month for month in revised_months if months is None or month in months
    ]
    fact.replace(
        _apply_revisions(fact.read(target_months), revisions, target_months),
        target_months,
    )

    pending_ids = order_months.where(~col("ano_mes").isin(target_months)).select(
        "id_venda"
    )
    compacted = join_lookup(revisions, pending_ids, ["id_venda"], "left_anti")
    quarantined = select_quarantined_lines(_revised_lines(compacted), "data_carga")
    order_ids = _revised_order_ids(compacted).toDF("pedido")
    warehouse.table(QUARANTINE).upsert(quarantined, ["pedido"], removing=order_ids)
    warehouse.table(REVISIONS).replace(
        join_lookup(revisions, pending_ids, ["id_venda"], "left_semi")
    )
    return target_months


def _apply_revisions(
    base_rows: DataFrame, revisions: DataFrame, months: Collection[int] | None
) -> DataFrame:
    revised_rows = select_valid_lines(_revised_lines(revisions), "data_carga")
    if months is not None:
        revised_rows = revised_rows.where(col("ano_mes").isin(list(months)))
    return anti_join_keys(base_rows, _revised_order_ids(revisions)).unionByName(
        revised_rows
    )


def _revised_order_ids(revisions: DataFrame) -> DataFrame:
    return revisions.where(col("numero_item").isNull()).select("id_venda")


def _revised_lines(revisions: DataFrame) -> DataFrame:
    return revisions.where(col("numero_item").isNotNull())
