"""Run a full, audited refresh of the star schema."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.audit import LoadAudit, resolve_load_time
from starloom.jobs.dimensions import DimensionLoader
from starloom.jobs.fact import FactLoader, ExistingYearMode
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import run_concurrently, create_literal_df
from starloom.sources.operational import FolderSource, Source
from starloom.warehouse.table import TableSpec, Warehouse

LOAD_AUDITS = TableSpec(
    "auditoria_cargas",
    "run_id string, table_name string, source_rows bigint, duplicate_rows bigint, "
    "rejected_rows bigint, stored_rows bigint",
)


def refresh(
    source: Source,
    warehouse: Warehouse,
    as_of: date,
    *,
    run_id: str | None = None,
    loaded_at: datetime | None = None,
) -> list[LoadAudit]:
    """Load the six dimensions and the ``as_of`` year's facts concurrently, then save the audits.

    The run fails if any load fails or its row counts do not reconcile. Retrying with the same date
    or ``run_id`` loads only the unfinished tables. After a successful run, the next one re-reads
    the sources, even on the same day.
    """
    audit_table = warehouse.create(LOAD_AUDITS)
    run_number = audit_table.notes.get("finished_runs", 0) + 1
    run_id, loaded_at = run_id or f"{as_of}/{run_number}", resolve_load_time(loaded_at)
    dimension_loader = DimensionLoader(source, warehouse, loaded_at, run_id)
    fact_loader = FactLoader(source, warehouse, loaded_at)
    audits = run_concurrently(
        warehouse.spark,
        lambda: fact_loader.load([as_of.year], ExistingYearMode.REPLACE, run_id=run_id)[
            0
        ].audit(),
        lambda: dimension_loader.calendar(as_of),
        dimension_loader.customers,
        dimension_loader.suppliers,
        dimension_loader.products,
        dimension_loader.product_groups,
        dimension_loader.salespeople,
    )
    rows = [
        (
            run_id,
            a.table_name,
            a.source_rows,
            a.duplicate_rows,
            a.rejected_rows,
            a.stored_rows,
        )
        for a in audits
    ]
    audit_df = create_literal_df(warehouse.spark, rows, LOAD_AUDITS.schema)
    audit_table.upsert(audit_df, ["run_id"], notes={"finished_runs": run_number})
    return audits


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an empty warehouse and return the saved audit counts, one row per table."""
    warehouse = Warehouse.scratch(spark)
    refresh(FolderSource(spark, data_dir), warehouse, CLOSING_DATE)
    return warehouse.read(LOAD_AUDITS).drop("run_id")
