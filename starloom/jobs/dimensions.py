"""Load the dimension tables.

Customers, suppliers and salespeople are append-only and partitioned by load month. Products, groups
and the calendar are upserted by id. Each load is staged and audited before it is committed, so a
failure leaves the table unchanged. A load with a ``run_id`` runs at most once for that id.
"""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from starloom.functions.dates import month_key, to_shop_time
from starloom.jobs.audit import LoadAudit, add_load_time
from starloom.operators.cleaning import deduplicate_by_key
from starloom.operators.merging import compare_by_key
from starloom.operators.skew import join_lookup
from starloom.plans import dimensions
from starloom.plans.calendar import FIRST_DAY, calendar
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import checkpoint, run_concurrently, collect_sums
from starloom.sources.operational import FolderSource, SnapshotSource, Source
from starloom.warehouse import star
from starloom.warehouse.table import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Extract:
    """Rows to load, source row counts per id (``copies``) and any pseudonym label collisions."""

    rows: DataFrame
    copies: DataFrame
    shared_labels: DataFrame | None = None


@dataclass(frozen=True)
class DimensionLoader:
    """Loads dimensions from a source into a warehouse. Every method returns the load's audit."""

    source: Source
    warehouse: Warehouse
    loaded_at: datetime | None = None
    run_id: str | None = None

    def customers(self) -> LoadAudit:
        """Append one cleaned row per customer."""
        return self._load_master(star.CUSTOMERS, dimensions.customers, "cliente")

    def suppliers(self) -> LoadAudit:
        """Append one cleaned row per supplier."""
        return self._load_master(star.SUPPLIERS, dimensions.suppliers, "fornecedores")

    def product_groups(self) -> LoadAudit:
        """Upsert product groups by id."""
        return self._load_master(
            star.PRODUCT_GROUPS, dimensions.product_groups, "grupos"
        )

    def products(self) -> LoadAudit:
        """Upsert products by SKU."""

        def extract(source: Source) -> _Extract:
            return _Extract(
                dimensions.products(source), dimensions.count_catalogue_copies(source)
            )

        return self._load(star.PRODUCTS, extract)

    def salespeople(
        self, method: str = dimensions.DEFAULT_PSEUDONYM, *, pseudonymise: bool = True
    ) -> LoadAudit:
        """Append every employee, pseudonymising names unless ``pseudonymise=False``."""
        if not pseudonymise:
            return self._load_master(
                star.SALESPEOPLE, dimensions.employees, "funcionario"
            )

        def extract(source: Source) -> _Extract:
            df = dimensions.salespeople(source, method)
            collisions = df.groupBy("label").count().where(col("count") > 1)
            return _Extract(df, _count_rows_per_key(source["funcionario"]), collisions)

        return self._load(star.SALESPEOPLE, extract)

    def calendar(
        self,
        as_of: date,
        *,
        start: date = FIRST_DAY,
        days: int | None = None,
        literal_weekdays: bool = False,
    ) -> LoadAudit:
        """Load dates from ``start`` to two years after ``as_of``; fail if that exceeds ``days``."""

        def extract(_: Source) -> _Extract:
            spark = self.warehouse.spark
            df = calendar(
                spark, as_of, start=start, days=days, literal_weekdays=literal_weekdays
            )
            return _Extract(df, _count_rows_per_key(df))

        return self._load(star.CALENDAR, extract)

    def _load_master(
        self, spec: TableSpec, plan: Callable[[Source], DataFrame], source_table: str
    ) -> LoadAudit:
        return self._load(
            spec,
            lambda source: _Extract(
                plan(source), _count_rows_per_key(source[source_table])
            ),
        )

    def _load(
        self, spec: TableSpec, extract: Callable[[Source], _Extract]
    ) -> LoadAudit:
        table = self.warehouse.create(spec)
        metadata = table.notes
        was_empty = not table.folders()
        if self.run_id is not None and metadata.get("run_id") == self.run_id:
            audit = LoadAudit(**metadata["audit"])
        else:
            audit = self._store(table, extract(SnapshotSource(self.source)))
        audit = replace(
            audit, table_rows=audit.stored_rows if was_empty else table.read().count()
        )
        log.info("processed %d rows: %s", audit.processed_rows, audit)
        return audit

    def _store(self, table: Table, extract: _Extract) -> LoadAudit:
        load_month = month_key(to_shop_time(col("data_carga")))
        timestamped = add_load_time(extract.rows, self.loaded_at).withColumn(
            "ano_mes", load_month
        )
        staged, source_counts, collision_count = run_concurrently(
            table.spark,
            lambda: table.stage(timestamped),
            lambda: collect_sums(extract.copies, rows=col("copies"), ids=lit(1)),
            lambda: (
                None if extract.shared_labels is None else extract.shared_labels.count()
            ),
        )
        audit = LoadAudit(
            table.spec.name,
            source_counts["rows"],
            duplicate_rows=source_counts["rows"] - source_counts["ids"],
            rejected_rows=0,
            stored_rows=collect_sums(table.read_folders(staged.folders), rows=lit(1))[
                "rows"
            ],
            colliding_labels=collision_count,
        ).verified()
        metadata = {"run_id": self.run_id, "audit": asdict(audit)}
        if table.spec in star.APPEND_ONLY_DIMENSIONS:
            table.append(staged, metadata)
        else:
            table.upsert(staged, table.spec.sort_by, notes=metadata)
        return audit


def _count_rows_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns[0]).agg(count("*").alias("copies"))


def merge_batch(
    table: Table, batch: DataFrame, key: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Deduplicate the batch by ``key`` and upsert it into the table.

    Returns every row of the merged table with its ``action``: inserted, updated, unchanged or, for
    keys not in the batch, kept. Merging the same batch again changes only the load time.
    """
    existing = table.read().drop("data_carga")
    staged = table.stage(add_load_time(deduplicate_by_key(batch, [key]), loaded_at))
    table.upsert(staged, [key])
    incoming = table.read_folders(staged.folders).drop("data_carga")
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(size("changed") > 0, "updated")
        .otherwise("unchanged")
    )
    actions = compare_by_key(existing, incoming, key).select(
        key, action.alias("action")
    )
    return table.read().drop("data_carga").join(actions, key)


def mark_current(dimension: DataFrame, key: str) -> DataFrame:
    """Flag each key's most recently loaded rows as ``is_current`` in an append-only dimension."""
    latest = dimension.groupBy(key).agg(F.max("data_carga").alias("_latest"))
    is_current = col("data_carga") == col("_latest")
    return (
        join_lookup(dimension, latest, [key])
        .withColumn("is_current", is_current)
        .drop("_latest")
    )


def count_orders_by_calendar_day(
    days: DataFrame, orders: DataFrame
) -> tuple[DataFrame, int]:
    """Return the calendar with a daily ``order_count``, and the number of unmatched orders."""
    sale_date = col("data_venda").cast("date").alias("data")
    counts = checkpoint(orders.groupBy(sale_date).agg(count("*").alias("order_count")))
    (unmatched_count,) = (
        counts.join(days, "data", "left_anti").agg(F.sum("order_count")).first()
    )
    days_with_counts = days.join(counts, "data", "left").fillna({"order_count": 0})
    return days_with_counts.select(*days.columns, "order_count"), unmatched_count or 0


def _run_initial_load(
    spark: SparkSession,
    data_dir: str,
    load: Callable[[DimensionLoader], LoadAudit],
    spec: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load(DimensionLoader(FolderSource(spark, data_dir), warehouse))
    return warehouse.read(spec).drop("data_carga", "ano_mes")


def dim_customer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after an initial load."""
    return _run_initial_load(spark, data_dir, DimensionLoader.customers, star.CUSTOMERS)


def dim_supplier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier dimension after an initial load."""
    return _run_initial_load(spark, data_dir, DimensionLoader.suppliers, star.SUPPLIERS)


def dim_product_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension after an initial load."""
    return _run_initial_load(spark, data_dir, DimensionLoader.products, star.PRODUCTS)


def dim_product_group_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product group dimension after an initial load."""
    return _run_initial_load(
        spark, data_dir, DimensionLoader.product_groups, star.PRODUCT_GROUPS
    )


def dim_salesperson_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pseudonymised salesperson dimension after an initial load."""
    return _run_initial_load(
        spark, data_dir, DimensionLoader.salespeople, star.SALESPEOPLE
    )


def dim_calendar_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar as of the closing date and return it with daily order counts."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    DimensionLoader(source, warehouse).calendar(CLOSING_DATE)
    days, unmatched = count_orders_by_calendar_day(
        warehouse.read(star.CALENDAR), source["pedidos"]
    )
    level = logging.WARNING if unmatched else logging.INFO
    log.log(level, "%d orders are on no calendar day", unmatched)
    return days


def dim_customer_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after November and January loads, flagging current rows."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for loaded_at in (
        datetime(2025, 12, 1, 1, tzinfo=UTC),
        datetime(2026, 1, 1, 12, tzinfo=UTC),
    ):
        DimensionLoader(source, warehouse, loaded_at).customers()
    customers = warehouse.read(star.CUSTOMERS).select(
        "id_cliente",
        "data_carga",
        "ano_mes",
        "cpf_cnpj",
        "nome_fantasia",
        "razao_social",
    )
    return mark_current(customers, "id_cliente")
