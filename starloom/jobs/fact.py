"""Load the sales fact table by calendar year."""

import logging
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from starloom.functions.dates import in_years, month_keys, year_of
from starloom.jobs.audit import LoadAudit, LoadError, resolve_load_time, add_load_time
from starloom.operators.merging import sum_per_key, drop_zero_rows
from starloom.operators.ordered import range_partition_by_key
from starloom.operators.profiling import null_counts
from starloom.operators.pruning import within_span
from starloom.plans.fact import (
    FACT_COLUMNS,
    select_valid_lines,
    build_priced_lines,
    select_quarantined_lines,
)
from starloom.plans.star import CLOSING_DATE
from starloom.reports.sales import compute_monthly_totals
from starloom.runtime import checkpoint, run_concurrently, create_literal_df
from starloom.sources.operational import FolderSource, Source
from starloom.warehouse.revisions import read_current_fact
from starloom.warehouse.star import FACT, FACT_SORT_KEY, QUARANTINE, AGGREGATED_FACT
from starloom.warehouse.table import StagedWrite, Table, Warehouse

log = logging.getLogger(__name__)

ADDITIVE_MEASURES = ("quantidade_vendida", "valor_desconto", "valor_liquido")


class ExistingYearMode(StrEnum):
    """Write mode for a year that already has rows."""

    ERROR = "error"
    SKIP = "skip"
    APPEND = "append"
    REPLACE = "replace"


@dataclass(frozen=True)
class YearLoadResult:
    """Result of loading one year. ``action`` is loaded, skipped or empty.

    ``null_counts`` holds the null count per column in the extracted lines, before nulls are filled.
    """

    year: int
    action: str
    rows_before: int
    rows_after: int
    extracted_rows: int = 0
    rejected_rows: int = 0
    loaded_rows: int = 0
    null_counts: Mapping[str, int] = field(default_factory=dict)

    def audit(self) -> LoadAudit:
        """Return the row counts as a :class:`LoadAudit`."""
        return LoadAudit(
            FACT.name, self.extracted_rows, 0, self.rejected_rows, self.loaded_rows
        )


@dataclass(frozen=True)
class FactLoader:
    """Loads order lines into the fact table by year and quarantines invalid lines.

    Each load is staged and audited, then committed atomically for all its years. An interrupted
    load leaves the fact table unchanged and can be retried. Loads are idempotent per ``run_id``.

    ``null_discount_as_zero`` is saved in the fact table's metadata. Later loads and revisions use
    the saved value, and changing it requires recreating the table.
    """

    source: Source
    warehouse: Warehouse
    loaded_at: datetime | None = None
    null_discount_as_zero: bool | None = None
    strict_keys: bool = False

    def load(
        self,
        years: Collection[int],
        on_loaded: ExistingYearMode | str = ExistingYearMode.ERROR,
        *,
        recreate: bool = False,
        run_id: str | None = None,
        complete_if_empty: bool = False,
    ) -> list[YearLoadResult]:
        """Load the years in one pass over the source. ``recreate`` drops all stored years.

        A year with no lines remains pending for a later backfill, unless ``complete_if_empty``.
        """
        years, on_loaded = sorted(set(years)), ExistingYearMode(on_loaded)
        fact = self.warehouse.create(FACT)
        if run_id is not None and fact.notes.get("run_id") == run_id:
            return [YearLoadResult(**result) for result in fact.notes["loads"]]

        existing_counts = (
            Counter()
            if recreate
            else self._rows_per_year(fact.folders(month_keys(years)))
        )
        if existing_counts and on_loaded is ExistingYearMode.ERROR:
            raise LoadError(
                f"{FACT.name} already holds rows of these years: {dict(existing_counts)}"
            )
        skipped_years = (
            set(existing_counts) if on_loaded is ExistingYearMode.SKIP else set()
        )
        results = [
            YearLoadResult(
                year, "skipped", existing_counts[year], existing_counts[year]
            )
            for year in skipped_years
        ]
        if years_to_load := [year for year in years if year not in skipped_years]:
            retained_counts = (
                existing_counts if on_loaded is ExistingYearMode.APPEND else Counter()
            )
            loader = self._under_stored_rules(fact, recreate)
            results += loader._store(
                years_to_load,
                existing_counts,
                retained_counts,
                recreate,
                run_id,
                complete_if_empty,
            )
        for result in results:
            log.info("%s", result)
        return sorted(results, key=lambda result: result.year)

    def backfill(
        self, years_per_step: int | None = None, max_steps: int | None = None
    ) -> list[YearLoadResult]:
        """Load every source year that is not yet marked complete, oldest first.

        Each step reads the source once and commits separately, so smaller steps lose less work if
        interrupted. ``max_steps`` ends the run early; the next run resumes from there.
        """
        sale_years = (
            self.source["pedidos"].select(F.year("data_venda").alias("ano")).dropna()
        )
        complete_years = self.warehouse.create(FACT).notes.get("complete_years", [])
        pending = sorted(
            {year for (year,) in sale_years.distinct().collect()} - set(complete_years)
        )
        step_size = years_per_step or max(len(pending), 1)
        steps = [
            pending[start : start + step_size]
            for start in range(0, len(pending), step_size)
        ]
        load_step = partial(
            self.load, on_loaded=ExistingYearMode.REPLACE, complete_if_empty=True
        )
        return [result for years in steps[:max_steps] for result in load_step(years)]

    def _under_stored_rules(self, fact: Table, recreate: bool) -> "FactLoader":
        stored = counts_null_discount_as_zero(fact)
        requested = self.null_discount_as_zero
        if requested not in (None, stored) and fact.folders() and not recreate:
            raise LoadError(
                f"{FACT.name} was loaded with null_discount_as_zero={stored}"
            )
        return replace(
            self, null_discount_as_zero=stored if requested is None else requested
        )

    def _store(
        self,
        years: list[int],
        existing_counts: Counter,
        retained_counts: Counter,
        recreate: bool,
        run_id: str | None,
        complete_if_empty: bool,
    ) -> list[YearLoadResult]:
        """Commit the lines, appending to years in ``retained_counts`` and overwriting the rest."""
        fact = self.warehouse.table(FACT)
        quarantine = self.warehouse.create(QUARANTINE)
        staged_fact, staged_rejects, profiles = self._stage(years, fact, quarantine)
        staged_counts = self._rows_per_year(staged_fact.folders)
        results = [
            YearLoadResult(
                year,
                action="loaded" if staged_counts[year] else "empty",
                rows_before=existing_counts[year],
                rows_after=retained_counts[year] + staged_counts[year],
                loaded_rows=staged_counts[year],
                **profiles.get(year, {}),
            )
            for year in years
        ]
        for result in results:
            result.audit().verified()

        replaced_years = [year for year in years if year not in retained_counts]
        complete_years = [] if recreate else fact.notes.get("complete_years", [])
        newly_complete = set(years if complete_if_empty else profiles)
        fact_metadata = {
            "complete_years": sorted(
                set(complete_years) - set(replaced_years) | newly_complete
            ),
            "null_discount_as_zero": self.null_discount_as_zero,
            "rejects": list(staged_rejects.folders),
            "run_id": run_id,
            "loads": [asdict(result) for result in results],
        }
        # Rejects are confirmed once the fact table's metadata lists them. Drop any that an
        # interrupted load left behind for these years.
        orphaned = set(quarantine.notes.get("unconfirmed", ())) - set(
            fact.notes.get("rejects", ())
        )
        superseded = orphaned.intersection(quarantine.folders(years))
        quarantine_metadata = {
            "unconfirmed": sorted((orphaned - superseded).union(staged_rejects.folders))
        }
        quarantine.replace(
            staged_rejects,
            None if recreate else replaced_years,
            quarantine_metadata,
            dropping=superseded,
        )
        fact.replace(
            staged_fact, None if recreate else month_keys(replaced_years), fact_metadata
        )
        return results

    def _stage(
        self, years: list[int], fact: Table, quarantine: Table
    ) -> tuple[StagedWrite, StagedWrite, dict[int, dict]]:
        """Price the lines once, then stage both tables and count each year's lines and nulls."""
        priced_lines = checkpoint(
            build_priced_lines(
                _snapshot_source(self.source, years),
                years,
                null_discount_as_zero=self.null_discount_as_zero,
                strict_keys=self.strict_keys,
            )
        )
        if priced_lines.isEmpty():
            return StagedWrite(), StagedWrite(), {}
        loaded_at = resolve_load_time(self.loaded_at)
        staged_fact, staged_rejects, profiles = run_concurrently(
            self.warehouse.spark,
            lambda: fact.stage(
                add_load_time(select_valid_lines(priced_lines), loaded_at)
            ),
            lambda: quarantine.stage(
                add_load_time(select_quarantined_lines(priced_lines), loaded_at)
            ),
            lambda: _profile_years(priced_lines),
        )
        return staged_fact, staged_rejects, profiles

    def _rows_per_year(self, folders: Collection[str]) -> Counter:
        if not folders:
            return Counter()
        df = self.warehouse.table(FACT).read_folders(folders)
        return Counter(dict(count_rows_per_year(df).collect()))


def counts_null_discount_as_zero(fact: Table) -> bool:
    """Return whether the stored fact table treats a null order discount as zero."""
    return fact.notes.get("null_discount_as_zero", False)


def _snapshot_source(source: Source, years: list[int]) -> Source:
    """Snapshot the data these years need from a live database; return file sources unchanged."""
    tables = {name: source[name] for name in ("pedidos", "pedido_itens", "skus")}
    if all(df.inputFiles() for df in tables.values()):
        return tables
    orders = checkpoint(tables["pedidos"].where(in_years(col("data_venda"), years)))
    lines = checkpoint(tables["pedido_itens"].where(within_span(orders, "pedido")))
    return {
        "pedidos": orders,
        "pedido_itens": lines,
        "skus": checkpoint(tables["skus"]),
    }


def _profile_years(priced_lines: DataFrame) -> dict[int, dict]:
    profile = struct(
        count("*").alias("extracted_rows"),
        count("reason").alias("rejected_rows"),
        null_counts(FACT_COLUMNS).alias("null_counts"),
    )
    yearly_profiles = priced_lines.groupBy(year_of("ano_mes")).agg(profile)
    return {year: metrics.asDict() for year, metrics in yearly_profiles.collect()}


def count_rows_per_year(fact: DataFrame) -> DataFrame:
    """Return the ``count`` of stored rows per ``ano``, reading only file metadata."""
    return fact.groupBy(year_of("ano_mes").alias("ano")).count()


def aggregate_fact(warehouse: Warehouse) -> DataFrame:
    """Sum the fact table's additive measures by sort key, then store and return the result.

    Unit price, salesperson and group are non-additive, so they take their minimum. Sales that net
    to zero after a reversal are dropped. The result has its own table because the sums can exceed
    the range of the line-level columns.
    """
    partitioned = range_partition_by_key(
        read_current_fact(warehouse).drop("data_carga"), FACT_SORT_KEY
    )
    lines = partitioned.withColumn("merged_rows", lit(1))
    aggregated = sum_per_key(lines, FACT_SORT_KEY, [*ADDITIVE_MEASURES, "merged_rows"])
    table = warehouse.create(AGGREGATED_FACT)
    table.replace(
        table.stage(drop_zero_rows(aggregated, ADDITIVE_MEASURES), in_ranges=True)
    )
    return table.read().drop("ano_mes")


def fact_sales_load(
    spark: SparkSession, data_dir: str, year: int = CLOSING_DATE.year
) -> DataFrame:
    """Return the fact table after an initial load of one year."""
    warehouse = Warehouse.scratch(spark)
    FactLoader(FolderSource(spark, data_dir), warehouse).load([year])
    return warehouse.read(FACT).select(*FACT_COLUMNS)


def fact_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill in two runs (the oldest year, then the rest) and return monthly totals."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    FactLoader(source, warehouse).backfill(years_per_step=1, max_steps=1)
    FactLoader(source, warehouse).backfill()
    return compute_monthly_totals(warehouse.read(FACT))


def fact_period_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 2022, then load 2020 to 2025 in skip mode and return the outcome for each year."""
    warehouse = Warehouse.scratch(spark)
    loader = FactLoader(FolderSource(spark, data_dir), warehouse)
    loader.load([2022])
    results = loader.load(range(2020, 2026), ExistingYearMode.SKIP)
    outcomes = [(result.year, result.rows_before, result.action) for result in results]
    requested = create_literal_df(
        spark, outcomes, "ano int, rows_before bigint, action string"
    )
    row_counts = count_rows_per_year(warehouse.read(FACT)).withColumnRenamed(
        "count", "rows_after"
    )
    return requested.join(row_counts, "ano", "left").fillna({"rows_after": 0})


def fact_sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid lines from all years without loading the fact table."""
    quarantine = Warehouse.scratch(spark).create(QUARANTINE)
    quarantine.replace(
        add_load_time(
            select_quarantined_lines(build_priced_lines(FolderSource(spark, data_dir)))
        )
    )
    return quarantine.read().drop("data_carga", "ano")
