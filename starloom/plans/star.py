"""Star schema access for reports, either computed from the source or read from the warehouse."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.merging import latest_per_key
from starloom.plans import dimensions
from starloom.plans.calendar import calendar
from starloom.plans.fact import sales_fact
from starloom.sources.operational import FolderSource, Source
from starloom.warehouse import star
from starloom.warehouse.revisions import read_current_fact
from starloom.warehouse.table import TableSpec, Warehouse

# Fixed as-of date for the built-in queries, so that their results are reproducible.
CLOSING_DATE = date(2025, 12, 31)


class StarSchema(Protocol):
    """Table lookup by spec, returning the fact rows or one current row per dimension id."""

    def __getitem__(self, spec: TableSpec, /) -> DataFrame: ...


@dataclass(frozen=True)
class PlannedStar:
    """Star schema computed from the source as a full load of all years, without persisting it."""

    spark: SparkSession
    source: Source
    as_of: date

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "PlannedStar":
        """Create a star schema from the source tables in ``data_dir``, as of ``CLOSING_DATE``."""
        return cls(spark, FolderSource(spark, data_dir), CLOSING_DATE)

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        builders = {
            star.FACT: sales_fact,
            star.CUSTOMERS: dimensions.customers,
            star.SUPPLIERS: dimensions.suppliers,
            star.PRODUCTS: dimensions.products,
            star.PRODUCT_GROUPS: dimensions.product_groups,
            star.SALESPEOPLE: lambda source: dimensions.salespeople(source).drop(
                "label"
            ),
            star.CALENDAR: lambda _: calendar(self.spark, self.as_of),
        }
        return builders[spec](self.source)


@dataclass(frozen=True)
class StoredStarSchema:
    """Warehouse star schema with fact revisions applied and the latest row per dimension id."""

    warehouse: Warehouse

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        df = (
            read_current_fact(self.warehouse)
            if spec == star.FACT
            else self.warehouse.read(spec)
        )
        if spec in star.APPEND_ONLY_DIMENSIONS:
            df = latest_per_key(df, spec.sort_by, ["data_carga"]).drop("ano_mes")
        return df.drop("data_carga")
