"""Load timestamps and row count reconciliation shared by all loads."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


class LoadError(RuntimeError):
    """Raised when a load is rejected or its row counts do not reconcile."""


@dataclass(frozen=True)
class LoadAudit:
    """Row counts for one load, from extraction to storage.

    ``stored_rows`` counts the rows in the files written by the load, and ``table_rows`` counts the
    whole table afterwards. ``colliding_labels`` is set by loads that pseudonymise.
    """

    table_name: str
    source_rows: int
    duplicate_rows: int
    rejected_rows: int
    stored_rows: int
    table_rows: int | None = None
    colliding_labels: int | None = None

    @property
    def processed_rows(self) -> int:
        """The source row count, excluding duplicate and rejected rows."""
        return self.source_rows - self.duplicate_rows - self.rejected_rows

    def verified(self) -> "LoadAudit":
        """Return this audit, raising if the row counts do not reconcile. Call before publishing."""
        if self.stored_rows != self.processed_rows:
            raise LoadError(f"row counts don't add up: {self}")
        return self


def resolve_load_time(loaded_at: datetime | None = None) -> datetime:
    """Return ``loaded_at``, defaulting to the current UTC time."""
    return loaded_at or datetime.now(UTC)


def add_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the load timestamp column, ``data_carga``."""
    return df.withColumn("data_carga", lit(resolve_load_time(loaded_at)))
