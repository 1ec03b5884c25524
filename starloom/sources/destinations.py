"""Append-only destinations for exporting warehouse data to external stores."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from starloom.operators.ordered import sort_by_range
from starloom.operators.skew import materialize_distinct_keys, join_lookup
from starloom.runtime import checkpoint, create_literal_df
from starloom.sources.files import make_folder
from starloom.sources.operational import JdbcSource, conform_to_schema
from starloom.sources.targets import TargetTable, WritePolicy

log = logging.getLogger(__name__)


class StaleRowsError(RuntimeError):
    """The destination has rows the warehouse has since replaced, so inserting would double-count."""


class Destination(Protocol):
    """An external store of tables or collections."""

    def create(self, target: TargetTable) -> None:
        """Create the table if it does not exist, preserving any existing rows."""

    def append(self, df: DataFrame, target: TargetTable) -> None:
        """Append rows to the table."""

    def read(self, target: TargetTable) -> DataFrame:
        """Read the rows as stored. The store may not have applied the write policy yet."""


@dataclass(frozen=True)
class JdbcDestination:
    """Writes batched JDBC inserts over at most ``database.connections`` connections.

    With ``merge_tree``, tables are created with MergeTree DDL so that the database handles sorting,
    partitioning and merging. Otherwise, plain tables are created.
    """

    database: JdbcSource
    batch_size: int = 10_000
    merge_tree: bool = False

    def create(self, target: TargetTable) -> None:
        if self.merge_tree:
            self.database.execute(target.create_statement())
        else:
            self.append(
                create_literal_df(self.database.spark, [], target.schema), target
            )

    def append(self, df: DataFrame, target: TargetTable) -> None:
        write_options = {
            "batchsize": self.batch_size,
            "numPartitions": self.database.connections,
        }
        writer = df.write.format("jdbc").options(
            **{**write_options, **self.database.options}
        )
        writer.save(mode="append", url=self.database.url, dbtable=target.name)

    def read(self, target: TargetTable) -> DataFrame:
        return self.database.read_table(target.name, target.schema)


@dataclass(frozen=True)
class ConnectorDestination:
    """Writes to any store with a Spark connector, such as a document database.

    ``name_option`` is the connector option that takes the table name.
    """

    spark: SparkSession
    format: str
    name_option: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self, target: TargetTable) -> None:
        self.append(create_literal_df(self.spark, [], target.schema), target)

    def append(self, df: DataFrame, target: TargetTable) -> None:
        df.write.format(self.format).options(**self._options(target)).save(
            mode="append"
        )

    def read(self, target: TargetTable) -> DataFrame:
        reader = self.spark.read.format(self.format).schema(target.schema)
        return reader.options(**self._options(target)).load()

    def _options(self, target: TargetTable) -> dict[str, str]:
        return {**self.options, self.name_option: target.name}


@dataclass(frozen=True)
class FolderDestination:
    """Writes each table to a ``parquet`` or ``json`` subfolder with its partitioning and sort key."""

    spark: SparkSession
    path: str
    format: str = "parquet"

    def create(self, target: TargetTable) -> None:
        make_folder(self.spark, f"{self.path}/{target.name}")

    def append(self, df: DataFrame, target: TargetTable) -> None:
        partition_by = ["ano_mes"] if target.month_column else []
        writer = sort_by_range(df, [*partition_by, *target.sort_key]).write.options(
            **MICROSECOND_TIMESTAMP_OPTIONS
        )
        writer.save(f"{self.path}/{target.name}", self.format, "append", partition_by)

    def read(self, target: TargetTable) -> DataFrame:
        reader = self.spark.read.options(**MICROSECOND_TIMESTAMP_OPTIONS)
        df = reader.load(f"{self.path}/{target.name}", self.format, target.schema)
        return conform_to_schema(df, target.schema)


@dataclass(frozen=True)
class RetryingWriter:
    """Writes rows to a destination, retrying on failure.

    Inserts into an external system are not atomic, so each attempt first excludes rows already
    written, respecting duplicate counts (``EXCEPT ALL``). This also makes writes idempotent.
    """

    destination: Destination
    retries: int = 3
    pause_seconds: float = 5.0

    def deliver(
        self,
        df: DataFrame,
        target: TargetTable,
        scope: Column | None = None,
        *,
        whole_scope: bool = False,
    ) -> int:
        """Insert the rows missing from the target table and return the number inserted.

        ``scope`` is a predicate that all input rows must satisfy; it avoids a full table scan.
        With ``whole_scope``, raise ``StaleRowsError`` if the table has other rows in that scope.
        """
        df = conform_to_schema(df, target.schema)
        for _ in range(self.retries):
            try:
                return self._insert_missing(df, target, scope, whole_scope)
            except (Py4JError, PySparkException, OSError) as error:
                log.warning(
                    "delivery to %s failed; trying again: %s", target.name, error
                )
                time.sleep(self.pause_seconds)
        return self._insert_missing(df, target, scope, whole_scope)

    def read(self, target: TargetTable) -> DataFrame:
        """Read the target table with its write policy applied."""
        return target.resolve(self.destination.read(target))

    def _insert_missing(
        self,
        df: DataFrame,
        target: TargetTable,
        scope: Column | None,
        whole_scope: bool,
    ) -> int:
        self.destination.create(target)
        existing = self.destination.read(target)
        if scope is not None:
            existing = existing.where(scope)
        if not existing.isEmpty():
            if target.policy is WritePolicy.SUM:
                df, existing = _filter_mismatched_sums(df, existing, target)
            if whole_scope and (stale_count := existing.exceptAll(df).count()):
                raise StaleRowsError(
                    f"{target.name} has {stale_count} outdated rows where {scope}"
                )
            df = df.exceptAll(existing)
        # Checkpoint before inserting, or a retried task would treat its own writes as existing rows.
        missing = checkpoint(df)
        if count := missing.count():
            self.destination.append(missing, target)
        return count


def _filter_mismatched_sums(
    incoming: DataFrame, existing: DataFrame, target: TargetTable
) -> tuple[DataFrame, DataFrame]:
    """Drop keys with matching sums from both inputs, since the store may have merged their rows.

    Identical rows cancel out first, so the expensive aggregation runs only on the remaining keys.
    """
    signed = incoming.withColumn("_sign", lit(1)).union(
        existing.withColumn("_sign", lit(-1))
    )
    count_diffs = signed.groupBy(*incoming.columns).agg(
        F.sum("_sign").alias("_surplus")
    )
    incoming, existing = _filter_to_unmatched_keys(
        count_diffs.where("_surplus <> 0"), incoming, existing, target
    )
    expected = target.resolve(incoming)
    actual = target.resolve(existing)
    unmatched = (
        expected.union(actual).groupBy(*expected.columns).count().where("count = 1")
    )
    return _filter_to_unmatched_keys(unmatched, incoming, existing, target)


def _filter_to_unmatched_keys(
    unmatched: DataFrame, incoming: DataFrame, existing: DataFrame, target: TargetTable
) -> tuple[DataFrame, DataFrame]:
    keys = materialize_distinct_keys(unmatched.select(*target.sort_key))
    if keys.isEmpty():
        return incoming.limit(0), existing.limit(0)
    return tuple(
        join_lookup(df, keys, target.sort_key, "left_semi")
        for df in (incoming, existing)
    )
