"""Table definitions for external stores: schema, write policy, sort key and partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from starloom.functions.dates import SHOP_TIME_ZONE
from starloom.operators.merging import latest_per_key, sum_per_key, drop_zero_rows

# Maps Spark SQL types to their equivalents in MergeTree column stores.
_STORE_TYPES = {
    "smallint": "Int16",
    "int": "Int32",
    "bigint": "Int64",
    "string": "String",
    "date": "Date32",
    "timestamp": f"DateTime64(6, '{SHOP_TIME_ZONE}')",
    "timestamp_ntz": "DateTime64(6)",
}


class WritePolicy(StrEnum):
    """How inserted rows with the same sort key are handled."""

    APPEND = "append"
    REPLACE = "replace"
    SUM = "sum"


@dataclass(frozen=True)
class TargetTable:
    """An insert-only table in an external store.

    ``REPLACE`` keeps the row with the highest ``version`` per sort key. ``SUM`` sums ``measures``
    per sort key and drops rows whose sums are all zero. If ``month_column`` is set, the table is
    partitioned by that column's month, which is also stored in ``ano_mes``.
    """

    name: str
    schema: str
    sort_key: Sequence[str]
    policy: WritePolicy = WritePolicy.APPEND
    month_column: str | None = None
    version: Sequence[str] = ()
    measures: Sequence[str] = ()

    def resolve(self, df: DataFrame) -> DataFrame:
        """Apply the write policy in Spark, since the store may merge rows later or not at all."""
        if self.policy is WritePolicy.REPLACE:
            return latest_per_key(df, self.sort_key, self.version)
        if self.policy is WritePolicy.SUM:
            return drop_zero_rows(
                sum_per_key(df, self.sort_key, self.measures), self.measures
            )
        return df

    def create_statement(self) -> str:
        """Build the ``CREATE TABLE IF NOT EXISTS`` statement for a MergeTree store."""
        engines = {
            WritePolicy.APPEND: "MergeTree",
            WritePolicy.REPLACE: f"ReplacingMergeTree({''.join(self.version[:1])})",
            WritePolicy.SUM: f"SummingMergeTree(({', '.join(self.measures)}))",
        }
        columns = ",\n".join(map(_column_definition, StructType.fromDDL(self.schema)))
        partition_clause = (
            f"PARTITION BY toYYYYMM({self.month_column})\n" if self.month_column else ""
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} (\n{columns}\n)\n"
            f"ENGINE = {engines[self.policy]}\n{partition_clause}ORDER BY ({', '.join(self.sort_key)})"
        )


def _column_definition(column: StructField) -> str:
    spark_type = column.dataType.simpleString()
    return f"    {column.name} {_STORE_TYPES.get(spark_type, spark_type.capitalize())}"
