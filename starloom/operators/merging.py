"""Per-key reductions. Each reduces map-side before the shuffle, which keeps hot keys cheap."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, desc, struct, when
from pyspark.sql.types import NumericType


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1.

    Spark applies a row-number limit of up to 1,000 within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def top_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(rows, key, order_by, 1, "_place").drop("_place")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Later ``version`` columns break ties."""
    return top_per_key(rows, key, [desc(name) for name in version])


def sum_per_key(
    rows: DataFrame, key: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate to one row per key, summing measures and taking the minimum of other columns.

    By default, every numeric non-key column is a measure.
    """
    fields = [field for field in rows.schema if field.name not in key]
    if measures is None:
        measures = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
    agg_exprs = (
        (F.sum if f.name in measures else F.min)(f.name).alias(f.name) for f in fields
    )
    return rows.groupBy(*key).agg(*agg_exprs).select(*rows.columns)


def drop_zero_rows(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop rows whose measures are all 0, such as a sale netted against its reversal."""
    return rows.where(reduce(or_, (col(name) != 0 for name in measures)))


def compare_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Full outer join two tables on a unique key, returning ``old`` and ``new`` structs.

    A struct is null if its table lacks the key. For keys in both, ``changed`` lists the columns
    that differ.
    """
    columns = [name for name in new_df.columns if name != key]
    joined = old_df.select(key, struct(*columns).alias("old")).join(
        new_df.select(key, struct(*columns).alias("new")), key, "full"
    )
    before, after = col("old"), col("new")
    in_both = before.isNotNull() & after.isNotNull()
    changed = (
        when(in_both & ~before[name].eqNullSafe(after[name]), name) for name in columns
    )
    return joined.withColumn("changed", array_compact(array(*changed)))
