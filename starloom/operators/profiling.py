"""Data quality checks that profile any number of columns in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    struct,
)

from starloom.functions.numbers import unsigned_max


def null_counts(columns: Sequence[str]) -> Column:
    """Build an aggregate that maps column names to null counts, omitting columns without nulls."""
    counts = array(*(count_if(col(name).isNull()) for name in columns))
    counts_by_column = map_from_arrays(lit(list(columns)), counts)
    return map_filter(counts_by_column, lambda _, count: count > 0)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and total row count for each column that contains nulls."""
    counts = df.agg(
        null_counts(df.columns).alias("nulls"), F.count("*").alias("row_count")
    )
    return counts.select(
        explode("nulls").alias("column_name", "null_count"), "row_count"
    )


def profile_unsigned_ranges(df: DataFrame, bit_widths: Mapping[str, int]) -> DataFrame:
    """Count the values in each column that are null, negative or too large for its bit width."""
    checks = (
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name) < 0).alias("below_count"),
            count_if(col(name) > unsigned_max(width)).alias("above_count"),
        )
        for name, width in bit_widths.items()
    )
    profile = df.agg(array(*checks).alias("checks")).select(inline("checks"))
    invalid_count = col("null_count") + col("below_count") + col("above_count")
    return profile.withColumn("passed", invalid_count == 0)
