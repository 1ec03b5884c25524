"""Pseudonymise names in a table and disambiguate colliding labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from starloom.functions.pseudonyms import pseudonym
from starloom.operators.ordered import scan, sum_before
from starloom.runtime import create_literal_df


def suffix_duplicate_labels(
    df: DataFrame, label_col: str, key: str, into: str
) -> DataFrame:
    """Append `` #n`` to the n-th occurrence of a label in key order, leaving the first as is."""
    indexed = scan(df, [label_col], [key], _earlier=sum_before(lit(1)))
    index = col("_earlier")
    suffix = when(index > 0, concat(lit(" #"), (index + 1).cast("string"))).otherwise(
        ""
    )
    return indexed.withColumn(into, concat(label_col, suffix)).drop("_earlier")


def pseudonymise(df: DataFrame, key: str, methods: Mapping[str, str]) -> DataFrame:
    """Pseudonymise each column with its configured method, suffixing collisions per column."""
    pseudonymised = df.withColumns(
        {name: pseudonym(col(name), method) for name, method in methods.items()}
    )
    for name in methods:
        pseudonymised = suffix_duplicate_labels(pseudonymised, name, key, into=name)
    return pseudonymised


def build_collision_report(
    df: DataFrame, name_col: str, methods: Sequence[str]
) -> DataFrame:
    """Return distinct label and collision counts for each pseudonymisation method."""
    labels = array(*(pseudonym(col(name_col), method) for method in methods))
    labels_by_method = map_from_arrays(lit(list(methods)), labels)
    rows_per_label = col("count")
    stats = (
        df.select(explode(labels_by_method).alias("method", "label"))
        .groupBy("method", "label")
        .count()
        .groupBy("method")
        .agg(
            F.sum(rows_per_label).alias("people"),
            count("*").alias("labels"),
            count_if(rows_per_label > 1).alias("colliding_labels"),
            F.sum(rows_per_label - 1).alias("suffixed_rows"),
            F.max(rows_per_label).alias("largest_group"),
        )
    )
    methods_df = create_literal_df(
        df.sparkSession, [(method,) for method in methods], "method string"
    )
    return methods_df.join(broadcast(stats), "method", "left").fillna(0)
