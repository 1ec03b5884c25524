"""Clean and deduplicate raw master data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, startswith

from starloom.functions.text import clean
from starloom.operators.merging import top_per_key
from starloom.operators.skew import join_lookup


def clean_text(df: DataFrame) -> DataFrame:
    """Trim every string column and replace its nulls with empty strings."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns({name: clean(col(name)) for name in string_cols})


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns ascending with nulls last."""
    order_by = [asc_nulls_last(name) for name in df.columns if name not in key]
    return top_per_key(df, key, order_by) if order_by else df.distinct()


def clean_master_data(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, choosing rows deterministically by raw values, then clean the text."""
    return clean_text(deduplicate_by_key(df, [key]))


def get_min_text_candidates(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return the distinct strings per key that could sort first after a suffix is appended.

    These are the minimum string and a chain of longer strings it prefixes: "Azul" sorts before
    "Azul Claro", but "Azul M" sorts after "Azul Claro M". Joining to these instead of to all rows
    limits join fan-out on heavily duplicated keys. Keys with only null values are omitted.
    """
    # 0xFF never occurs in UTF-8, so appending it sorts a string after all strings it prefixes.
    encoded = col(text_col).cast("binary")
    longest = df.groupBy(key).agg(
        F.min(concat(encoded, lit(b"\xff"))).alias("_longest")
    )
    candidates = join_lookup(
        df.select(key, text_col).distinct(), longest, [key], "inner"
    )
    return candidates.where(startswith("_longest", encoded)).drop("_longest")
