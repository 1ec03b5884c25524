"""Shared helpers for the corpus operators: table access, the word pattern and document keys.

Documents have ``doc_id`` and ``text`` columns. Operators read only the columns they specify, so
other columns may have any name. Operators that return documents preserve every input column,
unless they add a column with the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    lit,
    log2,
    nullif,
    sequence,
    size,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from starloom.functions.binding import let
from starloom.operators.merging import top_per_key
from starloom.operators.skew import salted_join
from starloom.runtime import checkpoint

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_COLUMNS = ["rank", "version"]
_NULL_ID_RANK = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``, which identify and order documents without unique ids.

    Documents are ordered by id, nulls last, and then by text hash. Rows with the same id and text
    share a key and are treated as duplicates of one document.
    """
    rank = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK))
    return [rank.alias("rank"), xxhash64("text").alias("version")]


def rank_to_doc_id(rank: Column) -> Column:
    """Convert a rank back to its ``doc_id``."""
    return nullif(rank, lit(_NULL_ID_RANK))


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the ``DOCUMENT_KEY_COLUMNS`` and row ``count`` of each duplicated document."""
    return checkpoint(df.groupBy(*DOCUMENT_KEY_COLUMNS).count().where(col("count") > 1))


def join_documents(
    df: DataFrame, lookup_df: DataFrame, duplicate_keys: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup with one row per document, salting heavily duplicated keys.

    ``duplicate_keys`` must be materialised and hold each duplicated join key with its ``count``.
    Duplicate rows are indistinguishable, so they are salted by their source partition id.
    """
    join_keys = duplicate_keys.drop("count").columns
    if duplicate_keys.isEmpty():
        return df.join(lookup_df, join_keys, how)
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return salted_join(
        tagged_df, lookup_df, join_keys, ["_origin"], how, duplicate_keys
    ).drop("_origin")


def join_documents_deduplicated(
    df: DataFrame, lookup_df: DataFrame, duplicate_keys: DataFrame
) -> DataFrame:
    """Run an inner :func:`join_documents` with one row per key. Only duplicates shuffle twice."""
    if duplicate_keys.isEmpty():
        return df.join(lookup_df, DOCUMENT_KEY_COLUMNS)
    unique_df = join_documents(
        df,
        lookup_df.join(duplicate_keys, DOCUMENT_KEY_COLUMNS, "left_anti"),
        duplicate_keys,
    )
    duplicates_df = join_documents(
        df,
        lookup_df.join(duplicate_keys, DOCUMENT_KEY_COLUMNS, "left_semi"),
        duplicate_keys,
    )
    return unique_df.unionByName(
        top_per_key(duplicates_df, DOCUMENT_KEY_COLUMNS, [col("rank")])
    )


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct, adding or replacing the given columns."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array in log(n) passes."""

    def add_shifted(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - offset)))

    def compute_prefix_sums(array: Column) -> Column:
        last_step = log2(size(array) + 1).cast("int")
        return aggregate(sequence(lit(0), last_step), array, add_shifted)

    return let(numbers, compute_prefix_sums)
