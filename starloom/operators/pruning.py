"""Prune a large table to the rows that can match another, using range and Bloom filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from starloom.operators.skew import join_lookup

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. The false
# positive rate is about 1% with 5 million keys and about 20% with 20 million.
_FILTER_WORDS = 2**20


def within_span(
    rows: DataFrame, name: str, per: Sequence[str] = (), *, open_ended: bool = False
) -> Column:
    """Build a pushdown predicate that limits a column to its min/max range in ``rows``.

    With ``per``, each group gets its own range. Those columns must have low cardinality, such as
    broker partitions. An ``open_ended`` range has no upper bound.
    """
    predicates = []
    for *group_values, low, high in (
        rows.groupBy(*per).agg(F.min(name), F.max(name)).collect()
    ):
        predicate = col(name) >= low if open_ended else col(name).between(low, high)
        for column, value in zip(per, group_values):
            predicate &= col(column) == value
        predicates.append(predicate)
    return _any_of(predicates or [lit(False)])


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR conditions as a balanced tree; a chain of thousands would overflow the planner's stack."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def bloom_filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match ``keys``, plus some false positives, without shuffling them."""
    return _join_bloom_filter(rows, keys, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Perform an exact, null-safe anti join against ``keys``.

    The rows are read twice, but only Bloom filter matches are shuffled for the exact check.
    """
    false_positives = join_lookup(
        bloom_filter_by_keys(rows, keys), keys, keys.columns, "left_anti"
    )
    return _join_bloom_filter(rows, keys, "left_anti").union(false_positives)


def _join_bloom_filter(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join the rows to a broadcast Bloom filter in which each key sets three bits of one word."""
    # Hashes depend on the data type, so cast both sides to the key types of `rows`.
    digest = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in keys.columns)
    )
    word_index = pmod(digest, lit(_FILTER_WORDS))
    mask = lit(0)
    for shift in (40, 46, 52):
        bit_index = shiftright(digest, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)
