"""Utilities for detecting hot keys and handling data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from starloom.runtime import checkpoint, get_shuffle_partitions

HOT_KEY_MIN_ROWS = 10_000
MAX_BROADCAST_BYTES = 32 * 2**20
_SAMPLES_PER_HOT_KEY = 50
_ROWS_PER_SALT = 64
_SEQUENCE_BLOCK_SIZE = 10_000


def find_hot_keys(df: DataFrame, key: str, min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Find keys with roughly ``min_rows`` rows or more. Use only to choose a plan, not for results.

    Returns at most four keys per shuffle partition, most frequent first. Any key beyond that limit
    has less than a quarter of an average partition's rows and needs no skew handling.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = df.select(key).dropna().sample(fraction, seed=0).groupBy(key).count()
    hot_counts = counts.where(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    return [
        row[key] for row in hot_counts.take(4 * get_shuffle_partitions(df.sparkSession))
    ]


def split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with regular keys (including null) and rows with hot keys."""
    if not hot_keys:
        return df, df.limit(0)
    is_hot = col(key).isin(*hot_keys)
    return df.where(col(key).isNull() | ~is_hot), df.where(is_hot)


def broadcast_join_hot_keys(
    df: DataFrame, lookup: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    """Inner join to ``lookup``, using a broadcast join for hot keys to avoid shuffling their rows.

    ``lookup`` must have at most one row per key, which limits the broadcast to one row per hot key.
    """
    regular_df, hot_df = split_by_hot_keys(df, key, hot_keys)
    _, hot_lookup = split_by_hot_keys(lookup, key, hot_keys)
    return regular_df.join(lookup, key).unionByName(
        hot_df.join(broadcast(hot_lookup), key)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join to an aggregate
    on the same key does not qualify. A null-safe join shuffles on derived keys, so it always does.
    As in grouping, null keys match each other. Spark still broadcasts ``lookup`` if it is small.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the most frequent keys to spread them across tasks.

    Hot-key rows are salted by a hash of ``salt_by``, and their lookup row is replicated per salt.
    The number of salted keys is capped at the shuffle partition count, which bounds the broadcast
    key list and leaves no unsalted key larger than an average partition. Pass ``counts`` if each
    key's row ``count`` is already known; otherwise the keys of ``df`` are scanned again.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(*on).count() if counts is None else counts
    top_keys = counts.where(col("count") > _ROWS_PER_SALT).orderBy(desc("count"), *on)
    num_salts = least(ceil(col("count") / _ROWS_PER_SALT), lit(4 * num_partitions))
    hot_keys = broadcast(
        checkpoint(
            top_keys.limit(num_partitions).select(*on, num_salts.alias("_salts"))
        )
    )
    return _join_on_salt(
        join_lookup(df, hot_keys, on),
        join_lookup(lookup, hot_keys, on),
        on,
        salt_by,
        how,
    )


def salted_join_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Sequence,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like :func:`salted_join`, for keys from :func:`find_hot_keys`. Uses a plain join if none."""
    if not hot_keys:
        return df.join(lookup, key, how)
    num_salts = when(
        col(key).isin(*hot_keys), 4 * get_shuffle_partitions(df.sparkSession)
    )
    join_inputs = (side.withColumn("_salts", num_salts) for side in (df, lookup))
    return _join_on_salt(*join_inputs, [key], salt_by, how)


def _join_on_salt(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on key and salt. Both sides hold the key's salt count in ``_salts`` (null means 1)."""
    num_salts = coalesce("_salts", lit(1))
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_by), num_salts)).drop("_salts")
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    ).drop("_salts")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def materialize_distinct_keys(
    keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the distinct keys and add a broadcast hint if they are small enough.

    Spark only learns a derived table's size once it is already shuffling the other side of the
    join. Measuring first avoids that shuffle when looking up a few keys in a very large table.
    """
    distinct_keys = checkpoint(keys.distinct())
    (size_bytes,) = distinct_keys.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (
        broadcast(distinct_keys)
        if (size_bytes or 0) <= max_broadcast_bytes
        else distinct_keys
    )


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` from 1 to ``stop``, splitting long runs across tasks."""
    block_starts = sequence(lit(1), stop, lit(_SEQUENCE_BLOCK_SIZE))
    blocks = df.where(stop >= 1).withColumn("_start", explode(block_starts))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(df.sparkSession), *blocks.columns
    )
    block_values = sequence(
        "_start", least(col("_start") + (_SEQUENCE_BLOCK_SIZE - 1), stop)
    )
    return repartitioned.withColumn(output_col, explode(block_values)).drop("_start")
