"""Byte-balanced sharding using histogram sort.

Rows are ordered by text hash, then by id hash. Each round splits every key range that contains an
unresolved splitter into 256 buckets, computes exact cumulative byte and row counts, and narrows the
range. The search uses only keys and sizes; full rows are shuffled once, after the last round. The
counts also give each task its starting slot, so several tasks can number one shard in parallel.

Identical texts sort together and share a shard unless their total size exceeds one. Null text
counts as zero bytes. Every row is assigned a shard, including rows with a null id. Rows with the
same id and text also stay together; if they exceed a shard, their keys are salted with a row number
and the search is rerun. Shards may be empty if there are few documents or one exceeds a shard.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    text_or_empty,
    unpack_row,
    pack_row,
)
from starloom.operators.ordered import number_rows
from starloom.operators.skew import split_by_hot_keys
from starloom.runtime import checkpoint, get_shuffle_partitions

ROW_OVERHEAD_BYTES = 16
_TEXT_BITS, _ID_BITS, _PROBE_BITS = 40, 16, 8


@dataclass(frozen=True)
class ShardingConfig:
    """Shard count and balance settings.

    A boundary may deviate from its target by ``tolerance`` times the shard size, or by half the size
    of the document or group of identical texts at that boundary. Groups larger than
    ``max_group_share`` of a shard are split.
    """

    shards: int
    tolerance: float = 0.001
    max_group_share: float = 1.0

    def __post_init__(self):
        if self.shards < 1:
            raise ValueError("there must be at least one shard")


class KeyOffset(NamedTuple):
    """A key with the exact cumulative byte and row counts of all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


def assign_shards(docs: DataFrame, config: ShardingConfig) -> DataFrame:
    """Return each row's ``shard``, contiguous zero-based ``slot``, ``size`` and ``row`` struct."""
    rank, version = document_key()
    row_size = octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    keyed_df = docs.select(
        pack_row(),
        _build_shard_key(version, rank),
        row_size.alias("size"),
        rank,
        version,
    )

    partitions_per_shard = ceil(
        get_shuffle_partitions(docs.sparkSession) / config.shards
    )
    boundaries, hot_keys = find_range_boundaries(keyed_df, config, partitions_per_shard)
    if hot_keys:
        keyed_df = _salt_hot_keys(keyed_df, hot_keys)
        boundaries, _ = find_range_boundaries(keyed_df, config, partitions_per_shard)
    slot_offsets = [
        boundary.rows_below
        - boundaries[partition_id - partition_id % partitions_per_shard].rows_below
        for partition_id, boundary in enumerate(boundaries)
    ]
    row_index = (
        row_number().over(Window.partitionBy("part").orderBy("key", "rank", "version"))
        - 1
    )
    return (
        keyed_df.withColumn(
            "part",
            _binary_search_floor([boundary.key for boundary in boundaries], col("key")),
        )
        .repartitionById(len(boundaries), "part")
        .select(
            (col("part") / partitions_per_shard).cast("int").alias("shard"),
            (get(_long_array(slot_offsets), "part") + row_index).alias("slot"),
            "size",
            "row",
        )
    )


def write_shards(docs: DataFrame, config: ShardingConfig, folder: str) -> None:
    """Write Parquet partitioned by shard. A shard's files, sorted by name, are in slot order.

    Existing ``shard`` and ``slot`` columns are overwritten.
    """
    sharded_df = assign_shards(docs, config)
    output_df = unpack_row(sharded_df, shard=col("shard"), slot=col("slot"))
    output_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_range_boundaries(
    df: DataFrame, config: ShardingConfig, partitions_per_shard: int = 1
) -> tuple[list[KeyOffset], set[int]]:
    """Find the start key of each range partition, given rows with ``key`` and ``size`` columns.

    Also returns the hot keys (at most one per range): keys shared by multiple rows that are too
    large to keep together. Each round collects at most 256 counts per range, regardless of row count.
    """
    sizes_df = checkpoint(df.select("key", "size"))
    hot_keys = set()
    num_ranges = config.shards * partitions_per_shard
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 0
    shard_bytes = total_bytes / config.shards
    target_offsets = [
        total_bytes * range_id / num_ranges for range_id in range(num_ranges)
    ]
    splitters = [KeyOffset(0, 0, 0)] * num_ranges
    unresolved = dict.fromkeys(
        range(1, num_ranges) if total_bytes else (), KeyOffset(0, 0, 0)
    )
    bucket_bits = _TEXT_BITS + _ID_BITS
    while unresolved:
        bucket_bits -= _PROBE_BITS
        histograms = _compute_bucket_offsets(
            sizes_df, set(unresolved.values()), bucket_bits
        )
        next_unresolved = {}
        for range_id, start in unresolved.items():
            target, probes = target_offsets[range_id], histograms[start]
            upper_index = bisect_right(
                probes, target, key=lambda probe: probe.bytes_below
            )
            low = probes[upper_index - 1]
            high = probes[upper_index]
            splitters[range_id] = nearest = min(
                low, high, key=lambda p: abs(p.bytes_below - target)
            )
            within_tolerance = (
                abs(nearest.bytes_below - target)
                <= config.tolerance * shard_bytes / partitions_per_shard
            )
            is_oversized = (
                high.bytes_below - low.bytes_below
                > config.max_group_share * shard_bytes
            )
            is_splittable = high.rows_below - low.rows_below > 1 and (
                bucket_bits > _ID_BITS or is_oversized
            )
            in_oversized_group = bucket_bits < _ID_BITS
            if (
                not within_tolerance
                and bucket_bits
                and (is_splittable or in_oversized_group)
            ):
                next_unresolved[range_id] = low
            elif not within_tolerance and is_splittable:
                hot_keys.add(low.key)
        unresolved = next_unresolved
    return sorted(splitters), hot_keys


def _build_shard_key(version: Column, row_id: Column) -> Column:
    text_hash_prefix = shiftleft(shiftrightunsigned(version, 64 - _TEXT_BITS), _ID_BITS)
    return (
        text_hash_prefix + shiftrightunsigned(xxhash64(row_id), 64 - _ID_BITS)
    ).alias("key")


def _salt_hot_keys(keyed_df: DataFrame, hot_keys: set[int]) -> DataFrame:
    """Salt the hot keys by rebuilding them from the row number instead of the document id."""
    regular_df, hot_df = split_by_hot_keys(keyed_df, "key", sorted(hot_keys))
    salted_key = _build_shard_key(col("version"), col("row_num"))
    return regular_df.union(
        number_rows(hot_df, DOCUMENT_KEY_COLUMNS)
        .withColumn("key", salted_key)
        .drop("row_num")
    )


def _compute_bucket_offsets(
    sizes_df: DataFrame, starts: set[KeyOffset], bucket_bits: int
) -> dict[KeyOffset, list[KeyOffset]]:
    """Split each range into buckets of 2**bucket_bits keys and return the non-empty ones' offsets."""
    range_bits = bucket_bits + _PROBE_BITS
    in_ranges = shiftright("key", range_bits).isin(
        [start.key >> range_bits for start in starts]
    )
    bucket_key = shiftleft(shiftright("key", bucket_bits), bucket_bits)
    totals_df = (
        sizes_df.where(in_ranges).groupBy(bucket_key).agg(F.sum("size"), count("*"))
    )
    buckets = sorted(totals_df.collect())
    histograms = {}
    for start in starts:
        end = start.key + (1 << range_bits)
        range_buckets = buckets[
            bisect_left(buckets, (start.key,)) : bisect_left(buckets, (end,))
        ]
        keys, byte_counts, row_counts = zip(*range_buckets)
        bytes_below = accumulate(byte_counts, initial=start.bytes_below)
        rows_below = accumulate(row_counts, initial=start.rows_below)
        histograms[start] = list(map(KeyOffset, (*keys, end), bytes_below, rows_below))
    return histograms


def _binary_search_floor(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last element that is at most ``value``, using binary search."""
    values_array = _long_array(sorted_values)
    steps = lit(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))]
    )
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(values_array, index + step) <= value, index + step
        ).otherwise(index),
    )


def _long_array(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")
