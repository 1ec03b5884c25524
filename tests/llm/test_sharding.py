"""Tests that sharding is balanced and deterministic, and assigns contiguous slots."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq

from starloom.llm.queries import byte_balanced_shards
from starloom.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_dicts,
)
from tests.support import get_physical_plan, collect_sorted_rows


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_balances_bytes_and_splits_only_groups_larger_than_a_shard(spark):
    rng = Random(4)
    texts = [random_text(rng, rng.randrange(1, 40)) for _ in range(2000)]
    hot_text = random_text(rng, 20)
    docs = documents(spark, enumerate([*texts, *texts, *[hot_text] * 2000]))
    columns = ["row.doc_id", "row.text", "shard", "slot", "size"]
    assignments = assign_shards(docs, ShardingConfig(5)).select(columns)
    rows = collect_dicts(assignments)
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in rows:
        shard_sizes[row["shard"]] += row["size"]
        shards_by_text[row["text"]].add(row["shard"])
    assert_contiguous_slots(rows)
    assert len(rows) == 6000 and sorted(shard_sizes) == list(range(5))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        hot_text
    ]

    rerun_df = assign_shards(docs.repartition(7), ShardingConfig(5)).select(
        "row.doc_id", "shard", "slot"
    )
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(
        assignments.drop("text", "size")
    )


def test_splits_duplicate_rows_exceeding_shard_size(spark):
    rng = Random(6)
    rows = [
        *enumerate(random_text(rng, 20) for _ in range(4000)),
        *[(None, random_text(rng, 30))] * 2000,
    ]
    docs = documents(spark, rows)
    columns = ["row.doc_id", "shard", "slot", "size"]
    assignments = assign_shards(docs, ShardingConfig(5)).select(columns).toArrow()
    shard_sizes = Counter()
    for row in assignments.to_pylist():
        shard_sizes[row["shard"]] += row["size"]
    assert_contiguous_slots(assignments.to_pylist())
    assert len(assignments) == 6000 and len(shard_sizes) == 5
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
    rerun_df = assign_shards(docs.repartition(7), ShardingConfig(5))
    assert collect_sorted_rows(rerun_df.select(columns)) == collect_sorted_rows(
        assignments
    )


def test_query_shards_edge_case_rows_with_one_shuffle(spark, folder_of):
    shards_df = byte_balanced_shards(spark, folder_of(edge_case_rows()))
    assert get_physical_plan(shards_df).count(") Exchange") == 1
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in edge_case_rows()]
    assert collect_sorted_rows(
        shards_df.select("doc_id", "size", "text_crc32")
    ) == sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert_contiguous_slots(collect_dicts(shards_df))


def test_query_computes_checksums_after_shuffle(spark, folder_of):
    plan = get_physical_plan(byte_balanced_shards(spark, folder_of(edge_case_rows())))
    before_shuffle, after_shuffle = plan.split(") Exchange")
    assert "crc32(" not in before_shuffle and "crc32(" in after_shuffle


def test_writes_each_shard_in_slot_order(spark, tmp_path):
    rng = Random(5)
    docs = documents(spark, [(n, random_text(rng, 5)) for n in range(300)])
    write_shards(docs, ShardingConfig(2), str(tmp_path / "shards"))
    for shard in range(2):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
