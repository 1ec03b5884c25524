"""Tests that chunking is shift-resistant and substring deduplication removes only true duplicates."""

from random import Random

import numpy as np
import pytest

from starloom.llm.chunking import find_chunk_boundaries, gear_hashes
from starloom.llm.substring_dedup import ChunkingConfig, dedup_substrings
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_dicts,
)
from tests.support import collect_sorted_rows, spark_settings


def test_gear_hashes_match_rolling_recurrence():
    data = np.frombuffer(Random(8).randbytes(300), np.uint8)
    rolling_hash, expected = 0, []
    for offset in range(len(data)):
        rolling_hash = (
            2 * rolling_hash + int(gear_hashes(data[offset : offset + 1])[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@pytest.mark.parametrize("space", [" ", "漢"])
def test_chunks_are_size_bounded_utf8_aligned_and_shift_resistant(space):
    text = random_text(Random(9), 2000).replace(" ", space).encode()
    boundaries = find_chunk_boundaries(text, 56)
    shifted = find_chunk_boundaries(b"inserted" + text, 56) - 8
    assert np.diff(boundaries).max() <= 56 and all(
        text[offset] & 0xC0 != 0x80 for offset in boundaries[:-1]
    )
    assert boundaries[boundaries > 72].tolist() == shifted[shifted > 72].tolist()


@pytest.mark.usefixtures("many_tasks")
def test_finds_all_long_duplicates_and_removes_only_previously_seen_text(spark):
    rng, config = Random(10), ChunkingConfig()
    passages = [random_text(rng, 80)[: config.guaranteed_bytes] for _ in range(40)]
    injected = [*passages, *passages, *[passages[0]] * 100]
    texts = [
        random_text(rng, rng.randrange(50)) + passage + random_text(rng, 20)
        for passage in injected
    ]
    texts += [texts[1], random_text(rng, 60) * 2]
    docs = documents(spark, enumerate(texts))
    result = sorted(
        collect_dicts(dedup_substrings(docs)), key=lambda row: row["doc_id"]
    )

    assert [row["removed_bytes"] > 0 for row in result] == [
        n >= 40 for n in range(len(texts))
    ]
    assert result[-2]["text"] == ""
    for doc_id, row in enumerate(result):
        text = texts[doc_id].encode()
        earlier_text = "|".join(texts[:doc_id]).encode()
        for span in reversed(row["spans"]):
            start, end = span["start"], span["end"]
            removed = text[start:end]
            for fragment in (removed[: config.min_bytes], removed[-config.min_bytes :]):
                assert (
                    len(fragment) == config.min_bytes
                    and fragment in earlier_text + text[: end - 1]
                )
            text = text[:start] + text[end:]
        assert row["text"] == text.decode()

    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        single_row_batch_result = collect_dicts(dedup_substrings(docs))
    assert sorted(single_row_batch_result, key=lambda row: row["doc_id"]) == result


def test_preserves_edge_case_rows_except_duplicate_with_null_id(spark):
    rows = [row[:2] for row in edge_case_rows()]
    result = dedup_substrings(documents(spark, rows)).select("doc_id", "text")
    duplicate_row = (None, rows[9][1])
    assert collect_sorted_rows(result) == sort_rows(
        (None, "") if row == duplicate_row else row for row in rows
    )
