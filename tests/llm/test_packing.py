"""Tests for tokenization, best-fit bin packing and the round trip of packed sequences."""

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.best_fit import best_fit_decreasing
from starloom.llm.packing import PackingConfig, as_matrix, pack_tokens, write_packed
from starloom.llm.tokenizer import SPLIT_PATTERN, Tokenizer
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"  \n\t\x1f\x85\xa0\N{IDEOGRAPHIC SPACE}éà\U0001d49c",
    "'s",
    "the",
    "12",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@pytest.fixture(scope="module")
def plain(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_token_ids_match_tiktoken_encoding_of_full_text(tokenizer, plain, texts):
    encoded = tokenizer.encode([text.encode() for text in texts])
    assert [token_ids.tolist() for token_ids in encoded] == list(
        map(plain.encode_ordinary, texts)
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_segment_tree_best_fit_matches_linear_search(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[item] for item in bin_items) for bin_items in bins
    ) == sorted(loads)


def test_packed_sequences_round_trip_every_row(spark, tokenizer, plain, tmp_path):
    rng = Random(16)
    rows = [
        (n, random_text(rng, rng.randrange(60))) for n in range(300)
    ] + edge_case_rows()
    rows += [(7000, "the same row, over and over")] * 3000
    write_packed(
        documents(spark, rows),
        tokenizer,
        str(tmp_path / "out"),
        PackingConfig(64, 50_000),
    )
    sequences = pq.read_table(tmp_path / "out").to_pylist()

    segments = Counter()
    for row in sequences:
        token_ids, positions = as_matrix(
            [row["input_ids"], row["position_ids"]], 64
        ).tolist()
        assert set(token_ids[row["n_tokens"] :]) <= {tokenizer.end_of_text}
        bounds = pairwise(row["cu_seqlens"])
        for *segment_key, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], bounds
        ):
            assert positions[start:end] == list(range(end - start))
            segments[*segment_key, tuple(token_ids[start:end])] += 1

    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = (
            *tokenizer.encode([(text or "").encode()])[0].tolist(),
            tokenizer.end_of_text,
        )
        assert plain.decode(token_ids[:-1]) == (text or "")
        expected.update(
            (doc_id, offset, token_ids[offset : offset + 64])
            for offset in range(0, len(token_ids), 64)
        )
    assert segments == expected
    assert len({(row["matrix"], row["row"]) for row in sequences}) == len(sequences)
    assert sum(row["n_tokens"] for row in sequences) > 0.97 * 64 * len(sequences)


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    rng = Random(17)
    docs = documents(spark, [(n, random_text(rng, n % 9)) for n in range(200)])
    expected_df, actual_df = (
        pack_tokens(docs.repartition(n), tokenizer, PackingConfig(32, 5000))
        for n in (1, 5)
    )
    assert collect_sorted_rows(expected_df) == collect_sorted_rows(actual_df)
