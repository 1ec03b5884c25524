"""Tests for near-duplicate grouping, using an all-pairs comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries, queries_sql
from starloom.llm.chosen_path import Forest, MinHasher
from starloom.llm.hashing import random_constants, shingle_set
from starloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    random_text,
    run_sql_on_documents,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_folder


def shingles(text, width):
    words = text.encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def groups_by_brute_force(texts, width, percent):
    shingle_sets, group_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            group_ids[i] != group_ids[j]
            and left
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingle_sets[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from(["a", "A", "é", "É", "\0", "x" * 7, " ", "\n"])),
    st.integers(1, 5),
)
def test_distinct_shingles_have_distinct_hashes(fragments, width):
    text = "".join(fragments)
    assert len(shingle_set(text.encode(), width)) == len(shingles(text, width))


def test_minhash_agreement_rate_and_variance_match_recall_assumptions():
    forest = Forest(0.8, recall=0.9999, small_node=1, seed=0)
    min_hash, agreements = MinHasher(forest), []
    for seed in range(2000):
        values = random_constants(200, seed + 1)
        left, right = (
            np.frombuffer(min_hash(subset)[0], "<u2")
            for subset in (values[:180], values[20:])
        )
        agreements.append((left == right).sum())
    assert abs(np.mean(agreements) / forest.tokens - 0.8) < 0.005
    assert np.var(agreements) < 1.15 * forest.tokens * 0.8 * 0.2
    assert min(agreements) >= forest.min_agreement


def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    expected = run_sql_on_documents(folder, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def test_groups_match_brute_force_for_large_nodes_and_clusters(spark):
    rng = Random(15)
    base_text = random_text(rng, 200)
    boilerplate = random_text(rng, 70)
    chain = [random_text(rng, 100)]
    texts = [replace_random_words(rng, base_text, rng.randrange(9)) for _ in range(150)]
    templated = [f"{boilerplate} {random_text(rng, 40)}" for _ in range(200)]
    texts += templated + [replace_random_words(rng, text, 2) for text in templated[:40]]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    words = random_text(rng, 102).split()
    at_threshold = [" ".join(words[:87]), " ".join(words), " ".join(words[16:])]
    texts += chain + at_threshold + ["", "", "Two words", "two  WORDS", "two"]
    rng.shuffle(texts)

    config = SimilarityConfig(shingle_words=3, percent=85, group_size=16)
    groups_df = find_near_duplicates(documents(spark, enumerate(texts)), config)
    assert collect_sorted_rows(groups_df) == groups_by_brute_force(texts, 3, 85)


def test_keeps_one_row_per_group_for_edge_case_rows(spark):
    rows = [row[:2] for row in edge_case_rows()]
    docs = documents(spark, [*rows, (7, rows[4][1] + " and a little more")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        set(rows) - {(None, rows[9][1])}
    )
