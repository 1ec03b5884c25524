"""End-to-end pipeline tests and empty-input checks for every built-in query."""

from concurrent.futures import ThreadPoolExecutor
from random import Random

import corpus_pipeline
from starloom.llm import queries
from tests.llm.support import (
    replace_random_words,
    edge_case_rows,
    random_text,
    collect_dicts,
)


def test_each_stage_takes_effect(spark, folder_of):
    rng = Random(19)
    clean_texts = [random_text(rng, 200) for _ in range(14)]
    benchmark_text = random_text(rng, 30)
    rows = [(n, text, "ab"[n % 2]) for n, text in enumerate(clean_texts)]
    rows += [
        (20, random_text(rng, 200).upper(), "a"),
        (21, replace_random_words(rng, clean_texts[0], 2), "a"),
        (22, clean_texts[1], "a"),
        (23, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}", "a"),
    ]
    sequences = collect_dicts(
        corpus_pipeline.run(spark, folder_of(rows, [(1, benchmark_text)]))
    )
    packed_ids = [doc_id for row in sequences for doc_id in row["doc_ids"]]
    # Weights of 5 and 2 split the word budget of 14 documents into 10 copies from source a and 4 from b.
    assert sorted(doc_id % 2 for doc_id in packed_ids) == [0] * 10 + [1] * 4
    assert set(range(0, 14, 2)) <= set(packed_ids) <= set(range(14))


def test_pipeline_handles_edge_case_rows(spark, folder_of):
    sequences = collect_dicts(
        corpus_pipeline.run(spark, folder_of(edge_case_rows(), [(None, None)]))
    )
    packed_ids = {doc_id for row in sequences for doc_id in row["doc_ids"]}
    assert packed_ids == {-2, 10**6, 10**6 + 1, None}


def test_empty_input_returns_no_rows(spark, folder_of):
    folder = folder_of([])
    builtin_queries = [
        corpus_pipeline.run,
        queries.source_mix,
        queries.deduplicated_lines,
        queries.deduplicated_passages,
        queries.benchmark_matches,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.packed_sequences,
        queries.secret_findings,
        queries.byte_balanced_shards,
        queries.personal_data_spans,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: query(spark, folder).collect(), builtin_queries)
        )
