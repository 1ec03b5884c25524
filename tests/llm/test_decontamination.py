"""Test SimHash and Hamming search against brute force, and detection of injected benchmark items."""

from random import Random

import numpy as np
import pytest

from starloom.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_contamination,
)
from starloom.llm.hashing import hash_words, random_constants
from starloom.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.support import (
    documents,
    replace_random_words,
    edge_case_rows,
    random_text,
    collect_dicts,
)
from tests.support import make_df, collect_sorted_rows

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("widths", [[3, 62], [12, 140]])
def test_window_fingerprints_match_brute_force_simhash(widths):
    starts, ends, hashes = hash_words(random_text(Random(11), 600).encode())
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    weighted_signs = signs * np.where(ends - starts > 3, 3, 1)[:, None]
    for width, fingerprints in compute_window_fingerprints(
        hashes, ends - starts, widths
    ):
        window_sums = np.array(
            [weighted_signs[i : i + width].sum(axis=0) for i in range(601 - width)]
        )
        assert fingerprints.tobytes() == np.packbits(window_sums > 0).tobytes()


@pytest.mark.parametrize(("radius", "blocks"), [(7, 4), (5, 3), (3, 4), (0, 1)])
def test_hamming_index_matches_brute_force_search(radius, blocks):
    rng = Random(12)
    fingerprints = random_constants(200, seed=1)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 10)) for n in range(2000)
    ]
    queries = np.repeat(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius, blocks).search(queries) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("part_words", [10**6, 700])
def test_find_contamination_locates_injected_items_without_false_positives(
    spark, part_words
):
    rng = Random(13)
    items = [
        random_text(rng, num_words) for num_words in (3, 4, *range(6, 60, 2), 100, 300)
    ]
    rows, expected = edge_case_rows(), {}
    for item_id, item in enumerate(items):
        prefix = random_text(rng, 16_380 if item_id == 9 else item_id) + "\N{EM DASH}"
        reformatted = item.replace("é", "É").replace("a", "A").replace(" ", ",\n ")
        rows.append(
            (item_id, f"{prefix}{reformatted}! {random_text(rng, item_id % 3)}")
        )
        expected[item_id] = [(item_id, 1.0, len(prefix), len(prefix + reformatted))]
    words = items[20].split()
    rows += [(100, " ".join(words[:5])), (101, " ".join(sorted(words)))]
    partial_item = " ".join(words[:32])
    rows.append((102, f"{partial_item} {random_text(rng, 30)}"))
    expected[102] = [(20, (32 - 2) / (42 - 2), 0, len(partial_item))]

    benchmark = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [*enumerate(items), (5, items[5]), (90, None), (91, "İ")],
    )
    config = DecontaminationConfig(part_words=part_words)
    results = collect_dicts(
        find_contamination(documents(spark, rows), benchmark, config)
    )
    assert len(results) == len(rows)
    assert expected == {
        row["doc_id"]: [tuple(match.values()) for match in row["matches"]]
        for row in results
        if row["contaminated"]
    }


def test_drop_contaminated_removes_near_matches_and_preserves_schema(spark):
    rng = Random(14)
    items = [random_text(rng, rng.randrange(30, 60)) for _ in range(100)]
    contaminated_texts = [
        f"{random_text(rng, 30)} {replace_random_words(rng, item, 2)} {random_text(rng, 9)}"
        for item in items
    ]
    docs = documents(
        spark,
        enumerate(contaminated_texts + [random_text(rng, 90) for _ in range(100)]),
    )
    clean_docs = drop_contaminated(
        docs, make_df(spark, BENCHMARK_SCHEMA, [(None, item) for item in items])
    )
    ids = {doc_id for (doc_id,) in collect_sorted_rows(clean_docs.select("doc_id"))}
    assert (
        clean_docs.dtypes == docs.dtypes
        and ids >= set(range(100, 200))
        and len(ids) <= 103
    )
    assert drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, [])).count() == 200
