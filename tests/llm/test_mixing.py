"""Tests for source mixing: targets match iterative redistribution and output meets word budgets."""

from collections import Counter
from itertools import cycle
from random import Random

import pytest

from starloom.llm.mixing import MixtureConfig, mix_sources, named_weights, plan_mix
from starloom.llm.queries import TRAINING_MIXTURE
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    collect_dicts,
    split_words,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def corpus():
    rng = Random(3)
    sources = ["hot"] * 20 + ["a", "B", None]
    rows = [
        (n, random_text(rng, rng.randrange(400)), rng.choice(sources))
        for n in range(200)
    ]
    return (
        rows
        + edge_case_rows()
        + [(500, "", "blank")]
        + [(501, "one two three", "twins")] * 9
    )


def redistribute_targets(sizes, weights):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_plan_meets_source_targets_regardless_of_partitioning(spark):
    rows = corpus()
    sizes = Counter()
    planned_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = redistribute_targets(sizes, weights)

    docs = documents(spark, rows)
    plan = plan_mix(docs, TRAINING_MIXTURE).toArrow()
    assert collect_sorted_rows(plan.select(["doc_id", "size"])) == sort_rows(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in plan.to_pylist():
        planned_words[row["source"]] += row["taken"]
        assert (
            row["source_size"] == sizes[row["source"]]
            and row["taken"] <= 3 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert all(
        abs(planned_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), TRAINING_MIXTURE)
    ) == collect_sorted_rows(plan)


def test_mix_meets_word_budgets_truncating_at_most_one_document_per_source(spark):
    budgets = {"hot": 40_001, None: 777, "twins": 38}
    docs = documents(spark, corpus())
    mixed_df = mix_sources(
        docs, MixtureConfig(named_weights(budgets), total_words=sum(budgets.values()))
    )
    assert mixed_df.dtypes == docs.dtypes

    originals = {row[:2] for row in corpus()}
    word_counts = Counter()
    truncated_counts = Counter()
    for row in collect_dicts(mixed_df):
        word_counts[row["source"]] += len(split_words(row["text"]))
        if (row["doc_id"], row["text"]) not in originals:
            truncated_counts[row["source"]] += 1
            assert row["n_chars"] == len(row["text"])
            assert any(text and text.startswith(row["text"]) for _, text in originals)
    assert word_counts == budgets and set(truncated_counts.values()) == {1}
