"""Tests for quality metrics, checked against brute force, and the filter policies that use them."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from starloom.llm import quality, queries, queries_sql
from starloom.llm.corpus import read_table
from tests.llm.support import (
    documents,
    sort_rows,
    edge_case_rows,
    random_text,
    run_sql_on_documents,
    split_words,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    sample_folder,
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "a ", "#\n", "ab\r\n"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + edge_case_rows()
    rows += [
        (200, "a " * 8),
        (201, "a " * 9),
        (202, "ab c 1 2 3 4 5 6 a bc 1 2 3 4 5 6"),
    ]
    metrics_df = quality.build_quality_metrics(documents(spark, rows))
    assert collect_sorted_rows(metrics_df.select(metrics_df.columns[:6])) == sort_rows(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )


def test_query_matches_reference_sql_and_agrees_with_labels(spark):
    folder = sample_folder("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert_same_rows(
        verdicts_df, run_sql_on_documents(folder, queries_sql.QUALITY_VERDICTS)
    )
    labelled = verdicts_df.join(
        read_table(spark, folder, "labels"), "doc_id"
    ).toPandas()
    assert (
        labelled.query("quality == 1 and toxic == 0 and not base_failed").kept.mean()
        > 0.99
    )
    assert labelled.query("quality == 0").kept.mean() < 0.1


def test_filter_keeps_prose_and_preserves_schema_without_shuffle(spark, folder_of):
    text = random_text(Random(2), 80)
    low_quality_texts = [
        None,
        "too short",
        text.upper(),
        text.replace(" ", " | "),
        f"{text} {text}",
    ]
    rows = [
        (1, text),
        (1, text),
        (2, f"take out the trash {text}"),
        (3, f"Idiot, {text} moron!"),
    ]
    docs = documents(spark, [*rows, *enumerate(low_quality_texts, 4)])
    filtered_df = quality.drop_low_quality(docs)
    assert (
        filtered_df.dtypes == docs.dtypes
        and collect_sorted_rows(filtered_df.select("doc_id", "text")) == rows[:3]
    )
    plan = get_physical_plan(
        quality.drop_low_quality(read_table(spark, folder_of(rows), "documents"))
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_policies_and_ablations_are_derived_from_failure_bitmask(spark):
    failed_rules = [
        [],
        ["too_short"],
        ["shouting"],
        ["shouting", "too_short"],
        ["few_letters"],
    ]
    failed_rules.append(["few_letters", "duplicate_lines"])
    rows = [
        (n, 10**n, quality.rule_mask(names)) for n, names in enumerate(failed_rules)
    ]
    metrics_df = make_df(spark, "doc_id long, n_words long, fail_bits long", rows)
    for policy, expected_ids in (
        (quality.BASE_POLICY, [0, 2, 4, 5]),
        (quality.PROSE_POLICY, [0, 4]),
    ):
        verdicts_df = quality.apply_policy(metrics_df, policy).where("kept")
        assert [row[0] for row in collect_sorted_rows(verdicts_df)] == expected_ids
    assert collect_sorted_rows(
        quality.compute_rule_ablations(metrics_df).where("documents_regained > 0")
    ) == [
        (1, "too_short", 2, 2, 1010),
        (3, "duplicate_lines", 1, 1, 100_000),
        (3, "few_letters", 2, 1, 100_000),
        (3, "shouting", 2, 1, 100),
        (3, "too_short", 2, 1, 10),
    ]


def test_only_new_policy_applies_new_rule_and_rejects_stale_metrics(spark):
    words = random_text(Random(3), 40).split()
    rows = [(1, " ".join([*words, "very", "very"])), (2, " ".join(sorted(words * 3)))]
    metrics_df = quality.build_quality_metrics(documents(spark, rows))
    stale_df = metrics_df.withColumn(
        "rule_bits", lit(quality.rule_mask(["stuttering"]) - 1)
    )

    def collect_verdicts(df, policy):
        return collect_sorted_rows(
            quality.apply_policy(df, policy).select("n_echoes", "kept")
        )

    assert collect_verdicts(metrics_df, quality.PROSE_POLICY) == [
        (1, True),
        (80, False),
    ]
    assert collect_verdicts(stale_df, quality.FIRST_PROSE_POLICY) == [
        (1, True),
        (80, True),
    ]
    with pytest.raises(Exception, match="measure again"):
        collect_verdicts(stale_df, quality.PROSE_POLICY)
