"""Skew tests: duplicates of one row, a third of the corpus, are spread across tasks without data loss."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from starloom.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_documents_deduplicated,
    find_duplicate_keys,
)
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import MixtureConfig, mix_sources, named_weights
from starloom.llm.substring_dedup import dedup_substrings
from starloom.runtime import checkpoint
from tests.llm.support import DOCUMENTS_SCHEMA, random_text, split_words
from tests.support import (
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    spark_settings,
)

WORDS_PER_DOCUMENT = 30
ROWS = [
    (n, random_text(Random(n), WORDS_PER_DOCUMENT), "web")
    for n in [*range(2000), *[2000] * 1000]
]


@pytest.fixture
def docs(spark):
    """Yield the corpus with auto-broadcast joins and AQE disabled so Spark cannot mitigate skew itself."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        yield checkpoint(make_df(spark, DOCUMENTS_SCHEMA, ROWS).repartition(16))


def collect_texts_checking_skew(df):
    table = df.select("text", spark_partition_id().alias("task")).toArrow()
    assert max(Counter(table["task"].to_pylist()).values()) < 0.3 * len(table)
    return table["text"].to_pylist()


@pytest.mark.parametrize("dedup", [dedup_lines, dedup_substrings])
def test_dedup_preserves_duplicate_rows_without_skew(docs, dedup):
    assert Counter(collect_texts_checking_skew(dedup(docs))) == Counter(
        text for _, text, _ in ROWS
    )


def test_mix_cutoff_can_fall_within_duplicate_rows(docs):
    source = when(col("doc_id") == 2000, "repeated").otherwise("web")
    budgets = {
        "web": 500 * WORDS_PER_DOCUMENT,
        "repeated": 1600 * WORDS_PER_DOCUMENT + 7,
    }
    config = MixtureConfig(named_weights(budgets), total_words=sum(budgets.values()))
    texts = collect_texts_checking_skew(
        mix_sources(docs.withColumn("source", source), config)
    )
    assert Counter(len(split_words(text)) for text in texts) == {
        WORDS_PER_DOCUMENT: 2100,
        7: 1,
    }
    assert texts.count(ROWS[-1][1]) == 1600


def test_join_deduplicates_rows_before_shuffle(docs):
    keyed_df = docs.select("doc_id", *document_key())
    join_keys_df = (
        keyed_df.where(col("doc_id") >= 1998).select(DOCUMENT_KEY_COLUMNS).distinct()
    )
    deduped_df = join_documents_deduplicated(
        keyed_df, join_keys_df, find_duplicate_keys(keyed_df)
    )
    assert "row_number(), 1, Partial" in get_physical_plan(deduped_df)
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (1998,),
        (1999,),
        (2000,),
    ]
