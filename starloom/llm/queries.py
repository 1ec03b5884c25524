"""Queries that run each corpus operator on the ``documents`` table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from starloom.llm.corpus import read_table, text_or_empty
from starloom.llm.decontamination import find_contamination
from starloom.llm.line_dedup import dedup_lines
from starloom.llm.mixing import MixtureConfig, cyclic_weights, plan_mix
from starloom.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starloom.llm.packing import pack_tokens
from starloom.llm.pii import redact_pii, build_starter_examples, train_detector
from starloom.llm.pii_candidates import GENERATORS, KINDS
from starloom.llm.quality import BASE_POLICY, apply_policy, write_quality_metrics
from starloom.llm.secret_scan import BASE_RULES, DEFAULT_RULES, BlobScanCache
from starloom.llm.sharding import ShardingConfig, assign_shards
from starloom.llm.substring_dedup import dedup_substrings
from starloom.llm.tokenizer import Tokenizer
from starloom.runtime import scratch_folder

TRAINING_MIXTURE = MixtureConfig(cyclic_weights([5, 2, 1]), max_epochs=3)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample from each document, cycling source weights through 5, 2, 1."""
    return plan_mix(read_table(spark, sf_dir, "documents"), TRAINING_MIXTURE)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages from the documents, keeping the first occurrence."""
    return dedup_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain items from the ``benchmark`` table and locate the matches."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return find_contamination(read_table(spark, sf_dir, "documents"), benchmark_df)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main metrics, failed rules and policy results from a saved table."""
    docs = read_table(spark, sf_dir, "documents")
    metrics_df = write_quality_metrics(docs, scratch_folder(spark, "quality-ledger"))
    return apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~BASE_POLICY.keeps(col("fail_bits"))).alias("base_failed"),
        "kept",
        "fail_bits",
        "policy_version",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates using an 85% Jaccard similarity threshold on three-word shingles."""
    config = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), config)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize all documents and pack the token ids into sequences of length 2,048."""
    return pack_tokens(read_table(spark, sf_dir, "documents"), Tokenizer())


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the secrets in each document, starting from an empty scan cache."""
    cache = BlobScanCache(spark, scratch_folder(spark, "blob-ledger"))
    scanned_df = cache.scan(read_table(spark, sf_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("findings", lambda span: span["kind"].isin(base_kinds))
    kinds = [rule.kind for rule in DEFAULT_RULES]
    return scanned_df.select(
        "doc_id", *_span_report_columns(col("findings"), base_spans, kinds, base_kinds)
    )


def byte_balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards and return each one's shard, slot and checksum.

    The checksum is computed on the text after it has been shuffled to its shard.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    sharded_df = assign_shards(docs, ShardingConfig(shards=40)).select(
        "row.*", "size", "shard", "slot"
    )
    return sharded_df.select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate the PII in each document using a detector trained on the starter examples."""
    detector = train_detector(build_starter_examples(spark))
    redacted_df = redact_pii(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), detector
    )
    base_spans = F.filter("spans", lambda span: span["certain"])
    base_kinds = [generator.kind for generator in GENERATORS if generator.conclusive]
    return redacted_df.select(
        "doc_id", *_span_report_columns(col("spans"), base_spans, KINDS, base_kinds)
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: Sequence[str], base_kinds: Sequence[str]
) -> list[Column]:
    """Build per-kind counts and a digest of the rule-based spans, plus all spans as a string."""

    def count_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def to_sortable_struct(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"]).alias("label")
        return struct(
            span["start"], array_position(lit(list(kinds)), span["kind"]), label
        )

    def serialize_spans(span_array: Column) -> Column:
        return array_join(
            sort_array(transform(span_array, to_sortable_struct))["label"], ","
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
