"""Document quality rules, evaluated once into a metrics table that any policy can be applied to.

Scanning the text is the expensive step, so :func:`build_quality_metrics` does it once and records
each document's metrics and a bitmask of failed rules. Policies and ablations are bitwise operations
on that table and never read the text. Only built-in expressions are used, and computing the metrics
requires no shuffle.

Rows are evaluated independently, so null and duplicate ids have no effect. Null text is treated as
an empty string and fails ``too_short``. The cost is O(n log n) for a text of n words.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    coalesce,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.functions.binding import let
from starloom.llm.corpus import WORD_PATTERN, text_or_empty, pack_row
from starloom.runtime import with_columns_once
from starloom.sources.files import write_folder

WINDOW_WORDS = 8

# English insults. Several are harmless on their own, so the rule requires more than one match.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A named failure predicate over a DataFrame of document metrics."""

    name: str
    fails: Callable[[DataFrame], Column]


# A rule's index is its bit position in persisted metrics tables, so append new rules at the end.
RULES = (
    Rule("too_short", lambda df: df.n_words < 20),
    Rule("repeated_windows", lambda df: 100 * df.n_repeat_words > 30 * df.n_words),
    Rule("many_symbols", lambda df: 100 * df.n_symbols > 10 * df.n_words),
    Rule("shouting", lambda df: 100 * df.n_capitals > 40 * df.n_letters),
    Rule("few_letters", lambda df: 100 * df.n_letters < 60 * df.word_chars),
    Rule(
        "odd_word_length",
        lambda df: ~df.word_chars.between(3 * df.n_words, 12 * df.n_words),
    ),
    Rule("duplicate_lines", lambda df: 100 * df.n_dup_lines > 30 * df.n_lines),
    Rule(
        "small_vocabulary",
        lambda df: df.n_distinct_words * df.n_distinct_words < df.n_words,
    ),
    Rule(
        "abusive", lambda df: (df.n_insults >= 2) & (1000 * df.n_insults > df.n_words)
    ),
    Rule("stuttering", lambda df: 100 * df.n_echoes > 30 * df.n_words),
)
_RULE_BITS = {rule.name: 1 << position for position, rule in enumerate(RULES)}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(_RULE_BITS[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keeps documents that fail no ``required`` rule and at most ``tolerated`` advisory ones."""

    version: int
    required: tuple[str, ...]
    advisory: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, fail_bits: Column) -> Column:
        """Return a boolean column that is true where ``fail_bits`` satisfies the policy."""
        warning_count = bit_count(fail_bits.bitwiseAND(rule_mask(self.advisory)))
        return (fail_bits.bitwiseAND(rule_mask(self.required)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = Policy(1, required=("too_short", "repeated_windows"))
FIRST_PROSE_POLICY = Policy(
    2,
    required=(
        *BASE_POLICY.required,
        "many_symbols",
        "shouting",
        "small_vocabulary",
        "abusive",
    ),
    advisory=("few_letters", "odd_word_length", "duplicate_lines"),
    tolerated=1,
)
PROSE_POLICY = replace(
    FIRST_PROSE_POLICY, version=3, required=(*FIRST_PROSE_POLICY.required, "stuttering")
)


def build_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``fail_bits``, the bitmask of failed rules.

    ``rule_bits`` records which rules were evaluated, since more may be added after a table is saved.
    """
    evaluated_mask = lit(rule_mask(_RULE_BITS)).cast("long")
    return _evaluate_rules(docs, F.col("doc_id")).withColumn(
        "rule_bits", evaluated_mask
    )


def write_quality_metrics(docs: DataFrame, folder: str) -> DataFrame:
    """Write the metrics table to a new folder and return the persisted DataFrame."""
    return write_folder(build_quality_metrics(docs), folder)


def apply_policy(metrics_df: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the metrics table.

    A row computed before one of the policy's rules existed raises an error instead of passing.
    """
    passes_policy = policy.keeps(_validated_fail_bits(metrics_df, [policy]))
    return metrics_df.withColumns(
        {"kept": passes_policy, "policy_version": lit(policy.version)}
    )


def drop_low_quality(docs: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Return the rows that pass the policy. Rules are evaluated inline to avoid shuffling text."""
    return (
        _evaluate_rules(docs, pack_row())
        .where(policy.keeps(F.col("fail_bits")))
        .select("row.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """For each policy and rule, count the documents that fail it and those regained without it.

    Metrics are pre-aggregated to one row per distinct bitmask. Empty input returns no rows.
    """
    fail_bits = F.col("fail_bits")
    ablations = (
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            (fail_bits.bitwiseAND(bit) != 0).cast("int").alias("failed"),
            (policy.keeps(fail_bits.bitwiseAND(~bit)) & ~policy.keeps(fail_bits))
            .cast("int")
            .alias("freed"),
        )
        for policy in policies
        for name, bit in _RULE_BITS.items()
    )
    return (
        metrics_df.groupBy(
            _validated_fail_bits(metrics_df, policies).alias("fail_bits")
        )
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.sum(F.col("failed") * F.col("documents")).alias("documents_failing"),
            F.sum(F.col("freed") * F.col("documents")).alias("documents_regained"),
            F.sum(F.col("freed") * F.col("words")).alias("words_regained"),
        )
    )


def _validated_fail_bits(metrics_df: DataFrame, policies: Sequence[Policy]) -> Column:
    """Return ``fail_bits``, validated against ``rule_bits`` if that column is present."""
    if "rule_bits" not in metrics_df.columns:
        return F.col("fail_bits")
    policy_mask = rule_mask(
        name for policy in policies for name in policy.required + policy.advisory
    )
    is_complete = F.col("rule_bits").bitwiseAND(policy_mask) == policy_mask
    stale_error = raise_error(
        "the ledger is older than a rule of the policy; measure again"
    )
    return when(is_complete, F.col("fail_bits")).otherwise(stale_error)


def _evaluate_rules(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col``, the metric columns and ``fail_bits`` for each document."""
    tokenized_df = with_columns_once(
        docs.select(passthrough_col, text_or_empty().alias("text")),
        words=regexp_extract_all("text", lit(WORD_PATTERN), 0),
        lines=F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    metric_cols = {name: col.cast("long") for name, col in _metric_columns().items()}
    metrics_df = with_columns_once(tokenized_df, **metric_cols).drop(
        "text", "words", "lines"
    )
    fail_bits = sum(
        rule.fails(metrics_df).cast("long") * _RULE_BITS[rule.name] for rule in RULES
    )
    return metrics_df.withColumn("fail_bits", fail_bits)


def _metric_columns() -> dict[str, Column]:
    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    def equals_previous_word(word: Column, i: Column) -> Column:
        return word == get("words", i - 1)

    word_chars = length(concat_ws("", "words"))
    return {
        "n_words": size("words"),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("words")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_letters": word_chars - count_matches(r"[^a-z \p{L}\p{M}\s]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_insults": count_matches(
            rf"(?i)(?<!\p{{L}})(?:{'|'.join(INSULTS)})s?(?!\p{{L}})"
        ),
        "n_echoes": size(F.filter("words", equals_previous_word)),
    }


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, comparing n-grams by hash."""

    def compute_coverage(hashes: Column) -> Column:
        indexed = transform(
            hashes, lambda value, i: struct(value.alias("hash"), i.alias("at"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(indexed), _find_repeated_starts), _count_covered_words),
        )

    ngram_hashes = transform(words, lambda word: xxhash64(word))
    width = 1
    while width < WINDOW_WORDS:
        step = min(width, WINDOW_WORDS - width)
        ngram_hashes = let(ngram_hashes, partial(_extend_ngram_hashes, step))
        width = width + step
    return coalesce(
        when(size(words) > WINDOW_WORDS, let(ngram_hashes, compute_coverage)), lit(0)
    )


def _extend_ngram_hashes(step: int, hashes: Column) -> Column:
    """Hash n-grams that are ``step`` words longer by combining pairs of shorter n-gram hashes."""
    shifted_hashes = F.slice(hashes, step + 1, size(hashes))
    return transform(
        shifted_hashes, lambda right_hash, i: xxhash64(get(hashes, i), right_hash)
    )


def _find_repeated_starts(by_hash: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["hash"].isin(
            get(by_hash, i - 1)["hash"], get(by_hash, i + 1)["hash"]
        )

    return sort_array(F.filter(by_hash, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    ngram_size = lit(WINDOW_WORDS)
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), ngram_size)
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
