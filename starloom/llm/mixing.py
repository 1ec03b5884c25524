"""Weighted mixing of data sources with exact word budgets.

Each source gets a word budget and is repeated for as many full epochs as fit. To fill the remainder,
its documents are range-sorted by a seeded hash, a running total of their sizes is computed across
tasks, and sampling stops when the total reaches the budget. Only ids and sizes are sorted, and a
large source spans many tasks. No per-source data is collected to the driver.

A null source is treated as a separate source. Null or blank texts have size 0 and are never sampled.
Every row counts, including duplicates and rows with a null id. Empty input produces empty output.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from starloom.llm.corpus import (
    WORD_PATTERN,
    document_key,
    join_documents,
    text_or_empty,
    pack_row,
)
from starloom.operators.ordered import (
    nulls_last,
    number_rows,
    scan_by_range,
    sum_before,
)
from starloom.operators.skew import join_lookup, salted_join
from starloom.runtime import checkpoint, create_literal_df

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``weight`` column to a DataFrame with one row per ``source``."""

_SORT_COLUMNS = ["draw", "rank"]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_lookup(sources, weights_df, ["source"]).fillna({"weight": default})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources in code point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("the cycle needs weights, and none may be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((col("row_num") - 1) % len(cycle)).cast("int")
        weight = get(lit([float(value) for value in cycle]), cycle_index).alias(
            "weight"
        )
        return number_rows(sources, nulls_last("source")).select(
            *sources.columns, weight
        )

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for allocating ``total_words`` (default: the corpus size) to sources by weight.

    Each source is capped at ``max_epochs`` epochs; any shortfall is redistributed to the others.
    """

    weights: Weights
    total_words: int | None = None
    max_epochs: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row's ``size``, its source's size and ``target``, and its ``taken`` word count.

    ``taken`` is ``epochs * size`` plus ``extra`` words for the final partial epoch. For each source,
    it sums to the target rounded to a whole word.
    """
    sampled_words = (col("epochs") * col("size") + col("extra")).alias("taken")
    return _build_sampling_plan(docs, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "epochs",
        "extra",
    )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy and the original ids preserved.

    In each source, the copy that crosses the budget is truncated after its last sampled word, and
    its ``n_chars`` column, if present, is updated to the new length.
    """
    size = col("size")
    num_copies = col("epochs") + (col("extra") > 0).cast("long")
    copies = (
        _join_sampling_plan(docs, config)
        .where(num_copies > 0)
        .withColumn("copy", explode(sequence(lit(1), num_copies)))
    )
    words_with_whitespace = split("row.text", r"(?<=\S)(?=\s)")
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, col("extra").cast("int")), ""
    )
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in docs.columns:
        length = F.length(truncated_text).cast(docs.schema["n_chars"].dataType)
        truncated_row = truncated_row.withField("n_chars", length)
    is_truncated = (col("copy") > col("epochs")) & (col("extra") < size)
    output_row = when(is_truncated, truncated_row).otherwise(col("row"))
    return copies.select(inline(array(output_row)))


def add_source_targets(
    sources: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source``, ``source_size`` and ``weight``.

    Sources are exhausted in order of their size-to-weight ratio. Assuming that a prefix of this order
    is exhausted gives a rate of words per unit weight for the remaining sources, and the maximum over
    all prefixes is the correct rate. A single running sum therefore replaces iterative redistribution.
    """
    weight = col("weight")
    max_words = max_epochs * col("source_size")
    corpus_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum(weight)
    ).first()
    budget = lit(corpus_words if total_words is None else total_words)
    running_totals = scan_by_range(
        sources.where(weight > 0).withColumn("supply", max_words / weight),
        [],
        ["supply", "source"],
        spent=sum_before(max_words),
        weight_spent=sum_before(weight),
    )
    remaining_weight = greatest(lit(total_weight) - col("weight_spent"), weight)
    (words_per_weight,) = running_totals.agg(
        F.max((budget - col("spent")) / remaining_weight)
    ).first()
    return sources.withColumn(
        "target", least(max_words, weight * (words_per_weight or 0.0))
    )


def _build_sampling_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source").alias("group")
    doc_sizes = checkpoint(
        docs.select("doc_id", source_key, size, *_random_order(config.seed))
    )
    source_totals = doc_sizes.groupBy("group").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    sources = checkpoint(
        config.weights(source_totals.withColumn("source", col("group.source")))
    )
    budget = F.round("target").cast("long")
    epoch_words = greatest("source_size", lit(1))
    budgets = add_source_targets(
        sources, config.total_words, config.max_epochs
    ).withColumns(
        {
            "epochs": call_function("div", budget, epoch_words),
            "rest": budget % epoch_words,
        }
    )
    running_totals = scan_by_range(
        doc_sizes, ["group"], _SORT_COLUMNS, before=sum_before(col("size"))
    )
    return salted_join(
        running_totals, budgets, ["group"], _SORT_COLUMNS, counts=sources
    ).withColumn("extra", _clamp(col("rest") - col("before"), col("size")))


def _join_sampling_plan(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each sampled document's ``row`` with its ``size``, ``epochs`` and ``extra``.

    Duplicate rows are adjacent in the sort order, so they get equal allocations unless the budget
    cutoff falls among them. Only those rows are numbered, to determine which precede the cutoff.
    """
    size = col("size")
    count = col("count")
    extra = col("extra")
    constant_aggs = (F.max(name).alias(name) for name in ("size", "epochs"))
    total_aggs = F.count("*").alias("count"), F.sum(extra).alias("extra")
    plan = checkpoint(
        _build_sampling_plan(docs, config)
        .groupBy(*_SORT_COLUMNS)
        .agg(*constant_aggs, *total_aggs)
    )
    duplicate_keys = plan.select(*_SORT_COLUMNS, count).where(count > 1)
    sampled = plan.where((size > 0) & (col("epochs") + extra > 0))
    spans_cutoff = (count > 1) & (extra > 0) & (extra < count * size)

    rows = docs.select(pack_row(), *_random_order(config.seed))
    joined = join_documents(
        rows, sampled.where(~spans_cutoff), duplicate_keys
    ).withColumn("before", lit(0))
    if not sampled.where(spans_cutoff).isEmpty():
        cutoff_rows = join_documents(rows, sampled.where(spans_cutoff), duplicate_keys)
        numbered = checkpoint(
            cutoff_rows.withColumn("twin", monotonically_increasing_id())
        )
        running_totals = scan_by_range(
            numbered, _SORT_COLUMNS, ["twin"], before=sum_before(size)
        )
        joined = joined.unionByName(running_totals.drop("twin"))
    return joined.withColumn("extra", _clamp(extra - col("before"), size))


def _random_order(seed: int) -> list[Column]:
    rank, version = document_key()
    return [xxhash64(lit(seed), rank, version, "source").alias("draw"), rank]


def _clamp(value: Column, upper_bound: Column) -> Column:
    return greatest(least(value, upper_bound), lit(0))
