"""Catalogue imputation: predict each SKU's product group and estimate its cost.

Both models hold out the value being predicted, so a prediction that disagrees with the catalogue
is evidence of a catalogue error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starloom.functions.binding import let
from starloom.operators.ordered import lower_median
from starloom.operators.skew import join_lookup, salted_join
from starloom.plans import dimensions
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource, Source

NUM_FOLDS = 5
# Descriptions often use abbreviations (Fem., Feminino), so words are also compared by their stem.
STEM_LENGTH = 3
# Pseudo-count of negative examples that lowers the confidence of features seen on few products.
CONFIDENCE_SMOOTHING = 2.0
# Weight, in SKUs, of the parent level's mean when smoothing a child level's mean.
PARENT_LEVEL_WEIGHT = 0.1


def predict_groups(source: Source) -> DataFrame:
    """Predict each SKU's group with a decision list, using its highest-confidence description feature.

    Products are split into folds, and each fold is predicted by rules learned from the others. The
    rules are a distributed table that grows with the vocabulary and need not fit in one process.
    """
    groups = (
        source["grupos"].select("grupo", col("grupo").alias("known_group")).distinct()
    )
    sku_features = dimensions.products(source).select(
        col("id").alias("sku"), _extract_features().alias("cues")
    )
    skus = join_lookup(
        source["skus"].select("sku", "produto", "grupo"), groups, ["grupo"]
    )
    skus = checkpoint(
        skus.join(sku_features, "sku").withColumn(
            "fold", pmod(xxhash64("produto"), lit(NUM_FOLDS))
        )
    )
    exploded_features = skus.withColumn("cue", explode("cues")).drop("cues")
    rules = _learn_rules(skus.dropna(subset=["known_group"]))
    matched_rules = salted_join(
        exploded_features, rules, ["cue", "fold"], ["sku"], "left"
    )
    best_rules = matched_rules.groupBy("sku", "produto", "known_group").agg(
        F.max("rule").alias("rule")
    )
    predicted_group = coalesce("rule.known_group", _fallback_group(skus))
    return best_rules.select(
        "sku", "known_group", predicted_group.alias("predicted_group")
    )


def _extract_features() -> Column:
    """Extract description unigrams, word-stem and stem-stem bigrams, the unit and a bias feature."""
    words = regexp_extract_all(lower("descricao"), lit(r"([\p{L}\p{M}\p{N}]+)"))

    def build_ngrams(words: Column) -> Column:
        stems = transform(words, lambda word: F.left(word, lit(STEM_LENGTH)))
        next_stems = F.slice(stems, 2, size(stems))
        bigrams = (
            zip_with(
                tokens, next_stems, lambda left, right: concat_ws(" ", left, right)
            )
            for tokens in (words, stems)
        )
        return concat(words, *bigrams)

    unit = concat(lit("unit: "), lower("unidade"))
    return array_union(let(words, build_ngrams), array(unit, lit("")))


def _learn_rules(labelled_skus: DataFrame) -> DataFrame:
    """Return the most frequent out-of-fold group and its confidence for each feature and fold.

    The weights of a product's SKUs sum to one, so products with many sizes do not dominate.
    """
    sku_counts = labelled_skus.groupBy("produto").count()
    sku_weight = (1 / col("count")).cast("decimal(8,7)")
    out_of_fold_sums = array(
        *(F.sum(when(col("fold") != n, col("vote"))) for n in range(NUM_FOLDS))
    )
    counts = (
        join_lookup(labelled_skus, sku_counts, ["produto"])
        .withColumn("vote", sku_weight)
        .withColumn("cue", explode("cues"))
        .groupBy("cue", "known_group")
        .agg(out_of_fold_sums.alias("outside"))
    )
    top_group = F.max(struct("products", "known_group"))
    confidence = top_group["products"] / (F.sum("products") + CONFIDENCE_SMOOTHING)
    rule = struct(
        confidence.alias("confidence"), top_group["known_group"].alias("known_group")
    )
    return (
        counts.select(
            "cue", "known_group", posexplode("outside").alias("fold", "products")
        )
        .where(col("products") > 0)
        .groupBy("cue", "fold")
        .agg(rule.alias("rule"))
    )


def _fallback_group(skus: DataFrame) -> Column:
    """Return another product's group as a fallback for when all labels are in the SKU's own fold."""
    label = struct("produto", "known_group")
    min_label, max_label = (
        skus.dropna(subset=["known_group"]).agg(F.min(label), F.max(label)).first()
    )
    candidates = filter(None, (min_label, max_label))
    fallbacks = (
        when(col("produto") != row.produto, row.known_group) for row in candidates
    )
    return coalesce(*fallbacks, lit(None)).cast("long")


def estimate_costs(source: Source) -> DataFrame:
    """Estimate each SKU's cost from the other SKUs in its product, its group and the catalogue.

    For a SKU with sales, multiply its median price by their smoothed geometric mean cost-to-price
    ratio. For a SKU without sales, use their smoothed geometric mean cost.
    """
    prices = source["pedido_itens"].where(col("preco") > 0)
    medians = lower_median(prices, ["sku"], "preco").select("sku", "median")
    cost = col("known_cost")
    price = col("median_price")
    # Decimal sums are exact, so subtracting a SKU's own value cannot leak it through rounding error.
    skus = checkpoint(
        source["skus"]
        .join(medians.toDF("sku", "median_price"), "sku", "left")
        .withColumn("known_cost", when(col("custo") > 0, col("custo")))
        .withColumn("log_cost", log(cost).cast("decimal(8,6)"))
        .withColumn("log_ratio", (log(cost) - log(price)).cast("decimal(8,6)"))
    )
    with_means = _add_leave_one_out_means(
        skus, ["log_cost", "log_ratio"], ["grupo", "produto"]
    )
    estimate = exp(coalesce(log(price) + col("usual_log_ratio"), "usual_log_cost"))
    return with_means.select("sku", cost, price, estimate.alias("estimated_cost"))


def _add_leave_one_out_means(
    df: DataFrame, value_cols: Sequence[str], level_cols: Sequence[str]
) -> DataFrame:
    """Add ``usual_<value>``: the leave-one-out mean, smoothed hierarchically from coarse to fine."""
    sums = [F.sum(name).alias(f"sum_{name}") for name in value_cols]
    counts = [count(name).alias(f"count_{name}") for name in value_cols]
    global_stats = df.agg(*sums, *counts).first().asDict()

    def update_means(with_stats: DataFrame) -> DataFrame:
        for name in value_cols:
            loo_count = col(f"count_{name}") - col(name).isNotNull().cast("int")
            loo_sum = (col(f"sum_{name}") - coalesce(name, lit(0))).cast("double")
            parent_mean = col(f"usual_{name}")
            smoothed_mean = (loo_sum + PARENT_LEVEL_WEIGHT * parent_mean) / (
                loo_count + PARENT_LEVEL_WEIGHT
            )
            mean = coalesce(smoothed_mean, try_divide(loo_sum, loo_count), parent_mean)
            with_stats = with_stats.withColumn(f"usual_{name}", mean)
        return with_stats.drop(*global_stats)

    initial_values = {**global_stats, **{f"usual_{name}": None for name in value_cols}}
    with_means = update_means(
        df.withColumns({name: lit(value) for name, value in initial_values.items()})
    )
    for level in level_cols:
        level_stats = df.dropna(subset=[level]).groupBy(level).agg(*sums, *counts)
        with_means = update_means(join_lookup(with_means, level_stats, [level]))
    return with_means


def sku_group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`predict_groups` on the source tables in ``data_dir``."""
    return predict_groups(FolderSource(spark, data_dir))


def sku_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`estimate_costs` on the source tables in ``data_dir``."""
    return estimate_costs(FolderSource(spark, data_dir))
