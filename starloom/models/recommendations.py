"""Recommend products that a customer has not bought yet, using latent class clustering.

Each cluster has its own product distribution: its members' purchase counts, smoothed by a global
popularity prior. Customers are initialised randomly and iteratively reassigned to the cluster with
the highest leave-one-out likelihood. A product's score is its weight in the customer's cluster.
Training uses every purchase, generates no product pairs, and looks up at most one count per purchase
and cluster. Customers are partitioned into blocks, and a product's counts are shuffled once to each
block that bought it.

Scoring also avoids a cross join of customers and products. Products with no buyers in a cluster
keep their global order, so the exact top N come from the top of the cluster and global rankings.
"""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.operators.merging import top_n_per_key
from starloom.operators.ordered import number_rows
from starloom.operators.skew import explode_sequence, join_lookup, salted_join
from starloom.plans.fact import CUSTOMER, SKU, sales_fact
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource

# Tuned by training on data through 2023 and counting hits in 2024.
NUM_CLUSTERS = 128
NUM_ITERATIONS = 5
PRIOR_PURCHASES = 2000.0
_GLOBAL_CLUSTER_ID = -1
# Each task loads one block of purchases and scores them against the clusters in batches of _STEP.
_PURCHASES_PER_BLOCK = 5_000_000
_STEP = 4096
# Number of top-ranked products to broadcast per cluster.
_SHORTLIST = 1000


def recommend(
    fact: DataFrame, skus: DataFrame, cutoff: date, places: int = 10
) -> DataFrame:
    """Return each customer's top ``places`` new products, based on purchases before the cut-off."""
    purchases = checkpoint(get_purchased_products(fact, skus, cutoff))
    return rank_unpurchased_products(
        purchases, fit_customer_clusters(purchases), places
    )


def get_purchased_products(fact: DataFrame, skus: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct (customer, ``produto``) pairs for purchases before the cut-off."""
    sales = fact.where(
        (col("quantidade_vendida") > 0) & (to_date("data_venda") < cutoff)
    )
    sku_products = skus.select(col("sku").alias(SKU), "produto").dropna()
    return (
        join_lookup(sales, sku_products, [SKU], "inner")
        .select(CUSTOMER, "produto")
        .distinct()
    )


def fit_customer_clusters(
    purchases: DataFrame, classes: int = NUM_CLUSTERS, rounds: int = NUM_ITERATIONS
) -> DataFrame:
    """Cluster customers and return each one's cluster id (``taste``) and product ``count``."""
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(purchases.count() / _PURCHASES_PER_BLOCK))
    block = pmod(F.hash(CUSTOMER), lit(num_blocks))
    initial_cluster = pmod(xxhash64(CUSTOMER), lit(classes))
    baskets = checkpoint(
        _build_customer_baskets(purchases).withColumns(
            {"block": block, "taste": initial_cluster}
        )
    )
    priors = checkpoint(
        _compute_product_priors(
            purchases, sort_array(collect_set(block)).alias("blocks")
        )
    )
    for _ in range(rounds):
        baskets = checkpoint(_reassign_clusters(baskets, priors, classes))
    return baskets.select(CUSTOMER, "count", "taste")


def rank_unpurchased_products(
    purchases: DataFrame, assignments: DataFrame, places: int
) -> DataFrame:
    """Return each customer's top ``places`` unpurchased products by weight in their cluster."""
    baskets = checkpoint(
        assignments.join(_build_customer_baskets(purchases).drop("count"), CUSTOMER)
    )
    priors = _compute_product_priors(purchases)
    cluster_counts = join_lookup(_count_cluster_buyers(baskets), priors, ["produto"])
    scores = cluster_counts.select(
        "taste", "produto", (col("buyers") + col("prior")).alias("score")
    )
    scores = scores.union(priors.select(lit(_GLOBAL_CLUSTER_ID), "produto", "prior"))
    rankings = number_rows(scores, ["taste", desc("score"), "produto"], "position")
    span_aggs = F.min("position").alias("first"), count("*").alias("size")
    spans = checkpoint(rankings.groupBy("taste").agg(*span_aggs))

    fits_shortlist = col("count") + places <= _SHORTLIST
    return _recommend_from_shortlists(
        baskets.where(fits_shortlist), rankings, spans, places
    ).union(
        _recommend_from_full_rankings(
            baskets.where(~fits_shortlist), rankings, spans, places
        )
    )


def _recommend_from_shortlists(
    baskets: DataFrame, rankings: DataFrame, spans: DataFrame, places: int
) -> DataFrame:
    """Recommend via broadcast joins, avoiding a shuffle, for customers who cannot exhaust a shortlist."""
    in_shortlist = col("position") - col("first") < _SHORTLIST
    top_products = rankings.join(broadcast(spans), "taste").where(in_shortlist)
    global_top = top_products.where(col("taste") == _GLOBAL_CLUSTER_ID).select(
        "produto", "score"
    )
    scores = checkpoint(
        global_top.crossJoin(broadcast(spans.select("taste")))
        .union(top_products.select("produto", "score", "taste"))
        .groupBy("taste", "produto")
        .agg(F.max("score").alias("score"))
    )
    sorted_by_score = sort_array(collect_list(struct(-col("score"), "produto")))
    shortlists = scores.groupBy("taste").agg(
        sorted_by_score["produto"].alias("shortlist")
    )
    unpurchased = array_except(
        F.slice("shortlist", 1, (col("count") + places).cast("int")), "products"
    )
    return (
        baskets.join(broadcast(shortlists), "taste")
        .select(
            CUSTOMER,
            "taste",
            posexplode(F.slice(unpurchased, 1, places)).alias("ahead", "produto"),
        )
        .join(broadcast(scores), ["taste", "produto"])
        .select(CUSTOMER, (col("ahead") + 1).alias("place"), "produto", "score")
    )


def _recommend_from_full_rankings(
    baskets: DataFrame, rankings: DataFrame, spans: DataFrame, places: int
) -> DataFrame:
    """Recommend from the full rankings, for customers with any number of purchases."""
    assignments = baskets.select(CUSTOMER, "count", "taste")
    purchases = baskets.select(CUSTOMER, explode("products").alias("produto"))
    with_global = assignments.withColumn(
        "taste", explode(array("taste", lit(_GLOBAL_CLUSTER_ID)))
    )
    max_depth = least(col("count") + places, col("size"))
    positions = explode_sequence(
        with_global.join(broadcast(spans), "taste"), max_depth, "depth"
    ).select(CUSTOMER, (col("first") + col("depth") - 1).alias("position"))
    candidates = (
        salted_join(positions, rankings, ["position"], [CUSTOMER])
        .groupBy(CUSTOMER, "produto")
        .agg(F.max("score").alias("score"))
        .join(purchases, [CUSTOMER, "produto"], "left_anti")
    )
    top_products = top_n_per_key(
        candidates, [CUSTOMER], [desc("score"), "produto"], places
    )
    return top_products.select(CUSTOMER, "place", "produto", "score")


def _build_customer_baskets(purchases: DataFrame) -> DataFrame:
    """Collect each customer's ``products`` (bounded by the catalogue size) and their ``count``."""
    products = collect_list("produto").alias("products")
    return purchases.groupBy(CUSTOMER).agg(count("*").alias("count"), products)


def _compute_product_priors(purchases: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each product's ``prior`` weight, shared by all clusters, plus any ``extra_aggs``."""
    prior = count("*") * (PRIOR_PURCHASES / max(purchases.count(), 1))
    return purchases.groupBy("produto").agg(prior.alias("prior"), *extra_aggs)


def _count_cluster_buyers(baskets: DataFrame) -> DataFrame:
    purchases = baskets.select("taste", explode("products").alias("produto"))
    return purchases.groupBy("produto", "taste").agg(count("*").alias("buyers"))


def _offers(baskets: DataFrame, shop: DataFrame, classes: int) -> DataFrame:
    """Return each product's buyer counts per cluster, replicated to every ``block`` that bought it."""
    cluster_id = col("taste").cast("byte" if classes <= 128 else "int").alias("option")
    # Sorting puts equal counts into runs that compress well.
    cluster_counts = sort_array(
        collect_list(struct(col("buyers").cast("int").alias("n"), cluster_id))
    )
    product_stats = (
        _count_cluster_buyers(baskets)
        .groupBy("produto")
        .agg(cluster_counts.alias("offers"))
    )
    return product_stats.join(shop, "produto").select(
        explode("blocks").alias("block"),
        "produto",
        "prior",
        col("offers.option").alias("options"),
        col("offers.n").alias("buyers"),
    )


def _reassign_clusters(baskets: DataFrame, shop: DataFrame, classes: int) -> DataFrame:
    """Run one reassignment iteration. Customers who share no product with others keep their cluster."""
    cluster_totals = np.zeros(classes)
    all_clusters = np.arange(classes)
    for cluster_id, total in baskets.groupBy("taste").sum("count").collect():
        cluster_totals[cluster_id] = total
    schema = baskets.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def reassign_block(customers: pa.Table, product_stats: pa.Table) -> pa.Table:
        product_ids = product_stats["produto"].to_numpy()
        priors = product_stats["prior"].to_numpy()
        cluster_ids = pc.list_flatten(product_stats["options"]).to_numpy()
        buyer_counts = pc.list_flatten(product_stats["buyers"]).to_numpy()
        list_lengths = pc.list_value_length(product_stats["options"]).to_numpy()
        list_ends = list_lengths.cumsum()
        sort_order = product_ids.argsort()
        sorted_ids = product_ids[sort_order]

        def predict_clusters(
            purchases: np.ndarray, counts: np.ndarray, current_clusters: np.ndarray
        ) -> np.ndarray:
            customer_indices = np.arange(len(counts)).repeat(counts)
            scores = np.zeros((len(counts), classes))
            for start in range(0, len(purchases), _STEP):
                product_idx = sort_order[
                    sorted_ids.searchsorted(purchases[start : start + _STEP])
                ]
                lengths = list_lengths[product_idx]
                flat_idx = (list_ends[product_idx] - lengths.cumsum()).repeat(
                    lengths
                ) + np.arange(lengths.sum())
                customer_idx = customer_indices[start : start + _STEP].repeat(lengths)
                clusters = cluster_ids[flat_idx]
                other_buyers = buyer_counts[flat_idx] - (
                    clusters == current_clusters[customer_idx]
                )
                # Sum in fixed point (units of 1e-6) so that row order cannot affect the assignment.
                terms = np.floor(
                    1e6 * np.log1p(other_buyers / priors[product_idx].repeat(lengths))
                )
                np.add.at(scores.reshape(-1), customer_idx * classes + clusters, terms)
            basket_sizes = counts[:, None]
            is_current = all_clusters == current_clusters[:, None]
            log_normaliser = basket_sizes * np.log(
                cluster_totals - is_current * basket_sizes + PRIOR_PURCHASES
            )
            log_likelihood = np.where(
                scores > 0, scores - np.floor(1e6 * log_normaliser), -np.inf
            )
            best_clusters = classes - 1 - log_likelihood[:, ::-1].argmax(axis=1)
            return np.where(scores.any(axis=1), best_clusters, current_clusters)

        new_clusters = [
            predict_clusters(
                *map(
                    np.asarray,
                    (batch["products"].flatten(), batch["count"], batch["taste"]),
                )
            )
            for batch in customers.to_batches(_STEP)
        ]
        return (
            customers.drop_columns("taste")
            .append_column("taste", new_clusters)
            .cast(arrow_schema)
        )

    block_stats = _offers(baskets, shop, classes)
    # Both sides of the cogroup derive from baskets, so re-alias to avoid ambiguous column references.
    aliased_baskets = baskets.toDF(*baskets.columns)
    cogrouped = aliased_baskets.groupBy("block").cogroup(block_stats.groupBy("block"))
    return cogrouped.applyInArrow(reassign_block, schema)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`recommend` as of 2025-01-01 on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return recommend(sales_fact(source), source["skus"], date(2025, 1, 1))
