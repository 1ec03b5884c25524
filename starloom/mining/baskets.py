"""Market basket analysis of items bought in the same order."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    element_at,
    posexplode,
    size,
    sort_array,
)

from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.graphs import page_rank
from starloom.operators.skew import join_lookup, salted_join
from starloom.plans.fact import join_skus
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource, Source


def build_basket_items(source: Source, item_col: str) -> DataFrame:
    """Return distinct (``basket``, ``item``) rows pairing each order with its SKUs' ``item_col``."""
    sku_items = source["skus"].select("sku", item_col).dropna()
    order_lines = join_skus(source["pedido_itens"].where(col("qtd") > 0), sku_items)
    return checkpoint(
        order_lines.select("pedido", item_col).toDF("basket", "item").distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()


def find_product_pairs(source: Source, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` orders, with two-way confidence and lift."""
    basket_items = build_basket_items(source, "produto")
    item_counts = basket_items.groupBy("item").count()
    pairs = find_frequent_pairs(basket_items, min_orders).toDF(
        "produto_a", "produto_b", "pair_orders"
    )
    for side in ("a", "b"):
        pairs = join_lookup(
            pairs,
            item_counts.toDF(f"produto_{side}", f"orders_{side}"),
            [f"produto_{side}"],
        )
    pair_orders = col("pair_orders").cast("double")
    orders_a = col("orders_a").cast("double")
    orders_b = col("orders_b").cast("double")
    return pairs.withColumns(
        {
            "confidence_ab": pair_orders / orders_a,
            "confidence_ba": pair_orders / orders_b,
            "lift": pair_orders * _count_baskets(basket_items) / (orders_a * orders_b),
        }
    )


def find_frequent_group_sets(
    source: Source, min_orders: int = 5, support_denominator: int = 500
) -> DataFrame:
    """Return product group itemsets with at least ``min_orders`` orders and ``1 / support_denominator`` support.

    Infrequent groups are filtered out before each basket is collected into an array, so row size is
    bounded by the number of frequent groups, not the order size. Itemsets then grow by one group per
    iteration. Each row aggregates the baskets that contain an itemset and share the same suffix.
    """
    basket_items = build_basket_items(source, "grupo")
    num_orders = _count_baskets(basket_items)
    min_count = max(min_orders, -(-num_orders // support_denominator))
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    prefixes = (
        join_lookup(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
        .withColumn("items", array().cast("array<bigint>"))
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        candidates = checkpoint(_extend_itemsets(prefixes))
        counts = candidates.groupBy("items").agg(F.sum("baskets").alias("count"))
        levels.append(checkpoint(counts.where(col("count") >= min_count)))
        prefixes = _prune_itemsets(candidates, levels[-1])
    return reduce(DataFrame.union, levels).select(
        array_join(col("items").cast("array<string>"), ",").alias("group_set"),
        size("items").alias("set_size"),
        col("count").alias("order_count"),
        (col("count") / max(num_orders, 1)).alias("support"),
    )


def _prune_itemsets(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Keep frequent candidates, limiting ``rest`` to items that end a frequent itemset with the same prefix."""
    prefix_window = Window.partitionBy(F.slice("items", 1, size("items") - 1))
    last_items = collect_list(element_at("items", -1)).over(prefix_window)
    extensions = frequent_itemsets.select("items", last_items.alias("endings"))
    extendable = candidates.where(size("rest") > 0)
    joined = salted_join(
        extendable, extensions, ["items"], ["rest"], counts=frequent_itemsets
    )
    return joined.select(
        "items", "baskets", array_intersect("rest", "endings").alias("rest")
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend ``items`` by each item in ``rest``, summing ``baskets`` over identical rows."""
    return (
        itemsets.select("*", posexplode("rest").alias("place", "item"))
        .groupBy(
            array_append("items", col("item")).alias("items"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def compute_product_centrality(
    source: Source, min_orders: int = 2, iterations: int = 20
) -> DataFrame:
    """Run PageRank over product pairs with at least ``min_orders`` shared orders, weighted by that count."""
    pairs = find_frequent_pairs(build_basket_items(source, "produto"), min_orders)
    ranked = page_rank(pairs.withColumnRenamed("baskets", "weight"), iterations)
    return ranked.withColumnRenamed("node", "produto")


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_product_pairs` on the source tables in ``data_dir``."""
    return find_product_pairs(FolderSource(spark, data_dir))


def frequent_group_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_frequent_group_sets` on the source tables in ``data_dir``."""
    return find_frequent_group_sets(FolderSource(spark, data_dir))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_product_centrality` on the source tables in ``data_dir``."""
    return compute_product_centrality(FolderSource(spark, data_dir))
