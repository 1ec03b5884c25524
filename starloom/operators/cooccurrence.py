"""Exact frequent item pair mining for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.merging import top_n_per_key
from starloom.operators.skew import join_lookup
from starloom.runtime import checkpoint, get_shuffle_partitions

TILE_SIZE = 128


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return item pairs ``a`` < ``b`` whose shared ``baskets`` count is at least ``min_baskets``.

    ``items`` must contain distinct (``basket``, ``item``) rows.

    A very large basket generates a quadratic number of pairs, nearly all of them infrequent. Prefix
    filtering (Chaudhuri et al., 2006) avoids this. For each item, the largest ``min_baskets`` - 1
    baskets with more than ``tile`` items are deferred. A frequent pair always shares a basket that
    is not deferred for either item, so candidates are generated from the remaining baskets and the
    deferred ones are only checked for those candidates.
    """
    frequent_items = items.groupBy("item").count().where(col("count") >= min_baskets)
    basket_sizes = items.groupBy("basket").agg(count("*").alias("size"))
    eligible = join_lookup(items, frequent_items, ["item"], "left_semi")
    with_size = checkpoint(join_lookup(eligible, basket_sizes, ["basket"], "inner"))

    small = with_size.where(col("size") <= tile)
    large = with_size.where(col("size") > tile)
    deferred = top_n_per_key(large, ["item"], [desc("size"), "basket"], min_baskets - 1)
    deferred = checkpoint(deferred.select("basket", "item"))
    prefix = small.unionByName(large.join(deferred, ["basket", "item"], "left_anti"))
    pairs = (
        _generate_tiled_pairs(prefix, tile)
        .groupBy("a", "b")
        .agg(count("*").alias("listed"))
    )
    return _add_deferred_counts(pairs, deferred, large, min_baskets)


def _generate_tiled_pairs(items: DataFrame, tile: int) -> DataFrame:
    """Generate each basket's item pairs, splitting it into tiles to parallelise by tile pair."""
    num_tiles = ceil(col("size") / tile)
    item_tile = pmod(xxhash64("item"), num_tiles)
    other_tile = col("partner")
    tile_pairs = (
        items.withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            "basket",
            "item",
            item_tile.alias("own"),
            least(item_tile, other_tile).alias("low"),
            greatest(item_tile, other_tile).alias("high"),
        )
        .repartition(
            get_shuffle_partitions(items.sparkSession), "basket", "low", "high"
        )
        .groupBy("basket", "low", "high")
        .agg(
            collect_list(when(col("own") == col("low"), col("item"))).alias("left"),
            collect_list(when(col("own") == col("high"), col("item"))).alias("right"),
        )
    )
    return (
        tile_pairs.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .where((col("low") < col("high")) | (col("left") < col("right")))
        .select(least("left", "right").alias("a"), greatest("left", "right").alias("b"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred: DataFrame, large: DataFrame, min_baskets: int
) -> DataFrame:
    """Add shared baskets deferred for either item to the counts and return the frequent pairs."""
    deferred_by_item = deferred.groupBy("item").agg(collect_list("basket"))
    for side in ("a", "b"):
        pairs = join_lookup(pairs, deferred_by_item.toDF(side, f"held_{side}"), [side])
    # Null if either item has no deferred baskets, which means it is not in any large basket.
    to_check = array_union("held_a", "held_b")
    candidates = pairs.where(
        col("listed") + zeroifnull(array_size(to_check)) >= min_baskets
    )
    probes = candidates.select(
        "a", "b", "listed", explode_outer(to_check).alias("basket")
    )
    for side in ("a", "b"):
        lookup = large.select(
            "basket", col("item").alias(side), lit(True).alias(f"has_{side}")
        )
        probes = join_lookup(probes, lookup, ["basket", side])
    basket_count = F.max("listed") + count_if(col("has_a") & col("has_b"))
    pair_counts = probes.groupBy("a", "b").agg(basket_count.alias("baskets"))
    return pair_counts.where(col("baskets") >= min_baskets)
