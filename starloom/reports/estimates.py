"""Approximate dashboard metrics that shuffle mergeable sketches instead of raw rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    to_date,
    unix_date,
    when,
)

from starloom.functions.dates import year_of
from starloom.functions.numbers import total
from starloom.plans.fact import CUSTOMER, GROUP, sales_fact
from starloom.sources.operational import FolderSource

# HyperLogLog with 2**14 registers has a standard error of 0.8%.
SKETCH_BITS = 14
# Limits a quantile's relative rank error to 1 in 10,000 rows.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
ALL_GROUPS = -1


def estimate_distinct_customers(fact_df: DataFrame) -> DataFrame:
    """Estimate distinct customers per year and product group. Group -1 is the yearly total."""
    sketches_df = fact_df.groupBy(year_of("ano_mes").alias("ano"), GROUP).agg(
        count("*").alias("lines"), hll_sketch_agg(CUSTOMER, SKETCH_BITS).alias("sketch")
    )
    return (
        sketches_df.withColumn(GROUP, explode(array(GROUP, lit(ALL_GROUPS))))
        .groupBy("ano", GROUP)
        .agg(
            F.sum("lines").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"),
        )
    )


def estimate_rolling_customers(
    orders_df: DataFrame, window_sizes: Sequence[int] = (30, 365)
) -> DataFrame:
    """Estimate distinct customers over trailing windows, sized in days, for each day with orders.

    Dates are split into blocks as long as the window. A trailing window is then a prefix of the
    current block plus a suffix of the previous one, so each day needs only two cumulative sketch
    unions regardless of window size.
    """
    daily_df = (
        orders_df.dropna(subset=["cliente", "data_venda"])
        .groupBy(to_date("data_venda").alias("sale_date"))
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("cliente", SKETCH_BITS).alias("sketch"),
        )
    )
    epoch_day = unix_date("sale_date")
    size = col("span")
    blocks_back = col("blocks_back")
    exploded_df = (
        daily_df.withColumn("span", explode(lit(list(window_sizes))))
        .withColumn("blocks_back", explode(lit([0, 1])))
        .withColumn("sketch", when(blocks_back == 0, col("sketch")))
        .withColumns(
            {
                "block": floor(epoch_day / size) - blocks_back,
                "position": pmod(epoch_day, size),
            }
        )
    )
    block_window = Window.partitionBy(size, "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_sketch = hll_union_agg("sketch").over(
        block_window.orderBy("position", blocks_back)
    )
    suffix_window = block_window.orderBy(desc("position"), blocks_back.desc())
    partial_sketch = when(blocks_back == 0, prefix_sketch).when(
        count("sketch").over(suffix_window) > 0,
        hll_union_agg("sketch").over(suffix_window),
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(when(size == days, col("part")))).alias(
            f"customers_{days}d"
        )
        for days in window_sizes
    )
    return (
        exploded_df.withColumn("part", partial_sketch)
        .groupBy("sale_date", "order_count")
        .agg(*estimates)
    )


def estimate_order_value_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of net order value per month."""
    orders_df = fact_df.groupBy("ano_mes", "id_venda").agg(
        total("valor_liquido").alias("value")
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return orders_df.groupBy("ano_mes").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_skus(lines_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` SKUs by order line count.

    The counts are exact: each task shuffles one partial count per SKU, which is about as much
    data as a sufficiently accurate sketch would need.
    """
    counts_df = (
        lines_df.dropna(subset=["sku"])
        .groupBy("sku")
        .agg(count("*").alias("line_estimate"))
    )
    return counts_df.orderBy(desc("line_estimate"), "sku").limit(top_n)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`estimate_distinct_customers` on the source tables in ``data_dir``."""
    return estimate_distinct_customers(sales_fact(FolderSource(spark, data_dir)))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`estimate_rolling_customers` on the source tables in ``data_dir``."""
    return estimate_rolling_customers(FolderSource(spark, data_dir)["pedidos"])


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`estimate_order_value_quantiles` on the source tables in ``data_dir``."""
    return estimate_order_value_quantiles(sales_fact(FolderSource(spark, data_dir)))


def approx_frequent_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_frequent_skus` on the source tables in ``data_dir``."""
    return find_frequent_skus(FolderSource(spark, data_dir)["pedido_itens"])
