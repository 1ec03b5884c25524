"""Product reports: best sellers, ABC classification, cost, margin and price elasticity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    desc,
    lit,
    log,
    try_divide,
    var_pop,
    when,
)

from starloom.functions.dates import epoch_seconds, year_of
from starloom.functions.numbers import AMOUNT_SUM_TYPE, PRODUCT_SUM_TYPE, total
from starloom.jobs.fact import FactLoader
from starloom.operators.as_of import as_of_join
from starloom.operators.merging import top_n_per_key
from starloom.operators.ordered import scan, sum_before
from starloom.operators.skew import join_lookup
from starloom.plans import dimensions
from starloom.plans.fact import GROUP, SKU, sales_fact
from starloom.plans.messages import VERSIONED_PRODUCTS, get_valid_products
from starloom.sources.operational import FolderSource
from starloom.warehouse.revisions import read_current_fact
from starloom.warehouse.table import Warehouse


def rank_best_sellers(
    fact_df: DataFrame, products_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top SKUs by net sales per year and product group, breaking ties by lowest ID."""
    totals_df = fact_df.groupBy(year_of("ano_mes").alias("ano"), GROUP, SKU).agg(
        total("quantidade_vendida").alias("quantity"),
        total("valor_liquido").alias("net"),
    )
    top_df = top_n_per_key(totals_df, ["ano", GROUP], [desc("net"), SKU], top_n)
    enriched_df = join_lookup(
        top_df, products_df.select("id", "descricao").toDF(SKU, "product_name"), [SKU]
    )
    return enriched_df.select(
        "ano", GROUP, "place", SKU, "product_name", "quantity", "net"
    )


def assign_abc_classes(
    fact_df: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify SKUs with positive net sales by the cumulative sales share of higher-ranked SKUs."""
    net = col("net")
    net_before = col("net_before").cast(AMOUNT_SUM_TYPE)
    sku_sales_df = (
        fact_df.groupBy(SKU).agg(total("valor_liquido").alias("net")).where(net > 0)
    )
    ranked_df = scan(
        sku_sales_df,
        [],
        [-net, SKU],
        places_before=sum_before(lit(1)),
        net_before=sum_before(net),
    )
    total_net = lit(ranked_df.agg(total(net)).first()[0])
    abc_class = (
        when(net_before * 100 < total_net * a_percent, "A")
        .when(net_before * 100 < total_net * b_percent, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        SKU,
        (col("places_before") + 1).alias("place"),
        net,
        (net_before + net).cast(AMOUNT_SUM_TYPE).alias("cumulative_net"),
        abc_class.alias("abc_class"),
    )


def compute_margin_at_current_cost(fact_df: DataFrame, skus_df: DataFrame) -> DataFrame:
    """Compute margin per month and product group using the operational system's current costs.

    The fact table is pre-aggregated by month and SKU before joining the live table. Lines whose SKU
    has no cost are included in ``net`` but excluded from ``margin``.
    """
    sku_sales_df = fact_df.groupBy("ano_mes", GROUP, SKU).agg(
        count("*").alias("lines"),
        F.sum("quantidade_vendida").alias("quantity"),
        F.sum("valor_liquido").alias("sku_net"),
    )
    enriched_df = join_lookup(
        sku_sales_df, skus_df.select(col("sku").alias(SKU), "custo"), [SKU]
    )
    has_cost = col("custo").isNotNull()
    cost = col("quantity") * col("custo")
    return enriched_df.groupBy("ano_mes", GROUP).agg(
        F.sum("lines").alias("line_count"),
        total(when(~has_cost, col("lines")), "long").alias("uncosted_lines"),
        total("sku_net").alias("net"),
        total(cost, PRODUCT_SUM_TYPE).alias("cost"),
        total(col("sku_net") - cost, PRODUCT_SUM_TYPE).alias("margin"),
    )


def compute_cost_at_sale_time(fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Compute net sales and cost per month and SKU, using the product version as of each sale."""
    sales_df = fact_df.select(
        SKU,
        epoch_seconds(col("data_venda")).alias("_version"),
        "ano_mes",
        "quantidade_vendida",
        "valor_liquido",
    )
    tie_breakers = ["msg_offset", "msg_partition"]
    costs_df = versions_df.select(
        col("codigo").alias(SKU), "_version", *tie_breakers, "custo"
    )
    unit_cost = col("matched.custo")
    return (
        as_of_join(sales_df, costs_df, [SKU], "_version", ties=tie_breakers)
        .groupBy("ano_mes", SKU)
        .agg(
            count("*").alias("line_count"),
            count_if(unit_cost.isNull()).alias("uncosted_lines"),
            total("valor_liquido").alias("net"),
            total(col("quantidade_vendida") * unit_cost, PRODUCT_SUM_TYPE).alias(
                "cost"
            ),
        )
    )


def compute_price_elasticity(fact_df: DataFrame) -> DataFrame:
    """Compute each product group's within-SKU regression slope of log quantity on log price.

    The slope is null if no SKU in the group was sold at more than one price. Per-SKU moments are
    computed in a single pass.
    """
    price = col("valor_unitario")
    quantity = col("quantidade_vendida")
    line_count = count("*")
    price_varies = F.min(price) < F.max(price)
    moments_df = (
        fact_df.where((price > 0) & (quantity > 0))
        .groupBy(GROUP, SKU)
        .agg(
            line_count.alias("lines"),
            when(price_varies, line_count * covar_pop(log(price), log(quantity))).alias(
                "xy"
            ),
            when(price_varies, line_count * var_pop(log(price))).alias("xx"),
        )
    )
    slope = try_divide(F.sum("xy"), F.sum("xx"))
    return moments_df.groupBy(GROUP).agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("sku_count"),
        when(F.abs(slope) < 1e-9, 0.0).otherwise(slope).alias("elasticity"),
    )


def best_products_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rank_best_sellers` on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return rank_best_sellers(sales_fact(source), dimensions.products(source))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`assign_abc_classes` on the source tables in ``data_dir``."""
    return assign_abc_classes(sales_fact(FolderSource(spark, data_dir)))


def sales_margin_live_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fact table from ``data_dir`` and compute its margin at current source costs."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    FactLoader(source, warehouse).backfill()
    return compute_margin_at_current_cost(read_current_fact(warehouse), source["skus"])


def sales_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_cost_at_sale_time` on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    versions_df = get_valid_products(source["produto_mensagens"], VERSIONED_PRODUCTS)
    return compute_cost_at_sale_time(sales_fact(source), versions_df)


def group_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_price_elasticity` on the source tables in ``data_dir``."""
    return compute_price_elasticity(sales_fact(FolderSource(spark, data_dir)))
