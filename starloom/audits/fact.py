"""Data quality and reconciliation checks for the sales fact table."""

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    when,
)

from starloom.functions.dates import date_key, year_of
from starloom.functions.numbers import AMOUNT_SUM_TYPE, PRODUCT_SUM_TYPE, total
from starloom.operators.allocation import join_headers
from starloom.operators.profiling import profile_nulls, profile_unsigned_ranges
from starloom.operators.skew import find_hot_keys, broadcast_join_hot_keys
from starloom.plans.fact import (
    FACT_COLUMNS,
    FACT_COLUMN_MAPPING,
    KEY_BITS,
    gross_amount,
    join_skus,
    price_lines,
    build_priced_lines,
    sales_fact,
)
from starloom.plans.star import CLOSING_DATE, PlannedStar, StarSchema
from starloom.sources.operational import FolderSource, Source
from starloom.warehouse.star import FACT, FOREIGN_KEYS

HALF_CENT = Decimal("0.005")


def count_missing_values(source: Source, year: int) -> DataFrame:
    """Count nulls per fact column for one year, before they are filled or quarantined."""
    return profile_nulls(build_priced_lines(source, [year]).select(*FACT_COLUMNS))


def check_key_ranges(source: Source) -> DataFrame:
    """Check that each fact key fits the unsigned integer type used for it in a column store."""
    lines = source["pedido_itens"]
    matched_lines = join_skus(lines, source["skus"].select("sku", "grupo"))
    orders = source["pedidos"].withColumn("fk_tempo_id", date_key("data_venda"))
    keys = broadcast_join_hot_keys(
        matched_lines, orders, "pedido", find_hot_keys(lines, "pedido")
    )
    return profile_unsigned_ranges(
        keys.withColumnsRenamed(FACT_COLUMN_MAPPING), KEY_BITS
    )


def find_unbalanced_discounts(fact: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders whose line discounts do not sum to the header discount.

    A difference of up to half a cent per line is ``rounding``. A larger one is ``unallocated`` (e.g.
    the order total is 0 or lines were quarantined). A null header discount is ``null_discount``.
    """
    headers = orders.select("pedido", "desconto").toDF("id_venda", "header_discount")
    difference = (col("allocated") - col("header_discount")).cast(AMOUNT_SUM_TYPE)
    finding = (
        when(difference.isNull(), "null_discount")
        .when(F.abs(difference) <= col("line_count") * HALF_CENT, "rounding")
        .otherwise("unallocated")
    )
    return (
        fact.groupBy("id_venda")
        .agg(count("*").alias("line_count"), total("valor_desconto").alias("allocated"))
        .join(headers, "id_venda")
        .where(~difference.eqNullSafe(0))
        .select(
            "id_venda",
            "line_count",
            "header_discount",
            "allocated",
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )


def reconcile_source_lines(source: Source) -> DataFrame:
    """Summarize all source lines by year and outcome: loaded, quarantined, or the drop reason."""
    lines = source["pedido_itens"]
    skus = source["skus"].select("sku", "grupo", lit(True).alias("has_sku"))
    orders = source["pedidos"].withColumn("has_order", lit(True))
    joined = join_headers(
        join_skus(lines, skus, "left"),
        orders,
        "pedido",
        when(col("has_sku"), gross_amount()),
        hot=find_hot_keys(lines, "pedido"),
        how="left",
    )
    priced = price_lines(
        joined.withColumn("gross", gross_amount()), "has_order", "has_sku", "gross"
    )
    outcome = (
        when(col("has_order").isNull(), "no_order")
        .when(col("ano_mes").isNull(), "no_date")
        .when(col("has_sku").isNull(), "unknown_sku")
        .when(col("reason").isNotNull(), "quarantined")
        .otherwise("loaded")
    )
    year = coalesce(year_of("ano_mes"), lit(0))
    return priced.groupBy(year.alias("ano"), outcome.alias("outcome")).agg(
        count("*").alias("line_count"),
        count_distinct("id_venda").alias("order_count"),
        total("gross", PRODUCT_SUM_TYPE).alias("gross"),
    )


def find_missing_dimension_keys(star: StarSchema) -> DataFrame:
    """Return fact foreign keys with no matching dimension row, with totals for the affected sales.

    Loads do not reject these lines, so use the result to identify master data that needs fixing.
    """
    key_map = map_from_arrays(lit(list(FOREIGN_KEYS)), array(*FOREIGN_KEYS))
    fact_keys = (
        star[FACT]
        .select(
            explode(key_map).alias("foreign_key", "id"), "valor_liquido", "data_venda"
        )
        .groupBy("foreign_key", "id")
        .agg(
            count("*").alias("line_count"),
            total("valor_liquido").alias("net"),
            F.max("data_venda").alias("last_sale"),
        )
    )
    dim_keys = (
        star[spec].select(lit(foreign_key), *spec.sort_by).toDF("foreign_key", "id")
        for foreign_key, spec in FOREIGN_KEYS.items()
    )
    return fact_keys.join(
        reduce(DataFrame.union, dim_keys), ["foreign_key", "id"], "left_anti"
    )


def fact_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`count_missing_values` for the closing year on the tables in ``data_dir``."""
    return count_missing_values(FolderSource(spark, data_dir), CLOSING_DATE.year)


def fact_key_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_key_ranges` on the tables in ``data_dir``."""
    return check_key_ranges(FolderSource(spark, data_dir))


def discount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_unbalanced_discounts` on the tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return find_unbalanced_discounts(sales_fact(source), source["pedidos"])


def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`reconcile_source_lines` on the tables in ``data_dir``."""
    return reconcile_source_lines(FolderSource(spark, data_dir))


def fact_dimension_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`find_missing_dimension_keys` on the tables in ``data_dir``."""
    return find_missing_dimension_keys(PlannedStar.of_folder(spark, data_dir))
