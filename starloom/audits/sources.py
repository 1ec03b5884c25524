"""Data quality checks for the operational tables, which have no declared constraints."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    year,
)

from starloom.functions.numbers import total
from starloom.functions.text import clean
from starloom.operators.ordered import lower_median
from starloom.operators.skew import find_hot_keys, broadcast_join_hot_keys, salted_join
from starloom.runtime import checkpoint, create_literal_df
from starloom.sources.operational import FolderSource, Source

# Maps each foreign key column to the table it references.
FOREIGN_KEYS = {
    "pedidos.cliente": "cliente",
    "pedidos.vendedor": "funcionario",
    "pedido_itens.pedido": "pedidos",
    "pedido_itens.sku": "skus",
    "skus.produto": "produtos",
    "skus.grupo": "grupos",
    "skus.cor": "cores",
    "skus.unidade": "unidades",
}
MASTER_TABLES = (
    "cliente",
    "fornecedores",
    "funcionario",
    "produtos",
    "grupos",
    "cores",
    "unidades",
)


def orphan_keys(source: Source) -> DataFrame:
    """Count rows with a null or orphaned value for each foreign key.

    All child and parent keys are unioned and aggregated by value to avoid join skew and fan-out.
    """
    schema = "child_column string, value bigint, child_rows int, in_parent boolean"
    key_dfs = []
    for child_column, parent_table in FOREIGN_KEYS.items():
        table, column = child_column.split(".")
        key_name = lit(child_column)
        parent = source[parent_table]
        key_dfs.append(source[table].select(key_name, column, lit(1), lit(False)))
        key_dfs.append(parent.select(key_name, parent.columns[0], lit(0), lit(True)))
    seed_rows = [(child_column, None, 0, False) for child_column in FOREIGN_KEYS]
    value_counts = (
        reduce(
            DataFrame.union,
            key_dfs,
            create_literal_df(parent.sparkSession, seed_rows, schema),
        )
        .groupBy("child_column", "value")
        .agg(F.sum("child_rows").alias("rows"), F.max("in_parent").alias("in_parent"))
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("in_parent")
    return value_counts.groupBy("child_column").agg(
        F.sum("rows").alias("row_count"),
        total(when(is_null, col("rows")), "long").alias("null_rows"),
        total(when(is_orphan, col("rows")), "long").alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def duplicate_keys(source: Source) -> DataFrame:
    """Return duplicate IDs in each master table, with counts of their distinct row variants.

    If ``clean_variants`` exceeds 1, the dimension's contents depend on which row the load keeps.
    """

    def select_variants(table: str) -> DataFrame:
        df = source[table]
        key, *text_cols = df.columns
        cleaned = array(*(clean(col(name)) for name in text_cols))
        return df.select(lit(table), key, cleaned, array(*text_cols))

    return (
        reduce(DataFrame.union, map(select_variants, MASTER_TABLES))
        .toDF("table_name", "id", "clean", "raw")
        .groupBy("table_name", "id", "clean", "raw")
        .count()
        .groupBy("table_name", "id")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("raw_variants"),
            count_distinct("clean").alias("clean_variants"),
        )
        .where(col("row_count") > 1)
    )


def price_outliers(source: Source, factor: int = 3, min_lines: int = 5) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their SKU's yearly median."""
    price, median = col("preco"), col("median")
    order_years = (
        source["pedidos"].select("pedido", year("data_venda").alias("ano")).dropna()
    )
    priced = source["pedido_itens"].dropna(subset=["sku"]).where(price > 0)
    projected = priced.select("pedido", "item", "sku", "preco")
    lines = checkpoint(
        broadcast_join_hot_keys(
            projected, order_years, "pedido", find_hot_keys(priced, "pedido")
        )
    )
    medians = lower_median(lines, ["sku", "ano"], "preco").where(
        col("group_size") >= min_lines
    )
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        salted_join(lines, medians, ["sku", "ano"], ["pedido", "item"])
        .where(direction.isNotNull())
        .select(
            "pedido",
            "item",
            "sku",
            "ano",
            "preco",
            median.alias("median_price"),
            direction.alias("direction"),
        )
    )


def orphan_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`orphan_keys` on the tables in ``data_dir``."""
    return orphan_keys(FolderSource(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`duplicate_keys` on the tables in ``data_dir``."""
    return duplicate_keys(FolderSource(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`price_outliers` on the tables in ``data_dir``."""
    return price_outliers(FolderSource(spark, data_dir))
