"""Restatement of monthly sales after applying CDC changes to the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from starloom.functions.numbers import total
from starloom.operators.skew import materialize_distinct_keys, join_lookup
from starloom.plans.changes import ORDER_LINES, ORDERS, get_changed_orders
from starloom.plans.fact import sales_fact
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource, Source


def compute_restatement(source: Source, cdc_df: DataFrame) -> DataFrame:
    """Reconcile each month's net sales before and after applying the CDC log.

    The difference is broken down into orders that were added, removed, moved in from or out to
    another month, or edited within the same month. Only orders affected by the log are recomputed.
    """
    changed_keys_df = materialize_distinct_keys(get_changed_orders(cdc_df))
    updated_tables = {
        table.name: checkpoint(
            table.after(
                join_lookup(
                    source[table.name], changed_keys_df, ["pedido"], "left_semi"
                ),
                cdc_df,
            )
        ).drop("last_lsn")
        for table in (ORDERS, ORDER_LINES)
    }
    restated_df = _aggregate_order_net(
        sales_fact({**updated_tables, "skus": source["skus"]}), "new"
    )
    revisions_df = changed_keys_df.toDF("id_venda").join(
        restated_df, "id_venda", "left"
    )
    old, new = col("old"), col("new")
    orders_df = (
        _aggregate_order_net(sales_fact(source), "old")
        .join(revisions_df.withColumn("touched", lit(True)), "id_venda", "full")
        .select(old, when(col("touched"), new).otherwise(old).alias("new"))
    )

    months = array_distinct(array_compact(array(old["month"], new["month"])))
    is_old_month = old["month"] == col("ano_mes")
    is_new_month = new["month"] == col("ano_mes")

    def sum_net_if(version: Column, condition: Column) -> Column:
        return total(when(condition, version["net"]))

    return (
        orders_df.withColumn("ano_mes", explode(months))
        .groupBy("ano_mes")
        .agg(
            sum_net_if(old, is_old_month).alias("old_net"),
            sum_net_if(new, old.isNull()).alias("added_net"),
            sum_net_if(old, new.isNull()).alias("removed_net"),
            sum_net_if(new, is_new_month & ~is_old_month).alias("moved_in_net"),
            sum_net_if(old, is_old_month & ~is_new_month).alias("moved_out_net"),
            total(when(is_old_month & is_new_month, new["net"] - old["net"])).alias(
                "edited_net"
            ),
            count_if(is_old_month & is_new_month & (new["net"] != old["net"])).alias(
                "edited_orders"
            ),
            sum_net_if(new, is_new_month).alias("new_net"),
        )
    )


def _aggregate_order_net(fact_df: DataFrame, output_col: str) -> DataFrame:
    summary = struct(
        F.min("ano_mes").alias("month"), total("valor_liquido").alias("net")
    )
    return fact_df.groupBy("id_venda").agg(summary.alias(output_col))


def sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_restatement` on the source tables and full CDC log in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return compute_restatement(source, source["vendas_cdc"])
