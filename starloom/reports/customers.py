"""Customer reports: RFM scores, cohort retention and returns matching."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    map_from_arrays,
    to_date,
)

from starloom.functions.dates import month_index
from starloom.functions.numbers import AMOUNT_SUM_TYPE, total
from starloom.operators.as_of import as_of_join
from starloom.operators.ordered import compute_value_ranks
from starloom.operators.skew import join_lookup
from starloom.plans.fact import CUSTOMER, SKU, sales_fact
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource

SCORING_DATE = CLOSING_DATE + timedelta(days=1)


def compute_rfm_metrics(fact_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, order count and net sales before ``as_of``."""
    sale_date = to_date("data_venda")
    return (
        fact_df.where(sale_date < as_of)
        .groupBy(CUSTOMER)
        .agg(
            datediff(lit(as_of), F.max(sale_date)).alias("recency_days"),
            count_distinct("id_venda").alias("order_count"),
            total("valor_liquido").alias("net"),
        )
    )


def compute_rfm_scores(fact_df: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by percentile rank.

    Unlike ``ntile``, this gives tied values the same score and avoids a single-partition sort.
    """
    rfm_df = checkpoint(compute_rfm_metrics(fact_df, as_of))
    metrics = {
        "r_score": -col("recency_days").cast(AMOUNT_SUM_TYPE),
        "f_score": col("order_count").cast(AMOUNT_SUM_TYPE),
        "m_score": col("net"),
    }
    metric_map = map_from_arrays(lit(list(metrics)), array(*metrics.values()))
    ranks_df = compute_value_ranks(rfm_df.select(explode(metric_map)), ["key"], "value")
    quintile = call_function("div", 5 * col("rows_below"), lit(max(rfm_df.count(), 1)))
    score = (quintile + 1).cast("int")
    result_df = rfm_df
    for name, metric in metrics.items():
        scores_df = ranks_df.where(col("key") == name).select(
            "value", score.alias(name)
        )
        result_df = join_lookup(
            result_df.withColumn("value", metric), scores_df, ["value"]
        ).drop("value")
    return result_df


def compute_cohort_retention(fact_df: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    # Aggregating first limits each window partition to one row per month, even for heavy buyers.
    activity_df = fact_df.groupBy(CUSTOMER, "ano_mes").agg(
        F.sum("valor_liquido").alias("net")
    )
    months_since = (month_index("ano_mes") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohorts_df = (
        activity_df.withColumn(
            "cohort_month", F.min("ano_mes").over(Window.partitionBy(CUSTOMER))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), total("net").alias("net"))
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts_df.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "net",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def match_returns(fact_df: DataFrame) -> DataFrame:
    """Match each return to the customer's latest strictly earlier purchase of that SKU, if any.

    An order counts as a return of a SKU when its total quantity for that SKU is negative.
    """
    join_keys = [CUSTOMER, SKU]
    quantity = col("quantity")
    by_order_sku = fact_df.groupBy("id_venda", *join_keys, "data_venda")
    transactions_df = checkpoint(
        by_order_sku.agg(total("quantidade_vendida").alias("quantity"))
    )
    returns_df = transactions_df.where(quantity < 0)
    purchases_df = transactions_df.where(quantity > 0).drop("quantity")
    candidates_df = join_lookup(
        purchases_df, returns_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    matched_df = as_of_join(
        returns_df,
        candidates_df,
        join_keys,
        "data_venda",
        strictly_before=True,
        ties=["id_venda"],
    )
    return matched_df.select(
        "id_venda",
        SKU,
        CUSTOMER,
        (-quantity).alias("returned_quantity"),
        col("matched.id_venda").alias("original_sale"),
        datediff("data_venda", "matched.data_venda").alias("days_held"),
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_rfm_scores` on the source tables in ``data_dir``."""
    return compute_rfm_scores(sales_fact(FolderSource(spark, data_dir)), SCORING_DATE)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_cohort_retention` on the source tables in ``data_dir``."""
    return compute_cohort_retention(sales_fact(FolderSource(spark, data_dir)))


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`match_returns` on the source tables in ``data_dir``."""
    return match_returns(sales_fact(FolderSource(spark, data_dir)))
