"""Customer churn prediction and segmentation with Spark ML."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    to_date,
    when,
)

from starloom.plans.fact import CUSTOMER, sales_fact
from starloom.reports.customers import SCORING_DATE, compute_rfm_metrics
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource

SEED = 7
# Lookback windows for the order count features, in days before the cut-off.
_LOOKBACK_DAYS = (90, 365, 730)


def predict_churn(fact: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing customer's probability of no purchase in the year after the cut-off.

    A logistic regression is trained on the snapshot from a year earlier, whose labels were all
    known by the cut-off. ``churned`` is the observed outcome and does not affect the score.
    """
    snapshots = checkpoint(_build_feature_snapshots(fact, cutoff))
    recency = col("recency_days")
    tenure = col("tenure_days")
    orders = col("orders")
    order_interval = (tenure - recency + 365) / orders
    features = [
        *(
            log1p(column)
            for column in (recency, tenure, orders, recency / order_interval)
        ),
        *(log1p(f"orders_{days}d") for days in _LOOKBACK_DAYS),
        sqrt(least(recency, lit(max(_LOOKBACK_DAYS)))),
    ]
    features_df = snapshots.withColumn("features", array_to_vector(array(*features)))
    train_df, scoring_df = (
        features_df.where(col("years_back") == years) for years in (1, 0)
    )

    num_examples, num_churned = train_df.agg(
        count("*"), count_if(col("churned") == 1)
    ).first()
    if 0 < num_churned < num_examples:
        model = LogisticRegression(labelCol="churned", regParam=0.001, tol=1e-4).fit(
            train_df
        )
        # Send only the coefficients to executors. The model summary references the SparkSession,
        # which cannot be serialised once any of its jobs has observed metrics.
        terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
        log_odds = sum(feature * weight for feature, weight in terms) + model.intercept
        probability = 1 / (1 + exp(-log_odds))
    else:
        probability = lit((num_churned + 1) / (num_examples + 2))
    return scoring_df.select(
        CUSTOMER, recency, "churned", probability.alias("churn_probability")
    )


def _build_feature_snapshots(fact: DataFrame, cutoff: date) -> DataFrame:
    """Build customer features and 12-month churn labels as of the cut-off and a year earlier."""
    day = col("day")
    snapshot_date = add_months(lit(cutoff), -12 * col("years_back"))
    order_age = when(day < snapshot_date, datediff(snapshot_date, day))
    is_retained = bool_or(
        (day >= snapshot_date) & (day < add_months(snapshot_date, 12))
    )
    return (
        fact.select(CUSTOMER, "id_venda", to_date("data_venda").alias("day"))
        .distinct()
        .withColumn("years_back", explode(lit([0, 1])))
        .groupBy(CUSTOMER, "years_back")
        .agg(
            F.min(order_age).alias("recency_days"),
            F.max(order_age).alias("tenure_days"),
            count(order_age).alias("orders"),
            *(
                count_if(order_age <= days).alias(f"orders_{days}d")
                for days in _LOOKBACK_DAYS
            ),
            (~is_retained).cast("int").alias("churned"),
        )
        .where(col("orders") > 0)
    )


def segment_customers(fact: DataFrame, as_of: date, num_segments: int = 5) -> DataFrame:
    """Cluster customers by k-means on the standardised logarithms of recency, orders and spend."""
    features = {
        "log_recency": log1p("recency_days"),
        "log_orders": log("order_count"),
        "log_net": log1p(greatest("net", lit(0))),
    }
    rfm_df = compute_rfm_metrics(fact, as_of).withColumns(features)
    features_df = checkpoint(rfm_df.select(CUSTOMER, *features))
    feature_struct = struct(*features)
    if not features_df.agg(F.min(feature_struct) < F.max(feature_struct)).first()[0]:
        return features_df.withColumn("segment", lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=SEED
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*features_df.columns, "segment")
    )


def customer_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`predict_churn` as of 2025-01-01 on the source tables in ``data_dir``."""
    return predict_churn(sales_fact(FolderSource(spark, data_dir)), date(2025, 1, 1))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`segment_customers` on the source tables in ``data_dir``."""
    return segment_customers(sales_fact(FolderSource(spark, data_dir)), SCORING_DATE)
