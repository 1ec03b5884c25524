"""Sales reports by time period, product group and salesperson."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    explode,
    get,
    grouping_id,
    hour,
    lead,
    lit,
    make_date,
    quarter,
    sequence,
    to_date,
    when,
    year,
)

from starloom.functions.dates import month_index, semester, year_of
from starloom.functions.numbers import AMOUNT_SUM_TYPE, zero_if_null, total
from starloom.operators.ordered import compute_value_ranks
from starloom.operators.skew import join_lookup
from starloom.plans import dimensions
from starloom.plans.calendar import (
    FIRST_DAY,
    add_calendar_attributes,
    get_calendar_end_date,
)
from starloom.plans.fact import CUSTOMER, GROUP, sales_fact
from starloom.plans.star import CLOSING_DATE
from starloom.runtime import checkpoint
from starloom.sources.operational import FolderSource


def _sales_totals() -> list[Column]:
    return [
        count("*").alias("line_count"),
        count_distinct("id_venda").alias("order_count"),
        total("quantidade_vendida").alias("quantity"),
        total("valor_desconto").alias("discount"),
        total("valor_liquido").alias("net"),
    ]


def compute_monthly_totals(fact_df: DataFrame) -> DataFrame:
    """Aggregate line count, order count, quantity, discount and net sales by month."""
    return fact_df.groupBy("ano_mes").agg(*_sales_totals())


def compute_monthly_group_sales(fact_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Aggregate sales by month and product group, with prior-year net sales for the same month."""
    month = (col("ano_mes") % 100).alias("mes")
    totals_df = fact_df.groupBy(year_of("ano_mes").alias("ano"), month, GROUP).agg(
        *_sales_totals()
    )
    prior_year_window = (
        Window.partitionBy(GROUP, "mes").orderBy("ano").rangeBetween(-1, -1)
    )
    yoy_df = totals_df.withColumn(
        "prior_year_net", F.max("net").over(prior_year_window)
    )
    enriched_df = join_lookup(
        yoy_df, groups_df.select("id", "descricao").toDF(GROUP, "group_name"), [GROUP]
    )
    return enriched_df.select(*yoy_df.columns[:3], "group_name", *yoy_df.columns[3:])


def compute_calendar_rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, semester, year and grand total, with exact customer counts.

    Each order has one month and one customer, so the fact table is pre-aggregated by those keys.
    Only that much smaller result is expanded for the five rollup levels.
    """
    month_start = make_date(year_of("ano_mes"), col("ano_mes") % 100, lit(1))
    periods = {
        "ano": year(month_start),
        "semestre": semester(month_start),
        "trimestre": quarter(month_start),
        "mes": F.month(month_start),
    }
    levels = lit(["month", "quarter", "semester", "year", "total"])
    metrics = {
        "line_count": F.sum("line_count"),
        "order_count": F.sum("order_count"),
        "customer_count": count_distinct(CUSTOMER),
        **{name: total(name) for name in ("quantity", "discount", "net")},
    }
    return (
        fact_df.groupBy("ano_mes", CUSTOMER)
        .agg(*_sales_totals())
        .withColumns(periods)
        .rollup(*periods)
        .agg(
            get(levels, bit_count(grouping_id())).alias("period_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .fillna(0, list(periods))
        .select("period_level", *periods, *metrics)
    )


def compute_daily_trend(fact_df: DataFrame, as_of: date) -> DataFrame:
    """Compute daily net sales per product group, with rolling and year-to-date totals.

    Missing days between a group's first and last sale are filled with zero. Dates outside the
    calendar dimension are excluded, which keeps outliers from extending the series and limits
    each window partition to one row per calendar day.
    """
    day = col("data")
    end_date = get_calendar_end_date(as_of)
    daily_df = (
        fact_df.withColumn("sale_day", to_date("data_venda"))
        .where(col("sale_day").between(FIRST_DAY, end_date))
        .groupBy(GROUP, "sale_day")
        .agg(total("valor_liquido").alias("net"))
    )
    next_sale_date = lead("sale_day").over(
        Window.partitionBy(GROUP).orderBy("sale_day")
    )
    gap_filled_df = (
        daily_df.withColumn("until", coalesce(date_sub(next_sale_date, 1), "sale_day"))
        .withColumn("data", explode(sequence("sale_day", "until")))
        .withColumn(
            "net",
            zero_if_null(when(day == col("sale_day"), col("net")), AMOUNT_SUM_TYPE),
        )
    )
    group_window = Window.partitionBy(GROUP).orderBy(day)
    windows = {
        "net_7d": group_window.rowsBetween(-6, 0),
        "net_28d": group_window.rowsBetween(-27, 0),
        "net_ytd": Window.partitionBy(GROUP, year(day)).orderBy(day),
    }
    sums = (
        F.sum("net").over(window).cast(AMOUNT_SUM_TYPE).alias(name)
        for name, window in windows.items()
    )
    return gap_filled_df.select(GROUP, day, "net", *sums)


def compute_weekday_hour_profile(fact_df: DataFrame) -> DataFrame:
    """Aggregate orders and net sales by year, weekday (1 is Sunday) and store-local hour."""
    order_count = col("order_count")
    totals_df = fact_df.groupBy(
        year_of("ano_mes").alias("ano"),
        dayofweek("data_venda").alias("dia_semana"),
        hour("data_venda").alias("sale_hour"),
    ).agg(*_sales_totals())
    return totals_df.select(
        "ano",
        "dia_semana",
        "sale_hour",
        col("dia_semana").isin(1, 7).cast("short").alias("eh_final_semana"),
        "order_count",
        "net",
        (order_count / F.sum(order_count).over(Window.partitionBy("ano"))).alias(
            "order_share"
        ),
    )


def rank_salespeople(fact_df: DataFrame, salespeople_df: DataFrame) -> DataFrame:
    """Rank salespeople by monthly net sales and add their prior-month rank. Ties share a rank."""
    salesperson_key = "fk_id_vendedor"
    totals_df = (
        fact_df.groupBy("ano_mes", salesperson_key)
        .agg(*_sales_totals())
        .drop("line_count", "quantity")
    )
    totals_df = checkpoint(totals_df.withColumn("descending_net", -col("net")))
    ranks_df = compute_value_ranks(totals_df, ["ano_mes"], "descending_net")
    prior_month_window = (
        Window.partitionBy(salesperson_key)
        .orderBy(month_index("ano_mes"))
        .rangeBetween(-1, -1)
    )
    ranked_df = (
        join_lookup(totals_df, ranks_df, ["ano_mes", "descending_net"])
        .withColumn("net_rank", col("rows_below") + 1)
        .withColumn("previous_rank", F.max("net_rank").over(prior_month_window))
    )
    names_df = salespeople_df.select("id_vendedor", "nome").toDF(
        salesperson_key, "salesperson_name"
    )
    return join_lookup(ranked_df, names_df, [salesperson_key]).select(
        "ano_mes",
        salesperson_key,
        "salesperson_name",
        "order_count",
        "discount",
        "net",
        "net_rank",
        "previous_rank",
    )


def compute_calendar_day_sales(fact_df: DataFrame) -> DataFrame:
    """Return daily sales with calendar attributes, even for days outside the calendar dimension."""
    return add_calendar_attributes(
        fact_df.groupBy(to_date("data_venda").alias("data")).agg(*_sales_totals())
    )


def sales_by_month_and_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_monthly_group_sales` on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return compute_monthly_group_sales(
        sales_fact(source), dimensions.product_groups(source)
    )


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_calendar_rollup` on the source tables in ``data_dir``."""
    return compute_calendar_rollup(sales_fact(FolderSource(spark, data_dir)))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_daily_trend` on the source tables in ``data_dir``."""
    return compute_daily_trend(sales_fact(FolderSource(spark, data_dir)), CLOSING_DATE)


def sales_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_weekday_hour_profile` on the source tables in ``data_dir``."""
    return compute_weekday_hour_profile(sales_fact(FolderSource(spark, data_dir)))


def salesperson_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rank_salespeople` on the source tables in ``data_dir``."""
    source = FolderSource(spark, data_dir)
    return rank_salespeople(sales_fact(source), dimensions.salespeople(source))


def sales_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_calendar_day_sales` on the source tables in ``data_dir``."""
    return compute_calendar_day_sales(sales_fact(FolderSource(spark, data_dir)))
