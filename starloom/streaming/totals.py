"""Sales totals maintained incrementally from the CDC log.

Sums are not idempotent, so each job first deduplicates a batch against its own *journal* of log
sequence numbers (LSNs) and aggregates only the new changes.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from starloom.functions.numbers import PRODUCT_SUM_TYPE, zero_if_null
from starloom.operators.merging import sum_per_key
from starloom.operators.skew import salted_join
from starloom.plans.changes import ORDER_LINES
from starloom.plans.fact import gross_amount
from starloom.runtime import run_concurrently
from starloom.sources.operational import FolderSource, Source
from starloom.streaming.runner import MicroBatch, consume
from starloom.warehouse.table import TableSpec, Warehouse

HOUR = timedelta(hours=1)
UNKNOWN_GROUP = -1

SALES_LINE_SCHEMA = (
    "lsn bigint, pedido bigint, item int, sku bigint, qtd decimal(10,4), preco decimal(10,4), "
    "commit_time timestamp, arrival_time timestamp"
)
_DELTAS_SCHEMA = (
    "lsn bigint, moves array<struct<sku bigint, line_delta bigint, "
    "quantity_delta decimal(28,4), gross_delta decimal(38,8)>>"
)


def totals_table(name: str, schema: str, key: Sequence[str]) -> TableSpec:
    """Return the spec of a table that sums its numeric columns by key."""
    return TableSpec(name, schema, sort_by=key, merge=partial(sum_per_key, key=key))


def journal_table(spec: TableSpec, schema: str = SALES_LINE_SCHEMA) -> TableSpec:
    """Return the spec of a table's journal, which holds one row per processed change."""
    return TableSpec(f"{spec.name}_diario", schema, sort_by=("lsn",))


WINDOW_TOTALS_SCHEMA = (
    "window_start timestamp, line_count bigint, late_lines bigint, quantity decimal(28,4), "
    "gross decimal(38,8)"
)
WINDOW_TOTALS = totals_table(
    "vendas_por_janela", WINDOW_TOTALS_SCHEMA, ("window_start",)
)
LATE_LINES = TableSpec("vendas_por_janela_atrasadas", SALES_LINE_SCHEMA)
GROUP_TOTALS = totals_table(
    "vendas_moveis_por_grupo",
    "window_start timestamp, grupo bigint, line_count bigint, gross decimal(38,8)",
    ("window_start", "grupo"),
)
SKU_TOTALS = totals_table(
    "saldo_vendas_por_sku",
    "sku bigint, line_delta bigint, quantity_delta decimal(28,4), gross_delta decimal(38,8)",
    ("sku",),
)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's window and watermark functions."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to a timestamp, regardless of DST transitions in the session time zone."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def window_contributions(lines: DataFrame, is_late: Column) -> DataFrame:
    """Return each line's contribution to its window. Late lines only increment ``late_lines``."""
    return lines.select(
        "window_start",
        (~is_late).cast("long").alias("line_count"),
        is_late.cast("long").alias("late_lines"),
        zero_if_null(when(~is_late, col("qtd"))).alias("quantity"),
        zero_if_null(when(~is_late, gross_amount()), PRODUCT_SUM_TYPE).alias("gross"),
    )


def keep_window_totals(
    log: DataFrame,
    warehouse: Warehouse,
    width: timedelta = HOUR,
    delay: timedelta = HOUR,
    *,
    every: str | None = None,
) -> None:
    """Aggregate sales lines in tumbling windows of commit time.

    Lines that arrive more than ``delay`` after their commit are routed to a late-data table.
    """
    journal = warehouse.create(journal_table(WINDOW_TOTALS))
    totals = warehouse.create(WINDOW_TOTALS).require_settings(width=width, delay=delay)
    late_lines = warehouse.create(LATE_LINES)
    is_late = col("arrival_time") > add_duration("commit_time", delay)

    def process_batch(batch: MicroBatch) -> None:
        new_lines = batch.append_unseen(
            journal, ORDER_LINES.inserts(batch.rows), ["lsn"]
        )
        windowed = new_lines.withColumn(
            "window_start", window("commit_time", format_duration(width)).start
        )
        run_concurrently(
            warehouse.spark,
            lambda: batch.append(totals, window_contributions(windowed, is_late)),
            lambda: batch.append(late_lines, new_lines.where(is_late)),
        )

    consume(log, warehouse, WINDOW_TOTALS.name, process_batch, every=every)


def keep_group_totals(
    log: DataFrame,
    source: Source,
    warehouse: Warehouse,
    width: timedelta = 24 * HOUR,
    slide: timedelta = 6 * HOUR,
    *,
    every: str | None = None,
) -> None:
    """Aggregate sales lines by product group in sliding windows, with no lateness limit.

    The SKU table is reloaded for each batch. Lines with no known group are assigned to group -1.
    """
    journal = warehouse.create(journal_table(GROUP_TOTALS))
    totals = warehouse.create(GROUP_TOTALS).require_settings(width=width, slide=slide)

    def process_batch(batch: MicroBatch) -> None:
        new_lines = batch.append_unseen(
            journal, ORDER_LINES.inserts(batch.rows), ["lsn"]
        )
        sku_groups = source["skus"].select("sku", "grupo")
        contributions = salted_join(
            new_lines, sku_groups, ["sku"], ["lsn"], "left"
        ).select(
            window(
                "commit_time", format_duration(width), format_duration(slide)
            ).start.alias("window_start"),
            coalesce("grupo", lit(UNKNOWN_GROUP)).alias("grupo"),
            lit(1).alias("line_count"),
            zero_if_null(gross_amount(), PRODUCT_SUM_TYPE).alias("gross"),
        )
        batch.append(totals, contributions)

    consume(log, warehouse, GROUP_TOTALS.name, process_batch, every=every)


def compute_sku_deltas(log: DataFrame) -> DataFrame:
    """Return the signed deltas (``moves``) for each order line change.

    The after image is added and the before image is subtracted. Snapshot reads and changes missing
    a required image are skipped.
    """
    needs_after = col("op").isin("c", "u")
    needs_before = col("op").isin("u", "d")
    before, after = col("antes"), col("depois")
    is_missing_image = (needs_after & after.isNull()) | (needs_before & before.isNull())
    is_valid = (needs_after | needs_before) & ~is_missing_image

    def build_delta(image: Column, sign: int) -> Column:
        return struct(
            image["sku"].alias("sku"),
            lit(sign).alias("line_delta"),
            zero_if_null(sign * image["qtd"]).alias("quantity_delta"),
            zero_if_null(sign * image["qtd"] * image["preco"], PRODUCT_SUM_TYPE).alias(
                "gross_delta"
            ),
        )

    deltas = array(
        when(needs_after, build_delta(after, 1)),
        when(needs_before, build_delta(before, -1)),
    )
    valid_changes = log.where((col("tabela") == ORDER_LINES.name) & is_valid)
    return valid_changes.select("lsn", deltas.alias("moves"))


def keep_sku_totals(
    log: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> None:
    """Maintain each SKU's net change in line count, quantity and gross since the log began."""
    journal = warehouse.create(journal_table(SKU_TOTALS, _DELTAS_SCHEMA))
    totals = warehouse.create(SKU_TOTALS)

    def process_batch(batch: MicroBatch) -> None:
        new_changes = batch.append_unseen(
            journal, compute_sku_deltas(batch.rows), ["lsn"]
        )
        batch.append(totals, new_changes.select(inline("moves")).dropna(subset=["sku"]))

    consume(log, warehouse, SKU_TOTALS.name, process_batch, every=every)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full CDC log and return hourly totals, excluding lines over an hour late."""
    warehouse = Warehouse.scratch(spark)
    keep_window_totals(FolderSource(spark, data_dir).stream("vendas_cdc"), warehouse)
    return warehouse.read(WINDOW_TOTALS)


def stream_group_sliding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full CDC log and return group totals in 24-hour windows sliding by 6 hours."""
    source = FolderSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    keep_group_totals(source.stream("vendas_cdc"), source, warehouse)
    return warehouse.read(GROUP_TOTALS)


def stream_running_sku_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full CDC log and return each SKU's net change in sales."""
    warehouse = Warehouse.scratch(spark)
    keep_sku_totals(FolderSource(spark, data_dir).stream("vendas_cdc"), warehouse)
    return warehouse.read(SKU_TOTALS)
