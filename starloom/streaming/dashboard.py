"""Two hourly sales feeds for dashboards: one with provisional updates, one with final totals only."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from starloom.functions.numbers import PRODUCT_SUM_TYPE, zero_if_null
from starloom.plans.changes import ORDER_LINES
from starloom.plans.fact import gross_amount
from starloom.runtime import run_concurrently
from starloom.sources.operational import conform_to_schema
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.totals import (
    HOUR,
    SALES_LINE_SCHEMA,
    WINDOW_TOTALS_SCHEMA,
    format_duration,
    journal_table,
    add_duration,
    totals_table,
    window_contributions,
)
from starloom.warehouse.table import TableSpec, Warehouse

RUNNING_TOTALS = totals_table("painel_vendas", WINDOW_TOTALS_SCHEMA, ("window_start",))
REVISION_FEED = TableSpec(
    "painel_vendas_revisoes",
    f"revision bigint, as_of timestamp, status string, {WINDOW_TOTALS_SCHEMA}",
)

_SALES = "window_start timestamp, line_count bigint, quantity decimal(28,4), gross decimal(38,8)"
ON_TIME_TOTALS = totals_table("vendas_a_tempo", _SALES, ("window_start",))
CLOSED_WINDOWS = TableSpec("vendas_fechadas", _SALES)
CLOSED_WINDOW_LATE_LINES = TableSpec(
    "vendas_fechadas_atrasadas", f"{SALES_LINE_SCHEMA}, window_start timestamp"
)


def feed_provisional_totals(
    log: DataFrame,
    warehouse: Warehouse,
    width: timedelta = HOUR,
    grace: timedelta = HOUR,
    *,
    every: str | None = None,
) -> None:
    """After each batch, append a revision of every window that the batch changed or closed.

    ``as_of`` is the latest arrival time seen. A window is ``provisional`` until ``as_of`` reaches
    the window end plus ``grace``, then becomes ``final``. Late order lines still produce a revision
    but only increment ``late_lines``. Dashboards should show the latest revision of each window.
    """
    journal = warehouse.create(journal_table(RUNNING_TOTALS))
    totals = warehouse.create(RUNNING_TOTALS).require_settings(width=width, grace=grace)
    feed = warehouse.create(REVISION_FEED)
    close_time = add_duration("window_start", width + grace)

    def process_batch(batch: MicroBatch) -> None:
        lines = batch.append_unseen(journal, ORDER_LINES.inserts(batch.rows), ["lsn"])
        lines = lines.withColumn(
            "window_start", window("commit_time", format_duration(width)).start
        )
        changed = batch.append(
            totals, window_contributions(lines, col("arrival_time") >= close_time)
        )

        previous_as_of = _timestamp_from_micros(feed.notes.get("clock"))
        latest_arrival = greatest(F.max("arrival_time"), previous_as_of)
        (as_of_micros,) = batch.rows.agg(unix_micros(latest_arrival)).first()
        as_of = _timestamp_from_micros(as_of_micros)
        current_totals = totals.read()
        newly_closed = current_totals.where(
            (close_time > previous_as_of) & (close_time <= as_of)
        )
        revisions = current_totals.join(
            changed.union(newly_closed), "window_start", "left_semi"
        ).select(
            lit(batch.number + 1).alias("revision"),
            as_of.alias("as_of"),
            when(close_time <= as_of, "final").otherwise("provisional").alias("status"),
            "*",
        )
        batch.append(feed, revisions, {"clock": as_of_micros})

    consume(log, warehouse, REVISION_FEED.name, process_batch, every=every)


def close_windows(
    log: DataFrame,
    warehouse: Warehouse,
    width: timedelta = HOUR,
    delay: timedelta = HOUR,
    *,
    every: str | None = None,
) -> None:
    """Append each window's totals once, when a sale is committed ``delay`` or more after its end.

    This follows watermark semantics. Spark's built-in watermark would drop order lines read after
    their window closed, so the watermark is tracked in table metadata and late lines are written
    to a separate table.
    """
    journal = warehouse.create(journal_table(ON_TIME_TOTALS))
    totals = warehouse.create(ON_TIME_TOTALS)
    closed = warehouse.create(CLOSED_WINDOWS).require_settings(width=width, delay=delay)
    late_lines = warehouse.create(CLOSED_WINDOW_LATE_LINES)

    def is_closed(max_commit_micros: int | None) -> Column:
        cutoff = add_duration(_timestamp_from_micros(max_commit_micros), -width - delay)
        return (
            lit(False) if max_commit_micros is None else col("window_start") <= cutoff
        )

    def process_batch(batch: MicroBatch) -> None:
        lines = batch.append_unseen(journal, ORDER_LINES.inserts(batch.rows), ["lsn"])
        lines = lines.withColumn(
            "window_start", window("commit_time", format_duration(width)).start
        )
        previous_max_commit = closed.notes.get("latest_sale")
        (max_commit,), *_ = run_concurrently(
            warehouse.spark,
            lines.agg(
                unix_micros(
                    greatest(
                        F.max("commit_time"),
                        _timestamp_from_micros(previous_max_commit),
                    )
                )
            ).first,
            lambda: batch.append(
                totals,
                _select_sales_measures(lines.where(~is_closed(previous_max_commit))),
            ),
            lambda: batch.append(
                late_lines, lines.where(is_closed(previous_max_commit))
            ),
        )
        newly_closed = totals.read().where(
            is_closed(max_commit) & ~is_closed(previous_max_commit)
        )
        batch.append(closed, newly_closed, {"latest_sale": max_commit})

    consume(log, warehouse, CLOSED_WINDOWS.name, process_batch, every=every)


def summarize_windows_by_status(warehouse: Warehouse) -> DataFrame:
    """Aggregate all lines read by :func:`close_windows` by window and status (closed, open, late)."""
    closed = warehouse.read(CLOSED_WINDOWS)
    still_open = warehouse.read(ON_TIME_TOTALS).join(
        closed, "window_start", "left_anti"
    )
    late = conform_to_schema(
        ON_TIME_TOTALS.merge(
            _select_sales_measures(warehouse.read(CLOSED_WINDOW_LATE_LINES))
        ),
        _SALES,
    )
    return (
        closed.withColumn("status", lit("closed"))
        .union(still_open.withColumn("status", lit("open")))
        .union(late.withColumn("status", lit("late")))
    )


def _select_sales_measures(lines: DataFrame) -> DataFrame:
    return lines.select(
        "window_start",
        lit(1).alias("line_count"),
        zero_if_null(col("qtd")).alias("quantity"),
        zero_if_null(gross_amount(), PRODUCT_SUM_TYPE).alias("gross"),
    )


def _timestamp_from_micros(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))
