"""Join order lines to their headers and sessionize order edits from the change stream."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    timestamp_micros,
    unix_micros,
)

from starloom.operators.sessions import merge_sessions
from starloom.plans.changes import ORDER_LINES, ORDERS
from starloom.runtime import run_concurrently
from starloom.sources.operational import FolderSource
from starloom.streaming.runner import MicroBatch, consume
from starloom.streaming.totals import (
    HOUR,
    SALES_LINE_SCHEMA,
    journal_table,
    add_duration,
)
from starloom.warehouse.table import TableSpec, Warehouse

SESSION_GAP = timedelta(minutes=30)
_OP_COUNTS = {"insert_count": "c", "update_count": "u", "delete_count": "d"}


def _drop_stale_unmatched_rows(rows: DataFrame) -> DataFrame:
    """Drop the unmatched row of any line that has since been matched to a header."""
    is_match = col("header_lsn").isNotNull()
    matches = rows.where(is_match)
    matched_lines = matches.select("line_lsn").distinct()
    return matches.unionByName(
        rows.where(~is_match).join(matched_lines, "line_lsn", "left_anti")
    )


JOINED_LINES = TableSpec(
    "itens_com_pedido",
    "line_lsn bigint, header_lsn bigint, pedido bigint, item int, sku bigint, qtd decimal(10,4), "
    "preco decimal(10,4), cliente bigint, vendedor bigint",
    merge=_drop_stale_unmatched_rows,
)
INSERTED_LINES = TableSpec(
    "itens_com_pedido_itens", SALES_LINE_SCHEMA, sort_by=("lsn",)
)
INSERTED_HEADERS = TableSpec(
    "itens_com_pedido_pedidos",
    "lsn bigint, pedido bigint, cliente bigint, vendedor bigint, commit_time timestamp",
    sort_by=("lsn",),
)

EDIT_SESSIONS = TableSpec(
    "sessoes_edicao",
    "pedido bigint, session_start timestamp, session_end timestamp, change_count bigint, "
    "insert_count bigint, update_count bigint, delete_count bigint",
    merge=partial(
        merge_sessions,
        key="pedido",
        gap=SESSION_GAP,
        counts=["change_count", *_OP_COUNTS],
    ),
)


def match_headers(
    lines: DataFrame, headers: DataFrame, reach: timedelta, how: str
) -> DataFrame:
    """Join each line to its order's headers committed up to ``reach`` before it.

    The join key includes a time bucket, so each line is compared only with headers in two buckets.
    """
    bucket = floor(unix_micros("commit_time") / (reach // timedelta(microseconds=1)))
    candidates = headers.select(
        "pedido",
        "cliente",
        "vendedor",
        col("lsn").alias("header_lsn"),
        col("commit_time").alias("header_time"),
        explode(array(bucket, bucket + 1)).alias("header_slot"),
    ).withColumnRenamed("pedido", "header_pedido")
    join_conditions = [
        col("pedido") == col("header_pedido"),
        bucket == col("header_slot"),
        col("commit_time").between(
            col("header_time"), add_duration("header_time", reach)
        ),
    ]
    return lines.withColumnRenamed("lsn", "line_lsn").join(
        candidates, join_conditions, how
    )


def _commit_time_range_filter(rows: DataFrame, reach: timedelta) -> Column:
    """Build a file-skipping predicate for the rows' commit time range, padded by ``reach``."""
    micros = unix_micros("commit_time")
    bounds = rows.agg(F.min(micros), F.max(micros)).first()
    start, end = (timestamp_micros(lit(bound).cast("long")) for bound in bounds)
    return col("commit_time").between(
        add_duration(start, -reach), add_duration(end, reach)
    )


def join_lines_to_headers(
    log: DataFrame,
    warehouse: Warehouse,
    reach: timedelta = HOUR,
    *,
    every: str | None = None
) -> None:
    """Write each inserted line joined to its header, or as unmatched until a header arrives."""
    lines = warehouse.create(INSERTED_LINES)
    headers = warehouse.create(INSERTED_HEADERS)
    joined = warehouse.create(JOINED_LINES).require_settings(reach=reach)

    def process_batch(batch: MicroBatch) -> None:
        new_lines, new_headers = run_concurrently(
            warehouse.spark,
            lambda: batch.append_unseen(
                lines, ORDER_LINES.inserts(batch.rows), ["lsn"]
            ),
            lambda: batch.append_unseen(headers, ORDERS.inserts(batch.rows), ["lsn"]),
        )
        known_headers = headers.read().where(
            _commit_time_range_filter(new_lines, reach)
        )
        earlier_lines = batch.earlier_rows(lines).where(
            _commit_time_range_filter(new_headers, reach)
        )
        joined_new_lines = match_headers(new_lines, known_headers, reach, "left")
        late_matches = match_headers(earlier_lines, new_headers, reach, "inner")
        batch.append(joined, joined_new_lines.unionByName(late_matches))

    consume(log, warehouse, JOINED_LINES.name, process_batch, every=every)


def keep_edit_sessions(
    log: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> None:
    """Maintain one row per order edit session. A gap of over 30 minutes starts a new session."""
    schema = "lsn bigint, pedido bigint, op string, commit_time timestamp"
    journal = warehouse.create(journal_table(EDIT_SESSIONS, schema))
    sessions = warehouse.create(EDIT_SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        partial_sessions = batch.append_unseen(journal, batch.rows, ["lsn"]).select(
            "pedido",
            col("commit_time").alias("session_start"),
            col("commit_time").alias("session_end"),
            lit(1).alias("change_count"),
            *(
                col("op").isin(op).cast("long").alias(name)
                for name, op in _OP_COUNTS.items()
            ),
        )
        batch.append(sessions, partial_sessions)

    consume(log, warehouse, EDIT_SESSIONS.name, process_batch, every=every)


def stream_order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join every inserted line in the change log to its headers from the preceding hour."""
    warehouse = Warehouse.scratch(spark)
    join_lines_to_headers(FolderSource(spark, data_dir).stream("vendas_cdc"), warehouse)
    return warehouse.read(JOINED_LINES)


def stream_order_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full change log and return every order's edit sessions."""
    warehouse = Warehouse.scratch(spark)
    keep_edit_sessions(FolderSource(spark, data_dir).stream("vendas_cdc"), warehouse)
    return warehouse.read(EDIT_SESSIONS)
