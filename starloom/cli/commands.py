"""CLI subcommands. Each passes the configured systems and its own arguments to one job."""

import re
from argparse import BooleanOptionalAction
from collections.abc import Callable
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

from starloom.cli.analyses import ANALYSES
from starloom.functions.dates import month_keys
from starloom.functions.pseudonyms import METHODS
from starloom.jobs import delivery, exports, extracts, history
from starloom.jobs.dimensions import (
    DimensionLoader,
    merge_batch,
    count_orders_by_calendar_day,
)
from starloom.jobs.fact import FactLoader, ExistingYearMode, aggregate_fact
from starloom.jobs.refresh import refresh
from starloom.plans.calendar import FIRST_DAY
from starloom.plans.changes import ORDER_LINES, ORDERS
from starloom.plans.dimensions import DEFAULT_PSEUDONYM
from starloom.plans.documents import DOCUMENT_TOPIC
from starloom.plans.messages import VERSIONED_PRODUCTS, ProductFeed
from starloom.settings import DeploymentConfig
from starloom.sources.files import write_folder
from starloom.streaming import (
    alerts,
    dashboard,
    documents,
    orders,
    products,
    topics,
    totals,
)
from starloom.streaming.envelopes import EnvelopeLog
from starloom.streaming.evolution import EvolvingTable
from starloom.streaming.fact import FactMaintainer
from starloom.streaming.order_documents import OrderCollection
from starloom.streaming.replicas import Replica
from starloom.streaming.sinks import Sink
from starloom.warehouse import star
from starloom.warehouse.revisions import read_current_fact, compact_revisions

Argument = tuple[str, dict]


class Command(NamedTuple):
    """A handler that takes the deployment config and parsed arguments, plus its argparse specs."""

    run: Callable[..., None]
    arguments: tuple[Argument, ...]


COMMANDS: dict[str, Command] = {}


def _command(name: str, *arguments: Argument) -> Callable:
    def register(handler: Callable[..., None]) -> Callable[..., None]:
        COMMANDS[name] = Command(handler, arguments)
        return handler

    return register


def _arg(flag: str, **options) -> Argument:
    return flag, options


def _flag_arg(flag: str, help: str) -> Argument:
    return _arg(flag, action="store_true", help=help)


def _minutes_arg(flag: str, default: int) -> Argument:
    def minutes(text: str) -> timedelta:
        return timedelta(minutes=int(text))

    return _arg(
        flag, type=minutes, default=str(default), help=f"minutes, by default {default}"
    )


_STAR_TABLES_BY_NAME = {spec.name: spec for spec in star.STAR_TABLES}
_CDC_TABLES_BY_NAME = {table.name: table for table in (ORDERS, ORDER_LINES)}

_OUTPUT = _arg("output", help="a folder that does not exist yet")
_EVERY = _arg("--every", help="keep running, at an interval such as '1 minute'")
_FROM_BEGINNING = _flag_arg("--from-beginning", "ignore the stored position")
_PRODUCT_TOPIC = _arg("--topic", default=VERSIONED_PRODUCTS.topic)
_KEY_FIELD = _arg("--key-field", default=VERSIONED_PRODUCTS.key_field)
_DOCUMENT_TOPIC = _arg("--topic", default=DOCUMENT_TOPIC)
_RUN_ID = _arg(
    "--run-id", help="default: the day's unfinished refresh, or else a new one"
)
_STORE = _arg("--store", default="column_store", help="a section of the settings")


def _parse_parameter(text: str) -> tuple[str, int | str]:
    name, value = text.split("=", 1)
    return name, int(value) if re.fullmatch("0|-?[1-9][0-9]*", value) else value


@_command("refresh", _RUN_ID)
def _refresh(site: DeploymentConfig, run_id: str | None) -> None:
    """Load all dimensions and the current year of the fact table, and audit the row counts."""
    refresh(site.source, site.warehouse, site.today, run_id=run_id)


@_command("load-customers")
def _load_customers(site: DeploymentConfig) -> None:
    """Append a snapshot to the customer dimension."""
    DimensionLoader(site.source, site.warehouse).customers()


@_command("load-suppliers")
def _load_suppliers(site: DeploymentConfig) -> None:
    """Append a snapshot to the supplier dimension."""
    DimensionLoader(site.source, site.warehouse).suppliers()


@_command("load-products")
def _load_products(site: DeploymentConfig) -> None:
    """Upsert the product dimension."""
    DimensionLoader(site.source, site.warehouse).products()


@_command("load-product-groups")
def _load_product_groups(site: DeploymentConfig) -> None:
    """Upsert the product group dimension."""
    DimensionLoader(site.source, site.warehouse).product_groups()


@_command(
    "load-salespeople",
    _arg("--method", default=DEFAULT_PSEUDONYM, choices=METHODS),
    _flag_arg("--real-names", "do not pseudonymise"),
)
def _load_salespeople(site: DeploymentConfig, method: str, real_names: bool) -> None:
    """Append a snapshot to the salesperson dimension, pseudonymising names by default."""
    DimensionLoader(site.source, site.warehouse).salespeople(
        method, pseudonymise=not real_names
    )


@_command(
    "load-calendar",
    _arg("--start", type=date.fromisoformat, default=FIRST_DAY),
    _arg("--days", type=int, help="fail if the calendar would need more days"),
    _flag_arg("--literal-weekdays", "count weekdays from Monday"),
)
def _load_calendar(site: DeploymentConfig, **options) -> None:
    """Extend the calendar dimension to two years ahead, and count orders with no matching date."""
    DimensionLoader({}, site.warehouse).calendar(site.today, **options)
    _, unmatched_count = count_orders_by_calendar_day(
        site.star[star.CALENDAR], site.source["pedidos"]
    )
    print(f"{unmatched_count} orders are on no calendar day")


@_command(
    "load-fact",
    _arg("years", type=int, nargs="+"),
    _arg(
        "--on-loaded",
        default="error",
        choices=[choice.value for choice in ExistingYearMode],
    ),
    _flag_arg("--recreate", "drop all stored years"),
    _arg(
        "--null-discount-as-zero",
        action=BooleanOptionalAction,
        help="load orders without a discount figure at their gross; default: as the stored fact",
    ),
    _flag_arg("--strict-keys", "fail on a key that does not fit its unsigned type"),
)
def _load_fact(
    site: DeploymentConfig,
    years: list[int],
    on_loaded: str,
    recreate: bool,
    **rules: bool,
) -> None:
    """Load order lines for the given years into the sales fact table."""
    FactLoader(site.source, site.warehouse, **rules).load(
        years, on_loaded, recreate=recreate
    )


@_command("backfill", _arg("--years-per-step", type=int), _arg("--max-steps", type=int))
def _backfill(
    site: DeploymentConfig, years_per_step: int | None, max_steps: int | None
) -> None:
    """Backfill the years missing from the fact table."""
    FactLoader(site.source, site.warehouse).backfill(years_per_step, max_steps)


@_command("sum-fact")
def _aggregate_fact(site: DeploymentConfig) -> None:
    """Sum the fact table's measures by sort key and store the result."""
    aggregate_fact(site.warehouse)


@_command(
    "merge",
    _arg("table", choices=[star.PRODUCTS.name, star.PRODUCT_GROUPS.name]),
    _arg("batch", help="a Parquet file or folder"),
    _arg("--key", default="id"),
)
def _merge(site: DeploymentConfig, table: str, batch: str, key: str) -> None:
    """Merge a batch of rows into a dimension by key."""
    merge_batch(
        site.warehouse.create(_STAR_TABLES_BY_NAME[table]),
        site.spark.read.parquet(batch),
        key,
    )


@_command("monthly-products")
def _store_monthly_products(site: DeploymentConfig) -> None:
    """Store the highest version of each product per month."""
    history.store_monthly_products(
        site.broker.read(VERSIONED_PRODUCTS.topic), site.warehouse
    )


@_command(
    "extract-query",
    _arg("file", type=Path, help="a file with the query's text"),
    _OUTPUT,
    _arg("parameters", nargs="*", type=_parse_parameter, metavar="NAME=VALUE"),
    _flag_arg("--in-database", "let the source database run the text"),
)
def _extract_query(
    site: DeploymentConfig, file: Path, output: str, parameters: list, in_database: bool
) -> None:
    """Run a SQL query against the source tables and write the result."""
    source = site.main_source if in_database else site.source
    query = file.read_text("utf-8")
    extracts.extract_query(
        site.spark, source, query, dict(parameters), output, in_database=in_database
    )


@_command("extract-lines", _arg("year", type=int), _OUTPUT)
def _extract_lines(site: DeploymentConfig, year: int, output: str) -> None:
    """Extract one year of order lines, joined to their orders and product groups."""
    extracts.extract_order_lines(site.source, year, output)


@_command(
    "extract-pages",
    _arg("table"),
    _arg("key"),
    _OUTPUT,
    _arg("--page-size", type=int, default=extracts.PAGE_SIZE),
)
def _extract_pages(
    site: DeploymentConfig, table: str, key: str, output: str, page_size: int
) -> None:
    """Extract a source table in pages ordered by key."""
    extracts.extract_pages(site.source[table], key, output, page_size)


@_command(
    "extract-increment", _arg("table"), _arg("rising", help="a column that only rises")
)
def _extract_increment(site: DeploymentConfig, table: str, rising: str) -> None:
    """Incrementally load a source table's new rows into the warehouse."""
    extracts.extract_increment(site.source[table], rising, site.warehouse, table)


@_command("export-flat", _OUTPUT)
def _export_flat(site: DeploymentConfig, output: str) -> None:
    """Export the fact table joined to its dimensions."""
    exports.export_flat_sales(site.star, output)


@_command("export-by-salesperson", _arg("year", type=int), _OUTPUT)
def _export_by_salesperson(site: DeploymentConfig, year: int, output: str) -> None:
    """Export one year of the fact table, sorted by salesperson in descending order."""
    exports.export_by_salesperson(
        read_current_fact(site.warehouse, month_keys([year])), output
    )


@_command(
    "export-pseudonymised",
    _arg("table", choices=[spec.name for spec in star.APPEND_ONLY_DIMENSIONS]),
    _OUTPUT,
    _arg("methods", nargs="+", metavar="COLUMN=METHOD"),
)
def _export_pseudonymised(
    site: DeploymentConfig, table: str, output: str, methods: list[str]
) -> None:
    """Export a dimension with the given columns pseudonymised."""
    spec = _STAR_TABLES_BY_NAME[table]
    methods_by_column = dict(method.split("=", 1) for method in methods)
    exports.export_pseudonymised(
        site.star[spec], spec.sort_by[0], methods_by_column, output
    )


@_command("create-statements")
def _print_ddl(site: DeploymentConfig) -> None:
    """Print the DDL that creates the star schema tables in a column store."""
    for spec in star.STAR_TABLES:
        print(f"{delivery.star_target(spec).create_statement()};\n")


@_command("publish", _STORE, _flag_arg("--with-refresh", "refresh the star first"))
def _publish(site: DeploymentConfig, store: str, with_refresh: bool) -> None:
    """Publish the star schema to an external store and print the target row counts."""
    if with_refresh:
        refresh(site.source, site.warehouse, site.today)
    inserted_counts = delivery.publish_star(site.warehouse, site.courier(store), store)
    for table, row_count in delivery.count_published(
        site.spark, site.courier(store)
    ).items():
        print(f"{table}: inserted {inserted_counts[table]}, holds {row_count}")


@_command("deliver", _RUN_ID)
def _deliver(site: DeploymentConfig, run_id: str | None) -> None:
    """Refresh the star schema, consume the product topics, and publish to the external stores."""
    inputs = site.source, site.broker, site.warehouse, site.today
    writers = site.courier("column_store"), site.courier("document_store")
    delivery.deliver_all(*inputs, *writers, run_id).show(truncate=False)


@_command(
    "sink-external",
    _arg("topic"),
    _arg("table"),
    _STORE,
    _arg("--key-field", help="upsert by this field; without it, append documents"),
    _arg("--version-field", default="_version", choices=["_version", "data_carga"]),
    _EVERY,
)
def _sink_external(
    site: DeploymentConfig, store: str, every: str | None, **options: str
) -> None:
    """Write each micro-batch of a topic directly to an external table or collection."""
    sink = Sink(courier=site.courier(store), **options)
    sink.run(site.broker, site.warehouse, every=every)
    sink.account(site.warehouse).orderBy("msg_partition").show(truncate=False)


@_command("publish-products", _PRODUCT_TOPIC, _KEY_FIELD)
def _publish_products(site: DeploymentConfig, topic: str, key_field: str) -> None:
    """Publish the product catalogue as keyed JSON messages."""
    products.publish_catalogue(site.source, site.broker, topic, key_field)


@_command(
    "upsert-products",
    _PRODUCT_TOPIC,
    _KEY_FIELD,
    _arg("--version-field", default="_version", choices=["_version", "data_carga"]),
    _arg("--table", default=VERSIONED_PRODUCTS.table),
    _EVERY,
    _FROM_BEGINNING,
)
def _upsert_products(
    site: DeploymentConfig, every: str | None, from_beginning: bool, **feed: str
) -> None:
    """Upsert messages from a topic into a product dimension."""
    products.upsert_products(
        site.broker,
        site.warehouse,
        ProductFeed(**feed),
        every=every,
        from_beginning=from_beginning,
    )


@_command("sync-products")
def _sync_products(site: DeploymentConfig) -> None:
    """Publish the catalogue and consume it into the versioned product dimension."""
    products.sync_products(site.source, site.broker, site.warehouse)


@_command(
    "sink-documents",
    _DOCUMENT_TOPIC,
    _arg("--collection", default=documents.PRODUCT_COLLECTION),
    _EVERY,
)
def _sink_documents(site: DeploymentConfig, **options: str) -> None:
    """Append a schemaless topic to a document collection."""
    documents.sink_documents(site.broker, site.warehouse, **options)


@_command(
    "sink-typed", _DOCUMENT_TOPIC, _arg("--table", default=EvolvingTable.name), _EVERY
)
def _sink_typed(
    site: DeploymentConfig, topic: str, table: str, every: str | None
) -> None:
    """Append a schemaless topic to a typed table with schema evolution."""
    EvolvingTable(site.warehouse, table).follow(site.broker, topic, every=every)


@_command(
    "ingest-lines",
    _arg("--topic", default=topics.LINE_TOPIC),
    _arg("--target-topic", required=True),
    _arg("--separator", default=":"),
    _EVERY,
)
def _ingest_lines(site: DeploymentConfig, **options: str) -> None:
    """Publish key:value lines as keyed records."""
    topics.ingest_keyed_lines(site.broker, site.broker, site.warehouse, **options)


@_command("archive-topics", _EVERY, _FROM_BEGINNING)
def _archive_topics(site: DeploymentConfig, **options) -> None:
    """Archive all topics, storing each record once."""
    topics.archive_topics(site.broker, site.warehouse, **options)


@_command(
    "watch-costs",
    _arg("--jump", type=Decimal, default=alerts.DEFAULT_JUMP_THRESHOLD),
    _EVERY,
)
def _monitor_costs(site: DeploymentConfig, **options) -> None:
    """Store an alert for each large change in a product's cost."""
    alerts.stream_cost_alerts(site.broker, site.warehouse, **options)


@_command("replicate", _arg("table", choices=_CDC_TABLES_BY_NAME), _EVERY)
def _replicate(site: DeploymentConfig, table: str, every: str | None) -> None:
    """Replicate the orders or order lines table from the CDC log."""
    Replica(site.warehouse, _CDC_TABLES_BY_NAME[table]).follow(
        site.source, site.change_stream(), every=every
    )


@_command("maintain-fact", _EVERY)
def _maintain_fact(site: DeploymentConfig, every: str | None) -> None:
    """Apply the CDC log to the sales fact table and both replicas."""
    FactMaintainer(site.source, site.warehouse).follow(
        site.change_stream(), every=every
    )


@_command(
    "fold-fact",
    _arg("months", type=int, nargs="*", help="as yyyyMM; default: all revised"),
)
def _compact_fact(site: DeploymentConfig, months: list[int]) -> None:
    """Compact order revisions into the fact table's monthly partitions to speed up reads."""
    compact_revisions(site.warehouse, months or None)


@_command("decode-envelopes", _EVERY)
def _decode_envelopes(site: DeploymentConfig, every: str | None) -> None:
    """Decode a connector's CDC envelopes into a typed log, quarantining invalid ones."""
    EnvelopeLog(site.warehouse).follow(site.envelope_stream(), every=every)


@_command("order-documents", _EVERY)
def _maintain_order_documents(site: DeploymentConfig, every: str | None) -> None:
    """Maintain one document per order, including its lines, from the CDC envelopes."""
    OrderCollection(site.warehouse).follow(
        site.source, site.envelope_stream(), every=every
    )


@_command(
    "window-totals", _minutes_arg("--width", 60), _minutes_arg("--delay", 60), _EVERY
)
def _stream_window_totals(site: DeploymentConfig, **options) -> None:
    """Maintain sales totals per time window, storing late-arriving lines separately."""
    totals.keep_window_totals(site.change_stream(), site.warehouse, **options)


@_command(
    "group-totals",
    _minutes_arg("--width", 24 * 60),
    _minutes_arg("--slide", 6 * 60),
    _EVERY,
)
def _stream_group_totals(site: DeploymentConfig, **options) -> None:
    """Maintain sliding-window sales totals per product group."""
    totals.keep_group_totals(
        site.change_stream(), site.source, site.warehouse, **options
    )


@_command("sku-totals", _EVERY)
def _stream_sku_totals(site: DeploymentConfig, every: str | None) -> None:
    """Maintain a running total of sales changes per SKU."""
    totals.keep_sku_totals(site.change_stream(), site.warehouse, every=every)


@_command(
    "provisional-totals",
    _minutes_arg("--width", 60),
    _minutes_arg("--grace", 60),
    _EVERY,
)
def _stream_provisional_totals(site: DeploymentConfig, **options) -> None:
    """Stream provisional dashboard totals, updating them until their window closes."""
    dashboard.feed_provisional_totals(site.change_stream(), site.warehouse, **options)


@_command(
    "closed-totals", _minutes_arg("--width", 60), _minutes_arg("--delay", 60), _EVERY
)
def _stream_finalised_totals(site: DeploymentConfig, **options) -> None:
    """Append each window's totals once it closes, storing late-arriving lines separately."""
    dashboard.close_windows(site.change_stream(), site.warehouse, **options)


@_command("join-lines", _minutes_arg("--reach", 60), _EVERY)
def _join_lines(site: DeploymentConfig, **options) -> None:
    """Join the stream of new order lines to the stream of order headers."""
    orders.join_lines_to_headers(site.change_stream(), site.warehouse, **options)


@_command("edit-sessions", _EVERY)
def _stream_edit_sessions(site: DeploymentConfig, every: str | None) -> None:
    """Group each order's edits into sessions and store them."""
    orders.keep_edit_sessions(site.change_stream(), site.warehouse, every=every)


@_command(
    "analyse", _arg("name", choices=ANALYSES), _arg("--output", help="a new folder")
)
def _analyse(site: DeploymentConfig, name: str, output: str | None) -> None:
    """Run an audit, report or model, and write the result as Parquet or show its first rows."""
    result_df = ANALYSES[name](site)
    if output:
        write_folder(result_df, output)
    else:
        result_df.show()


@_command("compact", _arg("table", choices=_STAR_TABLES_BY_NAME))
def _compact(site: DeploymentConfig, table: str) -> None:
    """Compact table partitions fragmented by multiple loads."""
    site.warehouse.table(_STAR_TABLES_BY_NAME[table]).compact()


@_command("list-unused", _arg("table"))
def _list_unused(site: DeploymentConfig, table: str) -> None:
    """Print the paths that a table no longer references, for a retention job to remove."""
    for path in site.warehouse.unused_paths(table):
        print(path)
