"""Test that CDC job results are unaffected by batching, event order, duplicates and restarts."""

import random
from datetime import UTC, datetime, timedelta
from functools import partial
from unittest.mock import patch

import pytest

from starloom.functions.dates import month_keys
from starloom.jobs.fact import FactLoader
from starloom.plans.changes import ORDER_LINES, ORDERS
from starloom.plans.changes_sql import CURRENT_FACT
from starloom.plans.fact import FACT_COLUMNS
from starloom.plans.star import StoredStarSchema
from starloom.sources.operational import FolderSource
from starloom.streaming import (
    dashboard,
    orders,
    orders_sql,
    replicas_sql,
    runner,
    totals,
    totals_sql,
)
from starloom.streaming.fact import FactMaintainer
from starloom.streaming.replicas import Replica
from starloom.warehouse.revisions import (
    REVISIONS,
    read_current_fact,
    read_current_quarantine,
    compact_revisions,
)
from starloom.warehouse.star import FACT, IDS_PER_RANGE, QUARANTINE
from tests.support import (
    add_file,
    assert_same_rows,
    folders_read,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    stopped_before_publishing,
    write_source,
)

START = datetime(2026, 3, 8, 3, tzinfo=UTC)


def random_change_log(num_events=300):
    """Generate two shuffled CDC batches with duplicates, missing row images and a hot order key."""
    rng = random.Random(3)

    def make_row_image(table):
        if rng.random() < 0.1:
            return None
        if table == "pedidos":
            sale_date = rng.choice(["2022-01-15", "2022-02-15", "2026-03-08", None])
            salesperson_id = rng.choice([1, 1, 1, -1])
            return 1, salesperson_id, sale_date, rng.randrange(9)
        quantity = rng.choice([1, 2, -1, None])
        sku = rng.choice([1, 1, 2, 404, None])
        return {"sku": sku, "qtd": quantity, "preco": rng.randrange(99)}

    events = []
    for lsn in range(num_events):
        table = rng.choice(["pedidos", "pedido_itens", "pedido_itens"])
        item = rng.choice([1, 2, 3, 4, None]) if table == "pedido_itens" else None
        committed_at = START + timedelta(minutes=10 * rng.randrange(60))
        arrived_at = committed_at + timedelta(minutes=rng.choice([0, 0, 60, 61, 5000]))
        key = (
            lsn,
            table,
            rng.choice("cccruudx"),
            rng.choice([1, *rng.sample(range(30), 2)]),
            item,
        )
        events.append(
            (
                *key,
                make_row_image(table),
                make_row_image(table),
                committed_at,
                arrived_at,
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events[:150], events[150:]


@pytest.fixture
def source(spark, tmp_path):
    folder = write_source(
        tmp_path,
        pedidos=[(n, 1, 1, "2022-01-15", 5) for n in range(20)]
        + [(99, 1, 1, "2019-01-01", 0)],
        pedido_itens=[
            (n, item, 1, 1, 10) for n in (*range(20), 99) for item in (1, 1, 2, 9)
        ],
        skus=[(1, 1, 10), (2, 1, None)],
    )
    return FolderSource(spark, folder)


@pytest.fixture
def run_with_a_stop(source, tmp_path):
    def run(job, table):
        first_batch, second_batch = random_change_log()
        add_file(tmp_path, "vendas_cdc", first_batch)
        job(source.stream("vendas_cdc"))
        add_file(tmp_path, "vendas_cdc", second_batch)
        with stopped_before_publishing(table):
            job(source.stream("vendas_cdc"))
        job(source.stream("vendas_cdc"))

    return run


@pytest.mark.parametrize(
    ("job", "spec", "statement"),
    [
        (totals.keep_sku_totals, totals.SKU_TOTALS, totals_sql.SKU_DELTAS),
        (
            orders.join_lines_to_headers,
            orders.JOINED_LINES,
            orders_sql.LINES_WITH_HEADERS,
        ),
        (orders.keep_edit_sessions, orders.EDIT_SESSIONS, orders_sql.EDIT_SESSIONS),
    ],
    ids=["sku totals", "joined lines", "edit sessions"],
)
def test_stream_matches_batch_query(
    source, warehouse, run_with_a_stop, job, spec, statement
):
    run_with_a_stop(lambda stream: job(stream, warehouse), spec.name)
    assert_same_rows(warehouse.read(spec), run_sql(source.folder, statement))


def test_window_totals_do_not_double_count_after_partial_batch_commit(
    source, warehouse, run_with_a_stop
):
    run_with_a_stop(
        lambda stream: totals.keep_window_totals(stream, warehouse),
        totals.LATE_LINES.name,
    )
    expected = run_sql(source.folder, totals_sql.HOURLY_TOTALS)
    assert_same_rows(warehouse.read(totals.WINDOW_TOTALS), expected)
    assert (
        warehouse.read(totals.LATE_LINES).count()
        == sum(expected["late_lines"].to_pylist())
        > 0
    )


def test_group_totals_match_batch_query(source, warehouse, run_with_a_stop):
    spec = totals.GROUP_TOTALS
    run_with_a_stop(
        lambda stream: totals.keep_group_totals(stream, source, warehouse), spec.name
    )
    assert_same_rows(
        warehouse.read(spec), run_sql(source.folder, totals_sql.SLIDING_GROUP_TOTALS)
    )


@pytest.mark.parametrize("stop_at", [REVISIONS.name, FACT.name])
def test_incremental_fact_matches_full_load(
    source, warehouse, run_with_a_stop, stop_at
):
    maintainer = FactMaintainer(source, warehouse)
    maintainer.seed()
    unchanged_year_folders = warehouse.table(FACT).folders(month_keys([2019]))

    def apply_and_compact(stream):
        maintainer.follow(stream)
        compact_revisions(warehouse)

    run_with_a_stop(apply_and_compact, stop_at)

    def query_expected(columns, from_clause):
        statement = (
            f"WITH {CURRENT_FACT} SELECT {', '.join(columns)} FROM {from_clause}"
        )
        return run_sql(source.folder, statement)

    assert_same_rows(
        warehouse.read(FACT).select(*FACT_COLUMNS), query_expected(FACT_COLUMNS, "fact")
    )
    rejects_df = warehouse.read(QUARANTINE).select("pedido", "item", "reason")
    assert_same_rows(
        rejects_df,
        query_expected(rejects_df.columns, "priced WHERE reason IS NOT NULL"),
    )
    assert warehouse.table(FACT).folders(month_keys([2019])) == unchanged_year_folders
    for cdc_table, statement in (
        (ORDERS, replicas_sql.CURRENT_ORDERS),
        (ORDER_LINES, replicas_sql.CURRENT_ORDER_LINES),
    ):
        expected = run_sql(source.folder, statement)
        assert_same_rows(Replica(warehouse, cdc_table).read(), expected)
        assert_same_rows(
            cdc_table.after(source[cdc_table.name], source["vendas_cdc"]), expected
        )
        quarantined_df = Replica(warehouse, cdc_table).unusable.read().select("lsn")
        invalid_df = cdc_table.unusable(source["vendas_cdc"]).select("lsn").distinct()
        assert (
            collect_sorted_rows(quarantined_df) == collect_sorted_rows(invalid_df) != []
        )


def test_readers_see_revisions_before_and_after_partial_compaction(
    source, warehouse, tmp_path
):
    for batch in random_change_log():
        add_file(tmp_path, "vendas_cdc", batch)
    FactMaintainer(source, warehouse).follow(
        source.stream("vendas_cdc", files_per_batch=2)
    )
    fact_sql = f"WITH {CURRENT_FACT} SELECT {', '.join(FACT_COLUMNS)} FROM fact"
    rejects_sql = f"WITH {CURRENT_FACT} SELECT pedido, reason FROM priced WHERE reason IS NOT NULL"

    def assert_current():
        fact_df = StoredStarSchema(warehouse)[FACT]
        rejects_df = read_current_quarantine(warehouse)
        assert_same_rows(
            fact_df.select(*FACT_COLUMNS), run_sql(source.folder, fact_sql)
        )
        assert_same_rows(
            rejects_df.select("pedido", "reason"), run_sql(source.folder, rejects_sql)
        )

    assert_current()
    january_folders = warehouse.table(FACT).folders([202201])
    assert compact_revisions(warehouse, [202202, 202612]) == [202202]
    assert warehouse.table(FACT).folders([202201]) == january_folders
    assert_current()


def test_order_update_touches_only_its_partition_and_preserves_pricing_rule(
    spark, warehouse, tmp_path
):
    order_ids = [n * IDS_PER_RANGE + 7 for n in range(3)]
    folder = write_source(
        tmp_path,
        pedidos=[(order_id, 1, 1, "2022-01-15", None) for order_id in order_ids],
        pedido_itens=[(order_id, 1, 1, 1, 10) for order_id in order_ids],
        skus=[(1, 1, 10)],
        vendas_cdc=[
            (
                1,
                "pedido_itens",
                "u",
                order_ids[1],
                1,
                None,
                {"sku": 1, "qtd": 3, "preco": 10},
            )
        ],
    )
    source = FolderSource(spark, folder)
    FactLoader(source, warehouse, null_discount_as_zero=True).load([2022])
    maintainer = FactMaintainer(source, warehouse)
    maintainer.seed()
    files_before = set(tmp_path.rglob("*.parquet"))
    with folders_read() as scanned_paths:
        maintainer.follow(source.stream("vendas_cdc"))
    written_paths = {
        file.parent for file in set(tmp_path.rglob("*.parquet")) - files_before
    }
    accessed_paths = [
        path
        for path in (*scanned_paths, *map(str, written_paths))
        if "rejeitados" not in path
    ]
    assert scanned_paths and all(path.endswith("faixa=1") for path in accessed_paths)
    assert collect_sorted_rows(
        read_current_fact(warehouse).select("valor_liquido")
    ) == [(10,), (10,), (30,)]

    replica = maintainer.lines
    lookup_df = replica.read(make_df(spark, "pedido long", [(order_ids[1],)]))
    assert f"LessThanOrEqual(pedido,{order_ids[1]})" in get_physical_plan(lookup_df)
    rows_before = collect_sorted_rows(replica.read())
    other_partitions = replica.rows.folders([0, 2])
    replica.rows.compact()
    assert (collect_sorted_rows(replica.read()), replica.rows.folders([0, 2])) == (
        rows_before,
        other_partitions,
    )
    assert len(replica.rows.folders()) == 3


def make_line_insert(lsn, commit_minute, arrival_minute):
    timestamps = (
        START + timedelta(minutes=minutes)
        for minutes in (commit_minute, arrival_minute)
    )
    return (
        lsn,
        "pedido_itens",
        "c",
        1,
        lsn,
        None,
        {"sku": 1, "qtd": 1, "preco": 10},
        *timestamps,
    )


@patch.object(runner, "COMPACT_AFTER_FOLDERS", 1)
def test_provisional_totals_are_revised_until_window_closes(
    source, warehouse, tmp_path
):
    batches = [
        [make_line_insert(1, 10, 10)],
        [make_line_insert(1, 10, 10), make_line_insert(2, 50, 119)],
        [make_line_insert(3, 120, 120)],
        [make_line_insert(4, 20, 121)],
    ]
    for batch in batches:
        add_file(tmp_path, "vendas_cdc", batch)
        dashboard.feed_provisional_totals(source.stream("vendas_cdc"), warehouse)
    feed_df = warehouse.read(dashboard.REVISION_FEED)
    assert collect_sorted_rows(
        feed_df.select("revision", "window_start", "status", "gross", "late_lines")
    ) == [
        (1, START, "provisional", 10, 0),
        (2, START, "provisional", 20, 0),
        (3, START, "final", 20, 0),
        (3, START + timedelta(hours=2), "provisional", 10, 0),
        (4, START, "final", 20, 1),
    ]


def test_late_lines_are_stored_without_changing_closed_window(
    source, warehouse, tmp_path
):
    add_file(
        tmp_path,
        "vendas_cdc",
        [
            make_line_insert(1, 10, 10),
            make_line_insert(1, 10, 10),
            make_line_insert(2, 120, 120),
        ],
    )
    dashboard.close_windows(source.stream("vendas_cdc"), warehouse)
    add_file(
        tmp_path,
        "vendas_cdc",
        [
            make_line_insert(1, 10, 10),
            make_line_insert(3, 20, 130),
            make_line_insert(4, 125, 130),
        ],
    )
    with stopped_before_publishing(dashboard.CLOSED_WINDOWS.name):
        dashboard.close_windows(source.stream("vendas_cdc"), warehouse)
    dashboard.close_windows(source.stream("vendas_cdc"), warehouse)
    assert collect_sorted_rows(dashboard.summarize_windows_by_status(warehouse)) == [
        (START, 1, 1, 10, "closed"),
        (START, 1, 1, 10, "late"),
        (START + timedelta(hours=2), 2, 2, 20, "open"),
    ]
    assert collect_sorted_rows(
        warehouse.read(dashboard.CLOSED_WINDOW_LATE_LINES).select("lsn")
    ) == [(3,)]


def test_windowed_tables_reject_changed_window_width(source, warehouse):
    stream = source.stream("vendas_cdc")
    jobs = [
        partial(totals.keep_window_totals, stream, warehouse),
        partial(totals.keep_group_totals, stream, source, warehouse),
        partial(dashboard.feed_provisional_totals, stream, warehouse),
        partial(dashboard.close_windows, stream, warehouse),
    ]
    with patch.object(totals, "consume"), patch.object(dashboard, "consume"):
        for job in jobs:
            job(width=timedelta(hours=12))
            job(width=timedelta(minutes=720))
            with pytest.raises(ValueError, match="was built with"):
                job(width=timedelta(hours=6))
