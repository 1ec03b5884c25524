"""Tests for reports and audits on small datasets with hand-computed expected results."""

from datetime import UTC, date, datetime

from starloom.audits.logs import find_inconsistent_changes
from starloom.audits.sources import price_outliers
from starloom.mining.baskets import find_frequent_group_sets
from starloom.reports.customers import compute_rfm_scores
from starloom.reports.products import assign_abc_classes, compute_cost_at_sale_time
from starloom.reports.restatement import compute_restatement
from starloom.reports.sales import compute_daily_trend
from tests.support import make_df, collect_sorted_rows, make_source
from tests.test_models import make_fact


def test_daily_trend_fills_date_gaps_and_resets_ytd_total(spark):
    net_by_date = {
        "2019-12-31": 999,
        "2024-12-26": 10,
        "2025-01-02": 7,
        "2025-01-23": -1,
    }
    fact_df = make_fact(
        spark,
        [(1, 10, date.fromisoformat(day), net) for day, net in net_by_date.items()],
    )
    trend = {
        row[1]: row[2:]
        for row in collect_sorted_rows(compute_daily_trend(fact_df, date(2025, 12, 31)))
    }
    assert (len(trend), min(trend), max(trend)) == (
        29,
        date(2024, 12, 26),
        date(2025, 1, 23),
    )
    assert trend[date(2024, 12, 31)] == (0, 10, 10, 10)
    assert trend[date(2025, 1, 1)] == (0, 10, 10, 0)
    assert trend[date(2025, 1, 2)] == (7, 7, 17, 7)
    assert trend[date(2025, 1, 22)] == (0, 0, 17, 7)
    assert trend[date(2025, 1, 23)] == (-1, -1, 6, 6)


def test_rfm_assigns_equal_scores_to_ties(spark):
    last_day = date(2025, 12, 31)
    sales = [(1, 1, last_day, 5), (1, 1, date(2020, 1, 1), 5), (2, 1, last_day, 10)]
    sales += [(3, 1, date(2025, 12, 1), -4), (4, 1, date(2025, 12, 2), 50)]
    sales.append((5, 1, date(2026, 1, 1), 1))
    assert collect_sorted_rows(
        compute_rfm_scores(make_fact(spark, sales), date(2026, 1, 1))
    ) == [
        (1, 1, 2, 10, 3, 4, 2),
        (2, 1, 1, 10, 3, 1, 2),
        (3, 31, 1, -4, 1, 1, 1),
        (4, 30, 1, 50, 2, 1, 4),
    ]


def test_abc_class_boundaries_match_cumulative_share_thresholds(spark):
    net_by_sku = {1: 5, 2: 80, 3: 10, 4: 5, 5: 0, 6: -30}
    fact_df = make_fact(
        spark, [(1, sku, date(2025, 1, 1), net) for sku, net in net_by_sku.items()]
    )
    assert collect_sorted_rows(assign_abc_classes(fact_df)) == [
        (1, 3, 5, 95, "B"),
        (2, 1, 80, 80, "A"),
        (3, 2, 10, 90, "B"),
        (4, 4, 5, 100, "C"),
    ]


def test_inconsistent_cdc_events_are_classified(spark):
    image_a, image_b = {"cliente": 1}, {"cliente": 2}
    cases = [
        ("u", image_b, image_a, None),
        ("u", image_b, image_b, "image_mismatch"),
        ("c", None, image_a, "insert_over_live_row"),
        ("d", image_a, None, None),
        ("u", image_a, image_b, "change_after_delete"),
        ("u", None, image_a, "missing_image"),
        ("x", None, None, "unknown_op"),
        ("r", None, image_a, None),
    ]
    events = [
        (10 * n, "pedidos", op, 1, None, before, after)
        for n, (op, before, after, _) in enumerate(cases)
    ]
    issues_df = find_inconsistent_changes(
        make_df(spark, "vendas_cdc", [*events[::-1], events[2], (5, "pedidos", "d", 2)])
    )
    assert collect_sorted_rows(issues_df.select("lsn", "previous_lsn", "problem")) == [
        (5, None, "missing_image"),
        *(
            (10 * n, 10 * n - 10, problem)
            for n, (*_, problem) in enumerate(cases)
            if problem
        ),
    ]


def test_cost_uses_version_effective_at_sale_time_in_store_timezone(spark):
    local_midnight_ts = int(datetime(2025, 2, 1, 3, tzinfo=UTC).timestamp())
    versions_df = make_df(
        spark,
        "codigo long, _version long, msg_offset long, msg_partition int, custo decimal(10,4)",
        [
            (1, local_midnight_ts, 5, 0, 3),
            (1, local_midnight_ts, 4, 9, 99),
            (1, local_midnight_ts + 1, 1, 0, 4),
        ],
    )
    sale_dates = [date(2025, 1, 31), date(2025, 2, 1), date(2025, 2, 2)]
    costs_df = compute_cost_at_sale_time(
        make_fact(spark, [(1, 1, day, 10) for day in sale_dates]), versions_df
    )
    assert collect_sorted_rows(costs_df) == [
        (202501, 1, 1, 1, 10, 0),
        (202502, 1, 2, 0, 20, 7),
    ]


def test_restatement_reconciles_monthly_totals(spark):
    source = make_source(
        spark,
        pedidos=[(n, 1, 1, "2025-01-10", 0) for n in range(1, 5)],
        pedido_itens=[(n, 1, 1, 1, 10**n) for n in range(1, 6)],
        skus=[(1, 1, 1)],
    )
    changes = [
        (1, "pedidos", "d", 1),
        (2, "pedidos", "u", 2, None, None, (1, 1, "2025-02-10", 1)),
        (3, "pedidos", "u", 3, None, None, (1, 1, "2025-01-11", 7)),
        (4, "pedidos", "c", 5, None, None, (1, 1, "2025-02-10", 0)),
    ]
    assert collect_sorted_rows(
        compute_restatement(source, make_df(spark, "vendas_cdc", changes))
    ) == [
        (202501, 11_110, 0, 10, 0, 100, -7, 1, 10_993),
        (202502, 0, 100_000, 0, 99, 0, 0, 0, 100_099),
    ]


def test_only_prices_beyond_factor_of_three_from_lower_median_are_outliers(spark):
    order_lines = [
        (1, n, 1, 1, price) for n, price in enumerate(["3.99", 4, 12, 13, 36, "36.01"])
    ]
    source = make_source(
        spark, pedidos=[(1, 1, 1, "2025-01-01")], pedido_itens=order_lines
    )
    outliers_df = price_outliers(source).select("item", "median_price", "direction")
    assert collect_sorted_rows(outliers_df) == [(0, 12, "low"), (5, 12, "high")]


def test_frequent_group_sets_count_distinct_orders(spark):
    baskets = [(2, 10, 30, 30), (2, 10, 30), (2, 10), (10, 4)]
    order_lines = [
        (n, 1, group, 1) for n, groups in enumerate(baskets) for group in groups
    ]
    source = make_source(
        spark, pedido_itens=order_lines, skus=[(n, n, n) for n in (2, 4, 10, 30)]
    )
    order_counts = dict(
        collect_sorted_rows(
            find_frequent_group_sets(source, min_orders=2).select(
                "group_set", "order_count"
            )
        )
    )
    assert order_counts == {
        "2": 3,
        "10": 4,
        "30": 2,
        "2,10": 3,
        "2,30": 2,
        "10,30": 2,
        "2,10,30": 2,
    }
