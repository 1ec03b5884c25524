"""Test operators on skewed data against pure Python or window function equivalents."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from starloom.operators import ordered
from starloom.operators.allocation import join_headers, prorate
from starloom.operators.as_of import as_of_join
from starloom.operators.cleaning import clean_master_data, get_min_text_candidates
from starloom.operators.cooccurrence import find_frequent_pairs
from starloom.operators.graphs import connected_components, page_rank
from starloom.operators.merging import latest_per_key, sum_per_key, drop_zero_rows
from starloom.operators.near_matches import find_one_edit_pairs
from starloom.operators.paging import page, paginate
from starloom.operators.pseudonymise import pseudonymise
from starloom.operators.sessions import merge_sessions
from starloom.operators.skew import (
    explode_sequence,
    find_hot_keys,
    broadcast_join_hot_keys,
)
from tests.support import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng):
    return rng.choice([1, 1, 1, None, rng.randrange(30)])


@pytest.mark.parametrize(
    ("group_by", "hot_rows"), [(["key"], 1), (["key"], 50), ([], 1)]
)
def test_scan_matches_window_functions(spark, rng, group_by, hot_rows):
    sparse_values = [rng.choice([None] * 9 + [rng.randrange(99)]) for _ in range(400)]
    rows = [(skewed_key(rng), n, value) for n, value in enumerate(sparse_values)]
    df = make_df(spark, "key int, n int, value int", rng.sample(rows, len(rows)))
    value = col("value")
    scanned_df = ordered.scan(
        df,
        group_by,
        ["n"],
        hot_rows,
        total=ordered.sum_before(value),
        highest=ordered.max_before(value),
        last=ordered.last_before(value),
        following=ordered.next_row("n", "value"),
    )
    window = Window.partitionBy(*group_by).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "*",
        coalesce(F.sum(value).over(preceding_window), lit(0)),
        F.max(value).over(preceding_window),
        last(value, ignorenulls=True).over(preceding_window),
        lead(struct("n", "value")).over(window),
    )
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_df)


def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark):
    df = spark.range(900, numPartitions=9).select((col("id") % 3 > 0).alias("copy"))
    numbered_df = ordered.number_rows(df, ["copy"])
    assert collect_sorted_rows(numbered_df) == [(n > 300, n) for n in range(1, 901)]
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                numbered_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300
    )


def test_pagination_has_no_overlaps_or_gaps(spark):
    df = make_df(spark, "name string", [(name,) for name in [None, "b", "a", "b", "B"]])
    order_by = ordered.nulls_last("name")
    assert collect_sorted_rows(paginate(df, order_by, 2)) == [
        (None, 5, 3),
        ("B", 1, 1),
        ("a", 2, 1),
        ("b", 3, 2),
        ("b", 4, 2),
    ]
    assert collect_sorted_rows(page(df, order_by, offset=3, size=9)) == [
        (None, 5),
        ("b", 4),
    ]


def test_lower_median(spark, rng):
    rows = [(skewed_key(rng), rng.randrange(50)) for _ in range(300)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = make_df(spark, "key int, value int", [*rows, (1, None)])
    medians_df = ordered.lower_median(df, ["key"], "value")
    assert set(collect_sorted_rows(medians_df)) == {
        (key, sorted(group)[(len(group) - 1) // 2], len(group))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join(spark, rng, strictly_before):
    events = [(n, rng.choice([1, 1, 2, 3]), rng.randrange(40)) for n in range(150)]
    history = [(rng.choice([1, 1, 2]), rng.randrange(5, 40), n) for n in range(40)]
    joined_df = as_of_join(
        make_df(spark, "id int, key int, time int", events),
        make_df(spark, "key int, time int, tie int", history),
        ["key"],
        "time",
        strictly_before=strictly_before,
        ties=["tie"],
    )

    def find_match(key, time):
        candidates = [
            (t, tie)
            for k, t, tie in history
            if k == key and t + strictly_before <= time
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_rows(joined_df.select("id", "matched.tie")) == [
        (n, find_match(k, t)) for n, k, t in events
    ]


def round_to_cents(value: Fraction) -> Decimal:
    cents = int(abs(value) * 100 + Fraction(1, 2))
    return Decimal(cents if value > 0 else -cents) / 100


def test_prorate_rounds_once_from_exact_value(spark, rng):
    step = Decimal("1e-8")
    cases = [
        (weight, 2 * weight + delta * step, Decimal(cents) / 100)
        for weight in (Decimal(1), Decimal(-3), Decimal("999999.12345678"))
        for delta in (-1, 0, 1)
        for cents in (1, -1, 12345)
    ]
    for _ in range(3000):
        weight, total = (
            rng.randint(-999, 999) * step * 10 ** rng.randint(0, 11) for _ in range(2)
        )
        amount = Decimal(rng.randint(-9999, 9999)) / 100
        if total and abs(weight * amount / total) < 10**8:
            cases.append((weight, total, amount))
    schema = "weight decimal(21,8), total decimal(31,8), amount decimal(12,2)"
    for weight, total, amount, share, remainder in collect_sorted_rows(
        prorate(make_df(spark, schema, cases), "amount", "weight", "total")
    ):
        exact = Fraction(weight) * Fraction(amount) / Fraction(total)
        assert (share, remainder) == (
            round_to_cents(exact),
            round_to_cents(Fraction(weight) - exact),
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_joins_match_regular_joins(spark, rng, how):
    rows = [(skewed_key(rng), rng.randrange(9)) for _ in range(300)] + [(99, 1)] * 60
    lines_df = make_df(spark, "key int, value int", rows)
    headers_df = make_df(
        spark, "key int, label string", [(key, str(key)) for key in range(20)]
    )
    assert sorted(hot_keys := find_hot_keys(lines_df, "key", min_rows=40)) == [1, 99]
    expected_df, actual_df = (
        join_headers(lines_df, headers_df, "key", col("value"), hot=keys, how=how)
        for keys in ((), hot_keys)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    joined_df = broadcast_join_hot_keys(lines_df, headers_df, "key", hot_keys)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        lines_df.join(headers_df, "key")
    )


def test_explode_sequence_handles_long_sequences(spark):
    df = explode_sequence(
        make_df(spark, "last int", [(0,), (1,), (25_000,)]), col("last"), "n"
    )
    summary_df = df.groupBy("last").agg(count("*"), count_distinct("n"), F.max("n"))
    assert collect_sorted_rows(summary_df) == [(1, 1, 1, 1), (25_000,) * 4]


def test_clean_master_data_deduplicates_whole_rows_before_cleaning_and_is_idempotent(
    spark,
):
    raw_rows = [
        (1, None, "a"),
        (1, "b", None),
        (1, " z ", "x"),
        (2, None, None),
        (2, None, None),
    ]
    cleaned_df = clean_master_data(
        make_df(spark, "id int, one string, two string", raw_rows), "id"
    )
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(clean_master_data(cleaned_df, "id"))
        == [(1, "z", "x"), (2, "", "")]
    )


def test_min_text_candidates_include_minimum_for_any_suffix(spark, rng):
    def random_text():
        return "".join(rng.choices("\t a𝒜", k=rng.randrange(4)))

    texts = [(key, random_text()) for key in range(40) for _ in range(12)]
    candidates = collect_sorted_rows(
        get_min_text_candidates(
            make_df(spark, "key int, text string", texts), "key", "text"
        )
    )
    assert len(candidates) < len(texts) / 3
    for key in range(40):
        for suffix in (random_text() for _ in range(20)):
            minimums = [
                min(t + suffix for k, t in rows if k == key)
                for rows in (candidates, texts)
            ]
            assert minimums[0] == minimums[1]


def test_merge_strategies(spark):
    rows = [("a", 1, 5, 2), ("a", 2, -5, 3), ("b", 1, 1, 2), ("b", 1, 2, 2)]
    df = make_df(spark, "key string, version int, amount int, price int", rows)
    assert (
        collect_sorted_rows(latest_per_key(df, ["key"], ["version", "amount"]))
        == rows[1::2]
    )
    assert collect_sorted_rows(sum_per_key(df, ["key"])) == [
        ("a", 3, 0, 5),
        ("b", 2, 3, 4),
    ]
    summed_df = sum_per_key(df, ["key"], ["amount"])
    assert collect_sorted_rows(drop_zero_rows(summed_df, ["amount"])) == [
        ("b", 1, 3, 2)
    ]


def test_pseudonymise_numbers_skewed_labels_in_id_order(spark):
    # The names are fictitious.
    people = [(1, "Rui Lima"), (2, "Eva Lima"), *((n, "") for n in range(3, 200))]
    people_df = make_df(spark, "id int, nome string", people[::-1])
    result_df = pseudonymise(people_df, "id", {"nome": "vendedor"})
    expected_names = [
        "VENDEDOR Lima",
        "VENDEDOR Lima #2",
        "",
        *(f" #{n}" for n in range(2, 198)),
    ]
    assert collect_sorted_rows(result_df) == list(enumerate(expected_names, 1))


def test_sessions_split_only_when_gap_is_exceeded_and_merge_incrementally(spark):
    start = datetime(2026, 3, 8, 5, 10, tzinfo=UTC)
    gap = timedelta(minutes=30)
    times = [start, start, start + gap, start + 2 * gap + timedelta(microseconds=1)]

    def make_sessions(timestamps):
        schema = "key int, session_start timestamp, session_end timestamp, n bigint"
        return make_df(spark, schema, [(1, ts, ts, 1) for ts in timestamps])

    sessions_df = merge_sessions(make_sessions(times), "key", gap, ["n"])
    assert collect_sorted_rows(sessions_df) == [
        (1, start, times[2], 3),
        (1, times[3], times[3], 1),
    ]
    merged_df = merge_sessions(
        sessions_df.union(make_sessions([start + 1.5 * gap])), "key", gap, ["n"]
    )
    assert collect_sorted_rows(merged_df) == [(1, start, times[3], 5)]


def test_connected_components_handles_long_shuffled_chains(spark, rng):
    chains = [
        rng.sample(range(start, start + size), size)
        for start, size in ((0, 120), (500, 3))
    ]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(900, leaf) for leaf in range(800, 900)] + [(7000, 7000)]
    expected = [(n, 0) for n in range(1, 120)] + [(501, 500), (502, 500)]
    expected += [(n, 800) for n in range(801, 901)]
    assert (
        collect_sorted_rows(connected_components(make_df(spark, "a int, b int", edges)))
        == expected
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(1, 2, 3), (2, 3, 1), (1, 3, 2), (3, 4, 5), (8, 9, 2)]
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    scores = dict.fromkeys(weights, 1 / 6)
    for _ in range(5):
        contribs = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            node: 0.15 / 6
            + 0.85
            * sum(contribs[neighbour] * w for neighbour, w in weights[node].items())
            for node in weights
        }
    ranks = collect_sorted_rows(
        page_rank(make_df(spark, "a int, b int, weight int", edges), iterations=5)
    )
    assert ranks == [
        (n, len(weights[n]), pytest.approx(scores[n])) for n in sorted(weights)
    ]


@pytest.mark.parametrize("min_baskets", [1, 2, 3])
def test_frequent_pairs_are_exact_with_large_baskets(spark, rng, min_baskets):
    sizes = [60, 40, 25, 25, 9, *(rng.randint(1, 6) for _ in range(80))]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", basket_items), min_baskets, tile=5
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("block", [3, 64])
def test_finds_all_one_edit_pairs(spark, rng, block):
    texts = sorted(
        {"".join(rng.choices("aç𝒜", k=rng.randint(0, 8))) for _ in range(500)}
    )
    df = make_df(spark, "id int, text string", enumerate(rng.sample(texts, len(texts))))
    pairs_df = find_one_edit_pairs(df, "id", "text", block).select("text_a", "text_b")
    assert collect_sorted_rows(pairs_df) == [
        pair for pair in combinations(texts, 2) if is_one_edit_apart(*pair)
    ]
