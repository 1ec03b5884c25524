"""Test estimates against exact results, and models against held-out data and simple baselines."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from starloom.models import catalogue, customers, recommendations
from starloom.models.catalogue import estimate_costs, predict_groups
from starloom.models.customers import predict_churn, segment_customers
from starloom.plans.fact import sales_fact
from starloom.reports import estimates
from starloom.runtime import checkpoint, collect_sums
from starloom.sources.operational import FolderSource
from starloom.warehouse.star import FACT
from tests.odd_tables import write_edge_case_tables
from tests.support import make_df, collect_sorted_rows, sample_folder, make_source

NEW_YEAR = date(2025, 1, 1)
MIDYEAR = date(2025, 7, 1)


@pytest.fixture(scope="module")
def source(spark):
    return FolderSource(spark, sample_folder("sf0.1"))


@pytest.fixture(scope="module")
def fact(source):
    return checkpoint(sales_fact(source))


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def any_fact(spark, request, odd_folder):
    if request.param == "odd":
        return sales_fact(FolderSource(spark, odd_folder))
    return request.getfixturevalue("fact")


def make_fact(spark, sales):
    """Build a fact table with one order per (customer, SKU, day, net), in group `sku // 10`."""
    rows = [
        (
            n,
            1,
            customer,
            1,
            sku,
            sku // 10,
            0,
            1,
            1,
            0,
            net,
            str(day),
            None,
            int(f"{day:%Y%m}"),
        )
        for n, (customer, sku, day, net) in enumerate(sales)
    ]
    return make_df(spark, FACT.schema, rows)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_customer_estimates_are_within_five_percent(any_fact):
    by_group = any_fact.rollup(F.year("data_venda").alias("ano"), "fk_id_produto_grupo")
    exact_df = by_group.agg(F.count("*"), count_distinct("fk_id_cliente")).dropna(
        subset="ano"
    )
    estimated = collect_sorted_rows(estimates.estimate_distinct_customers(any_fact))
    for estimate, exact in zip(
        estimated, collect_sorted_rows(exact_df.fillna(-1)), strict=True
    ):
        assert estimate[:3] == exact[:3] and is_close(estimate[3], exact[3])


def test_rolling_customer_counts_respect_window_bounds(spark):
    rng = random.Random(5)
    first_day = date(1969, 6, 1)
    visits = [
        (rng.randrange(200), first_day + timedelta(rng.randrange(900)))
        for _ in range(400)
    ]
    visits.append((1, date(2052, 1, 1)))
    orders = [(n, customer, 1, str(day)) for n, (customer, day) in enumerate(visits)]
    orders += [(-1, None, 1, "1969-01-01"), (-2, 1, 1, None)]

    def count_customers(day, window_days):
        return len(
            {
                customer
                for customer, visit_day in visits
                if 0 <= (day - visit_day).days < window_days
            }
        )

    daily_counts = sorted(Counter(day for _, day in visits).items())
    assert collect_sorted_rows(
        estimates.estimate_rolling_customers(make_df(spark, "pedidos", orders))
    ) == [
        (day, count, count_customers(day, 30), count_customers(day, 365))
        for day, count in daily_counts
    ]


def test_quantiles_are_order_values_within_rank_tolerance(any_fact):
    values = defaultdict(list)
    orders_df = any_fact.groupBy("ano_mes", "id_venda").sum("valor_liquido")
    for month, value in collect_sorted_rows(orders_df.drop("id_venda")):
        values[month].append(value)
    estimated = collect_sorted_rows(estimates.estimate_order_value_quantiles(any_fact))
    assert [row[:2] for row in estimated] == [
        (month, len(v)) for month, v in values.items()
    ]
    for month, count, *quantiles in estimated:
        for probability, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            min_rank = bisect_left(values[month], value) + 1
            max_rank = bisect_right(values[month], value)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def roc_auc(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def test_churn_scores_outperform_recency_baseline_and_are_calibrated(fact):
    result = predict_churn(fact, NEW_YEAR).toPandas()
    churned = result.churned
    baseline_auc = roc_auc(result.recency_days, churned)
    assert roc_auc(result.churn_probability, churned) > baseline_auc
    assert ((result.churn_probability - churned) ** 2).mean() < 0.9 * churned.var(
        ddof=0
    )


def test_churn_scoring_works_in_session_with_observed_metrics(spark):
    assert collect_sums(spark.range(3), rows=lit(1)) == {"rows": 3}
    sales = [(customer, 1, date(2023, 2, 1), 1) for customer in (1, 2)]
    sales += [
        (customer, 1, date(year, 12, 1), 1)
        for customer in (3, 4)
        for year in (2023, 2024)
    ]
    probabilities = [
        row[-1]
        for row in collect_sorted_rows(predict_churn(make_fact(spark, sales), NEW_YEAR))
    ]
    assert (
        0
        < probabilities[3]
        == probabilities[2]
        < 0.5
        < probabilities[1]
        == probabilities[0]
        < 1
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    sales = [
        (1, 1, date(2024, 12, 31), 1),
        (2, 1, date(2024, 1, 1), 1),
        (2, 1, NEW_YEAR, 1),
    ]
    sales += [(1, 1, date(2026, 1, 1), 1), (3, 1, NEW_YEAR, 1)]
    scores_df = predict_churn(make_fact(spark, sales), NEW_YEAR)
    assert collect_sorted_rows(scores_df) == [(1, 1, 1, 0.5), (2, 366, 0, 0.5)]


def test_segments_have_low_within_cluster_variance(fact):
    result = segment_customers(fact, date(2026, 1, 1)).toPandas()
    features = result[["log_recency", "log_orders", "log_net"]].to_numpy()
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.98
    assert ((features - centroids[result.segment]) ** 2).sum() < 0.35 * (
        features**2
    ).sum()


def test_identical_customers_get_same_segment(spark):
    sales = [(customer, 1, date(2024, 12, 31), -5) for customer in (1, 2)]
    assert collect_sorted_rows(
        segment_customers(make_fact(spark, sales), NEW_YEAR)
    ) == [(customer, pytest.approx(math.log(2)), 0, 0, 0) for customer in (1, 2)]


def test_recommendation_hit_rate_exceeds_popularity_baseline(source, fact):
    sku_products_df = (
        source["skus"].select(col("sku").alias("fk_id_produto"), "produto").dropna()
    )
    lines_df = fact.where("quantidade_vendida > 0 AND ano_mes < 202601")
    purchases_df = lines_df.join(sku_products_df, "fk_id_produto")
    train, holdout = (
        set(
            collect_sorted_rows(
                purchases_df.where(period).select("fk_id_cliente", "produto").distinct()
            )
        )
        for period in ("ano_mes < 202501", "ano_mes >= 202501")
    )
    buyer_counts = Counter(product for _, product in train)
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        pair
        for customer in {customer for customer, _ in train}
        for pair in islice(
            ((customer, p) for p in ranking if (customer, p) not in train), 10
        )
    }
    result_df = recommendations.recommend(fact, source["skus"], NEW_YEAR)
    recommended = set(collect_sorted_rows(result_df.select("fk_id_cliente", "produto")))
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) > 1.5 * len(baseline & holdout)


@pytest.mark.usefixtures("many_tasks")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(9)
    orders = [(0, range(50)), (1, range(48))]
    orders += [
        (rng.randrange(2, 30), rng.sample(range(50), rng.randint(1, 6)))
        for _ in range(90)
    ]
    lines = [
        {
            "id_venda": n,
            "fk_id_cliente": customer,
            "fk_id_produto": product,
            "data_venda": day,
        }
        for day, day_orders in (("2024-12-31", orders), ("2025-01-01", [(2, [55])]))
        for n, (customer, products) in enumerate(day_orders)
        for product in products
    ]
    fact_df = make_df(spark, FACT.schema, lines).withColumn(
        "quantidade_vendida", lit(1)
    )
    skus_df = make_df(spark, "skus", [(sku, sku) for sku in range(60)])
    purchases_df = recommendations.get_purchased_products(fact_df, skus_df, NEW_YEAR)
    clusters_df = recommendations.fit_customer_clusters(
        purchases_df, classes=6, rounds=1
    )
    result_df = recommendations.rank_unpurchased_products(
        purchases_df, clusters_df, places=3
    )

    clusters = {
        customer: cluster for customer, _, cluster in collect_sorted_rows(clusters_df)
    }
    purchased = {customer: np.zeros(50) for customer in clusters}
    for customer, products in orders:
        purchased[customer][list(products)] = 1
    buyer_counts = sum(purchased.values())
    expected = []
    for customer, cluster in clusters.items():
        cluster_counts = sum(
            purchased[other] for other in clusters if clusters[other] == cluster
        )
        scores = (
            cluster_counts
            + recommendations.PRIOR_PURCHASES * buyer_counts / buyer_counts.sum()
        )
        top_scores = enumerate(
            sorted(scores[purchased[customer] == 0], reverse=True)[:3], 1
        )
        expected += [
            (customer, rank, pytest.approx(score)) for rank, score in top_scores
        ]
    assert collect_sorted_rows(result_df.drop("produto")) == expected


@pytest.fixture
def purchases():
    """Return (customer, product) pairs.

    One customer has bought nearly every product, and one has no product in common with the rest.
    """
    rng = random.Random(4)
    pairs = {(rng.randrange(1, 200), int(40 * rng.random() ** 2)) for _ in range(900)}
    return sorted(pairs | {(0, product) for product in range(39)} | {(200, 99)})


def test_clustering_sends_product_once_per_block_and_assigns_most_likely_cluster(
    spark, purchases, monkeypatch
):
    purchases_df = make_df(spark, "fk_id_cliente bigint, produto bigint", purchases)
    original_offers = recommendations._offers
    captured = []
    monkeypatch.setattr(recommendations, "_STEP", 7)
    monkeypatch.setattr(
        recommendations,
        "_offers",
        lambda *args: captured.append(original_offers(*args)) or captured[-1],
    )
    before, after = (
        {
            row[0]: row[2]
            for row in collect_sorted_rows(
                recommendations.fit_customer_clusters(purchases_df, 6, iterations)
            )
        }
        for iterations in (0, 1)
    )
    block_products = collect_sorted_rows(captured[0].select("block", "produto"))
    assert len(block_products) == len(set(block_products)) < len(purchases)

    prior_weight = recommendations.PRIOR_PURCHASES
    buyer_counts = Counter(p for _, p in purchases)
    prior = {
        product: count * (prior_weight / len(purchases))
        for product, count in buyer_counts.items()
    }
    for customer, cluster in before.items():
        basket, cluster_scores = [p for c, p in purchases if c == customer], []
        for candidate in range(6):
            peer_counts = Counter(
                p for c, p in purchases if c != customer and before[c] == candidate
            )
            if support := sum(
                math.floor(1e6 * math.log1p(peer_counts[p] / prior[p])) for p in basket
            ):
                log_normaliser = len(basket) * math.log(
                    peer_counts.total() + prior_weight
                )
                cluster_scores.append(
                    (support - math.floor(1e6 * log_normaliser), candidate)
                )
        assert after[customer] == (
            max(cluster_scores)[1] if cluster_scores else cluster
        )


def test_shortlist_size_does_not_change_recommendations(spark, purchases, monkeypatch):
    purchases_df = make_df(spark, "fk_id_cliente bigint, produto bigint", purchases)
    clusters_df = recommendations.fit_customer_clusters(
        purchases_df, classes=6, rounds=0
    )
    results = []
    for size in (0, 8):
        monkeypatch.setattr(recommendations, "_SHORTLIST", size)
        results.append(
            collect_sorted_rows(
                recommendations.rank_unpurchased_products(
                    purchases_df, clusters_df, places=3
                )
            )
        )
    assert results[0] == results[1] != []


def test_group_predictions_outperform_majority_class_baseline(source):
    result = predict_groups(source).toPandas()
    labelled = result.dropna(subset="known_group")
    baseline_errors = (labelled.known_group != labelled.known_group.mode()[0]).sum()
    assert result.predicted_group.isin(labelled.known_group).all()
    assert (
        labelled.predicted_group != labelled.known_group
    ).sum() < 0.4 * baseline_errors


def test_group_prediction_does_not_leak_labels_within_product(spark):
    source = make_source(
        spark,
        skus=[(1, 1, 10), (2, 1, 10), (3, 2, 20), (4, 3, 404)],
        produtos=[(1, "Meia Lã"), (2, "SAIA"), (3, None)],
        grupos=[(10,), (20,), (20,)],
        cores=[],
        unidades=[],
    )
    *labelled, (_, known, predicted) = collect_sorted_rows(predict_groups(source))
    assert labelled == [(1, 10, 20), (2, 10, 20), (3, 20, 10)]
    assert known is None and predicted in (10, 20)


def test_cost_estimates_outperform_median_baseline(source):
    result = estimate_costs(source).toPandas()
    assert (np.isfinite(result.estimated_cost) & (result.estimated_cost > 0)).all()
    cost = result.known_cost.dropna().astype(float)
    median_relative_error = ((result.estimated_cost - cost).abs() / cost).median()
    assert median_relative_error < 0.25 * ((cost.median() - cost).abs() / cost).median()


def test_cost_estimate_uses_only_costs_of_other_skus(spark):
    source = make_source(
        spark,
        skus=[
            {"sku": sku, "custo": cost}
            for sku, cost in ((1, 5), (2, 80), (3, 0), (4, None))
        ],
        pedido_itens=[
            (1, 1, 1, 1, 10),
            (1, 2, 1, 1, 99),
            (1, 3, 2, 1, 100),
            (1, 4, 4, 1, 0),
        ],
    )
    estimated = [row[-1] for row in collect_sorted_rows(estimate_costs(source))]
    assert estimated == pytest.approx([8, 50, 20, 20], rel=1e-5)


@pytest.mark.parametrize(
    ("model", "key_columns"),
    [
        (customers.customer_churn_scores, 1),
        (customers.customer_segments, 1),
        (recommendations.product_recommendations, 2),
        (catalogue.sku_group_prediction, 1),
        (catalogue.sku_cost_estimate, 1),
    ],
)
def test_models_return_one_finite_value_per_key_on_edge_cases(
    spark, odd_folder, model, key_columns
):
    rows = collect_sorted_rows(model(spark, odd_folder))
    assert len({row[:key_columns] for row in rows}) == len(rows) > 0
    assert all(math.isfinite(row[-1]) for row in rows)
