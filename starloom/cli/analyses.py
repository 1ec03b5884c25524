"""Registry of audits, reports and models run on a deployment's stored star schema and live sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.audits import fact, logs, sources
from starloom.functions.pseudonyms import METHODS
from starloom.jobs import history
from starloom.mining import baskets, identity
from starloom.models.catalogue import estimate_costs, predict_groups
from starloom.models.customers import predict_churn, segment_customers
from starloom.models.forecast import forecast_groups
from starloom.models.recommendations import recommend
from starloom.operators.pseudonymise import build_collision_report
from starloom.plans.dimensions import employees
from starloom.plans.documents import DOCUMENT_TOPIC, parse_product_documents
from starloom.plans.messages import (
    PRODUCT_FIELDS,
    VERSIONED_PRODUCTS,
    get_valid_products,
)
from starloom.reports import customers, estimates, products, sales
from starloom.reports.restatement import compute_restatement
from starloom.settings import DeploymentConfig
from starloom.streaming.products import product_table
from starloom.warehouse.revisions import read_current_quarantine
from starloom.warehouse.star import (
    CUSTOMERS,
    FACT,
    PRODUCT_GROUPS,
    PRODUCTS,
    SALESPEOPLE,
    SUPPLIERS,
)


def _read_product_versions(cfg: DeploymentConfig) -> DataFrame:
    return get_valid_products(
        cfg.broker.read(VERSIONED_PRODUCTS.topic), VERSIONED_PRODUCTS
    )


def _read_streamed_products(cfg: DeploymentConfig) -> DataFrame:
    products_df = cfg.warehouse.read(product_table(VERSIONED_PRODUCTS))
    return products_df.withColumnRenamed("codigo", "id").select("id", *PRODUCT_FIELDS)


ANALYSES: dict[str, Callable[[DeploymentConfig], DataFrame]] = {
    "missing-values": lambda cfg: fact.count_missing_values(cfg.source, cfg.today.year),
    "key-ranges": lambda cfg: fact.check_key_ranges(cfg.source),
    "unbalanced-discounts": lambda cfg: fact.find_unbalanced_discounts(
        cfg.star[FACT], cfg.source["pedidos"]
    ),
    "line-outcomes": lambda cfg: fact.reconcile_source_lines(cfg.source),
    "dimension-gaps": lambda cfg: fact.find_missing_dimension_keys(cfg.star),
    "quarantine": lambda cfg: read_current_quarantine(cfg.warehouse),
    "orphan-keys": lambda cfg: sources.orphan_keys(cfg.source),
    "duplicate-keys": lambda cfg: sources.duplicate_keys(cfg.source),
    "price-outliers": lambda cfg: sources.price_outliers(cfg.source),
    "partition-health": lambda cfg: logs.check_partition_health(cfg.broker.read()),
    "field-profile": lambda cfg: logs.profile_json_fields(cfg.broker.read()),
    "broken-chains": lambda cfg: logs.find_inconsistent_changes(cfg.changes()),
    "arrival-lag": lambda cfg: logs.compute_arrival_lag(cfg.changes()),
    "product-drift": lambda cfg: logs.find_product_drift(
        cfg.star[PRODUCTS], _read_streamed_products(cfg)
    ),
    "label-collisions": lambda cfg: build_collision_report(
        employees(cfg.source), "nome", list(METHODS)
    ),
    "product-history": lambda cfg: history.build_product_history(
        cfg.broker.read(VERSIONED_PRODUCTS.topic)
    ),
    "order-history": lambda cfg: history.build_order_history(cfg.changes()),
    "typed-documents": lambda cfg: parse_product_documents(
        cfg.broker.read(DOCUMENT_TOPIC)
    ),
    "monthly-totals": lambda cfg: sales.compute_monthly_totals(cfg.star[FACT]),
    "group-sales": lambda cfg: sales.compute_monthly_group_sales(
        cfg.star[FACT], cfg.star[PRODUCT_GROUPS]
    ),
    "calendar-days": lambda cfg: sales.compute_calendar_day_sales(cfg.star[FACT]),
    "calendar-rollup": lambda cfg: sales.compute_calendar_rollup(cfg.star[FACT]),
    "daily-trend": lambda cfg: sales.compute_daily_trend(cfg.star[FACT], cfg.today),
    "weekday-hours": lambda cfg: sales.compute_weekday_hour_profile(cfg.star[FACT]),
    "salesperson-ranking": lambda cfg: sales.rank_salespeople(
        cfg.star[FACT], cfg.star[SALESPEOPLE]
    ),
    "restatement": lambda cfg: compute_restatement(cfg.source, cfg.changes()),
    "best-sellers": lambda cfg: products.rank_best_sellers(
        cfg.star[FACT], cfg.star[PRODUCTS]
    ),
    "abc-classes": lambda cfg: products.assign_abc_classes(cfg.star[FACT]),
    "current-margin": lambda cfg: products.compute_margin_at_current_cost(
        cfg.star[FACT], cfg.source["skus"]
    ),
    "historic-cost": lambda cfg: products.compute_cost_at_sale_time(
        cfg.star[FACT], _read_product_versions(cfg)
    ),
    "price-elasticity": lambda cfg: products.compute_price_elasticity(cfg.star[FACT]),
    "rfm-scores": lambda cfg: customers.compute_rfm_scores(cfg.star[FACT], cfg.today),
    "cohort-retention": lambda cfg: customers.compute_cohort_retention(cfg.star[FACT]),
    "matched-returns": lambda cfg: customers.match_returns(cfg.star[FACT]),
    "distinct-customers": lambda cfg: estimates.estimate_distinct_customers(
        cfg.star[FACT]
    ),
    "rolling-customers": lambda cfg: estimates.estimate_rolling_customers(
        cfg.source["pedidos"]
    ),
    "order-quantiles": lambda cfg: estimates.estimate_order_value_quantiles(
        cfg.star[FACT]
    ),
    "frequent-skus": lambda cfg: estimates.find_frequent_skus(
        cfg.source["pedido_itens"]
    ),
    "shared-parties": lambda cfg: identity.find_shared_tax_numbers(
        cfg.star[CUSTOMERS], cfg.star[SUPPLIERS]
    ),
    "identity-clusters": lambda cfg: identity.cluster_customer_identities(
        cfg.star[CUSTOMERS]
    ),
    "name-typos": lambda cfg: identity.find_name_typos(cfg.star[CUSTOMERS]),
    "product-pairs": lambda cfg: baskets.find_product_pairs(cfg.source),
    "group-sets": lambda cfg: baskets.find_frequent_group_sets(cfg.source),
    "product-centrality": lambda cfg: baskets.compute_product_centrality(cfg.source),
    "forecast": lambda cfg: forecast_groups(cfg.star[FACT], cfg.today),
    "churn": lambda cfg: predict_churn(cfg.star[FACT], cfg.today),
    "segments": lambda cfg: segment_customers(cfg.star[FACT], cfg.today),
    "recommendations": lambda cfg: recommend(
        cfg.star[FACT], cfg.source["skus"], cfg.today
    ),
    "predicted-groups": lambda cfg: predict_groups(cfg.source),
    "estimated-costs": lambda cfg: estimate_costs(cfg.source),
}
