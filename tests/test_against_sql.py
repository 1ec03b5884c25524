"""Test that each built-in query with a DuckDB reference statement returns the same rows."""

import pytest

from starloom.audits import fact as fact_audits
from starloom.audits import fact_sql as fact_audits_sql
from starloom.audits import logs, logs_sql, sources, sources_sql
from starloom.jobs import (
    delivery,
    delivery_sql,
    dimensions,
    dimensions_sql,
    exports,
    exports_sql,
    extracts,
    extracts_sql,
    history,
    history_sql,
    refresh,
    refresh_sql,
)
from starloom.jobs import fact as fact_jobs
from starloom.jobs import fact_sql as fact_jobs_sql
from starloom.mining import baskets, baskets_sql, identity, identity_sql
from starloom.plans import documents as document_plans
from starloom.plans import documents_sql as document_plans_sql
from starloom.reports import (
    customers,
    customers_sql,
    estimates,
    estimates_sql,
    products,
    products_sql,
    pseudonyms,
    pseudonyms_sql,
    restatement,
    restatement_sql,
    sales,
    sales_sql,
)
from starloom.streaming import (
    alerts,
    alerts_sql,
    documents,
    documents_sql,
    orders,
    orders_sql,
    replicas,
    replicas_sql,
    topics,
    topics_sql,
    totals,
    totals_sql,
)
from starloom.streaming import products as product_streams
from starloom.streaming import products_sql as product_streams_sql
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, results_ahead, run_sql, sample_folder

STATEMENTS = {
    fact_jobs.fact_sales_load: fact_jobs_sql.FACT_OF_2025,
    fact_jobs.fact_sales_backfill: fact_jobs_sql.MONTHLY_FACT_TOTALS,
    fact_jobs.fact_period_guard: fact_jobs_sql.GUARDED_YEARS,
    fact_jobs.fact_sales_rejects: fact_jobs_sql.QUARANTINED_LINES,
    dimensions.dim_customer_load: dimensions_sql.CUSTOMER_DIMENSION,
    dimensions.dim_supplier_load: dimensions_sql.SUPPLIER_DIMENSION,
    dimensions.dim_product_load: dimensions_sql.PRODUCT_DIMENSION,
    dimensions.dim_product_group_load: dimensions_sql.PRODUCT_GROUP_DIMENSION,
    dimensions.dim_salesperson_load: dimensions_sql.SALESPERSON_DIMENSION,
    dimensions.dim_calendar_load: dimensions_sql.CALENDAR_WITH_ORDERS,
    dimensions.dim_customer_repeated_loads: dimensions_sql.CUSTOMERS_AFTER_TWO_LOADS,
    refresh.warehouse_full_refresh: refresh_sql.LOAD_COUNTS,
    delivery.external_store_delivery: delivery_sql.DELIVERED_ROWS,
    delivery.warehouse_publish: delivery_sql.PUBLISHED_TABLES,
    extracts.order_lines_extract: extracts_sql.ORDER_LINES_OF_2022,
    extracts.orders_paged_extract: extracts_sql.PAGED_ORDERS,
    extracts.customer_page: extracts_sql.CUSTOMER_PAGE,
    exports.star_sales_wide: exports_sql.FLAT_SALES,
    exports.customer_pseudonym_export: exports_sql.PSEUDONYMISED_CUSTOMERS,
    history.dim_product_merge: history_sql.MERGED_PRODUCTS,
    history.product_latest_per_load_month: history_sql.PRODUCTS_PER_LOAD_MONTH,
    history.product_version_history: history_sql.PRODUCT_HISTORY,
    history.cdc_order_history: history_sql.ORDER_HISTORY,
    document_plans.product_documents_to_table: document_plans_sql.TYPED_PRODUCT_DOCUMENTS,
    product_streams.product_stream_upsert: product_streams_sql.PRODUCTS_BY_VERSION,
    product_streams.product_stream_upsert_by_load_time: product_streams_sql.PRODUCTS_BY_LOAD_TIME,
    product_streams.product_stream_rejects: product_streams_sql.REJECTED_RECORDS,
    product_streams.product_sync: product_streams_sql.SYNCED_PRODUCTS,
    documents.product_document_sink: documents_sql.PRODUCT_DOCUMENTS,
    topics.keyed_lines_ingest: topics_sql.KEYED_LINES,
    alerts.stream_cost_jump_alerts: alerts_sql.COST_JUMPS,
    replicas.cdc_orders_apply: replicas_sql.CURRENT_ORDERS,
    replicas.cdc_order_lines_apply: replicas_sql.CURRENT_ORDER_LINES,
    totals.stream_hourly_sales: totals_sql.HOURLY_TOTALS,
    totals.stream_group_sliding_sales: totals_sql.SLIDING_GROUP_TOTALS,
    totals.stream_running_sku_totals: totals_sql.SKU_DELTAS,
    orders.stream_order_line_join: orders_sql.LINES_WITH_HEADERS,
    orders.stream_order_edit_sessions: orders_sql.EDIT_SESSIONS,
    pseudonyms.pseudonym_hash: pseudonyms_sql.HASHED_NAMES,
    pseudonyms.pseudonym_mask: pseudonyms_sql.MASKED_NAMES,
    pseudonyms.pseudonym_initials: pseudonyms_sql.INITIALS,
    pseudonyms.pseudonym_bucket: pseudonyms_sql.GENERIC_LABELS,
    pseudonyms.pseudonym_role: pseudonyms_sql.ROLE_LABELS,
    pseudonyms.pseudonym_collision_report: pseudonyms_sql.LABEL_COLLISIONS,
    sales.sales_by_month_and_group: sales_sql.MONTHLY_GROUP_SALES,
    sales.sales_by_calendar_day: sales_sql.CALENDAR_DAY_SALES,
    sales.sales_calendar_rollup: sales_sql.CALENDAR_ROLLUP,
    sales.sales_daily_trend: sales_sql.DAILY_TREND,
    sales.sales_weekday_hour_profile: sales_sql.WEEKDAY_HOUR_PROFILE,
    sales.salesperson_monthly_ranking: sales_sql.SALESPERSON_RANKING,
    restatement.sales_restatement: restatement_sql.MONTHLY_RESTATEMENT,
    products.best_products_per_group: products_sql.BEST_SELLERS,
    products.product_abc_classes: products_sql.ABC_CLASSES,
    products.sales_margin_live_cost: products_sql.MARGIN_AT_CURRENT_COST,
    products.sales_cost_as_of: products_sql.COST_AT_SALE_TIME,
    products.group_price_elasticity: products_sql.PRICE_ELASTICITY,
    customers.customer_rfm_scores: customers_sql.RFM_SCORES,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    customers.returns_matched_to_sales: customers_sql.MATCHED_RETURNS,
    estimates.approx_frequent_skus: estimates_sql.FREQUENT_SKUS,
    fact_audits.fact_null_profile: fact_audits_sql.MISSING_VALUES,
    fact_audits.fact_key_range_check: fact_audits_sql.KEY_RANGES,
    fact_audits.discount_reconciliation: fact_audits_sql.UNBALANCED_DISCOUNTS,
    fact_audits.source_to_fact_reconciliation: fact_audits_sql.SOURCE_LINE_RECONCILIATION,
    fact_audits.fact_dimension_gaps: fact_audits_sql.MISSING_DIMENSION_KEYS,
    sources.orphan_key_report: sources_sql.ORPHAN_KEYS,
    sources.duplicate_key_report: sources_sql.DUPLICATE_KEYS,
    sources.unit_price_outliers: sources_sql.PRICE_OUTLIERS,
    logs.topic_offset_audit: logs_sql.PARTITION_HEALTH,
    logs.document_field_profile: logs_sql.FIELD_PROFILE,
    logs.cdc_chain_audit: logs_sql.INCONSISTENT_CHANGES,
    logs.cdc_arrival_lag: logs_sql.ARRIVAL_LAG,
    logs.dim_product_drift: logs_sql.PRODUCT_DRIFT,
    identity.customer_supplier_overlap: identity_sql.SHARED_TAX_NUMBERS,
    identity.customer_identity_clusters: identity_sql.IDENTITY_CLUSTERS,
    identity.customer_name_near_matches: identity_sql.NAME_TYPOS,
    baskets.basket_product_pairs: baskets_sql.PRODUCT_PAIRS,
    baskets.frequent_group_sets: baskets_sql.FREQUENT_GROUP_SETS,
    baskets.product_copurchase_rank: baskets_sql.PRODUCT_CENTRALITY,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(spark, request, tmp_path_factory):
    if request.param == "odd":
        return write_edge_case_tables(tmp_path_factory.mktemp("odd"))
    return sample_folder("sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder, request):
    with results_ahead(spark, folder, request) as futures:
        yield futures


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(folder, results, query):
    expected = run_sql(folder, STATEMENTS[query])
    assert expected.num_rows > 0
    assert_same_rows(results[query].result(), expected)
