"""Every query with an exact definition against its DuckDB statement, on clean and on odd tables."""

import os

import pytest

from comparison import data_root, duck_rows, spark_rows
from starling.plans import basket, customers, fulfilment, history, identities, incremental, layers, model, monitor, quality, sales, tables
from starling.streaming import landing

CASES = {
    "silver_customers": (tables.silver_customers, model.SILVER_CUSTOMERS_SQL),
    "silver_products": (tables.silver_products, model.SILVER_PRODUCTS_SQL),
    "silver_orders": (tables.silver_orders, model.SILVER_ORDERS_SQL),
    "silver_order_items": (tables.silver_order_items, model.SILVER_ORDER_ITEMS_SQL),
    "silver_payments": (tables.silver_payments, model.SILVER_PAYMENTS_SQL),
    "silver_shipments": (tables.silver_shipments, model.SILVER_SHIPMENTS_SQL),
    "silver_returns": (tables.silver_returns, model.SILVER_RETURNS_SQL),
    "fact_order_items": (tables.fact_order_items, model.FACT_ORDER_ITEMS_SQL),
    "dim_products": (tables.dim_products, model.DIM_PRODUCTS_SQL),
    "dim_customers": (tables.dim_customers, model.DIM_CUSTOMERS_SQL),
    "calendar_for_orders": (model.calendar_for_orders, model.CALENDAR_FOR_ORDERS_SQL),
    "star_sales_cube": (tables.star_sales_cube, tables.STAR_SALES_CUBE_SQL),
    "fact_version_retention": (tables.fact_version_retention, tables.FACT_VERSION_RETENTION_SQL),
    "revenue_by_month": (sales.revenue_by_month, sales.REVENUE_BY_MONTH_SQL),
    "revenue_by_category_month": (sales.revenue_by_category_month, sales.REVENUE_BY_CATEGORY_MONTH_SQL),
    "supplier_revenue_by_month": (sales.supplier_revenue_by_month, sales.SUPPLIER_REVENUE_BY_MONTH_SQL),
    "average_order_value_by_month": (sales.average_order_value_by_month, sales.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    "basket_size_distribution": (sales.basket_size_distribution, sales.BASKET_SIZE_DISTRIBUTION_SQL),
    "revenue_growth_by_month": (sales.revenue_growth_by_month, sales.REVENUE_GROWTH_BY_MONTH_SQL),
    "sales_by_quarter": (sales.sales_by_quarter, sales.SALES_BY_QUARTER_SQL),
    "sales_by_weekday": (sales.sales_by_weekday, sales.SALES_BY_WEEKDAY_SQL),
    "store_daily_sales": (sales.store_daily_sales, sales.STORE_DAILY_SALES_SQL),
    "fact_dates_outside_calendar": (sales.fact_dates_outside_calendar, sales.FACT_DATES_OUTSIDE_CALENDAR_SQL),
    "top_products_by_revenue": (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL),
    "top_products_per_month": (sales.top_products_per_month, sales.TOP_PRODUCTS_PER_MONTH_SQL),
    "product_pair_counts": (basket.product_pair_counts, basket.PRODUCT_PAIR_COUNTS_SQL),
    "city_revenue": (customers.city_revenue, customers.CITY_REVENUE_SQL),
    "customer_lifetime_value": (customers.customer_lifetime_value, customers.CUSTOMER_LIFETIME_VALUE_SQL),
    "cohort_retention": (customers.cohort_retention, customers.COHORT_RETENTION_SQL),
    "new_vs_returning_by_month": (customers.new_vs_returning_by_month, customers.NEW_VS_RETURNING_BY_MONTH_SQL),
    "repeat_purchase_rate": (customers.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    "rfm_segments": (customers.rfm_segments, customers.RFM_SEGMENTS_SQL),
    "signup_to_first_order": (customers.signup_to_first_order, customers.SIGNUP_TO_FIRST_ORDER_SQL),
    "inactive_customers": (customers.inactive_customers, customers.INACTIVE_CUSTOMERS_SQL),
    "promotion_share_by_month": (customers.promotion_share_by_month, customers.PROMOTION_SHARE_BY_MONTH_SQL),
    "payment_reconciliation": (fulfilment.payment_reconciliation, fulfilment.PAYMENT_RECONCILIATION_SQL),
    "paid_unshipped_orders": (fulfilment.paid_unshipped_orders, fulfilment.PAID_UNSHIPPED_ORDERS_SQL),
    "payment_method_mix": (fulfilment.payment_method_mix, fulfilment.PAYMENT_METHOD_MIX_SQL),
    "shipment_status_by_month": (fulfilment.shipment_status_by_month, fulfilment.SHIPMENT_STATUS_BY_MONTH_SQL),
    "late_shipment_rate_by_store": (fulfilment.late_shipment_rate_by_store,
                                    fulfilment.LATE_SHIPMENT_RATE_BY_STORE_SQL),
    "carrier_performance": (fulfilment.carrier_performance, fulfilment.CARRIER_PERFORMANCE_SQL),
    "order_fulfilment_status": (fulfilment.order_fulfilment_status, fulfilment.ORDER_FULFILMENT_STATUS_SQL),
    "order_milestones": (fulfilment.order_milestones, fulfilment.ORDER_MILESTONES_SQL),
    "customer_identities": (identities.customer_identities, identities.CUSTOMER_IDENTITIES_SQL),
    "refund_exceeds_line_total": (fulfilment.refund_exceeds_line_total, fulfilment.REFUND_EXCEEDS_LINE_TOTAL_SQL),
    "net_revenue_by_month": (fulfilment.net_revenue_by_month, fulfilment.NET_REVENUE_BY_MONTH_SQL),
    "return_rate_by_category": (fulfilment.return_rate_by_category, fulfilment.RETURN_RATE_BY_CATEGORY_SQL),
    "ingestion_lag_report": (fulfilment.ingestion_lag_report, fulfilment.INGESTION_LAG_REPORT_SQL),
    "load_volume_monitor": (monitor.load_volume_monitor, monitor.LOAD_VOLUME_MONITOR_SQL),
    "not_empty_check": (quality.not_empty_check, quality.NOT_EMPTY_CHECK_SQL),
    "key_null_check": (quality.key_null_check, quality.KEY_NULL_CHECK_SQL),
    "null_profile": (quality.null_profile, quality.NULL_PROFILE_SQL),
    "duplicate_rows_report": (quality.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    "key_uniqueness_check": (quality.key_uniqueness_check, quality.KEY_UNIQUENESS_CHECK_SQL),
    "fact_row_count_check": (quality.fact_row_count_check, quality.FACT_ROW_COUNT_CHECK_SQL),
    "orphan_report": (quality.orphan_report, quality.ORPHAN_REPORT_SQL),
    "quarantine_rejects": (quality.quarantine_rejects, quality.QUARANTINE_REJECTS_SQL),
    "row_count_audit": (quality.row_count_audit, quality.ROW_COUNT_AUDIT_SQL),
    "customer_city_history": (history.customer_city_history, history.CUSTOMER_CITY_HISTORY_SQL),
    "city_revenue_as_ordered": (history.city_revenue_as_ordered, history.CITY_REVENUE_AS_ORDERED_SQL),
    "product_price_history": (history.product_price_history, history.PRODUCT_PRICE_HISTORY_SQL),
    "bronze_order_items": (layers.bronze_order_items, layers.BRONZE_ORDER_ITEMS_SQL),
    "bronze_layer": (layers.bronze_layer, layers.BRONZE_LAYER_SQL),
    "silver_layer": (layers.silver_layer, layers.SILVER_LAYER_SQL),
    "gold_layer": (layers.gold_layer, layers.GOLD_LAYER_SQL),
    "raw_to_star_refresh": (layers.raw_to_star_refresh, layers.RAW_TO_STAR_REFRESH_SQL),
    "ingestion_run_log": (layers.ingestion_run_log, layers.INGESTION_RUN_LOG_SQL),
    "incremental_bronze_append": (incremental.incremental_bronze_append, incremental.INCREMENTAL_BRONZE_APPEND_SQL),
    "scd2_dim_customers": (history.scd2_dim_customers, history.SCD2_DIM_CUSTOMERS_SQL),
    "discount_from_list_price_by_month": (history.discount_from_list_price_by_month, history.DISCOUNT_FROM_LIST_PRICE_BY_MONTH_SQL),
    "stream_quarantine_rejects": (landing.stream_quarantine_rejects, landing.STREAM_QUARANTINE_REJECTS_SQL),
    "silver_upsert_merge": (incremental.silver_upsert_merge, incremental.SILVER_UPSERT_MERGE_SQL),
    "fact_incremental_month_refresh": (incremental.fact_incremental_month_refresh,
                                       incremental.FACT_INCREMENTAL_MONTH_REFRESH_SQL),
    "streaming_order_items_ingest": (landing.streaming_order_items_ingest, landing.STREAMING_ORDER_ITEMS_INGEST_SQL),
    "streaming_revenue_by_day": (landing.streaming_revenue_by_day, landing.STREAMING_REVENUE_BY_DAY_SQL),
    "streaming_shipment_status_counts": (landing.streaming_shipment_status_counts,
                                         landing.STREAMING_SHIPMENT_STATUS_COUNTS_SQL),
}

DATASETS = [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), d))]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, dataset):
    fn, sql = CASES[name]
    folder = os.path.join(data_root(), dataset)
    df = fn(spark, folder)
    cols, expected = duck_rows(folder, sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
