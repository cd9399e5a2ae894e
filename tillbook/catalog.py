"""Registry of all jobs and queries that run on a data directory, grouped by subject."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.plans.baskets.affinity import product_families, product_pair_affinity
from tillbook.plans.baskets.bundles import frequent_baskets
from tillbook.plans.customers.refunds import refund_matching
from tillbook.plans.customers.retention import (
    category_new_returning_customers,
    rolling_active_customers,
    signup_cohort_retention,
)
from tillbook.plans.customers.value import customer_order_outliers, customer_rfm
from tillbook.plans.feeds.export import export_tables_csv
from tillbook.plans.feeds.generate import generate_retail_dataset
from tillbook.plans.feeds.ingest import (
    ingest_order_items_csv,
    ingest_orders_csv,
    ingest_products_csv,
)
from tillbook.plans.feeds.merge import merge_catalog_edition, merge_order_deliveries
from tillbook.plans.feeds.prices import catalog_price_history
from tillbook.plans.feeds.screening import csv_header_check, csv_quarantine
from tillbook.plans.models.anomalies import seasonal_store_anomalies
from tillbook.plans.models.categories import product_category_prediction
from tillbook.plans.models.customers import (
    customer_return_prediction,
    customer_segments,
)
from tillbook.plans.models.discounts import discount_response, promotion_uplift
from tillbook.plans.models.forecasts import (
    product_demand_forecast,
    store_sales_forecast,
)
from tillbook.plans.models.recommendations import product_recommendations
from tillbook.plans.products.availability import stockout_suspects
from tillbook.plans.products.demand import dormant_products, product_demand_spikes
from tillbook.plans.products.rankings import (
    daily_product_sales,
    product_abc_classes,
    top_product_streaks,
    top_products_by_store_month,
)
from tillbook.plans.quality.completeness import (
    late_arrival_profile,
    order_id_gaps,
    revenue_reconciliation,
)
from tillbook.plans.quality.keys import duplicate_customers, integrity_report
from tillbook.plans.quality.lines import (
    current_order_lines,
    net_price_check,
    order_line_validation,
    renumber_order_lines,
)
from tillbook.plans.quality.profile import column_profile
from tillbook.plans.reports.audit import audit_outputs
from tillbook.plans.reports.fact_table import sales_fact_table
from tillbook.plans.reports.job import retail_analytics_job
from tillbook.plans.reports.publishing import (
    month_category_ticket,
    report_previews,
    store_sales_outliers,
    top_products_daily,
)
from tillbook.plans.reports.refresh import (
    refresh_category_ticket,
    refresh_store_outliers,
    refresh_top_products,
)
from tillbook.plans.reports.workflow import generate_run_audit
from tillbook.plans.sales.bridge import category_revenue_bridge
from tillbook.plans.sales.categories import (
    category_month_growth,
    category_payment_sales,
    discount_band_sales,
)
from tillbook.plans.sales.places import city_sales_flows, sales_rollup
from tillbook.plans.sketches.customers import (
    approx_category_customers,
    approx_store_customer_overlap,
)
from tillbook.plans.sketches.distributions import (
    approx_best_sellers,
    approx_ticket_percentiles,
)
from tillbook.plans.stores.like_for_like import like_for_like_sales
from tillbook.plans.stores.outliers import (
    outlier_day_drivers,
    resend_outlier_check,
    store_calendar_outliers,
    store_clipped_baseline,
)
from tillbook.plans.stores.tickets import store_ticket_percentiles
from tillbook.streaming.alerts import stream_unmatched_lines
from tillbook.streaming.hourly import stream_hourly_sales
from tillbook.streaming.loading import stream_ingest_order_items, stream_order_upsert
from tillbook.streaming.outliers import stream_store_sales_outliers
from tillbook.streaming.reports import (
    stream_month_category_ticket,
    stream_top_products_daily,
)

Query = Callable[..., DataFrame]

QUERIES_BY_SUBJECT: dict[str, list[Query]] = {
    "reports": [
        retail_analytics_job,
        top_products_daily,
        month_category_ticket,
        store_sales_outliers,
        audit_outputs,
        generate_run_audit,
        report_previews,
        sales_fact_table,
        refresh_top_products,
        refresh_category_ticket,
        refresh_store_outliers,
    ],
    "feeds": [
        ingest_products_csv,
        ingest_orders_csv,
        ingest_order_items_csv,
        export_tables_csv,
        generate_retail_dataset,
        csv_header_check,
        csv_quarantine,
        merge_order_deliveries,
        merge_catalog_edition,
        catalog_price_history,
    ],
    "quality": [
        net_price_check,
        renumber_order_lines,
        order_line_validation,
        integrity_report,
        column_profile,
        revenue_reconciliation,
        order_id_gaps,
        late_arrival_profile,
        duplicate_customers,
        current_order_lines,
    ],
    "sales": [
        category_payment_sales,
        sales_rollup,
        category_month_growth,
        discount_band_sales,
        city_sales_flows,
        category_revenue_bridge,
    ],
    "products": [
        daily_product_sales,
        top_products_by_store_month,
        top_product_streaks,
        product_abc_classes,
        product_demand_spikes,
        dormant_products,
        stockout_suspects,
    ],
    "stores": [
        store_ticket_percentiles,
        store_calendar_outliers,
        outlier_day_drivers,
        store_clipped_baseline,
        resend_outlier_check,
        like_for_like_sales,
    ],
    "customers": [
        customer_rfm,
        signup_cohort_retention,
        category_new_returning_customers,
        rolling_active_customers,
        customer_order_outliers,
        refund_matching,
    ],
    "baskets": [
        product_pair_affinity,
        frequent_baskets,
        product_families,
    ],
    "sketches": [
        approx_category_customers,
        approx_ticket_percentiles,
        approx_best_sellers,
        approx_store_customer_overlap,
    ],
    "models": [
        store_sales_forecast,
        product_demand_forecast,
        discount_response,
        customer_segments,
        customer_return_prediction,
        product_recommendations,
        product_category_prediction,
        seasonal_store_anomalies,
        promotion_uplift,
    ],
    "streaming": [
        stream_ingest_order_items,
        stream_top_products_daily,
        stream_month_category_ticket,
        stream_store_sales_outliers,
        stream_order_upsert,
        stream_unmatched_lines,
        stream_hourly_sales,
    ],
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
