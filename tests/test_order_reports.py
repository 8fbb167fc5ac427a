"""Order reports against their DuckDB reference statements."""

from __future__ import annotations

import pytest

from sparkmart.plans import orders
from tests.compare import compare

CASES = {
    "revenue_by_day": (orders.run_revenue_by_day, orders.REVENUE_BY_DAY_SQL),
    "revenue_by_month": (orders.run_revenue_by_month, orders.REVENUE_BY_MONTH_SQL),
    "order_status_counts": (orders.run_order_status_counts, orders.ORDER_STATUS_COUNTS_SQL),
    "latest_order_version": (orders.run_latest_order_version, orders.LATEST_ORDER_VERSION_SQL),
    "region_revenue_summary": (orders.run_region_revenue_summary, orders.REGION_REVENUE_SUMMARY_SQL),
    "customer_order_summary": (orders.run_customer_order_summary, orders.CUSTOMER_ORDER_SUMMARY_SQL),
    "top_spenders": (orders.run_top_spenders, orders.TOP_SPENDERS_SQL),
    "repeat_buyers": (orders.run_repeat_buyers, orders.REPEAT_BUYERS_SQL),
    "inactive_customers": (orders.run_inactive_customers, orders.INACTIVE_CUSTOMERS_SQL),
    "customer_largest_order": (orders.run_customer_largest_order, orders.CUSTOMER_LARGEST_ORDER_SQL),
    "customer_first_last_order": (orders.run_customer_first_last_order, orders.CUSTOMER_FIRST_LAST_ORDER_SQL),
    "top_orders_per_customer": (orders.run_top_orders_per_customer, orders.TOP_ORDERS_PER_CUSTOMER_SQL),
    "second_largest_order_per_customer": (
        orders.run_second_largest_order_per_customer, orders.SECOND_LARGEST_ORDER_PER_CUSTOMER_SQL,
    ),
    "largest_orders": (orders.run_largest_orders, orders.LARGEST_ORDERS_SQL),
    "product_revenue_extremes": (orders.run_product_revenue_extremes, orders.PRODUCT_REVENUE_EXTREMES_SQL),
    "customers_above_average_total": (
        orders.run_customers_above_average_total, orders.CUSTOMERS_ABOVE_AVERAGE_TOTAL_SQL,
    ),
    "orders_above_average_value": (orders.run_orders_above_average_value, orders.ORDERS_ABOVE_AVERAGE_VALUE_SQL),
    "monthly_running_revenue": (orders.run_monthly_running_revenue, orders.MONTHLY_RUNNING_REVENUE_SQL),
    "monthly_revenue_growth": (orders.run_monthly_revenue_growth, orders.MONTHLY_REVENUE_GROWTH_SQL),
    "order_global_sequence": (orders.run_order_global_sequence, orders.ORDER_GLOBAL_SEQUENCE_SQL),
    "order_window_features": (orders.run_order_window_features, orders.ORDER_WINDOW_FEATURES_SQL),
    "date_dimension_build": (orders.run_date_dimension_build, orders.DATE_DIMENSION_BUILD_SQL),
    "recent_orders": (orders.run_recent_orders, orders.RECENT_ORDERS_SQL),
    "channel_order_share": (orders.run_channel_order_share, orders.CHANNEL_ORDER_SHARE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    problems = compare(run(spark, data_dir), sql, data_dir)
    assert not problems, "\n".join(problems)
