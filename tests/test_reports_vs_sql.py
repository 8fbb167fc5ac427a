"""Quality checks and customer, staff, logistics reports against their
DuckDB reference statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from sparkmart.plans import customers, logistics, payments, quality, staff, warehouse
from tests.compare import compare


def _cases(module, names):
    return {n: (getattr(module, f"run_{n}"), getattr(module, f"{n.upper()}_SQL")) for n in names}


CASES = {
    **_cases(quality, [
        "order_null_key_check", "order_duplicate_key_check", "order_range_check", "order_duplicate_row_count",
        "order_null_counts", "order_numeric_describe", "order_table_shape",
    ]),
    **_cases(logistics, [
        "delivery_driver_stats", "fastest_driver", "delivery_daily_mean", "busy_drivers", "ride_driver_revenue",
        "top_ride_city", "city_mean_fare", "watch_minutes_per_user_day", "most_watched_title",
        "top_title_per_user", "heavy_watch_users", "delivery_time_range_check",
    ]),
    **_cases(customers, [
        "customer_completed_order_counts", "customer_order_reconciliation", "never_ordered_customers",
        "payment_orphans", "orders_without_payment", "orders_above_list_price", "best_product_per_category",
        "orders_usd_amounts", "daily_order_totals", "customer_email_quality",
    ]),
    **_cases(staff, [
        "team_size_extremes", "highest_id_per_team", "largest_team_members", "salary_above_department_avg",
        "salary_above_global_avg", "lowest_paid_per_department", "departments_above_global_avg",
        "second_highest_department_total", "top_earners_above_dept_avg", "salary_ranks_global",
        "salary_quartile_tiles", "staff_name_pattern_match", "staff_outside_location",
        "staff_without_department", "departments_without_staff", "location_headcount",
        "department_staff_counters", "department_sales_ranking", "staff_above_location_avg",
        "staff_of_qualifying_departments",
    ]),
    **_cases(payments, ["payment_fee_report", "payment_reconciliation_by_day"]),
    **_cases(warehouse, ["customer_dimension_point_in_time"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    problems = compare(run(spark, data_dir), sql, data_dir)
    assert not problems, "\n".join(problems)
