"""Pipelines, dimensions and file jobs against their DuckDB reference
statements, on sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from sparkmart.plans import countries, lake, warehouse
from tests.compare import compare


def _cases(module, names):
    return {n: (getattr(module, f"run_{n}"), getattr(module, f"{n.upper()}_SQL")) for n in names}


CASES = {
    **_cases(countries, ["country_json_ingest", "country_enrichment_job"]),
    **_cases(lake, ["sales_cleaning_job", "lake_medallion_job", "order_point_lookup", "order_date_range_scan"]),
    **_cases(warehouse, [
        "customer_scd2_history", "customer_scd1_snapshot", "customer_surrogate_keys", "fact_customer_key_lookup",
        "warehouse_load_job", "star_schema_build", "star_revenue_by_category_month",
    ]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    run, sql = CASES[name]
    problems = compare(run(spark, data_dir), sql, data_dir)
    assert not problems, "\n".join(problems)
