"""Jobs whose result SQL can state, compared with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from helpers import duck, rows_of_duck, rows_of_spark
from mergeway import jobs
from mergeway.plans import contracts, erp_customers, legacy, property, workflow
from mergeway.sources import cdc

CASES = {
    "poll_load_counts": (jobs.poll_load_counts, erp_customers.POLL_LOAD_COUNTS_SQL),
    "snapshot_reconcile": (jobs.snapshot_reconcile, erp_customers.SNAPSHOT_RECONCILE_SQL),
    "unkeyed_diff": (jobs.unkeyed_diff, erp_customers.UNKEYED_DIFF_SQL),
    "constraint_checks": (jobs.constraint_checks, erp_customers.CONSTRAINT_CHECKS_SQL),
    "contract_line_keys": (jobs.contract_line_keys, contracts.CONTRACT_LINE_KEYS_SQL),
    "customer_lease_totals": (jobs.customer_lease_totals, contracts.CUSTOMER_LEASE_TOTALS_SQL),
    "area_summary": (jobs.area_summary, property.AREA_SUMMARY_SQL),
    "building_active_flag": (jobs.building_active_flag, property.BUILDING_ACTIVE_FLAG_SQL),
    "vacant_areas": (jobs.vacant_areas, property.VACANT_AREAS_SQL),
    "energy_rating": (jobs.energy_rating, property.ENERGY_RATING_SQL),
    "building_property_links": (jobs.building_property_links, property.BUILDING_PROPERTY_LINKS_SQL),
    "process_instances": (jobs.process_instances, cdc.PROCESS_INSTANCES_SQL),
    "workflow_feed": (jobs.workflow_feed, workflow.WORKFLOW_FEED_SQL),
    "legacy_current_entities": (jobs.legacy_current_entities, legacy.LEGACY_CURRENT_ENTITIES_SQL),
    "count_parity": (jobs.count_parity, legacy.COUNT_PARITY_SQL),
    "key_parity": (jobs.key_parity, legacy.KEY_PARITY_SQL),
}


@pytest.mark.parametrize("scale", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, scale, name):
    folder = request.getfixturevalue(scale)
    job, sql = CASES[name]
    df = job(spark, folder)
    got = rows_of_spark(df, df.columns)
    want = rows_of_duck(duck(folder), sql, df.columns)
    assert got == want
