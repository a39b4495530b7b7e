"""Every job runs over the odd tables (nulls, repeated rows, repeated keys) and keeps its key unique."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mergeway import jobs
from mergeway.streaming import jobs as streams

# Job -> its key columns (None: the job has no key).
KEYS = {
    "webhook_landing_batch": ["topic", "entity_key"], "webhook_quarantine": ["arrival_seq"],
    "contact_entities": None, "user_entities": None, "ticket_entities": None,
    "envelope_entities": ["envelope_id"], "document_entities": None, "company_registry": ["company_id"],
    "sanction_screenings": ["screening_id"], "user_date_coercion": ["personId"],
    "change_compaction": ["batch", "topic", "entity_key"], "message_routing": ["arrival_seq"],
    "payload_field_types": ["topic", "field"], "warehouse_export": ["company_id"],
    "payload_conform": ["entity_key"], "erp_customer_sync": ["kundenummer"], "snapshot_reconcile": ["kundenummer"],
    "snapshot_upsert": ["kundenummer"], "poll_load_counts": ["polled_at"], "change_feed": ["kundenummer"],
    "feed_start": ["kundenummer", "seq"], "outbox_messages": ["msg_key"], "unkeyed_diff": None,
    "constraint_checks": ["check"], "upsert_delivery": ["kundenummer"], "customer_master": None,
    "customer_feed": ["kundenummer"], "customer_orgnr_feed": ["orgnr_key"], "customer_page": ["row_no"],
    "branch_contact_numbers": None, "user_master": ["personId"], "portal_users": ["email_key"],
    "portal_user_customers": ["personId", "kundenummer"], "customer_with_users": ["kundenummer"],
    "internal_users": ["email"], "ticket_feed": ["ticketId"], "ticket_messages": ["message_id"],
    "ticket_attachments": ["attachment_id"], "ticket_categories": ["category_id"],
    "ticket_category_links": ["ticketId", "category_id", "type"], "signed_documents": None, "envelope_parties": None,
    "project_master": ["projectId"], "sale_master": ["saleId"], "process_instances": ["id_"],
    "workflow_feed": ["id_"], "energy_rating": ["_id"], "area_summary": ["bygg_id"], "vacant_areas": ["_id"],
    "ledger_feeds": ["feed", "key"], "building_property_links": ["bygg_id"], "property_master": ["bygg_id"],
    "property_feeds": ["destination", "bygg_id"], "building_active_flag": ["bygg_id"],
    "contract_line_keys": ["_id"], "contract_details": ["_id"], "customer_lease_totals": ["kundenummer"],
    "custom_field_values": ["contactId"], "identifier_cleanup": ["contactId"],
    "localized_label_unwrap": ["contactId"], "typed_text_values": ["contactId"], "vendor_master": None,
    "vendor_contact_match": None, "credit_assessment": ["contactId"], "vendor_assessment": ["vendor_key"],
    "vendor_writeback": None, "credit_feed": ["contactId"], "vendor_assessment_export": ["vendor_key"], "legacy_current_entities": ["dataset", "_id"], "legacy_export_clean": None,
    "legacy_backfill": None, "count_parity": ["dataset"], "key_parity": ["dataset", "key"],
    "value_diff": ["dataset", "key", "field"], "parity_report": ["dataset"],
}


@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_runs_on_odd_rows_with_unique_key(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    n = df.count()
    key = KEYS[name]
    if key:
        dup = df.groupBy(*key).count().filter(F.col("count") > 1).count()
        assert dup == 0, f"{name}: {dup} repeated keys among {n} rows"


def test_streaming_jobs_equal_batch_on_odd_rows(spark, odd, scratch):
    def rows(df):
        return sorted(map(tuple, df.collect()), key=repr)

    assert rows(streams.webhook_landing(spark, odd, f"{scratch}/landing")) == rows(jobs.webhook_landing_batch(spark, odd))
    assert rows(streams.cdc_apply(spark, odd, f"{scratch}/cdc")) == rows(jobs.process_instances(spark, odd))
    assert rows(streams.view_refresh(spark, odd, f"{scratch}/refresh")) == rows(jobs.customer_master(spark, odd))
