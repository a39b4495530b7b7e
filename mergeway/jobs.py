"""Runnable jobs: each reads the landed tables under a folder and returns its result DataFrame.

Every function takes ``(spark, base)`` where ``base`` is the folder holding
the landed Parquet tables (``hook_events.parquet``, ``erp_customers.parquet``
and so on).  They are thin compositions of the plans; parameters that a
deployment would set (secret, dates, page) have defaults here.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mergeway.operators import destinations as DE
from mergeway.operators import publish as PU
from mergeway.plans import billing as BI
from mergeway.plans import building_reports as BR
from mergeway.plans import contracts as CO
from mergeway.plans import customers as CU
from mergeway.plans import destination_sync as DS
from mergeway.plans import documents as DO
from mergeway.plans import entities as EN
from mergeway.plans import erp_customers as ER
from mergeway.plans import hooks as HK
from mergeway.plans import identity as ID
from mergeway.plans import legacy as LG
from mergeway.plans import overview as OV
from mergeway.plans import projects as PR
from mergeway.plans import property as PP
from mergeway.plans import tickets as TI
from mergeway.plans import typed_polls as TP
from mergeway.plans import users as US
from mergeway.plans import vendors as VE
from mergeway.plans import workflow as WF
from mergeway.plans import writeback as WB
from mergeway.session import run_folder
from mergeway.sources import cdc as CDC
from mergeway.sources import legacy as LS
from mergeway.sources import webhooks as W
from mergeway.sources.tables import Tables, read_table, table_path
from mergeway.streaming import log as LOG
from mergeway.streaming import overview as OS

AS_OF = dt.date(2025, 12, 31)


def _t(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


# Webhook landing and typed views -------------------------------------------------------------

def webhook_landing_batch(spark: SparkSession, base: str) -> DataFrame:
    """The keyed landing table computed in one batch over all deliveries."""
    return W.landing_table(_t(spark, base).hook_events)


def webhook_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return W.quarantine(_t(spark, base).hook_events)


def contact_entities(spark: SparkSession, base: str) -> DataFrame:
    return EN.contact_entities(_t(spark, base).hook_events)


def user_entities(spark: SparkSession, base: str) -> DataFrame:
    return EN.user_entities(_t(spark, base).hook_events)


def ticket_entities(spark: SparkSession, base: str) -> DataFrame:
    return EN.ticket_entities(_t(spark, base).hook_events)


def envelope_entities(spark: SparkSession, base: str) -> DataFrame:
    return EN.envelope_entities(_t(spark, base).hook_events)


def document_entities(spark: SparkSession, base: str) -> DataFrame:
    return EN.document_entities(_t(spark, base).hook_events)


def company_registry(spark: SparkSession, base: str) -> DataFrame:
    return EN.company_registry(_t(spark, base).hook_events)


def sanction_screenings(spark: SparkSession, base: str) -> DataFrame:
    return EN.sanction_screenings(_t(spark, base).hook_events)


def user_date_coercion(spark: SparkSession, base: str) -> DataFrame:
    return EN.user_date_coercion(_t(spark, base).hook_events)


def change_history(spark: SparkSession, base: str) -> DataFrame:
    return HK.change_history(_t(spark, base).hook_events)


def change_compaction(spark: SparkSession, base: str) -> DataFrame:
    return HK.change_compaction(_t(spark, base).hook_events)


def message_routing(spark: SparkSession, base: str) -> DataFrame:
    return HK.message_routing(_t(spark, base).hook_events)


def payload_field_types(spark: SparkSession, base: str) -> DataFrame:
    return HK.payload_field_types(_t(spark, base).hook_events)


def warehouse_export(spark: SparkSession, base: str) -> DataFrame:
    return HK.warehouse_export(_t(spark, base).hook_events)


def payload_conform(spark: SparkSession, base: str) -> DataFrame:
    return PR.payload_conform(_t(spark, base).hook_events)


# ERP customer polls --------------------------------------------------------------------------

def erp_customer_sync(spark: SparkSession, base: str) -> DataFrame:
    return ER.customer_sync(_t(spark, base).erp_customers)


def snapshot_reconcile(spark: SparkSession, base: str) -> DataFrame:
    return ER.snapshot_reconcile(_t(spark, base).erp_customers)


def snapshot_upsert(spark: SparkSession, base: str) -> DataFrame:
    return ER.snapshot_upsert(_t(spark, base).erp_customers)


def poll_load_counts(spark: SparkSession, base: str) -> DataFrame:
    return ER.poll_load_counts(_t(spark, base).erp_customers)


def change_feed(spark: SparkSession, base: str) -> DataFrame:
    return ER.change_feed(_t(spark, base).erp_customers)


def feed_start(spark: SparkSession, base: str) -> DataFrame:
    return ER.feed_start(_t(spark, base).erp_customers, snapshot=True)


def outbox_messages(spark: SparkSession, base: str) -> DataFrame:
    return ER.outbox_messages(ER.change_feed(_t(spark, base).erp_customers))


def unkeyed_diff(spark: SparkSession, base: str) -> DataFrame:
    return ER.unkeyed_diff(_t(spark, base).erp_customers)


def constraint_checks(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ER.constraint_checks(t.erp_customers, t.crm_contacts)


def upsert_delivery(spark: SparkSession, base: str) -> DataFrame:
    """The customer destination after upserting the poll-to-poll changes into the earliest poll.

    The destination keeps columns the feed does not carry (address, group);
    they survive for updated keys.
    """
    t = _t(spark, base)
    from mergeway.sources import polls as P
    dest = P.one_per_key(P.loadable(P.poll(t.erp_customers, "earliest"), "kundenummer").select(
        *ER.CUSTOMER_COLUMNS), "kundenummer", exclude=["polled_at"]).drop("polled_at")
    return PU.apply_upserts(dest, ER.change_feed(t.erp_customers), "kundenummer")


# Customer master and feeds ---------------------------------------------------------------------

def _master(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return CU.customer_master(t.erp_customers, t.crm_contacts, t.hook_events)


def customer_master(spark: SparkSession, base: str) -> DataFrame:
    return _master(spark, base)


def customer_feed(spark: SparkSession, base: str) -> DataFrame:
    return CU.customer_feed(_master(spark, base))


def customer_orgnr_feed(spark: SparkSession, base: str) -> DataFrame:
    return CU.customer_orgnr_feed(_master(spark, base))


def customer_page(spark: SparkSession, base: str) -> DataFrame:
    return CU.customer_page(CU.customer_feed(_master(spark, base)), number=None, name="eiendom",
                            limit=50, offset=100)


def customer_updates(spark: SparkSession, base: str,
                     updated_since: dt.datetime | None = dt.datetime(2025, 6, 30, 2, tzinfo=dt.timezone.utc),
                     ids: list[str] | None = None) -> DataFrame:
    return CU.customer_updates(customer_feed(spark, base), updated_since, ids)


def customer_overview(spark: SparkSession, base: str, folder: str | None = None, as_of: dt.date = dt.date(2025, 12, 31),
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the overview stream over the webhook log to its end and return the table it keeps."""
    t = _t(spark, base)
    folder = folder or run_folder(spark, "customer_overview")
    amounts = OV.money(customer_lease_totals(spark, base), customer_receivables(spark, base, as_of))
    OS.keep_overview(spark, table_path(base, "hook_events"), folder, t.erp_customers, t.crm_contacts, amounts,
                        max_files_per_trigger=max_files_per_trigger)
    return OS.read_overview(spark, folder)


def destination_sync(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """The customer destinations under ``folder`` (by default new ones) brought up to date with every ERP poll."""
    t = _t(spark, base)
    return DS.sync_destinations(spark, folder or run_folder(spark, "destinations"), t.erp_customers, t.crm_contacts, t.hook_events,
                                t.lease_contracts, t.contract_lines)


def company_identity(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return ID.company_identity(t.erp_customers, t.vendor_accounts, t.hook_events)


# Users ---------------------------------------------------------------------------------------

def user_master(spark: SparkSession, base: str) -> DataFrame:
    return US.user_master(_t(spark, base).hook_events)


def portal_users(spark: SparkSession, base: str) -> DataFrame:
    return US.portal_users(US.user_master(_t(spark, base).hook_events))


def portal_user_customers(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return US.portal_user_customers(US.portal_users(US.user_master(t.hook_events)), _master(spark, base))


def customer_with_users(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    master = _master(spark, base)
    links = US.portal_user_customers(US.portal_users(US.user_master(t.hook_events)), master)
    return US.customer_with_users(CU.customer_feed(master), links)


def internal_users(spark: SparkSession, base: str) -> DataFrame:
    return US.internal_users(_t(spark, base).hook_events)


# Tickets and documents ------------------------------------------------------------------------

def ticket_feed(spark: SparkSession, base: str) -> DataFrame:
    return TI.ticket_feed(_t(spark, base).hook_events, _master(spark, base))


def ticket_messages(spark: SparkSession, base: str) -> DataFrame:
    return TI.ticket_messages(_t(spark, base).hook_events)


def ticket_attachments(spark: SparkSession, base: str) -> DataFrame:
    return TI.ticket_attachments(_t(spark, base).hook_events)


def signed_documents(spark: SparkSession, base: str) -> DataFrame:
    return DO.signed_documents(_t(spark, base).hook_events)


def envelope_parties(spark: SparkSession, base: str) -> DataFrame:
    return DO.envelope_parties(_t(spark, base).hook_events)


# Projects and sales --------------------------------------------------------------------------

def project_master(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PR.project_master(t.hook_events, t.erp_buildings)


def sale_master(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PR.sale_master(t.hook_events, PR.project_master(t.hook_events, t.erp_buildings), _master(spark, base))


# Workflow ------------------------------------------------------------------------------------

def process_instances(spark: SparkSession, base: str) -> DataFrame:
    return CDC.process_instances(_t(spark, base).process_changes)


def workflow_feed(spark: SparkSession, base: str) -> DataFrame:
    return WF.workflow_feed(CDC.process_instances(_t(spark, base).process_changes))


# Property ------------------------------------------------------------------------------------

def energy_rating(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PP.energy_rating(t.facility_buildings, t.energy_bands)


def area_summary(spark: SparkSession, base: str) -> DataFrame:
    return PP.area_summary(_t(spark, base).lease_areas)


def vacant_areas(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PP.vacant_areas(t.lease_areas, t.erp_buildings)


def building_property_links(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PP.building_property_links(t.facility_buildings, t.erp_buildings)


def _property_master(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return PP.property_master(t.erp_buildings, t.facility_buildings, t.energy_bands, t.lease_areas, AS_OF)


def property_master(spark: SparkSession, base: str) -> DataFrame:
    return _property_master(spark, base).select(*PP.PROPERTY_MASTER_COLUMNS)


def property_feeds(spark: SparkSession, base: str) -> DataFrame:
    return PP.property_feeds(_property_master(spark, base), _t(spark, base).facility_buildings)


def building_active_flag(spark: SparkSession, base: str) -> DataFrame:
    return PP.building_active_flag(_t(spark, base).erp_buildings, AS_OF)


# Contracts -----------------------------------------------------------------------------------

def contract_line_keys(spark: SparkSession, base: str) -> DataFrame:
    return CO.contract_line_keys(_t(spark, base).contract_lines)


def contract_details(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return CO.contract_details(t.contract_lines, t.lease_contracts)


def customer_lease_totals(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return CO.customer_lease_totals(t.erp_customers, t.lease_contracts, t.contract_lines)


# Vendors -------------------------------------------------------------------------------------

def custom_field_values(spark: SparkSession, base: str) -> DataFrame:
    return VE.custom_field_values(_t(spark, base).hook_events)


def identifier_cleanup(spark: SparkSession, base: str) -> DataFrame:
    return VE.identifier_cleanup(VE.contact_fields(_t(spark, base).hook_events))


def localized_label_unwrap(spark: SparkSession, base: str) -> DataFrame:
    return VE.localized_label_unwrap(VE.contact_fields(_t(spark, base).hook_events))


def typed_text_values(spark: SparkSession, base: str) -> DataFrame:
    return VE.typed_text_values(VE.contact_fields(_t(spark, base).hook_events))


def vendor_master(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return VE.vendor_master(t.vendor_accounts, t.hook_events)


def vendor_contact_match(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return VE.vendor_contact_match(t.vendor_accounts, t.hook_events)


def credit_assessment(spark: SparkSession, base: str) -> DataFrame:
    return VE.credit_assessment(_t(spark, base).hook_events)


def vendor_assessment(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return VE.vendor_assessment(t.vendor_accounts, t.hook_events)


def vendor_writeback(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return _desired_vendors(t, t.hook_events)


def _desired_vendors(t: Tables, events: DataFrame) -> DataFrame:
    return VE.vendor_writeback(VE.vendor_assessment(t.vendor_accounts, events), VE.classification_table(t.spark), t.vendor_records)


def vendor_turnover(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return VE.vendor_turnover(t.vendor_records, t.vendor_accounts, t.hook_events)


def request_shaping(spark: SparkSession, base: str) -> DataFrame:
    return WB.request_shaping(vendor_writeback(spark, base), WB.destination_vendors(_t(spark, base).vendor_records))


def named_item_patch(spark: SparkSession, base: str) -> DataFrame:
    return WB.named_item_patch(vendor_writeback(spark, base), WB.destination_vendors(_t(spark, base).vendor_records))


def unchanged_suppression(spark: SparkSession, base: str, sent_at: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The requests that differ from those sent at ``sent_at``, which are worked out from the webhooks received before."""
    t = _t(spark, base)
    destination = WB.destination_vendors(t.vendor_records)
    sent = WB.request_shaping(_desired_vendors(t, t.hook_events.filter(F.col("received_at") < F.lit(sent_at))), destination)
    return WB.unchanged_suppression(request_shaping(spark, base), WB.current_bodies(sent))


# Legacy hub and parity -------------------------------------------------------------------------

def legacy_current_entities(spark: SparkSession, base: str) -> DataFrame:
    return LS.current_entities(_t(spark, base).legacy_export)


def legacy_export_clean(spark: SparkSession, base: str) -> DataFrame:
    return LS.clean_export(_t(spark, base).legacy_export)


def legacy_backfill(spark: SparkSession, base: str) -> DataFrame:
    return LG.legacy_backfill(_t(spark, base).legacy_export)


def _parity_inputs(spark: SparkSession, base: str):
    t = _t(spark, base)
    return t.legacy_export, ER.customer_sync(t.erp_customers), t.contract_lines, t.erp_buildings


def count_parity(spark: SparkSession, base: str) -> DataFrame:
    return LG.count_parity(*_parity_inputs(spark, base))


def key_parity(spark: SparkSession, base: str) -> DataFrame:
    return LG.key_parity(*_parity_inputs(spark, base))


def value_diff(spark: SparkSession, base: str) -> DataFrame:
    export, customers, lines, _ = _parity_inputs(spark, base)
    return LG.value_diff(export, customers, lines)


def parity_report(spark: SparkSession, base: str) -> DataFrame:
    export, customers, lines, buildings = _parity_inputs(spark, base)
    return LG.parity_report(LG.count_parity(export, customers, lines, buildings),
                            LG.key_parity(export, customers, lines, buildings),
                            LG.value_diff(export, customers, lines))


def branch_contact_numbers(spark: SparkSession, base: str) -> DataFrame:
    return CU.branch_contact_numbers(_master(spark, base), _t(spark, base).hook_events)


def ledger_feeds(spark: SparkSession, base: str) -> DataFrame:
    from mergeway.plans import ledger as LE
    return LE.ledger_feeds(_t(spark, base).lease_areas, AS_OF)


def credit_feed(spark: SparkSession, base: str) -> DataFrame:
    return VE.credit_feed(_t(spark, base).hook_events)


def vendor_assessment_export(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    return VE.vendor_assessment_export(VE.vendor_assessment(t.vendor_accounts, t.hook_events))


def ticket_categories(spark: SparkSession, base: str) -> DataFrame:
    return TI.ticket_categories(_t(spark, base).hook_events)


def ticket_category_links(spark: SparkSession, base: str) -> DataFrame:
    return TI.ticket_category_links(_t(spark, base).hook_events)


def customer_receivables(spark: SparkSession, base: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    return BI.customer_receivables(_t(spark, base).invoices, as_of)


def energy_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return BR.energy_anomalies(_t(spark, base).meter_readings)


def rent_forecast(spark: SparkSession, base: str, first: dt.date = dt.date(2026, 1, 1), months: int = 60) -> DataFrame:
    t = _t(spark, base)
    return BR.rent_forecast(t.contract_lines, t.lease_contracts, first, months)


def invoice_feed(spark: SparkSession, base: str) -> DataFrame:
    return BI.invoice_feed(_t(spark, base).invoices)


def meter_feeds(spark: SparkSession, base: str) -> DataFrame:
    return BI.meter_feeds(_t(spark, base).meter_readings)


def contract_drawings(spark: SparkSession, base: str) -> DataFrame:
    t = _t(spark, base)
    types = PP.facility_building_types(property_master(spark, base), t.erp_buildings, t.facility_buildings)
    return PP.contract_drawings(PP.building_drawings(t.building_profiles, t.facility_buildings), types)


def building_consumption(spark: SparkSession, base: str) -> DataFrame:
    return BI.building_consumption(_t(spark, base).meter_readings, _t(spark, base).erp_buildings)


def poll_type_load(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write polled tables with their declared number types, and rejected values apart, under ``folder`` (by default a new one).

    Returns per such column how many rows loaded, were missing, rejected and skipped.
    """
    folder, counts = folder or run_folder(spark, "typed_polls"), []
    for table, columns in TP.WHOLE_NUMBERS.items():
        polled = read_table(spark, base, table)
        TP.write_typed(polled, columns, table, folder)
        counts.append(TP.type_counts(polled, columns).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


# Jobs that write their results -------------------------------------------------------------------

#: Results kept as destination tables, with their keys.
PUBLISHED = {
    "customer_master": (customer_master, ("contactId", "kundenummer")), "customer_feed": (customer_feed, "kundenummer"),
    "erp_customers": (erp_customer_sync, "kundenummer"), "workflow_feed": (workflow_feed, "id_"), "warehouse_export": (warehouse_export, "company_id"),
}


def publish_tables(spark: SparkSession, base: str, folder: str, run_at: dt.datetime) -> DataFrame:
    """Upsert and delete what changed in every ``PUBLISHED`` table under ``folder``; a run that was published before changes nothing.

    All tables of a run appear together (``operators.destinations``).  Returns what each run changed.
    """
    feeds = lambda new: {name: job(spark, base).withColumn("run", F.lit(1)) for name, (job, _) in PUBLISHED.items()}
    return DE.sync(spark, folder, [micros(run_at)], {name: key for name, (_, key) in PUBLISHED.items()}, feeds).drop("parts")


def micros(time: dt.datetime) -> int:
    """Microseconds since 1970 of a time with a zone."""
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def publish_outbox(spark: SparkSession, base: str, folder: str, run_at: dt.datetime) -> DataFrame:
    """Append the customer messages of a run to the outbox under ``folder``, once; returns all messages, ``seq`` giving their order per key."""
    if micros(run_at) not in LOG.complete_versions(spark, folder):
        LOG.write_version(outbox_messages(spark, base).withColumn("seq", F.lit(micros(run_at))), folder, micros(run_at))
    return spark.read.parquet(*LOG.complete_versions(spark, folder).values())


def route_messages(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Write routed messages, tombstones and dead letters apart under the new ``folder``; returns how many there are of each."""
    HK.write_routed(message_routing(spark, base), folder)
    return HK.routing_counts(spark.read.parquet(folder))


def backfill_customers(spark: SparkSession, base: str, folder: str) -> bool:
    """Replace the customer table under ``folder`` by the old hub's customers; False, and no change, if any lacks a key."""
    return LG.write_backfill(_t(spark, base).legacy_export, folder)


def write_parity_report(spark: SparkSession, base: str, folder: str) -> None:
    """Write the parity summary and all differing values as CSV under the new ``folder``."""
    LG.write_report(parity_report(spark, base), value_diff(spark, base), folder)
