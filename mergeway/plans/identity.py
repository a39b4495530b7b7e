"""Which records of the ERP, the CRM and the credit bureau are the same company."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergeway.functions.clean import clean_orgnr
from mergeway.operators.groups import components
from mergeway.plans.entities import company_registry, contact_entities
from mergeway.plans.vendors import contact_fields, identifier_cleanup
from mergeway.session import Workspace
from mergeway.sources.polls import loadable, poll, trimmed_key


def company_identity(erp_customers: DataFrame, vendor_accounts: DataFrame, events: DataFrame) -> DataFrame:
    """``source, record_id, group_id, group_size`` per record.

    Records are linked by equal company numbers, and contacts also to the
    customer and the vendor whose number they carry.  A company number links
    each of its records to the first one, so a number that many records share
    costs one link per record.
    """
    work = Workspace(erp_customers.sparkSession, "company_identity")
    contacts = contact_entities(events).filter("contactId > 0")
    sources = {
        "customer": loadable(poll(erp_customers), "kundenummer").select("kundenummer", "mva_nummer"),
        "vendor": vendor_accounts.select("leverandor_id", "organisasjonsnummer"),
        "contact": contacts.select("contactId", "orgnr"),
        "bureau": company_registry(events).select("company_id", "orgnr"),
    }
    node = lambda source, record: F.concat(F.lit(f"{source}:"), record.cast("string"))
    named = [rows.toDF("record_id", "number").filter("record_id is not null").select(
        F.lit(source).alias("source"), F.col("record_id").cast("string"), node(source, F.col("record_id")).alias("node"),
        clean_orgnr("number").alias("number")) for source, rows in sources.items()]
    numbered = work.settle(reduce(DataFrame.unionByName, named).distinct())
    records = numbered.select("source", "record_id", "node").distinct()

    first = numbered.filter("number is not null").groupBy("number").agg(F.min("node").alias("b"))
    by_number = numbered.join(first, "number").select(F.col("node").alias("a"), "b")
    carried = (contacts.select(node("contact", F.col("contactId")).alias("a"), node("customer", trimmed_key("number")).alias("b"))
               .union(identifier_cleanup(contact_fields(events)).select(node("contact", F.col("contactId")), node("vendor", F.col("vendor_no")))))
    by_reference = carried.join(records.select(F.col("node").alias("b")), "b", "left_semi").select("a", "b")
    groups = components(work.settle(by_number.union(by_reference)), work)

    placed = work.settle(records.join(groups, "node", "left").select("source", "record_id", F.coalesce("component", "node").alias("group_id")))
    return placed.join(placed.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id").select(
        "source", "record_id", "group_id", "group_size")
